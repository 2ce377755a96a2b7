"""Properties: decoding inverts rendering; results do not depend on partitioning."""

from __future__ import annotations

import datetime as dt

from helpers import fw_line, landed, ts, workspace
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from fleetbridge.sources.fixed_width import decode_fixed_width

digits = st.text(alphabet="0123456789", min_size=1, max_size=4)
codes = st.text(alphabet="0123456789", min_size=6, max_size=6)
dates = st.dates(min_value=dt.date(2000, 1, 1), max_value=dt.date(2099, 12, 31))


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(codes, codes, digits, dates, st.sampled_from("01")), min_size=1,
                max_size=20))
def test_decode_inverts_render(spark, records):
    lines = [fw_line(product_id=p, store_id=s, actual_qty=q,
                     process_date=d.strftime("%y%m%d"), pricing_mode=m)
             for p, s, q, d, m in records]
    path = "inbox/A01/D0001/20240105101500_0000000000000001_LCU0301.TXT"
    got = sorted((r.line_no, r.product_id, r.store_id, r.actual_qty, r.process_date,
                  r.pricing_mode) for r in decode_fixed_width(landed(spark, [(path, lines, ts(5))]))
                 .collect())
    want = [(i, p, s, int(q), d, m) for i, (p, s, q, d, m) in enumerate(records, 1)]
    assert got == want


def test_totals_ignore_partitioning(spark, data_dir):
    from fleetbridge.operators.actuals import consolidated_actuals, control_totals
    from fleetbridge.sources.tables import Tables

    t = Tables(spark, f"{data_dir}/sf0.001")
    base = control_totals(consolidated_actuals(t.landed_lines, t.workspace))
    for n in (1, 7, 23):
        shuffled = t.landed_lines.repartition(n)
        other = control_totals(consolidated_actuals(shuffled, t.workspace.repartition(3)))
        assert base.exceptAll(other).count() == 0 and other.exceptAll(base).count() == 0


def test_workspace_batch_is_smallest_ws_id(spark):
    from fleetbridge.operators.registry import current_batch

    ws = workspace(spark, [(5, "A1", "D1", "B5", ts(1)), (2, "A1", "D1", None, ts(1)),
                           (3, "A2", "D2", "B3", ts(1))])
    devices = spark.createDataFrame([("A1", "D1"), ("A2", "D2"), ("A3", "D3")],
                                    "area string, device_id string")
    got = {(r.area, r.device_id): r.order_no for r in current_batch(devices, ws).collect()}
    assert got == {("A1", "D1"): "", ("A2", "D2"): "B3", ("A3", "D3"): ""}
