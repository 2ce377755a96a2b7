"""Exchange steps without a fixed result: their invariants over the sample tables."""

from __future__ import annotations

import pytest
from helpers import fw_line, landed, ts, workspace
from pyspark.sql import functions as F

from fleetbridge.plans import exchange
from fleetbridge.sources.tables import Tables


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/sf0.01"


def test_exchange_pass_covers_every_pending_command(spark, root):
    out = exchange.run_fleet_exchange_pass(spark, root)
    pending = Tables(spark, root).commands.filter(F.col("status") == 1)
    assert out.count() == pending.count() == out.select("command_id").distinct().count()
    rows = out.collect()
    for r in rows:
        assert r.status == {"succeeded": 2, "failed": 3}.get(r.outcome, 1)
        assert (r.outcome == "skipped") == (r.skip_reason is not None)
        assert (r.memo is not None) <= (r.outcome == "failed")
        if r.memo is not None:
            assert len(r.memo) <= 200
    assert {r.outcome for r in rows} <= {"succeeded", "failed", "pending", "skipped"}


def test_collection_requests_shape(spark, root):
    rows = exchange.collection_requests(spark, root).collect()
    by_cmd = {}
    for r in rows:
        by_cmd.setdefault((r.command_id, r.force), []).append(r)
    for files in by_cmd.values():
        files.sort(key=lambda r: r.pos)
        first = files[0]
        if first.dialect == "bom":
            assert [f.file_name for f in files] == ["DEV_SFD002.csv"]
            assert first.body.startswith(f"SFD002,2,{first.cursor},")
        elif first.mode == "FULL":
            assert [f.file_name for f in files] == ["HST0124.TXT", "HST0201.TXT"]
            assert files[0].body == "CS,0,"
        else:
            assert [f.file_name for f in files] == ["HST0201.TXT"]
        assert (first.mode == "FULL") == (first.cursor == 0)
        if first.force == "1":
            assert first.mode == "FULL"


def test_reference_masters_in_fixed_order(spark, root):
    rows = exchange.send_reference_masters(spark, root).collect()
    assert rows
    for r in rows:
        if r.order_type == "13":
            assert r.master == "additives"
    order = {}
    for r in rows:
        order.setdefault(r.command_id, []).append((r.step_no, r.master))
    for steps in order.values():
        masters = [m for _, m in sorted(steps)]
        if len(masters) >= 4:
            assert masters[:4] == ["storage_methods", "shifts", "trays", "advert_texts"]


def test_relay_adds_only_new_rows(spark, scratch_dir):
    def queue(*ids):
        return spark.createDataFrame([("A01", "D1", n) for n in ids],
                                     "area string, device_id string, command_id long")

    tiers = f"{scratch_dir}/relay"
    first = exchange.relay_tiers(queue(1, 2, 3), tiers, ["command_id"]).first()
    assert (first.upper_rows, first.under_added, first.downstream_added) == (3, 3, 3)
    second = exchange.relay_tiers(queue(1, 2, 3, 4), tiers, ["command_id"]).first()
    assert (second.upper_rows, second.under_added, second.downstream_added) == (4, 1, 1)


def test_cursor_counts_kept_lines_of_the_batch_since_the_purge(spark):
    """D1 is terminated (fixed width), D2 is bom (CSV). All rows are made up."""
    def path(device, n, name):
        return f"inbox/A01/{device}/2024010{n}000000_{n:016x}_{name}"

    def csv(*counters):
        return ["header"] + [f"RFD100,2,P1,S1,1,20240105,{n}" for n in counters]

    def fixed(*counters):
        return [fw_line(actual_qty=n) for n in counters]

    lines = landed(spark, [
        (path(device, day, name), make(*counters), ts(day))
        for device, name, make in (("D1", "LCU0301.TXT", fixed), ("D2", "RFD100.csv", csv))
        for day, counters in ((1, (1, 2)), (3, (3, 4, 5)), (4, (4, 5, 6)), (7, (7, 8)))])
    devices = spark.createDataFrame(
        [("A01", "D1", "terminated", "standard", 1, "10.0.0.1", "1", 1),
         ("A01", "D2", "bom", "standard", 2, "10.0.0.2", "1", 2)],
        "area string, device_id string, dialect string, profile string, seq long, address string, "
        "version string, reg_id long")
    # A purge on day 2 and a new batch on day 6; collects are asked for on days 1, 2, 5, 6 and 8.
    asked = {1: 2, 2: 0, 5: 4, 6: 0, 8: 2}
    rows = []
    for k, device in enumerate(("D1", "D2")):
        rows.append((100 * k, 100 * k, "A01", device, "B1", "120", 2, None, ts(2), ts(2, 1)))
        rows += [(100 * k + day, 100 * k + day, "A01", device, "B1", "20", 1, None, ts(day, 12), None)
                 for day in asked]
    commands = spark.createDataFrame(rows, (
        "command_id long, seq long, area string, device_id string, order_no string, "
        "order_type string, status int, memo string, created_at timestamp, settled_at timestamp"))
    events = spark.createDataFrame(
        [(k, "A01", device, "B2", "open", ts(6)) for k, device in enumerate(("D1", "D2"))],
        "event_id long, area string, device_id string, order_no string, action string, ts timestamp")
    plan = exchange.collection_plan(commands, devices, lines, workspace(spark, []), events)
    cursors = {(r.device_id, r.command_id % 100): r.cursor for r in plan.collect()}
    assert cursors == {(device, day): n for device in ("D1", "D2") for day, n in asked.items()}


def test_health_scorecard_agrees_with_queue_reports(spark, root):
    from fleetbridge.plans.dispatch import (
        command_failure_rates,
        device_health_scorecard,
        device_last_contact,
    )

    card = {(r.area, r.device_id): r for r in device_health_scorecard(spark, root).collect()}
    regs = Tables(spark, root).devices.select("area", "device_id").distinct().count()
    assert len(card) == regs
    settled = {}
    for r in command_failure_rates(spark, root).collect():
        s = settled.setdefault((r.area, r.device_id), [0, 0])
        s[0] += r.settled
        s[1] += r.failed
    for k, r in card.items():
        n, f = settled.get(k, [0, 0])
        assert r.settled == n
        assert (r.failure_rate is None) if n == 0 else abs(r.failure_rate - f / n) < 1e-12
    contact = {(r.area, r.device_id): r.last_contact for r in
               device_last_contact(spark, root).collect()}
    assert all(card[k].last_contact == v for k, v in contact.items())
