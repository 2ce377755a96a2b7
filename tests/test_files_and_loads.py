"""Device files, loads and tiers: byte-exact output, atomic names, replays add nothing."""

from __future__ import annotations

import os

from helpers import fw_line, landed, ts, workspace
from pyspark.sql import functions as F

from fleetbridge.operators.exports import BOM_PREAMBLE
from fleetbridge.sinks.device_files import publish_device_files


def test_bom_and_terminated_files_are_byte_exact(spark, scratch_dir):
    rows = spark.createDataFrame(
        [("A1", "D1", "B1", "DEV_SFD001.csv", 2, "SFD001,2,,p2"),
         ("A1", "D1", "B1", "DEV_SFD001.csv", 1, "SFD001,2,,p1"),
         ("A1", "D1", "B2", "DEV_SFD001.csv", 1, "SFD001,2,,雞腿")],
        "area string, device_id string, order_no string, file_name string, line_no int, "
        "line string")
    m = publish_device_files(rows, f"{scratch_dir}/out", f"{scratch_dir}/m",
                             folder_cols=["area", "device_id", "order_no"],
                             name_col="file_name", text_col="line", preamble=BOM_PREAMBLE)
    got = {r.file_key: r for r in m.collect()}
    b1 = open(got["A1/D1/B1/DEV_SFD001.csv"].path, "rb").read()
    assert b1 == b"\xef\xbb\xbf\nSFD001,2,,p1\nSFD001,2,,p2\n"
    b2 = open(got["A1/D1/B2/DEV_SFD001.csv"].path, "rb").read()
    assert b2 == b"\xef\xbb\xbf\n" + "SFD001,2,,雞腿\n".encode("utf-8")
    assert got["A1/D1/B2/DEV_SFD001.csv"].size_bytes == len(b2)
    leftovers = [f for _, _, fs in os.walk(f"{scratch_dir}/out") for f in fs if f.endswith(".tmp")]
    assert leftovers == []


def test_control_bodies_written_as_is(spark, scratch_dir):
    rows = spark.createDataFrame([("A1", "D1", "HST0123.TXT", "CS"), ("A1", "D1", "HST0201.TXT", "")],
                                 "area string, device_id string, file_name string, body string")
    m = publish_device_files(rows, f"{scratch_dir}/ctl", f"{scratch_dir}/m",
                             folder_cols=["area", "device_id"], name_col="file_name",
                             text_col="body", order_col=None, body_mode=True)
    paths = {r.file_key: r.path for r in m.collect()}
    assert open(paths["A1/D1/HST0123.TXT"], "rb").read() == b"CS"
    assert open(paths["A1/D1/HST0201.TXT"], "rb").read() == b""


def test_terminated_lines_have_thirty_cells(spark, data_dir):
    from fleetbridge.plans.exports import render_terminated_files

    lines = render_terminated_files(spark, f"{data_dir}/sf0.001")
    bad = lines.filter((F.length(F.regexp_replace("line", "[^,]", "")) != 30)
                       | ~F.col("line").endswith(","))
    assert lines.count() > 0 and bad.count() == 0


def test_actuals_loader_replay_adds_nothing(spark, scratch_dir):
    from fleetbridge.streaming.jobs import ActualsLoader

    a, b = fw_line(product_id="000001", actual_qty="3"), fw_line(product_id="000002")
    path1 = "inbox/A01/D0001/20240105101500_0000000000000001_LCU0301.TXT"
    path2 = "inbox/A01/D0001/20240106101500_0000000000000002_LCU0301.TXT"
    ws = workspace(spark, [(1, "A01", "D0001", "B1", ts(1))])
    loader = ActualsLoader(spark, f"{scratch_dir}/actuals", ws)
    first = landed(spark, [(path1, [a, b], ts(5))])
    second = landed(spark, [(path2, [a, b, a], ts(6))])
    loader.load(first, 0)
    loader.load(second, 1)
    loader.load(second, 1)
    loader.load(second, 2)
    assert loader.history.read().count() == 3
    assert loader.staging.read().count() == 2 + 3
    totals = {r.product_id: r.records for r in loader.totals().collect()}
    assert totals == {"000001": 2, "000002": 1}


def test_tier_promotion_is_idempotent(spark, scratch_dir):
    from fleetbridge.operators.staging import Tier

    src = spark.createDataFrame([(i, f"r{i}") for i in range(10)], "k long, v string")
    tier = Tier(spark, f"{scratch_dir}/tier")
    assert tier.promote(src, ["k"]).count() == 10
    assert tier.promote(src, ["k"]).count() == 0
    more = spark.createDataFrame([(i, f"r{i}") for i in range(5, 15)], "k long, v string")
    assert tier.promote(more, ["k"]).count() == 5
    assert tier.read().count() == 15


def test_archive_replay_adds_no_copy(spark, data_dir, scratch_dir):
    from fleetbridge.operators.archive import append_archive, file_payloads
    from fleetbridge.sources.tables import Tables

    lines = Tables(spark, f"{data_dir}/sf0.001").landed_lines
    payloads = file_payloads(lines)
    path = f"{scratch_dir}/archive"
    append_archive(payloads, path, None)
    n = spark.read.parquet(path).count()
    append_archive(payloads, path, spark.read.parquet(path))
    assert spark.read.parquet(path).count() == n == payloads.count()
    assert "archive_date" in spark.read.parquet(path).columns


def test_received_files_archived_once(spark, scratch_dir):
    from fleetbridge.operators.archive import append_archive, archive_received_files

    folder = os.path.join(scratch_dir, "inbox", "A01", "D0001")
    os.makedirs(folder)
    with open(os.path.join(folder, "LCU0301.TXT"), "wb") as f:
        f.write(b"line one\nline two\n")
    with open(os.path.join(folder, "LCU0301.TXT.tmp"), "wb") as f:
        f.write(b"partial")
    rows = archive_received_files(spark, os.path.join(scratch_dir, "inbox"))
    path = f"{scratch_dir}/archive"
    append_archive(rows, path, None)
    append_archive(rows, path, spark.read.parquet(path))
    got = spark.read.parquet(path).collect()
    assert len(got) == 1
    r = got[0]
    assert (r.area, r.device_id, r.name, r.size_bytes) == ("A01", "D0001", "LCU0301.TXT", 18)
    import hashlib
    assert r.sha256 == hashlib.sha256(b"line one\nline two\n").hexdigest()


def test_scan_table_pushes_filters(spark, data_dir):
    from fleetbridge.sources.tables import scan_table

    df = scan_table(spark, f"{data_dir}/sf0.001/commands.parquet",
                    ["command_id", "order_type"], area="A07", status=1)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "EqualTo(area,A07)" in plan
    assert df.columns == ["command_id", "order_type"]
