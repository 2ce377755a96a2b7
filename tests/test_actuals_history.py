"""The history ends the same however files are cut into loads and ordered (made-up device lines)."""

from __future__ import annotations

import random
from math import ceil

from helpers import fw_line, landed, shuffle_files, shuffle_files_left, ts, workspace
from pyspark.sql import functions as F

from fleetbridge.operators import actuals
from fleetbridge.operators.actuals import consolidated_actuals, rejected_lines
from fleetbridge.session import saved
from fleetbridge.streaming.changelog import ChangelogTable
from fleetbridge.streaming.device_table import Scope
from fleetbridge.streaming.jobs import ActualsLoader

FIXED = "inbox/A0{}/D000{}/2024010510{:02}00_{:016x}_LCU0301.TXT"
CSV = "inbox/A0{}/D000{}/2024010510{:02}00_{:016x}_RFD100.csv"


def files():
    rng = random.Random(4)
    lines = [fw_line(product_id=f"{k:06}") for k in range(6)]
    rows = [f"SFD001,2,{k:06},1,1,20240105,3,100,5,1,0,101500" for k in range(6)]
    out = []
    for k in range(8):
        out.append((FIXED.format(1 + k % 2, k % 3, k, k), rng.choices(lines, k=7), ts(5, k)))
        out.append((CSV.format(1 + k % 2, 5, k, k), ["header", *rng.choices(rows, k=6)], ts(5, k)))
    # The last lines reject a whole file and one row; other files hold the same lines.
    out[0][1].append("short")
    out[1][1].append(",".join("x" * 37))
    return out


def found(loader, name):
    return sorted(map(str, getattr(loader, name).read().drop("line_key").collect()))


def test_parts_of_files_in_any_order_give_the_same_tables(spark, scratch_dir):
    ws = workspace(spark, [(1, "A01", "D0000", "B1", ts(1)), (2, "A02", "D0005", None, ts(1))])
    everything = landed(spark, files()).cache()
    at_once = ActualsLoader(spark, f"{scratch_dir}/once", ws)
    at_once.load(everything, 0)
    kept = sorted(map(str, consolidated_actuals(everything, ws).collect()))
    assert found(at_once, "history") == kept and kept
    assert at_once.quarantine.read().count() == rejected_lines(everything).count() == 9

    in_parts = ActualsLoader(spark, f"{scratch_dir}/parts", ws)
    part = F.pmod(F.xxhash64("file_path", "line_no"), F.lit(3))
    for batch in range(3):
        in_parts.load(everything.filter(part == batch), batch)
    assert all(found(in_parts, name) == found(at_once, name) for name in ("history", "staging", "quarantine"))
    assert in_parts.history.changes().filter("change = -1").count() > 0

    before = in_parts.history.changes().count()
    in_parts.load(everything, 3)
    assert in_parts.history.changes().count() == before
    assert found(in_parts, "history") == kept


def test_a_load_reads_only_its_devices(spark, scratch_dir):
    loader = ActualsLoader(spark, f"{scratch_dir}/actuals", workspace(spark, []))
    lines = landed(spark, files())
    loader.load(lines, 0)
    scope = Scope(lines.limit(1).selectExpr("'A01' as area", "'D0001' as device_id"))
    plan = loader.history.read(scope)._jdf.queryExecution().executedPlan().toString()
    filters = [part.split("PushedFilters")[0] for part in plan.split("PartitionFilters: ")[1:]]
    assert filters and all("in_area" in f and "bucket" in f for f in filters)


def test_whole_files_that_landed_earlier_but_load_later(spark, scratch_dir):
    ws = workspace(spark, [(1, "A01", "D0000", "B1", ts(1))])
    everything = landed(spark, files())
    loader = ActualsLoader(spark, f"{scratch_dir}/actuals", ws)
    loader.load(everything.filter(F.hour("landed_at") >= 4), 0)
    # Nothing is withdrawn yet, so reading compares no rows.
    assert "Join" not in loader.history.read()._jdf.queryExecution().executedPlan().toString()
    loader.load(everything.filter(F.hour("landed_at") < 4), 1)
    assert found(loader, "history") == sorted(map(str, consolidated_actuals(everything, ws).collect()))
    assert loader.history.changes().filter("change = -1").count() > 0
    assert loader.staging.changes().filter("change = -1").isEmpty()


def test_a_load_writes_few_files(spark, scratch_dir):
    lines = [(FIXED.format(1 + k % 2, k % 3, 10, k), [fw_line(product_id=f"{k:06}")] * 3, ts(5, 10)) for k in range(48)]
    loader = ActualsLoader(spark, f"{scratch_dir}/actuals", workspace(spark, []))
    joins = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(joins, "false")  # as if there were too many lines to join tasks
    try:
        loader.load(landed(spark, lines).repartition(8), 0)
    finally:
        spark.conf.set(joins, "true")
    assert loader.history.read().count() == 48 * 3
    folders = loader.landed.changes().select("in_area", "bucket").distinct().count()
    # A task that begins within a device adds a file.
    for table in (loader.landed, loader.staging, loader.history):
        assert len(table.changes().inputFiles()) <= folders + 8


def test_written_tables_leave_no_shuffle_files(spark, scratch_dir):
    before = shuffle_files(spark)
    saved(spark.range(1000).repartition(4, "id"), "rows")
    ChangelogTable(spark, f"{scratch_dir}/table").write(spark.range(1000).repartition(4, "id"), 0)
    assert not shuffle_files_left(spark, before)


def test_consolidation_spreads_lines_over_all_tasks(spark):
    kept = consolidated_actuals(landed(spark, files()), workspace(spark, []))
    assert kept.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_consolidation_takes_more_tasks_for_more_lines(spark, monkeypatch):
    monkeypatch.setattr(actuals, "LINES_PER_TASK", 2)
    lines = landed(spark, files() * 10)
    kept = consolidated_actuals(lines, workspace(spark, []))
    assert kept.rdd.getNumPartitions() == ceil(lines.count() / 2) > int(spark.conf.get("spark.sql.shuffle.partitions"))
