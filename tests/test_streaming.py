"""Streaming jobs equal their batch results and survive a restart."""

from __future__ import annotations

import os

from helpers import ts
from pyspark.sql import functions as F

from fleetbridge.sources.tables import Tables
from fleetbridge.streaming import jobs


def _land(df, folder, order, files=4):
    (df.repartitionByRange(files, *order).sortWithinPartitions(*order)
     .write.parquet(folder))
    parts = sorted(p for p in os.listdir(folder) if p.startswith("part-"))
    for i, p in enumerate(parts):
        os.utime(os.path.join(folder, p), (1_000_000 + i, 1_000_000 + i))
    return parts


def test_backlog_restart_adds_nothing(spark, data_dir, scratch_dir):
    t = Tables(spark, f"{data_dir}/sf0.001")
    landing = f"{scratch_dir}/landing"
    _land(t.commands, landing, ["seq"])
    out, ck = f"{scratch_dir}/backlog", f"{scratch_dir}/ck"
    first = {tuple(r) for r in jobs.run_device_backlog(spark, landing, t.commands.schema, out,
                                                       ck).collect()}
    again = {tuple(r) for r in jobs.run_device_backlog(spark, landing, t.commands.schema, out,
                                                       ck).collect()}
    batch = {tuple(r) for r in jobs.device_backlog(t.commands).collect()}
    assert first == again == batch


def test_changelog_skips_a_replayed_batch(spark, scratch_dir):
    from fleetbridge.streaming.changelog import ChangelogTable

    table = ChangelogTable(spark, f"{scratch_dir}/log", ["k"])
    df = spark.createDataFrame([(1, "a"), (2, "b")], "k long, v string")
    assert table.write(df, 0)
    assert not table.write(df, 0)
    assert table.write(spark.createDataFrame([(1, "c")], "k long, v string"), 1)
    assert sorted(tuple(r) for r in table.current().collect()) == [(1, "c"), (2, "b")]


def test_reply_tracking_times_out_without_reply(spark, scratch_dir):
    # made-up events of one device: one request answered, one never answered
    rows = [(1, "A1", "D1", "DEV_SFM001.csv", "sent", ts(2, 10)),
            (2, "A1", "D1", "DEV_RFM001_ANS.csv", "appeared", ts(2, 10, 1)),
            (3, "A1", "D1", "DEV_SFM002.csv", "sent", ts(2, 11)),
            (4, "A1", "D1", "HST0021.TXT", "sent", ts(2, 12)),
            (5, "A1", "D1", "HST0021.LCU", "appeared", ts(2, 12, 0, 5)),
            (6, "A1", "D1", "HST0021.LCU", "vanished", ts(2, 12, 0, 9)),
            (7, "A1", "D1", "HST0022.TXT", "sent", ts(2, 13)),
            (2, "A1", "D1", "DEV_RFM001_ANS.csv", "appeared", ts(2, 10, 1)),
            (99, "", "", "", "end", ts(9))]
    schema = ("event_id long, area string, device_id string, file_name string, kind string, "
              "ts timestamp")
    df = spark.createDataFrame(rows, schema)
    landing = f"{scratch_dir}/events"
    df.filter(F.col("event_id") < 99).coalesce(1).write.parquet(landing)
    end = f"{scratch_dir}/end"
    df.filter(F.col("event_id") == 99).coalesce(1).write.parquet(end)
    for p in os.listdir(end):
        if p.startswith("part-"):
            os.rename(os.path.join(end, p), os.path.join(landing, "part-zz.parquet"))
    got = {r.event_id: (r.state, r.done_at and r.done_at.replace(tzinfo=ts(1).tzinfo)) for r in
           jobs.run_reply_tracking(spark, landing, df.schema, f"{scratch_dir}/out",
                                   f"{scratch_dir}/ck").collect()}
    assert got[1] == ("done", ts(2, 10, 1))
    assert got[3] == ("timed_out", None)
    assert got[4] == ("done", ts(2, 12, 0, 9))
    assert got[7] == ("assumed", ts(2, 13, 0, 30))
    assert set(got) == {1, 3, 4, 7}


def test_actuals_stream_equals_batch_and_restarts(spark, data_dir, scratch_dir):
    from fleetbridge.plans.ingest import collect_csv_actuals, collect_fixed_width_actuals

    root = f"{data_dir}/sf0.001"
    t = Tables(spark, root)
    landing = f"{scratch_dir}/landing"
    (t.landed_lines.repartitionByRange(4, "landed_at", "file_path")
     .sortWithinPartitions("landed_at", "file_path", "line_no").write.parquet(landing))
    parts = sorted(p for p in os.listdir(landing) if p.startswith("part-"))
    for i, p in enumerate(parts):
        os.utime(os.path.join(landing, p), (1_000_000 + i, 1_000_000 + i))
    args = (spark, landing, t.landed_lines.schema, t.workspace, f"{scratch_dir}/actuals",
            f"{scratch_dir}/ck")
    first = jobs.run_actuals_ingest(*args).totals()
    batch = collect_fixed_width_actuals(spark, root).unionByName(collect_csv_actuals(spark, root))
    assert first.exceptAll(batch).count() == 0 and batch.exceptAll(first).count() == 0
    again = jobs.run_actuals_ingest(*args).totals()
    assert again.exceptAll(batch).count() == 0 and batch.exceptAll(again).count() == 0


def test_reply_stream_equals_batch_matching(spark, data_dir, scratch_dir):
    from fleetbridge.operators.replies import match_replies

    t = Tables(spark, f"{data_dir}/sf0.001")
    events = t.file_events
    landing = f"{scratch_dir}/events"
    _land(events, landing, ["event_id"])
    last = events.agg(F.max("ts").alias("ts"), F.max("event_id").alias("event_id"))
    end = last.select((F.col("event_id") + 1).alias("event_id"), F.lit("").alias("area"),
                      F.lit("").alias("device_id"), F.lit("").alias("file_name"),
                      F.lit("end").alias("kind"),
                      (F.col("ts") + F.expr("INTERVAL 4 DAYS")).alias("ts"))
    end.select(*events.columns).coalesce(1).write.parquet(f"{scratch_dir}/end")
    for p in os.listdir(f"{scratch_dir}/end"):
        if p.startswith("part-"):
            os.rename(os.path.join(scratch_dir, "end", p),
                      os.path.join(landing, "part-zz-end.parquet"))
    got = jobs.run_reply_tracking(spark, landing, events.schema, f"{scratch_dir}/out",
                                  f"{scratch_dir}/ck")
    late = F.col("done_at").isNull() | (F.col("done_at") > F.col("sent_at")
                                        + F.expr("INTERVAL 600 SECONDS"))
    want = match_replies(events).select(
        "event_id", "area", "device_id", "file_name", "sent_at",
        F.when(late, F.lit(None)).otherwise(F.col("done_at")).alias("done_at"),
        F.when(late, F.lit("timed_out")).otherwise(F.col("state")).alias("state"))
    assert sorted(map(repr, got.collect())) == sorted(map(repr, want.collect()))
