"""Jobs over agent logs, the payload archive and retention."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetbridge.functions import area_of, device_of
from fleetbridge.operators.archive import file_payloads, retention
from fleetbridge.operators.chunks import ChunkArchive
from fleetbridge.session import new_work_dir
from fleetbridge.sources.audit import EVENT_COLUMNS, audit_events, log_date, record_fields
from fleetbridge.sources.tables import Tables

# Reporting instant of the retention job.
RETENTION_AS_OF = dt.datetime(2024, 3, 31, tzinfo=dt.timezone.utc)

# Log messages that carry an exchange metric: message prefix -> metric name.
METRIC_PREFIXES = {
    "pending commands: ": "pending_commands",
    "rows exported: ": "exported_rows",
    "applied rows: ": "applied_rows",
    "wait seconds: ": "wait_seconds",
}


def load_audit_logs(spark: SparkSession, root: str) -> DataFrame:
    """Agent log lines as events, continuation lines attached to their record."""
    return audit_events(Tables(spark, root).audit_lines).select(*EVENT_COLUMNS)


def write_audit_events(events: DataFrame, path: str) -> None:
    """Persist the event table partitioned by log date."""
    (events.withColumn("log_date", F.to_date("log_ts"))
     .write.mode("append").partitionBy("log_date").parquet(path))


def _records(spark: SparkSession, root: str) -> DataFrame:
    """Record lines only; they parse on their own, without the lines around them."""
    lines = record_fields(Tables(spark, root).audit_lines).filter("is_record")
    return lines.select("rec.*", F.col("record_message").alias("message"))


def exchange_stats_by_device(spark: SparkSession, root: str) -> DataFrame:
    """Count, total and peak of each logged exchange metric per device."""
    recs = _records(spark, root)
    metric = F.lit(None).cast("string")
    value = F.lit(None).cast("string")
    for prefix, name in METRIC_PREFIXES.items():
        starts = F.col("message").startswith(prefix)
        metric = F.when(starts, F.lit(name)).otherwise(metric)
        value = F.when(starts, F.regexp_extract(
            "message", "^" + prefix + "([0-9]+)", 1)).otherwise(value)
    m = (recs.select("area", "device_id", metric.alias("metric"), value.alias("n_text"))
         .filter(F.col("metric").isNotNull() & (F.col("n_text") != ""))
         .withColumn("n", F.col("n_text").try_cast("long")))
    return (m.groupBy("area", "device_id", "metric")
            .agg(F.count(F.lit(1)).alias("events"), F.sum("n").alias("total"),
                 F.max("n").alias("peak")))


def audit_step_error_summary(spark: SparkSession, root: str) -> DataFrame:
    """Daily log lines, error lines and devices per agent step."""
    recs = _records(spark, root).withColumn("log_date", F.to_date("log_ts"))
    return (recs.groupBy("step", "log_date")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count_if(F.col("message").startswith("ERROR")).alias("errors"),
                 F.countDistinct("area", "device_id").alias("devices")))


def log_message_templates(spark: SparkSession, root: str, share: float = 0.02) -> DataFrame:
    """Kinds of log messages, with their variable parts replaced by ``<*>``.

    A word is constant at its position if at least ``share`` of all messages
    have it there. Any other run of words is a variable part.
    """
    recs = _records(spark, root).withColumn("words", F.split("message", " ", -1))
    least = recs.agg(F.count(F.lit(1)) * share).scalar()
    frequent = (recs.select(F.posexplode("words").alias("at", "word")).groupBy("at", "word")
                .agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= least))
    # At most 1 / share words for each position.
    constant = frequent.agg(F.collect_set(F.struct("at", "word"))).scalar()
    words = F.transform("words", lambda word, at: F.when(
        F.array_contains("constant", F.struct(at.alias("at"), word.alias("word"))), word))
    kept = F.filter("words", lambda word, at: word.isNotNull() | (at == 0)
                    | F.get("words", at - 1).isNotNull())
    return (recs.withColumn("constant", constant).withColumn("words", words)
            .withColumn("template", F.array_join(kept, " ", "<*>"))
            .groupBy("template").agg(
                F.count(F.lit(1)).alias("messages"), F.countDistinct("area", "device_id").alias("devices"),
                F.min("log_ts").alias("first_ts"), F.max("log_ts").alias("last_ts")))


def retained_files(t: Tables) -> DataFrame:
    """Every landed and log file with its time, before the retention rule."""
    landed = (t.landed_lines.groupBy("file_path").agg(F.min("landed_at").alias("file_ts"))
              .withColumn("kind", F.lit("landed")))
    logs = (t.audit_lines.select("file_path").distinct()
            .withColumn("file_ts", F.to_timestamp(log_date()))
            .withColumn("kind", F.lit("log")))
    files = landed.unionByName(logs)
    return files.select("file_path", "kind", area_of("file_path").alias("area"),
                        device_of("file_path").alias("device_id"), "file_ts")


def expire_retained_files(spark: SparkSession, root: str,
                          as_of: dt.datetime = RETENTION_AS_OF) -> DataFrame:
    """Landed and log files split into expired and kept by the three-day retention."""
    return retention(retained_files(Tables(spark, root)), "file_ts", as_of)


def publish_kept(files: DataFrame, snapshot_root: str, snapshot_id: str) -> str:
    """Write the kept set as a new snapshot folder and return its path.

    Each publish goes to its own folder, so a path being read is never
    overwritten; readers switch to the newest snapshot.
    """
    path = f"{snapshot_root.rstrip('/')}/snapshot={snapshot_id}"
    files.filter(~F.col("expired")).write.mode("errorifexists").parquet(path)
    return path


def archive_exchanged_files(spark: SparkSession, root: str) -> DataFrame:
    """Every received file's archive name, date, size and checksum."""
    return file_payloads(Tables(spark, root).landed_lines).drop("content")


def archive_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Archive every received file with repeated content stored once, and restore each to prove it.

    To keep one archive over many runs, use ``ChunkArchive`` with a lasting folder.
    """
    archive = ChunkArchive(spark, new_work_dir(spark, "chunk-archive"))
    archive.add(Tables(spark, root).landed_lines)
    return archive.report()
