"""Jobs over file events: reply matching and reply-wait statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetbridge.operators.commands import FAILED, SUCCEEDED
from fleetbridge.operators.replies import match_replies
from fleetbridge.operators.stats import exact_percentiles
from fleetbridge.operators.turning_points import level_runs
from fleetbridge.sources.tables import Tables

REPLY_COLUMNS = ["event_id", "area", "device_id", "file_name", "sent_at", "appeared_at",
                 "done_at", "state", "wait_seconds"]


def match_reply_events(spark: SparkSession, root: str) -> DataFrame:
    """Every sent request with its reply, completion time and wait."""
    return match_replies(Tables(spark, root).file_events).select(*REPLY_COLUMNS)


def _done(spark: SparkSession, root: str) -> DataFrame:
    return (match_replies(Tables(spark, root).file_events)
            .filter(F.col("state") == "done").select("file_name", "wait_seconds"))


def reply_wait_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Exact median, 95th percentile and maximum reply wait per request file name."""
    pct = exact_percentiles(_done(spark, root), ["file_name"], "wait_seconds",
                            {"p50_wait": 0.5, "p95_wait": 0.95}, count="requests",
                            maximum="max_wait")
    return pct.select("file_name", "requests", "p50_wait", "p95_wait", "max_wait")


def approx_wait_quantiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile wait per file name (rank error 1/accuracy)."""
    q = F.percentile_approx("wait_seconds", [0.5, 0.95], accuracy)
    return (_done(spark, root).groupBy("file_name")
            .agg(F.count(F.lit(1)).alias("requests"), q.alias("q"))
            .select("file_name", "requests", F.col("q")[0].alias("p50_est"),
                    F.col("q")[1].alias("p95_est")))


def daily_waits(events: DataFrame) -> DataFrame:
    """Median reply wait per device and day on which requests were sent.

    A device answers one request after another, so a day's waits are few.
    """
    return (match_replies(events).filter("state = 'done'")
            .groupBy("area", "device_id", F.to_date("sent_at").alias("day"))
            .agg(F.median("wait_seconds").alias("value")))


def daily_failures(commands: DataFrame) -> DataFrame:
    """Share of failed commands per device and day on which commands were settled."""
    settled = commands.filter(F.col("status").isin(SUCCEEDED, FAILED) & F.col("settled_at").isNotNull())
    return (settled.groupBy("area", "device_id", F.to_date("settled_at").alias("day"))
            .agg(F.avg((F.col("status") == FAILED).cast("double")).alias("value")))


def device_turning_points(spark: SparkSession, root: str) -> DataFrame:
    """Runs of days on which a device's reply waits or command failures kept one level.

    A device with more than one run of a metric changed lastingly on the first
    day of each later run.
    """
    t = Tables(spark, root)
    points = (daily_waits(t.file_events).withColumn("metric", F.lit("wait"))
              .unionByName(daily_failures(t.commands).withColumn("metric", F.lit("failure"))))
    return level_runs(points, ["area", "device_id", "metric"])
