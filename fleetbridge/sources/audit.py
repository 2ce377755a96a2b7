"""Agent log files: ``logs/<area>/<device_id>/<16 hex>/<yyyyMMdd>.txt``.

A record line is ``HH:mm:ss^area^device^step^message``; the date is only in
the file name and the message may itself hold ``^``. Lines that are not
records continue the message of the nearest earlier record of the file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetbridge.functions import base_name
from fleetbridge.sources.landed import distinct_lines

TIME_PATTERN = r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$"

EVENT_COLUMNS = ["file_path", "line_no", "log_ts", "area", "device_id", "step", "message",
                 "is_continuation"]


def log_date(path="file_path") -> F.Column:
    """The yyyyMMdd date that names a log file; null when not a valid date."""
    name = base_name(path)
    d = F.substring(name, 1, 8)
    return F.when(d.rlike("^[0-9]{8}$"), F.try_to_date(d, "yyyyMMdd"))


def record_fields(lines: DataFrame) -> DataFrame:
    """Parse each line on its own: record flag and, for records, time and fields.

    Needs no other line, so it also runs on an unordered stream of lines.
    """
    parts = F.split(F.col("line"), r"\^", 5)
    is_record = (F.size(parts) == 5) & F.get(parts, 0).rlike(TIME_PATTERN)
    t = F.get(parts, 0)
    seconds = (F.substring(t, 1, 2).cast("long") * 3600 + F.substring(t, 4, 2).cast("long") * 60
               + F.substring(t, 7, 2).cast("long"))
    ts = F.timestamp_seconds(F.unix_date(log_date()).cast("long") * 86400 + seconds)
    rec = F.when(is_record, F.struct(ts.alias("log_ts"), F.get(parts, 1).alias("area"),
                                     F.get(parts, 2).alias("device_id"),
                                     F.get(parts, 3).alias("step")))
    return lines.select("file_path", "line_no", "line",
                        F.coalesce(is_record, F.lit(False)).alias("is_record"),
                        rec.alias("rec"),
                        F.when(is_record, F.get(parts, 4)).alias("record_message"))


def audit_events(lines: DataFrame) -> DataFrame:
    """One event row per log line, continuation lines attached to their record."""
    df = record_fields(distinct_lines(lines))
    w = (Window.partitionBy("file_path").orderBy("line_no")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    df = df.withColumn("owner", F.last("rec", ignorenulls=True).over(w))
    return df.select(
        "file_path", "line_no",
        F.col("owner.log_ts").alias("log_ts"), F.col("owner.area").alias("area"),
        F.col("owner.device_id").alias("device_id"), F.col("owner.step").alias("step"),
        F.when(F.col("is_record"), F.col("record_message")).otherwise(F.col("line"))
        .alias("message"),
        (~F.col("is_record")).alias("is_continuation"))
