"""Batch intervals and attributing production lines to the open batch.

A batch opens and closes on a device. An open lasts until the device's next
event (open or close, any batch); the last open of a device has no end and is
the current batch. Events may arrive out of order and about one percent twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetbridge.operators.asof import next_in_group

DEVICE_KEY = ["area", "device_id"]


def batch_intervals(batch_events: DataFrame) -> DataFrame:
    """One row per 'open' event: start, end (next event of the device) and closed flag.

    The next event is found per (device, day) and across days from a daily
    summary, so a device with many events is spread over its days.
    """
    events = (batch_events.dropDuplicates(["event_id"])
              .select("event_id", "area", "device_id", "order_no", "action", "ts"))
    nxt = next_in_group(events, DEVICE_KEY, "ts", ["event_id"], ["ts", "action", "order_no"])
    nxt = nxt.withColumnsRenamed({"next_ts": "end_ts", "next_action": "next_action",
                                  "next_order_no": "next_order_no"})
    return (nxt.filter(F.col("action") == "open")
            .select("event_id", "area", "device_id", "order_no",
                    F.col("ts").alias("start_ts"), "end_ts",
                    F.coalesce((F.col("next_action") == "close")
                               & (F.col("next_order_no") == F.col("order_no")),
                               F.lit(False)).alias("closed")))


def attribute_to_batches(lines: DataFrame, intervals: DataFrame, time_col: str) -> DataFrame:
    """Pair each line with the interval of its device holding ``time_col``.

    Intervals of one device never overlap. Closed intervals are cut into the
    UTC days they cover so that the match is an equi-join on (device, day)
    followed by a range check: a busy device is spread over its days instead
    of meeting every one of its intervals. The open-ended interval (at most
    one per device) is joined on the device alone. Returns the matched lines
    with ``order_no`` of the interval; unmatched lines are not returned.
    """
    closed = (intervals.filter(F.col("end_ts").isNotNull())
              .withColumn("day", F.explode(F.sequence(F.to_date("start_ts"),
                                                      F.to_date("end_ts"))))
              .select(*DEVICE_KEY, "day", "start_ts", "end_ts",
                      F.col("order_no").alias("batch_order_no")))
    open_ended = (intervals.filter(F.col("end_ts").isNull())
                  .select(*DEVICE_KEY, "start_ts", F.col("order_no").alias("batch_order_no")))
    t = F.col(time_col)
    with_day = lines.withColumn("day", F.to_date(time_col))
    by_day = (with_day.join(closed, DEVICE_KEY + ["day"], "inner")
              .filter((F.col("start_ts") <= t) & (t < F.col("end_ts")))
              .drop("day", "start_ts", "end_ts"))
    by_open = (lines.join(open_ended, DEVICE_KEY, "inner")
               .filter(F.col("start_ts") <= t)
               .drop("start_ts"))
    return by_day.unionByName(by_open)


def busy_devices(intervals: DataFrame, until) -> DataFrame:
    """Per area and day: the most devices on a batch at once, when that was first, and their busy time.

    Intervals without an end last until ``until``. They are cut at midnight,
    so each area and day is counted on its own: along the borders of its
    intervals a running sum tells how many are open.
    """
    end = F.coalesce("end_ts", until)
    days = F.sequence(F.to_date("start_ts"), F.to_date(end - F.expr("interval 1 microsecond")))
    midnight = F.col("day").cast("timestamp")
    parts = (intervals.filter(F.col("start_ts") < end).select("area", "start_ts", end.alias("end_ts"),
                                                              F.explode(days).alias("day"))
             .select("area", "day", F.greatest("start_ts", midnight).alias("start_ts"),
                     F.least("end_ts", midnight + F.expr("interval 1 day")).alias("end_ts")))
    borders = (parts.select("area", "day", F.explode(F.array(
        F.struct(F.col("start_ts").alias("ts"), F.lit(1).alias("change")),
        F.struct(F.col("end_ts").alias("ts"), F.lit(-1).alias("change")))).alias("border"))
        .groupBy("area", "day", "border.ts").agg(
            F.sum("border.change").alias("change"),
            # Each part adds its end and takes off its start.
            F.sum(-F.col("border.change") * F.unix_micros("border.ts")).alias("micros")))
    along = Window.partitionBy("area", "day").orderBy("ts")
    busy = borders.withColumn("busy", F.sum("change").over(along))
    return busy.groupBy("area", "day").agg(
        F.max("busy").alias("peak"), F.max_by("ts", F.struct("busy", -F.unix_micros("ts"))).alias("peak_at"),
        (F.sum("micros") / 1e6).alias("busy_seconds"))
