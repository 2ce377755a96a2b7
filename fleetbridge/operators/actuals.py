"""Loading production actuals: batch stamping, re-collect removal and totals.

A device may upload the same production twice (a forced full collect resends
old lines, and the serial field is always zero), so a loaded line is
identified by its device, batch, text and its occurrence number among equal
texts of its file. Only the first copy of an identity is kept: the copy from
the earliest landed file, then the smaller path.

The identity window hashes on the line text, so one very busy device is
spread over all tasks; totals are ordinary partial aggregations.
"""

from __future__ import annotations

from functools import reduce
from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetbridge.operators.registry import current_batch
from fleetbridge.session import saved
from fleetbridge.sources.fixed_width import damaged_files, decode_fixed_width, record_fields, record_lines
from fleetbridge.sources.landed import distinct_lines, occurrence, with_device
from fleetbridge.sources.positional_csv import (
    MAX_FIELDS,
    data_lines,
    decode_positional_csv,
    split_fields,
    typed_views,
)

# Columns of a consolidated actuals line, shared by both file formats.
ACTUALS_COLUMNS = (
    "file_path", "line_no", "area", "device_id", "order_no", "landed_at", "format",
    "product_id", "store_id", "shift_no", "machine_no", "process_date", "expiry_date",
    "unit_price", "actual_qty", "actual_weight", "actual_amount", "pricing_mode",
    "label_start", "text", "occurrence",
)

# Types of those columns, for tables that keep them.
ACTUALS_SCHEMA = (
    "file_path string, line_no int, area string, device_id string, order_no string, landed_at timestamp, "
    "format string, product_id string, store_id string, shift_no string, machine_no string, process_date date, "
    "expiry_date date, unit_price long, actual_qty long, actual_weight long, actual_amount long, "
    "pricing_mode string, label_start string, text string, occurrence int")
QUARANTINE_SCHEMA = (
    "file_path string, line_no int, area string, device_id string, reject_reason string, text string")

IDENTITY = ("format", "area", "device_id", "order_no", "text", "occurrence")
# A task that consolidates lines sorts about so many; they take 200 to 300 MB.
LINES_PER_TASK = 250_000


def stamp_batch(decoded: DataFrame, workspace: DataFrame) -> DataFrame:
    """Give each line its device's current batch ('' when unknown)."""
    return current_batch(decoded, workspace)


def accepted_fixed_width(lines: DataFrame, workspace: DataFrame) -> DataFrame:
    """Fixed-width lines of files that are not rejected, stamped with their batch."""
    df = decode_fixed_width(lines).filter(F.col("reject_reason").isNull())
    df = occurrence(df, "text")
    df = stamp_batch(df, workspace).withColumn("format", F.lit("fixed"))
    return df.select(*ACTUALS_COLUMNS)


def accepted_csv(lines: DataFrame, workspace: DataFrame) -> DataFrame:
    """CSV actuals rows without a reject reason, stamped with their batch."""
    df = decode_positional_csv(lines)
    df = occurrence(df, "text").filter(F.col("reject_reason").isNull())
    df = (stamp_batch(df, workspace)
          .withColumns({"format": F.lit("csv"),
                        "machine_no": F.lit(None).cast("string"),
                        "expiry_date": F.lit(None).cast("date")}))
    return df.select(*ACTUALS_COLUMNS)


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Lines of rejected files and rejected rows of both formats, with their reason."""
    # They are few, so they are found before copies are removed, which shuffles them.
    damaged = saved(damaged_files(lines), "damaged-files")
    short = record_lines(lines).join(damaged, "file_path", "left_semi").withColumn("reject_reason", F.lit("short_line"))
    long = (data_lines(lines).filter(F.size(split_fields(F.col("text"))) > MAX_FIELDS)
            .withColumn("reject_reason", F.lit("too_many_fields")))
    columns = ["file_path", "line_no", "reject_reason", "text"]
    found = short.select(*columns).unionByName(long.select(*columns)).repartitionByRange("file_path")
    rejected = with_device(distinct_lines(found))
    return rejected.select("file_path", "line_no", "area", "device_id", "reject_reason", "text")


def with_line_key(accepted: DataFrame) -> DataFrame:
    """Add ``line_key``, a number that finds lines which may be copies: they have the same one, and few others do."""
    return accepted.withColumn("line_key", F.xxhash64(*IDENTITY))


def drop_recollected(accepted: DataFrame, identity=IDENTITY) -> DataFrame:
    """Keep the first copy of each line identity (earliest landed file)."""
    # Copies are few. Asking for a line before this one, not for a rank of 1, saves sorting all lines before the shuffle.
    earlier = F.lag("file_path").over(Window.partitionBy(*identity).orderBy("landed_at", "file_path"))
    return accepted.withColumn("_earlier", earlier).filter(F.col("_earlier").isNull()).drop("_earlier")


def with_fields(rows: DataFrame) -> DataFrame:
    """Add the decoded fields of accepted lines, given their ``format`` and ``text``."""
    fixed, csv, missing = record_fields(), typed_views(F.col("values")), F.lit(None)
    fields = {name: F.when(F.col("format") == "fixed", fixed.get(name, missing)).otherwise(csv.get(name, missing))
              for name in ACTUALS_COLUMNS if name in fixed or name in csv}
    return (rows.withColumn("values", F.when(F.col("format") == "csv", split_fields(F.col("text"))))
            .withColumns(fields).drop("values"))


def first_copies(accepted: DataFrame) -> DataFrame:
    """Like ``drop_recollected``, for many lines: only texts are shuffled, and each device's lines stay together."""
    lines = accepted.select("file_path", "line_no", "landed_at", *IDENTITY).repartitionByRange("area", "device_id", "text")
    return with_fields(drop_recollected(lines)).select(*ACTUALS_COLUMNS)


def consolidated_actuals(lines: DataFrame, workspace: DataFrame,
                         formats=("fixed", "csv")) -> DataFrame:
    """All kept actuals lines of the chosen formats with decoded fields.

    Equal texts of a device meet in one shuffle, where they are numbered within
    their files and all but the first copies are dropped. Fields are decoded
    of the lines that are kept, so that only the text itself is shuffled and sorted.
    """
    columns = ["format", "file_path", "line_no", "landed_at", "text"]
    parts = []
    if "fixed" in formats:
        # Files with a short line are few, so their names are found first and every task can have them.
        damaged = saved(damaged_files(lines), "damaged-files")
        parts.append(record_lines(lines).join(damaged, "file_path", "left_anti").withColumn("format", F.lit("fixed")))
    if "csv" in formats:
        parts.append(data_lines(lines).filter(F.size(split_fields(F.col("text"))) <= MAX_FIELDS)
                     .withColumn("format", F.lit("csv")))
    uploaded = with_device(reduce(DataFrame.unionByName, [part.select(*columns) for part in parts]))
    same_text = ["format", "area", "device_id", "text"]
    # A line that is registered twice gets the same number twice, so it is one more copy.
    in_file = Window.partitionBy(*same_text, "file_path").orderBy("line_no")
    # The number of tasks grows with the lines, so that none sorts more when there are more. Joined by their size as
    # compressed text, a few tasks would sort most of them.
    tasks = max(int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions")), ceil(lines.count() / LINES_PER_TASK))
    numbered = uploaded.repartition(tasks, *same_text).withColumn("occurrence", F.dense_rank().over(in_file))
    kept = drop_recollected(numbered, [*same_text, "occurrence"])
    return stamp_batch(with_fields(kept), workspace).select(*ACTUALS_COLUMNS)


def control_totals(kept: DataFrame) -> DataFrame:
    """Records, packs, weight and amount per device, batch and product."""
    return (kept.groupBy("area", "device_id", "order_no", "product_id")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.coalesce(F.sum("actual_qty"), F.lit(0)).cast("long").alias("packs"),
                 F.coalesce(F.sum("actual_weight"), F.lit(0)).cast("long").alias("weight"),
                 F.coalesce(F.sum("actual_amount"), F.lit(0)).cast("long").alias("amount")))
