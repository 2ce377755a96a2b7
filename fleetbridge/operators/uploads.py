"""Successive uploads of a device, and what each repeats of the one before it."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetbridge.operators.asof import next_in_group
from fleetbridge.session import ship_package
from fleetbridge.sources.landed import ACTUALS_SUFFIXES, actuals_lines, with_device


def longest_start(upload: list[int], before: list[int]) -> tuple[int, int]:
    """How many of the first items of ``upload`` stand together in ``before``, and where they begin.

    The longest such start counts, at its earliest place (from 1; 0 if there
    is none). Both lists are read once: when an item differs, the search goes
    on with the longest start that the items just matched end with.
    """
    shorter, k = [0] * len(upload), 0
    for at in range(1, len(upload)):
        while k and upload[at] != upload[k]:
            k = shorter[k - 1]
        k += upload[at] == upload[k]
        shorter[at] = k
    best, begin, k = 0, 0, 0
    for at, item in enumerate(before):
        while k and (k == len(upload) or item != upload[k]):
            k = shorter[k - 1]
        k += bool(upload) and item == upload[k]
        if k > best:
            best, begin = k, at - k + 2
    return best, begin


def upload_lines(lines: DataFrame) -> DataFrame:
    """One row per actuals upload with checksums of its lines in order.

    Carriage returns, empty lines and the header of CSV files don't count. An
    upload's lines are gathered in one task; its size is bounded by what a
    device holds, not by the fleet.
    """
    text = F.regexp_replace("line", "\r", "")
    csv = F.col("file_path").endswith(ACTUALS_SUFFIXES["csv"])
    counts = (text != "") & ~(csv & (F.col("line_no") == 1))
    # Copies of a line are equal, so a set holds it once.
    files = actuals_lines(lines).groupBy("file_path").agg(
        F.min("landed_at").alias("landed_at"),
        F.array_sort(F.collect_set(F.when(counts, F.struct("line_no", F.xxhash64(text).alias("line"))))).alias("all"))
    return with_device(files).select("file_path", "area", "device_id", csv.alias("csv"), "landed_at",
                                     F.col("all.line").alias("content"))


def overlaps(lines: DataFrame) -> DataFrame:
    """What each upload repeats of the device's upload of the same format before it."""
    ship_package(lines.sparkSession)

    @F.pandas_udf("repeated long, from_line long")
    def repeated(upload: pd.Series, before: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([longest_start(a.tolist(), [] if b is None else b.tolist())
                             for a, b in zip(upload, before, strict=True)], columns=["repeated", "from_line"])

    uploads = upload_lines(lines)
    group = ["area", "device_id", "csv"]
    order = (next_in_group(uploads.drop("content"), group, "landed_at", ["file_path"], ["file_path"])
             .filter("next_file_path is not null")
             .select(F.col("next_file_path").alias("file_path"), F.col("file_path").alias("previous_path")))
    before = uploads.select(F.col("file_path").alias("previous_path"), F.col("content").alias("before"))
    found = (uploads.join(order, "file_path", "left").join(before, "previous_path", "left")
             .withColumn("found", repeated("content", "before")))
    size = F.size("content").cast("long")
    return found.select("file_path", "area", "device_id", "previous_path", size.alias("lines"), "found.repeated",
                        (size - F.col("found.repeated")).alias("added"),
                        F.nullif("found.from_line", F.lit(0).cast("long")).alias("from_line"))
