"""Landed device files as lines.

A landed file is a set of ``(file_path, line_no, line, landed_at)`` rows, one per
line. Paths are ``inbox/<area>/<device_id>/<yyyyMMddHHmmss>_<16 hex>_<name>``;
a ``.tmp`` suffix marks a partial upload, which is never read.

The same landed line may be registered twice as identical rows; every reader
keeps one row per ``(file_path, line_no)``. All per-file logic (duplicate
removal, whole-file rejection, occurrence numbers) runs in windows partitioned
by ``file_path``, so a single hash exchange on the path serves all of it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetbridge.functions import area_of, device_of

LANDED_COLUMNS = ["file_path", "line_no", "line", "landed_at"]
DEVICE_LINES_SCHEMA = (
    "file_path string, line_no int, line string, landed_at timestamp, area string, device_id string")
# What the names of actuals files end with, per format.
ACTUALS_SUFFIXES = {"fixed": "_LCU0301.TXT", "csv": "_RFD100.csv"}


def files_named(lines: DataFrame, suffix: str) -> DataFrame:
    """Lines of landed files whose name ends with ``suffix`` (never ``.tmp``)."""
    path = F.col("file_path")
    return lines.filter(path.endswith(suffix) & ~path.endswith(".tmp"))


def actuals_lines(lines: DataFrame) -> DataFrame:
    """Lines of landed actuals files of all formats."""
    path = F.col("file_path")
    return lines.filter(reduce(Column.__or__, map(path.endswith, ACTUALS_SUFFIXES.values())))


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per ``(file_path, line_no)``; copies are identical rows.

    Uses a window over the file rather than ``dropDuplicates`` so the hash
    exchange on ``file_path`` is shared with the per-file windows that follow.
    """
    by_line = Window.partitionBy("file_path").orderBy("line_no")
    return (lines
            .withColumn("_prev_line_no", F.lag("line_no").over(by_line))
            .filter(F.col("_prev_line_no").isNull()
                    | (F.col("_prev_line_no") != F.col("line_no")))
            .drop("_prev_line_no"))


def with_device(df: DataFrame, path_col: str = "file_path") -> DataFrame:
    """Add ``area`` and ``device_id`` from the landing path."""
    return df.withColumns({"area": area_of(path_col), "device_id": device_of(path_col)})


def occurrence(df: DataFrame, text_col: str) -> DataFrame:
    """Number equal texts within each file by line order (1, 2, ...).

    A re-collected line is recognised by its text together with this number,
    so two equal lines inside one file stay two lines.
    """
    w = Window.partitionBy("file_path", text_col).orderBy("line_no")
    return df.withColumn("occurrence", F.row_number().over(w))


def read_landed_files(spark: SparkSession, paths, landed_at=None) -> DataFrame:
    """Read device files from folders into the landed-lines shape.

    Lines are split on LF only, so a CR stays part of its line. Line numbers
    are exact across input splits: a file's splits are ordered by their start
    offset and rows within a split keep file order. ``landed_at`` defaults to
    the file's modification time.
    """
    if isinstance(paths, str):
        paths = [paths]
    raw = (spark.read.option("lineSep", "\n")
           .option("recursiveFileLookup", "true")
           .text(paths)
           .filter(~F.col("_metadata.file_path").endswith(".tmp"))
           .select("value",
                   F.col("_metadata.file_path").alias("uri"),
                   F.col("_metadata.file_block_start").alias("block_start"),
                   F.col("_metadata.file_modification_time").alias("mtime"),
                   F.monotonically_increasing_id().alias("row_id")))
    w = Window.partitionBy("uri").orderBy("block_start", "row_id")
    out = raw.select(
        F.col("uri").alias("file_path"),
        F.row_number().over(w).cast("int").alias("line_no"),
        F.col("value").alias("line"),
        (landed_at if landed_at is not None else F.col("mtime")).alias("landed_at"),
    )
    return out
