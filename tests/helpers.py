"""Builders for small hand-made inputs (all values are made up for the tests)."""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import types as T

from fleetbridge.sources.fixed_width import ACTUALS_LAYOUT

UTC = dt.timezone.utc

LANDED_SCHEMA = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
    T.StructField("landed_at", T.TimestampType()),
])


def ts(day: int, hour: int = 0, minute: int = 0, second: int = 0) -> dt.datetime:
    return dt.datetime(2024, 1, day, hour, minute, second, tzinfo=UTC)


def fw_line(**fields) -> str:
    """A 128-character fixed-width actuals line; unnamed fields are zeros."""
    chars = ["0"] * 128
    by_name = {f.name: f for f in ACTUALS_LAYOUT}
    defaults = {"opening": "   ", "process_date": "240105", "expiry_date": "240108",
                "label_start": "101500", "label_end": "101530", "system_type": "5"}
    for name, value in {**defaults, **fields}.items():
        f = by_name[name]
        text = str(value)
        if f.kind == "long" and text.strip().isdigit():
            text = text.rjust(f.width, "0")
        text = text.ljust(f.width)[: f.width]
        chars[f.offset:f.offset + f.width] = list(text)
    return "".join(chars)


def landed(spark, rows):
    """Landed lines from (file_path, [lines], landed_at) tuples; line_no from 1."""
    out = []
    for path, lines, at in rows:
        for i, line in enumerate(lines, 1):
            out.append((path, i, line, at))
    return spark.createDataFrame(out, LANDED_SCHEMA)


def workspace(spark, rows):
    schema = T.StructType([
        T.StructField("ws_id", T.LongType()), T.StructField("area", T.StringType()),
        T.StructField("device_id", T.StringType()), T.StructField("order_no", T.StringType()),
        T.StructField("updated_at", T.TimestampType())])
    return spark.createDataFrame(rows, schema)


def shuffle_files(spark) -> set[str]:
    files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    return {name for name in files.mkString("\n").split("\n") if "shuffle_" in name}


def shuffle_files_left(spark, before: set[str], seconds: int = 20) -> set[str]:
    """Shuffle files that are new since ``before`` and stay; Spark removes them in the background."""
    until = time.monotonic() + seconds
    while shuffle_files(spark) - before and time.monotonic() < until:
        time.sleep(0.1)
    return shuffle_files(spark) - before
