"""Payload archive and retention of landed and log files.

Every received file is kept verbatim under ``<yyyyMMddHHmmss><name>`` with its
size and SHA-256, in a table partitioned by archive date. Logs and archives
older than the retention period expire; a file exactly at the limit expires.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetbridge.functions import area_of, base_name, device_of
from fleetbridge.sources.landed import distinct_lines

RETENTION_DAYS = 3


def file_payloads(lines: DataFrame) -> DataFrame:
    """One row per landed file (never ``.tmp``) with its raw content.

    Content is the file's lines in order, each followed by LF, as UTF-8 bytes.
    The lines of one file are gathered in one task; a file is the unit a
    device uploads, so its size is bounded by the upload, not by the fleet.
    """
    df = distinct_lines(lines.filter(~F.col("file_path").endswith(".tmp")))
    files = df.groupBy("file_path").agg(
        F.array_sort(F.collect_list(F.struct("line_no", "line"))).alias("lines"),
        F.min("landed_at").alias("landed_at"))
    text = F.concat(F.array_join(F.transform("lines", lambda x: x["line"]), "\n"), F.lit("\n"))
    content = F.encode(text, "UTF-8")
    name = F.get(F.split(base_name("file_path"), "_", 3), 2)
    return files.select(
        "file_path", area_of("file_path").alias("area"), device_of("file_path").alias("device_id"),
        F.lit("received").alias("direction"), name.alias("name"),
        F.concat(F.date_format("landed_at", "yyyyMMddHHmmss"), name).alias("archive_name"),
        F.to_date("landed_at").alias("archive_date"),
        F.size("lines").cast("long").alias("line_count"),
        F.octet_length(content).cast("long").alias("size_bytes"),
        F.sha2(content, 256).alias("sha256"),
        content.alias("content"))


def append_archive(payloads: DataFrame, archive_path: str, existing: DataFrame | None) -> DataFrame:
    """Rows to add to the archive: files not archived before, by path and checksum.

    Writing them with ``partitionBy('archive_date')`` in append mode makes a
    replay of the same files add nothing.
    """
    new = payloads
    if existing is not None:
        new = payloads.join(existing.select("file_path", "sha256"), ["file_path", "sha256"],
                            "left_anti")
    new.write.mode("append").partitionBy("archive_date").parquet(archive_path)
    return new


def retention(files: DataFrame, ts_col: str, as_of: dt.datetime,
              days: int = RETENTION_DAYS) -> DataFrame:
    """Flag files whose time is at or before ``as_of`` minus ``days`` as expired."""
    limit = as_of - dt.timedelta(days=days)
    return files.withColumn("expired", F.col(ts_col) <= F.lit(limit))


def archive_received_files(spark, paths, direction: str = "received") -> DataFrame:
    """Raw files from landing folders as archive rows (``binaryFile`` source).

    Paths are ``.../<area>/<device_id>/<name>``; partial uploads (``.tmp``)
    are skipped. Each file keeps its bytes, size and SHA-256, named
    ``<yyyyMMddHHmmss of its modification time><name>``, with the UTC date for
    partitioning. Write with :func:`append_archive`.
    """
    raw = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
           .load(paths).filter(~F.col("path").endswith(".tmp")))
    parts = F.split(F.col("path"), "/")
    name = F.element_at(parts, -1)
    return raw.select(
        F.col("path").alias("file_path"), F.try_element_at(parts, F.lit(-3)).alias("area"),
        F.try_element_at(parts, F.lit(-2)).alias("device_id"),
        F.lit(direction).alias("direction"),
        name.alias("name"),
        F.concat(F.date_format("modificationTime", "yyyyMMddHHmmss"), name).alias("archive_name"),
        F.to_date("modificationTime").alias("archive_date"),
        F.lit(None).cast("long").alias("line_count"),
        F.col("length").alias("size_bytes"), F.sha2("content", 256).alias("sha256"),
        F.col("content"))
