"""A streaming source of text files that are still being written.

Spark's own file streams read each file once. This source remembers a byte
offset per file: each batch reads what was appended since the last one. A line
belongs to the batch in whose range its line feed lies, so offsets may fall
anywhere, also within a line or a character, and an unfinished last line waits
for the next batch. Long ranges are cut and read by several tasks by the same
rule. The stream's progress holds one number per file.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.types import StructType

from fleetbridge.session import ship_package

TASK_BYTES = 32 << 20
LOOK_BACK = 1 << 16
SCHEMA = "file_path string, ends_at long, line binary"
ARROW_SCHEMA = pa.schema([("file_path", pa.string()), ("ends_at", pa.int64()), ("line", pa.binary())])


class Ranges(InputPartition):
    """Byte ranges (path, from, to) for one task."""

    def __init__(self, ranges: list[tuple[str, int, int]]):
        self.ranges = ranges


def lines_ending_in(file: pa.NativeFile, start: int, end: int) -> Iterator[tuple[int, bytes]]:
    """The lines whose line feed lies in the bytes from ``start`` to ``end``, and where each ends."""
    begin, head = start, b""
    while begin and b"\n" not in head:
        step = min(begin, LOOK_BACK)
        file.seek(begin - step)
        head, begin = file.read(step) + head, begin - step
    head = head[head.rfind(b"\n") + 1:]
    file.seek(start)
    at = start - len(head)
    for line in (head + file.read(end - start)).split(b"\n")[:-1]:
        at += len(line) + 1
        yield at, line


class GrowingFilesReader(DataSourceStreamReader):
    def __init__(self, path: str):
        self.path = path

    def _store(self) -> tuple[fs.FileSystem, str]:
        return fs.FileSystem.from_uri(self.path) if "://" in self.path or self.path.startswith("file:") else (
            fs.LocalFileSystem(), self.path.rstrip("/"))

    def initialOffset(self) -> dict[str, int]:
        return {}

    def latestOffset(self) -> dict[str, int]:
        store, root = self._store()
        found = store.get_file_info(fs.FileSelector(root, recursive=True))
        return {item.path[len(root) + 1:]: item.size for item in found
                if item.type == fs.FileType.File and item.base_name[0] not in "._"}

    def partitions(self, start: dict[str, int], end: dict[str, int]) -> list[Ranges]:
        tasks, size = [[]], 0
        for path, last in sorted(end.items()):
            for begin in range(start.get(path, 0), last, TASK_BYTES):
                stop = min(begin + TASK_BYTES, last)
                if size + stop - begin > TASK_BYTES and tasks[-1]:
                    tasks.append([])
                    size = 0
                tasks[-1].append((path, begin, stop))
                size += stop - begin
        return [Ranges(ranges) for ranges in tasks if ranges]

    def read(self, partition: Ranges) -> Iterator[pa.RecordBatch]:
        store, root = self._store()
        for path, start, end in partition.ranges:
            with store.open_input_file(f"{root}/{path}") as file:
                found = list(lines_ending_in(file, start, end))
            if found:
                ends, lines = zip(*found, strict=True)
                yield pa.RecordBatch.from_arrays([pa.array([path] * len(found)), pa.array(ends, pa.int64()),
                                                  pa.array(lines, pa.binary())], schema=ARROW_SCHEMA)


class GrowingFiles(DataSource):
    """``spark.readStream.format("growing_files")`` with the option ``path``, a folder."""

    @classmethod
    def name(cls) -> str:
        return "growing_files"

    def schema(self) -> str:
        return SCHEMA

    def streamReader(self, schema: StructType) -> GrowingFilesReader:
        return GrowingFilesReader(self.options["path"])


def read_growing_files(spark: SparkSession, folder: str) -> DataFrame:
    """A stream of the lines appended to files below ``folder``.

    Columns: ``file_path`` (below the folder), ``ends_at`` (the byte after the
    line's line feed) and ``line``. Files may only grow; hidden files and those
    beginning with ``_`` are ignored.
    """
    ship_package(spark)
    spark.dataSource.register(GrowingFiles)
    return spark.readStream.format("growing_files").option("path", folder).load().withColumn(
        "line", F.col("line").cast("string"))

