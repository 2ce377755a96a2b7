"""An archive that stores content once, however often devices send it.

Files are cut where the content itself says so: after each line whose SHA-256
begins with '0', about every 16 lines. So a file that repeats most of an
earlier one has mostly the same chunks, also behind inserted or removed lines.
The archive has two tables under its folder: ``chunks`` holds each different
chunk once, ``files`` the ordered chunk checksums of every file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetbridge.session import saved
from fleetbridge.sources.landed import distinct_lines
from fleetbridge.streaming.changelog import ChangelogTable

CHUNK_END = "0"  # what the checksum of a chunk's last line begins with


def file_chunks(lines: DataFrame) -> DataFrame:
    """The chunks of each landed file (never ``.tmp``), in order of ``place``."""
    in_file = Window.partitionBy("file_path")
    before = in_file.orderBy("line_no").rowsBetween(Window.unboundedPreceding, -1)
    ends = F.sha2(F.encode("line", "UTF-8"), 256).startswith(CHUNK_END)
    placed = (distinct_lines(lines.filter(~F.col("file_path").endswith(".tmp")))
              .withColumn("place", F.coalesce(F.count_if(ends).over(before), F.lit(0)))
              .withColumn("landed_at", F.min("landed_at").over(in_file)))
    chunks = placed.groupBy("file_path", "landed_at", "place").agg(
        F.array_sort(F.collect_list(F.struct("line_no", "line"))).alias("lines"))
    text = F.concat(F.array_join("lines.line", "\n"), F.lit("\n"))
    return chunks.select("file_path", "landed_at", "place", F.sha2(F.encode(text, "UTF-8"), 256).alias("chunk"),
                         F.octet_length(text).cast("long").alias("bytes"), text.alias("text"))


class ChunkArchive:
    """The archive under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.chunks = ChangelogTable(spark, f"{root}/chunks")
        self.files = ChangelogTable(spark, f"{root}/files")

    def add(self, lines: DataFrame) -> None:
        """Archive landed files; those archived before add nothing.

        Chunks are written before the files that need them, so a run that
        stopped in between is completed by running it again.
        """
        cut = saved(file_chunks(lines), "file-chunks")
        first = F.min(F.struct("landed_at", "file_path", "place"))
        chunks = (cut.groupBy("chunk", "bytes").agg(first.alias("first"), F.any_value("text").alias("text"))
                  .select("chunk", "bytes", F.col("first.file_path").alias("first_file"), "text"))
        files = cut.groupBy("file_path").agg(
            F.array_sort(F.collect_list(F.struct("place", "chunk"))).alias("all"),
            F.sum("bytes").alias("size_bytes")).select("file_path", "size_bytes", F.col("all.chunk").alias("chunks"))
        self._add_new(self.chunks, chunks, ["chunk"])
        self._add_new(self.files, files, ["file_path", "chunks"])

    @staticmethod
    def _add_new(table: ChangelogTable, rows: DataFrame, key: list[str]) -> None:
        if table.exists():
            rows = rows.join(table.read().select(*key), key, "left_anti")
        table.write(rows, table.next_batch())

    def restore(self) -> DataFrame:
        """Every archived file put together from its chunks: ``file_path``, ``chunks`` and ``text``."""
        wanted = self.files.read().select("file_path", "chunks", F.posexplode("chunks").alias("place", "chunk"))
        parts = wanted.join(self.chunks.read().select("chunk", "text"), "chunk")
        return (parts.groupBy("file_path", "chunks")
                .agg(F.array_sort(F.collect_list(F.struct("place", "text"))).alias("parts"))
                .select("file_path", "chunks", F.array_join("parts.text", "").alias("text")))

    def report(self) -> DataFrame:
        """Per file: its chunks, those that it was the first to bring, and the checksum of the restored file."""
        new = self.chunks.read().groupBy(F.col("first_file").alias("file_path")).agg(
            F.count(F.lit(1)).alias("new_chunks"), F.sum("bytes").alias("new_bytes"))
        restored = self.restore().select("file_path", F.octet_length("text").cast("long").alias("size_bytes"),
                                         F.size("chunks").cast("long").alias("chunks"),
                                         F.sha2(F.encode("text", "UTF-8"), 256).alias("restored_sha256"))
        none = F.lit(0).cast("long")
        return restored.join(new, "file_path", "left").select(
            "file_path", "size_bytes", "chunks", F.coalesce("new_chunks", none).alias("new_chunks"),
            F.coalesce("new_bytes", none).alias("new_bytes"), "restored_sha256")
