"""Exactly-once micro-batch output: an append-only changelog keyed by batch id.

``foreachBatch`` may run a batch again after a failure, before the stream
commits it. Each batch is written to a fresh temporary folder and renamed to
``batch_id=<n>`` with the Hadoop FileSystem (atomic per folder); a batch
whose folder already exists is skipped. Readers take, per key, the row of the
latest batch, so update-mode aggregates become a table updated in place per
key without rewriting it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetbridge.session import shuffles_removed


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p, jvm


class ChangelogTable:
    """Per-batch folders under ``path``; ``current()`` resolves the latest row per key.

    If ``valid`` is given, readers only see the batches in it.
    """

    def __init__(self, spark: SparkSession, path: str, key: list[str] | None = None,
                 valid: list[int] | None = None):
        self.spark = spark
        self.valid = valid
        self.path = path.rstrip("/")
        self.key = key

    def batch_path(self, batch_id: int) -> str:
        return f"{self.path}/batch_id={batch_id}"

    def has_batch(self, batch_id: int) -> bool:
        fs, _, jvm = _fs(self.spark, self.path)
        return fs.exists(jvm.org.apache.hadoop.fs.Path(self.batch_path(batch_id)))

    def write(self, df: DataFrame, batch_id: int, partition_by: list[str] | None = None) -> bool:
        """Write one batch once; returns False when the batch was already written."""
        if self.has_batch(batch_id):
            return False
        tmp = f"{self.path}/_tmp-{batch_id}-{uuid.uuid4().hex}"
        with shuffles_removed(df.sparkSession):
            df.write.mode("errorifexists").parquet(tmp, partitionBy=partition_by, compression="zstd")
        fs, _, jvm = _fs(self.spark, self.path)
        target = jvm.org.apache.hadoop.fs.Path(self.batch_path(batch_id))
        if not fs.rename(jvm.org.apache.hadoop.fs.Path(tmp), target):
            raise RuntimeError(f"could not publish batch {batch_id} of {self.path}")
        return True

    def exists(self) -> bool:
        fs, p, _ = _fs(self.spark, self.path)
        if not fs.exists(p):
            return False
        return any(s.getPath().getName().startswith("batch_id=") for s in fs.listStatus(p))

    def next_batch(self) -> int:
        """The id after the last batch; 0 for an empty table."""
        if not self.exists():
            return 0
        fs, p, _ = _fs(self.spark, self.path)
        names = [s.getPath().getName() for s in fs.listStatus(p)]
        return 1 + max(int(n.split("=")[1]) for n in names if n.startswith("batch_id="))

    def read(self) -> DataFrame:
        """All batches, with their ``batch_id``."""
        return self._valid(self.spark.read.option("basePath", self.path)
                           .parquet(f"{self.path}/batch_id=*"))

    def _valid(self, rows: DataFrame) -> DataFrame:
        return rows if self.valid is None else rows.filter(F.col("batch_id").isin(self.valid))

    def current(self) -> DataFrame:
        """Latest row per key (all rows when the table has no key)."""
        df = self.read()
        if not self.key:
            return df.drop("batch_id")
        w = Window.partitionBy(*self.key).orderBy(F.col("batch_id").desc())
        return (df.withColumn("_latest", F.row_number().over(w))
                .filter(F.col("_latest") == 1).drop("_latest", "batch_id"))
