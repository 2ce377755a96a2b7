"""Staging tiers: idempotent promotion of rows from one tier to the next.

Rows move upper -> under -> downstream. A hop inserts only rows whose key the
target tier does not hold yet, so running a hop again after a failure or a
replay adds nothing. A tier is a folder; every hop writes its new rows as one
more ``hop=<id>`` sub-folder and never rewrites what is there.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


class Tier:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _hops(self) -> list[str]:
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        p = jvm.org.apache.hadoop.fs.Path(self.path)
        fs = p.getFileSystem(conf)
        if not fs.exists(p):
            return []
        return [s.getPath().toString() for s in fs.listStatus(p)
                if s.getPath().getName().startswith("hop=")]

    def read(self) -> DataFrame | None:
        hops = self._hops()
        return self.spark.read.parquet(*hops) if hops else None

    def promote(self, source: DataFrame, keys: list[str]) -> DataFrame:
        """Append the source rows this tier lacks; returns exactly the rows added."""
        current = self.read()
        new = source.dropDuplicates(keys)
        if current is not None:
            new = new.join(current.select(*keys), keys, "left_anti")
        hop = f"{self.path}/hop={uuid.uuid4().hex}"
        new.write.mode("errorifexists").parquet(hop)
        return self.spark.read.parquet(hop)
