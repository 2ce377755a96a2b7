"""Tables of device rows that grow by batches and read only the devices they need.

A table is partitioned by area and device bucket. Every batch is one folder
that appears at once and holds the rows it adds (``change`` 1) and those it
withdraws (``change`` -1). Withdrawn rows are rare: a file that turns out to be
damaged, or an earlier copy of a line that arrives late. So readers take the
added rows and leave out the few withdrawn later, and sums over ``change`` are
right without that.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetbridge.streaming.changelog import ChangelogTable

BUCKETS = 16
PARTITION = {"in_area": T.StringType(), "bucket": T.IntegerType()}
LINE = ["file_path", "line_no"]


def partition_of() -> dict[str, Column]:
    return {"in_area": F.col("area"), "bucket": F.pmod(F.hash("device_id"), F.lit(BUCKETS)).cast("int")}


class Scope:
    """The areas and buckets that a load touches, as a filter on partitions."""

    def __init__(self, rows: DataFrame):
        # At most the number of areas times BUCKETS.
        found = rows.select(*[c.alias(name) for name, c in partition_of().items()]).distinct().collect()
        self.areas, self.buckets = {r.in_area for r in found}, {r.bucket for r in found}

    @property
    def condition(self) -> Column:
        return F.col("in_area").isin(*self.areas) & F.col("bucket").isin(*self.buckets)


class DeviceTable(ChangelogTable):
    """Rows with ``area``, ``device_id``, ``file_path`` and ``line_no``, told apart by the last two."""

    def __init__(self, spark: SparkSession, path: str, schema: str, valid: list[int] | None = None):
        super().__init__(spark, path, valid=valid)
        self.columns = T.StructType.fromDDL(schema)
        self.stored = T.StructType([*self.columns, T.StructField("change", T.IntegerType())])

    def add(self, added: DataFrame, batch_id: int, withdrawn: DataFrame | None = None) -> None:
        """Write one batch once."""
        names = self.columns.fieldNames()
        rows = added.select(*names, F.lit(1).alias("change"))
        if withdrawn is not None:
            rows = rows.unionByName(withdrawn.select(*names, F.lit(-1).alias("change")))
        self.write(rows.withColumns(partition_of()), batch_id, list(PARTITION))

    def replace(self, old: DataFrame, new: DataFrame, same: list[str], batch_id: int) -> None:
        """Write what turns ``old`` rows into ``new`` ones; rows equal in ``same`` stay."""
        self.add(new.join(old, same, "left_anti"), batch_id, old.join(new, same, "left_anti"))

    def changes(self) -> DataFrame:
        """All rows ever added or withdrawn, with their batch and partition."""
        schema = T.StructType([*self.stored, T.StructField("batch_id", T.LongType()),
                               *[T.StructField(name, kind) for name, kind in PARTITION.items()]])
        if not self.exists():
            return self.spark.createDataFrame([], schema)
        return self._valid(self.spark.read.schema(schema).option("basePath", self.path)
                           .parquet(f"{self.path}/batch_id=*"))

    def read(self, scope: Scope | None = None, before: int | None = None) -> DataFrame:
        """The current rows, or those before a batch; a scope skips all other partitions."""
        rows = self.changes()
        if scope is not None:
            rows = rows.filter(scope.condition)
        if before is not None:
            rows = rows.filter(F.col("batch_id") < before)
        withdrawn = rows.filter("change = -1").select(*LINE, F.col("batch_id").alias("withdrawn_in"))
        # Mostly there are none, which the files' statistics tell, and then no row needs to be compared.
        if withdrawn.isEmpty():
            return rows.select(*self.columns.fieldNames())
        return (rows.filter("change = 1")
                .join(withdrawn, (rows["file_path"] == withdrawn["file_path"])
                      & (rows["line_no"] == withdrawn["line_no"])
                      & (F.col("withdrawn_in") > F.col("batch_id")), "left_anti")
                .select(*self.columns.fieldNames()))
