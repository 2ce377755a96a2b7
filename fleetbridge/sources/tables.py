"""Reading the exchange tables.

All control and fact tables live as Parquet under one folder, one
``<name>.parquet`` per table. Reads are lazy; column pruning and filter
pushdown happen in the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


class Tables:
    """Named access to the tables of one folder."""

    def __init__(self, spark: SparkSession, root: str):
        from fleetbridge.session import ensure_utc

        ensure_utc(spark)
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.read(name)


class PinnedTables(Tables):
    """The tables as they are now: what is written to them later isn't seen by any query on these."""

    def __init__(self, spark: SparkSession, root: str, names: list[str]):
        super().__init__(spark, root)
        # A DataFrame keeps the list of files that it was made with.
        self._pinned = {name: super(PinnedTables, self).read(name) for name in names}

    def read(self, name: str) -> DataFrame:
        return self._pinned[name]


def scan_table(spark: SparkSession, path: str, columns: list[str] | None = None,
               **equals) -> DataFrame:
    """Read a table with a projection and bound equality predicates.

    The predicates are plain column comparisons, so they reach the Parquet
    reader as pushed filters.
    """
    from pyspark.sql import functions as F

    df = spark.read.parquet(path)
    for name, value in equals.items():
        df = df.filter(F.col(name) == F.lit(value))
    if columns:
        df = df.select(*columns)
    return df
