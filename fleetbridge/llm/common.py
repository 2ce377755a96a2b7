"""What the corpus operators share: words, stored intermediate tables, running totals."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetbridge.session import work_root

# A word is a run of characters other than the six ASCII white-space characters.
WORD = r"[^\x20\x09-\x0D]+"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet to the shared work folder and read it back.

    This cuts the lineage: a lost executor costs a re-read, never a
    recomputation, and rows keep the order-dependent values they were given.
    """
    path = f"{work_root(df.sparkSession)}/{purpose}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def running_total(df: DataFrame, group: list[str], bucket: str, order: list[str],
                  amount: str, into: str) -> DataFrame:
    """Add ``into``: the sum of ``amount`` over the group's earlier rows.

    ``bucket`` must not decrease along ``order`` within a group. Rows are
    summed within (group, bucket) and each bucket adds the total of the
    buckets before it, so a group that holds most of the table still spreads
    over as many tasks as it has buckets. ``df`` is read twice; pass a stored
    table. The group and bucket columns must not be null. Rows that tie in
    ``order`` should be equal, or their values depend on the run.
    """
    inside = (Window.partitionBy(*group, bucket).orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, -1))
    earlier = (Window.partitionBy(*group).orderBy(bucket)
               .rowsBetween(Window.unboundedPreceding, -1))
    sums = (df.groupBy(*group, bucket).agg(F.sum(amount).alias("_sum"))
            .select(*group, bucket,
                    F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before")))
    return (df.withColumn("_inside", F.coalesce(F.sum(amount).over(inside), F.lit(0)))
            .join(sums, [*group, bucket])
            .withColumn(into, F.col("_before") + F.col("_inside"))
            .drop("_before", "_inside"))
