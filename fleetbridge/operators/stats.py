"""Exact percentiles without gathering a group into one task.

The percentile of a group is the smallest value whose share of values at or
below it is at least p, i.e. the value at rank ceil(p * n). Built-in exact
percentile aggregates hold all of a group's values in one buffer; here the
values are instead range-partitioned by (group, value), so one huge group is
spread over many tasks, and each row's rank in its group is derived from
per-partition counts:

    rank = rows of the group in earlier partitions + position in this partition

``monotonically_increasing_id`` after the global sort numbers rows in
partition order, and a group's rows are contiguous inside a partition, so
the position is an id difference. Only a (group x partition) count table is
windowed, which is small. The numbered rows are checkpointed (reliably)
before they are used twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def ranked_within_groups(df: DataFrame, group_cols: list[str], value_col: str) -> DataFrame:
    """Rows with ``_rank`` (1-based, by value) and ``_n`` (group size)."""
    from fleetbridge.session import work_root

    key = [F.col(c) for c in group_cols]
    s = (df.select(*group_cols, value_col)
         .orderBy(*key, F.col(value_col))
         .withColumn("_pid", F.spark_partition_id())
         .withColumn("_mid", F.monotonically_increasing_id()))
    # Partition ids and row ids are fixed once, in the reliable checkpoint
    # folder, so both uses below see the same numbering even after a
    # recomputation or a lost executor.
    work_root(df.sparkSession)
    s = s.checkpoint(eager=True)
    parts = s.groupBy(*group_cols, "_pid").agg(F.count(F.lit(1)).alias("_cnt"),
                                                F.min("_mid").alias("_first"))
    w = Window.partitionBy(*group_cols).orderBy("_pid")
    parts = (parts.withColumn("_before", F.sum("_cnt").over(w) - F.col("_cnt"))
             .withColumn("_n", F.sum("_cnt").over(Window.partitionBy(*group_cols))))
    cond = [s[c].eqNullSafe(parts[c]) for c in group_cols] + [s["_pid"] == parts["_pid"]]
    joined = s.join(parts, cond, "inner").select(
        s["*"], parts["_before"], parts["_n"], parts["_first"])
    return joined.withColumn("_rank", F.col("_before") + F.col("_mid") - F.col("_first") + 1)


def _target_rank(p: float) -> F.Column:
    """ceil(p * n) in exact decimal arithmetic, at least 1."""
    exact = F.col("_n").cast("decimal(20,0)") * F.lit(str(p)).cast("decimal(10,8)")
    return F.greatest(F.ceil(exact).cast("long"), F.lit(1))


def exact_percentiles(df: DataFrame, group_cols: list[str], value_col: str,
                      percentiles: dict[str, float], count: str | None = None,
                      maximum: str | None = None) -> DataFrame:
    """One row per group with one column per named percentile.

    Nulls in ``value_col`` are ignored. Groups are compared with null-safe
    equality, as in ``groupBy``. ``count`` and ``maximum`` name optional
    columns for the group size and largest value, taken from the same
    numbered rows so the input is computed once.
    """
    clean = df.filter(F.col(value_col).isNotNull())
    ranked = ranked_within_groups(clean, group_cols, value_col)
    picks = []
    targets = F.lit(False)
    for name, p in percentiles.items():
        target = _target_rank(p)
        picks.append(F.max(F.when(F.col("_rank") == target, F.col(value_col))).alias(name))
        targets = targets | (F.col("_rank") == target)
    if count:
        picks.append(F.first("_n").alias(count))
    if maximum:
        targets = targets | (F.col("_rank") == F.col("_n"))
        picks.append(F.max(value_col).alias(maximum))
    # Only rows at a target rank (and the last, for the maximum) matter.
    return ranked.filter(targets).groupBy(*group_cols).agg(*picks)



def bucketed_row_number(df: DataFrame, group: list[str], order: list[str], bucket: F.Column,
                        name: str = "row_no") -> DataFrame:
    """``row_number()`` over ``group`` ordered by ``order``, without one task per group.

    ``bucket`` must not decrease along ``order`` within a group (for example
    the first order column divided by a width). Rows are numbered within
    (group, bucket); each bucket then adds the number of the group's rows in
    earlier buckets, from a (group, bucket) count table, which is small.
    ``order`` must be unique within a group, as for any exact row number.
    """
    b = df.withColumn("_bucket", bucket)
    local = b.withColumn("_local", F.row_number().over(
        Window.partitionBy(*group, "_bucket").orderBy(*order)))
    counts = b.groupBy(*group, "_bucket").agg(F.count(F.lit(1)).alias("_cnt"))
    w = (Window.partitionBy(*group).orderBy("_bucket")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    offsets = counts.withColumn("_before", F.sum("_cnt").over(w) - F.col("_cnt")).drop("_cnt")
    cond = [local[c].eqNullSafe(offsets[c]) for c in group + ["_bucket"]]
    out = local.join(offsets, cond, "inner").select(local["*"], offsets["_before"])
    return (out.withColumn(name, (F.col("_before") + F.col("_local")).cast("int"))
            .drop("_bucket", "_local", "_before"))
