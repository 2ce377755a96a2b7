"""As-of matching: pair each left row with the first right row at or after it.

Spark has no as-of join. An equi-join on the key followed by a time filter
would compare every left row with every right row of its key, which is
quadratic for a busy device. Instead both sides are unioned, sorted once per
key by time, and each left row takes the first right row that follows it
through one running window.

To keep one busy key from landing in a single task, matching runs in two
levels over time buckets (one day by default):

1. within (key, bucket): the running window above;
2. left rows with nothing after them in their own bucket take the first right
   row of the next bucket of their key that has right rows. This level works
   on (key, bucket) summaries only, a table of keys x buckets, and joins the
   answer back on (key, bucket).

The result is exact: the first right row at or after a time is either later
in the same bucket or the first row of the next non-empty bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

DAY_MICROS = 86_400_000_000


def _bucket(df: DataFrame, col: str, size) -> F.Column:
    if isinstance(df.schema[col].dataType, (T.TimestampType, T.TimestampNTZType)):
        return F.floor(F.unix_micros(F.col(col)) / F.lit(size or DAY_MICROS))
    return F.floor(F.col(col) / F.lit(size)) if size else F.lit(0).cast("long")


def _running_match(left: DataFrame, right: DataFrame, keys: list[str], n_tiebreak: int,
                   payload_type: T.StructType, inclusive: bool) -> DataFrame:
    """Left rows (``_t``) with ``_next``: the payload of the first right row after them."""
    left_side, right_side = (0, 1) if inclusive else (1, 0)
    tb = [f"_tb_{i}" for i in range(n_tiebreak)]
    l_side = left.select(
        "*", F.lit(left_side).alias("_side"),
        *[F.lit(None).cast(right.schema[n].dataType).alias(n) for n in tb],
        F.lit(None).cast(payload_type).alias("_payload"))
    r_side = right.select(
        *[F.col(c) for c in keys],
        *[F.lit(None).cast(left.schema[c].dataType).alias(c)
          for c in left.columns if c not in keys and c != "_t"],
        "_t", F.lit(right_side).alias("_side"), *tb, "_payload")
    both = l_side.unionByName(r_side)
    # Sorting descending turns "the first right row after me" into "the last
    # right row before me", which a running frame computes incrementally.
    order = [F.col(c).desc_nulls_last() for c in ["_t", "_side", *tb]]
    w = (Window.partitionBy(*keys).orderBy(*order)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    matched = (both.withColumn("_next", F.last("_payload", ignorenulls=True).over(w))
               .filter(F.col("_side") == left_side))
    return matched.drop("_side", "_payload", *tb)


def next_at_or_after(left: DataFrame, right: DataFrame, keys: list[str], left_time: str,
                     right_time: str, right_tiebreak: list[str], payload: list[str],
                     prefix: str = "match_", inclusive: bool = True,
                     bucket=None) -> DataFrame:
    """Left rows with the payload of the earliest right row of the same key at or after them.

    Right rows with equal time are ordered by ``right_tiebreak``. A right row
    with exactly the left row's time counts as following it when
    ``inclusive``; otherwise only strictly later right rows do. The payload
    columns come back prefixed with ``prefix`` (null when nothing follows).
    Left rows with a null time match nothing. ``bucket`` is the bucket width
    (microseconds for timestamps, default one day; units of the time column
    otherwise, default a single bucket).
    """
    lcols = left.columns
    payload_type = T.StructType([T.StructField(c, right.schema[c].dataType) for c in payload])
    # Left rows without a time match nothing; negative buckets spread them over many tasks.
    spread = -1 - F.pmod(F.xxhash64(*lcols), F.lit(1024))
    lb = left.select(*[F.col(c) for c in lcols], F.col(left_time).alias("_t"),
                     F.when(F.col(left_time).isNull(), spread)
                     .otherwise(_bucket(left, left_time, bucket)).alias("_b"))
    rb = right.select(*[F.col(c) for c in keys], F.col(right_time).alias("_t"),
                      _bucket(right, right_time, bucket).alias("_b"),
                      *[F.col(c).alias(f"_tb_{i}") for i, c in enumerate(right_tiebreak)],
                      F.struct(*[F.col(c) for c in payload]).alias("_payload"))

    # Level 1: within the same (key, bucket).
    level1 = _running_match(lb, rb, keys + ["_b"], len(right_tiebreak), payload_type, inclusive)

    # Level 2: per (key, bucket) of the left side, the first right row of the
    # next non-empty bucket, computed on bucket summaries of both inputs.
    order_key = F.struct(F.col("_t"), *[F.col(f"_tb_{i}") for i in range(len(right_tiebreak))])
    firsts = (rb.filter(F.col("_b").isNotNull())
              .groupBy(*keys, "_b").agg(F.min_by("_payload", order_key).alias("_payload"))
              .select(*keys, F.col("_b").alias("_t"), "_payload"))
    wanted = (lb.filter(F.col("_t").isNotNull())
              .select(*keys, F.col("_b").alias("_t")).distinct())
    later = (_running_match(wanted, firsts, keys, 0, payload_type, inclusive=False)
             .select(*keys, F.col("_t").alias("_b"), F.col("_next").alias("_later")))

    out = level1.join(later, keys + ["_b"], "left")
    nxt = F.when(F.col("_t").isNotNull(), F.coalesce(F.col("_next"), F.col("_later")))
    return out.select(*lcols, *[nxt[c].alias(prefix + c) for c in payload])


def next_in_group(df: DataFrame, group: list[str], time_col: str, tiebreak: list[str],
                  payload: list[str], prefix: str = "next_", bucket=None) -> DataFrame:
    """Each row with the payload of the next row of its group in (time, tiebreak) order.

    Same two levels as the as-of match: ``lead`` within (group, time bucket),
    then the last row of a bucket takes the first row of the group's next
    non-empty bucket from a (group, bucket) summary. Rows with a null time
    get no next row and are nobody's next row.
    """
    order = [F.col(time_col), *[F.col(c) for c in tiebreak]]
    b = df.withColumn("_b", _bucket(df, time_col, bucket))
    row = F.struct(*[F.col(c) for c in payload])
    w = Window.partitionBy(*group, "_b").orderBy(*order)
    lvl1 = b.withColumn("_next", F.lead(row).over(w))
    firsts = (b.filter(F.col(time_col).isNotNull())
              .groupBy(*group, "_b").agg(F.min_by(row, F.struct(*order)).alias("_first")))
    wb = Window.partitionBy(*group).orderBy("_b")
    after = firsts.select(*group, "_b", F.lead("_first").over(wb).alias("_after"))
    out = lvl1.join(after, group + ["_b"], "left")
    nxt = F.when(F.col(time_col).isNotNull(), F.coalesce(F.col("_next"), F.col("_after")))
    return out.select(*df.columns, *[nxt[c].alias(prefix + c) for c in payload])
