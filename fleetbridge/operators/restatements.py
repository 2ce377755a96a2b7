"""Versions of daily figures whose files land late.

A production day's figures change on every date on which more of its lines
land. Each such date is a version that holds the totals known by its end, so
a report of any date can be reproduced: take the last version up to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetbridge.streaming.changelog import ChangelogTable

DAY = ["area", "device_id", "process_date"]
VERSION_KEY = [*DAY, "landed_on"]


def daily_versions(kept: DataFrame) -> DataFrame:
    """All versions of each device's production days, from its kept actuals lines.

    Lines are summed per landing date first; only these sums are accumulated.
    """
    landed = (kept.filter("process_date is not null")
              .groupBy(*DAY, F.to_date("landed_at").alias("landed_on"))
              .agg(F.count(F.lit(1)).alias("records"),
                   *[F.coalesce(F.sum(c), F.lit(0)).alias(name) for c, name in (
                       ("actual_qty", "packs"), ("actual_weight", "weight"), ("actual_amount", "amount"))]))
    by_date = Window.partitionBy(*DAY).orderBy("landed_on")
    so_far = by_date.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return landed.select(
        *VERSION_KEY, F.row_number().over(by_date).alias("version"),
        *[F.sum(c).over(so_far).cast("long").alias(c) for c in ("records", "packs", "weight", "amount")],
        (F.col("landed_on") > F.col("process_date")).alias("late"))


def keep_versions(table: ChangelogTable, versions: DataFrame) -> None:
    """Add the versions that the table lacks; the same files again add none.

    A version changes only while its landing date is not over. The table's
    key is ``VERSION_KEY``, so its current rows hold the newest state.
    """
    if table.exists():
        versions = versions.join(table.current(), versions.columns, "left_anti")
    table.write(versions, table.next_batch())
