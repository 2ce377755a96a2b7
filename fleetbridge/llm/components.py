"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetbridge.llm.common import stored


def _point_to_smallest(links: DataFrame) -> DataFrame:
    """Link everything around a node to the smallest of its neighbours and itself."""
    around = links.union(links.select("b", "a")).toDF("a", "b")
    smallest = around.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
    # Larger neighbours go to the smallest one; then each node goes there with its smaller ones.
    larger = (around.filter("b > a").join(smallest, "a").select(F.col("b").alias("a"),
                                                                F.col("m").alias("b")).distinct())
    least = larger.groupBy("a").agg(F.min("b").alias("m"))
    return (larger.join(least, "a").filter("b > m").select("b", "m").toDF("a", "b")
            .union(least.toDF("a", "b")).distinct())


def components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node.

    ``links`` has two long columns, in either order; links of a node to itself
    and repeated links don't matter. Returns ``node`` and ``component`` for
    every node that has a smaller one in reach; nodes that are missing are
    their own component. Each round shortens all paths, so the rounds grow
    with the logarithm of the longest path. Nothing but the number of links
    and a checksum comes to the driver.
    """
    links = links.toDF("a", "b").filter("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links, last = stored(links, "links"), None
    while True:
        mark = links.agg(F.count("a"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if mark[0] == 0 or mark == last:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        links, last = stored(_point_to_smallest(links), "links"), mark
