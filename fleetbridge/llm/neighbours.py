"""Nearest neighbours by largest inner product, found by counting hash collisions.

Every vector is projected on a number of random lines, and each line keeps its
projections as one sorted array. A query looks at a window around its own
projection on every line. Vectors that lie in enough of the windows are
verified with the exact inner product. If too few are, all windows widen, which
stands for hashing anew with wider buckets but only reads what was added.

Windows find near vectors, not large products. So vectors get one more
component that brings all of a block to the same length; then both orders
agree. Next to a much longer vector that component would outweigh the others
and hide which vectors are near, so a block only holds vectors of similar length.

Vectors are dealt into blocks and queries into chunks. Each pair of a block and
a chunk is searched on its own, and a query's best finds from all blocks are
merged.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetbridge.llm.common import stored
from fleetbridge.session import ship_package

# The longest vector of a block is at most so many times as long as the shortest.
LENGTH_RATIO = 1.25


class CollisionIndex:
    """Sorted projections of one block of vectors, and each vector's place in them."""

    def __init__(self, vectors: np.ndarray, lines: int, seed: int):
        scaled = vectors / np.linalg.norm(vectors, axis=1).max()
        self.rough = scaled.astype(np.float32)
        missing = np.sqrt(np.maximum(0, 1 - (scaled ** 2).sum(axis=1)))
        self.directions = np.random.default_rng(seed).standard_normal((vectors.shape[1] + 1, lines))
        projected = (np.column_stack([scaled, missing]) @ self.directions).T
        order = np.argsort(projected, axis=1, kind="stable")
        self.sorted = np.take_along_axis(projected, order, axis=1)
        self.places = np.empty(order.shape, np.uint16 if len(vectors) < 1 << 16 else np.uint32)
        np.put_along_axis(self.places, order, np.arange(len(vectors), dtype=self.places.dtype)[None],
                          axis=1)
        self.spread = float(self.sorted.std(axis=1).mean()) or 1.0

    def candidates(self, queries: np.ndarray, threshold: int,
                   enough: int) -> Iterator[tuple[int, np.ndarray]]:
        """For each query its number and the rows in at least ``threshold`` of its windows.

        The windows of a query widen until there are ``enough`` such rows.
        """
        n = self.places.shape[1]
        if enough >= n:
            yield from ((number, np.arange(n)) for number in range(len(queries)))
            return
        centres = (queries / np.linalg.norm(queries, axis=1, keepdims=True)) @ self.directions[:-1]
        waiting, radius = np.arange(len(queries)), 0.7 * self.spread
        ahead, inside = np.empty_like(self.places), np.empty(self.places.shape, bool)
        count_type = np.uint8 if len(self.places) < 1 << 8 else np.uint32
        while len(waiting):
            low, high = (np.stack([line.searchsorted(centre) for line, centre in zip(
                self.sorted, (centres[waiting] + side * radius).T, strict=True)], axis=1)
                .astype(self.places.dtype)[:, :, None] for side in (-1, 1))
            still = []
            for number, start, width in zip(waiting, low, high - low, strict=True):
                # Places before the start wrap round to large numbers, so one comparison will do.
                np.less(np.subtract(self.places, start, out=ahead), width, out=inside)
                found = np.nonzero(inside.view(np.uint8).sum(axis=0, dtype=count_type) >= threshold)[0]
                if len(found) >= enough:
                    yield number, found
                else:
                    still.append(number)
            waiting, radius = np.array(still, int), radius * 1.25


def nearest(vectors: DataFrame, queries_every: int = 20, k: int = 20, lines: int = 64,
            verified: float = 0.5, block_rows: int = 8192, seed: int = 3) -> DataFrame:
    """The ``k`` nearest rows of each query row.

    Takes ``vec_id`` and ``embedding``; other columns are ignored. Queries are
    the rows whose ``vec_id`` is divisible by ``queries_every``. A row is
    verified if it collides on half the ``lines``, and windows widen until the
    share ``verified`` of a block is, at least ``4 * k`` rows. Returns
    ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` (inner product in
    double precision), ties to the smaller ``vec_id``. Vectors that are null,
    zero or hold a null or non-finite component take no part, nor do rows
    without an id. Repeated rows count once. Vectors with different numbers of
    components are never compared. An empty table gives no rows.
    """
    ship_package(vectors.sparkSession)
    odd = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    norm = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x.cast("double") * x))
    rows = stored(vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")
                  .filter(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & ~odd)
                  .withColumn("norm", norm).filter("norm > 0")
                  .withColumn("length_class", F.floor(F.log("norm") / log(LENGTH_RATIO) + 0.5))
                  .distinct(), "vectors")
    is_query = F.col("vec_id") % queries_every == 0
    classes, blocks, asked = [], 0, 0
    for row in rows.groupBy("length_class").agg(
            F.count("vec_id").alias("n"), F.count_if(is_query).alias("asked")).collect():  # some hundred at most
        parts = -(-row["n"] // block_rows)
        classes.append((row["length_class"], blocks, parts))
        blocks, asked = blocks + parts, asked + row["asked"]
    blocks, chunks = max(1, blocks), max(1, -(-asked // block_rows))
    classes = vectors.sparkSession.createDataFrame(classes, "length_class long, first_block long, parts long")
    spread = F.xxhash64("vec_id")
    own_block = F.col("first_block") + F.pmod(spread, F.col("parts"))
    own_chunk = F.pmod(spread, F.lit(chunks))
    dims = F.size("embedding").alias("dims")
    data = rows.join(F.broadcast(classes), "length_class").select(
        dims, own_block.alias("block"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(chunks - 1).cast("long"))).alias("chunk"),
        F.lit(False).alias("query"), "vec_id", "embedding")
    asked = rows.filter(is_query).select(
        dims, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block"),
        own_chunk.alias("chunk"), F.lit(True).alias("query"), "vec_id", "embedding")

    def search(table: pa.Table) -> pa.Table:
        found = {"query_id": [], "vec_id": [], "score": []}
        query = table.column("query").to_numpy()
        ids = table.column("vec_id").to_numpy()
        flat = table.column("embedding").combine_chunks().flatten().to_numpy()
        values = flat.reshape(len(ids), -1).astype(np.float64)
        if query.any() and not query.all():
            own, others = ids[~query], values[~query]
            index = CollisionIndex(others, lines, seed)
            enough = max(4 * k, int(verified * len(own)))
            query_ids, vectors = ids[query], values[query]
            for number, rows in index.candidates(vectors, lines // 2, enough):
                query_id, vector = query_ids[number], vectors[number]
                rows = rows[own[rows] != query_id]
                if len(rows) > k:  # a first cut in single precision, with room for its rounding
                    rough = index.rough.take(rows, axis=0) @ (vector / np.linalg.norm(vector)).astype(np.float32)
                    rows = rows[rough >= np.partition(rough, -k)[-k] - 1e-6 * len(vector)]
                score = (others[rows] * vector).sum(axis=1)
                best = np.lexsort((own[rows], -score))[:k]
                found["query_id"].append(np.full(len(best), query_id))
                found["vec_id"].append(own[rows][best])
                found["score"].append(score[best])
        return pa.table({name: pa.array(np.concatenate(parts) if parts else [], kind)
                         for (name, parts), kind in zip(
                             found.items(), (pa.int64(), pa.int64(), pa.float64()), strict=True)})

    best = data.union(asked).groupBy("dims", "block", "chunk").applyInArrow(
        search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def search_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector of the whole embeddings table."""
    return nearest(spark.read.parquet(f"{tables}/embeddings.parquet"))
