"""Mix the sources of a corpus to target weights.

Every source has a target number of words. The mix is dealt in blocks of
equally many words. Sainte-Lague apportionment gives each source a whole
number of blocks (seat k goes to the highest quotient target / (2k - 1)), and
once more splits a source's blocks over the mix's shards. Within a source and
shard the documents stand in a seeded order and the quota takes the blocks at
the front; a quota larger than the shard's own words starts over, so documents
repeat. So a small table of the places where quotas end says what is taken of
every document, and texts are never moved. Everything runs as DataFrame
expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetbridge.llm.common import WORD, stored

# The top 12 bits of a document's seeded hash; 256 buckets make a shard.
BUCKET_BITS, BUCKETS_PER_SHARD = 12, 256
SEED = 11
SOURCE = ["no_source", "source_key"]
BROADCAST_ROWS = 200_000


def apportion(votes: DataFrame, group: list[str], key: list[str], vote: str, seats: str,
              into: str) -> DataFrame:
    """Add ``into``: the seats each row gets of its group's ``seats``, by Sainte-Lague.

    A row is sure of the seats it would get if n/2 fewer were dealt out in
    exact proportion, n being the group's rows, and never gets more than with
    n/2 more. Only the few seats in between are ranked by quotient, so the
    work doesn't grow with the number of seats. Ties go to the smaller key.
    Rows without votes get no seat; a group without votes deals out none.
    """
    all_rows = Window.partitionBy(*group)
    share = F.try_divide(F.col(vote), F.col("_votes"))
    spread = F.col("_rows") / 2
    bounded = (
        votes.withColumn("_votes", F.sum(vote).over(all_rows))
        .withColumn("_rows", F.count(F.lit(1)).over(all_rows))
        .withColumn("_sure", F.when(F.col(vote) > 0, F.greatest(
            F.lit(0), F.floor(share * (F.col(seats) - spread) + 0.5 - 1e-6))).otherwise(0))
        .withColumn("_most", F.when(F.col(vote) > 0, F.floor(
            share * (F.col(seats) + spread) + 1.5 + 1e-6)).otherwise(0)))
    contested = (
        bounded.withColumn("_open", F.col(seats) - F.sum("_sure").over(all_rows))
        .filter("_most > _sure")
        .select(*group, *key, vote, "_open",
                F.explode(F.sequence(F.col("_sure") + 1, F.col("_most"))).alias("_seat"))
        .withColumn("_place", F.row_number().over(Window.partitionBy(*group).orderBy(
            (F.col(vote) / (2 * F.col("_seat") - 1)).desc(), *key, "_seat")))
        .filter("_place <= _open")
        .groupBy(*group, *key).agg(F.count(F.lit(1)).alias("_won")))
    return (bounded.join(contested, [*group, *key], "left")
            .withColumn(into, (F.col("_sure") + F.coalesce("_won", F.lit(0))).cast("long"))
            .drop("_votes", "_rows", "_sure", "_most", "_won"))


def source_targets(sources: DataFrame, weights: tuple[float, ...], max_repeats: int) -> DataFrame:
    """Add ``weight``, ``target`` and the corpus size ``total`` to one row per source.

    Sources in code-point order (null last) take the weights in turn. They
    share the corpus size by weight, but none may pass ``max_repeats`` times
    its own size. What is cut off is shared again by weight among the rest:
    in ascending order of limit per weight, the sources at their limit come
    first, and all others get the same number of words per unit of weight.
    """
    everything = Window.partitionBy("mix")
    by_limit = everything.orderBy("_room", "source_key")
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    turn = (F.row_number().over(everything.orderBy("no_source", "source_key")) - 1) % len(weights)
    level = F.try_divide(F.col("total") - F.coalesce(F.sum("_limit").over(before), F.lit(0)),
                         F.sum("weight").over(everything)
                         - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
    return (
        sources.withColumn("weight", F.element_at(
            F.array(*[F.lit(float(w)) for w in weights]), (turn + 1).cast("int")))
        .withColumn("total", F.sum("source_size").over(everything))
        .withColumn("_limit", F.col("source_size") * max_repeats)
        .withColumn("_room", F.col("_limit") / F.col("weight"))
        .withColumn("_level", level)
        # The level rises while sources are cut off and falls after the last one that is.
        .withColumn("_level", F.max("_level").over(everything))
        .withColumn("target", F.coalesce(F.least(
            F.col("_limit").cast("double"), F.col("weight") * F.col("_level")),
            F.col("_limit").cast("double")))
        .drop("_limit", "_room", "_level"))


def measured(docs: DataFrame, *carried: str, seed: int = SEED) -> DataFrame:
    """The size, seeded place and shard of each document, with the columns named in ``carried``."""
    # Without an id the text decides, so that such documents are spread too.
    spread = F.when(F.col("doc_id").isNotNull(), F.xxhash64("doc_id", F.lit(seed))).otherwise(
        F.xxhash64("text", F.lit(seed)))
    bucket = F.shiftright(spread, 64 - BUCKET_BITS)
    return docs.select(
        "doc_id", "source", *carried,
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.coalesce("source", F.lit("")).alias("source_key"),
        F.col("source").isNull().alias("no_source"), spread.alias("spread"), bucket.alias("bucket"),
        F.floor((bucket + 2 ** (BUCKET_BITS - 1)) / BUCKETS_PER_SHARD).cast("int").alias("shard"))


def plan_mix(sized: DataFrame, weights: tuple[float, ...] = (5, 2, 1), max_repeats: int = 3,
             block_words: int = 8) -> DataFrame:
    """What the mix takes of each source and shard; one row for each.

    ``sized`` is a stored table made by ``measured``. Every document is taken
    ``rounds`` times, and once more if it stands before the place
    (``end_spread``, ``end_size``) in the seeded order. Of the document at that
    place ``part`` words are taken; equal rows there share them evenly.
    """
    buckets = stored(sized.groupBy(*SOURCE, "shard", "bucket").agg(F.sum("size").alias("bucket_size")), "mix-buckets")
    cells = (buckets.groupBy(*SOURCE, "shard").agg(F.sum("bucket_size").alias("cell_size"))
             .withColumn("source_size", F.sum("cell_size").over(Window.partitionBy(*SOURCE))))
    sources = source_targets(
        cells.groupBy(*SOURCE).agg(F.first("source_size").alias("source_size"))
        .withColumn("mix", F.lit(0)), weights, max_repeats)
    sources = apportion(sources.withColumn("seats", F.round(F.col("total") / block_words)),
                        ["mix"], SOURCE, "target", "seats", "blocks")
    quotas = apportion(cells.join(sources.select(*SOURCE, "target", "blocks"), SOURCE),
                       SOURCE, ["shard"], "cell_size", "blocks", "quota")
    words = F.least(F.col("quota") * block_words, F.col("cell_size") * max_repeats)
    rounds = F.coalesce(F.floor(F.try_divide("words", "cell_size")), F.lit(0))
    quotas = stored(quotas.withColumn("words", words).withColumn("rounds", rounds).select(
        *SOURCE, "shard", "source_size", "target", "rounds",
        (F.col("words") - F.col("rounds") * F.col("cell_size")).alias("rest")), "mix-quotas")
    # The rest ends in one bucket of the cell, and there at one place.
    place = Window.partitionBy(*SOURCE, "shard")
    before = place.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    last = (buckets.withColumn("before", F.coalesce(F.sum("bucket_size").over(before), F.lit(0)))
            .join(quotas, [*SOURCE, "shard"])
            .filter("before < rest and rest <= before + bucket_size")
            .select(*SOURCE, "bucket", (F.col("rest") - F.col("before")).alias("rest")))
    before = place.orderBy("spread", "size").rowsBetween(Window.unboundedPreceding, -1)
    ends = (small(last, sized, [*SOURCE, "bucket"]).filter("size > 0")
            .groupBy(*SOURCE, "shard", "spread", "size", "rest").agg(F.count(F.lit(1)).alias("rows"))
            .withColumn("before", F.coalesce(F.sum(F.col("size") * F.col("rows")).over(before), F.lit(0)))
            .filter("before < rest and rest <= before + size * rows")
            .select(*SOURCE, "shard", F.col("spread").alias("end_spread"), F.col("size").alias("end_size"),
                    F.floor((F.col("rest") - F.col("before")) / F.col("rows")).alias("part")))
    return stored(quotas.drop("rest").join(ends, [*SOURCE, "shard"], "left"), "mix-plan")


def small(plan: DataFrame, rows: DataFrame, key: list[str]) -> DataFrame:
    """Join a table with a row per source and shard to the documents, which stay where they are if it is small."""
    return rows.join(F.broadcast(plan) if plan.count() <= BROADCAST_ROWS else plan, key)


def take(sized: DataFrame, plan: DataFrame) -> DataFrame:
    """Add ``source_size``, ``target`` and ``taken`` to a table made by ``measured``."""
    place, end = F.struct("spread", "size"), F.struct("end_spread", "end_size")
    more = F.when(F.col("end_spread").isNull(), 0).when(place < end, F.col("size")).when(
        place == end, F.col("part")).otherwise(0)
    return small(plan, sized, [*SOURCE, "shard"]).withColumn(
        "taken", (F.col("rounds") * F.col("size") + more).cast("long"))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), max_repeats: int = 3,
                block_words: int = 8, seed: int = SEED) -> DataFrame:
    """How many words of each document the mix takes.

    Takes ``doc_id``, ``source`` and ``text``; other columns are ignored.
    Returns one row per input row: ``doc_id``, ``size`` (words), ``source_size``,
    ``target`` (of its source), ``taken`` (words, repeats counted, at most
    ``max_repeats`` times the size), ``source``, ``shard``. A null text has no
    words; documents without words are never taken. A null source is a source
    of its own. Repeated rows count each. An empty table gives no rows. The
    same rows and seed always give the same mix.
    """
    sized = stored(measured(docs, seed=seed), "mix-sizes")
    return take(sized, plan_mix(sized, weights, max_repeats, block_words)).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "shard")


def mix_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The mix of the whole documents table with weights 5, 2, 1 and at most three repeats."""
    return mix_sources(spark.read.parquet(f"{tables}/documents.parquet"))
