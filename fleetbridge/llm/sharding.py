"""Deal documents into shards of equal row counts, keeping linked documents together.

Documents with the same text are linked. Balanced label propagation starts
from a seeded shard for every document. In each round the documents of a text
look at the shards of their neighbours and move to the one most of them are
in, as far as that shard's quota has room; texts that found no room vote again
among the shards that still have some. Documents without links fill what is
left, so every shard ends with the same number of rows, at most one apart.

Links are kept as one vote table per text, never as pairs, so a text with
millions of copies costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetbridge.llm.common import running_total, stored

ROUNDS = 12


def _propagate(units: DataFrame, free: list[int]) -> DataFrame:
    """Give units of linked documents a shard each: (h1, h2, part, shard), null if none had room.

    ``units`` has a row per text (or part of one that fills more than a
    shard): its number of documents and ``votes``, their count in each shard.
    """
    open_units, settled = units, []
    for _ in range(ROUNDS):
        # Most neighbours first; equal counts are decided by a hash of text and shard.
        wishes = [F.when(F.col("documents") <= room, F.struct(
            F.col("votes")[shard].alias("votes"), F.hash("h1", F.lit(shard)).alias("tie"),
            F.lit(shard).alias("shard"))) for shard, room in enumerate(free)]
        wish = F.greatest(wishes[0], *wishes)
        # Larger texts go first: the bucket is the size class, then the hash.
        rank = F.ceil(F.log2("documents"))
        asked = stored(open_units.withColumn("shard", wish["shard"]).withColumn(
            "size_class", (-256 * rank + F.shiftright("h1", 56)).cast("long"))
            .withColumn("rank", rank), "shard-round")
        room = F.element_at(F.array(*[F.lit(n) for n in free]), F.col("shard") + 1)
        dealt = stored(running_total(asked.filter("shard is not null"), ["shard"], "size_class",
                                     [F.desc("rank"), "h1", "h2", "part"], "documents", "ahead")
                       .withColumn("moves", F.col("ahead") + F.col("documents") <= room),
                       "shard-moves")
        moved = dealt.filter("moves").select("h1", "h2", "part", "documents", "shard")
        loads = {r["shard"]: r["n"] for r in moved.groupBy("shard").agg(
            F.sum("documents").alias("n")).collect()}  # at most one row per shard
        settled.append(moved)
        free = [n - loads.get(shard, 0) for shard, n in enumerate(free)]
        open_units = dealt.filter("not moves").select(units.columns)
        if not loads or open_units.isEmpty():
            break
    out = settled[0]
    for more in settled[1:]:
        out = out.union(more)
    return out


def shard_documents(docs: DataFrame, shards: int = 16, seed: int = 23) -> DataFrame:
    """The shard and slot of every document.

    Takes ``doc_id`` and ``text``; other columns are ignored. Returns one row
    per input row: ``doc_id``, ``size`` (UTF-8 bytes plus 1), ``text_crc32``,
    ``law`` ('rows': row counts differ by one at most), ``shard`` (from 0),
    ``slot`` (position in the shard, without gaps) and ``grown_shard`` (null;
    the layout isn't meant to grow in place). A null text counts as an empty
    one, and all empty texts are linked. Repeated rows are documents of their
    own. An empty table gives no rows.
    """
    text = F.coalesce("text", F.lit(""))
    rows = stored(docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("h1"),
        F.xxhash64(text, F.lit(seed)).alias("h2"), F.xxhash64("doc_id", F.lit(seed)).alias("spread"),
        F.lit(1).cast("long").alias("one")), "shard-rows")
    total = rows.count()
    quota = [total // shards + (shard < total % shards) for shard in range(shards)]
    # A text with more documents than a shard holds is linked in parts that fit.
    fits = max(1, total // shards)
    texts = rows.groupBy("h1", "h2").agg(F.count("one").alias("copies")).filter("copies > 1")
    parts = F.when(F.col("copies") > fits, F.ceil(F.col("copies") * 1.03 / fits)).otherwise(1)
    linked = rows.join(texts.withColumn("parts", parts), ["h1", "h2"], "left").withColumn(
        "part", F.when(F.col("parts").isNotNull(),
                       F.pmod(F.shiftright("spread", 16), F.col("parts"))).cast("long"))
    linked = stored(linked.drop("copies", "parts"), "shard-linked")
    first = F.pmod("spread", F.lit(shards))
    units = linked.filter("part is not null").groupBy("h1", "h2", "part").agg(
        F.count("one").alias("documents"),
        F.array(*[F.count_if(first == shard) for shard in range(shards)]).alias("votes"))
    homes = stored(_propagate(units, quota), "shard-homes")
    loads = {r["shard"]: r["n"] for r in homes.groupBy("shard").agg(
        F.sum("documents").alias("n")).collect()}
    placed = stored(linked.join(homes.drop("documents"), ["h1", "h2", "part"], "left").select(
        "doc_id", "size", "text_crc32", "h1", "h2", "spread", "one", "shard",
        F.shiftright("h1", 52).alias("text_bucket"), F.shiftright("spread", 52).alias("bucket"),
        F.lit(0).alias("all")), "shard-placed")
    # Everything else fills the free places, in order of text so that it stays together too.
    rest = running_total(placed.filter("shard is null"), ["all"], "text_bucket",
                         ["h1", "h2", "spread", "doc_id"], "one", "place")
    filled, shard = 0, F.lit(0)
    for s in range(shards - 1):
        filled += quota[s] - loads.get(s, 0)
        shard = shard + (F.col("place") >= filled).cast("int")
    dealt = placed.filter("shard is not null").unionByName(
        rest.withColumn("shard", shard).drop("place"))
    dealt = stored(dealt, "shard-dealt")
    return running_total(dealt, ["shard"], "bucket", ["spread", "doc_id", "text_crc32", "size"],
                         "one", "slot").select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard",
        F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))


def shard_corpus(spark: SparkSession, tables: str) -> DataFrame:
    """The whole documents table in 16 shards."""
    return shard_documents(spark.read.parquet(f"{tables}/documents.parquet"))
