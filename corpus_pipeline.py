"""Prepare a corpus for training: keep good texts, once each, unseen by benchmarks, mixed and sharded.

Each stage takes the documents its predecessor kept and returns documents with
the same columns; the last one returns the shard and slot of each row. Every
stage's result is written as Parquet before the next one starts, so a lost
executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetbridge.llm.common import stored
from fleetbridge.llm.decontamination import find_contamination
from fleetbridge.llm.mixing import measured, plan_mix, take
from fleetbridge.llm.quality import score_quality, train_quality
from fleetbridge.llm.sharding import shard_documents
from fleetbridge.llm.simhash import near_duplicates


class Keyed:
    """Documents that can all be told apart, whatever other columns they have.

    ``docs`` has ``doc_id``, ``text`` and ``row``, a struct of all
    original columns. Documents without an id get one above all others, from
    ``first_own`` on (null if there are none).
    """

    def __init__(self, docs: DataFrame):
        rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.struct("*").alias("row"))
        nameless, self.docs, self.first_own = rows.filter("doc_id is null"), rows, None
        if not nameless.isEmpty():
            self.first_own = (rows.agg(F.max("doc_id")).first()[0] or 0) + 1
            numbered = nameless.withColumn("doc_id", F.lit(self.first_own) + F.monotonically_increasing_id())
            self.docs = rows.filter("doc_id is not null").union(stored(numbered, "nameless"))

    def without(self, ids: DataFrame, purpose: str) -> DataFrame:
        """The original rows but for those whose id is in ``ids``."""
        gone = stored(ids.select("doc_id").distinct(), purpose)
        return self.docs.join(gone, "doc_id", "left_anti").select("row.*")


def keep_good(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that the quality classifier rejects; empty texts are judged too, repeated rows alike."""
    model = train_quality(docs, spark.read.parquet(f"{tables}/labels.parquet"))
    keyed = Keyed(docs)
    return keyed.without(score_quality(keyed.docs, model).filter("predicted = 0"), "rejected")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, with all its rows.

    It is the one with the smallest id; one without an id stays only if no
    other has any. All texts without words are one group.
    """
    keyed = Keyed(docs)
    return keyed.without(near_duplicates(keyed.docs).filter("doc_id <> component_id"), "near-copies")


def drop_benchmarks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that contain passages of the benchmark; items of a few words don't count."""
    keyed = Keyed(docs)
    leaks = find_contamination(keyed.docs, spark.read.parquet(f"{tables}/benchmark.parquet"))
    return keyed.without(leaks.filter(F.size("item_ids") > 0), "leaks")


def mix(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Repeat or leave out documents so that the sources reach their target weights.

    Texts without words are left out. Repeated rows are documents of their own.
    """
    docs = Keyed(docs).docs.withColumn("source", F.col("row.source"))
    plan = plan_mix(stored(measured(docs), "mix-sizes"))
    times = F.round(F.col("taken") / F.col("size")).cast("int")
    return take(measured(docs, "row").filter("size > 0"), plan).select(
        "row", F.explode(F.array_repeat(F.lit(0), times))).select("row.*")


def shard(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Deal the mix into shards of equal row counts, repeated rows and empty texts included.

    Documents without an id have none in the result either.
    """
    keyed = Keyed(docs)
    dealt = shard_documents(keyed.docs)
    return dealt if keyed.first_own is None else dealt.withColumn(
        "doc_id", F.when(F.col("doc_id") < keyed.first_own, F.col("doc_id")))


STAGES = [
    ("quality classifier", keep_good),
    ("SimHash near-dedup", keep_one_of_each),
    ("benchmark decontamination", drop_benchmarks),
    ("mixing sources to target weights", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the whole documents table."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
