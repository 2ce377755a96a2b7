"""A text quality classifier learned from trusted good texts and unlabelled ones.

Positive-unlabelled learning: the trusted texts show what good texts look like,
the unlabelled ones are a mixture of good and bad. With the share of good texts
(the class prior) the loss on bad texts follows as the loss on the mixture less
the good texts' part in it. That estimate can fall below zero when the model
overfits; the non-negative risk steps back up from there.

The inputs are the shape of a text, not its topic: shares of single bytes,
repeated words and lines, and lengths.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetbridge.session import ship_package

BYTES = 128  # ASCII one by one; all other bytes count as one more
FEATURES = BYTES + 1 + 7


def features(text: bytes) -> np.ndarray:
    """The shape of a text as numbers; an empty text gives zeros."""
    if not text:
        return np.zeros(FEATURES, np.float32)
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    shares = np.sqrt(np.append(counts[:BYTES], counts[BYTES:].sum()) / len(text))
    words, lines = text.split(), text.split(b"\n")
    n = max(len(words), 1)
    return np.concatenate([shares, [
        np.log1p(len(words)), len(set(words)) / n, np.sqrt(len(set(words)) / n),
        sum(map(bytes.__eq__, words, words[1:])) / n, len(set(lines)) / len(lines),
        np.log(len(text) / n), np.log1p(len(text) / len(lines))]]).astype(np.float32)


@dataclass
class QualityModel:
    """A logistic model on standardised features; ``prior`` is the share of good texts."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    bias: float
    prior: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability that each text is good, from its features."""
        inputs = np.clip((rows - self.mean) / self.scale, -8, 8)
        return 1 / (1 + np.exp(-np.clip(inputs @ self.weights + self.bias, -30, 30)))


def fit(good: np.ndarray, mixed: np.ndarray, prior: float, steps: int = 600,
        rate: float = 0.03, decay: float = 1e-4) -> QualityModel:
    """Minimise the non-negative unbiased risk with the logistic loss, by Adam."""
    if not len(good) or not len(mixed) or prior <= 0:
        return QualityModel(np.zeros(FEATURES), np.ones(FEATURES), np.zeros(FEATURES),
                            0.0 if prior > 0 or not len(mixed) else -4.0, prior)
    model = QualityModel(mixed.mean(axis=0), mixed.std(axis=0) + 1e-3, np.zeros(FEATURES), 0.0, prior)

    def standard(rows: np.ndarray) -> np.ndarray:
        rows = np.clip((rows - model.mean) / model.scale, -8, 8)
        return np.column_stack([rows, np.ones(len(rows))]).astype(np.float32)

    good, mixed = standard(good), standard(mixed)
    # One type throughout, or every product would first copy the whole matrix.
    weights = np.zeros(FEATURES + 1, np.float32)
    shrink = np.append(np.full(FEATURES, decay), 0).astype(np.float32)
    speed, power = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        g, u = good @ weights, mixed @ weights
        p_good, p_mixed = 1 / (1 + np.exp(-g)), 1 / (1 + np.exp(-u))
        bad_risk = np.logaddexp(0, u).mean() - prior * np.logaddexp(0, g).mean()
        as_good = prior * (good.T @ (p_good - 1)) / len(good)
        as_bad = mixed.T @ p_mixed / len(mixed) - prior * (good.T @ p_good) / len(good)
        gradient = as_good + as_bad if bad_risk >= 0 else -as_bad
        gradient = (gradient + shrink * weights).astype(np.float32)
        speed = 0.9 * speed + 0.1 * gradient
        power = 0.999 * power + 0.001 * gradient ** 2
        weights = weights - rate * (speed / (1 - 0.9 ** step)) / (
            np.sqrt(power / (1 - 0.999 ** step)) + 1e-8)
    model.weights, model.bias = weights[:-1].astype(float), float(weights[-1])
    return model


def held_out(doc_id: Column) -> Column:
    """A fifth of the documents, by a checksum of the id, that is never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def _feature_rows(docs: DataFrame, ids: DataFrame) -> np.ndarray:
    """Features of the documents whose ids are in a bounded list, one row for each id."""
    ship_package(docs.sparkSession)

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [features(text.as_py()).tobytes() for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(rows, pa.binary())],
                                             names=["doc_id", "features"])

    found = (docs.join(F.broadcast(ids), "doc_id")
             .select(F.col("doc_id").cast("long").alias("doc_id"),
                     F.coalesce("text", F.lit("")).cast("binary").alias("text"))
             .mapInArrow(compute, "doc_id long, features binary")
             .groupBy("doc_id").agg(F.min("features").alias("features"))
             .toArrow().column("features").to_pylist())
    return np.frombuffer(b"".join(found), np.float32).reshape(-1, FEATURES)


def train_quality(docs: DataFrame, labels: DataFrame, sample: int = 12_000) -> QualityModel:
    """Learn from at most ``sample`` good and ``sample`` unlabelled documents.

    Good are documents with ``quality`` 1 in ``labels``. The unlabelled ones
    are drawn from all documents, whatever their label. Both are drawn by a
    hash of the id, never from the held-out fifth. The class prior is the
    share of good ones among the labels outside that fifth. Nulls are skipped.
    """
    known = labels.filter(~held_out(F.col("doc_id")) & F.col("quality").isNotNull())
    prior = known.agg(F.avg((F.col("quality") == 1).cast("double"))).first()[0]

    def draw(rows: DataFrame) -> DataFrame:
        return rows.select("doc_id").filter("doc_id is not null").distinct().orderBy(
            F.xxhash64("doc_id", F.lit(5)), "doc_id").limit(sample)

    good = draw(known.filter("quality = 1"))
    mixed = draw(docs.filter(~held_out(F.col("doc_id"))))
    return fit(_feature_rows(docs, good), _feature_rows(docs, mixed), 0.5 if prior is None else prior)


def score_quality(docs: DataFrame, model: QualityModel, threshold: float = 0.3) -> DataFrame:
    """Quality of each document.

    Takes ``doc_id`` and ``text``; other columns are ignored. Returns one row
    per input row: ``doc_id``, ``held_out``, ``score`` (0 to 1) and
    ``predicted`` (1 if the score reaches the threshold). A null text counts
    as empty; an empty text has a score like any other. An empty table gives
    no rows.
    """
    ship_package(docs.sparkSession)

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.stack([features(text.as_py()) for text in batch.column("text")]
                            ) if batch.num_rows else np.empty((0, FEATURES))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(model.score(rows), pa.float64())],
                names=["doc_id", "score"])

    scored = docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                         F.coalesce("text", F.lit("")).cast("binary").alias("text")
                         ).mapInArrow(compute, "doc_id long, score double")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))


def score_corpus(spark: SparkSession, tables: str) -> DataFrame:
    """Quality of the whole documents table, learned from the labels table."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    return score_quality(docs, train_quality(docs, spark.read.parquet(f"{tables}/labels.parquet")))
