"""Near-duplicate texts by SimHash, searched with the generalised pigeonhole principle.

A text's fingerprint has 64 bits; similar texts differ in few of them. To find
all pairs within ``distance`` bits, the bits are grouped into parts and each
part gets a threshold of its own, -1 or more. If the thresholds plus one add
up to ``distance + 1``, every pair within the distance is within the threshold
in some part. So each fingerprint is looked up in each part, under its own
value and all values within the part's threshold, and what is found is
verified on all 64 bits.

Bits that tend to agree with each other go into the same part, because a pair
that agrees in one of them says little by agreeing in the others. How many
parts there are and what threshold each gets comes from dynamic programming on
the expected numbers of probes and candidates.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetbridge.llm.common import stored
from fleetbridge.llm.components import components
from fleetbridge.session import ship_package

BITS, SEED = 64, 42
# A probe is a row that is shuffled; a candidate is only compared in passing.
PROBE_COST, CANDIDATE_COST = 8.0, 1.0
SHINGLES_AT_ONCE = 1 << 17


def shingle_hashes(text: bytes, words: int) -> np.ndarray:
    """XXH64 of each run of ``words`` words, lower-cased in A-Z; of all words if there are fewer."""
    found = text.lower().split()
    if not found:
        return np.empty(0, np.uint64)
    joined = b" ".join(found)
    ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(words, len(found))
    view = memoryview(joined)
    parts = map(view.__getitem__, map(slice, starts[:len(found) - width + 1].tolist(),
                                      ends[width - 1:].tolist()))
    return np.fromiter(map(xxhash.xxh64_intdigest, parts, repeat(SEED)), np.uint64,
                       len(found) - width + 1)


def fingerprint(hashes: np.ndarray) -> int:
    """Each bit is 1 if it is set in over half the hashes. Returned as a signed 64-bit number."""
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), SHINGLES_AT_ONCE):
        bits = np.unpackbits(hashes[at:at + SHINGLES_AT_ONCE, None].view(np.uint8), axis=1,
                             bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, words: int = 4) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (long) of each row; a null text counts as empty."""
    ship_package(docs.sparkSession)

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(shingle_hashes(text.as_py(), words))
                      for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(prints, pa.int64())],
                names=["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.coalesce("text", F.lit("")).cast("binary").alias("text")
                       ).mapInArrow(compute, "doc_id long, fingerprint long")


def _joint_counts(prints: DataFrame) -> tuple[int, np.ndarray]:
    """How many fingerprints there are, and for each two bits how many have both set."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both, n = np.zeros((BITS, BITS)), 0
        for batch in batches:
            values = batch.column("fingerprint").to_numpy(zero_copy_only=False)
            bits = np.unpackbits(values.astype(np.int64)[:, None].view(np.uint8), axis=1,
                                 bitorder="little").astype(np.float32)
            both += bits.T @ bits
            n += len(values)
        cells = np.concatenate([both.ravel(), [n]]).astype(np.int64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(len(cells)), pa.int64()), pa.array(cells, pa.int64())],
            names=["cell", "n"])

    found = np.zeros(BITS * BITS + 1)
    sums = prints.select("fingerprint").mapInArrow(count, "cell long, n long")
    for row in sums.groupBy("cell").agg(F.sum("n").alias("n")).collect():  # 4,097 rows
        found[row["cell"]] = row["n"]
    return int(found[-1]), found[:-1].reshape(BITS, BITS)


def plan_parts(n: int, both: np.ndarray, distance: int) -> list[tuple[list[int], int]]:
    """Parts of the fingerprint, as lists of bits, and the threshold of each (-1: not probed)."""
    n = max(n, 1)  # without costs, any number of probes would do
    share = both / n
    ones = np.diag(share)
    spread = np.sqrt(np.maximum(ones * (1 - ones), 1e-9))
    related = np.abs((share - np.outer(ones, ones)) / np.outer(spread, spread))
    np.fill_diagonal(related, 0)
    differ = 2 * ones * (1 - ones)  # chance that two fingerprints differ in the bit
    best = (np.inf, [])
    for parts in range(2, distance + 2):
        left, groups = set(range(BITS)), []
        for k in range(parts):
            width = BITS // parts + (k < BITS % parts)
            group = [max(left, key=lambda b: (related[b, list(left)].sum(), -b))]
            left.remove(group[0])
            while len(group) < width:
                group.append(max(left, key=lambda b: (related[b, group].sum(), -b)))
                left.remove(group[-1])
            groups.append(sorted(group))
        # plans[s]: least cost of the parts so far whose thresholds plus one add up to s.
        plans = {0: (0.0, [])}
        for group in groups:
            chance = np.array([1.0])  # of 0, 1, ... differing bits in the part
            for bit in group:
                chance = np.convolve(chance, [1 - differ[bit], differ[bit]])
            costs = [0.0]
            for t in range(distance + 1):
                probes = sum(comb(len(group), k) for k in range(t + 1))
                costs.append(n * (1 + probes) * PROBE_COST
                             + n * n / 2 * chance[:t + 1].sum() * CANDIDATE_COST)
            plans = {s: min(((cost + costs[s - before], [*taken, s - before - 1])
                             for before, (cost, taken) in plans.items() if before <= s))
                     for s in range(distance + 2)}
        cost, thresholds = plans[distance + 1]
        if cost < best[0]:
            best = (cost, list(zip(groups, thresholds, strict=True)))
    return best[1]


def _signed(bits: list[int] | tuple[int, ...]) -> int:
    value = sum(1 << b for b in bits)
    return value - (1 << BITS) if value >> (BITS - 1) else value


def near_pairs(prints: DataFrame, distance: int) -> DataFrame:
    """Links ``a``, ``b`` between fingerprints at most ``distance`` bits apart.

    ``prints`` is a stored table of distinct fingerprints with an ``id`` each.
    A pair may come more than once.
    """
    parts = [(k, bits, t) for k, (bits, t) in
             enumerate(plan_parts(*_joint_counts(prints), distance)) if t >= 0]

    def values(part: int, bits: list[int], flips: list[int]) -> Column:
        own = F.col("fingerprint").bitwiseAND(F.lit(_signed(bits)))
        return F.transform(F.array(*[F.lit(flip).cast("long") for flip in flips]), lambda flip: F.struct(
            F.lit(part).alias("part"), own.bitwiseXOR(flip).alias("value")))

    own_values = F.concat(*[values(k, bits, [0]) for k, bits, _ in parts])
    near_values = F.concat(*[
        values(k, bits, [_signed(flip) for n in range(t + 1) for flip in combinations(bits, n)])
        for k, bits, t in parts])
    index = prints.select("id", "fingerprint", F.explode(own_values).alias("key")).select(
        F.col("key.part").alias("part"), F.col("key.value").alias("value"),
        F.col("id").alias("b"), F.col("fingerprint").alias("other"))
    probes = prints.select("id", "fingerprint", F.explode(near_values).alias("key")).select(
        F.col("key.part").alias("part"), F.col("key.value").alias("value"),
        F.col("id").alias("a"), "fingerprint")
    near = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("other"))) <= distance
    same = (probes["part"] == index["part"]) & (probes["value"] == index["value"])
    return probes.join(index, same & (F.col("a") < F.col("b")) & near).select("a", "b")


def near_duplicates(docs: DataFrame, words: int = 4, distance: int = 4) -> DataFrame:
    """The group of near-duplicates that each document belongs to.

    Takes ``doc_id`` and ``text``; other columns are ignored. Returns one row
    per input row: ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and
    ``component_id``, the smallest doc_id that can be reached over links
    between fingerprints at most ``distance`` bits apart. Texts without words
    (null, empty, white space) have the fingerprint zero and are linked like
    any other. Equal fingerprints are searched once, so large groups of
    copies add no work. Rows without a doc_id get a component only if a
    document with one is in it. An empty table gives no rows.
    """
    rows = stored(fingerprints(docs, words), "fingerprints")
    # Fingerprints are numbers and distinct, so they name the nodes themselves.
    distinct = stored(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
                      .withColumn("id", F.col("fingerprint")), "prints")
    groups = stored(distinct.join(components(near_pairs(distinct, distance)), F.col("id") == F.col("node"), "left")
                    .select("id", F.coalesce("component", "id").alias("component"), "first_id"), "print-groups")
    names = groups.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = groups.join(names, "component").select(F.col("id").alias("fingerprint"), "component_id")
    return rows.join(named, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id")


def group_corpus(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate groups of the whole documents table."""
    return near_duplicates(spark.read.parquet(f"{tables}/documents.parquet"))
