"""Score texts with a language model learned from the same corpus.

A word's probability depends on the word before it and falls back on the
word's own frequency: (count of the pair + B * p(word)) / (count of the context
+ B). The counts are too many for one machine, so the key space of contexts is
split into shards. Each block of documents sends every shard its distinct word
pairs with their counts. The shard adds them up, builds a trie of its part of
the model and answers the block's pairs, in the order in which they were asked.
"""

from __future__ import annotations

import tempfile
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetbridge.llm.blocks import (
    NO_ID,
    Block,
    pack,
    shard_bounds,
    squeeze,
    squeeze_sorted,
    unsqueeze,
    unsqueeze_sorted,
)
from fleetbridge.llm.common import stored
from fleetbridge.llm.trie import SUCCESSOR_BITS, PairTrie, share_of

END = b" "  # can't be a word
BACKING = 50.0
LOW = np.uint64((1 << SUCCESSOR_BITS) - 1)


class Numbered(dict):
    """Numbers words in the order in which they come."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def held_out(doc_id: int) -> bool:
    """A tenth of the documents, by a checksum of the id, that is never learned from."""
    return doc_id != NO_ID and zlib.crc32(str(doc_id).encode()) % 10 == 0


class BlockPairs:
    """The tokens of a block, its distinct contexts and its distinct pairs, both ascending."""

    def __init__(self, block: Block):
        numbers, streams = Numbered({END: 0}), []
        for text in block.texts():
            words = text.lower().split()
            words.append(END)
            streams.append(np.fromiter(map(numbers.__getitem__, words), np.int32, len(words)))
        self.lengths = np.fromiter(map(len, streams), np.int64, len(streams))
        self.held_out = np.fromiter(map(held_out, block.ids.tolist()), bool, len(streams))
        keys = np.fromiter(map(xxhash.xxh64_intdigest, numbers), np.uint64, len(numbers))
        order = np.argsort(keys)
        rank = np.empty(len(keys), np.int32)
        rank[order] = np.arange(len(keys), dtype=np.int32)
        self.contexts = keys[order]
        self.token = rank[np.concatenate(streams)]
        # An end comes before the first word of each text.
        self.context = np.concatenate([[rank[0]], self.token[:-1]])
        pairs = (self.context.astype(np.uint64) << np.uint64(SUCCESSOR_BITS)) | (
            self.contexts[self.token] & LOW)
        self.pairs, pair = np.unique(pairs, return_inverse=True)
        self.pair = pair.astype(np.int32)

    def parts(self, shards: int) -> Iterator[tuple[int, int, int, int]]:
        """For each shard its range of contexts and of pairs."""
        at = shard_bounds(self.contexts, shards)
        pair_at = np.searchsorted(self.pairs, at.astype(np.uint64) << np.uint64(SUCCESSOR_BITS))
        return zip(at[:-1], at[1:], pair_at[:-1], pair_at[1:], strict=True)


def _ask(blocks: DataFrame, shards: int) -> DataFrame:

    def messages(number: int, block: Block) -> pa.RecordBatch:
        own = BlockPairs(block)
        learned = np.bincount(own.pair[np.repeat(~own.held_out, own.lengths)],
                              minlength=len(own.pairs)).astype(np.uint32)
        return pa.RecordBatch.from_pylist([{
            "shard": shard, "block": number, "contexts": squeeze_sorted(own.contexts[a:b]),
            "followers": squeeze(np.bincount(
                (own.pairs[c:d] >> np.uint64(SUCCESSOR_BITS)).astype(np.int64) - a,
                minlength=b - a).astype(np.uint32)),
            "successors": squeeze(own.pairs[c:d] & LOW), "counts": squeeze(learned[c:d])}
            for shard, (a, b, c, d) in enumerate(own.parts(shards))])

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                # Nothing of a block is kept while the next one is read.
                yield messages(batch.column("block")[row].as_py(), Block.of(batch, row))

    return blocks.mapInArrow(ask, "shard long, block long, contexts binary, followers binary, "
                                  "successors binary, counts binary")


def _answer(table: pa.Table) -> pa.Table:
    """Add up a shard's pairs, build its trie, and look up what each block asked for."""

    def column(name: str, kind: type) -> list[np.ndarray]:
        return [unsqueeze(blob.as_py(), kind) for blob in table.column(name)]

    asked = [unsqueeze_sorted(blob.as_py()) for blob in table.column("contexts")]
    successors, followers = column("successors", np.uint64), column("followers", np.uint32)
    contexts = np.unique(np.concatenate(asked))
    pairs = np.concatenate([
        (np.repeat(np.searchsorted(contexts, own), n).astype(np.uint64) << np.uint64(SUCCESSOR_BITS))
        | following for own, n, following in zip(asked, followers, successors, strict=True)])
    counts = np.concatenate(column("counts", np.uint32))
    learned = counts > 0
    pairs, place = np.unique(pairs[learned], return_inverse=True)
    counts = np.bincount(place, counts[learned], len(pairs))
    totals = np.bincount((pairs >> np.uint64(SUCCESSOR_BITS)).astype(np.int64), counts, len(contexts))
    with tempfile.TemporaryDirectory() as folder:
        PairTrie.build(contexts, pairs, counts, totals, BACKING).save(folder)
        trie = PairTrie.load(folder)
        codes = [squeeze(trie.look_up(np.repeat(own, n), following))
                 for own, n, following in zip(asked, followers, successors, strict=True)]
    known = [squeeze(totals[np.searchsorted(contexts, own)].astype(np.uint64)) for own in asked]
    n = table.num_rows
    return pa.table({
        "block": table.column("block"), "shard": table.column("shard"),
        "known": pa.array(known, pa.binary()), "codes": pa.array(codes, pa.binary()),
        "tokens": pa.array([int(totals.sum())] * n, pa.int64()),
        "words": pa.array([int((totals > 0).sum())] * n, pa.int64())})


def score_texts(docs: DataFrame) -> DataFrame:
    """Learn from nine tenths of the documents and score all of them.

    Takes ``doc_id`` and ``text``; other columns are ignored. Tokens are the
    words of the text, lower-cased in A-Z, and one end. Returns one row per
    input row: ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens that
    occur in what was learned from), ``train_tokens`` (how many that were),
    ``base_score`` (base-10 log-probability by the words' frequencies alone)
    and ``score`` (by the model). A null text counts as empty: it has an end
    only. Repeated rows count each. Rows without an id are learned from. An
    empty table gives no rows.
    """
    blocks = pack(docs)
    shards = max(1, blocks.count())
    answers = stored(_ask(blocks, shards).groupBy("shard").applyInArrow(
        _answer, "block long, shard long, known binary, codes binary, tokens long, words long"),
        "model-answers")
    sums = answers.groupBy("shard").agg(F.max("tokens").alias("tokens"), F.max("words").alias("words"))
    tokens, words = sums.agg(F.coalesce(F.sum("tokens"), F.lit(0)),
                             F.coalesce(F.sum("words"), F.lit(0))).first()

    def score(blocks: pa.Table, answers: pa.Table) -> pa.Table:
        block = Block.of(blocks)
        own = BlockPairs(block)
        answers = answers.sort_by("shard")
        known = np.concatenate([unsqueeze(b.as_py(), np.uint64) for b in answers.column("known")])
        codes = np.concatenate([unsqueeze(b.as_py(), np.uint8) for b in answers.column("codes")])
        alone = (known + 0.1) / (tokens + 0.1 * (words + 1))
        first = np.cumsum(own.lengths) - own.lengths
        backed = BACKING / (known + BACKING)
        model = np.log10(share_of(codes)[own.pair] + backed[own.context] * alone[own.token])
        return pa.table({
            "doc_id": block.ids, "held_out": own.held_out, "n_tokens": own.lengths,
            "n_known": np.add.reduceat((known > 0)[own.token].astype(np.int64), first),
            "train_tokens": np.full(len(first), tokens, np.int64),
            "base_score": np.add.reduceat(np.log10(alone)[own.token], first),
            "score": np.add.reduceat(model, first)})

    scored = blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        score, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
               "base_score double, score double")
    return scored.withColumn("doc_id", F.nullif("doc_id", F.lit(int(NO_ID))))


def score_corpus(spark: SparkSession, tables: str) -> DataFrame:
    """Language-model scores of the whole documents table."""
    return score_texts(spark.read.parquet(f"{tables}/documents.parquet"))
