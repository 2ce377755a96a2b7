"""Exact token counts of texts and of all their prefixes.

No token of the vocabulary spans ASCII white space, so a text can be encoded
piece by piece. Dynamic programming over prefixes then needs one addition per
piece: tokens(prefix) = tokens(prefix without its last piece) + tokens(last
piece). The table of all prefixes answers how many tokens a truncated text
has, and where a token budget ends, without encoding anything again.

A piece's own count comes from the tokenizer itself, once per distinct piece
and worker. Texts repeat their words, so that is a small part of the work.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fleetbridge.session import ship_package

REMEMBERED_PIECES = 1_000_000


class PieceCounts(dict):
    """Tokens of a piece of UTF-8 text; asks the tokenizer for pieces it hasn't seen."""

    def __init__(self, definition: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()

    def __missing__(self, piece: bytes) -> int:
        if len(self) >= REMEMBERED_PIECES:
            self.clear()
        n = len(self.tokenizer.encode(piece.decode("utf-8"), add_special_tokens=False).ids)
        self[piece] = n
        return n


class PrefixTable:
    """Token counts of all prefixes of one text that end with a piece."""

    def __init__(self, text: bytes, counts: PieceCounts):
        self.text, self.counts = text, counts
        self.pieces = text.split()
        self.tokens = np.cumsum(np.fromiter(map(counts.__getitem__, self.pieces), np.int64,
                                            len(self.pieces)))

    @property
    def total(self) -> int:
        return int(self.tokens[-1]) if len(self.tokens) else 0

    def pieces_within(self, budget: int) -> int:
        """The most leading pieces that together have at most ``budget`` tokens."""
        return int(np.searchsorted(self.tokens, budget, side="right"))

    def cut(self, budget: int) -> int:
        """Bytes of the longest prefix of whole pieces within the budget; all if the text fits."""
        if self.total <= budget:
            return len(self.text)
        kept = self.pieces_within(budget)
        # Splitting once more, but only so far, leaves the rest of the text as the last part.
        after = self.text.split(None, kept)
        return len(self.text[:len(self.text) - len(after[kept])].rstrip()) if kept else 0

    def tokens_before(self, end: int) -> int:
        """Tokens of the text's first ``end`` bytes, which may end inside a piece."""
        pieces = self.text[:end].split()
        if not pieces:
            return 0
        whole = int(self.tokens[len(pieces) - 2]) if len(pieces) > 1 else 0
        return whole + self.counts[pieces[-1]]


def count_tokens(docs: DataFrame, tokenizer: str, budget: int = 2048) -> DataFrame:
    """Token count of each document and where a budget of tokens ends in it.

    Takes ``doc_id`` and ``text``; other columns are ignored. ``tokenizer``
    is the path of a tokenizers JSON file readable on Spark's driver, whose
    pre-tokenizer must separate at white space. Returns one row per input
    row: ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` (without begin or end
    tokens), ``over_limit`` (more than ``budget`` tokens) and ``cut_bytes``
    (length of the longest prefix of whole words within the budget). A null
    text counts as empty. An empty table gives no rows.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(tokenizer, encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())  # a vocabulary: a fixed few MB
    schema = "doc_id long, n_bytes long, n_tokens long, over_limit boolean, cut_bytes long"

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = PieceCounts(definition.value)
        for batch in batches:
            size, total, cut = [], [], []
            for text in batch.column("text"):
                table = PrefixTable(text.as_py(), counts)
                size.append(len(table.text))
                total.append(table.total)
                cut.append(table.cut(budget))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(size, pa.int64()), pa.array(total, pa.int64()),
                 pa.array([n > budget for n in total], pa.bool_()), pa.array(cut, pa.int64())],
                names=["doc_id", "n_bytes", "n_tokens", "over_limit", "cut_bytes"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.coalesce("text", F.lit("")).cast("binary").alias("text")
                       ).mapInArrow(count, schema)


def count_corpus_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Token counts of the whole documents table, with the tokenizer in TOKENIZER_DIR."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return count_tokens(spark.read.parquet(f"{tables}/documents.parquet"), tokenizer)
