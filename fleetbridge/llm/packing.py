"""Pack tokenised examples into training sequences by vector bin packing.

A sequence has room for so many tokens, so many segments and so many tokens
that bear loss. Each example is a vector of what it needs of the three. The
dot-product heuristic fills one sequence at a time: of the examples that
still fit it takes the one whose needs agree best with the room that is left,
so a dimension with much room left attracts examples that use it. When nothing
fits, the longest example is cut to fill the gap.

Every task packs the rows of its own partition, out of a pool of a fixed
size, so nothing is shuffled and memory doesn't grow with the table.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fleetbridge.llm.infilling import text_slices
from fleetbridge.session import ship_package

POOL = 1024
LEAST_CUT = 16  # tokens; a smaller gap is padded rather than filled with a scrap of text
# Words that a worker remembers at most: some 200 bytes each, and their characters.
REMEMBERED_WORDS, REMEMBERED_BYTES = 2_000_000, 64 << 20


@dataclass(frozen=True)
class Limits:
    """What one sequence holds at most."""

    tokens: int = 2048
    segments: int = 128
    loss_tokens: int = 2048


class Piece(NamedTuple):
    """Part of an example: its place there, its token ids and how many of them bear no loss, all in front."""

    doc_id: int | None
    start: int
    ids: bytes
    silent: int
    doc_tokens: int

    @property
    def needs(self) -> tuple[int, int, int]:
        size = len(self.ids) // 4
        return size, 1, size - min(self.silent, size)

    def split(self, at: int) -> tuple[Piece, Piece]:
        return (self._replace(ids=self.ids[:4 * at], silent=min(self.silent, at)),
                self._replace(start=self.start + at, ids=self.ids[4 * at:], silent=max(self.silent - at, 0)))


class Packer:
    """A pool of pieces and the sequences made of them."""

    def __init__(self, limits: Limits):
        self.limits = np.array([limits.tokens, limits.segments, limits.loss_tokens])
        self.needs = np.zeros((3, POOL + 1 + limits.segments), np.int64)
        self.pieces: list[Piece] = []

    def put(self, piece: Piece) -> None:
        self.needs[:, len(self.pieces)] = piece.needs
        self.pieces.append(piece)

    def take(self, k: int) -> Piece:
        piece, last = self.pieces[k], self.pieces.pop()
        if k < len(self.pieces):
            self.pieces[k] = last
            self.needs[:, k] = self.needs[:, len(self.pieces)]
        return piece

    def _most(self, piece: Piece, room: np.ndarray) -> int:
        """How many of the piece's first tokens fit."""
        return min(piece.needs[0], int(room[0]), piece.silent + int(room[2]))

    def add(self, piece: Piece) -> Iterator[list[Piece]]:
        """Put an example into the pool; yields sequences when the pool is full."""
        while piece.ids:
            head, piece = piece.split(self._most(piece, self.limits))
            self.put(head)
            while len(self.pieces) >= POOL:
                yield self.sequence()

    def sequence(self) -> list[Piece]:
        """Make one sequence out of the pool."""
        room, taken = self.limits.copy(), []
        while self.pieces and room[0] and room[1]:
            needs = self.needs[:, :len(self.pieces)]
            fits = (needs <= room[:, None]).all(axis=0)
            if fits.any():
                piece = self.take(int(np.argmax(np.where(fits, (room / self.limits ** 2) @ needs, -1))))
            else:
                piece = self.take(int(np.argmax(needs[0])))
                size = self._most(piece, room)
                if size < LEAST_CUT:
                    self.put(piece)
                    break
                piece, rest = piece.split(size)
                self.put(rest)
            taken.append(piece)
            room -= piece.needs
        if room[0] < LEAST_CUT:
            return taken
        # Nothing else can fill it, so it ends at a power of two, where no padding is needed.
        left = 1 << (int(self.limits[0] - room[0]).bit_length() - 1)
        kept = []
        for piece in taken:
            head, rest = piece.split(min(left, piece.needs[0]))
            left -= head.needs[0]
            kept += [head] if head.ids else []
            if rest.ids:
                self.put(rest)
        return kept


class WordIds:
    """Token ids of texts, put together from those of their words; each distinct word is encoded once.

    The tokenizer must separate at white space.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids, self.ends, self.size = np.empty(0, np.uint32), np.zeros(1, np.int64), 0

    def learn(self, words: list[str]) -> None:
        found = [word.ids for word in self.tokenizer.encode_batch(words, add_special_tokens=False)]
        self.known.update(zip(words, range(len(self.known), len(self.known) + len(words)), strict=True))
        ends = np.cumsum([len(ids) for ids in found]) + self.ends[-1]
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(found), np.uint32)])
        self.ends = np.concatenate([self.ends, ends])
        self.size += sum(map(len, words))

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each text."""
        if self.size > REMEMBERED_BYTES or len(self.known) > REMEMBERED_WORDS:
            self.forget()
        words = pc.ascii_split_whitespace(texts)
        coded = pc.dictionary_encode(words.flatten())
        distinct = coded.dictionary.to_pylist()
        if new := [word for word in distinct if word not in self.known]:
            self.learn(new)
        number = np.fromiter(map(self.known.__getitem__, distinct), np.int64, len(distinct))
        number = number[coded.indices.to_numpy()]
        first, sizes = self.ends[number], self.ends[number + 1] - self.ends[number]
        ends = np.cumsum(sizes)
        ids = self.ids[np.arange(sizes.sum()) + np.repeat(first - ends + sizes, sizes)]
        bounds = np.concatenate([[0], ends])[np.cumsum(words.value_lengths().to_numpy())]
        return np.split(ids, bounds[:-1])


@lru_cache(maxsize=1)
def _word_ids(definition: str) -> WordIds:
    """One per Python worker, so that later tasks know the words of earlier ones."""
    return WordIds(definition)


def pack_examples(examples: DataFrame, tokenizer: str, limits: Limits = Limits(), end_id: int = 1) -> DataFrame:
    """Pack examples into sequences for training.

    Takes ``doc_id``, ``text`` and, for instruction data, ``prompt``: what
    stands before the text and bears no loss. Other columns are ignored.
    ``tokenizer`` is the path of a tokenizers JSON file readable on Spark's
    driver, whose pre-tokenizer must separate at white space. An example is the
    ids of prompt and text, then ``end_id``. Examples that fit are kept whole
    unless a gap is left that nothing else fills.

    Returns one row per piece of an example: ``doc_id``, ``start`` (tokens of
    the example before it), ``length``, ``loss_tokens``, ``doc_tokens`` (of
    the whole example), ``sequence_id``, ``offset`` (place in the sequence)
    and ``ids`` (32-bit little-endian). Sequences have ``limits.tokens``
    tokens, up to 15 fewer, or a power of two. Null texts and prompts count as
    empty, so every row has a piece, if only for ``end_id``. Repeated rows are
    examples of their own. An empty table gives no rows.
    """
    spark = examples.sparkSession
    ship_package(spark)
    with open(tokenizer, encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())  # a vocabulary: a fixed few MB
    end = np.array([end_id], np.uint32)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, packer = _word_ids(definition.value), Packer(limits)
        number, rows = TaskContext.get().partitionId() << 32, []

        def lay_out(sequence: list[Piece]) -> None:
            nonlocal number
            offset = 0
            for piece in sequence:
                size, _, loss = piece.needs
                rows.append((piece.doc_id, piece.start, size, loss, piece.doc_tokens, number, offset, piece.ids))
                offset += size
            number += 1

        def batch_of_rows() -> pa.RecordBatch:
            columns = [pa.array(column, pa.int64()) for column in list(zip(*rows, strict=True))[:-1]]
            ids = pa.array([row[-1] for row in rows], pa.binary())
            rows.clear()
            return pa.RecordBatch.from_arrays([*columns, ids], names=[
                "doc_id", "start", "length", "loss_tokens", "doc_tokens", "sequence_id", "offset", "ids"])

        for batch in text_slices(batches, "text"):
            parts = zip(batch.column("doc_id").to_pylist(), words.encode(batch.column("prompt")),
                        words.encode(batch.column("text")), strict=True)
            for doc_id, prompt, text in parts:
                ids = np.concatenate([prompt, text, end])
                for sequence in packer.add(Piece(doc_id, 0, ids.tobytes(), len(prompt), len(ids))):
                    lay_out(sequence)
                if len(rows) >= POOL:
                    yield batch_of_rows()
        while packer.pieces:
            lay_out(packer.sequence())
        if rows:
            yield batch_of_rows()

    prompt = F.col("prompt") if "prompt" in examples.columns else F.lit(None)
    return examples.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"),
        F.coalesce(prompt.cast("string"), F.lit("")).alias("prompt"),
    ).mapInArrow(pack, "doc_id long, start long, length long, loss_tokens long, doc_tokens long, "
                       "sequence_id long, offset long, ids binary")


def pack_corpus(spark: SparkSession, tables: str) -> DataFrame:
    """The whole documents table in sequences of 2048 tokens, with the tokenizer in TOKENIZER_DIR."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    return pack_examples(docs, tokenizer).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
        "offset", "loss_tokens")
