"""Blocks of documents, and compact messages between blocks and shards.

Some operators look at every byte or word of a corpus and ask how often it
occurs elsewhere. One row per byte or word would be far more data than the
corpus. So documents are packed into blocks of a few megabytes. A block
collects its distinct questions, sorts them, and sends one compressed message
to each shard of the key space; the shard answers each block in the same order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetbridge.llm.common import stored
from fleetbridge.session import ship_package

BLOCK_BYTES = 16 << 20
NO_ID = np.iinfo(np.int64).max


def squeeze(values: np.ndarray) -> bytes:
    """Compress an array of numbers: equal bytes of neighbouring numbers stand together."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(len(values), values.itemsize).T
    return zstandard.ZstdCompressor(level=1).compress(planes.tobytes())


def unsqueeze(blob: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(blob), np.uint8)
    return np.ascontiguousarray(planes.reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def squeeze_sorted(keys: np.ndarray) -> bytes:
    """Compress ascending 64-bit keys by their differences."""
    return squeeze(np.diff(keys, prepend=np.uint64(0)))


def unsqueeze_sorted(blob: bytes) -> np.ndarray:
    return np.cumsum(unsqueeze(blob, np.uint64), dtype=np.uint64)


def shard_bounds(keys: np.ndarray, shards: int) -> np.ndarray:
    """Where each of the equal ranges of the key space begins in sorted keys, and the end."""
    limits = np.array([(k << 64) // shards for k in range(1, shards)], np.uint64)
    return np.concatenate([[0], np.searchsorted(keys, limits), [len(keys)]]).astype(np.int64)


class Block:
    """The documents of one block: ids, where each ends, and their texts one after the other."""

    def __init__(self, ids: np.ndarray, ends: np.ndarray, text: bytes):
        self.ids, self.ends, self.text = ids, ends, text
        self.starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)

    @classmethod
    def of(cls, table: pa.Table | pa.RecordBatch, row: int = 0) -> Block:
        ids, ends, text = (table.column(name)[row].as_py() for name in ("ids", "ends", "text"))
        return cls(np.frombuffer(ids, np.int64), np.frombuffer(ends, np.int64),
                   zstandard.ZstdDecompressor().decompress(text) if text else b"")

    def texts(self) -> Iterator[bytes]:
        for start, end in zip(self.starts.tolist(), self.ends.tolist(), strict=True):
            yield self.text[start:end]


def pack(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Write the documents as blocks: ``block`` (a unique number), ``ids``, ``ends``, ``text``.

    A null text counts as empty. Documents without an id get the largest
    number as id. Every row of the input is in one block.
    """
    ship_package(docs.sparkSession)

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, ids, texts, size = TaskContext.get().partitionId() << 32, [], [], 0

        def block() -> pa.RecordBatch:
            ends = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)))
            text = zstandard.ZstdCompressor(level=1).compress(b"".join(texts))
            return pa.RecordBatch.from_arrays(
                [pa.array([number], pa.int64()), pa.array([np.array(ids, np.int64).tobytes()]),
                 pa.array([ends.tobytes()]), pa.array([text], pa.binary())],
                names=["block", "ids", "ends", "text"])

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"),
                                    strict=True):
                ids.append(doc_id)
                texts.append(text.as_py())
                size += len(texts[-1])
                if size >= block_bytes:
                    yield block()
                    number, ids, texts, size = number + 1, [], [], 0
        if ids:
            yield block()

    return stored(docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(int(NO_ID))).alias("doc_id"),
        F.coalesce("text", F.lit("")).cast("binary").alias("text")
    ).mapInArrow(collect, "block long, ids binary, ends binary, text binary"), "blocks")
