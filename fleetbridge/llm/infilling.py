"""Rearrange texts so that a model learns to fill in the middle, and put them back.

A text is cut into prefix, middle and suffix; the middle moves to the end and
marks say which part is which. Texts are handled many at a time, as one run of
bytes. A cut moves everything behind it by the same number of bytes, so an
array that holds only the changes at the cuts, summed up along the run, gives
every byte its displacement. The bytes are then scattered to their new places
in one step. Restoring reads the cuts from the marks, works out the same
displacements and gathers the bytes back.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetbridge.session import ship_package

FORMS = np.array(["plain", "psm", "spm"], object)
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = range(3)
# The marks of prefix, suffix and middle are three characters each: <P>, <S>, <M>.
MARK_NAMES = np.frombuffer(b"PSM", np.uint8)
BYTES_AT_ONCE = 4 << 20


def text_slices(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """Cut batches where the texts of ``column`` reach a few megabytes; a longer text stands alone."""
    for batch in batches:
        sizes = np.cumsum([len(text.as_buffer()) for text in batch.column(column)])
        at = 0
        while at < len(batch):
            before = sizes[at - 1] if at else 0
            end = max(at + 1, int(np.searchsorted(sizes, before + BYTES_AT_ONCE, "right")))
            yield batch.slice(at, end - at)
            at = end


def _run_of_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one run of bytes, and where each begins in it, the end included."""
    texts = texts.cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    run = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    return run[offsets[0]:offsets[-1]], offsets - offsets[0]


def _texts(run: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(pa.string(), len(bounds) - 1, [
        None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(run)])


def _counted(flags: np.ndarray) -> np.ndarray:
    """How many flags are set before each position, the end included."""
    return np.concatenate([[0], np.cumsum(flags, dtype=np.int32)]).astype(np.int32, copy=False)


def _marks(run: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Where marks begin in the run; one that spans two texts is none."""
    at = np.flatnonzero((run[:-2] == ord("<")) & (run[2:] == ord(">"))) if len(run) > 2 else np.empty(0, np.int64)
    at = at[np.isin(run[at + 1], MARK_NAMES)]
    return at[at + 3 <= bounds[np.searchsorted(bounds, at, "right")]]


def displacements(parts: np.ndarray, forms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each byte of the plain texts stands in the rearranged ones.

    ``parts`` has a row per text: bytes of prefix, middle and suffix. Returns
    the places, the bounds of the rearranged texts and where the marks of
    prefix, suffix and middle begin for each text that isn't plain.
    """
    cuts = np.concatenate([np.zeros((len(parts), 1), np.int64), np.cumsum(parts, axis=1)], axis=1)
    sizes = cuts[:, -1]
    first = np.cumsum(sizes) - sizes
    bounds = np.concatenate([[0], np.cumsum(sizes + 9 * (forms != PLAIN))])
    prefix, middle, suffix = parts.T
    # Places of the three parts within their own text.
    new = np.select([(forms == PLAIN)[:, None], (forms == PREFIX_FIRST)[:, None]],
                    [cuts[:, :3], np.stack([0 * prefix + 3, prefix + suffix + 9, prefix + 6], axis=1)],
                    np.stack([suffix + 6, prefix + suffix + 9, 0 * prefix + 3], axis=1))
    shifts = (bounds[:-1, None] + new - first[:, None] - cuts[:, :3]).ravel()
    changes = np.zeros(int(sizes.sum()) + 1, np.int32)  # a column of texts is below 2 GB
    np.add.at(changes, (first[:, None] + cuts[:, :3]).ravel(), np.diff(shifts, prepend=0).astype(np.int32))
    places = np.cumsum(changes, out=changes)[:-1]
    places += np.arange(len(places), dtype=np.int32)
    marks = (bounds[:-1, None] + new - 3)[forms != PLAIN][:, [0, 2, 1]]
    return places, bounds, marks


def rearrange(run: np.ndarray, bounds: np.ndarray, draws: np.ndarray, plain: int,
              suffix_first: int) -> tuple[dict[str, np.ndarray], np.ndarray, np.ndarray]:
    """Cut and rearrange a run of texts; ``draws`` has four random numbers for each."""
    letter = ((run | np.uint8(32)) - np.uint8(97)) < 26
    character = (run & 0xC0) != 0x80
    # A unit is a run of letters or any other single character.
    unit = character.copy()
    unit[1:] &= ~(letter[1:] & letter[:-1])
    begins = bounds[:-1][np.diff(bounds) > 0]
    unit[begins] = True
    units = _counted(unit)
    n = (units[bounds[1:]] - units[bounds[:-1]]).astype(np.int64)
    cuts = np.sort(draws[:, :2] % (n + 1)[:, None], axis=1)
    cuts = np.searchsorted(units, units[bounds[:-1], None] + cuts, "right") - 1
    del units, unit, letter
    forms = np.where(draws[:, 3] % 100 < suffix_first, SUFFIX_FIRST, PREFIX_FIRST)
    forms[(n == 0) | (draws[:, 2] % 100 >= 100 - plain)] = PLAIN
    forms[np.searchsorted(bounds, _marks(run, bounds), "right") - 1] = PLAIN
    characters = _counted(character)
    counts = np.diff(characters[np.column_stack([bounds[:-1], cuts])], axis=1).astype(np.int64)
    del characters, character
    places, new_bounds, marks = displacements(
        np.diff(np.column_stack([bounds[:-1], cuts, bounds[1:]]), axis=1), forms)
    out = np.empty(new_bounds[-1], np.uint8)
    out[places] = run
    for k, name in enumerate(MARK_NAMES):
        for at, byte in enumerate((ord("<"), name, ord(">"))):
            out[marks[:, k] + at] = byte
    return {"n": n, "form": forms, "prefix": counts[:, 0], "middle": counts[:, 1]}, out, new_bounds


def restore(run: np.ndarray, bounds: np.ndarray, forms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The plain texts of a run of rearranged ones, and their bounds."""
    parts = np.zeros((len(forms), 3), np.int64)
    parts[:, 0] = np.diff(bounds)
    moved = forms != PLAIN
    marks = _marks(run, bounds)
    marks = marks[moved[np.searchsorted(bounds, marks, "right") - 1]].reshape(-1, 3)
    first, second, middle = (np.diff(np.column_stack([marks, bounds[1:][moved]]), axis=1) - [3, 3, 3]).T
    swapped = forms[moved] == SUFFIX_FIRST
    parts[moved] = np.column_stack([np.where(swapped, second, first), middle,
                                    np.where(swapped, first, second)])
    places, _, _ = displacements(parts, forms)
    return run[places], np.concatenate([[0], np.cumsum(parts.sum(axis=1))])


def fill_in_middle(docs: DataFrame, plain: int = 10, suffix_first: int = 20, seed: int = 1) -> DataFrame:
    """Rearranged texts for training a model to fill in the middle.

    Takes ``doc_id`` and ``text``; other columns are ignored. The text is cut
    between units (runs of letters A-Z in either case, and single other
    characters) at two places drawn from ``seed`` and doc_id. Returns one row
    per input row: ``doc_id``, ``n`` (units), ``form``, ``prefix_chars`` and
    ``middle_chars`` (characters, null for plain texts) and ``filled``, the
    new text:

    - ``psm``: ``<P>`` prefix ``<S>`` suffix ``<M>`` middle
    - ``spm``: ``<S>`` suffix ``<P>`` prefix ``<M>`` middle, for ``suffix_first`` percent
    - ``plain``: the text as it is, for ``plain`` percent, and for every text
      that is empty or contains a mark

    A null text counts as empty. Rows without a doc_id share one draw.
    Repeated rows are cut alike. An empty table gives no rows. Memory grows
    with the longest text, not with the number of texts.
    """
    ship_package(docs.sparkSession)

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            draws = np.frombuffer(b"".join(
                hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).digest()
                for key in batch.column("doc_id").to_pylist()), ">u4").reshape(-1, 8)[:, :4].astype(np.int64)
            found, out, bounds = rearrange(*_run_of_bytes(batch.column("text")), draws, plain, suffix_first)
            whole = found["form"] == PLAIN
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(found["n"]), pa.array(FORMS[found["form"]], pa.string()),
                 pa.array(found["prefix"], mask=whole), pa.array(found["middle"], mask=whole),
                 _texts(out, bounds)],
                names=["doc_id", "n", "form", "prefix_chars", "middle_chars", "filled"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.coalesce("text", F.lit("")).cast("binary").alias("text")).mapInArrow(
        transform, "doc_id long, n long, form string, prefix_chars long, middle_chars long, filled string")


def restore_texts(filled: DataFrame) -> DataFrame:
    """Add ``restored``: the text that ``filled`` was made of, read from it and ``form`` alone.

    Neither column may be null. All other columns stay as they are.
    """
    ship_package(filled.sparkSession)

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "filled"):
            forms = np.select([batch.column("form").to_numpy(zero_copy_only=False) == name for name in FORMS],
                              range(3))
            texts = _texts(*restore(*_run_of_bytes(batch.column("filled")), forms))
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], names=[*batch.schema.names, "restored"])

    return filled.mapInArrow(transform, T.StructType([*filled.schema, T.StructField("restored", T.StringType())]))


def fill_corpus(spark: SparkSession, tables: str) -> DataFrame:
    """The whole documents table, with checksums of the rearranged and the restored texts."""
    filled = fill_in_middle(spark.read.parquet(f"{tables}/documents.parquet"))
    return restore_texts(filled).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("filled", 256).alias("output_sha256"), F.sha2("restored", 256).alias("restored_sha256"))
