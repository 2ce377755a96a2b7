"""Remove passages that an earlier document already has.

A byte goes if it lies in a string of ``WINDOW`` bytes that also starts in a
document with a smaller id. To find such strings without comparing all of
them, each text has anchors: runs of ``GRAM`` bytes with the smallest hash in
some window. Equal windows have equal anchors at the same place, so only
windows around anchors that several documents share can repeat. These anchors
go with the bytes around them to the shard of their hash, where the windows
are put in order as suffixes and equal ones stand together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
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
from fleetbridge.llm.suffixes import sort_suffixes

WINDOW, GRAM = 50, 24
BEFORE = WINDOW - GRAM  # bytes of a window that can stand before its anchor
WINDOWS = BEFORE + 1  # windows around an anchor
CUT = BEFORE + WINDOW  # bytes that these windows span
ROW = CUT + 4  # with how many of them belong to the document, before and after
PIECE = 1 << 17
ROWS_AT_ONCE = 1 << 16


def words_at(data: np.ndarray, kind: str = "<u8") -> np.ndarray:
    """The eight bytes that begin at each position, as one number."""
    out = np.empty(max(0, len(data) - 7), np.uint64)
    for shift in range(min(8, len(out))):
        whole = (len(data) - shift) // 8 * 8
        out[shift::8] = data[shift:shift + whole].view(kind)
    return out


def _slide(pick: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """The smallest or largest of each ``width`` neighbours."""
    span = 1
    while span * 2 <= width:
        values, span = pick(values[:-span], values[span:]), span * 2
    rest = width - span
    return pick(values[:-rest], values[rest:]) if rest else values


def anchors(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Hash and position of the anchors of a block, in order of hash and position."""
    data = np.frombuffer(block.text, np.uint8)
    total = len(data) - GRAM + 1
    hashes, places = [np.empty(0, np.uint64)], [np.empty(0, np.int32)]
    for begin in range(0, total, PIECE):
        low, high = max(0, begin - BEFORE), min(total, begin + PIECE + BEFORE)
        word = words_at(data[low:high + GRAM - 1])
        h = word[:high - low] * np.uint64(0x9E3779B97F4A7C15)
        for shift, factor in ((8, 0xC2B2AE3D27D4EB4F), (16, 0x165667B19E3779F9)):
            h ^= h >> np.uint64(31)
            h += word[shift:shift + high - low]
            h *= np.uint64(factor)
        h ^= h >> np.uint64(32)
        if len(h) < WINDOWS:
            continue
        smallest = np.pad(_slide(np.minimum, h, WINDOWS), BEFORE)
        found = np.nonzero(h == _slide(np.maximum, smallest, WINDOWS))[0] + low
        found = found[(found >= begin) & (found < begin + PIECE)]
        found = found[found + GRAM <= block.ends[np.searchsorted(block.ends, found, side="right")]]
        # Anchors have small hashes; a second factor spreads them over the key space again.
        hashes.append(h[found - low] * np.uint64(0xD6E8FEB86659FD93))
        places.append(found.astype(np.int32))
    key, place = np.concatenate(hashes), np.concatenate(places)
    order = np.argsort(key, kind="stable")
    return key[order], place[order]


def _first_of_each(key: np.ndarray) -> np.ndarray:
    return np.nonzero(np.concatenate([[True], key[1:] != key[:-1]]))[0] if len(key) else np.empty(0, int)


def _padded(block: Block) -> np.ndarray:
    """The bytes of a block with room for the windows at both ends."""
    return np.pad(np.frombuffer(block.text, np.uint8), (BEFORE, WINDOW))


def _cut_out(block: Block, data: np.ndarray, place: np.ndarray) -> np.ndarray:
    """The bytes around anchors, zero beyond the document, and how many there are on both sides."""
    doc = np.searchsorted(block.ends, place, side="right")
    before = np.minimum(BEFORE, place - block.starts[doc])
    after = np.minimum(WINDOW, block.ends[doc] - place)
    rows = np.zeros((len(place), ROW), np.uint8)
    column = np.arange(CUT)
    own = (column >= (BEFORE - before)[:, None]) & (column < (BEFORE + after)[:, None])
    rows[:, :CUT] = np.lib.stride_tricks.sliding_window_view(data, CUT)[place] * own
    rows[:, CUT], rows[:, CUT + 1] = before, after
    return rows


def _valid(rows: np.ndarray) -> np.ndarray:
    """Per row a bit for each window that lies within the document."""
    before, after = rows[:, CUT].astype(np.int64), rows[:, CUT + 1].astype(np.int64)
    first, last = BEFORE - before, after - GRAM  # windows are numbered by where they start
    bits = (np.int64(1) << np.maximum(last + 1, 0)) - (np.int64(1) << first)
    return np.where(last >= first, bits, 0)


def _mixed(rows: np.ndarray) -> np.ndarray:
    """A hash of each row."""
    words = rows.view(np.uint64)
    mixed = np.zeros(len(rows), np.uint64)
    for k in range(words.shape[1]):
        mixed = (mixed ^ words[:, k]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return mixed


def _leaders(mixed: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """For each row the row with the smallest id of those with the same hash."""
    order = np.lexsort((ids, mixed))
    head = np.zeros(len(order), np.int64)
    new = _first_of_each(mixed[order])
    head[new] = new
    leaders = np.empty(len(order), np.int64)
    leaders[order] = order[np.maximum.accumulate(head)]
    return leaders


def _known_copies(rows: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows equal to a row of a smaller id; and for every row a number of its text."""
    text = _leaders(_mixed(rows), ids)
    odd = np.nonzero((rows != rows[text]).any(axis=1))[0]  # equal hashes of unequal rows
    text[odd] = odd
    return ids > ids[text], text


def _slices(size: int) -> Iterator[slice]:
    return (slice(at, min(at + ROWS_AT_ONCE, size)) for at in range(0, size, ROWS_AT_ONCE))


def _copies_in(block: Block, data: np.ndarray, place: np.ndarray,
               ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The same for the bytes around anchors of a block, and the windows within the document.

    In a text that repeats one character every byte is an anchor, so only
    some thousand rows are cut out at a time.
    """
    mixed, valid = np.empty(len(place), np.uint64), np.empty(len(place), np.uint32)
    for part in _slices(len(place)):
        rows = _cut_out(block, data, place[part])
        mixed[part], valid[part] = _mixed(rows), _valid(rows)
    text = _leaders(mixed, ids)
    for part in _slices(len(place)):
        again = part.start + np.nonzero(text[part] != np.arange(part.start, part.stop))[0]
        odd = again[(_cut_out(block, data, place[again]) != _cut_out(block, data, place[text[again]])).any(axis=1)]
        text[odd] = odd
    return ids > ids[text], text, valid


def _anchor_keys(rows: np.ndarray) -> np.ndarray:
    """A number for the anchor of each row; rows with equal anchors have equal numbers."""
    anchor = rows[:, BEFORE:BEFORE + GRAM].copy().view(np.uint64)
    return anchor[:, 0] ^ (anchor[:, 1] * np.uint64(3)) ^ (anchor[:, 2] * np.uint64(7))


def repeated_windows(rows: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Per row a bit for each window that also occurs in a row of a smaller id.

    Only rows with equal anchors are compared, some thousand rows at a time.
    """
    key = _anchor_keys(rows)
    order = np.argsort(key, kind="stable")
    first = _first_of_each(key[order])
    cuts = np.unique(first[np.searchsorted(first, np.arange(0, len(rows), ROWS_AT_ONCE), "right") - 1])
    found = np.zeros(len(rows), np.int64)
    for part in np.split(order, cuts[1:]):
        found[part] = _compare(rows[part], ids[part])
    return found


def _compare(rows: np.ndarray, ids: np.ndarray) -> np.ndarray:
    copy, text = _known_copies(rows, ids)
    found = np.where(copy, _valid(rows), 0)
    # One row for each different text; anchors that have only one need no more.
    distinct = np.unique(text)
    _, group, size = np.unique(_anchor_keys(rows[distinct]), return_inverse=True,
                               return_counts=True)
    distinct = distinct[size[group] > 1]
    if not len(distinct):
        return found
    # Equal windows have the anchor at the same place, so each place is sorted on its own.
    valid, bits = _valid(rows), np.zeros(len(rows), np.int64)
    for window in range(WINDOWS):
        own = distinct[(valid[distinct] >> window) & 1 == 1]
        if len(own) < 2:
            continue
        order, head = sort_suffixes(rows[own, window:window + WINDOW])
        first = np.nonzero(head == np.arange(len(head)))[0]
        smallest = np.minimum.reduceat(ids[own[order]], first)[np.searchsorted(first, head)]
        bits[own[order[smallest < ids[own[order]]]]] |= np.int64(1) << window
    return np.where(copy, found, bits[text])


def _shared_anchors(blocks: DataFrame, shards: int) -> DataFrame:
    """For each block and shard a bit per distinct anchor hash: some other block has it too."""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                key = anchors(Block.of(batch, row))[0]
                key = key[_first_of_each(key)]
                bounds = shard_bounds(key, shards)
                keys = [squeeze_sorted(key[a:b]) for a, b in zip(bounds, bounds[1:], strict=False)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(range(shards), pa.int64()),
                     pa.array([batch.column("block")[row].as_py()] * shards, pa.int64()),
                     pa.array(keys, pa.binary())], names=["shard", "block", "keys"])

    def answer(table: pa.Table) -> pa.Table:
        keys = [unsqueeze_sorted(blob.as_py()) for blob in table.column("keys")]
        every = np.sort(np.concatenate(keys))
        # A largest number at the end, so that each key finds a place.
        shared = np.append(np.unique(every[1:][every[1:] == every[:-1]]), np.uint64(2 ** 64 - 1))
        bits = [np.packbits(shared[np.searchsorted(shared, own)] == own).tobytes() for own in keys]
        return pa.table({"block": table.column("block"), "shard": table.column("shard"),
                         "bits": pa.array(bits, pa.binary())})

    asked = blocks.mapInArrow(ask, "shard long, block long, keys binary")
    return asked.groupBy("shard").applyInArrow(answer, "block long, shard long, bits binary")


def _repeated(blocks: DataFrame, shared: DataFrame, shards: int) -> DataFrame:
    """For each block messages with anchor positions and the bits of their repeated windows."""

    def message(target: int, block: int, place: np.ndarray, **more: bytes) -> dict:
        return {"target": target, "block": block, "place": squeeze(place.astype(np.uint32)),
                "ids": b"", "rows": b"", "found": b"", "like": b""} | more

    def cut_out(blocks: pa.Table, answers: pa.Table) -> pa.Table:
        block, number = Block.of(blocks), blocks.column("block")[0].as_py()
        key, place = anchors(block)
        first = _first_of_each(key)
        bounds = shard_bounds(key[first], shards)
        bits = dict(zip(answers.column("shard").to_pylist(), answers.column("bits"), strict=True))
        ends, out, data = np.append(first, len(key)), [], _padded(block)
        doc = np.searchsorted(block.ends, place, side="right")
        for shard, (a, b) in enumerate(zip(bounds, bounds[1:], strict=False)):
            if a == b:
                continue
            elsewhere = np.unpackbits(np.frombuffer(bits[shard].as_py(), np.uint8), count=b - a)
            here = doc[ends[a:b]] != doc[ends[a + 1:b + 1] - 1]
            chosen = np.repeat(elsewhere.astype(bool) | here, np.diff(ends[a:b + 1]))
            own = place[ends[a]:ends[b]][chosen]
            if not len(own):
                continue
            ids = block.ids[doc[ends[a]:ends[b]][chosen]]
            # The shard sees each text once. What else the block knows, it tells itself.
            copy, text, valid = _copies_in(block, data, own, ids)
            first_seen = text == np.arange(len(text))
            again = ~copy & ~first_seen
            out.append(message(-1 - number, number, own[copy],
                               found=squeeze(valid[copy])))
            out.append(message(-1 - number, number, own[again],
                               like=squeeze(own[text[again]].astype(np.uint32))))
            out.append(message(shard, number, own[first_seen], ids=squeeze(ids[first_seen]),
                               rows=squeeze(_cut_out(block, data, own[first_seen]).reshape(-1).view(f"V{ROW}"))))
        return pa.Table.from_pylist(out, schema=pa.schema([
            ("target", pa.int64()), ("block", pa.int64()), ("place", pa.binary()),
            ("ids", pa.binary()), ("rows", pa.binary()), ("found", pa.binary()),
            ("like", pa.binary())]))

    def compare(table: pa.Table) -> pa.Table:
        if table.column("target")[0].as_py() >= 0:
            ids = [unsqueeze(blob.as_py(), np.int64) for blob in table.column("ids")]
            rows = [unsqueeze(blob.as_py(), f"V{ROW}").view(np.uint8).reshape(-1, ROW)
                    for blob in table.column("rows")]
            found = repeated_windows(np.concatenate(rows), np.concatenate(ids)).astype(np.uint32)
            ends = np.cumsum([len(own) for own in ids])[:-1]
            found = pa.array([squeeze(part) for part in np.split(found, ends)], pa.binary())
        else:
            found = table.column("found")
        return pa.table({"block": table.column("block"), "place": table.column("place"),
                         "found": found, "like": table.column("like")})

    cuts = blocks.groupBy("block").cogroup(shared.groupBy("block")).applyInArrow(
        cut_out, "target long, block long, place binary, ids binary, rows binary, found binary, "
                 "like binary")
    return cuts.groupBy("target").applyInArrow(
        compare, "block long, place binary, found binary, like binary")


def drop_repeats(docs: DataFrame) -> DataFrame:
    """Cut from each document what a document with a smaller id has too.

    Takes ``doc_id`` and ``text``; other columns are ignored. Texts are
    compared as UTF-8 bytes, whole and as given: what is cut from one document
    still counts for the next. Returns one row per input row: ``doc_id``,
    ``n_bytes``, ``spans`` (the cut parts, start and exclusive end in bytes)
    and ``kept`` (the rest of the text, as bytes). A null text counts as empty.
    Rows with the same id don't affect each other; a document without an id
    comes after all others. An empty table gives no rows.
    """
    blocks = pack(docs)
    shards = max(1, blocks.count())
    shared = stored(_shared_anchors(blocks, shards), "shared-anchors")
    repeated = stored(_repeated(blocks, shared, shards), "repeated-windows")

    def cut(blocks: pa.Table, messages: pa.Table) -> Iterator[pa.RecordBatch] | pa.Table:
        block = Block.of(blocks)
        windows_at = np.zeros(len(block.text), np.uint32)
        later = []
        for place, found, like in zip(*map(messages.column, ("place", "found", "like")), strict=True):
            place = unsqueeze(place.as_py(), np.uint32)
            if like.as_py():
                later.append((place, unsqueeze(like.as_py(), np.uint32)))
            else:
                windows_at[place] = unsqueeze(found.as_py(), np.uint32)
        for place, like in later:
            windows_at[place] = windows_at[like]
        start_of_repeat = np.zeros(len(block.text) + 1, bool)
        for part in _slices(len(windows_at)):
            place = part.start + np.nonzero(windows_at[part])[0]
            found = windows_at[place]
            for window in range(WINDOWS):
                hit = (found >> np.uint32(window)) & np.uint32(1) == 1
                start_of_repeat[place[hit] - BEFORE + window] = True
        spans, kept = [], []
        for start, text in zip(block.starts.tolist(), block.texts(), strict=True):
            first = np.nonzero(start_of_repeat[start:start + len(text)])[0]
            if not len(first):
                spans.append([])
                kept.append(text)
                continue
            # Windows that overlap or touch make one span.
            apart = np.nonzero(np.diff(first) > WINDOW)[0]
            begin = first[np.append(0, apart + 1)].tolist()
            end = (first[np.append(apart, len(first) - 1)] + WINDOW).tolist()
            spans.append([{"start": a, "end": b} for a, b in zip(begin, end, strict=True)])
            kept.append(b"".join(text[a:b] for a, b in zip([0, *end], [*begin, len(text)], strict=True)))
        return pa.table({
            "doc_id": pa.array(block.ids), "n_bytes": pa.array(block.ends - block.starts),
            "spans": pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
            "kept": pa.array(kept, pa.binary())})

    out = blocks.groupBy("block").cogroup(repeated.groupBy("block")).applyInArrow(
        cut, "doc_id long, n_bytes long, spans array<struct<start: int, end: int>>, kept binary")
    return out.withColumn("doc_id", F.nullif("doc_id", F.lit(int(NO_ID))))


def remove_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """What repeats in the whole documents table, per document: counts and a checksum of the rest."""
    return drop_repeats(spark.read.parquet(f"{tables}/documents.parquet")).select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
