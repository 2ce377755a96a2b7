"""Repair the structure of chat conversations at the least cost.

A conversation should be empty, or an optional system turn followed by pairs
of a user and an assistant turn. What a repair costs depends only on each
turn's role and fault, so a conversation is written as a signature with one
letter per turn. Many conversations end alike. The signatures are sorted from
their ends, which turns all of them into one automaton that shares suffixes:
a signature only adds the nodes for the part that the one before it
doesn't have. Each node holds, for every state of the grammar, the cost of the
best repair from there on and its first edit; the rest of the audit follows
from the nodes after it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetbridge.llm.common import stored
from fleetbridge.session import ship_package

ROLES = {"u": "user", "a": "assistant"}
ADJACENT = {"su", "ua", "au"}
UNFIT = "x"  # a turn that must be deleted
# States of the grammar: at the start, after a system, a user and an assistant turn.
START, STATES = 0, 4
AFTER = {"s": (1, None, None, None), "u": (2, 2, None, 2), "a": (None, None, 3, None)}
# Exactly one of user and assistant may come next in each state.
EXPECTED = "uuau"
Node = tuple[tuple[int, str], ...]


def _after_expected(state: int) -> int:
    return AFTER[EXPECTED[state]][state]


def _with_inserts(best: list[tuple[float, str]]) -> Node:
    """Consider adding turns before what comes; more than two in a row never pay."""
    for _ in range(2):
        best = [min(own, (best[_after_expected(state)][0] + 2, "I")) for state, own in enumerate(best)]
    return tuple(best)


LAST: Node = _with_inserts([(0, ""), (float("inf"), ""), (float("inf"), ""), (0, "")])


def node(turn: str, after: Node) -> Node:
    """The cheapest repair from each state on, given those after this turn.

    Edits: D deletes the turn (3), I inserts one (2), K keeps it, R gives it
    another role (2). A truncated turn (a capital letter) costs 1 unless it is
    deleted. Edits of equal cost start with different letters, so taking the
    smaller letter gives the smallest audit.
    """
    best = []
    for state in range(STATES):
        options = [(after[state][0] + 3, "D")]
        if turn != UNFIT:
            options.append((after[_after_expected(state)][0] + 2 + turn.isupper(), "R"))
            kept = AFTER.get(turn.lower(), ())[state:state + 1]
            if kept and kept[0] is not None:
                options.append((after[kept[0]][0] + turn.isupper(), "K"))
        best.append(min(options))
    return _with_inserts(best)


def audit(signature: str, nodes: list[Node]) -> str:
    """The edits of the cheapest repair; ``nodes[k]`` belongs to the last k turns."""
    state, left, edits = START, len(signature), []
    while edit := nodes[left][state][1]:
        edits.append(edit)
        if edit in "IR":
            state = _after_expected(state)
        elif edit == "K":
            state = AFTER[signature[-left].lower()][state]
        left -= edit != "I"
    return "".join(edits)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*[column.to_pylist() for column in batch.columns], strict=True)


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    while taken := list(islice(rows, 200)):
        columns = zip(*taken, strict=True)
        yield pa.RecordBatch.from_arrays(
            [pa.array(column, field.type) for column, field in zip(columns, schema, strict=True)], schema=schema)


COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal")
SIGNATURES = pa.schema([("conv_id", pa.int64()), *[(name, pa.int64()) for name in COUNTS], ("signature", pa.string())])
AUDITS = pa.schema([("conv_id", pa.int64()), *[(name, pa.int64()) for name in (*COUNTS, "cost")],
                    ("audit", pa.string())])
TURNS = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
REPAIRED = pa.schema([*AUDITS, ("repaired", TURNS)])
COLUMNS = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long"


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Conversations as signatures; their turns come one after the other."""

    def one(conv_id: int | None, turns: Iterator[tuple]) -> tuple:
        counts, seen, letters = dict.fromkeys(COUNTS, 0), set(), []
        numbers, first, last, before = 0, None, None, None
        for _, turn, initial, fault, h1, h2 in turns:
            if turn is not None and turn != last:
                numbers, first, last = numbers + 1, turn if first is None else first, turn
            fault = "duplicate" if fault != "blank" and (h1, h2) in seen else fault
            seen.add((h1, h2))
            if fault:
                counts[fault] += 1
            if before is not None and before + initial not in ADJACENT:
                counts["illegal"] += 1
            before = initial
            letter = initial if initial in AFTER else "o"
            letters.append(letter if not fault else letter.upper() if fault == "truncated" else UNFIT)
        counts["gaps"] = last - first + 1 - numbers if numbers else 0
        return conv_id, *counts.values(), "".join(letters)

    yield from _batches((one(*group) for group in groupby(_rows(batches), itemgetter(0))), SIGNATURES)


def _audits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The cheapest repair of each signature; they come sorted from their ends."""

    def solve() -> Iterator[tuple]:
        before, nodes, found = None, [LAST], ""
        for *row, signature, _ in _rows(batches):
            if signature != before:
                shared, most = 0, min(len(signature), len(before or ""))
                while shared < most and signature[-1 - shared] == before[-1 - shared]:
                    shared += 1
                del nodes[shared + 1:]
                for turn in reversed(signature[:len(signature) - shared]):
                    nodes.append(node(turn, nodes[-1]))
                before, found = signature, audit(signature, nodes)
            yield *row, int(nodes[-1][START][0]), found

    yield from _batches(solve(), AUDITS)


def _repairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Carry out each conversation's audit; its row comes before those of its turns."""

    def one(rows: Iterator[tuple]) -> tuple:
        *row, _, _ = next(rows)
        state, repaired = START, []
        for edit in row[-1]:
            role, text = (None, "") if edit == "I" else next(rows)[-2:]
            if edit == "D":
                continue
            state = AFTER[role[0]][state] if edit == "K" else _after_expected(state)
            role = role if edit == "K" else ROLES[{2: "u", 3: "a"}[state]]
            repaired.append({"role": role, "text": text})
        return *row, repaired

    yield from _batches((one(rows) for _, rows in groupby(_rows(batches), itemgetter(0))), REPAIRED)


def _last_character(text: Column) -> Column:
    """The last character that isn't one of the six ASCII white-space characters; empty if there is none."""
    return F.right(F.rtrim(text, F.lit(" \t\n\x0b\f\r")), F.lit(1))


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Find the faults of each conversation and repair its structure.

    Takes ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored. Turns stand in the order of ``turn``, null first; those with the
    same number in an order that depends on role and text only. A role counts
    by its first letter. A null role or text counts as one space.

    Returns one row per conversation: ``conv_id``, ``gaps`` (missing turn
    numbers), the turns whose first fault is ``blank``, ``duplicate`` (role
    and text came before) or ``truncated`` (no ``.``, ``!`` or ``?`` at the
    end), ``illegal`` (neighbouring roles that may not follow each other),
    ``cost`` and ``audit`` of the cheapest repair (see ``node``), and
    ``repaired``, the roles and texts after it. Rows without a conv_id form
    one conversation. An empty table gives no rows. Memory grows with the
    longest conversation.
    """
    ship_package(turns.sparkSession)
    role, text = F.coalesce("role", F.lit(" ")), F.coalesce("text", F.lit(" "))
    place = ["conv_id", "turn", "h1", "h2"]
    known = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                         role.alias("role"), text.alias("text"), F.xxhash64(role, text).alias("h1"),
                         F.xxhash64(text, role, F.lit(7)).alias("h2"))
    last = _last_character(F.col("text"))
    faults = known.select("conv_id", "turn", F.left("role", F.lit(1)).alias("initial"), F.when(last == "", "blank").when(
        ~last.isin(".", "!", "?"), "truncated").alias("fault"), "h1", "h2")
    signatures = stored(
        faults.repartition("conv_id").sortWithinPartitions(*place).mapInArrow(
            _signatures, f"{COLUMNS}, signature string"), "signatures")
    # The same signature may fill many partitions: conv_id spreads it.
    audits = (signatures.withColumn("reversed", F.reverse("signature"))
              .repartitionByRange("reversed", F.hash("conv_id")).sortWithinPartitions("reversed")
              .mapInArrow(_audits, f"{COLUMNS}, cost long, audit string"))
    numbers = [*COUNTS, "cost", "audit"]
    rows = audits.withColumns({"turn": F.lit(None).cast("long"), "is_turn": F.lit(False)}).unionByName(
        known.withColumn("is_turn", F.lit(True)), allowMissingColumns=True)
    return (rows.repartition("conv_id").sortWithinPartitions("conv_id", "is_turn", "turn", "h1", "h2")
            .select("conv_id", *numbers, "role", "text")
            .mapInArrow(_repairs, f"{COLUMNS}, cost long, audit string, repaired array<struct<role:string,text:string>>"))
