"""Conversation repair against trying out all repairs, on made-up chat turns."""

from __future__ import annotations

import random
import re
from collections import defaultdict

from fleetbridge.llm.conversations import repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string, audit string, signature string"
GRAMMAR = re.compile(r"(s?(ua)+)?")


def all_repairs(turns, budget):
    """Every way to edit the (role, text, fault) turns for at most ``budget``: cost, edits, turns."""
    if turns:
        (role, text, fault), rest = turns[0], turns[1:]
        cut = fault == "truncated"
        options = [(3, "D", [], rest)]
        if fault not in ("blank", "duplicate"):
            options.append((cut, "K", [(role, text)], rest))
            options += [(2 + cut, "R", [(name, text)], rest) for name in ("user", "assistant")]
    else:
        yield 0, "", []
        options = []
    options += [(2, "I", [(name, "")], turns) for name in ("user", "assistant")]
    for cost, edit, made, left in options:
        if cost <= budget:
            for more, edits, after in all_repairs(left, budget - cost):
                yield cost + more, edit + edits, made + after


def by_hand(rows):
    """All results for one conversation whose rows are in order."""
    seen, turns, counts = set(), [], dict.fromkeys(("blank", "duplicate", "truncated"), 0)
    for _, role, text in rows:
        role, text = " " if role is None else role, " " if text is None else text
        end = text.rstrip(" \t\n\x0b\f\r")[-1:]
        fault = ("blank" if not end else "duplicate" if (role, text) in seen
                 else "truncated" if end not in ".!?" else None)
        seen.add((role, text))
        if fault:
            counts[fault] += 1
        turns.append((role, text, fault))
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:], strict=False))
    numbers = {turn for turn, *_ in rows if turn is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    for budget in range(3 * len(turns) + 1):
        legal = [(cost, edits, made) for cost, edits, made in all_repairs(turns, budget)
                 if GRAMMAR.fullmatch("".join(role[:1] or "-" for role, _ in made))]
        if legal:
            break
    return gaps, *counts.values(), illegal, *min(legal)


def test_every_repair_is_the_cheapest(spark):
    rng = random.Random(8)
    roles, texts = ["system", "user", "assistant", "tool", "", None], ["Yes.", "No", "Why?\n", " ", "", None, " ", "Go!"]
    rows = []
    for conv_id in range(600):
        for turn in rng.sample(range(9), rng.randrange(1, 6)):
            rows.append((conv_id, turn, rng.choice(roles[:3] if conv_id % 3 else roles), rng.choice(texts), "a", "b"))
    rows += [(None, None, "user", "Hello.", None, None), (None, 3, "assistant", "Hi.", None, None)]
    # A long conversation, and an exact repeat of a turn.
    rows += [(900, turn, ("user", "assistant")[turn % 2], f"Line {turn}.", "a", "b") for turn in range(3000)]
    rows += [(901, 0, "user", "Same.", "a", "b")] * 2
    found = {r.conv_id: r for r in repair_conversations(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()}
    groups = defaultdict(list)
    for conv_id, turn, role, text, *_ in rows:
        groups[conv_id].append((turn, role, text))
    assert len(found) == len(groups)
    for conv_id, turns in groups.items():
        r = found[conv_id]
        made = [tuple(turn) for turn in r.repaired]
        if conv_id == 900:
            assert (r.cost, r.audit, len(made)) == (0, "K" * 3000, 3000)
            continue
        turns.sort(key=lambda turn: (turn[0] is not None, turn[0]))
        assert (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit, made) == by_hand(turns)


def test_empty_table_gives_no_rows(spark):
    assert repair_conversations(spark.createDataFrame([], SCHEMA)).count() == 0
