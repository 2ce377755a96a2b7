"""Infilling against a plain implementation, text by text, and the exact round trip."""

from __future__ import annotations

import hashlib
import random
import re

from fleetbridge.llm.infilling import fill_in_middle, restore_texts

SCHEMA = "doc_id long, text string, form string, n string"


def one_text(doc_id, text):
    """The rearranged text of one document, straight from the definition."""
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    a, b, c, d = (int(digest[k:k + 8], 16) for k in range(0, 32, 8))
    first, second = sorted((a % (len(units) + 1), b % (len(units) + 1)))
    prefix, middle, suffix = ("".join(part) for part in (units[:first], units[first:second], units[second:]))
    if not text or re.search("<[PSM]>", text) or c % 100 >= 90:
        return len(units), "plain", None, None, text
    if d % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_every_text_equals_the_plain_implementation(spark):
    rng = random.Random(3)
    parts = ["word", "Z", "é", "漢字", "🙂", " ", "\n", "7", "<", ">", "<P", "S>", "M>", "é", ".", "\x00"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(800)]
    texts += [None, "", "<P>", "a<S>b", "x" * 5_000_000, "é! " * 700_000, "<", "<P", ">"]
    rows = [(k, text, "x", "y") for k, text in enumerate(texts)]
    rows += [rows[5], (None, "no id here", None, None)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = restore_texts(fill_in_middle(docs)).collect()
    assert sorted((r.doc_id or -1, *r[1:6]) for r in found if r.prefix_chars is not None) == sorted(
        (k or -1, *one) for k, text, *_ in rows for one in [one_text(k, text)] if one[2] is not None)
    assert sorted((r.doc_id or -1, r.n, r.filled) for r in found if r.prefix_chars is None) == sorted(
        (k or -1, one[0], one[4]) for k, text, *_ in rows for one in [one_text(k, text)] if one[2] is None)
    texts = {k: text or "" for k, text, *_ in rows}
    assert len(found) == len(rows) and all(r.restored == texts[r.doc_id] for r in found)
    assert {r.form for r in found} == {"plain", "psm", "spm"}


def test_empty_table_gives_no_rows(spark):
    assert restore_texts(fill_in_middle(spark.createDataFrame([], SCHEMA))).count() == 0
