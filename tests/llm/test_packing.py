"""Packed sequences hold every token once, within all limits, with hardly any padding."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from fleetbridge.llm.packing import Limits, pack_examples

SCHEMA = "doc_id long, text string, prompt string, ids string, length string"
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.mark.parametrize("limits", [Limits(64, 128, 64), Limits(64, 3, 40), Limits(2048)])
def test_pieces_restore_all_examples_within_the_limits(spark, limits):
    rng = random.Random(5)
    parts = ["word", "it's", "naïve.", "漢字", "A1,", "<|endoftext|>", " ", "é", "…", "x\x1cy"]
    texts = [" \n".join(rng.choices(parts, k=rng.randrange(60))) for _ in range(700)]
    texts += [None, "", "  ", "long " * 50_000, "x" * 30_000]
    prompts = [rng.choice([None, "", "Say it: "]) for _ in texts]
    rows = [(k, *row, "a", "b") for k, row in enumerate(zip(texts, prompts, strict=True))]
    rows += [rows[3], (None, "no id", None, None, None)]
    found = pack_examples(spark.createDataFrame(rows, SCHEMA).repartition(3), TOKENIZER, limits).collect()

    examples, sequences = defaultdict(list), defaultdict(list)
    for r in found:
        examples[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
        assert len(r.ids) == 4 * r.length > 0
    tokenizer = Tokenizer.from_file(TOKENIZER)
    for doc_id, text, prompt, *_ in rows:
        head, tail = (tokenizer.encode(part or "", add_special_tokens=False).ids for part in (prompt, text))
        copies = 2 if doc_id == 3 else 1
        ids = np.array([*head, *tail, 1], np.uint32)
        pieces = sorted(examples[doc_id], key=lambda r: r.start)
        assert sum(r.length for r in pieces) == copies * len(ids) == copies * pieces[0].doc_tokens
        assert all(bytes(r.ids) == ids[r.start:r.start + r.length].tobytes() for r in pieces)
        assert sum(r.loss_tokens for r in pieces) == copies * (len(tail) + 1)

    padding = 0
    for pieces in sequences.values():
        pieces.sort(key=lambda r: r.offset)
        ends = np.cumsum([r.length for r in pieces])
        assert [r.offset for r in pieces] == [0, *ends[:-1]]
        assert ends[-1] <= limits.tokens and len(pieces) <= limits.segments
        assert sum(r.loss_tokens for r in pieces) <= limits.loss_tokens
        padding += 0 if ends[-1] & (ends[-1] - 1) == 0 else limits.tokens - ends[-1]
    assert padding <= 0.01 * sum(r.length for r in found)


def test_empty_table_gives_no_rows(spark):
    assert pack_examples(spark.createDataFrame([], SCHEMA), TOKENIZER).count() == 0
