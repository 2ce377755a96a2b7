"""Language model scores against word frequencies counted one by one."""

from __future__ import annotations

import math
import zlib
from collections import Counter

import pytest

from fleetbridge.llm.language_model import score_texts


def test_frequency_scores_match_brute_force(spark):
    texts = {n: f"Word{n % 7} the w{n} THE end{n % 3}" for n in range(60)} | {60: "", 61: None}
    tokens = {n: [*(text or "").lower().split(), None] for n, text in texts.items()}
    held_out = {n: zlib.crc32(str(n).encode()) % 10 == 0 for n in texts}
    counts = Counter(token for n, words in tokens.items() if not held_out[n] for token in words)
    total = sum(counts.values())
    rows = score_texts(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    assert len(rows) == len(texts) and any(held_out.values())
    for row in rows:
        words = tokens[row.doc_id]
        expected = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in words)
        assert (row.held_out, row.n_tokens, row.n_known, row.train_tokens) == (
            held_out[row.doc_id], len(words), sum(counts[w] > 0 for w in words), total)
        assert row.base_score == pytest.approx(expected)
        assert row.score < 0
