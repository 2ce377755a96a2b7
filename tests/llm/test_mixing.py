"""The mix against targets worked out by hand, on uneven sources with ties and repeated rows."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

from fleetbridge.llm.mixing import mix_sources


def targets(sizes, weights=(5, 2, 1), most=3):
    """Share all words by weight; what a source can't take is shared again among the others."""
    order = sorted((s for s in sizes if s is not None), key=str.encode) + [s for s in sizes if s is None]
    weight = {s: weights[k % len(weights)] for k, s in enumerate(order)}
    fixed = {}
    while True:
        left = sum(sizes.values()) - sum(fixed.values())
        free = sum(weight[s] for s in order if s not in fixed)
        share = {s: left * weight[s] / free for s in order if s not in fixed}
        over = [s for s, n in share.items() if n > most * sizes[s]]
        if not over:
            return fixed | share
        fixed |= {s: most * sizes[s] for s in over}


def test_sources_reach_their_targets(spark):
    rng = random.Random(2)
    rows = []
    for k in range(3000):
        source = rng.choices(["web", "web", "books", "é", "", None, "tiny"], [60, 20, 10, 5, 3, 2, 0.2])[0]
        text = rng.choice([None, "", " "]) if k % 50 == 0 else "word " * rng.choice([1, 3, 20, 20, 200])
        rows.append((None if k % 9 == 0 else k, source, text, "x", 1))
    rows += rows[100:130] * 3
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, rest string, taken int")
    found = mix_sources(docs.repartition(4)).collect()
    assert Counter((r.doc_id, r.source, r.size) for r in found) == Counter(
        (k, source, len((text or "").split())) for k, source, text, *_ in rows)
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in found:
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        assert 0 <= r.taken <= 3 * r.size
    wanted = targets(dict(sizes))
    for r in found:
        assert r.source_size == sizes[r.source] and abs(r.target - wanted[r.source]) < 1e-6
    assert all(abs(taken[s] - wanted[s]) <= 80 for s in wanted), (taken, wanted)
    assert sorted(map(str, mix_sources(docs.repartition(7)).collect())) == sorted(map(str, found))
