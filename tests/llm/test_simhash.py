"""Near-duplicate groups against comparing every pair, with and without document ids."""

from __future__ import annotations

import random

import xxhash

from fleetbridge.llm.simhash import near_duplicates


def fingerprint(text):
    words = (text or "").lower().split()
    runs = [" ".join(words[k:k + 4]) for k in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(run.encode(), 42) for run in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_groups_equal_those_of_all_pairs(spark):
    rng = random.Random(6)
    texts = [None, "", "one two"]
    for _ in range(40):
        words = [f"w{rng.randrange(5000)}" for _ in range(rng.choice([5, 80, 300]))]
        for _ in range(rng.randrange(1, 7)):
            texts.append(" ".join(words))
            words = [*words]
            words[rng.randrange(len(words))] = f"w{rng.randrange(5000)}"
    # A third of the documents have no id; they may be the only link between two that have one.
    rows = [(None if k % 3 == 1 else k, text, "x") for k, text in enumerate(texts)]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, id string").repartition(3)).collect()
    prints = [fingerprint(text) for text in texts]
    groups = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if (prints[a] ^ prints[b]).bit_count() <= 4 and groups[a] != groups[b]:
                groups = [groups[b] if g == groups[a] else g for g in groups]
    smallest = {g: min((key for (key, *_), own in zip(rows, groups, strict=True) if own == g and key is not None),
                       default=None) for g in groups}
    wanted = [(key, f"{p:016x}", smallest[g]) for (key, *_), p, g in zip(rows, prints, groups, strict=True)]
    assert sorted(map(str, (tuple(r) for r in found))) == sorted(map(str, wanted))
    assert len(set(groups)) < len(set(prints))
