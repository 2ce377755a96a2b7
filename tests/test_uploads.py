"""Overlap of successive uploads against trying every length and place (made-up lines)."""

from __future__ import annotations

import random

from helpers import landed, ts

from fleetbridge.operators.uploads import longest_start, overlaps

PATH = "inbox/A01/D0001/20240105101500_{:016x}{}"


def by_trying(upload, before):
    for n in range(min(len(upload), len(before)), 0, -1):
        for at in range(len(before) - n + 1):
            if before[at:at + n] == upload[:n]:
                return n, at + 1
    return 0, 0


def test_longest_start_equals_trying_all():
    rng = random.Random(1)
    for _ in range(3000):
        upload, before = ([rng.randrange(3) for _ in range(rng.randrange(9))] for _ in range(2))
        assert longest_start(upload, before) == by_trying(upload, before), (upload, before)


def test_overlaps_of_a_device(spark):
    files = [(PATH.format(1, "_LCU0301.TXT"), ["a", "b", "", "c\r"], ts(1)),
             (PATH.format(2, "_LCU0301.TXT"), ["b", "c", "d"], ts(2)),
             (PATH.format(3, "_RFD100.csv"), ["a", "b"], ts(3)),
             (PATH.format(4, "_LCU0301.TXT"), [""], ts(4)),
             (PATH.format(5, "_RFD100.csv"), ["x", "b", "b"], ts(5)),
             (PATH.format(6, "_LCU0301.TXT.tmp"), ["b"], ts(6))]
    lines = landed(spark, files)
    found = {int(r.file_path[31:47], 16): (r.previous_path and int(r.previous_path[31:47], 16), r.lines, r.repeated,
                                           r.added, r.from_line) for r in overlaps(lines.union(lines)).collect()}
    assert found == {1: (None, 3, 0, 3, None), 2: (1, 3, 2, 1, 2), 3: (None, 1, 0, 1, None), 4: (2, 0, 0, 0, None),
                     5: (3, 2, 1, 1, 1)}
