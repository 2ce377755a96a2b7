"""Tables that grow by runs: a replay adds nothing, later files add to what is there (made-up lines)."""

from __future__ import annotations

import datetime as dt

from helpers import landed, ts

from fleetbridge.operators.chunks import ChunkArchive
from fleetbridge.operators.restatements import VERSION_KEY, daily_versions, keep_versions
from fleetbridge.streaming.changelog import ChangelogTable

PATH = "inbox/A01/D0001/20240105101500_{:016x}_LCU0301.TXT"


def test_archive_stores_repeated_content_once(spark, scratch_dir):
    first = [f"line {k}" for k in range(400)]
    later = [*first[100:], "", "käse\r"]
    archive = ChunkArchive(spark, scratch_dir)
    early = landed(spark, [(PATH.format(1), first, ts(1)), (PATH.format(9) + ".tmp", first, ts(1))])
    archive.add(early.union(early))
    stored = archive.chunks.read().count()
    archive.add(early)
    assert archive.chunks.read().count() == stored and archive.files.read().count() == 1
    archive.add(landed(spark, [(PATH.format(2), later, ts(2))]))
    assert {r.file_path: r.text for r in archive.restore().collect()} == {
        PATH.format(1): "\n".join(first) + "\n", PATH.format(2): "\n".join(later) + "\n"}
    report = {r.file_path: r for r in archive.report().collect()}
    assert report[PATH.format(1)].new_bytes == report[PATH.format(1)].size_bytes
    assert 0 < report[PATH.format(2)].new_bytes < report[PATH.format(2)].size_bytes / 2


def test_versions_of_a_production_day(spark, scratch_dir):
    def kept(*rows):
        return spark.createDataFrame(
            [("A01", "D0001", dt.date(2024, 1, 5), ts(day, hour), qty, 10, None) for day, hour, qty in rows],
            "area string, device_id string, process_date date, landed_at timestamp, actual_qty long, "
            "actual_weight long, actual_amount long")

    def versions():
        return sorted((r.landed_on.day, r.version, r.records, r.packs, r.weight, r.amount, r.late)
                      for r in table.current().collect())

    table = ChangelogTable(spark, f"{scratch_dir}/versions", VERSION_KEY)
    rows = [(5, 9, 3), (5, 23, None), (7, 1, 4)]
    keep_versions(table, daily_versions(kept(*rows)))
    expected = [(5, 1, 2, 3, 20, 0, False), (7, 2, 3, 7, 30, 0, True)]
    assert versions() == expected
    keep_versions(table, daily_versions(kept(*rows)))
    assert versions() == expected and table.read().count() == 2
    keep_versions(table, daily_versions(kept(*rows, (9, 0, 1))))
    assert versions() == [*expected, (9, 3, 4, 8, 40, 0, True)] and table.read().count() == 3
