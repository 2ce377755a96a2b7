"""The files of a pass: their bytes, their manifest, and nothing at all from a failed job."""

from __future__ import annotations

import hashlib
import os
from collections import defaultdict

import pytest
from helpers import shuffle_files, shuffle_files_left
from pyspark.sql import functions as F

from fleetbridge.plans import dispatch, exports, files
from fleetbridge.sinks.command_files import write_command_files
from fleetbridge.sources.tables import Tables


def expected(spark, root):
    """Content of every file, put together from the line reports (command_id, file_name -> lines, bytes)."""
    routed = dispatch.route_command_files(spark, root).collect()
    pending = {r.command_id: (r.area, r.device_id, r.order_type)
               for r in Tables(spark, root).commands.filter("status = 1").collect()}
    out, by_file = {}, defaultdict(list)
    for kind, job in (("send", files.export_master_files), ("delete", files.export_delete_files),
                      ("send", files.export_reference_files)):
        for r in job(spark, root).orderBy("line_no").collect():
            by_file[kind, r.area, r.device_id, r.file_name].append(r.line)
    registered = {(r.area, r.device_id): r.dialect for r in Tables(spark, root).devices.orderBy(F.desc("seq")).collect()}
    names = {"11": ("HST0021.TXT", "DEV_SFM001.csv"), "12": ("HST0022.TXT", "DEV_SFM002.csv")}
    for command_id, (area, device_id, order_type) in pending.items():
        dialect = registered.get((area, device_id))
        if order_type in names and dialect:
            name = names[order_type][dialect == "bom"]
            out[command_id, name] = by_file["send", area, device_id, name]
        if order_type in ("111", "112") and dialect == "bom":
            name = names[order_type[1:]][1]
            out[command_id, name] = by_file["delete", area, device_id, name]
    for r in routed:
        if pending[r.command_id][2] in ("13", "14"):
            out[r.command_id, r.file_name] = by_file["send", r.area, r.device_id, r.file_name]
    for job in (files.export_instruction_files, exports.instruction_delete_rows):
        for r in job(spark, root).orderBy("line_no").collect():
            out.setdefault((r.command_id, r.file_name), []).append(r.line)
    found = {key: (len(lines), (b"\xef\xbb\xbf\n" if key[1].endswith(".csv") else b"")
                   + "".join(line + "\n" for line in lines).encode()) for key, lines in out.items() if lines}
    for r in dispatch.control_request_files(spark, root).filter("file_name <> 'HST0201.TXT'").collect():
        found[r.command_id, r.file_name] = (0, r.body.encode())
    return found


def test_manifest_lists_the_bytes_of_every_file(spark, data_dir, scratch_dir):
    root, out = f"{data_dir}/sf0.001", f"{scratch_dir}/pass"
    manifest = files.device_file_manifest(spark, root, out).collect()
    wanted = expected(spark, root)
    assert {(r.command_id, r.file_name): (r.lines, r.bytes, r.sha256) for r in manifest} == {
        key: (lines, len(data), hashlib.sha256(data).hexdigest()) for key, (lines, data) in wanted.items()}
    assert len(manifest) == len(wanted) > 0
    for r in manifest:
        assert r.path == f"{r.area}/{r.device_id}/{r.command_id}/{r.file_name}"
        with open(f"{out}/files/{r.path}", "rb") as file:
            assert file.read() == wanted[r.command_id, r.file_name][1]
    written = [f for _, _, names in os.walk(f"{out}/files") for f in names]
    archived = [f for _, _, names in os.walk(f"{out}/archive") for f in names]
    assert len([f for f in written if not f.startswith(".")]) == len(manifest)
    assert len([f for f in archived if not f.startswith(".")]) == len(manifest)


def test_a_failed_job_publishes_no_file(spark, scratch_dir):
    rows = spark.range(40).select(
        F.lit("A1").alias("area"), F.concat(F.lit("D"), "id").alias("device_id"), F.lit("X.TXT").alias("file_name"),
        F.array("id").alias("command_ids"), F.lit(1).alias("line_no"), F.lit(1).alias("lines"),
        F.when(F.col("id") == 39, F.raise_error("broken")).otherwise("text").alias("content"))
    with pytest.raises(Exception, match="broken"):
        write_command_files(rows, f"{scratch_dir}/pass", "20240101000000")
    assert os.listdir(scratch_dir) == []


def test_commands_with_the_same_file_take_its_space_once(spark, scratch_dir):
    pieces = [("A01", "D1", "DEV_SFM001.csv", [7, 8, 9], 1, "made up\n" * 1000, 1000)]
    content = spark.createDataFrame(pieces, "area string, device_id string, file_name string, command_ids array<long>, "
                                            "line_no int, content string, lines int")
    write_command_files(content, f"{scratch_dir}/pass", "20240101000000")
    found = [os.stat(f"{folder}/{name}") for top in ("files", "archive")
             for folder, _, names in os.walk(f"{scratch_dir}/pass/{top}") for name in names if not name.endswith(".crc")]
    assert [file.st_size for file in found] == [8000] * 6
    assert len({file.st_ino for file in found}) == 1


def test_written_files_leave_no_shuffle_files(spark, scratch_dir):
    before = shuffle_files(spark)
    content = spark.range(100).selectExpr(
        "'A01' as area", "'D0001' as device_id", "'HST0021.TXT' as file_name", "array(id) as command_ids",
        "1 as line_no", "'one' as content", "1 as lines")
    write_command_files(content, f"{scratch_dir}/pass", "20240101000000")
    # Later, garbage collection would remove them in any case.
    assert not shuffle_files_left(spark, before, seconds=1)
