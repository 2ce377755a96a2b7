"""Write steps: files, snapshots and loaded tables hold exactly what the jobs compute."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fleetbridge.plans import publish
from fleetbridge.sources.tables import Tables


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/sf0.001"


def test_instruction_files_round_trip(spark, root, scratch_dir):
    from fleetbridge.plans.exports import render_bom_files, render_terminated_files

    manifest = publish.write_instruction_files(spark, root, scratch_dir)
    lines = render_terminated_files(spark, root).unionByName(render_bom_files(spark, root))
    expected = {}
    for r in lines.collect():
        expected.setdefault(f"{r.area}/{r.device_id}/{r.order_no}/{r.file_name}", []).append(
            (r.line_no, r.line))
    got = {r.file_key: r.path for r in manifest.collect()}
    assert set(got) == set(expected)
    for key, rows in expected.items():
        body = "".join(line + "\n" for _, line in sorted(rows)).encode("utf-8")
        if key.endswith(".csv"):
            body = b"\xef\xbb\xbf\n" + body
        assert open(got[key], "rb").read() == body, key


def test_control_files_include_empty_bodies(spark, root, scratch_dir):
    from fleetbridge.plans.dispatch import control_request_files

    manifest = publish.write_control_files(spark, root, scratch_dir)
    rows = control_request_files(spark, root).collect()
    assert manifest.count() == len(rows)
    sizes = {r.file_key: r.size_bytes for r in manifest.collect()}
    for r in rows:
        assert sizes[f"{r.area}/{r.device_id}/{r.command_id}/{r.file_name}"] == len(r.body)


def test_settled_snapshot_keeps_settled_commands(spark, root, scratch_dir):
    at = dt.datetime(2024, 4, 1, tzinfo=dt.timezone.utc)
    commands, ledger = publish.publish_settled_commands(spark, root, scratch_dir, at)
    before = Tables(spark, root).commands
    assert commands.count() == before.count()
    old_settled = before.filter(F.col("status") != 1)
    assert old_settled.exceptAll(commands).count() == 0
    changed = commands.join(before.select("command_id", F.col("status").alias("old")),
                            "command_id").filter(F.col("status") != F.col("old"))
    assert changed.filter(F.col("old") != 1).count() == 0
    assert changed.filter((F.col("status") == 3) & (F.length("memo") > 200)).count() == 0
    assert set(r.state for r in ledger.select("state").distinct().collect()) <= {"OK", "NO"}


def test_batch_load_equals_collect_jobs(spark, root, scratch_dir):
    from fleetbridge.plans.ingest import collect_csv_actuals, collect_fixed_width_actuals

    loader = publish.load_actuals(spark, root, f"{scratch_dir}/actuals")
    publish.load_actuals(spark, root, f"{scratch_dir}/actuals")
    expected = collect_fixed_width_actuals(spark, root).unionByName(
        collect_csv_actuals(spark, root))
    got = loader.totals()
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    assert loader.quarantine.read().count() > 0


def test_audit_table_partitioned_by_date(spark, root, scratch_dir):
    table = publish.write_audit_table(spark, root, scratch_dir)
    assert "log_date" in table.columns
    assert table.count() == Tables(spark, root).audit_lines.count()


def test_retention_snapshot_is_the_kept_set(spark, root, scratch_dir):
    from fleetbridge.plans.audit import expire_retained_files

    kept = publish.publish_retention(spark, root, scratch_dir, "1")
    assert kept.count() == expire_retained_files(spark, root).filter(~F.col("expired")).count()


def test_master_rejects_match_export_counts(spark, root, scratch_dir):
    from fleetbridge.plans.exports import send_product_master

    rejects = publish.quarantine_master_rejects(spark, root, scratch_dir)
    reasons = {r.reject_reason for r in rejects.collect()}
    assert reasons <= {"separator_in_name", "separator_in_label_text"}
    n = rejects.count()
    assert send_product_master(spark, root).filter(F.col("file_name").isNotNull()) \
        .filter(F.col("rejected") > n).count() == 0
