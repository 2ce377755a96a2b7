"""A whole exchange pass: its totals, a stop half-way and a repeat."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from fleetbridge.plans import acks, dispatch, files, fleet_pass, ingest
from fleetbridge.sources.tables import PinnedTables, Tables

AT = dt.datetime(2024, 4, 1, tzinfo=dt.timezone.utc)


def expected(spark, root):
    """The totals worked out from the single reports."""
    t = Tables(spark, root)
    commands = t.commands.filter("status = 1").collect()
    status = {r.command_id: r.status for r in acks.settle_acknowledged_sends(spark, root).collect()}
    status |= {r.command_id: r.status for r in files.settle_replied_commands(spark, root).collect()}
    status |= {r.command_id: {"pending": 1, "succeeded": 2, "failed": 3}[r.outcome_any]
               for r in acks.command_file_outcomes(spark, root).collect()}
    registered = {(r.area, r.device_id) for r in t.devices.collect()}
    status |= {r.command_id: 2 for r in commands
               if r.order_type in ("10", "21") and (r.area, r.device_id) in registered}

    def per_device(rows):
        return Counter((r.area, r.device_id) for r in rows)

    ledger = files.delivery_ledger_append(spark, root).collect()
    columns = [per_device(commands), *[per_device(r for r in commands if status.get(r.command_id) == k) for k in (2, 3)],
               per_device(r for r in ledger if r.state == "OK"), per_device(r for r in ledger if r.state == "NO"),
               per_device(ingest.build_actuals_history(spark, root).select("area", "device_id").collect())]
    return {device: tuple(column[device] for column in columns) for device in columns[0]}


def test_pass_totals_and_a_stop_half_way(spark, data_dir, scratch_dir, monkeypatch):
    root = f"{data_dir}/sf0.001"
    t = PinnedTables(spark, root, fleet_pass.TABLES)
    store = fleet_pass.PassStore(spark, f"{scratch_dir}/passes")
    with monkeypatch.context() as broken:
        broken.setattr(fleet_pass, "settled_by_pass", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            fleet_pass.run_pass(t, store, AT)
    assert store.complete() == []
    assert store.table("queue").read().isEmpty() and store.actuals(t.workspace).history.read().isEmpty()

    number = fleet_pass.run_pass(t, store, AT)
    totals = fleet_pass.pass_totals(t, store, number).collect()
    assert {(r.area, r.device_id): (r.pending, r.succeeded, r.failed, r.delivered, r.rejected, r.actuals)
            for r in totals} == expected(spark, root)
    assert all(r.waiting == r.pending - r.succeeded - r.failed for r in totals)
    manifest = files.device_file_manifest(spark, root).collect()
    assert sum(r.files for r in totals) == len(manifest) > 0
    assert sum(r.lines for r in totals) == sum(r.lines for r in manifest)

    tables = [store.table("queue"), store.table("deliveries"), store.actuals(t.workspace).history]
    before = [table.read().count() for table in tables]
    assert fleet_pass.run_pass(t, store, AT) == number + 1
    tables = [store.table("queue"), store.table("deliveries"), store.actuals(t.workspace).history]
    assert [table.read().count() for table in tables] == before and before[0] and before[2]
    snapshot = store.table("commands").read().filter(f"batch_id = {number}")
    assert snapshot.count() == t.commands.count()
    assert snapshot.filter("status <> 1").count() > t.commands.filter("status <> 1").count()
