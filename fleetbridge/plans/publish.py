"""Jobs that write: device files, ledger and command snapshots, loaded tables.

Each takes the tables folder and an output folder, writes its outputs there
and returns what it wrote (a manifest or the written table). Outputs are new
folders or appended files; nothing that is being read is overwritten.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetbridge.operators.commands import settle
from fleetbridge.operators.exports import BOM_PREAMBLE
from fleetbridge.plans import audit, exports, files
from fleetbridge.plans.dispatch import control_requests
from fleetbridge.session import saved
from fleetbridge.sinks.device_files import publish_device_files
from fleetbridge.sources.tables import Tables
from fleetbridge.streaming.changelog import ChangelogTable
from fleetbridge.streaming.jobs import ActualsLoader

FILE_FOLDERS = ["area", "device_id", "order_no"]


def write_instruction_files(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Write every device's instruction files, one per device and batch.

    terminated files: comma-terminated lines with LF. bom files: byte-order
    mark and LF, then the lines. Returns the manifest of both.
    """
    t = Tables(spark, root)
    term = exports.terminated_instruction_lines(t.instructions, t.devices, t.products)
    bom = exports.render_bom_files(spark, root)
    m1 = publish_device_files(term, f"{out}/files", f"{out}/manifest/terminated",
                              folder_cols=FILE_FOLDERS, name_col="file_name", text_col="line")
    m2 = publish_device_files(bom, f"{out}/files", f"{out}/manifest/bom",
                              folder_cols=FILE_FOLDERS, name_col="file_name", text_col="line",
                              preamble=BOM_PREAMBLE)
    return m1.unionByName(m2)


def write_control_files(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Write each terminated device's clear markers and collect triggers, empty bodies too."""
    t = Tables(spark, root)
    rows = control_requests(t.commands, t.devices)
    return publish_device_files(rows, f"{out}/files", f"{out}/manifest/control",
                                folder_cols=["area", "device_id", "command_id"],
                                name_col="file_name", text_col="body", order_col=None,
                                body_mode=True)


def write_delete_files(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Write the bom delete file of each clear-instructions command (action 3, trimmed)."""
    t = Tables(spark, root)
    rows = exports.delete_rows_for_commands(t.commands, t.devices, t.instructions)
    return publish_device_files(rows, f"{out}/files", f"{out}/manifest/delete",
                                folder_cols=["area", "device_id", "command_id"],
                                name_col="file_name", text_col="line", preamble=BOM_PREAMBLE)


def write_export_files(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Write the files that pending sends and clears of masters and instructions need.

    They lie in ``files/<group>/<area>/<device>``; instructions have a folder
    per command. bom files open with the byte-order mark and LF. Files without
    rows aren't written. Returns the manifest.
    """
    groups = {"masters": files.export_master_files, "references": files.export_reference_files,
              "instructions": files.export_instruction_files, "deletes": files.export_delete_files}
    for group, lines in groups.items():
        rows = lines(spark, root)
        folders = ["area", "device_id"] + (["command_id"] if group == "instructions" else [])
        for suffix, preamble in ((".csv", BOM_PREAMBLE), (".TXT", b"")):
            publish_device_files(rows.filter(F.col("file_name").endswith(suffix)), f"{out}/files/{group}",
                                 f"{out}/manifest/group={group}/dialect={suffix[1:].lower()}",
                                 folder_cols=folders, name_col="file_name", text_col="line",
                                 preamble=preamble)
    return spark.read.parquet(f"{out}/manifest")


def publish_settled_commands(spark: SparkSession, root: str, out: str,
                             at: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """Settle answered commands: a new commands snapshot and new ledger rows.

    The commands snapshot keeps every command; only pending commands whose
    acknowledgement or replies arrived change (status 2 or 3, memo cut to 200
    characters). The products, stores and instructions that settled sends
    exported get an OK or NO ledger row each, appended to ``deliveries`` in
    ``out``; settling the same answers again adds none.
    """
    t = Tables(spark, root)
    settled = saved(files.settled_sends(t), "settled")
    errors = settled.select("command_id", F.when(F.col("status") == 3, F.coalesce("memo", F.lit("rejected")))
                            .otherwise("").alias("error"))
    snapshots = ChangelogTable(spark, f"{out}/commands")
    snapshot = snapshots.next_batch()
    snapshots.write(settle(t.commands, errors, at), snapshot)
    ledger = ChangelogTable(spark, f"{out}/deliveries")
    ledger.write(files.ledger_additions(t, settled, ledger), ledger.next_batch())
    return (spark.read.parquet(snapshots.batch_path(snapshot)), ledger.read().drop("batch_id"))


def load_actuals(spark: SparkSession, root: str, out: str,
                 batch_id: int | None = None) -> ActualsLoader:
    """Load every landed actuals file into staging, quarantine and history.

    Each call is a batch of its own and loads the files that earlier ones
    haven't. Pass a ``batch_id`` to make a repeated call do nothing.
    """
    t = Tables(spark, root)
    loader = ActualsLoader(spark, out, t.workspace)
    loader.load(t.landed_lines, loader.history.next_batch() if batch_id is None else batch_id)
    return loader


def write_audit_table(spark: SparkSession, root: str, out: str) -> DataFrame:
    """The agent-log event table, partitioned by log date."""
    audit.write_audit_events(audit.load_audit_logs(spark, root), f"{out}/audit_events")
    return spark.read.parquet(f"{out}/audit_events")


def publish_retention(spark: SparkSession, root: str, out: str, snapshot_id: str) -> DataFrame:
    """Publish the files kept by the retention rule as a new snapshot."""
    path = audit.publish_kept(audit.expire_retained_files(spark, root), f"{out}/kept",
                              snapshot_id)
    return spark.read.parquet(path)


def quarantine_master_rejects(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Write the product and store rows that master exports reject, with the reason."""
    t = Tables(spark, root)
    products = exports.master_rejects(t.products, "product_code", ["name", "label_text"])
    stores = exports.master_rejects(t.stores, "store_code", ["name"])
    products.write.mode("errorifexists").parquet(f"{out}/quarantine/products")
    stores.write.mode("errorifexists").parquet(f"{out}/quarantine/stores")
    return spark.read.parquet(f"{out}/quarantine/products")
