"""One whole exchange pass: promote, export, collect, settle, ledger, retention.

All steps read one pinned version of the exchange tables. Their outputs are
batches of lasting tables in one folder, and a batch counts only once the pass
has left its marker there. So either everything a pass wrote is valid, or, if
it stopped half-way, nothing; the next pass starts anew under its own number.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetbridge.operators.archive import retention
from fleetbridge.operators.commands import pending, settle
from fleetbridge.operators.registry import registered_only
from fleetbridge.plans import files
from fleetbridge.plans.acks import reference_outcomes
from fleetbridge.plans.audit import retained_files
from fleetbridge.session import new_work_dir
from fleetbridge.sinks.command_files import write_command_files
from fleetbridge.sources.tables import PinnedTables, Tables
from fleetbridge.streaming.changelog import ChangelogTable
from fleetbridge.streaming.jobs import ActualsLoader

TABLES = ["commands", "devices", "workspace", "products", "stores", "reference_masters", "instructions",
          "deliveries", "landed_lines", "file_events", "audit_lines"]
DEVICE_KEY = ["area", "device_id"]


class PassStore:
    """The folder that holds what passes wrote, and which passes are complete."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def _folder(self, name: str):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{name}")
        return path, path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def _numbers(self, name: str) -> list[int]:
        path, store = self._folder(name)
        return sorted(int(s.getPath().getName()) for s in store.listStatus(path)) if store.exists(path) else []

    def complete(self) -> list[int]:
        return self._numbers("complete")

    def begin(self) -> int:
        """A number that no pass had before, not even one that stopped."""
        number = max(self._numbers("begun"), default=-1) + 1
        path, store = self._folder(f"begun/{number}")
        store.mkdirs(path)
        return number

    def finish(self, number: int) -> None:
        """Make all outputs of the pass valid at once."""
        path, store = self._folder(f"complete/{number}")
        store.mkdirs(path)

    def table(self, name: str, now: int | None = None) -> ChangelogTable:
        """A table of the complete passes, and of the one that is running."""
        return ChangelogTable(self.spark, f"{self.path}/{name}", valid=self._valid(now))

    def actuals(self, workspace: DataFrame, now: int | None = None) -> ActualsLoader:
        return ActualsLoader(self.spark, f"{self.path}/actuals", workspace, self._valid(now))

    def _valid(self, now: int | None) -> list[int]:
        return self.complete() + ([] if now is None else [now])


def settled_by_pass(t: Tables, at: dt.datetime) -> DataFrame:
    """``command_id``, ``status`` (2 or 3), ``memo`` and ``settled_at`` of the commands a pass settles."""
    columns = ["command_id", "status", "memo", "settled_at"]
    references = reference_outcomes(t).filter("outcome_any <> 'pending'").select(
        "command_id", F.when(F.col("outcome_any") == "failed", 3).otherwise(2).alias("status"),
        F.when(F.col("outcome_any") == "failed", F.col("errors")).alias("memo"), F.lit(at).alias("settled_at"))
    # Start and end only change the command's status.
    at_once = registered_only(pending(t.commands), t.devices).filter("order_type in ('10', '21')").select(
        "command_id", F.lit(2).alias("status"), F.lit(None).cast("string").alias("memo"), F.lit(at).alias("settled_at"))
    return files.settled_sends(t).select(*columns).unionByName(references).unionByName(at_once)


def run_pass(t: PinnedTables, store: PassStore, at: dt.datetime) -> int:
    """Run one pass and return its number.

    Writes to the store: ``queue`` (commands new to the next staging tier),
    ``sent`` (device files with their manifest), ``actuals``, ``settled``,
    ``commands`` (the new snapshot), ``deliveries`` (new ledger rows) and, if
    an end command ran, ``kept`` (files within the retention period).
    """
    now = store.begin()
    queue = store.table("queue", now)
    known = queue.read().select("command_id") if queue.exists() else None
    queue.write(t.commands if known is None else t.commands.join(known, "command_id", "left_anti"), now)

    write_command_files(files.pass_file_content(t), f"{store.path}/sent/pass={now}", at.strftime("%Y%m%d%H%M%S"))
    store.actuals(t.workspace, now).load(t.landed_lines, now)

    outcomes = store.table("settled", now)
    outcomes.write(settled_by_pass(t, at), now)
    settled = outcomes.read().filter(F.col("batch_id") == now).drop("batch_id")
    errors = settled.select("command_id", F.when(F.col("status") == 3, F.coalesce("memo", F.lit("rejected")))
                            .otherwise("").alias("error"))
    store.table("commands", now).write(settle(t.commands, errors, at), now)

    ledger = store.table("deliveries", now)
    ledger.write(files.ledger_additions(t, settled, ledger), now)

    if not t.commands.filter("order_type = '21'").join(settled, "command_id", "left_semi").isEmpty():
        store.table("kept", now).write(retention(retained_files(t), "file_ts", at).filter("not expired"), now)
    store.finish(now)
    return now


def pass_totals(t: Tables, store: PassStore, number: int) -> DataFrame:
    """What a pass did for each device with pending commands."""

    def of_pass(name: str) -> DataFrame:
        return store.table(name).read().filter(F.col("batch_id") == number)

    def count(condition: str):
        return F.count_if(F.expr(condition))

    commands = pending(t.commands).select("command_id", *DEVICE_KEY).join(
        of_pass("settled").select("command_id", "status"), "command_id", "left")
    manifest = t.spark.read.parquet(f"{store.path}/sent/pass={number}/manifest")
    parts = [
        commands.groupBy(*DEVICE_KEY).agg(
            F.count(F.lit(1)).alias("pending"), count("status = 2").alias("succeeded"),
            count("status = 3").alias("failed"), count("status is null").alias("waiting")),
        manifest.groupBy(*DEVICE_KEY).agg(F.count(F.lit(1)).alias("files"), F.sum("lines").alias("lines")),
        of_pass("deliveries").groupBy(*DEVICE_KEY).agg(
            count("state = 'OK'").alias("delivered"), count("state = 'NO'").alias("rejected")),
        store.actuals(t.workspace).history.read().groupBy(*DEVICE_KEY).agg(F.count(F.lit(1)).alias("actuals"))]
    totals = reduce(lambda left, right: left.join(right, DEVICE_KEY, "left"), parts)
    return totals.select(*DEVICE_KEY, *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                                        for c in totals.columns if c not in DEVICE_KEY])


def exchange_pass_totals(spark: SparkSession, root: str, out: str | None = None,
                         at: dt.datetime | None = None) -> DataFrame:
    """Run one exchange pass over the fleet and return each device's control totals.

    Give the same ``out`` to every pass to go on from the one before it;
    without it the pass writes to a new folder in the shared work folder.
    """
    t = PinnedTables(spark, root, TABLES)
    store = PassStore(spark, out or new_work_dir(spark, "fleet-pass"))
    return pass_totals(t, store, run_pass(t, store, at or dt.datetime.now(dt.timezone.utc)))
