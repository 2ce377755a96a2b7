"""Streaming jobs over landing folders of exchange rows.

Each job reads a folder that receives Parquet files of one table's rows as
they arrive (``spark.readStream``), keeps its progress in a checkpoint folder,
and publishes its result through an exactly-once changelog table. Running a
job again on the same checkpoint resumes where it stopped; files already
processed are not read again and replayed batches are skipped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetbridge.operators.commands import PENDING
from fleetbridge.session import saved
from fleetbridge.sources.audit import record_fields
from fleetbridge.streaming.changelog import ChangelogTable
from fleetbridge.streaming.device_table import DeviceTable, Scope


def read_landing(spark: SparkSession, folder: str, schema: T.StructType,
                 files_per_batch: int | None = None) -> DataFrame:
    """A stream of the rows of Parquet files arriving in ``folder`` or below it."""
    from fleetbridge.session import ensure_utc

    ensure_utc(spark)
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def run_to_changelog(stream: DataFrame, table: ChangelogTable, checkpoint: str,
                     output_mode: str = "update", once: bool = True):
    """Run a streaming DataFrame into a changelog table, one folder per batch."""
    def publish(batch: DataFrame, batch_id: int) -> None:
        table.write(batch, batch_id)

    writer = (stream.writeStream.outputMode(output_mode).foreachBatch(publish)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if once else writer
    query = writer.start()
    if once:
        query.awaitTermination()
    return query


# Device backlog --------------------------------------------------------------

def device_backlog(commands: DataFrame) -> DataFrame:
    """Pending commands, oldest creation and last seq per device (streaming aggregate)."""
    return (commands.filter(F.col("status") == PENDING)
            .groupBy("area", "device_id")
            .agg(F.count(F.lit(1)).alias("pending"),
                 F.min("created_at").alias("oldest_created_at"),
                 F.max("seq").alias("last_seq")))


def run_device_backlog(spark: SparkSession, commands_folder: str, schema: T.StructType,
                       out: str, checkpoint: str, files_per_batch: int = 1) -> DataFrame:
    """Maintain the per-device backlog table as the command queue streams in."""
    table = ChangelogTable(spark, out, ["area", "device_id"])
    stream = read_landing(spark, commands_folder, schema, files_per_batch)
    run_to_changelog(device_backlog(stream), table, checkpoint)
    return table.current()


# Audit alerts ----------------------------------------------------------------

def audit_error_hours(lines: DataFrame) -> DataFrame:
    """Error record lines per device hour (streaming aggregate).

    Record lines are parsed line by line; continuation lines are ignored, so
    no cross-line state is needed. No watermark: lines may arrive in any order
    of log time and every one of them counts, so the state is one row per
    device hour with errors.
    """
    recs = record_fields(lines).filter(
        F.col("is_record") & F.col("record_message").startswith("ERROR"))
    return (recs.groupBy(F.col("rec.area").alias("area"), F.col("rec.device_id").alias("device_id"),
                         F.date_trunc("hour", "rec.log_ts").alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("errors")))


def run_audit_alerts(spark: SparkSession, lines_folder: str, schema: T.StructType, out: str,
                     checkpoint: str, threshold: int = 5,
                     files_per_batch: int = 1) -> DataFrame:
    """Device hours whose logs hold ``threshold`` or more error lines."""
    table = ChangelogTable(spark, out, ["area", "device_id", "hour_start"])
    stream = read_landing(spark, lines_folder, schema, files_per_batch)
    run_to_changelog(audit_error_hours(stream), table, checkpoint)
    return table.current().filter(F.col("errors") >= threshold)


# Actuals ingest ----------------------------------------------------------------

# A stored line stays as it is while these do.
SAME = ["file_path", "line_no", "order_no", "occurrence"]


class ActualsLoader:
    """Loads landed actuals lines of both formats into staging, quarantine and history.

    Used per micro-batch of landed lines and by the batch loader. A file may
    arrive in parts, in any order: every load looks at the whole of each file
    it touches, and ends with the same tables as if all lines had come at once.

    - ``landed``: every actuals line as it arrived
    - ``staging``: the decoded lines of files and rows that aren't rejected
    - ``quarantine``: the others, with the reason
    - ``history``: one copy of each line identity (device, batch, text,
      occurrence in its file), the one that landed first

    All are partitioned by area and device bucket, and a load reads only the
    partitions of the devices in it. If ``valid`` is given, all other batches
    are ignored.
    """

    def __init__(self, spark: SparkSession, root: str, workspace: DataFrame,
                 valid: list[int] | None = None):
        from fleetbridge.operators.actuals import ACTUALS_SCHEMA, QUARANTINE_SCHEMA
        from fleetbridge.sources.landed import DEVICE_LINES_SCHEMA

        self.spark = spark
        self.workspace = workspace
        self.landed = DeviceTable(spark, f"{root}/landed", DEVICE_LINES_SCHEMA, valid)
        self.staging = DeviceTable(spark, f"{root}/staging", ACTUALS_SCHEMA, valid)
        self.quarantine = DeviceTable(spark, f"{root}/quarantine", QUARANTINE_SCHEMA, valid)
        self.history = DeviceTable(spark, f"{root}/history", ACTUALS_SCHEMA, valid)

    def load(self, lines: DataFrame, batch_id: int) -> None:
        """Load a batch; batch ids grow. A stopped load is completed by the next call with its id."""
        from fleetbridge.sources.landed import actuals_lines, distinct_lines, with_device

        if self.history.has_batch(batch_id):
            return
        lines = with_device(actuals_lines(lines))
        scope = Scope(lines)
        if not scope.areas:
            return
        if self.landed.exists():
            paths = saved(lines.select("file_path").distinct(), "loaded-files")
            known = self.landed.read(scope, batch_id).join(paths, "file_path", "left_semi").select("file_path", "line_no")
            known = saved(known, "known-lines")
            lines = lines.join(known, ["file_path", "line_no"], "left_anti")
            continued = not known.isEmpty()
        else:
            continued = False
        # Paths in order put a device's files into few tasks, so a load writes few files.
        self.landed.add(distinct_lines(lines.repartitionByRange("file_path")), batch_id)
        here = (F.col("batch_id") == batch_id) & scope.condition
        if continued:
            self._load_continued(scope, here, batch_id)
        else:
            self._load_new(scope, here, batch_id)

    def _load_new(self, scope: Scope, here: Column, batch_id: int) -> None:
        """Load a batch of files of which no line came before: earlier lines stay, except copies that landed later."""
        from fleetbridge.operators.actuals import drop_recollected, first_copies, rejected_lines, with_line_key

        landed = self.landed.changes().filter(here).select("file_path", "line_no", "line", "landed_at")
        self.quarantine.add(rejected_lines(landed), batch_id)
        self.staging.add(self._accepted(landed.repartitionByRange("file_path")), batch_id)
        new = self.staging.changes().filter(here).select(*self.staging.columns.fieldNames())
        if not self.history.exists():
            self.history.add(first_copies(new), batch_id)
            return
        # Few lines come again, so the keys of those are found first, and only their rows are compared.
        new, before = with_line_key(new), with_line_key(self.history.read(scope, batch_id))
        again = saved(before.select("line_key").join(new.select("line_key"), "line_key", "left_semi").distinct(),
                      "repeated-lines")
        old = before.join(again, "line_key", "left_semi")
        first = saved(drop_recollected(new.join(again, "line_key", "left_semi").unionByName(old)), "first-copies")
        added = first_copies(new.join(again, "line_key", "left_anti"))
        self.history.add(added.unionByName(first.join(old, SAME, "left_anti").select(*added.columns)), batch_id,
                         old.join(first, SAME, "left_anti"))

    def _load_continued(self, scope: Scope, here: Column, batch_id: int) -> None:
        """Load a batch with further lines of files that came before, which may change what became of those."""
        from fleetbridge.operators.actuals import drop_recollected, rejected_lines, with_line_key

        touched = self.landed.changes().filter(here).select("file_path").distinct()

        def of_touched(rows: DataFrame) -> DataFrame:
            return rows.join(touched, "file_path", "left_semi")

        whole = of_touched(self.landed.read(scope, batch_id + 1)).drop("area", "device_id")
        reported = of_touched(self.quarantine.read(scope, batch_id)).select("file_path", "line_no")
        self.quarantine.add(rejected_lines(whole).join(reported, ["file_path", "line_no"], "left_anti"), batch_id)
        self.staging.replace(of_touched(self.staging.read(scope, batch_id)), self._accepted(whole), SAME, batch_id)
        # Only identities that the batch adds or withdraws can change their copy in the history.
        keys = with_line_key(self.staging.changes().filter(here)).select("line_key").distinct()
        copies = with_line_key(self.staging.read(scope, batch_id + 1)).join(keys, "line_key", "left_semi")
        self.history.replace(with_line_key(self.history.read(scope, batch_id)).join(keys, "line_key", "left_semi"),
                             drop_recollected(copies), SAME, batch_id)

    def _accepted(self, lines: DataFrame) -> DataFrame:
        from fleetbridge.operators.actuals import accepted_csv, accepted_fixed_width

        return accepted_fixed_width(lines, self.workspace).unionByName(accepted_csv(lines, self.workspace))

    def totals(self) -> DataFrame:
        from fleetbridge.operators.actuals import control_totals

        return control_totals(self.history.read())


def run_actuals_ingest(spark: SparkSession, landing: str, schema: T.StructType,
                       workspace: DataFrame, out: str, checkpoint: str,
                       files_per_batch: int = 1) -> ActualsLoader:
    """Load actuals files as they land; ``.tmp`` uploads and ack files are ignored."""
    loader = ActualsLoader(spark, out, workspace)
    stream = read_landing(spark, landing, schema, files_per_batch)
    query = (stream.writeStream.foreachBatch(lambda df, bid: loader.load(df, bid))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return loader


# Production windows ------------------------------------------------------------

def production_windows(kept_lines: DataFrame, minutes: int = 15,
                       lateness: str = "14 days") -> DataFrame:
    """Labels and packs per device in tumbling windows of label time.

    The watermark lets lines arrive up to ``lateness`` behind the latest label
    time seen; older state is dropped, so the state stays bounded. Lines with
    a ``change`` of -1 take back earlier ones.
    """
    from fleetbridge.functions import label_time

    timed = (kept_lines.withColumn("event_time", label_time("process_date", "label_start"))
             .filter(F.col("event_time").isNotNull())
             .withWatermark("event_time", lateness))
    w = F.window("event_time", f"{minutes} minutes")
    change = F.col("change") if "change" in kept_lines.columns else F.lit(1)
    return (timed.groupBy("area", "device_id", w.alias("w"))
            .agg(F.sum(change).cast("long").alias("records"),
                 F.coalesce(F.sum(change * F.col("actual_qty")), F.lit(0)).cast("long").alias("packs"))
            .select("area", "device_id", F.col("w.start").alias("window_start"),
                    F.col("w.end").alias("window_end"), "records", "packs"))


def run_production_windows(spark: SparkSession, history: DeviceTable, out: str,
                           checkpoint: str) -> DataFrame:
    """Stream the loaded actuals history into 15-minute production windows.

    All new files are read together: one load leaves a file per partition, and
    read one by one, the first would make the lines of the others late.
    """
    stream = read_landing(spark, f"{history.path}/batch_id=*", history.stored)
    table = ChangelogTable(spark, out, ["area", "device_id", "window_start"])
    run_to_changelog(production_windows(stream), table, checkpoint)
    return table.current().filter("records > 0")


# Reply tracking ------------------------------------------------------------------

def run_reply_tracking(spark: SparkSession, events_folder: str, schema: T.StructType, out: str,
                       checkpoint: str, files_per_batch: int = 1,
                       lateness: str = "3 days") -> DataFrame:
    """Track requests to done, assumed or timed out as file events stream in."""
    from fleetbridge.streaming.replies import track_replies

    stream = read_landing(spark, events_folder, schema, files_per_batch)
    table = ChangelogTable(spark, out)
    run_to_changelog(track_replies(stream, lateness), table, checkpoint, output_mode="append")
    if not table.exists():
        from fleetbridge.streaming.replies import OUTPUT_SCHEMA
        return spark.createDataFrame([], OUTPUT_SCHEMA)
    return table.current()
