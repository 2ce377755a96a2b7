"""Follow the log files that agents append to, and load every line exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetbridge.session import ensure_utc
from fleetbridge.sources.audit import audit_events, record_fields
from fleetbridge.sources.growing_files import read_growing_files
from fleetbridge.streaming.changelog import ChangelogTable

FILES = ("file_path string, lines long, records long, bytes long, last_ts timestamp, "
         "record_no long, record_line string")


class AgentLogs:
    """What has been loaded of each log file.

    - ``lines``: every line as it was written
    - ``events``: the same lines with time, device, step and message; a
      continuation line has those of its record, also if that came earlier
    - ``files``: per file how far it was read, and its last record line
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.lines = ChangelogTable(spark, f"{root}/lines")
        self.events = ChangelogTable(spark, f"{root}/events")
        self.files = ChangelogTable(spark, f"{root}/files", ["file_path"])

    def progress(self) -> DataFrame:
        """The state of each file after the last complete batch."""
        return self.files.current() if self.files.exists() else self.spark.createDataFrame([], FILES)

    def load(self, appended: DataFrame, batch_id: int) -> None:
        """Load one batch; a stopped one is completed when it comes again."""
        if self.files.has_batch(batch_id):
            return
        before = self.progress()
        order = Window.partitionBy("file_path").orderBy("ends_at")
        self.lines.write(appended.withColumn("place", F.row_number().over(order)).join(
            before.select("file_path", F.col("lines").alias("known")), "file_path", "left").select(
            "file_path", (F.coalesce("known", F.lit(0)) + F.col("place")).alias("line_no"), "ends_at", "line"), batch_id)
        new = self.lines.read().filter(F.col("batch_id") == batch_id).drop("batch_id")
        # The last record line of each file goes along, for the continuation lines that follow it.
        touched = before.join(new.select("file_path").distinct(), "file_path", "left_semi")
        carried = touched.filter("record_no is not null").select(
            "file_path", F.col("record_no").alias("line_no"), F.col("record_line").alias("line"))
        together = new.drop("ends_at").unionByName(carried)
        self.events.write(audit_events(together).join(
            new.select("file_path", "line_no"), ["file_path", "line_no"], "left_semi"), batch_id)

        sums = new.groupBy("file_path").agg(F.count(F.lit(1)).alias("new_lines"), F.max("ends_at").alias("bytes"))
        events = self.events.read().filter(F.col("batch_id") == batch_id).groupBy("file_path").agg(
            F.count_if(~F.col("is_continuation")).alias("new_records"), F.max("log_ts").alias("new_ts"))
        last = record_fields(together).filter("is_record").groupBy("file_path").agg(
            F.max_by(F.struct("line_no", "line"), "line_no").alias("record"))
        old = touched.select("file_path", "lines", "records", "last_ts")
        self.files.write(sums.join(events, "file_path").join(last, "file_path", "left").join(
            old, "file_path", "left").select(
            "file_path", (F.coalesce("lines", F.lit(0)) + F.col("new_lines")).alias("lines"),
            (F.coalesce("records", F.lit(0)) + F.col("new_records")).alias("records"), "bytes",
            F.greatest("last_ts", "new_ts").alias("last_ts"), F.col("record.line_no").alias("record_no"),
            F.col("record.line").alias("record_line")), batch_id)

    def summary(self) -> DataFrame:
        """Per file what was loaded, with a checksum of its content up to there."""
        content = self.lines.read().groupBy("file_path").agg(
            F.array_sort(F.collect_list(F.struct("line_no", "line"))).alias("all"))
        text = F.concat(F.array_join("all.line", "\n"), F.lit("\n"))
        return self.progress().join(content, "file_path").select(
            "file_path", "lines", "records", "bytes", F.sha2(text, 256).alias("sha256"), "last_ts")


def follow_agent_logs(spark: SparkSession, folder: str, out: str, checkpoint: str) -> AgentLogs:
    """Load what was appended below ``folder`` since the last call with this checkpoint."""
    ensure_utc(spark)
    logs = AgentLogs(spark, out)
    query = (read_growing_files(spark, folder).writeStream.foreachBatch(logs.load)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return logs
