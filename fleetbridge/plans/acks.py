"""Jobs over acknowledgement files: parsing, verdicts and settling sends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetbridge.operators.acks import (
    VERDICT_COLUMNS,
    ack_verdicts,
    command_outcomes,
    match_ack_files,
)
from fleetbridge.operators.commands import pending
from fleetbridge.operators.registry import registered_only
from fleetbridge.sources.acks import parse_acks
from fleetbridge.sources.tables import Tables

# Reply code each settled bom command waits for, by order type.
SETTLED_REPLY = {"11": "RFM001", "12": "RFM002", "15": "RFD001", "111": "RFM001",
                 "112": "RFM002", "115": "RFD001", "120": "RFD003"}

# The four reference-master files of order type 14, in send order, by reply code.
REFERENCE_MASTER_REPLIES = ["RFM006", "RFM007", "RFM008", "RFM009"]


def parse_ack_lines(spark: SparkSession, root: str) -> DataFrame:
    """Kept acknowledgement lines classified as summary, benign or fatal."""
    return parse_acks(Tables(spark, root).landed_lines).drop("source_text", "landed_at")


def ack_file_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Counts, fatal error text, verdict and legacy write-back flag per ack file."""
    return ack_verdicts(Tables(spark, root).landed_lines).select(*VERDICT_COLUMNS)


def top_fatal_ack_codes(spark: SparkSession, root: str, top: int = 10) -> DataFrame:
    """The fatal error codes seen most often, ties at the last place included.

    The codes at or above the ``top``-th largest line count are cut first
    (a scalar subquery), so the ranking window only sees that short list.
    """
    fatal = parse_acks(Tables(spark, root).landed_lines).filter(F.col("kind") == "fatal")
    codes = fatal.groupBy("error_code").agg(
        F.count(F.lit(1)).alias("lines"), F.countDistinct("file_path").alias("files"),
        F.countDistinct("area", "device_id").alias("devices"))
    cutoff = codes.orderBy(F.col("lines").desc()).limit(top).agg(F.min("lines")).scalar()
    head = codes.filter(F.col("lines") >= cutoff)
    return head.withColumn("rank", F.rank().over(Window.orderBy(F.col("lines").desc()))
                           .cast("int"))


def _reply_of(order_type: str, mapping: dict[str, str]) -> F.Column:
    expr = F.lit(None).cast("string")
    for otype, reply in mapping.items():
        expr = F.when(F.col(order_type) == otype, F.lit(reply)).otherwise(expr)
    return expr


def settle_acknowledged(commands: DataFrame, devices: DataFrame, lines: DataFrame,
                        memo_limit: int = 200) -> DataFrame:
    """Pending bom sends and deletes with their ack file, new status, memo and time."""
    cmds = (registered_only(pending(commands), devices)
            .filter((F.col("dialect") == "bom") & F.col("order_type").isin(*SETTLED_REPLY))
            .select("command_id", "area", "device_id", "created_at",
                    _reply_of("order_type", SETTLED_REPLY).alias("reply_code")))
    m = match_ack_files(cmds, ack_verdicts(lines))
    status = (F.when(F.col("ack_file").isNull(), F.lit(1))
              .when(F.col("ack_verdict") == "accepted", F.lit(2)).otherwise(F.lit(3)))
    return m.select("command_id", "ack_file", status.alias("status"),
                    F.when(status == 3, F.substring("ack_errors", 1, memo_limit))
                    .alias("memo"), F.col("ack_landed_at").alias("settled_at"))


def settle_acknowledged_sends(spark: SparkSession, root: str) -> DataFrame:
    """Settle pending bom sends and deletes from their acknowledgement files."""
    t = Tables(spark, root)
    return settle_acknowledged(t.commands, t.devices, t.landed_lines).drop("settled_at")


def command_file_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """One outcome per reference-master send under the any-file and last-file rules."""
    return reference_outcomes(Tables(spark, root))


def reference_outcomes(t: Tables) -> DataFrame:
    """Outcomes of pending reference-master sends of bom devices, from their four acknowledgements."""
    cmds = (registered_only(pending(t.commands), t.devices)
            .filter((F.col("dialect") == "bom") & (F.col("order_type") == "14")))
    positions = F.posexplode(F.array(*[F.lit(r) for r in REFERENCE_MASTER_REPLIES]))
    per_file = cmds.select("command_id", "area", "device_id", "created_at",
                           positions.alias("pos", "reply_code"))
    per_file = per_file.withColumn("pos", (F.col("pos") + 1).cast("int"))
    m = match_ack_files(per_file, ack_verdicts(t.landed_lines))
    return command_outcomes(m, len(REFERENCE_MASTER_REPLIES))
