"""Reducing acknowledgement files to verdicts and commands to outcomes.

A file is 'rejected' when any kept line is fatal. The legacy exchange read
the lines in order instead: a fatal line followed later by a summary line
marked the whole send 'NO' yet reported the command as a success, while a
fatal line with no later summary kept the write-back 'OK' and failed the
command. Both legacy readings are kept beside the verdict
(``legacy_writeback``, ``legacy_send_failed``); deletes fail on any fatal line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetbridge.operators.asof import next_at_or_after
from fleetbridge.sources.acks import ack_files, parse_acks
from fleetbridge.sources.landed import with_device

VERDICT_COLUMNS = ["file_path", "area", "device_id", "reply_code", "fatal_lines",
                   "benign_lines", "summary_lines", "applied_count", "verdict", "errors",
                   "legacy_writeback"]


def ack_verdicts(lines: DataFrame) -> DataFrame:
    """One row per acknowledgement file, also when no line of it is kept."""
    parsed = parse_acks(lines)
    kind = F.col("kind")
    error_text = F.concat(F.lit("ERROR: Line:"), F.coalesce("source_text", F.lit("")),
                          F.lit(" Msg:"), F.coalesce("message", F.lit("")), F.lit("\n"))
    per_file = parsed.groupBy("file_path").agg(
        F.count_if(kind == "fatal").alias("fatal_lines"),
        F.count_if(kind == "benign").alias("benign_lines"),
        F.count_if(kind == "summary").alias("summary_lines"),
        F.max_by(F.when(kind == "summary", F.col("applied_count")),
                 F.when(kind == "summary", F.col("line_no"))).alias("applied_count"),
        F.min(F.when(kind == "fatal", F.col("line_no"))).alias("first_fatal"),
        F.max(F.when(kind == "summary", F.col("line_no"))).alias("last_summary"),
        F.array_sort(F.collect_list(F.when(kind == "fatal", F.struct("line_no", error_text
                                                                      .alias("text")))))
        .alias("fatal_texts"),
        F.first("landed_at").alias("landed_at"))
    files = (ack_files(lines).select("file_path", "file_reply", "landed_at").distinct()
             .withColumnRenamed("landed_at", "file_landed_at"))
    files = with_device(files)
    out = files.join(per_file.drop("landed_at"), "file_path", "left")
    zero = F.lit(0).cast("long")
    return out.select(
        "file_path", "area", "device_id", F.col("file_reply").alias("reply_code"),
        F.coalesce("fatal_lines", zero).alias("fatal_lines"),
        F.coalesce("benign_lines", zero).alias("benign_lines"),
        F.coalesce("summary_lines", zero).alias("summary_lines"),
        "applied_count",
        F.when(F.coalesce("fatal_lines", zero) > 0, "rejected").otherwise("accepted")
        .alias("verdict"),
        F.coalesce(F.array_join(F.transform("fatal_texts", lambda x: x["text"]), ""),
                   F.lit("")).alias("errors"),
        F.when(F.col("first_fatal") < F.col("last_summary"), "NO").otherwise("OK")
        .alias("legacy_writeback"),
        (F.col("first_fatal").isNotNull()
         & ~F.coalesce(F.col("first_fatal") < F.col("last_summary"), F.lit(False)))
        .alias("legacy_send_failed"),
        F.col("file_landed_at").alias("landed_at"))


def match_ack_files(requests: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Pair each request (device, ``reply_code``, ``created_at``) with its ack file.

    The ack file is that of the same device and reply code with the earliest
    landing time at or after the request (ties: smaller path). Adds
    ``ack_file``, ``ack_verdict``, ``ack_errors`` and ``ack_landed_at``.
    """
    right = verdicts.select("area", "device_id", "reply_code", "landed_at", "file_path",
                            "verdict", "errors")
    m = next_at_or_after(requests, right, ["area", "device_id", "reply_code"], "created_at",
                         "landed_at", ["file_path"], ["file_path", "verdict", "errors", "landed_at"],
                         prefix="ack_")
    return m.withColumnRenamed("ack_file_path", "ack_file")


def command_outcomes(file_results: DataFrame, positions: int) -> DataFrame:
    """One outcome per command from its per-file results.

    ``file_results``: command_id, ``pos`` (1..positions), ``ack_file`` (null
    when unanswered), ``ack_verdict``, ``ack_errors``. ``outcome_any`` fails
    when any answered file is rejected; ``outcome_last`` looks only at the
    last position, as the legacy exchange did.
    """
    answered = F.col("ack_file").isNotNull()
    rejected = answered & (F.col("ack_verdict") == "rejected")
    last = F.col("pos") == positions
    return file_results.groupBy("command_id").agg(
        F.count_if(answered).cast("int").alias("answered"),
        F.max(rejected.cast("int")).alias("_any_rejected"),
        F.max(F.when(last, F.when(~answered, "pending")
                     .when(F.col("ack_verdict") == "rejected", "failed")
                     .otherwise("succeeded"))).alias("outcome_last"),
        F.array_sort(F.collect_list(F.when(rejected, F.struct("pos", "ack_errors"))))
        .alias("_errs"),
    ).select(
        "command_id", "answered",
        F.when(F.col("_any_rejected") == 1, "failed")
        .when(F.col("answered") < positions, "pending").otherwise("succeeded")
        .alias("outcome_any"),
        "outcome_last",
        F.array_join(F.transform("_errs", lambda x: x["ack_errors"]), "").alias("errors"))
