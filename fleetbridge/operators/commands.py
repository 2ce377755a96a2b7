"""The device command queue: classes, ranking, coalescing and expansion.

Commands are rows with an exact ``order_type`` text and a status (1 pending,
2 succeeded, 3 failed). A dispatch pass over a device takes the first pending
command of each class, classes in fixed order, then repeats; ranking the
backlog states that order as data, without running anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PENDING, SUCCEEDED, FAILED = 1, 2, 3
DEVICE_KEY = ["area", "device_id"]

# Dispatch classes in pass order: collect, purge, clears, start, master sends,
# instruction send, end. Order types are compared as exact text.
CLASS_OF_TYPE = {
    "20": 1,
    "120": 2,
    "111": 3, "112": 3, "113": 3, "114": 3, "115": 3,
    "10": 4,
    "11": 5, "12": 5, "13": 5, "14": 5,
    "15": 6,
    "21": 7,
}


def pending(commands: DataFrame) -> DataFrame:
    return commands.filter(F.col("status") == PENDING)


def command_class(order_type="order_type") -> F.Column:
    """The dispatch class of an order type; null for types no class takes."""
    c = F.col(order_type) if isinstance(order_type, str) else order_type
    expr = F.lit(None).cast("int")
    for otype, cls in CLASS_OF_TYPE.items():
        expr = F.when(c == otype, F.lit(cls)).otherwise(expr)
    return expr


# Widths of the numbering buckets: queue positions and passes per bucket.
SEQ_BUCKET = 1_000_000
PASS_BUCKET = 1_024


def rank_commands(pending_commands: DataFrame) -> DataFrame:
    """Add ``class``, ``pass_no`` and ``rank`` (null for unclassed commands).

    pass_no numbers a device's commands of one class by seq; rank orders the
    device's classed commands by (pass_no, class). Both are exact row numbers
    computed in buckets of seq and of pass_no, so a device with a very long
    backlog is numbered by many tasks.
    """
    from fleetbridge.operators.stats import bucketed_row_number

    df = pending_commands.withColumn("class", command_class())
    classed = df.filter(F.col("class").isNotNull())
    classed = bucketed_row_number(classed, DEVICE_KEY + ["class"], ["seq"],
                                  F.floor(F.col("seq") / SEQ_BUCKET), "pass_no")
    classed = bucketed_row_number(classed, DEVICE_KEY, ["pass_no", "class"],
                                  F.floor(F.col("pass_no") / PASS_BUCKET), "rank")
    unclassed = (df.filter(F.col("class").isNull())
                 .withColumns({"pass_no": F.lit(None).cast("int"),
                               "rank": F.lit(None).cast("int")}))
    return classed.unionByName(unclassed)


def coalesce_commands(pending_commands: DataFrame) -> DataFrame:
    """Distinct pending (device, batch, type) with the ids each one covers."""
    return (pending_commands.groupBy(*DEVICE_KEY, "order_no", "order_type")
            .agg(F.min("seq").alias("first_seq"),
                 F.count(F.lit(1)).alias("commands"),
                 F.array_sort(F.collect_list("command_id")).alias("command_ids")))


def inject_command(pending_commands: DataFrame, workspace: DataFrame, area: str,
                   device_id: str, order_type: str) -> DataFrame:
    """Queued commands of one device plus a manual command after them.

    The manual command carries the device's current batch, the next seq after
    the device's pending commands (1 when none) and covers no queued ids.
    """
    from fleetbridge.operators.registry import device_batches

    mine = pending_commands.filter((F.col("area") == area) & (F.col("device_id") == device_id))
    queued = mine.select(*DEVICE_KEY, "seq", "command_id", "order_no", "order_type",
                         F.lit(False).alias("manual"),
                         F.array(F.col("command_id")).alias("covered"))
    batch = (device_batches(workspace.filter((F.col("area") == area)
                                             & (F.col("device_id") == device_id)))
             .select("current_order_no").scalar())
    manual = mine.agg(F.max("seq").alias("last_seq")).select(
        F.lit(area).alias("area"), F.lit(device_id).alias("device_id"),
        F.coalesce(F.col("last_seq") + 1, F.lit(1)).cast("long").alias("seq"),
        F.lit(None).cast("long").alias("command_id"),
        F.coalesce(batch, F.lit("")).alias("order_no"),
        F.lit(order_type).alias("order_type"), F.lit(True).alias("manual"),
        F.array().cast("array<bigint>").alias("covered"))
    return queued.unionByName(manual)


def settle(commands: DataFrame, outcomes: DataFrame, at, memo_limit: int = 200) -> DataFrame:
    """A new commands snapshot with outcomes applied to pending commands.

    ``outcomes``: ``command_id`` and ``error`` ('' or null means success).
    Success sets status 2; an error sets status 3 with the memo cut to
    ``memo_limit`` characters. Commands already settled keep their row.
    """
    o = outcomes.select("command_id", F.col("error").alias("_error"),
                        F.lit(True).alias("_has_outcome"))
    j = commands.join(o, "command_id", "left").withColumns({
        "_applies": F.coalesce(F.col("_has_outcome"), F.lit(False))
        & (F.col("status") == PENDING),
        "_failed": F.coalesce(F.col("_error"), F.lit("")) != ""})
    applies, failed = F.col("_applies"), F.col("_failed")
    return (j.withColumns({
                "status": F.when(applies & failed, F.lit(FAILED))
                .when(applies, F.lit(SUCCEEDED)).otherwise(F.col("status")),
                "memo": F.when(applies & failed, F.substring("_error", 1, memo_limit))
                .when(applies, F.lit(None)).otherwise(F.col("memo")),
                "settled_at": F.when(applies, F.lit(at).cast("timestamp"))
                .otherwise(F.col("settled_at"))})
            .drop("_error", "_has_outcome", "_applies", "_failed")
            .select(*commands.columns))
