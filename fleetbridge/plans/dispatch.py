"""Jobs over the command queue: ranking, routing, expansion and queue health."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetbridge.functions import area_of, device_of
from fleetbridge.operators.commands import (
    coalesce_commands,
    command_class,
    inject_command,
    pending,
    rank_commands,
)
from fleetbridge.operators.registry import (
    current_batch,
    registered_only,
    resolve_devices,
)
from fleetbridge.operators.registry import registry_conflicts as conflicts_of
from fleetbridge.operators.routes import forced_collect_routes, route_files, routes
from fleetbridge.operators.stats import exact_percentiles
from fleetbridge.sources.tables import Tables

UTC = dt.timezone.utc
# Reporting instant of the queue-health reports.
AS_OF = dt.datetime(2024, 4, 1, tzinfo=UTC)

# Device the single-device lookups and the manual command address.
LOOKUP_AREA, LOOKUP_DEVICE = "A07", "D0007"


def rank_command_backlog(spark: SparkSession, root: str) -> DataFrame:
    """Every pending command with its class, pass number and dispatch rank."""
    t = Tables(spark, root)
    return (rank_commands(pending(t.commands))
            .select("command_id", "area", "device_id", "order_type", "class", "pass_no",
                    "rank"))


def route_command_files(spark: SparkSession, root: str) -> DataFrame:
    """The ordered files each pending command of a registered device sends."""
    t = Tables(spark, root)
    cmds = registered_only(pending(t.commands), t.devices)
    return (route_files(cmds, routes(spark))
            .select("command_id", "area", "device_id", "step_no", "file_name", "reply_name"))


def dispatch_plan(spark: SparkSession, commands: DataFrame, devices: DataFrame) -> DataFrame:
    """Each device's ordered files to send, forced collects before purges.

    A purge on a device whose profile is not 'lite' is preceded, at the same
    rank, by a forced full collect; the purge's first file carries
    ``depends_on_pos``, the position of the last file of that collect.
    """
    ranked = rank_commands(pending(commands)).filter(F.col("rank").isNotNull())
    cmds = registered_only(ranked, devices)
    own = (route_files(cmds, routes(spark))
           .withColumns({"force": F.lit("0"), "phase": F.lit(2),
                         "step_type": F.col("order_type")}))
    purges = cmds.filter((F.col("order_type") == "120") & (F.col("profile") != "lite"))
    forced = (route_files(purges.withColumn("order_type", F.lit("20")),
                          forced_collect_routes(spark))
              .withColumns({"force": F.lit("1"), "phase": F.lit(1),
                            "step_type": F.lit("20")}))
    steps = own.unionByName(forced)
    w = Window.partitionBy("area", "device_id", "rank").orderBy("phase", "step_no")
    steps = steps.withColumn("pos", F.row_number().over(w).cast("int"))
    return steps.withColumn(
        "depends_on_pos",
        F.when((F.col("phase") == 2) & (F.col("step_type") == "120")
               & (F.col("profile") != "lite") & (F.col("step_no") == 1),
               F.col("pos") - 1).cast("int"))


def plan_dispatch_backlog(spark: SparkSession, root: str) -> DataFrame:
    """The whole pending backlog as per-device ordered files to send."""
    t = Tables(spark, root)
    plan = dispatch_plan(spark, t.commands, t.devices)
    return plan.select("area", "device_id", "rank", "pos", "command_id",
                       F.col("step_type").alias("order_type"), "force", "file_name",
                       "reply_name")


def dispatch_exceptions(spark: SparkSession, root: str) -> DataFrame:
    """Pending commands the dispatch plan cannot route, with the reason."""
    t = Tables(spark, root)
    p = pending(t.commands).withColumn("class", command_class())
    resolved = resolve_devices(p, t.devices)
    return (resolved.withColumn(
        "reason", F.when(~F.col("registered"), "unregistered_device")
        .when(F.col("class").isNull(), "unroutable_type"))
        .filter(F.col("reason").isNotNull())
        .select("command_id", "area", "device_id", "order_type", "reason"))


def coalesce_pending_commands(spark: SparkSession, root: str) -> DataFrame:
    """Pending commands collapsed per device, batch and type."""
    t = Tables(spark, root)
    return coalesce_commands(pending(t.commands))


def inject_manual_command(spark: SparkSession, root: str, area: str = LOOKUP_AREA,
                          device_id: str = LOOKUP_DEVICE, order_type: str = "20") -> DataFrame:
    """A device's queued commands with a manual command appended."""
    t = Tables(spark, root)
    return inject_command(pending(t.commands), t.workspace, area, device_id, order_type)


def _command_devices(commands: DataFrame) -> DataFrame:
    return commands.select("area", "device_id").distinct()


def resolve_device_addresses(spark: SparkSession, root: str) -> DataFrame:
    """Address, dialect, profile and layout version of every device with commands."""
    t = Tables(spark, root)
    r = resolve_devices(_command_devices(t.commands), t.devices)
    return r.select("area", "device_id", "registered", "address", "dialect", "profile",
                    F.when(F.col("registered"), F.col("version")).alias("version"))


def current_device_batch(spark: SparkSession, root: str) -> DataFrame:
    """The current batch of every device with commands ('' when none)."""
    t = Tables(spark, root)
    return current_batch(_command_devices(t.commands), t.workspace)


def device_command_lookup(spark: SparkSession, root: str, area: str = LOOKUP_AREA,
                          device_id: str = LOOKUP_DEVICE, status: int = 1) -> DataFrame:
    """One device's commands in one status, as dispatch reads them."""
    t = Tables(spark, root)
    return (t.commands.filter((F.col("area") == area) & (F.col("device_id") == device_id)
                              & (F.col("status") == status))
            .select("command_id", "seq", "order_no", "order_type", "created_at"))


# Clear commands of terminated devices: the marker file each one uploads.
CLEAR_MARKERS = {"111": "HST0121.TXT", "112": "HST0122.TXT", "113": "HST0129.TXT",
                 "114": "HST0133.TXT", "115": "HST0123.TXT"}
COLLECT_TRIGGER = ("HST0201.TXT", "LCU0301.TXT")


def control_requests(commands: DataFrame, devices: DataFrame) -> DataFrame:
    """Data-free control files for pending clears and collects of terminated devices."""
    cmds = registered_only(pending(commands), devices).filter(F.col("dialect") == "terminated")
    ot = F.col("order_type")
    marker = F.lit(None).cast("string")
    for otype, name in CLEAR_MARKERS.items():
        marker = F.when(ot == otype, F.lit(name)).otherwise(marker)
    clears = (cmds.filter(ot.isin(*CLEAR_MARKERS))
              .select("command_id", "area", "device_id", marker.alias("file_name"),
                      F.when(F.col("profile") == "lite", F.lit("")).otherwise(F.lit("CS"))
                      .alias("body"),
                      F.lit(None).cast("string").alias("expected_reply")))
    collects = (cmds.filter(ot == "20")
                .select("command_id", "area", "device_id",
                        F.lit(COLLECT_TRIGGER[0]).alias("file_name"), F.lit("").alias("body"),
                        F.lit(COLLECT_TRIGGER[1]).alias("expected_reply")))
    return clears.unionByName(collects)


def control_request_files(spark: SparkSession, root: str) -> DataFrame:
    """Clear markers and collect triggers for terminated devices."""
    t = Tables(spark, root)
    return control_requests(t.commands, t.devices)


def expand_purges(commands: DataFrame, devices: DataFrame, spark: SparkSession) -> DataFrame:
    """Each pending purge as its files: a forced full collect first, except on lite."""
    cmds = registered_only(pending(commands), devices).filter(F.col("order_type") == "120")
    purge = (route_files(cmds, routes(spark))
             .withColumns({"phase": F.lit(2), "step_type": F.lit("120"), "force": F.lit("0"),
                           "settles": F.lit(True)}))
    forced = (route_files(cmds.filter(F.col("profile") != "lite")
                          .withColumn("order_type", F.lit("20")),
                          forced_collect_routes(spark))
              .withColumns({"phase": F.lit(1), "step_type": F.lit("20"), "force": F.lit("1"),
                            "settles": F.lit(False)}))
    w = Window.partitionBy("command_id").orderBy("phase", "step_no")
    return (purge.unionByName(forced).withColumn("pos", F.row_number().over(w).cast("int")))


def purge_device_actuals(spark: SparkSession, root: str) -> DataFrame:
    """Pending purges expanded into forced collect and purge files."""
    t = Tables(spark, root)
    return (expand_purges(t.commands, t.devices, spark)
            .select("command_id", "area", "device_id", "pos", "step_type", "force",
                    "file_name", "settles"))


def _settled(commands: DataFrame) -> DataFrame:
    return commands.filter(F.col("status").isin(2, 3))


def command_turnaround(spark: SparkSession, root: str) -> DataFrame:
    """Seconds from creation to settlement per command type and outcome."""
    t = Tables(spark, root)
    s = (_settled(t.commands).filter(F.col("settled_at").isNotNull())
         .withColumn("seconds", (F.unix_micros("settled_at") - F.unix_micros("created_at"))
                     / 1e6))
    basic = s.groupBy("order_type", "status").agg(
        F.count(F.lit(1)).alias("commands"), F.avg("seconds").alias("avg_seconds"),
        F.max("seconds").alias("max_seconds"))
    pct = exact_percentiles(s, ["order_type", "status"], "seconds",
                            {"p50_seconds": 0.5, "p95_seconds": 0.95})
    return (basic.join(pct, ["order_type", "status"], "left")
            .select("order_type", "status", "commands", "avg_seconds", "max_seconds",
                    "p50_seconds", "p95_seconds"))


def command_failure_rates(spark: SparkSession, root: str) -> DataFrame:
    """Failure rate of settled commands per device and command type."""
    t = Tables(spark, root)
    return (_settled(t.commands).groupBy("area", "device_id", "order_type")
            .agg(F.count(F.lit(1)).alias("settled"),
                 F.count_if(F.col("status") == 3).alias("failed"))
            .withColumn("failure_rate", F.col("failed") / F.col("settled")))


def stuck_pending_commands(spark: SparkSession, root: str, as_of: dt.datetime = AS_OF,
                           hours: int = 24) -> DataFrame:
    """Devices with pending commands older than ``hours`` at ``as_of``."""
    t = Tables(spark, root)
    limit = as_of - dt.timedelta(hours=hours)
    stuck = pending(t.commands).filter(F.col("created_at") <= F.lit(limit))
    return (stuck.groupBy("area", "device_id")
            .agg(F.count(F.lit(1)).alias("stuck"),
                 F.min("created_at").alias("oldest_created_at"),
                 F.min_by("command_id", F.struct("created_at", "seq"))
                 .alias("oldest_command_id")))


def registry_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Devices registered more than once, with first and last addresses."""
    return conflicts_of(Tables(spark, root).devices)


def unregistered_device_activity(spark: SparkSession, root: str) -> DataFrame:
    """Activity counts of devices that appear in traffic but not in the registry."""
    t = Tables(spark, root)
    key = ["area", "device_id"]
    known = t.devices.select(*key).distinct()
    cmds = t.commands.groupBy(*key).agg(F.count(F.lit(1)).alias("commands"))
    fev = t.file_events.groupBy(*key).agg(F.countDistinct("event_id").alias("file_events"))
    landed = (t.landed_lines.select(area_of("file_path").alias("area"),
                                    device_of("file_path").alias("device_id"), "file_path")
              .groupBy(*key).agg(F.countDistinct("file_path").alias("landed_files")))
    bev = t.batch_events.groupBy(*key).agg(F.countDistinct("event_id").alias("batch_events"))
    out = (cmds.join(fev, key, "full_outer").join(landed, key, "full_outer")
           .join(bev, key, "full_outer")
           .join(known, key, "left_anti"))
    return out.select(*key, *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                              for c in ("commands", "file_events", "landed_files",
                                        "batch_events")])


def device_last_contact(spark: SparkSession, root: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """When each registered device was last heard from and how long it has been silent."""
    t = Tables(spark, root)
    key = ["area", "device_id"]
    devs = t.devices.select(*key).distinct()
    landed = (t.landed_lines.select(area_of("file_path").alias("area"),
                                    device_of("file_path").alias("device_id"), "landed_at")
              .groupBy(*key).agg(F.max("landed_at").alias("last_landed_at")))
    events = t.file_events.groupBy(*key).agg(F.max("ts").alias("last_event_at"))
    cmds = t.commands.groupBy(*key).agg(F.max("created_at").alias("last_command_at"))
    out = (devs.join(landed, key, "left").join(events, key, "left").join(cmds, key, "left")
           .withColumn("last_contact", F.greatest("last_landed_at", "last_event_at",
                                                  "last_command_at")))
    silent = (F.unix_micros(F.lit(as_of).cast("timestamp")) - F.unix_micros("last_contact")) / 3.6e9
    return out.withColumn("silent_hours", silent).select(
        *key, "last_landed_at", "last_event_at", "last_command_at", "last_contact",
        "silent_hours")


def device_health_scorecard(spark: SparkSession, root: str,
                            as_of: dt.datetime = AS_OF) -> DataFrame:
    """One row per registered device: backlog, failures, reply health, contact, output.

    Combines per-device aggregates only (partial aggregations joined on the
    device key): pending commands and the oldest one, settled commands and
    their failure rate, requests sent and the share whose reply never came,
    the last contact and hours of silence at ``as_of``, and the actuals lines
    kept for the device.
    """
    from fleetbridge.operators.actuals import consolidated_actuals
    from fleetbridge.operators.replies import match_replies
    from fleetbridge.operators.registry import registrations

    t = Tables(spark, root)
    key = ["area", "device_id"]
    regs = registrations(t.devices).select(*key, "dialect", "profile")
    cmds = t.commands.groupBy(*key).agg(
        F.count_if(F.col("status") == 1).alias("pending"),
        F.min(F.when(F.col("status") == 1, F.col("created_at"))).alias("oldest_pending_at"),
        F.count_if(F.col("status").isin(2, 3)).alias("settled"),
        F.count_if(F.col("status") == 3).alias("failed"))
    replies = match_replies(t.file_events).groupBy(*key).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("state") == "pending").alias("unanswered"))
    output = (consolidated_actuals(t.landed_lines, t.workspace).groupBy(*key)
              .agg(F.count(F.lit(1)).alias("actuals_lines")))
    contact = device_last_contact(spark, root, as_of).select(*key, "last_contact",
                                                             "silent_hours")
    out = (regs.join(cmds, key, "left").join(replies, key, "left")
           .join(output, key, "left").join(contact, key, "left"))
    zero = F.lit(0).cast("long")
    return out.select(
        *key, "dialect", "profile",
        F.coalesce("pending", zero).alias("pending"), "oldest_pending_at",
        F.coalesce("settled", zero).alias("settled"),
        F.try_divide(F.col("failed"), F.col("settled")).alias("failure_rate"),
        F.coalesce("requests", zero).alias("requests"),
        F.try_divide(F.col("unanswered"), F.col("requests")).alias("unanswered_share"),
        "last_contact", "silent_hours",
        F.coalesce("actuals_lines", zero).alias("actuals_lines"))
