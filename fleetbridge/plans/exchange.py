"""Exchange steps over the whole fleet: collection requests, staging hops,
reference-master sends and one complete exchange pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetbridge.operators.acks import ack_verdicts, match_ack_files
from fleetbridge.operators.actuals import consolidated_actuals
from fleetbridge.operators.asof import next_at_or_after
from fleetbridge.operators.commands import pending, rank_commands
from fleetbridge.operators.registry import registered_only, resolve_devices
from fleetbridge.operators.replies import match_replies
from fleetbridge.operators.routes import route_files, routes
from fleetbridge.operators.staging import Tier
from fleetbridge.plans.acks import REFERENCE_MASTER_REPLIES, SETTLED_REPLY
from fleetbridge.session import new_work_dir
from fleetbridge.sources.fixed_width import decode_fixed_width
from fleetbridge.sources.positional_csv import decode_positional_csv
from fleetbridge.sources.tables import Tables

DEVICE_KEY = ["area", "device_id"]


# Collection requests --------------------------------------------------------------

def collected_lines(lines: DataFrame) -> DataFrame:
    """Accepted actuals lines per landed file: device, landing time and line count."""
    fixed = (decode_fixed_width(lines).filter(F.col("reject_reason").isNull())
             .select("file_path", "area", "device_id", "landed_at"))
    csv = (decode_positional_csv(lines).filter(F.col("reject_reason").isNull())
           .select("file_path", "area", "device_id", "landed_at"))
    return (fixed.unionByName(csv).groupBy("file_path", "area", "device_id")
            .agg(F.min("landed_at").alias("landed_at"), F.count(F.lit(1)).alias("lines")))


def cursor_resets(commands: DataFrame, batch_events: DataFrame) -> DataFrame:
    """When each device began to count its lines anew: at a successful purge or a batch's opening."""
    purges = commands.filter((F.col("order_type") == "120") & (F.col("status") == 2))
    opens = batch_events.filter(F.col("action") == "open")
    return purges.select(*DEVICE_KEY, F.col("settled_at").alias("reset_at")).unionByName(
        opens.select(*DEVICE_KEY, F.col("ts").alias("reset_at")))


def lines_since_reset(requests: DataFrame, kept: DataFrame, resets: DataFrame,
                      time_col: str) -> DataFrame:
    """Add ``collected``: lines a device uploaded after its last reset and up to ``time_col``.

    ``kept`` holds actuals lines without re-collected copies. A line that lands
    at the very time of a reset belongs to what the reset cleared. The running
    total less the total at the last reset is the answer. Both are taken within
    each (device, UTC day) and continued from a (device, day) summary, so a
    busy device is spread over its days.
    """
    r = requests.select(*DEVICE_KEY, F.col(time_col).alias("_t"), F.lit(2).alias("_side"),
                        F.lit(0).cast("long").alias("_lines"), F.struct(*requests.columns)
                        .alias("_req"))
    no_request = F.lit(None).cast(r.schema["_req"].dataType).alias("_req")
    landings = kept.groupBy(*DEVICE_KEY, F.col("landed_at").alias("_t")).agg(
        F.count(F.lit(1)).alias("_lines")).select(
        *DEVICE_KEY, "_t", F.lit(0).alias("_side"), "_lines", no_request)
    cleared = resets.select(*DEVICE_KEY, F.col("reset_at").alias("_t"), F.lit(1).alias("_side"),
                            F.lit(0).cast("long").alias("_lines"), no_request)
    w = (Window.partitionBy(*DEVICE_KEY, "_day").orderBy("_t", "_side")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    run = (landings.unionByName(cleared).unionByName(r).withColumn("_day", F.to_date("_t"))
           .withColumn("_today", F.sum("_lines").over(w))
           .withColumn("_reset", F.max(F.when(F.col("_side") == 1, F.col("_today"))).over(w)))
    by_day = Window.partitionBy(*DEVICE_KEY).orderBy("_day")
    earlier = by_day.rowsBetween(Window.unboundedPreceding, -1)
    days = (run.groupBy(*DEVICE_KEY, "_day")
            .agg(F.sum("_lines").alias("_n"), F.max("_reset").alias("_day_reset"))
            .withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
            .withColumn("_last_reset", F.coalesce(
                F.max(F.col("_before") + F.col("_day_reset")).over(earlier), F.lit(0)))
            .select(*DEVICE_KEY, "_day", "_before", "_last_reset"))
    out = run.filter(F.col("_side") == 2).join(days, DEVICE_KEY + ["_day"], "left")
    collected = (F.col("_before") + F.col("_today")
                 - F.coalesce(F.col("_before") + F.col("_reset"), "_last_reset"))
    return out.select("_req.*", F.coalesce(collected, F.lit(0)).cast("long").alias("collected"))


def collection_plan(commands: DataFrame, devices: DataFrame, lines: DataFrame,
                    workspace: DataFrame, batch_events: DataFrame) -> DataFrame:
    """Per pending collect: full or incremental upload, and the request files to send.

    The cursor is the number of lines the device has uploaded for its current
    batch since its last successful purge, up to the command's creation; copies
    that it uploaded again don't count. A collect is full (cursor 0) when it
    precedes a purge or when there is no such line, and incremental otherwise.
    terminated devices get a cursor file (``CS``, start position) for a full
    upload, then always the trigger file; bom devices get one request file
    whose third cell is the cursor.
    """
    cmds = registered_only(pending(commands), devices)
    collects = (cmds.filter(F.col("order_type") == "20").withColumn("force", F.lit("0"))
                .unionByName(cmds.filter((F.col("order_type") == "120")
                                         & (F.col("profile") != "lite"))
                             .withColumn("force", F.lit("1"))))
    collects = collects.select("command_id", *DEVICE_KEY, "dialect", "profile", "order_no",
                               "created_at", "force")
    counted = lines_since_reset(collects, consolidated_actuals(lines, workspace),
                                cursor_resets(commands, batch_events), "created_at")
    full = (F.col("force") == "1") | (F.col("collected") == 0)
    planned = counted.withColumns({
        "mode": F.when(full, "FULL").otherwise("INCREMENTAL"),
        "cursor": F.when(full, F.lit(0).cast("long")).otherwise(F.col("collected"))})
    term = planned.filter(F.col("dialect") == "terminated")
    cursor_file = (term.filter(F.col("mode") == "FULL")
                   .select("*", F.lit(1).alias("pos"), F.lit("HST0124.TXT").alias("file_name"),
                           F.concat(F.lit("CS,"), F.col("cursor").cast("string"), F.lit(","))
                           .alias("body"), F.lit(None).cast("string").alias("reply_name")))
    trigger = term.select("*", F.when(F.col("mode") == "FULL", 2).otherwise(1).alias("pos"),
                          F.lit("HST0201.TXT").alias("file_name"), F.lit("").alias("body"),
                          F.lit("LCU0301.TXT").alias("reply_name"))
    bom = (planned.filter(F.col("dialect") == "bom")
           .select("*", F.lit(1).alias("pos"), F.lit("DEV_SFD002.csv").alias("file_name"),
                   F.concat(F.lit("SFD002,2,"), F.col("cursor").cast("string"),
                            F.lit(",,,,,,,")).alias("body"),
                   F.lit("DEV_RFD100.csv").alias("reply_name")))
    out = cursor_file.unionByName(trigger).unionByName(bom)
    return out.select("command_id", *DEVICE_KEY, "dialect", "order_no", "force", "mode",
                      "cursor", F.col("pos").cast("int").alias("pos"), "file_name", "body",
                      "reply_name")


def collection_requests(spark: SparkSession, root: str) -> DataFrame:
    """Full or incremental collection requests for every pending collect."""
    t = Tables(spark, root)
    return collection_plan(t.commands, t.devices, t.landed_lines, t.workspace, t.batch_events)


# Staging tiers ----------------------------------------------------------------------

def _per_device(df: DataFrame, name: str) -> DataFrame:
    return df.groupBy(*DEVICE_KEY).agg(F.count(F.lit(1)).alias(name))


def relay_tiers(upper: DataFrame, tiers: str, keys: list[str]) -> DataFrame:
    """Promote the rows that are new since the last run: upper -> under -> downstream.

    The tiers last in the folder ``tiers``. A run that stopped between the hops
    is made up for by the next one. Returns per device the rows of the upper
    tier and the rows each hop added.
    """
    spark = upper.sparkSession
    under, downstream = Tier(spark, f"{tiers}/under"), Tier(spark, f"{tiers}/downstream")
    added_under = under.promote(upper, keys)
    added_down = downstream.promote(under.read(), keys)
    out = (_per_device(upper, "upper_rows")
           .join(_per_device(added_under, "under_added"), DEVICE_KEY, "left")
           .join(_per_device(added_down, "downstream_added"), DEVICE_KEY, "left"))
    return out.select(*DEVICE_KEY, "upper_rows",
                      *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                        for c in ("under_added", "downstream_added")])


def relay_staging_tiers(spark: SparkSession, root: str, tiers: str | None = None) -> DataFrame:
    """Relay the command queue through the staging tiers, keyed by command id.

    Give the same ``tiers`` folder on every run to relay only what is new;
    without one, the relay starts from empty tiers in the shared work folder.
    """
    return relay_tiers(Tables(spark, root).commands, tiers or new_work_dir(spark, "relay"),
                       ["command_id"])


# Reference masters ------------------------------------------------------------------

# Reference master carried by each file code, in the order the files are sent.
REFERENCE_MASTERS = {
    "HST0029": "additives", "HST0031": "storage_methods", "HST0033": "shifts",
    "HST0032": "trays", "HST0030": "advert_texts", "HST0027": "custom_messages",
    "SFM005": "additives", "SFM006": "storage_methods", "SFM007": "shifts",
    "SFM008": "trays", "SFM009": "advert_texts",
}


def reference_master_sends(spark: SparkSession, commands: DataFrame,
                           devices: DataFrame) -> DataFrame:
    """The files of each pending type 13 and 14 command, in their fixed order."""
    cmds = (registered_only(pending(commands), devices)
            .filter(F.col("order_type").isin("13", "14")))
    files = route_files(cmds, routes(spark))
    master = F.lit(None).cast("string")
    for code, name in REFERENCE_MASTERS.items():
        master = F.when(F.col("code") == code, F.lit(name)).otherwise(master)
    return files.select("command_id", *DEVICE_KEY, "dialect", "profile", "order_type",
                        "step_no", master.alias("master"), "file_name", "reply_name")


def send_reference_masters(spark: SparkSession, root: str) -> DataFrame:
    """Additives, storage methods, shifts, trays and advert texts per command and file."""
    t = Tables(spark, root)
    return reference_master_sends(spark, t.commands, t.devices)


# One exchange pass --------------------------------------------------------------------

# bom commands settled from a single acknowledgement file, with its reply code.
SINGLE_ACK_REPLY = dict(SETTLED_REPLY, **{"13": "RFM005", "113": "RFM005", "114": "RFM007"})


def exchange_pass(spark: SparkSession, t: Tables) -> DataFrame:
    """Outcome of every pending command after one pass, with its new status and memo.

    bom sends and deletes settle from their acknowledgement files (type 14
    from four files, failing when any is rejected); terminated sends settle
    when every request file has been taken in (its reply matched); clears and
    purges of terminated devices settle once their marker was sent; collects
    settle when an actuals file landed after the command; start and end
    commands settle at once. Unregistered devices and unclassed types are
    skipped and stay pending.
    """
    ranked = rank_commands(pending(t.commands))
    cmds = resolve_devices(ranked, t.devices)
    ok = cmds.filter(F.col("registered") & F.col("class").isNotNull())
    verdicts = ack_verdicts(t.landed_lines)

    # bom: one acknowledgement file per command, or four for the reference
    # masters (type 14); both matched to their files in one pass
    reply = F.lit(None).cast("string")
    for otype, code in SINGLE_ACK_REPLY.items():
        reply = F.when(F.col("order_type") == otype, F.lit(code)).otherwise(reply)
    bom = ok.filter(F.col("dialect") == "bom")
    single = (bom.filter(F.col("order_type").isin(*SINGLE_ACK_REPLY))
              .select("command_id", *DEVICE_KEY, "created_at", F.lit(1).alias("pos"),
                      reply.alias("reply_code"), F.lit(1).alias("files")))
    multi = (bom.filter(F.col("order_type") == "14")
             .select("command_id", *DEVICE_KEY, "created_at",
                     F.posexplode(F.array(*[F.lit(r) for r in REFERENCE_MASTER_REPLIES]))
                     .alias("pos", "reply_code"))
             .select("command_id", *DEVICE_KEY, "created_at",
                     (F.col("pos") + 1).cast("int").alias("pos"), "reply_code",
                     F.lit(len(REFERENCE_MASTER_REPLIES)).alias("files")))
    matched = match_ack_files(single.unionByName(multi), verdicts)
    answered = F.col("ack_file").isNotNull()
    rejected = answered & (F.col("ack_verdict") == "rejected")
    bom_out = matched.groupBy("command_id").agg(
        F.max(rejected.cast("int")).alias("_rejected"),
        F.count_if(answered).alias("_answered"), F.first("files").alias("_files"),
        F.array_sort(F.collect_list(F.when(rejected, F.struct("pos", "ack_errors"))))
        .alias("_errs")).select(
        "command_id",
        F.when(F.col("_rejected") == 1, "failed")
        .when(F.col("_answered") < F.col("_files"), "pending").otherwise("succeeded")
        .alias("outcome"),
        F.when(F.col("_rejected") == 1,
               F.array_join(F.transform("_errs", lambda x: x["ack_errors"]), ""))
        .alias("error"))

    # terminated sends, clears and purges: the request files and their replies
    term = ok.filter((F.col("dialect") == "terminated")
                     & ~F.col("order_type").isin("10", "20", "21"))
    term_files = route_files(term, routes(spark)).select("command_id", *DEVICE_KEY, "created_at",
                                                         "file_name", "reply_name")
    sent = t.file_events.dropDuplicates(["event_id"]).filter(F.col("kind") == "sent")
    first_send = next_at_or_after(term_files, sent.select(*DEVICE_KEY, "file_name", "ts",
                                                          "event_id"),
                                  DEVICE_KEY + ["file_name"], "created_at", "ts", ["event_id"],
                                  ["event_id"], prefix="sent_")
    states = match_replies(t.file_events).select(F.col("event_id").alias("sent_event_id"),
                                                  F.col("state").alias("reply_state"))
    per_file = first_send.join(states, "sent_event_id", "left")
    file_ok = (F.col("sent_event_id").isNotNull()
               & (F.col("reply_name").isNull() | F.col("reply_state").isin("done", "assumed")))
    term_out = per_file.groupBy("command_id").agg(
        F.min(file_ok.cast("int")).alias("_all_ok")).select(
        "command_id", F.when(F.col("_all_ok") == 1, "succeeded").otherwise("pending")
        .alias("outcome"), F.lit(None).cast("string").alias("error"))

    # collects, and the forced collects before purges: an actuals file
    # landed at or after the command
    files = collected_lines(t.landed_lines).select(*DEVICE_KEY, "landed_at", "file_path")
    coll = (ok.filter((F.col("order_type") == "20")
                      | ((F.col("order_type") == "120") & (F.col("profile") != "lite")))
            .select("command_id", *DEVICE_KEY, "order_type", "created_at"))
    coll = next_at_or_after(coll, files, DEVICE_KEY, "created_at", "landed_at", ["file_path"],
                            ["file_path"], prefix="landed_")
    collected = F.col("landed_file_path").isNotNull()
    coll_out = (coll.filter(F.col("order_type") == "20")
                .select("command_id", F.when(collected, "succeeded").otherwise("pending")
                        .alias("outcome"), F.lit(None).cast("string").alias("error")))
    # a purge whose forced collect has not come back is skipped, so it stays pending
    purge_blocked = coll.filter((F.col("order_type") == "120") & ~collected).select(
        "command_id", F.lit(True).alias("_blocked"))

    # start and end change status only
    status_only = (ok.filter(F.col("order_type").isin("10", "21"))
                   .select("command_id", F.lit("succeeded").alias("outcome"),
                           F.lit(None).cast("string").alias("error")))

    outcomes = (bom_out.unionByName(term_out).unionByName(coll_out)
                .unionByName(status_only))
    out = (cmds.join(outcomes, "command_id", "left")
           .join(purge_blocked, "command_id", "left"))
    outcome = (F.when(F.col("_blocked") & (F.col("outcome") == "succeeded"), F.lit("pending"))
               .otherwise(F.coalesce("outcome", F.lit("skipped"))))
    return out.select(
        "command_id", *DEVICE_KEY, "order_type", "rank", outcome.alias("outcome"),
        F.when(outcome == "succeeded", 2).when(outcome == "failed", 3).otherwise(1)
        .alias("status"),
        F.when(outcome == "failed", F.substring("error", 1, 200)).alias("memo"),
        F.when(~F.col("registered"), "unregistered_device")
        .when(F.col("class").isNull(), "unroutable_type").alias("skip_reason"))


def run_fleet_exchange_pass(spark: SparkSession, root: str) -> DataFrame:
    """One exchange pass over every device: each pending command's outcome and new status."""
    return exchange_pass(spark, Tables(spark, root))
