"""The files one exchange pass sends down, line by line, and what devices then hold.

Each job returns the lines of its files; ``plans.publish`` writes them. A file
holds only rows that its device lacks and that fit the layout, so it has as
many lines as the matching export report in ``plans.exports`` counts.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetbridge.functions import has_separator
from fleetbridge.operators import exports as layout
from fleetbridge.operators.asof import next_at_or_after
from fleetbridge.operators.commands import pending
from fleetbridge.operators.ledger import ITEM_COLUMN, delivered_ok, item_key, latest_state
from fleetbridge.operators.registry import registered_only
from fleetbridge.operators.replies import match_replies
from fleetbridge.operators.routes import route_files, routes
from fleetbridge.plans.acks import settle_acknowledged
from fleetbridge.plans.dispatch import COLLECT_TRIGGER, control_requests
from fleetbridge.plans.exports import delete_rows_for_commands, exportable_instructions
from fleetbridge.session import new_work_dir, saved
from fleetbridge.sinks.command_files import write_command_files
from fleetbridge.sources.tables import Tables
from fleetbridge.streaming.changelog import ChangelogTable

DEVICE_KEY = ["area", "device_id"]
SLICES = 32
PIECE_LINES = 1000
# So many commands of a device share one file's content; beyond that another task helps.
COMMANDS_TOGETHER = 500
FILE = [*DEVICE_KEY, "file_name"]


@dataclass(frozen=True)
class Master:
    """A master table as it is sent to devices and deleted from them."""

    table: str
    file_code: str
    key: str
    order: tuple[str, ...]
    texts: tuple[str, ...]
    send_type: str
    clear_type: str
    terminated_file: str
    bom_file: str
    terminated_cells: Callable[[], Column]
    bom_cells: Callable[[], Column]


MASTERS = (
    Master("products", "SFM001", "product_code", ("product_code",), ("name", "label_text"), "11", "111",
           "HST0021.TXT", "DEV_SFM001.csv", layout.terminated_product_cells, layout.bom_product_cells),
    Master("stores", "SFM002", "store_code", ("store_seq", "store_code"), ("name",), "12", "112",
           "HST0022.TXT", "DEV_SFM002.csv", layout.terminated_store_cells, layout.bom_store_cells),
)


def _commands(t: Tables, *order_types: str) -> DataFrame:
    """Pending commands of these types with their device's registration."""
    return registered_only(pending(t.commands), t.devices).filter(F.col("order_type").isin(*order_types))


def _by_dialect(bom: Column, terminated: Column) -> Column:
    return F.when(F.col("dialect") == "bom", bom).otherwise(terminated)


def _line(bom_cells: Column, terminated_cells: Column) -> Column:
    return _by_dialect(layout.join_cells(bom_cells, terminated=False),
                       layout.join_cells(terminated_cells, terminated=True))


def _numbered(rows: DataFrame, file_key: list[str], order: list[str]) -> DataFrame:
    """Lines numbered within their file; rows that tie are ordered by their text."""
    return layout.number_lines(rows, file_key, [*order, "line"]).select(*file_key, "line_no", "line")


# Product and store masters ----------------------------------------------------------

def missing_master_rows(t: Tables, master: Master, targets: DataFrame) -> DataFrame:
    """For each device of ``targets`` the clean master rows that it doesn't hold."""
    clean = t.read(master.table)
    for text in master.texts:
        clean = clean.filter(~has_separator(text))
    held = delivered_ok(t.deliveries, master.file_code, master.key)
    # Every target gets the whole master. The master is cut into slices and each target asks for
    # all of them, so the work is spread and neither side needs to fit into one task.
    return (targets.withColumn("slice", F.explode(F.sequence(F.lit(0), F.lit(SLICES - 1))))
            .join(clean.withColumn("slice", F.pmod(F.hash(master.key), F.lit(SLICES))), "slice").drop("slice")
            .join(held, [*DEVICE_KEY, master.key], "left_anti"))


def master_file_lines(t: Tables) -> DataFrame:
    """Lines of the product and store files for devices with a pending send of that master."""

    def lines(master: Master) -> DataFrame:
        targets = _commands(t, master.send_type).select(*DEVICE_KEY, "dialect").distinct()
        rows = missing_master_rows(t, master, targets).withColumns({
            "file_name": _by_dialect(F.lit(master.bom_file), F.lit(master.terminated_file)),
            "line": _line(master.bom_cells(), master.terminated_cells())})
        return _numbered(rows, FILE, list(master.order))

    products, stores = map(lines, MASTERS)
    return products.unionByName(stores)


def export_master_files(spark: SparkSession, root: str) -> DataFrame:
    """The product and store files that pending commands send, line by line."""
    return master_file_lines(Tables(spark, root))


def delete_file_lines(t: Tables) -> DataFrame:
    """Lines that delete the products and stores that bom devices hold, for devices with a pending clear."""

    def lines(master: Master) -> DataFrame:
        targets = (_commands(t, master.clear_type).filter("dialect = 'bom'")
                   .select(*DEVICE_KEY).distinct())
        rows = (delivered_ok(t.deliveries, master.file_code, master.key).join(targets, DEVICE_KEY)
                .join(t.read(master.table), master.key)
                .withColumns({"file_name": F.lit(master.bom_file), "line": layout.join_cells(
                    layout.delete_cells(master.bom_cells()), terminated=False)}))
        return _numbered(rows, FILE, list(master.order))

    products, stores = map(lines, MASTERS)
    return products.unionByName(stores)


def export_delete_files(spark: SparkSession, root: str) -> DataFrame:
    """The files that delete products and stores from bom devices, line by line."""
    return delete_file_lines(Tables(spark, root))


# Reference masters --------------------------------------------------------------------

# The kind of reference rows that each file code carries.
REFERENCE_KINDS = {
    "HST0029": "additive", "HST0031": "storage", "HST0033": "shift", "HST0032": "tray",
    "HST0030": "advert", "HST0027": "message",
    "SFM005": "additive", "SFM006": "storage", "SFM007": "shift", "SFM008": "tray",
    "SFM009": "advert",
}


def reference_routes(t: Tables) -> DataFrame:
    """The files of pending reference sends: ``command_id``, device, ``file_name`` and ``code``."""
    return route_files(_commands(t, "13", "14").select("command_id", *DEVICE_KEY, "dialect", "profile", "order_type"),
                       routes(t.spark)).select("command_id", *FILE, "code")


def reference_file_lines(t: Tables) -> DataFrame:
    """Lines of the additive, storage, shift, tray, advert and message files, per device."""
    kinds = F.create_map(*[F.lit(x) for pair in REFERENCE_KINDS.items() for x in pair])
    files = (reference_routes(t)
             .select(*FILE, "code", F.col("file_name").startswith("DEV_").alias("bom")).distinct()
             .withColumn("kind", kinds[F.col("code")]).withColumnRenamed("code", "file_code"))
    clean = t.reference_masters.filter(~has_separator("code") & ~has_separator("text"))
    numbered = F.col("kind").isin("shift", "tray")
    body = F.array_join(F.when(numbered, F.array("code", F.col("sub_no").cast("string"), "text"))
                        .otherwise(F.array("code", "text")), ",", "")
    rows = files.join(clean, "kind").withColumn("line", F.when(
        F.col("bom"), F.concat("file_code", F.lit(",2,"), body))
        .otherwise(F.concat(F.lit("CS,"), body, F.lit(","))))
    return _numbered(rows, FILE, ["ref_id"])


def export_reference_files(spark: SparkSession, root: str) -> DataFrame:
    """The reference files that pending commands send, line by line."""
    return reference_file_lines(Tables(spark, root))


# Sorting instructions ------------------------------------------------------------------

def _batch_files(t: Tables) -> tuple[DataFrame, DataFrame]:
    """The pending commands that send a batch's instructions, and the lines of each batch once."""
    commands = _commands(t, "15").filter("order_no <> ''")
    batch = [*DEVICE_KEY, "order_no"]
    shelf = t.products.groupBy("product_code").agg(F.max("shelf_days").alias("shelf_days"))
    rows = (exportable_instructions(t.instructions, t.deliveries)
            .join(commands.select(*batch, "dialect").distinct(), batch)
            .join(shelf, "product_code", "left")
            .withColumn("line", _line(layout.bom_instruction_cells(), layout.terminated_instruction_cells())))
    name = _by_dialect(F.lit(layout.BOM_INSTRUCTION_FILE), F.lit(layout.TERMINATED_INSTRUCTION_FILE))
    return (commands.select("command_id", *batch, name.alias("file_name")),
            _numbered(rows, batch, layout.INSTRUCTION_ORDER))


def instruction_file_lines(t: Tables) -> DataFrame:
    """Lines each pending send-instructions command sends: current, undelivered, with a quantity."""
    commands, lines = _batch_files(t)
    return commands.join(lines, [*DEVICE_KEY, "order_no"]).select("command_id", *FILE, "line_no", "line")


def export_instruction_files(spark: SparkSession, root: str) -> DataFrame:
    """The instruction files that pending commands send, line by line."""
    return instruction_file_lines(Tables(spark, root))


# All files of a pass -------------------------------------------------------------------------

def pass_file_content(t: Tables) -> DataFrame:
    """What all files of one exchange pass consist of, as ``sinks.command_files`` takes it.

    Commands that send the same lines to a device share them.
    """
    piece = [*FILE, "command_ids", "line_no", "content", "lines"]

    def shared(lines: DataFrame, files: DataFrame, key: list[str]) -> DataFrame:
        """Files of many commands; lines that are equal in ``key`` are the content of all files that are."""
        # A file is put together from pieces of many lines, so that not every line carries its commands.
        pieces = lines.groupBy(*key, F.floor((F.col("line_no") - 1) / PIECE_LINES)).agg(
            F.array_sort(F.collect_list(F.struct("line_no", "line"))).alias("all"))
        number = F.row_number().over(Window.partitionBy(*key, "file_name").orderBy("command_id"))
        groups = (files.distinct().withColumn("group", F.floor((number - 1) / COMMANDS_TOGETHER))
                  .groupBy(*dict.fromkeys([*key, *FILE]), "group")
                  .agg(F.array_sort(F.collect_list("command_id")).alias("command_ids")))
        first = F.col("all")[0]["line_no"]
        return pieces.join(groups, key).select(
            *FILE, "command_ids", first.alias("line_no"),
            F.concat(preamble(first), F.array_join("all.line", "\n"), F.lit("\n")).alias("content"),
            F.size("all").alias("lines"))

    def own(lines: DataFrame) -> DataFrame:
        return lines.withColumn("command_ids", F.array("command_id"))

    def preamble(line_no: Column) -> Column:
        return F.when(F.col("file_name").endswith(".csv") & (line_no == 1), layout.BOM_PREAMBLE.decode()).otherwise("")

    def named(order_type: str, master: Master) -> DataFrame:
        name = _by_dialect(F.lit(master.bom_file), F.lit(master.terminated_file))
        return _commands(t, order_type).select("command_id", *DEVICE_KEY, "dialect", name.alias("file_name"))

    sends = reduce(DataFrame.union, [named(m.send_type, m) for m in MASTERS]).drop("dialect")
    clears = reduce(DataFrame.union, [named(m.clear_type, m) for m in MASTERS]).filter("dialect = 'bom'").drop("dialect")
    batch_sends, batch_lines = _batch_files(t)
    deletes = own(delete_rows_for_commands(t.commands, t.devices, t.instructions))
    control = own(control_requests(t.commands, t.devices).filter(F.col("file_name") != COLLECT_TRIGGER[0]))
    return reduce(DataFrame.union, [
        shared(master_file_lines(t), sends, FILE),
        shared(delete_file_lines(t), clears, FILE),
        shared(reference_file_lines(t), reference_routes(t).select("command_id", *FILE), FILE),
        shared(batch_lines, batch_sends, [*DEVICE_KEY, "order_no"]),
        deletes.withColumns({"content": F.concat(preamble(F.col("line_no")), "line", F.lit("\n")),
                             "lines": F.lit(1)}).select(*piece),
        control.select(*FILE, "command_ids", F.lit(1).alias("line_no"), F.col("body").alias("content"),
                       F.lit(0).alias("lines"))])


def device_file_manifest(spark: SparkSession, root: str, out: str | None = None,
                         sent_at: dt.datetime | None = None) -> DataFrame:
    """Write every data, delete and control file of one exchange pass and list them.

    The files lie in ``out``, or else in a new folder of the shared work folder.
    """
    out = out or f"{new_work_dir(spark, 'device-files')}/pass"
    stamp = (sent_at or dt.datetime.now(dt.timezone.utc)).strftime("%Y%m%d%H%M%S")
    return write_command_files(pass_file_content(Tables(spark, root)), out, stamp)


# Settling and the ledger -----------------------------------------------------------------

def settle_replied(t: Tables) -> DataFrame:
    """Pending commands that no acknowledgement answers, settled from their file events."""
    commands = (registered_only(pending(t.commands), t.devices)
                .filter("dialect = 'terminated' or (dialect = 'bom' and order_type = '20')"))
    files = route_files(commands.select("command_id", *DEVICE_KEY, "created_at", "dialect", "profile",
                                        "order_type"), routes(t.spark)).select(
        "command_id", *FILE, "created_at", "reply_name")
    requests = match_replies(t.file_events).select("event_id", *FILE, "sent_at", "done_at", "state")
    found = next_at_or_after(files, requests, FILE, "created_at", "sent_at", ["event_id"],
                             ["sent_at", "done_at", "state"], prefix="request_")
    at = F.when(F.col("reply_name").isNull(), F.col("request_sent_at")).when(
        F.col("request_state") != "pending", F.col("request_done_at"))
    totals = found.withColumn("at", at).groupBy("command_id").agg(
        F.count(F.lit(1)).cast("int").alias("files"), F.count("at").cast("int").alias("finished"),
        F.max("at").alias("last"))
    done = F.col("finished") == F.col("files")
    return totals.select("command_id", "files", "finished", F.when(done, 2).otherwise(1).alias("status"),
                         F.when(done, F.col("last")).alias("settled_at"))


def settle_replied_commands(spark: SparkSession, root: str) -> DataFrame:
    """Commands of terminated devices, and collects of bom devices, settled from file events."""
    return settle_replied(Tables(spark, root))


def settled_sends(t: Tables) -> DataFrame:
    """``command_id``, ``status``, ``memo`` and ``settled_at`` of commands answered by files or file events."""
    columns = ["command_id", "status", "memo", "settled_at"]
    return (settle_acknowledged(t.commands, t.devices, t.landed_lines).select(*columns)
            .unionByName(settle_replied(t).withColumn("memo", F.lit(None).cast("string")).select(*columns))
            .filter("status <> 1"))


def new_ledger_rows(t: Tables, settled: DataFrame | None = None) -> DataFrame:
    """What devices accepted (OK) or refused (NO) of the rows their settled commands exported.

    One row per device, file code and item; of several commands that cover an
    item the one settled last decides, then the larger id.
    """
    settled = settled_sends(t) if settled is None else settled
    settled = settled.select("command_id", F.col("status").alias("result"), F.col("settled_at").alias("ts"))
    # A lite terminated device stores no masters.
    sends = (_commands(t, "11", "12", "15")
             .filter("order_type = '15' or dialect = 'bom' or not (profile <=> 'lite')")
             .select("command_id", *DEVICE_KEY, "order_no", "order_type")
             .join(settled, "command_id")
             .withColumn("state", F.when(F.col("result") == 2, "OK").otherwise("NO")))

    # Masters aren't sent per batch.
    sends = sends.withColumn("batch", F.when(F.col("order_type") == "15", F.col("order_no")).otherwise(""))

    def last(rows: DataFrame, key: list[str], *more: str) -> DataFrame:
        decided = F.max_by(F.struct("state", "ts", "command_id", *more), F.struct("ts", "command_id"))
        return rows.groupBy(*key).agg(decided.alias("last")).select(*key, "last.*")

    def exported(rows: DataFrame, order_type: str, batch: Column, file_code: str, key: str) -> DataFrame:
        return rows.select(
            *DEVICE_KEY, F.lit(order_type).alias("order_type"), batch.alias("batch"),
            F.lit(file_code).alias("file_code"), F.col(key).cast("string").alias("item"),
            F.md5(F.concat_ws("|", key, "updated_at").cast("binary")).alias("content_hash"))

    send = [*DEVICE_KEY, "order_type", "batch"]
    # Only what settled commands sent is worked out, and that is little.
    decided = saved(last(sends, send), "settled-sends")
    batches = decided.filter("order_type = '15'").select(*DEVICE_KEY, F.col("batch").alias("order_no"))
    instructions = t.instructions.filter("order_no <> ''").join(batches, [*DEVICE_KEY, "order_no"], "left_semi")
    rows = exported(exportable_instructions(instructions, t.deliveries),
                    "15", F.col("order_no"), "SFD001", "instruction_id")
    for master in MASTERS:
        targets = decided.filter(F.col("order_type") == master.send_type).select(*DEVICE_KEY)
        rows = rows.unionByName(exported(missing_master_rows(t, master, targets), master.send_type,
                                         F.lit(""), master.file_code, master.key))
    return last(rows.join(decided, send), [*DEVICE_KEY, "file_code", "item"], "content_hash")


def ledger_additions(t: Tables, settled: DataFrame, written: ChangelogTable) -> DataFrame:
    """New rows in the ledger's own columns, without those that it or ``written`` already has."""
    known = t.deliveries
    if written.exists():
        known = known.unionByName(written.read().drop("batch_id"))
    known = known.withColumn("item", item_key())
    last = known.agg(F.coalesce(F.max("delivery_id"), F.lit(-1))).first()[0]
    key = [*DEVICE_KEY, "file_code", "item", "ts"]
    return new_ledger_rows(t, settled).join(known.select(*key), key, "left_anti").withColumns(
        {"delivery_id": F.lit(last) + 1 + F.monotonically_increasing_id()}
        | {column: F.when(F.col("file_code") == code, F.col("item")).cast(t.deliveries.schema[column].dataType)
           for code, column in ITEM_COLUMN.items()}).select(t.deliveries.columns)


def delivery_ledger_append(spark: SparkSession, root: str) -> DataFrame:
    """The ledger rows that settling the pending sends adds, for all three masters."""
    return new_ledger_rows(Tables(spark, root)).drop("content_hash")


def stale_device_masters(spark: SparkSession, root: str) -> DataFrame:
    """Products and stores that changed after a device last accepted them.

    ``withheld``: the next master send skips the item, since its last delivery was accepted.
    """
    t = Tables(spark, root)
    item = [*DEVICE_KEY, "file_code", "item"]
    accepted = (t.deliveries.filter("state = 'OK'").withColumn("item", item_key())
                .groupBy(*item).agg(F.max("ts").alias("delivered_at")))
    current = latest_state(t.deliveries).select(*item, (F.col("state") == "OK").alias("withheld"))
    products, stores = (t.read(m.table).select(F.lit(m.file_code).alias("file_code"),
                                               F.col(m.key).alias("item"), "updated_at") for m in MASTERS)
    return (accepted.join(products.unionByName(stores), ["file_code", "item"])
            .filter("updated_at > delivered_at").join(current, item)
            .select(*item, "delivered_at", "updated_at", "withheld"))
