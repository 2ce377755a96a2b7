"""Jobs that build what is sent down to devices, and the delivery ledger reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetbridge.functions import has_separator, unicode_padded
from fleetbridge.operators.commands import pending
from fleetbridge.operators.exports import (
    BOM_INSTRUCTION_FILE,
    FILE_KEY,
    INSTRUCTION_ORDER,
    TERMINATED_INSTRUCTION_FILE,
    bom_instruction_cells,
    join_cells,
    separator_reason,
    latest_instructions,
    mark_deletes,
    number_lines,
    terminated_instruction_cells,
)
from fleetbridge.operators.ledger import delivered_ok, delivery_history, device_masters, latest_state
from fleetbridge.operators.registry import registered_only, registrations
from fleetbridge.plans.dispatch import control_requests
from fleetbridge.sources.tables import Tables

def instruction_rows(instructions: DataFrame, devices: DataFrame, dialect: str) -> DataFrame:
    """Latest instruction revisions of registered devices of one dialect."""
    regs = registrations(devices).filter(F.col("dialect") == dialect).select(
        "area", "device_id", "dialect", "profile")
    return latest_instructions(instructions).join(regs, ["area", "device_id"], "inner")


def terminated_instruction_lines(instructions: DataFrame, devices: DataFrame,
                                 products: DataFrame) -> DataFrame:
    """Comma-terminated instruction lines, one file per device and batch."""
    rows = instruction_rows(instructions, devices, "terminated")
    shelf = products.select("product_code", "shelf_days")
    rows = rows.join(shelf, "product_code", "left")
    rows = number_lines(rows, FILE_KEY, INSTRUCTION_ORDER)
    return rows.select("area", "device_id", "order_no",
                       F.lit(TERMINATED_INSTRUCTION_FILE).alias("file_name"), "line_no",
                       join_cells(terminated_instruction_cells(), terminated=True).alias("line"))


def bom_instruction_rows(instructions: DataFrame, devices: DataFrame) -> DataFrame:
    """bom instruction rows with their cells and line numbers."""
    rows = number_lines(instruction_rows(instructions, devices, "bom"), FILE_KEY,
                        INSTRUCTION_ORDER)
    return rows.withColumn("cells", bom_instruction_cells())


def render_terminated_files(spark: SparkSession, root: str) -> DataFrame:
    """Sorting instructions as comma-terminated files for terminated devices."""
    t = Tables(spark, root)
    return terminated_instruction_lines(t.instructions, t.devices, t.products)


def render_bom_files(spark: SparkSession, root: str) -> DataFrame:
    """Sorting instructions as UTF-8 CSV files with byte-order mark for bom devices."""
    t = Tables(spark, root)
    rows = bom_instruction_rows(t.instructions, t.devices)
    return rows.select("area", "device_id", "order_no",
                       F.lit(BOM_INSTRUCTION_FILE).alias("file_name"), "line_no",
                       join_cells(F.col("cells"), terminated=False).alias("line"))


def delete_rows_for_commands(commands: DataFrame, devices: DataFrame,
                             instructions: DataFrame) -> DataFrame:
    """Delete-file lines of each pending clear-instructions command of bom devices."""
    cmds = (registered_only(pending(commands), devices)
            .filter((F.col("dialect") == "bom") & (F.col("order_type") == "115")
                    & F.col("order_no").isNotNull() & (F.col("order_no") != ""))
            .select("command_id", "area", "device_id", "order_no"))
    rows = bom_instruction_rows(instructions, devices).select(
        "area", "device_id", "order_no", "line_no", "cells")
    j = cmds.join(rows, ["area", "device_id", "order_no"], "inner")
    return j.select("command_id", "area", "device_id",
                    F.lit(BOM_INSTRUCTION_FILE).alias("file_name"), "line_no",
                    join_cells(mark_deletes(F.col("cells")), terminated=False).alias("line"))


def instruction_delete_rows(spark: SparkSession, root: str) -> DataFrame:
    """The bom delete file of each pending clear-instructions command."""
    t = Tables(spark, root)
    return delete_rows_for_commands(t.commands, t.devices, t.instructions)


def exportable_instructions(instructions: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Latest revisions with a quantity that the device does not hold yet."""
    latest = latest_instructions(instructions).filter(F.col("qty").isNotNull())
    held = delivered_ok(deliveries, "SFD001", "instruction_id")
    return latest.join(held, ["area", "device_id", "instruction_id"], "left_anti")


def sorting_instruction_exports(commands: DataFrame, devices: DataFrame,
                                instructions: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Per pending send-instructions command: its file and the rows it exports."""
    cmds = (registered_only(pending(commands), devices)
            .filter(F.col("order_type") == "15"))
    counts = (exportable_instructions(instructions, deliveries).filter("order_no <> ''")
              .groupBy("area", "device_id", "order_no")
              .agg(F.count(F.lit(1)).alias("exported")))
    j = cmds.join(counts, ["area", "device_id", "order_no"], "left")
    return j.select("command_id", "area", "device_id", "order_no",
                    F.when(F.col("dialect") == "bom", BOM_INSTRUCTION_FILE)
                    .otherwise(TERMINATED_INSTRUCTION_FILE).alias("file_name"),
                    F.coalesce("exported", F.lit(0)).cast("long").alias("exported"))


def send_sorting_instructions(spark: SparkSession, root: str) -> DataFrame:
    """Instruction exports per pending send command, latest revisions not yet held."""
    t = Tables(spark, root)
    return sorting_instruction_exports(t.commands, t.devices, t.instructions, t.deliveries)


def master_export_counts(commands: DataFrame, devices: DataFrame, master: DataFrame,
                         deliveries: DataFrame, order_type: str, file_code: str,
                         key: str, text_cols: list[str], files: dict[str, str]) -> DataFrame:
    """Rows exported and rejected per pending master-send command.

    Every master row goes to every commanded device except rows the device
    already holds (latest delivery OK). Counting uses totals minus what each
    device holds, so no device x master product is formed.
    """
    bad = F.lit(False)
    for c in text_cols:
        bad = bad | has_separator(c)
    flagged = master.select(key, bad.alias("bad"))
    totals = flagged.agg(F.count_if(~F.col("bad")).alias("clean"),
                         F.count_if(F.col("bad")).alias("dirty"))
    held = (delivered_ok(deliveries, file_code, key).join(flagged, key, "inner")
            .groupBy("area", "device_id")
            .agg(F.count_if(~F.col("bad")).alias("held_clean"),
                 F.count_if(F.col("bad")).alias("held_dirty")))
    cmds = pending(commands).filter(F.col("order_type") == order_type)
    regs = registrations(devices).select("area", "device_id", "dialect")
    j = (cmds.join(regs, ["area", "device_id"], "left")
         .join(held, ["area", "device_id"], "left"))
    clean = totals.select("clean").scalar()
    dirty = totals.select("dirty").scalar()
    known = F.col("dialect").isNotNull()
    file_name = F.lit(None).cast("string")
    for dialect, name in files.items():
        file_name = F.when(F.col("dialect") == dialect, F.lit(name)).otherwise(file_name)
    return j.select("command_id", "area", "device_id", file_name.alias("file_name"),
                    F.when(known, clean - F.coalesce("held_clean", F.lit(0)))
                    .otherwise(0).cast("long").alias("exported"),
                    F.when(known, dirty - F.coalesce("held_dirty", F.lit(0)))
                    .otherwise(0).cast("long").alias("rejected"))


def master_rejects(master: DataFrame, key: str, text_cols: list[str]) -> DataFrame:
    """Master rows an export would corrupt, with the reason (quarantine)."""
    reason = separator_reason(*text_cols)
    return (master.select(key, reason.alias("reject_reason"))
            .filter(F.col("reject_reason").isNotNull()))


def send_product_master(spark: SparkSession, root: str) -> DataFrame:
    """Product master exports per pending send-products command."""
    t = Tables(spark, root)
    return master_export_counts(t.commands, t.devices, t.products, t.deliveries, "11",
                                "SFM001", "product_code", ["name", "label_text"],
                                {"terminated": "HST0021.TXT", "bom": "DEV_SFM001.csv"})


def send_store_master(spark: SparkSession, root: str) -> DataFrame:
    """Store master exports per pending send-stores command."""
    t = Tables(spark, root)
    return master_export_counts(t.commands, t.devices, t.stores, t.deliveries, "12",
                                "SFM002", "store_code", ["name"],
                                {"terminated": "HST0022.TXT", "bom": "DEV_SFM002.csv"})


# Clear commands of bom devices: the master or instruction file each deletes from.
BOM_CLEAR_CODES = {"111": "SFM001", "112": "SFM002", "113": "SFM005", "114": "SFM007",
                   "115": "SFD001"}


def clear_commands(commands: DataFrame, devices: DataFrame, products: DataFrame,
                   stores: DataFrame, instructions: DataFrame,
                   deliveries: DataFrame) -> DataFrame:
    """Per pending clear command: the control marker or delete file and its rows."""
    term = (control_requests(commands, devices)
            .filter(F.col("file_name") != "HST0201.TXT")
            .select("command_id", "area", "device_id", F.lit("terminated").alias("dialect"),
                    "file_name", F.col("expected_reply").alias("reply_name"),
                    F.lit(0).cast("long").alias("rows")))
    cmds = (registered_only(pending(commands), devices)
            .filter((F.col("dialect") == "bom") & F.col("order_type").isin(*BOM_CLEAR_CODES)))
    held_products = (delivered_ok(deliveries, "SFM001", "product_code")
                     .join(products.select("product_code"), "product_code", "inner")
                     .groupBy("area", "device_id").agg(F.count(F.lit(1)).alias("n111")))
    held_stores = (delivered_ok(deliveries, "SFM002", "store_code")
                   .join(stores.select("store_code"), "store_code", "inner")
                   .groupBy("area", "device_id").agg(F.count(F.lit(1)).alias("n112")))
    deletes = (delete_rows_for_commands(commands, devices, instructions)
               .groupBy("command_id").agg(F.count(F.lit(1)).alias("n115")))
    j = (cmds.join(held_products, ["area", "device_id"], "left")
         .join(held_stores, ["area", "device_id"], "left")
         .join(deletes, "command_id", "left"))
    ot = F.col("order_type")
    rows = (F.when(ot == "111", F.coalesce("n111", F.lit(0)))
            .when(ot == "112", F.coalesce("n112", F.lit(0)))
            .when(ot == "115", F.coalesce("n115", F.lit(0)))
            .otherwise(F.lit(0))).cast("long")
    code = F.lit(None).cast("string")
    for otype, c in BOM_CLEAR_CODES.items():
        code = F.when(ot == otype, F.lit(c)).otherwise(code)
    file_name = F.concat(F.lit("DEV_"), code, F.lit(".csv"))
    reply = F.concat(F.lit("DEV_"), F.regexp_replace(code, "^SF", "RF"), F.lit("_ANS.csv"))
    bom = j.select("command_id", "area", "device_id", F.lit("bom").alias("dialect"),
                   F.when(rows > 0, file_name).alias("file_name"), reply.alias("reply_name"),
                   rows.alias("rows"))
    return term.unionByName(bom)


def clear_device_data(spark: SparkSession, root: str) -> DataFrame:
    """Pending clear commands as control markers or bom delete files with row counts."""
    t = Tables(spark, root)
    return clear_commands(t.commands, t.devices, t.products, t.stores, t.instructions,
                          t.deliveries)


def master_export_readiness(spark: SparkSession, root: str) -> DataFrame:
    """Product master rows an export would reject or that carry padding or no label."""
    p = Tables(spark, root).products
    flags = p.select(
        "product_code",
        has_separator("name").alias("name_separator"),
        has_separator("label_text").alias("label_separator"),
        unicode_padded("name").alias("name_padded"),
        (F.col("label_text").isNull() | (F.col("label_text") == "")).alias("label_missing"))
    return flags.filter(F.col("name_separator") | F.col("label_separator")
                        | F.col("name_padded") | F.col("label_missing"))


def undelivered_export_backlog(spark: SparkSession, root: str) -> DataFrame:
    """Per device: current instructions, delivered, rejected and still undelivered."""
    t = Tables(spark, root)
    latest = latest_instructions(t.instructions).filter(F.col("qty").isNotNull())
    state = (latest_state(t.deliveries, "SFD001")
             .select("area", "device_id", F.col("item").cast("long").alias("instruction_id"),
                     "state"))
    j = latest.join(state, ["area", "device_id", "instruction_id"], "left")
    return (j.groupBy("area", "device_id")
            .agg(F.count(F.lit(1)).alias("instructions"),
                 F.count_if(F.col("state") == "OK").alias("delivered"),
                 F.count_if(F.col("state") == "NO").alias("rejected"))
            .withColumn("undelivered", F.col("instructions") - F.col("delivered")))


def latest_delivery_state(spark: SparkSession, root: str) -> DataFrame:
    """Current delivery state of every exported row with its number of state changes."""
    return delivery_history(Tables(spark, root).deliveries)


def rebuild_device_masters(spark: SparkSession, root: str) -> DataFrame:
    """Products and stores each device holds, and cleared ones that the next send would leave out."""
    t = Tables(spark, root)
    return device_masters(t.deliveries, t.commands, t.devices)


def route_delivery_plan(spark: SparkSession, root: str) -> DataFrame:
    """Instructed packs per delivery route and delivery date."""
    t = Tables(spark, root)
    latest = latest_instructions(t.instructions)
    routes = t.stores.select("store_code", "route_code")
    j = latest.join(routes, "store_code", "left")
    return (j.groupBy("route_code", "delivery_date")
            .agg(F.countDistinct("store_code").alias("stores"),
                 F.countDistinct("product_code").alias("products"),
                 F.countDistinct("area", "device_id").alias("devices"),
                 F.coalesce(F.sum("qty"), F.lit(0)).cast("long").alias("packs")))
