"""Jobs that read what devices upload: decode, validate and load actuals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetbridge.operators.actuals import (
    accepted_csv,
    accepted_fixed_width,
    consolidated_actuals,
    control_totals,
    drop_recollected,
)
from fleetbridge.operators.uploads import overlaps
from fleetbridge.session import new_work_dir
from fleetbridge.sources.fixed_width import DECODED_FIELDS, decode_fixed_width
from fleetbridge.sources.positional_csv import decode_positional_csv
from fleetbridge.sources.tables import Tables
from fleetbridge.streaming.jobs import ActualsLoader


def decode_fixed_width_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every landed fixed-width actuals line decoded, short-line files rejected."""
    t = Tables(spark, root)
    df = decode_fixed_width(t.landed_lines)
    return df.select("file_path", "line_no", "area", "device_id", *DECODED_FIELDS,
                     "reject_reason")


def decode_csv_actual_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every landed CSV actuals line split into fields, over-long rows rejected."""
    t = Tables(spark, root)
    return decode_positional_csv(t.landed_lines).drop("text", "landed_at")


def collect_fixed_width_actuals(spark: SparkSession, root: str) -> DataFrame:
    """Control totals per device, batch and product of loaded fixed-width actuals."""
    t = Tables(spark, root)
    return control_totals(consolidated_actuals(t.landed_lines, t.workspace, ("fixed",)))


def collect_csv_actuals(spark: SparkSession, root: str) -> DataFrame:
    """Control totals per device, batch and product of loaded CSV actuals."""
    t = Tables(spark, root)
    return control_totals(consolidated_actuals(t.landed_lines, t.workspace, ("csv",)))


HISTORY_COLUMNS = ["file_path", "line_no", "landed_at", "format", "area", "device_id", "order_no", "shift_no",
                   "machine_no", "product_id", "store_id", "process_date", "label_start", "pricing_mode",
                   "unit_price", "actual_qty", "actual_weight", "actual_amount"]


def build_actuals_history(spark: SparkSession, root: str) -> DataFrame:
    """Load every landed actuals file into a new history table and return its rows.

    The table holds each production line once, with where it came from. To
    keep one history over many loads, use ``publish.load_actuals`` or the
    streaming ingest, which write the same tables.
    """
    t = Tables(spark, root)
    loader = ActualsLoader(spark, new_work_dir(spark, "actuals-history"), t.workspace)
    loader.load(t.landed_lines, 0)
    return loader.history.read().select(*HISTORY_COLUMNS)


def recollected_line_report(spark: SparkSession, root: str) -> DataFrame:
    """Per device: files, accepted lines, lines kept and re-collected lines dropped."""
    t = Tables(spark, root)
    accepted = (accepted_fixed_width(t.landed_lines, t.workspace)
                .unionByName(accepted_csv(t.landed_lines, t.workspace)))
    kept = drop_recollected(accepted).groupBy("area", "device_id").agg(
        F.count(F.lit(1)).alias("kept"))
    seen = accepted.groupBy("area", "device_id").agg(
        F.countDistinct("file_path").alias("files"), F.count(F.lit(1)).alias("lines"))
    return (seen.join(kept, ["area", "device_id"], "left")
            .select("area", "device_id", "files", "lines",
                    F.coalesce("kept", F.lit(0)).alias("kept"),
                    (F.col("lines") - F.coalesce("kept", F.lit(0))).alias("dropped")))


def upload_overlaps(spark: SparkSession, root: str) -> DataFrame:
    """How much of each actuals upload repeats the one before it; devices that ignore the cursor start over."""
    return overlaps(Tables(spark, root).landed_lines)


def expiry_date_violations(spark: SparkSession, root: str) -> DataFrame:
    """Fixed-width lines whose expiry date is earlier than their production date."""
    t = Tables(spark, root)
    d = decode_fixed_width(t.landed_lines).filter(F.col("reject_reason").isNull())
    return (d.filter(F.col("expiry_date") < F.col("process_date"))
            .select("file_path", "line_no", "area", "device_id", "product_id",
                    "process_date", "expiry_date",
                    F.datediff("process_date", "expiry_date").cast("int").alias("days_early")))


def amount_consistency_check(spark: SparkSession, root: str) -> DataFrame:
    """Kept actuals lines whose amount disagrees with price times quantity or weight."""
    t = Tables(spark, root)
    kept = consolidated_actuals(t.landed_lines, t.workspace)
    mode = F.col("pricing_mode")
    price = F.col("unit_price").cast("double")
    expected = (F.when(mode == "1", price * F.col("actual_qty"))
                .otherwise(price * F.col("actual_weight") / 1000.0))
    d = (kept.filter(F.col("unit_price").isNotNull() & F.col("actual_qty").isNotNull()
                     & F.col("actual_weight").isNotNull() & F.col("actual_amount").isNotNull()
                     & mode.isin("0", "1"))
         .withColumn("expected_amount", expected)
         .withColumn("deviation", F.col("actual_amount") - F.col("expected_amount")))
    bad = (((mode == "1") & (F.col("deviation") != 0))
           | ((mode == "0") & (F.abs("deviation") > F.col("actual_qty"))))
    return d.filter(bad).select("file_path", "line_no", "area", "device_id", "product_id",
                                "pricing_mode", "expected_amount", "actual_amount",
                                "deviation")
