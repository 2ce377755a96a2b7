"""Production reports over the consolidated actuals of both file formats."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetbridge.functions import hhmmss_valid, label_time
from fleetbridge.operators.actuals import consolidated_actuals
from fleetbridge.operators.batches import attribute_to_batches, busy_devices
from fleetbridge.operators.batches import batch_intervals as intervals_of
from fleetbridge.operators.exports import latest_instructions
from fleetbridge.operators.ledger import latest_state
from fleetbridge.operators.restatements import VERSION_KEY, daily_versions, keep_versions
from fleetbridge.operators.two_way import row_effects
from fleetbridge.session import new_work_dir
from fleetbridge.sources.acks import parse_acks
from fleetbridge.sources.tables import Tables
from fleetbridge.streaming.changelog import ChangelogTable


def _kept(spark: SparkSession, root: str, formats=("fixed", "csv")) -> DataFrame:
    t = Tables(spark, root)
    return consolidated_actuals(t.landed_lines, t.workspace, formats)


def _sums(*names):
    return [F.coalesce(F.sum(n), F.lit(0)).cast("long").alias(alias) for n, alias in names]


def daily_store_production(spark: SparkSession, root: str) -> DataFrame:
    """Records, packs, weight, amount and devices per store and production day."""
    return (_kept(spark, root).filter(F.col("process_date").isNotNull())
            .groupBy("store_id", "process_date")
            .agg(F.count(F.lit(1)).alias("records"),
                 *_sums(("actual_qty", "packs"), ("actual_weight", "weight"),
                        ("actual_amount", "amount")),
                 F.countDistinct("area", "device_id").alias("devices")))


def product_daily_output(spark: SparkSession, root: str) -> DataFrame:
    """Daily output per product with the number of stores and devices."""
    return (_kept(spark, root)
            .filter(F.col("process_date").isNotNull() & F.col("product_id").isNotNull())
            .groupBy("product_id", "process_date")
            .agg(F.count(F.lit(1)).alias("records"),
                 *_sums(("actual_qty", "packs"), ("actual_weight", "weight"),
                        ("actual_amount", "amount")),
                 F.countDistinct("store_id").alias("stores"),
                 F.countDistinct("area", "device_id").alias("devices")))


def hourly_label_throughput(spark: SparkSession, root: str) -> DataFrame:
    """Labels and packs per device, day and hour of the label start time."""
    return (_kept(spark, root)
            .filter(F.col("process_date").isNotNull() & hhmmss_valid("label_start"))
            .withColumn("hour", F.substring("label_start", 1, 2).cast("int"))
            .groupBy("area", "device_id", "process_date", "hour")
            .agg(F.count(F.lit(1)).alias("labels"), *_sums(("actual_qty", "packs"))))


def shift_production_summary(spark: SparkSession, root: str) -> DataFrame:
    """Records, packs, weight and amount per device, day and shift."""
    return (_kept(spark, root).filter(F.col("process_date").isNotNull())
            .groupBy("area", "device_id", "process_date", "shift_no")
            .agg(F.count(F.lit(1)).alias("records"),
                 *_sums(("actual_qty", "packs"), ("actual_weight", "weight"),
                        ("actual_amount", "amount"))))


def instruction_fulfilment(spark: SparkSession, root: str) -> DataFrame:
    """Instructed against produced packs per device, day, product and store."""
    t = Tables(spark, root)
    key = ["area", "device_id", "process_date", "product_code", "store_code"]
    instructed = (latest_instructions(t.instructions)
                  .groupBy(*key)
                  .agg(F.coalesce(F.sum("qty"), F.lit(0)).cast("long").alias("instructed")))
    produced = (_kept(spark, root)
                .filter(F.col("process_date").isNotNull() & F.col("product_id").isNotNull()
                        & F.col("store_id").isNotNull())
                .withColumnsRenamed({"product_id": "product_code", "store_id": "store_code"})
                .groupBy(*key)
                .agg(F.coalesce(F.sum("actual_qty"), F.lit(0)).cast("long").alias("produced")))
    both = instructed.join(produced, key, "full_outer")
    return both.select(*key,
                       F.coalesce("instructed", F.lit(0)).alias("instructed"),
                       F.coalesce("produced", F.lit(0)).alias("produced"),
                       (F.coalesce("produced", F.lit(0))
                        - F.coalesce("instructed", F.lit(0))).alias("gap"))


def trace_instructions(spark: SparkSession, root: str) -> DataFrame:
    """How far each current sorting instruction got: waiting, rejected, delivered, started or packed.

    Packs of a device, day, product and store fill its instructions one after
    another, by shift, batch and id; what is left over belongs to none.
    """
    t = Tables(spark, root)
    key = ["area", "device_id", "process_date", "product_code", "store_code"]
    produced = (_kept(spark, root).withColumnsRenamed({"product_id": "product_code", "store_id": "store_code"})
                .groupBy(*key).agg(F.sum("actual_qty").alias("produced")))
    delivery = latest_state(t.deliveries, "SFD001").select(
        "area", "device_id", F.col("item").cast("long").alias("instruction_id"), "state", "ts")
    earlier = (Window.partitionBy(*key).orderBy("shift_no", "order_no", "instruction_id")
               .rowsBetween(Window.unboundedPreceding, -1))
    left = F.coalesce("produced", F.lit(0)) - F.coalesce(F.sum("qty").over(earlier), F.lit(0))
    packed = F.greatest(F.lit(0), F.least("qty", left)).cast("long")
    traced = (latest_instructions(t.instructions).filter("qty >= 1").join(produced, key, "left")
              .withColumn("packed", packed).join(delivery, ["area", "device_id", "instruction_id"], "left"))
    stage = (F.when(F.col("packed") == F.col("qty"), "packed").when(F.col("packed") > 0, "started")
             .when(F.col("state") == "OK", "delivered").when(F.col("state") == "NO", "rejected").otherwise("waiting"))
    return traced.select("instruction_id", "area", "device_id", "qty", "packed",
                         F.when(F.col("state") == "OK", F.col("ts")).alias("delivered_at"), stage.alias("stage"))


def restate_daily_production(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every version of each device's daily production, as its files landed.

    The versions are kept in the table under ``out`` (a new one if not given),
    to which a later run adds those that are new.
    """
    table = ChangelogTable(spark, out or new_work_dir(spark, "daily-production"), VERSION_KEY)
    keep_versions(table, daily_versions(_kept(spark, root)))
    return table.current()


def master_price_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Products whose lines were charged a unit price other than the master's."""
    t = Tables(spark, root)
    master = t.products.select(F.col("product_code").alias("product_id"),
                               F.col("unit_price").alias("master_price"))
    lines = (_kept(spark, root).filter(F.col("unit_price").isNotNull())
             .select("product_id", "unit_price")
             .join(master, "product_id", "inner"))
    return (lines.groupBy("product_id")
            .agg(F.first("master_price").alias("master_price"),
                 F.count(F.lit(1)).alias("lines"),
                 F.count_if(F.col("unit_price") != F.col("master_price")).alias("mismatched"),
                 F.min("unit_price").alias("min_price"),
                 F.max("unit_price").alias("max_price"))
            .filter(F.col("mismatched") > 0)
            .withColumnRenamed("product_id", "product_code"))


def label_gap_detection(spark: SparkSession, root: str, minutes: int = 30) -> DataFrame:
    """Pauses of more than ``minutes`` between consecutive labels per machine and day."""
    key = ["area", "device_id", "machine_no", "process_date"]
    lines = (_kept(spark, root, formats=("fixed",))
             .withColumn("t", label_time("process_date", "label_start"))
             .filter(F.col("t").isNotNull()))
    w = Window.partitionBy(*key).orderBy("t")
    pairs = lines.select(*key, F.col("t").alias("gap_start"),
                         F.lead("t").over(w).alias("gap_end"))
    gap = (F.unix_micros("gap_end") - F.unix_micros("gap_start")) / 60e6
    return (pairs.filter(F.col("gap_end").isNotNull())
            .withColumn("gap_minutes", gap)
            .filter(F.col("gap_minutes") > minutes))


def batch_production_summary(spark: SparkSession, root: str) -> DataFrame:
    """Production per batch that was open on the device at label time."""
    t = Tables(spark, root)
    lines = (_kept(spark, root)
             .withColumn("t", label_time("process_date", "label_start"))
             .filter(F.col("t").isNotNull())
             .select("area", "device_id", "t", "actual_qty", "actual_amount"))
    matched = attribute_to_batches(lines, intervals_of(t.batch_events), "t")
    agg = [F.count(F.lit(1)).alias("records"),
           F.coalesce(F.sum("actual_qty"), F.lit(0)).cast("long").alias("packs"),
           F.coalesce(F.sum("actual_amount"), F.lit(0)).cast("long").alias("amount")]
    per_batch = (matched.groupBy("area", "device_id", "batch_order_no").agg(*agg)
                 .withColumnRenamed("batch_order_no", "order_no"))
    # Lines outside every interval: device totals minus what the batches took.
    device_all = lines.groupBy("area", "device_id").agg(*agg)
    device_matched = (per_batch.groupBy("area", "device_id")
                      .agg(F.sum("records").alias("m_records"), F.sum("packs").alias("m_packs"),
                           F.sum("amount").alias("m_amount")))
    rest = (device_all.join(device_matched, ["area", "device_id"], "left")
            .select("area", "device_id", F.lit(None).cast("string").alias("order_no"),
                    (F.col("records") - F.coalesce("m_records", F.lit(0))).alias("records"),
                    (F.col("packs") - F.coalesce("m_packs", F.lit(0))).cast("long").alias("packs"),
                    (F.col("amount") - F.coalesce("m_amount", F.lit(0))).cast("long")
                    .alias("amount"))
            .filter(F.col("records") > 0))
    return per_batch.unionByName(rest)


def heavy_hitter_products(spark: SparkSession, root: str, threshold: float = 0.01) -> DataFrame:
    """Products making up more than ``threshold`` of all packs.

    One pass: packs are summed per product with map-side partial aggregation,
    so task memory is bounded by the number of products a task sees, and the
    fleet total is a scalar subquery over the same sums.
    """
    kept = _kept(spark, root).select("product_id", "actual_qty")
    per_product = (kept.groupBy("product_id")
                   .agg(F.coalesce(F.sum("actual_qty"), F.lit(0)).alias("packs")))
    total = per_product.agg(F.sum("packs").alias("total")).scalar()
    return (per_product.filter(F.col("product_id").isNotNull())
            .select("product_id", F.col("packs").cast("double").alias("packs_est"),
                    F.try_divide(F.col("packs"), total).cast("double").alias("share_est"))
            .filter(F.col("share_est") > threshold))


def approx_distinct_products_per_device(spark: SparkSession, root: str) -> DataFrame:
    """HyperLogLog sketch estimate of distinct products per device; small counts are exact."""
    return (_kept(spark, root).groupBy("area", "device_id")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("product_id", 14)).cast("double")
                 .alias("products_est")))


def batch_intervals(spark: SparkSession, root: str) -> DataFrame:
    """Batch open events as intervals ending at the device's next batch event."""
    return intervals_of(Tables(spark, root).batch_events)


def peak_busy_devices(spark: SparkSession, root: str) -> DataFrame:
    """How many devices of each area work on a batch at the same time at most, per day."""
    events = Tables(spark, root).batch_events
    return busy_devices(intervals_of(events), events.agg(F.max("ts")).scalar())


def fleet_daily_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Daily commands created and failed, files landed, packs and fatal ack lines."""
    t = Tables(spark, root)
    cmds = (t.commands.groupBy(F.to_date("created_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("commands_created"),
                 F.count_if(F.col("status") == 3).alias("commands_failed")))
    files = (t.landed_lines.filter(~F.col("file_path").endswith(".tmp"))
             .groupBy(F.to_date("landed_at").alias("day"))
             .agg(F.countDistinct("file_path").alias("files_landed")))
    packs = (_kept(spark, root).filter(F.col("process_date").isNotNull())
             .groupBy(F.col("process_date").alias("day"))
             .agg(F.coalesce(F.sum("actual_qty"), F.lit(0)).cast("long").alias("packs")))
    fatal = (parse_acks(t.landed_lines).filter(F.col("kind") == "fatal")
             .groupBy(F.to_date("landed_at").alias("day"))
             .agg(F.count(F.lit(1)).alias("fatal_lines")))
    days = (cmds.join(files, "day", "full_outer").join(packs, "day", "full_outer")
            .join(fatal, "day", "full_outer"))
    counts = ["commands_created", "commands_failed", "files_landed", "packs", "fatal_lines"]
    out = days.select("day", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts])
    any_nonzero = F.lit(False)
    for c in counts:
        any_nonzero = any_nonzero | (F.col(c) != 0)
    return out.filter(any_nonzero)


def machine_weight_bias(spark: SparkSession, root: str) -> DataFrame:
    """How much heavier each machine weighs than the fleet, allowing for the products it packs.

    A factor of 1.02 means two percent heavier than expected. The logarithm of
    a line's weight per pack is a common level plus an effect of its product
    plus one of its machine; machines with few lines stay close to 1.
    """
    t = Tables(spark, root)
    lines = consolidated_actuals(t.landed_lines, t.workspace, ("fixed",)).filter(
        "pricing_mode = '0' and actual_qty > 0 and actual_weight > 0")
    cells = lines.groupBy(F.struct("area", "device_id", "machine_no").alias("row"),
                          F.col("product_id").alias("col")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.log(F.col("actual_weight") / F.col("actual_qty"))).alias("total"))
    return row_effects(cells).select("row.*", F.col("n").alias("lines"), F.exp("effect").alias("factor"))
