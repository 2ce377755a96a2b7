"""Learning from the exchange history: command failure risk and store demand.

Both models are built from distributed aggregates and window functions;
the failure model adds a logistic regression fitted with Spark ML. Neither
collects data to the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetbridge.operators.actuals import consolidated_actuals
from fleetbridge.operators.exports import latest_instructions
from fleetbridge.operators.registry import registrations
from fleetbridge.operators.replies import match_replies
from fleetbridge.sources.tables import Tables

# Prior strength of the shrinkage: how many settled commands a device-type
# rate needs before it outweighs its command type's rate.
PRIOR_WEIGHT = 20.0


# Command failure -------------------------------------------------------------------

def _logit(p):
    q = F.least(F.greatest(p, F.lit(1e-4)), F.lit(1 - 1e-4))
    return F.log(q / (1 - q))


def reply_health(file_events: DataFrame) -> DataFrame:
    """Per device: share of requests still pending and share assumed done.

    One row per device, so it is cached once and shared by fitting and scoring.
    """
    return (match_replies(file_events).groupBy("area", "device_id")
            .agg(F.avg((F.col("state") == "pending").cast("double")).alias("reply_pending"),
                 F.avg((F.col("state") == "assumed").cast("double")).alias("reply_assumed"))
            .cache())


def failure_features(commands: DataFrame, devices: DataFrame, replies: DataFrame,
                     history: DataFrame, prior: float = PRIOR_WEIGHT) -> DataFrame:
    """Features of ``commands`` learned from the settled ``history``.

    The failure rate of a device and command type is shrunk towards the rate
    of its type, itself shrunk towards the fleet rate. ``commands`` must not be
    part of the history, or the rates would give their outcome away. Reply
    health per device comes from the reply matching (share of requests still
    pending or assumed).
    """
    settled = history.select("command_id", "area", "device_id", "order_type",
                             (F.col("status") == 3).cast("double").alias("y"))
    g = F.coalesce(settled.agg(F.avg("y")).scalar(), F.lit(0.5))
    by_type = settled.groupBy("order_type").agg(F.sum("y").alias("f_t"),
                                                F.count(F.lit(1)).alias("n_t"))
    by_dev = settled.groupBy("area", "device_id", "order_type").agg(
        F.sum("y").alias("f_dt"), F.count(F.lit(1)).alias("n_dt"))
    regs = registrations(devices).select("area", "device_id", "dialect")
    df = (commands.select("command_id", "area", "device_id", "order_type")
          .join(by_type, "order_type", "left")
          .join(by_dev, ["area", "device_id", "order_type"], "left")
          .join(replies, ["area", "device_id"], "left")
          .join(regs, ["area", "device_id"], "left"))
    f_t = F.coalesce("f_t", F.lit(0.0))
    n_t = F.coalesce("n_t", F.lit(0)).cast("double")
    p_t = (f_t + prior * g) / (n_t + prior)
    f_dt = F.coalesce("f_dt", F.lit(0.0))
    n_dt = F.coalesce("n_dt", F.lit(0)).cast("double")
    p_dt = (f_dt + prior * p_t) / (n_dt + prior)
    return df.select(
        "command_id", "area", "device_id", "order_type",
        p_t.alias("type_rate"), p_dt.alias("device_type_rate"), n_dt.alias("history"),
        F.coalesce("reply_pending", F.lit(0.0)).alias("reply_pending"),
        F.coalesce("reply_assumed", F.lit(0.0)).alias("reply_assumed"),
        (F.col("dialect") == "bom").cast("double").alias("is_bom"))


FEATURES = ["logit_device_type", "logit_type", "reply_pending", "reply_assumed", "is_bom"]


def _vectors(df: DataFrame) -> DataFrame:
    from pyspark.ml.feature import VectorAssembler

    df = (df.withColumn("logit_device_type", _logit(F.col("device_type_rate")))
          .withColumn("logit_type", _logit(F.col("type_rate")))
          .fillna(0.0, subset=["is_bom"]))
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(df)


def fit_failure_model(commands: DataFrame, devices: DataFrame, replies: DataFrame,
                      history: DataFrame):
    """Logistic regression of failure on the shrunken rates and reply health.

    The history is split in two halves by command id, and each half takes its
    rates from the other, so no row sees its own outcome.
    """
    from pyspark.ml.classification import LogisticRegression

    half = F.pmod(F.xxhash64("command_id"), F.lit(2))
    one, other = history.filter(half == 0), history.filter(half == 1)
    features = failure_features(one, devices, replies, other).unionByName(
        failure_features(other, devices, replies, one))
    train = _vectors(features).join(
        history.select("command_id", (F.col("status") == 3).cast("double").alias("label")),
        "command_id")
    return LogisticRegression(featuresCol="features", labelCol="label", maxIter=50,
                              regParam=0.01).fit(train)


def score_failures(model, commands: DataFrame, devices: DataFrame, replies: DataFrame,
                   history: DataFrame) -> DataFrame:
    """Probability of failure for each of ``commands``."""
    from pyspark.ml.functions import vector_to_array

    scored = model.transform(_vectors(failure_features(commands, devices, replies, history)))
    return scored.withColumn("p_fail", vector_to_array("probability")[1])


def predict_command_failure(spark: SparkSession, root: str) -> DataFrame:
    """Failure probability of every pending command, learned from settled commands."""
    t = Tables(spark, root)
    history = t.commands.filter(F.col("status").isin(2, 3))
    pending_cmds = t.commands.filter(F.col("status") == 1)
    replies = reply_health(t.file_events)
    model = fit_failure_model(t.commands, t.devices, replies, history)
    scored = score_failures(model, pending_cmds, t.devices, replies, history)
    return scored.select("command_id", "area", "device_id", "order_type", "p_fail",
                         "device_type_rate", "type_rate", "history")


# Store demand ------------------------------------------------------------------------

HALF_LIFE_DAYS = 14


def daily_packs(kept: DataFrame) -> DataFrame:
    """Packs per store, product and production day."""
    return (kept.filter(F.col("process_date").isNotNull() & F.col("store_id").isNotNull()
                        & F.col("product_id").isNotNull())
            .groupBy("store_id", "product_id", "process_date")
            .agg(F.coalesce(F.sum("actual_qty"), F.lit(0)).cast("double").alias("packs")))


def forecast_demand(daily: DataFrame, as_of: dt.date | None = None,
                    half_life: float = HALF_LIFE_DAYS) -> DataFrame:
    """Forecast packs per store and product for the day after the history.

    forecast = the weighted mean of daily packs over the whole history x the
    store's weekday factor (its mean daily packs on the forecast weekday over
    its mean daily packs). A day's weight halves every ``half_life`` days, and
    days without production count as zero, so every store and product that
    was ever produced gets a forecast.
    ``as_of`` is the forecast day; by default the day after the last one.
    """
    if as_of is None:
        target = daily.agg((F.max("process_date") + 1).alias("d")).scalar()
    else:
        target = F.lit(as_of)
    hist = daily.filter(F.col("process_date") < target)
    fade = 0.5 ** (1 / half_life)
    age = F.date_diff(target, F.col("process_date"))
    days = hist.agg(F.max(age)).scalar()
    all_weights = fade * (1 - F.pow(F.lit(fade), days)) / (1 - fade)
    level = (hist.groupBy("store_id", "product_id")
             .agg((F.sum(F.col("packs") * F.pow(F.lit(fade), age)) / F.first(all_weights)).alias("level"),
                  F.countDistinct("process_date").alias("history_days")))
    store_days = (daily.filter(F.col("process_date") < target)
                  .groupBy("store_id", "process_date").agg(F.sum("packs").alias("p"))
                  .withColumn("dow", F.dayofweek("process_date")))
    store_mean = store_days.groupBy("store_id").agg(F.avg("p").alias("mean_all"))
    dow_mean = (store_days.filter(F.col("dow") == F.dayofweek(target))
                .groupBy("store_id").agg(F.avg("p").alias("mean_dow")))
    factor = (store_mean.join(dow_mean, "store_id", "left")
              .select("store_id",
                      F.coalesce(F.try_divide(F.col("mean_dow"), F.col("mean_all")), F.lit(1.0))
                      .alias("weekday_factor")))
    return (level.join(factor, "store_id", "left")
            .select("store_id", "product_id", target.alias("forecast_date"),
                    (F.col("level") * F.coalesce("weekday_factor", F.lit(1.0)))
                    .alias("forecast_packs"), "history_days"))


def forecast_store_demand(spark: SparkSession, root: str) -> DataFrame:
    """Next-day packs per store and product, next to the latest instructed quantity."""
    t = Tables(spark, root)
    fc = forecast_demand(daily_packs(consolidated_actuals(t.landed_lines, t.workspace)))
    instructed = (latest_instructions(t.instructions)
                  .groupBy("store_code", "product_code")
                  .agg(F.max_by("qty", F.struct("process_date", "updated_at"))
                       .alias("last_instructed_qty")))
    return (fc.withColumnsRenamed({"store_id": "store_code", "product_id": "product_code"})
            .join(instructed, ["store_code", "product_code"], "left"))
