"""Sketches and models against exact answers and held-out data."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from fleetbridge.operators.actuals import consolidated_actuals
from fleetbridge.sources.tables import Tables


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    return Tables(spark, f"{data_dir}/sf0.01")


def test_heavy_hitters_within_bounds(spark, tables):
    from fleetbridge.plans.production import heavy_hitter_products

    kept = consolidated_actuals(tables.landed_lines, tables.workspace)
    exact = {r.product_id: r.p for r in kept.groupBy("product_id")
             .agg(F.coalesce(F.sum("actual_qty"), F.lit(0)).alias("p")).collect()}
    total = sum(exact.values())
    got = {r.product_id: r for r in heavy_hitter_products(spark, tables.root).collect()}
    for pid, packs in exact.items():
        if pid is None:
            continue
        share = packs / total
        if share >= 0.012:
            assert pid in got
        if share < 0.008:
            assert pid not in got
    for pid, r in got.items():
        assert abs(r.packs_est - exact[pid]) <= 0.002 * total
        assert abs(r.share_est - exact[pid] / total) <= 0.002


def test_distinct_products_estimate(spark, tables):
    from fleetbridge.plans.production import approx_distinct_products_per_device

    kept = consolidated_actuals(tables.landed_lines, tables.workspace)
    exact = {(r.area, r.device_id): r.n for r in kept.groupBy("area", "device_id")
             .agg(F.countDistinct("product_id").alias("n")).collect()}
    got = {(r.area, r.device_id): r.products_est
           for r in approx_distinct_products_per_device(spark, tables.root).collect()}
    assert set(got) == set(exact)
    errors = []
    for k, n in exact.items():
        if 1 <= n <= 10:
            assert got[k] == n
        if n:
            errors.append(abs(got[k] - n) / n)
            assert errors[-1] <= 0.10
    assert sum(errors) / len(errors) <= 0.05


def test_wait_quantiles_rank_bound(spark, tables):
    from fleetbridge.plans.replies import approx_wait_quantiles, match_reply_events

    done = match_reply_events(spark, tables.root).filter(F.col("state") == "done")
    groups = {}
    for r in done.select("file_name", "wait_seconds").collect():
        groups.setdefault(r.file_name, []).append(r.wait_seconds)
    for r in approx_wait_quantiles(spark, tables.root).collect():
        vals = sorted(groups[r.file_name])
        assert r.requests == len(vals)
        slack = math.ceil(0.01 * len(vals))
        for p, est in ((0.5, r.p50_est), (0.95, r.p95_est)):
            assert est in vals
            exact_rank = max(1, math.ceil(p * len(vals)))
            lo = vals.index(est) + 1
            hi = len(vals) - vals[::-1].index(est)
            assert lo - slack <= exact_rank <= hi + slack


def test_failure_model_beats_fleet_rate_on_later_commands(spark, tables):
    from fleetbridge.plans.models import fit_failure_model, reply_health, score_failures

    settled = tables.commands.filter(F.col("status").isin(2, 3))
    cutoff = settled.agg(F.percentile_approx(F.unix_micros("created_at"), 0.8)).scalar()
    train = settled.filter(F.unix_micros("created_at") < cutoff)
    test = settled.filter(F.unix_micros("created_at") >= cutoff)
    replies = reply_health(tables.file_events)
    model = fit_failure_model(tables.commands, tables.devices, replies, train)
    scored = score_failures(model, test, tables.devices, replies, train)
    base = train.agg(F.avg((F.col("status") == 3).cast("double"))).scalar()
    y = (F.col("status") == 3).cast("double")
    j = scored.join(test.select("command_id", "status"), "command_id")

    def logloss(p):
        q = F.least(F.greatest(p, F.lit(1e-6)), F.lit(1 - 1e-6))
        return F.avg(-(y * F.log(q) + (1 - y) * F.log(1 - q)))

    model_loss, base_loss = j.agg(logloss(F.col("p_fail")), logloss(F.lit(base))).first()
    assert model_loss <= base_loss * 1.005


def test_demand_forecast_beats_last_value(spark, tables):
    from fleetbridge.plans.models import daily_packs, forecast_demand

    daily = daily_packs(consolidated_actuals(tables.landed_lines, tables.workspace))
    last_day = daily.agg(F.max("process_date")).scalar()
    fc = forecast_demand(daily, as_of=last_day)
    actual = daily.filter(F.col("process_date") == last_day)
    before = daily.filter(F.col("process_date") < last_day)
    last_value = (before.groupBy("store_id", "product_id")
                  .agg(F.max_by("packs", "process_date").alias("naive")))
    keys = ["store_id", "product_id"]
    j = (fc.join(actual, keys, "full_outer").join(last_value, keys, "left")
         .fillna(0.0, subset=["forecast_packs", "packs", "naive"]))
    ours, naive = j.agg(F.avg(F.abs(F.col("forecast_packs") - F.col("packs"))),
                        F.avg(F.abs(F.col("naive") - F.col("packs")))).first()
    assert ours <= naive


def test_failure_model_tells_reliable_devices_from_failing_ones(spark, tables):
    """Made-up commands of one type: half of the devices fail 5% of them, half fail 50%."""
    from fleetbridge.plans.models import fit_failure_model, score_failures

    made = spark.range(20_000).select(
        F.col("id").alias("command_id"), F.lit("A").alias("area"), F.lit("11").alias("order_type"),
        F.format_string("D%03d", F.col("id") % 100).alias("device_id"),
        F.when(F.pmod(F.xxhash64("id", F.lit(5)), F.lit(1000)) < F.when(F.col("id") % 2 == 0, 50).otherwise(500), 3)
        .otherwise(2).alias("status"))
    train, test = made.filter("command_id < 15000"), made.filter("command_id >= 15000")
    replies = spark.createDataFrame([], "area string, device_id string, reply_pending double, reply_assumed double")
    model = fit_failure_model(made, tables.devices, replies, train)
    scored = score_failures(model, test, tables.devices, replies, train).join(
        test.select("command_id", (F.col("status") == 3).cast("double").alias("failed")), "command_id")
    loss = -F.avg(F.col("failed") * F.log("p_fail") + (1 - F.col("failed")) * F.log(1 - F.col("p_fail")))
    model_loss, mean, rate = scored.agg(loss, F.avg("p_fail"), F.avg("failed")).first()
    constant_loss = -(rate * math.log(rate) + (1 - rate) * math.log(1 - rate))
    assert model_loss < 0.85 * constant_loss
    assert abs(mean - rate) < 0.03
