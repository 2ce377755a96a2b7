"""Ledger rows of several batches, edges of text parsing, and estimates of small counts."""

from __future__ import annotations

import datetime as dt

from fleetbridge.functions.text import digits_long, strip_trailing_cr
from fleetbridge.plans.models import forecast_demand


def test_only_one_trailing_return_goes_and_digits_have_none(spark):
    df = spark.createDataFrame([("1234\r\r",), ("1234\r",), ("1234",)], "c string")
    assert [r[0] for r in df.select(strip_trailing_cr("c")).collect()] == ["1234\r", "1234", "1234"]
    assert [r[0] for r in df.select(digits_long("c")).collect()] == [None, None, 1234]


def test_every_pair_of_the_history_gets_a_forecast(spark):
    day = dt.date(2024, 3, 1)
    daily = spark.createDataFrame(
        [("S1", "P1", day, 5.0), ("S1", "P2", day - dt.timedelta(60), 5.0)],
        "store_id string, product_id string, process_date date, packs double")
    found = {r.product_id: r.forecast_packs for r in forecast_demand(daily).collect()}
    assert found["P1"] > found["P2"] > 0
