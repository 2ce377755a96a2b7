"""Turning points against trying every division, and changes planted in made-up series."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np

from fleetbridge.operators.turning_points import level_runs, run_starts


def by_trying(values: list[float]) -> list[int]:
    n = len(values)
    if n < 10:
        return [0]
    penalty = 3 * np.mean(np.diff(values) ** 2) / 2 * np.log(n)

    def divisions(at):
        yield [at]
        for following in range(at + 5, n - 4):
            for rest in divisions(following):
                yield [at, *rest]

    def total(starts):
        runs = zip(starts, [*starts[1:], n], strict=True)
        return sum(np.var(values[a:b]) * (b - a) for a, b in runs) + penalty * (len(starts) - 1)

    found = [(total(starts), starts) for starts in divisions(0)]
    least = min(found)[0]
    return min((len(starts), starts) for cost, starts in found if cost <= least + 1e-9)[1]


def test_equals_trying_every_division():
    rng = random.Random(3)
    for _ in range(400):
        step, n = rng.choice([0, 2, 5]), rng.randrange(1, 24)
        values = [rng.randrange(3) + step * (k * 3 // n) for k in range(n)]
        assert run_starts(np.array(values, float)) == by_trying(values), values


def test_constant_and_scaled_series():
    assert run_starts(np.full(50, 0.1)) == [0]
    noise = np.random.default_rng(1).normal(size=60) + np.repeat([0, 6, 1], 20)
    assert run_starts(noise) == [0, 20, 40] == run_starts(noise * 1e-7) == run_starts(noise * 1e7)


def test_runs_of_devices(spark):
    first = dt.date(2024, 1, 1)
    rows = [("A", device, first + dt.timedelta(days=2 * k), float(k % 2 + 9 * (device == "changed" and k >= 12)))
            for device in ("changed", "steady") for k in range(20)]
    random.Random(2).shuffle(rows)
    points = spark.createDataFrame(rows, "area string, device_id string, day date, value double")
    found = sorted((r.device_id, r.from_day, r.to_day, r.points, r.level)
                   for r in level_runs(points, ["area", "device_id"]).collect())
    day = [first + dt.timedelta(days=2 * k) for k in range(20)]
    assert found == [("changed", day[0], day[11], 12, 0.5), ("changed", day[12], day[19], 8, 9.5),
                     ("steady", day[0], day[19], 20, 0.5)]
