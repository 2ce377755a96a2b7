"""Where the level of a series changes lastingly.

A series is divided into runs so that the squared deviations from each run's
mean, plus a penalty for every division, are smallest. The penalty follows
from the noise between successive points, so a change must be clear against
the ordinary ups and downs.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetbridge.session import ship_package

LEAST = 5  # points in a run
PENALTY = 3.0
EQUAL = 1e-9  # sums that differ by less, as a share of all squared deviations, are equal


def run_starts(values: np.ndarray) -> list[int]:
    """Where each run begins. Equal sums: fewest divisions, then the earliest."""
    n = len(values)
    if n < 2 * LEAST or np.ptp(values) == 0:
        return [0]
    points = values - values.mean()
    sums = np.concatenate([[0.0], np.cumsum(points)])
    squares = np.concatenate([[0.0], np.cumsum(points * points)])
    penalty = PENALTY * np.mean(np.diff(points) ** 2) / 2 * np.log(n)
    slack = EQUAL * squares[-1]
    # Best division of the points from each place on, found from the end.
    cost, divisions, following = np.full(n + 1, np.inf), np.zeros(n + 1, int), np.full(n + 1, n)
    cost[n], divisions[n] = -penalty, -1
    for at in range(n - LEAST, -1, -1):
        ends = np.arange(at + LEAST, n + 1)
        spread = squares[ends] - squares[at] - (sums[ends] - sums[at]) ** 2 / (ends - at)
        total = spread + penalty + cost[ends]
        best = total.min()
        equal = ends[total <= best + slack]
        end = equal[np.argmin(divisions[equal])]
        cost[at], divisions[at], following[at] = best, divisions[end] + 1, end
    starts = [0]
    while following[starts[-1]] < n:
        starts.append(int(following[starts[-1]]))
    return starts


def level_runs(points: DataFrame, series: list[str]) -> DataFrame:
    """The runs of each series of daily ``value`` rows, with their mean as ``level``.

    One series is handled in one task; it has one point a day at most.
    """
    ship_package(points.sparkSession)

    def divide(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("day", ignore_index=True)
        starts = run_starts(rows["value"].to_numpy(float))
        runs = rows.groupby(np.searchsorted(starts, np.arange(len(rows)), side="right"))
        out = runs.agg(from_day=("day", "first"), to_day=("day", "last"), points=("day", "size"),
                       level=("value", "mean"))
        return out.assign(**{name: rows[name].iloc[0] for name in series})[
            [*series, "from_day", "to_day", "points", "level"]]

    key = ", ".join(f"{name} string" for name in series)
    return (points.select(*series, "day", F.col("value").cast("double").alias("value")).groupBy(*series)
            .applyInPandas(divide, f"{key}, from_day date, to_day date, points int, level double"))
