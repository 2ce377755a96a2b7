"""The weight bias of machines against a direct solution (made-up device lines)."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from helpers import fw_line, landed, ts, workspace
from pyspark.sql import functions as F

from fleetbridge.operators.two_way import row_effects
from fleetbridge.plans import production

PATH = "inbox/A01/D{:04}/20240105101500_{:016x}_LCU0301.TXT"


def direct(values):
    """Effects of the first key by solving the normal equations of [(row, col, value), ...]."""
    rows, cols = sorted({r for r, _, _ in values}), sorted({c for _, c, _ in values})
    matrix = np.zeros((len(values), 1 + len(rows) + len(cols)))
    for k, (row, col, _) in enumerate(values):
        matrix[k, [0, 1 + rows.index(row), 1 + len(rows) + cols.index(col)]] = 1
    ridge = np.eye(matrix.shape[1])
    ridge[0, 0] = 0
    found = np.linalg.solve(matrix.T @ matrix + ridge, matrix.T @ np.array([v for _, _, v in values]))
    return dict(zip(rows, found[1:], strict=False))


def test_effects_equal_the_direct_solution(spark):
    rng = random.Random(9)
    # Two groups of rows that share only one column, so that effects travel far.
    values = [(row, rng.randrange(6) + 5 * (row > 7), rng.gauss(row / 10, 0.3)) for row in range(16)
              for _ in range(rng.choice([1, 5, 60]))]
    cells = spark.createDataFrame(values, "row int, col int, v double").groupBy("row", "col").agg(
        F.count("v").alias("n"), F.sum("v").alias("total"))
    found = {r.row: r.effect for r in row_effects(cells).collect()}
    assert found == pytest.approx(direct(values), abs=1e-7)
    assert row_effects(cells.filter("false")).count() == 0


def test_factors_follow_the_lines(spark, scratch_dir):
    rng = random.Random(3)
    files, values = [], []
    for device in range(3):
        lines = []
        for k in range(30):
            machine, product = rng.randrange(2), rng.randrange(5)
            qty, weight = rng.randrange(1, 9), rng.randrange(100, 999)
            mode = rng.choice("0001")
            lines.append(fw_line(machine_no=machine, product_id=f"{product:06}", actual_qty=qty, actual_weight=weight,
                                 pricing_mode=mode, serial_no=k))
            if mode == "0":
                values.append(((device, machine), product, math.log(weight / qty)))
        files.append((PATH.format(device, device), lines, ts(5)))
    landed(spark, files).write.parquet(f"{scratch_dir}/landed_lines.parquet")
    workspace(spark, []).write.parquet(f"{scratch_dir}/workspace.parquet")
    found = production.machine_weight_bias(spark, scratch_dir).collect()
    logs = {(int(r.device_id[1:]), int(r.machine_no)): math.log(r.factor) for r in found}
    assert logs == pytest.approx(direct(values), abs=1e-7)
    assert sum(logs.values()) == pytest.approx(0, abs=1e-6)
    assert sum(r.lines for r in found) == len(values)
