"""Two-way effects: what rows and columns of a large sparse table add to its values.

Every value is explained as a common level plus an effect of its row plus one
of its column, by ridge regression: the squared residuals plus the squares of
all effects are smallest. Level and column effects follow directly from the
row effects, so only these are searched, by the conjugate gradient method. A
round is two joins with the table's cells and two sums; nothing but a few sums
comes to the driver.
"""

from __future__ import annotations

from math import sqrt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetbridge.session import saved


def row_effects(cells: DataFrame, tolerance: float = 1e-7, most_rounds: int = 1000) -> DataFrame:
    """The effect of each row.

    ``cells`` has ``row``, ``col``, ``n`` (values in the cell, above 0) and
    ``total`` (their sum); no two cells are in the same place. Returns ``row``,
    ``n`` and ``effect``, none of which is off by more than ``tolerance``. An
    empty table gives no rows.
    """
    shares = cells.groupBy("col").agg((F.sum("n") + 1).alias("col_n"))
    cells = saved(cells.join(shares, "col"), "effect-cells")

    def left_over(values: DataFrame) -> DataFrame:
        """Per row the sum of ``v`` over its cells, less what the columns explain of it."""
        columns = values.groupBy("col", "col_n").agg(F.sum("v").alias("col_v")).select(
            "col", (F.col("col_v") / F.col("col_n")).alias("explained"))
        return values.join(columns, "col").groupBy("row").agg(
            F.sum(F.col("v") - F.col("n") * F.col("explained")).alias("left"))

    def sums(rows: DataFrame, *terms) -> list[float]:
        return [value or 0.0 for value in rows.agg(*[F.sum(term) for term in terms]).first()]

    # ``level`` is how strongly the common level shows in a row, ``scale`` the row's own weight.
    fixed = cells.groupBy("row").agg(
        F.sum("n").alias("n"), F.sum(F.col("n") / F.col("col_n")).alias("level"),
        (1 + F.sum(F.col("n") - F.col("n") * F.col("n") / F.col("col_n"))).alias("scale"))
    state = saved(fixed.join(left_over(cells.withColumn("v", F.col("total"))), "row"), "effects")
    total, level = sums(state, F.col("left"), F.col("level"))
    if not level:
        return state.select("row", "n", F.lit(0.0).alias("effect"))
    rest = F.col("left") - total / level * F.col("level")
    state = state.select("row", "n", "level", "scale", F.lit(0.0).alias("effect"), rest.alias("rest"),
                         (rest / F.col("scale")).alias("step"))
    for _ in range(most_rounds):
        size, slope = sums(state, F.col("rest") ** 2, F.col("rest") ** 2 / F.col("scale"))
        # No eigenvalue is below one, so the error is at most the size of the rest.
        if sqrt(size) <= tolerance:
            return state.select("row", "n", "effect")
        moved = cells.join(state.select("row", "step"), "row").withColumn("v", -F.col("n") * F.col("step"))
        state = saved(state.join(left_over(moved), "row"), "effects")
        total, = sums(state, F.col("left"))
        image = F.col("step") - F.col("left") + total / level * F.col("level")
        curve, = sums(state, F.col("step") * image)
        rest = F.col("rest") - slope / curve * image
        turn = sums(state, rest ** 2 / F.col("scale"))[0] / slope
        state = state.select(
            "row", "n", "level", "scale", (F.col("effect") + slope / curve * F.col("step")).alias("effect"),
            rest.alias("rest"), (rest / F.col("scale") + turn * F.col("step")).alias("step"))
    raise RuntimeError(f"no solution within {most_rounds} rounds")
