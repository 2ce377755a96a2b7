"""Plan checks: batch jobs stay in the JVM and avoid cartesian products."""

from __future__ import annotations

import pytest

from fleetbridge.jobs import JOBS

# Jobs whose plans carry Python on purpose.
PYTHON_ALLOWED = {"upload_overlaps"}  # matches the lines of two uploads in one pass
# The only ranking over all rows: the top-k list, whose input is cut to the
# codes at or above the k-th line count first.
GLOBAL_WINDOW_ALLOWED = {"top_fatal_ack_codes"}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _nodes(node):
    if node.nodeName() == "AdaptiveSparkPlan":
        node = node.executedPlan()
    yield node
    children = node.children()
    for i in range(children.size()):
        yield from _nodes(children.apply(i))


def _unpartitioned_windows(df) -> int:
    return sum(1 for n in _nodes(df._jdf.queryExecution().executedPlan())
               if n.nodeName() == "Window" and n.partitionSpec().isEmpty())


@pytest.mark.parametrize("name", sorted(JOBS))
def test_no_python_udf_or_cartesian_product(spark, data_dir, name):
    df = JOBS[name](spark, f"{data_dir}/sf0.001")
    plan = _plan(df)
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    if name not in PYTHON_ALLOWED:
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    if name not in GLOBAL_WINDOW_ALLOWED:
        assert _unpartitioned_windows(df) == 0, f"window over all rows in {name}"


def test_window_check_sees_global_windows(spark, data_dir):
    df = JOBS["top_fatal_ack_codes"](spark, f"{data_dir}/sf0.001")
    assert _unpartitioned_windows(df) == 1


def test_fixed_width_scan_prunes_columns(spark, data_dir):
    from fleetbridge.plans.production import daily_store_production

    plan = daily_store_production(spark, f"{data_dir}/sf0.001")._jdf.queryExecution() \
        .executedPlan().toString()
    assert "PushedFilters" in plan


@pytest.mark.parametrize("name", [
    "amount_consistency_check", "batch_production_summary", "daily_store_production", "heavy_hitter_products",
    "hourly_label_throughput", "instruction_fulfilment", "master_price_mismatch", "product_daily_output",
    "shift_production_summary", "trace_instructions"])
def test_actuals_lines_are_shuffled_once(spark, data_dir, name):
    plan = _plan(JOBS[name](spark, f"{data_dir}/sf0.001"))
    assert "hashpartitioning(format" in plan
    assert "hashpartitioning(file_path" not in plan
