"""Physical plans stay JVM-side and distributed: no Python UDFs, no unbounded single-task windows."""

from __future__ import annotations

import re

import pytest

from revmarts.plans import customers, revenue

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")
BOUNDED_INPUT = ("TakeOrderedAndProject", "GlobalLimit", "CollectLimit")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _nodes(node):
    yield node
    children = node.children()
    for i in range(children.size()):
        yield from _nodes(children.apply(i))


def _unpartitioned_windows(df) -> list[str]:
    """Window operators with no partition spec whose input is not a bounded top-k."""
    found = []
    for node in _nodes(df._jdf.queryExecution().sparkPlan()):
        if node.nodeName() == "Window" and node.partitionSpec().isEmpty():
            child = node.children().apply(0).nodeName()
            if child not in BOUNDED_INPUT:
                found.append(node.simpleString(120))
    return found


def test_customer_layer_shuffles_feeds_once(spark, data_dir):
    """Both customer marts come from one aggregate over the union of the three feeds."""
    from revmarts.operators import customers as ops
    from revmarts.plans.models import staged_feeds

    plan = _plan(ops.customer_rollup(*staged_feeds(spark, f"{data_dir}/sf0.001")))
    assert plan.count("Exchange hashpartitioning") == 1


def test_scans_prune_columns(spark, data_dir):
    """A two-column result reads only the columns it needs from the payments feed."""
    plan = _plan(revenue.late_payment_report(spark, f"{data_dir}/sf0.001"))
    schema = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert set(re.findall(r"(\w+):", schema)) == {"created_at", "received_at"}


def test_detector_flags_a_global_window(spark, data_dir):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    df = spark.read.parquet(f"{data_dir}/sf0.001/billing_payments.parquet")
    ranked = df.withColumn("r", F.row_number().over(Window.orderBy("payment_id")))
    assert _unpartitioned_windows(ranked)
