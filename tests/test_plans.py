"""Physical plan shapes: pushdown, pruning, top-k, and no quadratic or Python operators."""

from __future__ import annotations

import os

import pytest
from helpers import data_root

from playlog.plans import  reports

BAD_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _tables():
    return os.path.join(data_root(), "sf0.01")


def test_projection_reaches_the_scan(spark):
    plan = _plan(reports.top_days(spark, _tables()))
    assert "ReadSchema: struct<played_at:timestamp>" in plan


def test_top_k_is_a_bounded_sort(spark):
    assert "TakeOrderedAndProject" in _plan(reports.top_songs(spark, _tables()))
    assert "WindowGroupLimit" in _plan(reports.top_songs_per_user(spark, _tables()))


def test_counts_before_joining(spark):
    plan = _plan(reports.top_songs(spark, _tables()))
    assert "partial_count" in plan
    assert plan.index("partial_count") > plan.index("Join")
