"""Physical plans of every job: no all-pairs joins, Python only where the limiter needs it,
and results that do not depend on how many shuffle partitions are used."""

from __future__ import annotations

import inspect
import re

import pytest

from pillbox.plans import jobs
from tests.oracle import spark_rows

# Jobs whose plans run the limiter's burst fold in Python.
LIMITER_JOBS = {"rate_limit_events", "route_webhook_events", "chat_customer_upserts", "store_incoming_messages",
                "auto_reply_outbox", "conversation_welcomes", "chat_activity_feed", "build_outbox"}


def _job_names():
    names = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if not name.startswith("_") and fn.__module__ == jobs.__name__ and \
                list(inspect.signature(fn).parameters)[:2] == ["spark", "base_dir"]:
            names.append(name)
    return sorted(names)


def _unpartitioned_windows(plan: str) -> list[str]:
    """Window operators whose spec has no partition columns (two bracket groups instead of three)."""
    out = []
    for line in plan.splitlines():
        line = line.strip(" :+-")
        if line.startswith("Window [") and re.search(r"\) AS [^\[\]]*\], \[[^\[\]]*\]$", line):
            out.append(line)
    return out


@pytest.mark.parametrize("name", _job_names())
def test_plan_shape(spark, small_dir, name):
    df = getattr(jobs, name)(spark, small_dir)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan, name
    # The only window without partition columns runs over the small table of bucket counts
    # (offsets of a global rank), never over the rows themselves.
    assert all("_offset" in w for w in _unpartitioned_windows(plan)), name
    if name not in LIMITER_JOBS:
        assert "InPandas" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name


@pytest.mark.parametrize("name", ["customer_summary", "order_detail", "customer_order_stats", "update_order_status",
                                  "append_order_items", "rate_limit_events", "create_orders", "check_unique"])
def test_results_do_not_depend_on_partitioning(spark, odd_dir, name):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = spark_rows(getattr(jobs, name)(spark, odd_dir))
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = spark_rows(getattr(jobs, name)(spark, odd_dir))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many


def test_window_check_sees_the_bucket_offsets(spark, small_dir):
    plan = jobs.assign_order_numbers(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    found = _unpartitioned_windows(plan)
    assert len(found) == 1 and "_offset" in found[0]
