"""Physical plans: one JSON parse, partial limits before shuffles, pruning, no Python UDFs."""

from __future__ import annotations

import os
import re
import tempfile

import pytest
from shopstream.plans import batch, enrichment
from shopstream.schemas import CUSTOMER


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_latest_by_key_limits_rows_before_the_shuffle(spark, small_dir):
    plan = plan_text(batch.current_purchases(spark, small_dir))
    assert "WindowGroupLimit" in plan and "Partial" in plan
    assert plan.index("Partial") > plan.index("Exchange")  # the partial limit runs below the exchange


def test_each_value_is_parsed_once(spark, small_dir):
    plan = plan_text(batch.category_stats(spark, small_dir))
    assert plan.count("from_json(") == 1


@pytest.mark.parametrize(
    "job", [batch.ingest_throughput, batch.reject_summary, batch.late_arrivals, batch.duplicate_messages, batch.customer_versions]
)
def test_raw_values_are_not_shuffled(spark, small_dir, job):
    plan = plan_text(job(spark, small_dir))
    assert "Exchange" in plan and "from_json(" in plan
    assert "first(value#" not in plan


def test_topic_scan_reads_only_needed_columns(spark, small_dir):
    plan = plan_text(batch.category_stats(spark, small_dir))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "ReadSchema: struct<value:binary,partition:int,offset:bigint>" in scan


@pytest.mark.parametrize(
    "job",
    [batch.statistics_report, batch.customer_summary, batch.revenue_by_state, batch.ingest_throughput, enrichment.assign_customers],
)
def test_no_python_udf(spark, small_dir, job):
    plan = plan_text(job(spark, small_dir))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def folder_filters(plan: str, column: str) -> str:
    """The filters by which the scan selects folders, if they are on ``column``."""
    filters = re.search(r"PartitionFilters: \[([^\]]*)\]", plan).group(1)
    return filters if f"{column}#" in filters else ""


def test_pricing_reads_order_lines_once(spark, small_dir):
    plan = plan_text(enrichment.price_purchases(spark, small_dir))
    assert len(re.findall(r"FileScan parquet \[[^]]*list_price|FileScan parquet \[[^]]*line_id", plan)) == 1
