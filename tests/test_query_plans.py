"""Tests for the physical plan properties that queries need to scale on a large cluster."""

from __future__ import annotations

import re

import pytest

from waybill.catalog import discover_queries
from waybill.datasets import read_clean_lines
from waybill.sources.feeds import FEED_SCHEMAS


@pytest.fixture
def plan(large_scale_spark, sample_data):
    def explain(query_name: str) -> str:
        df = discover_queries()[query_name](
            large_scale_spark, str(sample_data / "sf0.001")
        )
        return large_scale_spark._jvm.PythonSQLUtils.explainString(
            df._jdf.queryExecution(), "formatted"
        )

    return explain


@pytest.mark.parametrize(
    "name",
    [
        "dashboard_summary",
        "display_labels",
        "check_foreign_keys",
        "resolve_lookup_keys",
        "fact_sales",
        "customer_history",
    ],
)
def test_plan_has_no_forced_broadcast_cross_join_or_python_udf(plan, name):
    assert not re.findall(r"Broadcast\w+|CartesianProduct|\w+EvalPython", plan(name))


def test_report_scan_prunes_unused_columns(plan):
    (columns,) = re.findall(r"ReadSchema: struct<(.*)>", plan("monthly_sales"))
    assert columns == "order_date:string,shipping_date:string,sales_amount:string"


def test_dashboard_summary_scans_each_file_once(plan):
    scanned_feeds = re.findall(
        rf"Location: .*/({'|'.join(FEED_SCHEMAS)})\.parquet", plan("dashboard_summary")
    )
    assert sorted(scanned_feeds) == [
        "date_file",
        "profit_file",
        "sales_file",
        "shipping_file",
    ]


def test_order_timestamp_is_parsed_once_per_line(spark, sample_data):
    lines_df = read_clean_lines(spark, str(sample_data / "sf0.001")).select(
        "order_day", "order_month"
    )
    optimized_plan = lines_df._jdf.queryExecution().optimizedPlan().toString()
    assert (
        len(re.findall(r"gettimestamp\(order_date#\d+, M/d/yyyy", optimized_plan)) == 1
    )


@pytest.mark.parametrize("name", ["fact_row_id", "dim_customer", "scan_raw_csv"])
def test_row_number_windows_are_partitioned_by_block(plan, name):
    partition_specs = re.findall(
        r"row_number\(\) windowspecdefinition\((.*?), line_no", plan(name)
    )
    assert partition_specs and all(spec.startswith("_key") for spec in partition_specs)


def test_top_products_applies_partial_window_limit_before_shuffle(plan):
    assert re.search(r"row_number\(\), 10, Partial", plan("top_products_per_category"))


@pytest.mark.parametrize(
    "name",
    ["robust_trend_by_region", "seasonal_sales_forecast", "forecast_model_selection"],
)
def test_time_series_plan_has_single_python_eval_node(plan, name):
    assert len(re.findall(r"\(\d+\) \w+EvalPython", plan(name))) == 1


def test_empty_table_check_uses_limit(plan):
    assert "Limit" in plan("table_is_empty")
