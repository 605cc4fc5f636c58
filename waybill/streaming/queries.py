"""Streaming jobs that process the available files in a data folder and return the resulting table.

Rerunning a job with the same ``output`` processes only the files added since the previous run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from waybill.datasets import open_warehouse, read_clean_lines
from waybill.model import CUSTOMER, METRICS, STAGING
from waybill.operators.dimensions import build_dimension
from waybill.operators.versions import ITEM_KEY
from waybill.sources.feeds import stream_feed
from waybill.sources.store import open_store
from waybill.streaming import deliveries, facts, monitors


def stream_extract_to_staging(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Clean incoming order line updates and append each line to staging exactly once."""
    store = open_store(spark, output)
    deliveries.stream_to_staging(
        stream_feed(spark, folder, "order_line_updates"), store
    ).awaitTermination()
    return store.read(STAGING)


def stream_upsert_lines(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Upsert order line updates and return each order item's latest version and version count."""
    store = open_store(spark, output)
    deliveries.stream_latest_lines(
        stream_feed(spark, folder, "order_line_updates"), store
    ).awaitTermination()
    return store.read(deliveries.LATEST_LINES).select(
        ITEM_KEY,
        "source_line_no",
        "received_at",
        "order_ts",
        "sales_value",
        "profit_value",
        "shipping_delay",
        "n_versions",
    )


def stream_customer_dimension(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Seed the customer dimension from order lines if missing, then apply updates, preserving existing keys."""
    store = open_store(spark, output)
    if CUSTOMER.name not in store.current():
        store.replace(
            {CUSTOMER.name: build_dimension(read_clean_lines(spark, folder), CUSTOMER)}
        )
    deliveries.stream_customers(
        stream_feed(spark, folder, "order_line_updates"), store
    ).awaitTermination()
    return deliveries.get_customers_with_activity(store.current())


def stream_daily_metrics(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Incrementally aggregate daily sales, profit and delay, including all late-arriving order lines."""
    store = open_store(spark, output)
    monitors.stream_daily_metrics(
        stream_feed(spark, folder, "order_lines"), store
    ).awaitTermination()
    return store.read(monitors.DAILY_METRICS)


def stream_late_rate_windows(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Compute the late shipment rate per shipping mode over seven-day sliding windows of shipping time."""
    store = open_store(spark, output)
    monitors.stream_late_rates(
        stream_feed(spark, folder, "order_lines"), store
    ).awaitTermination()
    return store.read(monitors.LATE_RATE_WINDOWS)


def stream_sales_profit_match(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Join the sales and profit fact streams to compute the margin for each order line."""
    store = open_store(spark, output)
    sales, profit = (
        stream_feed(spark, folder, name) for name in ("sales_file", "profit_file")
    )
    facts.stream_margins(
        sales, profit, open_warehouse(spark, folder).dates(), store
    ).awaitTermination()
    return store.read(facts.LINE_MARGINS)


def stream_dashboard_refresh(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Refresh the three forecasts and running totals as fact rows arrive."""
    store = open_store(spark, output)
    feeds = {
        metric: stream_feed(spark, folder, metric.table.file) for metric in METRICS
    }
    facts.stream_forecasts(
        feeds, open_warehouse(spark, folder).dates(), store
    ).awaitTermination()
    return store.read(facts.FORECASTS)
