"""Steps that compute individual dashboard time series, KPIs and forecasts from loaded facts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from waybill.datasets import open_warehouse
from waybill.forecasting.trend import forecast, with_trend
from waybill.functions.measures import zero_if_null
from waybill.model import DELAY, METRICS, PROFIT, SALES, Metric
from waybill.operators.series import add_series_index
from waybill.reports import dashboard


def _load_daily_series(
    spark: SparkSession, folder: str, metrics: Sequence[Metric] = METRICS
) -> DataFrame:
    return open_warehouse(spark, folder).daily_series(metrics)


def daily_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Return total sales per day."""
    return _load_daily_series(spark, folder, [SALES]).selectExpr(
        "full_date", "value AS total_sales"
    )


def daily_profit(spark: SparkSession, folder: str) -> DataFrame:
    """Return total profit per day, including losses."""
    return _load_daily_series(spark, folder, [PROFIT]).selectExpr(
        "full_date", "value AS total_profit"
    )


def daily_avg_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Return the average shipping delay per day, including early shipments."""
    return _load_daily_series(spark, folder, [DELAY]).selectExpr(
        "full_date", "value AS avg_delay"
    )


def total_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Return total sales, or 0 if there are no facts."""
    return dashboard.summary(_load_daily_series(spark, folder, [SALES])).select(
        "total_sales"
    )


def total_profit(spark: SparkSession, folder: str) -> DataFrame:
    """Return total profit, or 0 if there are no facts."""
    return dashboard.summary(_load_daily_series(spark, folder, [PROFIT])).select(
        "total_profit"
    )


def avg_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Return the delay averaged over shipments rather than days, or 0 if there are no facts."""
    return dashboard.summary(_load_daily_series(spark, folder, [DELAY])).select(
        "avg_delay"
    )


def total_shipments(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of shipping facts."""
    return dashboard.summary(_load_daily_series(spark, folder, [DELAY])).select(
        "total_shipments"
    )


def forecast_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sum of each metric's predictions."""
    return dashboard.summary(_load_daily_series(spark, folder)).select(
        *(f"total_{m.name}_prediction" for m in METRICS)
    )


def null_to_zero(spark: SparkSession, folder: str) -> DataFrame:
    """Return sales for every day in the date dimension, filling days that have no facts with 0."""
    dates_df = open_warehouse(spark, folder).dates().select("full_date").distinct()
    sales_df = dates_df.join(daily_sales(spark, folder), "full_date", "left")
    return sales_df.withColumn("total_sales", zero_if_null(sales_df.total_sales))


def series_index(spark: SparkSession, folder: str) -> DataFrame:
    """Return the three daily series with the index used to fit their trends."""
    return add_series_index(_load_daily_series(spark, folder)).select(
        "metric", "x", "full_date", "value"
    )


def sort_by_date(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sales series sorted by date, with each day's index."""
    indexed_df = add_series_index(_load_daily_series(spark, folder, [SALES]))
    return indexed_df.selectExpr(
        "x AS position", "full_date", "value AS total_sales"
    ).orderBy("full_date")


def series_to_arrays(spark: SparkSession, folder: str) -> DataFrame:
    """Return each metric's history as parallel arrays of labels and values."""
    payloads_df = dashboard.build_chart_payloads(_load_daily_series(spark, folder))
    return payloads_df.select("metric", "historical_months", "historical_values")


def forecast_horizon(spark: SparkSession, folder: str) -> DataFrame:
    """Return the series index and label of each metric's forecast steps."""
    return forecast(_load_daily_series(spark, folder)).select(
        "metric", "step", "x", "label"
    )


def trend_predict(spark: SparkSession, folder: str) -> DataFrame:
    """Return each metric's fitted trend value at every observed point."""
    return with_trend(_load_daily_series(spark, folder)).selectExpr(
        "metric", "x", "full_date", "fitted AS predicted"
    )


def forecast_empty_guard(spark: SparkSession, folder: str) -> DataFrame:
    """Count each chart's historical and predicted points. A metric with no facts yields 0 instead of an error."""
    size_exprs = (
        "size(historical_values) AS n_historical",
        "size(predicted_values) AS n_predicted",
    )
    return dashboard.build_chart_payloads(_load_daily_series(spark, folder)).selectExpr(
        "metric", *size_exprs
    )
