"""Named forecasting queries that run against a data folder."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from waybill.datasets import open_warehouse, read_clean_lines
from waybill.forecasting.calendar_trend import (
    forecast_daily_with_stddev,
    forecast_monthly,
)
from waybill.forecasting.diagnostics import backtest, find_outlier_days
from waybill.forecasting.robust import fit_robust_trend
from waybill.forecasting.seasonal import forecast_seasonal
from waybill.forecasting.selection import select_forecasts
from waybill.forecasting.smoothing import forecast_holt
from waybill.forecasting.trend import FORECAST_LABELS, HORIZON, fit_trend, forecast
from waybill.model import DELAY, PROFIT, SALES, Metric
from waybill.operators.series import daily_sales_by


def _forecast_metric(
    spark: SparkSession,
    folder: str,
    metric: Metric,
    horizon: int,
    labels: Sequence[str],
) -> DataFrame:
    forecasts = forecast(
        open_warehouse(spark, folder).daily_series([metric]),
        horizon=horizon,
        labels=labels,
    )
    return forecasts.selectExpr(
        "step", "x", "label", f"predicted AS predicted_{metric.name}"
    )


def _read_sales_series(spark: SparkSession, folder: str, by: str) -> DataFrame:
    return daily_sales_by(read_clean_lines(spark, folder), by)


def _read_product_series(spark: SparkSession, folder: str) -> DataFrame:
    return _read_sales_series(spark, folder, "product_id").filter(
        "product_id IS NOT NULL"
    )


def trend_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Return the day count, slope and intercept for each of the dashboard's three forecasts."""
    return fit_trend(open_warehouse(spark, folder).daily_series())


def forecast_sales(
    spark: SparkSession,
    folder: str,
    horizon: int = HORIZON,
    labels: Sequence[str] = FORECAST_LABELS,
) -> DataFrame:
    """Forecast daily sales using a linear trend."""
    return _forecast_metric(spark, folder, SALES, horizon, labels)


def forecast_profit(
    spark: SparkSession,
    folder: str,
    horizon: int = HORIZON,
    labels: Sequence[str] = FORECAST_LABELS,
) -> DataFrame:
    """Forecast daily profit using a linear trend."""
    return _forecast_metric(spark, folder, PROFIT, horizon, labels)


def forecast_shipping_delay(
    spark: SparkSession,
    folder: str,
    horizon: int = HORIZON,
    labels: Sequence[str] = FORECAST_LABELS,
) -> DataFrame:
    """Forecast the daily mean shipping delay using a linear trend."""
    return _forecast_metric(spark, folder, DELAY, horizon, labels)


def forecast_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest the dashboard's forecasts from each historical day and report errors per metric and step."""
    return backtest(open_warehouse(spark, folder).daily_series())


def forecast_sales_by_product(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast sales for each product using the dashboard's linear trend model."""
    forecasts = forecast(_read_product_series(spark, folder), "product_id", labels=())
    return forecasts.selectExpr(
        "product_id", "step", "x", "predicted AS predicted_sales"
    )


def forecast_delay_by_mode_region(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast shipping delay per calendar day by mode and region, with the residual standard deviation."""
    shipments = open_warehouse(spark, folder).loaded_facts([DELAY])
    forecasts = forecast_daily_with_stddev(
        shipments, ["shipping_mode_id", "order_region_id"]
    )
    return forecasts.withColumnsRenamed(
        {"n": "shipments", "predicted": "predicted_delay"}
    )


def forecast_monthly_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast each category's sales and profit by calendar month."""
    return forecast_monthly(read_clean_lines(spark, folder), "category_name")


def trend_outlier_days(spark: SparkSession, folder: str) -> DataFrame:
    """Find days on which a region's sales are more than three standard deviations from its trend."""
    outliers = find_outlier_days(
        _read_sales_series(spark, folder, "order_region"), "order_region"
    )
    return outliers.withColumnsRenamed(
        {"value": "actual_sales", "fitted": "fitted_sales"}
    )


def robust_trend_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Fit each region's sales trend with Huber regression to limit the influence of outliers."""
    return fit_robust_trend(
        _read_sales_series(spark, folder, "order_region"), "order_region"
    )


def seasonal_sales_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast each department's sales by calendar day using a trend with weekday and month effects."""
    forecasts = forecast_seasonal(
        _read_sales_series(spark, folder, "department"), "department"
    )
    return forecasts.withColumnRenamed("predicted", "predicted_sales")


def smoothed_forecast_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast each category's daily sales using Holt's exponential smoothing."""
    forecasts = forecast_holt(
        _read_sales_series(spark, folder, "category_name"), "category_name"
    )
    return forecasts.withColumnRenamed("predicted", "predicted_sales")


def forecast_model_selection(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast each product's next selling days using the best backtested model, with 90% prediction intervals."""
    forecasts = select_forecasts(_read_product_series(spark, folder), "product_id")
    return forecasts.withColumnsRenamed(
        {"predicted": "predicted_sales", "lower": "lower_sales", "upper": "upper_sales"}
    )
