"""Linear trend diagnostics: backtesting and outlier detection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, expr

from waybill.forecasting.trend import HORIZON, least_squares_aggregates, with_trend
from waybill.operators.series import add_series_index

# A residual standard deviation below half a cent is floating-point noise and cannot be used to score outliers.
MIN_RESIDUAL_STDDEV = 0.005


def backtest(
    series: DataFrame, by: str = "metric", horizon: int = HORIZON
) -> DataFrame:
    """Compute rolling-origin error metrics per forecast step, alongside a naive last-value baseline.

    An expanding window computes all historical fits in one pass, each using only the data up to its origin.
    """
    window_sql = f"PARTITION BY {by} ORDER BY full_date"
    actuals_sql = ", ".join(
        f"lead(value, {step}) OVER ({window_sql})" for step in range(1, horizon + 1)
    )
    origins = add_series_index(series, by).select(
        "*",
        *least_squares_aggregates(f"OVER ({window_sql} ROWS UNBOUNDED PRECEDING)"),
        expr(f"array({actuals_sql}) AS outcomes"),
    )
    errors = (
        origins.filter("n >= 2")
        .selectExpr("*", "posexplode(outcomes) AS (skipped, actual)")
        .filter("actual IS NOT NULL")
        .selectExpr(
            by,
            "skipped + 1 AS step",
            "intercept + slope * (n + skipped) - actual AS error",
            "value - actual AS naive_error",
        )
    )
    return errors.groupBy(by, "step").agg(
        count("*").alias("n_forecasts"),
        expr("avg(abs(error)) AS mae"),
        expr("sqrt(avg(error * error)) AS rmse"),
        avg("error").alias("bias"),
        expr("avg(abs(naive_error)) AS naive_mae"),
    )


def find_outlier_days(
    series: DataFrame, by: str, z_threshold: float = 3.0
) -> DataFrame:
    """Return points more than ``z_threshold`` residual standard deviations from the trend, with their ``score``."""
    stddev_sql = f"sqrt(sum(residual * residual) OVER (PARTITION BY {by}) / (n - 2))"
    return (
        with_trend(series, by)
        .filter("n >= 3")
        .withColumn("residual", col("value") - col("fitted"))
        .withColumn("spread", expr(stddev_sql))
        .filter(
            f"spread >= {MIN_RESIDUAL_STDDEV} AND abs(residual) > {z_threshold} * spread"
        )
        .selectExpr(by, "full_date", "value", "fitted", "residual / spread AS score")
    )
