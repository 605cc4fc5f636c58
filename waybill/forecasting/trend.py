"""Least-squares linear trend fitting and extrapolation, using each point's index as the predictor.

A series has the columns ``full_date`` and ``value``, and ``by`` names its grouping column. The fit is
a standard aggregation, so the same query plan scales to any number of series.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, expr, lit, try_element_at

from waybill.operators.series import add_series_index

HORIZON = 8
# Fixed axis labels for the forecast steps in the dashboard's charts, independent of the dates in the data.
FORECAST_LABELS = (
    "Mar 2015",
    "Apr 2015",
    "Mar 2016",
    "Apr 2016",
    "Mar 2017",
    "Apr 2017",
    "Mar 2018",
    "Apr 2018",
)

FITTED_VALUE_SQL = "intercept + slope * x"


def least_squares_aggregates(over_clause: str = "") -> list[Column]:
    """Build ``n``, ``slope`` and ``intercept`` aggregates regressing ``value`` on ``x``, per group or over a window.

    A single point gives a zero slope, with its value as the intercept.
    """
    return [
        expr(f"count(*) {over_clause} AS n"),
        expr(f"coalesce(regr_slope(value, x) {over_clause}, 0) AS slope"),
        expr(
            f"coalesce(regr_intercept(value, x) {over_clause}, avg(value) {over_clause}) AS intercept"
        ),
    ]


def fit_trend(series: DataFrame, by: str = "metric", *extra_aggs: Column) -> DataFrame:
    """Return one row per series with its linear trend coefficients and any ``extra_aggs``."""
    return (
        add_series_index(series, by)
        .groupBy(by)
        .agg(*least_squares_aggregates(), *extra_aggs)
    )


def with_trend(series: DataFrame, by: str = "metric") -> DataFrame:
    """Add each point's index, its series' trend coefficients and its ``fitted`` value."""
    points = add_series_index(series, by).select(
        "*", *least_squares_aggregates(f"OVER (PARTITION BY {by})")
    )
    return points.selectExpr("*", f"{FITTED_VALUE_SQL} AS fitted")


def steps(horizon: int) -> Column:
    """Return an array of forecast steps from 1 to ``horizon``."""
    if horizon < 1:
        raise ValueError(f"The horizon must be at least 1, not {horizon}")
    return expr(f"sequence(1, {horizon:d})")


def step_label(step: Column, labels: Sequence[str]) -> Column:
    """Return the label for a forecast step, or null if the step exceeds the number of labels."""
    return try_element_at(lit(list(labels)).cast("array<string>"), step)


def extrapolate_trends(
    fits: DataFrame, horizon: int = HORIZON, labels: Sequence[str] = FORECAST_LABELS
) -> DataFrame:
    """Extrapolate each fitted trend by ``horizon`` steps, adding ``step``, ``x``, ``label`` and ``predicted``."""
    future_steps = fits.withColumn("step", explode(steps(horizon)))
    labelled_steps = future_steps.withColumns(
        {"x": expr("n + step - 1"), "label": step_label(col("step"), labels)}
    )
    return labelled_steps.selectExpr("*", f"{FITTED_VALUE_SQL} AS predicted")


def forecast(
    series: DataFrame,
    by: str = "metric",
    horizon: int = HORIZON,
    labels: Sequence[str] = FORECAST_LABELS,
) -> DataFrame:
    """Fit and extrapolate a linear trend per series. Predictions are not clipped, and empty input returns no rows."""
    return extrapolate_trends(fit_trend(series, by), horizon, labels)
