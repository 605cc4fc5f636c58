"""Linear trend forecasts over calendar days and months, accounting for gaps in the data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    col,
    count,
    explode,
    expr,
    regr_sxy,
    regr_syy,
    trunc,
)

from waybill.forecasting.trend import HORIZON, steps
from waybill.functions.dates import month_key
from waybill.functions.measures import total
from waybill.sources.scratch import checkpoint_dataframe


def forecast_daily_with_stddev(
    facts: DataFrame, by: Sequence[str], horizon: int = HORIZON
) -> DataFrame:
    """Fit a linear trend to each group's unaggregated facts and forecast from the latest date across all groups.

    ``residual_sd`` is the residual standard deviation of individual facts; it is null with fewer than three.
    """
    moments = checkpoint_dataframe(
        facts.selectExpr(*by, "value", "unix_date(full_date) AS day")
        .groupBy(*by)
        .agg(
            count("*").alias("n"),
            F.max("day").alias("last_day"),
            avg("day").alias("mean_day"),
            avg("value").alias("mean_value"),
            # Floating-point error can give a single day a tiny non-zero variance and a spurious slope.
            expr("IF(min(day) = max(day), 0, regr_slope(value, day)) AS slope"),
            regr_sxy("value", "day").alias("sxy"),
            regr_syy("value", "day").alias("syy"),
        )
    )
    last_day = moments.selectExpr("max(last_day)").scalar()
    future_days = moments.withColumn("step", explode(steps(horizon))).withColumn(
        "day", last_day + col("step")
    )
    return future_days.selectExpr(
        *by,
        "date_from_unix_date(day) AS forecast_date",
        "n",
        "mean_value + slope * (day - mean_day) AS predicted",
        "IF(n >= 3, sqrt(greatest(syy - slope * sxy, 0) / (n - 2)), NULL) AS residual_sd",
    )


def forecast_monthly(lines: DataFrame, by: str, horizon: int = HORIZON) -> DataFrame:
    """Forecast each group's monthly sales and profit from a linear trend over the dataset's full month range.

    Months without order lines count as 0. Zeros do not affect the sums below, so those rows are never generated.
    """
    monthly_totals = checkpoint_dataframe(
        lines.groupBy(by, trunc("order_day", "month").alias("month")).agg(
            total("sales_value").alias("sales"), total("profit_value").alias("profit")
        )
    )
    month_range = monthly_totals.selectExpr(
        "struct(min(month) AS first, max(month) AS last)"
    ).scalar()
    centred = monthly_totals.withColumn("span", month_range).selectExpr(
        "*",
        "span.last AS last_month",
        "months_between(span.last, span.first) + 1 AS n",
        "months_between(month, span.first) - (n - 1) / 2 AS from_middle",
    )

    def fit_measure(measure: str) -> Column:
        slope = f"coalesce(try_divide(sum(from_middle * {measure}), n * (n * n - 1) / 12), 0)"
        return expr(
            f"struct(sum({measure}) / n AS mean, {slope} AS slope) AS {measure}"
        )

    def predict_measure(measure: str) -> Column:
        return expr(
            f"{measure}.mean + {measure}.slope * ((n - 1) / 2 + step) AS predicted_{measure}"
        )

    fits = centred.groupBy(by, "last_month", "n").agg(
        fit_measure("sales"), fit_measure("profit")
    )
    future_steps = fits.withColumn("step", explode(steps(horizon)))
    forecast_month = month_key(add_months("last_month", "step")).alias("forecast_month")
    return future_steps.select(
        by, forecast_month, predict_measure("sales"), predict_measure("profit")
    )
