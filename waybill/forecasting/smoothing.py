"""Holt's linear exponential smoothing, which weights recent points more heavily in the level and trend."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import explode, expr

from waybill.forecasting.trend import HORIZON, steps
from waybill.operators.series import collect_series_arrays


def fit_holt_state(
    amounts_col: str, level_weight: float, trend_weight: float
) -> Column:
    """Compute an array's final ``level`` and ``trend``, initialised to its first value and zero trend.

    Each point updates the state by a fraction of its one-step-ahead forecast error.
    """
    error = "(point - state.level - state.trend)"
    return expr(
        f"""aggregate({amounts_col}, struct({amounts_col}[0] AS level, 0D AS trend), (state, point) -> struct(
            state.level + state.trend + {level_weight}D * {error} AS level,
            state.trend + {level_weight}D * {trend_weight}D * {error} AS trend))"""
    )


def forecast_holt(
    series: DataFrame,
    by: str,
    horizon: int = HORIZON,
    level_weight: float = 0.3,
    trend_weight: float = 0.1,
) -> DataFrame:
    """Forecast ``horizon`` steps from each series' final state as ``level + step * trend``."""
    states = collect_series_arrays(series, by).withColumn(
        "state", fit_holt_state("amounts", level_weight, trend_weight)
    )
    return states.withColumn("step", explode(steps(horizon))).selectExpr(
        by,
        "step",
        "bigint(size(amounts)) AS n_days",
        "state.level + step * state.trend AS predicted",
    )
