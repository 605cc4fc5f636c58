"""A trend over calendar days plus weekday and month effects, fitted by ridge regression.

Only the seasonal effects are penalised, which keeps them defined when a series has no data for a weekday or month.
"""

from __future__ import annotations

from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, transform

from waybill.forecasting.batches import SeriesBatch
from waybill.forecasting.trend import HORIZON, steps
from waybill.operators.series import collect_series_arrays
from waybill.sources.scratch import checkpoint_dataframe

_INTERCEPT = 0
_SLOPE = 1
_WEEKDAYS = 2
_MONTHS = 9
_N_TERMS = 21


def _build_sparse_features(
    days: SeriesBatch, mean_day: np.ndarray
) -> list[tuple[np.ndarray | int, np.ndarray]]:
    """Return (coefficient index, value) pairs for each day's four active features."""
    ones = np.ones(len(days.points))
    month = (
        days.points.astype("datetime64[D]").astype("datetime64[M]").astype(np.int64)
        % 12
    )
    centred_days = days.points - mean_day[days.owner]
    return [
        (_INTERCEPT, ones),
        (_SLOPE, centred_days),
        (_WEEKDAYS + days.points % 7, ones),
        (_MONTHS + month, ones),
    ]


def _predict_batch(
    days: SeriesBatch, amounts: np.ndarray, targets: SeriesBatch, penalty: float
) -> np.ndarray:
    n_series = len(days.sizes)
    mean_day = days.sum(days.points.astype(np.float64)) / days.sizes
    features = _build_sparse_features(days, mean_day)
    gram = np.zeros(n_series * _N_TERMS**2)
    moments = np.zeros(n_series * _N_TERMS)
    for (row, left), (column, right) in product(features, features):
        np.add.at(gram, (days.owner * _N_TERMS + row) * _N_TERMS + column, left * right)
    for row, feature in features:
        np.add.at(moments, days.owner * _N_TERMS + row, feature * amounts)
    gram = gram.reshape(n_series, _N_TERMS, _N_TERMS) + np.diag(
        penalty * (np.arange(_N_TERMS) >= _WEEKDAYS)
    )
    gram[days.sizes == 1, _SLOPE, _SLOPE] = 1.0
    coefs = np.linalg.solve(gram, moments.reshape(n_series, _N_TERMS, 1))[:, :, 0]
    return sum(
        coefs[targets.owner, row] * feature
        for row, feature in _build_sparse_features(targets, mean_day)
    )


def predict_seasonal(
    days_col: str, amounts_col: str, targets_col: str, penalty: float = 1.0
) -> Column:
    """Fit a series stored as arrays and predict the days in ``targets_col``. A single point gives a flat forecast."""

    def predict(
        train_days: pa.Array, values: pa.Array, target_days: pa.Array
    ) -> pa.Array:
        target_batch = SeriesBatch(target_days)
        predictions = _predict_batch(
            SeriesBatch(train_days), SeriesBatch(values).points, target_batch, penalty
        )
        return pa.ListArray.from_arrays(
            np.append(target_batch.starts, len(predictions)), predictions
        )

    return arrow_udf(predict, "array<double>")(days_col, amounts_col, targets_col)


def forecast_seasonal(
    series: DataFrame, by: str, horizon: int = HORIZON, penalty: float = 1.0
) -> DataFrame:
    """Forecast each series for ``horizon`` days after the latest date across all series."""
    series_arrays = checkpoint_dataframe(collect_series_arrays(series, by))
    with_last_day = series_arrays.withColumn(
        "last_day", series_arrays.selectExpr("max(array_max(days))").scalar()
    )
    with_targets = with_last_day.withColumn(
        "targets", transform(steps(horizon), lambda step: col("last_day") + step)
    )
    predictions = with_targets.withColumn(
        "predicted", predict_seasonal("days", "amounts", "targets", penalty)
    )
    exploded = predictions.selectExpr(
        by, "bigint(size(days)) AS n_days", "inline(arrays_zip(targets, predicted))"
    )
    return exploded.selectExpr(
        by, "date_from_unix_date(targets) AS forecast_date", "n_days", "predicted"
    )
