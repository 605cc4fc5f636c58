"""Huber regression trends that are robust to outliers such as demand spikes and bulk orders.

The loss is half the squared residual up to a threshold and grows linearly beyond it. The threshold is a
multiple of the median absolute residual of the ordinary least-squares fit. Spark aggregates order lines into
daily series and distributes them across the cluster; the iterations are vectorised over Arrow batches.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from waybill.forecasting.batches import SeriesBatch
from waybill.operators.series import collect_series_arrays

MIN_THRESHOLD = 0.01
TOLERANCE = 1e-13

_FIT_FIELDS = ("threshold", "huber_loss", "slope", "intercept")


def _fit_batch(
    amounts: pa.ListArray, threshold_factor: float, max_iterations: int
) -> pa.StructArray:
    batch = SeriesBatch(amounts)
    midpoint = (batch.sizes - 1) / 2
    x = np.arange(len(batch.points)) - (batch.starts + midpoint)[batch.owner]

    def fit_weighted(weights: np.ndarray, weighted_y: np.ndarray) -> np.ndarray:
        """Return each series' weighted least-squares level and slope. ``weighted_y`` is weight times value."""
        weight_sum = batch.sum(weights)
        x_mean = batch.sum(weights * x) / weight_sum
        x_centred = x - x_mean[batch.owner]
        sxx = batch.sum(weights * x_centred * x_centred)
        slope = batch.sum(weighted_y * x_centred) / np.where(sxx > 0, sxx, np.inf)
        return np.stack([batch.sum(weighted_y) / weight_sum - slope * x_mean, slope])

    def compute_residuals(coefs: np.ndarray) -> np.ndarray:
        return batch.points - coefs[0][batch.owner] - coefs[1][batch.owner] * x

    def compute_huber_loss(coefs: np.ndarray, delta: np.ndarray) -> np.ndarray:
        abs_residuals = np.abs(compute_residuals(coefs))
        clipped = np.minimum(abs_residuals, delta)
        return batch.sum(clipped * (abs_residuals - clipped / 2))

    best_fit = fit_weighted(np.ones_like(x), batch.points)
    threshold = np.maximum(
        threshold_factor * batch.median(np.abs(compute_residuals(best_fit))),
        MIN_THRESHOLD,
    )
    delta = threshold[batch.owner]
    loss = compute_huber_loss(best_fit, delta)
    for _ in range(max_iterations):
        prev_fit = best_fit
        prev_loss = loss
        residuals = compute_residuals(best_fit)
        weights = delta / np.maximum(np.abs(residuals), delta)
        # Iteratively reweighted least squares always reduces the loss, but slowly. Near-zero outlier weights
        # give a Newton step, which is exact once the outliers are known. Keep the lowest-loss fit per series.
        for damping in (1.0, 0.1, 1e-6):
            trial_fit = prev_fit + fit_weighted(
                np.where(weights < 1, damping * weights, 1.0), weights * residuals
            )
            trial_loss = compute_huber_loss(trial_fit, delta)
            best_fit = np.where(trial_loss < loss, trial_fit, best_fit)
            loss = np.fmin(trial_loss, loss)
        if not np.any(prev_loss - loss > TOLERANCE * np.maximum(loss, threshold**2)):
            break
    else:
        raise ArithmeticError(
            f"A Huber line has not converged in {max_iterations} iterations"
        )
    return pa.StructArray.from_arrays(
        [threshold, loss, best_fit[1], best_fit[0] - best_fit[1] * midpoint],
        names=_FIT_FIELDS,
    )


def fit_huber_line(
    amounts: Column | str, threshold_factor: float = 2.0, max_iterations: int = 20_000
) -> Column:
    """Fit an array against its 0-based index and return ``threshold``, ``huber_loss``, ``slope`` and ``intercept``."""

    def fit(list_array: pa.Array) -> pa.Array:
        return _fit_batch(list_array, threshold_factor, max_iterations)

    return arrow_udf(fit, ", ".join(f"{name} double" for name in _FIT_FIELDS))(amounts)


def fit_robust_trend(
    series: DataFrame, by: str, threshold_factor: float = 2.0
) -> DataFrame:
    """Fit a Huber regression trend and return one row per series."""
    fit = fit_huber_line("amounts", threshold_factor).alias("fit")
    return (
        collect_series_arrays(series, by)
        .select("*", fit)
        .selectExpr(by, "bigint(size(amounts)) AS n_days", "fit.*")
    )
