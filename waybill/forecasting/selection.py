"""Per-series forecast model selection using rolling-origin backtesting.

Cutoffs are placed every ``horizon`` points, from the end of each series back to its first point. Each candidate
(a model with fixed hyperparameters) is trained on the points before a cutoff and evaluated on those up to the
next. The candidate with the lowest error is fitted to the full series to produce the final forecast.

The selected candidate's own errors are optimistic because of selection bias. The reported error and prediction
interval therefore use walk-forward selection: each cutoff scores the candidate that was best at earlier cutoffs.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_repeat,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    flatten,
    get,
    greatest,
    lit,
    max_by,
    min_by,
    posexplode,
    posexplode_outer,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)

from waybill.forecasting.robust import fit_huber_line
from waybill.forecasting.seasonal import predict_seasonal
from waybill.forecasting.smoothing import fit_holt_state
from waybill.forecasting.trend import HORIZON, steps
from waybill.operators.series import collect_series_arrays
from waybill.operators.sizes import estimate_partitions_for_growth

# Approximate ratio of the backtest trials' in-memory size to the compressed size of the input order lines.
TRIAL_GROWTH = 16


@dataclass(frozen=True)
class Candidate:
    """A model with fixed hyperparameters.

    ``predictions`` reads the ``days`` and ``amounts`` array columns and returns one value per day in ``targets``.
    """

    model: str
    parameters: str
    predictions: Column


def _array_sum(values: Column | str) -> Column:
    return aggregate(values, lit(0.0), lambda acc, value: acc + value)


def _predict_at_targets(
    model_fit: Column, predict_fn: Callable[[Column, Column], Column]
) -> Column:
    """Predict steps 1, 2, ..., one per target. Using ``array_repeat`` evaluates the fit only once."""
    return transform(
        array_repeat(model_fit, size("targets")),
        lambda fit, index: predict_fn(fit, index + 1),
    )


def linear() -> Candidate:
    n = size("amounts").cast("double")
    sxy = _array_sum(transform("amounts", lambda y, x: y * (x - (n - 1) / 2)))
    slope = coalesce(try_divide(sxy, (n**3 - n) / 12), lit(0))
    model_fit = struct((_array_sum("amounts") / n).alias("mean"), slope.alias("slope"))
    return Candidate(
        "linear",
        "",
        _predict_at_targets(
            model_fit, lambda fit, step: fit.mean + fit.slope * ((n - 1) / 2 + step)
        ),
    )


def robust(threshold_factor: float) -> Candidate:
    model_fit = fit_huber_line("amounts", threshold_factor)
    predictions = _predict_at_targets(
        model_fit,
        lambda fit, step: fit.intercept + fit.slope * (size("amounts") + step - 1),
    )
    return Candidate("robust", f"threshold_factor={threshold_factor}", predictions)


def seasonal(penalty: float) -> Candidate:
    return Candidate(
        "seasonal",
        f"penalty={penalty}",
        predict_seasonal("days", "amounts", "targets", penalty),
    )


def smoothed(level_weight: float, trend_weight: float) -> Candidate:
    model_fit = fit_holt_state("amounts", level_weight, trend_weight)
    predictions = _predict_at_targets(
        model_fit, lambda state, step: state.level + state.trend * step
    )
    return Candidate(
        "smoothed",
        f"level_weight={level_weight}, trend_weight={trend_weight}",
        predictions,
    )


def default_candidates() -> list[Candidate]:
    """Return the default hyperparameter grid. Ties go to the earlier candidate, which favours models with no trend."""
    return [
        *(smoothed(level_weight, 0.0) for level_weight in (0.3, 0.1)),
        linear(),
        *(robust(factor) for factor in (1.0, 2.0)),
        *(seasonal(penalty) for penalty in (1.0, 20.0)),
        *(smoothed(level_weight, 0.1) for level_weight in (0.3, 0.1)),
    ]


def _split_at_cutoffs(series_arrays: DataFrame, by: str, horizon: int) -> DataFrame:
    """Return one row per series and cutoff with the training data, held-out ``actuals`` and target days.

    The last cutoff is the end of the series. Its target days are extrapolated using the series' average spacing.
    """
    cutoffs = f"array_union(sequence(n, 1, -{horizon}), array(1))"
    test_size = f"pmod(n - cut - 1, {horizon}) + 1"
    spacing = "coalesce(try_divide(days[n - 1] - days[0], n - 1), 1)"
    future_days = (
        f"transform(steps, step -> days[n - 1] + int(round(step * {spacing})))"
    )
    return (
        series_arrays.withColumns({"n": size("days"), "steps": steps(horizon)})
        .withColumn("cut", explode(expr(cutoffs)))
        .selectExpr(
            by,
            "bigint(n) AS n_days",
            "cut",
            "slice(days, 1, cut) AS days",
            "slice(amounts, 1, cut) AS amounts",
            f"slice(amounts, cut + 1, {test_size}) AS actuals",
            f"IF(cut < n, slice(days, cut + 1, {test_size}), {future_days}) AS targets",
        )
    )


def backtest_candidates(
    series: DataFrame, by: str, candidates: Sequence[Candidate], horizon: int = HORIZON
) -> DataFrame:
    """Return ``predictions`` and absolute ``errors`` per series, cutoff (``cut``) and candidate index (``rank``)."""
    predictions = array(*(candidate.predictions for candidate in candidates)).alias(
        "guesses"
    )
    # Fitting and scoring need far more time and memory than the input size suggests, so prevent partition coalescing.
    n_partitions = estimate_partitions_for_growth(series, TRIAL_GROWTH)
    repartitioned = series.repartition(n_partitions, by)
    return (
        _split_at_cutoffs(collect_series_arrays(repartitioned, by), by, horizon)
        .select(by, "n_days", "cut", "actuals", "targets", predictions)
        # Shuffle once while the rows are compact; scoring and model selection both reuse this partitioning.
        .repartition(n_partitions, by)
        # With a non-outer explode, Spark would refit every model just to check that the array is not empty.
        .select("*", posexplode_outer("guesses").alias("rank", "predictions"))
        .withColumn(
            "errors",
            expr("transform(actuals, (actual, i) -> abs(predictions[i] - actual))"),
        )
        .drop("guesses", "actuals")
    )


def _interval_half_width(coverage: float) -> Column:
    """Compute the interval half-width for ``coverage`` as a weighted quantile of the sorted errors in ``weighed``.

    If there are too few errors to estimate the quantile, extrapolate it assuming an exponential distribution.
    """
    n = size("errors")
    target_weight = coverage * _array_sum("weighed.weight") * try_divide(n + 1, n)

    def update_state(acc: Column, entry: Column) -> Column:
        updated = struct(
            (acc.left - entry.weight).alias("left"), entry.error.alias("error")
        )
        return when(acc.left > 0, updated).otherwise(acc)

    initial_state = struct(target_weight.alias("left"), lit(0.0).alias("error"))
    quantile = aggregate(
        "weighed",
        initial_state,
        update_state,
        lambda acc: when(acc.left <= 0, acc.error),
    )
    extrapolated = _array_sum("errors") * (
        F.pow(1 - coverage, try_divide(lit(-1), n)) - 1
    )
    return coalesce(quantile, greatest(extrapolated, array_max("errors")))


def select_forecasts(
    series: DataFrame,
    by: str,
    horizon: int = HORIZON,
    coverage: float = 0.9,
    candidates: Sequence[Candidate] | None = None,
) -> DataFrame:
    """Forecast ``horizon`` points per series using its best candidate, with ``lower`` and ``upper`` interval bounds.

    All errors are weighted by training set size. Every point except the first is backtested, so only
    single-point series have no error estimate or prediction interval.
    """
    candidates = candidates or default_candidates()
    prior_window = (
        Window.partitionBy(by, "rank")
        .orderBy("cut")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_weight = F.sum(col("cut") * size("errors")).over(prior_window)
    prior_mae = F.round(
        F.sum(col("cut") * _array_sum("errors")).over(prior_window) / prior_weight, 6
    )
    trials = backtest_candidates(series, by, candidates, horizon).withColumns(
        {
            "record": prior_mae,
            "model": get(lit([candidate.model for candidate in candidates]), "rank"),
            "parameters": get(
                lit([candidate.parameters for candidate in candidates]), "rank"
            ),
        }
    )
    result = struct("model", "parameters", "errors", "targets", "predictions")
    best_per_cutoff = trials.groupBy(by, "n_days", "cut").agg(
        min_by(result, struct("record", "rank")).alias("choice"),
        F.min(when(col("model") == "linear", _array_sum("errors"))).alias(
            "linear_error"
        ),
    )
    weighted_errors = expr(
        "transform(choice.errors, error -> struct(error, cut AS weight))"
    )
    best_per_series = best_per_cutoff.groupBy(by, "n_days").agg(
        max_by(col("choice").dropFields("errors"), "cut").alias("winner"),
        sort_array(flatten(collect_list(weighted_errors))).alias("weighed"),
        F.sum(col("cut") * _array_sum("choice.errors")).alias("chosen_error"),
        F.sum(col("cut") * col("linear_error")).alias("linear_error"),
    )
    error_metrics = {
        "backtest_mae": try_divide("chosen_error", _array_sum("weighed.weight")),
        "linear_mae": try_divide("linear_error", _array_sum("weighed.weight")),
        "reach": _interval_half_width(coverage),
    }
    return (
        best_per_series.selectExpr("*", "winner.*", "weighed.error AS errors")
        .withColumns(error_metrics)
        .select("*", posexplode("predictions").alias("skipped", "predicted"))
        .selectExpr(
            by,
            "skipped + 1 AS step",
            "least(date_from_unix_date(targets[skipped]), DATE '9999-12-31') AS expected_date",
            "model",
            "parameters",
            "n_days",
            "size(errors) AS n_tested",
            "backtest_mae",
            "linear_mae",
            "predicted",
            "predicted - reach AS lower",
            "predicted + reach AS upper",
        )
    )
