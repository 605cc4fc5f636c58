"""Tests comparing forecast models with hand-computed cases and single-node reference implementations."""

from __future__ import annotations

from collections import defaultdict
from datetime import date, timedelta
from itertools import pairwise

import numpy as np
import pytest

from tests.support import rows, run_sql, make_series_df
from waybill.catalog import with_shared_views
from waybill.forecasting import queries
from waybill.forecasting.robust import fit_huber_line, fit_robust_trend
from waybill.forecasting.selection import (
    backtest_candidates,
    default_candidates,
    select_forecasts,
)
from waybill.forecasting.trend import fit_trend, forecast


def read_daily_sales(
    data_dir, group_column: str
) -> dict[str | None, dict[date, float]]:
    sql = f"SELECT {group_column}, order_day, sum(sales_value) FROM clean_lines WHERE sales_value IS NOT NULL GROUP BY ALL"
    sales_by_group = defaultdict(dict)
    for name, day, amount in rows(run_sql(data_dir, with_shared_views(sql))):
        sales_by_group[name][day] = amount
    return sales_by_group


def reference_linear_fit(y, weights=None):
    return (
        np.polyfit(np.arange(len(y)), y, 1, w=weights)
        if len(y) > 1
        else np.array([0, y[0]])
    )


def compute_huber_loss(y, coeffs, threshold):
    abs_residuals = np.abs(y - np.polyval(coeffs, np.arange(len(y))))
    return np.where(
        abs_residuals <= threshold,
        abs_residuals**2 / 2,
        threshold * (abs_residuals - threshold / 2),
    ).sum()


def reference_huber_fit(y, threshold_factor=2.0):
    x = np.arange(len(y))
    coeffs = reference_linear_fit(y)
    threshold = max(
        threshold_factor * np.median(np.abs(y - np.polyval(coeffs, x))), 0.01
    )
    for _ in range(3000):
        weights = threshold / np.maximum(np.abs(y - np.polyval(coeffs, x)), threshold)
        prev_coeffs = coeffs
        coeffs = reference_linear_fit(y, np.sqrt(weights))
        if np.allclose(coeffs, prev_coeffs, rtol=1e-12, atol=1e-12):
            break
    return threshold, coeffs


def reference_seasonal_forecast(train_dates, y, forecast_dates, penalty=1.0):
    def build_design_matrix(dates):
        return np.array(
            [
                [
                    1,
                    (d - train_dates[0]).days,
                    *np.eye(7)[d.weekday()],
                    *np.eye(12)[d.month - 1],
                ]
                for d in dates
            ]
        )

    ridge_rows = np.sqrt(penalty) * np.eye(21)[2:]
    return (
        build_design_matrix(forecast_dates)
        @ np.linalg.lstsq(
            np.vstack([build_design_matrix(train_dates), ridge_rows]),
            [*y, *[0] * 19],
            rcond=None,
        )[0]
    )


def reference_holt_forecast(y, horizon, alpha, beta):
    level, trend = y[0], 0
    for observation in y[1:]:
        prev_level = level
        level = alpha * observation + (1 - alpha) * (level + trend)
        trend = beta * (level - prev_level) + (1 - beta) * trend
    return level + trend * np.arange(1, horizon + 1)


@pytest.fixture(params=["sample", "odd", "empty"])
def folder(request, sample_data, odd_folder, empty_folder):
    return {
        "sample": str(sample_data / "sf0.01"),
        "odd": odd_folder,
        "empty": empty_folder,
    }[request.param]


def test_trend_is_fitted_on_row_index_not_date(spark):
    fits_df = fit_trend(
        make_series_df(spark, {"gaps": {0: 10, 1: 30, 90: 20}, "single": [5]})
    )
    assert rows(fits_df) == [
        ("gaps", 3, pytest.approx(5), pytest.approx(15)),
        ("single", 1, 0, 5),
    ]


def test_forecast_extrapolates_linear_series_with_custom_horizon_and_labels(spark):
    series_df = make_series_df(spark, {"sales": [7, 4, 1]})
    forecast_df = forecast(series_df, horizon=3, labels=["it's next", "later"])
    expected = [(1, 3, "it's next", -2), (2, 4, "later", -5), (3, 5, None, -8)]
    assert rows(forecast_df, "step", "x", "label", "predicted") == expected
    with pytest.raises(ValueError, match="horizon"):
        forecast(series_df, horizon=0)


def assert_optimal_huber_lines(fits, series):
    assert {name for name, *_ in fits} == set(series)
    for name, n_days, threshold, loss, slope, intercept in fits:
        y = np.array(series[name], dtype=float)
        expected_threshold, reference_coeffs = reference_huber_fit(y)
        assert (n_days, threshold) == (len(y), pytest.approx(expected_threshold))
        assert loss == pytest.approx(
            compute_huber_loss(y, [slope, intercept], threshold), rel=1e-9, abs=1e-7
        )
        assert (
            loss
            <= compute_huber_loss(y, reference_coeffs, threshold) * (1 + 1e-9) + 1e-7
        )


def test_robust_trend_by_region_minimizes_huber_loss(spark, folder):
    series = {
        name: list(daily_sales.values())
        for name, daily_sales in read_daily_sales(folder, "order_region").items()
    }
    assert_optimal_huber_lines(
        rows(queries.robust_trend_by_region(spark, folder)), series
    )


def test_robust_trend_fits_short_and_heavy_tailed_series(spark):
    rng = np.random.default_rng(0)
    series = {
        f"wild {n}": list(100 * rng.standard_cauchy(1 + n % 14) ** 3)
        for n in range(400)
    }
    series |= {"flat": [3] * 5, "spike": [*range(20), 5000, *range(21, 40)]}
    fits = rows(fit_robust_trend(make_series_df(spark, series), "metric"))
    assert_optimal_huber_lines(fits, series)
    assert fits[0][3:] == (0, 0, 3)
    assert abs(fits[1][5]) < abs(reference_linear_fit(series["spike"])[1]) / 10


def test_seasonal_forecast_matches_reference_ridge_regression(spark, folder):
    sales_by_department = read_daily_sales(folder, "department")
    last_day = max(
        (max(daily_sales) for daily_sales in sales_by_department.values()),
        default=date.min,
    )
    forecast_dates = [last_day + timedelta(step) for step in range(1, 9)]
    expected = {
        (name, day, len(daily_sales)): value
        for name, daily_sales in sales_by_department.items()
        for day, value in zip(
            forecast_dates,
            reference_seasonal_forecast(
                list(daily_sales), list(daily_sales.values()), forecast_dates
            ),
        )
    }
    actual = {
        tuple(key): value
        for *key, value in rows(queries.seasonal_sales_forecast(spark, folder))
    }
    assert actual == pytest.approx(expected, rel=1e-7, abs=1e-6)


def test_backtest_trains_only_on_data_before_each_cutoff(spark):
    rng = np.random.default_rng(1)
    offsets = np.sort(rng.choice(400, 30, replace=False))
    y = rng.gamma(2, 50, 30)
    dates = [date(2017, 1, 1) + timedelta(int(offset)) for offset in offsets]
    models = [
        *(
            lambda cutoff, a=a: reference_holt_forecast(y[:cutoff], 8, a, 0)
            for a in (0.3, 0.1)
        ),
        lambda cutoff: np.polyval(
            reference_linear_fit(y[:cutoff]), range(cutoff, cutoff + 8)
        ),
        *(
            lambda cutoff, f=f: np.polyval(
                reference_huber_fit(y[:cutoff], f)[1], range(cutoff, cutoff + 8)
            )
            for f in (1, 2)
        ),
        *(
            lambda cutoff, p=p: reference_seasonal_forecast(
                dates[:cutoff], y[:cutoff], dates[cutoff : cutoff + 8], p
            )
            for p in (1, 20)
        ),
        *(
            lambda cutoff, a=a: reference_holt_forecast(y[:cutoff], 8, a, 0.1)
            for a in (0.3, 0.1)
        ),
    ]
    folds = list(pairwise([1, 6, 14, 22, 30]))
    expected = [
        np.abs(model(cutoff)[: end - cutoff] - y[cutoff:end])
        for model in models
        for cutoff, end in folds
    ]
    trials_df = backtest_candidates(
        make_series_df(spark, {"a": dict(zip(offsets, y))}),
        "metric",
        default_candidates(),
    )
    actual = [errors for *_, errors in rows(trials_df, "rank", "cut", "errors")]
    assert np.concatenate(actual) == pytest.approx(
        np.concatenate(expected), rel=1e-5, abs=1e-4
    )


def test_backtest_partition_size_stays_bounded_as_series_count_grows(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    session.conf.set("spark.sql.files.maxPartitionBytes", "100000")

    def get_max_partition_size(n_series: int) -> int:
        amounts = np.random.default_rng(3).random((n_series, 20))
        path = str(tmp_path / str(n_series))
        make_series_df(session, {str(n): y for n, y in enumerate(amounts)}).coalesce(
            1
        ).write.parquet(path)
        trials_df = backtest_candidates(
            session.read.parquet(path), "metric", default_candidates()[:2]
        )
        return max(
            size
            for _, size in rows(
                trials_df.selectExpr("spark_partition_id() AS task")
                .groupBy("task")
                .count()
            )
        )

    assert get_max_partition_size(500) < 1.5 * get_max_partition_size(100)


def test_selects_matching_model_and_forecasts_each_pattern_accurately(spark):
    x = np.arange(208)
    full_series = {
        "linear": 5 + 2.0 * x,
        "robust": 5 + 2.0 * x + np.where(np.isin(x, [20, 65, 110, 155]), 9000, 0),
        "seasonal": 100 + np.where(x % 7 == 5, 400.0, 0),
        "smoothed": np.where(x < 120, 100.0, 900),
    }
    forecast_df = select_forecasts(
        make_series_df(
            spark, {"short": [4], **{name: y[:200] for name, y in full_series.items()}}
        ),
        "metric",
    )
    result = forecast_df.toPandas().sort_values("step").set_index("metric")
    for name, y in full_series.items():
        assert set(result.model[name]) == {name}
        assert list(result.predicted[name]) == pytest.approx(y[200:], rel=0.05)
        assert list(result.expected_date[name]) == [
            date(2017, 1, 1) + timedelta(int(day)) for day in x[200:]
        ]
    assert (
        list(result.predicted["short"]) == [4] * 8
        and result.lower["short"].isna().all()
    )


def test_prediction_intervals_cover_about_90_percent_of_held_out_data(spark):
    full_series = 100 + 10 * np.random.default_rng(2).standard_normal((150, 68))
    forecast_df = select_forecasts(
        make_series_df(spark, {f"{n:03}": y[:60] for n, y in enumerate(full_series)}),
        "metric",
    )
    lower, upper = np.array(
        [row[2:] for row in rows(forecast_df, "metric", "step", "lower", "upper")]
    ).T
    assert (
        0.85
        < np.mean(
            (lower <= full_series[:, 60:].ravel())
            & (full_series[:, 60:].ravel() <= upper)
        )
        < 0.96
    )


def test_every_product_has_forecast_backtested_on_full_series(spark, folder):
    result = queries.forecast_model_selection(spark, folder).toPandas()
    sales_by_product = read_daily_sales(folder, "product_id")
    assert sorted(zip(result.product_id, result.step, result.n_days)) == sorted(
        (product, step, len(daily_sales))
        for product, daily_sales in sales_by_product.items()
        if product is not None
        for step in range(1, 9)
    )
    backtested = result[result.n_tested > 0]
    assert np.isfinite(result.predicted_sales.astype(float)).all()
    assert (result.n_tested == result.n_days - 1).all() and (
        backtested.lower_sales <= backtested.upper_sales
    ).all()


def test_selection_beats_linear_baseline_and_is_calibrated_on_held_out_data(
    spark, sample_data
):
    full_series = {
        str(product): [
            ((day - date(2017, 1, 1)).days, amount)
            for day, amount in sorted(daily_sales.items())
        ]
        for product, daily_sales in read_daily_sales(
            sample_data / "sf0.01", "product_id"
        ).items()
        if len(daily_sales) >= 10
    }
    full_series |= {
        f"start of {name}": points[: 10 + len(points) % 8]
        for name, points in full_series.items()
    }
    forecast_df = select_forecasts(
        make_series_df(
            spark, {name: dict(points[:-8]) for name, points in full_series.items()}
        ),
        "metric",
    )
    result = forecast_df.toPandas()
    amounts = [[amount for _, amount in full_series[name]] for name in result.metric]
    actual = np.array([y[step - 9] for y, step in zip(amounts, result.step)])
    linear_baseline = np.array(
        [
            np.polyval(reference_linear_fit(y[:-8]), len(y) + step - 9)
            for y, step in zip(amounts, result.step)
        ]
    )

    mae = np.abs(result.predicted - actual).mean()
    covered = (result.lower <= actual) & (actual <= result.upper)
    assert (
        mae < np.abs(linear_baseline - actual).mean()
        and mae < 1.05 * result.backtest_mae.mean()
    )
    assert covered.mean() > 0.87 and covered[result.n_tested <= 8].mean() > 0.85


def test_huber_fit_raises_when_not_converged(spark):
    series_df = spark.range(1).selectExpr("array(1D, 2D, 90D, 4D, 6D, 6D) AS amounts")
    with pytest.raises(Exception, match="not converged"):
        series_df.select(fit_huber_line("amounts", max_iterations=1)).collect()
