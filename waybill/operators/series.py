"""Daily time series. Each has at most one row per day, so it fits in a single task regardless of input size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from waybill.model import METRICS, Metric


def metric_value(total_col: str = "total", count_col: str = "n_facts") -> Column:
    """Return the aggregate for a row's ``metric``: the mean over facts for delay, the sum for monetary metrics."""
    averaged_metrics = ", ".join(
        f"'{metric.name}'" for metric in METRICS if metric.averaged
    )
    return expr(
        f"IF(metric IN ({averaged_metrics}), {total_col} / {count_col}, {total_col})"
    )


def daily_series(
    facts_df: DataFrame,
    dates_df: DataFrame,
    metrics: Sequence[Metric] = METRICS,
    *,
    has_copies: bool = False,
) -> DataFrame:
    """Aggregate long-format facts into ``n_facts``, ``total`` and ``value`` per ``metric`` and ``full_date``.

    Facts are pre-aggregated by date id, so the date join has one row per id on each side and cannot be skewed.
    Metrics stay pivoted into columns until the end, so each step processes a third as many rows.
    """
    names = [metric.name for metric in metrics]
    wide_df = facts_df.selectExpr(
        "fact_id",
        "date_id",
        *(f"IF(metric = '{name}', value, NULL) AS {name}" for name in names),
    )
    if has_copies:
        wide_df = wide_df.groupBy("fact_id", "date_id").agg(
            *(F.max(name).alias(name) for name in names)
        )
    counts = [count(name).alias(f"n_{name}") for name in names]
    by_date_id_df = wide_df.groupBy("date_id").agg(
        *counts, *(F.sum(name).alias(name) for name in names)
    )
    metric_structs = ", ".join(
        f"struct('{name}' AS metric, sum(n_{name}) AS n_facts, sum({name}) AS total)"
        for name in names
    )
    daily_df = (
        by_date_id_df.join(dates_df, "date_id")
        .groupBy("full_date")
        .agg(expr(f"array({metric_structs}) AS tallies"))
    )
    return (
        daily_df.selectExpr("full_date", "inline(tallies)")
        .filter("n_facts > 0")
        .withColumn("value", metric_value())
    )


def merge_daily_aggregates(partials_df: DataFrame) -> DataFrame:
    """Combine partial aggregates by metric and day into the output format of ``daily_series``."""
    return (
        partials_df.groupBy("metric", "full_date")
        .agg(F.sum("n_facts").alias("n_facts"), F.sum("total").alias("total"))
        .withColumn("value", metric_value())
    )


def daily_sales_by(lines_df: DataFrame, group_col: str) -> DataFrame:
    """Sum sales into ``value`` per ``group_col`` and ``full_date``, omitting days with only null sales."""
    daily_df = lines_df.groupBy(group_col, expr("order_day AS full_date")).agg(
        F.sum("sales_value").alias("value")
    )
    return daily_df.filter("value IS NOT NULL")


def add_series_index(series_df: DataFrame, group_col: str = "metric") -> DataFrame:
    """Add ``x``, each point's 0-based index in date order. Missing days leave no gap in the index."""
    return series_df.selectExpr(
        "*",
        f"bigint(row_number() OVER (PARTITION BY {group_col} ORDER BY full_date)) - 1 AS x",
    )


def collect_series_arrays(series_df: DataFrame, group_col: str) -> DataFrame:
    """Return one row per series, with ``days`` (since the Unix epoch) and ``amounts`` as arrays in date order."""
    points = expr(
        "sort_array(collect_list(struct(unix_date(full_date) AS day, value))) AS points"
    )
    return (
        series_df.groupBy(group_col)
        .agg(points)
        .selectExpr(group_col, "points.day AS days", "points.value AS amounts")
    )
