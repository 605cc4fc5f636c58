"""Dashboard KPIs, chart data and JSON document.

All outputs derive from the daily series, which hold pre-aggregated counts and sums, so the facts are
scanned only once regardless of how many KPIs are requested.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    col,
    count,
    explode,
    expr,
    inline,
    lit,
    posexplode,
    transform,
    when,
)
from pyspark.sql.types import StructField

from waybill.forecasting.trend import (
    FORECAST_LABELS,
    HORIZON,
    FITTED_VALUE_SQL,
    fit_trend,
    step_label,
    steps,
    with_trend,
)
from waybill.functions.dates import month_label
from waybill.model import DELAY, METRICS, PROFIT, SALES, Metric
from waybill.operators.series import metric_value

PAGE_TITLE = "Analysis and forecast dashboard"
SUMMARY_SECTION = "summary_stats"

_LIST_FIELDS = (
    "historical_months",
    "historical_values",
    "predicted_months",
    "predicted_values",
)


def _pivot_metric_sql(metric: Metric, column: str) -> str:
    """Return a SQL aggregate that selects ``column`` for one metric from long-format rows."""
    return f"any_value(IF(metric = '{metric.name}', {column}, NULL), true)"


def _all_metrics(spark: SparkSession) -> DataFrame:
    return spark.range(1, numPartitions=1).select(
        explode(lit([m.name for m in METRICS])).alias("metric")
    )


def daily_metrics(series: DataFrame) -> DataFrame:
    """Pivot the three series into columns, ordered by date. The single-partition window has only one row per day."""
    pivoted = series.groupBy("full_date").agg(
        expr(f"{_pivot_metric_sql(SALES, 'value')} AS total_sales"),
        expr(f"{_pivot_metric_sql(PROFIT, 'value')} AS total_profit"),
        expr(f"{_pivot_metric_sql(DELAY, 'value')} AS avg_delay"),
        expr(f"coalesce({_pivot_metric_sql(DELAY, 'n_facts')}, 0) AS shipments"),
    )
    position = "bigint(row_number() OVER (ORDER BY full_date)) - 1 AS position"
    return pivoted.selectExpr("full_date", position, *pivoted.columns[1:]).orderBy(
        "full_date"
    )


def metric_trends(series: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return one row per metric with its linear trend, ``n_facts`` and the ``actual_total`` over all facts."""
    trends = fit_trend(
        series,
        "metric",
        F.sum("n_facts").alias("n_facts"),
        F.sum("total").alias("total"),
        *extra_aggs,
    )
    return trends.withColumn("actual_total", metric_value())


def _build_metric_panels(
    series: DataFrame, horizon: int, labels: Sequence[str]
) -> DataFrame:
    """Return one row per metric that has facts, with its totals and its history and forecast arrays."""
    history = expr("sort_array(collect_list(struct(full_date, value))) AS history")
    panels = metric_trends(series, history).withColumn("steps", steps(horizon))
    return panels.withColumns(
        {
            "historical_months": transform("history.full_date", month_label),
            "historical_values": col("history.value"),
            "predicted_months": transform(
                "steps", lambda step: step_label(step, labels)
            ),
            "predicted_values": expr(
                f"transform(sequence(n, n + size(steps) - 1), x -> {FITTED_VALUE_SQL})"
            ),
        }
    )


def _kpi_exprs() -> list[str]:
    forecast_total = "aggregate(predicted_values, 0D, (sum, y) -> sum + y)"
    kpis = {
        "total_sales": _pivot_metric_sql(SALES, "actual_total"),
        "total_profit": _pivot_metric_sql(PROFIT, "actual_total"),
        "avg_delay": _pivot_metric_sql(DELAY, "actual_total"),
        "total_shipments": _pivot_metric_sql(DELAY, "n_facts"),
        **{
            f"total_{metric.name}_prediction": _pivot_metric_sql(metric, forecast_total)
            for metric in METRICS
        },
    }
    return [f"coalesce({sql}, 0) AS {name}" for name, sql in kpis.items()]


def summary(series: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Return the seven KPIs in one row, defaulting to 0 without facts. Forecast totals sum the whole horizon."""
    return _build_metric_panels(series, horizon, ()).selectExpr(*_kpi_exprs())


def build_chart_payloads(
    series: DataFrame, horizon: int = HORIZON, labels: Sequence[str] = FORECAST_LABELS
) -> DataFrame:
    """Build label and value arrays for each metric's history and forecast. Metrics without facts get empty arrays."""
    panels = _all_metrics(series.sparkSession).join(
        _build_metric_panels(series, horizon, labels), "metric", "left"
    )
    return panels.selectExpr(
        "metric", *(f"coalesce({name}, array()) AS {name}" for name in _LIST_FIELDS)
    )


def document(
    series: DataFrame,
    title: str = PAGE_TITLE,
    horizon: int = HORIZON,
    labels: Sequence[str] = FORECAST_LABELS,
) -> DataFrame:
    """Build the dashboard as a single nested row with the title, the KPIs and one section per metric."""

    def build_section(metric: Metric) -> Column:
        array_exprs = (
            f"coalesce({_pivot_metric_sql(metric, name)}, array()) AS {name.replace('values', metric.name)}"
            for name in _LIST_FIELDS
        )
        return expr(f"struct({', '.join(array_exprs)}) AS {metric.section}")

    return _build_metric_panels(series, horizon, labels).select(
        lit(title).alias("page_title"),
        expr(f"struct({', '.join(_kpi_exprs())}) AS {SUMMARY_SECTION}"),
        *map(build_section, METRICS),
    )


def _leaves(section: str, field: StructField) -> Column:
    """Return a struct holding a document field's values as an array. Scalar KPIs become single-element arrays."""
    array_sql = (
        f"array({section}.{field.name})"
        if section == SUMMARY_SECTION
        else f"{section}.{field.name}"
    )
    text_sql, number_sql = (
        ("item", "NULL")
        if field.dataType.simpleString() == "array<string>"
        else ("NULL", "item")
    )
    leaf_sql = f"struct(string({text_sql}) AS text_value, double({number_sql}) AS number_value)"
    leaves_sql = f"transform({array_sql}, item -> {leaf_sql})"
    return expr(
        f"struct('{section}' AS section, '{field.name}' AS field, {leaves_sql} AS leaves)"
    )


def flatten_document(document_df: DataFrame) -> DataFrame:
    """Flatten a document's sections to one row per ``section``, ``field`` and ``position``."""
    sections = [SUMMARY_SECTION, *(metric.section for metric in METRICS)]
    fields = [
        _leaves(section, field)
        for section in sections
        for field in document_df.schema[section].dataType
    ]
    return (
        document_df.select(inline(array(*fields)))
        .select("section", "field", posexplode("leaves").alias("position", "leaf"))
        .select("section", "field", "position", "leaf.*")
    )


def build_chart_points(
    series: DataFrame, horizon: int = HORIZON, labels: Sequence[str] = FORECAST_LABELS
) -> DataFrame:
    """Return daily actual and fitted values, plus forecast steps exploded from each metric's last point."""
    step_offsets = when(expr("x = n - 1"), array_prepend(steps(horizon), 0)).otherwise(
        expr("array(0)")
    )
    points = with_trend(series).withColumn("step", explode(step_offsets))
    step = col("step")
    label = when(step == 0, month_label("full_date")).otherwise(
        step_label(step, labels)
    )
    return points.withColumns({"x": col("x") + step, "label": label}).selectExpr(
        "metric",
        "x",
        "label",
        "IF(step = 0, value, NULL) AS actual",
        f"{FITTED_VALUE_SQL} AS predicted",
    )


def compare_monthly_actual_to_fitted(
    series: DataFrame, labels: Sequence[str] = FORECAST_LABELS
) -> DataFrame:
    """Compare actual and fitted values for each month in ``labels``, including months with no data."""
    monthly_totals = (
        with_trend(series)
        .groupBy("metric", month_label("full_date").alias("label"))
        .agg(
            count("*").alias("n_days"),
            F.sum("value").alias("actual"),
            F.sum("fitted").alias("fitted"),
        )
    )
    month_spine = _all_metrics(series.sparkSession).withColumn(
        "label", explode(lit(list(labels)))
    )
    monthly_values = monthly_totals.withColumns(
        {name: metric_value(name, "n_days") for name in ("actual", "fitted")}
    )
    return month_spine.join(monthly_values, ["metric", "label"], "left").fillna(
        {"n_days": 0}
    )
