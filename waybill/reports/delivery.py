"""Delivery performance and its impact on sales and profit."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    explode,
    expr,
    least,
    lit,
    sequence,
)

from waybill.functions.dates import month_key
from waybill.functions.measures import total
from waybill.model import DELAY, PROFIT, SALES
from waybill.operators.facts import pivot_facts
from waybill.operators.numbering import add_running_totals
from waybill.sources.scratch import checkpoint_dataframe


def delivery_scorecard(
    shipments: DataFrame, modes: DataFrame, regions: DataFrame
) -> DataFrame:
    """Compute the late rate and mean, median and 90th-percentile delay per month, shipping mode and region.

    Percentiles are exact and not interpolated. They come from a cumulative histogram of each
    group's delays, which avoids collecting a group's shipments into a single partition.
    """
    group_cols = ["order_month", "shipping_mode_id", "order_region_id"]
    histogram = (
        shipments.withColumn("order_month", month_key("full_date"))
        .groupBy(*group_cols, "value")
        .count()
    )
    cumulative_counts = add_running_totals(
        histogram, {"n": col("count")}, ["value"], by=group_cols
    )
    delay_stats = cumulative_counts.groupBy(*group_cols).agg(
        F.sum("count").alias("shipments"),
        expr("sum(IF(value > 0, count, 0)) / sum(count) AS late_rate"),
        expr("sum(value * count) / sum(count) AS avg_delay"),
        expr("min(value) FILTER (WHERE 2 * running_n >= overall_n) AS median_delay"),
        expr("min(value) FILTER (WHERE 10 * running_n >= 9 * overall_n) AS p90_delay"),
    )
    enriched = delay_stats.join(modes, "shipping_mode_id", "left").join(
        regions, "order_region_id", "left"
    )
    return enriched.select(
        *group_cols,
        "shipping_mode_name",
        "order_region_name",
        *delay_stats.columns[len(group_cols) :],
    )


def profit_by_delay(facts: DataFrame) -> DataFrame:
    """Aggregate sales, profit and loss-making lines by shipping mode and delay, matching facts on fact ID."""
    lines = pivot_facts(
        facts,
        shipping_mode_id=(DELAY, "shipping_mode_id"),
        shipping_delay=(DELAY, "value"),
        sales=(SALES, "value"),
        profit=(PROFIT, "value"),
    )
    return (
        lines.filter("shipping_delay IS NOT NULL")
        .groupBy("shipping_mode_id", "shipping_delay")
        .agg(
            count("*").alias("shipments"),
            total("sales").alias("total_sales"),
            total("profit").alias("total_profit"),
            expr("count_if(profit < 0) AS loss_lines"),
        )
    )


def open_backlog(lines: DataFrame) -> DataFrame:
    """Compute the end-of-day backlog of unshipped lines by shipping mode and region, up to the last order date.

    Lines with the same order, due and ship dates are pre-aggregated before being exploded to one row per open
    day, so the exploded row count scales with the date range rather than the number of lines.
    """
    group_cols = ["shipping_mode", "order_region"]
    intervals = lines.withColumn(
        "days_open", expr("greatest(datediff(shipping_ts, order_day), 0)")
    )
    due_age = expr("ceil(greatest(least(days_scheduled, days_open), 0)) AS due_age")
    grouped = intervals.groupBy(*group_cols, "order_day", "days_open", due_age)
    grouped = checkpoint_dataframe(
        grouped.agg(count("*").alias("n_lines"), total("sales_value").alias("sales"))
    )
    (last_order_date,) = grouped.agg(F.max("order_day")).first()
    max_age = least(col("days_open") - 1, datediff(lit(last_order_date), "order_day"))
    exploded = grouped.filter("days_open > 0").withColumn(
        "age", explode(sequence(lit(0), max_age))
    )
    return exploded.groupBy(*group_cols, expr("order_day + age AS full_date")).agg(
        F.sum("n_lines").alias("open_lines"),
        F.sum("sales").alias("open_sales"),
        expr("sum(IF(age >= due_age, n_lines, 0)) AS overdue_lines"),
        F.max("age").alias("oldest_age_days"),
    )
