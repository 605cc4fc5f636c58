"""Customer analytics over time. Lines can be heavily skewed by customer, so full per-customer sorts are avoided."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    desc,
    expr,
    lit,
    max_by,
    min_by,
    trunc,
    unix_micros,
)

from waybill.functions.dates import month_key, month_number
from waybill.functions.measures import MONEY_DECIMALS, sum_money, total
from waybill.operators.numbering import add_running_totals, assign_range_slices
from waybill.sources.scratch import checkpoint_dataframe

MICROSECONDS_PER_DAY = 86_400_000_000


def sales_ranking(lines: DataFrame) -> DataFrame:
    """Rank customers by descending sales, breaking ties by lowest ID, and add the cumulative share of sales."""
    customers = (
        lines.filter("customer_id IS NOT NULL")
        .groupBy("customer_id")
        .agg(
            count("*").alias("n_lines"),
            sum_money("sales_value").alias("total_sales"),
            sum_money("profit_value").alias("total_profit"),
            F.max("order_day").alias("last_order_date"),
        )
    )
    measures = {"customers": lit(1), "sales": col("total_sales")}
    ranked = add_running_totals(
        customers, measures, [desc("total_sales"), "customer_id"]
    )
    share = f"try_divide(round(running_sales, {MONEY_DECIMALS}), round(overall_sales, {MONEY_DECIMALS}))"
    return ranked.selectExpr(
        *customers.columns,
        "running_customers AS sales_rank",
        f"{share} AS cumulative_share",
    )


def cohort_retention(lines: DataFrame) -> DataFrame:
    """Compute active customers, sales and retention by first-order month and months since that order."""
    monthly_activity = (
        lines.filter("customer_id IS NOT NULL")
        .groupBy("customer_id", trunc("order_day", "month").alias("month"))
        .agg(total("sales_value").alias("sales"))
        .withColumn(
            "first_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
    )
    months_later = month_number("month") - month_number("first_month")
    cohorts = monthly_activity.groupBy(
        month_key("first_month").alias("cohort_month"),
        months_later.alias("months_later"),
    ).agg(count("*").alias("n_customers"), F.sum("sales").alias("total_sales"))
    cohort_size = F.max("n_customers").over(Window.partitionBy("cohort_month"))
    return cohorts.withColumn("retention", col("n_customers") / cohort_size)


def _profile_periods_per_slice(lines: DataFrame) -> DataFrame:
    """Group consecutive lines with the same ``profile`` into validity periods, per customer and range slice."""
    profiles = lines.filter("customer_id IS NOT NULL").selectExpr(
        "customer_id",
        "order_ts",
        "line_no",
        "struct(segment, cust_city AS city, cust_country AS country) AS profile",
    )
    window_sql = "OVER (PARTITION BY customer_id, slice ORDER BY order_ts, line_no)"
    periods = (
        assign_range_slices(profiles, ["customer_id", "order_ts", "line_no"])
        .selectExpr("*", f"NOT profile <=> lag(profile) {window_sql} AS changed")
        .selectExpr("*", f"sum(int(changed)) {window_sql} AS spell")
        .groupBy("customer_id", "slice", "spell", "profile")
        .agg(F.min("order_ts").alias("valid_from"), count("*").alias("n_lines"))
    )
    return periods.selectExpr(
        "*",
        "lead(valid_from) OVER (PARTITION BY customer_id, slice ORDER BY spell) AS valid_to",
    )


def history(lines: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each customer's segment, city and country.

    Validity periods are computed per range slice, then merged where a profile spans a slice boundary.
    Reverting to earlier values creates a new version. The current version has a null ``valid_to``.
    """
    periods = checkpoint_dataframe(_profile_periods_per_slice(lines))
    slice_boundaries = periods.groupBy("customer_id", "slice").agg(
        F.max("spell").alias("n_spells"),
        F.min("valid_from").alias("opens"),
        min_by("profile", "spell").alias("first_profile"),
        max_by("profile", "spell").alias("last_profile"),
    )
    window_sql = "OVER (PARTITION BY customer_id ORDER BY slice)"
    slice_offsets = slice_boundaries.selectExpr(
        "*", f"int(first_profile <=> lag(last_profile) {window_sql}) AS runs_on"
    ).selectExpr(
        "customer_id",
        "slice",
        f"sum(n_spells - runs_on) {window_sql} - n_spells AS earlier_versions",
        f"lead(opens) {window_sql} AS next_opens",
    )
    versions = (
        periods.join(slice_offsets, ["customer_id", "slice"])
        .groupBy("customer_id", expr("earlier_versions + spell AS version"), "profile")
        .agg(
            F.min("valid_from").alias("valid_from"),
            expr("max_by(coalesce(valid_to, next_opens), slice) AS valid_to"),
            F.sum("n_lines").alias("n_lines"),
        )
    )
    return versions.select(
        "customer_id", "version", "profile.*", "valid_from", "valid_to", "n_lines"
    )


def reorder_gaps(lines: DataFrame) -> DataFrame:
    """Compute monthly reorder counts and average days to the next order, for late and on-time orders.

    The window is partitioned by customer and month to bound partition size. Only the last order of
    a month needs a second pass, which finds the first order in the customer's next active month.
    """
    orders = (
        lines.filter("customer_id IS NOT NULL")
        .groupBy("customer_id", "order_ts")
        .agg(bool_or("is_late").alias("was_late"))
        .withColumns(
            {"order_month": month_key("order_ts"), "at": unix_micros("order_ts")}
        )
    )
    monthly_gaps = (
        orders.selectExpr(
            "*",
            "lead(at) OVER (PARTITION BY customer_id, order_month ORDER BY at) - at AS gap",
        )
        .groupBy("customer_id", "order_month", "was_late")
        .agg(
            count("*").alias("n_orders"),
            count("gap").alias("n_gaps"),
            expr("coalesce(sum(gap), 0) AS gaps"),
            F.min("at").alias("opens"),
            expr("max(IF(gap IS NULL, at, NULL)) AS closes"),
        )
    )
    # A month has one row for late orders and one for the rest, so the next month is at most two rows ahead.
    window_sql = "OVER (PARTITION BY customer_id ORDER BY opens)"
    next_month_first_ts = f"IF(lead(order_month) {window_sql} = order_month, lead(opens, 2) {window_sql}, lead(opens) {window_sql})"
    n_reordered = "sum(n_gaps) + count(last_gap)"
    gap_days = f"sum((gaps + coalesce(last_gap, 0)) / {MICROSECONDS_PER_DAY})"
    return (
        monthly_gaps.selectExpr("*", f"{next_month_first_ts} - closes AS last_gap")
        .groupBy("order_month", "was_late")
        .agg(
            F.sum("n_orders").alias("n_orders"),
            expr(f"{n_reordered} AS n_reordered"),
            expr(f"try_divide({gap_days}, {n_reordered}) AS avg_gap_days"),
        )
    )
