"""Sales and profit by month, geography and category."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    grouping_id,
    trunc,
    when,
    year,
)

from waybill.functions.dates import month_key, month_number
from waybill.functions.measures import total
from waybill.sources.scratch import checkpoint_dataframe

# Monthly sales below half a cent are too small to use as a ratio's denominator.
MIN_BASE_AMOUNT = 0.005


def monthly_sales(lines: DataFrame) -> DataFrame:
    """Return the line count and total sales per order month. Sales are null for months with no valid amounts."""
    return lines.groupBy("order_month").agg(
        count("*").alias("n_lines"), F.sum("sales_value").alias("total_sales")
    )


def sales_profit_cube(facts: DataFrame) -> DataFrame:
    """Build a cube of long-format facts over year, shipping mode, region and category.

    ``rolled_up`` is the grouping ID, with one bit set per rolled-up column to distinguish subtotals from
    null IDs. Facts are pre-aggregated to the finest grain before the cube expands each row sixteenfold.
    """
    dimension_cols = ["year", "shipping_mode_id", "order_region_id", "category_id"]
    pre_aggregated = (
        facts.withColumn("year", year("full_date"))
        .groupBy("metric", *dimension_cols)
        .agg(count("*").alias("n_facts"), F.sum("value").alias("amount"))
    )
    measures = {
        "sales_facts": "sum(IF(metric = 'sales', n_facts, 0))",
        "profit_facts": "sum(IF(metric = 'profit', n_facts, 0))",
        "total_sales": "sum(IF(metric = 'sales', amount, 0))",
        "total_profit": "sum(IF(metric = 'profit', amount, 0))",
    }
    cube = pre_aggregated.cube(*dimension_cols).agg(
        grouping_id().cast("int").alias("rolled_up"),
        *(expr(f"{sql} AS {name}") for name, sql in measures.items()),
    )
    return cube.select("rolled_up", *dimension_cols, *measures)


def geography_rollup(lines: DataFrame) -> DataFrame:
    """Roll up lines, exact customer counts, sales, profit and late rate at ``level`` 0 (total) to 3 (region, country, state)."""
    geo_aliases = {
        "order_region": "region",
        "cust_country": "country",
        "order_state": "state",
    }
    per_customer = (
        lines.withColumnsRenamed(geo_aliases)
        .groupBy(*geo_aliases.values(), "customer_id")
        .agg(
            count("*").alias("n_lines"),
            F.sum("sales_value").alias("sales"),
            F.sum("profit_value").alias("profit"),
            count("shipping_delay").alias("n_known"),
            count_if("is_late").alias("n_late"),
        )
    )
    rollup = per_customer.rollup(*geo_aliases.values()).agg(
        expr(f"{len(geo_aliases)} - bit_count(grouping_id()) AS level"),
        F.sum("n_lines").alias("n_lines"),
        count_distinct("customer_id").alias("n_customers"),
        total("sales").alias("total_sales"),
        total("profit").alias("total_profit"),
        expr("try_divide(sum(n_late), sum(n_known)) AS late_rate"),
    )
    return rollup.select("level", *(name for name in rollup.columns if name != "level"))


def category_monthly_growth(lines: DataFrame) -> DataFrame:
    """Return each category's monthly sales with those exactly one and twelve months earlier, and the year-to-date total."""
    monthly_totals = (
        lines.groupBy("category_name", trunc("order_day", "month").alias("month"))
        .agg(F.sum("sales_value").alias("total_sales"))
        .filter("total_sales IS NOT NULL")
        .withColumn("month_number", month_number("month"))
    )
    category_window = Window.partitionBy("category_name").orderBy("month_number")
    ytd_window = Window.partitionBy("category_name", year("month")).orderBy(
        "month_number"
    )
    sales = F.sum("total_sales")
    previous_year_sales = sales.over(category_window.rangeBetween(-12, -12))
    return monthly_totals.select(
        "category_name",
        month_key("month").alias("order_month"),
        "total_sales",
        sales.over(category_window.rangeBetween(-1, -1)).alias("previous_month_sales"),
        previous_year_sales.alias("previous_year_sales"),
        when(
            previous_year_sales >= MIN_BASE_AMOUNT,
            col("total_sales") / previous_year_sales,
        ).alias("yearly_ratio"),
        sales.over(ytd_window).alias("year_to_date"),
    )


def rolling_region_kpis(lines: DataFrame, days: int = 28) -> DataFrame:
    """Compute rolling line counts, sales, mean delay and exact active customers per region and calendar day.

    Each order date counts a customer as active until their next order date or until it leaves the window. This
    makes the distinct count additive, so only daily aggregates are exploded across windows, not individual lines.
    """
    customer_days = lines.groupBy("order_region", "customer_id", "order_day").agg(
        count("*").alias("n_lines"),
        F.sum("sales_value").alias("sales"),
        F.sum("shipping_delay").alias("delay"),
        count("shipping_delay").alias("n_known"),
    )
    next_order_date = "lead(order_day) OVER (PARTITION BY order_region, customer_id ORDER BY order_day)"
    active_days = f"IF(customer_id IS NULL, 0, least(datediff({next_order_date}, order_day), {days})) AS counts_for"
    active_counts_by_age = ", ".join(
        f"count_if(counts_for > {age})" for age in range(days)
    )
    sum_exprs = [
        expr(f"sum({name}) AS {name}")
        for name in ("n_lines", "sales", "delay", "n_known")
    ]
    daily_totals = checkpoint_dataframe(
        customer_days.selectExpr("*", active_days)
        .groupBy("order_region", "order_day")
        .agg(*sum_exprs, expr(f"array({active_counts_by_age}) AS customers_by_age"))
    )
    exploded = daily_totals.selectExpr(
        "*", "posexplode(customers_by_age) AS (age, customers)"
    )
    return (
        exploded.withColumn("full_date", expr("date_add(order_day, age)"))
        .filter(col("full_date") <= daily_totals.selectExpr("max(order_day)").scalar())
        .groupBy("order_region", "full_date")
        .agg(
            F.sum("n_lines").alias("n_lines"),
            total("sales").alias("total_sales"),
            expr("try_divide(sum(delay), sum(n_known)) AS avg_delay"),
            F.sum("customers").alias("n_customers"),
        )
    )
