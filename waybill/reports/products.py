"""Product reports: best sellers, price changes and ABC/XYZ classification."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    greatest,
    lit,
    sqrt,
    try_divide,
    when,
    year,
)

from waybill.functions.dates import month_number
from waybill.functions.measures import sum_money, total
from waybill.operators.numbering import add_running_totals
from waybill.sources.scratch import checkpoint_dataframe

# Exclusive upper bounds on cumulative sales share (ABC) and coefficient of variation (XYZ).
ABC_THRESHOLDS = {"A": 0.8, "B": 0.95}
XYZ_THRESHOLDS = {"X": 0.5, "Y": 1.0}


def top_products(lines: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the best-selling products per year and category, breaking ties by lowest product ID.

    Spark applies the ``top_n`` limit in each task before the ranking shuffle, so large categories do not cause skew.
    """
    products = (
        lines.filter("product_id IS NOT NULL AND sales_value IS NOT NULL")
        .groupBy(year("order_day").alias("year"), "category_name", "product_id")
        .agg(
            sum_money("sales_value").alias("total_sales"),
            total("profit_value").alias("total_profit"),
            count("*").alias("n_lines"),
        )
    )
    rank = "row_number() OVER (PARTITION BY year, category_name ORDER BY total_sales DESC, product_id) AS sales_rank"
    return products.selectExpr(
        "year", "category_name", rank, *products.columns[2:]
    ).filter(f"sales_rank <= {top_n}")


def price_changes(lines: DataFrame) -> DataFrame:
    """Find the dates on which a product's closing price differs from that of its previous order date.

    Lines are first aggregated to daily closing prices, so each product's window has at most one row per day.
    """
    closing_prices = (
        lines.filter("product_id IS NOT NULL AND price IS NOT NULL")
        .groupBy("product_id", col("order_day").alias("change_date"))
        .agg(expr("max_by(price, struct(order_ts, line_no)) AS new_price"))
    )
    window_sql = "OVER (PARTITION BY product_id ORDER BY change_date)"
    changes = closing_prices.selectExpr(
        "product_id",
        "change_date",
        f"lag(change_date) {window_sql} AS previous_date",
        f"lag(new_price) {window_sql} AS old_price",
        "new_price",
        f"min(change_date) {window_sql} AS first_date",
    ).filter("new_price != old_price")
    days_at_old_price = expr(
        f"datediff(change_date, coalesce(lag(change_date) {window_sql}, first_date))"
    )
    return changes.withColumn("days_held", days_at_old_price).drop("first_date")


def _classify_by_threshold(
    column: str, thresholds: dict[str, float], default: str
) -> Column:
    return coalesce(
        *(
            when(F.round(column, 9) < threshold, label)
            for label, threshold in thresholds.items()
        ),
        lit(default),
    )


def classify_abc_xyz(lines: DataFrame) -> DataFrame:
    """Assign each product an ABC class by sales share and an XYZ class by monthly sales variability.

    ``share_before`` is the cumulative sales share of higher-ranked products. ``variation`` is the
    coefficient of variation across all months in the data, with months without sales counted as 0.
    """
    monthly_totals = (
        lines.filter("product_id IS NOT NULL")
        .groupBy("product_id", month_number("order_day").alias("month"))
        .agg(total("sales_value").alias("sales"))
    )
    products = checkpoint_dataframe(
        monthly_totals.groupBy("product_id").agg(
            sum_money("sales").alias("total_sales"),
            F.sum(col("sales") ** 2).alias("squares"),
            F.min("month").alias("first_month"),
            F.max("month").alias("last_month"),
        )
    )
    n_months = products.selectExpr("max(last_month) - min(first_month) + 1").scalar()
    sales = col("total_sales")
    ranked = add_running_totals(
        products, {"sales": sales}, [sales.desc(), "product_id"]
    ).select(
        "product_id",
        "total_sales",
        try_divide(col("running_sales") - sales, "overall_sales").alias("share_before"),
        when(
            sales > 0, sqrt(greatest(n_months * col("squares") / sales**2 - 1, lit(0)))
        ).alias("variation"),
    )
    return ranked.select(
        "*",
        _classify_by_threshold("share_before", ABC_THRESHOLDS, "C").alias(
            "value_class"
        ),
        _classify_by_threshold("variation", XYZ_THRESHOLDS, "Z").alias(
            "steadiness_class"
        ),
    )
