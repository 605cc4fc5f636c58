"""Report queries, each run against a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from waybill.datasets import open_warehouse, read_clean_lines
from waybill.model import DELAY, PROFIT, REGION, SALES, SHIPPING_MODE
from waybill.reports import (
    baskets,
    customers,
    dashboard,
    delivery,
    labels,
    products,
    sales,
    sampling,
    sketches,
)
from waybill.sources.store import open_store


def dashboard_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return total sales and profit, mean delay, shipment count and the three forecast totals in one row."""
    return dashboard.summary(open_warehouse(spark, folder).daily_series())


def daily_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Return sales, profit, mean delay and shipment count for each day with facts, ordered by date."""
    return dashboard.daily_metrics(open_warehouse(spark, folder).daily_series())


def forecast_payload(spark: SparkSession, folder: str) -> DataFrame:
    """Return each metric's history and forecast as label and value arrays for charting."""
    return dashboard.build_chart_payloads(open_warehouse(spark, folder).daily_series())


def actual_vs_predicted(spark: SparkSession, folder: str) -> DataFrame:
    """Return each metric's chart points: daily actual and fitted values, plus the forecast."""
    return dashboard.build_chart_points(open_warehouse(spark, folder).daily_series())


def labelled_months_vs_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Compare actuals with the fitted trend for the months used as forecast labels."""
    return dashboard.compare_monthly_actual_to_fitted(
        open_warehouse(spark, folder).daily_series()
    )


def display_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Return the display label for every lookup row, date and fact."""
    warehouse = open_warehouse(spark, folder)
    return labels.build_row_labels(
        warehouse.lookups(), warehouse.dates(), warehouse.loaded_facts()
    )


def monthly_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Return the count and total sales of cleaned lines per order month."""
    return sales.monthly_sales(read_clean_lines(spark, folder))


def sales_profit_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate sales and profit by year, shipping mode, region and category, with all subtotals."""
    return sales.sales_profit_cube(
        open_warehouse(spark, folder).loaded_facts([SALES, PROFIT])
    )


def geography_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up sales, profit, customer count and late rate from state level to the grand total."""
    return sales.geography_rollup(read_clean_lines(spark, folder))


def category_monthly_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each category's monthly sales month over month and year over year."""
    return sales.category_monthly_growth(read_clean_lines(spark, folder))


def rolling_region_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Compute rolling 28-day sales, mean delay and active customers per region and calendar day."""
    return sales.rolling_region_kpis(read_clean_lines(spark, folder))


def top_products_per_category(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten best-selling products per category and year."""
    return products.top_products(read_clean_lines(spark, folder))


def product_price_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each product's price changes and how long the previous price was in effect."""
    return products.price_changes(read_clean_lines(spark, folder))


def product_planning_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Classify products by sales share (ABC) and sales variability (XYZ)."""
    return products.classify_abc_xyz(read_clean_lines(spark, folder))


def products_ordered_together(spark: SparkSession, folder: str) -> DataFrame:
    """Return product pairs that occur in at least two orders, with their lift."""
    return baskets.find_co_purchased_products(read_clean_lines(spark, folder))


def open_shipment_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Return the daily unshipped backlog per shipping mode and region, with its value, overdue count and maximum age."""
    return delivery.open_backlog(read_clean_lines(spark, folder))


def late_rate_by_mode_region(spark: SparkSession, folder: str) -> DataFrame:
    """Return the monthly delivery scorecard per shipping mode and region."""
    warehouse = open_warehouse(spark, folder)
    shipments = warehouse.loaded_facts([DELAY])
    lookups = warehouse.lookups()
    return delivery.delivery_scorecard(
        shipments, lookups[SHIPPING_MODE], lookups[REGION]
    )


def profit_by_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate sales and profit by shipping mode and delay."""
    return delivery.profit_by_delay(open_warehouse(spark, folder).dated_facts())


def customer_sales_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rank customers by sales, with the cumulative share to show revenue concentration."""
    return customers.sales_ranking(read_clean_lines(spark, folder))


def customer_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build an SCD Type 2 history of each customer's segment, city and country for point-in-time reporting."""
    return customers.history(read_clean_lines(spark, folder))


def customer_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by first-order month."""
    return customers.cohort_retention(read_clean_lines(spark, folder))


def reorder_after_late_shipment(spark: SparkSession, folder: str) -> DataFrame:
    """Compare monthly reorder counts and time to reorder after late and on-time shipments."""
    return customers.reorder_gaps(read_clean_lines(spark, folder))


def approx_active_customers(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Store a customer sketch per month and region, and estimate all subtotals from the stored sketches."""
    store = open_store(spark, output)
    store.replace(
        {
            "customer_sketches": sketches.customer_sketches(
                read_clean_lines(spark, folder)
            )
        }
    )
    return sketches.estimate_active_customers(store.read("customer_sketches"))


def approx_measure_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate percentiles of line sales, profit and delay per shipping mode."""
    return sketches.estimate_measure_quantiles(read_clean_lines(spark, folder))


def approx_heavy_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find heavy hitters: customers and products that each account for at least 1% of order lines."""
    return sketches.find_heavy_hitters(read_clean_lines(spark, folder))


def sampled_kpi_preview(
    spark: SparkSession, folder: str, output: str | None = None, seed: int = 0
) -> DataFrame:
    """Store a weighted sample of lines stratified by region, and estimate sales and late rate from it."""
    store = open_store(spark, output)
    store.replace(
        {
            "sampled_lines": sampling.sample_by_region(
                read_clean_lines(spark, folder), seed
            )
        }
    )
    return sampling.estimate_kpis_from_sample(store.read("sampled_lines"))
