"""Steps that parse and clean raw order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from waybill.datasets import read_clean_lines
from waybill.functions import dates
from waybill.functions.parsing import parse_date
from waybill.model import CUSTOMER, PRODUCT
from waybill.operators import columns
from waybill.operators.cleaning import (
    NUMERIC_COLUMN_MAP,
    TIMESTAMP_COLUMN_MAP,
    stage_lines,
    drop_excluded_columns,
)
from waybill.sources.feeds import read_validated_feed, read_feed


def drop_unused_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Drop the eleven PII and unused columns from the raw order lines."""
    return drop_excluded_columns(read_validated_feed(spark, folder, "order_lines"))


def extract_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Return all order lines in the staging schema without writing them."""
    return stage_lines(read_validated_feed(spark, folder, "order_lines"))


def parse_timestamp_lenient(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each line's order and shipping timestamps, returning null for invalid values."""
    return extract_clean(spark, folder).select(
        "line_no", *TIMESTAMP_COLUMN_MAP.values()
    )


def parse_number_lenient(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each line's day counts and amounts, returning null for invalid values."""
    return extract_clean(spark, folder).select("line_no", *NUMERIC_COLUMN_MAP.values())


def derive_shipping_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Return each line's actual and scheduled shipping days and their difference, the shipping delay."""
    return extract_clean(spark, folder).select(
        "line_no", "days_real", "days_scheduled", "shipping_delay"
    )


def flag_late(spark: SparkSession, folder: str) -> DataFrame:
    """Return each line's shipping delay and late flag."""
    return extract_clean(spark, folder).select("line_no", "shipping_delay", "is_late")


def order_month(spark: SparkSession, folder: str) -> DataFrame:
    """Return each line's order month, or null if it has no valid order timestamp."""
    return extract_clean(spark, folder).select("line_no", "order_ts", "order_month")


def filter_valid_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Return the staged lines with valid dates, which feed the fact tables."""
    return read_clean_lines(spark, folder).drop("order_day")


def truncate_to_date(spark: SparkSession, folder: str) -> DataFrame:
    """Truncate each clean line's order timestamp to a date."""
    return read_clean_lines(spark, folder).select("line_no", "order_ts", "order_day")


def date_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Derive the date dimension's calendar fields for each clean line."""
    lines_df = read_clean_lines(spark, folder).select("line_no", "order_ts")
    return lines_df.withColumns(dates.calendar_fields("order_ts"))


def month_label(spark: SparkSession, folder: str) -> DataFrame:
    """Return the chart's month label for each clean line's order date."""
    return read_clean_lines(spark, folder).select(
        "line_no", "order_day", dates.month_label("order_day").alias("label")
    )


def project_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Select the product dimension attributes from each clean line."""
    return read_clean_lines(spark, folder).select("line_no", *PRODUCT.attributes)


def rename_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Return each clean line's customer attributes, renamed to their star schema column names."""
    attributes_df = read_clean_lines(spark, folder).select(
        "line_no", *CUSTOMER.attributes
    )
    return columns.rename_columns(attributes_df, CUSTOMER.attributes)


def parse_date_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Return each date file row with its parsed date, which is null if the loader rejects the value."""
    return read_feed(spark, folder, "date_file").withColumn(
        "parsed_date", parse_date(col("full_date"))
    )
