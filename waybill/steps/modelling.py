"""Steps that build dimensions, surrogate keys and fact tables from clean order lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from waybill.datasets import open_warehouse, read_clean_lines
from waybill.model import (
    CATEGORY,
    CUSTOMER,
    DATE,
    EXPORT_ORDER,
    FACT_PROFIT,
    FACT_SALES,
    FACT_SHIPPING,
    NAME_DIMENSIONS,
    PRODUCT,
    REGION,
    SHIPPING_MODE,
    Dimension,
)
from waybill.operators.dimensions import (
    join_dimension_keys,
    build_dimension,
    get_first_occurrences,
)
from waybill.operators.facts import build_keyed_lines, star_facts, warehouse_facts
from waybill.operators.numbering import number_rows
from waybill.plans.star import FACT_DIMENSIONS
from waybill.plans.warehouse import WAREHOUSE_DIMENSIONS
from waybill.session import run_in_parallel
from waybill.sources.scratch import materialize_to_parquet


def _build_lines_and_dimensions(
    spark: SparkSession, folder: str, dimensions: Sequence[Dimension]
) -> tuple[DataFrame, dict[Dimension, DataFrame]]:
    """Return the clean lines and their dimensions. Multiple dimensions share materialized lines to avoid reparsing."""
    lines_df = read_clean_lines(spark, folder)
    if len(dimensions) > 1:
        lines_df = materialize_to_parquet(lines_df)
    dimension_dfs = run_in_parallel(
        spark,
        lambda dimension: materialize_to_parquet(build_dimension(lines_df, dimension)),
        dimensions,
    )
    return lines_df, dict(zip(dimensions, dimension_dfs))


def _get_line_keys(
    spark: SparkSession, folder: str, *dimensions: Dimension
) -> DataFrame:
    keyed_df = join_dimension_keys(
        *_build_lines_and_dimensions(spark, folder, dimensions)
    )
    output_columns = [
        name
        for dimension in dimensions
        for name in (*dimension.attributes, dimension.key)
    ]
    return keyed_df.select("line_no", *output_columns)


def _build_star_facts(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return star_facts(
        build_keyed_lines(*_build_lines_and_dimensions(spark, folder, FACT_DIMENSIONS))
    )


def _build_warehouse_facts(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return warehouse_facts(
        build_keyed_lines(
            *_build_lines_and_dimensions(spark, folder, WAREHOUSE_DIMENSIONS)
        )
    )


def distinct_first_seen(spark: SparkSession, folder: str) -> DataFrame:
    """Return each distinct customer dimension member with the line where it first occurs."""
    return get_first_occurrences(
        read_clean_lines(spark, folder), list(CUSTOMER.attributes)
    )


def dimension_surrogate_key(spark: SparkSession, folder: str) -> DataFrame:
    """Assign surrogate keys to customer dimension members in order of first occurrence."""
    return number_rows(distinct_first_seen(spark, folder), EXPORT_ORDER, CUSTOMER.key)


def fact_row_id(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each clean line the fact id shared by all three fact tables."""
    return number_rows(
        read_clean_lines(spark, folder).select("line_no"), EXPORT_ORDER, "fact_id"
    )


def dim_shipping_mode(spark: SparkSession, folder: str) -> DataFrame:
    """Build the shipping mode dimension from the orders, assigning keys in order of first occurrence."""
    return build_dimension(read_clean_lines(spark, folder), SHIPPING_MODE)


def dim_order_region(spark: SparkSession, folder: str) -> DataFrame:
    """Build the region dimension from the orders, assigning keys in order of first occurrence."""
    return build_dimension(read_clean_lines(spark, folder), REGION)


def dim_category(spark: SparkSession, folder: str) -> DataFrame:
    """Build the category dimension from the orders, assigning keys in order of first occurrence."""
    return build_dimension(read_clean_lines(spark, folder), CATEGORY)


def join_date_key(spark: SparkSession, folder: str) -> DataFrame:
    """Look up each clean line's date key, joining on the full timestamp."""
    return _get_line_keys(spark, folder, DATE).selectExpr(
        "*", "to_date(order_ts) AS full_date"
    )


def join_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Look up each clean line's customer key, joining on all five attributes."""
    return _get_line_keys(spark, folder, CUSTOMER)


def join_product(spark: SparkSession, folder: str) -> DataFrame:
    """Look up each clean line's product key, joining on all four attributes."""
    return _get_line_keys(spark, folder, PRODUCT)


def join_warehouse_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Look up each clean line's shipping mode, region and category keys in dimensions built from the orders."""
    return _get_line_keys(spark, folder, *NAME_DIMENSIONS)


def join_fact_to_date(spark: SparkSession, folder: str) -> DataFrame:
    """Return each loaded fact with its date from the date dimension."""
    return (
        open_warehouse(spark, folder)
        .loaded_facts()
        .select("metric", "fact_id", "date_id", "full_date", "value")
    )


def fact_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Build the star schema's sales facts, keyed by date, customer and product."""
    return _build_star_facts(spark, folder)[FACT_SALES.name]


def fact_profit(spark: SparkSession, folder: str) -> DataFrame:
    """Build the star schema's profit facts, keyed by date, customer and product."""
    return _build_star_facts(spark, folder)[FACT_PROFIT.name]


def fact_shipping(spark: SparkSession, folder: str) -> DataFrame:
    """Build the star schema's shipping facts (delay and late flag), keyed by date, customer and product."""
    return _build_star_facts(spark, folder)[FACT_SHIPPING.name]


def warehouse_fact_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Build warehouse sales facts from the orders, keyed by date, shipping mode, region and category."""
    return _build_warehouse_facts(spark, folder)[FACT_SALES.name]


def warehouse_fact_profit(spark: SparkSession, folder: str) -> DataFrame:
    """Build warehouse profit facts from the orders, keyed by date, shipping mode, region and category."""
    return _build_warehouse_facts(spark, folder)[FACT_PROFIT.name]


def warehouse_fact_shipping(spark: SparkSession, folder: str) -> DataFrame:
    """Build warehouse shipping facts (delay and late flag) from the orders, keyed by date, shipping mode and region."""
    return _build_warehouse_facts(spark, folder)[FACT_SHIPPING.name]
