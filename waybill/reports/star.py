"""Reports that query the stored star schema by joining on surrogate keys."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from waybill.functions.measures import total
from waybill.model import CUSTOMER, DATE, FACT_SALES, FACT_TABLES, PRODUCT, Dimension
from waybill.operators.joins import join_lookup, join_lookups_separately
from waybill.sources.store import Snapshot


def sales_by_attributes(
    star: Snapshot, date_column: str, customer_column: str, product_column: str
) -> DataFrame:
    """Aggregate line counts and sales by one column each of the date, customer and product dimensions.

    Facts are re-aggregated after each join to reduce the input to the next one.
    """
    facts = star.read(FACT_SALES.name)
    attributes = {DATE: date_column, CUSTOMER: customer_column, PRODUCT: product_column}
    group_columns = [dimension.key for dimension in attributes]
    sales_df = facts.select(
        *group_columns, lit(1).alias("n_lines"), col("sales_value").alias("total_sales")
    )
    for index, (dimension, column) in enumerate(attributes.items()):
        dimension_df = star.read(dimension.name).select(dimension.key, column)
        group_columns[index] = column
        sales_df = (
            join_lookup(sales_df, dimension_df, [dimension.key], keys_from=facts)
            .groupBy(*group_columns)
            .agg(
                F.sum("n_lines").alias("n_lines"),
                total("total_sales").alias("total_sales"),
            )
        )
    return sales_df


def pivot_star_facts(star: Snapshot, fact_ids: DataFrame | None = None) -> DataFrame:
    """Join the three fact tables into one row per line, optionally only where ``fact_id`` is in ``fact_ids``."""
    sales, profit, shipping = (
        star.read(table.name).withColumnRenamed(table.key, "fact_id")
        for table in FACT_TABLES
    )
    filtered_sales = sales if fact_ids is None else fact_ids.join(sales, "fact_id")
    with_profit = filtered_sales.join(
        profit.select("fact_id", "profit_value"), "fact_id"
    )
    return with_profit.join(
        shipping.select("fact_id", "shipping_delay", "is_late"), "fact_id"
    )


def join_dimension_attributes(
    star: Snapshot, attributes: Mapping[Dimension, Sequence[str]]
) -> DataFrame:
    """Enrich ``pivot_star_facts`` with the given dimension attributes, joined on the facts' foreign keys.

    A large dimension is joined to just the fact ids and keys, and the result is joined back on ``fact_id``.
    """
    lookups = [
        (star.read(dim.name).select(dim.key, *columns), [dim.key])
        for dim, columns in attributes.items()
    ]
    keys = star.read(FACT_SALES.name).withColumnRenamed(FACT_SALES.key, "fact_id")
    facts, attribute_dfs = join_lookups_separately(
        pivot_star_facts(star), lookups, "fact_id", keys_from=keys
    )
    for attribute_df in attribute_dfs:
        facts = facts.join(attribute_df, "fact_id")
    return facts
