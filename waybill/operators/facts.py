"""Build fact rows from keyed order lines, and transform facts from load files and stored tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from waybill.functions.parsing import parse_date
from waybill.model import (
    CATEGORY,
    EXPORT_ORDER,
    FACT_TABLES,
    FOREIGN_KEYS,
    Dimension,
    Metric,
)
from waybill.operators.columns import union_all
from waybill.operators.dimensions import join_dimension_keys, build_key_lookups
from waybill.operators.joins import join_lookup, join_lookups_separately
from waybill.operators.numbering import MAX_SPAN, number_rows


def build_keyed_lines(
    lines: DataFrame,
    dimensions: Mapping[Dimension, DataFrame],
    order: Sequence[str] = EXPORT_ORDER,
    span: int = MAX_SPAN,
) -> DataFrame:
    """Return one narrow row per clean line, with a 1-based ``fact_id``, dimension keys and measures."""
    keys = [dimension.key for dimension in dimensions]
    measures = [table.measure for table in FACT_TABLES]
    columns = [*order, *keys, "customer_id", "product_id", *measures, "is_late"]
    if len(order) > 1:
        keyed, separate_lookups = join_dimension_keys(lines, dimensions), []
    else:
        keyed, separate_lookups = join_lookups_separately(
            lines, build_key_lookups(dimensions), *order
        )
    keyed = keyed.select(*(column for column in columns if column in keyed.columns))
    return number_rows(
        keyed, order, "fact_id", counted=lines, beside=separate_lookups, span=span
    ).select(*columns, "fact_id")


def star_facts(keyed: DataFrame) -> dict[str, DataFrame]:
    """Build the three star schema fact tables. Each keeps every line, even if its measure is null."""
    return {
        table.name: keyed.selectExpr(
            f"fact_id AS {table.key}",
            "date_id",
            "customer_id",
            "product_id",
            *(name for name in (table.measure, "is_late") if name in table.columns),
            "customer_key",
            "product_key",
        )
        for table in FACT_TABLES
    }


def warehouse_facts(keyed: DataFrame) -> dict[str, DataFrame]:
    """Build the three warehouse fact tables. Each excludes lines where its measure is null."""
    facts = {}
    for table in FACT_TABLES:
        source_columns = {table.key: "fact_id", "category_id": CATEGORY.key}
        columns = (
            f"{source_columns.get(name, name)} AS {name}" for name in table.columns
        )
        facts[table.name] = keyed.filter(f"{table.measure} IS NOT NULL").selectExpr(
            *columns
        )
    return facts


def union_facts(tables: Mapping[Metric, DataFrame]) -> DataFrame:
    """Union fact tables into a common schema: ``metric``, ``fact_id``, the four foreign keys and ``value``.

    This lets a single aggregation or join cover all metrics.
    """
    return union_all(
        df.selectExpr(
            f"'{metric.name}' AS metric",
            f"{metric.table.key} AS fact_id",
            *(
                name if name in metric.table.columns else f"bigint(NULL) AS {name}"
                for name in FOREIGN_KEYS
            ),
            f"{metric.table.measure} AS value",
        )
        for metric, df in tables.items()
    )


@cache
def _parsed_date() -> Column:
    return parse_date(col("full_date"))


def get_valid_dates(raw_dates: DataFrame) -> DataFrame:
    """Return ``date_id`` and ``full_date`` for a date file's valid rows, deduplicated by id."""
    dates = (
        raw_dates.filter("date_id IS NOT NULL")
        .groupBy("date_id")
        .agg(F.min(_parsed_date()).alias("full_date"))
    )
    return dates.filter("full_date IS NOT NULL")


def filter_complete_facts(facts: DataFrame) -> DataFrame:
    """Keep the unioned facts with a non-null ``value`` and ``date_id``."""
    return facts.filter("value IS NOT NULL AND date_id IS NOT NULL")


def join_fact_dates(facts: DataFrame, dates: DataFrame) -> DataFrame:
    """Add ``full_date`` to the unioned facts, dropping rows with a null value or no matching date."""
    return join_lookup(
        filter_complete_facts(facts), dates.select("date_id", "full_date"), ["date_id"]
    ).filter("full_date IS NOT NULL")


def pivot_facts(facts: DataFrame, **columns: tuple[Metric, str]) -> DataFrame:
    """Pivot to one row per ``fact_id``, taking each requested column from its metric's fact, or null if absent.

    A single aggregation both joins the metrics and deduplicates any number of redelivered rows.
    """
    aggregations = [
        F.max(when(col("metric") == metric.name, col(column))).alias(name)
        for name, (metric, column) in columns.items()
    ]
    return facts.groupBy("fact_id").agg(*aggregations)
