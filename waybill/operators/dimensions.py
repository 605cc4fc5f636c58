"""Build dimensions from clean order lines, assigning surrogate keys 1, 2, ... in order of first occurrence.

Keys depend only on line order, never on storage layout or partitioning, so reruns produce the same keys
and later lines do not change existing ones. Strings are compared exactly, and comparisons are null-safe.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct

from waybill.functions.dates import calendar_fields
from waybill.model import DATE, DIM_DATE, EXPORT_ORDER, NAME_DIMENSIONS, Dimension
from waybill.operators.columns import rename_columns, union_with_label
from waybill.operators.joins import join_lookups, null_safe_join
from waybill.operators.numbering import MAX_SPAN, number_rows


def get_first_occurrences(
    lines: DataFrame,
    columns: Sequence[str],
    order: Sequence[str] = EXPORT_ORDER,
    aggregations: Sequence[Column] = (),
) -> DataFrame:
    """Group by ``columns``, returning any ``aggregations`` and the ``order`` columns of each group's earliest line."""
    grouped = lines.groupBy(*columns)
    if len(order) == 1:
        return grouped.agg(*aggregations, expr(f"min({order[0]}) AS {order[0]}"))
    return (
        grouped.agg(*aggregations, F.min(struct(*order)).alias("first"))
        .select("*", "first.*")
        .drop("first")
    )


def _to_dimension_table(members: DataFrame, dimension: Dimension) -> DataFrame:
    table = rename_columns(
        members.select(*dimension.attributes, dimension.key), dimension.attributes
    )
    return (
        table.withColumns(calendar_fields("date_time")).select(*DIM_DATE.columns)
        if dimension is DATE
        else table
    )


def _to_line_columns(table: DataFrame, dimension: Dimension) -> DataFrame:
    return table.selectExpr(
        *(
            f"{dim_column} AS {line_column}"
            for line_column, dim_column in dimension.attributes.items()
        ),
        dimension.key,
    )


def build_dimension(
    lines: DataFrame,
    dimension: Dimension,
    order: Sequence[str] = EXPORT_ORDER,
    span: int = MAX_SPAN,
) -> DataFrame:
    """Build the full dimension table from ``lines``. ``span`` is the range of their positions; see ``number_rows``."""
    members = get_first_occurrences(lines, list(dimension.attributes), order)
    return _to_dimension_table(
        number_rows(members, order, dimension.key, span=span), dimension
    )


def get_existing_members(
    lines: DataFrame, dimension: Dimension, existing: DataFrame
) -> DataFrame:
    """Return the existing dimension rows that ``lines`` references. A small batch avoids shuffling the dimension."""
    natural_keys = rename_columns(
        lines.select(*dimension.attributes).distinct(), dimension.attributes
    )
    return null_safe_join(existing, natural_keys, natural_keys.columns, "left_semi")


def build_new_members(
    lines: DataFrame,
    dimension: Dimension,
    existing: DataFrame,
    order: Sequence[str],
    last_key: int,
) -> DataFrame:
    """Build the dimension rows to append for members not in ``existing``, with keys starting after ``last_key``."""
    columns = list(dimension.attributes)
    new_members = null_safe_join(
        get_first_occurrences(lines, columns, order),
        _to_line_columns(existing, dimension),
        columns,
        "left_anti",
    )
    numbered = number_rows(new_members, order, "place")
    return _to_dimension_table(
        numbered.withColumn(dimension.key, last_key + col("place")), dimension
    )


def build_key_lookups(
    tables: Mapping[Dimension, DataFrame],
) -> list[tuple[DataFrame, list[str]]]:
    """Return a (lookup table, join keys) pair for each dimension, using the order line column names."""
    return [
        (_to_line_columns(table, dim), list(dim.attributes))
        for dim, table in tables.items()
    ]


def join_dimension_keys(
    lines: DataFrame, tables: Mapping[Dimension, DataFrame]
) -> DataFrame:
    """Add each dimension's surrogate key to the lines. Joining on all attributes keeps exactly one row per line."""
    return join_lookups(lines, build_key_lookups(tables))


def join_lookup_keys(
    lines: DataFrame, lookups: Mapping[Dimension, DataFrame]
) -> DataFrame:
    """Add ids from maintained lookup tables. Duplicate names use their smallest id, and unmatched names get null."""
    deduplicated = {
        dimension: table.groupBy(*dimension.attributes.values()).agg(
            F.min(dimension.key).alias(dimension.key)
        )
        for dimension, table in lookups.items()
    }
    return join_dimension_keys(lines, deduplicated)


def union_name_dimensions(tables: Mapping[Dimension, DataFrame]) -> DataFrame:
    """Union name dimensions into one DataFrame of ``table_name``, ``member_id`` and ``member_name``."""
    return union_with_label(
        {
            dimension.name: table.select(
                dimension.key, *dimension.attributes.values()
            ).toDF("member_id", "member_name")
            for dimension, table in tables.items()
        }
    )


def _get_first_name_occurrences(lines: DataFrame, order: Sequence[str]) -> DataFrame:
    stack_args = ", ".join(
        f"'{dim.name}', {column}"
        for dim in NAME_DIMENSIONS
        for column in dim.attributes
    )
    names = lines.selectExpr(
        *order,
        f"stack({len(NAME_DIMENSIONS)}, {stack_args}) AS (table_name, member_name)",
    )
    return get_first_occurrences(names, ["table_name", "member_name"], order)


def build_name_dimensions(
    lines: DataFrame, order: Sequence[str] = EXPORT_ORDER
) -> DataFrame:
    """Build the mode, region and category dimensions in one pass, in the schema of ``union_name_dimensions``."""
    numbered = number_rows(
        _get_first_name_occurrences(lines, order),
        order,
        "member_id",
        per=["table_name"],
    )
    return numbered.select("table_name", "member_id", "member_name")


def build_new_lookup_rows(
    lines: DataFrame, existing: DataFrame, order: Sequence[str] = EXPORT_ORDER
) -> DataFrame:
    """Build rows for names missing from the unioned lookups, with ids starting after each lookup's maximum."""
    names = _get_first_name_occurrences(lines, order).filter("member_name IS NOT NULL")
    new_names = names.join(existing, ["table_name", "member_name"], "left_anti")
    max_ids = existing.groupBy("table_name").agg(F.max("member_id").alias("highest"))
    numbered = number_rows(new_names, order, "place", per=["table_name"]).join(
        max_ids, "table_name", "left"
    )
    return numbered.selectExpr(
        "table_name", "coalesce(highest, 0) + place AS member_id", "member_name"
    )
