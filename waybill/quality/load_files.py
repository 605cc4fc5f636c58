"""Validate raw load files against the warehouse constraints. Results use the source file and column names."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from waybill.model import DELAY, FACT_SALES, FOREIGN_KEYS, METRICS, PROFIT, SALES, Table
from waybill.operators.columns import union_with_label
from waybill.operators.facts import pivot_facts
from waybill.operators.integrity import (
    find_rule_violations,
    find_orphans,
    find_duplicate_keys,
)


def find_duplicate_ids(files: Mapping[Table, DataFrame]) -> DataFrame:
    """Return ids that occur more than once in a file, including exact duplicate rows."""
    return union_with_label(
        {
            table.file: find_duplicate_keys(df, table.file_name(table.key))
            for table, df in files.items()
        }
    )


def find_column_violations(files: Mapping[Table, DataFrame]) -> DataFrame:
    """Find values that are null or exceed the maximum length of their warehouse column."""
    return union_with_label(
        {
            table.file: find_rule_violations(
                df, table.file_name(table.key), table.max_lengths
            )
            for table, df in files.items()
        }
    )


def find_dangling_references(
    facts: DataFrame, dimensions: Mapping[Table, DataFrame]
) -> DataFrame:
    """Return the date, mode, region and category foreign keys in the unioned facts that match no dimension row."""
    dimension_keys = {
        column: dimensions[table].select(table.key)
        for column, table in FOREIGN_KEYS.items()
    }
    orphans = find_orphans(facts, ["metric AS table_name", "fact_id"], dimension_keys)
    orphans = orphans.replace(
        {metric.name: metric.table.file for metric in METRICS}, subset="table_name"
    )
    return orphans.replace(dict(FACT_SALES.file_names), subset="column_name")


def find_unmatched_facts(facts: DataFrame) -> DataFrame:
    """Return lines that are missing any of their three facts, or whose facts have mismatched date ids."""
    lines = pivot_facts(
        facts,
        sales_date_id=(SALES, "date_id"),
        profit_date_id=(PROFIT, "date_id"),
        shipping_date_id=(DELAY, "date_id"),
    )
    problem = """CASE
        WHEN sales_date_id IS NULL OR profit_date_id IS NULL OR shipping_date_id IS NULL THEN 'missing'
        WHEN sales_date_id != profit_date_id OR sales_date_id != shipping_date_id THEN 'date_mismatch'
    END"""
    return lines.selectExpr("*", f"{problem} AS problem").filter("problem IS NOT NULL")
