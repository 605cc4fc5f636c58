"""Data quality checks and reconciliations, each run against a data folder."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from waybill.datasets import open_warehouse, read_clean_lines
from waybill.model import DATED_TABLES, DIM_DATE, LOOKUP_TABLES, WAREHOUSE_TABLES, Table
from waybill.operators.cleaning import clean_lines, stage_lines
from waybill.operators.columns import union_all
from waybill.operators.versions import ITEM_KEY, get_item_versions
from waybill.quality import load_files, order_lines
from waybill.sources.exports import ParsedExport
from waybill.sources.feeds import read_feed
from waybill.sources.store import open_store


def _files(
    spark: SparkSession, folder: str, tables: Iterable[Table]
) -> dict[Table, DataFrame]:
    return {table: read_feed(spark, folder, table.file) for table in tables}


def check_unique_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate IDs in the date and fact files."""
    return load_files.find_duplicate_ids(_files(spark, folder, DATED_TABLES))


def check_column_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Find load file and lookup values that are missing or exceed the warehouse's length limits."""
    return load_files.find_column_violations(_files(spark, folder, WAREHOUSE_TABLES))


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find facts that reference a nonexistent date, shipping mode, region or category."""
    warehouse = open_warehouse(spark, folder)
    dimensions = {
        DIM_DATE: warehouse.dates(),
        **{table: warehouse.table(table) for table in LOOKUP_TABLES},
    }
    return load_files.find_dangling_references(warehouse.fact_rows(), dimensions)


def reconcile_fact_files(spark: SparkSession, folder: str) -> DataFrame:
    """Find order lines that are missing from one of the three fact tables or have mismatched dates across them."""
    return load_files.find_unmatched_facts(open_warehouse(spark, folder).dated_facts())


def reconcile_refresh_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile monthly line counts and sales across the export, the star schema and the warehouse."""
    return order_lines.reconcile_monthly_totals(
        stage_lines(read_feed(spark, folder, "order_lines"))
    )


def repeated_order_items(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate order items in the export and the amount by which they overstate sales."""
    return order_lines.find_duplicate_items(
        read_clean_lines(spark, folder, keep=[ITEM_KEY])
    )


def quarantine_bad_cells(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Quarantine rejected order lines and return every invalid value that needs fixing at the source."""
    raw_df = read_feed(spark, folder, "order_lines")
    open_store(spark, output).replace(
        {"quarantined_lines": order_lines.dropped_lines(raw_df)}
    )
    return order_lines.find_invalid_values(raw_df)


def check_shipping_days(spark: SparkSession, folder: str) -> DataFrame:
    """Find order lines whose reported shipping days are inconsistent with their order and shipping timestamps."""
    return order_lines.find_inconsistent_shipments(read_clean_lines(spark, folder))


def name_spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Find spelling variants that create separate dimension members, along with the canonical spelling."""
    return order_lines.find_spelling_variants(read_clean_lines(spark, folder))


def delivery_contents(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the new, corrected and resent records in each nightly batch."""
    feeds = (
        read_feed(spark, folder, name) for name in ("order_lines", "order_line_updates")
    )
    return order_lines.delivery_contents(
        union_all(
            get_item_versions(clean_lines(raw_df, keep=[ITEM_KEY])) for raw_df in feeds
        )
    )
