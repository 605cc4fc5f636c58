"""Maintain the latest version of each order item and update monthly sales as corrections arrive."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count

from waybill.functions.measures import total
from waybill.model import DELIVERY_ORDER, TIMESTAMP_FORMATS_KEY
from waybill.operators.cleaning import clean_lines, stage_lines
from waybill.operators.joins import unseen
from waybill.operators.merging import (
    AffectedPartitions,
    id_range,
    overwrite_by_id_range,
    find_affected_arrival_partitions,
    find_affected_id_partitions,
)
from waybill.operators.versions import (
    ITEM_KEY,
    get_item_versions,
    get_latest_versions,
    unusable_lines,
)
from waybill.plans.staging import get_stored_timestamp_formats
from waybill.sources.store import Transaction, TableStore

CURRENT_LINES = "current_lines"
QUARANTINED_LINES = "set_aside_lines"
MONTHLY_SALES = "monthly_sales"
SALES_BY_RANGE = "monthly_sales_by_id_range"


def initialize_current_lines(
    raw_df: DataFrame, store: TableStore, formats: Sequence[str] | None = None
) -> None:
    """Rebuild ``current_lines`` from each item's last clean line in the export.

    Drops the quarantine and monthly sales tables, and stores the timestamp formats for later merges.
    """
    with store.draft() as txn:
        txn.note(TIMESTAMP_FORMATS_KEY, formats or get_stored_timestamp_formats(txn))
        clean_df = clean_lines(
            raw_df, get_stored_timestamp_formats(txn), keep=[ITEM_KEY]
        )
        items_df = get_latest_versions(get_item_versions(clean_df)).selectExpr(
            "*", "true AS in_export"
        )
        for table in (QUARANTINED_LINES, MONTHLY_SALES, SALES_BY_RANGE):
            txn.drop(table)
        overwrite_by_id_range(
            txn, CURRENT_LINES, items_df, ITEM_KEY, at_most=raw_df.count()
        )


def _aggregate_sales_by_range(txn: Transaction, items_df: DataFrame) -> DataFrame:
    grouped = items_df.groupBy(
        id_range(txn, CURRENT_LINES, ITEM_KEY).alias("id_range"), "order_month"
    )
    return grouped.agg(
        count("*").alias("n_items"), total("sales_value").alias("total_sales")
    )


def _aggregate_monthly_sales(range_sales_df: DataFrame) -> DataFrame:
    return range_sales_df.groupBy("order_month").agg(
        *(F.sum(name).alias(name) for name in ("n_items", "total_sales"))
    )


def initialize_monthly_sales(store: TableStore) -> None:
    """Write item counts and sales totals for the current lines, partitioned by month. Later merges update them."""
    with store.draft() as txn:
        txn.replace(
            {SALES_BY_RANGE: _aggregate_sales_by_range(txn, txn.read(CURRENT_LINES))}
        )
        txn.replace_parts(
            MONTHLY_SALES,
            _aggregate_monthly_sales(txn.read(SALES_BY_RANGE)),
            col("order_month"),
        )


def _restate_months(
    txn: Transaction, before_df: DataFrame, parts: AffectedPartitions
) -> list[str]:
    """Recompute sales for the old and new months of every changed item, and return those months.

    Monthly totals are rolled up from subtotals per ID range, so only items in the rewritten ranges are read.
    The list collected to the driver is bounded by the number of calendar months.
    """
    after_df = parts.read()
    unaffected_sales_df = txn.read(SALES_BY_RANGE).filter(
        ~parts.covers(col("id_range"))
    )
    txn.replace(
        {
            SALES_BY_RANGE: unaffected_sales_df.unionByName(
                _aggregate_sales_by_range(txn, after_df)
            )
        }
    )
    version_expr = "struct(received_at, source_line_no) AS version"
    new_df = (
        after_df.filter("received_at IS NOT NULL")
        .selectExpr(ITEM_KEY, "order_month", version_expr)
        .alias("new")
    )
    old_df = before_df.selectExpr(ITEM_KEY, "order_month", version_expr).alias("old")
    changed_df = new_df.join(old_df, ITEM_KEY, "left").filter(
        "NOT new.version <=> old.version"
    )
    months_df = (
        changed_df.selectExpr(
            "explode(array(new.order_month, old.order_month)) AS month"
        )
        .dropna()
        .distinct()
    )
    months = sorted(row.month for row in months_df.collect())
    if months:
        restated_df = _aggregate_monthly_sales(
            txn.read(SALES_BY_RANGE).filter(col("order_month").isin(months))
        )
        txn.replace_parts(MONTHLY_SALES, restated_df, col("order_month"), months)
    return months


def quarantine_lines(txn: Transaction, invalid_df: DataFrame) -> None:
    """Append invalid delivered lines to ``set_aside_lines``, skipping any already quarantined."""
    parts = find_affected_arrival_partitions(txn, QUARANTINED_LINES, invalid_df)
    parts.add(unseen(invalid_df, parts.read(), DELIVERY_ORDER))


def merge_deliveries(deliveries: DataFrame, store: TableStore) -> list[str]:
    """Upsert raw delivered lines into ``current_lines`` and return the months whose stored sales were restated.

    The latest version is kept regardless of merge order, so replaying a delivery is idempotent.
    Lines without an item ID or valid dates are quarantined in ``set_aside_lines``.
    """
    with store.draft() as txn:
        staged_df = txn.keep(
            stage_lines(deliveries, get_stored_timestamp_formats(txn), keep=[ITEM_KEY])
        )
        quarantine_lines(txn, unusable_lines(staged_df))
        updates_df = get_item_versions(staged_df).selectExpr("*", "false AS in_export")
        parts = find_affected_id_partitions(txn, CURRENT_LINES, updates_df, ITEM_KEY)
        before_df = parts.read()
        parts.rewrite(
            get_latest_versions(
                before_df.unionByName(updates_df),
                bool_or("in_export").alias("in_export"),
            )
        )
        return _restate_months(txn, before_df, parts) if MONTHLY_SALES in txn else []


def with_change_type(current_lines_df: DataFrame) -> DataFrame:
    """Add a ``change`` column marking each item as ``kept``, ``updated`` or ``inserted`` by the merged deliveries."""
    change_expr = "CASE WHEN received_at IS NULL THEN 'kept' WHEN in_export THEN 'updated' ELSE 'inserted' END"
    return current_lines_df.selectExpr("*", f"{change_expr} AS change")
