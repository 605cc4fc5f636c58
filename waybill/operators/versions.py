"""Order item versions: the original export line, followed by every delivered correction and resend."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from waybill.operators.cleaning import HAS_VALID_DATES

ITEM_KEY = "order_item_id"
VERSION_COLUMNS = (
    "source_line_no",
    "received_at",
    "order_ts",
    "order_month",
    "customer_id",
    "product_id",
    "sales_value",
    "profit_value",
    "shipping_delay",
    "is_late",
)

_IS_VALID_VERSION = f"{ITEM_KEY} IS NOT NULL AND {HAS_VALID_DATES}"


def get_item_versions(staged_df: DataFrame) -> DataFrame:
    """Return the staged lines with an item id and valid dates. Export lines have a null ``received_at``."""
    received_at = (
        "received_at" if "received_at" in staged_df.columns else "timestamp(NULL)"
    )
    source_exprs = {"source_line_no": "line_no", "received_at": received_at}
    return staged_df.filter(_IS_VALID_VERSION).selectExpr(
        ITEM_KEY,
        *(f"{source_exprs.get(name, name)} AS {name}" for name in VERSION_COLUMNS),
    )


def unusable_lines(staged_df: DataFrame) -> DataFrame:
    """Return the staged lines that ``get_item_versions`` excludes, with the rejection ``reason``."""
    reason = f"IF({ITEM_KEY} IS NULL, 'missing_item_id', 'invalid_dates') AS reason"
    return staged_df.filter(f"NOT ({_IS_VALID_VERSION})").selectExpr("*", reason)


def get_latest_versions(versions_df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return each item's latest record by arrival time and line number, plus ``extra_aggs`` over all its versions.

    Partial aggregation runs before the shuffle, so even an item resent a billion times causes no skew.
    """
    latest = expr(
        f"max_by(struct({', '.join(VERSION_COLUMNS)}), struct(received_at, source_line_no)) AS latest"
    )
    items_df = versions_df.groupBy(ITEM_KEY).agg(latest, *extra_aggs)
    return items_df.select(ITEM_KEY, "latest.*", *items_df.columns[2:])
