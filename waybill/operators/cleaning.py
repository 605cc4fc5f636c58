"""Clean raw order lines: drop PII columns, parse values, and derive the shipping delay and order month."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, to_date

from waybill.functions.dates import month_key
from waybill.functions.measures import is_late, shipping_delay
from waybill.functions.parsing import TIMESTAMP_FORMATS, as_number, parse_timestamp
from waybill.model import DROPPED_COLUMNS, EXPORT_HEADERS
from waybill.operators.columns import drop_columns, rename_columns, require_columns
from waybill.sources.feeds import NUMERIC_COLUMN_TYPES

# Map raw string columns to their names after parsing.
TIMESTAMP_COLUMN_MAP = {"order_date": "order_ts", "shipping_date": "shipping_ts"}
NUMERIC_COLUMN_MAP = {
    "days_real": "days_real",
    "days_scheduled": "days_scheduled",
    "sales_amount": "sales_value",
    "order_profit": "profit_value",
}
PARSED_COLUMN_MAP = TIMESTAMP_COLUMN_MAP | NUMERIC_COLUMN_MAP

HAS_VALID_DATES = "order_ts IS NOT NULL AND shipping_ts IS NOT NULL"


@cache
def _parse_column(cell: str, stored_type: str, formats: tuple[str, ...]) -> Column:
    """Build the expression that parses a timestamp or numeric column. Cached because nearly every job needs it."""
    if cell in TIMESTAMP_COLUMN_MAP:
        return (
            parse_timestamp(col(cell), formats)
            if stored_type == "string"
            else col(cell).cast("timestamp")
        )
    return as_number(col(cell), stored_type, NUMERIC_COLUMN_TYPES.get(cell, "double"))


@cache
def _parse_column_once(cell: str, stored_type: str, formats: tuple[str, ...]) -> Column:
    """Wrap the parse expression in a single-row explode, so predicate pushdown cannot duplicate it in a filter."""
    return explode(array(_parse_column(cell, stored_type, formats)))


@cache
def _derived_columns() -> dict[str, Column]:
    delay = shipping_delay(col("days_real"), col("days_scheduled"))
    return {
        "shipping_delay": delay,
        "is_late": is_late(delay),
        "order_month": month_key("order_ts"),
    }


def normalize_export_columns(raw: DataFrame) -> DataFrame:
    """Rename any export headers to internal column names and check that all export columns are present."""
    return require_columns(rename_columns(raw, EXPORT_HEADERS), EXPORT_HEADERS.values())


def drop_excluded_columns(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Normalise column names and drop the PII and unused columns, except those in ``keep``."""
    return drop_columns(
        normalize_export_columns(raw),
        (name for name in DROPPED_COLUMNS if name not in keep),
    )


def stage_lines(
    raw: DataFrame, formats: Sequence[str] = TIMESTAMP_FORMATS, keep: Sequence[str] = ()
) -> DataFrame:
    """Parse every raw line and add ``shipping_delay``, ``is_late`` and ``order_month``.

    Unparseable values become null and unknown columns pass through. ``keep`` retains normally dropped columns
    that a job needs, such as the order item id. Requires no shuffle and supports streaming DataFrames.
    """
    lines = drop_excluded_columns(raw, keep)
    columns_to_parse = [
        (column, dtype)
        for column, dtype in lines.dtypes
        if column in PARSED_COLUMN_MAP or column in NUMERIC_COLUMN_TYPES
    ]
    parsed = lines.withColumns(
        {
            column: _parse_column(column, dtype, tuple(formats))
            for column, dtype in columns_to_parse
        }
    )
    return parsed.withColumnsRenamed(PARSED_COLUMN_MAP).withColumns(_derived_columns())


def filter_valid_lines(staged: DataFrame) -> DataFrame:
    """Keep lines that have both an order and a shipping timestamp. Only these become facts."""
    return staged.filter(HAS_VALID_DATES)


def with_order_day(lines: DataFrame) -> DataFrame:
    return lines.withColumn("order_day", to_date("order_ts"))


def clean_lines(
    raw: DataFrame, formats: Sequence[str] = TIMESTAMP_FORMATS, keep: Sequence[str] = ()
) -> DataFrame:
    """Stage raw lines, keep the valid ones and add ``order_day``."""
    lines = normalize_export_columns(raw)
    stored_types = dict(lines.dtypes)
    for column in TIMESTAMP_COLUMN_MAP:
        lines = lines.withColumn(
            column, _parse_column_once(column, stored_types[column], tuple(formats))
        )
    return with_order_day(filter_valid_lines(stage_lines(lines, formats, keep)))
