"""Read staged order lines from externally produced CSV, deriving typed values and row order from the files alone."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, regexp_replace

from waybill.functions.parsing import (
    TIMESTAMP_FORMATS,
    parse_integer,
    parse_number,
    parse_timestamp,
)
from waybill.model import DROPPED_COLUMNS, EXPORT_HEADERS
from waybill.operators.cleaning import PARSED_COLUMN_MAP, TIMESTAMP_COLUMN_MAP
from waybill.operators.columns import MissingColumnsError
from waybill.sources.exports import ParsedExport, FileLayout

_NOT_IN_STAR = (*DROPPED_COLUMNS, "days_real", "days_scheduled")
STAGING_LAYOUT = FileLayout(
    ",",
    {
        header: name
        for header, name in EXPORT_HEADERS.items()
        if name not in _NOT_IN_STAR
    }
    | {"Shipping Delay": "shipping_delay", "Is Late": "is_late"},
)


def read_staging_csv(
    spark: SparkSession, path: str, timestamp_formats: Sequence[str] = TIMESTAMP_FORMATS
) -> DataFrame:
    """Read the star schema's input columns from a staging file or folder, with ``line_no`` in file name order.

    Columns are resolved by header in each part file, and ids may be formatted like ``417.0``. Staging data is expected
    to be clean, so nothing is quarantined: missing columns, unreadable files and overlong records all raise errors.
    """
    export = ParsedExport.from_folder(
        spark, path, multi_line=True, layout=STAGING_LAYOUT
    )
    if rejected_file := export.refused_files().filter("reason != 'no_header'").first():
        if rejected_file.reason == "missing_columns":
            raise MissingColumnsError(
                rejected_file.missing_columns.split("|"), rejected_file.file_name
            )
        raise ValueError(
            f"{rejected_file.file_name} cannot be read: {rejected_file.reason}"
        )
    if not export.tally.n_accepted:
        raise MissingColumnsError(STAGING_LAYOUT.headers, str(path))

    overlong_error_sql = "raise_error(format_string('Line %s of %s has more fields than its header', line_no, file_name))"
    typed_columns = {
        "line_no": expr(f"IF(is_record, position, {overlong_error_sql})"),
        **{
            name: parse_timestamp(col(name), timestamp_formats)
            for name in TIMESTAMP_COLUMN_MAP
        },
        **{
            name: parse_number(col(name))
            for name in ("sales_amount", "order_profit", "price", "shipping_delay")
        },
        **{
            name: parse_integer(regexp_replace(name, r"\.0*\z", ""))
            for name in ("customer_id", "product_id")
        },
        "is_late": expr("coalesce(try_cast(is_late AS boolean), false)"),
    }
    lines = (
        export.lines_in_sequence()
        .withColumns(typed_columns)
        .select("line_no", *STAGING_LAYOUT.headers.values())
    )
    return lines.withColumnsRenamed(PARSED_COLUMN_MAP)
