"""Column expressions for parsing delimited lines from raw exports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring,
    transform,
    when,
)

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# Strings that spreadsheets and DataFrame libraries use to represent missing values in CSV.
NULL_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^{0}]*+)[{0}]'


def split_raw_fields(line: Column, separator: str = ";") -> Column:
    """Split a line into raw fields, preserving quotes. Separators (``;`` or ``,``) in quoted fields are literal."""
    quote_aware_fields = regexp_extract_all(
        concat(line, lit(separator)), lit(_FIELD_PATTERN.format(separator)), 1
    )
    return when(line.contains('"'), quote_aware_fields).otherwise(
        split(line, separator, -1)
    )


def unquote(field: Column) -> Column:
    """Strip a quoted field's enclosing quotes and unescape doubled quotes, without trimming whitespace."""
    inner_text = substring(field, 2, length(field) - 2)
    is_quoted = field.startswith('"') & field.endswith('"')
    return when(is_quoted, replace(inner_text, lit('""'), lit('"'))).otherwise(field)


def split_fields(line: Column, separator: str = ";") -> Column:
    """Split a line into unquoted field values."""
    return transform(split_raw_fields(line, separator), unquote)


def null_if_missing(cell: Column) -> Column:
    """Replace the value with null if it is empty or exactly matches one of ``NULL_MARKERS``."""
    return when(~cell.isin(*NULL_MARKERS), cell)
