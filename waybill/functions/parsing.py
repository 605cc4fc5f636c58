"""Parse string columns into timestamps, dates and numbers. Malformed values become null instead of raising."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, nanvl, to_date, try_to_timestamp, when

TIMESTAMP_FORMATS = ("M/d/yyyy H:mm", "yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd")
DATE_FORMAT = "yyyy-M-d"

# Spark's casts also accept "3d", "0x1p3" and "Infinity", so validate values against these patterns first.
_INTEGER_PATTERN = r"\A *+[+-]?+\d++ *+\z"
_NUMBER_PATTERN = r"\A *+[+-]?+(?:\d++(?:\.\d*+)?+|\.\d++)(?:[eE][+-]?+\d++)?+ *+\z"

_FORMAT_TOKEN_PATTERNS = {
    "yyyy": r"(?!0000)\d{4}",
    **{letter: r"\d\d?" for letter in "MdHms"},
    **{letter * 2: r"\d\d" for letter in "MdHms"},
    **{separator: "\\" + separator for separator in "-/.: "},
}


def _parse_with_format(text: Column, fmt: str) -> Column:
    """Parse a timestamp with one format. Numeric formats also reject the signs and extra digits that Spark allows."""
    parsed = try_to_timestamp(text, lit(fmt))
    token_patterns = [
        _FORMAT_TOKEN_PATTERNS.get("".join(chars)) for _, chars in groupby(fmt)
    ]
    if None in token_patterns:
        return parsed
    return when(text.rlike(r"\A" + "".join(token_patterns) + r"\z"), parsed)


def parse_timestamp(text: Column, formats: Sequence[str] = TIMESTAMP_FORMATS) -> Column:
    """Parse the full, untrimmed string as a valid timestamp using the first matching format in ``formats``."""
    return coalesce(*(_parse_with_format(text, fmt) for fmt in formats))


def parse_date(text: Column) -> Column:
    """Parse the full string as year-month-day with optional zero padding. Slashes or a trailing time yield null."""
    return to_date(_parse_with_format(text, DATE_FORMAT))


def finite(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    # Modulo infinity preserves finite values and yields NaN otherwise,
    # so an expensive input expression is evaluated only once.
    return nanvl(number % math.inf, lit(None))


def is_number(text: Column) -> Column:
    """Return whether the string is numeric, allowing a sign, decimal point, exponent and surrounding spaces."""
    return text.rlike(_NUMBER_PATTERN)


def parse_number(text: Column) -> Column:
    """Parse the string as a finite double. Decimal commas, units and currency symbols yield null."""
    return finite(when(is_number(text), text.try_cast("double")))


def parse_integer(text: Column) -> Column:
    """Parse the string as a 64-bit integer. Decimal points, exponents and overflow yield null."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def as_number(column: Column, source_type: str, target_type: str) -> Column:
    """Convert a string or numeric column to ``bigint`` or a finite ``double``."""
    if source_type == "string":
        return (
            parse_integer(column) if target_type == "bigint" else parse_number(column)
        )
    number = column if source_type == target_type else column.try_cast(target_type)
    return finite(number) if target_type == "double" else number
