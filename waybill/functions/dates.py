"""Calendar fields and month names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_format,
    dayofmonth,
    lit,
    lpad,
    month,
    to_date,
    year,
)


def month_key(moment: Column | str) -> Column:
    """Format the month as a sortable string, such as ``2018-01``. Cheaper per row than ``date_format``."""
    return concat(lpad(year(moment), 4, "0"), lit("-"), lpad(month(moment), 2, "0"))


def month_label(moment: Column | str) -> Column:
    """Format the month as a chart label, such as ``Mar 2018``."""
    return date_format(moment, "MMM yyyy")


def month_number(moment: Column | str) -> Column:
    """Return a month index that is consecutive across year boundaries."""
    return year(moment) * 12 + month(moment)


def calendar_fields(moment: Column | str) -> dict[str, Column]:
    """Derive the date dimension's attribute columns from a date or timestamp."""
    return {
        "full_date": to_date(moment),
        "day": dayofmonth(moment),
        "month": month(moment),
        "year": year(moment),
    }
