"""Tests for string parsers and other column expressions. The malformed values are synthetic."""

from __future__ import annotations

import csv
import math
from datetime import date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws

from tests.odd_feeds import BAD_NUMBERS, BAD_TIMES
from tests.support import format_csv_line, make_df, rows
from waybill.functions.dates import calendar_fields, month_key, month_label
from waybill.functions.delimited import NULL_MARKERS, null_if_missing, split_fields
from waybill.functions.measures import fixed_point, is_late
from waybill.functions.parsing import (
    finite,
    parse_date,
    parse_integer,
    parse_number,
    parse_timestamp,
)

large_batch_settings = settings(max_examples=5, deadline=None, database=None)


@pytest.fixture(scope="module")
def apply(spark):
    def evaluate(column_fn, values):
        values = list(values)
        df = make_df(spark, place=range(len(values)), cell=values)
        result_df = df.select("place", column_fn(F.col("cell")).alias("result"))
        return [result for _, result in rows(result_df)]

    return evaluate


def test_parse_timestamp_accepts_all_default_formats(apply):
    expected = {
        "1/31/2018 9:05": datetime(2018, 1, 31, 9, 5),
        "02/29/2016 23:59": datetime(2016, 2, 29, 23, 59),
        "2018-03-11 02:30:15": datetime(2018, 3, 11, 2, 30, 15),
        "2018-01-31": datetime(2018, 1, 31),
        "1582-10-10": datetime(1582, 10, 10),
    }
    assert apply(parse_timestamp, expected) == list(expected.values())


def test_parse_timestamp_returns_null_for_invalid_input(apply):
    out_of_range = [
        "2/29/2017 1:00",
        "13/1/2018 1:00",
        "2018-01-31 09:05:60",
        "0000-01-01",
    ]
    malformed = [
        "2018-01-31 9:05:00",
        "2018-01-31T09:05:00",
        "2018-01-31\n",
        "+12018-01-01",
        "1/1/2018",
    ]
    assert set(apply(parse_timestamp, [*BAD_TIMES, *out_of_range, *malformed])) == {
        None
    }


def test_parse_timestamp_uses_first_matching_format(apply):
    formats = ["d/M/yyyy", "M/d/yyyy", "d MMM yyyy"]
    parsed = apply(
        lambda col: parse_timestamp(col, formats),
        ["2/1/2018", "1/31/2018", "5 Mar 2018", "2018-01-01"],
    )
    assert parsed == [
        datetime(2018, 1, 2),
        datetime(2018, 1, 31),
        datetime(2018, 3, 5),
        None,
    ]


def test_parse_date_accepts_only_iso_dates_with_optional_padding(apply):
    values = [
        "2018-1-5",
        "2018-01-05",
        "2018-01-05 00:00:00",
        "2018/01/05",
        "2017-02-30",
        "18-1-5",
        None,
    ]
    assert apply(parse_date, values) == [date(2018, 1, 5)] * 2 + [None] * 5


def test_parse_number(apply):
    assert apply(parse_number, ["1e3", " 2.5 ", "+.5", "-7.", "1E-2"]) == [
        1000,
        2.5,
        0.5,
        -7,
        0.01,
    ]
    assert set(
        apply(
            parse_number, [*BAD_NUMBERS, "1f", "\t1", "1\n", "-", "1e", "1.2.3", "inf"]
        )
    ) == {None}


def test_parse_integer(apply):
    values = [" +5 ", "-0", str(2**63 - 1), str(2**63), "5.0", "1e3", "5L"]
    assert apply(parse_integer, values) == [5, 0, 2**63 - 1, None, None, None, None]


@large_batch_settings
@given(numbers=st.lists(st.floats(), min_size=100, max_size=200))
def test_finite_numbers_round_trip_exactly(apply, numbers):
    expected = [number if math.isfinite(number) else None for number in numbers]
    assert apply(finite, numbers) == expected
    assert apply(parse_number, map(repr, numbers)) == expected


@large_batch_settings
@given(
    records=st.lists(
        st.lists(st.text(' ;"a\\é', max_size=5), min_size=2, max_size=5),
        min_size=50,
        max_size=80,
    )
)
def test_split_fields_matches_csv_reader(apply, records):
    lines = [format_csv_line(record) for record in records]
    assert apply(split_fields, lines) == [
        tuple(fields) for fields in csv.reader(lines, delimiter=";")
    ]


def test_split_fields_handles_long_quoted_field(apply):
    field = 'say "hi"; ' * 50_000
    assert apply(split_fields, [format_csv_line(["a", field, ""])]) == [
        ("a", field, "")
    ]


def test_null_markers_require_exact_match(apply):
    assert set(apply(null_if_missing, NULL_MARKERS)) == {None}
    assert apply(null_if_missing, ["na", " NA", "none", " "]) == [
        "na",
        " NA",
        "none",
        " ",
    ]


def test_is_late_is_true_only_for_positive_delay(apply):
    assert apply(is_late, [0.5, 0.0, -1.0, None]) == [True, False, False, False]


def test_fixed_point_formats_four_decimal_places(apply):
    formatted = apply(
        fixed_point, [-0.5, 0.03125, -0.03125, -0.00004, 12345678.9, 1e40, None]
    )
    assert formatted == [
        "-0.5000",
        "0.0313",
        "-0.0313",
        "0.0000",
        "12345678.9000",
        "1" + "0" * 40 + ".0000",
        None,
    ]


def test_month_formatting_and_calendar_fields(apply):
    days = [date(2018, 3, 9), date(987, 12, 31), None]
    assert apply(month_key, days) == ["2018-03", "0987-12", None]
    assert apply(month_label, days) == ["Mar 2018", "Dec 0987", None]
    assert apply(
        lambda day: concat_ws(" ", *calendar_fields(day).values()), days[:1]
    ) == ["2018-03-09 9 3 2018"]
