"""Test helpers for building small inputs and comparing tables."""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from waybill.model import EXPORT_HEADERS
from waybill.operators.cleaning import clean_lines
from waybill.sources.feeds import FEED_SCHEMAS, feed_path

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}

# These PII values are synthetic test data.
PII_VALUES = {
    "customer_email": "nobody@example.invalid",
    "customer_password": "not-a-password",
    "customer_street": "1 Nowhere Lane",
}
_DEFAULT_LINE = {
    **dict.fromkeys(EXPORT_HEADERS.values()),
    **PII_VALUES,
    "order_date": "1/31/2018 9:05",
    "shipping_date": "2/3/2018 9:05",
    "days_real": "3",
    "days_scheduled": "4",
    "sales_amount": "100",
    "order_profit": "10",
    "customer_id": 1,
    "segment": "Trade",
    "cust_city": "Aston",
    "order_state": "North",
    "cust_country": "Arland",
    "category_name": "Kites",
    "product_id": 1,
    "department": "Outdoors",
    "price": 50.0,
    "shipping_mode": "Barge",
    "order_region": "Coast",
}


def line(line_no: int, **cells) -> dict:
    """Build a raw order line from valid defaults, overriding the columns given in `cells`."""
    return {**_DEFAULT_LINE, "line_no": line_no, "order_item_id": line_no, **cells}


def make_received_at(day: int) -> datetime:
    return datetime(2018, 7, day, 2, tzinfo=UTC)


def make_delivered_line(day: int, line_no: int, **cells) -> dict:
    return line(line_no, received_at=make_received_at(day), **cells)


def format_csv_line(cells: Iterable[object]) -> str:
    fields = ("" if cell is None else str(cell) for cell in cells)
    return ";".join(
        '"' + field.replace('"', '""') + '"' if set(field) & set(';"\r\n') else field
        for field in fields
    )


def format_export_lines(
    lines: Iterable[Mapping], headers: Sequence[str] = tuple(EXPORT_HEADERS)
) -> list[str]:
    """Serialize order lines as raw CSV export lines, starting with the given header row."""
    columns = [EXPORT_HEADERS.get(header, header) for header in headers]
    return [
        format_csv_line(headers),
        *(format_csv_line(map(row.get, columns)) for row in lines),
    ]


def make_feed_table(feed_name: str, rows: Iterable[Mapping | Sequence]) -> pa.Table:
    column_types = dict(
        column.split() for column in FEED_SCHEMAS[feed_name].split(", ")
    )
    records = [
        row if isinstance(row, Mapping) else dict(zip(column_types, row))
        for row in rows
    ]
    return pa.Table.from_pylist(
        records,
        pa.schema(
            {column: _ARROW_TYPES[dtype] for column, dtype in column_types.items()}
        ),
    )


def make_feed_df(
    spark: SparkSession, feed_name: str, rows: Iterable[Mapping | Sequence]
) -> DataFrame:
    return spark.createDataFrame(make_feed_table(feed_name, rows))


def make_clean_lines_df(
    spark: SparkSession, lines: Iterable[Mapping], **options
) -> DataFrame:
    return clean_lines(make_feed_df(spark, "order_lines", lines), **options)


def make_df(spark: SparkSession, **columns: Sequence) -> DataFrame:
    return spark.createDataFrame(pa.table(columns))


def make_series_df(
    spark: SparkSession, series: Mapping[str, Mapping[int, float] | Sequence[float]]
) -> DataFrame:
    """Build named daily time series, each from consecutive daily values or a mapping keyed by days since 2017-01-01."""
    rows = [
        {
            "metric": name,
            "full_date": date(2017, 1, 1) + timedelta(int(day)),
            "value": float(value),
        }
        for name, values in series.items()
        for day, value in (
            values.items() if isinstance(values, Mapping) else enumerate(values)
        )
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows[::-1]))


def write_feeds(data_dir: Path, **feeds: Iterable[Mapping | Sequence]) -> str:
    """Write every feed to `data_dir` and return its path. Omitted feeds are written as empty tables."""
    data_dir.mkdir(exist_ok=True)
    for feed_name in FEED_SCHEMAS:
        pq.write_table(
            make_feed_table(feed_name, feeds.get(feed_name, [])),
            feed_path(data_dir, feed_name),
        )
    return str(data_dir)


def append_feed_file(
    data_dir: Path, feed_name: str, rows: Iterable[Mapping | Sequence]
) -> None:
    """Append a Parquet file to a feed stored as a directory."""
    feed_dir = Path(feed_path(data_dir, feed_name))
    feed_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_feed_table(feed_name, rows),
        feed_dir / f"{len(list(feed_dir.iterdir())):03d}.parquet",
    )


def run_sql(data_dir: str | Path, sql: str) -> pa.Table:
    with duckdb.connect(config={"threads": 2}) as conn:
        for feed_name in FEED_SCHEMAS:
            path = Path(feed_path(data_dir, feed_name))
            if path.exists():
                conn.register(feed_name, pq.read_table(path))
        return pa.table(conn.sql(sql))


def get_shuffled_columns(df: DataFrame) -> list[set[str]]:
    """Return the input column names of each shuffle exchange in the physical plan."""
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(
        df.select("*")._jdf.queryExecution(), "formatted"
    )
    return [
        set(re.findall(r"(\w+)#", columns))
        for columns in re.findall(r"\) Exchange\nInput (.*)", plan)
    ]


def get_scanned_columns(df: DataFrame) -> list[set[str]]:
    """Execute the query and return the column names read by each Parquet scan."""
    executed_df = df.select("*")
    executed_df.collect()
    plan = (
        executed_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
    return [
        set(re.findall(r"(\w+)#", columns))
        for columns in re.findall(r"FileScan parquet \[(.*?)\]", plan)
    ]


def _lists_to_tuples(value):
    if isinstance(value, datetime):
        return value.replace(tzinfo=None)
    return tuple(map(_lists_to_tuples, value)) if isinstance(value, list) else value


def _sort_key(row: tuple) -> tuple:
    exact_keys = [
        (cell is None, "" if isinstance(cell, float | tuple | dict | None) else cell)
        for cell in row
    ]
    return exact_keys, [repr(cell + 0.0) for cell in row if isinstance(cell, float)]


def rows(table: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, with timestamps as timezone-naive UTC datetimes."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    column_values = (
        map(_lists_to_tuples, table[name].to_pylist())
        for name in columns or table.column_names
    )
    return sorted(zip(*column_values), key=_sort_key)


def _values_equal(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return (
            math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-6)
            or math.isnan(actual)
            and math.isnan(expected)
        )
    if isinstance(actual, tuple) and isinstance(expected, tuple):
        return len(actual) == len(expected) and all(
            map(_values_equal, actual, expected)
        )
    return actual == expected


def _type_name(dtype: pa.DataType) -> str:
    if pa.types.is_list(dtype):
        return f"list<{_type_name(dtype.value_type)}>"
    return "timestamp" if pa.types.is_timestamp(dtype) else str(dtype)


def assert_same_table(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal column names, types and rows, ignoring row order. Doubles use a tolerance for summation order."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    actual_schema, expected_schema = (
        [(field.name, _type_name(field.type)) for field in table.schema]
        for table in (actual, expected)
    )
    assert actual_schema == expected_schema, f"{actual_schema} != {expected_schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for actual_row, expected_row in zip(rows(actual), rows(expected)):
        assert _values_equal(
            actual_row, expected_row
        ), f"{actual_row} != {expected_row}"
