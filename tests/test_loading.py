"""Tests for loading the warehouse from files, resuming a load, and cascading deletes."""

from __future__ import annotations

import json
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit

from tests.support import make_feed_df, line, rows
from waybill.model import (
    DATED_TABLES,
    DIM_DATE,
    DIM_SHIPPING_MODE,
    FACT_PROFIT,
    FACT_SALES,
    WAREHOUSE_TABLES,
)
from waybill.operators.columns import MissingColumnsError
from waybill.plans import runs
from waybill.plans.loading import build_load_report, load_warehouse
from waybill.plans.retention import delete_members
from waybill.plans.staging import extract
from waybill.plans.star import build_star
from waybill.plans.warehouse import IntegrityError, verify_keys

FILES = {
    "dim_date.csv": "ID_Date,Full_Date\n1,2018-1-5\n1,2018-1-5\n2,2017-02-30\n3,\n",
    "fact_sales.csv": "ID_Sales,ID_Date,Sales_Value\n1,1,5\n1,1,5\n2,2,6\n3,,7\n4,1,NaN\n5,1,1\n5,1,2\n,1,8\nx,1,9\n",
    "fact_profit.csv": "ID_Profit,ID_Date,Profit_Value\n",
    "shipping_file.csv": "shipping_delay,date_id,shipping_fact_id,shipping_mode_id\n0.5,1,1,77\n-1,1,2,\n",
    "category_lookup.csv": f'category_name,category_name_id\n"Ropes, ""12"" ",7\n,8\n{"x" * 256},9\nNA,3\n',
}


def test_csv_load_accepts_both_naming_conventions_and_reconciles_row_counts(
    spark, tmp_path
):
    for name, text in FILES.items():
        (tmp_path / name).write_text(text)
    snapshot = runs.run_load(spark, str(tmp_path), str(tmp_path / "warehouse"))

    assert {
        table.name: dict(snapshot.read(table.name).dtypes) for table in WAREHOUSE_TABLES
    } == {table.name: table.columns for table in WAREHOUSE_TABLES}
    assert rows(snapshot.read("dim_date")) == [
        (1, datetime(2018, 1, 5), date(2018, 1, 5), 5, 1, 2018)
    ]
    assert rows(snapshot.read("fact_sales")) == [(1, 1, None, None, None, 5)]
    assert rows(snapshot.read("fact_shipping")) == [
        (1, 1, 77, None, 0.5, True),
        (2, 1, None, None, -1, False),
    ]
    assert rows(snapshot.read("dim_category")) == [(3, "NA"), (7, 'Ropes, "12" ')]
    rejected_dates = rows(
        snapshot.read("dim_date_refused"), "date_id", "date_text", "copies", "reason"
    )
    assert rejected_dates == [
        (2, "2017-02-30", 1, "invalid_date"),
        (3, None, 1, "missing_date"),
    ]
    rejected_categories = rows(
        snapshot.read("dim_category_refused"), "category_name_id", "reason"
    )
    assert rejected_categories == [(8, "missing_name"), (9, "name_too_long")]
    assert rows(snapshot.read("fact_sales_refused"), "sales_fact_id", "reason") == [
        (2, "unknown_date"),
        (3, "missing_date"),
        (4, "missing_value"),
        (5, "conflicting_rows"),
        (None, "missing_id"),
        (None, "missing_id"),
    ]
    report = rows(build_load_report(snapshot, [DIM_DATE, FACT_SALES]))
    assert report == [("dim_date", 4, 1, 2, 1, None), ("fact_sales", 9, 2, 6, 1, 5)]
    assert (
        runs.run_load(spark, str(tmp_path), str(tmp_path / "warehouse")).version
        == snapshot.version
    )
    with pytest.raises(FileNotFoundError, match="no load file for fact_profit$"):
        runs.run_load(spark, str(tmp_path / "elsewhere"), str(tmp_path / "warehouse"))


def test_malformed_rows_are_rejected_and_fail_strict_load(spark, store, tmp_path):
    # The second and third rows intentionally have the wrong number of fields.
    (tmp_path / "fact_sales.csv").write_text(
        "ID_Sales,ID_Date,Sales_Value\n1,1,5\n2,1,1,234.50\n1,1\n"
    )
    (tmp_path / "dim_date.csv").write_text(
        "ID_Date,Full_Date\n1,2018-1-5\n", encoding="utf-8-sig"
    )
    (tmp_path / "mode_lookup.csv").write_text(
        "shipping_mode_id,shipping_mode_name\n1,Barge\n", encoding="utf-8-sig"
    )
    tables = DIM_DATE, DIM_SHIPPING_MODE, FACT_SALES
    with pytest.raises(IntegrityError, match="fact_sales"):
        runs.run_load(spark, str(tmp_path), store.root.path, tables=tables, strict=True)
    snapshot = runs.run_load(spark, str(tmp_path), store.root.path, tables=tables)
    assert rows(snapshot.read("fact_sales"), "sales_fact_id", "sales_value") == [(1, 5)]
    rejected = rows(snapshot.read("fact_sales_refused"), "malformed_row", "reason")
    assert rejected == [("1,1", "malformed_row"), ("2,1,1,234.50", "malformed_row")]


@pytest.fixture
def files(spark):
    source_rows = {
        "date_file": [(1, "2015-06-01"), (2, "2018-06-01")],
        "sales_file": [
            (1, 1, 5.0, 1, 1, 1),
            (2, 2, 6.0, 2, 1, 1),
            (3, 2, 7.0, 1, 1, 2),
        ],
        "profit_file": [(1, 1, 1.0, 1, 2, 1), (2, 2, None, 1, 1, 1)],
        "shipping_file": [(1, 1, 0.0, 1, 1), (3, 2, 2.0, 1, 1)],
        **dict.fromkeys(
            ("category_lookup", "region_lookup", "mode_lookup"),
            [(1, "one"), (2, "two")],
        ),
    }
    return {
        table: make_feed_df(spark, table.file, source_rows[table.file])
        for table in WAREHOUSE_TABLES
    }


def test_rerun_after_strict_failure_loads_only_empty_tables(spark, store, files):
    with pytest.raises(IntegrityError, match="fact_profit"):
        load_warehouse(
            {table: files[table] for table in DATED_TABLES}, store, strict=True
        )
    partial_snapshot = store.current()
    assert [partial_snapshot.has_rows(table.name) for table in DATED_TABLES] == [
        True,
        True,
        False,
        True,
    ]
    assert rows(partial_snapshot.read("fact_profit_refused"), "reason") == [
        ("missing_value",)
    ]

    other_dates_df = make_feed_df(spark, "date_file", [(9, "2019-01-01")])
    assert load_warehouse(
        {DIM_DATE: other_dates_df, FACT_PROFIT: files[FACT_PROFIT]}, store
    ) == ["fact_profit"]
    assert rows(store.read("fact_profit"), "profit_fact_id") == [(1,)]
    assert store.current().folders("dim_date") == partial_snapshot.folders("dim_date")


def test_load_raises_on_missing_measure_column(store, files):
    with pytest.raises(MissingColumnsError, match="sales_value"):
        load_warehouse({FACT_SALES: files[FACT_SALES].drop("sales_value")}, store)


def test_loads_warehouse_from_published_star_schema(spark, store, tmp_path):
    extract(
        make_feed_df(spark, "order_lines", [line(1), line(2, sales_amount="?")]), store
    )
    build_star(store, store)
    snapshot = runs.run_load(spark, store.root.path, str(tmp_path / "warehouse"))
    assert rows(
        snapshot.read("fact_sales"), "sales_fact_id", "date_id", "sales_value"
    ) == [(1, 1, 100)]
    assert rows(snapshot.read("dim_shipping_mode")) == [(1, "Barge")]


def test_deletes_cascade_from_any_dimension_and_are_idempotent(store, files):
    load_warehouse(files, store)
    sales_dirs, shipping_dirs = (
        store.current().folders(name) for name in ("fact_sales", "fact_shipping")
    )
    delete_members(store, {"dim_category": col("category_name") == "two"})
    assert rows(store.read("fact_sales"), "sales_fact_id") == [(1,), (2,)]
    assert store.current().folders("fact_shipping") == shipping_dirs
    assert all(path.startswith(tuple(store.stale_folders())) for path in sales_dirs)

    conditions = {
        "dim_order_region": col("order_region_id") == 2,
        "dim_date": col("year") == 2018,
    }
    delete_members(store, conditions)
    snapshot = store.current()
    assert [snapshot.read(table.name).count() for table in DATED_TABLES] == [1, 1, 0, 1]
    verify_keys(snapshot)
    delete_members(store, conditions)
    assert store.current().version == snapshot.version
    with pytest.raises(ValueError, match="fact_sales"):
        delete_members(store, {"fact_sales": lit(True)})


def test_dashboard_json_has_all_keys_for_empty_warehouse(spark, empty_folder, tmp_path):
    site = runs.run_dashboard(
        spark, empty_folder, str(tmp_path / "warehouse"), str(tmp_path / "site")
    )
    (json_path,) = Path(site.folders("dashboard")[0]).glob("*.json")
    dashboard = json.loads(json_path.read_text())
    assert list(dashboard["summary_stats"].values()) == [0] * 7
    series_keys = (
        "historical_months",
        "historical_profit",
        "predicted_months",
        "predicted_profit",
    )
    assert dashboard["profit_prediction"] == dict.fromkeys(series_keys, [])
