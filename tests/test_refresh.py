"""End-to-end tests from raw orders to staging, star schema, warehouse and dashboard, including reruns and restarts."""

from __future__ import annotations

import csv
import json
from pathlib import Path

import pytest

from tests.support import (
    PII_VALUES,
    format_export_lines,
    make_feed_df,
    make_df,
    line,
    rows,
    write_feeds,
)
from waybill.model import CUSTOMER, DROPPED_COLUMNS, EXPORT_HEADERS, STAR_TABLES
from waybill.operators.columns import MissingColumnsError
from waybill.operators.dimensions import build_dimension
from waybill.plans import runs, warehouse
from waybill.plans.staging import NoAcceptedFileError, extract, read_staged
from waybill.quality.queries import quarantine_bad_cells
from waybill.sources.staging_csv import STAGING_LAYOUT
from waybill.sources.store import TableStore

_CELLS = (
    "order_date",
    "shipping_date",
    "days_real",
    "days_scheduled",
    "sales_amount",
    "order_profit",
)
EIGHT_LINES = [
    line(line_no, **dict(zip(_CELLS, values)))
    for line_no, values in enumerate(
        [
            ("1/31/2018 22:56", "2/3/2018 22:56", "3", "4", "100.5", "10"),
            ("1/31/2018 0:00", "2/5/2018 0:00", "5", "4", "200", "-20"),
            ("1/13/2018 12:27", "1/15/2018 12:27", "2", "2", "50", "5"),
            ("not a date", "1/16/2018 8:00", "1", "1", "70", "7"),
            ("2/1/2018 9:00", None, "1", "0", "80", "8"),
            ("2/2/2018 9:00", "2/4/2018 9:00", "?", "1", "12,5", "3"),
            ("1/31/2018 22:56", "2/3/2018 22:56", "3", "4", "100.5", "10"),
            ("2/2/2018 9:00", "2/8/2018 9:00", "6", "4", "149", None),
        ],
        start=1,
    )
]


@pytest.fixture
def raw(tmp_path) -> str:
    """Write the eight order lines to two CSV files, the second with its columns reversed."""
    (tmp_path / "raw").mkdir()
    (tmp_path / "raw/1.csv").write_text(
        "\n".join(format_export_lines(EIGHT_LINES[:5])), encoding="utf-8-sig"
    )
    (tmp_path / "raw/2.csv").write_text(
        "\n".join(format_export_lines(EIGHT_LINES[5:], list(EXPORT_HEADERS)[::-1]))
    )
    return str(tmp_path / "raw")


def stop(*arguments):
    raise InterruptedError


def test_full_refresh_writes_csv_star_schema_without_pii(spark, raw, tmp_path):
    star = runs.run_full_refresh(
        spark, raw, str(tmp_path / "staging"), str(tmp_path / "star"), file_format="csv"
    )

    assert rows(
        star.read("fact_shipping"),
        "shipping_fact_id",
        "date_id",
        "shipping_delay",
        "is_late",
    ) == [
        (1, 1, -1, False),
        (2, 2, 1, True),
        (3, 3, 0, False),
        (4, 4, None, False),
        (5, 1, -1, False),
        (6, 4, 2, True),
    ]
    (shipping_mode_file,) = Path(star.folders("dim_shipping_mode")[0]).glob("*.csv")
    assert (
        shipping_mode_file.read_text()
        == "shipping_mode_name,shipping_mode_id\nBarge,1\n"
    )
    staging_df = TableStore(spark, str(tmp_path / "staging")).read("staging")
    assert staging_df.count() == 8 and not set(staging_df.columns) & set(
        DROPPED_COLUMNS
    )
    assert not any(value in str(rows(staging_df)) for value in PII_VALUES.values())


def test_restart_skips_completed_stages_and_rerun_is_idempotent(
    spark, raw, tmp_path, monkeypatch
):
    paths = (raw, str(tmp_path / "staging"), str(tmp_path / "star"))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr("waybill.plans.star.star_facts", stop)
        runs.run_full_refresh(spark, *paths, run_id="monday")
    assert not TableStore(spark, paths[2]).current().tables

    with monkeypatch.context() as patch:
        patch.setattr(runs, "extract_files", stop)
        restarted = runs.run_full_refresh(spark, *paths, run_id="monday")
        assert (
            runs.run_full_refresh(spark, *paths, run_id="monday").version
            == restarted.version
        )
    rerun = runs.run_full_refresh(spark, *paths, run_id="tuesday")
    for name in STAR_TABLES:
        assert rerun.folders(name) != restarted.folders(name)
        assert rows(rerun.read(name)) == rows(restarted.read(name))


def test_builds_dashboard_json_from_raw_orders(spark, raw, tmp_path):
    staging_dir, warehouse_dir, site_dir = (
        str(tmp_path / name) for name in ("staging", "warehouse", "site")
    )
    published = runs.run_orders_to_dashboard(
        spark, raw, staging_dir, warehouse_dir, site_dir, title="Dock's view"
    )

    (json_file,) = Path(published.folders("dashboard")[0]).glob("*.json")
    page = json.loads(json_file.read_text())
    assert page["page_title"] == "Dock's view"
    assert list(page["summary_stats"].values()) == pytest.approx(
        [600, 8, 0.2, 5, 3778, -22.6667, 48.4444], abs=1e-4
    )
    assert page["sales_prediction"]["historical_months"] == [
        "Jan 2018",
        "Jan 2018",
        "Feb 2018",
    ]
    assert page["sales_prediction"]["historical_sales"] == [50, 401, 149]
    assert page["shipping_delay_prediction"]["predicted_delay"][0] == pytest.approx(
        2.5556, abs=1e-4
    )
    excluded_df = TableStore(spark, warehouse_dir).read(warehouse.EXCLUDED_LINES)
    assert rows(excluded_df, "fact_id", "table_name") == [
        (4, "fact_sales"),
        (4, "fact_shipping"),
        (6, "fact_profit"),
    ]


def test_warehouse_reports_invalid_names_and_fails_on_key_violations(
    spark, store, monkeypatch
):
    extract(
        make_feed_df(
            spark,
            "order_lines",
            [line(1, shipping_mode=None), line(2, category_name="x" * 256)],
        ),
        store,
    )
    warehouse.build_warehouse(store, store)
    violations = rows(
        store.read(warehouse.INVALID_NAMES), "table_name", "member_id", "rule"
    )
    assert violations == [
        ("dim_category", 2, "max_length"),
        ("dim_shipping_mode", 1, "not_null"),
    ]

    version = store.current().version
    build_facts = warehouse.warehouse_facts
    monkeypatch.setattr(
        warehouse,
        "warehouse_facts",
        lambda keyed_df: build_facts(keyed_df.union(keyed_df)),
    )
    with pytest.raises(warehouse.IntegrityError):
        warehouse.build_warehouse(store, store)
    assert store.current().version == version


def test_extract_accepts_export_headers_and_custom_formats_and_keeps_unknown_columns(
    spark, store
):
    lines_df = make_feed_df(
        spark, "order_lines", [line(1, order_date="31.01.2018")]
    ).selectExpr("*", "'gift' AS `Gift Note`")
    extract(
        lines_df.withColumnsRenamed(
            {name: header for header, name in EXPORT_HEADERS.items()}
        ),
        store,
        ["dd.MM.yyyy"],
    )
    staged_rows = rows(
        store.read("staging"), "order_month", "shipping_ts", "segment", "Gift Note"
    )
    assert staged_rows == [("2018-01", None, "Trade", "gift")]


def test_extract_writes_nothing_when_column_is_missing(spark, store):
    renamed_df = make_feed_df(spark, "order_lines", [line(1)]).withColumnRenamed(
        "customer_email", "e_mail"
    )
    with pytest.raises(MissingColumnsError, match="customer_email"):
        extract(renamed_df, store)
    assert not Path(store.root.path).exists()


def test_dropped_lines_are_quarantined_with_raw_values(spark, store, tmp_path):
    quarantine_bad_cells(
        spark, write_feeds(tmp_path / "data", order_lines=EIGHT_LINES), store.root.path
    )
    quarantined_df = store.read("quarantined_lines")
    assert rows(quarantined_df, "line_no", "order_date") == [
        (4, "not a date"),
        (5, "2/1/2018 9:00"),
    ]
    assert not set(quarantined_df.columns) & set(DROPPED_COLUMNS)


def test_refresh_without_valid_files_reports_rejections_and_preserves_tables(
    spark, raw, store, tmp_path
):
    root = store.root.path
    invalid_dir = tmp_path / "bad"
    invalid_dir.mkdir()
    valid_csv = "\n".join(format_export_lines([line(1)]))
    files = {
        "blank.csv": "\n\n",
        "empty.csv": "",
        "_late.csv": valid_csv,
        "odd.csv": valid_csv[1:],
        "_SUCCESS": "",
    }
    for name, text in files.items():
        (invalid_dir / name).write_text(text)
    baseline = runs.run_full_refresh(spark, raw, root, root)
    for _ in range(2):
        with pytest.raises(NoAcceptedFileError, match="None of 4"):
            runs.run_full_refresh(spark, str(invalid_dir), root, root, run_id="tuesday")

    assert rows(store.read("refused_files"), "file_name", "reason") == [
        ("_late.csv", "hidden_name"),
        ("blank.csv", "no_header"),
        ("empty.csv", "no_header"),
        ("odd.csv", "missing_columns"),
    ]
    assert all(
        store.current().folders(name) == baseline.folders(name)
        for name in ("staging", *STAR_TABLES)
    )
    assert not runs.run_extract(
        spark, f"{invalid_dir}/*.csv", root, allow_empty=True
    ).has_rows("staging")
    assert store.read("refused_files").count() == 4
    assert spark.conf.get("spark.sql.files.minPartitionNum", None) is None


def test_build_dimension_from_raw_files_avoids_sort_aggregate(spark, raw, store):
    lines_df, order_by = read_staged(runs.run_extract(spark, raw, store.root.path))
    assert (
        "SortAggregate"
        not in build_dimension(lines_df, CUSTOMER, order_by)
        ._jdf.queryExecution()
        .toString()
    )


def test_control_total_overflow_raises_error_containing_total(spark, store):
    keys = dict.fromkeys(("date_id", "customer_key", "product_key"), [2**62])
    store.replace({"fact_sales": make_df(spark, sales_value=[1.0], **keys)})
    with pytest.raises(Exception, match=str(3 * 2**62)):
        warehouse.compute_control_totals(store.current(), ["fact_sales"]).collect()


def test_transforms_staging_csv_to_star_schema_and_exports_parquet(
    spark, store, tmp_path
):
    def write_part(name: str, headers: list[str], **values) -> None:
        values = (
            line(1, order_date="2018-01-31 09:05:00", shipping_delay=2.0, is_late=True)
            | values
        )
        with (tmp_path / "staged" / name).open("w", newline="") as part_file:
            csv.writer(part_file).writerows(
                [
                    headers,
                    [values[STAGING_LAYOUT.headers[header]] for header in headers],
                ]
            )

    (tmp_path / "staged").mkdir()
    write_part("b.csv", list(STAGING_LAYOUT.headers), cust_city="NA")
    write_part(
        "a.csv",
        list(STAGING_LAYOUT.headers)[::-1],
        customer_id="417.0",
        cust_city='A,\n"B"',
    )
    star = runs.run_transform(spark, str(tmp_path / "staged"), store.root.path)
    runs.run_export(spark, store.root.path, str(tmp_path / "out"))

    exported = {
        name: spark.read.parquet(str(tmp_path / "out" / name)) for name in STAR_TABLES
    }
    assert rows(exported["dim_customer"], "customer_key", "customer_id", "city") == [
        (1, 417, 'A,\n"B"'),
        (2, 1, None),
    ]
    assert (
        rows(exported["fact_shipping"], "date_id", "shipping_delay", "is_late")
        == [(1, 2, True)] * 2
    )
    with pytest.raises(FileExistsError):
        runs.run_export(spark, store.root.path, str(tmp_path / "out"))
    write_part("c.csv", list(STAGING_LAYOUT.headers)[:-1])
    with pytest.raises(MissingColumnsError, match="c.csv: Is Late"):
        runs.run_transform(spark, str(tmp_path / "staged"), store.root.path)
    assert store.current().version == star.version


def test_remaps_surrogate_keys_from_earlier_version_of_same_store(
    spark, store, tmp_path
):
    root, versions = store.root.path, []
    for run, modes in enumerate(
        [("Barge", "Canoe", "Dray", "Dray"), ("Barge", "Dray", "Ferry")]
    ):
        data_dir = write_feeds(
            tmp_path / str(run),
            order_lines=[line(n, shipping_mode=m) for n, m in enumerate(modes)],
        )
        versions.append(
            runs.run_full_refresh(
                spark, f"{data_dir}/order_lines.parquet", root, root
            ).version
        )
    key_map_df = runs.run_remap(
        spark, f"{root}@{versions[0]}", root, str(tmp_path / "map")
    ).read("key_map")
    assert rows(
        key_map_df.filter("table_name = 'dim_shipping_mode'").drop("table_name")
    ) == [
        (1, 1, "same", 1, 1),
        (2, None, "removed", 1, 0),
        (3, 2, "renumbered", 2, 1),
        (None, 3, "added", 0, 1),
    ]
