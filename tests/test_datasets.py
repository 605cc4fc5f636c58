"""Tests that reports return the same results from stored tables as from raw feeds, without reparsing."""

from __future__ import annotations

import pytest

from tests.support import assert_same_table, format_export_lines, line, rows, run_sql
from waybill.catalog import load_sql_definition
from waybill.plans import runs
from waybill.reports import queries
from waybill.sources.feeds import feed_path


@pytest.fixture(scope="module")
def stored(spark, odd_folder, tmp_path_factory) -> str:
    store_root = str(tmp_path_factory.mktemp("stored"))
    runs.run_extract(spark, feed_path(odd_folder, "order_lines"), store_root)
    runs.run_load(spark, odd_folder, store_root)
    return store_root


@pytest.mark.parametrize(
    "query",
    [
        queries.geography_rollup,
        queries.product_price_changes,
        queries.dashboard_summary,
        queries.sales_profit_cube,
    ],
)
def test_reports_read_stored_tables_without_parsing(spark, odd_folder, stored, query):
    result_df = query(spark, stored)
    assert "RLIKE" not in result_df._jdf.queryExecution().optimizedPlan().toString()
    assert_same_table(result_df, run_sql(odd_folder, load_sql_definition(query)))


def test_extract_preserves_line_order_across_files(spark, store, tmp_path):
    (tmp_path / "1.csv").write_text("\n".join(format_export_lines([line(1), line(2)])))
    (tmp_path / "2.csv").write_text(
        "\n".join(format_export_lines([line(1, cust_city="Burley")]))
    )
    runs.run_extract(spark, f"{tmp_path}/*.csv", store.root.path)
    history = rows(
        queries.customer_history(spark, store.root.path), "version", "city", "n_lines"
    )
    assert history == [(1, "Aston", 2), (2, "Burley", 1)]
