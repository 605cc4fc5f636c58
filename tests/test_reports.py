"""Hand-calculated test cases for the reports whose distributed plans differ most from their SQL definitions."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from tests.support import assert_same_table, make_clean_lines_df, line, rows, run_sql
from waybill.catalog import load_sql_definition
from waybill.operators import numbering
from waybill.reports import customers, queries, sales


@pytest.mark.parametrize(
    "query",
    [
        queries.customer_history,
        queries.customer_sales_ranking,
        queries.late_rate_by_mode_region,
    ],
)
def test_slice_boundaries_do_not_affect_results(spark, odd_folder, monkeypatch, query):
    monkeypatch.setattr(numbering, "SLICE_BITS", 1)
    assert_same_table(
        query(spark, odd_folder), run_sql(odd_folder, load_sql_definition(query))
    )


def test_history_adds_version_for_reverted_values_and_handles_out_of_order_lines(spark):
    updates = [
        ("2018-01-01", "Aston"),
        ("2018-03-01", None),
        ("2018-03-01", "Aston"),
        ("2018-02-01", "Aston"),
    ]
    lines = [
        line(n, order_date=day, cust_city=city) for n, (day, city) in enumerate(updates)
    ]
    january = datetime(2018, 1, 1)
    march = datetime(2018, 3, 1)
    assert rows(
        customers.history(make_clean_lines_df(spark, lines)),
        "version",
        "city",
        "valid_from",
        "valid_to",
        "n_lines",
    ) == [
        (1, "Aston", january, march, 2),
        (2, None, march, march, 1),
        (3, "Aston", march, None, 1),
    ]


def test_reorder_gap_spans_months_without_orders(spark):
    orders = [
        ("2018-01-10", "9"),
        ("2018-01-20", "1"),
        ("2018-01-30", "9"),
        ("2018-01-30", "1"),
        ("2018-03-01", "1"),
    ]
    lines = [
        line(n, order_date=day, days_real=shipping_days)
        for n, (day, shipping_days) in enumerate(orders)
    ]
    assert rows(customers.reorder_gaps(make_clean_lines_df(spark, lines))) == [
        ("2018-01", False, 1, 1, 10),
        ("2018-01", True, 2, 2, 20),
        ("2018-03", False, 1, 0, None),
    ]


def test_rolling_kpis_count_distinct_customers_per_window(spark):
    orders = [(1, 7), (2, 7), (2, 8), (2, None), (7, 7)]
    lines = [
        line(n, order_date=f"2018-01-0{day}", customer_id=cust_id)
        for n, (day, cust_id) in enumerate(orders)
    ]
    windows = rows(
        sales.rolling_region_kpis(make_clean_lines_df(spark, lines), days=3),
        "full_date",
        "n_lines",
        "n_customers",
    )
    expected = [(1, 1, 1), (2, 4, 2), (3, 4, 2), (4, 3, 2), (7, 1, 1)]
    assert windows == [(date(2018, 1, day), *counts) for day, *counts in expected]
