"""Check reports on a small dataset against hand-calculated results."""

from __future__ import annotations

import math
from datetime import date

import pytest
from pytest import approx

from tests.support import make_delivered_line, line, rows, write_feeds
from waybill.catalog import discover_queries

LINES = [
    line(1, order_date="2017-01-10", shipping_date="2017-01-13", sales_amount="100"),
    line(
        2,
        order_date="2017-01-10",
        shipping_date="2017-01-09",
        sales_amount="20",
        product_id=2,
    ),
    line(
        3,
        order_date="2017-12-01",
        shipping_date="2017-12-04",
        sales_amount="50",
        price=55.0,
        customer_id=2,
    ),
    line(
        4,
        order_date="2018-01-05",
        shipping_date="2018-01-11",
        sales_amount="170",
        price=60.0,
        days_real="6",
    ),
    line(
        5,
        order_date="2018-01-05",
        shipping_date="2018-01-06",
        sales_amount="10",
        product_id=2,
        order_item_id=2,
    )
    | {"order_state": "north ", "days_scheduled": "0"},
]
DELIVERIES = [
    make_delivered_line(1, 1) | LINES[0],
    make_delivered_line(1, 2, order_item_id=3),
    make_delivered_line(1, 3, order_item_id=9),
    make_delivered_line(2, 4, order_item_id=9),
]
FILES = {
    "date_file": [
        (1, "2017-03-01"),
        (2, "2017-03-02"),
        (3, "2017-03-03"),
        (4, "2018-05-01"),
    ],
    "sales_file": [
        (1, 1, 10.0, 1, 1, 1),
        (2, 2, 20.0, 1, 1, None),
        (3, 3, 60.0, 2, 1, 1),
        (4, 4, 70.0, 1, 1, 1),
    ],
    "profit_file": [(1, 1, -1.0, 1, 1, 1), (2, 1, 4.0, 1, 1, None)],
    "shipping_file": [(1, 1, 0.0, 1, 1), (2, 2, 0.0, 1, 1), (3, 3, 3.0, 1, 1)],
}

# Maps each query name to (filter condition, selected columns, expected rows).
EXAMPLES = {
    "sales_profit_cube": (
        "rolled_up >= 14",
        "rolled_up category_id sales_facts total_sales total_profit",
        [(14, 1, 3, 140, -1), (14, None, 1, 20, 4), (15, None, 4, 160, 3)],
    ),
    "geography_rollup": (
        "level IN (0, 3)",
        "level state n_lines n_customers total_sales late_rate",
        [
            (0, None, 5, 2, 350, 0.4),
            (3, "North", 4, 2, 340, 0.25),
            (3, "north ", 1, 1, 10, 1),
        ],
    ),
    "category_monthly_growth": (
        "true",
        "order_month previous_month_sales yearly_ratio year_to_date",
        [
            ("2017-01", None, None, 120),
            ("2017-12", None, None, 170),
            ("2018-01", 50, 1.5, 180),
        ],
    ),
    "product_price_changes": (
        "true",
        "change_date old_price new_price days_held",
        [(date(2017, 12, 1), 50, 55, 325), (date(2018, 1, 5), 55, 60, 35)],
    ),
    "top_products_per_category": (
        "year = 2017",
        "sales_rank product_id total_sales",
        [(1, 1, 150), (2, 2, 20)],
    ),
    "product_planning_classes": (
        "true",
        "product_id share_before value_class variation steadiness_class",
        [
            (
                1,
                0,
                "A",
                approx(math.sqrt(13 * (100**2 + 50**2 + 170**2) / 320**2 - 1)),
                "Z",
            ),
            (2, approx(320 / 350), "B", approx(math.sqrt(13 * 500 / 900 - 1)), "Z"),
        ],
    ),
    "products_ordered_together": (
        "true",
        "product_a product_b n_orders orders_a orders_b lift",
        [(1, 2, 2, 3, 2, 1)],
    ),
    "open_shipment_backlog": (
        "month(full_date) = 1",
        "full_date open_lines open_sales overdue_lines oldest_age_days",
        [
            *((date(2017, 1, 10 + age), 1, 100, 0, age) for age in range(3)),
            (date(2018, 1, 5), 2, 180, 1, 0),
        ],
    ),
    "customer_sales_ranking": (
        "true",
        "sales_rank customer_id cumulative_share",
        [(1, 1, approx(6 / 7)), (2, 2, 1)],
    ),
    "customer_cohort_retention": (
        "true",
        "cohort_month months_later n_customers total_sales",
        [("2017-01", 0, 1, 120), ("2017-01", 12, 1, 180), ("2017-12", 0, 1, 50)],
    ),
    "star_sales_by_segment": (
        "true",
        "year segment total_sales",
        [(2017, "Trade", 170), (2018, "Trade", 180)],
    ),
    "check_shipping_days": ("true", "line_no", [(2,), (5,)]),
    "name_spelling_variants": (
        "true",
        "column_name name usual_name",
        [("order_state", "north ", "North")],
    ),
    "delivery_contents": (
        "true",
        "n_lines new_items corrections resends",
        [(1, 0, 0, 1), (3, 1, 1, 1)],
    ),
    "repeated_order_items": (
        "true",
        "order_item_id n_lines n_variants excess_sales",
        [(2, 2, 2, 20)],
    ),
    "reconcile_fact_files": (
        "true",
        "fact_id problem",
        [(2, "date_mismatch"), (3, "missing"), (4, "missing")],
    ),
    "reconcile_refresh_by_month": (
        "order_month = '2018-01'",
        "raw_lines dropped_lines kept_sales",
        [(2, 0, 180)],
    ),
    "profit_by_delay": (
        "true",
        "shipments shipping_delay total_sales loss_lines",
        [(1, 3, 60, 0), (2, 0, 30, 1)],
    ),
    "late_rate_by_mode_region": (
        "true",
        "late_rate avg_delay median_delay p90_delay",
        [(approx(1 / 3), 1, 0, 3)],
    ),
    # A linear fit on 10 and 20 predicts 30 and 40; a fit on 10, 20 and 60 predicts 80.
    "forecast_backtest": (
        "metric = 'sales'",
        "step n_forecasts mae bias naive_mae",
        [(1, 2, approx(20), approx(-10), 25), (2, 1, approx(30), approx(-30), 50)],
    ),
    # The fitted sales trend is 7 + 22x.
    "labelled_months_vs_trend": (
        "metric = 'sales' AND n_days > 0",
        "actual fitted",
        [(90, approx(87))],
    ),
    # The fitted delay trend is 1.5x - 0.5.
    "forecast_delay_by_mode_region": (
        "forecast_date = '2017-03-04'",
        "predicted_delay residual_sd",
        [(approx(4), approx(math.sqrt(1.5)))],
    ),
    # Thirteen months with a mean of 350 / 13 and a slope of 610 / 182.
    "forecast_monthly_by_category": (
        "forecast_month = '2018-02'",
        "predicted_sales",
        [(approx(655 / 13),)],
    ),
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    return write_feeds(
        tmp_path_factory.mktemp("worked"),
        order_lines=LINES,
        order_line_updates=DELIVERIES,
        **FILES,
    )


@pytest.mark.parametrize("name", EXAMPLES)
def test_worked_example(spark, folder, name):
    condition, columns, expected = EXAMPLES[name]
    assert (
        rows(
            discover_queries()[name](spark, folder).filter(condition), *columns.split()
        )
        == expected
    )


def test_sales_spike_in_flat_series_is_flagged_as_outlier(spark, tmp_path):
    lines = [
        line(n, order_date=f"2018-01-{n:02}", sales_amount="160" if n == 8 else "10")
        for n in range(1, 16)
    ]
    outliers_df = discover_queries()["trend_outlier_days"](
        spark, write_feeds(tmp_path, order_lines=lines)
    )
    assert rows(outliers_df) == [
        (
            "Coast",
            date(2018, 1, 8),
            160,
            approx(20),
            approx(140 / math.sqrt(21_000 / 13)),
        )
    ]
