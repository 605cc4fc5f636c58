"""Tests that surrogate key lookups, row numbering and filtering avoid repeated shuffles."""

from __future__ import annotations

import pytest

from tests.support import (
    assert_same_table,
    make_clean_lines_df,
    make_feed_df,
    make_df,
    line,
    rows,
    get_scanned_columns,
    get_shuffled_columns,
)
from waybill.model import CUSTOMER, DATE, FACT_SALES, PRODUCT, STAR_DIMENSIONS
from waybill.operators.dimensions import build_dimension
from waybill.operators.facts import build_keyed_lines
from waybill.operators.joins import join_lookups_separately
from waybill.operators.numbering import number_rows
from waybill.operators.positions import number_by_position, filter_by_position
from waybill.plans.staging import extract, read_staged
from waybill.plans.star import FACT_DIMENSIONS, build_star, last_key
from waybill.reports.star import join_dimension_attributes
from waybill.sources.scratch import materialize_to_parquet
from waybill.sources.store import TableStore

POSITIONS = [-(2**63), -65, -64, -1, *range(130), 191, 2**40, 2**63 - 1]


def test_measures_are_shuffled_once_with_multiple_large_dimensions(
    spark, large_scale_spark
):
    def build_keyed_df(session):
        raw_lines = [
            line(n * 999, customer_id=n % 3 or None, price=n % 4, sales_amount=str(n))
            for n in range(20)
        ]
        lines_df = materialize_to_parquet(make_clean_lines_df(session, raw_lines))
        return build_keyed_lines(
            lines_df,
            {
                dim: materialize_to_parquet(build_dimension(lines_df, dim))
                for dim in FACT_DIMENSIONS
            },
        )

    large_scale_df = build_keyed_df(large_scale_spark)
    assert (
        sum(
            "sales_value" in columns for columns in get_shuffled_columns(large_scale_df)
        )
        == 1
    )
    assert_same_table(large_scale_df, build_keyed_df(spark))


def test_number_rows_preserves_nulls_in_attached_columns(spark):
    attached_dfs = [make_df(spark, at=[9000, 2, 1], key=[7, None, 5])]
    numbered_df = number_rows(
        make_df(spark, at=[1, 2, 9000], text=list("abc")),
        ["at"],
        "number",
        beside=attached_dfs,
    )
    assert rows(numbered_df) == [(1, "a", 5, 1), (2, "b", None, 2), (9000, "c", 7, 3)]


@pytest.mark.parametrize(
    "session, n_shuffles", [("spark", 0), ("large_scale_spark", 1)]
)
def test_number_and_filter_by_position_shuffle_rows_only_at_large_scale(
    request, session, n_shuffles
):
    session = request.getfixturevalue(session)
    df = make_df(
        session, at=POSITIONS[::-1], text=[str(pos) for pos in POSITIONS[::-1]]
    )
    numbered_df = number_by_position(df, "at", "number")
    filtered_df = filter_by_position(
        df, "at", make_df(session, at=[*POSITIONS[::2], 190])
    )
    assert rows(numbered_df) == [
        (pos, str(pos), number) for number, pos in enumerate(POSITIONS, 1)
    ]
    assert rows(filtered_df) == [(pos, str(pos)) for pos in POSITIONS[::2]]
    for result_df in (numbered_df, filtered_df):
        assert (
            sum("text" in columns for columns in get_shuffled_columns(result_df))
            == n_shuffles
        )


def test_joining_large_dimension_attributes_shuffles_facts_once(
    spark, large_scale_spark, store
):
    lines = [line(1, cust_city=None), line(5, price=2.0, order_profit="3"), line(9)]
    extract(make_feed_df(spark, "order_lines", lines), store)
    build_star(store, store)
    star = TableStore(large_scale_spark, store.root.path).current()
    facts_df = join_dimension_attributes(star, {CUSTOMER: ["city"], PRODUCT: ["price"]})
    actual = rows(facts_df, "fact_id", "city", "price", "profit_value")
    assert actual == [(1, None, 50, 10), (2, "Aston", 2, 3), (3, "Aston", 50, 10)]
    assert (
        sum("profit_value" in columns for columns in get_shuffled_columns(facts_df))
        == 1
    )


def test_large_lookup_with_single_column_key_shares_scan(large_scale_spark):
    df = materialize_to_parquet(
        make_df(
            large_scale_spark, at=[1, 2, 3, 4], a=[1, 1, None, 2], b=[5, 5, None, 6]
        )
    )
    composite_key_df = make_df(
        large_scale_spark, a=[1, None], b=[5, None], x=["one", "unknown"]
    )
    single_key_df = make_df(large_scale_spark, b=[6, None], y=["six", "unknown"])
    _, (narrow_df,) = join_lookups_separately(
        df, [(composite_key_df, ["a", "b"]), (single_key_df, ["b"])], "at"
    )
    assert rows(narrow_df) == [
        (1, "one", None),
        (2, "one", None),
        (3, "unknown", "unknown"),
        (4, None, "six"),
    ]
    assert get_scanned_columns(narrow_df) == [{"at", "a", "b"}]


def test_span_hint_reduces_shuffles_without_changing_row_numbers(large_scale_spark):
    df = make_df(large_scale_spark, at=POSITIONS[::-1])
    numbered_dfs = [
        number_rows(df, ["at"], "number", span=span) for span in (10**8, 10**12, 10**18)
    ]
    narrow_shuffles, wide_shuffles, max_shuffles = (
        len(get_shuffled_columns(result_df)) for result_df in numbered_dfs
    )
    assert (
        narrow_shuffles
        < wide_shuffles
        < max_shuffles
        == len(get_shuffled_columns(number_rows(df, ["at"], "number")))
    )
    for result_df in numbered_dfs:
        assert rows(result_df) == [
            (pos, number) for number, pos in enumerate(POSITIONS, 1)
        ]


def test_shipping_mode_and_geography_dimensions_do_not_rescan_staging(
    large_scale_spark, tmp_path, monkeypatch
):
    store = TableStore(large_scale_spark, str(tmp_path))
    dims_from_staging = set()
    raw_lines = [
        line(-(2**63), shipping_mode=None, order_region="Hills"),
        line(2, shipping_mode="Cart", order_date=None),
        line(3, order_region=None, customer_id=None, order_date="2/1/2018 9:05"),
        line(4, order_region=None, customer_id=None, order_item_id=3),
        line(2**63 - 1, shipping_mode="", order_region="Hills"),
    ]
    extract(make_feed_df(large_scale_spark, "order_lines", raw_lines), store)

    def build_dimension_spy(lines, dimension, *args):
        if set(lines.inputFiles()) & set(read_staged(store.current())[0].inputFiles()):
            dims_from_staging.add(dimension)
        return build_dimension(lines, dimension, *args)

    monkeypatch.setattr("waybill.plans.star.build_dimension", build_dimension_spy)
    build_star(store, store)
    star = store.current()
    assert rows(star.read("dim_shipping_mode")) == [("", 3), ("Barge", 2), (None, 1)]
    assert rows(star.read("dim_geography"), "geography_id", "region") == [
        (1, "Hills"),
        (2, None),
    ]
    facts = rows(star.read(FACT_SALES.name), FACT_SALES.key, DATE.key, CUSTOMER.key)
    assert (
        facts == [(1, 1, 1), (2, 2, 2), (3, 1, 2), (4, 1, 1)]
        and last_key(star, FACT_SALES) == 4
    )
    assert dims_from_staging == set(FACT_DIMENSIONS)
