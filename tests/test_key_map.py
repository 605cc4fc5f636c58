"""Tests for mapping dimension surrogate keys between refreshes."""

from __future__ import annotations

import pytest

from tests.support import make_feed_df, line, rows, get_scanned_columns
from waybill.plans.key_map import RefreshOutput, key_map
from waybill.plans.staging import extract
from waybill.plans.star import build_star
from waybill.sources.store import TableStore

NULL_ATTRIBUTES = dict.fromkeys(
    ("customer_id", "cust_city", "order_region", "shipping_mode")
)
EXPORTS = {
    "old": [
        line(1, price=2.0),
        line(2, **NULL_ATTRIBUTES),
        line(3, **NULL_ATTRIBUTES),
        line(4, order_date=None),
    ],
    "new": [
        line(1, **NULL_ATTRIBUTES),
        line(2),
        line(3, order_item_id=2),
        line(4, shipping_mode=""),
    ],
    "empty": [],
}


@pytest.fixture(scope="module")
def roots(spark, tmp_path_factory) -> dict[str, str]:
    stores = {
        name: TableStore(spark, str(tmp_path_factory.mktemp(name))) for name in EXPORTS
    }
    for name, store in stores.items():
        extract(make_feed_df(spark, "order_lines", EXPORTS[name]), store)
        build_star(store, store)
    return {name: store.root.path for name, store in stores.items()}


@pytest.fixture(params=["spark", "large_scale_spark"])
def refreshes(request, roots) -> dict[str, RefreshOutput]:
    current = {
        name: TableStore(request.getfixturevalue(request.param), root).current()
        for name, root in roots.items()
    }
    return {
        name: RefreshOutput(snapshot, snapshot) for name, snapshot in current.items()
    }


def test_scans_facts_and_staging_once_per_refresh(refreshes):
    scans = get_scanned_columns(key_map(refreshes["old"], refreshes["new"]))
    assert (
        sum(columns <= {"date_id", "customer_key", "product_key"} for columns in scans)
        == 2
    )
    assert sum("shipping_ts" in columns for columns in scans) == 2


def test_maps_null_and_empty_members_and_counts_duplicate_lines(refreshes):
    assert rows(key_map(refreshes["old"], refreshes["new"])) == [
        ("dim_customer", 1, 2, "renumbered", 1, 3),
        ("dim_customer", 2, 1, "renumbered", 2, 1),
        ("dim_date", 1, 1, "same", 3, 4),
        ("dim_geography", 1, 2, "renumbered", 1, 3),
        ("dim_geography", 2, 1, "renumbered", 2, 1),
        ("dim_product", 1, None, "removed", 1, 0),
        ("dim_product", 2, 1, "renumbered", 2, 4),
        ("dim_shipping_mode", 1, 2, "renumbered", 1, 2),
        ("dim_shipping_mode", 2, 1, "renumbered", 2, 1),
        ("dim_shipping_mode", None, 3, "added", 0, 1),
    ]


def test_marks_all_members_added_when_old_star_is_empty(refreshes):
    key_map_df = key_map(refreshes["empty"], refreshes["new"])
    assert (
        rows(key_map_df, "old_key", "change", "old_lines") == [(None, "added", 0)] * 9
    )


def test_lists_only_star_members_when_staging_is_out_of_sync(refreshes):
    old, new = refreshes["old"], refreshes["new"]
    key_map_df = key_map(
        RefreshOutput(old.star, new.staging), RefreshOutput(new.star, old.staging)
    )
    modes_df = key_map_df.filter("table_name = 'dim_shipping_mode'")
    assert rows(modes_df, "old_key", "new_key", "old_lines", "new_lines") == [
        (1, 2, 2, 1),
        (2, 1, 1, 2),
        (None, 3, 0, 0),
    ]
