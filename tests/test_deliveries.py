"""Tests for nightly incremental loads: star schema appends, upserts into current lines and monthly restatements."""

from __future__ import annotations

import pytest

from tests import odd_feeds
from tests.support import (
    assert_same_table,
    make_clean_lines_df,
    make_delivered_line,
    make_feed_df,
    line,
    rows,
    write_feeds,
)
from waybill.datasets import open_warehouse
from waybill.model import LOOKUP_TABLES, NAME_DIMENSIONS, STAR_TABLES
from waybill.operators import merging
from waybill.plans import corrections, queries, runs
from waybill.plans.corrections import (
    CURRENT_LINES,
    MONTHLY_SALES,
    QUARANTINED_LINES,
    merge_deliveries,
)
from waybill.plans.lookups import merge_lookups
from waybill.plans.staging import extract
from waybill.plans.star import LAST_KEY, append_deliveries, build_star
from waybill.sources.store import Snapshot, TableStore


def stop(*arguments):
    raise InterruptedError


def build_star_schema(spark, store_root, lines) -> TableStore:
    store = TableStore(spark, str(store_root))
    extract(make_feed_df(spark, "order_lines", lines), store)
    build_star(store, store)
    return store


def test_incremental_append_matches_full_rebuild_after_failure_and_replay(
    spark, tmp_path, monkeypatch
):
    feeds = odd_feeds.build()
    initial_lines = sorted(feeds["order_lines"], key=lambda row: row["line_no"])
    updates = sorted(
        feeds["order_line_updates"],
        key=lambda row: (row["received_at"], row["line_no"]),
    )
    rebuilt_store = build_star_schema(
        spark,
        tmp_path / "full",
        [{**row, "line_no": n} for n, row in enumerate(initial_lines + updates)],
    )
    incremental_store = build_star_schema(spark, tmp_path / "grown", initial_lines)
    initial_snapshot = incremental_store.current()

    append_deliveries(
        make_feed_df(spark, "order_line_updates", updates[:60]), incremental_store
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr("waybill.plans.star.star_facts", stop)
        append_deliveries(
            make_feed_df(spark, "order_line_updates", updates), incremental_store
        )
    append_deliveries(
        make_feed_df(spark, "order_line_updates", updates), incremental_store
    )
    final_snapshot = incremental_store.current()
    append_deliveries(
        make_feed_df(spark, "order_line_updates", updates[:100]), incremental_store
    )

    assert incremental_store.current().version == final_snapshot.version
    for table_name in STAR_TABLES:
        assert_same_table(
            final_snapshot.read(table_name), rebuilt_store.read(table_name)
        )
        assert set(initial_snapshot.folders(table_name)) <= set(
            final_snapshot.folders(table_name)
        )


def test_merge_restates_only_affected_months_and_is_idempotent(
    spark, store, monkeypatch
):
    order_dates = ["2018-01-05", "2018-02-05", "2018-03-05", "2018-04-05"]
    initial_lines = [line(n, order_date=day) for n, day in enumerate(order_dates)]
    corrections.initialize_current_lines(
        make_feed_df(spark, "order_lines", initial_lines), store
    )
    corrections.initialize_monthly_sales(store)
    unaffected_paths = store.current().folders(MONTHLY_SALES, ["2018-04"])
    first_batch = [
        make_delivered_line(
            1, 1, order_item_id=0, order_date="2018-02-09", sales_amount="7"
        ),
        make_delivered_line(1, 2, order_item_id=None),
        make_delivered_line(1, 3, order_item_id=2, order_date="?"),
    ]
    second_batch = [
        make_delivered_line(
            2, 4, order_item_id=0, order_date="2018-03-09", sales_amount=None
        ),
        make_delivered_line(
            2, 6, order_item_id=50, order_date="2018-07-01", sales_amount="2"
        ),
        make_delivered_line(2, 5, order_item_id=50, order_date="2018-06-01"),
    ]

    assert merge_deliveries(
        make_feed_df(spark, "order_line_updates", first_batch), store
    ) == ["2018-01", "2018-02"]
    version = store.current().version
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(corrections, "_restate_months", stop)
        merge_deliveries(make_feed_df(spark, "order_line_updates", second_batch), store)
    assert store.current().version == version
    assert merge_deliveries(
        make_feed_df(spark, "order_line_updates", second_batch), store
    ) == ["2018-02", "2018-03", "2018-07"]
    assert (
        merge_deliveries(
            make_feed_df(spark, "order_line_updates", first_batch + second_batch[2:]),
            store,
        )
        == []
    )

    monthly_sales = rows(store.read(MONTHLY_SALES))
    assert monthly_sales == [
        ("2018-02", 1, 100),
        ("2018-03", 2, 100),
        ("2018-04", 1, 100),
        ("2018-07", 1, 2),
    ]
    assert store.current().folders(MONTHLY_SALES, ["2018-04"]) == unaffected_paths
    items = rows(
        corrections.with_change_type(store.read(CURRENT_LINES)),
        "order_item_id",
        "change",
        "source_line_no",
    )
    assert items == [
        (0, "updated", 4),
        (1, "kept", 1),
        (2, "kept", 2),
        (3, "kept", 3),
        (50, "inserted", 6),
    ]
    assert rows(store.read(QUARANTINED_LINES), "line_no", "reason") == [
        (2, "missing_item_id"),
        (3, "invalid_dates"),
    ]
    assert "customer_email" not in store.read(QUARANTINED_LINES).columns


def test_merge_lookups_is_idempotent(spark, store, odd_folder):
    lines_df = make_clean_lines_df(
        spark,
        [
            line(n, shipping_mode=mode)
            for n, mode in enumerate(["Zeppelin", "Canoe", None])
        ],
    )
    merge_lookups(lines_df, open_warehouse(spark, odd_folder).lookups(), store)
    assert rows(store.read("mode_lookup").filter("is_new")) == [
        (13, "Zeppelin", True),
        (14, "Canoe", True),
    ]

    merged_lookups = {
        dimension: store.read(table.file)
        for dimension, table in zip(NAME_DIMENSIONS, LOOKUP_TABLES)
    }
    merge_lookups(lines_df, merged_lookups, store)
    for previous_df, table in zip(merged_lookups.values(), LOOKUP_TABLES):
        assert rows(store.read(table.file)) == [
            (*member, False) for member in rows(previous_df.drop("is_new"))
        ]


def test_lookup_ids_are_stable_across_exports_and_used_by_loader(
    spark, store, tmp_path
):
    for category in ("Kites", "Tents"):
        data_dir = write_feeds(
            tmp_path / category,
            order_lines=[line(1, category_name=category)],
            category_lookup=[(1, "Ropes")],
        )
        queries.merge_new_lookup_names(spark, data_dir, store.root.path)
    warehouse = runs.run_load(
        spark,
        data_dir,
        str(tmp_path / "warehouse"),
        tables=LOOKUP_TABLES,
        lookups=store.root.path,
    )
    assert rows(warehouse.read("dim_category")) == [
        (1, "Ropes"),
        (2, "Kites"),
        (3, "Tents"),
    ]
    assert rows(
        queries.resolve_lookup_keys(spark, data_dir, store.root.path), "category_id"
    ) == [(3,)]


def test_deliveries_are_parsed_with_stored_timestamp_formats(spark, store):
    dates = {"order_date": "31.01.2018", "shipping_date": "02.02.2018"}
    initial_df = make_feed_df(spark, "order_lines", [line(1, **dates)])
    extract(initial_df, store, ["dd.MM.yyyy"])
    build_star(store, store)
    corrections.initialize_current_lines(initial_df, store)
    assert store.current().table_note("fact_sales", LAST_KEY) == 1
    for job in (append_deliveries, merge_deliveries):
        job(
            make_feed_df(
                spark, "order_line_updates", [make_delivered_line(1, 2, **dates)]
            ),
            store,
        )
    assert store.read("fact_sales").count() == store.read(CURRENT_LINES).count() == 2
    assert store.current().table_note("fact_sales", LAST_KEY) == 2


def test_restatement_prunes_partitions_to_delivered_id_ranges(
    spark, store, monkeypatch
):
    monkeypatch.setattr(merging, "ROWS_PER_PART", 10)
    corrections.initialize_current_lines(
        make_feed_df(spark, "order_lines", map(line, range(100))), store
    )
    corrections.initialize_monthly_sales(store)
    scanned_dir_counts = []

    def read_spy(snapshot, name, parts=None, original_read=Snapshot.read):
        scanned_dir_counts.append(len(snapshot.folders(name, parts)))
        return original_read(snapshot, name, parts)

    monkeypatch.setattr(Snapshot, "read", read_spy)
    merge_deliveries(
        make_feed_df(
            spark, "order_line_updates", [make_delivered_line(1, 5, sales_amount="1")]
        ),
        store,
    )
    assert max(scanned_dir_counts) == 1 and rows(store.read(MONTHLY_SALES)) == [
        ("2018-01", 100, 9901)
    ]
