"""Check that streaming results match batch results regardless of batching, arrival order, duplicates and restarts."""

from __future__ import annotations

from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from tests import odd_feeds
from tests.support import (
    append_feed_file,
    assert_same_table,
    make_delivered_line,
    make_feed_df,
    rows,
    run_sql,
)
from waybill.catalog import load_sql_definition
from waybill.plans.corrections import initialize_current_lines
from waybill.sources.feeds import stream_feed
from waybill.sources.store import Transaction
from waybill.streaming import deliveries, queries

FACT_FILES = ("sales_file", "profit_file", "shipping_file")
STREAMED_FEEDS = {
    queries.stream_extract_to_staging: ("order_line_updates",),
    queries.stream_upsert_lines: ("order_line_updates",),
    queries.stream_daily_metrics: ("order_lines",),
    queries.stream_late_rate_windows: ("order_lines",),
    queries.stream_sales_profit_match: FACT_FILES,
    queries.stream_dashboard_refresh: FACT_FILES,
}


def run_with_crash_and_restart(spark, query, streamed_feeds, data_dir, monkeypatch):
    """Stream a random half of the rows, then the rest. Crash just after publishing the second batch and restart."""
    feeds = odd_feeds.build()
    output_dir = str(data_dir / "output")
    for name, all_rows in feeds.items():
        Random(name).shuffle(all_rows)
        append_feed_file(
            data_dir, name, all_rows[::2] if name in streamed_feeds else all_rows
        )
    initial_df = query(spark, str(data_dir), output_dir)
    for name in streamed_feeds:
        append_feed_file(data_dir, name, feeds[name][1::2])

    def publish_and_crash(txn, publish=Transaction.publish):
        publish(txn)
        if txn.store.marks:
            raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="InterruptedError"
    ):
        patch.setattr(Transaction, "publish", publish_and_crash)
        query(spark, str(data_dir), output_dir)
    return initial_df, query(spark, str(data_dir), output_dir)


def test_customer_keys_are_never_changed_or_reused(
    spark, odd_folder, tmp_path, monkeypatch
):
    query = queries.stream_customer_dimension
    initial_df, final_df = run_with_crash_and_restart(
        spark, query, ["order_line_updates"], tmp_path, monkeypatch
    )
    expected = run_sql(odd_folder, load_sql_definition(query))
    assert_same_table(
        final_df.drop("customer_key"), expected.drop_columns("customer_key")
    )
    assert rows(final_df, "customer_key") == rows(expected, "customer_key")
    assert set(rows(initial_df.drop("streamed_lines"))) < set(
        rows(final_df.drop("streamed_lines"))
    )


def test_batch_that_fails_before_publishing_is_applied_on_restart(
    spark, store, tmp_path, monkeypatch
):
    append_feed_file(
        tmp_path,
        "order_line_updates",
        [make_delivered_line(2, 1, order_item_id=5, sales_amount="2")],
    )
    append_feed_file(
        tmp_path,
        "order_line_updates",
        [
            make_delivered_line(1, 2, order_item_id=5),
            make_delivered_line(1, 3, order_item_id=None),
        ],
    )
    stream_df = stream_feed(
        spark, str(tmp_path), "order_line_updates", files_per_batch=1
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.delattr(deliveries, "unusable_lines")
        deliveries.stream_latest_lines(stream_df, store).awaitTermination()
    assert not store.current().has_rows(deliveries.LATEST_LINES)

    streaming_query = deliveries.stream_latest_lines(
        stream_df, store, every="100 milliseconds"
    )
    streaming_query.processAllAvailable()
    streaming_query.stop()
    assert rows(
        store.read(deliveries.LATEST_LINES),
        "order_item_id",
        "sales_value",
        "n_versions",
    ) == [(5, 2, 2)]
    assert rows(store.read("set_aside_lines"), "line_no") == [(3,)]


def test_stream_parses_timestamps_with_formats_saved_in_store(spark, store, tmp_path):
    initialize_current_lines(
        make_feed_df(spark, "order_lines", []), store, ["dd.MM.yyyy"]
    )
    append_feed_file(
        tmp_path,
        "order_line_updates",
        [make_delivered_line(1, 1, order_date="31.01.2018")],
    )
    staging_df = queries.stream_extract_to_staging(
        spark, str(tmp_path), store.root.path
    )
    assert rows(staging_df, "order_month") == [("2018-01",)]
