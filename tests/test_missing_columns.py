"""Tests that jobs fail when an input file is missing a column instead of reading it as nulls."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import append_feed_file, make_delivered_line, make_feed_table, line
from waybill.operators.columns import MissingColumnsError
from waybill.plans.queries import extract_to_staging, upsert_corrected_lines
from waybill.sources.feeds import feed_path
from waybill.steps.cleaning import drop_unused_columns
from waybill.streaming.queries import stream_upsert_lines


def write_feeds_with_missing_column(
    data_dir, feed_name: str, column: str, filename: str
) -> str:
    """Write both order feeds, then add a file without ``column`` to the named feed."""
    append_feed_file(data_dir, "order_lines", [line(1)])
    append_feed_file(data_dir, "order_line_updates", [make_delivered_line(1, 1)])
    pq.write_table(
        make_feed_table(feed_name, [make_delivered_line(2, 2)]).drop_columns(column),
        f"{feed_path(data_dir, feed_name)}/{filename}",
    )
    return str(data_dir)


@pytest.mark.parametrize("file", ["0.parquet", "z.parquet"])
@pytest.mark.parametrize(
    ("job", "name", "column"),
    [
        (extract_to_staging, "order_lines", "sales_amount"),
        (extract_to_staging, "order_lines", "latitude"),
        (upsert_corrected_lines, "order_line_updates", "order_item_id"),
        (upsert_corrected_lines, "order_line_updates", "received_at"),
    ],
)
def test_job_fails_on_missing_column_before_writing(
    spark, store, tmp_path, job, name, column, file
):
    with pytest.raises(MissingColumnsError, match=column):
        job(
            spark,
            write_feeds_with_missing_column(tmp_path, name, column, file),
            store.root.path,
        )
    assert not store.root.names("*")


def test_drop_unused_columns_raises_on_missing_pii_column(spark, tmp_path):
    with pytest.raises(MissingColumnsError, match="z.parquet: customer_email"):
        drop_unused_columns(
            spark,
            write_feeds_with_missing_column(
                tmp_path, "order_lines", "customer_email", "z.parquet"
            ),
        )


def test_stream_fails_on_missing_column(spark, store, tmp_path):
    data_dir = write_feeds_with_missing_column(
        tmp_path, "order_line_updates", "sales_amount", "z.parquet"
    )
    with pytest.raises(
        StreamingQueryException, match="order_line_updates: sales_amount"
    ):
        stream_upsert_lines(spark, data_dir, store.root.path)
    assert not store.current().has_rows("latest_lines")
