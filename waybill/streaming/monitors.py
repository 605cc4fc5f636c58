"""Streaming aggregations over raw order lines. State is limited to a few values per calendar day."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, expr, window, year
from pyspark.sql.streaming import StreamingQuery

from waybill.operators.cleaning import clean_lines
from waybill.operators.joins import null_safe_join
from waybill.operators.merging import AffectedPartitions
from waybill.plans.staging import get_stored_timestamp_formats
from waybill.sources.store import Transaction, TableStore
from waybill.streaming.sink import start_idempotent_sink

DAILY_METRICS = "daily_metrics"
LATE_RATE_WINDOWS = "late_rate_windows"


def _start_aggregate_upsert(
    aggregated_df: DataFrame,
    store: TableStore,
    table: str,
    key_columns: Sequence[str],
    every: str | None,
) -> StreamingQuery:
    """Upsert changed aggregate rows, rewriting only affected year partitions. The first key column must be a date."""

    def upsert_batch(txn: Transaction, batch_df: DataFrame) -> None:
        updates_df = txn.keep(batch_df)
        partitions = AffectedPartitions(txn, table, updates_df, year(key_columns[0]))
        partitions.rewrite(
            null_safe_join(
                partitions.read(), updates_df, key_columns, "left_anti"
            ).unionByName(updates_df)
        )

    with store.draft() as txn:
        txn.create(table, aggregated_df.schema)
    return start_idempotent_sink(aggregated_df, store, table, upsert_batch, every)


def stream_daily_metrics(
    raw_df: DataFrame, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Maintain the line count, total sales, total profit, average delay and late line count per order date."""
    daily_metrics_df = (
        clean_lines(raw_df, get_stored_timestamp_formats(store.current()))
        .groupBy(col("order_day").alias("full_date"))
        .agg(
            count("*").alias("n_lines"),
            F.sum("sales_value").alias("total_sales"),
            F.sum("profit_value").alias("total_profit"),
            avg("shipping_delay").alias("avg_delay"),
            count_if("is_late").alias("late_lines"),
        )
    )
    return _start_aggregate_upsert(
        daily_metrics_df, store, DAILY_METRICS, ["full_date"], every
    )


def stream_late_rates(
    raw_df: DataFrame, store: TableStore, every: str | None = None, window_days: int = 7
) -> StreamingQuery:
    """Maintain each shipping mode's late rate over sliding windows of shipping time that start every midnight."""
    windowed_df = (
        clean_lines(raw_df, get_stored_timestamp_formats(store.current()))
        .filter("shipping_delay IS NOT NULL")
        .groupBy(window("shipping_ts", f"{window_days} days", "1 day"), "shipping_mode")
        .agg(
            count("*").alias("shipments"),
            count_if("is_late").alias("late_shipments"),
            expr("count_if(is_late) / count(*) AS late_rate"),
            F.max("shipping_delay").alias("max_delay"),
        )
    )
    late_rates_df = windowed_df.selectExpr(
        "window.start AS window_start", *windowed_df.columns[1:]
    )
    return _start_aggregate_upsert(
        late_rates_df,
        store,
        LATE_RATE_WINDOWS,
        ["window_start", "shipping_mode"],
        every,
    )
