"""Idempotent sink that applies each micro-batch to a table store exactly once."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from waybill.sources.store import Transaction, TableStore


def start_idempotent_sink(
    stream: DataFrame,
    store: TableStore,
    name: str,
    apply_batch: Callable[[Transaction, DataFrame], None],
    trigger_interval: str | None = None,
    append_tables: Sequence[str] = (),
) -> StreamingQuery:
    """Start a streaming query that applies new and updated rows to the store.

    Each micro-batch is committed atomically with its batch ID, so a batch that Spark replays after
    a restart is detected and skipped. With ``trigger_interval``, such as ``"5 minutes"``, the query
    keeps running; otherwise it processes the available data and stops. Tables in ``append_tables``
    gain a directory with every batch and are compacted as the query runs.
    """
    last_batch_key = f"{name}.last_batch"

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= store.current().notes.get(last_batch_key, -1):
            # Fully consume the replayed batch so Spark's state store catches up with the tables.
            batch_df.write.format("noop").mode("append").save()
            return
        with store.noting(last_batch_key, batch_id).draft() as txn:
            apply_batch(txn, batch_df)
            for table in append_tables:
                txn.compact(table)

    writer = stream.writeStream.outputMode("update").foreachBatch(commit_batch)
    writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    return writer.option("checkpointLocation", store.root / f"_progress/{name}").start()
