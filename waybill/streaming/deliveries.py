"""Stream raw order line deliveries into staging, the latest item versions table and the customer dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from waybill.model import CUSTOMER, DELIVERY_ORDER, STAGING, STAGING_ORDER
from waybill.operators.cleaning import clean_lines, stage_lines
from waybill.operators.dimensions import join_dimension_keys
from waybill.operators.merging import find_affected_id_partitions
from waybill.operators.versions import (
    ITEM_KEY,
    get_item_versions,
    get_latest_versions,
    unusable_lines,
)
from waybill.plans.corrections import quarantine_lines
from waybill.plans.staging import get_stored_timestamp_formats
from waybill.plans.star import extend_dimension, add_delivery_position, last_key
from waybill.sources.store import Transaction, Snapshot, TableStore
from waybill.streaming.sink import start_idempotent_sink

LATEST_LINES = "latest_lines"
CUSTOMER_ACTIVITY = "customer_activity"


def stream_to_staging(
    deliveries_df: DataFrame, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Append every incoming line to staging, with values parsed and PII columns dropped."""
    staged_df = stage_lines(
        deliveries_df, get_stored_timestamp_formats(store.current())
    )
    with store.draft() as txn:
        txn.create(STAGING, staged_df.schema)
        txn.note(STAGING_ORDER, DELIVERY_ORDER)
    return start_idempotent_sink(
        staged_df,
        store,
        STAGING,
        lambda txn, batch_df: txn.append({STAGING: batch_df}),
        every,
        [STAGING],
    )


def _get_versions_with_count(staged_df: DataFrame) -> DataFrame:
    return get_item_versions(staged_df).selectExpr("*", "1L AS n_versions")


def stream_latest_lines(
    deliveries_df: DataFrame, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Upsert each item's latest version and version count, regardless of batch arrival order."""

    def upsert_batch(txn: Transaction, batch_df: DataFrame) -> None:
        batch_df = txn.keep(batch_df)
        versions_df = _get_versions_with_count(batch_df)
        partitions = find_affected_id_partitions(
            txn, LATEST_LINES, versions_df, ITEM_KEY
        )
        partitions.rewrite(
            get_latest_versions(
                partitions.read().unionByName(versions_df),
                F.sum("n_versions").alias("n_versions"),
            )
        )
        quarantine_lines(txn, unusable_lines(batch_df))

    staged_df = stage_lines(
        deliveries_df, get_stored_timestamp_formats(store.current()), keep=[ITEM_KEY]
    )
    with store.draft() as txn:
        txn.create(LATEST_LINES, _get_versions_with_count(staged_df).schema)
    return start_idempotent_sink(staged_df, store, LATEST_LINES, upsert_batch, every)


def stream_customers(
    deliveries_df: DataFrame, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Append new members to ``dim_customer`` and log each member's line count in ``customer_activity``.

    Both tables are append-only, so surrogate keys never change once assigned.
    """

    def merge_batch(txn: Transaction, batch_df: DataFrame) -> None:
        batch_df = add_delivery_position(txn, txn.keep(batch_df))
        is_new = col(CUSTOMER.key) > last_key(txn, CUSTOMER)
        keyed_df = join_dimension_keys(
            batch_df, {CUSTOMER: extend_dimension(txn, batch_df, CUSTOMER)}
        )
        activity_df = keyed_df.groupBy(CUSTOMER.key).agg(count("*").alias("n_lines"))
        txn.append({CUSTOMER_ACTIVITY: activity_df.withColumn("added", is_new)})

    with store.draft() as txn:
        txn.create(
            CUSTOMER_ACTIVITY,
            StructType.fromDDL(f"{CUSTOMER.key} bigint, n_lines bigint, added boolean"),
        )
    lines_df = clean_lines(
        deliveries_df, get_stored_timestamp_formats(store.current())
    ).select(*DELIVERY_ORDER, *CUSTOMER.attributes)
    return start_idempotent_sink(
        lines_df,
        store,
        CUSTOMER.name,
        merge_batch,
        every,
        [CUSTOMER.name, CUSTOMER_ACTIVITY],
    )


def get_customers_with_activity(tables: Snapshot) -> DataFrame:
    """Return the customer dimension with streamed line counts and a flag for members added by the stream."""
    activity_df = (
        tables.read(CUSTOMER_ACTIVITY)
        .groupBy(CUSTOMER.key)
        .agg(bool_or("added").alias("is_new"), F.sum("n_lines").alias("streamed_lines"))
    )
    customers_df = tables.read(CUSTOMER.name)
    joined_df = customers_df.join(activity_df, CUSTOMER.key, "left").fillna(
        {"is_new": False, "streamed_lines": 0}
    )
    return joined_df.select(*customers_df.columns, "is_new", "streamed_lines")
