"""Streaming jobs over fact load files, where any row may be redelivered at any time.

The date dimension is static. As in the batch load, facts with a null value or an unknown date are dropped.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, try_divide
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from waybill.forecasting.trend import extrapolate_trends
from waybill.model import PROFIT, SALES, Metric
from waybill.operators.facts import pivot_facts, union_facts, join_fact_dates
from waybill.operators.merging import register_unseen_rows, find_affected_id_partitions
from waybill.operators.series import merge_daily_aggregates
from waybill.reports.dashboard import metric_trends
from waybill.sources.load_files import conform_to_schema
from waybill.sources.store import Transaction, TableStore
from waybill.streaming.sink import start_idempotent_sink

LINE_MARGINS = "line_margins"
PENDING_FACTS = "waiting_facts"
MATCHED_FACTS = "facts_seen_for_margins"
COUNTED_FACTS = "counted_facts"
DAILY_SERIES = "daily_series"
FORECASTS = "forecasts"

_MARGIN_COLUMN_SOURCES = {
    "full_date": (SALES, "full_date"),
    "sales_value": (SALES, "value"),
    "profit_value": (PROFIT, "value"),
}
_HAS_SALES_AND_PROFIT = "sales_value IS NOT NULL AND profit_value IS NOT NULL"


def _union_fact_streams(feeds: Mapping[Metric, DataFrame]) -> DataFrame:
    return union_facts(
        {metric: conform_to_schema(df, metric.table) for metric, df in feeds.items()}
    )


def _deduplicate_facts(
    txn: Transaction, state_table: str, batch_df: DataFrame, dates_df: DataFrame
) -> DataFrame:
    """Join the batch's facts to their dates and deduplicate them within the batch and against ``state_table``."""
    key_columns = ["fact_id", "metric"]
    facts_df = txn.keep(
        join_fact_dates(batch_df, dates_df)
        .select(*key_columns, "full_date", "value")
        .dropDuplicates(key_columns)
    )
    return register_unseen_rows(txn, state_table, facts_df, key_columns)


def _merge_partial_facts(partial_df: DataFrame) -> DataFrame:
    return partial_df.groupBy("fact_id").agg(
        *(expr(f"max({name}) AS {name}") for name in _MARGIN_COLUMN_SOURCES)
    )


def stream_margins(
    sales_df: DataFrame,
    profit_df: DataFrame,
    dates_df: DataFrame,
    store: TableStore,
    every: str | None = None,
) -> StreamingQuery:
    """Append each line to ``line_margins`` exactly once, as soon as both its sales and profit facts have arrived.

    Unmatched facts are buffered in ``waiting_facts`` with no timeout.
    """

    def match_facts(txn: Transaction, batch_df: DataFrame) -> None:
        new_facts_df = txn.keep(
            pivot_facts(
                _deduplicate_facts(txn, MATCHED_FACTS, batch_df, dates_df),
                **_MARGIN_COLUMN_SOURCES,
            )
        )
        partitions = find_affected_id_partitions(
            txn, PENDING_FACTS, new_facts_df, "fact_id"
        )
        merged_df = txn.keep(
            _merge_partial_facts(new_facts_df.unionByName(partitions.read()))
        )
        matched_df = merged_df.filter(_HAS_SALES_AND_PROFIT).withColumn(
            "margin", try_divide("profit_value", "sales_value")
        )
        txn.append({LINE_MARGINS: matched_df})
        partitions.rewrite(merged_df.filter(f"NOT ({_HAS_SALES_AND_PROFIT})"))

    with store.draft() as txn:
        schema_ddl = "fact_id bigint, full_date date, sales_value double, profit_value double, margin double"
        txn.create(LINE_MARGINS, StructType.fromDDL(schema_ddl))
    return start_idempotent_sink(
        _union_fact_streams({SALES: sales_df, PROFIT: profit_df}),
        store,
        LINE_MARGINS,
        match_facts,
        every,
        [LINE_MARGINS],
    )


def _compute_forecasts(series_df: DataFrame) -> DataFrame:
    forecast_df = extrapolate_trends(metric_trends(series_df), labels=())
    return forecast_df.selectExpr(
        "metric", "step", "n AS n_days", "n_facts", "actual_total", "predicted"
    )


def stream_forecasts(
    feeds: Mapping[Metric, DataFrame],
    dates_df: DataFrame,
    store: TableStore,
    every: str | None = None,
) -> StreamingQuery:
    """Aggregate new facts into the stored ``daily_series`` and replace ``forecasts`` after each batch.

    The forecast is refitted from the daily series alone, so its cost is independent of the number of stored facts.
    """

    def refresh_forecasts(txn: Transaction, batch_df: DataFrame) -> None:
        new_facts_df = _deduplicate_facts(txn, COUNTED_FACTS, batch_df, dates_df)
        increments_df = new_facts_df.selectExpr(
            "metric", "full_date", "1L AS n_facts", "value AS total"
        )
        txn.replace(
            {
                DAILY_SERIES: merge_daily_aggregates(
                    txn.read(DAILY_SERIES).drop("value").unionByName(increments_df)
                )
            }
        )
        txn.replace({FORECASTS: _compute_forecasts(txn.read(DAILY_SERIES))})

    with store.draft() as txn:
        schema_ddl = (
            "metric string, full_date date, n_facts bigint, total double, value double"
        )
        txn.create(DAILY_SERIES, StructType.fromDDL(schema_ddl))
        txn.create(FORECASTS, _compute_forecasts(txn.read(DAILY_SERIES)).schema)
    return start_idempotent_sink(
        _union_fact_streams(feeds), store, FORECASTS, refresh_forecasts, every
    )
