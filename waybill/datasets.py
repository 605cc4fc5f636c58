"""Standard views of a data folder, used as inputs to the named queries.

The folder contains either raw feeds or a table store with published staging or warehouse tables.
Stored tables are already typed and deduplicated, so reading them skips most of the processing.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession

from waybill.model import (
    DIM_DATE,
    LOOKUP_TABLES,
    METRICS,
    NAME_DIMENSIONS,
    STAGING,
    STAGING_ORDER,
    WAREHOUSE_TABLES,
    Dimension,
    Metric,
    Table,
)
from waybill.operators.cleaning import clean_lines, with_order_day, filter_valid_lines
from waybill.operators.facts import (
    get_valid_dates,
    union_facts,
    join_fact_dates,
    filter_complete_facts,
)
from waybill.operators.series import daily_series
from waybill.sources.feeds import read_feed
from waybill.sources.load_files import conform_to_schema
from waybill.sources.store import Snapshot, TableStore


def read_clean_lines(
    spark: SparkSession, folder: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Read the typed order lines that have both dates, without deduplicating them."""
    snapshot = TableStore(spark, folder).current()
    if keep or STAGING not in snapshot:
        return clean_lines(read_feed(spark, folder, "order_lines"), keep=keep)
    lines = with_order_day(filter_valid_lines(snapshot.read(STAGING)))
    *leading_sort_cols, position_col = snapshot.notes[STAGING_ORDER]
    # Line numbers from streamed deliveries are not sequential, so drop them to make dependent queries fail.
    return (
        lines.drop("line_no")
        if leading_sort_cols
        else lines.withColumn("line_no", lines[position_col])
    )


class WarehouseView(ABC):
    """Source-independent read interface for the warehouse's date, lookup and fact tables."""

    has_copies: ClassVar[bool]

    @abstractmethod
    def table(self, table: Table) -> DataFrame:
        """Read a table using the warehouse's column names."""

    @abstractmethod
    def dates(self) -> DataFrame:
        """Return ``date_id`` and ``full_date`` for valid dates, with one row per ID."""

    def lookups(self) -> dict[Dimension, DataFrame]:
        """Return the shipping mode, region and category lookup tables."""
        return {
            dimension: self.table(table)
            for dimension, table in zip(NAME_DIMENSIONS, LOOKUP_TABLES)
        }

    def fact_rows(self, metrics: Sequence[Metric] = METRICS) -> DataFrame:
        """Union the fact tables for the given metrics."""
        return union_facts({metric: self.table(metric.table) for metric in metrics})

    def dated_facts(self, metrics: Sequence[Metric] = METRICS) -> DataFrame:
        """Join facts with a non-null value to valid dates, leaving deduplication to the caller."""
        return join_fact_dates(self.fact_rows(metrics), self.dates())

    def loaded_facts(self, metrics: Sequence[Metric] = METRICS) -> DataFrame:
        """Return the dated facts without duplicates."""
        facts = self.dated_facts(metrics)
        return facts.distinct() if self.has_copies else facts

    def daily_series(self, metrics: Sequence[Metric] = METRICS) -> DataFrame:
        """Aggregate the loaded facts into the dashboard's daily time series."""
        return daily_series(
            filter_complete_facts(self.fact_rows(metrics)),
            self.dates(),
            metrics,
            has_copies=self.has_copies,
        )


@dataclass
class StoredWarehouse(WarehouseView):
    """Warehouse view backed by a published snapshot."""

    tables: Snapshot
    has_copies = False

    def table(self, table: Table) -> DataFrame:
        return self.tables.read(table.name)

    def dates(self) -> DataFrame:
        return self.table(DIM_DATE).select("date_id", "full_date")


@dataclass
class LoadFileWarehouse(WarehouseView):
    """Read-only warehouse view that applies the loader's date and fact rules to a folder's load files."""

    spark: SparkSession
    folder: str
    published: Snapshot
    has_copies = True

    def table(self, table: Table) -> DataFrame:
        if table.file in self.published:
            return conform_to_schema(self.published.read(table.file), table)
        return conform_to_schema(read_feed(self.spark, self.folder, table.file), table)

    def dates(self) -> DataFrame:
        return get_valid_dates(self.table(DIM_DATE))


def open_warehouse(spark: SparkSession, folder: str) -> WarehouseView:
    """Open the folder's published warehouse, falling back to its load files."""
    snapshot = TableStore(spark, folder).current()
    is_stored = all(table.name in snapshot for table in WAREHOUSE_TABLES)
    return (
        StoredWarehouse(snapshot)
        if is_stored
        else LoadFileWarehouse(spark, folder, snapshot)
    )
