"""Merge a batch into a stored table by rewriting only the affected partitions.

Tables keyed by id are range-partitioned. Ids increase over time and corrections target recent lines,
so a batch affects few ranges, whereas it would affect every hash bucket. Each time a table exceeds
its capacity, the capacity grows fourfold and one merge rewrites the whole table into more partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit, to_date

from waybill.operators.joins import unseen
from waybill.sources.store import Transaction

ROWS_PER_PART = 2_000_000
MAX_PARTITIONS = 16_384


class AffectedPartitions:
    """The partitions of a stored table affected by ``incoming_df``, which must have the table's schema.

    ``partition_expr`` must have low cardinality (e.g. years or id ranges), as its values are collected to the driver.
    """

    def __init__(
        self,
        txn: Transaction,
        table: str,
        incoming_df: DataFrame,
        partition_expr: Column,
        *,
        whole_table: bool = False,
    ):
        self._draft = txn
        self._table = table
        self._part = partition_expr
        self._labels = None
        if not whole_table:
            self._labels = [
                value
                for (value,) in incoming_df.select(partition_expr.cast("string"))
                .distinct()
                .collect()
            ]
        txn.create(table, incoming_df.schema)

    def read(self) -> DataFrame:
        """Read the current contents of the affected partitions."""
        return self._draft.read(self._table, self._labels)

    def covers(self, partition_value: Column) -> Column:
        """Return a predicate for whether ``partition_value`` identifies an affected partition."""
        return (
            lit(True)
            if self._labels is None
            else partition_value.cast("string").isin(self._labels)
        )

    def add(self, df: DataFrame) -> None:
        """Append rows that belong to the affected partitions."""
        self.rewrite(self.read().unionByName(df))

    def rewrite(self, df: DataFrame) -> None:
        """Overwrite the affected partitions with ``df``."""
        if self._labels != []:
            self._draft.replace_parts(self._table, df, self._part, self._labels)


def _compute_capacity(n_rows: int) -> int:
    capacity = ROWS_PER_PART
    while capacity < n_rows:
        capacity *= 4
    return capacity


def _id_range_partition(key: str, capacity: int) -> Column:
    """Build the partition expression. Ids wrap around past the capacity, so sparse ids add no extra partitions."""
    n_partitions = min(capacity // ROWS_PER_PART, MAX_PARTITIONS)
    return expr(f"pmod({key} DIV {capacity // n_partitions}, {n_partitions})")


def _row_count_metadata_key(table: str) -> str:
    return f"{table}.rows_offered"


def overwrite_by_id_range(
    txn: Transaction, table: str, df: DataFrame, key: str, at_most: int
) -> None:
    """Overwrite a table of up to ``at_most`` rows, partitioned by id range for ``find_affected_id_partitions``."""
    txn.replace_parts(table, df, _id_range_partition(key, _compute_capacity(at_most)))
    txn.note(_row_count_metadata_key(table), at_most)


def find_affected_id_partitions(
    txn: Transaction, table: str, incoming_df: DataFrame, key: str
) -> AffectedPartitions:
    """Return the id-range partitions that merging ``incoming_df`` must rewrite, and update the row count metadata."""
    old_count = txn.notes.get(_row_count_metadata_key(table), 0)
    new_count = old_count + incoming_df.count()
    txn.note(_row_count_metadata_key(table), new_count)
    needs_repartition = _compute_capacity(new_count) != _compute_capacity(old_count)
    return AffectedPartitions(
        txn,
        table,
        incoming_df,
        _id_range_partition(key, _compute_capacity(new_count)),
        whole_table=needs_repartition,
    )


def id_range(txn: Transaction, table: str, key: str) -> Column:
    """Return the current partition expression of a table partitioned by id range."""
    return _id_range_partition(
        key, _compute_capacity(txn.notes.get(_row_count_metadata_key(table), 0))
    )


def register_unseen_rows(
    txn: Transaction, table: str, df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is not yet in ``table``, and insert those keys into it.

    Keys must be unique and start with an id column. Only the id ranges of the incoming rows are read,
    and only those with a new key are rewritten.
    """
    partitions = AffectedPartitions(
        txn, table, df.select(*on), id_range(txn, table, on[0])
    )
    if txn.folders(table):
        df = txn.keep(unseen(df, partitions.read(), on))
    find_affected_id_partitions(txn, table, df.select(*on), on[0]).add(df.select(*on))
    return df


def find_affected_arrival_partitions(
    txn: Transaction, table: str, incoming_df: DataFrame
) -> AffectedPartitions:
    """Return the partitions affected by ``incoming_df`` in a table of delivered lines partitioned by arrival date."""
    return AffectedPartitions(txn, table, incoming_df, to_date("received_at"))
