"""Full refresh and incremental load of the star schema's five dimensions and three fact tables."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from pyspark.sql.types import StructType

from waybill.model import (
    CUSTOMER,
    DATE,
    DELIVERY_ORDER,
    FACT_SALES,
    TIMESTAMP_FORMATS_KEY,
    POSITION_ORDER,
    PRODUCT,
    STAR_DIMENSIONS,
    STAR_TABLES,
    Dimension,
    Table,
)
from waybill.operators.cleaning import HAS_VALID_DATES, stage_lines, filter_valid_lines
from waybill.operators.dimensions import (
    join_dimension_keys,
    build_dimension,
    get_first_occurrences,
    get_existing_members,
    build_new_members,
)
from waybill.operators.facts import build_keyed_lines, star_facts
from waybill.operators.joins import unseen
from waybill.operators.merging import find_affected_arrival_partitions
from waybill.operators.numbering import MAX_SPAN, number_rows
from waybill.plans.staging import read_staged, get_stored_timestamp_formats
from waybill.session import run_in_parallel, default_zstd_compression
from waybill.sources.folders import Folder
from waybill.sources.formats import write_files
from waybill.sources.store import Transaction, Snapshot, TableStore

log = logging.getLogger(__name__)

APPLIED_LINES = "applied_lines"
LAST_KEY = "last_key"

# Dimensions referenced by the fact tables. The widest is joined first to reduce the size of later shuffles.
FACT_DIMENSIONS = (CUSTOMER, PRODUCT, DATE)
# The remaining dimensions (shipping mode and geography) have low cardinality regardless of input size.
OTHER_DIMENSIONS = tuple(
    dimension for dimension in STAR_DIMENSIONS if dimension not in FACT_DIMENSIONS
)
OTHER_ATTRIBUTES = tuple(
    column for dimension in OTHER_DIMENSIONS for column in dimension.attributes
)


def last_key(snapshot: Snapshot, table: Dimension | Table) -> int:
    """Return the highest assigned key, or 0 if none. Scans the table only if its metadata lacks the value."""
    stored_key = snapshot.table_note(table.name, LAST_KEY)
    return (
        snapshot.read(table.name)
        .selectExpr(f"coalesce(max({table.key}), 0)")
        .first()[0]
        if stored_key is None
        else stored_key
    )


def _record_last_key(
    draft: Transaction,
    table: Dimension | Table,
    new_rows: DataFrame,
    key_offset: int = 0,
) -> None:
    """Save the highest key as metadata. New keys are contiguous, so a count (read from Parquet footers) suffices."""
    draft.note_table(table.name, LAST_KEY, key_offset + new_rows.count())


def write_dimensions(
    draft: Transaction,
    lines: DataFrame,
    dimensions: Iterable[Dimension],
    order_by: Sequence[str],
    span: int = MAX_SPAN,
) -> None:
    """Build and write the dimensions in parallel. Each reads only the columns it needs."""

    def write(dimension: Dimension) -> None:
        draft.replace(
            {dimension.name: build_dimension(lines, dimension, order_by, span)}
        )

    run_in_parallel(draft.spark, write, dimensions)


def extend_dimension(
    draft: Transaction, lines: DataFrame, dimension: Dimension
) -> DataFrame:
    """Append new members from ``lines`` to a stored dimension and return all members the lines reference.

    The lines are ordered by ``position``. The stored dimension is scanned once; the remaining work scales with
    the size of the delivery.
    """
    existing_members = draft.keep(
        get_existing_members(lines, dimension, draft.read(dimension.name))
    )
    key_offset = last_key(draft, dimension)
    parts = draft.append(
        {
            dimension.name: build_new_members(
                lines, dimension, existing_members, POSITION_ORDER, key_offset
            )
        }
    )
    new_members = draft.read(dimension.name, parts)
    _record_last_key(draft, dimension, new_members, key_offset)
    return existing_members.unionByName(new_members)


def add_delivery_position(draft: Transaction, lines: DataFrame) -> DataFrame:
    """Add a 1-based ``position`` to delivered lines so downstream steps can sort on a single column."""
    return draft.keep(
        number_rows(lines.drop(*POSITION_ORDER), DELIVERY_ORDER, *POSITION_ORDER)
    )


def _summarize_lines(
    draft: Transaction, lines: DataFrame, order_by: Sequence[str]
) -> tuple[DataFrame, int, int]:
    """Compute the first line per shipping mode and geography, the line count and the position span in one pass."""
    position = col(order_by[-1]).cast("bigint")
    aggregates = (
        count("*").alias("n_lines"),
        F.min(position).alias("lowest"),
        F.max(position).alias("highest"),
    )
    first_lines = draft.keep(
        get_first_occurrences(lines, OTHER_ATTRIBUTES, order_by, aggregates)
    )
    n_lines, min_position, max_position = (
        first_lines.selectExpr("sum(n_lines)", "min(lowest)", "max(highest)")
        .fillna(0)
        .first()
    )
    return first_lines, n_lines, max_position - min_position


def build_star(staging: TableStore, star: TableStore) -> None:
    """Rebuild all eight tables from staging. Keys are assigned once and reused for the three fact tables."""
    staging_snapshot = staging.current()
    lines, order_by = read_staged(staging_snapshot)
    with star.draft() as draft:
        first_lines, n_lines, span = _summarize_lines(draft, lines, order_by)
        write_dimensions(draft, first_lines, OTHER_DIMENSIONS, order_by, span)
        write_dimensions(draft, lines, FACT_DIMENSIONS, order_by, span)
        keyed_lines = build_keyed_lines(
            lines,
            {dimension: draft.read(dimension.name) for dimension in FACT_DIMENSIONS},
            order_by,
            span,
        )
        with default_zstd_compression(draft.spark):
            draft.replace(star_facts(draft.keep(keyed_lines)))
        draft.note_table(FACT_SALES.name, LAST_KEY, n_lines)
        run_in_parallel(
            draft.spark,
            lambda dim: _record_last_key(draft, dim, draft.read(dim.name)),
            STAR_DIMENSIONS,
        )
        draft.drop(APPLIED_LINES)
        draft.create(
            APPLIED_LINES,
            StructType.fromDDL("line_no bigint, received_at timestamp, fact_id bigint"),
        )
        draft.note(
            TIMESTAMP_FORMATS_KEY, get_stored_timestamp_formats(staging_snapshot)
        )


def append_deliveries(deliveries: DataFrame, star: TableStore) -> None:
    """Append raw delivered lines to a stored star schema, assigning the same keys as a full rebuild would.

    Lines are parsed with the stored timestamp formats, and existing facts and members are never rewritten.
    ``applied_lines`` maps each line to its fact and is committed with the facts, so replays and restarts are idempotent.
    """
    with star.draft() as draft:
        staged_lines = draft.keep(
            stage_lines(deliveries, get_stored_timestamp_formats(draft))
        )
        if n_dropped := staged_lines.filter(f"NOT ({HAS_VALID_DATES})").count():
            log.warning(
                "Delivered lines that lack a valid date and become no facts: %d",
                n_dropped,
            )

        applied_partitions = find_affected_arrival_partitions(
            draft, APPLIED_LINES, staged_lines
        )
        lines = add_delivery_position(
            draft,
            unseen(
                filter_valid_lines(staged_lines),
                applied_partitions.read(),
                DELIVERY_ORDER,
            ),
        )
        if lines.isEmpty():
            return
        member_dfs = run_in_parallel(
            draft.spark, partial(extend_dimension, draft, lines), STAR_DIMENSIONS
        )
        members = dict(zip(STAR_DIMENSIONS, member_dfs))
        key_offset = last_key(draft, FACT_SALES)
        keyed_lines = join_dimension_keys(
            lines, {dimension: members[dimension] for dimension in FACT_DIMENSIONS}
        )
        keyed_lines = draft.keep(
            keyed_lines.withColumn("fact_id", key_offset + col("position"))
        )
        draft.append(star_facts(keyed_lines))
        _record_last_key(draft, FACT_SALES, keyed_lines, key_offset)
        applied_partitions.add(keyed_lines.select(*DELIVERY_ORDER, "fact_id"))


def export_star(star: Snapshot, folder: str, file_format: str = "parquet") -> None:
    """Export a snapshot's eight tables to ``<folder>/<table>`` as plain files, readable without a table store.

    The folder must be new or empty. A ``_SUCCESS`` marker is created once all tables are written.
    """
    target = Folder(star.spark, folder)
    tables = {name: star.read(name) for name in STAR_TABLES}
    if target.names("*"):
        raise FileExistsError(f"{folder} is not empty")
    run_in_parallel(
        star.spark,
        lambda name: write_files(tables[name], target / name, file_format),
        tables,
    )
    target.create_text("_SUCCESS", "")
