"""Global row numbers and running totals without a single-partition sort.

Both split the ordered rows into consecutive ranges, process each range in parallel, and add
an offset from the preceding ranges.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    shiftright,
)

from waybill.operators.joins import null_safe_join
from waybill.operators.sizes import has_small_sources
from waybill.sources.scratch import checkpoint_dataframe

# A block spans 2**12 positions. Two coarser levels of 2**18 blocks each leave 16 of a position's
# 64 bits, so no window partition ever exceeds 2**18 rows.
BLOCK_BITS = 12
COARSER_BITS = (18, 18)
TOP_BITS = 16
MAX_SPAN = 2**64 - 1
# A slice holds at most 2**16 rows.
SLICE_BITS = 16


def _partition_by_clause(by: Sequence[str]) -> str:
    return f"PARTITION BY {', '.join(by)}" if by else ""


def _preceding_sum_sql(
    value_col: str, by: Sequence[str], order_by: Sequence[str]
) -> str:
    return f"sum({value_col}) OVER ({_partition_by_clause(by)} ORDER BY {', '.join(order_by)} ROWS UNBOUNDED PRECEDING) - {value_col}"


def _choose_block_levels(span: int) -> Sequence[int]:
    """Return the fewest coarser levels that keep positions up to ``span`` apart within the top-level block limit."""
    for n_levels in range(len(COARSER_BITS)):
        if span >> (BLOCK_BITS + sum(COARSER_BITS[:n_levels])) < 2**TOP_BITS - 1:
            return COARSER_BITS[:n_levels]
    return COARSER_BITS


def _compute_block_offsets(
    blocks_df: DataFrame, per: Sequence[str], levels: Sequence[int]
) -> DataFrame:
    """Count the rows preceding each block: its offset within its parent block plus the parent's offset."""
    if not levels:
        return blocks_df.selectExpr(
            *per, "_block", f"{_preceding_sum_sql('_size', per, ['_block'])} AS _offset"
        )
    parent = f"shiftright(_block, {levels[0]})"
    parent_sizes_df = blocks_df.groupBy(*per, expr(f"{parent} AS _block")).agg(
        F.sum("_size").alias("_size")
    )
    parent_offsets_df = _compute_block_offsets(parent_sizes_df, per, levels[1:]).toDF(
        *per, "_parent", "_start"
    )
    local_offset = _preceding_sum_sql("_size", [*per, parent], ["_block"])
    local_offsets_df = blocks_df.selectExpr(
        "*", f"{parent} AS _parent", f"{local_offset} AS _within"
    )
    joined_df = null_safe_join(
        local_offsets_df, parent_offsets_df, [*per, "_parent"], "left"
    )
    return joined_df.selectExpr(*per, "_block", "_start + _within AS _offset")


def number_rows(
    df: DataFrame,
    order_by: Sequence[str],
    name: str,
    *,
    per: Sequence[str] = (),
    counted: DataFrame | None = None,
    beside: Sequence[DataFrame] = (),
    span: int = MAX_SPAN,
) -> DataFrame:
    """Add a 1-based row number column ``name``, ordered by ``order_by`` within each ``per`` group.

    ``order_by`` must have no ties. A single sort column must be a non-null integer position, such as a line
    number. Each block is then a fixed range of positions, so its size is bounded regardless of skew and
    numbering is deterministic across task retries. ``counted`` is a DataFrame with the same positions
    that is cheaper to compute than ``df``. Multiple sort columns, of any types, use a range sort.

    Each DataFrame in ``beside`` holds extra columns for the same positions, merged in during the numbering shuffle.
    Passing ``span``, the distance from the lowest position to the highest, saves stages and never changes the result.
    """
    if len(order_by) > 1:
        for extra_df in beside:
            df = null_safe_join(df, extra_df, [*per, *order_by], "left")
        totals_df = add_running_totals(df, {name: lit(1)}, order_by, per)
        return totals_df.withColumnRenamed(f"running_{name}", name).drop(
            f"overall_{name}"
        )
    (position_col,) = order_by
    block_cols = [*per, "_block"]
    block_expr = f"shiftright(bigint({position_col}), {BLOCK_BITS}) AS _block"
    # Joining on a single struct stops Spark from adding null filters to only one of the two branches
    # that read ``df``, which would prevent exchange reuse between them.
    block_key = (
        f"struct({', '.join(block_cols)}) AS _key"
        if len(block_cols) > 1
        else "_block AS _key"
    )

    positions_df = (df if counted is None else counted).selectExpr(*per, block_expr)
    sizes_df = positions_df.groupBy(*block_cols).agg(count("*").alias("_size"))
    offsets_df = _compute_block_offsets(
        sizes_df, per, () if has_small_sources(sizes_df) else _choose_block_levels(span)
    )

    extra_cols = [
        column
        for extra_df in beside
        for column in extra_df.columns
        if column not in df.columns
    ]
    combined_df = df.withColumn("_is_row", lit(True)) if beside else df
    for extra_df in beside:
        combined_df = combined_df.unionByName(extra_df, allowMissingColumns=True)
    keyed_df = combined_df.selectExpr("*", block_expr, block_key)
    if beside:
        position_window = (
            Window.partitionBy("_key").orderBy(position_col).rangeBetween(0, 0)
        )
        keyed_df = keyed_df.withColumns(
            {column: F.max(column).over(position_window) for column in extra_cols}
        ).filter("_is_row")
    numbered_df = keyed_df.selectExpr(
        "*", f"row_number() OVER (PARTITION BY _key ORDER BY {position_col}) AS _place"
    )
    joined_df = numbered_df.join(
        offsets_df.selectExpr(block_key, "_offset"), "_key", "left"
    )
    return joined_df.selectExpr(
        *(f"`{column}`" for column in [*df.columns, *extra_cols]),
        f"_offset + _place AS {name}",
    )


def assign_range_slices(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Add ``slice``, an increasing id for consecutive row ranges whose size is bounded regardless of skew.

    ``order_by`` must have no ties. Range boundaries are sampled, so checkpoint the result before reading it twice.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return sorted_df.withColumn(
        "slice", shiftright(monotonically_increasing_id(), SLICE_BITS)
    )


def add_running_totals(
    df: DataFrame,
    measures: Mapping[str, Column],
    order_by: Sequence[Column | str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add each measure's cumulative sum ``running_<name>`` and total ``overall_<name>`` within each ``by`` group.

    ``order_by`` may be of any type but must have no ties. Groups may be of any size.
    """
    sliced_df = checkpoint_dataframe(assign_range_slices(df, [*by, *order_by]))
    slice_cols = [*by, "slice"]
    totals_df = sliced_df.groupBy(*slice_cols).agg(
        *(F.sum(measure).alias(name) for name, measure in measures.items())
    )
    offsets_df = totals_df.selectExpr(
        *slice_cols,
        *(
            f"{_preceding_sum_sql(name, by, ['slice'])} AS running_{name}"
            for name in measures
        ),
        *(
            f"sum({name}) OVER ({_partition_by_clause(by)}) AS overall_{name}"
            for name in measures
        ),
    )
    window = (
        Window.partitionBy(*slice_cols)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {
        f"running_{n}": col(f"running_{n}") + F.sum(measure).over(window)
        for n, measure in measures.items()
    }
    return (
        null_safe_join(sliced_df, offsets_df, slice_cols, "left")
        .withColumns(running_totals)
        .drop("slice")
    )
