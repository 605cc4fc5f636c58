"""Number and filter wide rows by a unique, non-null integer position, avoiding a shuffle where possible.

Positions are packed into one bitmask per 64-bit word, which can be broadcast at far larger scales than the
positions themselves. Beyond that, the rows are shuffled once, on a key shared by at most 64 rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_count, broadcast, expr

from waybill.operators.numbering import add_running_totals
from waybill.operators.sizes import fits_broadcast
from waybill.sources.scratch import materialize_to_parquet

# Bitmasks barely compress, so they expand far less than other tables when read from disk into memory.
_BROADCAST_THRESHOLD_FACTOR = 4


def _word(position_col: str) -> Column:
    return expr(f"shiftright(bigint({position_col}), 6) AS _word")


def _bit_index_sql(position_col: str) -> str:
    return f"int({position_col} & 63)"


def _build_bitmasks(df: DataFrame, position_col: str) -> DataFrame:
    return df.groupBy(_word(position_col)).agg(
        expr(f"bit_or(shiftleft(1L, {_bit_index_sql(position_col)})) AS _mask")
    )


def _join_bitmasks(df: DataFrame, position_col: str, masks_df: DataFrame) -> DataFrame:
    masks_df = materialize_to_parquet(masks_df)
    masks_df = (
        broadcast(masks_df)
        if fits_broadcast(masks_df, _BROADCAST_THRESHOLD_FACTOR)
        else masks_df
    )
    return df.select("*", _word(position_col)).join(masks_df, "_word")


def number_by_position(df: DataFrame, position_col: str, output_col: str) -> DataFrame:
    """Set ``output_col`` to a 1-based row number ordered by ``position_col``. The positions are scanned twice."""
    masks_df = add_running_totals(
        _build_bitmasks(df, position_col), {"_size": bit_count("_mask")}, ["_word"]
    )
    cumulative_df = masks_df.selectExpr("_word", "_mask", "running__size AS _through")
    row_number = expr(
        f"_through - bit_count(shiftrightunsigned(_mask, {_bit_index_sql(position_col)})) + 1"
    )
    return (
        _join_bitmasks(df, position_col, cumulative_df)
        .withColumn(output_col, row_number)
        .drop(*cumulative_df.columns)
    )


def filter_by_position(
    df: DataFrame, position_col: str, positions_df: DataFrame
) -> DataFrame:
    """Return the rows whose ``position_col`` value appears in ``positions_df``."""
    masks_df = _build_bitmasks(positions_df, position_col)
    return (
        _join_bitmasks(df, position_col, masks_df)
        .filter(f"bit_get(_mask, {_bit_index_sql(position_col)}) = 1")
        .drop(*masks_df.columns)
    )
