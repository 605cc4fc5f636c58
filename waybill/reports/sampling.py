"""Stratified sampling of order lines by region, with weights, for exploring the data without a full scan.

Each line number is hashed with a seed (``ticket``), and the lowest hashes in each region are selected.
The leading hash bits assign lines to buckets (``lot``). Bucket counts determine which buckets are included
in full, which gives an exact sample size without sorting an entire region.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    count,
    greatest,
    least,
    lit,
    row_number,
    shiftright,
    when,
    xxhash64,
)

from waybill.functions.measures import total
from waybill.operators.joins import join_lookup
from waybill.sources.scratch import materialize_to_parquet

LOT_BITS = 14


def _compute_sample_cutoffs(
    hashed_lines: DataFrame, one_in: int, at_least: int
) -> DataFrame:
    """Find the bucket at which each region reaches its sample size, and the number of rows to take from it."""
    region_window = Window.partitionBy("order_region")
    bucket_counts = hashed_lines.groupBy("order_region", "lot").agg(
        count("*").alias("lot_lines")
    )
    region_size = F.sum("lot_lines").over(region_window)
    sample_size = least(
        region_size, greatest(lit(at_least), ceil(region_size / one_in))
    )
    preceding_count = F.sum("lot_lines").over(region_window.orderBy("lot")) - col(
        "lot_lines"
    )
    candidate_cutoffs = bucket_counts.select(
        "order_region",
        "lot_lines",
        col("lot").alias("edge_lot"),
        (sample_size - preceding_count).alias("places_left"),
        region_size.alias("region_lines"),
        (region_size / sample_size).alias("weight"),
    )
    return candidate_cutoffs.filter("places_left BETWEEN 1 AND lot_lines").drop(
        "lot_lines"
    )


def sample_by_region(
    lines: DataFrame, seed: int = 0, one_in: int = 100, at_least: int = 1000
) -> DataFrame:
    """Draw a uniform sample from each region. ``weight`` is the number of lines each sampled line represents."""
    line_hash = xxhash64(lit(seed).cast("bigint"), "line_no")
    hashed_lines = lines.withColumns(
        {"ticket": line_hash, "lot": shiftright(line_hash, 64 - LOT_BITS)}
    )
    cutoffs = materialize_to_parquet(
        _compute_sample_cutoffs(hashed_lines, one_in, at_least)
    )
    # Only the cutoff bucket needs ranking, so each line in a lower bucket gets its own window partition.
    cutoff_window = Window.partitionBy(
        "order_region", when(col("lot") < col("edge_lot"), col("line_no"))
    )
    rank = row_number().over(cutoff_window.orderBy("ticket", "line_no"))
    return (
        join_lookup(hashed_lines, cutoffs, ["order_region"])
        .filter("lot <= edge_lot")
        .withColumn("place", rank)
        .filter("lot < edge_lot OR place <= places_left")
        .select(*lines.columns, "region_lines", "weight")
    )


def estimate_kpis_from_sample(sample: DataFrame) -> DataFrame:
    """Estimate each region's total sales and late rate from its sampled lines."""
    return sample.groupBy("order_region").agg(
        F.max("region_lines").alias("n_lines"),
        count("*").alias("sample_lines"),
        total(col("weight") * col("sales_value")).alias("est_total_sales"),
        avg(col("is_late").cast("int")).alias("est_late_share"),
    )
