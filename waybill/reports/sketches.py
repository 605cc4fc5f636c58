"""Approximate reports with known error bounds, computed from mergeable per-task sketches."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    map_from_arrays,
    spark_partition_id,
    struct,
)

from waybill.model import METRICS

# 2**14 registers count distinct customers with a standard error of 0.8%.
CUSTOMER_SKETCH_BITS = 14
# This size keeps the normalized rank error of a quantile within about 0.04%.
QUANTILE_SKETCH_SIZE = 8000
PERCENTILES = (1, 25, 50, 75, 95, 99)
SPLITS_PER_MERGE = 1000


def customer_sketches(lines: DataFrame) -> DataFrame:
    """Return the line count and a HyperLogLog sketch of customer ids per month and region."""
    return (
        lines.filter("customer_id IS NOT NULL")
        .groupBy("order_month", "order_region")
        .agg(
            count("*").alias("n_lines"),
            hll_sketch_agg("customer_id", CUSTOMER_SKETCH_BITS).alias("customers"),
        )
    )


def estimate_active_customers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers per month and region, per month, per region and overall.

    Only the sketches are read. Sketches from multiple loads can be unioned into one input.
    """
    cube_df = sketches.cube("order_month", "order_region").agg(
        expr(
            "array('month_region', 'month', 'region', 'all')[int(grouping_id())]"
        ).alias("grain"),
        F.sum("n_lines").alias("n_lines"),
        hll_sketch_estimate(hll_union_agg("customers")).alias("approx_customers"),
    )
    return cube_df.select(
        "grain", "order_month", "order_region", "n_lines", "approx_customers"
    )


def _build_column_sketches(
    lines: DataFrame,
    by: Sequence[str],
    columns: Mapping[str, str],
    build: Callable[[str], Column],
    merge: Callable[[str], Column],
) -> DataFrame:
    """Sketch several columns in one pass, returning ``sketch`` and ``n_values`` per group and ``subject``.

    Partial sketches are merged in two stages so that no task receives one from every input split.
    """
    merge_group = floor(spark_partition_id() / SPLITS_PER_MERGE).alias("merge_group")
    partial_aggs = [
        struct(count(column).alias("n_values"), build(column).alias("sketch")).alias(
            subject
        )
        for subject, column in columns.items()
    ]
    return (
        lines.select(*by, *columns.values(), merge_group)
        .groupBy(*by, "merge_group")
        .agg(*partial_aggs)
        .unpivot(list(by), list(columns), "subject", "partial")
        .filter("partial.n_values > 0")
        .groupBy("subject", *by)
        .agg(
            F.sum("partial.n_values").alias("n_values"),
            merge("partial.sketch").alias("sketch"),
        )
    )


def estimate_measure_quantiles(
    lines: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate each metric's percentiles per shipping mode with KLL sketches. Estimates are observed line values."""
    sketches = _build_column_sketches(
        lines,
        ["shipping_mode"],
        {metric.name: metric.table.measure for metric in METRICS},
        build=lambda column: kll_sketch_agg_double(column, QUANTILE_SKETCH_SIZE),
        merge=kll_merge_agg_double,
    )
    quantiles = kll_sketch_get_quantile_double(
        "sketch", lit([percentile / 100 for percentile in percentiles])
    )
    pairs = explode(map_from_arrays(lit(list(percentiles)), quantiles)).alias(
        "percentile", "approx_value"
    )
    return sketches.select("*", pairs).selectExpr(
        "subject AS metric", "shipping_mode", "percentile", "n_values", "approx_value"
    )


def find_heavy_hitters(lines: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find customers and products with at least ``min_share`` of the lines, using frequent-items sketches.

    Avoids a shuffle by id. The sketch is sized to keep the count error below 10% of the threshold, and ids
    are reported from 90% of the threshold, so there are no false negatives.
    """
    max_items_tracked = math.ceil(50 / min_share)
    top_k = math.ceil(2 / min_share)
    sketches = _build_column_sketches(
        lines,
        [],
        {"customer": "customer_id", "product": "product_id"},
        build=lambda column: expr(
            f"approx_top_k_accumulate({column}, {max_items_tracked}) FILTER (WHERE {column} IS NOT NULL)"
        ),
        merge=lambda partial: expr(
            f"approx_top_k_combine({partial}, {max_items_tracked})"
        ),
    )
    frequent_items = sketches.selectExpr(
        "*", f"inline(approx_top_k_estimate(sketch, {top_k}))"
    )
    return frequent_items.filter(
        col("count") >= 0.9 * min_share * col("n_values")
    ).selectExpr(
        "subject AS kind",
        "item AS key_value",
        "n_values AS total_lines",
        "count AS approx_lines",
    )
