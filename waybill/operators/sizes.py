"""Size checks for choosing between small-table and large-table plans, which produce identical results.

The checks use Spark's plan statistics, derived from file sizes, so no data is read. The threshold is the
session's ``spark.sql.autoBroadcastJoinThreshold``; setting it to -1 forces the large-table plans everywhere.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def _get_broadcast_threshold(df: DataFrame) -> int:
    return (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def fits_broadcast(df: DataFrame, threshold_factor: int = 1) -> bool:
    """Return whether the estimated size of ``df`` is within ``threshold_factor`` times the broadcast threshold."""
    return int(
        df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    ) <= threshold_factor * _get_broadcast_threshold(df)


def _estimate_source_bytes(df: DataFrame, node_name: str | None = None) -> int:
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    sources = map(leaves.apply, range(leaves.size()))
    return sum(
        int(source.stats().sizeInBytes())
        for source in sources
        if not node_name or source.nodeName() == node_name
    )


def has_small_sources(df: DataFrame) -> bool:
    """Return whether the combined size of the sources of ``df`` is within the broadcast threshold."""
    return _estimate_source_bytes(df) <= _get_broadcast_threshold(df)


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions before AQE coalescing."""
    conf = df.sparkSession.conf
    initial_partitions = conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or conf.get("spark.sql.shuffle.partitions"))


def estimate_partitions_for_growth(df: DataFrame, growth_factor: int) -> int:
    """Estimate the partitions needed to limit each task to one file split when the input grows by ``growth_factor``.

    The result is at least ``get_shuffle_partitions``. Only file sources count, as other size estimates are unreliable.
    """
    conf = df.sparkSession._jsparkSession.sessionState().conf()
    file_bytes = _estimate_source_bytes(df, "LogicalRelation")
    known_bytes = file_bytes if file_bytes < conf.defaultSizeInBytes() else 0
    return max(
        get_shuffle_partitions(df),
        known_bytes * growth_factor // conf.filesMaxPartitionBytes(),
    )
