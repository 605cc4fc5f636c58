"""Shuffle file cleanup that limits executor disk usage in jobs that materialize a table at every step."""

from __future__ import annotations

from contextlib import AbstractContextManager

from pyspark.sql import SparkSession

from waybill.session import setting


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Within this context, delete a query's shuffle files when it finishes instead of waiting for garbage collection."""
    return setting(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    )
