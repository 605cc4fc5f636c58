"""Validate a model against a baseline on a time-based holdout of the training data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, nanvl, sqrt

HOLDOUT_FRACTION = 0.2
# A gain is significant if it exceeds this many standard errors.
MIN_GAIN_Z_SCORE = 3.0


def split_by_day(lines: DataFrame, weight: Column) -> tuple[DataFrame, DataFrame]:
    """Split by order day into training and holdout sets, holding out the latest days with up to 20% of the lines."""
    daily_counts = lines.groupBy("order_day").agg(F.sum(weight).alias("n"))
    # These unpartitioned windows stay small because there is only one row per day.
    cumulative_share = F.sum("n").over(Window.orderBy("order_day")) / F.sum("n").over(
        Window.partitionBy()
    )
    (cutoff_day,) = (
        daily_counts.withColumn("share", cumulative_share)
        .filter(f"share >= {1 - HOLDOUT_FRACTION}")
        .agg(F.min("order_day"))
        .first()
    )
    return lines.filter(col("order_day") <= cutoff_day), lines.filter(
        col("order_day") > cutoff_day
    )


def is_significant_gain(holdout_df: DataFrame, gain: Column, weight: Column) -> bool:
    """Return whether the weighted total ``gain`` (baseline error minus model error) is significantly above zero."""
    lower_bound = F.sum(weight * gain) - MIN_GAIN_Z_SCORE * sqrt(
        F.sum(weight * gain * gain)
    )
    return bool(holdout_df.agg(nanvl(lower_bound, lit(0.0)) > 0).first()[0])
