"""Queries that fit and apply each model on a data folder."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from waybill.datasets import read_clean_lines
from waybill.learning.clusters import cluster_customers
from waybill.learning.lateness import fit_lateness, score_lateness
from waybill.learning.profit import estimate_profit, fit_margins

TRAINING_END = date(2018, 1, 1)


def late_shipment_classifier(
    spark: SparkSession, folder: str, training_end: date = TRAINING_END
) -> DataFrame:
    """Train on orders before ``training_end``; return predicted and actual lateness for orders on or after it."""
    lines = read_clean_lines(spark, folder)
    is_training = col("order_day") < training_end
    predictions = score_lateness(
        lines.filter(~is_training), fit_lateness(lines.filter(is_training))
    )
    return predictions.selectExpr(
        "line_no", "shipping_delay > 0 AS actual_late", "late_probability"
    )


def line_profit_model(
    spark: SparkSession, folder: str, training_end: date = TRAINING_END
) -> DataFrame:
    """Fit margins on orders before ``training_end``; predict profit for later lines and those with null profit."""
    lines = read_clean_lines(spark, folder).filter("sales_value IS NOT NULL")
    is_training = (col("order_day") < training_end) & col("profit_value").isNotNull()
    predictions = estimate_profit(
        lines.filter(~is_training), fit_margins(lines.filter(is_training))
    )
    return predictions.selectExpr(
        "line_no", "profit_value AS actual_profit", "predicted_profit"
    )


def customer_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Segment customers into five clusters by recency, volume, sales and late rate."""
    return cluster_customers(read_clean_lines(spark, folder))
