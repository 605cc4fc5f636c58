"""K-means clustering of customers by recency, volume, sales and late shipment rate."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, datediff, expr, lit

from waybill.functions.measures import sum_money
from waybill.sources.scratch import checkpoint_dataframe

log = logging.getLogger(__name__)

FEATURE_EXPRESSIONS = (
    "recency_days",
    "ln(n_lines)",
    "log1p(greatest(total_sales, 0))",
    "late_share",
)
# Clustering has converged when another iteration would reassign at most this fraction of customers.
CONVERGENCE_TOLERANCE = 0.01
MAX_STEPS = 100

_FEATURE_COLUMNS = [f"axis_{index}" for index in range(len(FEATURE_EXPRESSIONS))]

Centroids = Sequence[Sequence[float]]


def build_customer_profiles(lines: DataFrame) -> DataFrame:
    """Compute each customer's recency, line count, total sales and late rate.

    Recency is the number of days from the customer's last order to the latest order in the dataset.
    """
    totals = checkpoint_dataframe(
        lines.groupBy("customer_id").agg(
            F.max("order_day").alias("last_day"),
            count("*").alias("n_lines"),
            sum_money("sales_value").alias("total_sales"),
            expr("count_if(is_late) / count(*) AS late_share"),
        )
    )
    (reference_date,) = totals.agg(F.max("last_day")).first()
    recency = datediff(lit(reference_date), "last_day").alias("recency_days")
    customers = totals.filter("customer_id IS NOT NULL")
    return customers.select(
        "customer_id", recency, "n_lines", "total_sales", "late_share"
    )


def _compute_scaling_params(profiles: DataFrame) -> list[tuple[float, float]]:
    """Return the mean and scale factor that standardise each feature. Constant features get a scale of 0."""
    stats_template = (
        "struct(coalesce(avg({0}), 0), IF(min({0}) < max({0}), 1 / stddev_pop({0}), 0))"
    )
    return list(
        profiles.selectExpr(*map(stats_template.format, FEATURE_EXPRESSIONS)).first()
    )


def _squared_distances_sql(centres: Centroids) -> str:
    distance_exprs = (
        " + ".join(
            f"pow({column} - {float(value)!r}D, 2)"
            for column, value in zip(_FEATURE_COLUMNS, centre)
        )
        for centre in centres
    )
    return f"array({', '.join(distance_exprs)})"


def _nearest_centroid_sql(centres: Centroids) -> str:
    return f"int(array_position({_squared_distances_sql(centres)}, array_min({_squared_distances_sql(centres)}))) - 1"


def _refine_centroids(points: DataFrame, centres: Centroids, k: int) -> Centroids:
    """Run Lloyd iterations until assignments converge and, if the data allows, no cluster is empty.

    MLlib guarantees neither: its stopping criterion is centroid movement, and it may return fewer than ``k`` clusters.
    """
    for _ in range(MAX_STEPS):
        clusters = (
            points.groupBy(expr(f"{_nearest_centroid_sql(centres)} AS cluster"))
            .avg(*_FEATURE_COLUMNS)
            .collect()
        )
        means = [mean for _, *mean in sorted(clusters)]
        if len(means) < k:
            min_distance_sql = f"array_min({_squared_distances_sql(means)})"
            farthest_point, squared_distance = points.selectExpr(
                f"max_by(array({', '.join(_FEATURE_COLUMNS)}), {min_distance_sql})",
                f"max({min_distance_sql})",
            ).first()
            if squared_distance < 1e-20:
                return means
            centres = [*means, farthest_point]
        elif (
            points.selectExpr(
                f"avg(int({_nearest_centroid_sql(centres)} != {_nearest_centroid_sql(means)}))"
            ).first()[0]
            <= CONVERGENCE_TOLERANCE
        ):
            break
        else:
            centres = means
    else:
        log.warning("The customer clusters have not settled in %d steps", MAX_STEPS)
    return centres


def cluster_customers(lines: DataFrame, k: int = 5, seed: int = 0) -> DataFrame:
    """Return customer profiles with a zero-based ``cluster``. Only the ``k`` centroids are collected to the driver."""
    profiles = build_customer_profiles(lines)
    scaling_params = _compute_scaling_params(profiles)
    if not any(scale for _, scale in scaling_params):
        return profiles.selectExpr("*", "0 AS cluster")
    scaled_exprs = (
        f"({feature} - {mean!r}D) * {scale!r}D"
        for feature, (mean, scale) in zip(FEATURE_EXPRESSIONS, scaling_params)
    )
    points = profiles.withColumns(dict(zip(_FEATURE_COLUMNS, map(expr, scaled_exprs))))
    vectors = points.select(array_to_vector(array(*_FEATURE_COLUMNS)).alias("features"))
    centres = _refine_centroids(
        points,
        KMeans(k=k, seed=seed, maxIter=30, tol=0.01).fit(vectors).clusterCenters(),
        k,
    )
    return points.selectExpr(
        *profiles.columns, f"{_nearest_centroid_sql(centres)} AS cluster"
    )
