"""Predict the probability that an order line ships late, using features available at order time.

The baseline is the late rate of the line's shipping mode. A logistic regression replaces it only if it performs
significantly better on a time-based holdout of the training data.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit

from waybill.learning.validation import is_significant_gain, split_by_day
from waybill.operators.joins import join_lookup
from waybill.sources.scratch import checkpoint_dataframe, materialize_to_parquet

log = logging.getLogger(__name__)

# All features are categorical. Feature hashing needs no vocabulary and handles unseen values.
FEATURES = {
    "feature_mode": "shipping_mode",
    "feature_scheduled": "string(days_scheduled)",
    "feature_region": "order_region",
    "feature_weekday": "string(weekday(order_day))",
    "feature_month": "string(month(order_day))",
}
NUM_HASH_FEATURES = 2**14
MAX_ITERATIONS = 200


def _with_features(lines: DataFrame) -> DataFrame:
    return lines.withColumns({name: expr(sql) for name, sql in FEATURES.items()})


def _hash_features(df: DataFrame) -> DataFrame:
    return FeatureHasher(
        numFeatures=NUM_HASH_FEATURES, inputCols=list(FEATURES), outputCol="features"
    ).transform(df)


@dataclass(frozen=True)
class ShippingModeBaseline:
    """Baseline that predicts the late rate per shipping mode, using the overall rate for null or unseen modes."""

    by_mode: DataFrame
    overall: float

    @classmethod
    def fit(cls, examples: DataFrame) -> ShippingModeBaseline:
        late_rate = expr("sum(label * count) / sum(count) AS mode_share")
        by_mode = (
            examples.filter("feature_mode IS NOT NULL")
            .groupBy("feature_mode")
            .agg(late_rate)
        )
        return cls(by_mode, examples.agg(late_rate).first().mode_share)

    def apply(self, df: DataFrame, output_col: str) -> DataFrame:
        late_rate = coalesce("mode_share", lit(self.overall))
        return (
            join_lookup(df, self.by_mode, ["feature_mode"])
            .withColumn(output_col, late_rate)
            .drop("mode_share")
        )


@dataclass(frozen=True)
class LogisticLatenessModel:
    """A logistic regression on all features."""

    fitted: LogisticRegressionModel

    @classmethod
    def fit(cls, examples: DataFrame, penalty: float) -> LogisticLatenessModel:
        weighted_examples = checkpoint_dataframe(
            examples.groupBy(*FEATURES, "label").agg(F.sum("count").alias("count"))
        )
        (n_lines,) = weighted_examples.selectExpr("sum(count)").first()
        estimator = LogisticRegression(
            weightCol="count", family="binomial", standardization=False, tol=1e-4
        )
        model = (
            estimator.setRegParam(penalty / n_lines)
            .setMaxIter(MAX_ITERATIONS)
            .fit(_hash_features(weighted_examples))
        )
        if model.summary.totalIterations >= MAX_ITERATIONS:
            log.warning(
                "The lateness regression has not converged in %d iterations",
                MAX_ITERATIONS,
            )
        return cls(model)

    def apply(self, df: DataFrame, output_col: str) -> DataFrame:
        predictions = self.fitted.transform(_hash_features(df)).withColumn(
            output_col, vector_to_array("probability")[1]
        )
        return predictions.drop(
            "features", "rawPrediction", "probability", "prediction"
        )


def fit_lateness(
    lines: DataFrame, penalty: float = 1.0
) -> ShippingModeBaseline | LogisticLatenessModel | None:
    """Fit a lateness model on lines with a non-null delay, or return None if there are none.

    Lines with identical features and label are aggregated into one weighted example. This yields the same
    model, but training iterates over distinct feature combinations instead of all lines.
    """
    labelled_df = _with_features(lines.filter("shipping_delay IS NOT NULL"))
    examples = materialize_to_parquet(
        labelled_df.groupBy(
            "order_day", *FEATURES, expr("double(is_late) AS label")
        ).count()
    )
    if examples.isEmpty():
        return None
    train_df, holdout_df = split_by_day(examples, col("count"))
    predictions = LogisticLatenessModel.fit(train_df, penalty).apply(
        ShippingModeBaseline.fit(train_df).apply(holdout_df, "baseline"), "learned"
    )
    if is_significant_gain(
        predictions,
        expr("pow(baseline - label, 2) - pow(learned - label, 2)"),
        col("count"),
    ):
        return LogisticLatenessModel.fit(examples, penalty)
    return ShippingModeBaseline.fit(examples)


def score_lateness(
    lines: DataFrame, model: ShippingModeBaseline | LogisticLatenessModel | None
) -> DataFrame:
    """Add a ``late_probability`` column, which is null if ``model`` is None."""
    if model is None:
        return lines.selectExpr("*", "double(NULL) AS late_probability")
    return model.apply(_with_features(lines), "late_probability").drop(*FEATURES)
