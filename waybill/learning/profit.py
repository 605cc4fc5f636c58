"""Estimate an order line's profit as its sales times a margin that depends on category and discount.

The margin is an intercept plus one effect per factor, each fitted in turn as the sales-weighted median
of the residuals. The weighted median minimises absolute error in profit and is robust to occasional
large losses. Unless this model is significantly better on a time-based holdout of the training data,
the estimate falls back to the baseline ratio of total profit to total sales.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, try_divide

from waybill.functions.measures import zero_if_null
from waybill.functions.parsing import finite
from waybill.learning.validation import is_significant_gain, split_by_day
from waybill.operators.joins import join_lookup
from waybill.operators.numbering import add_running_totals
from waybill.sources.scratch import materialize_to_parquet

_UNITS_PAID = "abs(try_divide(sales_value, price))"
# Lines have no quantity column, so infer the discount percentage by rounding sales / price up to whole units.
FACTORS = {
    "factor_category": "lower(trim(category_name))",
    "factor_discount": f"round(100 - 100 * try_divide({_UNITS_PAID}, ceil({_UNITS_PAID} - 0.001)))",
}


@dataclass(frozen=True)
class MarginModel:
    """Additive margin model with an intercept (``level``) and a lookup table of effects for each factor."""

    level: float
    effects: Mapping[str, DataFrame]


def _with_factors(lines: DataFrame) -> DataFrame:
    return lines.withColumns({name: expr(sql) for name, sql in FACTORS.items()})


def _weighted_median(lines: DataFrame, *group_cols: str) -> DataFrame:
    """Compute the exact sales-weighted median margin per group, using running totals to avoid single-task sorts."""
    histogram = lines.groupBy(*group_cols, "margin").agg(
        expr("sum(abs(sales_value)) AS weight"), count("*").alias("n")
    )
    cumulative_df = add_running_totals(
        histogram, {"weight": col("weight")}, ["margin"], group_cols
    )
    # The tolerance prevents floating-point summation order from breaking a tie at exactly half the weight.
    median = expr(
        "min(margin) FILTER (WHERE running_weight >= (0.5 - 1e-12) * overall_weight) AS median"
    )
    return cumulative_df.groupBy(*group_cols).agg(median, F.sum("n").alias("n_lines"))


def _apply_effect(
    df: DataFrame, factor: str, effects: DataFrame, sign: int = 1
) -> DataFrame:
    margin = col("margin") + sign * zero_if_null(col("effect"))
    return (
        join_lookup(df, effects, [factor]).withColumn("margin", margin).drop("effect")
    )


def _overall_margin(lines: DataFrame) -> float:
    return lines.agg(
        zero_if_null(finite(try_divide(F.sum("profit_value"), F.sum("sales_value"))))
    ).first()[0]


def _fit_median_margins(lines: DataFrame, prior_lines: float) -> MarginModel:
    margins = _with_factors(lines).withColumn(
        "margin", finite(try_divide("profit_value", "sales_value"))
    )
    margins = margins.filter("margin IS NOT NULL")
    intercept = _weighted_median(margins).first().median or 0.0
    effects = {}
    residuals = margins.withColumn("margin", col("margin") - intercept)
    for factor in FACTORS:
        shrunk_effect_sql = f"median * n_lines / (n_lines + {prior_lines}) AS effect"
        effects[factor] = materialize_to_parquet(
            _weighted_median(residuals, factor).selectExpr(factor, shrunk_effect_sql)
        )
        residuals = _apply_effect(residuals, factor, effects[factor], sign=-1)
    return MarginModel(intercept, effects)


def fit_margins(lines: DataFrame, prior_lines: float = 10) -> MarginModel | None:
    """Fit a margin model on lines with non-null sales and profit, or return None if there are none.

    Each effect is shrunk towards zero as if its group had ``prior_lines`` additional lines with zero effect.
    """
    labelled_df = lines.filter("sales_value IS NOT NULL AND profit_value IS NOT NULL")
    labelled_df = materialize_to_parquet(
        labelled_df.select(
            "order_day", "category_name", "price", "sales_value", "profit_value"
        )
    )
    if labelled_df.isEmpty():
        return None
    train_df, holdout_df = split_by_day(labelled_df, lit(1))
    predictions = estimate_profit(
        holdout_df, _fit_median_margins(train_df, prior_lines)
    )
    baseline_error = F.abs(
        col("sales_value") * _overall_margin(train_df) - col("profit_value")
    )
    if is_significant_gain(
        predictions,
        F.round(baseline_error - expr("abs(predicted_profit - profit_value)"), 6),
        lit(1),
    ):
        return _fit_median_margins(labelled_df, prior_lines)
    return MarginModel(_overall_margin(labelled_df), {})


def estimate_profit(lines: DataFrame, model: MarginModel | None) -> DataFrame:
    """Add ``predicted_profit`` to lines with sales. Unseen categories and discounts have zero effect."""
    if model is None:
        return lines.selectExpr("*", "double(NULL) AS predicted_profit")
    margins = _with_factors(lines).withColumn("margin", lit(model.level))
    for factor, effects in model.effects.items():
        margins = _apply_effect(margins, factor, effects)
    predicted_profit = zero_if_null(finite(col("sales_value") * col("margin")))
    return margins.select(*lines.columns, predicted_profit.alias("predicted_profit"))
