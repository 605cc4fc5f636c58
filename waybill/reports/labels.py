"""Display labels for warehouse rows, used in listings and exports."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from waybill.functions.measures import fixed_point
from waybill.model import CATEGORY, DELAY, DIM_DATE, METRICS, Dimension
from waybill.operators.columns import union_all
from waybill.operators.dimensions import union_name_dimensions
from waybill.operators.joins import join_lookup


def build_row_labels(
    lookups: Mapping[Dimension, DataFrame], dates: DataFrame, facts: DataFrame
) -> DataFrame:
    """Label lookup rows by name, dates by value, monetary facts as ``<category> - <amount>`` and shipments by delay.

    A monetary fact with no category name gets a null label.
    """
    categories = lookups[CATEGORY].withColumnRenamed(CATEGORY.key, "category_id")
    formatted_facts = join_lookup(facts, categories, ["category_id"]).withColumn(
        "number", fixed_point(col("value"))
    )
    table_name_cases = " ".join(
        f"WHEN '{metric.name}' THEN '{metric.table.name}'" for metric in METRICS
    )
    shipment_label = (
        "concat('Delay: ', number, ', Late: ', IF(value > 0, 'True', 'False'))"
    )
    fact_label = f"IF(metric = '{DELAY.name}', {shipment_label}, concat(category_name, ' - ', number))"
    label_dfs = [
        union_name_dimensions(lookups),
        dates.selectExpr(f"'{DIM_DATE.name}'", "date_id", "string(full_date)"),
        formatted_facts.selectExpr(
            f"CASE metric {table_name_cases} END", "fact_id", fact_label
        ),
    ]
    return union_all(df.toDF("table_name", "row_id", "label") for df in label_dfs)
