"""Steps that write tables and read them back. ``output`` defaults to a scratch folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from waybill.model import (
    DATED_TABLES,
    DIM_DATE,
    FACT_SALES,
    STAGING,
    STAR_TABLES,
    WAREHOUSE_TABLES,
)
from waybill.operators.columns import union_with_label
from waybill.plans import runs
from waybill.plans.warehouse import compute_control_totals
from waybill.sources.feeds import feed_path
from waybill.sources.scratch import resolve_output_folder


def sink_staging_csv(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the staging table as comma-delimited CSV and read it back."""
    staging = runs.run_extract(
        spark,
        feed_path(folder, "order_lines"),
        resolve_output_folder(spark, output),
        file_format="csv",
    )
    return staging.read(STAGING)


def export_star_schema(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Export the eight star schema tables as comma-delimited CSV and return the exported data's control totals."""
    root = resolve_output_folder(spark, output)
    star = runs.run_full_refresh(
        spark, feed_path(folder, "order_lines"), root, root, file_format="csv"
    )
    return compute_control_totals(star, STAR_TABLES)


def full_refresh(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Run the daily full refresh on the order lines and return control totals for staging and the star schema."""
    root = resolve_output_folder(spark, output)
    refreshed_tables = runs.run_full_refresh(
        spark, feed_path(folder, "order_lines"), root, root
    )
    return compute_control_totals(refreshed_tables, (STAGING, *STAR_TABLES))


def scan_warehouse_table(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Load the sales facts and read back only their ids and the columns the dashboard needs."""
    warehouse = runs.run_load(
        spark,
        folder,
        resolve_output_folder(spark, output),
        tables=(DIM_DATE, FACT_SALES),
    )
    return warehouse.read(FACT_SALES.name).select(
        FACT_SALES.key, "date_id", FACT_SALES.measure
    )


def table_is_empty(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Report which of the seven warehouse tables are still empty after the dashboard load."""
    warehouse = runs.run_load(
        spark, folder, resolve_output_folder(spark, output), tables=DATED_TABLES
    )
    samples = {
        table.name: warehouse.read(table.name).limit(1) for table in WAREHOUSE_TABLES
    }
    return union_with_label(
        {
            name: df.selectExpr("count(*) = 0 AS is_empty")
            for name, df in samples.items()
        }
    )


def create_warehouse_tables(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Create and load all seven tables, and return each column's stored data type and non-null count."""
    warehouse = runs.run_load(spark, folder, resolve_output_folder(spark, output))

    def profile_columns(df: DataFrame) -> DataFrame:
        stack_args = ", ".join(
            f"'{name}', '{dtype}', {name}" for name, dtype in df.dtypes
        )
        counts_df = df.selectExpr(*(f"count({name}) AS {name}" for name in df.columns))
        return counts_df.selectExpr(
            f"stack({len(df.columns)}, {stack_args}) AS (column_name, data_type, n_filled)"
        )

    return union_with_label(
        {
            table.name: profile_columns(warehouse.read(table.name))
            for table in WAREHOUSE_TABLES
        }
    )
