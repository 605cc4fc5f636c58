"""Discover warehouse load files and conform them to the warehouse schema."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from waybill.functions.parsing import as_number
from waybill.model import DIM_DATE, LOOKUP_TABLES, WAREHOUSE_TABLES, Table
from waybill.operators.columns import MissingColumnsError
from waybill.session import run_in_parallel
from waybill.sources.feeds import read_parquet
from waybill.sources.formats import read_csv
from waybill.sources.store import TableStore


def find_load_files(
    spark: SparkSession, folder: str, tables: Iterable[Table] = WAREHOUSE_TABLES
) -> dict[Table, DataFrame]:
    """Read each table's source data from a folder, omitting tables without a file.

    A file is Parquet or comma-delimited CSV, named after the load file (``sales_file.csv``) or after the table
    (``fact_sales.csv``). The folder may also be a table store containing a star schema or merged lookups.
    """
    snapshot = TableStore(spark, folder).current()
    root = snapshot.store.root

    def read_source(table: Table) -> DataFrame | None:
        stems = table.file, table.name
        if published_names := [stem for stem in stems if stem in snapshot]:
            return snapshot.read(published_names[0])
        for stem in stems:
            if f"{stem}.parquet" in root:
                return read_parquet(spark, root / f"{stem}.parquet")
            if f"{stem}.csv" in root:
                return read_csv(
                    spark,
                    root / f"{stem}.csv",
                    multi_line=table in LOOKUP_TABLES,
                    keep_malformed=True,
                )
        return None

    tables = list(tables)
    return {
        table: df
        for table, df in zip(tables, run_in_parallel(spark, read_source, tables))
        if df is not None
    }


def get_source_columns(table: Table) -> dict[str, str]:
    """Return a load file's column names and types. The date is still a string, and derived columns are excluded."""
    if table is DIM_DATE:
        return {"date_id": "bigint", "full_date": "string"}
    return {name: dtype for name, dtype in table.columns.items() if name != "is_late"}


def conform_to_schema(
    df: DataFrame, table: Table, *passthrough_columns: str
) -> DataFrame:
    """Rename and cast the columns of a load file, accepting headers like ``ID_Date`` or ``date_id``.

    Unparseable numbers become null. The mode, region and category ids are optional in fact files.
    ``passthrough_columns`` are kept unchanged.
    """
    source_columns = {name.lower(): (name, dtype) for name, dtype in df.dtypes}
    columns, missing = [], []
    for name, target_type in get_source_columns(table).items():
        source_name, source_type = (
            source_columns.get(table.file_name(name))
            or source_columns.get(name)
            or (None, None)
        )
        if source_name is None and table.references.get(name) in LOOKUP_TABLES:
            columns.append(expr(f"CAST(NULL AS {target_type}) AS {name}"))
        elif source_name is None:
            missing.append(name)
        elif target_type == "string" or target_type == source_type == "bigint":
            columns.append(expr(f"CAST({source_name} AS {target_type}) AS {name}"))
        else:
            columns.append(
                as_number(col(source_name), source_type, target_type).alias(name)
            )
    if missing:
        raise MissingColumnsError(missing, f"the load file of {table.name}")
    return df.select(*columns, *passthrough_columns)
