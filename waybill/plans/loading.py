"""Populate the warehouse from load files. A table is loaded only if it is empty.

Each table is committed atomically as soon as it is loaded, so rerunning the same call resumes an interrupted load.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr

from waybill.functions.dates import calendar_fields
from waybill.functions.measures import is_late
from waybill.functions.parsing import parse_date
from waybill.model import DIM_DATE, DIMENSION_TABLES, FACT_TABLES, Table
from waybill.operators.joins import flag_membership
from waybill.plans.warehouse import (
    IntegrityError,
    create_tables,
    compute_control_totals,
)
from waybill.session import run_in_parallel
from waybill.sources.formats import MALFORMED_ROW
from waybill.sources.load_files import conform_to_schema
from waybill.sources.store import Transaction, Snapshot, TableStore

LOAD_COUNT_EXPRS = {
    "offered_rows": "sum(copies)",
    "repeated_rows": "sum(copies - 1)",
    "refused_rows": "count(reason)",
}


def rejected_table_name(table: Table) -> str:
    """Return the name of the table that stores a load's rejected rows, each with its ``reason``."""
    return f"{table.name}_refused"


def _load_counts_metadata_key(table: Table) -> str:
    return f"{table.name}.last_load"


def _malformed_row_checks(input_df: DataFrame) -> dict[str, str]:
    """Return the check for rows whose fields do not match the header, which applies only to CSV input."""
    return (
        {MALFORMED_ROW: f"{MALFORMED_ROW} IS NOT NULL"}
        if MALFORMED_ROW in input_df.columns
        else {}
    )


def _deduplicate_by_id(input_df: DataFrame, key: str) -> DataFrame:
    """Return one row per id, with its number of ``copies`` and whether they ``conflict``.

    Distinct rows with a null id are not merged. Malformed rows are also kept separate, as their ids are unreliable.
    """
    value_cols = [name for name in input_df.columns if name not in (key, MALFORMED_ROW)]
    row_hash = (
        f"xxhash64({', '.join(f'{name}, isnull({name})' for name in value_cols)})"
    )
    variant = expr(f"IF({key} IS NULL, {row_hash}, NULL) AS variant")
    return input_df.groupBy(key, variant, *_malformed_row_checks(input_df)).agg(
        *(expr(f"first({name}) AS {name}") for name in value_cols),
        count("*").alias("copies"),
        expr(f"min({row_hash}) != max({row_hash}) AS conflict"),
    )


def _prepare_date_checks(df: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    parsed_df = df.withColumn(
        "date_time", parse_date(col("date_text")).cast("timestamp")
    )
    checks = {"missing_date": "date_text IS NULL", "invalid_date": "date_time IS NULL"}
    return parsed_df.withColumns(calendar_fields("date_time")), checks


def _prepare_name_checks(
    df: DataFrame, table: Table
) -> tuple[DataFrame, dict[str, str]]:
    ((name_col, max_length),) = table.max_lengths.items()
    return df, {
        "missing_name": f"{name_col} IS NULL",
        "name_too_long": f"length({name_col}) > {max_length}",
    }


def _prepare_fact_checks(
    df: DataFrame, table: Table
) -> tuple[DataFrame, dict[str, str]]:
    if "is_late" in table.columns:
        df = df.withColumn("is_late", is_late(col(table.measure)))
    return df, {
        "missing_value": f"{table.measure} IS NULL",
        "missing_date": "date_id IS NULL",
        "unknown_date": "NOT date_is_known",
    }


def _validate_rows(input_df: DataFrame, table: Table, warehouse: Snapshot) -> DataFrame:
    """Return deduplicated rows with the target and input columns, plus the first rejection ``reason``, if any."""
    df = _deduplicate_by_id(input_df, table.key)
    if table is DIM_DATE:
        df, checks = _prepare_date_checks(df)
    elif table in FACT_TABLES:
        dates_df = warehouse.read(DIM_DATE.name).select("date_id")
        df, checks = _prepare_fact_checks(
            flag_membership(
                df, "date_id", dates_df, "date_is_known", keys_from=input_df
            ),
            table,
        )
    else:
        df, checks = _prepare_name_checks(df, table)
    checks = {
        **_malformed_row_checks(input_df),
        "missing_id": f"{table.key} IS NULL",
        "conflicting_rows": "conflict",
        **checks,
    }
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{reason}'" for reason, condition in checks.items()
    )
    columns = dict.fromkeys([*table.columns, *input_df.columns])
    return df.selectExpr(*columns, "copies", f"CASE {when_clauses} END AS reason")


def _load_if_empty(
    txn: Transaction, table: Table, raw_df: DataFrame, strict: bool
) -> bool:
    if txn.has_rows(table.name):
        return False
    input_df = conform_to_schema(
        raw_df, table, *_malformed_row_checks(raw_df)
    ).withColumnRenamed("full_date", "date_text")
    # A single write, partitioned by validation status, provides the table, its rejected rows and the load counts.
    validated_table = f"{table.name}_judged"
    status = expr("IF(reason IS NULL, 'loaded', 'refused')")
    txn.replace_parts(
        validated_table, _validate_rows(input_df, table, txn), status, gather=False
    )
    counts = (
        txn.read(validated_table)
        .selectExpr(
            *(f"coalesce({sql}, 0) AS {name}" for name, sql in LOAD_COUNT_EXPRS.items())
        )
        .first()
    )
    should_abort = strict and counts.refused_rows > 0

    txn.note(_load_counts_metadata_key(table), counts.asDict())
    txn.expose(
        rejected_table_name(table),
        validated_table,
        "refused",
        [*input_df.columns, "copies", "reason"],
    )
    if not should_abort:
        txn.expose(table.name, validated_table, "loaded", table.columns)
    txn.drop(validated_table)
    txn.publish()
    if should_abort:
        raise IntegrityError(
            f"{table.name} was not loaded; {rejected_table_name(table)} has {counts.refused_rows} rows"
        )
    return True


def load_warehouse(
    sources: Mapping[Table, DataFrame], warehouse: TableStore, *, strict: bool = False
) -> list[str]:
    """Create missing tables, load empty ones from ``sources``, and return the names of the tables loaded.

    Duplicate rows are loaded once. A row is rejected if it does not match its header, has a missing value,
    an invalid date, a date not in the stored date dimension or an invalid name, or conflicts with another
    row with the same id. With ``strict``, a rejected row aborts the load and leaves its table empty.
    """
    loaded_tables = []
    with warehouse.draft() as txn:
        create_tables(txn)
        txn.publish()
        for table_group in (DIMENSION_TABLES, FACT_TABLES):
            tables = [table for table in table_group if table in sources]
            results = run_in_parallel(
                txn.spark,
                lambda table: _load_if_empty(txn, table, sources[table], strict),
                tables,
            )
            loaded_tables += [
                table.name for table, was_loaded in zip(tables, results) if was_loaded
            ]
    return loaded_tables


def build_load_report(warehouse: Snapshot, tables: Iterable[Table]) -> DataFrame:
    """Report the input, duplicate and rejected row counts of each table's last load, with current control totals."""
    load_counts = {
        table.name: warehouse.notes[_load_counts_metadata_key(table)]
        for table in tables
    }

    def build_count_sql(count_name: str) -> str:
        when_clauses = " ".join(
            f"WHEN '{name}' THEN {counts[count_name]}L"
            for name, counts in load_counts.items()
        )
        return f"CASE table_name {when_clauses} END AS {count_name}"

    totals_df = compute_control_totals(warehouse, load_counts)
    return totals_df.selectExpr(
        "table_name",
        *map(build_count_sql, LOAD_COUNT_EXPRS),
        "n_rows AS loaded_rows",
        "value_total",
    )
