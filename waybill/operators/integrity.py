"""Relational integrity constraints, implemented as checks that scale to tables of any size."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, get, lit

from waybill.model import Table
from waybill.operators.columns import union_all
from waybill.operators.joins import flag_membership


def find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return each ``key_value`` that occurs more than once, with its count in ``n_rows``."""
    return (
        df.groupBy(expr(f"{key} AS key_value"))
        .agg(count("*").alias("n_rows"))
        .filter("n_rows > 1")
    )


def _run_column_checks(
    df: DataFrame, id_exprs: list[str], checks: Mapping[str, str], output_col: str
) -> DataFrame:
    """Return one row per cell whose check evaluates to non-null. Duplicate rows are reported once."""
    stack_args = ", ".join(f"'{column}', {check}" for column, check in checks.items())
    failed_df = df.filter(
        " OR ".join(f"{check} IS NOT NULL" for check in checks.values())
    )
    results_df = failed_df.selectExpr(
        *id_exprs, f"stack({len(checks)}, {stack_args}) AS (column_name, {output_col})"
    )
    return results_df.filter(f"{output_col} IS NOT NULL").distinct()


def find_rule_violations(
    df: DataFrame, key: str, max_lengths: Mapping[str, int]
) -> DataFrame:
    """Return ``key_value``, ``column_name`` and ``rule`` for each cell that is null, not finite or too long."""
    checks = {}
    for column, dtype in df.dtypes:
        has_value = (
            f"abs({column}) < double('inf')"
            if dtype in ("float", "double")
            else f"{column} IS NOT NULL"
        )
        too_long = (
            f"length({column}) > {max_lengths[column]}"
            if column in max_lengths
            else "false"
        )
        checks[column] = (
            f"IF({has_value}, IF({too_long}, 'max_length', NULL), 'not_null')"
        )
    return _run_column_checks(df, [f"{key} AS key_value"], checks, "rule")


def _flag_references(
    facts_df: DataFrame, ids_by_column: Mapping[str, DataFrame]
) -> DataFrame:
    flagged_df = facts_df
    for column, ids_df in ids_by_column.items():
        flagged_df = flag_membership(
            flagged_df, column, ids_df, f"_has_{column}", keys_from=facts_df
        )
    return flagged_df


def find_orphans(
    facts_df: DataFrame, id_cols: list[str], known_ids: Mapping[str, DataFrame]
) -> DataFrame:
    """Return ``column_name`` and ``missing_id`` for each foreign key that is not among the column's known ids.

    Null foreign keys are ignored.
    """
    checks = {column: f"IF(_has_{column}, NULL, {column})" for column in known_ids}
    return _run_column_checks(
        _flag_references(facts_df, known_ids), id_cols, checks, "missing_id"
    )


def exclude_referencing_facts(
    facts_df: DataFrame, removed_ids: Mapping[str, DataFrame]
) -> DataFrame:
    """Filter out facts that reference any of the removed ids."""
    condition = " AND ".join(f"NOT _has_{column}" for column in removed_ids)
    return (
        _flag_references(facts_df, removed_ids)
        .filter(condition)
        .select(*facts_df.columns)
    )


def find_key_violations(tables: Mapping[Table, DataFrame]) -> DataFrame:
    """Return ids that are duplicated in their table, or referenced but missing from it.

    All unique and foreign keys are checked in one aggregation, which hot keys cannot skew.
    Tables are grouped by index, which is cheaper to hash than their names.
    """
    table_names = [table.name for table in tables]

    def unpivot_keys(table: Table, df: DataFrame) -> DataFrame:
        entries = [f"{table_names.index(table.name)}, {table.key}, 1"]
        entries += [
            f"{table_names.index(target.name)}, {column}, 0"
            for column, target in table.references.items()
        ]
        return df.selectExpr(
            f"stack({len(entries)}, {', '.join(entries)}) AS (owner, key_value, own)"
        )

    return (
        union_all(unpivot_keys(table, df) for table, df in tables.items())
        .groupBy("owner", "key_value")
        .agg(F.sum("own").alias("n_rows"))
        .filter("n_rows != 1")
        .select(
            get(lit(table_names), "owner").alias("table_name"), "key_value", "n_rows"
        )
    )
