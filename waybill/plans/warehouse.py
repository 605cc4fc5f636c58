"""Create the seven warehouse tables, either empty or directly from staged order lines."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from waybill.model import (
    DATE,
    FACT_TABLES,
    MAX_NAME_LENGTH,
    NAME_DIMENSIONS,
    WAREHOUSE_TABLES,
)
from waybill.operators.columns import union_with_label
from waybill.operators.dimensions import union_name_dimensions
from waybill.operators.facts import build_keyed_lines, warehouse_facts
from waybill.operators.integrity import find_key_violations
from waybill.plans.staging import read_staged
from waybill.plans.star import write_dimensions
from waybill.sources.store import Transaction, Snapshot, TableStore

EXCLUDED_LINES = "left_out_lines"
INVALID_NAMES = "unfit_names"

WAREHOUSE_DIMENSIONS = (*NAME_DIMENSIONS, DATE)

_KEY_SUM = "coalesce(sum(CAST(date_id AS decimal(20)) + customer_key + product_key), 0)"
_KEY_TOTAL = f"coalesce(try_cast({_KEY_SUM} AS bigint), raise_error('key_total exceeds 64 bits: ' || {_KEY_SUM}))"


class IntegrityError(RuntimeError):
    """Raised when rows violate warehouse constraints. The affected table is not committed."""


def create_tables(draft: Transaction) -> None:
    """Create each missing warehouse table as an empty table with its declared schema."""
    for table in WAREHOUSE_TABLES:
        if table.name not in draft:
            draft.create(table.name, StructType.fromDDL(table.ddl))


def _find_excluded_lines(keyed_lines: DataFrame, order_by: Iterable[str]) -> DataFrame:
    stack_args = ", ".join(f"'{table.name}', {table.measure}" for table in FACT_TABLES)
    facts = keyed_lines.selectExpr(
        *order_by,
        "fact_id",
        f"stack({len(FACT_TABLES)}, {stack_args}) AS (table_name, measure)",
    )
    return facts.filter("measure IS NULL").drop("measure")


def _find_invalid_names(draft: Transaction) -> DataFrame:
    names = union_name_dimensions(
        {dimension: draft.read(dimension.name) for dimension in NAME_DIMENSIONS}
    )
    invalid_names = names.filter(
        f"member_name IS NULL OR length(member_name) > {MAX_NAME_LENGTH}"
    )
    return invalid_names.selectExpr(
        "*", "IF(member_name IS NULL, 'not_null', 'max_length') AS rule"
    )


def verify_keys(tables: Snapshot) -> None:
    """Raise ``IntegrityError`` unless primary keys are unique and each foreign key matches exactly one dimension row."""
    violations = find_key_violations(
        {table: tables.read(table.name) for table in WAREHOUSE_TABLES}
    )
    if examples := violations.orderBy("table_name", "key_value").take(5):
        raise IntegrityError(
            f"Ids without exactly one row, for example {[row.asDict() for row in examples]}"
        )


def build_warehouse(staging: TableStore, warehouse: TableStore) -> None:
    """Rebuild all seven tables from staging, validating their keys before committing.

    ``left_out_lines`` lists the lines excluded from a fact table because of a null measure, and
    ``unfit_names`` lists the members whose name is null or too long.
    """
    lines, order_by = read_staged(staging.current())
    with warehouse.draft() as draft:
        write_dimensions(draft, lines, WAREHOUSE_DIMENSIONS, order_by)
        keyed_lines = draft.keep(
            build_keyed_lines(
                lines,
                {dim: draft.read(dim.name) for dim in WAREHOUSE_DIMENSIONS},
                order_by,
            )
        )
        reports = {
            EXCLUDED_LINES: _find_excluded_lines(keyed_lines, order_by),
            INVALID_NAMES: _find_invalid_names(draft),
        }
        draft.replace(warehouse_facts(keyed_lines) | reports)
        verify_keys(draft)


def compute_control_totals(tables: Snapshot, names: Iterable[str]) -> DataFrame:
    """Compute ``n_rows`` for each table, ``value_total`` for fact tables, and ``key_total`` for star schema facts.

    Evaluating a ``key_total`` that overflows bigint raises an error whose message includes the exact sum.
    """
    measures = {table.name: table.measure for table in FACT_TABLES}

    def compute_table_totals(name: str) -> DataFrame:
        df = tables.read(name)
        value_expr = (
            f"coalesce(sum({measures[name]}), 0)" if name in measures else "NULL"
        )
        is_star_fact = name in measures and "customer_key" in df.columns
        key_expr = _KEY_TOTAL if is_star_fact else "NULL"
        return df.selectExpr(
            "count(*) AS n_rows",
            f"double({value_expr}) AS value_total",
            f"bigint({key_expr}) AS key_total",
        )

    return union_with_label({name: compute_table_totals(name) for name in names})


def compare_table_versions(
    before: Snapshot, after: Snapshot, names: Sequence[str]
) -> DataFrame:
    """Return each table's row count before and after a load or delete, with the resulting ``value_total``."""
    totals_before = compute_control_totals(before, names).selectExpr(
        "table_name", "n_rows AS rows_before"
    )
    totals_after = compute_control_totals(after, names).selectExpr(
        "table_name", "n_rows AS rows_after", "value_total"
    )
    return totals_before.join(totals_after, "table_name")
