"""Cascading deletes of warehouse dimension rows and the facts that reference them."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit

from waybill.model import DIMENSION_TABLES, FACT_TABLES
from waybill.operators.integrity import exclude_referencing_facts
from waybill.sources.store import TableStore


def delete_members(warehouse: TableStore, conditions: Mapping[str, Column]) -> None:
    """Delete the rows matching each named dimension's condition and cascade the delete to the fact tables.

    All changed tables are committed atomically, so readers never see orphaned facts.
    If no rows match, nothing is written.
    """
    dimensions = {table.name: table for table in DIMENSION_TABLES}
    if unknown := sorted(set(conditions) - set(dimensions)):
        raise ValueError(f"Not a warehouse dimension: {', '.join(unknown)}")
    with warehouse.draft() as draft:
        updated_tables, deleted_ids = {}, {}
        for name, condition in conditions.items():
            dimension_df, should_delete = draft.read(name), coalesce(
                condition, lit(False)
            )
            ids = dimension_df.filter(should_delete).select(dimensions[name].key)
            if not ids.isEmpty():
                updated_tables[name], deleted_ids[dimensions[name]] = (
                    dimension_df.filter(~should_delete),
                    ids,
                )
        for fact in FACT_TABLES:
            deleted_by_column = {
                column: deleted_ids[table]
                for column, table in fact.references.items()
                if table in deleted_ids
            }
            if deleted_by_column:
                updated_tables[fact.name] = exclude_referencing_facts(
                    draft.read(fact.name), deleted_by_column
                )
        draft.replace(updated_tables)
