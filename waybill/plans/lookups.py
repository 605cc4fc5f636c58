"""Keep the shipping mode, region and category lookup tables in sync with the orders."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from waybill.model import LOOKUP_TABLES, NAME_DIMENSIONS, Dimension
from waybill.operators.dimensions import build_new_lookup_rows, union_name_dimensions
from waybill.sources.store import Snapshot, TableStore


def read_merged_lookups(snapshot: Snapshot) -> dict[Dimension, DataFrame]:
    """Read the lookup tables written by a previous merge, if any."""
    return {
        dim: snapshot.read(table.file)
        for dim, table in zip(NAME_DIMENSIONS, LOOKUP_TABLES)
        if table.file in snapshot
    }


def merge_lookups(
    lines_df: DataFrame, lookups: Mapping[Dimension, DataFrame], store: TableStore
) -> None:
    """Write the three lookups, adding new names from the clean lines flagged ``is_new``. Existing rows are unchanged.

    Lookups stored by a previous merge take precedence, so ids that were already assigned keep their names.
    """
    existing_df = union_name_dimensions(lookups)
    with store.draft() as txn:
        if stored_lookups := read_merged_lookups(txn):
            stored_df = union_name_dimensions(stored_lookups)
            existing_df = stored_df.unionByName(
                existing_df.join(stored_df, ["table_name", "member_id"], "left_anti")
            )
        new_df = txn.keep(build_new_lookup_rows(lines_df, existing_df))
        merged_df = existing_df.selectExpr("*", "false AS is_new").unionByName(
            new_df.selectExpr("*", "true AS is_new")
        )
        dfs_by_table = {
            table: merged_df.filter(col("table_name") == table.name).drop("table_name")
            for table in LOOKUP_TABLES
        }
        txn.replace(
            {
                table.file: df.toDF(*table.columns, "is_new")
                for table, df in dfs_by_table.items()
            }
        )
