"""Map dimension surrogate keys from one full refresh to the next, which reassigns them."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from waybill.model import FACT_SALES, STAR_DIMENSIONS, Dimension
from waybill.operators.columns import rename_columns, union_with_label, union_all
from waybill.operators.joins import null_safe_join
from waybill.plans.staging import read_staged
from waybill.plans.star import FACT_DIMENSIONS, OTHER_ATTRIBUTES, OTHER_DIMENSIONS
from waybill.sources.store import Snapshot

KEY_MAP = "key_map"

_CHANGE_TYPE_SQL = """CASE WHEN old_key IS NULL THEN 'added' WHEN new_key IS NULL THEN 'removed'
    WHEN old_key = new_key THEN 'same' ELSE 'renumbered' END"""


class RefreshOutput(NamedTuple):
    """A stored star schema and the staging table it was built from."""

    star: Snapshot
    staging: Snapshot

    def members(self, dimension: Dimension, side: str) -> DataFrame:
        """Return each dimension member's attributes and surrogate key."""
        dimension_df = self.star.read(dimension.name)
        return dimension_df.selectExpr(
            *dimension.attributes.values(), f"{dimension.key} AS {side}_key"
        )

    def line_counts(self, side: str) -> DataFrame:
        """Count lines per ``table_name`` and ``key``, omitting unused members. Facts and staging are each read once."""
        keys_df = self.star.read(FACT_SALES.name).selectExpr(
            *(f"{dim.key} AS {dim.name}" for dim in FACT_DIMENSIONS)
        )
        count_dfs = [
            keys_df.unpivot([], keys_df.columns, "table_name", "key")
            .groupBy("table_name", "key")
            .count()
        ]

        # Dimensions that no fact references are counted from staging. Both are rolled up from one shared aggregate.
        staging_counts_df = (
            read_staged(self.staging)[0].groupBy(*OTHER_ATTRIBUTES).count()
        )
        for dim in OTHER_DIMENSIONS:
            member_counts_df = staging_counts_df.groupBy(*dim.attributes).agg(
                F.sum("count").alias("count")
            )
            renamed_df = rename_columns(member_counts_df, dim.attributes)
            keyed_df = null_safe_join(
                self.members(dim, side),
                renamed_df,
                list(dim.attributes.values()),
                "inner",
            )
            count_dfs.append(
                keyed_df.selectExpr(
                    f"'{dim.name}' AS table_name", f"{side}_key AS key", "count"
                )
            )
        return union_all(count_dfs).withColumnRenamed("count", f"{side}_lines")


def key_map(old: RefreshOutput, new: RefreshOutput) -> DataFrame:
    """Return one row per member of either refresh, with its old and new keys, line counts and ``change`` type."""

    def match_keys(dimension: Dimension) -> DataFrame:
        attributes = list(dimension.attributes.values())
        joined_df = null_safe_join(
            old.members(dimension, "old"),
            new.members(dimension, "new"),
            attributes,
            "full",
        )
        return joined_df.select("old_key", "new_key")

    key_pairs_df = union_with_label(
        {dimension.name: match_keys(dimension) for dimension in STAR_DIMENSIONS}
    )
    for refresh, side, other_side in ((old, "old", "new"), (new, "new", "old")):
        # Keys start at 1, so a negated key never matches. Null join keys would skew all missing members into one task.
        keyed_df = key_pairs_df.withColumn(
            "key", expr(f"coalesce({side}_key, -{other_side}_key)")
        )
        key_pairs_df = keyed_df.join(
            refresh.line_counts(side), ["table_name", "key"], "left"
        )
    changes_df = key_pairs_df.selectExpr(
        "table_name",
        "old_key",
        "new_key",
        f"{_CHANGE_TYPE_SQL} AS change",
        "old_lines",
        "new_lines",
    )
    return changes_df.fillna(0, ["old_lines", "new_lines"])
