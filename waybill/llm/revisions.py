"""Merge-on-read tables that support small upserts and deletes without a full rewrite."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from waybill.sources.scratch import materialize_to_parquet

# Every read joins the changes to the base, so compact them into a new base once they exceed this fraction of its rows.
MAX_CHANGED_FRACTION = 0.25


@dataclass(frozen=True)
class RevisedTable:
    """A stored ``base`` snapshot with a unique key, the keys ``changed`` since then, and their ``recent`` rows."""

    base: DataFrame
    changed: DataFrame
    recent: DataFrame
    saved_base: str | None = None

    @classmethod
    def of(cls, df: DataFrame, key_cols: list[str]) -> RevisedTable:
        base = materialize_to_parquet(df)
        return cls(base, base.select(*key_cols).limit(0), base.limit(0))

    @classmethod
    def load(
        cls, spark: SparkSession, folder: str, shared_base_path: str
    ) -> RevisedTable:
        base_path = shared_base_path or f"{folder}/base"
        paths = base_path, f"{folder}/changed", f"{folder}/recent"
        return cls(*(spark.read.parquet(path) for path in paths), base_path)

    def save(self, folder: str, share_base: bool) -> str:
        """Write the table to a new folder.

        If ``share_base`` is set and the base was saved previously, return its path instead of copying it. Otherwise,
        write the base too and return an empty string.
        """
        self.changed.write.parquet(f"{folder}/changed")
        self.recent.write.parquet(f"{folder}/recent")
        if share_base and self.saved_base:
            return self.saved_base
        self.base.write.parquet(f"{folder}/base")
        return ""

    @property
    def rows(self) -> DataFrame:
        return self.base.join(
            self.changed, self.changed.columns, "left_anti"
        ).unionByName(self.recent)

    def revised(self, keys: DataFrame, upserts: DataFrame) -> RevisedTable:
        """Return a new table with ``upserts`` replacing the rows for ``keys``. Keys with no replacement are deleted."""
        keys = keys.select(*self.changed.columns)
        changed = materialize_to_parquet(self.changed.union(keys).distinct())
        recent = self.recent.join(keys, keys.columns, "left_anti").unionByName(upserts)
        if changed.count() > MAX_CHANGED_FRACTION * self.base.count():
            return self.of(
                replace(self, changed=changed, recent=recent).rows, keys.columns
            )
        return replace(self, changed=changed, recent=materialize_to_parquet(recent))
