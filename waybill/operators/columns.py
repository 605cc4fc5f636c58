"""Column helpers that raise on missing or duplicate columns, which Spark's own methods silently accept."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""

    def __init__(self, columns: Iterable[str], source: str = "the input"):
        self.columns = list(columns)
        super().__init__(f"Columns missing from {source}: {', '.join(self.columns)}")


def require_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    present = set(df.columns)
    if missing := [name for name in names if name not in present]:
        raise MissingColumnsError(missing)
    return df


def drop_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Drop columns, raising if any is missing so that a renamed PII column cannot leak downstream."""
    names = list(names)
    return require_columns(df, names).drop(*names)


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns using the case-sensitive ``mapping``, raising if the result would have duplicate names."""
    new_names = [mapping.get(name, name) for name in df.columns]
    if duplicates := [
        name for name, count in Counter(map(str.lower, new_names)).items() if count > 1
    ]:
        raise ValueError(f"Several columns would be named {', '.join(duplicates)}")
    return df if new_names == df.columns else df.toDF(*new_names)


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, tables)


def union_with_label(
    tables: Mapping[str, DataFrame], label_column: str = "table_name"
) -> DataFrame:
    """Union tables that share a schema, adding each table's name as the first column."""
    return union_all(
        df.selectExpr(f"'{name}' AS {label_column}", "*") for name, df in tables.items()
    )
