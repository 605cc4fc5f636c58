"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

# Names that collide with the operators' internal columns.
CLASHING_COLUMNS = (
    "version",
    "row",
    "count",
    "line",
    "lines",
    "copy",
    "fingerprint",
    "spans",
    "words",
    "host",
    "a.b",
)
EDGE_CASE_TEXTS = [None, "", " \t\r\n", "one", "Größe 😀 世界 x y", "a\0b", "x" * 5000]


def generate_text(
    seed: int,
    n_words: int,
    syllables: str = "ba ce di fo gu ha je ki lo mu na pe ri so tu",
) -> str:
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def make_document_table(
    texts: Iterable[tuple[int | None, str | None]], **columns: list
) -> pa.Table:
    texts = list(texts)
    return pa.table(
        {
            "doc_id": pa.array([doc_id for doc_id, _ in texts], pa.int64()),
            "text": pa.array([text for _, text in texts], pa.string()),
            **{
                name: pa.array(["extra"] * len(texts), pa.string())
                for name in CLASHING_COLUMNS
            },
            **{name: pa.array(values, pa.string()) for name, values in columns.items()},
        }
    )


def documents(
    spark: SparkSession, texts: Iterable[tuple[int | None, str | None]], **columns: list
) -> DataFrame:
    """Build a DataFrame from (id, text) pairs, with extra columns that collide with the operators' internal ones."""
    return spark.createDataFrame(make_document_table(texts, **columns)).coalesce(2)


def write_tables(folder: Path, **tables: pa.Table) -> str:
    for name, table in tables.items():
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def read_sample_texts(folder: Path) -> dict[int, str]:
    table = pq.read_table(folder / "documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
