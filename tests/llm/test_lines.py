from __future__ import annotations

import random
from collections import defaultdict
from hashlib import sha256

import duckdb
import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_document_table,
    documents,
    generate_text,
    read_sample_texts,
)
from tests.support import make_df, rows
from waybill.catalog import load_sql_definition
from waybill.llm.cuckoo import CuckooFilter
from waybill.llm.lines import LineIndex
from waybill.llm.queries import deduplicated_lines


def reference_line_dedup(texts: dict[int, str | None]) -> list[tuple]:
    lines = {doc_id: (text or "").split("\n") for doc_id, text in sorted(texts.items())}
    ids_by_line = defaultdict(set)

    def normalize(line: str) -> str:
        return line.encode().strip().lower().decode()

    def should_keep(doc_id: int, line: str) -> bool:
        return (
            len(normalize(line)) < 20
            or len(ids_by_line[normalize(line)]) < 3
            or doc_id == max(ids_by_line[normalize(line)])
        )

    for doc_id, doc_lines in lines.items():
        for line in doc_lines:
            ids_by_line[normalize(line)].add(doc_id)
    kept_lines = {
        doc_id: [line for line in doc_lines if should_keep(doc_id, line)]
        for doc_id, doc_lines in lines.items()
    }
    return [
        (n, len(lines[n]), len(lines[n]) - len(kept_lines[n]), "\n".join(kept_lines[n]))
        for n in lines
    ]


def test_cuckoo_filter_has_no_false_negatives():
    hashes = np.random.default_rng(0).integers(-(2**63), 2**63, 120_000)
    members, to_delete, non_members = np.split(hashes, [10_000, 20_000])
    cuckoo = CuckooFilter.holding(members)
    assert cuckoo.insert(np.append(to_delete, members[:100]))
    cuckoo.delete(np.append(to_delete, members[:100]))
    cuckoo = CuckooFilter(bytes(cuckoo))
    assert cuckoo.contains(members).all() and np.count_nonzero(cuckoo.slots) == len(
        members
    )
    assert cuckoo.contains(np.append(to_delete, non_members)).mean() < 1e-3
    with pytest.raises(KeyError):
        cuckoo.delete(non_members)
    assert not CuckooFilter.holding(members[:4]).insert(non_members[:100])


def test_line_dedup_handles_edge_case_rows(large_scale_spark):
    footer = "All rights are reserved here"
    accents = "É" * 19
    long_text = "\n".join(map(str, range(100_000)))
    unchanged = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, footer),
        (30, f"{footer}\n{footer}"),
        (21, "one id, two texts"),
    ]
    unchanged += enumerate(
        (accents + suffix for suffix in ("", "", "", "É", "É", "é")), 40
    )
    unchanged += [(50, "Sent three times under one id")] * 3
    to_deduplicate = [
        (20, f" {footer.upper()}\r\nrest\n"),
        (21, footer),
        (22, f"{long_text}\n{footer}"),
    ]
    docs = documents(large_scale_spark, [*unchanged, *to_deduplicate])
    expected = make_document_table(
        [*unchanged, (20, "rest\n"), (21, ""), (22, long_text)]
    )
    assert rows(LineIndex.build(docs).drop_repeated_lines(docs)) == rows(expected)


def test_incremental_inserts_and_deletes_match_full_rebuild(spark, tmp_path):
    rng = random.Random(0)
    texts = {
        n: "\n".join(generate_text(rng.randrange(5 + 4 * n), 9) for _ in range(12))
        for n in range(60)
    }

    def select_docs(ids):
        return documents(spark, [(n, texts[n]) for n in ids])

    LineIndex.build(select_docs(range(5)), n_shards=4).save(str(tmp_path))
    after_insert = LineIndex.load(spark, str(tmp_path)).insert(
        select_docs(range(3, 60))
    )
    assert rows(after_insert.deduplicate(select_docs(texts))) == reference_line_dedup(
        texts
    )

    remaining = {n: text for n, text in texts.items() if n % 3 and n < 50}
    after_delete = after_insert.delete(
        make_df(spark, doc_id=[*(texts.keys() - remaining), 999, None])
    )
    assert rows(
        after_delete.deduplicate(select_docs(remaining))
    ) == reference_line_dedup(remaining)
    assert rows(after_delete.counts.rows) == rows(
        LineIndex.build(select_docs(remaining)).counts.rows
    )
    n_tags = sum(
        np.count_nonzero(CuckooFilter(slots).slots)
        for _, slots in rows(after_delete.filters)
    )
    n_after, n_before = (
        index.counts.rows.filter("n_documents >= 3").count()
        for index in (after_delete, after_insert)
    )
    assert n_tags == n_after < n_before


def test_incremental_save_writes_only_changed_rows(spark, tmp_path):
    footer = "\nAll rights are reserved here"
    texts = {n: generate_text(n, 12) + footer * (n < 3) for n in range(100)}
    LineIndex.build(documents(spark, texts.items())).save(f"{tmp_path}/first")

    texts |= {2: generate_text(2, 12), 100: generate_text(100, 12) + footer}
    after_delete = LineIndex.load(spark, f"{tmp_path}/first").delete(
        make_df(spark, doc_id=[2])
    )
    after_delete.insert(documents(spark, [(n, texts[n]) for n in (2, 100)])).save(
        f"{tmp_path}/second", changes_only=True
    )

    index = LineIndex.load(spark, f"{tmp_path}/second")
    assert rows(
        index.deduplicate(documents(spark, texts.items()))
    ) == reference_line_dedup(texts)
    assert not list(tmp_path.glob("second/*/base"))
    assert index.references.recent.count() == index.counts.recent.count() == 3


def test_sample_documents_match_reference_and_sql(spark, sample_data):
    expected = reference_line_dedup(read_sample_texts(sample_data / "sf0.01"))
    expected_hashed = [
        (*counts, sha256(text.encode()).hexdigest()) for *counts, text in expected
    ]
    with duckdb.connect() as conn:
        conn.read_parquet(
            str(sample_data / "sf0.01" / "documents.parquet")
        ).create_view("documents")
        sql_rows = sorted(conn.sql(load_sql_definition(deduplicated_lines)).fetchall())
    assert (
        rows(deduplicated_lines(spark, str(sample_data / "sf0.01")))
        == expected_hashed
        == sql_rows
    )
