"""Test every query on a dataset with nulls in each column, duplicate rows, edge-case texts and column collisions."""

from __future__ import annotations

from collections import Counter
from hashlib import sha256
from itertools import accumulate, groupby
from zlib import crc32

import pyarrow as pa
import pytest

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_document_table,
    generate_text,
    write_tables,
)
from tests.llm.test_toxicity import rude
from waybill.llm import queries
from waybill.session import run_in_parallel

NULL_TEXT, EMPTY_TEXT, REPEATED = 0, 1, 20
EMPTY_SHA256 = sha256(b"").hexdigest()
# Input column names that collide with the queries' output columns.
RESULT_COLUMNS = (
    "score",
    "held_out",
    "found",
    "n_lines",
    "n_words",
    "kept",
    "component_id",
    "ids",
    "length",
    "offset",
)
TEXTS = [
    *enumerate(EDGE_CASE_TEXTS),
    *[(REPEATED, generate_text(20, 80))] * 2,
    (21, generate_text(21, 30_000)),
    (None, generate_text(22, 80)),
    (None, None),
    *((n, rude(n) if n % 4 == 0 else generate_text(n, 70)) for n in range(100, 260)),
]
EXPECTED_FOR_EMPTY_TEXT = {
    queries.secret_scan: dict(
        n_assign=0, n_access=0, n_hex=0, base_sha256=EMPTY_SHA256, spans=""
    ),
    queries.repeated_passages: dict(
        has_repeat=False, n_removed_words=0, kept_sha256=EMPTY_SHA256
    ),
    queries.language_predictions: dict(lang_pred="und", score=0.0),
    queries.simhash_components: dict(fingerprint="0" * 16, component_id=NULL_TEXT),
    queries.toxicity_scores: dict(predicted=0),
    queries.deduplicated_lines: dict(n_lines=1, n_dropped=0, kept_sha256=EMPTY_SHA256),
    queries.host_quality: dict(n_words=0, word_chars=0, base_failed=True, kept=False),
    queries.sentence_pieces: dict(n_tokens=0, ids=[], lossless=True),
}
PACKING_QUERIES = [queries.packed_pieces, corpus_pipeline.run]


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory) -> dict:
    ids = [doc_id or 0 for doc_id, _ in TEXTS]
    columns = {
        "lang": [("xx", "yy", None)[n % 3] for n in ids],
        "source": [("one.invalid", "not a url:", "", None)[n % 4] for n in ids],
        **dict.fromkeys(RESULT_COLUMNS, ["extra"] * len(ids)),
    }
    labels = [
        *((n, int(n % 4 == 0)) for n in range(100, 260)),
        (100, 1),
        (101, None),
        (None, 1),
        (NULL_TEXT, 0),
    ]
    folder = write_tables(
        tmp_path_factory.mktemp("odd_corpus"),
        documents=make_document_table(TEXTS, **columns),
        labels=pa.Table.from_pylist(
            [{"doc_id": n, "toxic": toxic, "text": "extra"} for n, toxic in labels]
        ),
    )
    all_queries = [*EXPECTED_FOR_EMPTY_TEXT, *PACKING_QUERIES]
    return dict(
        zip(
            all_queries,
            run_in_parallel(
                spark,
                lambda query: query(spark, folder).toArrow().to_pylist(),
                all_queries,
            ),
        )
    )


def filter_by_doc_id(result_rows: list[dict], doc_id: int) -> list[dict]:
    return [row for row in result_rows if row["doc_id"] == doc_id]


@pytest.mark.parametrize("query", EXPECTED_FOR_EMPTY_TEXT)
def test_returns_one_result_per_row_and_same_result_for_duplicates(results, query):
    assert Counter(row["doc_id"] for row in results[query]) == Counter(
        doc_id for doc_id, _ in TEXTS
    )
    first, second = filter_by_doc_id(results[query], REPEATED)
    assert first == second


@pytest.mark.parametrize("query", EXPECTED_FOR_EMPTY_TEXT)
@pytest.mark.parametrize("doc_id", [NULL_TEXT, EMPTY_TEXT])
def test_handles_null_and_empty_text(results, query, doc_id):
    (row,) = filter_by_doc_id(results[query], doc_id)
    assert {
        name: row[name] for name in EXPECTED_FOR_EMPTY_TEXT[query]
    } == EXPECTED_FOR_EMPTY_TEXT[query]


@pytest.mark.parametrize("query", PACKING_QUERIES)
def test_sequences_have_no_gaps_and_do_not_overflow(results, query):
    sorted_pieces = sorted(
        results[query], key=lambda piece: (piece["sequence_id"], piece["offset"])
    )
    for _, sequence_pieces in groupby(
        sorted_pieces, lambda piece: piece["sequence_id"]
    ):
        offsets, lengths = zip(
            *((piece["offset"], piece["length"]) for piece in sequence_pieces)
        )
        assert (
            offsets == tuple(accumulate(lengths[:-1], initial=0))
            and sum(lengths) <= 1024
        )
    assert [
        piece["length"] for piece in filter_by_doc_id(sorted_pieces, NULL_TEXT)
    ] == [1]


def test_packing_keeps_all_rows_and_pipeline_drops_duplicate_and_toxic_rows(results):
    packed_counts, pipeline_counts = (
        Counter(row["doc_id"] for row in results[query] if row["piece"] == 0)
        for query in PACKING_QUERIES
    )
    assert packed_counts == Counter(doc_id for doc_id, _ in TEXTS)
    blank_duplicate_ids = [EMPTY_TEXT, EDGE_CASE_TEXTS.index(" \t\r\n")]
    toxic_ids = range(100, 260, 4)
    assert pipeline_counts == packed_counts - Counter(
        [*blank_duplicate_ids, REPEATED, *toxic_ids]
    )
