"""Tests for each corpus pipeline stage, and for every query on empty input tables."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import length
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpus import make_document_table, documents, generate_text, write_tables
from tests.llm.test_toxicity import rude
from tests.support import rows
from waybill.llm import queries
from waybill.sources.scratch import materialize_to_parquet


def test_pipeline_stages_produce_expected_output(spark, tmp_path):
    train_docs = make_document_table(
        (n, rude(n) if n % 4 == 0 else generate_text(n, 70)) for n in range(200)
    )
    labels = pa.table(
        {"doc_id": range(200), "toxic": [int(n % 4 == 0) for n in range(200)]}
    )
    data_dir = write_tables(tmp_path, documents=train_docs, labels=labels)
    footer = "\nThis footer is on many pages"
    body = {n: generate_text(1000 + n, 40) for n in range(5)}
    long_text = generate_text(2000, 60_000)
    # The password is a dummy test value.
    texts = [
        (1, body[1] + footer),
        (2, body[1]),
        (3, f"{body[3]} password=opensesame{footer}"),
        (4, body[4] + footer),
    ]
    texts += [
        (5, rude(501) + footer),
        (6, None),
        (7, ""),
        (8, long_text),
        (8, long_text),
        (None, body[0]),
    ]
    docs_df = input_df = documents(spark, texts).withColumn("n_chars", length("text"))

    row_counts = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize_to_parquet(stage(spark, docs_df, data_dir))
        assert docs_df.dtypes == input_df.dtypes
        row_counts.append(docs_df.count())
    expected = [
        (1, body[1]),
        (3, f"{body[3]} password=[REDACTED]"),
        (4, body[4] + footer),
    ]
    expected += [(6, None), (8, long_text), (None, body[0])]
    assert row_counts == [9, 9, 6, 6]
    assert rows(docs_df, "doc_id", "text", "n_chars") == [
        (n, text, text and len(text)) for n, text in expected
    ]

    tokenizer = Tokenizer.from_file(queries.tokenizer_path(queries.BYTE_TOKENIZER))
    pieces = rows(
        corpus_pipeline.STAGES[-1][1](spark, docs_df, data_dir),
        "doc_id",
        "piece",
        "ids",
    )
    for doc_id, text in expected:
        *token_ids, eos_id = np.frombuffer(
            b"".join(ids for piece_doc_id, _, ids in pieces if piece_doc_id == doc_id),
            "<u4",
        )
        assert (tokenizer.decode(token_ids), eos_id) == (text or "", 2)


@pytest.mark.parametrize(
    "query",
    [
        queries.secret_scan,
        queries.packed_pieces,
        queries.repeated_passages,
        queries.language_predictions,
        queries.simhash_components,
        queries.embedding_components,
        queries.toxicity_scores,
        queries.deduplicated_lines,
        queries.host_quality,
        queries.sentence_pieces,
        corpus_pipeline.run,
    ],
)
def test_empty_input_returns_no_rows(spark, tmp_path, query):
    data_dir = write_tables(
        tmp_path,
        documents=make_document_table([], lang=[], source=[]),
        labels=pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()}).empty_table(),
        embeddings=pa.schema(
            {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
        ).empty_table(),
    )
    assert query(spark, data_dir).collect() == []
