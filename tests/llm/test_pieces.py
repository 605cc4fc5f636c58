from __future__ import annotations

import base64
import math
import random
import struct
from functools import cache
from unittest import mock

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_sample_texts,
)
from tests.support import make_df, rows
from waybill.llm.pieces import PieceModel
from waybill.llm.queries import PIECE_MODEL, sentence_pieces, tokenizer_path
from waybill.llm.suffix_array import SuffixArray

FRAGMENTS = [*" \n\0▁aé世𝔘", " " * 7, "aa", "the", "ing", "====", "12", "<s>", "<0x41>"]


@cache
def models() -> tuple[PieceModel, SentencePieceProcessor]:
    return PieceModel(tokenizer_path(PIECE_MODEL)), SentencePieceProcessor(
        model_file=tokenizer_path(PIECE_MODEL)
    )


@given(
    st.lists(st.sampled_from([0, 1, 1, 1, 70_000]), max_size=60),
    st.lists(st.lists(st.sampled_from([1, 70_000]), min_size=1, max_size=8)),
)
def test_suffix_array_finds_all_occurrences(text, patterns):
    text, padded = [*text, 70_000], np.array(
        [[*pattern, *[0] * (8 - len(pattern))] for pattern in patterns], int
    ).reshape(-1, 8)
    expected = [
        (n, pos)
        for n, pattern in enumerate(patterns)
        for pos in range(len(text))
        if text[pos : pos + len(pattern)] == pattern
    ]
    assert sorted(zip(*SuffixArray(np.array(text), 8).occurrences(padded))) == expected


@settings(deadline=None, max_examples=150)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join) | st.text(),
        min_size=1,
    )
)
def test_encode_and_decode_match_sentencepiece(texts):
    model, reference = models()
    ids = model.encode_batch(pa.array(texts, pa.string()))
    assert ids.to_pylist() == reference.encode(texts)
    assert model.decode_batch(ids).to_pylist() == [
        reference.decode(token_ids) for token_ids in reference.encode(texts)
    ]


def test_long_text_without_spaces_needs_few_relaxation_steps():
    (model, reference), rng = models(), random.Random(0)
    texts = [
        base64.b64encode(rng.randbytes(30_000)).decode(),
        "".join(rng.choices("的一是不了人我在有他", k=40_000)),
    ]
    merges = model._vocabulary.merges
    with mock.patch.object(
        merges, "can_follow", wraps=merges.can_follow
    ) as can_follow_spy:
        assert model.encode_batch(pa.array(texts)).to_pylist() == reference.encode(
            texts
        )
    assert can_follow_spy.call_count < 100


def test_unigram_model_selects_highest_scoring_segmentation(tmp_path):
    def encode_field(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(token: str, score: float, kind: int = 1) -> bytes:
        return encode_field(
            1,
            encode_field(1, token.encode())
            + b"\x15"
            + struct.pack("<f", score)
            + bytes([0x18, kind]),
        )

    # Build the model protobuf by hand, with synthetic scores and no byte-fallback pieces.
    tokens = [
        "▁",
        *"abcdefgiou",
        "ba",
        "▁ba",
        "ce",
        "ace",
        "▁bace",
        "di",
        "edi",
        "fog",
        "gu",
        "ogu",
    ]
    pieces = (
        encode_piece(token, -math.sqrt(17 * n % 23 + 2.5))
        for n, token in enumerate(tokens)
    )
    (path := tmp_path / "unigram.model").write_bytes(
        encode_piece("<unk>", 0, kind=2) + b"".join(pieces)
    )
    texts = [generate_text(n, 12) for n in range(100)] + ["", "  ba  xyz ce "]
    model = PieceModel(str(path))
    reference = SentencePieceProcessor(model_file=str(path))
    ids = model.encode_batch(pa.array(texts))
    assert ids.to_pylist() == reference.encode(texts)
    assert model.decode_batch(ids).to_pylist() == [
        reference.decode(token_ids) for token_ids in reference.encode(texts)
    ]


def test_edge_case_rows_round_trip(spark):
    texts = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (10, "twice"),
        (10, "twice"),
        (11, generate_text(0, 300_000)),
    ]
    model = PieceModel(tokenizer_path(PIECE_MODEL))
    docs = documents(spark, texts).select("doc_id", "text")
    assert rows(docs.select("doc_id", model.decode(model.encode("text")))) == rows(
        docs.fillna("")
    )
    edge_case_df = make_df(
        spark, n=range(5), ids=[None, [], [1, 272, 2], [None, 99_999], [3 + 0xC3]]
    )
    assert [
        text for _, text in rows(edge_case_df.select("n", model.decode("ids")))
    ] == ["", "", "the", " ⁇  ⁇ ", "�"]


def test_sample_documents_match_sentencepiece(spark, sample_data):
    texts = read_sample_texts(sample_data / "sf0.01")
    expected = [
        (doc_id, tuple(models()[1].encode(text)), True)
        for doc_id, text in sorted(texts.items())
    ]
    assert (
        rows(
            sentence_pieces(spark, str(sample_data / "sf0.01")),
            "doc_id",
            "ids",
            "lossless",
        )
        == expected
    )
