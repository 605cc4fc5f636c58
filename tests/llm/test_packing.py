from __future__ import annotations

from collections import Counter
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_sample_texts,
)
from tests.support import make_df, rows
from waybill.llm.packing import (
    tokenize_and_split_documents,
    pack,
    plan_best_fit,
    build_training_sequences,
)
from waybill.llm.queries import BYTE_TOKENIZER, tokenizer_path
from waybill.llm.tokens import TextEncoder

FRAGMENTS = [*" \n\t\u00a0\u2003\x1ca7.é世😀", "  ", "The", "'s", "<|endoftext|>"]


@cache
def encoders(name: str = BYTE_TOKENIZER) -> tuple[TextEncoder, Tokenizer]:
    return TextEncoder(tokenizer_path(name)), Tokenizer.from_file(tokenizer_path(name))


def assert_same_token_ids(texts: list[str], name: str = BYTE_TOKENIZER) -> None:
    encoder, reference = encoders(name)
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    assert encoder.encode(pa.array(texts, pa.string())).to_pylist() == expected


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join), min_size=1)
)
def test_word_cache_does_not_change_token_ids(texts):
    assert_same_token_ids(texts)


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, "word_bpe_49k.json"])
def test_token_ids_match_reference_on_sample_documents(sample_data, name):
    assert_same_token_ids(
        list(read_sample_texts(sample_data / "sf0.001").values()), name
    )


def reference_best_fit(lengths: list[int], capacity: int) -> list[int]:
    loads = []
    for length in sorted(lengths, reverse=True):
        candidates = [load for load in loads if load + length <= capacity]
        if candidates:
            loads.remove(max(candidates))
        loads.append(max(candidates, default=0) + length)
    return sorted(loads)


@given(st.lists(st.integers(1, 20), max_size=80))
def test_packing_plan_matches_best_fit_decreasing(lengths):
    loads = Counter()
    for slots in plan_best_fit(Counter(lengths), 20):
        for slot in range(slots.n_pieces):
            sequence_id = slots.first_sequence + slot // slots.per_sequence
            assert (
                loads[sequence_id]
                == slots.first_offset + slot % slots.per_sequence * slots.length
            )
            loads[sequence_id] += slots.length
    assert sorted(loads.values()) == reference_best_fit(lengths, 20)
    assert sorted(loads) == list(range(len(loads)))


def test_sequences_contain_every_token_exactly_once(large_scale_spark):
    texts = [
        *enumerate(EDGE_CASE_TEXTS),
        *((n, generate_text(n, n % 40)) for n in range(10, 200)),
        (200, generate_text(0, 30_000)),
    ]
    texts += [
        (None, "no id"),
        (201, "twice"),
        (201, "twice"),
        (202, " a" * 63),
        (203, " a" * 64),
    ]
    packed_df = pack(
        tokenize_and_split_documents(
            documents(large_scale_spark, texts),
            tokenizer_path(BYTE_TOKENIZER),
            capacity=64,
        ),
        64,
    )
    sequences = {
        n: np.frombuffer(ids, "<u4").tolist()
        for n, ids, *_ in build_training_sequences(packed_df).collect()
    }

    expected = Counter()
    for doc_id, text in texts:
        ids = [*encoders()[1].encode(text or "", add_special_tokens=False).ids, 2]
        for piece, end in enumerate(range((len(ids) - 1) % 64 + 1, len(ids) + 1, 64)):
            expected[doc_id, piece, max(end - 64, 0), *ids[max(end - 64, 0) : end]] += 1
    placements = rows(
        packed_df, "doc_id", "piece", "start", "sequence_id", "offset", "length"
    )
    assert (
        Counter(
            (*piece, *sequences[sequence_id][offset : offset + n])
            for *piece, sequence_id, offset, n in placements
        )
        == expected
    )
    assert sorted(map(len, sequences.values())) == reference_best_fit(
        [placement[-1] for placement in placements], 64
    )


def test_pack_preserves_payload_columns_and_rejects_oversized_pieces(spark):
    pieces_df = make_df(
        spark,
        doc_id=[1, 2],
        piece=[0, 0],
        length=[3, 5],
        rank=["x", "y"],
        lot=[7, 8],
        offset=[9, 9],
    )
    assert rows(pack(pieces_df, 8)) == [
        (1, 0, 3, "x", 7, 0, 5),
        (2, 0, 5, "y", 8, 0, 0),
    ]
    with pytest.raises(ValueError, match="1 pieces"):
        pack(pieces_df, 4)
