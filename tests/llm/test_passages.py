from __future__ import annotations

import random
from collections import defaultdict

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_sample_texts,
)
from tests.support import rows
from waybill.llm.passages import deduplicate_passages, drop_repeated_passages
from waybill.llm.queries import repeated_passages


def reference_repeated_words(
    texts: dict[int, str | None], min_words: int
) -> tuple[dict[int, set], dict[int, set]]:
    """Return each document's word positions in repeated n-grams: for all occurrences, and for all but the first."""
    ngram_index = defaultdict(list)
    for doc_id, text in sorted(texts.items()):
        words = (text or "").encode().split()
        for start in range(len(words) - min_words + 1):
            ngram_index[tuple(words[start : start + min_words])].append((doc_id, start))
    repeated, removed = ({doc_id: set() for doc_id in texts} for _ in range(2))
    for occurrences in (
        occurrences for occurrences in ngram_index.values() if len(occurrences) > 1
    ):
        for positions_by_doc, selected in (
            (repeated, occurrences),
            (removed, occurrences[1:]),
        ):
            for doc_id, start in selected:
                positions_by_doc[doc_id].update(range(start, start + min_words))
    return repeated, removed


@pytest.mark.parametrize("max_sorted", [100_000, 6])
def test_spans_match_brute_force_ngram_counts(large_scale_spark, max_sorted):
    # A two-word vocabulary produces many matches of every length, which neighboring matches can mask.
    rng = random.Random(0)
    texts = {
        n: " ".join(rng.choices(["a", "é"], k=rng.randrange(120)))
        for n in range(10, 70)
    }
    texts |= {
        **dict(enumerate(EDGE_CASE_TEXTS)),
        70: "la " * 60,
        71: generate_text(1, 16),
        72: generate_text(1, 16).replace(" ", "\n\t"),
    }
    docs = documents(large_scale_spark, texts.items())
    actual = deduplicate_passages(docs, min_words=16, max_sorted=max_sorted).collect()
    for column, expected in zip(
        ("repeated", "removed"), reference_repeated_words(texts, 16)
    ):
        assert {
            row.doc_id: {pos for span in row[column] for pos in range(*span)}
            for row in actual
        } == expected


def test_keeps_first_occurrence_and_preserves_other_text(spark):
    passage = generate_text(1, 50)
    too_short = generate_text(2, 49)
    long_text = generate_text(3, 200_000)
    unchanged = [(1, f"{passage} X {too_short}")] * 2 + [
        (None, passage),
        (4, None),
        (5, too_short),
    ]
    docs = documents(
        spark,
        [
            *unchanged,
            (2, f" Up\n{passage}  down "),
            (2, "same id"),
            (3, f"{long_text} {passage}"),
        ],
    )
    expected = documents(
        spark, [*unchanged, (2, " Up\ndown "), (2, "same id"), (3, f"{long_text} ")]
    )
    assert rows(drop_repeated_passages(docs)) == rows(expected)


def test_sample_documents_match_reference(spark, sample_data):
    repeated, removed = reference_repeated_words(
        read_sample_texts(sample_data / "sf0.01"), 50
    )
    result_df = repeated_passages(spark, str(sample_data / "sf0.01"))
    expected = [
        (doc_id, len(repeated[doc_id]), len(removed[doc_id]))
        for doc_id in sorted(repeated)
    ]
    assert rows(result_df, "doc_id", "n_repeated_words", "n_removed_words") == expected
