from __future__ import annotations

from collections import Counter
from unittest import mock

import pyarrow.parquet as pq

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_document_table,
    documents,
    generate_text,
)
from tests.support import make_df, rows
from waybill.llm.queries import toxicity_scores
from waybill.llm.toxicity import ToxicityModel, drop_toxic, train_toxicity

# Nonsense words that stand in for toxic terms.
INSULTS = ["zworp", "klyxx", "vrömp"]


def rude(seed: int) -> str:
    return f"{generate_text(seed, 20 + seed % 50)} {INSULTS[seed % 3]}, {generate_text(-seed, 30)} {INSULTS[seed // 3 % 3].upper()}"


def test_drops_only_toxic_documents(spark):
    train_docs = [
        (n, rude(n) if n % 4 == 0 else generate_text(n, 70)) for n in range(1, 200)
    ] + [(200, None), (None, rude(0))]
    labels_df = make_df(
        spark,
        doc_id=[*range(201), None, 4, 5],
        toxic=[*(int(n % 4 == 0) for n in range(201)), 1, 0, None],
    )
    model = train_toxicity(documents(spark, train_docs), labels_df)

    clean_docs = [
        *enumerate(EDGE_CASE_TEXTS),
        (10, generate_text(300, 300_000)),
        (None, "no id"),
        (11, "twice"),
        (11, "twice"),
    ]
    toxic_suffix_text = " ".join([generate_text(301, 20_000), *map(rude, range(5))])
    docs_df = documents(
        spark,
        [
            *clean_docs,
            *((n, rude(n)) for n in range(400, 460)),
            (None, rude(1)),
            (12, toxic_suffix_text),
        ],
    )
    assert rows(drop_toxic(docs_df, model)) == rows(make_document_table(clean_docs))


def test_learns_toxic_stem_despite_occasional_use_in_clean_documents(spark):
    def generate_text_with_stem(seed: int, n_occurrences: int) -> str:
        seeds = range(10 * seed, 10 * seed + n_occurrences)
        return " ".join(
            [
                generate_text(seed, 100 - 15 * n_occurrences),
                *(
                    f"zworp{generate_text(n, 1)} {generate_text(n + 1, 14)}"
                    for n in seeds
                ),
            ]
        )

    train_docs = [
        (n, generate_text_with_stem(n, 5 if n % 4 == 0 else int(n % 20 == 1)))
        for n in range(1000, 1400)
    ]
    labels_df = make_df(
        spark,
        doc_id=[n for n, _ in train_docs],
        toxic=[int(n % 4 == 0) for n, _ in train_docs],
    )
    model = train_toxicity(documents(spark, train_docs), labels_df)

    clean_docs = [(n, generate_text_with_stem(n, n % 2)) for n in range(2000, 2040)]
    docs_df = documents(
        spark,
        [*clean_docs, *((n, generate_text_with_stem(n, 5)) for n in range(3000, 3040))],
    )
    assert rows(drop_toxic(docs_df, model)) == rows(make_document_table(clean_docs))


def test_learns_toxic_stem_repeated_in_only_two_documents(spark):
    def generate_text_with_stem(seed: int) -> str:
        return " ".join(
            f"quazz{generate_text(n, 1)} {generate_text(n + 1, 9)}"
            for n in range(10 * seed, 10 * seed + 8)
        )

    train_docs = [
        (
            n,
            (
                generate_text_with_stem(1000 + n)
                if n < 2
                else rude(n) if n < 30 else generate_text(n, 70)
            ),
        )
        for n in range(200)
    ]
    labels_df = make_df(
        spark, doc_id=range(200), toxic=[int(n < 30) for n in range(200)]
    )
    model = train_toxicity(documents(spark, train_docs), labels_df)

    clean_docs = [(n, generate_text(n, 80)) for n in range(2000, 2040)]
    docs_df = documents(
        spark,
        [*clean_docs, *((n, generate_text_with_stem(n)) for n in range(3000, 3020))],
    )
    assert rows(drop_toxic(docs_df, model)) == rows(make_document_table(clean_docs))


def test_single_class_labels_score_all_texts_with_class_prior(spark):
    docs_df = documents(spark, enumerate(["calm", "quiet", None]))
    model = train_toxicity(docs_df, make_df(spark, doc_id=[0, 1], toxic=[0, 0]))
    ((score,),) = set(rows(docs_df.select(model.score("text"))))
    assert 0 < score < 0.1


def test_training_sample_respects_limits_with_skewed_doc_id(spark):
    docs_df = documents(
        spark,
        [
            *((0, f"crowded {n:03}") for n in range(500)),
            *((n, f"{n:020}") for n in range(1, 300)),
        ],
    )
    labels_df = make_df(spark, doc_id=range(300), toxic=[1] + [0] * 299)
    with mock.patch.object(ToxicityModel, "fit") as mock_fit:
        train_toxicity(docs_df, labels_df, max_documents=150, max_bytes=2000)
    texts, is_toxic, _ = mock_fit.call_args.args
    assert (
        texts.filter(is_toxic).to_pylist() == ["crowded 000"]
        and len(texts.filter(~is_toxic)) == 100
    )


def test_held_out_precision_and_recall(spark, sample_data):
    labels = dict(
        rows(pq.read_table(sample_data / "sf0.1" / "labels.parquet"), "doc_id", "toxic")
    )
    held_out = rows(
        toxicity_scores(spark, str(sample_data / "sf0.1")).filter("held_out"),
        "doc_id",
        "predicted",
    )
    confusion_matrix = Counter(
        (labels.get(doc_id), predicted) for doc_id, predicted in held_out
    )
    assert (
        confusion_matrix[1, 1] / (confusion_matrix[1, 1] + confusion_matrix[0, 1])
        > 0.85
    )
    assert (
        confusion_matrix[1, 1] / (confusion_matrix[1, 1] + confusion_matrix[1, 0]) > 0.8
    )
