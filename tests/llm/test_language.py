from __future__ import annotations

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import documents, generate_text
from tests.support import rows
from waybill.llm.language import ByteNetwork, train_language_model
from waybill.llm.queries import language_predictions

# Syllables for three synthetic languages.
SYLLABLES = {"aa": "ta ke mi no su", "bb": "at ek im on us", "cc": "жа бо ви гу де"}


def test_gradients_agree_with_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteNetwork(3, rng)
    windows = rng.integers(97, 105, (6, 20), np.uint8)
    labels = np.arange(6) % 3
    vars(network).update(
        {name: weight.astype(np.float64) for name, weight in vars(network).items()}
    )

    def compute_loss() -> float:
        return -np.log(network.probabilities(windows)[np.arange(6), labels]).mean()

    for name, gradient in network.gradients(windows, labels).items():
        loss_before = compute_loss()
        perturbation = 1e-7 * rng.standard_normal(gradient.shape) * (gradient != 0)
        vars(network)[name] += perturbation
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )


def test_prediction_uses_full_text_and_is_undetermined_without_letters(spark):
    langs = [*SYLLABLES] * 10
    examples = [
        (n, generate_text(n, 60, SYLLABLES[lang])) for n, lang in enumerate(langs)
    ]
    train_df = documents(
        spark,
        [*examples, (None, None), (1, ""), (1, "unlabelled")],
        lang=[*langs, "xx", "yy", None],
    )
    model = train_language_model(train_df, steps=150)
    assert model.languages == ["aa", "bb", "cc"]

    misleading_start = generate_text(0, 5_000, SYLLABLES["aa"]) + generate_text(
        0, 200_000, SYLLABLES["bb"]
    )
    texts = [
        generate_text(99, 30, SYLLABLES["aa"]),
        misleading_start,
        "жабо",
        None,
        "",
        "12 €, 😀!",
    ]
    actual = sorted(
        documents(spark, enumerate(texts))
        .select("doc_id", model.predict("text"))
        .collect()
    )
    assert [pred.lang for _, pred in actual] == ["aa", "bb", "cc", "und", "und", "und"]
    assert all(0.5 < pred.score <= 1 for _, pred in actual[:3]) and all(
        pred.score == 0 for _, pred in actual[3:]
    )


def test_held_out_accuracy(spark, sample_data):
    labels = dict(
        rows(
            pq.read_table(sample_data / "sf0.01" / "documents.parquet"),
            "doc_id",
            "lang",
        )
    )
    held_out = rows(
        language_predictions(spark, str(sample_data / "sf0.01")).filter("held_out"),
        "doc_id",
        "lang_pred",
    )
    assert (
        len(held_out) > 200
        and np.mean([labels[doc_id] == lang for doc_id, lang in held_out]) > 0.97
    )
