from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_document_table,
    documents,
    generate_text,
    read_sample_texts,
    write_tables,
)
from tests.support import make_df, rows
from waybill.llm.hosts import estimate_beta_prior, evaluate_quality
from waybill.llm.queries import host_quality


def reference_text_metrics(text: str) -> tuple:
    words = [word.decode() for word in text.encode().split()]
    lines = [line for line in text.split("\n") if line.encode().split()]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    n_repeat = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(5)
        }
    )
    failed = len(words) < 10 or 100 * n_repeat > 20 * len(words)
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat,
        failed,
    )


def test_text_metrics_match_reference(spark, sample_data, tmp_path):
    tricky_texts = [
        "a " * 5,
        "a " * 6,
        "x\n\n \nx\n x\n \nx",
        "<a> & #1",
        generate_text(0, 100_000) + " " + generate_text(0, 50_000),
    ]
    texts = [
        *tricky_texts,
        *EDGE_CASE_TEXTS,
        *read_sample_texts(sample_data / "sf0.01").values(),
    ]
    table = make_document_table(enumerate(texts), source=[None] * len(texts))
    quality_df = host_quality(spark, write_tables(tmp_path, documents=table))
    assert rows(quality_df, *quality_df.columns[:7]) == [
        (n, *reference_text_metrics(text or "")) for n, text in enumerate(texts)
    ]


def test_rejects_good_pages_from_low_quality_hosts_unless_host_is_small(
    large_scale_spark,
):
    page_counts = {
        "https://WWW.Spam.invalid/a": (2, 30),
        "spam.invalid": (2, 30),
        "tiny.invalid": (1, 2),
    }
    page_counts |= {
        None: (9, 1),
        **{f"site{n}.invalid": (20, n % 3) for n in range(12)},
    }
    pages = [
        (source, n < n_good)
        for source, (n_good, n_bad) in page_counts.items()
        for n in range(n_good + n_bad)
    ]
    texts = [
        (n % 200 or None, generate_text(n, 30) if is_good else "buy now")
        for n, (_, is_good) in enumerate(pages)
    ]
    quality_df = evaluate_quality(
        documents(large_scale_spark, texts, source=[source for source, _ in pages])
    )
    outcome_counts = Counter(rows(quality_df, "host", "base_failed", "kept"))
    assert (
        outcome_counts.total() == len(pages)
        and outcome_counts["spam.invalid", False, False] == 4
    )
    assert all(
        kept == (not failed)
        for host, failed, kept in outcome_counts
        if host != "spam.invalid"
    )


def test_beta_prior_recovers_true_parameters(spark):
    rng = np.random.default_rng(0)
    sizes = rng.integers(1, 60, 20_000)
    hosts_df = make_df(
        spark,
        n_documents=sizes,
        n_failed=rng.binomial(sizes, rng.beta(2, 8, len(sizes))),
    )
    assert estimate_beta_prior(hosts_df) == pytest.approx((2, 8), rel=0.1)
