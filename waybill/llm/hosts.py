"""Document quality rules and host-level filtering, using only built-in Spark functions.

If most of a host's documents fail the rules, all of its documents are dropped, including those that pass. Failure
rates are first shrunk towards a beta prior fitted to all hosts, so a small host is not dropped over a few bad pages.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    avg,
    coalesce,
    col,
    concat_ws,
    count_if,
    expr,
    length,
    lit,
    lower,
    regexp_count,
    regexp_replace,
    size,
    split,
    sqrt,
    try_parse_url,
    var_pop,
)

from waybill.operators.joins import join_lookup
from waybill.sources.scratch import materialize_to_parquet

WHITE_SPACE = r"\x20\x09-\x0D"
SYMBOLS = "[#*$%&|<>]"
REPEAT_WINDOW = 5
# Bounds on the prior's effective sample size, in documents.
MIN_PRIOR_WEIGHT, MAX_PRIOR_WEIGHT = 2.0, 10_000.0


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. Word count and word repetition can fail a document; the rest affect only its host."""

    min_words: int = 10
    max_repeat_percent: int = 20
    max_symbols_per_word: float = 0.1
    max_duplicate_line_share: float = 0.3
    mean_word_chars: tuple[float, float] = (2.0, 15.0)
    max_host_failure_rate: float = 0.5

    def base_failed(self) -> Column:
        n_words = col("n_words")
        return (n_words < self.min_words) | (
            100 * col("n_repeat_words") > self.max_repeat_percent * n_words
        )

    def any_failed(self) -> Column:
        n_words = col("n_words")
        return (
            self.base_failed()
            | (col("n_symbols") > self.max_symbols_per_word * n_words)
            | (col("n_dup_lines") > self.max_duplicate_line_share * col("n_lines"))
            | ~col("word_chars").between(
                *(limit * n_words for limit in self.mean_word_chars)
            )
        )


def extract_host(source: Column | str) -> Column:
    """Extract a URL's host, falling back to the raw value, then lowercase it and strip any leading ``www.``."""
    return regexp_replace(
        lower(coalesce(try_parse_url(source, lit("HOST")), source)), r"^www\.", ""
    )


def _with_repeated_words(df: DataFrame) -> DataFrame:
    """Count the words covered by repeated n-grams. Only texts with a duplicate n-gram hash need sorting."""
    starts = f"sequence(0, size(words) - {REPEAT_WINDOW})"
    ngram = ", ".join(f"words[start + {offset}]" for offset in range(REPEAT_WINDOW))
    n_hashes = f"size(array_distinct(transform({starts}, start -> xxhash64({ngram}))))"
    has_duplicate_hash = f"IF(size(words) > {REPEAT_WINDOW}, {n_hashes} <= size(words) - {REPEAT_WINDOW}, false)"
    sorted_ngrams = f"sort_array(transform({starts}, start -> struct(concat_ws(' ', {ngram}) AS phrase, start)))"
    repeated = "filter(windows, (one, at) -> one.phrase IN (get(windows, at - 1).phrase, get(windows, at + 1).phrase))"
    word_positions = f"flatten(transform({repeated}, one -> sequence(one.start, one.start + {REPEAT_WINDOW - 1})))"
    return df.withColumn(
        "windows", expr(f"IF({has_duplicate_hash}, {sorted_ngrams}, array())")
    ).withColumn("n_repeat_words", expr(f"size(array_distinct({word_positions}))"))


def compute_text_metrics(docs: DataFrame, source: str = "source") -> DataFrame:
    """Return ``doc_id``, ``host`` and the counts used by the quality rules. Counts are zero for null or empty text."""
    text = coalesce("text", lit(""))
    tokenized_df = docs.select(
        "doc_id",
        extract_host(source).alias("host"),
        array_remove(split(text, f"[{WHITE_SPACE}]+"), "").alias("words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(f"[^{WHITE_SPACE}]")).alias(
            "lines"
        ),
        regexp_count(text, lit(SYMBOLS)).alias("n_symbols"),
    )
    counts = {
        "n_words": size("words"),
        "word_chars": length(concat_ws("", "words")),
        "n_symbols": col("n_symbols"),
        "n_lines": size("lines"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": col("n_repeat_words"),
    }
    metric_cols = (count.cast("bigint").alias(name) for name, count in counts.items())
    return _with_repeated_words(tokenized_df).select("doc_id", "host", *metric_cols)


def estimate_beta_prior(hosts_df: DataFrame) -> tuple[float, float]:
    """Estimate alpha and beta for host failure rates (``n_failed`` / ``n_documents``) by the method of moments.

    Hosts are weighted equally regardless of size. The expected sampling variance is subtracted first.
    """
    rate = col("n_failed") / col("n_documents")
    mean, variance, noise = hosts_df.agg(
        avg(rate), var_pop(rate), avg(1 / col("n_documents"))
    ).first()
    if mean is None:
        return 1.0, 1.0
    correlation = (
        (variance / (mean * (1 - mean)) - noise) / (1 - noise)
        if 0 < mean < 1 and noise < 1
        else 0.0
    )
    weight = max(1 / max(correlation, 1 / (MAX_PRIOR_WEIGHT + 1)) - 1, MIN_PRIOR_WEIGHT)
    return mean * weight, (1 - mean) * weight


def evaluate_hosts(
    metrics_df: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return ``n_documents``, ``n_failed``, the smoothed ``host_failure_rate`` and ``host_kept`` for each ``host``.

    A host is dropped if its failure rate exceeds the limit by more than two posterior standard deviations.
    """
    aggregations = F.count("*").alias("n_documents"), count_if(
        rules.any_failed()
    ).alias("n_failed")
    hosts_df = materialize_to_parquet(metrics_df.groupBy("host").agg(*aggregations))
    alpha, beta = estimate_beta_prior(hosts_df)
    posterior_weight = col("n_documents") + alpha + beta
    rate = (col("n_failed") + alpha) / posterior_weight
    lower_bound = rate - 2 * sqrt(rate * (1 - rate) / (posterior_weight + 1))
    return hosts_df.withColumns(
        {
            "host_failure_rate": rate,
            "host_kept": lower_bound <= rules.max_host_failure_rate,
        }
    )


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules(), source: str = "source"
) -> DataFrame:
    """Return the ``compute_text_metrics`` columns, host evaluation, ``base_failed`` and ``kept`` for each input row.

    Null sources are grouped as one host. Every row counts towards its host, including duplicates and rows with no id.
    """
    metrics_df = materialize_to_parquet(compute_text_metrics(docs, source))
    hosts_df = evaluate_hosts(metrics_df, rules).select(
        "host", "host_failure_rate", "host_kept"
    )
    evaluated_df = join_lookup(metrics_df, hosts_df, ["host"]).withColumn(
        "base_failed", rules.base_failed()
    )
    return evaluated_df.withColumn("kept", ~col("base_failed") & col("host_kept"))
