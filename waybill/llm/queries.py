"""Queries that run the corpus operators with production settings on a folder of Parquet tables.

The folder contains ``documents`` (``doc_id``, ``text``, ``lang``, ``source``), ``labels`` (``doc_id``, ``toxic``) and
``embeddings`` (``vec_id``, ``embedding``), each stored as ``<name>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    col,
    concat_ws,
    crc32,
    expr,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from waybill.llm.credentials import RULES, credential_spans
from waybill.llm.embeddings import group_by_embedding
from waybill.llm.hosts import evaluate_quality
from waybill.llm.language import train_language_model
from waybill.llm.lines import LineIndex
from waybill.llm.packing import tokenize_and_split_documents, pack
from waybill.llm.passages import deduplicate_passages
from waybill.llm.pieces import PieceModel
from waybill.llm.simhash import group_by_simhash
from waybill.llm.toxicity import ToxicityModel, train_toxicity
from waybill.sources.feeds import feed_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def read_table(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(feed_path(folder, name))


def tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def _in_fold(n_folds: int, fold: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def train_toxicity_model(spark: SparkSession, folder: str) -> ToxicityModel:
    """Train the toxicity classifier, excluding the 20% of labels that ``toxicity_scores`` marks as held out."""
    return train_toxicity(
        read_table(spark, folder),
        read_table(spark, folder, "labels").filter(~_in_fold(5, 0)),
    )


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Scan each document for credentials.

    Returns strong match counts by kind, a digest of the strong matches, and all spans as ``kind:start:end``. Strong
    matches are reported in full, so an assignment starts at the variable name. Weak matches cover only the
    credential part itself.
    """
    strong_kinds = [rule.kind for rule in RULES if rule.strong]

    def to_report_span(span: Column) -> Column:
        start = when(span.kind.isin(*strong_kinds), span.match_start).otherwise(
            span.start
        )
        rank = array_position(lit([rule.kind for rule in RULES]), span.kind)
        other_fields = (span[field].alias(field) for field in ("kind", "end", "linked"))
        return struct(start.alias("start"), rank.alias("rank"), *other_fields)

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("found", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    raw_spans = read_table(spark, folder).select(
        "doc_id", credential_spans("text").alias("parts")
    )
    findings = raw_spans.select(
        "doc_id", sort_array(transform("parts", to_report_span)).alias("found")
    )
    return findings.select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in strong_kinds
        ),
        sha2(format_spans(filter_by_kind(*strong_kinds)), 256).alias("base_sha256"),
        format_spans("found").alias("spans"),
        expr("bigint(size(filter(found, span -> span.linked))) AS n_linked"),
    )


def packed_pieces(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 1024-token sequences, returning each piece's position and a checksum of its token ids."""
    pieces = tokenize_and_split_documents(
        read_table(spark, folder), tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)
    )
    return pack(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate passages of at least 50 words.

    Returns each document's repeated spans, repeated and removed word counts, and a digest of the remaining text.
    """

    def build_word_count_expr(spans_col: str) -> str:
        return f"aggregate({spans_col}, 0L, (total, span) -> total + span.end - span.start)"

    return deduplicate_passages(read_table(spark, folder)).selectExpr(
        "doc_id",
        "size(repeated) > 0 AS has_repeat",
        f"{build_word_count_expr('repeated')} AS n_repeated_words",
        f"{build_word_count_expr('removed')} AS n_removed_words",
        "repeated AS repeated_spans",
        "sha2(text, 256) AS kept_sha256",
    )


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of every document, using a model trained with 25% of the documents held out."""
    docs = read_table(spark, folder)
    is_held_out = _in_fold(4, 2)
    model = train_language_model(docs.filter(~is_held_out))
    predictions = docs.select(
        "doc_id", is_held_out.alias("held_out"), model.predict("text").alias("best")
    )
    return predictions.selectExpr(
        "doc_id", "held_out", "best.lang AS lang_pred", "best.score"
    )


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash over three-word shingles and its connected component at Hamming distance <= 2."""
    components = group_by_simhash(read_table(spark, folder))
    return components.selectExpr(
        "doc_id",
        "lpad(lower(hex(fingerprint)), 16, '0') AS fingerprint",
        "component_id",
    )


def embedding_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's links at cosine similarity >= 0.95 and its connected component."""
    return group_by_embedding(read_table(spark, folder, "embeddings"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the probability that each document is toxic."""
    score = train_toxicity_model(spark, folder).score("text")
    scored = read_table(spark, folder).select(
        "doc_id", _in_fold(5, 0).alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate lines that appear in three or more documents.

    Returns each document's total and dropped line counts and a digest of the remaining text.
    """
    docs = read_table(spark, folder)
    deduplicated = LineIndex.build(docs).deduplicate(docs)
    return deduplicated.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def host_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics and whether the document and its host pass the quality rules."""
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    evaluated = evaluate_quality(read_table(spark, folder))
    return evaluated.select(
        "doc_id", *metric_cols, "base_failed", "kept", "host", "host_failure_rate"
    )


def sentence_pieces(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token ids and whether they decode to the original text."""
    model = PieceModel(tokenizer_path(PIECE_MODEL, tokenizer_dir))
    encoded = read_table(spark, folder).select(
        "doc_id", model.encode_checked("text").alias("encoded")
    )
    return encoded.selectExpr(
        "doc_id",
        "bigint(size(encoded.ids)) AS n_tokens",
        "encoded.ids",
        "encoded.lossless",
    )
