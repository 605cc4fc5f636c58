"""Pipeline from raw documents to training sequences: toxicity, line dedup, near-dedup, secret scan and packing.

Each stage takes a Spark session, the previous stage's output and the data directory. All stages except the last
preserve the input columns. Edge-case handling is defined by each stage's operator.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length

from waybill.llm.credentials import redact_credentials
from waybill.llm.lines import LineIndex
from waybill.llm.packing import tokenize_and_split_documents, pack
from waybill.llm.queries import (
    BYTE_TOKENIZER,
    read_table,
    tokenizer_path,
    train_toxicity_model,
)
from waybill.llm.simhash import drop_near_duplicates
from waybill.llm.toxicity import drop_toxic
from waybill.sources.scratch import materialize_to_parquet, create_scratch_folder


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars`` from the edited text, if the column exists."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars",
        coalesce(length("text").cast(docs.schema["n_chars"].dataType), "n_chars"),
    )


def remove_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the labels in ``sf_dir``."""
    return drop_toxic(docs, train_toxicity_model(spark, sf_dir))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines shared by three or more documents from all but the last of them. No documents are dropped."""
    return _recompute_n_chars(LineIndex.build(docs).drop_repeated_lines(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each cluster linked by a SimHash Hamming distance of at most 2."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and their associated identifiers and endpoints. No documents are dropped."""
    return _recompute_n_chars(redact_credentials(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return document pieces with their token ids and positions in packed sequences of at most 1024 tokens."""
    return pack(
        tokenize_and_split_documents(docs, tokenizer_path(BYTE_TOKENIZER))
    ).selectExpr(
        "doc_id",
        "piece",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("toxicity", remove_toxic_documents),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("secret_scan", mask_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output to Parquet."""
    docs = read_table(spark, sf_dir)
    previous_folder = None
    for _, stage in STAGES:
        folder = create_scratch_folder(spark)
        docs = materialize_to_parquet(stage(spark, docs, sf_dir), folder)
        if previous_folder:
            previous_folder.remove()
        previous_folder = folder
    return docs
