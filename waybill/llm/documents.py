"""Build document keys for joining corpus-wide results back to their source rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit, struct, when

# ``version`` is a hash of the text, so offsets from one row are never applied to a different text with the same id.
DOCUMENT_KEY = ["doc_id", "version"]


def _keyed_text_columns() -> list[Column]:
    text = coalesce("text", lit(""))
    return [
        col("doc_id").cast("bigint").alias("doc_id"),
        F.hash(text).alias("version"),
        text.alias("text"),
    ]


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id``, ``version`` and ``text``, replacing null text with an empty string."""
    return docs.select(*_keyed_text_columns())


def wrap_documents(docs: DataFrame) -> DataFrame:
    """Return the ``select_keyed_texts`` columns, nesting the input columns in a ``row`` struct to avoid name collisions.

    ``row.text`` holds only a not-null flag, so the text is never duplicated in a shuffle.
    """
    fields = (
        (
            isnotnull("text").alias(name)
            if name == "text"
            else col("`" + name.replace("`", "``") + "`")
        )
        for name in docs.columns
    )
    return docs.select(*_keyed_text_columns(), struct(*fields).alias("row"))


def unwrap_documents(wrapped_df: DataFrame) -> DataFrame:
    """Restore the columns nested by ``wrap_documents``, using the current ``text``. Originally null text stays null."""
    row = col("row").withField("text", when(col("row.text"), col("text")))
    return wrapped_df.select(row.alias("row")).select("row.*")
