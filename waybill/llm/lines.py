"""Cross-document line deduplication with support for incremental inserts and deletes.

A ``LineIndex`` stores the exact number of documents containing each line. Sharded cuckoo filters of the currently
repeated lines act as a prefilter, so most lines skip the join with those counts. Source texts are not stored or
modified: rerunning deduplication after a delete restores the lines that are no longer repeated.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass, replace
from functools import partial
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    collect_set,
    count,
    expr,
    lit,
    pmod,
    split,
)

from waybill.llm.batches import as_bytes, map_texts
from waybill.llm.cuckoo import CuckooFilter
from waybill.llm.documents import (
    DOCUMENT_KEY,
    select_keyed_texts,
    unwrap_documents,
    wrap_documents,
)
from waybill.llm.revisions import RevisedTable
from waybill.operators.joins import join_lookup
from waybill.operators.sizes import get_shuffle_partitions
from waybill.sources.scratch import materialize_to_parquet

# The two halves of a line's 128-bit digest. The first determines its shard and the second its position in the filter.
LINE_KEY = ["key_high", "key_low"]
REFERENCE_KEY = [*LINE_KEY, "doc_id"]
FILTER_SCHEMA = "shard bigint, slots binary"
EXACT_TABLES = ("references", "counts")
MAX_SHARDS = 1 << 18
KEYS_PER_SHARD = 1 << 18
PROBES_PER_GROUP = 1 << 18


def _compute_line_keys(batch: pa.RecordBatch, min_chars: int) -> pa.RecordBatch:
    rows, line_numbers, digests = [], [], []
    for row, text in enumerate(as_bytes(batch["text"])):
        for line_number, key in enumerate(map(bytes.strip, text.lower().split(b"\n"))):
            if (
                len(key) >= 4 * min_chars
                or len(key.decode(errors="replace")) >= min_chars
            ):
                rows.append(row)
                line_numbers.append(line_number)
                digests.append(blake2b(key, digest_size=16).digest())
    digest_halves = np.frombuffer(b"".join(digests), "<i8").reshape(-1, 2).T
    doc_keys = batch.select(DOCUMENT_KEY).take(pa.array(rows, pa.int64()))
    return pa.record_batch(
        [*doc_keys.columns, pa.array(line_numbers, pa.int32()), *digest_halves],
        [*DOCUMENT_KEY, "line", *LINE_KEY],
    )


def _make_filter_row(shard: tuple[pa.Scalar], slots: bytes | None) -> pa.Table:
    return pa.table(
        {"shard": [shard[0].as_py()], "slots": pa.array([slots], pa.binary())}
    )


def _build_shard_filter(shard, keys):
    return _make_filter_row(
        shard, bytes(CuckooFilter.holding(np.sort(keys["key_low"])))
    )


def _build_shard_filters(keys: DataFrame) -> DataFrame:
    return keys.groupBy("shard").applyInArrow(_build_shard_filter, FILTER_SCHEMA)


def _update_shard_filter(shard, stored, changes):
    """Apply changes to a shard's filter. Return null ``slots`` to request a rebuild if it is missing or full."""
    if not len(stored):
        return _make_filter_row(shard, None)
    cuckoo = CuckooFilter(stored["slots"][0].as_py())
    hashes = changes["key_low"].to_numpy()
    is_insert = changes["enters"].to_numpy().astype(bool)
    cuckoo.delete(np.sort(hashes[~is_insert]))
    return _make_filter_row(
        shard, bytes(cuckoo) if cuckoo.insert(np.sort(hashes[is_insert])) else None
    )


def _probe_shard_filter(stored, probes):
    return probes.filter(
        CuckooFilter(stored["slots"][0].as_py()).contains(probes["key_low"].to_numpy())
    )


def _count_references(references_df: DataFrame) -> DataFrame:
    return references_df.groupBy(*LINE_KEY).agg(
        count("*").alias("n_documents"), F.max("doc_id").alias("keeper")
    )


@dataclass(frozen=True)
class LineRule:
    """A line is *repeated* if its key has at least ``min_chars`` code points and is in ``min_documents`` or more docs.

    The key is the line with leading and trailing ASCII whitespace stripped and A-Z lowercased.
    """

    min_chars: int
    min_documents: int
    n_shards: int

    def lines(self, docs: DataFrame) -> DataFrame:
        """Return the document key, line number and line key for each line that meets ``min_chars``."""
        texts_df = select_keyed_texts(docs).filter(col("doc_id").isNotNull())
        schema = "doc_id bigint, version int, line int, key_high bigint, key_low bigint"
        return map_texts(
            texts_df, partial(_compute_line_keys, min_chars=self.min_chars), schema
        )

    def is_repeated(self, count_col: str = "n_documents") -> Column:
        return col(count_col) >= self.min_documents

    def sharded(self, keys: DataFrame) -> DataFrame:
        return keys.withColumn("shard", pmod("key_high", lit(self.n_shards)))


@dataclass(frozen=True)
class LineIndex:
    """An immutable inverted index from lines to documents. ``insert`` and ``delete`` return a new index.

    ``references`` has a row per key and document. ``counts`` has each key's ``n_documents`` and its ``keeper``, the
    largest of their ids. ``filters`` has a cuckoo filter per shard. Rows that share an id are one document, so
    duplicate rows count once; rows with a null id are neither counted nor modified.

    A small update scans the two exact tables, but writes only their changed rows and the filters.
    """

    rule: LineRule
    references: RevisedTable
    counts: RevisedTable
    filters: DataFrame

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        *,
        min_chars: int = 20,
        min_documents: int = 3,
        n_shards: int | None = None,
    ) -> LineIndex:
        """Build an index from an initial set of documents.

        Defaults to one shard per shuffle partition, or more if needed to keep the filters small. The shard count is
        fixed at build time, so pass a larger ``n_shards`` if the index is expected to grow substantially.
        """
        rule = LineRule(min_chars, min_documents, get_shuffle_partitions(docs))
        references = RevisedTable.of(
            rule.lines(docs).select(*REFERENCE_KEY).distinct(), REFERENCE_KEY
        )
        counts = RevisedTable.of(_count_references(references.rows), LINE_KEY)
        repeated_df = counts.rows.filter(rule.is_repeated())
        n_shards = n_shards or max(rule.n_shards, repeated_df.count() // KEYS_PER_SHARD)
        rule = replace(rule, n_shards=min(n_shards, MAX_SHARDS))
        return cls(
            rule,
            references,
            counts,
            materialize_to_parquet(_build_shard_filters(rule.sharded(repeated_df))),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LineIndex:
        settings = spark.read.parquet(f"{path}/settings").first().asDict()
        exact_tables = [
            RevisedTable.load(spark, f"{path}/{name}", settings.pop(name))
            for name in EXACT_TABLES
        ]
        return cls(
            LineRule(**settings), *exact_tables, spark.read.parquet(f"{path}/filters")
        )

    def save(self, path: str, *, changes_only: bool = False) -> None:
        """Write the index to a new directory. Settings are written last so that a partial write cannot be loaded.

        With ``changes_only``, a loaded index does not rewrite unchanged rows, so its earlier directories must be kept.
        """
        table_metadata = {
            name: getattr(self, name).save(f"{path}/{name}", changes_only)
            for name in EXACT_TABLES
        }
        self.filters.write.parquet(f"{path}/filters")
        settings_df = self.filters.sparkSession.createDataFrame(
            pa.Table.from_pylist([asdict(self.rule) | table_metadata])
        )
        settings_df.write.parquet(f"{path}/settings")

    def insert(self, docs: DataFrame) -> LineIndex:
        """Add documents. Inserts are idempotent; to replace a document's text, delete it first."""
        incoming_df = self.rule.lines(docs).select(*REFERENCE_KEY).distinct()
        existing_df = self.references.rows.join(
            materialize_to_parquet(docs.select("doc_id").distinct()),
            "doc_id",
            "left_semi",
        )
        added_df = materialize_to_parquet(
            incoming_df.join(existing_df, REFERENCE_KEY, "left_anti")
        )
        deltas_df = _count_references(added_df).toDF(*LINE_KEY, "n_added", "newcomer")
        updates_df = deltas_df.join(
            self.counts.rows.join(deltas_df, LINE_KEY, "left_semi"), LINE_KEY, "left"
        ).selectExpr(
            *LINE_KEY,
            "coalesce(n_documents, 0) AS n_before",
            "coalesce(n_documents, 0) + n_added AS n_documents",
            "greatest(keeper, newcomer) AS keeper",
        )
        return self._recounted(self.references.revised(added_df, added_df), updates_df)

    def delete(self, docs: DataFrame) -> LineIndex:
        """Remove documents by ``doc_id``. Their texts are not required, and unknown ids are ignored."""
        ids_df = materialize_to_parquet(docs.select("doc_id").distinct())
        removed_df = materialize_to_parquet(
            self.references.rows.join(ids_df, "doc_id", "left_semi")
        )
        remaining = self.references.revised(removed_df, removed_df.limit(0))
        deltas_df = materialize_to_parquet(removed_df.groupBy(*LINE_KEY).count())
        max_ids_df = (
            join_lookup(remaining.rows, deltas_df, LINE_KEY)
            .dropna()
            .groupBy(*LINE_KEY)
            .agg(F.max("doc_id").alias("heir"))
        )
        updates_df = self.counts.rows.join(
            materialize_to_parquet(deltas_df.join(max_ids_df, LINE_KEY, "left")),
            LINE_KEY,
        ).selectExpr(
            *LINE_KEY,
            "n_documents AS n_before",
            "n_documents - count AS n_documents",
            "heir AS keeper",
        )
        return self._recounted(remaining, updates_df)

    def _recounted(self, references: RevisedTable, updates_df: DataFrame) -> LineIndex:
        """Merge updated counts into a new index. Filters change only for keys that cross the threshold."""
        rule = self.rule
        updates_df = materialize_to_parquet(updates_df)
        counts = self.counts.revised(
            updates_df, updates_df.filter("n_documents > 0").drop("n_before")
        )
        crossed_threshold_df = updates_df.filter(
            rule.is_repeated() != rule.is_repeated("n_before")
        )
        changes = (
            rule.sharded(crossed_threshold_df)
            .withColumn("enters", rule.is_repeated())
            .groupBy("shard")
        )
        by_shard = self.filters.groupBy("shard").cogroup(changes)
        filters_df = materialize_to_parquet(
            by_shard.applyInArrow(_update_shard_filter, FILTER_SCHEMA)
        )
        repeated_df = rule.sharded(counts.rows.filter(rule.is_repeated()))
        rebuilt_df = _build_shard_filters(
            repeated_df.join(filters_df.filter("slots IS NULL"), "shard", "left_semi")
        )
        return LineIndex(
            rule,
            references,
            counts,
            materialize_to_parquet(filters_df.dropna().union(rebuilt_df)),
        )

    def _probably_repeated(self, lines_df: DataFrame) -> DataFrame:
        """Return the lines that match their shard's filter. Skewed shards are salted across replicas of the filter."""
        probes_per_replica = min(
            lines_df.count() // get_shuffle_partitions(lines_df) + 1, PROBES_PER_GROUP
        )
        lines_df = self.rule.sharded(lines_df)
        replica_counts_df = lines_df.groupBy("shard").agg(
            ceil(count("*") / probes_per_replica).alias("n_copies")
        )
        # Safe to broadcast: one row per shard, so at most MAX_SHARDS rows.
        replicas_df = broadcast(
            replica_counts_df.join(self.filters.select("shard"), "shard")
        )
        probes_df = lines_df.join(replicas_df, "shard").withColumn(
            "copy", expr("pmod(xxhash64(doc_id, line), n_copies)")
        )
        probes_df = probes_df.drop("n_copies")
        filters_df = self.filters.join(replicas_df, "shard").selectExpr(
            "shard AS filter_shard",
            "explode(sequence(0, n_copies - 1)) AS filter_copy",
            "slots",
        )
        groups = filters_df.groupBy("filter_shard", "filter_copy").cogroup(
            probes_df.groupBy("shard", "copy")
        )
        return groups.applyInArrow(_probe_shard_filter, probes_df.schema).drop(
            "shard", "copy"
        )

    def _edited(self, docs: DataFrame) -> DataFrame:
        lines_df = materialize_to_parquet(self.rule.lines(docs))
        repeated_df = self.counts.rows.filter(self.rule.is_repeated()).select(
            *LINE_KEY, "keeper"
        )
        duplicates_df = join_lookup(
            self._probably_repeated(lines_df), repeated_df, LINE_KEY, keys_from=lines_df
        ).filter("doc_id != keeper")
        dropped_df = duplicates_df.groupBy(*DOCUMENT_KEY).agg(
            collect_set("line").alias("dropped")
        )
        texts_df = (
            wrap_documents(docs)
            .join(dropped_df, DOCUMENT_KEY, "left")
            .withColumn("lines", split("text", "\n"))
        )
        retained_lines = "transform(array_except(sequence(0, size(lines) - 1), dropped), number -> lines[number])"
        return texts_df.selectExpr(
            "doc_id",
            "bigint(size(lines)) AS n_lines",
            "bigint(coalesce(array_size(dropped), 0)) AS n_dropped",
            f"IF(dropped IS NULL, text, array_join({retained_lines}, '\n')) AS text",
            "row",
        )

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_lines``, ``n_dropped`` and the deduplicated ``text`` for each row of ``docs``.

        A repeated line is removed from all documents except its ``keeper``, which retains every occurrence. A null or
        empty text counts as one empty line.
        """
        return self._edited(docs.select("doc_id", "text")).drop("row")

    def drop_repeated_lines(self, docs: DataFrame) -> DataFrame:
        """Return all rows and columns of ``docs``, with ``text`` as in ``deduplicate``. Null texts stay null."""
        return unwrap_documents(self._edited(docs))
