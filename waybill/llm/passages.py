"""Find and remove long duplicate passages in a corpus using a sparse suffix array.

Each window of ``min_words`` words selects one position based only on its content: its *minimiser*, the start of the
n-gram with the smallest hash. Identical windows select the same relative position, so only suffixes that start at
minimisers are kept (about one in twenty). Suffixes are partitioned by their leading n-gram, called the *head*. Sorting
a head's suffixes and comparing neighbours gives the match length to the right; sorting the preceding words gives the
match length to the left.

The result is exact: a word is marked as repeated if and only if it is in a window that occurs more than once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    collect_set,
    expr,
    isnotnull,
    sort_array,
    struct,
    when,
)

from waybill.llm.batches import as_bytes, map_texts, concat_ranges
from waybill.llm.documents import (
    DOCUMENT_KEY,
    select_keyed_texts,
    unwrap_documents,
    wrap_documents,
)
from waybill.llm.shuffles import eager_shuffle_cleanup
from waybill.operators.joins import join_lookup
from waybill.sources.scratch import materialize_to_parquet

HEAD_WORDS = 8
SUFFIXES_PER_SORT = 1 << 14

_DOCUMENT_KEY_SCHEMA = "doc_id bigint, version int"
# The windows that select a suffix are consecutive; ``first`` and ``last`` are the first and last window start positions.
_POSITION_COLUMNS = ["position", "first", "last"]
_SUFFIX_SCHEMA = (
    f"{_DOCUMENT_KEY_SCHEMA}, head bigint, position int, first int, last int"
)
_MATCH_SCHEMA = f"{_DOCUMENT_KEY_SCHEMA}, first int, last int, later boolean"
_EARLIEST, _LATER = 1, 2


def _find_minimisers(
    text: bytes, min_words: int, multipliers: np.ndarray
) -> np.ndarray:
    """Return one row per minimiser: head hash, position, first window start and last window start."""
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, text.split()), np.uint64
    ).view(np.int64)
    if len(word_hashes) < min_words:
        return np.empty((0, 4), np.int64)
    head_hashes = sliding_window_view(word_hashes, len(multipliers)) @ multipliers
    min_offsets = sliding_window_view(
        head_hashes, min_words - len(multipliers) + 1
    ).argmin(axis=1)
    positions, first, count = np.unique(
        min_offsets + np.arange(len(min_offsets)), return_index=True, return_counts=True
    )
    return np.column_stack(
        [head_hashes[positions], positions, first, first + count - 1]
    )


def _extract_sparse_suffixes(batch: pa.RecordBatch, min_words: int) -> pa.RecordBatch:
    multipliers = (
        np.random.default_rng(0).integers(1 << 62, size=min(HEAD_WORDS, min_words)) * 2
        + 1
    )
    minimisers = [
        _find_minimisers(text, min_words, multipliers)
        for text in as_bytes(batch["text"])
    ]
    doc_keys = batch.select(DOCUMENT_KEY).take(
        np.repeat(np.arange(len(batch)), list(map(len, minimisers)))
    )
    head, *positions = np.concatenate(minimisers).T
    return pa.record_batch(
        [*doc_keys.columns, head, *np.int32(positions)],
        [*DOCUMENT_KEY, "head", *_POSITION_COLUMNS],
    )


def _expand_suffix_words(batch: pa.RecordBatch, min_words: int) -> pa.RecordBatch:
    """Explode the batch to one row per suffix, adding the ``words`` covered by its windows."""
    suffixes = batch["suffixes"]
    flat = pa.RecordBatch.from_struct_array(suffixes.flatten())
    window_ranges = iter(zip(flat["first"].to_pylist(), flat["last"].to_pylist()))
    passages = [
        b" ".join(words[first : last + min_words])
        for words, count in zip(
            map(bytes.split, as_bytes(batch["text"])),
            suffixes.value_lengths().to_pylist(),
        )
        for _, (first, last) in zip(range(count), window_ranges)
    ]
    doc_keys = batch.select(DOCUMENT_KEY).take(
        np.repeat(np.arange(len(batch)), suffixes.value_lengths())
    )
    columns = [*doc_keys.columns, *flat.columns, pa.array(passages, pa.binary())]
    return pa.record_batch(columns, [*DOCUMENT_KEY, *flat.schema.names, "words"])


def _sort_with_lcp(word_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort order of zero-padded rows and each row's longest common prefix (LCP) length with its predecessor."""
    order = np.argsort(
        np.ascontiguousarray(word_ids)
        .view(f"S{word_ids.shape[1] * word_ids.itemsize}")
        .ravel()
    )
    sorted_rows = word_ids[order]
    in_prefix = np.logical_and.accumulate(
        (sorted_rows[1:] == sorted_rows[:-1]) & (sorted_rows[1:] > 0), axis=1
    )
    return order, np.append(0, in_prefix.sum(axis=1))


def _assign_prefix_groups(
    order: np.ndarray, lcp: np.ndarray, length: int
) -> np.ndarray:
    """Return a group id per row. Rows share an id if and only if their first ``length`` words match."""
    group_ids = np.empty(len(order), np.int64)
    group_ids[order] = np.cumsum(lcp < length)
    return group_ids


def _find_matching_windows(
    batches: list[pa.RecordBatch], min_words: int
) -> list[pa.RecordBatch]:
    """Return ranges of duplicate windows, with ``later`` set on all but the first occurrence.

    ``batches`` must contain every suffix of each head it includes.
    """
    suffixes = pa.Table.from_batches(batches).sort_by(
        [(name, "ascending") for name in (*DOCUMENT_KEY, "position")]
    )
    position, first = (suffixes[name].to_numpy() for name in ("position", "first"))
    words = pc.split_pattern(suffixes["words"].combine_chunks(), b" ")
    # One row of word ids per suffix, aligned so that every suffix starts in the middle column.
    word_ids = np.zeros((len(suffixes), 2 * min_words), np.int32)
    flat_idx = concat_ranges(
        (2 * np.arange(len(word_ids)) + 1) * min_words - (position - first),
        words.value_lengths().to_numpy(),
    )
    word_ids.ravel()[flat_idx] = (
        words.flatten().dictionary_encode().indices.to_numpy() + 1
    )
    right_sort = _sort_with_lcp(word_ids[:, min_words:])
    left_sort = _sort_with_lcp(word_ids[:, min_words - 1 :: -1])

    # Windows starting ``left`` words before their suffixes are equal if both their left and right parts match.
    occurrence = np.zeros((len(word_ids), min_words + 2), np.int8)
    for left in range((position - first).max() + 1):
        window_key = _assign_prefix_groups(*right_sort, min_words - left) * (
            len(word_ids) + 1
        ) + _assign_prefix_groups(*left_sort, left)
        _, earliest, group_ids, count = np.unique(
            window_key, return_index=True, return_inverse=True, return_counts=True
        )
        is_earliest = earliest[group_ids] == np.arange(len(word_ids))
        occurrence[:, min_words - left] = (count[group_ids] > 1) * np.where(
            is_earliest, _EARLIEST, _LATER
        )

    row, boundary = np.nonzero(np.diff(occurrence, axis=1))
    run_starts = np.flatnonzero(occurrence[row, boundary + 1])
    row = row[run_starts]
    run_bounds = np.array([boundary[run_starts] + 1, boundary[run_starts + 1]])
    doc_keys = suffixes.select(DOCUMENT_KEY).take(row)
    columns = [
        *doc_keys.columns,
        *np.int32(position[row] - min_words + run_bounds),
        occurrence[row, run_bounds[0]] == _LATER,
    ]
    return pa.table(columns, [*DOCUMENT_KEY, "first", "last", "later"]).to_batches()


def _compare_neighbours(
    batches: Iterator[pa.RecordBatch], min_words: int
) -> Iterator[pa.RecordBatch]:
    """Match suffixes in chunks of about ``SUFFIXES_PER_SORT`` without splitting a head. Input must be sorted by head."""
    buffered = []
    for batch in batches:
        heads = batch["head"].to_numpy()
        last_head_start = int(np.searchsorted(heads, heads[-1]))
        if (
            last_head_start
            and sum(map(len, buffered)) + last_head_start >= SUFFIXES_PER_SORT
        ):
            yield from _find_matching_windows(
                [*buffered, batch[:last_head_start]], min_words
            )
            buffered, batch = [], batch[last_head_start:]
        buffered.append(batch)
    if buffered:
        yield from _find_matching_windows(buffered, min_words)


def _hash_windows(batch: pa.RecordBatch, min_words: int) -> pa.RecordBatch:
    suffixes = _expand_suffix_words(batch, min_words)
    digests = [
        blake2b(b" ".join(words[start : start + min_words]), digest_size=16).digest()
        for words in map(bytes.split, suffixes["words"].to_pylist())
        for start in range(len(words) - min_words + 1)
    ]
    first, last = (suffixes[name].to_numpy() for name in ("first", "last"))
    doc_keys = suffixes.select(DOCUMENT_KEY).take(
        np.repeat(np.arange(len(first)), last - first + 1)
    )
    digest_halves = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2).T
    columns = [
        *doc_keys.columns,
        np.int32(concat_ranges(first, last - first + 1)),
        *digest_halves,
    ]
    return pa.record_batch(columns, [*DOCUMENT_KEY, "first", "high", "low"])


def _join_texts(suffixes: DataFrame, texts: DataFrame) -> DataFrame:
    suffixes_by_doc = suffixes.groupBy(*DOCUMENT_KEY).agg(
        collect_set(struct("head", *_POSITION_COLUMNS)).alias("suffixes")
    )
    return texts.join(suffixes_by_doc, DOCUMENT_KEY).dropDuplicates(DOCUMENT_KEY)


def _find_matches_by_sorting(
    suffixes: DataFrame, texts: DataFrame, min_words: int
) -> DataFrame:
    schema = f"{_SUFFIX_SCHEMA}, words binary"
    expanded = map_texts(
        _join_texts(suffixes, texts),
        partial(_expand_suffix_words, min_words=min_words),
        schema,
    )
    sorted_suffixes = expanded.repartition("head").sortWithinPartitions("head")
    return sorted_suffixes.mapInArrow(
        partial(_compare_neighbours, min_words=min_words), _MATCH_SCHEMA
    )


def _find_skewed_matches(
    suffixes: DataFrame, texts: DataFrame, min_words: int
) -> DataFrame:
    """Find duplicate windows for skewed heads too large for one task by grouping on 128-bit window digests."""
    hash_batch = partial(_hash_windows, min_words=min_words)
    schema = f"{_DOCUMENT_KEY_SCHEMA}, first int, high bigint, low bigint"
    windows = materialize_to_parquet(
        map_texts(_join_texts(suffixes, texts), hash_batch, schema)
    )
    location = struct(*DOCUMENT_KEY, "first")
    bounds = windows.groupBy("high", "low").agg(
        F.min(location).alias("earliest"), F.max(location).alias("latest")
    )
    duplicates = join_lookup(
        windows, bounds.filter("earliest < latest"), ["high", "low"]
    ).filter("earliest IS NOT NULL")
    return duplicates.select(
        *DOCUMENT_KEY,
        "first",
        expr("first AS last"),
        (location > col("earliest")).alias("later"),
    )


def repeated_spans(
    docs: DataFrame, *, min_words: int = 50, max_sorted: int = 100_000
) -> DataFrame:
    """Return spans of repeated words as ``doc_id``, ``version``, ``start``, ``end`` (exclusive) and ``later``.

    Spans may overlap. Words are split on ASCII whitespace, indexed from 0 and matched exactly. ``later`` is true if the
    span's windows also occur in a document with a smaller id or earlier in the same text. Rows with the same id and
    text count as one document, and rows with a null id are skipped. Heads with more than ``max_sorted`` suffixes use
    a hash-based path that avoids skew and produces the same result.
    """
    texts = select_keyed_texts(docs).filter(col("doc_id").isNotNull())
    with eager_shuffle_cleanup(docs.sparkSession):
        suffixes = materialize_to_parquet(
            map_texts(
                texts,
                partial(_extract_sparse_suffixes, min_words=min_words),
                _SUFFIX_SCHEMA,
            )
        )
        candidates = materialize_to_parquet(
            join_lookup(
                suffixes, suffixes.groupBy("head").count().filter("count > 1"), ["head"]
            ).dropna()
        )
        matches = _find_matches_by_sorting(
            candidates.filter(col("count") <= max_sorted), texts, min_words
        )
        if not (skewed := candidates.filter(col("count") > max_sorted)).isEmpty():
            matches = matches.union(_find_skewed_matches(skewed, texts, min_words))
        return materialize_to_parquet(
            matches.selectExpr(
                *DOCUMENT_KEY, "first AS start", f"last + {min_words} AS end", "later"
            )
        )


def _merge_spans(spans: list[dict]) -> list[dict]:
    merged = []
    for span in spans:
        if merged and span["start"] <= merged[-1]["end"]:
            merged[-1]["end"] = max(merged[-1]["end"], span["end"])
        else:
            merged.append({"start": span["start"], "end": span["end"]})
    return merged


def _remove_spans(text: bytes, spans: list[dict]) -> bytes:
    """Remove the words in ``spans`` from ``text``, along with their trailing whitespace."""
    words = re.findall(rb"\S+\s*", text)
    retained_ranges = zip(
        [0, *(span["end"] for span in spans)],
        [*(span["start"] for span in spans), len(words)],
    )
    return re.match(rb"\s*", text)[0] + b"".join(
        b"".join(words[start:end]) for start, end in retained_ranges
    )


def _compute_edits(texts: pa.Array, spans: pa.Array) -> pa.Array:
    edits = []
    for text, doc_spans in zip(texts.cast(pa.large_binary()), spans):
        doc_spans = doc_spans.as_py() or []
        removed = _merge_spans([span for span in doc_spans if span["later"]])
        edits.append(
            (
                _merge_spans(doc_spans),
                removed,
                _remove_spans(text.as_py(), removed) if removed else None,
            )
        )
    spans_type = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
    return pa.array(
        edits,
        pa.struct(
            [("repeated", spans_type), ("removed", spans_type), ("rest", pa.binary())]
        ),
    )


def _edited(docs: DataFrame, spans: DataFrame) -> DataFrame:
    sorted_spans = sort_array(collect_list(struct("start", "end", "later")))
    with_spans = wrap_documents(docs).join(
        spans.groupBy(*DOCUMENT_KEY).agg(sorted_spans.alias("spans")),
        DOCUMENT_KEY,
        "left",
    )
    spans_type = "array<struct<start int, end int>>"
    edit_udf = arrow_udf(
        _compute_edits,
        f"struct<repeated {spans_type}, removed {spans_type}, rest binary>",
    )
    return with_spans.withColumn(
        "edit", edit_udf(when(isnotnull("spans"), col("text")), "spans")
    ).selectExpr(
        "doc_id",
        "edit.repeated",
        "edit.removed",
        "coalesce(string(edit.rest), text) AS text",
        "row",
    )


def deduplicate_passages(docs: DataFrame, **search_options: int) -> DataFrame:
    """Return ``doc_id``, the merged ``repeated`` and ``removed`` spans, and the deduplicated ``text`` for each row.

    The first occurrence of each passage is kept. Null, empty or short texts have no spans. ``search_options`` are
    passed to ``repeated_spans``.
    """
    return _edited(
        docs.select("doc_id", "text"), repeated_spans(docs, **search_options)
    ).drop("row")


def drop_repeated_passages(docs: DataFrame, **search_options: int) -> DataFrame:
    """Deduplicate ``text`` as in ``deduplicate_passages``, preserving all rows and columns. Null text stays null."""
    return unwrap_documents(_edited(docs, repeated_spans(docs, **search_options)))
