"""Pack tokenised documents into training sequences using best-fit decreasing on a length histogram.

Pieces of equal length are interchangeable, so bin packing only needs the piece count for each length. The size of
the resulting plan does not grow with the corpus. Each piece is then assigned a slot based on its rank among pieces
of the same length.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    from_json,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)

from waybill.llm.batches import (
    unflatten_bytes,
    map_texts,
    counts_to_offsets,
    concat_ranges,
)
from waybill.llm.documents import select_keyed_texts
from waybill.llm.tokens import TextEncoder
from waybill.operators.sizes import get_shuffle_partitions
from waybill.sources.scratch import materialize_to_parquet

PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
ENCODED_BYTES = 4 << 20
MAX_PIECES_PER_BUCKET = 1 << 20


class SlotAllocation(NamedTuple):
    """Slots for ``n_pieces`` of equal length across consecutive sequences, ``per_sequence`` contiguous slots in each."""

    length: int
    first_rank: int
    n_pieces: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def _tokenize_and_split_batch(
    batch: pa.RecordBatch, encoder: TextEncoder, capacity: int, end_id: int
) -> pa.RecordBatch:
    encoded = encoder.encode(batch["text"])
    ids = np.insert(
        encoded.values.to_numpy(), encoded.offsets.to_numpy()[1:], end_id
    ).astype("<u4", copy=False)
    n_full, remainder = np.divmod(encoded.value_lengths().to_numpy(), capacity)
    row_idx = np.repeat(np.arange(len(batch)), n_full + 1)
    piece_idx = concat_ranges(0, n_full + 1)
    length = np.where(piece_idx == 0, remainder[row_idx] + 1, capacity)
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(row_idx),
            "piece": piece_idx.astype(np.int32),
            "start": remainder[row_idx] + 1 + piece_idx * capacity - length,
            "length": length,
            "ids": unflatten_bytes(
                ids.view(np.uint8), ids.itemsize * counts_to_offsets(length)
            ).cast(pa.binary()),
        }
    )


def tokenize_and_split_documents(
    docs: DataFrame, tokenizer_file: str, *, capacity: int = 1024, end_id: int = 2
) -> DataFrame:
    """Tokenise each document, append ``end_id``, and split it into pieces of at most ``capacity`` tokens.

    Only the first piece can be shorter than ``capacity``. Returns ``doc_id``, ``piece`` (zero-based), ``start``,
    ``length`` and ``ids`` (little-endian uint32). Null or empty text produces only the end token. Duplicate rows and
    rows with a null id are processed like any other document.
    """
    split_batch = partial(
        _tokenize_and_split_batch,
        encoder=TextEncoder(tokenizer_file),
        capacity=capacity,
        end_id=end_id,
    )
    return map_texts(
        select_keyed_texts(docs).drop("version"),
        split_batch,
        PIECE_SCHEMA,
        ENCODED_BYTES,
    )


def plan_best_fit(histogram: Mapping[int, int], capacity: int) -> list[SlotAllocation]:
    """Run best-fit decreasing on a length histogram, allocating runs of equally full sequences in bulk.

    Each length adds at most three runs and uses each run once, so the plan size is bounded by the capacity alone.
    """
    runs_by_free_space: list[list[range]] = [[] for _ in range(capacity + 1)]
    runs_by_free_space[capacity].append(range(sum(histogram.values())))
    plan = []
    for length, count in sorted(histogram.items(), reverse=True):
        n_placed, free_space = 0, length
        while n_placed < count:
            # The best-fit sequence remains the best fit as long as it can hold another piece.
            free_space = next(
                free
                for free in range(free_space, capacity + 1)
                if runs_by_free_space[free]
            )
            run = runs_by_free_space[free_space].pop()
            per_sequence = min(free_space // length, count - n_placed)
            used = run[: (count - n_placed) // per_sequence]
            plan.append(
                SlotAllocation(
                    length,
                    n_placed,
                    len(used) * per_sequence,
                    used.start,
                    per_sequence,
                    capacity - free_space,
                )
            )
            n_placed += plan[-1].n_pieces
            runs_by_free_space[free_space - per_sequence * length].append(used)
            if len(used) < len(run):
                runs_by_free_space[free_space].append(run[len(used) :])
    return plan


def _rank_within_length(pieces: DataFrame, histogram: Mapping[int, int]) -> DataFrame:
    """Rank pieces within each length, returning ``length``, ``rank`` and the original ``row`` as a struct.

    Frequent lengths are salted into hash buckets that are ranked separately to avoid skew.
    """
    bucket_size = min(
        sum(histogram.values()) // (4 * get_shuffle_partitions(pieces)) + 1,
        MAX_PIECES_PER_BUCKET,
    )
    n_buckets = [
        histogram.get(length, 0) // bucket_size + 1
        for length in range(max(histogram, default=0) + 1)
    ]
    bucket = pmod(
        xxhash64("doc_id", "piece"),
        from_json(lit(str(n_buckets)), "array<bigint>")[expr("int(length)")],
    )
    bucketed = pieces.select("length", bucket.alias("lot"), struct("*").alias("row"))
    bucket_counts = bucketed.groupBy("length", "lot").count()
    offsets = bucket_counts.selectExpr(
        "length",
        "lot",
        "sum(count) OVER (PARTITION BY length ORDER BY lot) - count AS before",
    )
    rank_in_bucket = row_number().over(
        Window.partitionBy("length", "lot").orderBy("row.doc_id", "row.piece")
    )
    ranked = bucketed.withColumn("place", rank_in_bucket).join(
        offsets, ["length", "lot"]
    )
    return ranked.selectExpr("length", "before + place - 1 AS rank", "row")


def pack(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """Assign a ``sequence_id`` and ``offset`` to each piece (``doc_id``, ``piece``, ``length`` and any payload).

    Sequences are numbered from 0 and filled without gaps. Ties in length are broken using ``doc_id`` and ``piece``,
    and rows with duplicate keys each get their own slot. Existing ``sequence_id`` and ``offset`` columns are replaced.
    """
    pieces = materialize_to_parquet(pieces.drop("sequence_id", "offset"))
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(pieces.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )
    plan = np.array(plan_best_fit(histogram, capacity), np.int64).reshape(
        -1, len(SlotAllocation._fields)
    )
    allocations = broadcast(
        pieces.sparkSession.createDataFrame(
            pa.table(list(plan.T), SlotAllocation._fields)
        )
    )
    ranked = _rank_within_length(pieces, histogram)
    candidates = ranked.join(allocations, "length").withColumn(
        "slot", expr("rank - first_rank")
    )
    return candidates.filter("slot >= 0 AND slot < n_pieces").selectExpr(
        "row.*",
        "first_sequence + slot DIV per_sequence AS sequence_id",
        "first_offset + slot % per_sequence * length AS offset",
    )


def build_training_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its concatenated ``ids``, plus ``doc_ids`` and ``offsets`` for attention masks."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )
