"""Near-duplicate document detection using SimHash and a meet-in-the-middle search.

Two fingerprints are within a given Hamming distance if and only if some value is within half that distance of both.
Each distinct fingerprint is therefore expanded to all variants in a Hamming ball of half the distance, and a shuffle
groups equal variants together.
"""

from __future__ import annotations

from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    explode,
    expr,
    first,
    from_json,
    lit,
    row_number,
    when,
)

from waybill.llm.batches import as_bytes, make_text_udf
from waybill.llm.components import with_components
from waybill.llm.documents import (
    DOCUMENT_KEY,
    select_keyed_texts,
    unwrap_documents,
    wrap_documents,
)
from waybill.operators.joins import join_lookup
from waybill.sources.scratch import materialize_to_parquet

HASH_SEED = 42
HASHES_PER_VOTE = 1 << 15


def _compute_fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[shift:] for shift in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), HASHES_PER_VOTE):
        bits = np.unpackbits(hashes[start : start + HASHES_PER_VOTE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    return pa.array(
        np.frombuffer(
            b"".join(
                _compute_fingerprint(text, shingle_words) for text in as_bytes(texts)
            ),
            np.int64,
        )
    )


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute the SimHash as a bigint. A bit is set if it is set in more than half of the word shingles' XXH64 hashes.

    ASCII letters are lowercased and words are split on ASCII whitespace. Text with fewer than ``shingle_words`` words
    forms a single shingle. Text that is null or has no words gets a fingerprint of zero.
    """
    return make_text_udf(
        partial(_compute_fingerprints, shingle_words=shingle_words), "bigint"
    )(text)


def _hamming_ball_masks(radius: int) -> Column:
    """Return an array of all 64-bit masks with at most ``radius`` bits set."""
    masks = [
        sum(1 << bit for bit in bits)
        for n_bits in range(radius + 1)
        for bits in combinations(range(64), n_bits)
    ]
    return from_json(
        lit(str(np.array(masks, np.uint64).view(np.int64).tolist())), "array<bigint>"
    )


def find_fingerprint_links(
    distinct_fingerprints: DataFrame, max_distance: int
) -> DataFrame:
    """Return ``class_id`` edges that connect all distinct ``fingerprint`` values within ``max_distance`` bits.

    The number of fingerprints sharing a variant is bounded by the size of the Hamming ball, and each is paired only
    with the fingerprint nearest to that variant. This preserves connectivity: if two fingerprints are within
    ``max_distance`` via the variant, both are also within ``max_distance`` of the nearest one.
    """
    # Shuffle only the variant and its mask: the mask is enough to recover the fingerprint and compresses very well.
    exploded = distinct_fingerprints.select(
        "fingerprint",
        explode(_hamming_ball_masks((max_distance + 1) // 2)).alias("mask"),
    )
    variants = exploded.selectExpr("fingerprint ^ mask AS variant", "mask")
    variant_window = Window.partitionBy("variant").orderBy(bit_count("mask"), "mask")
    nearest_mask = first("mask").over(
        variant_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    collisions = variants.withColumn("hub", nearest_mask).filter("mask != hub")
    endpoints_sql = "variant ^ mask, variant ^ hub"
    candidates = collisions.selectExpr(
        f"greatest({endpoints_sql}) AS one", f"least({endpoints_sql}) AS other"
    ).distinct()
    edges = candidates.filter(expr("bit_count(one ^ other)") <= max_distance)
    for side in ("one", "other"):
        edges = edges.join(
            distinct_fingerprints.selectExpr(
                f"fingerprint AS {side}", f"class_id AS {side}_id"
            ),
            side,
        )
    return edges.selectExpr(
        "greatest(one_id, other_id) AS high", "least(one_id, other_id) AS low"
    )


def group_by_simhash(
    docs: DataFrame, *, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``version``, ``fingerprint`` and ``component_id`` for each row.

    ``component_id`` is the smallest id in the connected component. Fingerprints are deduplicated before the search,
    so documents that share one, including all texts with no words, add no search cost. Duplicate rows get identical
    results. Rows with a null id have no edges and a null component. An id with several different texts merges their
    components if it is the smallest id for each of their fingerprints.
    """
    fingerprints = materialize_to_parquet(
        select_keyed_texts(docs)
        .withColumn("fingerprint", fingerprint("text", shingle_words))
        .drop("text")
    )
    distinct_fingerprints = materialize_to_parquet(
        fingerprints.dropna()
        .groupBy("fingerprint")
        .agg(F.min("doc_id").alias("class_id"))
    )
    components = materialize_to_parquet(
        with_components(
            distinct_fingerprints,
            "class_id",
            find_fingerprint_links(distinct_fingerprints, max_distance),
        )
    )
    doc_components = join_lookup(
        fingerprints, components.drop("class_id"), ["fingerprint"]
    )
    return doc_components.withColumn(
        "component_id", when(col("doc_id").isNotNull(), col("component_id"))
    )


def drop_near_duplicates(
    docs: DataFrame, *, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the row with the smallest id in each component, preserving all columns. Rows with a null id are all kept."""
    components = group_by_simhash(
        docs, shingle_words=shingle_words, max_distance=max_distance
    )
    canonical_keys = components.filter("doc_id = component_id").select(*DOCUMENT_KEY)
    row_num = row_number().over(Window.partitionBy(*DOCUMENT_KEY).orderBy("text"))
    deduplicated = wrap_documents(docs).withColumn("copy", row_num).filter("copy = 1")
    return unwrap_documents(
        deduplicated.join(canonical_keys, DOCUMENT_KEY, "left_semi")
    ).union(docs.filter(col("doc_id").isNull()))
