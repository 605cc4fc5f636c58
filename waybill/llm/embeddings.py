"""Near-duplicate detection for embeddings: link similar vectors within the leaves of a random-projection forest.

Candidate pairs are never materialized. Each leaf emits a link count per vector and a spanning forest of its links. A
pair that shares several leaves is counted only in the first, which each leaf can determine independently. Trees can
therefore be searched sequentially, as they are for large tables, so only one tree's shuffle data is on disk at a time.

Large groups of duplicates would still make the work per leaf quadratic, so identical vectors are deduplicated first.
Near duplicates within half the threshold angle of one centroid form a *dense cluster* (the ``crowd`` column). Its
members are guaranteed to link to each other, so they are compared only with vectors outside the cluster.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import partial, reduce
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    expr,
    lit,
    pmod,
    size,
    when,
    xxhash64,
)
from pyspark.sql.types import LongType, StructField, StructType

from waybill.llm.components import with_components
from waybill.llm.forest import RandomProjectionForest
from waybill.llm.shuffles import eager_shuffle_cleanup
from waybill.operators.joins import join_lookup
from waybill.operators.sizes import fits_broadcast
from waybill.sources.scratch import materialize_to_parquet

SLICE_COMPONENTS = 1 << 17
ROUTED_COMPONENTS = 1 << 20
MIN_SAMPLED_CLUSTER_SIZE = 3
LEAF_KEY = ["dimension", "leaf"]


def _to_matrix_and_norms(embeddings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return equal-length vectors as a float64 matrix, with norms. Exact power-of-two scaling prevents overflow."""
    vectors = (
        pc.list_flatten(embeddings)
        .to_numpy()
        .astype(np.float64)
        .reshape(len(embeddings), -1)
    )
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors, np.linalg.norm(vectors, axis=1, keepdims=True)


def _label_components(linked: np.ndarray) -> np.ndarray:
    """Label each row of a symmetric adjacency matrix with the smallest row index in its connected component."""
    labels = np.arange(len(linked), dtype=np.int32)
    while (
        labels != (min_labels := np.where(linked, labels, labels[:, None]).min(axis=1))
    ).any():
        labels = min_labels[min_labels]
    return labels


def _batch_by_dimension(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield bounded-size chunks of rows with the same dimension, each with its L2-normalized vectors."""
    for batch in batches:
        for dimension in pc.unique(batch["dimension"]).to_pylist():
            group, step = (
                batch.filter(pc.field("dimension") == dimension),
                SLICE_COMPONENTS // (dimension + 32) + 1,
            )
            for chunk in (
                group[start : start + step] for start in range(0, len(group), step)
            ):
                yield chunk, np.divide(*_to_matrix_and_norms(chunk["embedding"]))


def _find_dense_centroids(
    sample: np.ndarray, threshold: float, min_members: float
) -> np.ndarray:
    """Return normalized centroids of the clusters with at least ``min_members`` in a sample of unit vectors."""
    is_similar = sample @ sample.T >= threshold
    centroids = []
    while (sizes := is_similar.sum(axis=1)).max() >= min_members:
        members = np.flatnonzero(is_similar[sizes.argmax()])
        centroids.append(sample[members].sum(axis=0))
        is_similar[:, members] = False
    return np.array(
        [centroid / np.linalg.norm(centroid) for centroid in centroids]
    ).reshape(-1, sample.shape[1])


def _assign_dense_clusters(
    batches: Iterator[pa.RecordBatch], centres: dict, threshold: float
) -> Iterator[pa.RecordBatch]:
    """Add ``crowd``: the 1-based index of the first centroid within half the threshold angle, or 0 if there is none."""
    half_angle_cosine = np.sqrt((1 + threshold) / 2) + 1e-9
    for chunk, unit_vectors in _batch_by_dimension(batches):
        in_cluster = (
            unit_vectors @ centres.get(unit_vectors.shape[1], unit_vectors[:0]).T
            >= half_angle_cosine
        )
        yield chunk.append_column(
            "crowd", pa.array(np.pad(in_cluster, ((0, 0), (1, 0))).argmax(axis=1))
        )


class _LeafSearch:
    """Executor-side search that routes vectors to the leaves of the given trees and compares them within each leaf."""

    def __init__(
        self, forest: RandomProjectionForest, trees: Sequence[int], threshold: float
    ):
        self.forest = forest
        self.trees = trees
        self.threshold = threshold
        self.planes = {}

    def _leaves(
        self, unit_vectors: np.ndarray, trees: Sequence[int]
    ) -> tuple[np.ndarray, np.ndarray]:
        if (dimension := unit_vectors.shape[1]) not in self.planes:
            self.planes = {dimension: self.forest.planes(dimension)}
        return self.forest.leaves(unit_vectors, self.planes[dimension], trees)

    def routed(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, unit_vectors in _batch_by_dimension(batches):
            rows, leaves = self._leaves(unit_vectors, self.trees)
            for idx in np.array_split(
                np.arange(len(rows)),
                len(rows) * unit_vectors.shape[1] // ROUTED_COMPONENTS + 1,
            ):
                yield chunk.take(rows[idx]).append_column("leaf", pa.array(leaves[idx]))

    def visits(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (batch.select([*LEAF_KEY, "crowd"]) for batch in self.routed(batches))

    def _met_before(self, unit_vectors: np.ndarray, leaf: int) -> np.ndarray:
        """Return a mask of the vector pairs that share a leaf with an id lower than ``leaf``."""
        rows, leaves = self._leaves(unit_vectors, range(max(self.trees) + 1))
        _, leaf_idx, leaf_counts = np.unique(
            leaves[leaves < leaf], return_inverse=True, return_counts=True
        )
        is_shared = leaf_counts[leaf_idx] > 1
        membership = np.zeros(
            (len(unit_vectors), np.count_nonzero(leaf_counts > 1)), np.float32
        )
        membership[
            rows[leaves < leaf][is_shared],
            np.cumsum(leaf_counts > 1)[leaf_idx[is_shared]] - 1,
        ] = 1
        return membership @ membership.T > 0

    def compared(self, tile):
        """Return each linked vector's link count (including duplicates) and its local component's min id, ``hub``."""
        vectors, norms = _to_matrix_and_norms(tile["embedding"])
        ids, n_copies, cluster, block = (
            tile[name].to_numpy() for name in ("class_id", "n_copies", "crowd", "block")
        )
        linked = np.triu(vectors @ vectors.T / (norms * norms.T) >= self.threshold, 1)
        if cluster.any():
            linked &= (cluster[:, None] != cluster) | (cluster == 0)
        if tile["low"][0] != tile["high"][0]:
            linked &= block[:, None] != block
        linked |= linked.T
        rows = np.flatnonzero(linked.any(axis=1))
        if not len(rows):
            return pa.table(dict.fromkeys(("class_id", "n_links", "hub"), ids[rows]))
        linked = linked[np.ix_(rows, rows)] & ~self._met_before(
            vectors[rows] / norms[rows], tile["leaf"][0].as_py()
        )
        component = _label_components(linked)
        min_ids = ids[rows]
        np.minimum.at(min_ids, component, ids[rows])
        links = pa.table(
            {
                "class_id": ids[rows],
                "n_links": linked @ n_copies[rows],
                "hub": min_ids[component],
            }
        )
        return links.filter(linked.any(axis=1))


def _sample_unit_vectors(
    classes: DataFrame, one_in: int, max_sample: int
) -> dict[int, np.ndarray]:
    sampled_df = classes.filter(pmod(xxhash64("class_id"), lit(one_in)) == 0)
    sample = sampled_df.orderBy("class_id").limit(max_sample).toArrow()
    return {
        dimension: np.divide(
            *_to_matrix_and_norms(
                sample.filter(pc.field("dimension") == dimension)["embedding"]
            )
        )
        for dimension in pc.unique(sample["dimension"]).to_pylist()
    }


def _schema_with_bigint(df: DataFrame, name: str) -> StructType:
    return StructType([*df.schema, StructField(name, LongType())])


def _tiles(classes: DataFrame, search: _LeafSearch, block_size: int) -> DataFrame:
    """Assign vectors to leaves. Oversized leaves are hash-partitioned into blocks, with one tile per pair of blocks.

    Each dense cluster gets its own blocks, which are not paired with each other.
    """
    assignments_df = classes.mapInArrow(
        search.visits, "dimension int, leaf bigint, crowd bigint"
    )
    leaf_window = Window.partitionBy(*LEAF_KEY)
    n_cluster_blocks = ceil(col("count") / block_size)
    layout_df = (
        assignments_df.groupBy(*assignments_df.columns)
        .count()
        .withColumns(
            {
                "n_own": n_cluster_blocks,
                "first_own": F.sum(n_cluster_blocks).over(leaf_window.orderBy("crowd"))
                - n_cluster_blocks,
                "n_skipped": when(col("crowd") > 0, n_cluster_blocks).otherwise(0),
                "n_blocks": F.sum(n_cluster_blocks).over(leaf_window),
                "count": F.sum("count").over(leaf_window),
            }
        )
    )
    oversized_df = materialize_to_parquet(
        layout_df.filter(col("count") > block_size).drop("count")
    )
    routed_df = classes.mapInArrow(search.routed, _schema_with_bigint(classes, "leaf"))
    return (
        join_lookup(routed_df, oversized_df, assignments_df.columns)
        .fillna({"n_own": 1, "first_own": 0, "n_skipped": 0, "n_blocks": 1})
        .filter("n_blocks > n_skipped")
        .withColumn("block", expr("first_own + pmod(xxhash64(class_id, leaf), n_own)"))
        .withColumn("other", expr("explode(sequence(0, n_blocks - n_skipped - 1))"))
        .withColumn("other", expr("IF(other < first_own, other, other + n_skipped)"))
        .selectExpr(
            *routed_df.columns,
            "block",
            "least(block, other) AS low",
            "greatest(block, other) AS high",
        )
    )


def _find_leaf_links(
    classes: DataFrame, search: _LeafSearch, block_size: int
) -> DataFrame:
    tiles = _tiles(classes, search, block_size).groupBy(*LEAF_KEY, "low", "high")
    return tiles.applyInArrow(
        lambda tile: search.compared(tile),
        "class_id bigint, n_links bigint, hub bigint",
    )


def _find_dense_cluster_links(classes: DataFrame) -> DataFrame:
    members_df = classes.filter("crowd > 0")
    join_keys = ["dimension", "crowd"]
    clusters_df = members_df.groupBy(*join_keys).agg(
        F.sum("n_copies").alias("size"), F.min("class_id").alias("hub")
    )
    # Safe to broadcast: there are fewer clusters than sampled vectors.
    return members_df.join(broadcast(clusters_df), join_keys).selectExpr(
        "class_id", "size - n_copies AS n_links", "hub"
    )


def _find_links(
    classes: DataFrame,
    forest: RandomProjectionForest,
    threshold: float,
    block_size: int,
) -> DataFrame:
    """Return rows of ``class_id``, a partial ``n_links`` count, and ``hub``, an id in the same connected component."""
    tree_batches = batched(
        range(forest.n_trees), forest.n_trees if fits_broadcast(classes) else 1
    )
    searches = (_LeafSearch(forest, trees, threshold) for trees in tree_batches)
    with eager_shuffle_cleanup(classes.sparkSession):
        leaf_link_dfs = [
            materialize_to_parquet(_find_leaf_links(classes, search, block_size))
            for search in searches
        ]
    return reduce(DataFrame.union, leaf_link_dfs, _find_dense_cluster_links(classes))


def group_by_embedding(
    vectors_df: DataFrame,
    *,
    threshold: float = 0.95,
    recall: float = 0.995,
    leaf_size: int = 512,
    max_sample: int = 2048,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each input row (``vec_id``, ``embedding``).

    Vectors are linked if they share a leaf and their double-precision cosine similarity is at least ``threshold``.
    ``recall`` is the expected recall for pairs exactly at the threshold; identical vectors are always linked.
    ``n_links`` counts direct links, ``component_id`` is the smallest id in the connected component, and ``kept`` flags
    that vector. Only the forest's centres and the cluster centroids use a sample, of at most ``max_sample`` vectors.

    A vector that is null, empty or zero, has a null or non-finite element, or has no id is kept with no links. Vectors
    of different dimensions are never linked. Duplicate rows count as one vector, and other columns are ignored.
    """
    is_valid = expr(
        "vec_id IS NOT NULL AND exists(embedding, x -> x != 0)"
        " AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('infinity'))"
    )
    hash_cols = [
        when(is_valid, xxhash64(lit(half), "embedding")).alias(half)
        for half in ("high", "low")
    ]
    hashed_df = vectors_df.select(
        col("vec_id").cast("bigint").alias("vec_id"), "embedding", *hash_cols
    )
    by_embedding = (
        hashed_df.filter("high IS NOT NULL")
        .distinct()
        .groupBy("high", "low", "embedding")
    )
    unique_df = materialize_to_parquet(
        by_embedding.agg(
            F.min("vec_id").alias("class_id"), count("*").alias("n_copies")
        )
    )
    classes = unique_df.select(
        "class_id", "n_copies", size("embedding").alias("dimension"), "embedding"
    )

    n_classes = classes.count()
    one_in = n_classes // max_sample + 1
    samples = _sample_unit_vectors(classes, one_in, max_sample)
    min_members = max(leaf_size / one_in, MIN_SAMPLED_CLUSTER_SIZE)
    means = {dimension: sample.mean(axis=0) for dimension, sample in samples.items()}
    centroids = {
        dimension: _find_dense_centroids(sample, threshold, min_members)
        for dimension, sample in samples.items()
    }
    assign_clusters = partial(
        _assign_dense_clusters, centres=centroids, threshold=threshold
    )
    classes = materialize_to_parquet(
        classes.mapInArrow(assign_clusters, _schema_with_bigint(classes, "crowd"))
    )
    links_df = _find_links(
        classes,
        RandomProjectionForest.sized_for(
            n_classes, means, threshold, leaf_size, recall
        ),
        threshold,
        2 * leaf_size,
    )

    groups_df = with_components(
        unique_df.drop("embedding"), "class_id", links_df.select("class_id", "hub")
    )
    groups_df = groups_df.join(
        links_df.groupBy("class_id").agg(F.sum("n_links").alias("n_links")),
        "class_id",
        "left",
    )
    return join_lookup(
        hashed_df.drop("embedding"), materialize_to_parquet(groups_df), ["high", "low"]
    ).selectExpr(
        "vec_id",
        "coalesce(n_links, 0) + coalesce(n_copies - 1, 0) AS n_links",
        "coalesce(component_id, vec_id) AS component_id",
        "coalesce(component_id = vec_id, true) AS kept",
    )
