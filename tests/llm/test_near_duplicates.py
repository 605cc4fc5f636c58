"""Tests for connected components and the SimHash and embedding deduplication operators built on them."""

from __future__ import annotations

import random
from collections.abc import Iterable
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_document_table,
    documents,
    generate_text,
    read_sample_texts,
    write_tables,
)
from tests.support import make_df, rows
from waybill.llm import embeddings
from waybill.llm.components import with_components
from waybill.llm.embeddings import group_by_embedding
from waybill.llm.forest import RandomProjectionForest
from waybill.llm.queries import simhash_components
from waybill.llm.simhash import drop_near_duplicates, find_fingerprint_links


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            components.update(
                dict.fromkeys(
                    components[src] | components[dst], components[src] | components[dst]
                )
            )
    return {node: min(members) for node, members in components.items()}


def test_components_of_chains_stars_and_loops(large_scale_spark):
    shuffled = random.Random(0).sample(range(100, 140), 40)
    edges = [
        *pairwise(range(-5, 30)),
        *pairwise(shuffled),
        *((4000, n) for n in range(200, 4000)),
        (50, 50),
        (60, 61),
    ]
    edges_df = make_df(
        large_scale_spark,
        a=[a for a, _ in edges] + [61, None],
        b=[b for _, b in edges] + [60, 70],
    )
    components_df = with_components(
        make_df(large_scale_spark, node=range(-5, 4001)), "node", edges_df
    )
    assert dict(rows(components_df)) == reference_connected_components(
        range(-5, 4001), edges
    )


def plain_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64(b" ".join(shingle), seed=42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_pairs_within_distance(
    fingerprints: list[int], max_distance: int
) -> list[tuple[int, int]]:
    return [
        (b, a)
        for a, b in combinations(range(len(fingerprints)), 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    ]


def test_simhash_components_match_brute_force(spark, sample_data, tmp_path):
    near_duplicates = [
        generate_text(0, 400) + " " + generate_text(n, 2) for n in range(30)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "ONE",
        "two Words",
        generate_text(1, 80_000),
        *near_duplicates,
        *read_sample_texts(sample_data / "sf0.01").values(),
    ]
    fingerprints = list(map(plain_fingerprint, texts))
    close_pairs = find_pairs_within_distance(fingerprints, 2)
    assert any(fingerprints[a] != fingerprints[b] for a, b in close_pairs)
    expected = [
        (n, f"{fingerprints[n]:016x}", root)
        for n, root in reference_connected_components(
            range(len(texts)), close_pairs
        ).items()
    ]
    folder = write_tables(tmp_path, documents=make_document_table(enumerate(texts)))
    assert rows(simhash_components(spark, folder)) == expected


@pytest.mark.parametrize("max_distance", [0, 1, 2, 3])
def test_fingerprint_links_preserve_components_within_hamming_distance(
    spark, max_distance
):
    rng = random.Random(max_distance)
    fingerprints = list(
        {
            sum(1 << bit for bit in rng.sample(range(44, 64), rng.randint(1, 5)))
            for _ in range(80)
        }
    )
    classes_df = make_df(
        spark,
        class_id=range(len(fingerprints)),
        fingerprint=np.array(fingerprints, np.uint64).view(np.int64),
    )
    edges = [
        tuple(edge)
        for edge in find_fingerprint_links(classes_df, max_distance).collect()
    ]
    close_pairs = find_pairs_within_distance(fingerprints, max_distance)
    assert set(edges) <= set(close_pairs) and len(edges) == len(set(edges))
    assert reference_connected_components(
        range(len(fingerprints)), edges
    ) == reference_connected_components(range(len(fingerprints)), close_pairs)


def test_keeps_one_row_per_near_duplicate_group(large_scale_spark):
    expected = [
        (1, generate_text(1, 50)),
        (2, None),
        (7, generate_text(2, 50)),
        (None, generate_text(1, 50)),
    ]
    duplicates = [
        (1, generate_text(1, 50)),
        (3, generate_text(1, 50).upper()),
        (4, ""),
        (7, generate_text(1, 50)),
    ]
    docs = documents(large_scale_spark, [*expected, *duplicates])
    assert rows(drop_near_duplicates(docs)) == rows(make_document_table(expected))


def make_embeddings_df(spark, pairs: Iterable[tuple]):
    ids, vectors = zip(*pairs)
    columns = {
        "vec_id": pa.array(ids, pa.int64()),
        "embedding": pa.array(vectors, pa.list_(pa.float64())),
    }
    return spark.createDataFrame(
        pa.table(
            columns | dict.fromkeys(("high", "leaf", "n_links"), ["extra"] * len(ids))
        )
    )


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def rotate_vectors(
    vectors: np.ndarray, cosines: np.ndarray | float, rng: np.random.Generator
) -> np.ndarray:
    noise = rng.standard_normal(vectors.shape)
    return cosines * vectors + np.sqrt(1 - cosines**2) * normalize_vectors(
        noise - (noise * vectors).sum(1, keepdims=True) * vectors
    )


def test_embedding_link_recall_against_brute_force(spark, large_scale_spark):
    rng = np.random.default_rng(0)
    base = normalize_vectors(rng.standard_normal((900, 48)))
    cluster = rotate_vectors(base[[0] * 200], rng.uniform(0.96, 0.999, (200, 1)), rng)
    vectors = np.vstack(
        [
            base,
            rotate_vectors(base[:600], rng.uniform(0.94, 0.97, (600, 1)), rng),
            cluster,
            base[[1] * 300],
        ]
    )
    actual = rows(
        group_by_embedding(
            make_embeddings_df(large_scale_spark, enumerate(3 * vectors)), leaf_size=32
        )
    )
    single_pass_result = rows(
        group_by_embedding(
            make_embeddings_df(spark, enumerate(3 * vectors)), leaf_size=32
        )
    )
    assert actual == single_pass_result

    adjacency = vectors @ vectors.T >= 0.95
    n_found = np.array([row[1] for row in actual])
    n_true = adjacency.sum(axis=1) - 1
    assert (n_found <= n_true).all() and n_found[2:900].sum() >= 0.98 * n_true[
        2:900
    ].sum()
    assert n_found[1500:].sum() >= 0.99 * n_true[1500:].sum()
    roots = reference_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    assert (
        np.mean(
            [(roots[n], roots[n] == n) == (root, kept) for n, _, root, kept in actual]
        )
        >= 0.99
    )


def test_dense_cluster_links_are_counted_without_pairwise_comparison(
    spark, monkeypatch
):
    rng, row_counts = np.random.default_rng(0), []
    base = normalize_vectors(rng.standard_normal((50, 32)))
    vectors = np.vstack(
        [
            rotate_vectors(base[[0] * 20_000], 0.999, rng),
            rotate_vectors(base[:1], 0.97, rng),
            base[1:],
        ]
    )

    def spy_on_tiles(*args, original_tiles=embeddings._tiles):
        row_counts.append((result := original_tiles(*args)).count())
        return result

    monkeypatch.setattr(embeddings, "_tiles", spy_on_tiles)
    actual = rows(
        group_by_embedding(make_embeddings_df(spark, enumerate(vectors))),
        "n_links",
        "component_id",
    )
    assert actual[49:] == [(20_000, 0)] * 20_001
    # Each vector maps to about 50 leaves. Pairing the cluster's 20 blocks would replicate it 20 times per leaf.
    assert row_counts[0] < 100 * len(vectors)


def test_billion_scale_forest_maintains_recall_at_threshold():
    rng = np.random.default_rng(0)
    forest = RandomProjectionForest.sized_for(
        10**9, {}, threshold=0.95, leaf_size=512, recall=0.995
    )
    vectors = normalize_vectors(rng.standard_normal((300, 64)))
    original_leaves, rotated_leaves = (
        set(zip(*forest.leaves(batch, forest.planes(64))))
        for batch in (vectors, rotate_vectors(vectors, 0.95, rng))
    )
    assert len({row for row, _ in original_leaves & rotated_leaves}) >= 0.98 * len(
        vectors
    )


def test_invalid_vectors_have_no_links(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("-inf")],
    ] * 2
    valid_rows = [
        (20, [1e300, 1e300]),
        (21, [1e-300, 1e-300]),
        (22, [2, 2]),
        (22, [2, 2]),
        (23, [2, 2, 0]),
        (24, [-2, -2]),
    ]
    actual = rows(
        group_by_embedding(
            make_embeddings_df(
                spark, [*enumerate(invalid_vectors), *valid_rows, (None, [2, 2])]
            )
        )
    )
    assert actual[:12] == [(n, 0, n, True) for n in range(12)]
    expected_linked = [
        (20, 2, 20, True),
        (21, 2, 20, False),
        (22, 2, 20, False),
        (22, 2, 20, False),
    ]
    assert actual[12:] == [
        *expected_linked,
        (23, 0, 23, True),
        (24, 0, 24, True),
        (None, 0, None, True),
    ]
