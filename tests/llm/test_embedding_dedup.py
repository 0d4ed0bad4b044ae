"""Tests for LSH embedding deduplication against brute-force pairwise cosine similarity."""

import math

import numpy as np
import pytest

from mergecast.llm import embedding_dedup
from mergecast.llm.cross_polytope import (
    hadamard_transform,
    tune_hash_family,
    l2_normalize,
)
from mergecast.llm.embedding_dedup import find_embedding_duplicates
from mergecast.sources.storage import create_local_dataframe
from tests.llm.corpora import collect_sorted, with_conflicting_columns
from tests.llm.graphs import reference_connected_components
from tests.support import override_spark_conf


def make_embeddings_df(spark, rows):
    return create_local_dataframe(
        spark, rows, "vec_id bigint, embedding array<double>"
    ).repartition(3)


def make_vectors_at_cosine(vectors, cosine, rng):
    unit_vectors = l2_normalize(vectors)
    orthogonal = rng.normal(size=unit_vectors.shape)
    orthogonal = l2_normalize(
        orthogonal
        - unit_vectors * (unit_vectors * orthogonal).sum(axis=1, keepdims=True)
    )
    return cosine * unit_vectors + math.sqrt(1 - cosine**2) * orthogonal


def brute_force_dedup(vectors):
    unit_vectors = l2_normalize(vectors)
    adjacency = unit_vectors @ unit_vectors.T >= 0.95
    component_ids = reference_connected_components(
        range(len(unit_vectors)), np.argwhere(adjacency).tolist()
    )
    return [
        (i, adjacency[i].sum() - 1, component_ids[i], component_ids[i] == i)
        for i in range(len(unit_vectors))
    ]


def test_fast_transform_produces_hadamard_matrix():
    matrix = hadamard_transform(np.eye(64))
    assert set(matrix.ravel()) == {-1, 1}
    assert np.array_equal(matrix @ matrix.T, 64 * np.eye(64))


@pytest.mark.parametrize(
    ("width", "n_vectors"), [(64, 1000), (64, 10**10), (256, 10**6)]
)
def test_high_recall_at_threshold_and_few_false_positives_at_any_scale(
    width, n_vectors
):
    rng = np.random.default_rng(0)
    family = tune_hash_family(width, n_vectors, 0.95, 0.99, n_probes=4, seed=1)
    base_vectors = l2_normalize(
        rng.exponential(size=(400, width)) * rng.choice([-1, 1], (400, width))
    )

    def compute_collision_rate(other_vectors):
        probe_pairs = (
            (family.probes(base_vectors, i), family.probes(other_vectors, i))
            for i in range(family.n_tables)
        )
        return np.any(
            [(a == b[:, :1]) | (b == a[:, :1]) for a, b in probe_pairs], axis=(0, 2)
        ).mean()

    assert (
        compute_collision_rate(make_vectors_at_cosine(base_vectors, 0.95, rng)) > 0.96
    )
    assert compute_collision_rate(make_vectors_at_cosine(base_vectors, 0.0, rng)) < 0.02


def test_links_are_counted_once_in_skewed_buckets(spark, like_a_cluster):
    rng = np.random.default_rng(1)
    base_vectors = rng.normal(size=(100, 40))
    cluster = base_vectors[0] + 0.2 * rng.normal(size=(120, 40))
    above_threshold = make_vectors_at_cosine(base_vectors[:50], 0.9501, rng)
    below_threshold = make_vectors_at_cosine(base_vectors[50:], 0.9499, rng)
    vectors = rng.permutation(
        np.vstack(
            [
                base_vectors,
                cluster,
                cluster[:9],
                cluster[:4],
                7 * above_threshold,
                below_threshold,
            ]
        )
    )
    with override_spark_conf(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 90}
    ):
        result_df = find_embedding_duplicates(
            make_embeddings_df(spark, enumerate(vectors.tolist())),
            recall=1 - 1e-9,
            tile_size=16,
        )
        assert collect_sorted(result_df) == brute_force_dedup(vectors)


def test_link_counts_are_exact_for_cliques_and_nearby_vectors(spark):
    rng = np.random.default_rng(3)
    centre = rng.normal(size=(1, 64))
    neighbour = 8 * make_vectors_at_cosine(centre, 0.955, rng)
    clusters = [
        centroid + noise * rng.normal(size=(150, 64))
        for centroid in (centre, neighbour)
        for noise in (0.05, 0.17)
    ]
    vectors = rng.permutation(
        np.vstack([*clusters, clusters[0][:5], rng.normal(size=(50, 64))])
    )
    rows = [*enumerate(vectors.tolist()), (-1, [1.0] * 3), (-2, [1.0] * 70)]
    result_df = find_embedding_duplicates(
        make_embeddings_df(spark, rows), recall=1 - 1e-9, tile_size=64
    )
    assert collect_sorted(result_df) == [
        (-2, 0, -2, True),
        (-1, 0, -1, True),
        *brute_force_dedup(vectors),
    ]


def test_large_near_duplicate_cluster_skips_pairwise_comparison(spark, monkeypatch):
    captured_tiles = []
    original_tiles_fn = embedding_dedup._tiles
    monkeypatch.setattr(
        embedding_dedup,
        "_tiles",
        lambda *args: captured_tiles.append(original_tiles_fn(*args))
        or captured_tiles[0],
    )
    vectors = 1 + 0.05 * np.random.default_rng(4).normal(size=(20_000, 16))
    result_df = find_embedding_duplicates(
        make_embeddings_df(spark, enumerate(vectors.tolist()))
    )
    assert result_df.groupBy("n_links", "component_id").count().collect() == [
        (19_999, 0, 20_000)
    ]
    assert captured_tiles[0].isEmpty()


def test_default_settings_give_high_recall_and_no_false_positives(spark):
    rng = np.random.default_rng(2)
    base_vectors = rng.normal(size=(1000, 64))
    vectors = np.vstack(
        [
            base_vectors,
            make_vectors_at_cosine(base_vectors[:700], 0.951, rng),
            make_vectors_at_cosine(base_vectors[700:], 0.949, rng),
        ]
    )
    actual_counts = np.array(
        collect_sorted(
            find_embedding_duplicates(
                make_embeddings_df(spark, enumerate(vectors.tolist()))
            )
        )
    )[:, 1]
    expected_counts = np.array(brute_force_dedup(vectors))[:, 1]
    assert (actual_counts <= expected_counts).all()
    assert actual_counts.sum() >= 0.98 * expected_counts.sum()


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2
    valid_rows = [
        (20, [1.0, 1.0]),
        (21, [1e300, 1e300]),
        (-5, [1e-300, 1e-300]),
        (22, [-1.0, -1.0]),
        (23, [1.0, 1.0, 0.0]),
    ]
    extra_rows = [
        (24, [2.0]),
        (24, [2.0]),
        (25, [1.0] * 100),
        (26, [2.0] * 100),
        (None, [1.0, 1.0]),
    ]
    result_df = find_embedding_duplicates(
        with_conflicting_columns(
            make_embeddings_df(
                spark, [*enumerate(invalid_vectors), *valid_rows, *extra_rows]
            )
        )
    )
    assert collect_sorted(result_df) == [
        (-5, 2, -5, True),
        *((vec_id, 0, vec_id, True) for vec_id in range(12)),
        *((vec_id, 2, -5, False) for vec_id in (20, 21)),
        *((vec_id, 0, vec_id, True) for vec_id in (22, 23)),
        *((vec_id, 1, vec_id, True) for vec_id in (24, 24, 25)),
        (26, 1, 25, False),
    ]


def test_handles_empty_input(spark):
    result_df = find_embedding_duplicates(make_embeddings_df(spark, []))
    assert (result_df.columns, result_df.count()) == (
        ["vec_id", "n_links", "component_id", "kept"],
        0,
    )
