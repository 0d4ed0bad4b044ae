"""Tests for SimHash, vantage-point tree search and connected components against reference implementations."""

import random
import re
from itertools import combinations, pairwise

import numpy as np
import pytest
import xxhash

from mergecast.llm import components
from mergecast.llm.simhash import (
    find_near_duplicate_pairs,
    fingerprint,
    find_simhash_duplicates,
)
from mergecast.llm.vantage_tree import NeighbourSearch, VantageTree
from mergecast.sources.storage import create_local_dataframe
from tests.llm.corpora import (
    make_documents,
    make_edge_case_documents,
    make_edge_case_rows,
    generate_text,
    collect_sorted,
)
from tests.llm.graphs import reference_connected_components
from tests.support import collect_column_by_key, override_spark_conf


def reference_simhash(text, width=3):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def make_clustered_fingerprints(n_points):
    """Generate distinct fingerprints: isolated points, small clusters and a dense cluster of about a third of them."""
    rng = random.Random(2)
    centres = [rng.getrandbits(64) for _ in range(n_points // 5)]
    points = {
        rng.choice(centres) ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(8)
        for _ in range(n_points * 2 // 3)
    }
    points |= {centres[0] ^ rng.getrandbits(12) << 52 for _ in range(n_points // 3)}
    return np.array(list(points), np.uint64)


def brute_force_hamming_pairs(points, max_distance):
    return sorted(
        map(
            tuple,
            np.argwhere(
                np.triu(np.bitwise_count(points[:, None] ^ points) <= max_distance, 1)
            ).tolist(),
        )
    )


@pytest.mark.parametrize("width", [1, 3, 5])
@pytest.mark.parametrize(
    "text", ["", "Aa", "a b", "a b c d", "Ä ä b\x1cc\x0bd e f", "a a a a a a b"]
)
def test_fingerprint_matches_reference(text, width):
    assert fingerprint(text.encode(), width) == reference_simhash(text, width)


@pytest.mark.parametrize("reach", [0, 1, 2, 5, 64])
def test_neighbour_search_finds_each_pair_within_radius_once(reach):
    points = make_clustered_fingerprints(700)
    pairs = [
        tuple(sorted(pair))
        for batch in NeighbourSearch(points, reach).own_pairs()
        for pair in zip(*batch)
    ]
    assert sorted(pairs) == brute_force_hamming_pairs(points, reach)


def test_tree_is_balanced_and_prunes_most_branches():
    points = np.random.default_rng(0).integers(2**64, size=50_000, dtype=np.uint64)
    tree = VantageTree(points, 8)
    leaf_ids = tree.home(points)
    assert np.bincount(leaf_ids).max() < 3 * len(points) / 256
    assert len(tree.leaves_near(points, 2, leaf_ids)[0]) < 10 * len(points)


def test_lower_bounds_never_exceed_distance_to_nearest_point_in_leaf():
    points = make_clustered_fingerprints(600)
    tree = VantageTree(points, 10)
    leaf_ids = tree.home(points)
    min_distances = np.full((1 << 10, len(points)), 64)
    np.minimum.at(min_distances, leaf_ids, np.bitwise_count(points[:, None] ^ points))
    query_indices, candidate_leaves, bounds = tree.leaves_near(
        points, 64, np.full(len(points), (1 << 10) - 1)
    )
    assert (
        len(query_indices) == min_distances.size
        and (
            np.bitwise_count(bounds) <= min_distances[candidate_leaves, query_indices]
        ).all()
    )


def test_query_with_lower_bound_at_search_radius_visits_few_leaves():
    points = np.random.default_rng(1).integers(2**64, size=50_000, dtype=np.uint64)
    tree = VantageTree(points, 12)
    queries = points[:500]
    max_leaf_ids = np.full(500, (1 << 12) - 1)
    zero_bound_visits, max_bound_visits = (
        tree.leaves_near(queries, 2, max_leaf_ids, np.full(500, bounds, np.uint64))[0]
        for bounds in (0, 0b11)
    )
    assert len(max_bound_visits) < 4 * len(queries) < len(zero_bound_visits) / 5


def test_near_duplicates_sharing_most_bits_are_partitioned_evenly():
    points = np.uint64(0x0123456789ABC) | np.arange(4096, dtype=np.uint64) << np.uint64(
        52
    )
    assert np.bincount(VantageTree(points, 4).home(points)).max() < 2 * len(points) / 16


def test_pairs_across_shard_boundaries_are_found_once(spark):
    points = make_clustered_fingerprints(1500)
    fingerprints_df = create_local_dataframe(
        spark,
        enumerate(points.view(np.int64).tolist()),
        "doc_id bigint, fingerprint bigint",
    )
    with override_spark_conf(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 40}
    ):
        assert collect_sorted(
            find_near_duplicate_pairs(fingerprints_df, 2, shard_size=100)
        ) == brute_force_hamming_pairs(points, 2)


def test_groups_match_reference_for_edge_cases_and_many_near_duplicates(
    spark, like_a_cluster
):
    rng = random.Random(3)
    texts = [generate_text(rng, 300) for _ in range(20)]
    near_duplicates = [
        (
            100 + n,
            f"{rng.choice(texts[: 1 if n % 3 else 20])} {generate_text(rng, n % 4)}",
        )
        for n in range(200)
    ]
    fingerprints = [
        (doc_id, reference_simhash(text))
        for doc_id, text in make_edge_case_rows() + near_duplicates
    ]
    edges = [
        (a, b)
        for (a, hash_a), (b, hash_b) in combinations(fingerprints, 2)
        if (hash_a ^ hash_b).bit_count() <= 2
    ]
    component_ids = reference_connected_components(dict(fingerprints), edges)
    assert (
        len(set(component_ids.values()))
        < len({value for _, value in fingerprints}) - 20
    )
    expected = sorted(
        (
            doc_id,
            f"{value:016x}",
            component_ids[doc_id],
            component_ids[doc_id] == doc_id,
        )
        for doc_id, value in fingerprints
    )
    assert (
        collect_sorted(
            find_simhash_duplicates(make_edge_case_documents(spark, *near_duplicates))
        )
        == expected
    )


def test_handles_empty_input(spark):
    result = find_simhash_duplicates(make_documents(spark, []))
    assert (result.columns, result.count()) == (
        ["doc_id", "fingerprint", "component_id", "kept"],
        0,
    )


def test_connected_components_on_long_paths_and_star_graph(spark):
    shuffled_nodes = random.Random(4).sample(range(1000, 1150), 150)
    edges = [
        *pairwise(range(-100, 100)),
        *pairwise(shuffled_nodes),
        *((9999, n) for n in range(2000, 2200)),
        (500, 500),
    ]
    component_ids = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    components_df = components.connected_components(
        create_local_dataframe(spark, edges, "left bigint, right bigint")
    )
    assert collect_column_by_key(components_df, "node", "component_id") == {
        node: root for node, root in component_ids.items() if node != root
    }


def test_edge_contraction_preserves_connectivity(monkeypatch):
    monkeypatch.setattr(components, "_LINKS_HELD", 40)
    batches = np.random.default_rng(5).integers(300, size=(8, 2, 25))
    original_edges = [pair for batch in batches for pair in zip(*batch)]
    contracted_edges = [
        pair for batch in components.contract_edges(batches) for pair in zip(*batch)
    ]
    assert reference_connected_components(
        range(300), contracted_edges
    ) == reference_connected_components(range(300), original_edges)
