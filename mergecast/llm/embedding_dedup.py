"""Near-duplicate embedding detection using cross-polytope LSH and exact cosine similarity verification.

1. Identical vectors are deduplicated into a single *node* with a copy count.
2. In each hash table, a node has one primary bucket (``resident`` is true) and probes several secondary buckets.
3. Buckets with no candidate pairs are pruned before the vectors are joined in. The rest are split into
   *tiles* of bounded size, which spreads a skewed bucket across many tasks, and then joined to their vectors.
4. Each tile compares its vectors by matrix multiplication. A pair that collides in several buckets is counted
   only in the first. Tiles emit per-node link counts and a spanning forest, never the pairs themselves.

A very large cluster of near-duplicates would still take quadratic time. To avoid this, nodes within half the
threshold angle of a dense bucket's centroid form a *clique*. By the triangle inequality all pairs in a clique are
linked, so its members only need to be compared with non-members.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from functools import partial
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    concat,
    count,
    count_if,
    desc,
    exists,
    explode,
    expr,
    forall,
    get,
    greatest,
    least,
    length,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from mergecast.functions.numbers import to_indicator, zero_if_null
from mergecast.llm.batches import group_offsets, slice_by_size, rebatch_by_group
from mergecast.llm.components import connected_components, stars
from mergecast.llm.corpus import select_with_valid_id
from mergecast.llm.cross_polytope import (
    HashFamily,
    padded_width,
    tune_hash_family,
    l2_normalize,
)
from mergecast.operators.arrays import sum_over_batches
from mergecast.operators.joins import join_lookup
from mergecast.session import get_shuffle_partitions
from mergecast.sources.storage import materialize, ensure_min_partitions

COSINE_THRESHOLD = 0.95

_BUCKET_KEYS = ["length", "table", "bucket"]
_TILE_KEYS = [*_BUCKET_KEYS, "tile_row", "tile_column"]
_PAIRS_PER_BATCH = 1 << 20
_MAX_CLIQUES = 1024
_NO_CLIQUE = _MAX_CLIQUES

HashFamilies = Mapping[int, HashFamily]


class _Centroids(NamedTuple):
    """The dimension and zero-padded unit vector of each clique centroid, in descending order of bucket size."""

    lengths: np.ndarray
    directions: np.ndarray

    def cliques(self, unit_vectors: np.ndarray, threshold: float) -> np.ndarray:
        """Assign same-dimension vectors to the first centroid within half the threshold angle, or ``_NO_CLIQUE``."""
        centroid_idx = np.flatnonzero(self.lengths == unit_vectors.shape[1])
        if not len(centroid_idx):
            return np.full(len(unit_vectors), _NO_CLIQUE)
        within_radius = (
            unit_vectors @ self.directions[centroid_idx, : unit_vectors.shape[1]].T
            > math.sqrt((1 + threshold) / 2) + 1e-9
        )
        return np.where(
            within_radius.any(axis=1),
            centroid_idx[within_radius.argmax(axis=1)],
            _NO_CLIQUE,
        )


def _normalize_batch(batch: pa.RecordBatch) -> np.ndarray:
    return l2_normalize(batch["vector"].flatten().to_numpy().reshape(len(batch), -1))


def _group_by_dimension(
    batches: Iterator[pa.RecordBatch], families: HashFamilies
) -> Iterator[tuple[pa.RecordBatch, HashFamily]]:
    """Yield each run of same-dimension vectors with its hash family."""
    for batch in batches:
        for start, stop in pairwise(group_offsets(batch, ["length"])):
            yield batch[start:stop], families[
                padded_width(batch["length"][start].as_py())
            ]


def _find_dense_bucket_centroids(
    nodes: DataFrame, families: HashFamilies, crowd: int
) -> _Centroids:
    """Compute unit centroids for the first hash table's largest buckets with more than ``crowd`` primary entries."""

    def assign_primary_buckets(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, family in _group_by_dimension(batches, families):
            yield pa.record_batch(
                {
                    "length": batch["length"],
                    "bucket": family.probes(_normalize_batch(batch), 0)[:, 0].copy(),
                }
            )

    def sum_by_bucket(input_batch: pa.RecordBatch) -> np.ndarray:
        sums = np.zeros(shape)
        for batch, family in _group_by_dimension([input_batch], families):
            unit_vectors = _normalize_batch(batch)
            row_idx, centroid_idx = np.nonzero(
                (family.probes(unit_vectors, 0)[:, :1] == buckets)
                & (lengths == unit_vectors.shape[1])
            )
            np.add.at(
                sums[:, : unit_vectors.shape[1]],
                centroid_idx,
                unit_vectors[row_idx, : shape[1]],
            )
        return sums

    bucket_sizes = (
        nodes.mapInArrow(assign_primary_buckets, "length int, bucket bigint")
        .groupBy("length", "bucket")
        .count()
    )
    dense_buckets = (
        bucket_sizes.filter(col("count") > crowd)
        .orderBy(desc("count"), "length", "bucket")
        .limit(_MAX_CLIQUES)
    )
    lengths, buckets, _ = (
        column.to_numpy() for column in dense_buckets.toArrow().columns
    )
    shape = (len(lengths), lengths.max(initial=0))
    return _Centroids(
        lengths,
        (
            l2_normalize(sum_over_batches(nodes, sum_by_bucket, shape))
            if len(lengths)
            else np.zeros(shape)
        ),
    )


def _hash(
    batches: Iterator[pa.RecordBatch],
    families: HashFamilies,
    centres: _Centroids,
    threshold: float,
) -> Iterator[pa.RecordBatch]:
    for batch, family in _group_by_dimension(batches, families):
        unit_vectors = _normalize_batch(batch)
        cliques = centres.cliques(unit_vectors, threshold).astype(np.int32)
        for table in range(family.n_tables):
            probes = family.probes(unit_vectors, table)
            row_idx, probe_rank = np.divmod(np.arange(probes.size), probes.shape[1])
            yield pa.record_batch(
                {
                    "node": batch["node"].take(row_idx),
                    "clique": cliques[row_idx],
                    "length": batch["length"].take(row_idx),
                    "table": np.full(probes.size, table, np.int32),
                    "bucket": probes.ravel(),
                    "resident": probe_rank == 0,
                }
            )


def _tiles(entries: DataFrame, tile_size: int) -> DataFrame:
    """Hash-partition each bucket's entries into blocks and build a tile for each pair of blocks to compare.

    Entries are primary (``residents``) or secondary (``visitors``), and ``bulk`` is the bucket's lowest-id clique.
    Block types, in order: non-bulk primary, bulk primary, non-bulk secondary, bulk secondary. Secondary-secondary and
    bulk-bulk pairs are skipped. Tile (r, c) compares block r (``host``) with block c, or with itself on the diagonal.
    """
    predicates = {"residents": col("resident"), "visitors": ~col("resident")}
    counts = entries.groupBy(*_BUCKET_KEYS, "clique").agg(
        *(count_if(predicate).alias(name) for name, predicate in predicates.items())
    )
    first_clique = F.min(
        when(col("clique") != _NO_CLIQUE, struct("clique", *predicates))
    ).alias("bulk")
    buckets = counts.groupBy(*_BUCKET_KEYS).agg(
        first_clique, *(F.sum(name).alias(name) for name in predicates)
    )
    sizes = [
        size
        for name in predicates
        for size in (
            col(name) - zero_if_null(f"bulk.{name}"),
            zero_if_null(f"bulk.{name}"),
        )
    ]
    candidate_buckets = buckets.filter(
        "residents > 0 AND residents + visitors > 1"
    ).filter(sizes[0] + sizes[2] > 0)
    block_offsets = array(
        *accumulate((ceil(size / tile_size) for size in sizes), initial=lit(0))
    )
    candidate_buckets = materialize(
        candidate_buckets.select(
            *_BUCKET_KEYS,
            col("bulk.clique").alias("bulk"),
            block_offsets.alias("starts"),
        )
    )

    # The block type is a bitmask (2 = secondary, 1 = bulk), so two types are compared only if they share no bits.
    block_type = 2 * to_indicator(~col("resident")) + to_indicator(
        col("clique") == col("bulk")
    )
    start = get("starts", block_type)
    stop = get("starts", block_type + 1)
    partner_blocks = (
        when(
            (block_type.bitwiseAND(other_type) == 0)
            & (col("starts")[other_type] < col("starts")[other_type + 1]),
            sequence(col("starts")[other_type], col("starts")[other_type + 1] - 1),
        ).otherwise(array())
        for other_type in range(4)
    )
    candidate_entries = join_lookup(entries, candidate_buckets, _BUCKET_KEYS, "inner")
    candidate_entries = candidate_entries.withColumn(
        "block", start + pmod(xxhash64("node"), stop - start)
    )
    return candidate_entries.withColumn(
        "partner", explode(concat(*partner_blocks))
    ).select(
        "node",
        "clique",
        "resident",
        *_BUCKET_KEYS,
        least("block", "partner").alias("tile_row"),
        greatest("block", "partner").alias("tile_column"),
        (col("block") <= col("partner")).alias("host"),
    )


def _build_clique_edges(entries: DataFrame, nodes: DataFrame) -> DataFrame:
    """Build the equivalent of the ``_verify_candidates`` output for intra-clique pairs, without comparing vectors."""
    members = entries.filter(
        f"table = 0 AND resident AND clique != {_NO_CLIQUE}"
    ).select("node", "clique")
    members = members.join(nodes.select("node", "copies"), "node")
    cliques = members.groupBy("clique").agg(
        F.sum("copies").alias("size"), F.min("node").alias("root")
    )
    return members.join(broadcast(cliques), "clique").select(
        "node", expr("size - copies AS n_links"), "root"
    )


def _find_similar_pairs(
    tiles: pa.RecordBatch, unit_vectors: np.ndarray, threshold: float
) -> np.ndarray:
    """Return (left, right) row indices of the pairs in each tile that meet the threshold and share no clique."""
    is_left = tiles["host"].to_numpy(zero_copy_only=False)
    on_diagonal = tiles["tile_row"].to_numpy() == tiles["tile_column"].to_numpy()
    tile_pairs = []
    for start, stop in pairwise(group_offsets(tiles, _TILE_KEYS)):
        left_stop = start + np.count_nonzero(is_left[start:stop])
        right_start = start if on_diagonal[start] else left_stop
        is_similar = (
            unit_vectors[start:left_stop] @ unit_vectors[right_start:stop].T
            >= threshold
        )
        tile_pairs.append(np.argwhere(is_similar) + (start, right_start))
    pairs = np.concatenate(tile_pairs)
    left_clique, right_clique = tiles["clique"].to_numpy()[pairs.T]
    return pairs[
        (pairs[:, 0] < pairs[:, 1])
        & ((left_clique != right_clique) | (left_clique == _NO_CLIQUE))
    ]


def _deduplicate_pairs(
    pairs: np.ndarray,
    tiles: pa.RecordBatch,
    unit_vectors: np.ndarray,
    family: HashFamily,
) -> np.ndarray:
    """Drop pairs that collided in an earlier table. Mutual probes count only in the smaller node's primary bucket."""
    node = tiles["node"].to_numpy()
    table = tiles["table"].to_numpy()
    is_primary = tiles["resident"].to_numpy(zero_copy_only=False)
    for table_idx in range(table.max() + 1):
        if not len(pairs):
            break
        is_paired = np.bincount(pairs.ravel(), minlength=len(tiles)) > 0
        probes = family.probes(unit_vectors[is_paired], table_idx)
        (left, right), (left_probe_row, right_probe_row) = (
            pairs.T,
            (np.cumsum(is_paired) - 1)[pairs.T],
        )
        left_probes_right = (probes[left_probe_row] == probes[right_probe_row, :1]).any(
            axis=1
        )
        right_probes_left = (probes[right_probe_row] == probes[left_probe_row, :1]).any(
            axis=1
        )
        collided_earlier = (table_idx < table[left]) & (
            left_probes_right | right_probes_left
        )
        counted_in_other_bucket = (
            (table_idx == table[left])
            & left_probes_right
            & ~is_primary[right]
            & (node[right] < node[left])
        )
        pairs = pairs[~(collided_earlier | counted_in_other_bucket)]
    return pairs


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], families: HashFamilies, threshold: float
) -> Iterator[pa.RecordBatch]:
    """Verify candidate pairs and yield each linked node's partial link count and local component ``root``."""
    for batch, family in _group_by_dimension(
        rebatch_by_group(batches, _TILE_KEYS), families
    ):
        offsets = group_offsets(batch, _TILE_KEYS)
        for tile_slice in slice_by_size(np.diff(offsets) ** 2, _PAIRS_PER_BATCH):
            tiles = batch[offsets[tile_slice.start] : offsets[tile_slice.stop]]
            unit_vectors = _normalize_batch(tiles)
            pairs = _deduplicate_pairs(
                _find_similar_pairs(tiles, unit_vectors, threshold),
                tiles,
                unit_vectors,
                family,
            )
            nodes, node_idx = np.unique(tiles["node"].to_numpy(), return_inverse=True)
            n_links = np.bincount(
                node_idx[pairs].ravel(),
                tiles["copies"].to_numpy()[pairs[:, ::-1]].ravel(),
                len(nodes),
            )
            leaf_idx, root_idx = stars(*node_idx[pairs.T])
            roots = nodes.copy()
            roots[leaf_idx] = nodes[root_idx]
            result = pa.record_batch(
                {"node": nodes, "n_links": n_links.astype(np.int64), "root": roots}
            )
            yield result.filter(n_links > 0)


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = forall(
        vector, lambda value: coalesce(F.abs(value) < math.inf, lit(False))
    )
    return is_finite & exists(vector, lambda value: value != 0)


def find_embedding_duplicates(
    vectors: DataFrame,
    threshold: float = COSINE_THRESHOLD,
    recall: float = 0.995,
    n_probes: int = 4,
    tile_size: int = 512,
    seed: int = 42,
) -> DataFrame:
    """Link rows whose ``embedding`` cosine similarity is at least ``threshold`` and find the connected components.

    Returns ``vec_id``, ``n_links`` (number of other directly linked rows), ``component_id`` (minimum id in the
    component) and ``kept`` (whether the row has that id) for each row. Pairs below the threshold are never linked.
    A pair exactly at the threshold is found with a probability of about ``recall``, regardless of table size.

    Vectors that are null, empty, all zeros, or contain null or non-finite values are never linked, nor are vectors of
    different dimensions. A duplicate row counts as an additional copy and receives the same result.
    Counting links in a cluster of n vectors too dispersed for a clique takes O(n^2) work, distributed across tiles.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("threshold must be in (0, 1] and recall in (0, 1)")
    vector = col("embedding")
    # Use a 128-bit digest as the join key for identical vectors, so the final join does not need the embeddings.
    digest_cols = {
        f"digest_{i}": when(_is_finite_nonzero(vector), xxhash64(lit(i), vector))
        for i in (0, 1)
    }
    keyed_vectors = select_with_valid_id(vectors, "vec_id", "embedding").withColumns(
        digest_cols
    )
    unique_vectors = keyed_vectors.dropna().groupBy(
        *digest_cols, vector.alias("vector")
    )
    unique_vectors = unique_vectors.agg(
        F.min("vec_id").alias("node"), count("*").alias("copies")
    )
    nodes = materialize(unique_vectors.withColumn("length", F.size("vector")))

    # Safe to collect: at most 32 rows, one per power of two.
    width_stats = (
        nodes.groupBy(length(F.bin(col("length") - 1)))
        .agg(F.max("length"), count("*"))
        .collect()
    )
    n_nodes = sum(row[2] for row in width_stats)
    widths = {padded_width(row[1]) for row in width_stats}
    families = {
        width: tune_hash_family(width, n_nodes, threshold, recall, n_probes, seed)
        for width in widths
    }

    hash_input = ensure_min_partitions(
        nodes.select("node", "length", "vector")
    ).sortWithinPartitions("length")
    centroids = _find_dense_bucket_centroids(hash_input, families, crowd=tile_size // 8)
    entries = hash_input.mapInArrow(
        partial(_hash, families=families, centres=centroids, threshold=threshold),
        "node bigint, clique int, length int, table int, bucket bigint, resident boolean",
    )
    entries = materialize(entries)
    tiles = _tiles(entries, tile_size).join(
        nodes.select("node", "copies", "vector"), "node"
    )
    tiles = tiles.repartition(get_shuffle_partitions(vectors.sparkSession), *_TILE_KEYS)
    verified = tiles.sortWithinPartitions(*_TILE_KEYS, desc("host")).mapInArrow(
        partial(_verify_candidates, families=families, threshold=threshold),
        "node bigint, n_links bigint, root bigint",
    )
    verified = materialize(verified.union(_build_clique_edges(entries, nodes)))

    components = connected_components(
        verified.select(col("node").alias("left"), col("root").alias("right"))
    )
    link_counts = verified.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    node_results = nodes.join(link_counts, "node", "left").join(
        components, "node", "left"
    )
    node_results = node_results.select(
        *digest_cols,
        (zero_if_null("n_links") + col("copies") - 1).alias("n_links"),
        coalesce("component_id", "node").alias("component_id"),
    )
    component_id = coalesce("component_id", "vec_id")
    return join_lookup(
        keyed_vectors.drop("embedding"), materialize(node_results), list(digest_cols)
    ).select(
        "vec_id",
        zero_if_null("n_links").alias("n_links"),
        component_id.alias("component_id"),
        (component_id == col("vec_id")).alias("kept"),
    )
