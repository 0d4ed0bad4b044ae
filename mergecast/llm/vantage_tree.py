"""Vantage-point trees over 64-bit fingerprints under the Hamming distance (Yianilos, 1993).

Over all 64 bits, nearly every point lies close to the median distance from a vantage point, so a search would
visit both children at over a third of the nodes. The Hamming distance, however, is the sum of the distances within
disjoint bit *segments*, and the triangle inequality holds in each. Each node therefore splits on a single segment,
and a search accumulates per-segment lower bounds as it crosses split boundaries, pruning on their sum.

These *bounds* are unary-encoded in one 64-bit word: each segment has as many low bits set as are known to differ.
Bitwise OR then gives the tighter of two bounds, and the popcount gives the lower bound on the total distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

from mergecast.llm.batches import lengths_to_offsets, concat_ranges, slice_by_size

# Bit mask of each segment. An odd bit width lets the median split uniformly distributed points exactly in half.
_SEGMENT_MASKS = np.array(
    [
        (1 << stop) - (1 << start)
        for start, stop in pairwise((0, 9, 16, 25, 32, 41, 48, 57, 64))
    ],
    "u8",
)
_N_DISTANCES = int(np.bitwise_count(_SEGMENT_MASKS).max()) + 1
# A split counts as balanced if the child sizes differ by at most this fraction of the node's points.
_BALANCE_TOLERANCE = 0.15
_LEAF_SIZE = 8
_QUERIES_PER_BATCH = 1024
_COMPARISONS_PER_BATCH = 1 << 20


def min_tree_depth(n_leaves: int) -> int:
    """Return the minimum depth of a binary tree with at least ``n_leaves`` leaves."""
    return (max(n_leaves, 1) - 1).bit_length()


def _find_median_radii(
    distances: np.ndarray, group_ids: np.ndarray, n_groups: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each group's most balanced split radius and its imbalance as a fraction of the group size."""
    counts = np.bincount(
        group_ids * _N_DISTANCES + distances, minlength=n_groups * _N_DISTANCES
    )
    cum_counts = counts.reshape(n_groups, _N_DISTANCES).cumsum(axis=1)
    imbalance = np.abs(2 * cum_counts - cum_counts[:, -1:]) / np.maximum(
        cum_counts[:, -1:], 1
    )
    return imbalance.argmin(axis=1), imbalance.min(axis=1)


class VantageTree:
    """A complete binary tree that splits ``points`` at the median distance from each node's vantage point.

    Node 1 is the root. Node n routes points within its radius to node 2n and the rest to node 2n + 1. Levels cycle
    through the segments, starting at ``level_offset`` if the points are a leaf of another tree. A node skips
    segments that give an unbalanced split, as happens with near-duplicates.
    """

    def __init__(self, points: np.ndarray, depth: int, level_offset: int = 0):
        self.depth = depth
        self._vantage, self._part = np.zeros((2, 1 << depth), np.uint64)
        self._radius = np.zeros(1 << depth, np.int16)
        rng = np.random.default_rng(0)
        node = np.ones(len(points), np.int64)
        for level in range(depth):
            width = 1 << level
            order = rng.permutation(len(points))
            self._vantage[node[order]] = points[order]
            diff_bits, node_offset, masks = (
                points ^ self._vantage[node],
                node - width,
                np.roll(_SEGMENT_MASKS, -level_offset - level),
            )
            radii, imbalances = zip(
                *(
                    _find_median_radii(
                        np.bitwise_count(diff_bits & mask), node_offset, width
                    )
                    for mask in masks
                )
            )
            best = np.maximum(imbalances, _BALANCE_TOLERANCE).argmin(axis=0)
            self._part[width : 2 * width], self._radius[width : 2 * width] = masks[
                best
            ], best.choose(radii)
            node = 2 * node + (self._beyond_radius(points, node) > 0)

    def _beyond_radius(self, points: np.ndarray, node: np.ndarray) -> np.ndarray:
        return (
            np.bitwise_count((points ^ self._vantage[node]) & self._part[node])
            - self._radius[node]
        )

    def home(self, points: np.ndarray) -> np.ndarray:
        """Return the zero-based leaf index of each point."""
        node = np.ones(len(points), np.int64)
        for _ in range(self.depth):
            node = 2 * node + (self._beyond_radius(points, node) > 0)
        return node - (1 << self.depth)

    def leaves_near(
        self,
        points: np.ndarray,
        max_distance: int,
        last: np.ndarray,
        bounds: np.ndarray | None = None,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return (point index, leaf index, bounds) arrays for each point's candidate leaves, up to its ``last`` leaf.

        By the triangle inequality, a point's distance to a split boundary is a lower bound on its distance, within
        the node's segment, to any point on the other side. A branch is pruned once the segment bounds sum to more
        than ``max_distance``. ``bounds`` holds any lower bounds already known between each point and the whole tree.
        """
        point_idx = np.arange(len(points))
        node = np.ones(len(points), np.int64)
        bounds = np.zeros_like(points) if bounds is None else bounds
        last_node = last + (1 << self.depth)
        for levels_below in reversed(range(self.depth)):
            signed_margin = self._beyond_radius(points[point_idx], node)
            mask = self._part[node]
            margin = np.maximum(signed_margin, 1 - signed_margin).astype(np.uint64)
            far_bounds = bounds | mask & ~(mask << margin)
            near_child = 2 * node + (signed_margin > 0)
            max_node = last_node[point_idx] >> levels_below
            visit_near = np.flatnonzero(near_child <= max_node)
            visit_far = np.flatnonzero(
                (np.bitwise_count(far_bounds) <= max_distance)
                & (near_child ^ 1 <= max_node)
            )
            point_idx = np.concatenate([point_idx[visit_near], point_idx[visit_far]])
            node = np.concatenate([near_child[visit_near], near_child[visit_far] ^ 1])
            bounds = np.concatenate([bounds[visit_near], far_bounds[visit_far]])
        return point_idx, node - (1 << self.depth), bounds


class NeighbourSearch:
    """Exact radius search over the fingerprints of one shard, in batches of bounded size."""

    def __init__(self, points: np.ndarray, max_distance: int, level_offset: int = 0):
        self._points = points
        self._reach = max_distance
        self._tree = VantageTree(
            points, min_tree_depth(len(points) // _LEAF_SIZE), level_offset
        )
        self._home = self._tree.home(points)
        self._by_leaf = np.argsort(self._home, kind="stable")
        self._points_by_leaf = points[self._by_leaf]
        self._sizes = np.bincount(self._home, minlength=1 << self._tree.depth)
        self._starts = lengths_to_offsets(self._sizes)

    def own_pairs(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the indexes of all point pairs within the maximum distance, emitting each pair once."""
        for query_idx, point_idx in self._matches(
            self._points, self._home, np.zeros_like(self._points)
        ):
            is_canonical = (self._home[point_idx] < self._home[query_idx]) | (
                point_idx < query_idx
            )
            yield query_idx[is_canonical], point_idx[is_canonical]

    def neighbours(
        self, queries: np.ndarray, bounds: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (query, point) indexes within the maximum distance, given each query's ``bounds`` to the shard."""
        return self._matches(
            queries, np.full(len(queries), len(self._sizes) - 1), bounds
        )

    def _matches(
        self, queries: np.ndarray, last: np.ndarray, bounds: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for start in range(0, len(queries), _QUERIES_PER_BATCH):
            batch = slice(start, start + _QUERIES_PER_BATCH)
            query_offsets, leaves, _ = self._tree.leaves_near(
                queries[batch], self._reach, last[batch], bounds[batch]
            )
            for chunk in slice_by_size(self._sizes[leaves], _COMPARISONS_PER_BATCH):
                sizes = self._sizes[leaves[chunk]]
                query_idx = np.repeat(start + query_offsets[chunk], sizes)
                positions = concat_ranges(self._starts[leaves[chunk]], sizes)
                matches = np.flatnonzero(
                    np.bitwise_count(
                        queries[query_idx] ^ self._points_by_leaf[positions]
                    )
                    <= self._reach
                )
                yield query_idx[matches], self._by_leaf[positions[matches]]
