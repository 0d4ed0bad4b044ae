"""Connected components of a graph with 64-bit node ids."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from mergecast.operators.joins import join_lookup
from mergecast.sources.storage import materialize

Edges = tuple[np.ndarray, np.ndarray]

_EDGES_PER_TASK = 2_000_000
_LINKS_HELD = 250_000


def stars(left: np.ndarray, right: np.ndarray) -> Edges:
    """Reduce edges to a star forest, with one edge from each non-root node to its component's minimum id."""
    ids, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    left, right = np.split(endpoints, 2)
    parent = np.arange(len(ids))
    while len(left):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        roots_differ = parent[left] != parent[right]
        left = parent[left[roots_differ]]
        right = parent[right[roots_differ]]
    is_leaf = ids[parent] != ids
    return ids[is_leaf], ids[parent[is_leaf]]


def contract_edges(blocks: Iterable[Edges]) -> Iterator[Edges]:
    """Contract a task's edges in bounded memory, emitting dense components as stars instead of all pairs."""
    buffered = empty = (np.empty(0, np.int64), np.empty(0, np.int64))
    for left, right in blocks:
        if len(left):
            buffered = stars(
                np.concatenate([buffered[0], left]),
                np.concatenate([buffered[1], right]),
            )
        if len(buffered[0]) > _LINKS_HELD:
            yield buffered
            buffered = empty
    yield buffered


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Compute ``(node, component_id)`` from ``(left, right)`` edges, labelling each component with its minimum id.

    The minimum node itself is omitted from the result. Each iteration hooks every node to its smallest neighbor
    as its parent, shortcuts parent edges by pointer jumping, and rewires all other edges to their endpoints' parents
    (based on Liu and Tarjan, "Simple concurrent labeling algorithms for connected components", 2019). Long paths
    shrink geometrically and the edge count never grows. A large component is never collected in one place.
    """
    directed_edges = input_edges.select(
        greatest("left", "right").alias("node"), least("left", "right").alias("target")
    )
    edges = materialize(directed_edges.filter("node > target").distinct())
    n_partitions = max(
        input_edges.sparkSession.sparkContext.defaultParallelism,
        edges.count() // _EDGES_PER_TASK,
    )
    while True:
        edges = edges.select("node", "target").coalesce(n_partitions)
        parents = materialize(
            edges.groupBy("node")
            .agg(F.min("target").alias("hook"))
            .coalesce(n_partitions)
        )
        with_parents = join_lookup(
            join_lookup(edges, parents, ["node"]),
            parents.toDF("target", "beyond"),
            ["target"],
        )
        is_parent_edge = col("target") == col("hook")
        src = when(is_parent_edge, col("node")).otherwise(col("hook"))
        dst = coalesce("beyond", "target")
        rewired = with_parents.select(
            greatest(src, dst).alias("node"),
            least(src, dst).alias("target"),
            (~is_parent_edge | col("beyond").isNotNull()).alias("moved"),
        ).filter("node > target")
        edges = materialize(
            rewired.groupBy("node", "target")
            .agg(F.max("moved").alias("moved"))
            .coalesce(n_partitions)
        )
        if edges.filter("moved").isEmpty():
            return edges.select("node", col("target").alias("component_id"))
