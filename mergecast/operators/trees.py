"""Array-backed tree ensembles and the functions that score rows with them."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from mergecast.operators.arrays import as_matrix, as_vectors, sum_over_batches

LEAF = -1

# Split conditions repeat across trees, so their results are cached up to this size while a batch is scored.
_MAX_CACHED_BYTES = 32 << 20

_NODE_TYPES = {
    "feature": np.int32,
    "threshold": np.float64,
    "left": np.int32,
    "right": np.int32,
    "value": np.float64,
    "cover": np.float64,
    "gain": np.float64,
}


class Split(NamedTuple):
    """A manually defined split on ``feature <= threshold``. Each branch is another split or a leaf's log-odds."""

    feature: str
    threshold: float
    yes: Split | float
    no: Split | float


@dataclass(frozen=True, eq=False)
class Ensemble:
    """A tree ensemble that predicts the log-odds of a merge as ``base`` plus the sum of leaf values.

    All arrays except ``roots`` have one entry per node. A row goes ``left`` if its value at index ``feature``
    is at most ``threshold``. A leaf has feature ``LEAF`` and is its own child. ``cover`` counts the
    training rows that reached a node, and ``gain`` is the impurity decrease from its split.
    """

    base: float
    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    cover: np.ndarray
    gain: np.ndarray

    @classmethod
    def from_columns(
        cls, base: float, roots: Sequence[int], nodes: Mapping[str, Sequence]
    ) -> Ensemble:
        """Build an ensemble from one sequence per node attribute."""
        arrays = {
            name: np.asarray(nodes[name], dtype) for name, dtype in _NODE_TYPES.items()
        }
        return cls(float(base), np.asarray(roots, np.int32), **arrays)

    @classmethod
    def from_splits(
        cls, trees: Iterable[Split | float], feature_names: Sequence[str]
    ) -> Ensemble:
        """Build an ensemble from manually defined trees over the named features. Node covers are left at 0."""
        nodes = []

        def add_subtree(branch: Split | float) -> int:
            if isinstance(branch, Split):
                children = add_subtree(branch.yes), add_subtree(branch.no)
                nodes.append(
                    (
                        feature_names.index(branch.feature),
                        branch.threshold,
                        *children,
                        0,
                        0,
                        0,
                    )
                )
            else:
                nodes.append((LEAF, 0, len(nodes), len(nodes), branch, 0, 0))
            return len(nodes) - 1

        roots = [add_subtree(tree) for tree in trees]
        return cls.from_columns(0.0, roots, dict(zip(_NODE_TYPES, zip(*nodes))))

    def leaves(self, inputs: np.ndarray) -> Iterator[np.ndarray]:
        """Yield, for each tree, the leaf index of every row in a rows-by-features matrix."""
        columns = np.ascontiguousarray(inputs.T)
        nodes = list(
            zip(
                *(
                    array.tolist()
                    for array in (self.feature, self.threshold, self.left, self.right)
                )
            )
        )
        dtype = np.min_scalar_type(-len(nodes))

        @lru_cache(_MAX_CACHED_BYTES // (dtype.itemsize * len(inputs) + 1))
        def evaluate_split(feature: int, threshold: float) -> np.ndarray:
            return (columns[feature] > threshold).astype(dtype)

        # Evaluating splits on whole columns and combining them bottom-up is faster than per-row traversal.
        def find_leaves(node: int) -> np.ndarray | int:
            feature, threshold, left, right = nodes[node]
            if feature == LEAF or not len(inputs):
                return node
            left_leaf_ids = find_leaves(left)
            right_mask = evaluate_split(feature, threshold)
            offset = find_leaves(right) - left_leaf_ids
            if isinstance(offset, int) and offset == 1:
                return right_mask + left_leaf_ids
            leaf_ids = right_mask * offset
            leaf_ids += left_leaf_ids
            return leaf_ids

        for root in self.roots.tolist():
            yield np.full(len(inputs), find_leaves(root), np.intp)
        evaluate_split.cache_clear()

    def staged_log_odds(self, inputs: np.ndarray, stages: Sequence[int]) -> np.ndarray:
        """Return each row's log-odds from the first ``n`` trees, for each ``n`` in ``stages``."""
        total = np.full(len(inputs), self.base)
        result = np.full((len(inputs), len(stages)), self.base)
        for n_trees, leaf_ids in enumerate(self.leaves(inputs), 1):
            total += self.value.take(leaf_ids, mode="wrap")
            if n_trees in stages:
                result[:, stages.index(n_trees)] = total
        return result

    def log_odds(self, inputs: np.ndarray) -> np.ndarray:
        """Return each row's log-odds from the full ensemble."""
        return self.staged_log_odds(inputs, [len(self.roots)])[:, 0]


def log_odds(model: Ensemble, features: Column) -> Column:
    """Return the model's log-odds for a feature array column."""

    @arrow_udf("double")
    def score(vectors: pa.Array) -> pa.Array:
        return pa.array(model.log_odds(as_matrix(vectors)))

    return score(features)


def staged_log_odds(model: Ensemble, features: Column, stages: Sequence[int]) -> Column:
    """Return an array with the log-odds from the model's first ``n`` trees, for each ``n`` in ``stages``."""

    @arrow_udf("array<double>")
    def score(vectors: pa.Array) -> pa.Array:
        return as_vectors(model.staged_log_odds(as_matrix(vectors), stages))

    return score(features)


def held_out_log_odds(
    models: Mapping[int, Ensemble], fold: Column, features: Column
) -> Column:
    """Return each row's log-odds from the model for its fold or period, or null if there is no such model."""

    @arrow_udf("double")
    def score(folds: pa.Array, vectors: pa.Array) -> pa.Array:
        inputs = as_matrix(vectors)
        fold_ids = folds.to_numpy(zero_copy_only=False)
        scores = np.full(len(fold_ids), np.nan)
        for fold_id in models.keys() & set(np.unique(fold_ids).tolist()):
            scores[fold_ids == fold_id] = models[fold_id].log_odds(
                inputs[fold_ids == fold_id]
            )
        return pa.array(scores, mask=np.isnan(scores))

    return score(fold, features)


def compute_node_covers(model: Ensemble, df: DataFrame, features: Column) -> Ensemble:
    """Return a copy of the model with each node's cover set to the number of rows in ``df`` that reach it."""

    def count_rows_per_leaf(batch: pa.RecordBatch) -> np.ndarray:
        counts = np.zeros(model.feature.shape)
        for leaf_ids in model.leaves(as_matrix(batch["features"])):
            np.add.at(counts, leaf_ids, 1.0)
        return counts

    cover = sum_over_batches(
        df.select(features.alias("features")), count_rows_per_leaf, model.feature.shape
    )

    def accumulate_cover(node: int) -> float:
        if model.feature[node] != LEAF:
            cover[node] = accumulate_cover(model.left[node]) + accumulate_cover(
                model.right[node]
            )
        return cover[node]

    for root in model.roots:
        accumulate_cover(root)
    return replace(model, cover=cover)


def node_table(spark: SparkSession, model: Ensemble) -> DataFrame:
    """Return one row per model node, with its index in ``node``."""
    arrays = {name: getattr(model, name) for name in _NODE_TYPES}
    return spark.createDataFrame(
        pa.table({"node": np.arange(len(model.feature), dtype=np.int32), **arrays})
    )


def impurity_importance(model: Ensemble, n_features: int) -> list[float]:
    """Return each feature's percentage of the total impurity decrease, or all zeros if there are no splits."""
    is_split = model.feature != LEAF
    gains = np.bincount(model.feature[is_split], model.gain[is_split], n_features)
    return (100 * gains / (gains.sum() or 1)).tolist()
