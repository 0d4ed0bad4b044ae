"""Train many gradient-boosted tree models in shared passes over one partitioned table.

The study needs dozens of models that differ only in their rows, columns and settings. Fitting them separately
takes one Spark job per level of every tree, about 100,000 jobs in total. Here a single job adds a level to
many models: tasks compute gradient histograms over their rows, and splits are chosen from the aggregated
histograms, whose size is independent of the row count. Only the smaller child of each split is computed;
its sibling is derived by histogram subtraction. If the data fits in one shard, there is nothing to merge, so
each task runs all passes for its models locally. Both paths produce identical models.

A model with few bin combinations skips these passes: one job counts each tree's subsample by combination,
and the same trees are fitted from those counts.

Each model uses only its own training rows, including when computing its candidate split thresholds.

The passes run on an RDD of NumPy blocks, because planning a DataFrame query costs several times more
than a pass over a small table.
"""

from __future__ import annotations

import gc
import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import add

import numpy as np
import pyarrow as pa
from pyspark import RDD, Broadcast, StorageLevel, cloudpickle
from pyspark.serializers import BatchedSerializer, CPickleSerializer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    count_if,
    expr,
    floor,
    lit,
    posexplode,
    size,
    when,
)

from mergecast.concurrency import map_concurrently
from mergecast.functions.numbers import round_for_ranking
from mergecast.operators.arrays import as_matrix
from mergecast.operators.histograms import (
    MAX_BLOCK_ROWS,
    NO_SPLIT,
    FIXED_POINT_SCALE,
    PackedBins,
    PackedColumns,
    add_trees,
    find_best_splits,
    bundle_columns,
    get_node_codes,
    pack_row_statistics,
    weighted_histogram,
    derive_sibling_histograms,
)
from mergecast.operators.ordering import with_running_totals
from mergecast.operators.pull_requests import LABEL
from mergecast.operators.sampling import seeded_row_hash
from mergecast.operators.trees import LEAF, Ensemble
from mergecast.settings import BoostingSettings
from mergecast.workers import skip_socket_delays, per_worker

SHARD_ROWS_SETTING = "spark.mergecast.boosting.minShardRows"

# Below this many rows per task, the cost of merging histograms outweighs the gain from parallelism.
_DEFAULT_MIN_SHARD_ROWS = 25_000
_MAX_SHARD_ROWS = 2_000_000
# Prefer model groups of this size over additional shards, as long as shards stay below this row count.
_TARGET_GROUP_SIZE = 8
_MAX_GROUP_SHARD_ROWS = 200_000
# Maximum concurrent jobs. Full model groups run as separate jobs so they do not block each other.
_MAX_JOBS = 6
# Maximum number of histograms merged per model in one reduce step.
_FAN_IN = 32
# Above this many cells (24 bytes each), a pass's histograms are merged by a shuffle before being collected.
_MAX_COLLECTED_CELLS = 1_000_000
_MAX_BLOCK_BYTES = 32 << 20
# Maximum bytes of bins a task buffers per model before flushing them to the histogram.
_MAX_WAITING_BYTES = 4 << 20
# Limits for fitting a model from counts: minimum rows per possible combination, maximum counts across all trees.
_MIN_ROWS_PER_COMBINATION = 64
_MAX_COMBINATION_COUNTS = 2_000_000
# Completed trees are reapplied on every pass until a periodic update adds them to the cached log-odds.
_PASSES_PER_SETTLING = 20
_PASSES_PER_CHECKPOINT = 10 * _PASSES_PER_SETTLING

# A chunk of the table: maps each training condition to the bins, labels and sampling hashes of its matching rows.
Block = dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]
# Maps each model to the log-odds of its training rows in one block and the subsample bitmasks of its next trees.
LogOdds = dict[int, tuple[np.ndarray, list[np.ndarray]]]


@dataclass(frozen=True)
class FitSpec:
    """Training specification for one model: feature indexes, boosting settings and a SQL row filter."""

    columns: tuple[int, ...]
    settings: BoostingSettings
    where: str = "true"


def fit_ensembles(
    rows: DataFrame,
    features: Column,
    fits: Sequence[FitSpec],
    seed: int = 42,
    max_bins: int = 64,
) -> list[Ensemble]:
    """Fit log-loss boosted trees to the label, returning one ensemble per ``FitSpec``.

    ``rows`` should be materialized and needs a unique ``id``, which determines the row subsamples.
    ``features`` is an array of finite doubles. Each ensemble indexes its inputs by position in ``FitSpec.columns``.
    """
    conditions = list(dict.fromkeys(spec.where for spec in fits))
    train_filters = [coalesce(expr(condition), lit(False)) for condition in conditions]
    train_df = rows.select(
        features.alias("features"),
        F.array(*train_filters).alias("trains"),
        (F.col(LABEL) == 1).alias("merged"),
        seeded_row_hash(seed, "subsample").alias("draw"),
    )
    label_count_exprs = (
        F.array(
            *(
                count_if(F.col("trains")[i] & label_filter)
                for label_filter in (F.col("merged"), ~F.col("merged"))
            )
        )
        for i in range(len(conditions))
    )
    n_rows, n_columns, *label_counts = train_df.agg(
        count("*"), F.max(size("features")), *label_count_exprs
    ).first()
    if not n_rows or not fits:
        return [
            Ensemble.from_splits([0.0] * spec.settings.n_trees, []) for spec in fits
        ]

    edges = _compute_bin_edges(
        train_df, list(map(sum, label_counts)), n_columns, max_bins
    )
    growers = {}
    for model, spec in enumerate(fits):
        condition = conditions.index(spec.where)
        growers[model] = _EnsembleBuilder(
            spec,
            edges[condition],
            condition,
            _prior_log_odds(*label_counts[condition]),
            seed,
        )

    n_shards, n_groups = _plan_task_layout(rows.sparkSession, n_rows, len(growers))
    if n_shards == 1:
        model_groups = _group_models(growers, n_groups)
        blocks = _blocks(train_df, edges, model_groups, n_shards)
        growers = blocks.mapPartitionsWithIndex(
            partial(_grow_in_task, growers, model_groups)
        ).collectAsMap()
    else:
        low_cardinality = {
            model: grower
            for model, grower in growers.items()
            if grower.is_narrow(n_rows)
        }
        model_groups = _group_models(
            {
                model: grower
                for model, grower in growers.items()
                if model not in low_cardinality
            },
            n_groups,
        )
        if low_cardinality:
            blocks = _blocks(
                train_df, edges, _group_models(low_cardinality, 1), n_shards * n_groups
            )
            counts_rdd = blocks.flatMap(
                partial(_count_combinations, low_cardinality)
            ).reduceByKey(add, len(low_cardinality), list(low_cardinality).index)
            growers |= counts_rdd.map(
                partial(_fit_from_counts, low_cardinality)
            ).collectAsMap()
        run_task = _cache_on_workers(rows.sparkSession, _run_task)

        def train_groups(job_groups: Sequence[dict]) -> None:
            job_growers = {
                model: growers[model] for group in job_groups for model in group
            }
            _grow_across_shards(
                job_growers,
                job_groups,
                _blocks(train_df, edges, job_groups, n_shards),
                n_shards,
                run_task,
            )

        n_jobs = min(
            len(model_groups), math.ceil(len(growers) / _TARGET_GROUP_SIZE), _MAX_JOBS
        )
        map_concurrently(
            rows.sparkSession,
            train_groups,
            [model_groups[job::n_jobs] for job in range(n_jobs)],
        )
    return [growers[model].ensemble() for model in range(len(fits))]


def _compute_bin_edges(
    table: DataFrame, row_counts: Sequence[int], n_columns: int, max_bins: int
) -> list[list[np.ndarray]]:
    """Compute the edges of up to ``max_bins`` equal-frequency bins for each training condition and feature.

    Quantiles are exact, and each edge is the midpoint of the two adjacent values.
    """
    count_cols = [f"n_{condition}" for condition in range(len(row_counts))]
    counts_df = (
        table.select("trains", posexplode("features").alias("column", "value"))
        .groupBy("column", round_for_ranking(F.col("value")).alias("value"))
        .agg(
            *(
                count_if(F.col("trains")[condition]).alias(name)
                for condition, name in enumerate(count_cols)
            )
        )
    )
    cumulative_df = with_running_totals(
        counts_df,
        ["column"],
        ["value"],
        {f"up_to_{name}": F.col(name) for name in count_cols},
    )
    bin_exprs = (
        when(
            F.col(name) > 0,
            floor(
                (F.col(f"up_to_{name}") - F.col(name) / 2) / max(n_rows, 1) * max_bins
            ),
        )
        for name, n_rows in zip(count_cols, row_counts)
    )
    binned_df = cumulative_df.select(
        "column", "value", posexplode(F.array(*bin_exprs)).alias("condition", "bin")
    ).dropna()
    bin_ranges_df = binned_df.groupBy("condition", "column", "bin").agg(
        F.min("value"), F.max("value")
    )
    edges = [[np.empty(0)] * n_columns for _ in row_counts]
    for (condition, column), bin_ranges in groupby(
        sorted(bin_ranges_df.collect()), lambda row: row[:2]
    ):
        *_, bin_min, bin_max = np.array(list(bin_ranges)).T
        edges[condition][column] = (bin_max[:-1] + bin_min[1:]) / 2
    return edges


def _prior_log_odds(n_merged: int, n_unmerged: int) -> float:
    """Return the prior log-odds of the training rows, clamped to stay finite if a class is absent."""
    return math.log(max(n_merged, 1e-9) / max(n_unmerged, 1e-9))


class _EnsembleBuilder:
    """Tree grower for one model, storing its trees as heap-ordered arrays with one row per tree."""

    def __init__(
        self,
        spec: FitSpec,
        edges: Sequence[np.ndarray],
        condition: int,
        base_log_odds: float,
        seed: int,
    ):
        self.fit = spec
        self.edges = edges
        self.condition = condition
        self.base = base_log_odds
        settings = self.settings = spec.settings
        self.widths = [len(thresholds) + 1 for thresholds in edges]
        self.bundles = bundle_columns(spec.columns, self.widths)
        self.grid = (2, *(self.widths[column] for column in spec.columns))
        self.depth = settings.max_depth
        n_trees = settings.n_trees
        self.n_passes = n_trees * self.depth

        n_leaves = 1 << self.depth
        self.columns = np.zeros((n_trees, n_leaves - 1), np.int32)
        self.cuts = np.full((n_trees, n_leaves - 1), NO_SPLIT, np.uint8)
        self.leaf_sums = np.zeros((n_trees, 3, n_leaves))
        self.values = np.zeros((n_trees, n_leaves))
        # A tree samples a row if the row's hash times the tree's odd multiplier (mod 2**64) is at most highest_draw.
        self.multipliers = (
            np.random.default_rng(seed % 2**64).integers(
                2**64, size=n_trees, dtype=np.uint64
            )
            | 1
        )
        self.highest_draw = min(int(settings.subsample * 2**64), 2**64 - 1)
        # The parent level's histogram, and the offsets of the nodes whose histograms the next pass computes.
        self.parents = None
        self.counted = np.zeros(1, np.intp)

    def is_narrow(self, n_rows: int) -> bool:
        """Return whether there are few enough label and bin combinations to make fitting from counts worthwhile."""
        max_combinations = min(
            n_rows // _MIN_ROWS_PER_COMBINATION,
            _MAX_COMBINATION_COUNTS // self.settings.n_trees,
        )
        return math.prod(max(width, 2) for width in self.grid) <= max_combinations

    def finished_between(
        self, start_step: int, end_step: int
    ) -> tuple[int, tuple[np.ndarray, ...]]:
        """Return the model's condition and the trees completed in passes ``[start_step, end_step)``."""
        trees = slice(start_step // self.depth, end_step // self.depth)
        return self.condition, (
            self.columns[trees],
            self.cuts[trees],
            self.values[trees],
        )

    def settlement(
        self, last_update_step: int, step: int, next_update_step: int
    ) -> tuple:
        """Build a log-odds update: the newly completed trees and the sampling parameters until the next update."""
        multipliers = self.multipliers[
            step // self.depth : math.ceil(next_update_step / self.depth)
        ].tolist()
        return (
            *self.finished_between(last_update_step, step),
            multipliers,
            self.highest_draw,
        )

    def request(self, last_update_step: int, step: int) -> dict:
        """Build the request that tasks use to compute this model's histogram in one pass."""
        settings, (tree, level) = self.settings, divmod(step, self.depth)
        node_codes = np.zeros(1 << level, np.min_scalar_type(len(self.counted)))
        node_codes[self.counted] = np.arange(len(self.counted)) + 1
        return {
            "columns": self.fit.columns,
            "widths": self.widths,
            "n_nodes": len(self.counted),
            "unsettled": self.finished_between(last_update_step, step),
            "growing": (self.columns[tree], self.cuts[tree], node_codes),
        }

    def split(self, step: int, histogram: np.ndarray) -> None:
        """Add a level to the current tree using the histogram requested for this pass."""
        settings = self.settings
        if self.parents is not None:
            histogram = derive_sibling_histograms(self.parents, self.counted, histogram)
        split_params = (
            settings.criterion == "newton",
            settings.l2,
            settings.min_leaf_rows,
            settings.min_leaf_weight,
        )
        columns, split_bins, child_sums = find_best_splits(
            histogram, self.bundles, *split_params
        )
        self.record(step, columns, split_bins, child_sums)
        if (step + 1) % self.depth:
            child_counts = child_sums[2].reshape(-1, 2)
            self.parents, self.counted = histogram, 2 * np.arange(
                len(child_counts)
            ) + child_counts.argmin(axis=1)
        else:
            self.parents, self.counted = None, np.zeros(1, np.intp)

    def record(
        self,
        step: int,
        columns: np.ndarray,
        split_bins: np.ndarray,
        child_sums: np.ndarray,
    ) -> None:
        """Store the splits from one pass, and compute the leaf values if the tree is complete."""
        tree, level = divmod(step, self.depth)
        nodes = slice((1 << level) - 1, (2 << level) - 1)
        self.columns[tree, nodes], self.cuts[tree, nodes] = columns, split_bins
        if level == self.depth - 1:
            self.leaf_sums[tree] = child_sums / [
                [FIXED_POINT_SCALE],
                [FIXED_POINT_SCALE],
                [1],
            ]
            residual, hessian, _ = self.leaf_sums[tree]
            newton_step = residual / np.maximum(
                hessian + self.settings.l2, 1 / FIXED_POINT_SCALE
            )
            self.values[tree] = self.settings.learning_rate * newton_step

    def ensemble(self) -> Ensemble:
        """Build the final ensemble, pruning unsplit internal nodes and unreachable nodes."""
        n_trees, n_internal = self.cuts.shape
        is_split = self.cuts != NO_SPLIT

        def concat_nodes(
            internal: np.ndarray | float, leaves: np.ndarray | float
        ) -> np.ndarray:
            parts = np.broadcast_to(internal, (n_trees, n_internal)), np.broadcast_to(
                leaves, (n_trees, n_internal + 1)
            )
            return np.concatenate(parts, axis=1)

        residual = concat_nodes(0.0, self.leaf_sums[:, 0])
        cover = concat_nodes(0.0, self.leaf_sums[:, 2])
        keep_mask = concat_nodes(
            is_split, (self.leaf_sums[:, 2] > 0) | (np.arange(n_internal + 1) == 0)
        )
        node_ids = np.cumsum(keep_mask).reshape(keep_mask.shape) - 1
        for node in reversed(range(n_internal)):
            for sums in (residual, cover):
                sums[:, node] = sums[:, 2 * node + 1] + sums[:, 2 * node + 2]
            node_ids[:, node] = np.where(
                is_split[:, node], node_ids[:, node], node_ids[:, 2 * node + 1]
            )

        scores = np.square(residual) / np.maximum(cover, 1)
        thresholds = np.array(
            [np.pad(edges, (0, NO_SPLIT + 1 - len(edges))) for edges in self.edges]
        )
        feature_idx = np.zeros(len(self.edges), np.int32)
        feature_idx[list(self.fit.columns)] = np.arange(len(self.fit.columns))
        nodes = {
            "feature": concat_nodes(feature_idx[self.columns], LEAF),
            "threshold": concat_nodes(thresholds[self.columns, self.cuts], 0.0),
            "left": concat_nodes(node_ids[:, 1::2], node_ids[:, n_internal:]),
            "right": concat_nodes(node_ids[:, 2::2], node_ids[:, n_internal:]),
            "value": concat_nodes(0.0, self.values),
            "cover": cover,
            "gain": concat_nodes(
                np.maximum(
                    scores[:, 1::2] + scores[:, 2::2] - scores[:, :n_internal], 0
                ),
                0.0,
            ),
        }
        return Ensemble.from_columns(
            self.base, node_ids[:, 0], {name: v[keep_mask] for name, v in nodes.items()}
        )


def _plan_task_layout(
    spark: SparkSession, n_rows: int, n_models: int
) -> tuple[int, int]:
    """Return the number of row shards and model groups; each (shard, group) pair is one task.

    Each extra shard adds one histogram per model to every pass, so spare cores go to model groups instead,
    and runs with many models use fewer shards. A large table uses a single group.
    """
    n_cores = spark.sparkContext.defaultParallelism
    min_rows = int(spark.conf.get(SHARD_ROWS_SETTING, str(_DEFAULT_MIN_SHARD_ROWS)))
    max_useful_shards = math.ceil(n_rows / min_rows)
    target_shards = max(
        n_cores // max(n_models // _TARGET_GROUP_SIZE, 1),
        math.ceil(n_rows / _MAX_GROUP_SHARD_ROWS),
        2,
    )
    n_shards = max(
        min(max_useful_shards, target_shards, n_cores),
        math.ceil(n_rows / _MAX_SHARD_ROWS),
    )
    n_groups = max(n_cores // n_shards, 1)
    return (
        (n_shards, n_models)
        if n_models < n_groups
        else (max(n_shards, n_cores // n_groups), n_groups)
    )


def _group_models(
    growers: dict[int, _EnsembleBuilder], n_groups: int
) -> list[dict[int, tuple[int, float]]]:
    """Assign models to load-balanced groups. Each group maps its models to their condition and initial log-odds.

    Scanning a condition's rows has its own cost, which favors grouping models with the same training rows.
    """
    costs = {
        model: (len(grower.fit.columns) + 12) * grower.n_passes
        for model, grower in growers.items()
    }
    groups = [{} for _ in range(n_groups)]
    loads = [0] * n_groups
    for model in sorted(growers, key=costs.get, reverse=True):
        grower = growers[model]
        dataset_key, scan_cost = (grower.condition, grower.base), len(
            grower.edges
        ) * grower.n_passes
        candidate_loads = [
            load + costs[model] + scan_cost * (dataset_key not in group.values())
            for group, load in zip(groups, loads)
        ]
        best_idx = candidate_loads.index(min(candidate_loads))
        groups[best_idx][model], loads[best_idx] = (
            dataset_key,
            candidate_loads[best_idx],
        )
    return [group for group in groups if group]


def _coalesce_blocks(blocks: Iterable[Block]) -> Iterator[Block]:
    """Concatenate consecutive blocks up to the size limits, since each block adds fixed overhead to every pass."""

    def concat_blocks(parts: Sequence[Block]) -> Block:
        return {
            condition: tuple(map(np.hstack, zip(*(part[condition] for part in parts))))
            for condition in parts[0]
        }

    buffer, n_rows, n_bytes = [], 0, 0
    for block in blocks:
        block_rows = max((len(labels) for _, labels, _ in block.values()), default=0)
        block_bytes = sum(array.nbytes for arrays in block.values() for array in arrays)
        if buffer and (
            n_rows + block_rows > MAX_BLOCK_ROWS
            or n_bytes + block_bytes > _MAX_BLOCK_BYTES
        ):
            yield concat_blocks(buffer)
            buffer, n_rows, n_bytes = [], 0, 0
        buffer.append(block)
        n_rows = n_rows + block_rows
        n_bytes = n_bytes + block_bytes
    if buffer:
        yield concat_blocks(buffer)


def _blocks(
    table: DataFrame,
    edges: Sequence[Sequence[np.ndarray]],
    teams: Sequence[dict],
    n_shards: int,
) -> RDD:
    """Build an RDD of blocks, one partition per shard and model group. Only conditions used in ``teams`` are binned."""
    conditions = sorted(
        {condition for group in teams for condition, _ in group.values()}
    )

    def bin_and_serialize(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), MAX_BLOCK_ROWS):
                chunk = batch.slice(start, MAX_BLOCK_ROWS)
                parts = []
                train_masks = as_matrix(chunk["trains"]).T
                for condition in conditions:
                    features, _, *other_cols = chunk.filter(
                        train_masks[condition]
                    ).columns
                    bins = np.array(
                        list(
                            map(
                                np.searchsorted, edges[condition], as_matrix(features).T
                            )
                        ),
                        np.uint8,
                    )
                    parts.append(
                        [
                            bins.tobytes(),
                            *(
                                col.to_numpy(zero_copy_only=False).tobytes()
                                for col in other_cols
                            ),
                        ]
                    )
                yield pa.record_batch({"parts": [parts]})

    def deserialize(
        bins: bytes, labels: bytes, row_hashes: bytes
    ) -> tuple[np.ndarray, ...]:
        bins = np.frombuffer(bins, np.uint8).reshape(len(edges[0]), len(labels))
        return (
            bins,
            np.frombuffer(labels, np.bool_),
            np.frombuffer(row_hashes, np.uint64),
        )

    def replicate_to_groups(shard: int, serialized_rows: Iterable) -> Iterator[tuple]:
        for row in serialized_rows:
            parts = dict(zip(conditions, row.parts))
            for group_idx, group in enumerate(teams):
                block = {
                    condition: deserialize(*parts[condition])
                    for condition, _ in group.values()
                }
                yield shard * len(teams) + group_idx, block

    serialized_df = table.repartition(n_shards, "draw").mapInArrow(
        bin_and_serialize, "parts array<array<binary>>"
    )
    keyed_rdd = serialized_df.rdd.mapPartitionsWithIndex(replicate_to_groups)
    if len(teams) > 1:
        keyed_rdd = keyed_rdd.partitionBy(n_shards * len(teams), int)
    return keyed_rdd.values().mapPartitions(_coalesce_blocks)


def _used_columns(
    growers: Iterable[_EnsembleBuilder],
) -> dict[int, tuple[list[int], list[int]]]:
    """Return the columns used by each condition's models, split into non-binary (over two bins) and binary."""
    used: dict[int, tuple[set[int], set[int]]] = {}
    for grower in growers:
        non_binary_cols, binary_cols = used.setdefault(grower.condition, (set(), set()))
        for column in grower.fit.columns:
            (non_binary_cols if grower.widths[column] > 2 else binary_cols).add(column)
    return {
        condition: (sorted(non_binary_cols), sorted(binary_cols))
        for condition, (non_binary_cols, binary_cols) in used.items()
    }


def _compact_block(
    used: dict[int, tuple[list[int], list[int]]], block: Block
) -> dict[int, tuple]:
    """Compact a block for caching by dropping unused columns and bit-packing binary ones."""
    compact = {}
    for condition, (bins, labels, row_hashes) in block.items():
        non_binary_cols, binary_cols = used[condition]
        layout = {column: (i, 0) for i, column in enumerate(non_binary_cols)}
        layout |= {
            column: (len(non_binary_cols) + i // 8, 1 << i % 8)
            for i, column in enumerate(binary_cols)
        }
        packed_data = np.vstack(
            [
                bins[non_binary_cols],
                np.packbits(bins[binary_cols], axis=0, bitorder="little"),
            ]
        )
        compact[condition] = (packed_data, layout), labels, row_hashes
    return compact


def _expanded(compact: dict[int, tuple]) -> Block:
    block = {}
    for condition, ((packed_data, layout), labels, row_hashes) in compact.items():
        packed = PackedBins(packed_data, layout)
        bins = np.empty(packed.shape, np.uint8)
        for column in layout:
            bins[column] = packed[column]
        block[condition] = bins, labels, row_hashes
    return block


def _init_log_odds(
    teams: Sequence[dict], partition: int, blocks: Iterable[Block]
) -> Iterator[LogOdds]:
    group = teams[partition % len(teams)]
    for block in blocks:
        yield {
            model: (np.full(len(block[condition][1]), base_log_odds), [])
            for model, (condition, base_log_odds) in group.items()
        }


def _drop_sampling_values(compact: dict[int, tuple]) -> dict[int, tuple]:
    """Drop the sampling hashes, leaving only the data sent to Python workers on every pass."""
    return {
        condition: (packed, labels)
        for condition, (packed, labels, _) in compact.items()
    }


def _update_log_odds(
    settlements: dict[int, tuple], block: Block, log_odds: LogOdds
) -> LogOdds:
    """Add completed trees to the log-odds, compute the next subsamples and drop fully trained models."""
    updated = {}
    for model in settlements.keys() & log_odds.keys():
        condition, trees, multipliers, sample_threshold = settlements[model]
        bins, _, row_hashes = block[condition]
        subsamples = [
            np.packbits(row_hashes * multiplier <= sample_threshold)
            for multiplier in multipliers
        ]
        updated[model] = add_trees(log_odds[model][0], bins, trees), subsamples
    return updated


class _HistogramBuilder:
    """Accumulates one model's histogram over the subsampled rows in the requested nodes.

    Below the root these rows are a small fraction of each block, so they are buffered into full batches first.
    """

    def __init__(self, request: dict, compact: dict):
        self.request, (self.condition, self.unsettled) = request, request["unsettled"]
        (packed_data, self.places), labels = compact[self.condition]
        self.columns = PackedColumns(self.places, request["columns"], request["widths"])
        self.capacity = min(MAX_BLOCK_ROWS, _MAX_WAITING_BYTES // len(packed_data))
        self.lines = np.empty((len(packed_data), self.capacity), np.uint8)
        self.others = [
            np.empty(self.capacity, dtype)
            for dtype in (labels.dtype, request["growing"][2].dtype, float)
        ]
        self.n_waiting, self.sums = 0, None

    def add(
        self, compact: dict, log_odds: np.ndarray, subsamples: Sequence[np.ndarray]
    ) -> None:
        """Add one block to the histogram, either directly or through the buffer."""
        packed, labels = compact[self.condition]
        bins = PackedBins(*packed)
        node_codes = np.unpackbits(
            subsamples[len(self.unsettled[0])], count=len(labels)
        )
        node_codes = node_codes * get_node_codes(bins, *self.request["growing"])
        n_rows = np.count_nonzero(node_codes)
        # Filtering rows costs about a third as much as aggregating them.
        if 3 * n_rows >= 2 * len(node_codes) or n_rows > self.capacity:
            self._count(bins, labels, node_codes, log_odds)
            return
        if self.n_waiting + n_rows > self.capacity:
            self._count_waiting()
        row_idx = np.flatnonzero(node_codes != 0)
        buffer_slice = slice(self.n_waiting, self.n_waiting + n_rows)
        self.columns.pick(bins, row_idx, self.lines[:, buffer_slice])
        for values, buffer in zip((labels, node_codes, log_odds), self.others):
            values.take(row_idx, out=buffer[buffer_slice], mode="wrap")
        self.n_waiting = buffer_slice.stop

    def histogram(self) -> np.ndarray:
        """Flush any buffered rows and return the per-column histogram over all blocks."""
        if self.n_waiting or self.sums is None:
            self._count_waiting()
        return self.columns.by_column(self.sums)

    def _count_waiting(self) -> None:
        n_rows, self.n_waiting = self.n_waiting, 0
        self._count(
            PackedBins(self.lines[:, :n_rows], self.places),
            *(values[:n_rows] for values in self.others),
        )

    def _count(
        self,
        bins: PackedBins,
        labels: np.ndarray,
        node_codes: np.ndarray,
        log_odds: np.ndarray,
    ) -> None:
        statistics = pack_row_statistics(
            add_trees(log_odds, bins, self.unsettled), labels
        )
        sums = self.columns.count(bins, node_codes, statistics, self.request["n_nodes"])
        self.sums = sums if self.sums is None else self.sums + sums


def _run_pass(
    requests: dict[int, dict], cached: Iterable[tuple[dict, LogOdds]]
) -> Iterable[tuple[int, np.ndarray]]:
    """Compute each model's histogram over one partition for its next tree level."""
    # Allocating and freeing one large, untouched array makes the C allocator retain smaller allocations
    # for reuse, which avoids page faults on the temporary arrays below.
    np.empty(30 << 20, np.uint8)
    builders = {}
    for compact, log_odds in cached:
        for model in requests.keys() & log_odds.keys():
            if model not in builders:
                builders[model] = _HistogramBuilder(requests[model], compact)
            builders[model].add(compact, *log_odds[model])
    return [(model, builder.histogram()) for model, builder in builders.items()]


def _run_task(
    settles: bool, orders: Broadcast | dict, cached: Iterable[tuple[dict, LogOdds]]
) -> Iterable:
    """Run a log-odds update if ``settles`` is true, otherwise a histogram pass.

    Both share one function because a worker caches only the code of its most recent task.
    """
    if settles:
        return (
            _update_log_odds(orders.value, _expanded(compact), log_odds)
            for compact, log_odds in cached
        )
    return _run_pass(orders, cached)


def _merge_by_model(histograms: RDD, n_shards: int, n_models: int) -> RDD:
    """Sum each model's histograms across shards, using a tree reduction when there are many shards."""

    def add_group_key(
        n_groups: int, partition: int, entries: Iterable[tuple]
    ) -> Iterator[tuple]:
        return (
            ((model, partition % n_groups), histogram) for model, histogram in entries
        )

    while n_shards > 1:
        n_shards = math.ceil(n_shards / _FAN_IN)
        keyed_rdd = histograms.mapPartitionsWithIndex(partial(add_group_key, n_shards))
        n_tasks = min(n_models * n_shards, keyed_rdd.context.defaultParallelism)
        merged_rdd = keyed_rdd.reduceByKey(
            add, n_tasks, partial(_partition_index, n_shards)
        )
        histograms = merged_rdd.map(lambda entry: (entry[0][0], entry[1]))
    return histograms


def _partition_index(n_groups: int, key: tuple[int, int]) -> int:
    model, group = key
    return model * n_groups + group


def _cache_on_workers(spark: SparkSession, function: Callable) -> Callable:
    """Wrap ``function`` so its code is sent once and stays loaded on the workers across thousands of short jobs."""

    def call_without_socket_delays(*args):
        skip_socket_delays()
        return function(*args)

    def load_function(serialized: bytes) -> Callable:
        # A Python worker runs garbage collection after every task, and scanning its imported modules takes longer
        # than a short pass. Freeze the live objects to exclude them from later collections.
        gc.collect()
        gc.freeze()
        return pickle.loads(serialized)

    get_function = per_worker(
        spark, load_function, cloudpickle.dumps(call_without_socket_delays)
    )
    return lambda *args: get_function()(*args)


def _aggregate_histograms(
    histograms: RDD, requests: dict[int, dict], n_shards: int
) -> dict[int, np.ndarray]:
    """Sum each model's histograms across shards in one Spark job, shuffling only if they are numerous or large."""
    n_cells = sum(
        request["n_nodes"] * request["widths"][column]
        for request in requests.values()
        for column in request["columns"]
    )
    if n_shards > _FAN_IN or n_shards * n_cells > _MAX_COLLECTED_CELLS:
        merged_rdd = _merge_by_model(histograms, n_shards, len(requests))
        totals = merged_rdd.collectAsMap()
        merged_rdd.cleanShuffleDependencies()
        return totals
    totals = {}
    for model, histogram in histograms.collect():
        totals[model] = totals[model] + histogram if model in totals else histogram
    return totals


def _count_combinations(
    growers: dict[int, _EnsembleBuilder], block: Block
) -> Iterator[tuple[int, np.ndarray]]:
    """Count the subsampled rows per combination of label and bins, for each model and tree."""
    for model, grower in growers.items():
        bins, labels, row_hashes = block[grower.condition]
        combinations = np.ravel_multi_index(
            (labels, *bins[list(grower.fit.columns)]), grower.grid
        )
        subsamples = (
            row_hashes * multiplier <= grower.highest_draw
            for multiplier in grower.multipliers
        )
        yield model, np.array(
            [
                np.bincount(combinations, mask, math.prod(grower.grid))
                for mask in subsamples
            ],
            np.int64,
        )


def _fit_from_counts(
    growers: dict[int, _EnsembleBuilder], entry: tuple[int, np.ndarray]
) -> tuple[int, _EnsembleBuilder]:
    """Fit a model on one row per combination of label and bins, weighted by its row count."""
    model, counts_by_tree = entry
    grower = growers[model]
    labels, *feature_bins = np.indices(grower.grid, np.uint8).reshape(
        len(grower.grid), -1
    )
    bins = np.zeros((len(grower.widths), len(labels)), np.uint8)
    log_odds = np.full(len(labels), grower.base)
    bins[list(grower.fit.columns)] = feature_bins
    for step in range(grower.n_passes):
        request = grower.request(step, step)
        counts = counts_by_tree[step // grower.depth]
        node_codes = get_node_codes(bins, *request["growing"])
        statistics = pack_row_statistics(log_odds, labels)
        grower.split(
            step,
            weighted_histogram(
                bins, grower.bundles, node_codes, statistics, request["n_nodes"], counts
            ),
        )
        log_odds = add_trees(log_odds, bins, grower.finished_between(step, step + 1)[1])
    return model, grower


def _grow_in_task(
    growers: dict[int, _EnsembleBuilder],
    teams: Sequence[dict],
    team: int,
    blocks: Iterable[Block],
) -> Iterator[tuple[int, _EnsembleBuilder]]:
    """Run all passes for one model group in a single task, when the data fits in one shard."""
    blocks = list(blocks)
    used = _used_columns(map(growers.get, teams[team]))
    pass_blocks = [
        _drop_sampling_values(_compact_block(used, block)) for block in blocks
    ]
    initial_log_odds = list(_init_log_odds(teams, team, blocks))
    for model in teams[team]:
        grower = growers[model]
        log_odds = initial_log_odds
        last_update_step = 0
        for step in range(grower.n_passes):
            if step % grower.depth == 0:
                updates = {
                    model: grower.settlement(
                        last_update_step, step, step + grower.depth
                    )
                }
                log_odds = list(
                    map(partial(_update_log_odds, updates), blocks, log_odds)
                )
                last_update_step = step
            [(_, histogram)] = _run_pass(
                {model: grower.request(last_update_step, step)},
                zip(pass_blocks, log_odds),
            )
            grower.split(step, histogram)
        yield model, grower


def _cache_rdd(rdd: RDD, checkpointed: bool) -> RDD:
    """Lazily cache an RDD with a serializer batch size of 1, so two such RDDs can be zipped without reserializing."""
    rdd = rdd._reserialize(BatchedSerializer(CPickleSerializer(), 1)).persist(
        StorageLevel.MEMORY_AND_DISK_DESER
    )
    if checkpointed:
        rdd.checkpoint()
    return rdd


def _grow_across_shards(
    growers: dict[int, _EnsembleBuilder],
    teams: Sequence[dict],
    blocks: RDD,
    n_shards: int,
    run_task: Callable,
) -> None:
    """Run all passes as Spark jobs. Lost partitions are recomputed from the last checkpoint in shared storage."""
    blocks = _cache_rdd(
        blocks.map(partial(_compact_block, _used_columns(growers.values()))),
        checkpointed=True,
    )
    blocks.count()
    pass_blocks = _cache_rdd(blocks.map(_drop_sampling_values), checkpointed=False)
    log_odds = _cache_rdd(
        pass_blocks.mapPartitionsWithIndex(partial(_init_log_odds, teams)),
        checkpointed=False,
    )
    last_update_step, broadcasts, stale_rdds = 0, [], []
    try:
        for step in range(max(grower.n_passes for grower in growers.values())):
            active = {
                model: grower
                for model, grower in growers.items()
                if step < grower.n_passes
            }
            if step % _PASSES_PER_SETTLING == 0:
                steps = last_update_step, step, step + _PASSES_PER_SETTLING
                updates = {
                    model: grower.settlement(*steps) for model, grower in active.items()
                }
                broadcasts.append(blocks.context.broadcast(updates))
                updated_log_odds = blocks.zip(log_odds).mapPartitions(
                    partial(run_task, True, broadcasts[-1])
                )
                # The update is evaluated lazily by the next pass, so keep the previous log-odds cached until it has run.
                stale_rdds.append(log_odds)
                log_odds = _cache_rdd(
                    updated_log_odds, step > 0 and step % _PASSES_PER_CHECKPOINT == 0
                )
                pass_input, last_update_step = pass_blocks.zip(log_odds), step

            requests = {
                model: grower.request(last_update_step, step)
                for model, grower in active.items()
            }
            histograms = pass_input.mapPartitions(partial(run_task, False, requests))
            for model, histogram in _aggregate_histograms(
                histograms, requests, n_shards
            ).items():
                growers[model].split(step, histogram)
            while stale_rdds:
                stale_rdds.pop().unpersist()
    finally:
        for rdd in (blocks, pass_blocks, log_odds, *stale_rdds):
            rdd.unpersist()
        for broadcast in broadcasts:
            broadcast.destroy()
