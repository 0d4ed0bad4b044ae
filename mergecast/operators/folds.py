"""Assign pull requests to zero-based cross-validation folds, independent of input order and partitioning."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import accumulate, islice

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    count,
    lit,
    min_by,
    pmod,
    when,
    xxhash64,
)

from mergecast.functions.numbers import to_indicator
from mergecast.operators.encoding import count_outcomes
from mergecast.operators.joins import join_lookup
from mergecast.operators.ordering import ascending, with_global_row_number
from mergecast.operators.pull_requests import LABEL
from mergecast.sources.storage import materialize, create_local_dataframe

_GROUPS_PER_BATCH = 100_000
# Folds whose cost is within this relative tolerance of the minimum are treated as tied.
_COST_TOLERANCE = 1e-5

_LARGE_GROUPS = 256
_BUNDLES = 256
_BALANCE_TOLERANCE = 0.001
# Caps items * random restarts: a few large groups are hard to balance, but cheap to retry.
_PACKING_SEARCH_BUDGET = 5000


def assign_stratified_folds(
    df: DataFrame, order_by: Sequence[str], n_folds: int = 5, name: str = "fold"
) -> DataFrame:
    """Split each label's rows, sorted by ``order_by``, into contiguous folds whose sizes differ by at most one.

    Remainder rows are allocated round-robin: the first row's label starts at fold 0 and the other label
    continues from there, so total fold sizes also differ by at most one.
    """
    numbered_df = with_global_row_number(df, [LABEL, *order_by], "_position")
    first_values = (min_by(column, "_position").alias(column) for column in order_by)
    label_stats = numbered_df.groupBy(LABEL).agg(
        count("*").alias("_size"), F.min("_position").alias("_start"), *first_values
    )

    fold, n_assigned = lit(0), 0
    for stats in label_stats.orderBy(*ascending(order_by)).take(2):
        base_size, remainder = divmod(stats["_size"], n_folds)
        fold_sizes = [
            base_size + ((fold_id - n_assigned) % n_folds < remainder)
            for fold_id in range(n_folds)
        ]
        rank = col("_position") - stats["_start"]
        label_fold = sum(
            to_indicator(rank >= end) for end in accumulate(fold_sizes[:-1])
        )
        fold = when(col(LABEL) == stats[LABEL], label_fold).otherwise(fold)
        n_assigned += stats["_size"]
    return numbered_df.withColumn(name, fold).drop("_position")


def _label_count_matrix(counts: Sequence) -> np.ndarray:
    """Convert ``count_outcomes`` rows to a matrix of (unmerged, merged) counts."""
    return np.array(
        [(row.n_prs - row.n_merged, row.n_merged) for row in counts], np.int64
    ).reshape(-1, 2)


def _assign_groups_greedily(
    group_counts: np.ndarray, label_totals: np.ndarray, loads: np.ndarray
) -> Iterator[int]:
    """Yield, for each group, the fold that minimizes label imbalance across folds. Updates ``loads`` in place."""
    fold_masks = np.eye(len(loads), dtype=np.int64)[:, :, None]
    for counts in group_counts:
        costs = (loads + fold_masks * counts).std(axis=1) @ (
            1 / np.maximum(label_totals, 1)
        )
        candidates = np.flatnonzero(costs <= costs.min() * (1 + _COST_TOLERANCE))
        fold = int(candidates[loads[candidates].sum(axis=1).argmin()])
        loads[fold] += counts
        yield fold


def assign_stratified_group_folds(
    df: DataFrame, group_col: str, n_folds: int = 5, name: str = "fold"
) -> DataFrame:
    """Assign each group to a single fold, stratified by label. Null keys form one group.

    Groups are assigned in descending order of class imbalance. This is sequential, so the sorted group counts
    are streamed to the driver in batches. ``assign_balanced_group_folds`` is faster when the number of groups
    grows with the data.
    """
    class_imbalance = F.abs(2 * col("n_merged") - col("n_prs"))
    sorted_counts = materialize(
        count_outcomes(df, group_col).orderBy(
            class_imbalance.desc(), asc_nulls_last(group_col)
        )
    )
    summary = sorted_counts.agg(
        count("*"), *(F.sum(column).alias(column) for column in ("n_prs", "n_merged"))
    ).first()
    if summary[0] < n_folds:
        raise ValueError(
            f"{n_folds} folds need as many groups, but {group_col} forms only {summary[0]}"
        )

    [label_totals], loads = _label_count_matrix([summary]), np.zeros(
        (n_folds, 2), np.int64
    )
    schema = f"{group_col} {df.schema[group_col].dataType.simpleString()}, {name} int"
    groups = sorted_counts.toLocalIterator()
    assignment_dfs = []
    null_fold = 0
    while batch := list(islice(groups, _GROUPS_PER_BATCH)):
        assignments = dict(
            zip(
                (row[group_col] for row in batch),
                _assign_groups_greedily(
                    _label_count_matrix(batch), label_totals, loads
                ),
            )
        )
        null_fold = assignments.pop(None, null_fold)
        assignment_dfs.append(
            materialize(
                create_local_dataframe(
                    df.sparkSession, assignments.items(), schema
                ).coalesce(1)
            )
        )
    joined_df = join_lookup(df, reduce(DataFrame.union, assignment_dfs), [group_col])
    return joined_df.fillna(null_fold, [name]).select(*df.columns, name)


def _assign_folds_greedily(
    shares: np.ndarray, order: np.ndarray, n_folds: int
) -> tuple[float, list[int]]:
    """Assign items to folds greedily, then refine with pairwise swaps. Return the imbalance and each item's fold."""
    loads = np.zeros((n_folds, 2))
    # Add a zero-weight dummy item to each fold so that a move can be treated as a swap.
    folds = np.append(np.zeros(len(shares), np.int64), np.arange(n_folds))
    for item in order:
        folds[item] = np.lexsort((loads.sum(axis=1), loads @ shares[item]))[0]
        loads[folds[item]] += shares[item]

    padded_shares = np.vstack([shares, np.zeros((n_folds, 2))])
    share_diffs = padded_shares[:, None] - padded_shares[None]
    while (imbalance := np.abs(loads - loads.mean(axis=0)).max()) > _BALANCE_TOLERANCE:
        cost_deltas = (
            share_diffs * (share_diffs - loads[folds][:, None] + loads[folds][None])
        ).sum(axis=2)
        if cost_deltas.min() > -(_BALANCE_TOLERANCE**2):
            break
        pair = list(np.unravel_index(cost_deltas.argmin(), cost_deltas.shape))
        loads[folds[pair]] += padded_shares[pair[::-1]] - padded_shares[pair]
        folds[pair] = folds[pair[::-1]]
        folds[len(shares) :] = np.arange(n_folds)
    return imbalance, folds[: len(shares)].tolist()


def _find_balanced_assignment(shares: np.ndarray, n_folds: int) -> list[int]:
    """Bin-pack items into folds by their share of each label, trying largest-first and then random restarts."""
    lower_bound = max(shares.max(initial=0) - 1 / n_folds, 0)
    sizes = shares.sum(axis=1)
    rng = np.random.default_rng(0)
    best = _assign_folds_greedily(shares, np.argsort(-sizes, kind="stable"), n_folds)
    for _ in range(_PACKING_SEARCH_BUDGET // max(len(shares), 1)):
        if best[0] <= lower_bound + 5 * _BALANCE_TOLERANCE:
            break
        best = min(
            best,
            _assign_folds_greedily(
                shares, np.argsort(-sizes * rng.random(len(sizes))), n_folds
            ),
        )
    return best[1]


def assign_balanced_group_folds(
    df: DataFrame, group_col: str, n_folds: int = 5, name: str = "fold"
) -> DataFrame:
    """Assign each group to a single fold while balancing labels. Scales to any number of groups.

    Each row with a null key is its own group. The 256 largest groups are assigned individually and the rest
    are hashed into 256 buckets, so at most 512 pairs of counts are collected regardless of cardinality.
    """
    is_null_group = col(group_col).isNull()
    keyed_df = df.withColumn(
        "_group", xxhash64(is_null_group, group_col, when(is_null_group, col("id")))
    )
    bucket = pmod("_group", lit(_BUNDLES)).alias("_bundle")
    counts = materialize(count_outcomes(keyed_df, "_group"))
    sum_exprs = [F.sum(column).alias(column) for column in ("n_prs", "n_merged")]

    label_totals = np.maximum(
        _label_count_matrix(counts.agg(*sum_exprs).fillna(0).collect())[0], 1
    )
    weight = (col("n_prs") - col("n_merged")) / int(label_totals[0]) + col(
        "n_merged"
    ) / int(label_totals[1])
    large_groups = counts.orderBy(weight.desc(), "_group").take(_LARGE_GROUPS)
    spark = df.sparkSession
    large_keys = create_local_dataframe(
        spark, [(row["_group"],) for row in large_groups], "_group bigint"
    )
    small_groups = counts.join(broadcast(large_keys), "_group", "left_anti")
    buckets = sorted(small_groups.groupBy(bucket).agg(*sum_exprs).collect())

    items = large_groups + buckets
    assignments = list(
        zip(
            (row[0] for row in items),
            _find_balanced_assignment(
                _label_count_matrix(items) / label_totals, n_folds
            ),
        )
    )
    group_folds = create_local_dataframe(
        spark, assignments[: len(large_groups)], "_group bigint, _group_fold int"
    )
    bucket_folds = create_local_dataframe(
        spark, assignments[len(large_groups) :], "_bundle bigint, _bundle_fold int"
    )
    return (
        keyed_df.select("*", bucket)
        .join(broadcast(group_folds), "_group", "left")
        .join(broadcast(bucket_folds), "_bundle", "left")
        .select(*df.columns, coalesce("_group_fold", "_bundle_fold").alias(name))
    )
