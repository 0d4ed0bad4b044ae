"""Grouped ROC-AUC: exact, approximate and with bootstrap confidence intervals.

The AUC is the fraction of (merged, unmerged) pull request pairs in which the merged one scores higher,
with ties counting as half. It is null for groups missing either label.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_distinct,
    explode,
    expr,
    inline,
    lit,
    percentile,
    percentile_approx,
    sequence,
    shiftrightunsigned,
    stddev_pop,
    struct,
    try_divide,
    when,
    xxhash64,
)

from mergecast.functions.numbers import zero_if_null
from mergecast.operators.encoding import count_outcomes
from mergecast.operators.ordering import RANGE_PARTITION_ID, with_range_partition_id
from mergecast.operators.pull_requests import LABEL
from mergecast.session import get_shuffle_partitions
from mergecast.sources.storage import materialize, ensure_min_partitions

# CDF of Poisson(1), truncated where it approaches 1 at double precision.
_POISSON_CDF = tuple(accumulate(math.exp(-1) / math.factorial(k) for k in range(17)))


def unpivot(
    df: DataFrame, id_cols: Sequence[str], name: str, values: Mapping[object, Column]
) -> DataFrame:
    """Unpivot to one row per input row and ``values`` entry, with the key in ``name`` and the value in ``value``."""
    entries = [
        struct(lit(key).alias(name), value.alias("value"))
        for key, value in values.items()
    ]
    return df.select(*id_cols, inline(array(*entries)))


def _partial_auc_per_score(
    counts: DataFrame, score_col: str, by: Sequence[str]
) -> DataFrame:
    """Compute a partial aggregate per group and score. Its pairs are all ties, so each adds half to ``wins``."""
    n_merged = F.sum("n_merged")
    n_unmerged = F.sum("n_prs") - F.sum("n_merged")
    return counts.groupBy(*by, score_col).agg(
        n_merged.alias("n_merged"),
        n_unmerged.alias("n_unmerged"),
        lit(1).alias("n_distinct"),
        (n_merged / 2 * n_unmerged).alias("wins"),
    )


def _merge_auc_partials(
    partials: DataFrame, by: Sequence[str], order_col: str
) -> DataFrame:
    """Merge each group's partial aggregates. Their score ranges must be disjoint and ascend with ``order_col``."""
    preceding_window = (
        Window.partitionBy(*by)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    n_unmerged_below = zero_if_null(F.sum("n_unmerged").over(preceding_window)).cast(
        "double"
    )
    partials = partials.withColumn(
        "wins", col("wins") + col("n_merged") * n_unmerged_below
    )
    sum_exprs = (
        F.sum(name).alias(name)
        for name in ("n_merged", "n_unmerged", "n_distinct", "wins")
    )
    return partials.groupBy(*by).agg(*sum_exprs)


def _with_auc(totals: DataFrame) -> DataFrame:
    n_pairs = col("n_merged").cast("double") * col("n_unmerged")
    return totals.withColumn("auc", try_divide("wins", n_pairs)).drop("wins")


def exact_auc(df: DataFrame, score_col: str, by: Sequence[str] = ()) -> DataFrame:
    """Compute each group's exact ``auc``, ``n_merged``, ``n_unmerged`` and distinct score count ``n_distinct``.

    Rows are aggregated per score and ranked within range partitions, and the partial results are then merged,
    so no task sorts a whole group. Rows with a null score are excluded.
    """
    counts = df.select(
        *by, score_col, lit(1).alias("n_prs"), col(LABEL).alias("n_merged")
    )
    # Drop nulls after range partitioning. Spark would push an earlier filter down and compute the score twice.
    partials = with_range_partition_id(
        _partial_auc_per_score(counts, score_col, by), [*by, score_col]
    ).filter(col(score_col).isNotNull())
    partials = partials.repartitionById(
        max(get_shuffle_partitions(df.sparkSession), 2), RANGE_PARTITION_ID
    )
    partition_totals = _merge_auc_partials(
        partials, [RANGE_PARTITION_ID, *by], score_col
    )
    return _with_auc(_merge_auc_partials(partition_totals, by, RANGE_PARTITION_ID))


def auc_from_counts(counts: DataFrame, score_col: str, by: Sequence[str]) -> DataFrame:
    """Compute ``exact_auc`` from ``n_prs`` and ``n_merged`` counts, for groups with few distinct scores."""
    return _with_auc(
        _merge_auc_partials(
            _partial_auc_per_score(counts, score_col, by), by, score_col
        )
    )


def approx_auc(
    df: DataFrame, score_col: str, by: Sequence[str], n_quantiles: int = 1000
) -> DataFrame:
    """Compute exact label counts and an ``auc`` within 1.5 / ``n_quantiles`` in one pass, shuffling only sketches.

    Each label's scores are summarised by evenly spaced quantiles. The rank error per label is at most
    0.75 / ``n_quantiles`` regardless of outliers or ties, and in the worst case the two errors add up.
    """
    ranks = expr(
        f"array({', '.join(f'{(i + 0.5) / n_quantiles}D' for i in range(n_quantiles))})"
    )
    sketches = df.groupBy(*by, LABEL).agg(
        F.count(score_col).alias("n_prs"),
        percentile_approx(score_col, ranks, 4 * n_quantiles).alias("quantiles"),
    )
    # Weight each quantile by its label's full count, then rescale the counts at the end.
    n_merged = (col("n_prs") * col(LABEL)).alias("n_merged")
    counts = sketches.select(
        *by, "n_prs", n_merged, explode("quantiles").alias(score_col)
    )
    label_counts = (
        expr(f"{name} div {n_quantiles}").alias(name)
        for name in ("n_merged", "n_unmerged")
    )
    return auc_from_counts(counts, score_col, by).select(*by, *label_counts, "auc")


def _poisson_draw(uniform: Column) -> Column:
    """Convert a Uniform(0, 1) value to a Poisson(1) count by inverse transform sampling."""
    draw = when(uniform < _POISSON_CDF[0], 0)
    for count, threshold in enumerate(_POISSON_CDF[1:], 1):
        draw = draw.when(uniform < threshold, count)
    return draw.otherwise(len(_POISSON_CDF))


def bootstrap_auc(
    df: DataFrame,
    score_col: str,
    by: Sequence[str],
    cluster_col: str,
    n_resamples: int = 1000,
    seed: int = 42,
    confidence_level: float = 0.95,
) -> DataFrame:
    """Compute each group's ``n_clusters``, exact ``auc`` and percentile interval (``ci_low``, ``ci_high``).

    Uses a cluster-level Poisson bootstrap. Each weight is derived from a hash of the cluster and resample ID,
    so all resamples come from one pass over the per-cluster counts. The cost grows with the number of
    distinct scores, so this is intended for low-cardinality scores such as short rolling rates.
    """
    counts = materialize(count_outcomes(df, *by, cluster_col, score_col))
    cluster_counts = counts.groupBy(*by).agg(
        count_distinct(cluster_col).alias("n_clusters")
    )
    observed_auc = auc_from_counts(counts, score_col, by).select(*by, "auc")

    uniform = shiftrightunsigned(
        xxhash64(lit(seed), cluster_col, "resample"), 11
    ) / float(1 << 53)
    resampled_counts = (
        ensure_min_partitions(counts)
        .withColumn("resample", explode(sequence(lit(1), lit(n_resamples))))
        .withColumn("uniform", uniform)
        .withColumn("draws", _poisson_draw(col("uniform")))
        .withColumns({name: col(name) * col("draws") for name in ("n_prs", "n_merged")})
    )
    intervals = (
        auc_from_counts(resampled_counts, score_col, [*by, "resample"])
        .groupBy(*by)
        .agg(
            percentile("auc", (1 - confidence_level) / 2).alias("ci_low"),
            percentile("auc", (1 + confidence_level) / 2).alias("ci_high"),
        )
    )
    return cluster_counts.join(observed_auc, list(by)).join(intervals, list(by))


def summarize_folds(fold_aucs: DataFrame, by: Sequence[str], n_folds: int) -> DataFrame:
    """Compute each group's unweighted ``auc_mean`` and population ``auc_std`` across folds.

    ``n_defined`` counts the folds with a non-null AUC. Both statistics are null unless every fold has one.
    """
    all_folds_defined = F.count("auc") == n_folds
    return fold_aucs.groupBy(*by).agg(
        F.count("auc").cast("int").alias("n_defined"),
        when(all_folds_defined, avg("auc")).alias("auc_mean"),
        when(all_folds_defined, stddev_pop("auc")).alias("auc_std"),
    )
