import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from mergecast.operators import folds, sampling
from mergecast.plans import features
from mergecast.sources.storage import create_local_dataframe
from tests.support import collect_column_by_key


def make_grouped_df(spark, group_counts, group_type="string"):
    """Build a DataFrame from a mapping of group to (unmerged, merged) row counts."""
    members = [
        (group, label)
        for group, counts in group_counts.items()
        for label in (0, 1)
        for _ in range(counts[label])
    ]
    rows = [(n, *member) for n, member in enumerate(members)]
    return create_local_dataframe(
        spark, rows, f"id bigint, grp {group_type}, is_merged int"
    )


def label_shares(folds_df):
    counts = Counter(folds_df.select("is_merged", "fold").collect())
    totals = {label: sum(counts[label, fold] for fold in range(5)) for label in (0, 1)}
    return [
        counts[label, fold] / totals[label] for label in (0, 1) for fold in range(5)
    ]


@pytest.mark.parametrize(
    ("labels", "expected"),
    [
        ([1, 0] * 6 + [1], [0, 0, 0, 1, 1, 2, 1, 2, 2, 3, 3, 4, 4]),
        ([0, 1, 1, 0], [0, 2, 3, 1]),
        ([1] * 7, [0, 0, 1, 1, 2, 3, 4]),
    ],
)
def test_stratified_folds_distribute_remainder_rows(spark, labels, expected):
    df = create_local_dataframe(spark, enumerate(labels), "id bigint, is_merged int")
    assert collect_column_by_key(
        folds.assign_stratified_folds(df, ["id"]), "id", "fold"
    ) == dict(enumerate(expected))


def test_group_folds_assign_imbalanced_groups_first(spark):
    df = make_grouped_df(
        spark, {"a": (2, 10), "b": (6, 2), "c": (1, 4), "d": (3, 1), "e": (2, 2)}
    )
    fold_by_group = collect_column_by_key(
        folds.assign_stratified_group_folds(df, "grp", 3), "grp", "fold"
    )
    assert fold_by_group == {"a": 0, "b": 1, "c": 2, "d": 2, "e": 0}


def test_group_folds_break_ties_by_name_with_null_last(spark):
    df = make_grouped_df(
        spark, dict.fromkeys([None, "é", "a", "Z", "🚀", "ｚ"], (0, 2))
    )
    fold_by_group = collect_column_by_key(
        folds.assign_stratified_group_folds(df, "grp"), "grp", "fold"
    )
    assert fold_by_group == {"Z": 0, "a": 1, "é": 2, "ｚ": 3, "🚀": 4, None: 0}


def test_group_folds_need_enough_groups(spark):
    with pytest.raises(ValueError, match="forms only 4"):
        folds.assign_stratified_group_folds(
            make_grouped_df(spark, dict.fromkeys(["a", "b", "c", None], (1, 1))), "grp"
        )


@pytest.mark.parametrize("seed", range(6))
def test_balanced_folds_find_even_assignment_when_one_exists(spark, seed):
    """Split each fifth of both classes into a few large, imbalanced groups, so an even assignment exists."""
    rng = random.Random(seed)

    def split_randomly(total, n):
        boundaries = [0, *sorted(rng.sample(range(1, total), n - 1)), total]
        return [high - low for low, high in zip(boundaries, boundaries[1:])]

    group_counts = [
        pair
        for n in rng.choices([2, 3, 4], k=5)
        for pair in zip(split_randomly(350, n), split_randomly(650, n))
    ]
    folds_df = folds.assign_balanced_group_folds(
        make_grouped_df(spark, dict(enumerate(group_counts)), "bigint"), "grp"
    )
    assert label_shares(folds_df) == pytest.approx([0.2] * 10, abs=0.02)


def test_balanced_folds_ignore_partitioning_and_split_null_groups(spark):
    df = make_grouped_df(
        spark, {None: (200, 200), **{n: (n % 3, n % 2) for n in range(900)}}, "bigint"
    )
    folds_df = folds.assign_balanced_group_folds(df, "grp")
    repartitioned_df = folds.assign_balanced_group_folds(
        df.repartition(5, F.hash("id")), "grp"
    )
    assert collect_column_by_key(folds_df, "id", "fold") == collect_column_by_key(
        repartitioned_df, "id", "fold"
    )
    assert folds_df.filter("grp IS NULL").select("fold").distinct().count() == 5


def test_balanced_folds_leave_no_fold_empty(spark):
    df = make_grouped_df(
        spark, {1: (0, 50), 2: (1, 0), 3: (1, 0), 4: (0, 1), None: (0, 1)}, "bigint"
    )
    assert sorted(
        collect_column_by_key(
            folds.assign_balanced_group_folds(df, "grp"), "grp", "fold"
        ).values()
    ) == [0, 1, 2, 3, 4]


def test_sample_is_exact_repeatable_and_seeded(spark):
    def sample_ids(df, seed):
        return {row.id for row in sampling.sample_exact(df, 500, seed).collect()}

    baseline_ids = sample_ids(spark.range(10_000), 42)
    assert len(baseline_ids) == 500
    assert baseline_ids == sample_ids(spark.range(10_000).repartition(3), 42)
    assert len(baseline_ids & sample_ids(spark.range(10_000), 43)) < 50
    assert len(sample_ids(spark.range(501), 42)) == 500
    assert sample_ids(spark.range(7), 42) == set(range(7))


def test_permutation_uses_every_value_once(spark):
    permutation = collect_column_by_key(
        sampling.with_permuted_column(spark.range(300), "id", "other", 42),
        "id",
        "other",
    )
    assert sorted(permutation) == sorted(permutation.values()) == list(range(300))
    assert sum(original == permuted for original, permuted in permutation.items()) < 10


def test_group_folds_scale_to_many_groups(spark):
    df = spark.range(200_005).select(
        "id", col("id").alias("grp"), lit(1).alias("is_merged")
    )
    assert (
        folds.assign_stratified_group_folds(df, "grp").filter("fold = id % 5").count()
        == 200_005
    )
