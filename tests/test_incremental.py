"""Test that an incrementally updated feature table matches a full rebuild."""

import random
import re
from functools import partial

import pytest
from pyspark.sql.functions import lit

from mergecast.operators.history import compute_history_upserts
from mergecast.plans.features import Features
from mergecast.plans.incremental import apply_delivery, feature_table
from mergecast.sources.tables import InputError, Tables
from tests.exports import make_edge_case_tables
from tests.support import (
    capture_all_plans,
    make_arrow_table,
    assert_same_table,
    collect_column_by_key,
    write_export,
)

MERGED_AT = "2025-07-01T00:00:00Z"


@pytest.fixture
def deliver(spark, odd_export, tmp_path):
    commit_files_df = Tables(spark, odd_export)["pr_commit_details"]

    def apply(delivery_number, rows):
        prs_df = spark.createDataFrame(make_arrow_table("pull_request", rows))
        return apply_delivery(
            prs_df, commit_files_df, delivery_number, tmp_path / "table"
        )

    return apply


def test_late_merged_and_moved_pull_requests_match_full_rebuild(
    spark, deliver, tmp_path, like_a_cluster
):
    rng = random.Random(4)
    tables = make_edge_case_tables()
    initial_rows = tables["pull_request"][:60]
    late_rows = tables["pull_request"][60:]
    updated_rows = [
        (row[0], rng.choice([10, 11, None]), *row[2:5], MERGED_AT, *row[6:])
        for row in rng.sample(initial_rows, 15)
    ]
    latest_by_id = {}
    for delivery_number, rows in enumerate([initial_rows, late_rows, updated_rows], 1):
        stored_df = deliver(delivery_number, rows)
        latest_by_id.update({row[0]: (delivery_number, row) for row in rows})

    export = write_export(
        tmp_path / "now",
        **{**tables, "pull_request": [row for _, row in latest_by_id.values()]},
    )
    features_df = stored_df.drop("last_delivery")
    assert_same_table(
        features_df, Features.read(spark, export).select(*features_df.columns)
    )
    assert collect_column_by_key(stored_df, "id", "last_delivery") == {
        pr_id: delivery_number for pr_id, (delivery_number, _) in latest_by_id.items()
    }


def test_only_affected_rows_are_written_and_replays_are_idempotent(
    spark, deliver, tmp_path
):
    unmerged = [
        (n, n // 10, 1, "a", f"2025-01-{n + 1:02d}T00:00:00Z") for n in range(20)
    ]
    deliver(1, unmerged)
    for delivery_number, rows in (
        (2, [(*unmerged[2], MERGED_AT)]),
        (2, [(*unmerged[2], MERGED_AT)]),
        (1, unmerged),
    ):
        assert (
            collect_column_by_key(deliver(delivery_number, rows), "id", "is_merged")[2]
            == 1
        )
    assert feature_table(spark, tmp_path / "table").version() == 2
    assert {
        row.id
        for row in spark.read.parquet(str(tmp_path / "table" / "0000000002")).collect()
    } == {2, 3, 4, 5}


def test_single_row_upsert_reads_two_buckets_and_limits_unchanged_history(
    spark, deliver, tmp_path
):
    stored_df = deliver(
        1,
        [
            (n, n // 20, 1, "a", f"2025-01-{n % 20 + 1:02d}T00:00:00Z")
            for n in range(400)
        ],
    )
    incoming_df = (
        stored_df.filter("id = 18")
        .drop("prev_is_merged")
        .withColumn("is_merged", lit(1))
        .checkpoint()
    )
    compute_upserts = partial(
        compute_history_upserts,
        feature_table(spark, tmp_path / "table"),
        incoming_df,
        ["prev_is_merged"],
    )
    plans = capture_all_plans(compute_upserts)
    assert "row_number(), 3, Partial" in plans
    assert (
        len(re.findall(r"Location: .*bucket=\d+\]", plans))
        == plans.count("Location:")
        == 2
    )
    pushed_filters = " ".join(re.findall("PushedFilters: .*", plans))
    assert "(id,18)" in pushed_filters and "(repo_id,0)" in pushed_filters
    assert collect_column_by_key(compute_upserts(), "id", "prev_is_merged") == {
        18: 0,
        19: 1,
    }


def test_delivery_with_duplicate_ids_is_rejected(deliver):
    with pytest.raises(InputError, match="repeated ids"):
        deliver(1, [(1, 10), (1, 11)])
