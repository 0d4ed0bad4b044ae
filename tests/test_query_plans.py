"""Test the physical plan properties that affect performance on a cluster."""

import re

import pytest
from mergecast.operators.feature_sets import SET_B
from mergecast.plans import evaluation, features, sentiment
from mergecast.plans.experiments import materialize_study_rows
from tests.support import capture_all_plans, get_physical_plan


@pytest.fixture
def plans_of(spark, small_export, like_a_cluster):
    return lambda job: capture_all_plans(lambda: job(spark, small_export))


def test_all_history_features_share_one_window_and_two_shuffles(spark, small_export):
    plan = get_physical_plan(
        features.Features.read(spark, small_export).select(*features.HISTORY_FEATURES)
    )
    assert len(re.findall(r"^\(\d+\) Window", plan, re.MULTILINE)) == 1
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == 2


def test_scans_use_column_pruning_and_predicate_pushdown(plans_of):
    plan = plans_of(features.activity_counts)
    read_schemas = set(re.findall(r"ReadSchema: struct<(.*)>", plan))
    assert read_schemas == {"id:bigint", "pr_id:bigint", "pr_id:bigint,event:string"}
    assert "EqualTo(event,review_requested)" in plan


def test_fold_assignment_adds_no_feature_shuffle(plans_of):
    def count_feature_shuffles(protocols):
        plans = plans_of(
            lambda *args: materialize_study_rows(
                features.Features.read(*args), SET_B.columns, protocols
            )
        )
        return len(re.findall(r"\) Exchange\nInput.*complexity_score", plans))

    assert count_feature_shuffles(["time", "agst"]) == count_feature_shuffles([]) == 2


def test_auc_uses_one_partition_per_slice(plans_of):
    assert re.search(
        r"shufflepartitionidpassthrough\(.*_slice", plans_of(evaluation.roc_auc)
    )
    assert "hashpartitioning(_slice" not in plans_of(evaluation.roc_auc)


def test_comment_bodies_are_filtered_by_missing_digest_before_shuffle(plans_of):
    plans = plans_of(sentiment.refresh_text_scores)
    assert "SortAggregate" not in plans
    for plan in plans.split("== Physical Plan =="):
        if "pr_comments" in plan and re.search(r"\) Exchange\nInput.*body#", plan):
            assert "bit_or" in plan


def test_hot_author_keys_are_sampled_without_repository_join(plans_of):
    sample_plans = [
        plan
        for plan in plans_of(features.repo_author_context).split("== Physical Plan ==")
        if "Sample" in plan
    ]
    assert len(sample_plans) == 2 and not any("Join" in plan for plan in sample_plans)
