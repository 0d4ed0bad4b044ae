"""Tests that compare features with hand-calculated values for eight synthetic pull requests."""

import math

import pytest
from pyspark.sql.functions import col, lit, when

from mergecast.plans.features import Features
from mergecast.plans.sentiment import sentiment_per_pr
from mergecast.settings import StudySettings
from mergecast.sources.tables import Tables
from tests.support import collect_column_by_key, write_export

INPUT_TABLES = {
    "pull_request": [
        (
            1,
            10,
            100,
            "A",
            "2025-01-03T09:00:00Z",
            "2025-01-03T12:00:00Z",
            "Fix bug",
            "ok 🚀",
        ),
        (2, 10, 100, "A", "2025-01-04T23:30:00Z", None, "  add\tcache ", None),
        (3, 10, 101, "B", "2025-01-04T23:30:00Z", "2025-01-05T01:00:00Z", None, ""),
        (
            4,
            10,
            999,
            "B",
            "2025-01-06T00:00:00Z",
            "2025-01-07T00:00:00Z",
            "Docs ✅",
            "x",
        ),
        (5, 10, 101, "A", "bad", "bad", "Tidy", "x"),
        (6, 20, 100, "A", "2025-01-05T10:00:00Z", "2025-01-05T11:00:00Z", "Init", "x"),
        (7, None, 100, None, "2025-01-01T08:00:00Z", "2025-01-02T00:00:00Z", "a", "x"),
        (8, None, 100, "B", "2025-01-02T08:00:00Z", None, "b", "x"),
    ],
    "pr_commit_details": [
        (1, 10, 2, 12, "a.py"),
        (1, 10, 2, 12, "b.py"),
        (1, 1, 0, 1, "a.py"),
        (2, None, None, None, None),
        (4, 3, 0, 3, "c.py"),
        (99, 5, 5, 10, "z.py"),
    ],
    "pr_commits": [(1,), (1,), (2,), (4,)],
    "pr_task_type": [(1, "fix"), (2, "feat"), (3, "fix"), (4, None), (6, "feat")],
    "repository": [(10, 99, None)],
    "user_account": [(100, 10, 4), (101, 3, None)],
    "related_issue": [(1,), (1,), (None,)],
    "pr_reviews": [
        (1, 1, "u1", "CHANGES_REQUESTED"),
        (2, 1, "u1", "APPROVED"),
        (3, 1, "u2", "APPROVED"),
        (4, 2, None, "COMMENTED"),
        (5, 3, "u1", "approved"),
    ],
    "pr_timeline": [
        (1, "review_requested"),
        (1, "review_requested"),
        (2, "labeled"),
        (7, "review_requested"),
    ],
    "pr_comments": [
        (1, 1, "good"),
        (2, 1, "good"),
        (3, 1, "bad"),
        (4, 2, " \t\n"),
        (5, 2, None),
        (6, 3, "meh"),
        (7, 99, "good"),
        (8, None, "bad"),
    ],
    "pr_review_comments_v2": [(1, 4, "bad")],
}

EXPECTED_FEATURES = {
    "is_merged": [1, 0, 1, 1, 0, 1, 1, 0],
    "total_changes": [25, 0, 0, 3, 0, 0, 0, 0],
    "num_files": [2, 0, 0, 1, 0, 0, 0, 0],
    "complexity_score": [3.579385, 0, 0, 0.960906, 0, 0, 0, 0],
    "delta_complexity": [0, -3.579385, 0, 0.960906, -0.960906, 0, 0, 0],
    "commit_count": [2, 1, 0, 1, 0, 0, 0, 0],
    "prev_is_merged": [0, 1, 0, 1, 1, 0, 0, 0],
    "roll_merge_rate": [0, 1, 0.5, 2 / 3, 2 / 3, 0, None, None],
    "task_type": [
        "fix",
        "feat",
        "fix",
        "unknown",
        "unknown",
        "feat",
        "unknown",
        "unknown",
    ],
    "repo_log_stars": [math.log(100)] * 5 + [0] * 3,
    "agent_global_rate": [0.5, 0.5, 2 / 3, 2 / 3, 0.5, 0.5, None, 2 / 3],
    "agent_task_rate": [1, 0.5, 1, 0.5, 0, 0.5, None, 0.5],
    "follower_ratio": [2, 2, 3, 0, 3, 2, 2, 2],
    "title_len": [7, 12, 0, 6, 4, 4, 1, 1],
    "title_words": [2, 2, 0, 2, 1, 1, 1, 1],
    "body_len": [4, 0, 0, 1, 1, 1, 1, 1],
    "has_body": [1, 0, 1, 1, 1, 1, 1, 1],
    "has_emoji": [1, 0, 0, 0, 0, 0, 0, 0],
    "linked_issue_count": [2, 0, 0, 0, 0, 0, 0, 0],
    "reviewer_count": [2, 0, 1, 0, 0, 0, 0, 0],
    "prev_reviewer_cnt": [0, 2, 0, 1, 0, 0, 0, 0],
    "event_review_requested": [0, 2, 0, 0, 0, 0, 0, 0],
    "day_of_week": [4, 5, 5, 0, None, 6, 2, 3],
    "hour_of_day": [9, 23, 23, 0, None, 10, 8, 8],
    "is_weekend": [0, 1, 1, 0, 0, 1, 0, 0],
    "approved_count": [2, 0, 0, 0, 0, 0, 0, 0],
    "was_revised": [1, 0, 0, 0, 0, 0, 0, 0],
    "pr_comment_count": [3, 2, 1, 0, 0, 0, 0, 0],
    "sent_rb": [0.25, 0, 0, -0.75, 0, 0, 0, 0],
    "prev_sentiment": [0, 0.25, 0, 0, -0.75, 0, 0, 0],
    "roll_sentiment": [0, 0.25, 0.125, 0.25 / 3, -0.25, 0, None, None],
}


class StubSentimentModel:
    """Stub model that assigns a polarity of 0.75 to "good", -0.75 to "bad" and 0 to any other text."""

    name = fingerprint = "fixed"

    def logits(self, texts_df):
        def build_logit_column(body):
            return when(col("body") == body, math.log(10)).otherwise(0.0)

        logit_columns = {
            "logit_negative": build_logit_column("bad"),
            "logit_neutral": lit(0.0),
            "logit_positive": build_logit_column("good"),
        }
        return texts_df.withColumns(logit_columns).drop("body")


@pytest.fixture(scope="module")
def export(tmp_path_factory):
    return write_export(tmp_path_factory.mktemp("example"), **INPUT_TABLES)


def test_features_match_expected_values(spark, export):
    tables = Tables(spark, export)
    features = Features(
        tables, sentiment=sentiment_per_pr(tables, StubSentimentModel())
    )
    actual = (
        features.select("id", *EXPECTED_FEATURES).toArrow().sort_by("id").to_pydict()
    )
    for feature_name, expected in EXPECTED_FEATURES.items():
        assert actual[feature_name] == pytest.approx(expected, abs=1e-6), feature_name


def test_rolling_merge_rate_uses_custom_partition_key_and_window_size(spark, export):
    settings = StudySettings(history_key="user_id", rolling_window=2)
    merge_rates = collect_column_by_key(
        Features.read(spark, export, settings).select("id", "roll_merge_rate"),
        "id",
        "roll_merge_rate",
    )
    assert merge_rates == {7: 0, 8: 1, 1: 0.5, 2: 0.5, 6: 0.5, 3: 0, 5: 1, 4: 0}
