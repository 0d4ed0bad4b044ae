"""Features derived from a pull request's own columns and its lookup tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, greatest, log1p, when

from mergecast.functions.numbers import to_indicator, double_or_zero
from mergecast.functions.text import contains_emoji, text_length, word_count
from mergecast.functions.times import (
    coerce_timestamp,
    is_utc_weekend,
    utc_hour,
    utc_weekday,
)
from mergecast.operators.joins import join_lookup

LABEL = "is_merged"
# Pull requests are ordered by creation time, nulls last, and then by id.
CREATION_ORDER = ("created_at", "id")
UNKNOWN_TASK = "unknown"

TEXT_COLUMNS = ("title_len", "title_words", "body_len", "has_body", "has_emoji")
CALENDAR_COLUMNS = ("day_of_week", "hour_of_day", "is_weekend")
REPOSITORY_COLUMNS = ("repo_log_stars", "repo_log_forks")
AUTHOR_COLUMNS = ("user_followers", "user_following", "follower_ratio")

_TIME_COLUMNS = ("created_at", "closed_at", "merged_at", "submitted_at")


def parse_timestamps(df: DataFrame, lenient: bool = False) -> DataFrame:
    """Convert a raw table's time columns to timestamps. Invalid values become null."""
    fields = [field for field in df.schema if field.name in _TIME_COLUMNS]
    return df.withColumns(
        {
            field.name: coerce_timestamp(col(field.name), field.dataType, lenient)
            for field in fields
        }
    )


def with_merge_label(raw_prs: DataFrame) -> DataFrame:
    """Parse timestamps and add the label: 1 if ``merged_at`` is valid. Open pull requests count as 0."""
    return parse_timestamps(raw_prs).withColumn(
        LABEL, to_indicator(col("merged_at").isNotNull())
    )


def decided_at() -> Column:
    """Return a labelled pull request's merge time, or else its close time, clamped to at least ``created_at``."""
    decision_time = coalesce("merged_at", "closed_at")
    return when(decision_time.isNotNull(), greatest(decision_time, "created_at"))


def with_text_features(prs: DataFrame) -> DataFrame:
    """Add the title and body lengths, the title word count, and indicators for having a body and an emoji."""
    title, body = col("title"), col("body")
    return prs.withColumns(
        {
            "title_len": text_length(title),
            "title_words": word_count(title),
            "body_len": text_length(body),
            "has_body": to_indicator(body.isNotNull()),
            "has_emoji": to_indicator(contains_emoji(title) | contains_emoji(body)),
        }
    )


def with_calendar_features(prs: DataFrame) -> DataFrame:
    """Add the UTC weekday, hour and weekend flag of the creation time."""
    created_at = col("created_at")
    return prs.withColumns(
        {
            "day_of_week": utc_weekday(created_at),
            "hour_of_day": utc_hour(created_at),
            "is_weekend": to_indicator(is_utc_weekend(created_at)),
        }
    )


def attach_task_type(prs: DataFrame, task_types: DataFrame) -> DataFrame:
    """Add ``task_type``, defaulting to ``unknown`` when it is missing."""
    task_lookup = task_types.select("id", col("type").alias("task_type"))
    return prs.join(task_lookup, "id", "left").fillna({"task_type": UNKNOWN_TASK})


def attach_repository(prs: DataFrame, repositories: DataFrame) -> DataFrame:
    """Add the repository's log-scaled star and fork counts. Missing counts default to 0."""
    repo_features = repositories.select(
        col("id").alias("repo_id"),
        log1p(double_or_zero("stars")).alias("repo_log_stars"),
        log1p(double_or_zero("forks")).alias("repo_log_forks"),
    )
    return join_lookup(prs, repo_features, ["repo_id"]).fillna(0.0, REPOSITORY_COLUMNS)


def attach_author(
    prs: DataFrame, accounts: DataFrame, keys_from: DataFrame | None = None
) -> DataFrame:
    """Add the author's follower and following counts and their ratio. Missing counts default to 0.

    ``keys_from`` is the source scan of ``prs``, used to detect skewed author keys without recomputing upstream joins.
    """
    author_features = accounts.select(
        col("id").alias("user_id"),
        double_or_zero("followers").alias("user_followers"),
        double_or_zero("following").alias("user_following"),
        (double_or_zero("followers") / (double_or_zero("following") + 1)).alias(
            "follower_ratio"
        ),
    )
    return join_lookup(prs, author_features, ["user_id"], keys_from=keys_from).fillna(
        0.0, AUTHOR_COLUMNS
    )
