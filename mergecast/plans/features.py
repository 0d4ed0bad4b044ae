"""Jobs that build features. Each returns exactly one row per pull request."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, struct, try_divide, when

from mergecast.concurrency import run_concurrently
from mergecast.operators import activity, encoding, pull_requests
from mergecast.operators.activity import CHURN_COLUMNS, ISSUE_COLUMNS, REVIEW_COLUMNS
from mergecast.operators.encoding import RATE_COLUMNS, TASK_FLAG_PREFIX
from mergecast.operators.history import HISTORY_FEATURES, with_history
from mergecast.operators.joins import attach_totals, join_lookup
from mergecast.operators.ordering import with_group_row_number, with_global_row_number
from mergecast.operators.pull_requests import (
    AUTHOR_COLUMNS,
    CALENDAR_COLUMNS,
    CREATION_ORDER,
    LABEL,
    REPOSITORY_COLUMNS,
    TEXT_COLUMNS,
)
from mergecast.plans.sentiment import load_text_model, sentiment_per_pr
from mergecast.settings import DEFAULTS, StudySettings
from mergecast.sources.reports import write_table
from mergecast.sources.storage import (
    materialize,
    resolve_output_folder,
    create_local_dataframe,
)
from mergecast.sources.tables import RAW_TABLES, Tables

MERGE_HISTORY_COLUMNS = ("prev_is_merged", "roll_merge_rate")

_GIVEN_COLUMNS = ("id", "repo_id", "user_id", "agent", "created_at")
FEATURE_TABLE_COLUMNS = (
    *_GIVEN_COLUMNS,
    LABEL,
    *CHURN_COLUMNS,
    "delta_complexity",
    "commit_count",
    *MERGE_HISTORY_COLUMNS,
    "task_type",
    "task_flags",
    *REPOSITORY_COLUMNS,
    *RATE_COLUMNS,
    *AUTHOR_COLUMNS,
    *TEXT_COLUMNS,
    *ISSUE_COLUMNS,
    "reviewer_count",
    "prev_reviewer_cnt",
    "event_review_requested_current",
    "event_review_requested",
    *CALENDAR_COLUMNS,
    "approved_count",
    "changes_requested_count",
    "has_approval",
    "was_revised",
    "pr_comment_count",
)

# Features aggregated from child tables: (feature columns, source table, function that aggregates it by ``pr_id``).
_CHILD_TOTALS = (
    (CHURN_COLUMNS, "pr_commit_details", activity.churn_per_pr),
    (
        ("commit_count",),
        "pr_commits",
        partial(activity.count_rows_per_pr, name="commit_count"),
    ),
    (ISSUE_COLUMNS, "related_issue", activity.issues_per_pr),
    (REVIEW_COLUMNS, "pr_reviews", activity.reviews_per_pr),
    (
        ("event_review_requested_current",),
        "pr_timeline",
        activity.review_requests_per_pr,
    ),
    (
        ("pr_comment_count",),
        "pr_comments",
        partial(activity.count_rows_per_pr, name="pr_comment_count"),
    ),
)


class Features:
    """Builds the requested features for all pull requests in an export.

    Only the tables required by the selected columns are read. Pass ``sentiment`` to reuse precomputed
    ``sent_rb`` values per ``pr_id``.
    """

    def __init__(
        self,
        tables: Tables,
        settings: StudySettings = DEFAULTS,
        sentiment: DataFrame | None = None,
    ):
        self.tables = tables
        self.settings = settings
        self._sentiment = sentiment
        self._prs = pull_requests.with_merge_label(tables["pull_request"])

    @classmethod
    def read(
        cls, spark: SparkSession, input_dir: str, settings: StudySettings = DEFAULTS
    ) -> Features:
        """Create an instance from the raw tables under ``input_dir``."""
        return cls(Tables(spark, input_dir), settings)

    @cached_property
    def _agent_rates(self) -> DataFrame:
        prs = pull_requests.attach_task_type(self._prs, self.tables["pr_task_type"])
        return materialize(encoding.compute_agent_rates(prs))

    @cached_property
    def task_types(self) -> tuple[str, ...]:
        """The distinct task types, in one-hot encoding order."""
        return encoding.collect_categories(self._agent_rates, "task_type")

    @cached_property
    def sentiment(self) -> DataFrame:
        """``n_comments`` and ``sent_rb`` for each ``pr_id`` that has a comment."""
        if self._sentiment is not None:
            return self._sentiment
        return sentiment_per_pr(
            self.tables, load_text_model(self.tables, self.settings)
        )

    def select(self, *columns: str, extras: Sequence[DataFrame] = ()) -> DataFrame:
        """Return one row per pull request with the requested features and ``pull_request`` columns.

        Columns may also come from ``extras``, DataFrames with one row per ``id`` whose joins reuse the feature shuffle.
        """
        partition_key = self.settings.history_key
        window_size = self.settings.rolling_window
        history_columns = [name for name in columns if name in HISTORY_FEATURES]
        if not history_columns:
            return self._own_features(columns, extras)
        source_columns = [
            HISTORY_FEATURES[name].source if name in history_columns else name
            for name in columns
        ]
        prs = self._own_features(
            list(dict.fromkeys([partition_key, *CREATION_ORDER, *source_columns])),
            extras,
        )
        return with_history(prs, history_columns, partition_key, window_size).select(
            *columns
        )

    def _own_features(
        self, columns: Sequence[str], extras: Sequence[DataFrame]
    ) -> DataFrame:
        """Build the features that do not depend on row order, preparing independent inputs concurrently."""
        requested = set(columns)
        builders = {"prs": partial(self._described_prs, requested)}
        for feature_columns, table, aggregate in _CHILD_TOTALS:
            if requested.intersection(feature_columns):
                builders[table] = partial(self._child_totals, table, aggregate)
        if requested & {"sent_rb", "n_comments"}:
            builders["sentiment"] = lambda: self.sentiment
        if requested.intersection(RATE_COLUMNS):
            builders["rates"] = lambda: self._agent_rates
        feature_dfs = run_concurrently(self.tables.spark, builders)

        prs = feature_dfs.pop("prs")
        rates = feature_dfs.pop("rates", None)
        prs = attach_totals(prs, *feature_dfs.values())
        for extra_df in extras:
            prs = prs.join(extra_df, "id", "left")
        if rates is not None:
            prs = join_lookup(prs, rates, ["agent", "task_type"])
        if "task_flags" in requested:
            prs = prs.withColumn(
                "task_flags", encoding.one_hot("task_type", self.task_types)
            )
        return prs.select(*columns)

    def _child_totals(
        self, table: str, aggregate: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        return aggregate(self.tables[table])

    def _described_prs(self, requested: set[str]) -> DataFrame:
        """Add the requested row-level and lookup features to the pull requests, dropping raw text before the joins."""
        prs = self._prs
        if requested.intersection(TEXT_COLUMNS):
            prs = pull_requests.with_text_features(prs)
        if requested.intersection(CALENDAR_COLUMNS):
            prs = pull_requests.with_calendar_features(prs)
        prs = prs.select(
            *(
                name
                for name in prs.columns
                if name in requested | {"id", "repo_id", "user_id", "agent"}
            )
        )

        if requested.intersection(REPOSITORY_COLUMNS):
            prs = pull_requests.attach_repository(prs, self.tables["repository"])
        if requested.intersection(AUTHOR_COLUMNS):
            prs = pull_requests.attach_author(
                prs, self.tables["user_account"], keys_from=self._prs
            )
        if requested & {"task_type", "task_flags", *RATE_COLUMNS}:
            prs = pull_requests.attach_task_type(prs, self.tables["pr_task_type"])
        return prs


def merge_label(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the parsed timestamps and merge label of each pull request."""
    return Features.read(spark, input_dir).select(
        "id", "created_at", "closed_at", "merged_at", LABEL
    )


def churn(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return code churn per pull request: line and file counts, their logarithms and the complexity score."""
    return Features.read(spark, input_dir).select("id", *CHURN_COLUMNS)


def churn_once_per_commit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return code churn deduplicated by commit, and the factor by which ``churn`` overcounts it."""
    tables = Tables(spark, input_dir)
    commit_files = tables.with_columns("pr_commit_details", "sha")
    churn_df = attach_totals(
        tables["pull_request"].select("id"), activity.commit_churn_per_pr(commit_files)
    )
    overcount = try_divide("changes_per_file", "total_changes").alias("overcount")
    return churn_df.select(
        "id", "n_commits", *activity.LINE_TOTALS, "complexity_score", overcount
    )


def activity_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the commits, linked issues, review requests and discussion comments of each pull request."""
    return Features.read(spark, input_dir).select(
        "id",
        "commit_count",
        *ISSUE_COLUMNS,
        "event_review_requested_current",
        "pr_comment_count",
    )


def review_features(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the reviewer count and review outcomes of each pull request, regardless of review time."""
    return Features.read(spark, input_dir).select("id", *REVIEW_COLUMNS)


def task_one_hot(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each pull request's task type, both as a string and one-hot encoded over the observed types."""
    tasks = Features.read(spark, input_dir).select("id", "task_type", "task_flags")
    flag_name = concat(lit(TASK_FLAG_PREFIX), "task_type").alias("flag_name")
    return tasks.select("id", "task_type", flag_name, "task_flags")


def repo_author_context(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the repository popularity and author network features of each pull request."""
    return Features.read(spark, input_dir).select(
        "id", *REPOSITORY_COLUMNS, *AUTHOR_COLUMNS
    )


def agent_rates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each pull request's agent merge rate, overall and for its task type. Both include the row's own label."""
    return Features.read(spark, input_dir).select(
        "id", "agent", "task_type", *RATE_COLUMNS
    )


def text_features(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return structural features of each pull request's title and description."""
    return Features.read(spark, input_dir).select("id", *TEXT_COLUMNS)


def calendar_features(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return time-of-week features from each pull request's creation time in UTC."""
    return Features.read(spark, input_dir).select("id", *CALENDAR_COLUMNS)


def canonical_order(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each pull request's global and per-repository row numbers, ordered by repository and creation time."""
    prs = Features.read(spark, input_dir).select("id", "repo_id", "created_at")
    prs = with_group_row_number(prs, ["repo_id"], CREATION_ORDER, "repo_position")
    prs = with_global_row_number(prs, ["repo_id", *CREATION_ORDER], "overall_position")
    repo_position = when(col("repo_id").isNotNull(), col("repo_position")).alias(
        "repo_position"
    )
    return prs.select("id", "repo_id", "created_at", "overall_position", repo_position)


def merge_history(
    spark: SparkSession, input_dir: str, settings: StudySettings = DEFAULTS
) -> DataFrame:
    """Return the previous pull request's merge label and the rolling merge rate within each repository."""
    return Features.read(spark, input_dir, settings).select(
        "id", "repo_id", LABEL, *MERGE_HISTORY_COLUMNS
    )


def delta_complexity(
    spark: SparkSession, input_dir: str, settings: StudySettings = DEFAULTS
) -> DataFrame:
    """Return the change in complexity score from the previous pull request in the same repository."""
    features = Features.read(spark, input_dir, settings)
    return features.select("id", "repo_id", "complexity_score", "delta_complexity")


def review_history(
    spark: SparkSession, input_dir: str, settings: StudySettings = DEFAULTS
) -> DataFrame:
    """Return the reviewer and review request counts of the previous pull request in the same repository."""
    features = Features.read(spark, input_dir, settings)
    return features.select(
        "id", "repo_id", "prev_reviewer_cnt", "event_review_requested"
    )


def sentiment_features(
    spark: SparkSession, input_dir: str, settings: StudySettings = DEFAULTS
) -> DataFrame:
    """Return current, lagged and rolling comment sentiment. Pull requests without comments score 0."""
    features = Features.read(spark, input_dir, settings)
    return features.select(
        "id", "repo_id", "sent_rb", "prev_sentiment", "roll_sentiment"
    )


def _with_export_columns(feature_table: DataFrame, raw_prs: DataFrame) -> DataFrame:
    """Add the export's passthrough columns. They can be wide, so they are joined last and shuffled only once."""
    passthrough_columns = []
    reserved_names = {
        name.lower() for name in (*raw_prs.columns, *FEATURE_TABLE_COLUMNS)
    }
    for name in raw_prs.drop(*_GIVEN_COLUMNS).columns:
        output_name = name
        while (
            name.lower() in FEATURE_TABLE_COLUMNS
            and output_name.lower() in reserved_names
        ):
            output_name = f"export_{output_name}"
        passthrough_columns.append(col("raw")[name].alias(output_name))
    joined = feature_table.join(raw_prs.select("id", struct("*").alias("raw")), "id")
    return joined.select(*FEATURE_TABLE_COLUMNS, *passthrough_columns)


def store_feature_table(
    tables: Tables,
    folder: str,
    settings: StudySettings = DEFAULTS,
    foreign: bool = False,
) -> DataFrame:
    """Write ``feature_frame.parquet``, and ``task_flags.parquet`` with the name of each flag position.

    A ``foreign`` export has its times read leniently, and all other columns of its pull requests are stored too,
    unchanged. One that is named like a feature gets the prefix ``export_``.
    """
    raw_prs = tables.check(
        name for name in RAW_TABLES if name != "pr_review_comments_v2"
    )["pull_request"]
    features = Features(
        tables.replacing(pull_request=pull_requests.parse_timestamps(raw_prs, foreign)),
        settings,
    )
    df = features.select(*FEATURE_TABLE_COLUMNS)
    stored_df = write_table(
        _with_export_columns(df, raw_prs) if foreign else df, folder, "feature_frame"
    )
    flags = [
        (position, TASK_FLAG_PREFIX + task)
        for position, task in enumerate(features.task_types, 1)
    ]
    flags_df = create_local_dataframe(
        tables.spark, flags, "flag_position int, flag_name string"
    )
    write_table(flags_df.coalesce(1), folder, "task_flags")
    return stored_df


def feature_frame(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: StudySettings = DEFAULTS,
) -> DataFrame:
    """Build and write the feature table, containing the label and all features except sentiment."""
    return store_feature_table(
        Tables(spark, input_dir),
        resolve_output_folder(spark, output_dir, "features"),
        settings,
    )


def import_foreign_export(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: StudySettings = DEFAULTS,
) -> DataFrame:
    """Write the feature table for an export with non-standard timestamp formats, preserving its source columns."""
    folder = resolve_output_folder(spark, output_dir, "features")
    return store_feature_table(Tables(spark, input_dir), folder, settings, foreign=True)
