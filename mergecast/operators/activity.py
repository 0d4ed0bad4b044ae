"""Aggregate the child tables to one row per pull request.

All aggregations run before joins. Distinct counts shuffle by pull request *and* value, which avoids
skew when a pull request has millions of files or reviews.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit, log1p

from mergecast.functions.numbers import complexity_score, to_indicator, double_or_zero
from mergecast.operators.joins import filter_by_keys

# Review states and the timeline event type to count, compared by exact string match.
APPROVED = "APPROVED"
CHANGES_REQUESTED = "CHANGES_REQUESTED"
REVIEW_REQUESTED = "review_requested"

# Maps each line total to its source column in the commit files table.
LINE_TOTALS = {
    "total_additions": "commit_stats_additions",
    "total_deletions": "commit_stats_deletions",
    "total_changes": "commit_stats_total",
}
_LOG_COLUMNS = {
    "log_additions": "total_additions",
    "log_deletions": "total_deletions",
    "log_changes": "total_changes",
    "log_num_files": "num_files",
}

CHURN_COLUMNS = (*LINE_TOTALS, "num_files", *_LOG_COLUMNS, "complexity_score")
ISSUE_COLUMNS = ("linked_issue_count", "has_linked_issue")
REVIEW_COLUMNS = (
    "reviewer_count",
    "approved_count",
    "changes_requested_count",
    "has_approval",
    "was_revised",
)


def aggregate_per_pr(rows: DataFrame, **aggregates: Column) -> DataFrame:
    """Compute the named aggregates for each non-null ``pr_id``."""
    non_null_df = rows.filter(col("pr_id").isNotNull())
    return non_null_df.groupBy("pr_id").agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )


def count_rows_per_pr(rows: DataFrame, name: str) -> DataFrame:
    """Count child rows per pull request, including duplicates."""
    return aggregate_per_pr(rows, **{name: count("*")})


def churn_per_pr(commit_files: DataFrame) -> DataFrame:
    """Compute line totals, distinct file counts, their log transforms and the complexity score per ``pr_id``.

    A commit's line counts are repeated on each of its file rows, so they are counted once per file.
    """
    sum_exprs = {
        total_col: F.sum(double_or_zero(source_col))
        for total_col, source_col in LINE_TOTALS.items()
    }
    totals_df = aggregate_per_pr(
        commit_files, **sum_exprs, num_files=count_distinct("filename")
    )
    log_exprs = {name: log1p(source_col) for name, source_col in _LOG_COLUMNS.items()}
    return totals_df.withColumns(
        {
            **log_exprs,
            "complexity_score": complexity_score("total_changes", "num_files"),
        }
    )


def churn_for_prs(prs: DataFrame, commit_files: DataFrame) -> DataFrame:
    """Compute ``churn_per_pr`` for the given materialized pull requests, shuffling only their commit files."""
    projected_df = commit_files.select("pr_id", "filename", *LINE_TOTALS.values())
    return churn_per_pr(
        filter_by_keys(projected_df, prs.select(col("id").alias("pr_id")))
    )


def commit_churn_per_pr(commit_files: DataFrame) -> DataFrame:
    """Compute the commit count, line totals and complexity per pull request, counting each commit once.

    ``changes_per_file`` equals the ``total_changes`` that ``churn_per_pr`` returns.
    """
    commits_df = (
        commit_files.filter(col("pr_id").isNotNull())
        .groupBy("pr_id", "sha")
        .agg(
            *(
                F.max(double_or_zero(source_col)).alias(total_col)
                for total_col, source_col in LINE_TOTALS.items()
            ),
            F.sum(double_or_zero("commit_stats_total")).alias("changes_per_file"),
        )
    )
    sum_exprs = {name: F.sum(name) for name in (*LINE_TOTALS, "changes_per_file")}
    return (
        aggregate_per_pr(commits_df, n_commits=count("sha"), **sum_exprs)
        .join(
            aggregate_per_pr(commit_files, num_files=count_distinct("filename")),
            "pr_id",
        )
        .withColumn("complexity_score", complexity_score("total_changes", "num_files"))
    )


def issues_per_pr(links: DataFrame) -> DataFrame:
    """Count issue links per pull request and set the ``has_linked_issue`` indicator."""
    return aggregate_per_pr(
        links, linked_issue_count=count("*"), has_linked_issue=lit(1)
    )


def filter_review_requests(timeline: DataFrame) -> DataFrame:
    """Filter the timeline to review request events."""
    return timeline.filter(col("event") == REVIEW_REQUESTED)


def review_requests_per_pr(timeline: DataFrame) -> DataFrame:
    """Count review requests per pull request. Withdrawn requests are not subtracted."""
    return count_rows_per_pr(
        filter_review_requests(timeline), "event_review_requested_current"
    )


def count_reviews_in_state(state: str) -> Column:
    """Return an aggregate expression that counts reviews (not reviewers) with exactly this state."""
    return count_if(col("state") == state)


def reviews_per_pr(reviews: DataFrame) -> DataFrame:
    """Count distinct reviewers, approvals and change requests per pull request."""
    approvals = count_reviews_in_state(APPROVED)
    change_requests = count_reviews_in_state(CHANGES_REQUESTED)
    return aggregate_per_pr(
        reviews,
        reviewer_count=count_distinct("user_login"),
        approved_count=approvals,
        changes_requested_count=change_requests,
        has_approval=to_indicator(approvals > 0),
        was_revised=to_indicator(change_requests > 0),
    )
