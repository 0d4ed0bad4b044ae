"""DuckDB reference queries for the feature jobs."""

from mergecast.plans import shared_sql as sql
from mergecast.plans.shared_sql import zero_if_missing, build_query

MERGE_LABEL = build_query(
    "SELECT id, created_at, closed_at, merged_at, is_merged FROM prs", sql.PRS
)

CHURN = build_query("SELECT * FROM churn", sql.CHURN)

CHURN_ONCE_PER_COMMIT = build_query(
    f"""SELECT id, count(sha) AS n_commits, coalesce(sum(added), 0) AS total_additions,
    coalesce(sum(deleted), 0) AS total_deletions, coalesce(sum(changed), 0) AS total_changes,
    ln(1 + coalesce(sum(changed), 0)) * any_value(log_num_files) AS complexity_score,
    any_value(churn.total_changes) / nullif(sum(changed), 0) AS overcount
FROM churn LEFT JOIN (
    SELECT pr_id AS id, sha, max({zero_if_missing("commit_stats_additions")}) AS added,
        max({zero_if_missing("commit_stats_deletions")}) AS deleted, max({zero_if_missing("commit_stats_total")}) AS changed
    FROM pr_commit_details GROUP BY ALL) USING (id)
GROUP BY id""",
    sql.CHURN,
)

ACTIVITY_COUNTS = build_query("SELECT * FROM activity", sql.ACTIVITY)

REVIEW_FEATURES = build_query("SELECT * FROM reviews", sql.REVIEWS)

TASK_ONE_HOT = build_query(
    "SELECT id, task_type, 'task_' || task_type AS flag_name, task_flags FROM task_flags",
    sql.TASKS,
)

REPO_AUTHOR_CONTEXT = build_query("SELECT * FROM context", sql.CONTEXT)

AGENT_RATES = build_query(
    "SELECT id, agent, task_type, agent_global_rate, agent_task_rate FROM tasks JOIN agent_rates USING (id)",
    sql.AGENT_RATES,
)

TEXT_FEATURES = build_query("SELECT * FROM texts", sql.TEXTS)

CALENDAR_FEATURES = build_query("SELECT * FROM calendar", sql.CALENDAR)

CANONICAL_ORDER = build_query(
    f"""SELECT id, repo_id, created_at,
    row_number() OVER (ORDER BY repo_id NULLS LAST, created_at NULLS LAST, id) AS overall_position,
    CASE WHEN repo_id IS NOT NULL THEN row_number() OVER ({sql.REPOSITORY_ORDER}) END AS repo_position
FROM prs""",
    sql.PRS,
)

MERGE_HISTORY = build_query(
    "SELECT id, repo_id, is_merged, prev_is_merged, roll_merge_rate FROM prs JOIN merge_history USING (id)",
    sql.MERGE_HISTORY,
)

DELTA_COMPLEXITY = build_query(
    """SELECT id, repo_id, complexity_score, delta_complexity
FROM prs JOIN churn USING (id) JOIN complexity_change USING (id)""",
    sql.COMPLEXITY_CHANGE,
)

REVIEW_HISTORY = build_query(
    "SELECT id, repo_id, prev_reviewer_cnt, event_review_requested FROM prs JOIN review_history USING (id)",
    sql.REVIEW_HISTORY,
)

SENTIMENT_FEATURES = build_query(
    "SELECT id, repo_id, sent_rb, prev_sentiment, roll_sentiment FROM prs JOIN sentiment_history USING (id)",
    sql.SENTIMENT_HISTORY,
)

FEATURE_FRAME = build_query(
    """SELECT id, repo_id, user_id, agent, created_at, is_merged, total_additions, total_deletions, total_changes,
    num_files, log_additions, log_deletions, log_changes, log_num_files, complexity_score, delta_complexity,
    commit_count, prev_is_merged, roll_merge_rate, task_type, task_flags, repo_log_stars, repo_log_forks,
    agent_global_rate, agent_task_rate, user_followers, user_following, follower_ratio, title_len,
    title_words, body_len, has_body, has_emoji, linked_issue_count, has_linked_issue, reviewer_count,
    prev_reviewer_cnt, event_review_requested_current, event_review_requested, day_of_week, hour_of_day,
    is_weekend, approved_count, changes_requested_count, has_approval, was_revised, pr_comment_count
FROM features""",
    sql.FEATURES,
)
