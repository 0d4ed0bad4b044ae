"""DuckDB SQL equivalents of the exploratory analysis jobs."""

from mergecast.plans import shared_sql as sql
from mergecast.plans.shared_sql import auc_ctes, build_query
from mergecast.plans.training_sql import INPUT_NAMES, INPUTS

_VALUES = (
    *INPUTS,
    "feature_values AS (SELECT id, is_merged, unnest(names) AS feature, unnest(features) AS value FROM inputs)",
)

MERGE_RATE_BY_HISTORY = build_query(
    f"""SELECT history_prs, history_merged, coalesce(history_merged / nullif(history_prs, 0), 0) AS roll_merge_rate,
    count(*) AS n_prs, avg(is_merged) AS merge_rate
FROM (
    SELECT is_merged, (count(*) OVER recent)::INT AS history_prs,
        coalesce(sum(is_merged) OVER recent, 0)::INT AS history_merged
    FROM prs WHERE repo_id IS NOT NULL
    WINDOW recent AS ({sql.REPOSITORY_ORDER} ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING))
GROUP BY history_prs, history_merged""",
    sql.PRS,
)

_GROUP_COLUMNS = ["repo_id", "user_id", "agent"]
_WINDOW_SIZES = [1, 3, 5, 10, 50]
_SWEEP = "\n    UNION ALL\n".join(
    f"""    (SELECT '{column}' AS group_column, {size} AS window_size, is_merged,
        CASE WHEN {column} IS NULL THEN 0 ELSE count(*) OVER recent END AS seen,
        CASE WHEN {column} IS NULL THEN 0 ELSE coalesce(avg(is_merged) OVER recent, 0) END AS value
    FROM prs WINDOW recent AS (
        PARTITION BY {column} ORDER BY created_at NULLS LAST, id ROWS BETWEEN {size} PRECEDING AND 1 PRECEDING))"""
    for column in _GROUP_COLUMNS
    for size in _WINDOW_SIZES
)

HISTORY_WINDOW_SWEEP = build_query(
    f"""SELECT group_column, window_size, count(*) FILTER (seen > 0) AS n_with_history,
    count(*) FILTER (seen = window_size) AS n_full_window, auc
FROM (SELECT group_column, unnest({_WINDOW_SIZES}) AS window_size FROM unnest({_GROUP_COLUMNS}) AS t(group_column))
LEFT JOIN sweep USING (group_column, window_size) LEFT JOIN aucs USING (group_column, window_size) GROUP BY ALL""",
    sql.PRS,
    (f"sweep AS (\n{_SWEEP})",),
    auc_ctes("SELECT * FROM sweep", "group_column, window_size"),
)

SINGLE_FEATURE_AUC = build_query(
    f"""SELECT feature, coalesce(n_distinct, 0) AS n_distinct, auc, greatest(auc, 1 - auc) AS strength
FROM (SELECT unnest({INPUT_NAMES}) AS feature) LEFT JOIN aucs USING (feature)""",
    _VALUES,
    auc_ctes(
        "SELECT feature, is_merged, round(coalesce(value, 0), 9) AS value FROM feature_values",
        "feature",
    ),
)

FEATURE_PROFILE = build_query(
    """SELECT feature, is_merged, count(*) AS n_prs, count(*) - count(value) AS n_null, avg(value) AS mean_value,
    stddev_pop(value) AS std_value, min(value) AS min_value, max(value) AS max_value
FROM feature_values GROUP BY feature, is_merged""",
    _VALUES,
)

FEATURE_CORRELATION = build_query(
    """SELECT x.name AS feature_a, y.name AS feature_b, correlation
FROM names x JOIN names y ON x.name < y.name
LEFT JOIN (
    SELECT a.feature AS name_a, b.feature AS name_b, round(corr(a.value, b.value), 9) AS correlation
    FROM variables a JOIN variables b ON a.id = b.id AND a.feature < b.feature
    GROUP BY a.feature, b.feature
    HAVING min(a.value) < max(a.value) AND min(b.value) < max(b.value)
) ON name_a = x.name AND name_b = y.name""",
    _VALUES,
    (
        f"names AS (SELECT unnest({INPUT_NAMES} || ['is_merged']) AS name)",
        """variables AS (
    SELECT id, feature, coalesce(value, 0) AS value FROM feature_values
    UNION ALL SELECT id, 'is_merged', is_merged FROM prs)""",
    ),
)

MERGE_VARIANCE_BY_FACTOR = build_query(
    "\nUNION ALL\n".join(
        f"""SELECT '{factor}' AS factor, count(*) AS n_prs, count(DISTINCT {factor}) AS n_groups,
    sum((of_group - overall) ** 2) / nullif(sum((is_merged - overall) ** 2), 0) AS explained_share,
    1 - (1 - explained_share) * (n_prs - 1) / nullif(n_prs - n_groups, 0) AS adjusted_share
FROM (
    SELECT *, avg(is_merged) OVER (PARTITION BY {factor}) AS of_group, avg(is_merged) OVER () AS overall
    FROM tasks WHERE {factor} IS NOT NULL)"""
        for factor in ("repo_id", "user_id", "agent", "task_type")
    ),
    sql.TASKS,
)

AGENT_PAIRS_WITHIN_REPOSITORY = build_query(
    """SELECT a.agent AS agent_a, b.agent AS agent_b, count(*) AS n_repositories,
    sum(a.size)::BIGINT AS n_prs_a, sum(b.size)::BIGINT AS n_prs_b,
    weighted_avg(a.rate, a.size * b.size / (a.size + b.size)) AS merge_rate_a,
    weighted_avg(b.rate, a.size * b.size / (a.size + b.size)) AS merge_rate_b
FROM cells a JOIN cells b ON a.repo_id = b.repo_id AND a.agent < b.agent
GROUP BY a.agent, b.agent""",
    sql.PRS,
    (
        "cells AS (SELECT repo_id, agent, count(*) AS size, avg(is_merged) AS rate FROM prs GROUP BY ALL)",
    ),
)

MERGE_RATE_BREAKDOWN = build_query(
    """SELECT grouping(agent, task_type, created_month)::INT AS total_mask, agent, task_type, created_month,
    count(*) AS n_prs, avg(is_merged) AS merge_rate, count(DISTINCT repo_id) AS n_repositories
FROM tasks GROUP BY CUBE (agent, task_type, created_month) HAVING count(*) > 0""",
    sql.TASKS,
)

MERGE_RATE_BY_COMPLEXITY_DECILE = build_query(
    """SELECT decile, count(*) AS n_prs, min(score) AS min_score, max(score) AS max_score, avg(is_merged) AS merge_rate
FROM (
    SELECT *, (10 * (row_number() OVER (ORDER BY score, id) - 1) // count(*) OVER () + 1)::INT AS decile
    FROM (SELECT id, is_merged, round(complexity_score, 9) AS score FROM prs JOIN churn USING (id)))
GROUP BY decile""",
    sql.PRS,
    sql.CHURN,
)

SENTIMENT_BY_AGENT_OUTCOME = build_query(
    """SELECT agent, is_merged, count(*) AS n_prs, count(pr_id) AS n_commented,
    coalesce(sum(n_comments), 0)::BIGINT AS n_comments, avg(sent_rb) AS mean_sentiment,
    median(sent_rb) AS median_sentiment
FROM prs LEFT JOIN pr_sentiment ON pr_id = id
WHERE agent IS NOT NULL
GROUP BY agent, is_merged""",
    sql.PRS,
    sql.PR_SENTIMENT,
)
