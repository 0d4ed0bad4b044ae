"""DuckDB reference queries for the exact values that the estimation jobs approximate."""

from mergecast.plans.evaluation_sql import raw_feature_score_ctes
from mergecast.plans.shared_sql import CHURN, PRS, TEXTS, auc_ctes, build_query

EXACT_AGENT_REACH = """SELECT agent, count(DISTINCT id) AS n_prs, count(DISTINCT repo_id) AS n_repositories,
    count(DISTINCT user_id) AS n_authors, count(DISTINCT sha) AS n_commits,
    count(DISTINCT repo_id || '/' || filename) AS n_files
FROM pull_request LEFT JOIN pr_commit_details ON pr_id = id
WHERE agent IS NOT NULL
GROUP BY agent"""

EXACT_MONTHLY_AUC = build_query(
    "SELECT score, created_month, n_merged, n_unmerged, auc FROM aucs",
    raw_feature_score_ctes("complexity_score", "delta_complexity", "roll_merge_rate"),
    auc_ctes(
        "SELECT * FROM scores WHERE created_month IS NOT NULL", "score, created_month"
    ),
)

SIZE_FEATURES = build_query(
    """SELECT is_merged, total_changes, num_files, complexity_score, body_len
FROM prs JOIN churn USING (id) JOIN texts USING (id)""",
    PRS,
    CHURN,
    TEXTS,
)
