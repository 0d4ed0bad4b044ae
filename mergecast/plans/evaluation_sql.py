"""DuckDB SQL equivalents of the evaluation jobs that do not train a model."""

from mergecast.plans import shared_sql as sql
from mergecast.plans.shared_sql import auc_ctes, build_query


def raw_feature_score_ctes(*names: str) -> tuple[str, ...]:
    """Build the CTEs for ``scores``: one rounded value per pull request and feature, with nulls replaced by 0."""
    values = ", ".join(f"round(coalesce({name}, 0), 9)" for name in names)
    return (
        *sql.MERGE_HISTORY,
        *sql.COMPLEXITY_CHANGE,
        f"""scores AS (
    SELECT id, repo_id, agent, created_month, is_merged, unnest({list(names)}) AS score, unnest([{values}]) AS value
    FROM prs JOIN merge_history USING (id) JOIN churn USING (id) JOIN complexity_change USING (id))""",
    )


AGENT_PROFILE = build_query(
    """SELECT agent, avg(is_merged) AS merge_rate, count(*) AS n_prs
FROM prs WHERE agent IS NOT NULL GROUP BY agent HAVING min(is_merged) < max(is_merged)""",
    sql.PRS,
)

ROC_AUC = build_query(
    "SELECT score, agent, n_merged, n_unmerged, auc FROM aucs",
    raw_feature_score_ctes("roll_merge_rate", "complexity_score"),
    auc_ctes("SELECT * FROM scores WHERE agent IS NOT NULL", "score, agent"),
)

FOLD_SUMMARY = build_query(
    """SELECT score, cv_type, count(auc)::INT AS n_defined, CASE WHEN n_defined = 5 THEN avg(auc) END AS auc_mean,
    CASE WHEN n_defined = 5 THEN stddev_pop(auc) END AS auc_std
FROM aucs GROUP BY score, cv_type""",
    raw_feature_score_ctes("roll_merge_rate", "prev_is_merged", "complexity_score"),
    sql.TIME_FOLDS,
    sql.AGENT_FOLDS,
    auc_ctes(
        """SELECT * FROM scores
        JOIN (SELECT 'time' AS cv_type, * FROM time_folds UNION ALL SELECT 'agst', * FROM agent_folds) USING (id)""",
        "score, cv_type, fold",
    ),
)
