"""DuckDB reference queries for the feature sets, design matrix and cross-validation folds."""

from mergecast.plans import shared_sql as sql
from mergecast.plans.shared_sql import build_query

_ALL_FEATURE_COLUMNS = """
    log_additions log_deletions log_changes log_num_files delta_complexity commit_count complexity_score
    roll_merge_rate prev_is_merged prev_sentiment roll_sentiment
    agent_global_rate agent_task_rate repo_log_stars repo_log_forks
    user_followers follower_ratio has_linked_issue title_len body_len title_words has_body has_emoji
    prev_reviewer_cnt day_of_week hour_of_day is_weekend event_review_requested
    approved_count has_approval reviewer_count was_revised pr_comment_count
""".split()
_FLAG_NAMES = "(SELECT list_sort(list(DISTINCT 'task_' || task_type)) FROM tasks)"
INPUT_NAMES = f"list_concat({_ALL_FEATURE_COLUMNS}, {_FLAG_NAMES})"

# The ``inputs`` CTE holds the values and names of feature set G for each pull request, with nulls preserved.
INPUTS = (
    *sql.FEATURES,
    *sql.SENTIMENT_HISTORY,
    f"""inputs AS (
    SELECT id, agent, is_merged, [{", ".join(_ALL_FEATURE_COLUMNS)}]::DOUBLE[] || task_flags::DOUBLE[] AS features,
        {INPUT_NAMES} AS names
    FROM features JOIN sentiment_history USING (id))""",
)

FEATURE_SETS = build_query(
    f"""SELECT model, right(model, 4) AS cv_type, generate_subscripts(names, 1)::INT AS feature_position,
    unnest(names) AS feature
FROM (VALUES
    ('A_baseline_time', {_ALL_FEATURE_COLUMNS[6:7]}),
    ('B_history_time', {_ALL_FEATURE_COLUMNS[6:9]}),
    ('C_sentiment_time', {_ALL_FEATURE_COLUMNS[6:10]} || ['delta_complexity']),
    ('D_real_churn_time', list_concat({_ALL_FEATURE_COLUMNS[:11]}, {_FLAG_NAMES})),
    ('E_agent_repo_agst', list_concat({_ALL_FEATURE_COLUMNS[:15]}, {_FLAG_NAMES})),
    ('F_context_user_agst', list_concat({_ALL_FEATURE_COLUMNS[:28]}, {_FLAG_NAMES})),
    ('G_oracle_agst', {INPUT_NAMES})) sets(model, names)""",
    sql.TASKS,
)

DESIGN_MATRIX = build_query(
    "SELECT id, agent, is_merged, list_transform(features, lambda x: coalesce(x, 0)) AS features FROM inputs",
    INPUTS,
)

STRATIFIED_FOLDS = build_query(
    "SELECT id, is_merged, fold FROM prs JOIN time_folds USING (id)", sql.TIME_FOLDS
)

STRATIFIED_GROUP_FOLDS = build_query(
    "SELECT id, agent, is_merged, fold FROM prs JOIN agent_folds USING (id)",
    sql.AGENT_FOLDS,
)
