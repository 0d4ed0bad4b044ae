"""DuckDB reference queries for the leakage-free features."""

from mergecast.plans import shared_sql as sql
from mergecast.plans.shared_sql import build_query

OUT_OF_FOLD_AGENT_RATES = build_query(
    """SELECT id, fold,
    CASE WHEN agent IS NOT NULL THEN coalesce(of_agent, of_all) END AS agent_global_rate,
    CASE WHEN agent IS NOT NULL THEN coalesce(of_task, of_agent, of_all) END AS agent_task_rate
FROM (
    SELECT id, fold, agent,
        (SELECT avg(is_merged) FROM placed o WHERE o.fold <> p.fold) AS of_all,
        (SELECT avg(is_merged) FROM placed o WHERE o.fold <> p.fold AND o.agent = p.agent) AS of_agent,
        (SELECT avg(is_merged) FROM placed o
            WHERE o.fold <> p.fold AND o.agent = p.agent AND o.task_type = p.task_type) AS of_task
    FROM placed p)""",
    sql.TASKS,
    sql.TIME_FOLDS,
    ("placed AS (SELECT * FROM tasks JOIN time_folds USING (id))",),
)

POINT_IN_TIME_MERGE_HISTORY = build_query(
    """SELECT id, coalesce(n_known, 0) AS n_known, coalesce(last_label, 0) AS known_prev_is_merged,
    coalesce(recent_rate, 0) AS known_roll_merge_rate
FROM prs LEFT JOIN (
    SELECT p.id, n_known, last_label, recent_rate
    FROM prs p ASOF JOIN (
        SELECT repo_id, decided_at, is_merged AS last_label, row_number() OVER decisions AS n_known,
            avg(is_merged) OVER (decisions ROWS 2 PRECEDING) AS recent_rate
        FROM prs WHERE decided_at IS NOT NULL
        WINDOW decisions AS (PARTITION BY repo_id ORDER BY decided_at, id)
        QUALIFY id = max(id) OVER (PARTITION BY repo_id, decided_at)
    ) d ON d.repo_id = p.repo_id AND d.decided_at < p.created_at) USING (id)""",
    sql.PRS,
)


def _point_in_time_rate_sql(*keys: str) -> str:
    join_condition = " AND ".join(f"d.{key} = p.{key}" for key in keys)
    return f"""(
    SELECT p.id, size, rate
    FROM tasks p ASOF JOIN (
        SELECT DISTINCT {", ".join(keys)}, decided_at, count(*) OVER so_far AS size, avg(is_merged) OVER so_far AS rate
        FROM tasks WHERE decided_at IS NOT NULL
        WINDOW so_far AS (PARTITION BY {", ".join(keys)} ORDER BY decided_at)
    ) d ON {join_condition} AND d.decided_at < p.created_at)"""


POINT_IN_TIME_AGENT_RATES = build_query(
    f"""SELECT id, coalesce(a.size, 0) AS n_known, a.rate AS known_agent_rate,
    coalesce(t.size, 0) AS n_known_task, coalesce(t.rate, a.rate) AS known_agent_task_rate
FROM prs LEFT JOIN {_point_in_time_rate_sql("agent")} a USING (id)
LEFT JOIN {_point_in_time_rate_sql("agent", "task_type")} t USING (id)""",
    sql.TASKS,
)

REVIEW_FEATURES_BEFORE_DECISION = build_query(
    f"""SELECT * EXCLUDE (changes_requested_count),
    (SELECT count(*) FROM pr_comments c WHERE c.pr_id = s.id
        AND make_timestamp(epoch_us(c.created_at)) < coalesce(s.decided_at, 'infinity')) AS pr_comment_count
FROM (
    SELECT p.id, p.decided_at, {sql.REVIEW_COUNTS}
    FROM prs p LEFT JOIN pr_reviews r
        ON r.pr_id = p.id AND make_timestamp(epoch_us(r.submitted_at)) < coalesce(p.decided_at, 'infinity')
    GROUP BY p.id, p.decided_at) s""",
    sql.PRS,
)

POINT_IN_TIME_FEATURES = build_query(
    f"""SELECT id, is_merged, known_prev_is_merged AS prev_is_merged, known_roll_merge_rate AS roll_merge_rate,
    known_agent_rate AS agent_global_rate, known_agent_task_rate AS agent_task_rate,
    coalesce(previous.tone, 0) AS prev_sentiment,
    coalesce((SELECT avg(coalesce(tone, 0)) FROM looks WHERE looks.id = prs.id), 0) AS roll_sentiment,
    coalesce(previous.reviewers, 0) AS prev_reviewer_cnt, coalesce(previous.requests, 0) AS event_review_requested
FROM prs JOIN ({POINT_IN_TIME_MERGE_HISTORY}) USING (id) JOIN ({POINT_IN_TIME_AGENT_RATES}) USING (id)
LEFT JOIN (FROM looks WHERE distance = 1) previous USING (id)""",
    sql.PRS,
    sql.TEXT_SCORES,
    (
        f"numbered AS (SELECT *, row_number() OVER ({sql.REPOSITORY_ORDER}) AS place FROM prs)",
        """looks AS (
    SELECT p.id, p.place - e.place AS distance,
        (SELECT avg(polarity) FROM comments c JOIN text_scores USING (body)
            WHERE c.pr_id = e.id AND epoch_us(c.created_at) < epoch_us(p.created_at)) AS tone,
        (SELECT count(DISTINCT r.user_login) FROM pr_reviews r
            WHERE r.pr_id = e.id AND epoch_us(r.submitted_at) < epoch_us(p.created_at)) AS reviewers,
        (SELECT count(*) FROM pr_timeline t WHERE t.pr_id = e.id AND t.event = 'review_requested'
            AND epoch_us(t.created_at) < epoch_us(p.created_at)) AS requests
    FROM numbered p JOIN numbered e ON e.repo_id = p.repo_id AND p.place - e.place BETWEEN 1 AND 3)""",
    ),
)
