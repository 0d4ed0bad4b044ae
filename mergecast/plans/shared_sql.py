"""DuckDB common table expressions (CTEs) shared by the ``*_sql`` modules.

Each CTE constant is a tuple that lists its dependencies first and its own CTEs last. The SQL serves as an
independent reference implementation, so it uses plain windows and joins for readability.
"""

from __future__ import annotations

from itertools import chain


def build_query(select: str, *cte_groups: tuple[str, ...]) -> str:
    """Build a SQL statement from the deduplicated CTEs followed by ``select``."""
    return (
        "WITH RECURSIVE\n"
        + ",\n".join(dict.fromkeys(chain(*cte_groups)))
        + "\n"
        + select
    )


NOT_SPACE = r"[^\t-\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
REPOSITORY_ORDER = "PARTITION BY repo_id ORDER BY created_at NULLS LAST, id"


def parse_timestamp(column: str) -> str:
    hh_mm_pattern = r"([01]\d|2[0-3]):[0-5]\d"
    return rf"""CASE WHEN regexp_full_match({column}, '\d{{4}}-\d\d-\d\dT{hh_mm_pattern}:[0-5]\d(Z|[+-]{hh_mm_pattern})')
            AND {column} NOT LIKE '0000%' THEN make_timestamp(epoch_us(TRY_CAST({column} AS TIMESTAMPTZ))) END"""


def zero_if_missing(column: str) -> str:
    return f"CASE WHEN isnan({column}) THEN 0 ELSE coalesce({column}, 0) END"


def lag_in_repository(column: str) -> str:
    return f"CASE WHEN repo_id IS NOT NULL THEN lag({column}) OVER ({REPOSITORY_ORDER}) END"


def rolling_mean(column: str) -> str:
    window_spec = f"{REPOSITORY_ORDER} ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING"
    return f"CASE WHEN repo_id IS NOT NULL THEN coalesce(avg({column}) OVER ({window_spec}), 0) END"


def auc_ctes(source: str, keys: str) -> tuple[str, ...]:
    """Build the ``aucs`` CTE: per-group AUC of ``value`` against ``is_merged``, using the rank-sum formula."""
    return (
        f"""aucs AS (
    SELECT {keys}, sum(is_merged)::BIGINT AS n_merged, sum(1 - is_merged)::BIGINT AS n_unmerged,
        count(DISTINCT value) AS n_distinct,
        (sum(mid_rank * is_merged) - n_merged * (n_merged + 1) / 2) / nullif(n_merged * n_unmerged, 0) AS auc
    FROM (
        SELECT *, rank() OVER (PARTITION BY {keys} ORDER BY value)
            + (count(*) OVER (PARTITION BY {keys}, value) - 1) / 2 AS mid_rank
        FROM ({source}))
    GROUP BY {keys})""",
    )


PRS = (
    f"""prs AS (
    SELECT *, (merged_at IS NOT NULL)::INT AS is_merged, date_trunc('month', created_at)::DATE AS created_month,
        CASE WHEN coalesce(merged_at, closed_at) IS NOT NULL
            THEN greatest(coalesce(merged_at, closed_at), created_at) END AS decided_at
    FROM (
        SELECT * REPLACE (
            {parse_timestamp("created_at")} AS created_at,
            {parse_timestamp("closed_at")} AS closed_at,
            {parse_timestamp("merged_at")} AS merged_at)
        FROM pull_request))""",
)

TASKS = (
    *PRS,
    "tasks AS (SELECT p.*, coalesce(t.type, 'unknown') AS task_type FROM prs p LEFT JOIN pr_task_type t USING (id))",
    """task_flags AS (
    SELECT id, task_type, list_transform(
        (SELECT list_sort(list(DISTINCT task_type)) FROM tasks), lambda t: (t = task_type)::INT) AS task_flags
    FROM tasks)""",
)

AGENT_RATES = (
    *TASKS,
    """agent_rates AS (
    SELECT id,
        CASE WHEN agent IS NOT NULL THEN avg(is_merged) OVER (PARTITION BY agent) END AS agent_global_rate,
        CASE WHEN agent IS NOT NULL THEN avg(is_merged) OVER (PARTITION BY agent, task_type) END AS agent_task_rate
    FROM tasks)""",
)

LINE_TOTALS = f"""sum({zero_if_missing("commit_stats_additions")}) AS total_additions,
        sum({zero_if_missing("commit_stats_deletions")}) AS total_deletions,
        sum({zero_if_missing("commit_stats_total")}) AS total_changes,
        count(DISTINCT filename) AS num_files"""

CHURN = (
    f"""churn AS (
    SELECT p.id, {LINE_TOTALS},
        ln(1 + total_additions) AS log_additions, ln(1 + total_deletions) AS log_deletions,
        ln(1 + total_changes) AS log_changes, ln(1 + num_files) AS log_num_files,
        log_changes * log_num_files AS complexity_score
    FROM pull_request p LEFT JOIN pr_commit_details d ON d.pr_id = p.id
    GROUP BY p.id)""",
)

ACTIVITY = (
    """activity AS (
    SELECT id, commit_count, linked_issue_count, (linked_issue_count > 0)::INT AS has_linked_issue,
        event_review_requested_current, pr_comment_count
    FROM (
        SELECT id,
            (SELECT count(*) FROM pr_commits WHERE pr_id = p.id) AS commit_count,
            (SELECT count(*) FROM related_issue WHERE pr_id = p.id) AS linked_issue_count,
            (SELECT count(*) FROM pr_timeline WHERE pr_id = p.id AND event = 'review_requested')
                AS event_review_requested_current,
            (SELECT count(*) FROM pr_comments WHERE pr_id = p.id) AS pr_comment_count
        FROM pull_request p))""",
)

REVIEW_COUNTS = """count(DISTINCT r.user_login) AS reviewer_count,
        count(*) FILTER (r.state = 'APPROVED') AS approved_count,
        count(*) FILTER (r.state = 'CHANGES_REQUESTED') AS changes_requested_count,
        (approved_count > 0)::INT AS has_approval, (changes_requested_count > 0)::INT AS was_revised"""

REVIEWS = (
    f"""reviews AS (
    SELECT p.id, {REVIEW_COUNTS}
    FROM pull_request p LEFT JOIN pr_reviews r ON r.pr_id = p.id
    GROUP BY p.id)""",
)

CONTEXT = (
    f"""context AS (
    SELECT p.id, ln(1 + {zero_if_missing("stars")}) AS repo_log_stars, ln(1 + {zero_if_missing("forks")}) AS repo_log_forks,
        {zero_if_missing("u.followers")} AS user_followers, {zero_if_missing("u.following")} AS user_following,
        user_followers / (user_following + 1) AS follower_ratio
    FROM pull_request p LEFT JOIN repository r ON r.id = p.repo_id LEFT JOIN user_account u ON u.id = p.user_id)""",
)

TEXTS = (
    rf"""texts AS (
    SELECT id, coalesce(length(title), 0)::INT AS title_len,
        coalesce(len(regexp_extract_all(title, '{NOT_SPACE}+')), 0)::INT AS title_words,
        coalesce(length(body), 0)::INT AS body_len, (body IS NOT NULL)::INT AS has_body,
        regexp_matches(concat(title, body), '[\x{{1F300}}-\x{{1FAFF}}]')::INT AS has_emoji
    FROM pull_request)""",
)

CALENDAR = (
    *PRS,
    """calendar AS (
    SELECT id, (isodow(created_at) - 1)::INT AS day_of_week, hour(created_at)::INT AS hour_of_day,
        coalesce(isodow(created_at) >= 6, false)::INT AS is_weekend
    FROM prs)""",
)

MERGE_HISTORY = (
    *PRS,
    f"""merge_history AS (
    SELECT id, coalesce({lag_in_repository("is_merged")}, 0) AS prev_is_merged, {rolling_mean("is_merged")} AS roll_merge_rate
    FROM prs)""",
)

COMPLEXITY_CHANGE = (
    *PRS,
    *CHURN,
    f"""complexity_change AS (
    SELECT id, coalesce(complexity_score - {lag_in_repository("complexity_score")}, 0) AS delta_complexity
    FROM prs JOIN churn USING (id))""",
)

REVIEW_HISTORY = (
    *PRS,
    *REVIEWS,
    *ACTIVITY,
    f"""review_history AS (
    SELECT id, coalesce({lag_in_repository("reviewer_count")}, 0) AS prev_reviewer_cnt,
        coalesce({lag_in_repository("event_review_requested_current")}, 0) AS event_review_requested
    FROM prs JOIN reviews USING (id) JOIN activity USING (id))""",
)

TEXT_SCORES = (
    f"""comments AS (
    SELECT * FROM (
        SELECT 'pr_comments' AS source_table, * FROM pr_comments
        UNION ALL BY NAME
        SELECT 'pr_review_comments_v2' AS source_table, * FROM pr_review_comments_v2)
    WHERE regexp_matches(body, '{NOT_SPACE}'))""",
    "bodies AS (SELECT body, count(*) AS n_comments FROM comments GROUP BY body)",
    """text_scores AS (
    SELECT body, n_comments, coalesce(negative, 0) AS logit_negative, coalesce(neutral, 0) AS logit_neutral,
        coalesce(positive, 0) AS logit_positive,
        coalesce((exp(positive - top) - exp(negative - top))
            / (exp(positive - top) + exp(negative - top) + exp(neutral - top)), 0) AS polarity
    FROM bodies LEFT JOIN (
        SELECT body, sum(w_negative) AS negative, sum(w_neutral) AS neutral, sum(w_positive) AS positive,
            greatest(negative, neutral, positive) AS top
        FROM (SELECT body, lower(unnest(regexp_extract_all(body, '[A-Za-z]+')[:128])) AS token FROM bodies)
        JOIN sentiment_weights USING (token)
        GROUP BY body) USING (body))""",
)

PR_SENTIMENT = (
    *TEXT_SCORES,
    """pr_sentiment AS (
    SELECT pr_id, count(*) AS n_comments, avg(polarity) AS sent_rb
    FROM comments JOIN text_scores USING (body)
    WHERE pr_id IS NOT NULL
    GROUP BY pr_id)""",
)

SENTIMENT_HISTORY = (
    *PRS,
    *PR_SENTIMENT,
    f"""sentiment_history AS (
    SELECT id, sent_rb, coalesce({lag_in_repository("sent_rb")}, 0) AS prev_sentiment, {rolling_mean("sent_rb")} AS roll_sentiment
    FROM (SELECT p.*, coalesce(sent_rb, 0) AS sent_rb FROM prs p LEFT JOIN pr_sentiment ON pr_id = id))""",
)

FEATURES = (
    *COMPLEXITY_CHANGE,
    *MERGE_HISTORY,
    *REVIEW_HISTORY,
    *AGENT_RATES,
    *CONTEXT,
    *TEXTS,
    *CALENDAR,
    """features AS (
    SELECT * FROM prs JOIN churn USING (id) JOIN complexity_change USING (id) JOIN activity USING (id)
    JOIN merge_history USING (id) JOIN task_flags USING (id) JOIN context USING (id) JOIN agent_rates USING (id)
    JOIN texts USING (id) JOIN reviews USING (id) JOIN review_history USING (id) JOIN calendar USING (id))""",
)

TIME_FOLDS = (
    *PRS,
    """ordered AS (
    SELECT id, is_merged, row_number() OVER (ORDER BY repo_id NULLS LAST, created_at NULLS LAST, id) AS place
    FROM prs)""",
    """dealt AS (
    SELECT is_merged, (row_number() OVER (ORDER BY first_place, place) - 1) % 5 AS fold
    FROM (SELECT *, min(place) OVER (PARTITION BY is_merged) AS first_place FROM ordered))""",
    """time_folds AS (
    SELECT id, fold::INT AS fold
    FROM (SELECT *, row_number() OVER (PARTITION BY is_merged ORDER BY place) AS seat FROM ordered)
    JOIN (SELECT *, row_number() OVER (PARTITION BY is_merged ORDER BY fold) AS seat FROM dealt)
    USING (is_merged, seat))""",
)

AGENT_FOLDS = (
    *PRS,
    """agent_groups AS (
    SELECT agent, sum(is_merged)::DOUBLE AS merged, sum(1 - is_merged)::DOUBLE AS unmerged,
        row_number() OVER (ORDER BY abs(sum(2 * is_merged - 1)) DESC, agent NULLS LAST) AS turn
    FROM prs GROUP BY agent)""",
    """placements(turn, fold, merged, unmerged) AS (
    SELECT 0::BIGINT, 0, [0, 0, 0, 0, 0]::DOUBLE[], [0, 0, 0, 0, 0]::DOUBLE[]
    UNION ALL
    SELECT turn, fold, merged, unmerged FROM (
        SELECT *, cost <= min(cost) OVER () * (1 + 1e-5) AS is_cheapest FROM (
            SELECT *,
                coalesce(list_stddev_pop(merged) / (SELECT nullif(sum(merged), 0) FROM agent_groups), 0)
                + coalesce(list_stddev_pop(unmerged) / (SELECT nullif(sum(unmerged), 0) FROM agent_groups), 0) AS cost
            FROM (
                SELECT g.turn, f::INT AS fold,
                    list_transform(p.merged, lambda n, i: n + (i = f + 1)::INT * g.merged) AS merged,
                    list_transform(p.unmerged, lambda n, i: n + (i = f + 1)::INT * g.unmerged) AS unmerged
                FROM placements p JOIN agent_groups g ON g.turn = p.turn + 1, range(5) folds(f))))
    WHERE is_cheapest
    QUALIFY row_number() OVER (ORDER BY merged[fold + 1] + unmerged[fold + 1], fold) = 1)""",
    """agent_folds AS (
    SELECT id, fold
    FROM prs p JOIN agent_groups g ON g.agent IS NOT DISTINCT FROM p.agent JOIN placements USING (turn))""",
)
