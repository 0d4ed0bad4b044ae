"""DuckDB reference queries for the streaming counters' final results, once all rows have arrived."""

from mergecast.plans.shared_sql import LINE_TOTALS, PRS, REVIEW_COUNTS, build_query

CHURN = f"""SELECT pr_id, {LINE_TOTALS}, ln(1 + total_changes) * ln(1 + num_files) AS complexity_score
FROM pr_commit_details WHERE pr_id IS NOT NULL GROUP BY pr_id"""

REVIEW_ACTIVITY = f"""SELECT * EXCLUDE (has_approval, was_revised)
FROM (
    SELECT pr_id, count(event) AS review_request_count, {REVIEW_COUNTS}
    FROM (
        SELECT * FROM pr_reviews
        UNION ALL BY NAME SELECT pr_id, event FROM pr_timeline WHERE event = 'review_requested') r
    WHERE pr_id IS NOT NULL
    GROUP BY pr_id)"""

AGENT_DAILY_RATES = build_query(
    """SELECT agent, created_at::DATE AS created_day, count(*) AS n_prs, sum(is_merged)::BIGINT AS n_merged,
    avg(is_merged) AS merge_rate
FROM prs WHERE agent IS NOT NULL AND created_at IS NOT NULL GROUP BY ALL""",
    PRS,
)

FIRST_DAY_REVIEWS = build_query(
    f"""SELECT * EXCLUDE (approved_count, changes_requested_count)
FROM (
    SELECT p.id, make_timestamp(epoch_us(min(submitted_at))) AS first_review_at,
        count(DISTINCT r.id) AS n_reviews, {REVIEW_COUNTS}
    FROM prs p JOIN pr_reviews r ON r.pr_id = p.id
    WHERE epoch_us(submitted_at) >= epoch_us(p.created_at)
        AND epoch_us(submitted_at) < epoch_us(p.created_at + INTERVAL 24 HOURS)
    GROUP BY p.id)""",
    PRS,
)
