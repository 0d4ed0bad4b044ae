"""DuckDB reference queries for the sentiment jobs, using the word-weight model."""

from mergecast.plans.shared_sql import PR_SENTIMENT, TEXT_SCORES, build_query

SCORE_TEXTS = build_query("SELECT * FROM text_scores", TEXT_SCORES)

ATTACH_TEXT_SCORES = build_query(
    "SELECT source_table, id, pr_id, polarity FROM comments JOIN text_scores USING (body)",
    TEXT_SCORES,
)

COMMENT_SENTIMENT = build_query("SELECT * FROM pr_sentiment", PR_SENTIMENT)

BRIDGED_COMMENT_SENTIMENT = build_query(
    """SELECT owner AS pr_id, count(*) AS n_comments, count(*) FILTER (own IS NULL) AS n_bridged,
    avg(polarity) AS sent_rb
FROM (
    SELECT polarity, c.pr_id AS own,
        coalesce(c.pr_id, (SELECT min(r.pr_id) FROM pr_reviews r WHERE r.id = c.pull_request_review_id)) AS owner
    FROM comments c JOIN text_scores USING (body))
WHERE owner IS NOT NULL
GROUP BY owner""",
    TEXT_SCORES,
)

FREQUENT_COMMENT_TEXTS = build_query(
    """SELECT body, n_comments, (sum(n_comments) OVER ())::BIGINT AS total_comments, polarity
FROM text_scores QUALIFY n_comments * 1000 >= total_comments""",
    TEXT_SCORES,
)
