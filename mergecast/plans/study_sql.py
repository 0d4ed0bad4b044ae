"""DuckDB reference queries for the summary statistics in the run metadata."""

from mergecast.plans.shared_sql import PR_SENTIMENT, PRS, build_query

_PR_AGGREGATES = """count(*) AS n_pull_requests, avg(is_merged) AS merge_rate,
    count(DISTINCT repo_id) AS n_repositories, count(DISTINCT agent) AS n_agents"""

DATASET_SUMMARY = build_query(f"SELECT {_PR_AGGREGATES} FROM prs", PRS)

RUN_METADATA = build_query(
    f"""SELECT {_PR_AGGREGATES},
    (SELECT count(*) FROM comments) AS raw_comment_rows, (SELECT count(*) FROM bodies) AS unique_comment_texts,
    (SELECT count(*) FROM pr_sentiment) AS prs_with_sentiment,
    (SELECT avg(sent_rb) FROM pr_sentiment) AS mean_polarity,
    avg((coalesce(sent_rb, 0) <> 0)::INT) AS sentiment_coverage_nonzero,
    42 AS seed, 3 AS rolling_window, 5000 AS shap_sample
FROM prs LEFT JOIN pr_sentiment ON pr_id = id""",
    PRS,
    PR_SENTIMENT,
)
