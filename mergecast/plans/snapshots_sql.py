"""DuckDB reference query for the row counts of the popular-repository subset."""

from mergecast.sources.tables import RAW_TABLES, key_column

_SUBSET_FILTERS = {
    "repository": "id IN (SELECT repo_id FROM chosen)",
    "user_account": "id IN (SELECT user_id FROM chosen)",
    "pr_review_comments_v2": """pr_id IN (SELECT id FROM chosen) OR pr_id IS NULL
        AND pull_request_review_id IN (SELECT id FROM pr_reviews WHERE pr_id IN (SELECT id FROM chosen))""",
}

SUBSET_SIZES = """WITH chosen AS (
    SELECT * FROM pull_request WHERE repo_id IN (SELECT id FROM repository WHERE stars >= 100 AND NOT isnan(stars)))
""" + "\nUNION ALL\n".join(
    f"""SELECT '{table}' AS table_name, (SELECT count(*) FROM {table}) AS n_rows, count(*) AS kept_rows,
    count(DISTINCT {key_column(table)}) AS kept_keys
FROM {table} WHERE {_SUBSET_FILTERS.get(table, key_column(table) + " IN (SELECT id FROM chosen)")}"""
    for table in RAW_TABLES
)
