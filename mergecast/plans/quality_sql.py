"""DuckDB reference queries for the data quality checks on the raw export."""

_ENTITIES = ("pull_request", "pr_task_type", "repository", "user_account")
_CHILDREN = (
    "pr_commits",
    "pr_commit_details",
    "pr_reviews",
    "pr_comments",
    "pr_review_comments_v2",
    "pr_timeline",
    "related_issue",
)

TABLE_COUNTS = "\nUNION ALL\n".join(
    f"""SELECT '{table}' AS table_name, count(*) AS n_rows, count(*) - count({key}) AS null_keys,
    count(DISTINCT {key}) AS distinct_keys FROM {table}"""
    for tables, key in ((_ENTITIES, "id"), (_CHILDREN, "pr_id"))
    for table in tables
)

ISSUE_KEYS = r"""SELECT pr_id, raw_issue_id,
    CASE WHEN number = floor(number) THEN TRY_CAST(number AS BIGINT) END AS issue_id
FROM (
    SELECT pr_id, issue_id AS raw_issue_id,
        CASE WHEN regexp_full_match(issue_id, ' *[+-]?\d+(\.\d*)?([eE][+-]?\d+)? *')
            THEN TRY_CAST(trim(issue_id) AS DECIMAL(38, 18)) END AS number
    FROM related_issue)"""

LINK_AUDIT = "\nUNION ALL\n".join(
    f"""SELECT '{table}' AS table_name, '{foreign_key}' AS column_name, count(*) AS n_rows,
    count(*) - count(s.{foreign_key}) AS null_rows, count(s.{foreign_key}) - count(t.id) AS orphan_rows,
    count(DISTINCT s.{foreign_key}) - count(DISTINCT t.id) AS orphan_keys, count(*) - count(t.id) AS quarantined_rows
FROM {table} s LEFT JOIN {parent_table} t ON t.id = s.{foreign_key}"""
    for table, foreign_key, parent_table in (
        ("pull_request", "repo_id", "repository"),
        ("pull_request", "user_id", "user_account"),
        ("pr_task_type", "id", "pull_request"),
        *((table, "pr_id", "pull_request") for table in _CHILDREN),
    )
)
