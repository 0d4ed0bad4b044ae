"""Helpers for building small exports and for comparing results."""

from __future__ import annotations

import csv
import io
import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from datetime import datetime, timezone
from pathlib import Path
from unittest.mock import patch

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from mergecast.operators.joins import BROADCAST_LIMIT_SETTING, SAMPLE_RATE_SETTING

# Force small test data through the large-scale code paths: many partitions, and shuffles instead of broadcasts.
CLUSTER_LIKE_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": -1,
    BROADCAST_LIMIT_SETTING: -1,
    SAMPLE_RATE_SETTING: 1,
}

_KEY = pa.int64()
_TEXT = pa.string()
_COUNT = pa.float64()
_TIME = pa.timestamp("us", "UTC")
_COMMENT_SCHEMA = {"id": _KEY, "pr_id": _KEY, "body": _TEXT, "created_at": _TIME}

SCHEMAS = {
    "pull_request": {
        **dict.fromkeys(["id", "repo_id", "user_id"], _KEY),
        **dict.fromkeys(
            ["agent", "created_at", "merged_at", "title", "body", "closed_at", "state"],
            _TEXT,
        ),
    },
    "pr_task_type": {"id": _KEY, "type": _TEXT},
    "repository": {"id": _KEY, "stars": _COUNT, "forks": _COUNT},
    "user_account": {"id": _KEY, "followers": _COUNT, "following": _COUNT},
    "pr_commits": {"pr_id": _KEY, "sha": _TEXT},
    "pr_commit_details": {
        "pr_id": _KEY,
        **dict.fromkeys(
            ["commit_stats_additions", "commit_stats_deletions", "commit_stats_total"],
            _COUNT,
        ),
        "filename": _TEXT,
        "sha": _TEXT,
    },
    "pr_reviews": {
        "id": _KEY,
        "pr_id": _KEY,
        "user_login": _TEXT,
        "state": _TEXT,
        "submitted_at": _TIME,
    },
    "pr_comments": _COMMENT_SCHEMA,
    "pr_review_comments_v2": {**_COMMENT_SCHEMA, "pull_request_review_id": _KEY},
    "pr_timeline": {"pr_id": _KEY, "event": _TEXT, "created_at": _TIME},
    "related_issue": {"pr_id": _KEY, "issue_id": _TEXT},
    "sentiment_weights": {
        "token": _TEXT,
        **dict.fromkeys(["w_negative", "w_neutral", "w_positive"], _COUNT),
    },
}


def make_arrow_table(name: str, rows: Iterable[Sequence | Mapping]) -> pa.Table:
    """Build a raw input table from dicts or from tuples in ``SCHEMAS`` column order. Omitted values are null."""
    records = [
        row if isinstance(row, Mapping) else dict(zip(SCHEMAS[name], row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, pa.schema(SCHEMAS[name]))


def write_export(export_dir: Path, **tables: Iterable | pa.Table | None) -> str:
    """Write a full export as Parquet. Unspecified tables are written empty, and tables passed as None are skipped."""
    export_dir.mkdir(parents=True, exist_ok=True)
    for name, rows in {**dict.fromkeys(SCHEMAS, ()), **tables}.items():
        if rows is not None:
            pq.write_table(
                rows if isinstance(rows, pa.Table) else make_arrow_table(name, rows),
                export_dir / f"{name}.parquet",
            )
    return str(export_dir)


def run_sql(sql: str, export_dir: str) -> pa.Table:
    """Run a DuckDB query against the tables of an export."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(export_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
                )
        return pa.table(connection.sql(sql))


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return value


def _sort_key(row: tuple) -> tuple:
    """Return a sort key with exact values first, so that floating-point noise cannot reorder keyed rows."""
    exact_values = [
        repr(value)
        for value in row
        if value is not None and not isinstance(value, (float, list))
    ]
    return exact_values, [round(value, 6) for value in row if isinstance(value, float)]


def _values_match(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, (list, tuple)) and isinstance(expected, (list, tuple)):
        return len(actual) == len(expected) and all(
            _values_match(a, e, tolerance) for a, e in zip(actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected


def _normalize_type(data_type: pa.DataType) -> str:
    if pa.types.is_list(data_type):
        return f"array<{_normalize_type(data_type.value_type)}>"
    return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)


def assert_same_table(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 2e-9,
) -> None:
    """Assert that both tables have the same columns, types and rows, ignoring row order."""
    tables = [
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    ]
    actual_items, expected_items = (
        [(field.name, _normalize_type(field.type)) for field in table.schema]
        for table in tables
    )
    assert (
        actual_items == expected_items
    ), f"columns {actual_items}, expected {expected_items}"
    actual_items, expected_items = (
        sorted(
            (tuple(map(_normalize_value, row.values())) for row in table.to_pylist()),
            key=_sort_key,
        )
        for table in tables
    )
    assert len(actual_items) == len(
        expected_items
    ), f"{len(actual_items)} rows, expected {len(expected_items)}"
    mismatches = [
        pair
        for pair in zip(actual_items, expected_items)
        if not _values_match(*pair, tolerance)
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} rows differ; the first, then its expected value: {mismatches[0]}"


def collect_column_by_key(df: DataFrame, key_col: str, value_col: str) -> dict:
    """Collect a dict that maps ``key_col`` to ``value_col``."""
    return dict(df.select(key_col, value_col).collect())


def pairwise_auc(labels: Sequence[int], scores: Sequence[float]) -> float | None:
    """Compute AUC as the fraction of (merged, unmerged) pairs ranked correctly, counting ties as half."""
    labels = np.asarray(labels)
    scores = np.asarray(scores, float)
    merged_scores = scores[labels == 1]
    unmerged_scores = np.sort(scores[labels == 0])
    if not len(merged_scores) or not len(unmerged_scores):
        return None
    n_lower, n_lower_or_equal = (
        np.searchsorted(unmerged_scores, merged_scores, side)
        for side in ("left", "right")
    )
    return float(np.mean(n_lower + n_lower_or_equal) / 2 / len(unmerged_scores))


def get_single_part_file(report_dir: Path) -> Path:
    """Return the only part file in a report directory."""
    [part_file] = report_dir.glob("part-*")
    return part_file


def read_csv_rows(report_dir: Path) -> list[list[str]]:
    """Read a CSV report's rows, including the header, with the standard library parser."""
    with get_single_part_file(report_dir).open(newline="", encoding="utf-8") as file:
        return list(csv.reader(file))


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan printed by ``explain``."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def capture_all_plans(build_df: Callable[[], DataFrame]) -> str:
    """Return the physical plans of the result and of every DataFrame checkpointed while building it."""
    dataframe_cls = type(SparkSession.active().range(1))
    plans = []
    original_checkpoint = dataframe_cls.checkpoint

    def checkpoint_spy(df: DataFrame) -> DataFrame:
        plans.append(get_physical_plan(df))
        return original_checkpoint(df)

    with patch.object(dataframe_cls, "checkpoint", checkpoint_spy):
        return "\n".join([get_physical_plan(build_df()), *plans])


@contextmanager
def override_spark_conf(spark: SparkSession, settings: Mapping[str, object]):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, str(value))
    try:
        yield spark
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
