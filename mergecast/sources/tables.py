"""Readers for the raw export, which has one Parquet file or directory ``<name>.parquet`` per table."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, xxhash64
from pyspark.sql.types import LongType

from mergecast.concurrency import map_concurrently
from mergecast.functions.keys import coerce_key
from mergecast.sources.storage import join_path, exists

WEIGHTS_TABLE = "sentiment_weights"

REQUIRED_COLUMNS = {
    "pull_request": (
        "id",
        "repo_id",
        "user_id",
        "agent",
        "created_at",
        "merged_at",
        "title",
        "body",
    ),
    "pr_task_type": ("id", "type"),
    "repository": ("id", "stars", "forks"),
    "user_account": ("id", "followers", "following"),
    "pr_commits": ("pr_id",),
    "pr_commit_details": (
        "pr_id",
        "filename",
        "commit_stats_additions",
        "commit_stats_deletions",
        "commit_stats_total",
    ),
    "pr_reviews": ("pr_id", "user_login", "state"),
    "pr_comments": ("pr_id",),
    "pr_review_comments_v2": (),
    "pr_timeline": ("pr_id", "event"),
    "related_issue": ("pr_id",),
    WEIGHTS_TABLE: ("token", "w_negative", "w_neutral", "w_positive"),
}

RAW_TABLES = tuple(name for name in REQUIRED_COLUMNS if name != WEIGHTS_TABLE)
# Tables with one row per ``id``. The others hold any number of rows per ``pr_id``.
ENTITY_TABLES = ("pull_request", "pr_task_type", "repository", "user_account")
COMMENT_TABLES = ("pr_comments", "pr_review_comments_v2")

_KEY_COLUMNS = ("id", "repo_id", "user_id", "pr_id", "pull_request_review_id")


class InputError(ValueError):
    """Raised when the input tables are missing or invalid."""


def key_column(table_name: str) -> str:
    """Return the name of the table's lookup key column."""
    return "id" if table_name in ENTITY_TABLES else "pr_id"


def normalize(df: DataFrame) -> DataFrame:
    """Coerce key columns to 64-bit integers and rename ``user`` to ``user_login`` if the latter is absent."""
    if "user_login" not in df.columns and "user" in df.columns:
        df = df.withColumnRenamed("user", "user_login")
    coerced_keys = {
        field.name: coerce_key(col(field.name), field.dataType)
        for field in df.schema
        if field.name in _KEY_COLUMNS and field.dataType != LongType()
    }
    return df.withColumns(coerced_keys) if coerced_keys else df


class Tables(Mapping[str, DataFrame]):
    """Mapping of the tables in a directory, each loaded and validated on first access.

    All rows and any extra columns are preserved.
    """

    def __init__(self, spark: SparkSession, input_dir: str):
        self.spark = spark
        self.folder = str(input_dir)
        self._opened: dict[str, DataFrame] = {}

    def __iter__(self) -> Iterator[str]:
        return iter(RAW_TABLES)

    def __len__(self) -> int:
        return len(RAW_TABLES)

    def __getitem__(self, name: str) -> DataFrame:
        return self.with_columns(name)

    def with_columns(self, name: str, *extra_columns: str) -> DataFrame:
        """Return a table after validating that it has its required columns and ``extra_columns``."""
        required = (*REQUIRED_COLUMNS[name], *extra_columns)
        df = self.unchecked(name)
        missing = [column for column in required if column not in df.columns]
        if missing:
            raise InputError(
                f"table {name} lacks required columns: {', '.join(missing)}"
            )
        return df

    def unchecked(self, name: str) -> DataFrame:
        """Return a table without validating its columns."""
        if name not in self._opened:
            self._opened[name] = normalize(self.spark.read.parquet(self.path(name)))
        return self._opened[name]

    def replacing(self, **overrides: DataFrame) -> Tables:
        """Return a copy with the named tables replaced by the given DataFrames."""
        updated = Tables(self.spark, self.folder)
        updated._opened = {
            **self._opened,
            **{name: normalize(df) for name, df in overrides.items()},
        }
        return updated

    def checksums(self) -> list[tuple]:
        """Return the name, row count and checksum of the feature input columns for each table loaded so far."""

        def compute_checksum(name: str) -> tuple:
            df = self._opened[name]
            columns = sorted(
                {*REQUIRED_COLUMNS[name], "pr_id", "body"}.intersection(df.columns)
            )
            row_hash = xxhash64(
                lit(name), *columns, *(col(column).isNull() for column in columns)
            )
            return (
                name,
                *df.agg(count("*"), F.sum(row_hash.cast("decimal(38,0)"))).first(),
            )

        return map_concurrently(self.spark, compute_checksum, sorted(self._opened))

    def path(self, name: str) -> str:
        """Return the table's storage path. Some exports name the account table ``user``."""
        for stem in (name, "user") if name == "user_account" else (name,):
            path = join_path(self.folder, f"{stem}.parquet")
            if exists(self.spark, path):
                return path
        raise InputError(f"table {name} is missing from {self.folder}")

    def check(self, table_names: Iterable[str] = RAW_TABLES) -> Tables:
        """Eagerly validate the tables, raising a single error that lists all missing tables and columns."""

        def get_validation_error(name: str) -> str | None:
            try:
                self.with_columns(name)
            except InputError as error:
                return str(error)
            return None

        errors = [
            message
            for message in map_concurrently(
                self.spark, get_validation_error, table_names
            )
            if message
        ]
        if errors:
            raise InputError("; ".join(errors))
        return self
