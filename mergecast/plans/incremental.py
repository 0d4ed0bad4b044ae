"""Incrementally update the feature table from batches of new and changed pull requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from mergecast.operators import activity, pull_requests
from mergecast.operators.history import compute_history_upserts
from mergecast.operators.integrity import require_unique_ids
from mergecast.operators.joins import attach_totals
from mergecast.operators.pull_requests import LABEL
from mergecast.settings import DEFAULTS, StudySettings
from mergecast.sources.keyed_table import KeyedTable
from mergecast.sources.storage import materialize

_HISTORY = ("prev_is_merged", "roll_merge_rate", "delta_complexity")
_SCHEMA = """
    id bigint, repo_id bigint, created_at timestamp, last_delivery int, is_merged int,
    prev_is_merged int, roll_merge_rate double, complexity_score double, delta_complexity double
"""


def feature_table(spark: SparkSession, table_dir: str) -> KeyedTable:
    """Return the feature table, which supports lookups by ``id`` and ``repo_id``."""
    return KeyedTable(spark, table_dir, ["id"], _SCHEMA, also_by="repo_id")


def apply_delivery(
    raw_prs: DataFrame,
    commit_files: DataFrame,
    delivery_id: int,
    table_dir: str,
    settings: StudySettings = DEFAULTS,
) -> DataFrame:
    """Upsert a batch of raw pull requests into the table at ``table_dir`` and return the updated table.

    An incoming row replaces the existing row with the same id, unless that row came from a later delivery.
    History features are recomputed for subsequent pull requests in the same repository. The operation is
    idempotent, so a delivery can safely be replayed.
    """
    settings.require_repository_history()
    table = feature_table(raw_prs.sparkSession, table_dir)
    prs = materialize(
        pull_requests.with_merge_label(raw_prs).select(
            "id", "repo_id", "created_at", LABEL
        )
    )
    require_unique_ids({"pull_request": prs}, ["pull_request"])
    newer_records = table.lookup(prs.select("id")).filter(
        col("last_delivery") > delivery_id
    )
    prs = materialize(
        prs.join(newer_records, "id", "left_anti").withColumn(
            "last_delivery", lit(delivery_id)
        )
    )

    incoming = materialize(
        attach_totals(
            prs,
            activity.churn_for_prs(prs, commit_files).select(
                "pr_id", "complexity_score"
            ),
        )
    )
    upserts = materialize(
        compute_history_upserts(table, incoming, _HISTORY, settings.rolling_window)
    )
    if not upserts.isEmpty():
        table.upsert(upserts)
    return table.read()
