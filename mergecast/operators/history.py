"""Lag and rolling-window features over preceding pull requests, usually within the same repository."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    desc,
    lag,
    lit,
    row_number,
    struct,
    unix_micros,
    when,
)

from mergecast.functions.numbers import zero_if_null
from mergecast.operators.joins import join_lookup
from mergecast.operators.ordering import with_lookback
from mergecast.operators.pull_requests import CREATION_ORDER, LABEL
from mergecast.sources.keyed_table import KeyedTable
from mergecast.sources.storage import materialize


@dataclass(frozen=True)
class Lookback:
    """A window feature: a source column's lag, its difference from the lag, or its mean over preceding rows.

    All three are 0 for a group's first row. For rows without a group, the mean is null and the others are 0.
    """

    kind: Literal["previous", "change", "mean"]
    source: str

    def over(self, window: WindowSpec, size: int, in_group: Column) -> Column:
        if self.kind == "mean":
            return when(
                in_group,
                zero_if_null(avg(self.source).over(window.rowsBetween(-size, -1))),
            )
        previous = when(in_group, lag(self.source).over(window))
        return zero_if_null(
            previous if self.kind == "previous" else col(self.source) - previous
        )


HISTORY_FEATURES = {
    "prev_is_merged": Lookback("previous", LABEL),
    "roll_merge_rate": Lookback("mean", LABEL),
    "delta_complexity": Lookback("change", "complexity_score"),
    "prev_reviewer_cnt": Lookback("previous", "reviewer_count"),
    "event_review_requested": Lookback("previous", "event_review_requested_current"),
    "prev_sentiment": Lookback("previous", "sent_rb"),
    "roll_sentiment": Lookback("mean", "sent_rb"),
}


def with_history(
    prs: DataFrame, features: Sequence[str], key: str = "repo_id", size: int = 3
) -> DataFrame:
    """Add the named history features in a single ordered pass. Rows with a null ``key`` belong to no group."""
    in_group = col(key).isNotNull()

    def build_feature_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            name: HISTORY_FEATURES[name].over(window, size, in_group)
            for name in features
        }

    return with_lookback(prs, [key], CREATION_ORDER, size, build_feature_columns)


def _time_sort_key(timestamp_col: str) -> Column:
    """Convert a timestamp to a numeric sort key that orders nulls last."""
    return coalesce(unix_micros(timestamp_col), lit(2**63 - 1))


def compute_history_upserts(
    table: KeyedTable, arrived: DataFrame, features: Sequence[str], size: int = 3
) -> DataFrame:
    """Compute the rows to upsert into a history feature table for new or updated pull requests.

    The table is keyed by ``id`` and also supports lookups by group key. ``arrived`` has one row per id, with the
    stored columns other than ``features``, and should be materialized. Only affected groups are read. Each is
    recomputed from the earliest creation time of a row entering or leaving it, and only rows that differ from
    their stored version are returned.
    """
    key = table.also_by
    row_struct = struct(*table.schema.names)
    existing_df = table.lookup(arrived.select("id")).select(
        "id", row_struct.alias("_before")
    )
    updates_df = materialize(arrived.join(existing_df, "id", "left"))
    change_times = updates_df.select(key, "created_at").union(
        updates_df.select(f"_before.{key}", "_before.created_at")
    )
    affected_groups = materialize(
        change_times.dropna(subset=key)
        .groupBy(key)
        .agg(F.min(_time_sort_key("created_at")).alias("_since"))
    )

    stored_df = materialize(table.lookup(affected_groups.select(key))).select(
        *arrived.columns, row_struct.alias("_before")
    )
    history_df = join_lookup(stored_df, affected_groups, [key])
    history_df = history_df.withColumn(
        "_settled", _time_sort_key("created_at") < col("_since")
    ).drop("_since")
    affected_df = history_df.filter("NOT _settled").join(arrived, "id", "left_anti")
    # Spark applies this limit before the shuffle, so each task shuffles only its latest ``size`` rows per group.
    latest_first = Window.partitionBy(key).orderBy(*map(desc, CREATION_ORDER))
    lookback_df = history_df.filter("_settled").withColumn(
        "_age", row_number().over(latest_first)
    )
    lookback_df = lookback_df.filter(col("_age") <= size).drop("_age")

    combined_df = (
        updates_df.withColumn("_settled", lit(False))
        .unionByName(affected_df)
        .unionByName(lookback_df)
    )
    recomputed_df = with_history(combined_df, features, key, size).filter(
        "NOT _settled"
    )
    return recomputed_df.filter(~row_struct.eqNullSafe(col("_before"))).select(
        *table.schema.names
    )
