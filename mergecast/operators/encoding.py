"""One-hot and target encoding for the categorical columns agent and task type."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    broadcast,
    coalesce,
    col,
    count,
    expr,
    from_json,
    lit,
    try_divide,
)

from mergecast.functions.numbers import zero_if_null
from mergecast.operators.joins import join_lookup
from mergecast.operators.pull_requests import LABEL
from mergecast.sources.storage import materialize

RATE_COLUMNS = ("agent_global_rate", "agent_task_rate")
TASK_FLAG_PREFIX = "task_"


def collect_categories(df: DataFrame, column: str) -> tuple:
    """Return the column's distinct non-null values, sorted by code point, for use in feature names."""
    return tuple(
        sorted(df.select(column).dropna().distinct().toArrow()[column].to_pylist())
    )


def one_hot(column: str, categories: Sequence[str]) -> Column:
    """One-hot encode the column as an array with a 0/1 flag per category. Unknown values encode as all zeros."""
    # Slice each encoding out of one constant array to keep the generated code small for any number of categories.
    width = len(categories)
    template = expr(
        f"concat(array_repeat(0, {width - 1}), array(1), array_repeat(0, {width}))"
    )
    position = array_position(
        from_json(lit(json.dumps(list(categories))), "array<string>"), col(column)
    )
    return F.slice(template, (width + 1 - zero_if_null(position)).cast("int"), width)


def count_outcomes(prs: DataFrame, *keys: Column | str) -> DataFrame:
    """Count total (``n_prs``) and merged (``n_merged``) pull requests, grouped by the keys."""
    return prs.groupBy(*keys).agg(
        count("*").alias("n_prs"), F.sum(LABEL).alias("n_merged")
    )


def pooled_merge_rate() -> Column:
    """Return an aggregate expression for the pooled merge rate over ``count_outcomes`` rows."""
    return try_divide(F.sum("n_merged"), F.sum("n_prs"))


def _window_sum(name: str, *keys: str) -> Column:
    return F.sum(name).over(Window.partitionBy(*keys))


def compute_agent_rates(prs: DataFrame) -> DataFrame:
    """Compute the agent's overall and per-task merge rates for each observed (agent, task type) pair.

    Joining these rates back to the same pull requests leaks each row's own label.
    """
    return count_outcomes(prs, "agent", "task_type").select(
        "agent",
        "task_type",
        (_window_sum("n_merged", "agent") / _window_sum("n_prs", "agent")).alias(
            "agent_global_rate"
        ),
        (col("n_merged") / col("n_prs")).alias("agent_task_rate"),
    )


def with_out_of_fold_agent_rates(prs: DataFrame, fold_col: str = "fold") -> DataFrame:
    """Add both agent rates as out-of-fold target encodings.

    If the other folds have no matching pull request, the task rate falls back to the agent rate, which
    in turn falls back to the overall out-of-fold rate.
    """
    counts = materialize(count_outcomes(prs, "agent", "task_type", fold_col))

    def out_of_fold_rate(*keys: str) -> Column:
        n_merged, n_prs = (
            _window_sum(name, *keys) - _window_sum(name, *keys, fold_col)
            for name in ("n_merged", "n_prs")
        )
        return try_divide(n_merged, n_prs)

    fold_counts = counts.groupBy(fold_col).agg(
        F.sum("n_prs").alias("n_prs"), F.sum("n_merged").alias("n_merged")
    )
    overall_rates = fold_counts.select(fold_col, out_of_fold_rate().alias("_overall"))
    agent_rate = coalesce(out_of_fold_rate("agent"), "_overall")
    rates = counts.join(broadcast(overall_rates), fold_col).select(
        "agent",
        "task_type",
        fold_col,
        agent_rate.alias("agent_global_rate"),
        coalesce(out_of_fold_rate("agent", "task_type"), agent_rate).alias(
            "agent_task_rate"
        ),
    )
    return join_lookup(prs, materialize(rates), ["agent", "task_type", fold_col])
