"""The seven feature sets compared in the study, from size only (A) to all features (G)."""

from __future__ import annotations

from dataclasses import dataclass, replace
from typing import Literal

from pyspark.sql import Column
from pyspark.sql.functions import concat, expr

from mergecast.operators.encoding import TASK_FLAG_PREFIX, one_hot


@dataclass(frozen=True)
class FeatureSet:
    """A model's input features and cross-validation strategy.

    ``time`` folds are consecutive blocks of repositories; ``agst`` folds hold out whole agents. If
    ``uses_tasks`` is set, a one-hot flag is appended for each entry of ``task_types``.
    """

    name: str
    cv_type: Literal["time", "agst"]
    columns: tuple[str, ...]
    uses_tasks: bool = False
    task_types: tuple[str, ...] = ()

    @property
    def features(self) -> tuple[str, ...]:
        """All feature names, in vector order."""
        return (*self.columns, *(TASK_FLAG_PREFIX + task for task in self.task_types))

    @property
    def source_columns(self) -> tuple[str, ...]:
        """The columns that ``vector`` reads."""
        return (*self.columns, "task_type") if self.uses_tasks else self.columns

    def for_tasks(self, task_types: tuple[str, ...]) -> FeatureSet:
        """Return a copy with the given task types, or this set unchanged if it does not use task flags."""
        return replace(self, task_types=task_types) if self.uses_tasks else self

    def vector(self, keep_nulls: bool = False) -> Column:
        """Assemble the features into an array of doubles. Nulls are imputed with 0 here unless ``keep_nulls``."""
        template = "double(`{}`)" if keep_nulls else "coalesce(double(`{}`), 0)"
        values = expr(
            f"array({', '.join(template.format(column) for column in self.columns)})"
        )
        if not self.task_types:
            return values
        return concat(
            values, one_hot("task_type", self.task_types).cast("array<double>")
        )


# Ordered feature columns for each set, excluding the one-hot task flags.
_FEATURES_A = ("complexity_score",)
_FEATURES_B = (*_FEATURES_A, "roll_merge_rate", "prev_is_merged")
_FEATURES_C = (*_FEATURES_B, "prev_sentiment", "delta_complexity")
_FEATURES_D = (
    "log_additions",
    "log_deletions",
    "log_changes",
    "log_num_files",
    "delta_complexity",
    "commit_count",
    *_FEATURES_B,
    "prev_sentiment",
    "roll_sentiment",
)
_FEATURES_E = (
    *_FEATURES_D,
    "agent_global_rate",
    "agent_task_rate",
    "repo_log_stars",
    "repo_log_forks",
)
_FEATURES_F = (
    *_FEATURES_E,
    "user_followers",
    "follower_ratio",
    "has_linked_issue",
    "title_len",
    "body_len",
    "title_words",
    "has_body",
    "has_emoji",
    "prev_reviewer_cnt",
    "day_of_week",
    "hour_of_day",
    "is_weekend",
    "event_review_requested",
)
_FEATURES_G = (
    *_FEATURES_F,
    "approved_count",
    "has_approval",
    "reviewer_count",
    "was_revised",
    "pr_comment_count",
)

SET_A = FeatureSet("A_baseline_time", "time", _FEATURES_A)
SET_B = FeatureSet("B_history_time", "time", _FEATURES_B)
SET_C = FeatureSet("C_sentiment_time", "time", _FEATURES_C)
SET_D = FeatureSet("D_real_churn_time", "time", _FEATURES_D, uses_tasks=True)
SET_E = FeatureSet("E_agent_repo_agst", "agst", _FEATURES_E, uses_tasks=True)
SET_F = FeatureSet("F_context_user_agst", "agst", _FEATURES_F, uses_tasks=True)
SET_G = FeatureSet("G_oracle_agst", "agst", _FEATURES_G, uses_tasks=True)

FEATURE_SETS = (SET_A, SET_B, SET_C, SET_D, SET_E, SET_F, SET_G)

# Learners to evaluate under each cross-validation strategy.
LEARNERS = {"time": ("gb", "xgb"), "agst": ("gb",)}
