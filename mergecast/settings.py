"""Study configuration and model hyperparameters."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Literal


def _require(condition: bool, message: str) -> None:
    if not condition:
        raise ValueError(message)


@dataclass(frozen=True)
class BoostingSettings:
    """Hyperparameters for a gradient-boosted tree ensemble.

    ``criterion`` selects splits by residual variance reduction or by second-order log loss reduction.
    ``min_leaf_weight`` is the minimum sum of Hessians p(1-p) in a leaf, and ``l2`` regularises leaf values.
    """

    n_trees: int = 300
    max_depth: int = 5
    learning_rate: float = 0.05
    subsample: float = 0.8
    min_leaf_rows: int = 10
    min_leaf_weight: float = 0.0
    l2: float = 0.0
    criterion: Literal["variance", "newton"] = "variance"

    def __post_init__(self) -> None:
        _require(self.n_trees >= 1, "n_trees must be at least 1")
        _require(1 <= self.max_depth <= 10, "max_depth must be from 1 to 10")
        _require(self.learning_rate > 0, "learning_rate must be positive")
        _require(0 < self.subsample <= 1, "subsample must be above 0 and at most 1")
        _require(self.min_leaf_rows >= 1, "min_leaf_rows must be at least 1")
        _require(
            self.min_leaf_weight >= 0 and self.l2 >= 0,
            "min_leaf_weight and l2 must not be negative",
        )
        _require(
            self.criterion in ("variance", "newton"),
            "criterion must be 'variance' or 'newton'",
        )


@dataclass(frozen=True)
class StudySettings:
    """Configuration that, together with the input tables, fully determines the study's results.

    ``history_key`` is the pull request column that partitions the history feature windows. ``gb`` is the
    primary learner and ``xgb`` the deeper, regularised one. ``text_model_dir`` is the path to an exported
    transformer; if unset, comments are scored with the ``sentiment_weights`` table.
    """

    history_key: str = "repo_id"
    rolling_window: int = 3
    n_folds: int = 5
    shap_sample: int = 5000
    top_features: int = 20
    seed: int = 42

    gb: BoostingSettings = BoostingSettings()
    xgb: BoostingSettings = BoostingSettings(
        n_trees=400,
        max_depth=6,
        min_leaf_rows=1,
        min_leaf_weight=1.0,
        l2=1.0,
        criterion="newton",
    )
    max_bins: int = 64
    trainer: Literal["shared_passes", "mllib"] = "shared_passes"

    text_model_dir: str | None = None
    sentiment_max_tokens: int = 128
    sentiment_batch_size: int = 64

    def __post_init__(self) -> None:
        for name in (
            "rolling_window",
            "shap_sample",
            "top_features",
            "sentiment_max_tokens",
            "sentiment_batch_size",
        ):
            _require(getattr(self, name) >= 1, f"{name} must be at least 1")
        _require(self.n_folds >= 2, "n_folds must be at least 2")
        _require(2 <= self.max_bins <= 255, "max_bins must be from 2 to 255")
        _require(
            self.trainer in ("shared_passes", "mllib"),
            "trainer must be 'shared_passes' or 'mllib'",
        )

    def learner(self, name: str) -> BoostingSettings:
        """Return the hyperparameters for the ``gb`` or ``xgb`` learner."""
        _require(
            name in ("gb", "xgb"), f"unknown learner {name!r}; choose 'gb' or 'xgb'"
        )
        return getattr(self, name)

    def require_repository_history(self) -> None:
        """Raise ``ValueError`` unless ``history_key`` is ``repo_id``, the only key incremental tables support."""
        _require(
            self.history_key == "repo_id", "stored history needs history_key 'repo_id'"
        )


DEFAULTS = StudySettings()
