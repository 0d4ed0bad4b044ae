"""Training data preparation and cross-validation shared by the jobs that train models."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from copy import copy
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct

from mergecast.functions.numbers import sigmoid
from mergecast.operators import boosting, folds, mllib_boosting, trees
from mergecast.operators.encoding import count_outcomes
from mergecast.operators.feature_sets import FeatureSet
from mergecast.operators.metrics import exact_auc, unpivot
from mergecast.operators.pull_requests import CREATION_ORDER, LABEL
from mergecast.operators.trees import Ensemble
from mergecast.plans.features import Features
from mergecast.sources.storage import (
    materialize,
    create_local_dataframe,
    ensure_min_partitions,
)

_TRAINERS = {
    "shared_passes": boosting.fit_ensembles,
    "mllib": mllib_boosting.fit_ensembles,
}


def fold_column(cv_type: str) -> str:
    """Return the name of the fold column for a CV protocol."""
    return f"{cv_type}_fold"


def materialize_study_rows(
    features: Features, columns: Iterable[str], cv_types: Iterable[str] = ()
) -> DataFrame:
    """Materialize id, repository, agent, creation time, label, ``columns`` and a fold column per CV protocol.

    Folds are assigned on a narrow projection to avoid an extra shuffle of the feature columns.
    """
    settings = features.settings
    cv_types = sorted(set(cv_types))
    sort_keys = (settings.history_key, *CREATION_ORDER)
    base_columns = list(dict.fromkeys(["id", "repo_id", "agent", *sort_keys, LABEL]))
    folds_df = features.select(*base_columns)
    if "time" in cv_types:
        folds_df = folds.assign_stratified_folds(
            folds_df, sort_keys, settings.n_folds, fold_column("time")
        )
    if "agst" in cv_types:
        folds_df = folds.assign_stratified_group_folds(
            folds_df, "agent", settings.n_folds, fold_column("agst")
        )
    fold_columns = list(map(fold_column, cv_types))
    extras = [folds_df.select("id", *fold_columns)] if cv_types else []
    return materialize(
        features.select(
            *dict.fromkeys([*base_columns, *columns]), *fold_columns, extras=extras
        )
    )


class ModelSpec(NamedTuple):
    """Specification of a boosted model: its feature set, learner and a SQL predicate that filters its training rows."""

    feature_set: FeatureSet
    learner: str = "gb"
    where: str = "true"


class TrainingData:
    """All pull requests with the columns of the given feature sets, materialized once and reused across models."""

    def __init__(
        self,
        features: Features,
        feature_sets: Sequence[FeatureSet],
        cv_types: Iterable[str] = (),
        extra_columns: Iterable[str] = (),
    ):
        self.settings = features.settings
        uses_tasks = any(feature_set.uses_tasks for feature_set in feature_sets)
        self.task_types = features.task_types if uses_tasks else ()
        columns = tuple(
            dict.fromkeys(
                column for feature_set in feature_sets for column in feature_set.columns
            )
        )
        self._all_inputs = FeatureSet(
            "all", "time", columns, uses_tasks, self.task_types
        )
        self.rows = materialize_study_rows(
            features, [*self._all_inputs.source_columns, *extra_columns], cv_types
        )

    def names(self, feature_set: FeatureSet) -> tuple[str, ...]:
        """Return the set's feature names, including any one-hot flags for this dataset's task types."""
        return feature_set.for_tasks(self.task_types).features

    def vector(self, feature_set: FeatureSet) -> Column:
        """Return the set's feature vector as a column expression over ``rows``."""
        return feature_set.for_tasks(self.task_types).vector()

    def with_rows(self, df: DataFrame) -> TrainingData:
        """Return a copy with ``rows`` replaced by ``df``, which must be derived from the current rows."""
        derived = copy(self)
        derived.rows = df
        return derived

    def fit(self, *specs: ModelSpec) -> list[Ensemble]:
        """Train one model per spec in a single batch."""
        columns = self._all_inputs.columns
        flag_indices = tuple(range(len(columns), len(self._all_inputs.features)))
        fit_specs = [
            boosting.FitSpec(
                (
                    *map(columns.index, feature_set.columns),
                    *(flag_indices if feature_set.uses_tasks else ()),
                ),
                self.settings.learner(learner),
                predicate,
            )
            for feature_set, learner, predicate in specs
        ]
        trainer = _TRAINERS[self.settings.trainer]
        return trainer(
            self.rows,
            self._all_inputs.vector(),
            fit_specs,
            self.settings.seed,
            self.settings.max_bins,
        )

    def scored(self, feature_set: FeatureSet, model: Ensemble) -> DataFrame:
        """Return ``rows`` with the model's predicted merge ``probability``."""
        return ensure_min_partitions(self.rows).withColumn(
            "probability", sigmoid(trees.log_odds(model, self.vector(feature_set)))
        )


class Holdout(NamedTuple):
    """Total and merged row counts for one train/test split."""

    part: int
    n_train: int
    n_train_merged: int
    n_test: int
    n_test_merged: int

    @property
    def is_usable(self) -> bool:
        """Whether the test set is non-empty and the training set contains both classes."""
        return self.n_test > 0 and 0 < self.n_train_merged < self.n_train


def compute_fold_holdouts(df: DataFrame, cv_type: str, n_folds: int) -> list[Holdout]:
    """Compute the train and test counts for each fold of a CV protocol."""
    counts = {
        fold: (n_prs, n_merged)
        for fold, n_prs, n_merged in count_outcomes(df, fold_column(cv_type)).collect()
    }
    fold_counts = [counts.get(fold, (0, 0)) for fold in range(n_folds)]
    total, total_merged = map(sum, zip(*fold_counts))
    return [
        Holdout(fold, total - n_prs, total_merged - n_merged, n_prs, n_merged)
        for fold, (n_prs, n_merged) in enumerate(fold_counts)
    ]


def build_fold_model_spec(
    feature_set: FeatureSet, learner: str, cv_type: str, fold: int
) -> ModelSpec:
    """Build the spec for a model trained on every fold except ``fold``."""
    return ModelSpec(feature_set, learner, f"{fold_column(cv_type)} <> {fold}")


class Trial(NamedTuple):
    """A feature set and learner to evaluate under a CV protocol."""

    feature_set: FeatureSet
    learner: str
    cv_type: str


class CrossValidation:
    """Trains one model per trial and fold, with that fold held out.

    ``also`` lists additional models to train in the same passes; they are stored in ``other_models``.
    """

    def __init__(
        self,
        data: TrainingData,
        trials: Sequence[Trial],
        folds: Iterable[int] | None = None,
        also: Sequence[ModelSpec] = (),
    ):
        self.data, self.trials = data, trials
        n_folds = data.settings.n_folds
        selected_folds = set(range(n_folds) if folds is None else folds)
        self.holdouts = {
            cv_type: [
                holdout
                for holdout in compute_fold_holdouts(data.rows, cv_type, n_folds)
                if holdout.part in selected_folds
            ]
            for cv_type in {trial.cv_type for trial in trials}
        }
        runs = [
            (trial, h.part)
            for trial in trials
            for h in self.holdouts[trial.cv_type]
            if h.is_usable
        ]
        fitted_models = data.fit(
            *(build_fold_model_spec(*trial, fold) for trial, fold in runs), *also
        )
        self.models: dict[Trial, dict[int, Ensemble]] = {trial: {} for trial in trials}
        for (trial, fold), model in zip(runs, fitted_models):
            self.models[trial][fold] = model
        self.other_models = fitted_models[len(runs) :]

    def log_odds(self, trial: Trial) -> Column:
        """Return each row's out-of-fold log-odds, or null if no model could be trained for its fold."""
        fold_col = col(fold_column(trial.cv_type))
        return trees.held_out_log_odds(
            self.models[trial], fold_col, self.data.vector(trial.feature_set)
        )

    def fold_aucs(self) -> DataFrame:
        """Compute the split sizes and AUC per ``trial`` (zero-based index) and fold in a single scoring pass."""
        scores = {
            trial_index: struct(
                col(fold_column(trial.cv_type)).alias("fold"),
                self.log_odds(trial).alias("score"),
            )
            for trial_index, trial in enumerate(self.trials)
        }
        scored = unpivot(
            ensure_min_partitions(self.data.rows), [LABEL], "trial", scores
        ).select("trial", LABEL, "value.*")
        aucs = exact_auc(scored, "score", ["trial", "fold"])
        split_sizes = create_local_dataframe(
            self.data.rows.sparkSession,
            [
                (
                    trial_index,
                    feature_set.name,
                    cv_type,
                    learner,
                    h.part,
                    h.n_train,
                    h.n_test,
                    h.n_test_merged,
                )
                for trial_index, (feature_set, learner, cv_type) in enumerate(
                    self.trials
                )
                for h in self.holdouts[cv_type]
            ],
            "trial int, model string, cv_type string, learner string, fold int, "
            "n_train bigint, n_test bigint, n_test_merged bigint",
        )
        return materialize(
            split_sizes.join(aucs, ["trial", "fold"], "left").select(
                *split_sizes.columns, "auc"
            )
        )
