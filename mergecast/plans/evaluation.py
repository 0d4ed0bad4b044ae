"""Jobs that evaluate how well scores and models discriminate between merged and unmerged pull requests."""

from __future__ import annotations

import hashlib
from dataclasses import asdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    count_if,
    date_from_unix_date,
    get,
    lit,
    posexplode,
    unix_date,
    when,
)

from mergecast.concurrency import map_concurrently
from mergecast.functions.numbers import (
    to_indicator,
    log_loss,
    round_for_ranking,
    zero_if_null,
    sigmoid,
)
from mergecast.functions.times import utc_month
from mergecast.operators import logistic, trees
from mergecast.operators.encoding import count_outcomes
from mergecast.operators.feature_sets import FEATURE_SETS, LEARNERS, SET_D, FeatureSet
from mergecast.operators.joins import reindex_report
from mergecast.operators.metrics import exact_auc, unpivot, summarize_folds
from mergecast.operators.pull_requests import LABEL
from mergecast.operators.trees import Ensemble
from mergecast.plans.experiments import (
    CrossValidation,
    Holdout,
    ModelSpec,
    TrainingData,
    Trial,
    fold_column,
    materialize_study_rows,
    build_fold_model_spec,
)
from mergecast.plans.features import Features
from mergecast.plans.sentiment import load_text_model
from mergecast.plans.training import SIZE_AND_HISTORY_FEATURES, SIZE_FEATURES
from mergecast.settings import DEFAULTS, StudySettings
from mergecast.sources.keyed_table import KeyedTable
from mergecast.sources.reports import write_report, write_table
from mergecast.sources.storage import (
    join_path,
    materialize,
    resolve_output_folder,
    create_local_dataframe,
    ensure_min_partitions,
)

# Feature columns by baseline name. The baseline with no features predicts the majority class.
BASELINES = {
    "majority_class": (),
    "logistic_complexity": SIZE_FEATURES,
    "logistic_with_roll_merge_rate": SIZE_AND_HISTORY_FEATURES,
}

STUDY_TRIALS = tuple(
    Trial(s, learner, s.cv_type)
    for s in FEATURE_SETS
    for learner in LEARNERS[s.cv_type]
)


def build_study_data(features: Features) -> TrainingData:
    """Build the training data for all seven feature sets, with fold assignments for both CV protocols."""
    return TrainingData(features, FEATURE_SETS, LEARNERS)


def cross_validate(
    spark: SparkSession, input_dir: str, settings: StudySettings = DEFAULTS
) -> DataFrame:
    """Return the held-out AUC for each feature set, learner and fold."""
    data = build_study_data(Features.read(spark, input_dir, settings))
    return CrossValidation(data, STUDY_TRIALS).fold_aucs().drop("trial")


def write_metrics_table(fold_aucs: DataFrame, folder: str, n_folds: int) -> DataFrame:
    """Write ``metrics_table4``: one row per feature set with each learner's AUC mean and standard deviation."""
    metric_columns = (
        F.max(when(col("learner") == learner, col(metric))).alias(f"{learner}_{metric}")
        for learner in ("gb", "xgb")
        for metric in ("auc_mean", "auc_std")
    )
    summary = summarize_folds(fold_aucs, ["model", "cv_type", "learner"], n_folds)
    return write_report(
        summary.groupBy("model", "cv_type").agg(*metric_columns),
        folder,
        "metrics_table4",
        ["model"],
    )


def metrics_table(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: StudySettings = DEFAULTS,
) -> DataFrame:
    """Write the study's main report: cross-validated AUC of feature sets A to G for both boosted learners."""
    folder = resolve_output_folder(spark, output_dir, "reports")
    return write_metrics_table(
        cross_validate(spark, input_dir, settings), folder, settings.n_folds
    )


def cross_validate_baselines(df: DataFrame, n_folds: int) -> DataFrame:
    """Return each baseline's AUC mean and standard deviation across the ``time`` folds of the study rows."""
    spark = df.sparkSession
    fold_col = col(fold_column("time"))

    def fit_baseline(run: tuple[str, int]) -> logistic.LogisticModel:
        name, test_fold = run
        train_df = df.filter(fold_col != test_fold)
        return (
            logistic.fit_logistic(train_df, BASELINES[name])
            if BASELINES[name]
            else logistic.fit_majority(train_df)
        )

    runs = [(name, fold) for name in BASELINES for fold in range(n_folds)]
    models = dict(zip(runs, map_concurrently(spark, fit_baseline, runs)))
    scores = {
        name: get(
            array(*(models[name, fold].log_odds() for fold in range(n_folds))), fold_col
        )
        for name in BASELINES
    }
    scored = unpivot(df.withColumn("fold", fold_col), ["fold", LABEL], "model", scores)
    summary = summarize_folds(
        exact_auc(scored, "value", ["model", "fold"]), ["model"], n_folds
    )
    return materialize(
        reindex_report(summary, "model", BASELINES).select(
            "model", "auc_mean", "auc_std"
        )
    )


def write_baseline_comparison(report: DataFrame, folder: str) -> DataFrame:
    """Write ``baseline_comparison``, simplest model first."""
    baseline_order = array_position(lit(list(BASELINES)), col("model"))
    return write_report(report, folder, "baseline_comparison", [baseline_order])


def baseline_comparison(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: StudySettings = DEFAULTS,
) -> DataFrame:
    """Write the cross-validated AUC of the baselines: a majority-class model and two logistic regressions."""
    df = materialize_study_rows(
        Features.read(spark, input_dir, settings), SIZE_AND_HISTORY_FEATURES, ["time"]
    )
    report = cross_validate_baselines(df, settings.n_folds)
    return write_baseline_comparison(
        report, resolve_output_folder(spark, output_dir, "reports")
    )


def _agent_outcomes(prs: DataFrame) -> DataFrame:
    """Return ``merge_rate`` and ``n_prs`` for each non-null agent that has both classes, as AUC requires."""
    counts = count_outcomes(prs.filter(col("agent").isNotNull()), "agent")
    eligible_agents = counts.filter(
        (col("n_merged") > 0) & (col("n_merged") < col("n_prs"))
    )
    return eligible_agents.select(
        "agent", (col("n_merged") / col("n_prs")).alias("merge_rate"), "n_prs"
    )


def agent_profile(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ``agent_profile``: PR count and merge rate of each agent with both merged and unmerged pull requests."""
    outcomes = _agent_outcomes(Features.read(spark, input_dir).select("agent", LABEL))
    return write_report(
        outcomes,
        resolve_output_folder(spark, output_dir, "reports"),
        "agent_profile",
        ["agent"],
    )


def write_per_agent_auc(data: TrainingData, model: Ensemble, folder: str) -> DataFrame:
    """Write ``per_agent_auc_model_d`` for a model trained on feature set D."""
    aucs = exact_auc(data.scored(SET_D, model), "probability", ["agent"]).dropna(
        subset=["agent", "auc"]
    )
    n_prs = col("n_merged") + col("n_unmerged")
    report = aucs.select(
        "agent",
        "auc",
        (col("n_merged") / n_prs).alias("merge_rate"),
        n_prs.alias("n_prs"),
    )
    return write_report(report, folder, "per_agent_auc_model_d", ["agent"])


def per_agent_auc(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: StudySettings = DEFAULTS,
) -> DataFrame:
    """Write the per-agent AUC of a single set D model. The scores are in-sample, so the AUC is optimistic."""
    data = TrainingData(Features.read(spark, input_dir, settings), [SET_D])
    [model] = data.fit(ModelSpec(SET_D))
    return write_per_agent_auc(
        data, model, resolve_output_folder(spark, output_dir, "reports")
    )


def held_out_agent_auc(
    spark: SparkSession, input_dir: str, settings: StudySettings = DEFAULTS
) -> DataFrame:
    """Return each agent's AUC from a set D model trained without that agent, along with the in-sample AUC."""
    data = TrainingData(Features.read(spark, input_dir, settings), [SET_D], ["agst"])
    trial = Trial(SET_D, "gb", "agst")
    cv = CrossValidation(data, [trial], also=[ModelSpec(SET_D)])
    scores = {
        "held_out_auc": cv.log_odds(trial),
        "in_sample_auc": trees.log_odds(cv.other_models[0], data.vector(SET_D)),
    }
    df = ensure_min_partitions(data.rows).withColumn("fold", col(fold_column("agst")))
    aucs = exact_auc(
        unpivot(df, ["agent", "fold", LABEL], "kind", scores),
        "value",
        ["agent", "fold", "kind"],
    )
    pivoted_aucs = aucs.groupBy("agent", "fold").pivot("kind", list(scores)).max("auc")
    report = _agent_outcomes(data.rows).join(pivoted_aucs, "agent")
    return report.select("agent", "fold", "n_prs", "merge_rate", *scores)


def out_of_fold_predictions(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: StudySettings = DEFAULTS,
) -> DataFrame:
    """Write each pull request's out-of-fold merge probability from feature set D, for error analysis."""
    data = TrainingData(Features.read(spark, input_dir, settings), [SET_D], ["time"])
    trial = Trial(SET_D, "gb", "time")
    probability = sigmoid(CrossValidation(data, [trial]).log_odds(trial)).alias(
        "probability"
    )
    predictions = ensure_min_partitions(data.rows).select(
        "id", col(fold_column("time")).alias("fold"), LABEL, probability
    )
    return write_table(
        predictions,
        resolve_output_folder(spark, output_dir, "predictions"),
        "out_of_fold_predictions",
    )


def forward_validation(
    spark: SparkSession, input_dir: str, settings: StudySettings = DEFAULTS
) -> DataFrame:
    """Run walk-forward validation on set D, scoring each UTC month with a model trained on all earlier months."""
    data = TrainingData(Features.read(spark, input_dir, settings), [SET_D])
    timestamped_df = data.rows.dropna(subset="created_at")
    data = data.with_rows(
        timestamped_df.withColumn("month", unix_date(utc_month(col("created_at"))))
    )

    holdouts, n_train, n_train_merged = [], 0, 0
    for month, n_test, n_test_merged in sorted(
        count_outcomes(data.rows, "month").collect()
    ):
        if n_train:
            holdouts.append(
                Holdout(month, n_train, n_train_merged, n_test, n_test_merged)
            )
        n_train = n_train + n_test
        n_train_merged = n_train_merged + n_test_merged

    months = [holdout.part for holdout in holdouts if holdout.is_usable]
    models = dict(
        zip(
            months,
            data.fit(*(ModelSpec(SET_D, where=f"month < {month}") for month in months)),
        )
    )
    score = trees.held_out_log_odds(models, col("month"), data.vector(SET_D))
    aucs = exact_auc(
        ensure_min_partitions(data.rows).withColumn("score", score), "score", ["month"]
    )
    split_sizes = create_local_dataframe(
        spark,
        [(h.part, h.n_train, h.n_test, h.n_test_merged / h.n_test) for h in holdouts],
        "month int, n_train bigint, n_test bigint, test_merge_rate double",
    )
    return split_sizes.join(aucs, "month", "left").select(
        date_from_unix_date("month").alias("test_month"),
        "n_train",
        "n_test",
        "test_merge_rate",
        "auc",
    )


def boosting_curve(
    spark: SparkSession,
    input_dir: str,
    settings: StudySettings = DEFAULTS,
    eval_interval: int = 10,
) -> DataFrame:
    """Return a set D model's training loss, test loss and test AUC by number of trees, holding out fold 0."""
    data = TrainingData(Features.read(spark, input_dir, settings), [SET_D], ["time"])
    [model] = data.fit(build_fold_model_spec(SET_D, "gb", "time", 0))
    stages = sorted(
        {*range(eval_interval, settings.gb.n_trees, eval_interval), settings.gb.n_trees}
    )
    held_out = (col(fold_column("time")) == 0).alias("held_out")
    staged_scores = trees.staged_log_odds(model, data.vector(SET_D), stages).alias(
        "curve"
    )
    scored = materialize(
        ensure_min_partitions(data.rows).select(held_out, LABEL, staged_scores)
    )
    exploded = scored.select(
        "held_out", LABEL, posexplode("curve").alias("stage", "log_odds")
    )
    exploded = exploded.withColumn("n_trees", get(lit(stages), "stage"))

    loss = log_loss(col("log_odds"), col(LABEL))
    is_test = col("held_out")
    losses = exploded.groupBy("n_trees").agg(
        count_if(~is_test).alias("n_train"),
        count_if(is_test).alias("n_test"),
        avg(when(~is_test, loss)).alias("train_log_loss"),
        avg(when(is_test, loss)).alias("test_log_loss"),
    )
    aucs = exact_auc(exploded.filter(is_test), "log_odds", ["n_trees"]).select(
        "n_trees", col("auc").alias("test_auc")
    )
    curve = (
        create_local_dataframe(spark, zip(stages), "n_trees int")
        .join(losses, "n_trees", "left")
        .join(aucs, "n_trees", "left")
    )
    curve = materialize(curve.fillna(0, ["n_train", "n_test"]))
    best_n_trees = [
        row.n_trees for row in curve.orderBy("test_log_loss", "n_trees").take(1)
    ]
    return curve.withColumn("is_best", to_indicator(col("n_trees").isin(best_n_trees)))


def _run_fingerprint(features: Features, trial: Trial) -> str:
    """Return a hash of the settings, the trial, the text model and the raw input data.

    Derived values are not hashed because their floating-point rounding depends on summation order.
    """
    settings = features.settings
    tables = features.tables
    model_hash = (
        load_text_model(tables, settings).fingerprint
        if settings.text_model_dir
        else None
    )
    return hashlib.sha256(
        repr((asdict(settings), trial, model_hash, tables.checksums())).encode()
    ).hexdigest()[:32]


def cross_validate_resume(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: StudySettings = DEFAULTS,
    feature_set: FeatureSet = SET_D,
    learner: str = "gb",
    stop_after: int | None = None,
) -> DataFrame:
    """Cross-validate one model, fitting only the folds that have no result in ``output_dir`` yet.

    Each fold is checkpointed on completion under a fingerprint of the settings and input, so runs that differ in
    either cannot reuse it. ``stop_after`` limits the number of folds in this attempt. Returns all stored results.

    The first fold is fitted alone. Later folds are fitted in batches that share training passes and finish together.
    The batch size is the number of stored folds plus one, so work lost to an interruption is proportional to work saved.
    """
    features = Features.read(spark, input_dir, settings)
    trial = Trial(feature_set, learner, feature_set.cv_type)
    data = TrainingData(features, [feature_set], [feature_set.cv_type])
    path = join_path(
        resolve_output_folder(spark, output_dir, "cross-validation"),
        f"folds-{_run_fingerprint(features, trial)}",
    )
    schema = "fold int, attempt int, n_train bigint, n_test bigint, auc double"
    results = KeyedTable(spark, path, ["fold"], schema, n_buckets=1)
    attempt_by_fold = dict(results.read().select("fold", "attempt").collect())
    attempt = max(attempt_by_fold.values(), default=0) + 1
    pending_folds = [
        fold for fold in range(settings.n_folds) if fold not in attempt_by_fold
    ][:stop_after]
    n_stored = len(attempt_by_fold)
    while pending_folds:
        batch_size = n_stored + 1 if settings.trainer == "shared_passes" else 1
        folds = pending_folds[:batch_size]
        pending_folds = pending_folds[batch_size:]
        results.upsert(
            CrossValidation(data, [trial], folds)
            .fold_aucs()
            .withColumn("attempt", lit(attempt))
        )
        n_stored += len(folds)
    return results.read()


def raw_feature_scores(*names: str) -> dict[str, Column]:
    """Return raw features as score columns, with nulls replaced by 0 and rounding applied so that equal values tie."""
    return {name: round_for_ranking(zero_if_null(name)) for name in names}


def roc_auc(
    spark: SparkSession, input_dir: str, settings: StudySettings = DEFAULTS
) -> DataFrame:
    """Return the exact per-agent AUC of the rolling merge rate and of the complexity score."""
    scores = raw_feature_scores("roll_merge_rate", "complexity_score")
    prs = Features.read(spark, input_dir, settings).select("agent", LABEL, *scores)
    scored = unpivot(
        prs.filter(col("agent").isNotNull()), ["agent", LABEL], "score", scores
    )
    return exact_auc(scored, "value", ["score", "agent"]).drop("n_distinct")


def fold_summary(
    spark: SparkSession, input_dir: str, settings: StudySettings = DEFAULTS
) -> DataFrame:
    """Summarize the fold AUCs of raw feature scores under both CV protocols to isolate the protocol's effect."""
    scores = raw_feature_scores("roll_merge_rate", "prev_is_merged", "complexity_score")
    df = materialize_study_rows(
        Features.read(spark, input_dir, settings), scores, LEARNERS
    )
    fold_columns = {cv_type: col(fold_column(cv_type)) for cv_type in LEARNERS}
    df = unpivot(df, [LABEL, *scores], "cv_type", fold_columns).withColumnRenamed(
        "value", "fold"
    )
    aucs = exact_auc(
        unpivot(df, ["cv_type", "fold", LABEL], "score", scores),
        "value",
        ["score", "cv_type", "fold"],
    )
    return summarize_folds(aucs, ["score", "cv_type"], settings.n_folds)
