"""Test the shared-pass trainer against a reference implementation, against MLlib, and across partitionings."""

import cProfile
import pickle
import socket
from dataclasses import fields, replace

import numpy as np
import pytest
from pyspark import cloudpickle
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from mergecast.functions.numbers import sigmoid
from mergecast.operators import boosting, histograms, mllib_boosting, trees
from mergecast.operators.boosting import SHARD_ROWS_SETTING, FitSpec, fit_ensembles
from mergecast.settings import DEFAULTS, BoostingSettings
from mergecast.sources.storage import create_local_dataframe
from tests.support import override_spark_conf, pairwise_auc

ALL_FEATURES = (0, 1, 2, 3, 4)
FAST_SETTINGS = BoostingSettings(n_trees=20, max_depth=3)


def make_data(n_rows, seed=0):
    """Generate labeled data with two informative, interacting features, two binary flags and a constant."""
    rng = np.random.default_rng(seed)
    numeric = rng.integers(-9, 10, (2, n_rows)) / 4
    flags = rng.integers(2, size=(2, n_rows))
    inputs = np.column_stack([*numeric, *flags, np.ones(n_rows)])
    log_odds = inputs[:, 0] + inputs[:, 0] * inputs[:, 1] + inputs[:, 2]
    return inputs, (rng.logistic(size=n_rows) < log_odds).astype(int)


def make_training_df(spark, inputs, labels):
    rows = zip(range(len(labels)), inputs.tolist(), labels.tolist())
    return create_local_dataframe(
        spark, rows, "id bigint, features array<double>, is_merged int"
    )


def fit(df, *specs, seed=42):
    return fit_ensembles(df, col("features"), specs, seed)


def models_equal(first, second):
    return all(
        np.array_equal(getattr(first, field.name), getattr(second, field.name))
        for field in fields(first)
    )


def reference_log_odds(inputs, labels, settings):
    """Return training log-odds from exact greedy boosting, which tries every threshold of every feature."""
    log_odds = np.full(len(labels), np.log(labels.mean() / (1 - labels.mean())))
    for _ in range(settings.n_trees):
        prob = 1 / (1 + np.exp(-log_odds))
        residual, hessian = labels - prob, prob * (1 - prob)

        def score_node(mask):
            weight = (
                hessian[mask].sum() + settings.l2
                if settings.criterion == "newton"
                else mask.sum()
            )
            large_enough = (
                mask.sum() >= settings.min_leaf_rows
                and hessian[mask].sum() >= settings.min_leaf_weight
            )
            return residual[mask].sum() ** 2 / weight if large_enough else -np.inf

        leaves = [np.ones(len(labels), bool)]
        for _ in range(settings.max_depth):
            parents, leaves = leaves, []
            for node in parents:
                splits = [
                    (node & (x <= threshold), node & (x > threshold))
                    for x in inputs.T
                    for threshold in np.unique(x)
                ]
                best = max(splits, key=lambda children: sum(map(score_node, children)))
                leaves += (
                    best
                    if sum(map(score_node, best)) > score_node(node) + 1e-7
                    else [node]
                )
        for leaf in leaves:
            log_odds[leaf] += (
                settings.learning_rate
                * residual[leaf].sum()
                / (hessian[leaf].sum() + settings.l2)
            )
    return log_odds


@pytest.mark.parametrize("learner", ["gb", "xgb"])
def test_matches_reference_implementation(spark, learner):
    inputs, labels = make_data(600)
    settings = replace(DEFAULTS.learner(learner), n_trees=8, max_depth=3, subsample=1.0)
    [model] = fit(
        make_training_df(spark, inputs, labels), FitSpec(ALL_FEATURES, settings)
    )
    assert model.log_odds(inputs) == pytest.approx(
        reference_log_odds(inputs, labels, settings), abs=1e-5
    )


def test_every_tree_is_fitted_to_the_latest_residuals(spark):
    inputs, labels = make_data(600)
    [model] = fit(
        make_training_df(spark, inputs, labels),
        FitSpec(ALL_FEATURES, replace(FAST_SETTINGS, n_trees=40, subsample=1.0)),
    )
    log_odds = np.full(len(labels), model.base)
    for leaf in model.leaves(inputs):
        prob = 1 / (1 + np.exp(-log_odds))
        step = (
            np.bincount(leaf, labels - prob)[leaf]
            / np.bincount(leaf, prob * (1 - prob))[leaf]
        )
        assert model.value[leaf] == pytest.approx(0.05 * step, abs=1e-5)
        assert np.array_equal(model.cover[leaf], np.bincount(leaf)[leaf])
        log_odds += model.value[leaf]


def test_trees_respect_hyperparameters(spark):
    [model] = fit(
        make_training_df(spark, *make_data(3000)),
        FitSpec(ALL_FEATURES, replace(FAST_SETTINGS, min_leaf_rows=150)),
    )
    assert len(model.roots) == 20
    assert model.cover.min() >= 150
    assert np.diff([*model.roots, len(model.feature)]).max() <= 15
    assert model.cover[model.roots] == pytest.approx(2400, abs=100)
    assert len(set(model.cover[model.roots])) > 10
    assert trees.impurity_importance(model, 5)[4] == 0


def test_held_out_auc_matches_mllib(spark):
    df, (inputs, labels) = make_training_df(spark, *make_data(3000)), make_data(
        3000, seed=1
    )
    settings = BoostingSettings(n_trees=30, max_depth=4, learning_rate=0.1)
    models = fit(df, FitSpec(ALL_FEATURES, settings))
    models += mllib_boosting.fit_ensembles(
        df.coalesce(1), col("features"), [FitSpec(ALL_FEATURES, settings)]
    )
    auc, mllib_auc = (pairwise_auc(labels, model.log_odds(inputs)) for model in models)
    assert auc > 0.83
    assert auc > mllib_auc - 0.005


def test_model_is_independent_of_partitioning_and_other_models(spark, monkeypatch):
    df = make_training_df(spark, *make_data(900))
    subset_spec = FitSpec((2, 0), FAST_SETTINGS, "id % 3 <> 0")
    [standalone_model] = fit(df, subset_spec)
    assert not models_equal(standalone_model, fit(df, subset_spec, seed=43)[0])

    monkeypatch.setattr(boosting, "_FAN_IN", 2)
    with override_spark_conf(
        spark,
        {SHARD_ROWS_SETTING: 300, "spark.sql.execution.arrow.maxRecordsPerBatch": 70},
    ):
        _, shared_pass_model = fit(
            df.repartition(5, F.hash("id")),
            FitSpec(ALL_FEATURES, replace(DEFAULTS.xgb, n_trees=3)),
            subset_spec,
        )
    assert models_equal(standalone_model, shared_pass_model)


def test_mid_sized_table_is_sharded_and_matches_single_task_model(spark, monkeypatch):
    df = make_training_df(spark, *make_data(25_001))
    spec = FitSpec(ALL_FEATURES, replace(FAST_SETTINGS, n_trees=2))
    with override_spark_conf(spark, {SHARD_ROWS_SETTING: 25_001}):
        [single_task_model] = fit(df, spec)
    monkeypatch.delattr(boosting, "_grow_in_task")
    assert models_equal(single_task_model, fit(df, spec)[0])


def test_pass_over_few_shards_runs_in_one_stage(spark):
    df = make_training_df(spark, *make_data(600))
    sc = spark.sparkContext

    def count_stages(n_trees):
        sc.setLocalProperty("spark.jobGroup.id", group := f"stages of {n_trees} trees")
        try:
            fit(df, FitSpec(ALL_FEATURES, replace(FAST_SETTINGS, n_trees=n_trees)))
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        tracker = sc.statusTracker()
        return sum(
            len(tracker.getJobInfo(job).stageIds)
            for job in tracker.getJobIdsForGroup(group)
        )

    with override_spark_conf(
        spark, {SHARD_ROWS_SETTING: 300, "spark.sql.adaptive.enabled": False}
    ):
        assert count_stages(5) - count_stages(1) == 4 * FAST_SETTINGS.max_depth


def test_many_models_use_fewer_shards_and_match_single_task_models(spark, monkeypatch):
    df = make_training_df(spark, *make_data(800))
    settings = replace(FAST_SETTINGS, n_trees=2)
    conditions = ("true", "id % 2 = 0", "id % 3 = 0", "id < 0")
    specs = [
        FitSpec(columns, settings, where)
        for columns in (ALL_FEATURES, (0,), (2, 3), (4, 1))
        for where in conditions
    ]
    single_task_models = fit(df, *specs)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 4)
    with override_spark_conf(spark, {SHARD_ROWS_SETTING: 100}):
        assert boosting._plan_task_layout(spark, 800, len(specs)) == (2, 2)
        assert boosting._plan_task_layout(spark, 100_000_000, len(specs)) == (50, 1)
        assert all(map(models_equal, single_task_models, fit(df, *specs)))


def test_cached_blocks_prune_unused_columns_and_bit_pack_flags():
    rng = np.random.default_rng(0)
    n_rows = 10_001
    numeric_cols = [3, 7]
    flag_cols = list(range(40, 56))
    bins = np.vstack(
        [rng.integers(width, size=(40, n_rows), dtype=np.uint8) for width in (64, 2)]
    )
    block = {0: (bins, np.ones(n_rows, bool), np.arange(n_rows, dtype=np.uint64))}
    compact = boosting._compact_block({0: (numeric_cols, flag_cols)}, block)
    assert len(pickle.dumps(compact)) < 14 * n_rows
    assert np.array_equal(
        boosting._expanded(compact)[0][0][numeric_cols + flag_cols],
        bins[numeric_cols + flag_cols],
    )


def test_large_histograms_are_merged_before_they_are_collected(spark, monkeypatch):
    df = make_training_df(spark, *make_data(600))
    spec = FitSpec(ALL_FEATURES, replace(FAST_SETTINGS, n_trees=2))
    [expected] = fit(df, spec)
    merge_calls, merge = [], boosting._merge_by_model
    monkeypatch.setattr(
        boosting, "_merge_by_model", lambda *args: merge_calls.append(1) or merge(*args)
    )
    # Two shards of 43 bins exceed this limit at the third tree level, where two nodes need histograms.
    monkeypatch.setattr(boosting, "_MAX_COLLECTED_CELLS", 100)
    with override_spark_conf(spark, {SHARD_ROWS_SETTING: 300}):
        assert models_equal(expected, fit(df, spec)[0])
    assert len(merge_calls) == 2


def test_histogram_is_built_only_for_smaller_child(spark, monkeypatch):
    row_counts = []
    split = boosting._EnsembleBuilder.split

    def spy_split(builder, step, sums):
        row_counts.append(sums[2].sum() // len(ALL_FEATURES))
        split(builder, step, sums)

    monkeypatch.setattr(boosting._EnsembleBuilder, "split", spy_split)
    with override_spark_conf(spark, {SHARD_ROWS_SETTING: 300}):
        fit(
            make_training_df(spark, *make_data(600)),
            FitSpec(ALL_FEATURES, replace(FAST_SETTINGS, n_trees=1, subsample=1.0)),
        )
    assert row_counts[0] == 600
    assert 0 < max(row_counts[1:]) <= 300


def test_leaf_row_counts_are_exact_at_max_depth(spark):
    inputs, labels = make_data(3000)
    settings = replace(DEFAULTS.xgb, n_trees=2, max_depth=10, subsample=1.0)
    with override_spark_conf(spark, {SHARD_ROWS_SETTING: 1500}):
        [model] = fit(
            make_training_df(spark, inputs, labels), FitSpec(ALL_FEATURES, settings)
        )
    for leaf in model.leaves(inputs):
        assert len(set(leaf)) > 64
        assert np.array_equal(model.cover[leaf], np.bincount(leaf)[leaf])


def test_small_blocks_are_coalesced_within_size_limits(monkeypatch):
    sampling_values = np.arange(150_000, dtype=np.uint64)
    small_blocks = [
        {0: (np.zeros((1, 10_000), np.uint8), chunk % 2 == 0, chunk)}
        for chunk in np.split(sampling_values, 15)
    ]
    coalesced = [block[0] for block in boosting._coalesce_blocks(small_blocks)]
    assert [bins.shape[1] for bins, _, _ in coalesced] == [60_000, 60_000, 30_000]
    assert np.array_equal(
        np.concatenate([chunk for *_, chunk in coalesced]), sampling_values
    )
    monkeypatch.setattr(boosting, "_MAX_BLOCK_BYTES", 300_000)
    assert len(list(boosting._coalesce_blocks(small_blocks))) == 5


def test_pass_function_is_not_serialized_with_every_job(spark):
    cached_run_pass = boosting._cache_on_workers(spark, boosting._run_pass)
    assert (
        len(cloudpickle.dumps(cached_run_pass))
        < len(cloudpickle.dumps(boosting._run_pass)) / 3
    )
    assert (
        spark.sparkContext.parallelize(range(4), 2)
        .map(lambda _: list(cached_run_pass({}, [])))
        .collect()
        == [[]] * 4
    )


def test_low_cardinality_models_skip_distributed_passes_with_same_result(
    spark, monkeypatch
):
    df = make_training_df(spark, *make_data(10_000))
    xgb_settings = replace(DEFAULTS.xgb, n_trees=4)
    specs = [
        FitSpec((2, 0), FAST_SETTINGS),
        FitSpec((0, 4, 3), xgb_settings, "id % 3 = 0"),
        FitSpec((1,), FAST_SETTINGS, "id < 0"),
    ]
    expected = fit(df, *specs)
    monkeypatch.delattr(boosting, "_grow_across_shards")
    with override_spark_conf(spark, {SHARD_ROWS_SETTING: 3000}):
        assert all(map(models_equal, expected, fit(df, *specs)))


def test_weighted_histogram_is_exact_for_billions_of_rows():
    bins = np.array([[0, 1, 1]], np.uint8)
    bundles = [[(0, 2)]]
    nodes = np.array([1, 2, 0], np.uint8)
    args = (
        bins,
        bundles,
        nodes,
        histograms.pack_row_statistics(
            np.array([0.3, -2, 1]), np.array([True, False, True])
        ),
        2,
    )
    weighted = histograms.weighted_histogram(*args, np.full(3, 10**10 + 1))
    assert np.array_equal(weighted, histograms.histogram(*args) * (10**10 + 1))


def grow_locally(bins, labels, *specs):
    """Run all training passes over one block of binned rows and return the builders by model index."""
    edges = [np.arange(column.max()) + 0.5 for column in bins]
    builders = {
        model_id: boosting._EnsembleBuilder(spec, edges, 0, 0.0, 42)
        for model_id, spec in enumerate(specs)
    }
    block = {
        0: (
            bins,
            labels,
            np.random.default_rng(0).integers(2**64, size=len(labels), dtype=np.uint64),
        )
    }
    return dict(
        boosting._grow_in_task(
            builders, boosting._group_models(builders, 1), 0, [block]
        )
    )


def test_flags_are_aggregated_per_byte_and_yield_per_column_sums(monkeypatch):
    rng = np.random.default_rng(0)
    widths = [2, 64, 1, *[2] * 14, 5]
    bins = np.array([rng.integers(width, size=3000) for width in widths], np.uint8)
    labels = rng.random(3000) < 0.5
    column_sets = [tuple(range(18)), (16, 1, 2, 0), (17,)]
    stump = BoostingSettings(n_trees=1, max_depth=1, subsample=1.0)
    root_args = (
        np.ones(3000, np.uint8),
        histograms.pack_row_statistics(np.zeros(3000), labels),
        1,
    )
    expected = {
        cols: histograms.histogram(
            bins, histograms.bundle_columns(cols, widths), *root_args
        )
        for cols in column_sets
    }

    column_counts = []
    actual = {}
    histogram = histograms.histogram
    monkeypatch.setattr(
        histograms,
        "histogram",
        lambda *args: column_counts.append(len(args[0])) or histogram(*args),
    )
    monkeypatch.setattr(
        boosting._EnsembleBuilder,
        "split",
        lambda builder, _, sums: actual.update({builder.fit.columns: sums}),
    )
    grow_locally(bins, labels, *(FitSpec(cols, stump) for cols in column_sets))
    assert column_counts == [4, 3, 1]
    assert all(np.array_equal(actual[cols], expected[cols]) for cols in column_sets)


def test_job_bins_only_training_rows_of_its_models(spark):
    df = spark.range(10).selectExpr(
        "array(double(id)) AS features",
        "array(true, id < 4) AS trains",
        "id > 2 AS merged",
        "id AS draw",
    )
    invalid_edges = [None]
    model_edges = [np.array([1.5])]
    [block] = boosting._blocks(
        df, [invalid_edges, model_edges], [{0: (1, 0.0)}], 1
    ).collect()
    assert list(block) == [1]
    assert sorted(block[1][0][0]) == [0, 0, 1, 1]


def test_pass_reads_subsample_bitmasks_instead_of_sampling_values(monkeypatch):
    rng = np.random.default_rng(0)
    sizes = []
    run_pass = boosting._run_pass

    def spy_run_pass(requests, cached):
        sizes.append(len(pickle.dumps(cached := list(cached))))
        return run_pass(requests, cached)

    monkeypatch.setattr(boosting, "_run_pass", spy_run_pass)
    bins = rng.integers(64, size=(2, 10_000), dtype=np.uint8)
    labels = rng.random(10_000) < 0.5
    [builder] = grow_locally(bins, labels, FitSpec((0, 1), FAST_SETTINGS)).values()
    assert max(sizes) < 12 * 10_000
    assert builder.leaf_sums[:, 2].sum(axis=1) == pytest.approx(8000, abs=200)


def test_short_tasks_disable_tcp_delayed_ack(spark):
    cached_run_pass = boosting._cache_on_workers(spark, boosting._run_pass)

    def has_delayed_ack_after_pass(_):
        if not hasattr(socket, "TCP_QUICKACK"):
            return bool(cached_run_pass({}, []))
        with socket.socket() as sock:
            sock.setsockopt(socket.IPPROTO_TCP, socket.TCP_QUICKACK, 0)
            cached_run_pass({}, [])
            return not sock.getsockopt(socket.IPPROTO_TCP, socket.TCP_QUICKACK)

    assert spark.sparkContext.parallelize(range(2), 2).map(
        has_delayed_ack_after_pass
    ).collect() == [False, False]


def test_scoring_looks_up_one_value_per_row_and_tree():
    unbalanced_tree = trees.Split(
        "a",
        0,
        yes=-1.0,
        no=trees.Split("b", 1, yes=trees.Split("a", 2, yes=2.0, no=3.0), no=4.0),
    )
    model = trees.Ensemble.from_splits([unbalanced_tree, 0.5] * 100, ("a", "b"))
    inputs = np.array([[0, 9], [2, 1], [2.5, 1], [1, 1.5], [np.nan, 0]])
    with cProfile.Profile() as profile:
        assert model.log_odds(inputs).tolist() == [-50, 250, 350, 450, -50]
    assert (
        sum(call.callcount for call in profile.getstats() if "'take'" in str(call.code))
        == 200
    )
    assert model.log_odds(np.empty((0, 0))).tolist() == []


def test_log_odds_updates_need_no_extra_job(spark):
    df = make_training_df(spark, *make_data(600))
    sc = spark.sparkContext

    def count_jobs(n_trees):
        sc.setLocalProperty("spark.jobGroup.id", group := f"jobs of {n_trees} trees")
        try:
            fit(df, FitSpec(ALL_FEATURES, replace(FAST_SETTINGS, n_trees=n_trees)))
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        return len(sc.statusTracker().getJobIdsForGroup(group))

    with override_spark_conf(
        spark, {SHARD_ROWS_SETTING: 300, "spark.sql.adaptive.enabled": False}
    ):
        assert count_jobs(15) - count_jobs(1) == 14 * FAST_SETTINGS.max_depth


def test_routing_uses_fewer_array_operations_for_last_level_splits():
    ufunc_calls = []

    class SpyArray(np.ndarray):
        def __array_ufunc__(self, ufunc, method, *inputs, out=()):
            ufunc_calls.append(ufunc)
            unwrapped = (
                value.view(np.ndarray) if isinstance(value, SpyArray) else value
                for value in (*inputs, *out)
            )
            return ufunc(*unwrapped).view(SpyArray)

    bins = np.indices((2, 2, 2), np.uint8).reshape(3, -1).view(SpyArray)
    leaves = histograms.get_node_indices(
        bins, np.array([0, 1, 1, 2, 2, 2, 2]), np.zeros(7, np.uint8), 3
    )
    assert leaves.tolist() == list(range(8))
    assert len(ufunc_calls) == 3 * 4 + 4 * 2


def test_models_that_share_flags_never_unpack_them_in_a_pass(monkeypatch):
    rng = np.random.default_rng(0)
    bins = np.array(
        [rng.integers(width, size=2000) for width in [*[2] * 10, 30]], np.uint8
    )
    labels = rng.logistic(size=2000) < 2.0 * bins[9] - bins[3] * (bins[10] > 12)
    narrow_spec = FitSpec((10, 9, 3), FAST_SETTINGS)
    wide_spec = FitSpec(tuple(range(11)), FAST_SETTINGS)
    standalone_model = grow_locally(bins, labels, narrow_spec)[0].ensemble()

    pass_calls, run_pass = [], boosting._run_pass
    monkeypatch.delattr(boosting, "_expanded")
    monkeypatch.setattr(
        boosting, "_run_pass", lambda *args: pass_calls.append(1) or run_pass(*args)
    )
    assert models_equal(
        standalone_model,
        grow_locally(bins, labels, narrow_spec, wide_spec)[0].ensemble(),
    )
    assert len(pass_calls) == 2 * FAST_SETTINGS.n_trees * FAST_SETTINGS.max_depth


def compute_pass_histograms(n_blocks):
    """Yield the histogram of each pass for one tree, using a fixed dataset split into ``n_blocks`` blocks."""
    rng = np.random.default_rng(0)
    bins = np.array(
        [rng.integers(width, size=12_000) for width in (64, 2, 30, 5, 2)], np.uint8
    )
    labels = rng.logistic(size=12_000) < bins[0] / 16 - 2
    sampling_values = rng.integers(2**64, size=12_000, dtype=np.uint64)
    builder = boosting._EnsembleBuilder(
        FitSpec(ALL_FEATURES, FAST_SETTINGS),
        [np.arange(column.max()) + 0.5 for column in bins],
        0,
        0.0,
        42,
    )
    used_columns = boosting._used_columns([builder])
    cached = []
    for *arrays, initial_log_odds in zip(
        *(
            np.hsplit(array, n_blocks)
            for array in (bins, labels, sampling_values, rng.normal(size=12_000))
        )
    ):
        updated_state = boosting._update_log_odds(
            {0: builder.settlement(0, 0, builder.depth)},
            {0: arrays},
            {0: (initial_log_odds, [])},
        )
        cached.append(
            (
                boosting._drop_sampling_values(
                    boosting._compact_block(used_columns, {0: arrays})
                ),
                updated_state,
            )
        )
    for step in range(builder.depth):
        [(_, sums)] = boosting._run_pass({0: builder.request(0, step)}, cached)
        yield sums.tolist()
        builder.split(step, sums)


def test_non_root_histograms_are_batched_across_blocks(monkeypatch):
    expected = list(compute_pass_histograms(1))
    batches, histogram = [], histograms.histogram
    monkeypatch.setattr(
        histograms, "histogram", lambda *args: batches.append(1) or histogram(*args)
    )
    assert list(compute_pass_histograms(12)) == expected
    assert len(batches) == 12 + 1 + 1


@pytest.mark.parametrize("n_bytes", [0, 1600, 5000])
def test_histograms_include_rows_exceeding_buffer_limit(monkeypatch, n_bytes):
    expected = list(compute_pass_histograms(1))
    monkeypatch.setattr(boosting, "_MAX_WAITING_BYTES", n_bytes)
    assert list(compute_pass_histograms(12)) == expected


def test_narrow_columns_are_bundled_with_wide_columns(monkeypatch):
    rng = np.random.default_rng(0)
    widths = [200, 5, 200, 5, 200, 5]
    bins = np.array([rng.integers(width, size=1000) for width in widths], np.uint8)
    labels = rng.random(1000) < 0.5
    root_args = (
        np.ones(1000, np.uint8),
        histograms.pack_row_statistics(rng.normal(size=1000), labels),
        1,
    )
    expected = histograms.histogram(
        bins, histograms.bundle_columns(range(6), widths), *root_args
    )

    bundle_counts = []
    histogram = histograms.histogram
    positions = {column: (column, 0) for column in range(6)}
    monkeypatch.setattr(
        histograms,
        "histogram",
        lambda *args: bundle_counts.append(len(args[1])) or histogram(*args),
    )
    columns = histograms.PackedColumns(positions, range(6), widths)
    assert np.array_equal(
        columns.by_column(
            columns.count(histograms.PackedBins(bins, positions), *root_args)
        ),
        expected,
    )
    assert bundle_counts == [3]


def test_short_tasks_enable_tcp_nodelay(spark):
    cached_run_pass = boosting._cache_on_workers(spark, boosting._run_pass)

    def has_nodelay_after_pass(_):
        with socket.socket() as sock:
            cached_run_pass({}, [])
            return bool(sock.getsockopt(socket.IPPROTO_TCP, socket.TCP_NODELAY))

    assert spark.sparkContext.parallelize([0], 1).map(
        has_nodelay_after_pass
    ).collect() == [hasattr(socket, "TCP_QUICKACK")]


def test_held_out_labels_do_not_leak_into_model(spark):
    inputs, labels = make_data(500)
    flipped = np.where(np.arange(500) < 100, 1 - labels, labels)
    first, second = (
        fit(
            make_training_df(spark, inputs, y),
            FitSpec(ALL_FEATURES, FAST_SETTINGS, "id >= 100"),
        )[0]
        for y in (labels, flipped)
    )
    assert models_equal(first, second)


def test_held_out_features_do_not_leak_into_model(spark):
    inputs, labels = make_data(4000)
    inputs[:, 0] += np.random.default_rng(0).random(4000)
    perturbed = np.where(np.arange(4000)[:, None] < 300, inputs, 1000 + 7 * inputs)
    [train_only_model] = fit(
        make_training_df(spark, inputs[:300], labels[:300]),
        FitSpec(ALL_FEATURES, FAST_SETTINGS),
    )
    for features in (inputs, perturbed):
        model, _ = fit(
            make_training_df(spark, features, labels),
            FitSpec(ALL_FEATURES, FAST_SETTINGS, "id < 300"),
            FitSpec(ALL_FEATURES, FAST_SETTINGS),
        )
        assert models_equal(model, train_only_model)


def test_training_recovers_from_losing_all_cached_blocks(spark, monkeypatch):
    df = make_training_df(spark, *make_data(300))
    spec = FitSpec(ALL_FEATURES, replace(FAST_SETTINGS, n_trees=8))
    [expected] = fit(df, spec)
    record = boosting._EnsembleBuilder.record

    def record_and_evict_blocks(builder, step, *splits):
        record(builder, step, *splits)
        if step in (2, 9, 21):
            for rdd_id in list(spark.sparkContext._jsc.getPersistentRDDs()):
                spark.sparkContext._jsc.sc().env().blockManager().master().removeRdd(
                    rdd_id, True
                )

    monkeypatch.setattr(boosting._EnsembleBuilder, "record", record_and_evict_blocks)
    monkeypatch.setattr(boosting, "_PASSES_PER_SETTLING", 4)
    monkeypatch.setattr(boosting, "_PASSES_PER_CHECKPOINT", 12)
    with override_spark_conf(
        spark,
        {SHARD_ROWS_SETTING: 150, "spark.sql.execution.arrow.maxRecordsPerBatch": 70},
    ):
        assert models_equal(expected, fit(df, spec)[0])


def test_single_class_or_empty_training_set_gives_constant_model(spark):
    inputs, labels = make_data(100)
    df = make_training_df(spark, inputs, labels)
    settings = replace(FAST_SETTINGS, n_trees=3)
    conditions = {"is_merged = 1": 1, "is_merged = 0": 0, "id < 0": 0.5}
    models = fit(
        df, *(FitSpec(ALL_FEATURES, settings, where) for where in conditions)
    ) + fit(df.limit(0), FitSpec(ALL_FEATURES, settings))
    for model, expected_prob in zip(models, [*conditions.values(), 0.5], strict=True):
        assert 1 / (1 + np.exp(-model.log_odds(inputs))) == pytest.approx(
            expected_prob, abs=1e-9
        )
        assert trees.impurity_importance(model, 5) == [0] * 5


def test_imported_mllib_model_preserves_probabilities(spark):
    df = make_training_df(spark, *make_data(400)).withColumn(
        "vector", array_to_vector(col("features"))
    )
    mllib_model = GBTClassifier(
        featuresCol="vector", labelCol="is_merged", maxIter=4, maxDepth=3
    ).fit(df)
    imported_prob = sigmoid(
        trees.log_odds(mllib_boosting.from_mllib(spark, mllib_model), col("features"))
    )
    abs_errors = (
        mllib_model.transform(df)
        .select(F.abs(vector_to_array(col("probability"))[1] - imported_prob))
        .collect()
    )
    assert max(abs_errors)[0] < 1e-12


@pytest.mark.parametrize(
    "bad", [{"n_trees": 0}, {"max_depth": 11}, {"subsample": 0}, {"criterion": "gini"}]
)
def test_invalid_settings_are_rejected(bad):
    with pytest.raises(ValueError, match=next(iter(bad))):
        BoostingSettings(**bad)
