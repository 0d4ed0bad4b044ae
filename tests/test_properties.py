"""Properties of the arithmetic that runs inside tasks, over generated inputs."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from mergecast.operators import folds, histograms

deterministic_settings = settings(
    deadline=None, derandomize=True, database=None, max_examples=60
)
rng_strategy = st.integers(0, 2**32).map(np.random.default_rng)


@deterministic_settings
@given(rng_strategy, st.integers(0, 10))
def test_routing_from_the_bottom_up_equals_walking_down(rng, depth):
    bins = rng.integers(255, size=(4, 50), dtype=np.uint8)
    columns = rng.integers(4, size=2**depth)
    cuts = rng.integers(256, size=2**depth, dtype=np.uint8)
    node = np.zeros(50, int)
    for _ in range(depth):
        node = 2 * node + 1 + (bins[columns[node], np.arange(50)] > cuts[node])
    assert np.array_equal(
        histograms.get_node_indices(bins, columns, cuts, depth), node - (2**depth - 1)
    )


@deterministic_settings
@given(
    rng_strategy,
    st.lists(st.sampled_from([1, 2, 2, 3, 7, 32, 64, 255]), min_size=1, max_size=12),
    st.sampled_from([1, 100, histograms.MAX_BLOCK_ROWS]),
    st.sampled_from([0, 1, 1000]),
)
def test_packed_and_bundled_histograms_equal_plain_sums(rng, widths, n_rows, spread):
    bins = np.array([rng.integers(width, size=n_rows) for width in widths], np.uint8)
    log_odds = spread * rng.normal(size=n_rows)
    labels = rng.random(n_rows) < 0.5
    bundles = histograms.bundle_columns(range(len(widths)), widths)
    statistics = histograms.pack_row_statistics(log_odds, labels)
    sums = histograms.histogram(
        bins, bundles, np.ones(n_rows, np.uint16), statistics, 1
    )[:, 0]

    chance = np.exp(-np.logaddexp(0, -log_odds))
    per_row = (
        (labels - chance) * histograms.FIXED_POINT_SCALE,
        chance * (1 - chance) * histograms.FIXED_POINT_SCALE,
        np.ones(n_rows),
    )
    columns = [pair for bundle in bundles for pair in bundle]
    plain = np.array(
        [
            np.concatenate([np.bincount(bins[c], row, width) for c, width in columns])
            for row in per_row
        ]
    )
    assert np.array_equal(sums[2], plain[2])
    assert (np.abs(sums - plain) <= plain[2]).all()


@deterministic_settings
@given(
    rng_strategy,
    st.lists(st.sampled_from([1, 2, 7, 64, 255]), max_size=8),
    st.integers(1, 4),
)
def test_wider_bundles_for_more_rows_give_the_same_histogram(rng, widths, n_nodes):
    widths = [64, 64, *widths]
    bins = np.array([rng.integers(width, size=500) for width in widths], np.uint8)
    nodes = rng.integers(n_nodes + 1, size=500, dtype=np.uint8)
    statistics = histograms.pack_row_statistics(
        rng.normal(size=500), rng.random(500) < 0.5
    )
    narrow, wide = (
        histograms.bundle_columns(range(len(widths)), widths, n_rows)
        for n_rows in (0, 30_000)
    )
    assert len(histograms.bundle_columns((0, 1), widths, 30_000)) == 1
    assert np.array_equal(
        *(
            histograms.histogram(bins, own, nodes, statistics, n_nodes)
            for own in (narrow, wide)
        )
    )


@deterministic_settings
@given(rng_strategy, st.lists(st.integers(1, 8), min_size=5, max_size=5))
def test_groups_that_can_be_packed_evenly_nearly_are(rng, groups_per_fold):
    shares = np.vstack([rng.dirichlet(np.ones(n), 2).T / 5 for n in groups_per_fold])
    placed = folds._find_balanced_assignment(shares, 5)
    loads = np.array([np.bincount(placed, label, 5) for label in shares.T])
    assert np.abs(loads - 0.2).max() < 0.02
