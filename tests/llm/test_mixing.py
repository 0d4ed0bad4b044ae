"""Tests that every prefix of a source mix stays within one block of the target weights."""

import math
import re
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from mergecast.llm import mixing, pfair
from mergecast.sources.storage import create_local_dataframe
from tests.llm.corpora import (
    make_documents,
    make_edge_case_documents,
    make_edge_case_rows,
    with_conflicting_columns,
)


def make_corpus(spark, sizes):
    sources = [source for source, size in sizes.items() for _ in range(size)]
    return with_conflicting_columns(
        make_documents(
            spark, [(n, "text", None, source) for n, source in enumerate(sources)]
        )
    )


def reference_edf_schedule(weights, n_slots):
    """Compute the earliest-deadline-first (EDF) schedule sequentially, one slot at a time."""
    shares = {
        name: Fraction(weight, sum(weights.values()))
        for name, weight in weights.items()
    }
    schedule, block_counts = [], Counter()
    for slot in range(n_slots):
        released = [
            name
            for name, share in shares.items()
            if math.floor(block_counts[name] / share) <= slot
        ]
        schedule.append(
            min(
                released,
                key=lambda name: (
                    math.ceil((block_counts[name] + 1) / shares[name]),
                    name,
                ),
            )
        )
        block_counts[schedule[-1]] += 1
    return schedule


def make_streams_df(spark, weights):
    return create_local_dataframe(
        spark, enumerate(weights), "stream int, weight double"
    )


def reference_segmented_schedule(quotas, n_slots, segment_slots):
    """Schedule each segment and priority band without reading the slot assignments of earlier ones."""
    blocks = sorted(
        (deadline, stream, block, release)
        for stream, period in enumerate(
            Fraction(sum(quotas), quota) for quota in quotas
        )
        for block, release, deadline in pfair.iter_block_windows(
            period, range(math.ceil(n_slots / period))
        )
    )
    bands = [
        blocks[start : start + segment_slots]
        for start in range(0, len(blocks), segment_slots)
    ]
    backlog, slots_by_band, assignments = (
        np.zeros(len(bands), int),
        [[] for _ in bands],
        [],
    )
    for start in range(0, n_slots, segment_slots):
        slots = range(start, min(start + segment_slots, n_slots))
        arrivals = [
            (row[3], rank // segment_slots, 1)
            for rank, row in enumerate(blocks)
            if row[3] in slots
        ]
        carryover = [
            (start, band, count)
            for band, count in enumerate(np.diff(backlog, prepend=0).tolist())
        ]
        for slot, band in pfair.schedule_by_priority(arrivals + carryover, slots):
            slots_by_band[band].append(slot)
        backlog_delta, min_backlog = pfair.compute_backlog_changes(
            arrivals, slots, len(bands)
        )
        backlog = np.maximum(backlog + backlog_delta, min_backlog)
    for band, slots in zip(bands, slots_by_band):
        for slot, rank in pfair.schedule_by_priority(
            [(row[3], rank, 1) for rank, row in enumerate(band)], slots
        ):
            assignments.append((*band[rank][1:], band[rank][0], slot))
    return sorted(assignments, key=lambda row: row[-1])


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.integers(1, 40) | st.integers(1, 4000), min_size=1, max_size=9),
    st.integers(1, 50),
)
def test_absolute_stream_lag_stays_below_one_block(quotas, segment_slots):
    assignments = reference_segmented_schedule(quotas, 360, segment_slots)
    total = sum(quotas)
    assert [row[0] for row in assignments] == reference_edf_schedule(
        dict(enumerate(quotas)), 360
    )
    block_counts = [0] * len(quotas)
    for prefix_length, (stream, block, release, deadline, slot) in enumerate(
        assignments, 1
    ):
        assert release <= slot < deadline and (block, slot) == (
            block_counts[stream],
            prefix_length - 1,
        )
        block_counts[stream] += 1
        assert all(
            abs(count * total - quota * prefix_length) < total
            for count, quota in zip(block_counts, quotas)
        )


@pytest.mark.parametrize(
    "weights, quotas",
    [
        ([0.7, 0.2, 0.1], [7, 2, 1]),
        ([1 / 3, 2 / 3], [1, 2]),
        ([2.5, 1e-30], [25 * 10**29, 1]),
    ],
)
def test_shares_preserve_exact_weight_ratios(spark, weights, quotas):
    total = pfair.total_weight(make_streams_df(spark, weights))
    assert [pfair.to_fraction(weight) / total for weight in weights] == [
        Fraction(quota, sum(quotas)) for quota in quotas
    ]


def test_backlog_spanning_many_segments_preserves_edf_order(spark):
    weights = [1, 700, 3, 701, 2, 350, 11, 233, 5]
    schedule_df = pfair.interleave(
        make_streams_df(spark, weights), Fraction(sum(weights)), 2500, segment_slots=10
    )
    assignments = schedule_df.orderBy("slot").collect()
    assert [(row.slot, row.stream) for row in assignments] == list(
        enumerate(reference_edf_schedule(dict(enumerate(weights)), 2500))
    )


def test_irrational_and_tiny_weights_do_not_drift_in_long_mix(spark):
    weights = {
        "a": math.pi,
        "b": math.sqrt(2),
        "c": math.e,
        "d": 3e-5,
        "e": 2e-5,
        "f": 1e-300,
    }
    n_slots = 600_000
    mix_df = mixing.mix_sources(
        make_corpus(spark, dict.fromkeys(weights, 3)), weights, n_slots
    )
    table = mix_df.select("slot", "source", "doc_id").toArrow().sort_by("slot")
    selected = table[:n_slots]
    unselected = table[n_slots:]
    assert sorted(
        [*selected["doc_id"].unique().to_pylist(), *unselected["doc_id"].to_pylist()]
    ) == list(range(18))
    assert np.array_equal(selected["slot"], np.arange(n_slots))
    for source, weight in weights.items():
        target_counts = weight / sum(weights.values()) * np.arange(1, n_slots + 1)
        assert (
            np.abs(
                np.cumsum(selected["source"].to_numpy() == source) - target_counts
            ).max()
            < 1
        )


def test_long_mix_matches_edf_schedule_and_oversamples_small_sources(
    spark, like_a_cluster
):
    sizes = {"hot": 400, "mid": 61, "tiny": 4}
    weights = {"hot": 5, "mid": 4, "tiny": 2}
    rows = mixing.mix_sources(
        make_corpus(spark, sizes), {**weights, "absent": 9}, n_slots=150, block_size=2
    ).collect()
    selected = [row for row in rows if row.selected]
    assert sorted({(row.slot, row.source) for row in selected}) == list(
        enumerate(reference_edf_schedule(weights, 150))
    )
    assert all(
        row.release <= row.slot < row.deadline
        and row.target_weight == weights[row.source] / 11
        for row in selected
    )
    assert Counter(Counter(row.slot for row in selected).values()) == {2: 149, 1: 1}
    assert {row.doc_id for row in rows} == set(range(465))
    assert len({(row.doc_id, row.epoch) for row in rows}) == len(rows)
    assert {
        source: max(row.epoch for row in selected if row.source == source)
        for source in sizes
    } == {
        "hot": 0,
        "mid": 1,
        "tiny": 13,
    }


def test_slot_join_is_not_broadcast(spark, capsys):
    mixing.mix_sources(make_corpus(spark, {"only": 3}), {"only": 1}).explain()
    assert re.findall(r"(\w+Join) \[stream#\d+L, place#", capsys.readouterr().out) == [
        "SortMergeJoin"
    ]


def test_capped_mix_downsamples_only_largest_source_and_orders_documents(spark):
    docs = make_corpus(spark, {"hot": 70, "mid": 15, None: 5})
    ordered_df = mixing.order_by_mix(
        docs, mixing.mix_sources(docs, mixing.compute_capped_weights(docs))
    )
    assert ordered_df.columns == docs.columns
    assert [row.source or "" for row in ordered_df.collect()] == reference_edf_schedule(
        {"hot": 30, "mid": 15, "": 5}, 50
    )


def test_matches_edf_schedule_with_more_streams_than_segment_slots(spark):
    weights = [1, 2, 1, 3] * 30
    schedule_df = pfair.interleave(
        make_streams_df(spark, weights), Fraction(sum(weights)), 500, segment_slots=7
    )
    assignments = schedule_df.orderBy("slot").collect()
    assert [(row.slot, row.stream) for row in assignments] == list(
        enumerate(reference_edf_schedule(dict(enumerate(weights)), 500))
    )


def test_high_cardinality_sources_stay_within_one_block_of_target(spark):
    sizes = np.array([400] * 3 + [2] * 99_996 + [1] * 11)
    n_docs = int(sizes.sum())
    docs = create_local_dataframe(
        spark,
        enumerate(np.repeat(range(len(sizes)), sizes).tolist()),
        "doc_id bigint, source int",
    )
    mix = (
        mixing.mix_sources(docs, mixing.compute_temperature_weights(docs), n_docs)
        .toPandas()
        .astype({"source": int})
    )
    shares = np.sqrt(sizes) / np.sqrt(sizes).sum()
    assert mix.doc_id.nunique() == n_docs
    assert np.allclose(mix.target_weight, shares[mix.source], rtol=1e-12, atol=0)

    selected = mix[mix.selected].sort_values("slot")
    assert np.array_equal(selected.slot, np.arange(n_docs))
    # A source's lag peaks just before one of its slots or at the end, and its lead peaks just after one of its slots.
    prior_count = selected.groupby("source").cumcount()
    share = shares[selected.source]
    assert (share * selected.slot - prior_count).max() < 1 and (
        prior_count + 1 - share * (selected.slot + 1)
    ).max() < 1
    assert (
        np.abs(
            np.bincount(selected.source, minlength=len(sizes)) - shares * n_docs
        ).max()
        < 1
    )


def test_handles_edge_cases_and_invalid_weights(spark):
    invalid_weights = {"zero": 0, "negative": -1, "nan": math.nan, "null": None}
    docs = make_edge_case_documents(
        spark,
        *(
            (200 + n, None, None, name)
            for n, name in enumerate([*invalid_weights, "unlisted"])
        ),
    )
    rows = mixing.mix_sources(docs, {None: 3, **invalid_weights}).collect()
    assert sorted(row.doc_id for row in rows if row.selected) == sorted(
        doc_id for doc_id, _ in make_edge_case_rows()
    )
    assert sorted(row.slot for row in rows if row.selected) == list(
        range(len(make_edge_case_rows()))
    )
    assert [(row.target_weight, row.slot) for row in rows if not row.selected] == [
        (0, None)
    ] * 5


def test_handles_empty_input_and_rejects_zero_block_size(spark):
    docs = make_documents(spark, [])
    assert (
        mixing.mix_sources(
            docs, mixing.compute_temperature_weights(docs), n_slots=5
        ).count()
        == 0
    )
    with pytest.raises(ValueError, match="block_size"):
        mixing.mix_sources(docs, {}, block_size=0)
