"""Tests for exact deduplication with the extendible hash index against a group-by reference implementation."""

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from mergecast.llm import exact_dedup
from mergecast.llm.exact_dedup import BucketDirectory, TextIndex, find_exact_duplicates
from tests.llm.corpora import (
    make_documents,
    make_edge_case_documents,
    make_edge_case_rows,
    generate_text,
    collect_sorted,
)


def reference_exact_dedup(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append(
            (-len(text or ""), doc_id)
        )
    return sorted(
        (
            doc_id,
            min(group)[1],
            len(group),
            doc_id == min(group)[1],
            hashlib.sha256(normalized_text.encode()).hexdigest(),
        )
        for normalized_text, group in groups.items()
        for _, doc_id in group
    )


def make_rows_with_duplicates(n_rows):
    """Generate duplicates with varying whitespace. One text fills a third of the rows; the rest have a few copies each."""
    rng = random.Random(1)
    texts = [generate_text(rng, 12) for _ in range(n_rows // 3)]
    sampled_texts = (
        rng.choice(texts) if doc_id % 3 else texts[0] for doc_id in range(n_rows)
    )
    return [
        (doc_id, text.replace(" ", rng.choice([" ", "", "\n\t"])))
        for doc_id, text in enumerate(sampled_texts)
    ]


def test_handles_edge_case_rows(spark):
    assert collect_sorted(
        find_exact_duplicates(make_edge_case_documents(spark))
    ) == reference_exact_dedup(make_edge_case_rows())


def test_handles_empty_input(spark):
    result_df = find_exact_duplicates(make_documents(spark, []))
    assert (result_df.columns, result_df.count()) == (
        ["doc_id", "keep_id", "group_size", "kept", "text_sha256"],
        0,
    )


def test_hash_collisions_are_resolved_by_byte_comparison(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(exact_dedup, "_HELD_BYTES", 2000)
    rows = make_rows_with_duplicates(300)
    assert collect_sorted(
        TextIndex(spark, tmp_path, hash_bits=2).add(make_documents(spark, rows))
    ) == reference_exact_dedup(rows)


def test_splits_only_overflowing_buckets_and_doubles_directory_as_needed():
    initial = BucketDirectory(np.array([1, 1]), np.array(["left", "right"], object))
    expanded = initial.split(np.array([9, 9, 1, 1, 1, 1, 1, 1]), capacity=8)
    assert expanded.depths.tolist() == [3, 3, 2, 2, 1, 1, 1, 1]
    assert expanded.buckets.tolist() == [
        0b1000,
        0b1001,
        0b101,
        0b101,
        0b11,
        0b11,
        0b11,
        0b11,
    ]
    assert expanded.segments.tolist() == ["left"] * 4 + ["right"] * 4
    assert expanded.split(
        np.array([0, 0, 0, 0, 4, 4, 4, 4]), capacity=8
    ).depths.tolist() == [3, 3, 2, 2, 2, 2, 2, 2]


def test_routes_assign_whole_contiguous_buckets_for_any_owner_count():
    directory = BucketDirectory(
        np.array([3, 3, 2, 2, 2, 2, 3, 3]), np.full(8, "", object)
    )
    non_empty_mask = np.arange(8) != 1
    assert directory.routes(non_empty_mask, max_owners=2)["owner"].to_pylist() == [
        0,
        0,
        0,
        0,
        0,
        1,
        1,
    ]
    assert directory.routes(non_empty_mask, max_owners=99)["owner"].to_pylist() == [
        0,
        1,
        1,
        2,
        2,
        3,
        4,
    ]
    assert len(directory.routes(np.zeros(8, bool), max_owners=2)) == 0


def test_incremental_adds_split_buckets_survive_failed_commit_and_write_only_affected_buckets(
    spark, tmp_path, monkeypatch
):
    rows = make_rows_with_duplicates(900)
    index = TextIndex(spark, tmp_path, bucket_bytes=10_000)
    index.add(make_documents(spark, rows[:30]))
    initial_depth = index.directory().depth

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(TextIndex, "_commit", lambda *_: 1 / 0)
        index.add(make_documents(spark, rows[30:40]))
    assert (
        collect_sorted(index.add(make_documents(spark, rows[30:-1])))
        == reference_exact_dedup(rows[:-1])[30:]
    )
    directory_before = index.directory()
    assert directory_before.depth > initial_depth or len(directory_before.depths) > 16

    assert (
        collect_sorted(index.add(make_documents(spark, rows[-1:])))
        == reference_exact_dedup(rows)[-1:]
    )
    [new_segment] = set(index.directory().segments) - set(directory_before.segments)
    assert len(list((tmp_path / new_segment).glob("bucket=*"))) == 1


def test_preaggregation_emits_hot_key_once_per_task(monkeypatch):
    monkeypatch.setattr(exact_dedup, "_HELD_BYTES", 3000)
    batches = [
        pa.record_batch({"doc_id": [n, -n], "text": ["common", f"rare {n}"]})
        for n in range(1, 50)
    ]
    monkeypatch.setattr(
        exact_dedup.TaskContext,
        "get",
        lambda: type("Task", (), {"partitionId": lambda: 0}),
    )
    aggregated_rows = pa.Table.from_batches(
        exact_dedup._preaggregate(batches, 63)
    ).to_pylist()
    assert [
        row["group_size"] for row in aggregated_rows if row["text"] == b"common"
    ] == [49]
