"""Tests for the corpus jobs and the end-to-end pipeline on full tables."""

import random
import re
import zlib
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

import corpus_pipeline
from mergecast.llm import jobs, jobs_sql, quality, toxicity
from mergecast.llm.__main__ import main
from mergecast.llm.corpus import filter_documents, read_table
from mergecast.llm.token_files import read_token_files
from tests.llm.corpora import (
    SYLLABLES,
    make_documents,
    make_edge_case_documents,
    generate_text,
    collect_sorted,
)
from tests.support import assert_same_table


def test_exact_dedup_matches_sql_reference(spark, medium_export):
    with duckdb.connect() as connection:
        connection.read_parquet(
            str(Path(medium_export, "documents.parquet"))
        ).create_view("documents")
        expected = pa.table(connection.sql(jobs_sql.EXACT_DUPLICATE_GROUPS))
    assert_same_table(jobs.exact_dedup(spark, medium_export), expected)


def test_language_id_accuracy_on_held_out_set(spark, medium_export):
    docs = read_table(spark, medium_export, "documents")
    rows = jobs.language_id(spark, medium_export).join(docs, "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    is_correct = [row.lang_pred == row.lang for row in rows if row.held_out]
    assert sum(is_correct) >= 0.98 * len(is_correct)


def test_toxicity_and_quality_accuracy_on_held_out_set(spark, large_export):
    docs, labels = (
        read_table(spark, large_export, name) for name in ("documents", "labels")
    )
    train_labels = labels.where(~jobs.held_out())
    test_docs = docs.where(jobs.held_out()).repartition(4)
    toxicity_df = toxicity.grade_toxicity(
        test_docs, toxicity.fit_toxicity_model(docs, train_labels)
    )
    quality_df = quality.rate_quality(
        test_docs,
        quality.fit_quality_model(docs, train_labels),
        col("source"),
        col("lang"),
    )
    results = (
        labels.join(toxicity_df.withColumnRenamed("toxic", "flagged"), "doc_id")
        .join(quality_df, "doc_id")
        .toPandas()
    )
    false_positive_rate, recall = results.groupby("toxic").flagged.mean()
    assert false_positive_rate <= 0.005 and recall >= 0.93
    assert results.groupby("quality").kept.mean().tolist() == pytest.approx(
        [0, 1], abs=0.02
    )


def test_cli_writes_job_output_and_token_files(spark, small_export, tmp_path):
    main(["token_id_files", "--input-dir", small_export, "--output-dir", str(tmp_path)])
    n_docs = read_table(spark, small_export, "documents").count()
    assert read_table(spark, tmp_path, "token_id_files").count() == n_docs
    assert read_token_files(spark, tmp_path / "token_id_files").count() == n_docs


def test_filter_documents_keeps_longest_text_per_id(spark):
    docs = make_documents(
        spark,
        [
            (1, "short"),
            (1, "the longest"),
            (1, None),
            (2, None),
            (2, None),
            (3, "unwanted"),
        ],
    )
    assert collect_sorted(
        filter_documents(docs, docs.where("doc_id < 3")).select("doc_id", "text")
    ) == [
        (1, "the longest"),
        (2, None),
    ]


def test_dropping_few_documents_does_not_shuffle_text(spark, small_export, capsys):
    docs = read_table(spark, small_export, "documents")
    selected_df = docs.where("doc_id % 10 != 0")
    filtered_df = filter_documents(docs, selected_df)
    filtered_df.explain()
    assert "Exchange hashpartitioning" not in capsys.readouterr().out
    assert collect_sorted(filtered_df) == collect_sorted(selected_df)


def test_hot_key_is_partially_deduplicated_before_single_text_shuffle(
    spark, like_a_cluster, capsys
):
    docs = make_documents(
        spark,
        [
            *[(0, "again")] * 300,
            *((doc_id, f"text {doc_id}") for doc_id in range(1, 600)),
        ],
    )
    filtered_df = filter_documents(docs, docs.where("doc_id < 500"))
    filtered_df.explain()
    plan = capsys.readouterr().out
    assert re.search(r"Exchange hashpartitioning.*\n.*WindowGroupLimit.*Partial", plan)
    assert plan.count("Exchange hashpartitioning") <= 2 and "Broadcast" not in plan
    assert sorted(row.doc_id for row in filtered_df.collect()) == list(range(500))


def test_language_stage_drops_evenly_mixed_bilingual_document(spark, tmp_path):
    rng = random.Random(5)
    monolingual_rows = [
        (doc_id, generate_text(rng, 60, language), language)
        for doc_id, language in enumerate(["aa", "bb"] * 20)
    ]
    bilingual_row = (
        100,
        " ".join(generate_text(rng, 400, language)[:1500] for language in ("aa", "bb")),
    )
    filtered_df = corpus_pipeline.filter_by_language(
        spark, make_documents(spark, [*monolingual_rows, bilingual_row]), str(tmp_path)
    )
    assert sorted(row.doc_id for row in filtered_df.collect()) == list(range(40))


def test_each_pipeline_stage_outputs_expected_documents(spark, tmp_path):
    rng = random.Random(7)
    languages = list(SYLLABLES)
    sources = ["hot", "hot", "hot", "small"]
    clean_rows = [
        (
            100 + n,
            generate_text(rng, 300, languages[n % 3]),
            languages[n % 3],
            sources[n % 4],
        )
        for n in range(80)
    ]
    exact_duplicate = (500, clean_rows[0][1].replace(" ", ""), "aa", "hot")
    near_duplicate = (501, clean_rows[3][1].upper(), "aa", "hot")
    docs = make_edge_case_documents(
        spark,
        *clean_rows,
        clean_rows[5],
        exact_duplicate,
        near_duplicate,
        (502, "12 34", "aa", "hot"),
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))

    packed_df = corpus_pipeline.run(spark, str(tmp_path), tmp_path / "out")
    stage_dfs = [
        read_table(spark, tmp_path / "out", name)
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(df.dtypes == docs.dtypes for df in stage_dfs)
    language_filtered_ids, exact_dedup_ids, near_dedup_ids, mixed_ids = (
        sorted(row.doc_id for row in df.collect()) for df in stage_dfs
    )
    clean_ids = [row[0] for row in clean_rows]
    assert [n for n in language_filtered_ids if n >= 100] == sorted(
        [*clean_ids, 105, 500, 501]
    )
    assert [n for n in exact_dedup_ids if n >= 100] == [*clean_ids, 501]
    assert [n for n in near_dedup_ids if n >= 100] == clean_ids
    hot_source_ids = {row[0] for row in clean_rows if row[3] == "hot"}
    assert set(near_dedup_ids) - hot_source_ids <= set(mixed_ids) and len(
        hot_source_ids & set(mixed_ids)
    ) == -(-len(near_dedup_ids) // 3)
    assert (
        sorted(row.doc_id for row in packed_df.where("piece = 0").collect())
        == mixed_ids
    )


def test_pipeline_handles_empty_input(spark, tmp_path):
    make_documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
