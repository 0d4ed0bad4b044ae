"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the output of the previous stage, and the input table directory.
All stages but the last preserve the document schema. The first stage drops texts that are null or contain
no letters, and the second drops duplicate rows. Every stage accepts an empty DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mergecast.llm import jobs, language, mixing
from mergecast.llm.corpus import filter_documents, read_repartitioned, read_table
from mergecast.llm.exact_dedup import find_exact_duplicates
from mergecast.llm.simhash import find_simhash_duplicates
from mergecast.sources.storage import join_path, resolve_output_folder, scratch_folder

# Language scores sum to 1, so a document split evenly between two languages scores about 0.5.
MIN_LANGUAGE_SCORE = 0.6


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that do not reach ``MIN_LANGUAGE_SCORE`` for any corpus language."""
    model = language.fit_language_model(docs.filter(~jobs.held_out()))
    return language.filter_by_language_score(docs, model, MIN_LANGUAGE_SCORE)


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that are identical except for whitespace, keeping the longest."""
    with scratch_folder(spark, "text_index") as index_dir:
        dedup_results = find_exact_duplicates(docs, index_dir)
    return filter_documents(docs, dedup_results.filter("kept"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster documents linked by a SimHash Hamming distance of at most 2 and keep the first of each cluster."""
    return filter_documents(
        docs,
        find_simhash_duplicates(docs, shingle_words=3, max_distance=2).filter("kept"),
    )


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample larger-than-average sources to the average size and interleave all sources evenly."""
    return mixing.order_by_mix(
        docs, mixing.mix_sources(docs, mixing.compute_capped_weights(docs))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a 2048-token sequence."""
    return jobs.build_packing_layout(docs)


STAGES = [
    ("language_id", filter_by_language),
    ("exact_dedup", drop_exact_duplicates),
    ("simhash_near_dedup", drop_near_duplicates),
    ("source_mixing", balance_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing each result to ``<stage>.parquet`` in a new ``output_dir``."""
    output_path = resolve_output_folder(spark, output_dir, "corpus_pipeline")
    docs = read_repartitioned(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(
            join_path(output_path, f"{name}.parquet")
        )
        docs = read_table(spark, output_path, name)
    return docs
