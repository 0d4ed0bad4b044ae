"""Helpers for reading corpus tables, sampling training examples, and joining and filtering documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    length,
    lit,
    make_valid_utf8,
    row_number,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from mergecast.operators.joins import fits_broadcast
from mergecast.sources.storage import join_path, materialize, ensure_min_partitions


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory ``<name>.parquet`` from ``input_dir``."""
    return spark.read.parquet(join_path(input_dir, f"{name}.parquet"))


def read_repartitioned(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read a table for compute-heavy work, repartitioning it across all cores if it has very few files."""
    return ensure_min_partitions(read_table(spark, input_dir, name))


def sanitize_text(column: str = "text") -> Column:
    """Replace null text with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def select_with_valid_id(
    df: DataFrame, id_col: str, *columns: Column | str
) -> DataFrame:
    """Select ``id_col`` as a bigint along with ``columns``, dropping rows with a null id."""
    return df.select(col(id_col).cast("bigint").alias(id_col), *columns).filter(
        col(id_col).isNotNull()
    )


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and sanitized ``text``, both guaranteed non-null."""
    return select_with_valid_id(docs, "doc_id", sanitize_text().alias("text"))


def hash_uniform(seed: int, *columns: Column | str) -> Column:
    """Hash the seed and columns to a deterministic pseudorandom number in [0, 1)."""
    return shiftrightunsigned(xxhash64(lit(seed), *columns), 11) / float(1 << 53)


def bounded_sample(df: DataFrame, key: str, max_rows: int, seed: int) -> DataFrame:
    """Sample up to ``max_rows`` rows uniformly by unique key, prefiltering the scan to roughly that many rows."""
    sample_hash = hash_uniform(seed, key)
    return (
        df.filter(sample_hash * df.count() < 1.2 * max_rows + 100)
        .orderBy(sample_hash, key)
        .limit(max_rows)
    )


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int, seed: int
) -> DataFrame:
    """Sample up to ``max_rows`` labelled documents uniformly, returning ``doc_id``, ``label`` and the full ``text``.

    Null labels are ignored. If a document has multiple labels, the highest is used.
    """
    valid_labels = select_with_valid_id(
        labels, "doc_id", col(label_col).cast("int").alias("label")
    ).dropna()
    valid_labels = valid_labels.groupBy("doc_id").agg(F.max("label").alias("label"))
    sampled_labels = bounded_sample(
        valid_labels.join(select_with_valid_id(docs, "doc_id"), "doc_id", "left_semi"),
        "doc_id",
        max_rows,
        seed,
    )
    examples = select_texts(docs).join(broadcast(sampled_labels), "doc_id")
    return examples.groupBy("doc_id", "label").agg(F.max("text").alias("text"))


def _count_by_id(docs: DataFrame) -> DataFrame:
    return select_with_valid_id(docs, "doc_id").groupBy("doc_id").count()


def _deduplicate_by_id(docs: DataFrame, id_counts: DataFrame) -> DataFrame:
    """Keep the row with the longest text per ``doc_id``, nested in a ``document`` struct to avoid name collisions.

    The table is shuffled only if it has duplicate ids, and each task then sends only its top-ranked row per id.
    """
    nested_docs = select_with_valid_id(docs, "doc_id", struct("*").alias("document"))
    if id_counts.filter("count > 1").isEmpty():
        return nested_docs
    id_window = Window.partitionBy("doc_id").orderBy(
        length("document.text").desc(), xxhash64("document.text")
    )
    return (
        nested_docs.withColumn("_copy", row_number().over(id_window))
        .filter("_copy = 1")
        .drop("_copy")
    )


def _join_by_id(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
    """Join on ``doc_id``, broadcasting ``right`` if it fits. Unique ids on both sides prevent shuffle skew."""
    return left.join(
        broadcast(right) if fits_broadcast(right) else right, "doc_id", how
    )


def join_documents(docs: DataFrame, selected: DataFrame) -> DataFrame:
    """Inner join ``selected`` (one row per ``doc_id``) to ``docs``, adding its columns as a ``document`` struct.

    For duplicate ids, the row with the longest text is used. Both inputs should be materialized.
    """
    return _join_by_id(_deduplicate_by_id(docs, _count_by_id(docs)), selected, "inner")


def filter_documents(docs: DataFrame, ids_to_keep: DataFrame) -> DataFrame:
    """Return the full row with the longest text from the materialized ``docs`` for each ``doc_id`` in ``ids_to_keep``.

    The rows to drop are computed from ids alone. Texts are shuffled at most once, and not at all if their ids are
    unique and the ids to drop are small enough to broadcast.
    """
    id_counts = materialize(_count_by_id(docs))
    ids_to_drop = materialize(
        id_counts.select("doc_id").join(
            ids_to_keep.select("doc_id").distinct(), "doc_id", "left_anti"
        )
    )
    return _join_by_id(
        _deduplicate_by_id(docs, id_counts), ids_to_drop, "left_anti"
    ).select("document.*")
