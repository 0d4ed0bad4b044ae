"""Interleave sources at target weights, keeping every prefix of the mix within one block of each target.

Each source is a stream of document blocks. ``pfair`` derives each block's release time and deadline from the source
weight and schedules blocks by earliest deadline first. Documents are assigned to blocks by row number within their
source. Both steps use only ids and are range-partitioned, so they tolerate arbitrary skew across sources. Weights
stay in a DataFrame, so the number of sources is not limited.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    coalesce,
    col,
    count,
    explode,
    expr,
    least,
    lit,
    sequence,
    xxhash64,
)

from mergecast.llm.corpus import join_documents, select_with_valid_id
from mergecast.llm.pfair import to_fraction, interleave, total_weight
from mergecast.operators.joins import join_lookup
from mergecast.operators.ordering import with_group_row_number, with_global_row_number
from mergecast.session import get_shuffle_partitions
from mergecast.sources.storage import materialize, create_local_dataframe

_EPOCHS_PER_KEY = 1024


def _source_column() -> Column:
    return coalesce(col("source").cast("string"), lit("")).alias("source")


def _count_by_source(docs: DataFrame) -> DataFrame:
    return (
        select_with_valid_id(docs, "doc_id", _source_column())
        .groupBy("source")
        .agg(count("*").alias("n_docs"))
    )


def compute_temperature_weights(docs: DataFrame, exponent: float = 0.5) -> DataFrame:
    """Return a ``weight`` per ``source``: document count ** ``exponent``. Exponents below 1 favour small sources."""
    return _count_by_source(docs).select(
        "source", F.pow("n_docs", exponent).alias("weight")
    )


def compute_capped_weights(docs: DataFrame) -> DataFrame:
    """Return a ``weight`` per ``source``: its document count, capped at the average across sources.

    These weights require no repeated documents. Large sources are downsampled and small ones are kept in full.
    """
    source_counts = materialize(_count_by_source(docs))
    avg_count = math.ceil(source_counts.agg(avg("n_docs")).first()[0] or 0)
    return source_counts.select(
        "source", least("n_docs", lit(avg_count)).cast("double").alias("weight")
    )


def _build_streams(docs: DataFrame, weights: DataFrame, block_size: int) -> DataFrame:
    """Return each weighted ``source`` with its ``weight``, block count (``supply``) and ``stream`` id in name order."""
    weight = col("weight").cast("double")
    valid_weights = (
        weights.filter((weight > 0) & (weight < math.inf))
        .groupBy(_source_column())
        .agg(F.max(weight).alias("weight"))
    )
    n_blocks = expr(f"(n_docs - 1) div {block_size} + 1 AS supply")
    sources = materialize(
        _count_by_source(docs)
        .join(valid_weights, "source")
        .select("source", "weight", n_blocks)
    )
    return with_global_row_number(sources, ["source"], "stream")


def _max_slots_without_repeats(streams: DataFrame, weight_sum: Fraction) -> int:
    """Return the largest slot count for which no stream's share exceeds its available blocks."""
    distinct_pairs = streams.select("supply", "weight").distinct()
    return (
        distinct_pairs.rdd.map(
            lambda row: row.supply * weight_sum // to_fraction(row.weight)
        ).min()
        if weight_sum
        else 0
    )


def _compute_stream_targets(
    streams: DataFrame, weight_sum: Fraction, slots: DataFrame
) -> DataFrame:
    """Return each ``stream`` with its ``supply``, ``target_weight`` and highest scheduled block (``last_block``)."""

    @arrow_udf("double")
    def normalize_weights(weights: pa.Array) -> pa.Array:
        return pa.array(
            [float(to_fraction(weight) / weight_sum) for weight in weights.to_pylist()],
            pa.float64(),
        )

    last_blocks = slots.groupBy("stream").agg(F.max("block").alias("last_block"))
    targets = streams.select(
        "stream", "supply", normalize_weights("weight").alias("target_weight")
    )
    return materialize(targets.join(last_blocks.hint("merge"), "stream", "left"))


def _assign_blocks(
    docs: DataFrame, stream_lookup: DataFrame, block_size: int, seed: int
) -> DataFrame:
    """Assign each document its source's ``stream``, if any, and a block index (``place``) in the shuffled stream."""
    df = select_with_valid_id(
        docs, "doc_id", _source_column(), xxhash64(lit(seed), "doc_id").alias("ticket")
    )
    df = with_group_row_number(
        join_lookup(df, stream_lookup, ["source"]),
        ["stream"],
        ["ticket", "doc_id"],
        "number",
    )
    return df.select(
        "doc_id",
        "source",
        "stream",
        expr(f"(number - 1) div {block_size}").alias("place"),
    )


def _join_slots(blocks: DataFrame, slots: DataFrame, targets: DataFrame) -> DataFrame:
    """Left-join each document to every slot that uses its block. Unscheduled documents get one row with a null slot.

    A small source with a large weight repeats its few blocks often and skews the join, so keys are salted by epoch range.
    """
    block_index = expr("block % supply AS place")
    salt = expr(f"block div supply div {_EPOCHS_PER_KEY} AS salt")
    salted_slots = join_lookup(
        slots, targets.select("stream", "supply"), ["stream"]
    ).select(*slots.columns, block_index, salt)
    max_salt = expr(
        f"greatest((last_block - place) div supply div {_EPOCHS_PER_KEY}, 0)"
    )
    salted_blocks = join_lookup(blocks, targets, ["stream"])
    salted_blocks = salted_blocks.withColumn(
        "salt", explode(sequence(lit(0), max_salt))
    )
    # Force a sort-merge join: Spark estimates the slots' size from the small streams table and would broadcast billions of rows.
    return salted_blocks.join(
        salted_slots.hint("merge"), ["stream", "place", "salt"], "left"
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame | Mapping[str | None, float],
    n_slots: int | None = None,
    block_size: int = 1,
    seed: int = 42,
) -> DataFrame:
    """Shuffle each ``source`` into blocks of ``block_size`` documents and schedule them at the target weights.

    By default, the mix is the longest in which no source's share exceeds its available blocks. If ``n_slots`` is
    set, the mix has that length, and an exhausted source restarts in its next ``epoch``.

    Returns one row per document occurrence: ``doc_id``, ``source``, ``target_weight``, ``selected``, ``epoch``,
    ``block`` (numbered within the source), ``release``, ``deadline`` and ``slot``. An unused document has one row
    with ``selected`` false and null schedule columns.

    ``weights`` need not sum to 1 and are never rounded, however small. Weights for absent sources are ignored, and
    sources without a finite, positive weight are not used. A null source is treated as the empty string, deadline
    ties are broken by source name, and duplicate rows count as separate documents.
    """
    if block_size < 1 or (n_slots or 0) < 0:
        raise ValueError("block_size must be positive, and n_slots not negative")
    if isinstance(weights, Mapping):
        weights = create_local_dataframe(
            docs.sparkSession, weights.items(), "source string, weight double"
        )
    streams = _build_streams(docs, weights, block_size)
    weight_sum = total_weight(streams)
    if n_slots is None:
        n_slots = _max_slots_without_repeats(streams, weight_sum)
    slots = materialize(interleave(streams, weight_sum, n_slots))

    blocks = _assign_blocks(docs, streams.select("source", "stream"), block_size, seed)
    return _join_slots(
        blocks, slots, _compute_stream_targets(streams, weight_sum, slots)
    ).select(
        "doc_id",
        "source",
        coalesce("target_weight", lit(0.0)).alias("target_weight"),
        col("slot").isNotNull().alias("selected"),
        expr("block div supply").alias("epoch"),
        "block",
        "release",
        "deadline",
        "slot",
    )


def order_by_mix(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """Return each selected document once, with all its columns, partitioned and sorted by its first slot."""
    first_slots = materialize(
        mix.filter("selected").groupBy("doc_id").agg(F.min("slot").alias("slot"))
    )
    n_partitions = get_shuffle_partitions(docs.sparkSession)
    # Slots are dense, so they can be split into equal range partitions without sampling the documents.
    partition_size = (
        first_slots.agg(F.max("slot")).first()[0] or 0
    ) // n_partitions + 1
    partitioned = join_documents(docs, first_slots).repartitionById(
        n_partitions, expr(f"int(slot div {partition_size})")
    )
    return partitioned.sortWithinPartitions("slot", "doc_id").select("document.*")
