"""Many-to-one joins that handle skewed join keys."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import BinaryType, StringType

from mergecast.functions.numbers import zero_if_null
from mergecast.session import get_shuffle_partitions
from mergecast.sources.storage import materialize, create_local_dataframe

BROADCAST_LIMIT_SETTING = "spark.mergecast.broadcastLimitBytes"
SAMPLE_RATE_SETTING = "spark.mergecast.hotKeySampleRate"

_DEFAULT_BROADCAST_LIMIT = 64 << 20
_DEFAULT_SAMPLE_RATE = 0.01
# Hot keys are split into salt buckets, sized so that this many make up an average partition.
_SALT_BUCKETS_PER_PARTITION = 4
_BLOOM_FILTER_WORDS = 1 << 21


def _estimate_size_bytes(df: DataFrame) -> int:
    """Estimate the hash table size of flat rows: a header, a slot per column, and all string and binary data."""
    row_size = lit(24 + 8 * len(df.columns)).cast("bigint")
    for field in df.schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            row_size += zero_if_null(octet_length(field.name))
    return df.agg(zero_if_null(F.sum(row_size))).first()[0]


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether a stored DataFrame's estimated size is within ``spark.mergecast.broadcastLimitBytes``."""
    limit = int(
        df.sparkSession.conf.get(BROADCAST_LIMIT_SETTING, str(_DEFAULT_BROADCAST_LIMIT))
    )
    return _estimate_size_bytes(df) <= limit


def _detect_hot_keys(facts: DataFrame, keys: list[str]) -> DataFrame:
    """Sample the facts and return the hash and salt bucket count of each key that needs more than one bucket.

    There are fewer hot keys than total salt buckets, so the result size is bounded by the partition count.
    """
    spark = facts.sparkSession
    sample = facts.select(*keys).sample(
        float(spark.conf.get(SAMPLE_RATE_SETTING, str(_DEFAULT_SAMPLE_RATE))), seed=0
    )
    counts = materialize(sample.groupBy(xxhash64(*keys).alias("_hash")).count())
    total = counts.agg(F.sum("count")).first()[0] or 1
    total_buckets = _SALT_BUCKETS_PER_PARTITION * get_shuffle_partitions(spark)
    return counts.select(
        "_hash", ceil(col("count") / total * total_buckets).alias("_pieces")
    ).filter("_pieces > 1")


def _apply_bloom_filter(
    facts: DataFrame, lookup: DataFrame, keys: list[str]
) -> DataFrame:
    """Prefilter facts with a Bloom filter of the lookup keys, keeping all matches and a few false positives.

    Each key sets three bits in one of a fixed number of 64-bit words, which bounds the broadcast size.
    """
    key_hash = xxhash64(*keys)
    word_index = pmod(shiftright(key_hash, 18), lit(_BLOOM_FILTER_WORDS))
    mask = lit(0)
    for shift in (0, 6, 12):
        bit_index = shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        mask = mask.bitwiseOR(
            call_function("shiftleft", lit(1).cast("bigint"), bit_index)
        )
    bloom_filter = lookup.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    all_bits_set = mask.bitwiseAND(col("_bits")) == mask
    return facts.join(
        broadcast(bloom_filter),
        (word_index == col("_word")) & all_bits_set,
        "left_semi",
    )


def _salted_join(
    facts: DataFrame, lookup: DataFrame, keys: list[str], how: str, keys_from: DataFrame
) -> DataFrame:
    """Join with hot keys salted, replicating only those keys' lookup rows, once per salt bucket."""
    hot_keys = broadcast(_detect_hot_keys(keys_from, keys))
    facts, lookup = (
        side.join(hot_keys, xxhash64(*keys) == col("_hash"), "left")
        for side in (facts, lookup)
    )
    n_buckets = coalesce("_pieces", lit(1))
    # Salting by input partition ID spreads even exact duplicates and is deterministic across task retries.
    salted_facts = facts.withColumn("_salt", spark_partition_id() % n_buckets).drop(
        *hot_keys.columns
    )
    replicated_lookup = lookup.withColumn(
        "_salt", explode(sequence(lit(0), n_buckets - 1))
    ).drop(*hot_keys.columns)
    return salted_facts.join(replicated_lookup, [*keys, "_salt"], how).drop("_salt")


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Join facts to a lookup table with one row per join key. Null keys never match.

    The lookup is scanned first to estimate its size, so pass a plain scan or a materialized table. It is
    broadcast if it fits within ``spark.mergecast.broadcastLimitBytes`` (64 MiB by default). Otherwise a shuffle
    join with salted hot keys is used, with a Bloom prefilter on the facts for inner and left semi joins.

    If given, ``keys_from`` is sampled for hot keys instead of ``facts``. It should hold the same keys and be
    cheaper to read. Join key types must match on both sides.
    """
    keys = list(keys)
    if fits_broadcast(lookup):
        return facts.join(broadcast(lookup), keys, how)
    candidate_facts = (
        _apply_bloom_filter(facts, lookup, keys)
        if how in ("inner", "left_semi")
        else facts
    )
    return _salted_join(
        candidate_facts, lookup, keys, how, facts if keys_from is None else keys_from
    )


def filter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Semi-join ``df`` to a materialized single-column table of keys, on the column of the same name.

    The min/max key range is pushed down to the scan so that it can skip row groups outside that range.
    """
    [key] = keys_df.columns
    min_key, max_key = keys_df.agg(F.min(key), F.max(key)).first()
    in_range_df = df.filter(col(key).between(lit(min_key), lit(max_key)))
    return join_lookup(in_range_df, keys_df, [key], "left_semi").select(*df.columns)


def reindex_report(report: DataFrame, column: str, names: Iterable[str]) -> DataFrame:
    """Reindex a small report to exactly one row per name, filling missing rows with nulls."""
    index_df = create_local_dataframe(
        report.sparkSession, [(name,) for name in names], f"{column} string"
    )
    return index_df.join(report, column, "left")


def attach_totals(prs: DataFrame, *totals: DataFrame) -> DataFrame:
    """Left-join aggregate tables with one row per ``pr_id`` to the pull requests, filling missing totals with 0.

    Every join uses ``id`` as its key, so the pull requests are shuffled only once.
    """
    for table in totals:
        prs = prs.join(table.withColumnRenamed("pr_id", "id"), "id", "left")
    return prs.fillna(
        0, [name for table in totals for name in table.columns if name != "pr_id"]
    )
