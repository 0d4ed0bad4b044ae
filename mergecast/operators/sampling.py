"""Deterministic sampling with an exact sample size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, xxhash64

from mergecast.operators.ordering import with_global_row_number


def seeded_row_hash(seed: int, *salts: str) -> Column:
    """Return a pseudo-random 64-bit hash that depends only on the row's ``id``, the seed and the salts."""
    return xxhash64(lit(seed).cast("bigint"), *(lit(salt) for salt in salts), "id")


def sample_exact(df: DataFrame, size: int, seed: int) -> DataFrame:
    """Return a uniform sample of the ``size`` rows with the lowest id hashes, or all rows if there are fewer.

    Rows are prefiltered by a hash threshold, so the final sort sees about twice ``size`` rows instead of
    ``size`` from every partition. The threshold is raised until enough rows pass the filter.
    """
    total = df.count()
    if total <= size:
        return df
    row_hash = seeded_row_hash(seed)
    fraction = (2 * size + 100) / total
    while True:
        candidates = (
            df.filter(row_hash < int((fraction - 0.5) * 2**64)) if fraction < 1 else df
        )
        if fraction >= 1 or candidates.count() >= size:
            return candidates.orderBy(row_hash, "id").limit(size)
        fraction *= 2


def with_permuted_column(df: DataFrame, column: str, name: str, seed: int) -> DataFrame:
    """Add ``name``, a uniformly random permutation of ``column`` across all rows."""

    def with_random_row_number(input_df: DataFrame, salt: str) -> DataFrame:
        hashed = input_df.withColumn("_rank", seeded_row_hash(seed, salt))
        return with_global_row_number(hashed, ["_rank", "id"], "_place").drop("_rank")

    permuted_values = with_random_row_number(
        df.select("id", col(column).alias(name)), "give"
    ).drop("id")
    return (
        with_random_row_number(df, "take")
        .join(permuted_values, "_place")
        .drop("_place")
    )
