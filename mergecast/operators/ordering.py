"""Skew-resistant window operations over groups of any size.

A plain window sends each group to one task, which fails once a repository or agent holds a large
share of the table. Here the rows are first range-partitioned by the group and sort columns into
partitions of about equal size, so a large group spans many partitions. Windows run within a partition,
and only a small amount of boundary data is passed to later ones. Rows are repartitioned by range
partition ID, so the shuffle keeps each range intact and cannot assign several of them to one task.

All orderings are ascending with nulls last. The sort columns must uniquely identify rows within a group.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    desc_nulls_first,
    explode,
    lit,
    monotonically_increasing_id,
    sequence,
    spark_partition_id,
    when,
)

from mergecast.functions.numbers import zero_if_null
from mergecast.session import get_shuffle_partitions
from mergecast.sources.storage import materialize, create_local_dataframe

RANGE_PARTITION_ID = "_slice"


def ascending(columns: Sequence[str]) -> list[Column]:
    """Return ascending, nulls-last sort expressions for the columns."""
    return [asc_nulls_last(column) for column in columns]


def _index_in_partition() -> Column:
    """Return the row's index within its partition: the lower 33 bits of ``monotonically_increasing_id``."""
    return monotonically_increasing_id().bitwiseAND((1 << 33) - 1)


def with_range_partition_id(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Range-partition by ``order_by`` and add each row's partition ID as ``RANGE_PARTITION_ID``.

    Spark resamples the range boundaries each time it evaluates the result, so reference it only once
    in a single plan, or materialize it.
    """
    return df.repartitionByRange(*ascending(order_by)).withColumn(
        RANGE_PARTITION_ID, spark_partition_id()
    )


def with_lookback(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    lookback: int,
    build_columns: Callable[[WindowSpec], Mapping[str, Column]],
) -> DataFrame:
    """Add window columns that look at most ``lookback`` rows back within each group.

    ``build_columns`` receives the ordered window and returns the columns to add. The last ``lookback`` rows
    of each range partition are replicated to the next ``lookback`` partitions. That is enough even for
    single-row partitions, and only the last partition can be empty because every range boundary is itself a row.
    """
    # Sampling the range boundaries takes an extra pass, so materialize to avoid recomputing the input.
    df = materialize(df)
    n_partitions = min(
        max(df.rdd.getNumPartitions(), 2), get_shuffle_partitions(df.sparkSession)
    )
    sort_columns = [*keys, *order_by]
    indexed = (
        df.repartitionByRange(n_partitions, *ascending(sort_columns))
        .sortWithinPartitions(*(desc_nulls_first(column) for column in sort_columns))
        .withColumns(
            {"_home": spark_partition_id(), "_from_end": _index_in_partition()}
        )
    )
    last_target_partition = col("_home") + when(
        col("_from_end") < lookback, lookback
    ).otherwise(0)
    replicated = indexed.withColumn(
        RANGE_PARTITION_ID, explode(sequence("_home", last_target_partition))
    )
    window = Window.partitionBy(RANGE_PARTITION_ID, *keys).orderBy(*ascending(order_by))
    return (
        replicated.repartitionById(n_partitions, RANGE_PARTITION_ID)
        .withColumns(dict(build_columns(window)))
        .filter(col(RANGE_PARTITION_ID) == col("_home"))
        .drop(RANGE_PARTITION_ID, "_home", "_from_end")
    )


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    amounts: Mapping[str, Column],
) -> DataFrame:
    """Add a per-group cumulative sum of each named non-null amount, including the current row."""
    partitioned = materialize(with_range_partition_id(df, [*keys, *order_by]))

    subtotals = partitioned.groupBy(RANGE_PARTITION_ID, *keys).agg(
        *(F.sum(amount).alias(f"_sum_{name}") for name, amount in amounts.items())
    )
    prior_window = (
        Window.partitionBy(*keys)
        .orderBy(RANGE_PARTITION_ID)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = subtotals.select(
        *(col(column).alias(f"_at_{column}") for column in (RANGE_PARTITION_ID, *keys)),
        *(
            F.sum(f"_sum_{name}").over(prior_window).alias(f"_carry_{name}")
            for name in amounts
        ),
    ).dropna(subset=[f"_carry_{name}" for name in amounts])

    partition_window = Window.partitionBy(RANGE_PARTITION_ID, *keys).orderBy(
        *ascending(order_by)
    )
    running_window = partition_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    shuffled = partitioned.repartitionById(
        max(partitioned.rdd.getNumPartitions(), 2), RANGE_PARTITION_ID
    )
    local_totals = shuffled.withColumns(
        {name: F.sum(amount).over(running_window) for name, amount in amounts.items()}
    )
    join_condition = [
        col(column).eqNullSafe(col(f"_at_{column}"))
        for column in (RANGE_PARTITION_ID, *keys)
    ]
    # Only a partition's first group can start in an earlier one, so at most one row per partition is broadcast.
    return (
        local_totals.join(broadcast(offsets), join_condition, "left")
        .withColumns(
            {name: col(name) + zero_if_null(f"_carry_{name}") for name in amounts}
        )
        .drop(RANGE_PARTITION_ID, *offsets.columns)
    )


def with_group_row_number(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], name: str
) -> DataFrame:
    """Add a 1-based row number within each group."""
    return with_running_totals(df, keys, order_by, {name: lit(1)})


def with_global_row_number(
    df: DataFrame, order_by: Sequence[str], name: str
) -> DataFrame:
    """Add a 1-based global row number. The result reads from shared storage, so it is cheap to reuse."""
    sorted_df = with_range_partition_id(df, order_by).sortWithinPartitions(
        *ascending(order_by)
    )
    partitioned = materialize(sorted_df.withColumn(name, _index_in_partition() + 1))
    sizes = sorted(partitioned.groupBy(RANGE_PARTITION_ID).count().collect())
    offset_rows = zip(
        (partition_id for partition_id, _ in sizes),
        accumulate((size for _, size in sizes), initial=0),
    )
    offsets = create_local_dataframe(
        df.sparkSession, offset_rows, f"{RANGE_PARTITION_ID} int, _offset bigint"
    )
    return (
        partitioned.join(broadcast(offsets), RANGE_PARTITION_ID)
        .withColumn(name, col(name) + col("_offset"))
        .drop(RANGE_PARTITION_ID, "_offset")
    )
