"""Test that sliced windows and salted joins match their native equivalents and spread hot keys across partitions."""

import random
import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, lit, repeat, spark_partition_id, when

from mergecast.operators import ordering
from mergecast.operators.joins import BROADCAST_LIMIT_SETTING, join_lookup
from mergecast.sources.storage import create_local_dataframe
from tests.support import assert_same_table, override_spark_conf, get_physical_plan

ORDER = ["time", "id"]


@pytest.fixture(
    params=[(1, 60), (7, 200), (64, 40)],
    ids=["one slice", "long slices", "single-row slices"],
)
def rows(spark, like_a_cluster, request):
    n_slices, n_rows = request.param
    rng = random.Random(n_slices)
    keys = ["hot", "hot", "hot", "a", "b", None]
    records = [
        (
            n,
            rng.choice([*keys, f"lone{n}"]),
            rng.choice([1, 2, 3, None]),
            rng.randrange(9),
        )
        for n in rng.sample(range(1000), n_rows)
    ]
    with override_spark_conf(spark, {"spark.sql.shuffle.partitions": n_slices}):
        yield create_local_dataframe(
            spark, records, "id bigint, key string, time int, x bigint"
        ).repartition(n_slices, "id")


def build_reference_window():
    return Window.partitionBy("key").orderBy(*ordering.ascending(ORDER))


@pytest.mark.parametrize("reach", [1, 3, 50])
def test_lookback(rows, reach):
    def build_columns(window):
        return {
            "far": lag("id", reach).over(window),
            "sum": F.sum("x").over(window.rowsBetween(-reach, -1)),
        }

    result = ordering.with_lookback(rows, ["key"], ORDER, reach, build_columns)
    assert_same_table(result, rows.withColumns(build_columns(build_reference_window())))


def test_running_totals(rows):
    result = ordering.with_running_totals(
        rows, ["key"], ORDER, {"sum": col("x"), "n": lit(1)}
    )
    expected = rows.withColumns(
        {
            "sum": F.sum("x").over(build_reference_window()),
            "n": count("*").over(build_reference_window()),
        }
    )
    assert_same_table(result, expected)


def test_global_row_number(rows):
    row_number = (
        F.row_number().over(Window.orderBy(*ordering.ascending(ORDER))).cast("bigint")
    )
    assert_same_table(
        ordering.with_global_row_number(rows, ORDER, "place"),
        rows.withColumn("place", row_number),
    )


def get_largest_partition_fraction(df):
    sizes = [
        row["count"]
        for row in df.checkpoint().groupBy(spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.fixture
def one_hot_key(spark, like_a_cluster):
    """Yield a skewed DataFrame in which half of the rows share one key and ``time`` is always null."""
    key = when(col("id") % 2 == 0, 0).otherwise(col("id"))
    with override_spark_conf(spark, {"spark.sql.shuffle.partitions": 32}):
        yield spark.range(0, 20_000, 1, 32).select(
            "id", key.alias("key"), lit(None).cast("int").alias("time")
        )


def test_windows_spread_hot_key_across_partitions(one_hot_key):
    lagged_df = ordering.with_lookback(
        one_hot_key, ["key"], ORDER, 1, lambda window: {"y": lag("id").over(window)}
    )
    assert get_largest_partition_fraction(lagged_df) < 0.2
    assert (
        get_largest_partition_fraction(
            ordering.with_group_row_number(one_hot_key, ["key"], ORDER, "place")
        )
        < 0.2
    )


@pytest.mark.parametrize(
    "columns", [["id", "key"], ["key"]], ids=["different rows", "exact copies"]
)
def test_join_spreads_hot_key_across_partitions(spark, one_hot_key, columns):
    lookup_df = spark.range(20_000).select(
        col("id").alias("key"), (col("id") + 1).alias("value")
    )
    assert (
        get_largest_partition_fraction(
            join_lookup(one_hot_key.select(columns), lookup_df, ["key"])
        )
        < 0.2
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi"])
def test_salted_join(spark, rows, how):
    lookup_df = create_local_dataframe(
        spark, [("hot", 1), ("a", 2), (None, 3), ("unused", 4)], "key string, value int"
    )
    assert_same_table(
        join_lookup(rows, lookup_df, ["key"], how), rows.join(lookup_df, "key", how)
    )


def test_lookup_is_broadcast_only_within_size_limit(spark, like_a_cluster):
    facts_df = spark.range(10).toDF("key")

    def is_broadcast(text_length):
        lookup_df = facts_df.withColumn("text", repeat(lit("x"), text_length))
        return re.search(
            r"BroadcastExchange\nInput.*text#",
            get_physical_plan(join_lookup(facts_df, lookup_df, ["key"])),
        )

    with override_spark_conf(spark, {BROADCAST_LIMIT_SETTING: 5000}):
        assert is_broadcast(10)
        assert not is_broadcast(1000)
