"""Streaming sink with exactly-once writes across restarts."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from mergecast.sources.keyed_table import KeyedTable
from mergecast.sources.storage import join_path

# Late rows are never dropped, so state grows with the input. Store it on disk rather than on the heap.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def upsert_all(
    stream_df: DataFrame,
    output_dir: str,
    name: str,
    keys: Sequence[str],
    merge_fn: Callable[[KeyedTable, DataFrame], DataFrame] | None = None,
    schema: StructType | str | None = None,
    secondary_key: str | None = None,
) -> DataFrame:
    """Upsert all available data into the keyed table ``name`` in micro-batches and return the table.

    ``merge_fn`` takes the target table and a batch and returns the rows to upsert, which must match ``schema``.
    If it is omitted, the batch is upserted as is. The table version is derived from the batch ID, so writes
    are idempotent when Spark replays a batch after a restart. The session is configured to use the RocksDB
    state store unless it already specifies otherwise.
    """
    spark = stream_df.sparkSession
    for conf_key, default in _STATE_DEFAULTS.items():
        spark.conf.set(conf_key, spark.conf.get(conf_key, default))
    table = KeyedTable(
        spark,
        join_path(output_dir, name),
        keys,
        schema or stream_df.schema,
        secondary_key,
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.version() > batch_id:
            # The replayed batch is already committed, but must still be evaluated to advance Spark's state store.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.upsert(
                merge_fn(table, batch_df) if merge_fn else batch_df,
                version=batch_id + 1,
            )

    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(upsert_batch)
        .trigger(availableNow=True)
    )
    query = writer.option(
        "checkpointLocation", join_path(output_dir, f"{name}.progress")
    ).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
    return table.read()
