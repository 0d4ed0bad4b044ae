"""A compact store of token ids for training jobs.

Ids are replaced by their corpus frequency rank, so the most frequent take one byte. A rank is written
as one to four little-endian *data* bytes, and its length as two bits of a separate *control* stream,
four ranks per byte (Lemire, Kurz and Rupp, "Stream VByte", 2018). A reader can therefore decode all
lengths with one table lookup, without branching per id.

A store is a folder of three Parquet tables. Spark's writer commits them, so they work on any file
system and task retries leave no duplicate output.

- ``blocks``: runs of complete documents in ascending ``doc_id`` order, partitioned by ``shard``. A row holds
  ``start`` (token offset within the shard), ``doc_ids``, ``lengths`` and the ``control`` and ``data`` bytes.
- ``vocabulary``: ``rank``, ``token_id`` and ``frequency``.
- ``shards``: ``shard`` and ``shard_start`` (the shard's global token offset). This table is written last.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrays_zip, broadcast, inline

from mergecast.llm.batches import lengths_to_offsets, pack_binary, split_batches
from mergecast.llm.corpus import select_texts
from mergecast.llm.tokenization import ID_TYPE, Encoder, TokenizerConfig
from mergecast.sources.storage import (
    join_path,
    resolve_output_folder,
    scratch_folder,
    create_local_dataframe,
)

_BLOCK_SCHEMA = """
    shard int, start bigint, n_ids bigint, doc_ids array<bigint>, lengths array<bigint>, control binary, data binary
"""
_STAGED_BLOCK_SCHEMA = (
    f"{_BLOCK_SCHEMA}, token_ids array<bigint>, frequencies array<bigint>"
)
# Rows are megabytes wide, so keep row groups to a few rows to bound reader memory.
_WIDE_ROW_PARQUET_OPTIONS = {
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
}

_SHIFTS = np.array([0, 2, 4, 6], np.uint8)
# Lookup tables: control byte -> byte lengths of its four values, and byte length -> value bit mask.
_LENGTHS_BY_CONTROL_BYTE = (np.arange(256, dtype=np.uint8)[:, None] >> _SHIFTS & 3) + 1
_MASKS = np.array([0, 0xFF, 0xFFFF, 0xFFFFFF, 0xFFFFFFFF], ID_TYPE)


def encode_values(values: np.ndarray) -> tuple[bytes, bytes]:
    """Encode unsigned 32-bit values as Stream VByte control and data bytes."""
    values = np.ascontiguousarray(values, ID_TYPE)
    byte_mask = np.ones((len(values), 4), bool)
    length_codes = np.zeros(-(-len(values) // 4) * 4, np.uint8)
    for byte_idx in (1, 2, 3):
        byte_mask[:, byte_idx] = needs_byte = values > _MASKS[byte_idx]
        length_codes[: len(values)] += needs_byte
    control = (
        length_codes[0::4]
        | length_codes[1::4] << 2
        | length_codes[2::4] << 4
        | length_codes[3::4] << 6
    )
    return (
        control.tobytes(),
        np.compress(byte_mask.ravel(), values.view(np.uint8)).tobytes(),
    )


def decode_values(control: bytes, data: bytes, count: int) -> np.ndarray:
    """Decode ``count`` values from control and data bytes. Raise ``ValueError`` if the streams are inconsistent."""
    lengths = _LENGTHS_BY_CONTROL_BYTE.take(
        np.frombuffer(control, np.uint8), axis=0
    ).ravel()[:count]
    offsets = lengths_to_offsets(lengths)
    if len(lengths) != count or offsets[-1] != len(data):
        raise ValueError("the control bytes do not describe the data bytes")
    uint32_windows = np.ndarray(len(data), ID_TYPE, data + bytes(3), strides=(1,))
    return uint32_windows.take(offsets[:-1]) & _MASKS.take(lengths)


def _build_rank_lookup(ids_by_rank: np.ndarray) -> np.ndarray:
    ranks = np.zeros(ids_by_rank.max(initial=0) + 1, ID_TYPE)
    ranks[ids_by_rank] = np.arange(len(ids_by_rank))
    return ranks


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (
        batch.slice(index, 1).to_pylist()[0]
        for batch in batches
        for index in range(len(batch))
    )


def _to_record_batch(block: dict) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist([{**block, "shard": np.int32(block["shard"])}])


def _stage_blocks(
    batches: Iterator[pa.RecordBatch], encoder: Callable[[], Encoder]
) -> Iterator[pa.RecordBatch]:
    """Tokenize a shard into blocks encoded by block-local frequency rank, each with its token counts."""
    start = 0
    for batch in split_batches(batches):
        ids, offsets = encoder().encode(batch["text"])
        counts = np.bincount(ids)
        ids_by_rank = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
        block = {
            "shard": TaskContext.get().partitionId(),
            "start": start,
            "n_ids": len(ids),
        }
        block.update(doc_ids=batch["doc_id"].to_numpy(), lengths=np.diff(offsets))
        block["control"], block["data"] = encode_values(
            _build_rank_lookup(ids_by_rank).take(ids)
        )
        yield _to_record_batch(
            {**block, "token_ids": ids_by_rank, "frequencies": counts[ids_by_rank]}
        )
        start += len(ids)


def _reencode_blocks(
    batches: Iterator[pa.RecordBatch], ranks: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Re-encode staged blocks from block-local to corpus-wide frequency ranks."""
    for block in _iter_rows(batches):
        local_ranks = decode_values(block["control"], block["data"], block["n_ids"])
        block["control"], block["data"] = encode_values(
            ranks[block.pop("token_ids")].take(local_ranks)
        )
        yield _to_record_batch(block)


def write_token_files(
    docs: DataFrame, tokenizer_config: TokenizerConfig, output_dir: str | None = None
) -> str:
    """Tokenize each full ``text`` once, write the ids to a new store, and return the store's folder.

    An empty document contains only the end id. Frequency ties are broken by ascending token id. Rows that
    share a ``doc_id`` are stored consecutively, ordered by text. An existing store is not overwritten.
    """
    spark = docs.sparkSession
    folder = resolve_output_folder(spark, output_dir, "token_files")
    sorted_docs = (
        select_texts(docs)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    with scratch_folder(spark, "token_drafts") as staging_dir:
        staged = sorted_docs.mapInArrow(
            partial(_stage_blocks, encoder=tokenizer_config.encoder(spark)),
            _STAGED_BLOCK_SCHEMA,
        )
        staged.write.options(**_WIDE_ROW_PARQUET_OPTIONS).parquet(
            join_path(staging_dir, "blocks"), compression="zstd"
        )
        staged = spark.read.schema(_STAGED_BLOCK_SCHEMA).parquet(
            join_path(staging_dir, "blocks")
        )

        counts = staged.select(inline(arrays_zip("token_ids", "frequencies"))).groupBy(
            "token_ids"
        )
        # Safe to collect: the row count is bounded by the tokenizer's vocabulary size.
        frequencies = sorted(
            map(tuple, counts.sum("frequencies").collect()),
            key=lambda row: (-row[1], row[0]),
        )
        ranks = _build_rank_lookup(
            np.array([token_id for token_id, _ in frequencies], np.int64)
        )
        blocks = staged.drop("frequencies").mapInArrow(
            partial(_reencode_blocks, ranks=ranks), _BLOCK_SCHEMA
        )
        writer = (
            blocks.sortWithinPartitions("shard", "start")
            .write.options(**_WIDE_ROW_PARQUET_OPTIONS)
            .partitionBy("shard")
        )
        writer.parquet(join_path(folder, "blocks"), compression="none")

    vocabulary_rows = [(rank, *row) for rank, row in enumerate(frequencies)]
    vocabulary = create_local_dataframe(
        spark, vocabulary_rows, "rank int, token_id bigint, frequency bigint"
    )
    vocabulary.coalesce(1).write.parquet(join_path(folder, "vocabulary"))
    shard_sizes = sorted(
        _read_blocks(spark, folder).groupBy("shard").sum("n_ids").collect()
    )
    shard_starts = zip(
        (shard for shard, _ in shard_sizes),
        accumulate((size for _, size in shard_sizes), initial=0),
    )
    create_local_dataframe(
        spark, shard_starts, "shard int, shard_start bigint"
    ).coalesce(1).write.parquet(join_path(folder, "shards"))
    return folder


def _read_blocks(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_BLOCK_SCHEMA).parquet(join_path(folder, "blocks"))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read a store as one row per document: ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    ``ids`` holds the original token ids as little-endian unsigned 32-bit integers.
    """
    vocabulary = (
        spark.read.parquet(join_path(folder, "vocabulary")).toArrow().sort_by("rank")
    )
    ids_by_rank = vocabulary["token_id"].to_numpy().astype(ID_TYPE)

    def decode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _iter_rows(batches):
            ids = ids_by_rank.take(
                decode_values(block["control"], block["data"], block["n_ids"])
            )
            offsets = lengths_to_offsets(block["lengths"])
            yield pa.record_batch(
                {
                    "doc_id": block["doc_ids"],
                    "start": block["shard_start"] + block["start"] + offsets[:-1],
                    "n_tokens": block["lengths"],
                    "ids": pack_binary(ids, offsets),
                }
            )

    # Small enough to broadcast: one row per task that wrote the store.
    shards = broadcast(spark.read.parquet(join_path(folder, "shards")))
    blocks_with_offsets = _read_blocks(spark, folder).join(shards, "shard")
    return blocks_with_offsets.mapInArrow(
        decode_blocks, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )
