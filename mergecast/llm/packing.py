"""Pack documents into fixed-capacity training sequences, splitting only documents that are too long."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
)

from mergecast.llm.batches import pack_binary, concat_ranges, split_batches
from mergecast.llm.corpus import select_texts
from mergecast.llm.packing_plan import PackingPattern, plan_sequences
from mergecast.llm.tokenization import TokenizerConfig
from mergecast.operators.ordering import with_global_row_number
from mergecast.sources.reports import write_table
from mergecast.sources.storage import (
    join_path,
    materialize,
    resolve_output_folder,
    scratch_folder,
    create_local_dataframe,
)

MAX_SEQUENCE_LENGTH = 2048


def chunk_documents(
    docs: DataFrame,
    tokenizer_config: TokenizerConfig,
    capacity: int = MAX_SEQUENCE_LENGTH,
) -> DataFrame:
    """Tokenize each ``text`` in full and split it into chunks of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (0-based chunk index), ``start`` (token offset in the document), ``length`` and
    ``ids`` (little-endian uint32). An empty document yields one chunk containing only the end token. Duplicate rows
    yield duplicate chunks, so upsampled documents are packed once per occurrence.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    get_encoder = tokenizer_config.encoder(docs.sparkSession)

    def tokenize_and_chunk(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            token_ids, offsets = get_encoder().encode(batch["text"])
            n_chunks = -(-np.diff(offsets) // capacity)
            chunk_indices = concat_ranges(np.zeros_like(n_chunks), n_chunks)
            chunk_offsets = np.append(
                np.repeat(offsets[:-1], n_chunks) + chunk_indices * capacity,
                len(token_ids),
            )
            yield pa.record_batch(
                {
                    "doc_id": np.repeat(batch["doc_id"].to_numpy(), n_chunks),
                    "piece": chunk_indices.astype(np.int32),
                    "start": chunk_indices * capacity,
                    "length": np.diff(chunk_offsets),
                    "ids": pack_binary(token_ids, chunk_offsets),
                }
            )

    return select_texts(docs).mapInArrow(
        tokenize_and_chunk,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


def _assign_chunk_ranges(
    patterns: Iterable[PackingPattern],
) -> Iterator[tuple[int, ...]]:
    """Assign each pattern entry a range of chunks, which are numbered from 1 in ascending order of length."""
    entries, first_sequence = [], 0
    for contents, repeats in patterns:
        offset = 0
        for length, per_sequence in contents:
            entries.append((length, first_sequence, offset, per_sequence, repeats))
            offset += length * per_sequence
        first_sequence += repeats
    first_chunk = 1
    for length, first_sequence, offset, per_sequence, repeats in sorted(entries):
        yield length, first_chunk, first_chunk + per_sequence * repeats - 1, first_sequence, offset, per_sequence
        first_chunk += per_sequence * repeats


def pack_chunks(chunks: DataFrame, capacity: int = MAX_SEQUENCE_LENGTH) -> DataFrame:
    """Add ``sequence_id`` (consecutive from 0) and ``offset`` (position in that sequence) to every chunk.

    ``chunks`` must have ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``. Other columns pass through,
    but existing ``sequence_id`` and ``offset`` columns are overwritten. Packing is planned globally from the length
    histogram (see ``packing_plan``), and chunks are joined to the plan by their row number in length order.
    Ties are broken by a hash of the id, which separates adjacent documents and spreads common lengths across tasks.
    """
    materialized = materialize(
        chunks.drop("sequence_id", "offset").select("length", struct("*").alias("row"))
    )
    counts = dict(
        materialized.groupBy(when(col("length").between(1, capacity), col("length")))
        .count()
        .collect()
    )
    if None in counts:
        raise ValueError(f"every piece needs a length from 1 to {capacity}")
    chunk_ranges = create_local_dataframe(
        chunks.sparkSession,
        _assign_chunk_ranges(plan_sequences(counts, capacity)),
        "seat_length bigint, first bigint, last bigint, first_sequence bigint, first_offset bigint, each bigint",
    )
    hashed = materialized.withColumn("ticket", xxhash64("row.doc_id", "row.piece"))
    numbered = with_global_row_number(hashed, ["length", "ticket"], "number")
    join_condition = (col("length") == col("seat_length")) & col("number").between(
        col("first"), col("last")
    )
    return numbered.join(broadcast(chunk_ranges), join_condition).select(
        "row.*",
        expr("first_sequence + (number - first) div each").alias("sequence_id"),
        expr("first_offset + (number - first) % each * length").alias("offset"),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed chunks with ``ids`` into one row per sequence: ``doc_ids``, ``lengths`` and concatenated ``ids``."""
    sorted_chunks = array_sort(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"))
        .select(
            "sequence_id",
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
        )
    )


def write_sequences(
    docs: DataFrame,
    tokenizer_config: TokenizerConfig,
    output_dir: str | None = None,
    capacity: int = MAX_SEQUENCE_LENGTH,
) -> DataFrame:
    """Chunk, pack and assemble documents, and write the result to ``sequences.parquet``.

    Token ids are staged in compressed files and joined back after packing, so only chunk metadata is ranked.
    """
    spark = docs.sparkSession
    with scratch_folder(spark, "pieces") as scratch_dir:
        chunks = chunk_documents(docs, tokenizer_config, capacity).withColumn(
            "key", monotonically_increasing_id()
        )
        chunks.write.parquet(join_path(scratch_dir, "pieces"), compression="zstd")
        chunks = spark.read.parquet(join_path(scratch_dir, "pieces"))
        packed = pack_chunks(chunks.drop("ids"), capacity).join(
            chunks.select("key", "ids"), "key"
        )
        return write_table(
            assemble_sequences(packed),
            resolve_output_folder(spark, output_dir, "sequences"),
            "sequences",
        )
