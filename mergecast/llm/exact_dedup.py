"""Exact deduplication using an extendible hash index on shared storage.

The index (Fagin, Nievergelt, Pippenger and Strong, 1979) stores each distinct text once. A text's hash
prefix selects a slot in the *directory*, which points to a *bucket*, a folder of Parquet files. An
oversized bucket is split on its next bit, and the directory doubles when the bucket's local depth exceeds
the global depth. Each task owns the hash range of a set of adjacent buckets, so the shuffle never exceeds
the session's partition count, regardless of the number of buckets. Hash collisions are resolved by chaining
and byte comparison. An incremental load reads and rewrites only the buckets it affects.

Each load writes its buckets to a new ``segment-*`` folder and then commits ``directory-<number>``. Incomplete
directories are ignored, so an interrupted load leaves the index unchanged. Concurrent writers are not supported.
"""

from __future__ import annotations

import hashlib
import uuid
from collections import OrderedDict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, explode, shiftright
from pyspark.sql.pandas.types import from_arrow_schema

from mergecast.llm.batches import split_batches
from mergecast.llm.corpus import select_texts
from mergecast.operators.joins import join_lookup
from mergecast.session import get_shuffle_partitions
from mergecast.sources import storage

BUCKET_BYTES = 32 << 20

_WHITESPACE = b" \t\n\x0b\x0c\r"
_HASH_BITS = 63
# Cap the directory at 4 million slots. Beyond that, buckets exceed their capacity, which tasks handle by streaming.
_MAX_DEPTH = 22
_ENTRY_OVERHEAD = 400
_HELD_BYTES = 32 << 20
_OUTPUT_BYTES = 4 << 20

# An index entry: the text without whitespace, its occurrence count, and the length and id of the document to keep.
_ENTRY_FIELDS = [
    ("hash", pa.int64()),
    ("text", pa.binary()),
    ("n_bytes", pa.int64()),
    ("group_size", pa.int64()),
    ("keep_length", pa.int64()),
    ("keep_id", pa.int64()),
]
_STAGED_SCHEMA = pa.schema(
    [("doc_id", pa.int64()), ("claim", pa.int64()), *_ENTRY_FIELDS]
)
_STORED_SCHEMA = pa.schema(
    [
        *_ENTRY_FIELDS,
        ("text_sha256", pa.string()),
        ("claims", pa.list_(pa.int64())),
        ("bucket", pa.int64()),
    ]
)


@dataclass(frozen=True)
class BucketDirectory:
    """Maps each slot to its bucket's local depth and storage segment ("" for an empty bucket)."""

    depths: np.ndarray
    segments: np.ndarray

    @property
    def depth(self) -> int:
        """The global depth: the number of leading hash bits that select a slot."""
        return len(self.depths).bit_length() - 1

    @property
    def buckets(self) -> np.ndarray:
        """The bucket id of each slot, encoded as a 1 bit followed by the bucket's hash prefix."""
        return (len(self.depths) + np.arange(len(self.depths))) >> (
            self.depth - self.depths
        )

    def bucket_loads(self, range_sizes: np.ndarray) -> np.ndarray:
        """Return the size of each slot's bucket, given the sizes of equal-width hash ranges no wider than a slot."""
        buckets = self.buckets
        return np.bincount(buckets, range_sizes.reshape(len(buckets), -1).sum(axis=1))[
            buckets
        ]

    def split(self, range_sizes: np.ndarray, capacity: int) -> BucketDirectory:
        """Split oversized buckets until they fit ``capacity`` or cover a single range of ``range_sizes``."""
        needs_split = (self.bucket_loads(range_sizes) > capacity) & (
            1 << self.depths < len(range_sizes)
        )
        if not needs_split.any():
            return self
        depths = self.depths + needs_split
        growth_factor = 2 if depths.max() > self.depth else 1
        return BucketDirectory(
            depths.repeat(growth_factor), self.segments.repeat(growth_factor)
        ).split(range_sizes, capacity)

    def routes(self, slot_mask: np.ndarray, max_owners: int) -> pa.Table:
        """Map each selected ``slot`` to its ``bucket`` and ``owner`` partition, dividing adjacent buckets evenly."""
        buckets = self.buckets[slot_mask]
        bucket_ranks = np.cumsum(np.diff(buckets, prepend=0) != 0)
        n_buckets = bucket_ranks.max(initial=1)
        owners = (bucket_ranks - 1) * min(max_owners, n_buckets) // n_buckets
        return pa.table(
            {
                "slot": np.flatnonzero(slot_mask),
                "bucket": buckets,
                "owner": owners.astype(np.int32),
            }
        )


def _merge_entry(entry: dict, other: dict) -> None:
    """Merge ``other`` into ``entry`` for the same text. Keep the document with the most code points, then the smallest id."""
    entry["group_size"] += other["group_size"]
    if (-other["keep_length"], other["keep_id"]) < (
        -entry["keep_length"],
        entry["keep_id"],
    ):
        entry["keep_length"], entry["keep_id"] = other["keep_length"], other["keep_id"]


def _preaggregate(
    batches: Iterator[pa.RecordBatch], hash_bits: int
) -> Iterator[pa.RecordBatch]:
    """Combine a task's duplicates into partial aggregates, each identified by a ``claim`` id.

    Yields one row per aggregate, and one row per document referencing its ``claim``. Aggregates are
    held in an LRU cache, so a very frequent text produces only one per task.
    """
    cache: OrderedDict[bytes, dict] = OrderedDict()
    cache_bytes = 0
    next_claim_id = TaskContext.get().partitionId() << 33
    for batch in split_batches(batches):
        rows = []
        for doc_id, raw_text in zip(
            batch["doc_id"].to_pylist(), batch["text"].to_pylist()
        ):
            text = raw_text.encode().translate(None, _WHITESPACE)
            doc_entry = {
                "group_size": 1,
                "keep_length": len(raw_text),
                "keep_id": doc_id,
            }
            if text in cache:
                _merge_entry(cache[text], doc_entry)
                cache.move_to_end(text)
            else:
                text_hash = (
                    xxhash.xxh3_64_intdigest(text)
                    >> (64 - hash_bits)
                    << (_HASH_BITS - hash_bits)
                )
                n_bytes = len(text) + _ENTRY_OVERHEAD
                cache[text] = {
                    "claim": next_claim_id,
                    "hash": text_hash,
                    "text": text,
                    "n_bytes": n_bytes,
                    **doc_entry,
                }
                cache_bytes = cache_bytes + n_bytes
                next_claim_id = next_claim_id + 1
            rows.append({"doc_id": doc_id, "claim": cache[text]["claim"]})
        while cache_bytes > _HELD_BYTES:
            rows.append(cache.popitem(last=False)[1])
            cache_bytes -= rows[-1]["n_bytes"]
        yield pa.RecordBatch.from_pylist(rows, _STAGED_SCHEMA)
    yield from _to_record_batches(cache.values(), _STAGED_SCHEMA)


def _to_record_batches(
    entries: Iterator[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    rows, n_bytes = [], 0
    for entry in entries:
        rows.append(entry)
        n_bytes += entry["n_bytes"]
        if n_bytes > _OUTPUT_BYTES:
            yield pa.RecordBatch.from_pylist(rows, schema)
            rows, n_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)


def _upsert_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Merge a partition's stored entries and new aggregates, sorted by hash, buffering one collision chain at a time."""
    rows = (row for batch in split_batches(batches) for row in batch.to_pylist())
    for _, hash_group in groupby(rows, itemgetter("hash")):
        chain: list[dict] = []
        for row in hash_group:
            entry = next(
                (entry for entry in chain if entry["text"] == row["text"]), None
            )
            if entry is None:
                chain.append(
                    entry := {
                        **row,
                        "text_sha256": hashlib.sha256(row["text"]).hexdigest(),
                        "claims": [],
                    }
                )
            else:
                _merge_entry(entry, row)
            if row["claim"] is not None:
                entry["claims"].append(row["claim"])
        yield from chain


def _hash_slot(depth: int) -> Column:
    return shiftright("hash", _HASH_BITS - depth).alias("slot")


def _compute_slot_sizes(entries_df: DataFrame, depth: int) -> np.ndarray:
    """Return the byte size of each of 2 ** depth hash ranges. A hash counts once, since no split can separate its rows."""
    totals = (
        entries_df.select("hash", "n_bytes")
        .distinct()
        .groupBy(_hash_slot(depth))
        .sum("n_bytes")
        .toArrow()
    )
    sizes = np.zeros(1 << depth, np.int64)
    sizes[totals.column(0).to_numpy()] = totals.column(1).to_numpy()
    return sizes


class TextIndex:
    """A new or existing deduplication index stored in ``folder``.

    Buckets are split when they exceed ``bucket_bytes``. ``hash_bits`` must stay the same for a given folder;
    fewer bits lengthen the collision chains but do not affect results.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        bucket_bytes: int = BUCKET_BYTES,
        hash_bits: int = _HASH_BITS,
    ):
        self.spark = spark
        self.folder = str(folder)
        self.bucket_bytes = bucket_bytes
        self.hash_bits = hash_bits

    def directory(self) -> BucketDirectory:
        """Load the latest committed directory. A new index starts with an empty bucket for each core."""
        for path in reversed(self._directory_paths()):
            if storage.is_complete(self.spark, path):
                slots = self.spark.read.parquet(path).toArrow().sort_by("slot")
                return BucketDirectory(
                    slots["depth"].to_numpy(), slots["segment"].to_numpy()
                )
        depth = min(
            (self.spark.sparkContext.defaultParallelism - 1).bit_length(), _MAX_DEPTH
        )
        return BucketDirectory(
            np.full(1 << depth, depth), np.full(1 << depth, "", object)
        )

    def add(self, docs: DataFrame) -> DataFrame:
        """Add documents and match them against the whole index. See ``find_exact_duplicates`` for the output."""
        with storage.scratch_folder(self.spark, "claims") as scratch_dir:
            path = storage.join_path(scratch_dir, "staged")
            staged_df = select_texts(docs).mapInArrow(
                partial(_preaggregate, hash_bits=self.hash_bits),
                from_arrow_schema(_STAGED_SCHEMA),
            )
            staged_df.write.parquet(path, compression="zstd")
            staged_df = self.spark.read.parquet(path)
            entries_df = self._enter(staged_df.where("hash IS NOT NULL").drop("doc_id"))
            groups_df = entries_df.select(
                explode("claims").alias("claim"), "keep_id", "group_size", "text_sha256"
            )
            # All documents with the same claim id come from one task, which bounds skew on the join key.
            joined_df = (
                staged_df.where("doc_id IS NOT NULL")
                .select("doc_id", "claim")
                .join(groups_df, "claim")
            )
            is_kept = (col("doc_id") == col("keep_id")).alias("kept")
            return storage.materialize(
                joined_df.select(
                    "doc_id", "keep_id", "group_size", is_kept, "text_sha256"
                )
            )

    def _enter(self, claims: DataFrame) -> DataFrame:
        """Upsert the partial aggregates in ``claims`` and return all entries of the rewritten buckets."""
        directory = self.directory()
        incoming_bytes = directory.bucket_loads(
            _compute_slot_sizes(claims, directory.depth)
        )
        combined_df = claims.unionByName(
            self._entries(directory, incoming_bytes > 0), allowMissingColumns=True
        )
        # Add enough bits to split the largest incoming bucket, plus two for existing entries and uneven splits.
        target_depth = (
            directory.depth
            + int(incoming_bytes.max() // self.bucket_bytes).bit_length()
            + 2
        )
        range_sizes = _compute_slot_sizes(combined_df, min(target_depth, _MAX_DEPTH))
        directory = directory.split(range_sizes, self.bucket_bytes)

        has_rows = directory.bucket_loads(range_sizes) > 0
        routes = directory.routes(has_rows, get_shuffle_partitions(self.spark))
        n_partitions = routes["owner"].to_numpy().max(initial=0).item() + 1
        routed_df = join_lookup(
            combined_df.select("*", _hash_slot(directory.depth)),
            self.spark.createDataFrame(routes),
            ["slot"],
        )
        partitioned_df = routed_df.repartitionById(
            n_partitions, "owner"
        ).sortWithinPartitions("hash")
        merged_df = partitioned_df.mapInArrow(
            lambda batches: _to_record_batches(
                _upsert_entries(batches), _STORED_SCHEMA
            ),
            from_arrow_schema(_STORED_SCHEMA),
        )
        segment = f"segment-{uuid.uuid4().hex}"
        merged_df.write.partitionBy("bucket").parquet(
            storage.join_path(self.folder, segment), compression="zstd"
        )

        is_rewritten = (incoming_bytes > 0).repeat(len(has_rows) // len(incoming_bytes))
        segments = directory.segments.copy()
        segments[is_rewritten], segments[has_rows] = "", segment
        self._commit(BucketDirectory(directory.depths, segments))
        return self.spark.read.schema(merged_df.schema).parquet(
            storage.join_path(self.folder, segment)
        )

    def _entries(self, directory: BucketDirectory, slot_mask: np.ndarray) -> DataFrame:
        """Read the stored entries of the buckets that the selected slots point to."""
        locations = set(
            zip(directory.segments[slot_mask], directory.buckets[slot_mask].tolist())
        )
        paths = [
            storage.join_path(self.folder, f"{segment}/bucket={bucket}")
            for segment, bucket in locations
            if segment
        ]
        schema = from_arrow_schema(pa.schema(_ENTRY_FIELDS))
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else self.spark.range(0).limit(0).to(schema)
        )

    def _directory_paths(self) -> list[str]:
        names = storage.list_names(self.spark, self.folder)
        return [
            storage.join_path(self.folder, name)
            for name in names
            if name.startswith("directory-")
        ]

    def _commit(self, directory: BucketDirectory) -> None:
        version = (
            max(
                (int(path.rpartition("-")[2]) for path in self._directory_paths()),
                default=0,
            )
            + 1
        )
        slots = {
            "slot": np.arange(len(directory.depths)),
            "depth": directory.depths,
            "segment": directory.segments,
        }
        writer = storage.replacing(
            self.spark.createDataFrame(pa.table(slots)).coalesce(1)
        ).mode("error")
        writer.parquet(storage.join_path(self.folder, f"directory-{version:09d}"))


def find_exact_duplicates(
    docs: DataFrame, index_dir: str | None = None, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Group documents with identical ``text``, ignoring ASCII whitespace, and select one to keep per group.

    Returns one row per input row with ``doc_id``, ``keep_id`` (the document with the most code points, then the
    smallest id), ``group_size``, ``kept`` and ``text_sha256`` (of the text without whitespace). Null, empty and
    blank texts form one group. A repeated row counts as another duplicate and gets the same result.

    Pass the ``index_dir`` of an earlier call to also deduplicate against previously indexed documents.
    """
    spark = docs.sparkSession
    return TextIndex(
        spark,
        storage.resolve_output_folder(spark, index_dir, "text_index"),
        bucket_bytes,
    ).add(docs)
