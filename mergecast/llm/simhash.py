"""Near-duplicate detection using SimHash (Charikar, 2002) and exact search with vantage-point trees.

Fingerprints are deduplicated first. A small tree built on a sample then partitions the distinct
fingerprints into shards. Each is indexed in its home shard (flagged ``resident``) and sent as a query to
earlier shards whose boundary is within the maximum distance, so exactly one task finds each matching pair.
That task builds a tree of its indexed points and streams the queries through it, narrowing each search by
the query's distance to the shard. The sample affects only shard balance, never the result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, format_string

from mergecast.llm.batches import split_batches
from mergecast.llm.components import Edges, connected_components, contract_edges
from mergecast.llm.corpus import bounded_sample, select_texts
from mergecast.llm.vantage_tree import NeighbourSearch, VantageTree, min_tree_depth
from mergecast.operators.joins import join_lookup
from mergecast.sources.storage import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
SHARD_SIZE = 500_000

_HASH_SEED = 42
_SHINGLES_PER_BATCH = 60_000
_SAMPLE_PER_SHARD = 256
_MAX_SAMPLE = 4_000_000


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the unsigned SimHash of UTF-8 text: the bits set in more than half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A to Z are lower-cased. A text shorter than ``shingle_words``
    forms a single shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    n_shingles = len(words) - width + 1
    shingles = map(b" ".join, zip(*(words[offset:] for offset in range(width))))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), "<u8", n_shingles
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, n_shingles, _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(np.packbits(2 * bit_counts > n_shingles).tobytes(), "little")


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return ``doc_id`` and the ``fingerprint`` of each full ``text``, stored as a signed 64-bit integer."""
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            texts = batch["text"].cast(pa.large_binary()).to_pylist()
            fingerprints = np.array(
                [fingerprint(text, shingle_words) for text in texts], np.uint64
            )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "fingerprint": fingerprints.view(np.int64)}
            )

    return select_texts(docs).mapInArrow(
        fingerprint_batches, "doc_id bigint, fingerprint bigint"
    )


def _to_uint64(
    batch: pa.RecordBatch | pa.Table, column: str = "fingerprint"
) -> np.ndarray:
    return batch[column].to_numpy().view(np.uint64)


def _search_shard(
    batches: Iterator[pa.RecordBatch], max_distance: int, routing_depth: int
) -> Iterator[Edges]:
    """Yield one shard's pairs within ``max_distance``. Indexed (``resident``) rows must precede query rows."""
    index_batches, pending_queries = [], []
    for batch in batches:
        n_indexed = batch["resident"].true_count
        index_batches.append(batch[:n_indexed])
        if n_indexed < len(batch):
            pending_queries.append(batch[n_indexed:])
            break
    if not index_batches:
        return
    index_rows = pa.concat_batches(index_batches)
    ids = index_rows["node"].to_numpy()
    search = NeighbourSearch(_to_uint64(index_rows), max_distance, routing_depth)
    for query_idx, point_idx in search.own_pairs():
        yield ids[query_idx], ids[point_idx]
    for query_batch in chain(pending_queries, batches):
        for query_idx, point_idx in search.neighbours(
            _to_uint64(query_batch), _to_uint64(query_batch, "bounds")
        ):
            yield query_batch["node"].to_numpy()[query_idx], ids[point_idx]


def _build_edges(
    nodes: DataFrame,
    max_distance: int,
    shard_size: int,
    thin: Callable[[Iterable[Edges]], Iterable[Edges]],
) -> DataFrame:
    """Return (``left``, ``right``) edges between nodes within ``max_distance`` bits, reduced per task by ``thin``."""
    if not 0 <= max_distance <= 64:
        raise ValueError("max_distance must be from 0 to 64")
    depth = min_tree_depth(
        max(
            nodes.sparkSession.sparkContext.defaultParallelism,
            nodes.count() // shard_size,
        )
    )
    sample = bounded_sample(
        nodes, "fingerprint", min(_SAMPLE_PER_SHARD << depth, _MAX_SAMPLE), seed=0
    )
    tree = VantageTree(_to_uint64(sample.select("fingerprint").toArrow()), depth)

    def route_to_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            home_shards = tree.home(_to_uint64(batch))
            row_idx, shard_ids, bounds = tree.leaves_near(
                _to_uint64(batch), max_distance, last=home_shards
            )
            routed = batch.take(row_idx).append_column(
                "shard", pa.array(shard_ids, pa.int32())
            )
            routed = routed.append_column("bounds", pa.array(bounds.view(np.int64)))
            yield routed.append_column(
                "resident", pa.array(shard_ids == home_shards[row_idx])
            )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for left, right in thin(_search_shard(batches, max_distance, depth)):
            yield pa.record_batch(
                {"left": np.minimum(left, right), "right": np.maximum(left, right)}
            )

    routed = nodes.mapInArrow(
        route_to_shards,
        "fingerprint bigint, node bigint, shard int, bounds bigint, resident boolean",
    )
    shards = routed.repartitionById(1 << depth, "shard").sortWithinPartitions(
        desc("resident"), "fingerprint"
    )
    return shards.mapInArrow(search_partition, "left bigint, right bigint")


def _distinct_fingerprints(fingerprints: DataFrame) -> DataFrame:
    """Return one row per distinct ``fingerprint``, with its smallest ``doc_id`` as ``node``."""
    return materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    )


def find_near_duplicate_pairs(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Return each pair of distinct fingerprints from ``compute_fingerprints`` within ``max_distance`` bits, once.

    ``left`` and ``right`` hold the smallest ``doc_id`` for each of the two fingerprints, with ``left < right``.
    """
    return _build_edges(
        _distinct_fingerprints(fingerprints), max_distance, shard_size, thin=iter
    )


def find_simhash_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance ``max_distance``.

    Returns for every row ``doc_id``, ``fingerprint`` (16 hex digits), ``component_id`` (the component's smallest
    id) and ``kept`` (whether the document has that id). Texts with no words have fingerprint 0 and are matched
    like any other. Duplicate rows produce duplicate results. Each task holds about ``shard_size`` fingerprints.
    """
    fingerprints = materialize(compute_fingerprints(docs, shingle_words))
    nodes = _distinct_fingerprints(fingerprints)
    components = connected_components(
        _build_edges(nodes, max_distance, shard_size, thin=contract_edges)
    )
    clusters = nodes.join(components, "node", "left")
    clusters = materialize(
        clusters.select(
            "fingerprint", coalesce("component_id", "node").alias("component_id")
        )
    )
    return join_lookup(fingerprints, clusters, ["fingerprint"]).select(
        "doc_id",
        format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
        (col("doc_id") == col("component_id")).alias("kept"),
    )
