"""Distributed proportionate-fair (Pfair) scheduling of any number of block streams (Baruah et al., 1996).

The schedule is a sequence of *slots*, each holding one block. Block k (0-based) of a stream with share w is released
at slot floor(k / w) and is due before slot ceil((k + 1) / w). Each slot takes the released block with the earliest
deadline. No block misses its deadline, so after any n slots a stream's block count differs from w * n by less than one.

Slots are partitioned into *segments*, and blocks are partitioned by deadline into *bands*. A block never waits for
a later band, so the cumulative *backlog* up to any band depends only on those bands' releases and can be propagated
across segments with running sums. Each segment uses its initial backlogs to assign its slots to bands, and each band
then assigns those slots to its own blocks. No step needs all streams in memory, and the result is identical to
sequential scheduling.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, explode, expr, lag, lit, sequence
from pyspark.sql.pandas.types import from_arrow_schema

from mergecast.operators.ordering import with_global_row_number
from mergecast.session import get_shuffle_partitions
from mergecast.sources.storage import materialize

# Cap for deadlines that would overflow a bigint. No schedule reaches this slot.
_MAX_TIME = 2**63 - 1
_BLOCKS_PER_BATCH = 1024

_BLOCK_COLUMNS = ("stream", "block", "release", "deadline")
_BACKLOG_SCHEMA = pa.schema(
    dict.fromkeys(("stop", "band", "growth", "left"), pa.int64())
)
_SLOT_BAND_SCHEMA = pa.schema(dict.fromkeys(("slot", "band"), pa.int64()))
_SCHEDULE_SCHEMA = pa.schema(dict.fromkeys((*_BLOCK_COLUMNS, "slot"), pa.int64()))

# (release time, priority rank, block count)
Arrival = tuple[int, int, int]


def to_fraction(weight: float) -> Fraction:
    """Convert a weight's decimal value to an exact fraction, avoiding rounding errors in releases and deadlines."""
    return Fraction(str(weight))


def total_weight(streams: DataFrame) -> Fraction:
    """Return the exact sum of the ``weight`` column."""
    return Fraction(
        streams.groupBy("weight")
        .count()
        .rdd.map(lambda row: to_fraction(row[0]) * row[1])
        .sum()
    )


def iter_block_windows(
    period: Fraction, blocks: Iterable[int]
) -> Iterator[tuple[int, int, int]]:
    """Yield (block, release, deadline) for the given blocks of a stream with share 1 / ``period``."""
    numerator, denominator = period.as_integer_ratio()
    return (
        (
            block,
            block * numerator // denominator,
            min(-(-(block + 1) * numerator // denominator), _MAX_TIME),
        )
        for block in blocks
    )


def schedule_by_priority(
    arrivals: Iterable[Arrival], slots: Iterable[int]
) -> Iterator[tuple[int, int]]:
    """Yield (slot, lowest ready rank) for each slot, skipping slots with no ready block. ``slots`` must be ascending."""
    pending = sorted(arrivals, reverse=True)
    ready_heap = []
    for slot in slots:
        while pending and pending[-1][0] <= slot:
            _, rank, count = pending.pop()
            if count:
                heapq.heappush(ready_heap, [rank, count])
        if ready_heap:
            yield slot, ready_heap[0][0]
            ready_heap[0][1] -= 1
            if not ready_heap[0][1]:
                heapq.heappop(ready_heap)


def compute_backlog_changes(
    arrivals: list[Arrival], slots: range, n_bands: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return ``growth`` and ``left``, cumulative by band. After ``slots``, a backlog b becomes max(b + growth, left)."""
    arrived = np.zeros(n_bands, np.int64)
    np.add.at(
        arrived, [band for _, band, _ in arrivals], [count for _, _, count in arrivals]
    )
    served = np.bincount(
        np.fromiter(
            (band for _, band in schedule_by_priority(arrivals, slots)), np.int64
        ),
        minlength=n_bands,
    )
    return np.cumsum(arrived) - len(slots), np.cumsum(arrived - served)


def _generate_released_blocks(
    streams: DataFrame, weight_sum: Fraction, n_slots: int
) -> DataFrame:
    """Generate all blocks released before ``n_slots``, splitting high-weight streams across tasks to avoid skew."""

    @arrow_udf("bigint")
    def compute_last_block(weights: pa.Array) -> pa.Array:
        return pa.array(
            [
                math.ceil(n_slots * to_fraction(weight) / weight_sum) - 1
                for weight in weights.to_pylist()
            ],
            pa.int64(),
        )

    def expand_block_ranges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row_number, (stream, weight, first_block, last_block) in enumerate(
                zip(*batch.to_pydict().values()), 1
            ):
                blocks = range(
                    first_block, min(first_block + _BLOCKS_PER_BATCH, last_block + 1)
                )
                rows += [
                    (stream, *window)
                    for window in iter_block_windows(
                        weight_sum / to_fraction(weight), blocks
                    )
                ]
                if len(rows) >= _BLOCKS_PER_BATCH or row_number == len(batch):
                    yield pa.record_batch(list(zip(*rows)), names=_BLOCK_COLUMNS)
                    rows = []

    stream_bounds = streams.select(
        "stream", "weight", compute_last_block("weight").alias("last")
    )
    range_start = explode(sequence(lit(0), "last", lit(_BLOCKS_PER_BATCH))).alias(
        "first"
    )
    block_ranges = stream_bounds.select("stream", "weight", range_start, "last")
    block_ranges = block_ranges.repartition(
        get_shuffle_partitions(streams.sparkSession), "stream", "first"
    )
    return block_ranges.mapInArrow(
        expand_block_ranges, ", ".join(f"{name} bigint" for name in _BLOCK_COLUMNS)
    )


def _group_evenly(df: DataFrame, group_id: Column, n_groups: int) -> GroupedData:
    """Group rows by ``group_id``, an integer below ``n_groups``, distributing the groups evenly across partitions."""
    n_partitions = min(n_groups, get_shuffle_partitions(df.sparkSession))
    return (
        df.withColumn("part", group_id.cast("int"))
        .repartitionById(n_partitions, "part")
        .groupBy("part")
    )


def _assign_slots_to_bands(
    blocks: DataFrame, n_slots: int, n_bands: int, segment_size: int
) -> DataFrame:
    """Return the ``band`` assigned to each ``slot``."""
    segment = expr(f"release div {segment_size}")
    n_segments = -(-n_slots // segment_size)

    def parse_segment(table: pa.Table) -> tuple[list[Arrival], range]:
        start = table["part"][0].as_py() * segment_size
        columns = (table[name].to_pylist() for name in ("release", "band", "count"))
        return list(zip(*columns)), range(start, min(start + segment_size, n_slots))

    def summarize_segment(table: pa.Table) -> pa.Table:
        arrivals, slots = parse_segment(table)
        changes = compute_backlog_changes(arrivals, slots, n_bands)
        return pa.table(
            [np.full(n_bands, slots.stop), np.arange(n_bands), *changes],
            schema=_BACKLOG_SCHEMA,
        )

    def schedule_segment(table: pa.Table) -> pa.Table:
        return pa.table(
            list(zip(*schedule_by_priority(*parse_segment(table)))),
            schema=_SLOT_BAND_SCHEMA,
        )

    # Add a placeholder row per segment, since segments with no releases still have slots to fill.
    placeholders = blocks.sparkSession.range(0, n_slots, segment_size).selectExpr(
        "id AS release", "0L AS band", "0L AS count"
    )
    release_counts = materialize(
        blocks.groupBy("release", "band").count().unionByName(placeholders)
    )
    changes = _group_evenly(release_counts, segment, n_segments).applyInArrow(
        summarize_segment, from_arrow_schema(_BACKLOG_SCHEMA)
    )

    band_window = Window.partitionBy("band").orderBy("stop")
    segment_window = Window.partitionBy("stop").orderBy("band")
    # Treat the backlog at the end of a segment as released at the start of the next one.
    carryover = (
        changes.where(col("stop") < n_slots)
        .withColumn("grown", F.sum("growth").over(band_window))
        .withColumn(
            "backlog",
            col("grown") + F.max(col("left") - col("grown")).over(band_window),
        )
        .withColumn("count", col("backlog") - lag("backlog", 1, 0).over(segment_window))
        .where("count > 0")
        .select(col("stop").alias("release"), "band", "count")
    )
    return _group_evenly(
        release_counts.unionByName(carryover), segment, n_segments
    ).applyInArrow(schedule_segment, from_arrow_schema(_SLOT_BAND_SCHEMA))


def interleave(
    streams: DataFrame,
    weight_sum: Fraction,
    n_slots: int,
    segment_slots: int | None = None,
) -> DataFrame:
    """Schedule the first ``n_slots`` slots, returning ``stream``, ``block``, ``release``, ``deadline`` and ``slot``.

    ``streams`` is a materialized DataFrame with an integer ``stream`` and a positive ``weight``, and ``weight_sum``
    is its ``total_weight``. Deadline ties go to the lower stream id. The result is empty if there are no streams.

    ``segment_slots`` sets the segment and band size and does not affect the result. One row is shuffled per
    (segment, band) pair, so the default size scales with the square root of the block count.
    """
    if not weight_sum or not n_slots:
        return streams.sparkSession.range(0).select(
            *(col("id").alias(name) for name in _SCHEDULE_SCHEMA.names)
        )
    blocks = with_global_row_number(
        materialize(_generate_released_blocks(streams, weight_sum, n_slots)),
        ["deadline", "stream"],
        "rank",
    )
    n_blocks = blocks.count()
    segment_size = segment_slots or 4 * math.isqrt(n_blocks)
    n_bands = -(-n_blocks // segment_size)
    blocks = blocks.withColumn("band", expr(f"(rank - 1) div {segment_size}"))

    def schedule_band(table: pa.Table) -> pa.Table:
        band_blocks = table.filter(table["rank"].is_valid()).sort_by("rank")
        arrivals = (
            (release, rank, 1)
            for rank, release in enumerate(band_blocks["release"].to_pylist())
        )
        assignments = list(
            schedule_by_priority(
                arrivals, sorted(table["slot"].drop_null().to_pylist())
            )
        )
        slots, ranks = np.array(assignments, np.int64).reshape(-1, 2).T
        return (
            band_blocks.select(_BLOCK_COLUMNS)
            .take(ranks)
            .append_column("slot", pa.array(slots))
        )

    blocks_and_slots = blocks.unionByName(
        _assign_slots_to_bands(blocks, n_slots, n_bands, segment_size),
        allowMissingColumns=True,
    )
    return _group_evenly(blocks_and_slots, col("band"), n_bands).applyInArrow(
        schedule_band, from_arrow_schema(_SCHEDULE_SCHEMA)
    )
