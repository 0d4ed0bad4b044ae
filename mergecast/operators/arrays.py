"""Convert between Arrow batches and NumPy arrays within tasks, and sum array results across partitions."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def as_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert an Arrow column of equal-length arrays to a matrix with one row per array."""
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(vectors), len(values) // max(len(vectors), 1))


def as_vectors(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow column with one array per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def sum_over_batches(
    df: DataFrame,
    statistic: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum an array-valued statistic over all Arrow batches of ``df``.

    Each task computes a partial sum and a shuffle merges them, so the driver collects only one array.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_sum = sum(map(statistic, filter(len, batches)), np.zeros(shape)).ravel()
        indexes = np.flatnonzero(partial_sum)
        yield pa.record_batch({"entry": indexes, "value": partial_sum[indexes]})

    result = np.zeros(math.prod(shape))
    indexes, values = (
        df.mapInArrow(sum_partition, "entry bigint, value double")
        .groupBy("entry")
        .sum("value")
        .toArrow()
    )
    result[indexes.to_numpy()] = values.to_numpy()
    return result.reshape(shape)
