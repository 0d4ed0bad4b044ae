"""Plan the bin packing of chunks into sequences from a histogram of chunk lengths.

The planner uses counts rather than individual chunks, so the plan's size and cost depend on the sequence
capacity and not on the corpus size.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

_MAX_FILLER_CHUNKS = 3


class PackingPattern(NamedTuple):
    """A layout shared by ``repeats`` sequences. ``contents`` holds (chunk length, count per sequence) pairs."""

    contents: tuple[tuple[int, int], ...]
    repeats: int


class _SumIndex:
    """A subset-sum index over combinations of one, two or three available chunk lengths.

    The table is indexed directly by sum: ``_ways[k, s]`` counts the combinations of k lengths that sum to s.
    """

    def __init__(self, counts: Mapping[int, int], capacity: int):
        self.available = np.zeros(capacity + 1, np.int64)
        self._ways = np.zeros((_MAX_FILLER_CHUNKS + 1, capacity + 1), np.int64)
        self._ways[0, 0] = 1
        for length, count in counts.items():
            self.available[length] = count
            for n_chunks in range(1, _MAX_FILLER_CHUNKS + 1):
                self._ways[n_chunks, length:] += self._ways[n_chunks - 1, :-length]

    def consume(self, length: int, count: int) -> None:
        """Consume ``count`` chunks of ``length``. If none remain, remove the length's combinations from the index."""
        self.available[length] -= count
        if not self.available[length]:
            for n_chunks in range(_MAX_FILLER_CHUNKS, 0, -1):
                self._ways[n_chunks, length:] -= self._ways[n_chunks - 1, :-length]

    def complements(
        self, gap: int, n_chunks: int, min_length: int = 1
    ) -> Iterator[tuple[int, ...]]:
        """Yield the combinations of ``n_chunks`` lengths that sum to ``gap``.

        The most balanced combinations come first, which saves short chunks for gaps that nothing else fits.
        """
        if not self._ways[n_chunks, gap]:
            return
        if not n_chunks:
            yield ()
            return
        candidates = np.arange(gap // n_chunks, min_length - 1, -1)
        for first in candidates[
            (self._ways[1, candidates] > 0)
            & (self._ways[n_chunks - 1, gap - candidates] > 0)
        ].tolist():
            for rest in self.complements(gap - first, n_chunks - 1, first):
                yield first, *rest


def _find_exact_fits(
    index: _SumIndex, length: int, capacity: int, n_fillers: int
) -> Iterator[PackingPattern]:
    """Pack as many chunks of ``length`` as possible into full sequences, each with ``n_fillers`` additional chunks."""
    for fillers in index.complements(capacity - length, n_fillers):
        if not index.available[length]:
            return
        contents = Counter((length, *fillers))
        repeats = min(
            int(index.available[chunk_length]) // count
            for chunk_length, count in contents.items()
        )
        if repeats:
            for chunk_length, count in contents.items():
                index.consume(chunk_length, count * repeats)
            yield PackingPattern(tuple(contents.items()), repeats)


def best_fit_decreasing(
    counts: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Assign each chunk, longest first, to the fullest sequence that can still fit it."""
    # Identical sequences are grouped as (free space, contents, sequence count), sorted by free space.
    groups = [(capacity, (), sum(counts.values()))]
    for length, remaining in sorted(counts.items(), reverse=True):
        while remaining:
            free_space, contents, n_sequences = groups.pop(
                bisect_left(groups, (length,))
            )
            per_sequence = min(free_space // length, remaining)
            n_filled = min(n_sequences, remaining // per_sequence)
            insort(
                groups,
                (
                    free_space - per_sequence * length,
                    (*contents, (length, per_sequence)),
                    n_filled,
                ),
            )
            if n_filled < n_sequences:
                insort(groups, (free_space, contents, n_sequences - n_filled))
            remaining -= n_filled * per_sequence
    return [
        PackingPattern(contents, n_sequences)
        for _, contents, n_sequences in groups
        if contents
    ]


def plan_sequences(counts: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Return patterns that hold exactly ``counts[length]`` chunks of each length from 1 to ``capacity``.

    Full-length chunks and exact pairs are packed first, which is always optimal. Each remaining length, longest
    first, is then combined with two or three others for an exact fit. The rest is packed by best-fit decreasing.
    """
    index = _SumIndex(counts, capacity)
    lengths_desc = sorted(counts, reverse=True)
    patterns = [
        pattern
        for filler_counts in ((0, 1), (2, 3))
        for length in lengths_desc
        for n_fillers in filler_counts
        for pattern in _find_exact_fits(index, length, capacity, n_fillers)
    ]
    return patterns + best_fit_decreasing(
        {length: int(index.available[length]) for length in counts}, capacity
    )
