"""NumPy kernels for histogram-based gradient boosting, applied to one row block or one merged histogram.

During training, trees are complete binary trees in heap order. A row goes right if its bin in the node's
split column exceeds the node's threshold, so a threshold of ``NO_SPLIT`` sends every row left.

Gradients are quantized to multiples of 1 / ``FIXED_POINT_SCALE``. Their sums are therefore exact, which makes
training deterministic regardless of row order or partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

import numpy as np

NO_SPLIT = 255
FIXED_POINT_SCALE = 1 << 20
# Up to this many rows, a block's hessian sum and row count can be packed into a single double.
MAX_BLOCK_ROWS = 1 << 16

_COUNT_SHIFT = 35
_BUNDLE_WIDTH = 64
# Bundling columns is worthwhile as long as the joint histogram has about this many rows per cell.
_ROWS_PER_CELL = 4
# Above this many joint bins, marginalizing a bundle into per-column histograms costs more than bundling saves.
_MAX_BUNDLE_WIDTH = 8192


class PackedBins:
    """Selected columns of a columns-by-rows block, stored as byte arrays (``lines``).

    Up to eight binary columns are bit-packed into one line. ``places`` maps each column to its line index
    and bit mask. The mask is 0 for a column that occupies a whole line.
    """

    def __init__(self, lines: np.ndarray, layout: Mapping[int, tuple[int, int]]):
        self.lines = lines
        self.places = layout
        self.shape = (max(layout) + 1, lines.shape[1])

    def __getitem__(self, column: int) -> np.ndarray:
        line, bit = self.places[column]
        return (self.lines[line] & bit != 0).view(np.uint8) if bit else self.lines[line]


class PackedColumns:
    """One model's columns within ``PackedBins``. A bit-packed line is copied and aggregated as a single column."""

    def __init__(
        self,
        layout: Mapping[int, tuple[int, int]],
        columns: Sequence[int],
        widths: Sequence[int],
    ):
        self.columns = [
            (*layout[column], widths[column])
            for column in sorted(columns, key=widths.__getitem__)
        ]
        self.widths, self.masks = {}, {}
        for line, bit, width in self.columns:
            if bit:
                self.masks[line] = self.masks.get(line, 0) | bit
            self.widths[line] = self.masks[line] + 1 if bit else width

    def pick(self, bins: PackedBins, row_indices: np.ndarray, out: np.ndarray) -> None:
        """Copy the selected rows of the model's columns into ``out``."""
        for line in self.widths:
            bins.lines[line].take(row_indices, out=out[line], mode="wrap")

    def count(
        self, bins: PackedBins, nodes: np.ndarray, statistics: np.ndarray, n_nodes: int
    ) -> np.ndarray:
        """Compute the ``histogram`` of the packed lines, ordered by line index."""
        model_lines = {line: bins.lines[line] for line in self.widths}
        model_lines.update(
            (line, bins.lines[line] & mask) for line, mask in self.masks.items()
        )
        bundles = _bin_pack_columns(self.widths, len(nodes) // n_nodes)
        bin_to_line = np.repeat(*zip(*(pair for bundle in bundles for pair in bundle)))
        return histogram(model_lines, bundles, nodes, statistics, n_nodes).take(
            bin_to_line.argsort(kind="stable"), axis=2
        )

    def by_column(self, hist: np.ndarray) -> np.ndarray:
        """Unpack a per-line ``histogram`` into a per-column one."""
        parts, start = {}, 0
        for line in sorted(self.widths):
            line_hist = parts[line, 0] = hist[:, :, start : start + self.widths[line]]
            start += self.widths[line]
            if line in self.masks:
                codes = np.flatnonzero(line_hist[2].any(axis=0))
                set_bit_sums = line_hist[:, :, codes] @ (
                    codes[:, None] >> np.arange(8) & 1
                )
                bit_hists = np.stack(
                    [line_hist.sum(axis=2, keepdims=True) - set_bit_sums, set_bit_sums],
                    axis=3,
                )
                parts.update(
                    ((line, 1 << bit_index), bit_hists[:, :, bit_index])
                    for bit_index in range(8)
                )
        return np.concatenate(
            [parts[line, bit][:, :, :width] for line, bit, width in self.columns],
            axis=2,
        )


Bins = np.ndarray | PackedBins


def get_node_codes(
    bins: Bins, columns: np.ndarray, thresholds: np.ndarray, node_codes: np.ndarray
) -> np.ndarray:
    """Map each row of a columns-by-rows block to its node's code, given one unsigned code per node of a level."""
    row_codes = _get_subtree_codes(
        0, bins, columns.tolist(), thresholds.tolist(), node_codes
    )
    return (
        np.full(bins.shape[1], row_codes, node_codes.dtype)
        if isinstance(row_codes, int)
        else row_codes
    )


def _get_subtree_codes(
    node: int, bins: Bins, columns: list, thresholds: list, node_codes: np.ndarray
) -> np.ndarray | int:
    """Return the code each row reaches from ``node``, or a scalar if the subtree has no splits.

    Bottom-up evaluation needs only byte arithmetic, which is faster than per-row traversal. Depth-first
    recursion keeps the working set within the CPU cache.
    """
    if node >= len(node_codes) - 1:
        return node_codes.item(node + 1 - len(node_codes))
    left_codes = _get_subtree_codes(2 * node + 1, bins, columns, thresholds, node_codes)
    if thresholds[node] == NO_SPLIT:
        return left_codes
    delta = _get_subtree_codes(2 * node + 2, bins, columns, thresholds, node_codes)
    delta -= left_codes
    row_codes = (
        (bins[columns[node]] > thresholds[node])
        .view(np.uint8)
        .astype(node_codes.dtype, copy=False)
    )
    if not isinstance(delta, int):
        row_codes *= delta
    elif delta != 1:
        row_codes *= delta % (1 << 8 * node_codes.itemsize)
    row_codes += left_codes
    return row_codes


def get_node_indices(
    bins: Bins, columns: np.ndarray, thresholds: np.ndarray, depth: int
) -> np.ndarray:
    """Map each row of a columns-by-rows block to the index of its node at ``depth``, counted from the left."""
    return get_node_codes(
        bins,
        columns,
        thresholds,
        np.arange(1 << depth, dtype=np.min_scalar_type((1 << depth) - 1)),
    )


def add_trees(
    log_odds: np.ndarray, bins: Bins, trees: Sequence[np.ndarray]
) -> np.ndarray:
    """Return ``log_odds`` plus the predictions of trees given as stacked columns, thresholds and leaf values."""
    for columns, thresholds, leaf_values in zip(*trees):
        leaves = get_node_indices(
            bins, columns, thresholds, len(leaf_values).bit_length() - 1
        )
        predictions = leaf_values.take(leaves.astype(np.intp), mode="wrap")
        log_odds = np.add(predictions, log_odds, out=predictions)
    return log_odds


def pack_row_statistics(log_odds: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Pack each row's residual, hessian and a count of 1 into a complex number, so one addition sums all three."""
    probability = np.tanh(0.5 * log_odds)
    probability += 1
    probability *= 0.5
    hessian = 1 - probability
    hessian *= probability
    residual = np.subtract(labels, probability, out=probability)
    for values in (residual, hessian):
        np.rint(np.multiply(values, FIXED_POINT_SCALE, out=values), out=values)
    hessian[hessian < 1] = 1
    hessian += 1 << _COUNT_SHIFT
    packed = np.empty(len(labels), np.complex128)
    packed.real, packed.imag = residual, hessian
    return packed


def bundle_columns(
    columns: Sequence[int],
    widths: Sequence[int] | Mapping[int, int],
    rows_per_node: int = 0,
) -> list[list[tuple[int, int]]]:
    """Bundle (column, bin count) pairs so that low-cardinality columns, such as flags, share a joint histogram.

    A larger ``rows_per_node`` makes wider bundles worthwhile but does not affect the column order.
    """
    max_size = max(_BUNDLE_WIDTH, rows_per_node // _ROWS_PER_CELL)
    bundles, size = [], math.inf
    for column in sorted(columns, key=widths.__getitem__):
        size *= widths[column]
        if size > max_size:
            bundles.append([])
            size = widths[column]
        bundles[-1].append((column, widths[column]))
    return bundles


def _bin_pack_columns(
    widths: Mapping[int, int], rows_per_node: int
) -> list[list[tuple[int, int]]]:
    """Pack columns into few bundles using first-fit decreasing, since each bundle costs a pass over the rows."""
    max_size = min(max(rows_per_node, _BUNDLE_WIDTH), _MAX_BUNDLE_WIDTH)
    bundles = [[] for _ in widths]
    capacity = [max_size] * len(widths)
    for column, width in sorted(widths.items(), key=lambda pair: -pair[1]):
        first_fit = next(
            index
            for index, bundle in enumerate(bundles)
            if not bundle or width <= capacity[index]
        )
        bundles[first_fit].insert(0, (column, width))
        capacity[first_fit] //= width
    return [bundle for bundle in bundles if bundle]


def histogram(
    bins: np.ndarray | Mapping,
    bundles: Sequence,
    nodes: np.ndarray,
    statistics: np.ndarray,
    n_nodes: int,
) -> np.ndarray:
    """Sum residuals, hessians and counts by node and bin, concatenating the columns' bins along the last axis.

    ``nodes`` holds each row's 1-based node index, or 0 to exclude the row.
    """
    marginals = []
    for bundle in bundles:
        cells, n_cells = nodes, n_nodes + 1
        for column, width in bundle:
            n_cells *= width
            cells = cells.astype(np.min_scalar_type(n_cells), copy=False) * width
            cells += bins[column]
        sums = np.zeros(n_cells, np.complex128)
        np.add.at(sums, cells.astype(np.intp), statistics)
        joint_hist = sums.reshape(n_nodes + 1, -1)[1:]
        for _, width in bundle[:-1]:
            joint_hist = joint_hist.reshape(n_nodes, width, -1)
            marginals.append(joint_hist.sum(axis=2))
            joint_hist = joint_hist.sum(axis=1)
        marginals.append(joint_hist)
    return _unpack_statistics(np.concatenate(marginals, axis=1))


def weighted_histogram(
    bins: np.ndarray,
    bundles: Sequence,
    nodes: np.ndarray,
    statistics: np.ndarray,
    n_nodes: int,
    counts: np.ndarray,
) -> np.ndarray:
    """Compute the ``histogram`` using ``counts`` as frequency weights, which may exceed the block row limit."""
    columns, widths = np.array([pair for bundle in bundles for pair in bundle]).T
    cells = bins[columns] + (np.cumsum(widths) - widths)[:, None] + nodes * widths.sum()
    sums = np.zeros((3, (n_nodes + 1) * widths.sum()), np.int64)
    for stat_sums, weighted_values in zip(
        sums, _unpack_statistics(statistics) * counts
    ):
        np.add.at(stat_sums, cells.ravel(), np.tile(weighted_values, len(columns)))
    return sums.reshape(3, n_nodes + 1, -1)[:, 1:]


def _unpack_statistics(packed: np.ndarray) -> np.ndarray:
    hessian_and_count = packed.imag.astype(np.int64)
    return np.stack(
        [
            packed.real.astype(np.int64),
            hessian_and_count & ((1 << _COUNT_SHIFT) - 1),
            hessian_and_count >> _COUNT_SHIFT,
        ]
    )


def derive_sibling_histograms(
    parents: np.ndarray, child_indices: np.ndarray, child_hist: np.ndarray
) -> np.ndarray:
    """Build a full level's histogram by sibling subtraction, given one child per parent at ``child_indices``."""
    level_hist = np.empty((3, 2 * len(child_indices), child_hist.shape[2]), np.int64)
    level_hist[:, child_indices], level_hist[:, child_indices ^ 1] = (
        child_hist,
        parents - child_hist,
    )
    return level_hist


def find_best_splits(
    hist: np.ndarray,
    bundles: Sequence,
    newton: bool,
    l2: float,
    min_rows: int,
    min_weight: float,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each node's best split column and threshold, plus the interleaved left and right child sums."""
    columns, widths = np.array([pair for bundle in bundles for pair in bundle]).T
    bin_to_column = np.repeat(np.arange(len(widths)), widths)
    offsets = np.cumsum(widths) - widths
    total = hist[:, :, : widths[0]].sum(axis=2, keepdims=True)
    # Each column's bins sum to the node total, so subtracting it at column boundaries allows a single cumsum.
    left = hist.copy()
    left[:, :, offsets[1:]] -= total
    np.cumsum(left, axis=2, out=left)
    right = total - left

    def score(sums: np.ndarray) -> np.ndarray:
        weight = (
            sums[1] + l2 * FIXED_POINT_SCALE
            if newton
            else sums[2] * float(FIXED_POINT_SCALE)
        )
        return np.square(sums[0], dtype=np.float64) / np.maximum(weight, 1)

    is_valid = np.minimum(left[2], right[2]) >= min_rows
    if min_weight:
        is_valid &= np.minimum(left[1], right[1]) >= min_weight * FIXED_POINT_SCALE
    split_scores = (score(left) + score(right)) * is_valid
    nodes = np.arange(len(split_scores))
    best = split_scores.argmax(axis=1)
    should_split = (
        split_scores[nodes, best]
        > score(total)[:, 0] * (1 + 1e-12) + 1e-7 * FIXED_POINT_SCALE
    )

    left_sums = np.where(should_split, left[:, nodes, best], total[:, :, 0])
    child_sums = np.stack([left_sums, total[:, :, 0] - left_sums], axis=2).reshape(
        3, -1
    )
    return (
        columns[bin_to_column[best]],
        np.where(should_split, best - offsets[bin_to_column[best]], NO_SPLIT),
        child_sums,
    )
