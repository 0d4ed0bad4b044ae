"""Cross-polytope LSH for angular distance (Andoni, Indyk, Laarhoven, Razenshteyn and Schmidt, 2015).

A vector is randomly rotated and hashed to its nearest signed axis. Several such hashes are combined into
its primary bucket in each table. Its *probes* are that bucket followed by the closest alternative buckets.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np

_MIN_WIDTH = 64
_SIGN_FLIPS = 3
_N_ALTERNATIVES = 3
_VALUES_PER_BATCH = 1 << 16
_TRIAL_PAIRS = 2000


def padded_width(n_dimensions: int) -> int:
    """Return the power-of-two width to which vectors of this dimension are zero-padded."""
    return max(1 << (n_dimensions - 1).bit_length(), _MIN_WIDTH)


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale rows to unit L2 norm in double precision, avoiding overflow. Rows must be non-zero."""
    vectors = vectors.astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt(np.square(vectors).sum(axis=1, keepdims=True))


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Apply the unnormalized Walsh-Hadamard transform to each column in log2(width) butterfly passes."""
    half = len(columns) // 2
    for _ in range(half.bit_length()):
        even = columns[0::2]
        odd = columns[1::2]
        columns = np.empty_like(columns)
        np.add(even, odd, out=columns[:half])
        np.subtract(even, odd, out=columns[half:])
    return columns


@dataclass(frozen=True)
class HashFamily:
    """An LSH family with ``n_tables`` tables of ``n_hashes`` hashes each, for vectors of up to ``width`` dimensions."""

    width: int
    n_hashes: int
    n_tables: int
    n_probes: int
    seed: int

    def probes(self, unit_vectors: np.ndarray, table: int) -> np.ndarray:
        """Return each row's distinct probe buckets in ``table``, primary first. Rows are hashed independently."""
        rng = np.random.default_rng([self.seed, table])
        signs = rng.choice(
            np.float32([-1, 1]), (self.n_hashes, _SIGN_FLIPS, self.width, 1)
        )
        codes = rng.integers(1 << 63, size=(self.n_hashes, 2, self.width))
        batch_size = max(_VALUES_PER_BATCH // self.width, 1)
        probe_batches = [
            self._probes(unit_vectors[start : start + batch_size], signs, codes)
            for start in range(0, len(unit_vectors), batch_size)
        ]
        return np.concatenate(probe_batches)

    def _probes(
        self, unit_vectors: np.ndarray, signs: np.ndarray, codes: np.ndarray
    ) -> np.ndarray:
        padded = np.zeros((self.width, len(unit_vectors)), np.float32)
        padded[: unit_vectors.shape[1]] = unit_vectors.T
        row_idx = np.arange(len(unit_vectors))
        primary_bucket = np.zeros(len(unit_vectors), np.int64)
        xor_masks = [primary_bucket.copy()]
        margins = [np.zeros(len(unit_vectors))]
        for flips, axis_codes in zip(signs, codes):
            rotated = padded
            for flip in flips:
                rotated = hadamard_transform(rotated * flip)
            magnitudes = np.abs(rotated.T, order="C")
            nearest_axes = []
            for _ in range(1 + _N_ALTERNATIVES):
                axis = magnitudes.argmax(axis=1)
                nearest_axes.append(
                    (
                        axis_codes[(rotated[axis, row_idx] < 0).astype(int), axis],
                        magnitudes[row_idx, axis],
                    )
                )
                magnitudes[row_idx, axis] = -1
            (best_code, best_magnitude), *alternatives = nearest_axes
            primary_bucket ^= best_code
            xor_masks += [best_code ^ alt_code for alt_code, _ in alternatives]
            margins += [best_magnitude - magnitude for _, magnitude in alternatives]
        probe_order = np.argsort(np.stack(margins, axis=1), axis=1, kind="stable")[
            :, : self.n_probes
        ]
        return primary_bucket[:, None] ^ np.take_along_axis(
            np.stack(xor_masks, axis=1), probe_order, axis=1
        )


def tune_hash_family(
    width: int,
    n_vectors: int,
    threshold: float,
    recall: float,
    n_probes: int,
    seed: int,
) -> HashFamily:
    """Choose LSH parameters that keep random collisions rare and achieve ``recall`` for pairs at the threshold.

    The number of hashes is set so that buckets far outnumber vectors. The number of tables is derived from the
    single-table collision rate of random pairs with cosine similarity ``threshold``. Closer pairs have higher recall.
    """
    n_hashes = max(math.ceil(math.log(32 * n_vectors, 2 * width)), 2)
    family = HashFamily(width, n_hashes, 1, n_probes, seed)
    left, orthogonal = (
        l2_normalize(sample)
        for sample in np.random.default_rng(seed).normal(size=(2, _TRIAL_PAIRS, width))
    )
    orthogonal = l2_normalize(
        orthogonal - left * (left * orthogonal).sum(axis=1, keepdims=True)
    )
    right = threshold * left + math.sqrt(1 - threshold**2) * orthogonal
    left_probes = family.probes(left, 0)
    right_probes = family.probes(right, 0)
    n_collisions = (
        ((left_probes == right_probes[:, :1]) | (right_probes == left_probes[:, :1]))
        .any(axis=1)
        .sum()
    )
    miss_rate = 1 - (n_collisions + 1) / (_TRIAL_PAIRS + 2)
    return replace(family, n_tables=math.ceil(math.log(1 - recall, miss_rate)))
