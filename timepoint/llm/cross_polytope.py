"""Multiprobe cross-polytope locality-sensitive hashing (LSH) for unit vectors (Andoni et al., 2015).

Each hash table rotates a vector with three rounds of random sign flips and fast Hadamard transforms, then picks the
nearest signed axis. To get more buckets than axes, it concatenates the hashes of several rotations, the last of which
uses only a subset of the axes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_ROTATION_ROUNDS = 3
# Short vectors are zero-padded because a low-dimensional Hadamard transform yields only a few distinct rotations.
_MIN_WIDTH = 32


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform to each column. The column length must be a power of two."""
    half = len(columns) // 2
    source = columns / np.sqrt(len(columns), dtype=columns.dtype)
    target = np.empty_like(columns)
    for _ in range(half.bit_length()):
        np.add(source[0::2], source[1::2], out=target[:half])
        np.subtract(source[0::2], source[1::2], out=target[half:])
        source, target = target, source
    return source


@dataclass(frozen=True)
class CrossPolytopeHash:
    """LSH with ``tables`` hash tables of ``2 ** bits`` buckets. Each key is a table index followed by a bucket index."""

    dimensions: int
    bits: int
    tables: int
    seed: int = 0

    def keys(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the bucket key of each vector in each table."""
        keys = np.tile(np.arange(self.tables), (len(unit_vectors), 1))
        for table_idx in range(self.tables):
            for projections in self._signed_axes(unit_vectors, table_idx):
                keys[:, table_idx] = keys[:, table_idx] * len(
                    projections
                ) + projections.argmax(axis=0)
        return keys

    def probes(self, unit_vectors: np.ndarray, n_probes: int) -> np.ndarray:
        """Return keys of the ``n_probes`` buckets most likely to contain neighbours, per vector and table, best first.

        The cost of an axis is the squared difference between its projection and the largest projection. The cost of a
        bucket is the sum of its axis costs over all rotations.
        """
        keys_by_table = []
        for table_idx in range(self.tables):
            keys = np.full((len(unit_vectors), 1), table_idx)
            costs = np.zeros((len(unit_vectors), 1), np.float32)
            for projections in self._signed_axes(unit_vectors, table_idx):
                axis_costs = np.square(projections.max(axis=0) - projections).T
                costs = (costs[:, :, None] + axis_costs[:, None, :]).reshape(
                    len(unit_vectors), -1
                )
                best_idx = np.argsort(costs, axis=1, kind="stable")[:, :n_probes]
                prefix_idx, axis_idx = np.divmod(best_idx, len(projections))
                keys = (
                    np.take_along_axis(keys, prefix_idx, axis=1) * len(projections)
                    + axis_idx
                )
                costs = np.take_along_axis(costs, best_idx, axis=1)
            keys_by_table.append(keys)
        return np.stack(keys_by_table, axis=1)

    def _signed_axes(
        self, unit_vectors: np.ndarray, table_idx: int
    ) -> Iterator[np.ndarray]:
        """Yield the vectors' projections onto the signed axes for each rotation of a table, one row per axis."""
        width = max(_MIN_WIDTH, 1 << (self.dimensions - 1).bit_length())
        padded = np.zeros((width, len(unit_vectors)), np.float32)
        padded[: unit_vectors.shape[1]] = unit_vectors.T
        rng = np.random.default_rng([self.seed, table_idx])
        for remaining_bits in range(self.bits, 0, -width.bit_length()):
            rotated = padded
            for signs in rng.choice(np.float32([-1, 1]), (_ROTATION_ROUNDS, width, 1)):
                rotated = hadamard_transform(rotated * signs)
            projections = rotated[: 1 << (remaining_bits - 1)]
            yield np.concatenate([projections, -projections])
