"""NumPy helpers for hashing and for ragged arrays, stored as flat values plus row offsets."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np


def mix64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Hash 64-bit values using the SplitMix64 mixing function and constants (Steele, Lea and Flood, 2014)."""
    mixed = values.astype(np.uint64, copy=False) + np.uint64(
        (seed + 1) * 0x9E3779B97F4A7C15 % 2**64
    )
    mixed ^= mixed >> 30
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> 27
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> 31
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value in the flat array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each row, or 0 for an empty row."""
    non_empty = np.diff(offsets) > 0
    sums = np.zeros(len(non_empty), values.dtype)
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty])
    return sums


def find_run_offsets(sorted_keys: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of equal keys."""
    if not len(sorted_keys):
        return np.zeros(1, np.int64)
    return np.flatnonzero(
        np.concatenate([[True], sorted_keys[1:] != sorted_keys[:-1], [True]])
    )


def blocks(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield slices of consecutive rows with total size at most ``max_size``. An oversized row gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, side="right")) - 1,
        )
        yield slice(start, stop)
        start = stop
