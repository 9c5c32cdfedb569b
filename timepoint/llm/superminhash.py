"""Word shingles and their SuperMinHash signatures (Ertl, 2017).

Texts are split on ASCII whitespace, and only A-Z are lowercased. A text with fewer words than the shingle size yields
a single shingle containing all its words. A text with no words yields no shingles.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from timepoint.llm.arrays import mix64, lengths_to_offsets, offsets_to_row_indices
from timepoint.llm.text import TokenizedTexts, word_hashes

_UNFILLED = np.iinfo(np.uint64).max


def extract_shingles(text: bytes, shingle_size: int) -> set[tuple[bytes, ...]]:
    """Return the exact set of word shingles in a UTF-8 encoded text."""
    words = text.lower().split()
    return set(zip(*(words[shift:] for shift in range(min(shingle_size, len(words))))))


def shingle_hashes(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct 64-bit shingle hashes as a flat array, along with per-text offsets."""
    words = TokenizedTexts.between_spaces(pc.ascii_lower(texts))
    token_hashes = word_hashes(words.distinct)[words.codes]
    remaining_words = np.repeat(words.offsets[1:], words.lengths) - np.arange(
        len(token_hashes)
    )
    combined_hashes = token_hashes
    for shift in range(1, shingle_size):
        combined_hashes = mix64(combined_hashes) ^ (
            np.roll(token_hashes, -shift) * (remaining_words > shift)
        )
    counts = np.minimum(words.lengths, np.maximum(words.lengths - shingle_size + 1, 1))
    sorted_hashes = np.concatenate(
        [
            np.sort(combined_hashes[start : start + n])
            for start, n in zip(words.offsets, counts)
        ]
    )
    offsets = lengths_to_offsets(counts)
    is_first = sorted_hashes != np.roll(sorted_hashes, 1)
    is_first[offsets[:-1][counts > 0]] = True
    return sorted_hashes[is_first], lengths_to_offsets(is_first)[offsets]


def compute_signatures(
    elements: np.ndarray, offsets: np.ndarray, size: int
) -> np.ndarray:
    """Return a signature of ``size`` values for each set.

    Two signatures match in a given slot with probability equal to the sets' Jaccard similarity. Each element generates
    a permutation of the slots and assigns ``rank + fraction`` to the slot at each rank; each slot keeps its minimum.
    An element that supplies one slot's minimum is therefore unlikely to supply another's, which lowers the variance.

    Permutations are generated one rank at a time. A set stops early once all its slots are filled, because later ranks
    cannot produce smaller values. Large sets need only the first rank.
    """
    signatures = np.full((len(offsets) - 1, size), _UNFILLED)
    set_idx = offsets_to_row_indices(offsets)
    for rank in range(size):
        hashes = mix64(elements, rank)
        swap_idx = rank + ((hashes >> 32) * (size - rank) >> 32).astype(np.int64)
        if rank == 0:
            slots = swap_idx
        else:
            slots = permutations[starts + swap_idx]
            permutations[starts + swap_idx] = permutations[starts + rank]
        np.minimum.at(
            signatures.reshape(-1),
            set_idx * size + slots,
            hashes & 0xFFFFFFFF | rank << 32,
        )

        active_idx = np.flatnonzero((signatures.max(axis=1) == _UNFILLED)[set_idx])
        if not len(active_idx):
            break
        elements = elements[active_idx]
        set_idx = set_idx[active_idx]
        if rank == 0:
            permutations = np.tile(
                np.arange(size, dtype=np.min_scalar_type(size)), len(active_idx)
            )
            starts = np.arange(len(active_idx)) * size
            permutations[starts + swap_idx[active_idx]] = 0
        else:
            starts = starts[active_idx]
    return signatures


def band_keys(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Return an LSH key for each band of each signature, seeded by band index so that keys differ across bands."""
    keys = np.arange(n_bands, dtype=np.uint64)
    for values in signatures.reshape(len(signatures), n_bands, -1).transpose(2, 0, 1):
        keys = mix64(keys) ^ values
    return mix64(keys).view(np.int64)
