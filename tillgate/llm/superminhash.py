"""Vectorised shingling and SuperMinHash signatures (Ertl, 2017)."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillgate.llm.batches import (
    lengths_to_bounds,
    segment_count,
    bounds_to_segment_ids,
    mark_run_starts,
)
from tillgate.llm.words import GOLDEN, mix64, split_words, window_hashes

_UNSET = np.iinfo(np.uint64).max
_ELEMENTS_AT_A_TIME = 200_000


def build_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes in one flat array, with per-text bounds.

    Only ASCII letters are lower-cased. A text with fewer than ``shingle_words`` words produces a
    single shingle containing all of them.
    """
    words = split_words(pc.ascii_lower(texts))
    hashes, counts = words.hashes(), words.counts()
    sizes = np.maximum(counts - shingle_words + 1, np.minimum(counts, 1))
    bounds = lengths_to_bounds(sizes)

    shingles = np.empty(bounds[-1], np.uint64)
    full_shingles = window_hashes(hashes, shingle_words)[
        words.windows(shingle_words)[0]
    ]
    shingles[np.repeat(counts >= shingle_words, sizes)] = full_shingles
    for length in np.unique(counts[(counts > 0) & (counts < shingle_words)]):
        short_text_hashes = hashes[np.repeat(counts == length, counts)]
        shingles[bounds[:-1][counts == length]] = window_hashes(
            short_text_hashes, length
        )[::length]

    for text_shingles in np.split(shingles, bounds[1:-1]):
        text_shingles.sort()
    is_distinct = mark_run_starts(shingles) | mark_run_starts(
        bounds_to_segment_ids(bounds)
    )
    return shingles[is_distinct], lengths_to_bounds(segment_count(is_distinct, bounds))


def compute_signatures(
    elements: np.ndarray, bounds: np.ndarray, size: int
) -> np.ndarray:
    """Compute a signature of ``size`` minima for each set.

    The fraction of slots in which two signatures match estimates their Jaccard similarity.

    Each element generates its own permutation of the slots and assigns the candidate value
    ``rank + fraction`` to the slot at each rank. No element can rank first in every slot, which
    gives lower variance than independent hash functions. Permutations are generated one
    Fisher-Yates step at a time, and a set stops early once no later rank can lower any slot.
    """
    minima = np.full((len(bounds) - 1, size), _UNSET)
    set_ids = bounds_to_segment_ids(bounds)
    for start in range(0, len(elements), _ELEMENTS_AT_A_TIME):
        chunk = slice(start, start + _ELEMENTS_AT_A_TIME)
        _update_minima(minima, elements[chunk], set_ids[chunk])
    return minima


def _update_minima(
    minima: np.ndarray, elements: np.ndarray, set_ids: np.ndarray
) -> None:
    """Update each set's row of ``minima`` in place with the candidate values of its elements."""
    size = minima.shape[1]
    permutations = np.tile(
        np.arange(size, dtype=np.min_scalar_type(size - 1)), len(elements)
    )
    offsets = np.arange(len(elements)) * size
    active_sets = np.bincount(set_ids, minlength=len(minima)) > 0
    for rank in range(size):
        elements = elements + GOLDEN
        random_bits = mix64(elements)
        swap_idx = (
            offsets
            + rank
            + ((random_bits & 0xFFFFF) * (size - rank) >> 20).view(np.int64)
        )
        slots = permutations[swap_idx]
        permutations[swap_idx] = permutations[offsets + rank]
        np.minimum.at(
            minima.ravel(),
            set_ids * size + slots,
            (random_bits >> 20) | np.uint64(rank << 44),
        )

        active_sets[active_sets] = minima[active_sets].max(axis=1) >> 44 > rank
        is_active = active_sets[set_ids]
        if not is_active.any():
            break
        elements = elements[is_active]
        set_ids = set_ids[is_active]
        offsets = offsets[is_active]


def rows_per_band(size: int, threshold: float, miss_rate: float) -> int:
    """Return the largest LSH band size with a false negative rate <= ``miss_rate`` at ``threshold``."""
    valid_sizes = (
        r for r in range(1, size + 1) if (1 - threshold**r) ** (size // r) <= miss_rate
    )
    return max(valid_sizes, default=1)


def band_hashes(signatures: np.ndarray, band_size: int) -> np.ndarray:
    """Hash each signature in bands of ``band_size`` slots, with a different seed per band."""
    n_bands = signatures.shape[1] // band_size
    hashes = np.arange(n_bands, dtype=np.uint64) * GOLDEN
    for row in range(band_size):
        hashes = mix64(hashes + signatures[:, row : n_bands * band_size : band_size])
    return hashes
