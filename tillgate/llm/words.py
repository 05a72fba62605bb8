"""Vectorized word tokenization and n-gram hashing for batches of texts."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tillgate.llm.batches import lengths_to_bounds, bounds_to_segment_ids, flatten_texts

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN, _FIRST_FACTOR, _SECOND_FACTOR = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)
_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


class Words(NamedTuple):
    """A batch of tokenized texts, stored as offsets into one byte buffer.

    Word i is ``data[starts[i]:ends[i]]``. Text t contains words ``bounds[t]:bounds[t+1]``.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        return hash_slices(self.data, self.starts, self.ends)

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index and the text index of each n-gram of ``length`` words.

        N-grams never cross text boundaries.
        """
        text_ids = bounds_to_segment_ids(self.bounds)
        end_text_ids = text_ids[length - 1 :]
        window_starts = np.flatnonzero(text_ids[: len(end_text_ids)] == end_text_ids)
        return window_starts, text_ids[window_starts]

    def covered(self, window_starts: np.ndarray, length: int) -> np.ndarray:
        """Return a mask of the words inside any window. ``window_starts`` must be unique."""
        deltas = np.zeros(len(self.starts) + 1, np.int32)
        deltas[window_starts] += 1
        deltas[window_starts + length] -= 1
        return np.cumsum(deltas[:-1]) > 0


def split_words(texts: pa.Array) -> Words:
    """Split texts into words on ASCII whitespace (space, and tab through carriage return)."""
    data, text_bounds = flatten_texts(texts)
    return words_from_mask(
        data, text_bounds, (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    )


def words_from_mask(
    data: np.ndarray, text_bounds: np.ndarray, word_mask: np.ndarray
) -> Words:
    """Build words from maximal runs of bytes set in ``word_mask``, split at text boundaries."""
    is_continuation = np.zeros(len(data) + 1, bool)
    is_continuation[1:-1] = word_mask[1:] & word_mask[:-1]
    is_continuation[text_bounds] = False
    starts = np.flatnonzero(word_mask & ~is_continuation[:-1])
    ends = np.flatnonzero(word_mask & ~is_continuation[1:]) + 1
    return Words(data, starts, ends, np.searchsorted(starts, text_bounds))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective avalanche mix of unsigned 64-bit integers."""
    values = values ^ (values >> 30)
    values *= _FIRST_FACTOR
    values ^= values >> 27
    values *= _SECOND_FACTOR
    values ^= values >> 31
    return values


def hash_with_scope(hashes: np.ndarray, scopes: np.ndarray) -> np.ndarray:
    """Combine ``hashes`` with integer ``scopes`` so that hashes match only within a scope."""
    return hashes + mix64(scopes.astype(np.uint64))


def hash_slices(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each variable-length slice of ``data``, in 8-byte chunks."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=1)

    def read_chunk(start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return uint64_view[start] & _LOW_BYTE_MASKS[np.minimum(end - start, 8)]

    lengths = ends - starts
    hashes = mix64(read_chunk(starts, ends) - lengths.astype(np.uint64) * GOLDEN)

    long_slices = np.flatnonzero(lengths > 8)
    bounds = lengths_to_bounds((lengths[long_slices] - 1) // 8)
    slice_ids = bounds_to_segment_ids(bounds)
    offsets = 8 * (np.arange(bounds[-1]) - bounds[slice_ids] + 1)
    chunks = read_chunk(
        starts[long_slices][slice_ids] + offsets, ends[long_slices][slice_ids]
    )
    chunk_hashes = mix64(chunks + offsets.astype(np.uint64) * GOLDEN)
    hashes[long_slices] += np.add.reduceat(chunk_hashes, bounds[:-1])
    return hashes


def window_hashes(hashes: np.ndarray, length: int, seed: int = 0) -> np.ndarray:
    """Hash each sliding window of ``length`` words by combining the hashes of two subwindows."""
    multiplier = GOLDEN + np.uint64(2 * seed)
    current_length = 1
    while current_length < length:
        step = min(current_length, length - current_length)
        hashes = mix64(hashes[:-step] * multiplier + hashes[step:])
        current_length += step
    return hashes


def find_sorted(
    sorted_hashes: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of matching values in ``hashes`` and in ``sorted_hashes``, respectively.

    A bitmap of the low bits filters out most non-matches before the binary search.
    """
    low_bits_mask = (1 << 20) - 1
    if len(sorted_hashes) < len(hashes):
        bitmap = np.zeros(low_bits_mask + 1, bool)
        bitmap[sorted_hashes & low_bits_mask] = True
        candidates = np.flatnonzero(bitmap[hashes & low_bits_mask])
    else:
        candidates = np.arange(len(hashes))
    indices = np.minimum(
        np.searchsorted(sorted_hashes, hashes[candidates]), len(sorted_hashes) - 1
    )
    is_match = sorted_hashes[indices] == hashes[candidates]
    return candidates[is_match], indices[is_match]
