"""Byte-level BPE encoding and decoding of DataFrames, using a merge ranks file."""

import base64
import heapq
import os
from collections.abc import Mapping
from itertools import islice
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8

from tillgate.llm.batches import (
    with_arrow_struct,
    to_binary_array,
    lengths_to_bounds,
    segment_count,
    to_list_array,
    flatten_lists,
    flatten_texts,
)
from tillgate.llm.pretokenize import PreTokenizer

DEFAULT_RANKS = "byte_bpe_50k.tiktoken"

_TOKEN_ID_DTYPE = np.dtype("<i4")
_NO_MERGE = np.iinfo(_TOKEN_ID_DTYPE).max
_LONG_PIECE_BYTES = 64


class Tokenizer:
    """A byte-level BPE tokenizer in which each token's id is also its merge rank.

    Each task gets its own copy, which caches up to ``cache_size`` encoded pieces.
    """

    def __init__(self, ranks: Mapping[bytes, int], cache_size: int = 150_000):
        self._ranks = dict(ranks)
        self._splitter = PreTokenizer()
        self._cache: dict[bytes, bytes] = {}
        self._cache_size = cache_size

        id_to_token = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            map(id_to_token.get, range(max(id_to_token) + 1)), pa.binary()
        )
        self._byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        merges = sorted(
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        )
        self._pairs, self._merged = np.array([*merges, (2**63 - 1, _NO_MERGE)]).T.copy()

    @classmethod
    def from_file(cls, path: str | None = None) -> "Tokenizer":
        """Load a file with one base64 token and rank per line, by default from ``TOKENIZER_DIR``."""
        ranks_path = (
            Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS)
        )
        lines = filter(None, map(bytes.split, ranks_path.read_bytes().splitlines()))
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode ``texts``, returning the concatenated token ids and the bounds of each text."""
        data, text_bounds = flatten_texts(texts)
        starts = self._splitter.piece_starts(data, text_bounds)
        pieces = to_binary_array(data, np.append(starts, len(data))).dictionary_encode()
        packed, piece_bounds = flatten_texts(
            self._cached_ids(pieces.dictionary).take(pieces.indices)
        )
        return (
            packed.view(_TOKEN_ID_DTYPE),
            piece_bounds[np.searchsorted(starts, text_bounds)]
            // _TOKEN_ID_DTYPE.itemsize,
        )

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
        """Decode each segment of ``ids`` to bytes."""
        data, token_bounds = self._spell(ids)
        return to_binary_array(data, token_bounds[bounds])

    def offsets(self, ids: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return the starting byte offset of each token within its text."""
        token_bounds = self._spell(ids)[1]
        return token_bounds[:-1] - np.repeat(token_bounds[bounds[:-1]], np.diff(bounds))

    def _spell(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        tokens = self._tokens.take(ids)
        if tokens.null_count:
            raise IndexError("an id has no token in the vocabulary")
        return flatten_texts(tokens)

    def _cached_ids(self, pieces: pa.Array) -> pa.Array:
        """Return the packed token ids of the distinct ``pieces``, using the cache where possible.

        There is no eviction: frequent pieces tend to appear early, before the cache is full.
        """
        keys = pieces.to_numpy(zero_copy_only=False)
        packed = np.fromiter(map(self._cache.get, keys), object, len(keys))
        is_long = pc.binary_length(pieces).to_numpy() > _LONG_PIECE_BYTES
        uncached = ~packed.astype(bool) & ~is_long
        packed[uncached] = self._merge_short(pieces.filter(uncached)).to_numpy(
            zero_copy_only=False
        )
        for index in np.flatnonzero(is_long):
            packed[index] = self._merge_long(keys[index])

        free_slots = self._cache_size - len(self._cache)
        self._cache.update(islice(zip(keys[uncached], packed[uncached]), free_slots))
        return pa.array(packed, pa.binary())

    def _merge_short(self, pieces: pa.Array) -> pa.Array:
        """Apply vectorized BPE: each pass merges the leftmost lowest-rank pair of every piece.

        Each token is stored at the position of its first byte. ``active`` holds the token
        positions of unfinished pieces.
        """
        data, bounds = flatten_texts(pieces)
        ids, sizes = self._byte_ids[data], np.diff(bounds)
        ranks = self._rank_of(ids, np.roll(ids, -1))
        ranks[bounds[1:] - 1] = _NO_MERGE

        # A piece found in the vocabulary is a single token, even if no merge sequence produces it.
        vocab_ids = pc.index_in(pieces, self._tokens).fill_null(-1).to_numpy()
        ids[np.repeat(vocab_ids >= 0, sizes)] = -1
        active = np.flatnonzero(ids >= 0)
        sizes = sizes[vocab_ids < 0]
        ids[bounds[:-1][vocab_ids >= 0]] = vocab_ids[vocab_ids >= 0]

        while len(active):
            offsets = lengths_to_bounds(sizes)
            best = np.minimum.reduceat(
                ranks[active] << 32 | np.arange(len(active)), offsets[:-1]
            )
            can_merge = best >> 32 != _NO_MERGE
            pos = best[can_merge] & 0xFFFFFFFF
            ids[active[pos]], ids[active[pos + 1]] = ranks[active[pos]], -1
            ranks[active[pos]] = _NO_MERGE
            with_prev = pos[pos > offsets[:-1][can_merge]]
            with_next = pos[pos + 2 < offsets[1:][can_merge]]
            left = active[np.r_[with_prev - 1, with_next]]
            right = active[np.r_[with_prev, with_next + 2]]
            ranks[left] = self._rank_of(ids[left], ids[right])

            keep_mask = np.repeat(can_merge, sizes)
            keep_mask[pos + 1] = False
            active = active[keep_mask]
            sizes = sizes[can_merge] - 1
        return to_binary_array(
            ids[ids >= 0].astype(_TOKEN_ID_DTYPE),
            lengths_to_bounds(segment_count(ids >= 0, bounds)),
        )

    def _rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = pa.array(left << 32 | right).dictionary_encode()
        unique_pairs = pairs.dictionary.to_numpy()
        indices = np.searchsorted(self._pairs, unique_pairs)
        ranks = np.where(
            self._pairs[indices] == unique_pairs, self._merged[indices], _NO_MERGE
        )
        return ranks[pairs.indices.to_numpy()]

    def _merge_long(self, piece: bytes) -> bytes:
        """Apply BPE to one piece using a heap of pairs, as one pass per merge would be quadratic."""
        size, heap = len(piece), []
        next_start = list(range(1, size + 1))
        prev_start = list(range(-1, size))

        def push_pair(start: int) -> None:
            if start >= 0 and next_start[start] < size:
                end = next_start[next_start[start]]
                if (rank := self._ranks.get(piece[start:end])) is not None:
                    heapq.heappush(heap, (rank, start, next_start[start], end))

        if piece in self._ranks:
            return np.array([self._ranks[piece]], _TOKEN_ID_DTYPE).tobytes()
        for start in range(size):
            push_pair(start)
        while heap:
            _, start, middle, end = heapq.heappop(heap)
            if next_start[start] == middle and next_start[middle] == end:
                next_start[start], next_start[middle], prev_start[end] = end, 0, start
                push_pair(prev_start[start])
                push_pair(start)
        tokens = (piece[start:end] for start, end in enumerate(next_start) if end)
        return np.fromiter(map(self._ranks.get, tokens), _TOKEN_ID_DTYPE).tobytes()


def encode_documents(
    docs: DataFrame,
    tokenizer: Tokenizer,
    *,
    text_col: str = "text",
    into: str = "tokens",
    verify: bool = False,
) -> DataFrame:
    """Tokenize each document, adding the struct ``into``: ``n_tokens``, ``ids`` and ``offsets``.

    The byte offsets map any token span back to its position in the text. No shuffle is needed.
    Special token strings are encoded as ordinary text. Null or empty text yields no tokens, long
    texts and long words are not truncated, and invalid UTF-8 is replaced with U+FFFD. Ties between
    equal-rank pairs resolve to the leftmost, and duplicate rows get the same ids. Empty input
    returns an empty DataFrame.

    With ``verify``, the ids are decoded in the same pass, and an extra ``round_trips`` field
    indicates whether the decoded bytes match the bytes that were encoded.
    """

    def encode_batch(texts: pa.Array) -> list:
        ids, bounds = tokenizer.encode(texts)
        offsets = tokenizer.offsets(ids, bounds).astype(np.int32)
        arrays = [
            np.diff(bounds),
            to_list_array(ids, bounds),
            to_list_array(offsets, bounds),
        ]
        if verify:
            arrays.append(
                pc.equal(
                    tokenizer.decode(ids, bounds),
                    to_binary_array(*flatten_texts(texts)),
                )
            )
        return arrays

    fields = "n_tokens long, ids array<int>, offsets array<int>"
    fields += ", round_trips boolean" if verify else ""
    return with_arrow_struct(
        _sanitize_utf8(docs, text_col), [text_col], encode_batch, fields, into
    )


def decode_documents(
    df: DataFrame, tokenizer: Tokenizer, *, ids_col: str = "ids", into: str = "decoded"
) -> DataFrame:
    """Decode token id arrays, adding the binary column ``into``. Null arrays give empty bytes.

    The output is binary because a token sequence may end mid-character. Unknown ids raise an error.
    """

    def decode_batch(ids: pa.Array) -> list:
        return [tokenizer.decode(*flatten_lists(ids))]

    decoded = with_arrow_struct(df, [ids_col], decode_batch, "content binary", into)
    return decoded.withColumn(into, col(into).content)


def round_trip(
    docs: DataFrame,
    tokenizer: Tokenizer,
    *,
    text_col: str = "text",
    into: str = "tokens",
) -> DataFrame:
    """Encode documents as in ``encode_documents`` and decode them in the same pass.

    Adds the struct ``into`` with ``n_tokens``, ``packed`` (the ids as little-endian 32-bit
    integers, the layout a training loader memory-maps) and ``decoded`` (the decoded bytes).
    """

    def encode_decode(texts: pa.Array) -> list:
        ids, bounds = tokenizer.encode(texts)
        return [
            np.diff(bounds),
            to_binary_array(ids, bounds),
            tokenizer.decode(ids, bounds),
        ]

    fields = "n_tokens long, packed binary, decoded binary"
    return with_arrow_struct(
        _sanitize_utf8(docs, text_col), [text_col], encode_decode, fields, into
    )


def _sanitize_utf8(docs: DataFrame, text_col: str) -> DataFrame:
    return docs.withColumn(text_col, make_valid_utf8(text_col))
