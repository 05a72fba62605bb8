"""Cross-document substring deduplication that doubles the window length at each level.

A window can only be a duplicate if all shorter windows inside it are. Each level therefore scans
only the candidate spans from the previous level, with windows twice as long, and outputs the spans
that are still duplicated. Only the first level scans the whole corpus, and only the last needs
fingerprints wide enough to confirm a match.

Windows are shuffled in packets: one row per bucket and text chunk, with document ids and
fingerprints packed into two binary columns. This costs about five shuffle bytes per window when a
chunk has far more windows than there are buckets, and one row per window in the worst case.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length, pmod, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillgate.llm.batches import (
    to_binary_array,
    lengths_to_bounds,
    segment_count,
    to_list_array,
    split_batches,
    mark_run_starts,
    segment_sum,
    flatten_texts,
)
from tillgate.llm.frames import unique_column_name, workspace
from tillgate.llm.words import (
    Words,
    find_sorted,
    words_from_mask,
    hash_with_scope,
    split_words,
    window_hashes,
)
from tillgate.session import materialize

_PACKET_SCHEMA = "bucket long, settled boolean, ids binary, fingerprints binary"
_SPAN_SCHEMA = "id long, text string"
_REPORT_SCHEMA = (
    "n_words long, n_removed long, spans array<struct<start long, end long>>"
)
_CHUNK_BYTES = 2 << 20
_WINDOWS_IN_MEMORY = 4_000_000


def remove_duplicate_substrings(
    docs: DataFrame,
    *,
    window: int = 50,
    doublings: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
    into: str = "repeats",
    bucket_bytes: int = 8 << 20,
) -> DataFrame:
    """Remove each sequence of ``window`` words that also occurs in a document with a smaller id.

    All windows are matched against the original input, so the document with the smallest id keeps
    the passage, and duplicates within a single document are retained. Words must match exactly;
    whitespace between them is ignored. Each removed span includes the whitespace up to the next
    retained word, and all other whitespace is preserved.

    Args:
        doublings: number of times the length doubles before reaching ``window``. Longer duplicates
            consist of such windows, so the search stops there, or earlier if no candidates remain.
        bucket_bytes: bytes of text that a task holds at a time, either as text or as its windows.

    Returns:
        Every input row with its text deduplicated, plus the struct ``into``: the original
        ``n_words``, ``n_removed`` and the removed ``spans`` as UTF-8 byte offsets. Null, empty and
        short texts are unchanged, and long texts are searched in full. Rows with the same id count
        as one document, so they are not deduplicated against each other. Rows with a null id are
        excluded from matching and left unchanged. Empty input returns an empty result.
    """
    if window < 1:
        raise ValueError("a window needs a word at least")
    with workspace(docs.sparkSession) as keep:
        spans = _documents_to_spans(docs, id_col, text_col)
        n_buckets = _choose_bucket_count(spans, bucket_bytes)
        length = math.ceil(window / 2**doublings)
        while length < window and not spans.isEmpty():
            spans = materialize(
                _WindowSearch(length, n_buckets).survivors(spans, window)
            )
            length *= 2
        final_search = _WindowSearch(window, n_buckets, decides=True)
        duplicates = keep(final_search.repeats(spans))
    return final_search.cut(docs.drop(into), duplicates, id_col, text_col, into)


def find_longest_duplicate_substrings(
    docs: DataFrame,
    *,
    min_window: int = 8,
    id_col: str = "doc_id",
    text_col: str = "text",
    bucket_bytes: int = 8 << 20,
) -> DataFrame:
    """Estimate each document's longest duplicate window, to help choose a window size.

    Doubles the length from ``min_window`` until no candidates remain. Returns the id of each
    document that shares ``min_window`` consecutive words with another, and the largest ``length``
    at which it was still a candidate. This is an upper bound, because the short fingerprints used
    here have a false positive rate of about one in a few thousand windows.
    """
    with workspace(docs.sparkSession) as keep:
        spans = _documents_to_spans(docs, id_col, text_col)
        n_buckets = _choose_bucket_count(spans, bucket_bytes)
        level_results = []
        for length in (min_window << level for level in count()):
            spans = materialize(
                _WindowSearch(length, n_buckets).survivors(spans, length)
            )
            level_results.append(spans.select("id", lit(length).alias("length")))
            if spans.isEmpty():
                break
        max_lengths = reduce(DataFrame.union, level_results).groupBy("id").max("length")
        return keep(max_lengths.toDF(id_col, "length"))


@dataclass(frozen=True)
class _WindowSearch:
    """Search for duplicate windows of a fixed length.

    Pruning levels use 32-bit fingerprints and report every document containing a shared window.
    The final level (``decides=True``) reports all but the document with the smallest id, using
    64-bit fingerprints that are independent of the bucketing hash.
    """

    length: int
    n_buckets: int
    decides: bool = False

    def repeats(self, spans: DataFrame) -> DataFrame:
        """Return packets of duplicate windows, bucketed by document id."""

        # Spark only streams a group to a plain function with these type hints.
        def match_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return self._match(batches)

        windows = spans.mapInArrow(self._scatter, _PACKET_SCHEMA)
        return windows.groupBy("bucket").applyInArrow(match_bucket, _PACKET_SCHEMA)

    def survivors(self, spans: DataFrame, min_words: int) -> DataFrame:
        """Return the spans of at least ``min_words`` words in which every window is a duplicate."""

        def extract_spans(
            chunk: pa.RecordBatch, words: Words, window_starts: np.ndarray
        ) -> list[pa.Array]:
            is_duplicate = np.zeros(len(words.starts), bool)
            is_duplicate[window_starts] = True
            runs = words_from_mask(is_duplicate, words.bounds, is_duplicate)
            first = runs.starts
            last = runs.ends + self.length - 2
            ids = np.repeat(chunk["id"].to_numpy(), runs.counts())
            long_enough = last - first + 1 >= min_words
            offsets = np.column_stack(
                [words.starts[first[long_enough]], words.ends[last[long_enough]]]
            ).ravel()
            parts = to_binary_array(words.data, np.append(offsets, len(words.data)))
            return [
                pa.array(ids[long_enough]),
                parts.take(np.arange(0, len(offsets), 2)).view(pa.string()),
            ]

        schema = StructType.fromDDL(_SPAN_SCHEMA)
        return self._revisit(
            spans, self.repeats(spans), "id", "text", extract_spans, schema
        )

    def cut(
        self,
        docs: DataFrame,
        duplicates: DataFrame,
        id_col: str,
        text_col: str,
        into: str,
    ) -> DataFrame:
        """Remove the words covered by the windows in ``duplicates`` from ``docs``."""

        def remove_windows(
            chunk: pa.RecordBatch, words: Words, window_starts: np.ndarray
        ) -> list[pa.Array]:
            text, report = _remove_words(
                chunk[text_col], words, words.covered(window_starts, self.length)
            )
            columns = [
                text if name == text_col else chunk[name] for name in chunk.schema.names
            ]
            return [*columns, report]

        schema = StructType([*docs.schema]).add(
            into, StructType.fromDDL(_REPORT_SCHEMA)
        )
        return self._revisit(docs, duplicates, id_col, text_col, remove_windows, schema)

    def _revisit(
        self,
        rows: DataFrame,
        duplicates: DataFrame,
        id_col: str,
        text_col: str,
        transform: Callable[[pa.RecordBatch, Words, np.ndarray], list[pa.Array]],
        schema: StructType,
    ) -> DataFrame:
        """Cogroup texts with their duplicate windows and apply ``transform`` to each chunk.

        ``transform`` receives the chunk, its words and the first word index of each duplicate window.
        """
        bucket_col = unique_column_name(rows, "home")
        arrow_schema = to_arrow_schema(schema)

        def process_bucket(texts: pa.Table, packets: pa.Table) -> pa.Table:
            ids, fingerprints = self._unpack(packets)
            order = np.argsort(ids, kind="stable")
            ids, keys = ids[order], hash_with_scope(fingerprints, ids)[order]
            results = []
            for chunk in split_batches(
                texts.drop_columns(bucket_col).sort_by(id_col).to_batches(), text_col
            ):
                chunk_ids = chunk[id_col].fill_null(0).to_numpy()
                chunk_keys = keys[
                    ids.searchsorted(chunk_ids.min()) : ids.searchsorted(
                        chunk_ids.max(), "right"
                    )
                ]
                words = split_words(chunk[text_col])
                window_starts, text_idx = words.windows(self.length)
                hashes = window_hashes(words.hashes(), self.length)[
                    window_starts
                ].astype(self._width)
                matches, _ = find_sorted(
                    np.sort(chunk_keys), hash_with_scope(hashes, chunk_ids[text_idx])
                )
                has_id = chunk[id_col].is_valid().to_numpy(zero_copy_only=False)
                columns = transform(
                    chunk, words, window_starts[matches[has_id[text_idx[matches]]]]
                )
                results.append(pa.record_batch(columns, schema=arrow_schema))
            return pa.Table.from_batches(results, arrow_schema)

        bucket = pmod(coalesce(col(id_col), xxhash64(text_col)), self.n_buckets)
        by_bucket = rows.withColumn(bucket_col, bucket).groupBy(bucket_col)
        return by_bucket.cogroup(duplicates.groupBy("bucket")).applyInArrow(
            process_bucket, schema
        )

    def _scatter(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Emit each distinct window in a chunk to its bucket once, with its smallest document id.

        Occurrences in the chunk's other documents are resolved map-side (``settled``) and bucketed
        by document id. This avoids skew when a large share of the corpus contains the same passage.
        """
        for chunk in split_batches(batches, "text", _CHUNK_BYTES):
            chunk = chunk.sort_by("id")
            words = split_words(chunk["text"])
            window_starts, text_idx = words.windows(self.length)
            word_hashes = words.hashes()
            ids = chunk["id"].to_numpy()[text_idx]
            hashes = bucket_keys = window_hashes(word_hashes, self.length)[
                window_starts
            ]
            if self.decides:
                bucket_keys = window_hashes(word_hashes, self.length, seed=1)[
                    window_starts
                ]

            order = np.argsort(hashes, kind="stable")
            is_first = mark_run_starts(hashes[order])
            is_duplicate = ~is_first & mark_run_starts(ids[order])
            to_match, settled = np.zeros((2, len(order)), bool)
            to_match[order[is_first]] = settled[order[is_duplicate]] = True
            if not self.decides:
                settled[order[is_first][np.cumsum(is_first)[is_duplicate] - 1]] = True

            yield self._pack(
                (bucket_keys[to_match] >> 32).view(np.int64),
                ids[to_match],
                hashes[to_match],
                False,
            )
            yield self._pack(ids[settled], ids[settled], hashes[settled], True)

    def _match(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Find the windows in a bucket that occur in more than one document.

        A very frequent window arrives from every chunk of the corpus. Whenever the buffer fills,
        the duplicates found so far are flushed and only the smallest id per window is retained.
        This bounds task memory by the number of distinct windows in the bucket.
        """
        buffer, capacity = [], _WINDOWS_IN_MEMORY
        for packets in map(pa.table, batches):
            ids, fingerprints = self._unpack(packets)
            sizes = pc.binary_length(packets["ids"]).to_numpy() // ids.itemsize
            settled = np.repeat(packets["settled"].to_numpy(), sizes)
            yield self._pack(ids[settled], ids[settled], fingerprints[settled], True)
            buffer.append((ids[~settled], fingerprints[~settled]))

            if sum(len(doc_ids) for doc_ids, _ in buffer) > capacity:
                ids, fingerprints = map(np.concatenate, zip(*buffer, strict=True))
                yield self._shared(ids, fingerprints)
                order = np.lexsort((ids, fingerprints))
                first_idx = order[mark_run_starts(fingerprints[order])]
                buffer, capacity = [(ids[first_idx], fingerprints[first_idx])], max(
                    capacity, 2 * len(first_idx)
                )
        yield self._shared(*map(np.concatenate, zip(*buffer, strict=True)))

    def _shared(self, ids: np.ndarray, fingerprints: np.ndarray) -> pa.RecordBatch:
        """Pack the occurrences of shared windows, excluding the smallest id at the final level."""
        sorted_fingerprints = np.sort(fingerprints)
        order, _ = find_sorted(
            sorted_fingerprints[~mark_run_starts(sorted_fingerprints)], fingerprints
        )
        order = order[np.argsort(fingerprints[order])]
        is_first = mark_run_starts(fingerprints[order])
        doc_ids = ids[order]
        starts = np.flatnonzero(is_first)
        run_idx = np.cumsum(is_first) - 1
        comparison_ids = (
            doc_ids if self.decides else np.maximum.reduceat(doc_ids, starts)[run_idx]
        )
        is_duplicate = np.zeros(len(ids), bool)
        is_duplicate[
            order[comparison_ids > np.minimum.reduceat(doc_ids, starts)[run_idx]]
        ] = True
        return self._pack(
            ids[is_duplicate], ids[is_duplicate], fingerprints[is_duplicate], True
        )

    def _pack(
        self,
        bucket_keys: np.ndarray,
        ids: np.ndarray,
        hashes: np.ndarray,
        settled: bool,
    ) -> pa.RecordBatch:
        buckets = (bucket_keys % self.n_buckets).astype(
            np.min_scalar_type(self.n_buckets)
        )
        # A stable sort keeps equal ids adjacent, which improves compression.
        order = np.argsort(buckets, kind="stable")
        starts = np.flatnonzero(mark_run_starts(buckets[order]))
        bounds = np.append(starts, len(order))
        return pa.record_batch(
            {
                "bucket": buckets[order[starts]].astype(np.int64),
                "settled": np.full(len(starts), settled),
                "ids": to_binary_array(ids[order], bounds),
                "fingerprints": to_binary_array(
                    hashes.astype(self._width)[order], bounds
                ),
            }
        )

    def _unpack(self, packets: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        ids, fingerprints = (
            flatten_texts(packets[name].combine_chunks())[0]
            for name in ("ids", "fingerprints")
        )
        return ids.view(np.int64), fingerprints.view(self._width)

    @property
    def _width(self) -> type:
        return np.uint64 if self.decides else np.uint32


def _documents_to_spans(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(col(id_col).cast("long"), text_col).toDF("id", "text").dropna()


def _choose_bucket_count(spans: DataFrame, bucket_bytes: int) -> int:
    """Choose enough buckets to bound their size and use all cores.

    The count is prime so that ids are distributed evenly regardless of their stride.
    """
    n_bytes = spans.agg(F.sum(octet_length("text"))).first()[0] or 0
    cores = spans.sparkSession.sparkContext.defaultParallelism
    candidates = count(max(n_bytes // bucket_bytes + 1, 4 * cores))
    return next(
        n for n in candidates if all(n % d for d in range(2, math.isqrt(n) + 1))
    )


def _remove_words(
    texts: pa.Array, words: Words, remove_mask: np.ndarray
) -> tuple[pa.Array, pa.Array]:
    """Remove the words flagged in ``remove_mask`` and return the texts with a report for each."""
    text_bounds = flatten_texts(texts)[1]
    runs = words_from_mask(remove_mask, words.bounds, remove_mask)
    at_text_end = runs.ends == np.repeat(words.bounds[1:], runs.counts())
    starts = words.starts[runs.starts]
    ends = np.where(
        at_text_end, words.ends[runs.ends - 1], np.append(words.starts, 0)[runs.ends]
    )

    lengths = np.diff(
        np.column_stack([starts, ends]).ravel(), prepend=0, append=len(words.data)
    )
    retained_bytes = words.data[np.repeat(np.arange(len(lengths)) % 2 == 0, lengths)]
    retained_bounds = text_bounds - lengths_to_bounds(
        segment_sum(ends - starts, runs.bounds)
    )
    cleaned_texts = to_binary_array(retained_bytes, retained_bounds).view(pa.string())

    text_offsets = np.repeat(text_bounds[:-1], runs.counts())
    spans = pa.StructArray.from_arrays(
        [starts - text_offsets, ends - text_offsets], ["start", "end"]
    )
    report = [
        words.counts(),
        segment_count(remove_mask, words.bounds),
        to_list_array(spans, runs.bounds),
    ]
    return (
        pc.if_else(texts.is_valid(), cleaned_texts, None),
        pa.StructArray.from_arrays(report, ["n_words", "n_removed", "spans"]),
    )
