"""Per-language interpolated modified Kneser-Ney n-gram models (Chen and Goodman, 1998).

The model is byte-level, with A to Z lowercased and all digits normalized to 0, so it needs no
vocabulary and has no out-of-vocabulary words. Spark counts all n-grams without pruning. Each n-gram
is encoded as an integer: a leading 1, which marks its order, followed by its bytes in base 256.

For scoring, the model is stored as a sorted array of hashes and a parallel array of values. A model
that is too large for one task is split into shards. The texts are scanned once per shard and are
never shuffled.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    floor,
    inline,
    least,
    lit,
    shiftright,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tillgate.llm.batches import split_batches, segment_sum, flatten_texts
from tillgate.llm.frames import workspace
from tillgate.llm.words import find_sorted, hash_with_scope
from tillgate.operators.joins import join_lookup
from tillgate.session import materialize

CHUNK_BYTES = 2 << 20

_COUNTS_SCHEMA = "language long, gram long, count long"
_MAX_COUNTS_IN_MEMORY = 1_000_000
_DIGITS_TO_ZERO = bytes.maketrans(b"123456789", b"000000000")
_GRAM_BITS = 48
# Shard on the last two context bytes, so all orders of an n-gram are available in the same shard.
_SHARD_KEYS = 1 << 16
_SHARD_STRIDE = 40_503


class Shard(NamedTuple):
    """One shard of the model, stored as arrays sorted by hash.

    An n-gram entry holds its discounted probability. A context entry, keyed by the negated context
    encoding, holds the backoff weight for the next lower order.
    """

    order: int
    number: int
    n_shards: int
    hashes: np.ndarray
    values: np.ndarray

    def log_likelihoods(self, texts: pa.Array, languages: pa.Array) -> np.ndarray:
        """Return each text's log-likelihood over the bytes that this shard predicts."""
        lang_keys, ngrams, inverse, offsets = _extract_distinct_ngrams(
            texts, languages, self.order
        )
        in_shard = (
            (ngrams >> 8) % _SHARD_KEYS * _SHARD_STRIDE % _SHARD_KEYS * self.n_shards
        )
        in_shard = in_shard // _SHARD_KEYS == self.number
        log_probs = np.zeros(len(ngrams))
        log_probs[in_shard] = np.log(
            self.probabilities(lang_keys[in_shard], ngrams[in_shard])
        )
        return segment_sum(log_probs.take(inverse), offsets)

    def probabilities(self, lang_keys: np.ndarray, ngrams: np.ndarray) -> np.ndarray:
        """Return the probability of each n-gram's last byte given its context."""
        probs = np.full(len(ngrams), 1 / 256)
        for modulus in 256 ** np.arange(1, self.order + 1):
            suffix = ngrams % modulus + modulus
            backoff_weight = self._values(lang_keys, -(suffix >> 8), absent=1.0)
            probs = self._values(lang_keys, suffix, absent=0.0) + backoff_weight * probs
        return probs

    def _values(
        self, lang_keys: np.ndarray, keys: np.ndarray, absent: float
    ) -> np.ndarray:
        values = np.full(len(keys), absent)
        found, indices = find_sorted(self.hashes, _entry_hashes(lang_keys, keys))
        values[found] = self.values[indices]
        return values


@dataclass(frozen=True)
class NgramModel:
    """A trained model: its ``entries`` DataFrame and the number of shards used for scoring."""

    order: int
    entries: DataFrame
    n_shards: int

    def shard(self, shard_id: int) -> Shard:
        """Collect one shard to the driver. Shard sizes were validated during training."""
        in_shard = coalesce(
            _shard_id(col("shard_key"), self.n_shards) == shard_id, lit(True)
        )
        table = (
            self.entries.filter(in_shard).select("language", "key", "value").toArrow()
        )
        hashes = _entry_hashes(table["language"].to_numpy(), table["key"].to_numpy())
        sort_indices = np.argsort(hashes)
        values = table["value"].to_numpy()[sort_indices]
        return Shard(self.order, shard_id, self.n_shards, hashes[sort_indices], values)


def language_key(lang_col: str) -> Column:
    """Hash ``lang_col`` to the model's language key. Null is treated as a separate language."""
    return xxhash64(col(lang_col).cast("string"))


def train_ngram_model(
    docs: DataFrame,
    *,
    text_col: str = "text",
    lang_col: str = "lang",
    order: int = 4,
    shard_entries: int = 4_000_000,
) -> NgramModel:
    """Train the model on all of ``docs``.

    ``shard_entries`` limits both the entries specific to a shard and the unigram and bigram entries
    replicated to every shard. Each entry takes 12 bytes in every Python worker; a higher limit
    means fewer passes over a corpus whose model exceeds it. Null and empty texts are ignored. A
    language with no training text gets a uniform distribution over bytes.
    """
    if not 2 <= order <= _GRAM_BITS // 8:
        raise ValueError(f"the order must be between 2 and {_GRAM_BITS // 8}")
    texts = docs.select(text_col, language_key(lang_col)).toDF("text", "language")
    partial_counts = texts.mapInArrow(
        lambda batches: _count_ngrams(batches, order), _COUNTS_SCHEMA
    )
    with workspace(docs.sparkSession) as persist_result:
        ngram_counts = partial_counts.groupBy("language", "gram").agg(
            F.sum("count").alias("count")
        )
        ngram_counts = materialize(ngram_counts.withColumn("order", lit(order)))
        counts = materialize(
            ngram_counts.unionByName(_continuation_counts(ngram_counts, order))
        )
        entries = persist_result(_build_model_entries(counts))
    return NgramModel(order, entries, _choose_shard_count(entries, shard_entries))


def _continuation_counts(ngrams: DataFrame, order: int) -> DataFrame:
    """Count the distinct bytes that precede each lower-order n-gram."""

    def build_suffix(length: int) -> Column:
        ngram = col("gram") % 256**length + 256**length
        prev_byte = shiftright("gram", 8 * length) % 256
        return struct(
            lit(length).alias("order"), ngram.alias("gram"), prev_byte.alias("before")
        )

    extensions = ngrams.select(
        "language", inline(array(*map(build_suffix, range(1, order))))
    ).distinct()
    return extensions.groupBy("language", "order", "gram").count()


def _estimate_discounts(counts: DataFrame) -> DataFrame:
    """Estimate the discounts for counts of 1, 2 and 3 or more, per language and order.

    Falls back to half the count when the counts of counts give no estimate between 0 and the count.
    """

    def estimate_discount(count: int) -> Column:
        counts_of_counts = (
            count_if(col("count") == k) for k in (1, 2, count, count + 1)
        )
        n1, n2, n_current, n_next = counts_of_counts
        scale = try_divide(n1, n1 + 2 * n2)
        estimate = count - (count + 1) * scale * try_divide(n_next, n_current)
        return when((estimate > 0) & (estimate < count), estimate).otherwise(count / 2)

    discounts = array(*map(estimate_discount, (1, 2, 3))).alias("discounts")
    return materialize(counts.groupBy("language", "order").agg(discounts))


def _build_model_entries(counts: DataFrame) -> DataFrame:
    """Build a ``(language, shard_key, key, value)`` row for every n-gram and every context."""
    ngram = col("gram")
    context = shiftright("gram", 8)
    # A context has at most 256 continuations, so window partitions are bounded in size.
    context_window = Window.partitionBy("language", "context")
    discount = col("discounts")[(least("count", lit(3)) - 1).cast("int")]
    context_total = F.sum("count").over(context_window)
    with_discounts = join_lookup(
        counts, _estimate_discounts(counts), ["language", "order"], "inner"
    )
    probs = with_discounts.withColumn("context", context).withColumns(
        {
            "own": (col("count") - discount) / context_total,
            "left": F.sum(discount).over(context_window) / context_total,
            "is_first": ngram == F.min(ngram).over(context_window),
        }
    )

    def build_entry(key: Column, value_col: str) -> Column:
        return struct(key.alias("key"), col(value_col).cast("float").alias("value"))

    entries = array(
        build_entry(ngram, "own"), when(col("is_first"), build_entry(-context, "left"))
    )
    shard_key = when(col("order") > 2, context % _SHARD_KEYS).alias("shard_key")
    return probs.select("language", shard_key, inline(entries)).filter(
        "key IS NOT NULL"
    )


def _shard_id(shard_key: Column, n_shards: int) -> Column:
    return floor(shard_key * _SHARD_STRIDE % _SHARD_KEYS * n_shards / _SHARD_KEYS)


def _choose_shard_count(entries: DataFrame, max_entries: int) -> int:
    """Choose a shard count that gives each shard at most ``max_entries`` non-replicated entries."""
    key_counts = dict(entries.groupBy("shard_key").count().collect())
    if max(key_counts.values(), default=0) > max_entries:
        raise ValueError(
            f"shards of this model need room for {max(key_counts.values())} entries"
        )
    key_counts.pop(None, None)
    slots = np.array(list(key_counts), np.int64) * _SHARD_STRIDE % _SHARD_KEYS
    n_shards, weights = 1, list(key_counts.values())
    while (
        np.bincount(slots * n_shards // _SHARD_KEYS, weights).max(initial=0)
        > max_entries
    ):
        n_shards = math.ceil(1.1 * n_shards)
    return n_shards


def _entry_hashes(lang_keys: np.ndarray, keys: np.ndarray) -> np.ndarray:
    return hash_with_scope(lang_keys.view(np.uint64), keys)


def _extract_distinct_ngrams(
    texts: pa.Array, languages: pa.Array, order: int
) -> tuple[np.ndarray, ...]:
    """Extract the distinct (language, n-gram) pairs from ``texts``.

    Returns their language keys, their encoded n-grams, the index of the pair ending at each byte,
    and the text offsets. Texts are left-padded with the byte 0xFF, which never occurs in UTF-8.
    """
    data, offsets = flatten_texts(pc.ascii_lower(texts))
    padded = bytes(8) + data.tobytes().translate(_DIGITS_TO_ZERO)
    keys = np.ndarray(len(data), ">i8", padded, offset=1, strides=1) & (256**order - 1)
    lengths = np.diff(offsets)
    for prefix_len in range(1, order):
        keys[offsets[:-1][lengths >= prefix_len] + prefix_len - 1] |= (
            256**order - 256**prefix_len
        )

    encoded_langs = languages.dictionary_encode()
    keys |= np.repeat(
        encoded_langs.indices.to_numpy().astype(np.int64) << _GRAM_BITS, lengths
    )
    encoded_keys = pa.array(keys).dictionary_encode()
    lang_keys, ngrams = np.divmod(encoded_keys.dictionary.to_numpy(), 1 << _GRAM_BITS)
    lang_keys = encoded_langs.dictionary.to_numpy()[lang_keys]
    return lang_keys, ngrams + 256**order, encoded_keys.indices.to_numpy(), offsets


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate counts within each task, so a frequent n-gram shuffles only a few rows."""
    columns = ["language", "gram", "count"]

    def merge_counts(partial_counts: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        groups = pa.Table.from_batches(partial_counts).group_by(
            columns[:2], use_threads=False
        )
        return groups.aggregate([("count", "sum")]).rename_columns(columns).to_batches()

    buffer: list[pa.RecordBatch] = []
    for chunk in split_batches(batches, "text", CHUNK_BYTES):
        lang_keys, ngrams, inverse, _ = _extract_distinct_ngrams(
            chunk["text"], chunk["language"], order
        )
        buffer.append(
            pa.record_batch([lang_keys, ngrams, np.bincount(inverse)], columns)
        )
        if sum(map(len, buffer)) >= _MAX_COUNTS_IN_MEMORY:
            yield from merge_counts(buffer)
            buffer = []
    if buffer:
        yield from merge_counts(buffer)
