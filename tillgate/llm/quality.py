"""Quality filtering: count-based heuristics for obvious junk, then per-language perplexity bands."""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expm1,
    greatest,
    least,
    lit,
    log,
    log1p,
    median,
    sqrt,
    xxhash64,
)

from tillgate.llm.batches import (
    with_arrow_struct,
    segment_count,
    bounds_to_segment_ids,
    mark_run_starts,
    segment_sum,
    flatten_texts,
)
from tillgate.llm.frames import workspace
from tillgate.llm.kneser_ney import (
    CHUNK_BYTES,
    NgramModel,
    Shard,
    language_key,
    train_ngram_model,
)
from tillgate.llm.words import (
    Words,
    find_sorted,
    words_from_mask,
    hash_with_scope,
    split_words,
    window_hashes,
)
from tillgate.operators.joins import join_lookup
from tillgate.session import materialize

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Symbols that are typical of markup, tables and spam.
_SYMBOLS = b"#*$%&|<>"
_IS_SYMBOL = bytes(byte in _SYMBOLS for byte in range(256))
_IS_PLAIN = bytes(byte >= 0x80 or chr(byte).isalnum() for byte in range(256))
_REPEAT_WINDOW = 8
# The median absolute deviation (MAD) of a normal distribution, in standard deviations.
_NORMAL_MEDIAN_DEVIATION = 0.6745


def evaluate_quality(
    docs: DataFrame,
    model: NgramModel | None = None,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    min_words: int = 20,
    max_repeat_percent: int = 30,
    band_deviations: float = 3.5,
    min_band: tuple[float, float] = (0.5, 8.0),
) -> DataFrame:
    """Compute quality metrics for each document and flag whether to keep it.

    A document fails the base rules if it has fewer than ``min_words`` words, or if more than
    ``max_repeat_percent`` of its words fall in 8-grams repeated within the document. It must also
    lie in its language's perplexity band: garbled text scores above it and boilerplate below.

    Perplexity is normalized by the number of alphanumeric runs, so symbols raise it instead of
    diluting it. The band is centred on the median log perplexity of the language's documents that
    pass the base rules, and extends ``band_deviations`` robust standard deviations to either side.
    A mean over few words is noisy, so the deviation is scaled by the inverse square root of the
    length to avoid penalizing short documents.

    Args:
        model: the n-gram model used for scoring. Defaults to one trained on ``docs``.
        min_band: the narrowest band at any document length, as multiples of the median perplexity.
            This allows for cases such as a long document that quotes another language.

    Returns:
        One row per input row: its id, ``n_words``, ``word_chars`` (code points in words),
        ``n_symbols``, ``n_dup_lines`` (non-blank lines that duplicate an earlier line),
        ``n_repeat_words``, ``base_failed``, ``kept``, and ``log_perplexity`` with its bounds,
        ``lower_band`` and ``upper_band``. Other columns are ignored. A null or empty text has
        counts of 0 and fails; long texts are not truncated. A null language is treated as a
        separate language. Ids are only passed through, so null ids and duplicate rows are evaluated
        like any other. Empty input produces an empty result.
    """
    texts = docs.select(id_col, text_col, language_key(lang_col)).toDF(
        "id", "text", "language"
    )
    too_repetitive = 100 * col("n_repeat_words") > max_repeat_percent * col("n_words")
    with workspace(docs.sparkSession) as checkpoint:
        model = model or train_ngram_model(docs, text_col=text_col, lang_col=lang_col)
        scored = _compute_metrics(texts, model).withColumns(
            {
                "base_failed": (col("n_words") < min_words) | too_repetitive,
                "log_perplexity": -col("log_likelihood") / col("n_terms"),
            }
        )
        stddev = col("median_deviation") / _NORMAL_MEDIAN_DEVIATION / sqrt("n_terms")
        lower = col("centre") + least(-band_deviations * stddev, log(lit(min_band[0])))
        upper = col("centre") + greatest(
            band_deviations * stddev, log(lit(min_band[1]))
        )
        in_band = col("log_perplexity").between(lower, upper)
        return checkpoint(
            _with_language_stats(scored).select(
                col("id").alias(id_col),
                *COUNT_COLUMNS,
                "base_failed",
                (~col("base_failed") & in_band).alias("kept"),
                "log_perplexity",
                lower.alias("lower_band"),
                upper.alias("upper_band"),
            )
        )


def _compute_metrics(texts: DataFrame, model: NgramModel) -> DataFrame:
    """Compute each row's count metrics and its ``log_likelihood`` summed over all model shards."""
    input_cols = ["text", "language"]
    digest = xxhash64("text").alias("digest")
    schema = (
        ", ".join(f"{name} long" for name in (*COUNT_COLUMNS, "n_terms"))
        + ", log_likelihood double"
    )
    score_batch = partial(_compute_counts_and_likelihood, model.shard(0))
    metrics = with_arrow_struct(
        texts, input_cols, score_batch, schema, "found", CHUNK_BYTES
    )
    metrics = materialize(metrics.select("id", "language", digest, "found.*"))

    for shard_index in range(1, model.n_shards):
        score_batch = partial(_compute_likelihood, model.shard(shard_index))
        shard_scores = with_arrow_struct(
            texts, input_cols, score_batch, "part double", "found", CHUNK_BYTES
        )
        shard_scores = materialize(
            shard_scores.groupBy("language", digest).agg(
                F.min("found.part").alias("part")
            )
        )
        summed = join_lookup(metrics, shard_scores, ["language", "digest"]).withColumn(
            "log_likelihood", col("log_likelihood") + col("part")
        )
        metrics = materialize(summed.drop("part"))
    return metrics


def _with_language_stats(scored: DataFrame) -> DataFrame:
    """Add the per-language median log perplexity (``centre``) and MAD (``median_deviation``).

    The MAD is normalized to a length of one word. Both are exact medians of rounded values, so the
    aggregation state is a histogram of bounded size.
    """
    score = col("log_perplexity")
    deviation = F.abs(score - col("centre")) * sqrt("n_terms")
    for name, value in (("centre", score), ("median_deviation", deviation)):
        rounded = F.round(log1p(value), 3)
        language_stats = scored.filter("NOT base_failed").groupBy("language")
        language_stats = materialize(
            language_stats.agg(expm1(median(rounded)).alias(name))
        )
        scored = join_lookup(scored, language_stats, ["language"])
    return scored


def _compute_likelihood(
    shard: Shard, texts: pa.Array, languages: pa.Array
) -> list[np.ndarray]:
    return [shard.log_likelihoods(texts, languages)]


def _compute_counts_and_likelihood(
    shard: Shard, texts: pa.Array, languages: pa.Array
) -> list[np.ndarray]:
    data, bounds = flatten_texts(texts)
    words = split_words(texts)
    n_whitespace = np.diff(bounds) - segment_sum(
        words.ends - words.starts, words.bounds
    )
    symbol_mask, term_mask = (
        np.frombuffer(data.tobytes().translate(table), bool)
        for table in (_IS_SYMBOL, _IS_PLAIN)
    )
    return [
        words.counts(),
        pc.utf8_length(texts).fill_null(0).to_numpy() - n_whitespace,
        segment_count(symbol_mask, bounds),
        _count_duplicate_lines(words, bounds),
        _count_repeated_words(words),
        np.maximum(words_from_mask(data, bounds, term_mask).counts(), 1),
        shard.log_likelihoods(texts, languages),
    ]


def _count_duplicate_lines(words: Words, text_bounds: np.ndarray) -> np.ndarray:
    lines = words_from_mask(words.data, text_bounds, words.data != ord("\n"))
    has_words = words.starts.searchsorted(lines.ends) > words.starts.searchsorted(
        lines.starts
    )
    is_duplicate = has_words.copy()
    is_duplicate[
        np.unique(
            hash_with_scope(lines.hashes(), bounds_to_segment_ids(lines.bounds)),
            return_index=True,
        )[1]
    ] = False
    return segment_count(is_duplicate, lines.bounds)


def _count_repeated_words(words: Words) -> np.ndarray:
    window_starts, text_indices = words.windows(_REPEAT_WINDOW)
    hashes = hash_with_scope(
        window_hashes(words.hashes(), _REPEAT_WINDOW)[window_starts], text_indices
    )
    sorted_hashes = np.sort(hashes)
    duplicates, _ = find_sorted(sorted_hashes[~mark_run_starts(sorted_hashes)], hashes)
    return segment_count(
        words.covered(window_starts[duplicates], _REPEAT_WINDOW), words.bounds
    )
