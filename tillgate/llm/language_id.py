"""Language identification using a byte-level bidirectional recurrent network over full texts."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, length, lit, pmod, substring, xxhash64

from tillgate.llm.batches import (
    with_arrow_struct,
    lengths_to_bounds,
    bounds_to_segment_ids,
    flatten_texts,
)
from tillgate.llm.frames import unique_column_name, workspace
from tillgate.llm.gru import Network, train
from tillgate.operators.joins import join_lookup
from tillgate.session import materialize

UNDETERMINED = "und"

_LETTER = r"\p{L}"
_SEGMENT_BYTES = 64
_EXCERPT_CHARS = 256
_TRAINING_BATCH_SIZE = 96
_SCORING_BATCH_SIZE = 512
_LEARNING_RATE = 0.05


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and the language for each of its class labels."""

    languages: tuple[str, ...]
    network: Network | None

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return each text's language probabilities, averaged over all its bytes.

        Texts are split into consecutive segments of the training sequence length. Segments are
        batched across texts, so one long text costs no more than many short ones.
        """
        data, offsets = flatten_texts(texts)
        lengths = np.diff(offsets)
        segment_offsets = lengths_to_bounds(-(-lengths // _SEGMENT_BYTES))
        text_ids = bounds_to_segment_ids(segment_offsets)
        segment_indices = np.arange(len(text_ids)) - segment_offsets[text_ids]
        starts = offsets[text_ids] + segment_indices * _SEGMENT_BYTES
        ends = offsets[text_ids + 1]

        prob_sums = np.zeros((len(texts), len(self.languages)))
        for batch_start in range(0, len(starts), _SCORING_BATCH_SIZE):
            batch = slice(batch_start, batch_start + _SCORING_BATCH_SIZE)
            segments, mask = _build_padded_segments(data, starts[batch], ends[batch])
            byte_probs = self.network.probabilities(segments)
            byte_probs *= mask[:, None]
            np.add.at(prob_sums, text_ids[batch], byte_probs.sum(axis=0).T)
        return prob_sums / np.maximum(lengths, 1)[:, None]

    def predict(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the most likely language of each text and its probability."""
        labels = np.zeros(len(texts), np.int64)
        scores = np.zeros(len(texts))
        has_letter = pc.match_substring_regex(texts, _LETTER).fill_null(False)
        if self.languages:
            probs = self.probabilities(texts.filter(has_letter))
            mask = has_letter.to_numpy(zero_copy_only=False)
            labels[mask], scores[mask] = probs.argmax(axis=1) + 1, probs.max(axis=1)
        return pa.array([UNDETERMINED, *self.languages]).take(labels), scores.clip(0, 1)


def train_language_model(
    docs: DataFrame,
    *,
    text_col: str = "text",
    lang_col: str = "lang",
    max_examples: int = 20_000,
    hidden: int = 8,
    steps: int = 200,
    seed: int = 0,
) -> LanguageModel:
    """Train a language classifier on labelled ``docs``, using the text as the only feature.

    Args:
        max_examples: the maximum size of the sample collected to the driver. Each language gets an
            equal quota, and each sampled row contributes an excerpt at a random offset.
        hidden: the hidden state size per direction. Increase it, along with ``steps``, for more
            than a handful of languages.

    Rows with a null or ``und`` label, or with no letters, are ignored. If no rows remain, the model
    predicts ``und`` for every text. The result does not depend on row order.
    """
    sample = _sample_excerpts(
        docs.select(text_col, lang_col).toDF("text", "lang"), max_examples, seed
    )
    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    if not len(languages):
        return LanguageModel((), None)

    rng = np.random.default_rng(seed)
    data, offsets = flatten_texts(sample["text"].combine_chunks())
    sampling_probs = 1 / np.bincount(labels)[labels] / len(languages)

    def generate_batches() -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        while True:
            indices = rng.choice(len(labels), _TRAINING_BATCH_SIZE, p=sampling_probs)
            starts = rng.integers(offsets[indices], offsets[indices + 1])
            segments, mask = _build_padded_segments(data, starts, offsets[indices + 1])
            yield segments, labels[indices], mask / mask.sum()

    network = Network.random(hidden, len(languages), rng)
    train(
        network,
        generate_batches(),
        np.linspace(_LEARNING_RATE, 0, steps, endpoint=False),
    )
    return LanguageModel(tuple(languages), network)


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    *,
    text_col: str = "text",
    into: str = "language",
) -> DataFrame:
    """Add a struct column ``into`` with ``lang_pred`` and a ``score`` in [0, 1], without a shuffle.

    Texts are never truncated and predictions depend only on the text, so duplicate rows get the
    same result. Null texts and texts with no letters get ``und`` with a score of 0. Ties go to the
    alphabetically first language. Empty input returns an empty DataFrame.
    """
    return with_arrow_struct(
        docs, [text_col], model.predict, "lang_pred string, score double", into
    )


def filter_by_language_score(
    docs: DataFrame,
    model: LanguageModel,
    *,
    text_col: str = "text",
    min_score: float = 0.5,
) -> DataFrame:
    """Return the rows, unchanged, predicted as a known language with at least ``min_score``."""
    pred_col = unique_column_name(docs, "language")
    is_confident = (col(pred_col).lang_pred != UNDETERMINED) & (
        col(pred_col).score >= min_score
    )
    predictions = identify_languages(docs, model, text_col=text_col, into=pred_col)
    return predictions.filter(is_confident).drop(pred_col)


def _sample_excerpts(docs: DataFrame, max_examples: int, seed: int) -> pa.Table:
    """Sample excerpts of up to ``max_examples`` distinct texts by hash, stratified by language."""
    docs = docs.filter(col("lang") != UNDETERMINED)
    with workspace(docs.sparkSession):
        lang_counts = materialize(docs.groupBy("lang").count())
        lang_quota = max_examples / max(lang_counts.count(), 1)
        text_hash = xxhash64("text", lit(seed))
        start = pmod(text_hash, greatest(length("text") - _EXCERPT_CHARS, lit(1))) + 1
        # Approximate the row's rank in a random ordering of its language's rows.
        approx_rank = (text_hash / 2.0**64 + 0.5) * col("count")
        excerpts = (
            join_lookup(docs, lang_counts, ["lang"], "inner")
            .filter(approx_rank < lang_quota)
            .select(
                approx_rank,
                "lang",
                substring("text", start.cast("int"), _EXCERPT_CHARS),
            )
            .toDF("place", "lang", "text")
        )
        valid_excerpts = excerpts.filter(col("text").rlike(_LETTER)).distinct()
        return (
            valid_excerpts.orderBy(*valid_excerpts.columns)
            .limit(max_examples)
            .toArrow()
        )


def _build_padded_segments(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return fixed-length, space-padded byte segments and a mask (1 for text, 0 for padding)."""
    positions = starts + np.arange(_SEGMENT_BYTES)[:, None]
    mask = positions < ends
    return np.where(mask, data.take(positions, mode="clip"), 0x20), mask.astype(
        np.float32
    )
