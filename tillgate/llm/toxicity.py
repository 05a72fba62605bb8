"""Toxicity scores from gradient-boosted trees over dense features, calibrated to probabilities."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    broadcast,
    col,
    greatest,
    lit,
    octet_length,
    pmod,
    sqrt,
    try_divide,
    xxhash64,
)

from tillgate.llm.batches import (
    with_arrow_struct,
    to_list_array,
    flatten_lists,
    bounds_to_segment_ids,
    split_batches,
    mark_run_starts,
)
from tillgate.llm.boosting import BoostedTrees, Calibration, fit_isotonic, fit_trees
from tillgate.llm.frames import workspace
from tillgate.llm.toxic_features import FEATURES, Lexicon, Terms, extract_dense_features
from tillgate.session import materialize

_FOLDS = 5
# Z-score for the Wilson lower bound on the fraction of a term's documents that are toxic.
_WILSON_Z = 3.0
_TERM_COUNT_CHUNK_BYTES = 2 << 20


@dataclass(frozen=True)
class ToxicityModel:
    """Self-contained model for scoring texts in a task. Its size is independent of the corpus."""

    lexicon: Lexicon
    trees: BoostedTrees
    calibration: Calibration

    def scores(self, texts: pa.Array) -> np.ndarray:
        return self.calibration(
            self.trees.log_odds(extract_dense_features(texts, self.lexicon))
        )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    max_examples: int = 20_000,
    max_terms: int = 10_000,
    seed: int = 0,
) -> ToxicityModel:
    """Train a toxicity model on the documents labelled 0 or 1 in ``labels``.

    The lexicon is built in Spark from the words and stems associated with label 1. To prevent
    target leakage into the trees, the sample is split into folds and each document's features use
    a lexicon built from the other folds. The calibration is likewise fitted on out-of-fold scores.

    Args:
        max_examples: maximum number of labelled documents to train on, sampled by hash.
        max_terms: maximum number of terms in the lexicon.

    Null ids, null labels and labels with no matching document are dropped. An id with conflicting
    labels is treated as toxic, and duplicate texts count once. With no training examples, every
    text scores 0.
    """
    valid_labels = (
        labels.select(id_col, col(label_col).cast("int")).toDF("id", "toxic").dropna()
    )
    valid_labels = (
        valid_labels.filter("toxic IN (0, 1)")
        .groupBy("id")
        .agg(F.max("toxic").alias("toxic"))
    )
    texts = docs.select(id_col, text_col).toDF("id", "text")
    matched_labels = valid_labels.join(texts, "id", "left_semi")

    with workspace(docs.sparkSession):
        sampled_labels = materialize(
            _sample_by_hash(matched_labels, "id", max_examples, seed)
        )
        sample = (
            texts.join(broadcast(sampled_labels), "id")
            .select("text", "toxic")
            .distinct()
        )
        sample = materialize(
            sample.withColumn("fold", pmod(F.hash("text", lit(seed)), _FOLDS))
        )
        *fold_lexicons, lexicon = _learn_lexicons(sample, max_terms)
        examples = _extract_out_of_fold_features(sample, fold_lexicons)
        examples = examples.orderBy("text_hash", "toxic").limit(max_examples).toArrow()

    features = flatten_lists(examples["values"].combine_chunks())[0].reshape(
        -1, len(FEATURES)
    )
    targets = examples["toxic"].to_numpy()
    folds = examples["fold"].to_numpy()
    oof_scores = np.zeros(len(features))
    for holdout in (folds == fold for fold in np.unique(folds)):
        oof_scores[holdout] = fit_trees(features[~holdout], targets[~holdout]).log_odds(
            features[holdout]
        )
    return ToxicityModel(
        lexicon, fit_trees(features, targets), fit_isotonic(oof_scores, targets)
    )


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    *,
    text_col: str = "text",
    into: str = "toxicity",
) -> DataFrame:
    """Add the struct ``into`` with a ``score`` from 0 to 1 and ``predicted`` (1 if score >= 0.5).

    Requires no shuffle. The score depends only on the full text, so duplicate rows get the same
    score. Null texts are scored as empty texts, whose features are all 0. Empty input returns an
    empty result.
    """

    def score_batch(texts: pa.Array) -> list:
        scores = model.scores(texts)
        return [scores, scores >= 0.5]

    return with_arrow_struct(
        docs, [text_col], score_batch, "score double, predicted int", into
    )


def _sample_by_hash(df: DataFrame, key_col: str, n_rows: int, seed: int) -> DataFrame:
    """Take a deterministic sample, pre-filtering to keep the final task's input near ``n_rows``."""
    key_hash = xxhash64(key_col, lit(seed))
    candidates = df.filter((key_hash / 2.0**64 + 0.5) * df.count() < 2 * n_rows)
    return candidates.orderBy(key_hash, key_col).limit(n_rows)


def _learn_lexicons(sample: DataFrame, max_terms: int) -> list[Lexicon]:
    """Build one lexicon per held-out fold, followed by one for the full sample."""
    # Long documents contain more terms, so weight the base rate by text length, not row count.
    n_bytes = octet_length("text")
    base_rate = (
        sample.agg(try_divide(F.sum(n_bytes * col("toxic")), F.sum(n_bytes))).first()[0]
        or 0.0
    )

    def compute_weight(holdout_fold: int) -> Column:
        is_train = (col("fold") != holdout_fold).cast("int")
        n_docs = F.sum(col("holders") * is_train)
        n_toxic = F.sum(col("toxic") * is_train)
        excess_rate = try_divide(
            _wilson_lower_bound(n_toxic, n_docs) - base_rate, lit(1 - base_rate)
        )
        return greatest(excess_rate, lit(0.0))

    counts = sample.mapInArrow(
        _count_terms, "term long, fold int, holders long, toxic long"
    )
    term_weights = counts.groupBy("term").agg(
        array(*map(compute_weight, range(_FOLDS + 1))).alias("weights")
    )
    max_weight = array_max("weights")
    top_terms = (
        term_weights.filter(max_weight > 0)
        .orderBy(max_weight.desc(), "term")
        .limit(max_terms)
        .toArrow()
    )

    terms = top_terms["term"].to_numpy().view(np.uint64)
    order = np.argsort(terms)
    weights = flatten_lists(top_terms["weights"].combine_chunks())[0].reshape(
        -1, _FOLDS + 1
    )[order]
    return [
        Lexicon(terms[order][column > 0], column[column > 0]) for column in weights.T
    ]


def _wilson_lower_bound(successes: Column, trials: Column) -> Column:
    variance = try_divide(successes * (trials - successes), trials) + _WILSON_Z**2 / 4
    return (successes + _WILSON_Z**2 / 2 - _WILSON_Z * sqrt(variance)) / (
        trials + _WILSON_Z**2
    )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each term's total and toxic document frequencies per chunk and fold."""
    for batch in batches:
        for fold in range(_FOLDS):
            fold_batch = batch.filter(batch["fold"].to_numpy() == fold)
            for chunk in split_batches([fold_batch], "text", _TERM_COUNT_CHUNK_BYTES):
                terms = Terms.of(chunk["text"])
                encoded = pa.array(
                    np.concatenate(terms.hashes()).view(np.int64)
                ).dictionary_encode()
                term_doc_keys = encoded.indices.to_numpy().astype(np.int64).reshape(
                    2, -1
                ) * len(chunk)
                term_doc_keys = np.sort(
                    term_doc_keys + bounds_to_segment_ids(terms.words.bounds), axis=None
                )
                term_idx, doc_idx = np.divmod(
                    term_doc_keys[mark_run_starts(term_doc_keys)], len(chunk)
                )
                n_toxic = np.bincount(
                    term_idx, chunk["toxic"].to_numpy()[doc_idx]
                ).astype(np.int64)
                columns = [
                    encoded.dictionary,
                    np.full(len(n_toxic), fold, np.int32),
                    np.bincount(term_idx),
                ]
                yield pa.record_batch(
                    [*columns, n_toxic], ["term", "fold", "holders", "toxic"]
                )


def _extract_out_of_fold_features(
    sample: DataFrame, fold_lexicons: list[Lexicon]
) -> DataFrame:
    """Compute each example's feature ``values`` using the lexicon that excludes its fold."""

    def extract_features(texts: pa.Array, folds: pa.Array) -> list:
        features = np.zeros((len(texts), len(FEATURES)))
        for fold, lexicon in enumerate(fold_lexicons):
            in_fold = folds.to_numpy() == fold
            features[in_fold] = extract_dense_features(texts.filter(in_fold), lexicon)
        return [
            to_list_array(features.ravel(), np.arange(len(texts) + 1) * len(FEATURES))
        ]

    examples = with_arrow_struct(
        sample, ["text", "fold"], extract_features, "values array<double>", "features"
    )
    return examples.select(
        xxhash64("text").alias("text_hash"), "toxic", "fold", "features.*"
    )
