import zlib

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, table
from tests.support.compare import assert_same_rows
from tillgate.llm.gru import Network
from tillgate.llm.language_id import (
    identify_languages,
    filter_by_language_score,
    train_language_model,
)
from tillgate.llm.queries import document_languages

SCHEMA = "text string, lang string"
# Two synthetic languages that share an alphabet and differ only in letter order.
RISING, FALLING = "abc", "cba"


@pytest.fixture(scope="module")
def model(spark):
    rows = [(RISING * n, "up") for n in range(20, 60)] + [(FALLING * 40, "down")] * 2
    rows += [(None, "none"), ("123", "digits"), ("xyz", None), ("xyz", "und")]
    return train_language_model(table(spark, SCHEMA, rows), steps=120)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = Network(*(rng.normal(size=w.shape) for w in Network.random(3, 4, rng)))
    batch = rng.integers(0, 3, (6, 5)), rng.integers(0, 4, 5), rng.random((6, 5))
    loss, gradients = network.gradients(*batch)
    for weights, gradient in zip(network, gradients):
        direction = rng.normal(size=weights.shape)
        weights += 1e-7 * direction
        slope = (network.gradients(*batch)[0] - loss) / 1e-7
        weights -= 1e-7 * direction
        assert slope == pytest.approx((gradient * direction).sum(), rel=1e-3)


def test_accuracy_on_held_out_documents(spark, sample_dir, sample_documents):
    result = document_languages(spark, sample_dir).toPandas().merge(sample_documents)
    assert result.held_out.tolist() == [
        zlib.crc32(b"%d" % n) % 5 == 0 for n in result.doc_id
    ]
    assert len(result) == len(sample_documents) and result.score.between(0, 1).all()
    assert (result.lang_pred == result.lang)[result.held_out].mean() >= 0.98
    assert (result.score >= 0.5)[result.quality == 1].mean() >= 0.99


def test_prediction_uses_byte_order_and_full_text(model):
    assert model.languages == ("down", "up")
    texts = [RISING * 30, FALLING * 30, RISING * 20_000 + FALLING * 60_000]
    languages, scores = model.predict(pa.array(texts))
    assert languages.to_pylist() == ["up", "down", "down"]
    assert scores == pytest.approx([1, 1, 0.75], abs=0.05)


def test_texts_without_letters_are_undetermined(spark, model):
    docs = table(
        spark,
        "text string, language string",
        [(text, "old") for text in EDGE_CASE_TEXTS * 2],
    )
    result = (
        identify_languages(docs, model)
        .select("text", "language.*")
        .distinct()
        .collect()
    )
    assert len(result) == len(EDGE_CASE_TEXTS)
    for text, language, score in result:
        has_letters = any(map(str.isalpha, text or ""))
        assert (language != "und") == has_letters == (score > 0)


def test_filter_drops_rejected_rows_and_preserves_valid_rows(spark, model):
    valid = [(RISING * 30, "old", None), (FALLING * 30, None, 1.5)]
    docs = table(
        spark, "text string, language string, score double", [*valid, ("7", "old", 1.0)]
    )
    assert_same_rows(filter_by_language_score(docs, model), valid)


def test_model_trained_on_empty_input_predicts_undetermined(spark):
    empty_df = table(spark, SCHEMA, [])
    model = train_language_model(empty_df)
    assert identify_languages(empty_df, model).count() == 0
    assert model.predict(pa.array(["word"]))[0].to_pylist() == ["und"]
