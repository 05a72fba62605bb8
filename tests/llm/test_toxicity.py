import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, table
from tillgate.llm.boosting import fit_isotonic, fit_trees
from tillgate.llm.queries import document_toxicity
from tillgate.llm.toxic_features import FEATURES, Lexicon, extract_dense_features
from tillgate.llm.toxicity import score_toxicity, train_toxicity_model

DOCS = "doc_id long, text string"
LABELS = "doc_id long, toxic int"


def extract_features(*texts: str | None) -> list[dict]:
    empty_lexicon = Lexicon(np.zeros(0, np.uint64), np.zeros(0))
    rows = extract_dense_features(pa.array(texts, pa.string()), empty_lexicon)
    return [dict(zip(FEATURES, row, strict=True)) for row in rows]


def test_features_match_hand_computed_values():
    # The insults in this file are synthetic test data.
    shouted, untargeted, _, empty = extract_features(
        "YOU are $tup1d!! 42", "what an idiot", "you", None
    )
    assert shouted["insult_density"] == shouted["obfuscation_rate"] == 1 / 4
    assert (shouted["capitals_rate"], shouted["exclamation_rate"]) == (3 / 19, 2 / 4)
    assert (
        shouted["second_person_proximity"],
        untargeted["second_person_proximity"],
    ) == (1 / 2, 0)
    assert untargeted["insult_count"] == 1
    assert not any(empty.values())


def test_trees_learn_feature_interactions():
    features = np.random.default_rng(0).random((3000, 3))
    labels = ((features[:, 0] > 0.4) != (features[:, 1] > 0.7)).astype(int)
    trees = fit_trees(features[:2000], labels[:2000])
    assert ((trees.log_odds(features[2000:]) > 0) == labels[2000:]).mean() > 0.97


def test_isotonic_calibration_pools_violators_and_ties():
    calibrator = fit_isotonic(
        np.array([1.0, 2, 3, 4, 4, 4, 5]), np.array([0, 1, 0, 1, 1, 0, 1])
    )
    assert calibrator(np.arange(7)) == pytest.approx([0, 0, 1 / 2, 1 / 2, 2 / 3, 1, 1])


def test_holdout_accuracy_and_recall_meet_thresholds(
    spark, sample_dir, sample_documents
):
    scored = document_toxicity(spark, sample_dir).toPandas().merge(sample_documents)
    assert len(scored) == len(sample_documents) and scored.score.between(0, 1).all()
    assert (scored.predicted == (scored.score >= 0.5)).all()
    holdout = scored[scored.held_out & scored.toxic.notna()]
    assert (holdout.predicted == holdout.toxic).mean() >= 0.93
    assert holdout.predicted[holdout.toxic == 1].mean() >= 0.5


def test_learns_new_insult_and_detects_it_at_any_position(spark):
    rows = [
        (n, generate_text(n, 5 + n % 61, 200) + " grobnik" * (n % 4 == 0))
        for n in range(300)
    ]
    labels = [(n, int(n % 4 == 0)) for n in range(300)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (999, 1),
    ]
    docs = table(spark, DOCS, [*rows, rows[0], (None, "x"), (300, None)]).selectExpr(
        "*", "1 toxic"
    )
    model = train_toxicity_model(
        docs, table(spark, LABELS, [*labels, (300, 0)]), max_examples=250
    )

    long_text = generate_text(1, 30_000, 200)
    toxic_texts = ["GROBNIK, really", "gr0bn1k", f"{long_text} grobnik"]
    texts = table(
        spark,
        "text string, toxicity int",
        [(t, 7) for t in [*toxic_texts, long_text, *EDGE_CASE_TEXTS]],
    )
    predictions = dict(
        score_toxicity(texts, model).select("text", "toxicity").collect()
    )
    assert [predictions[text].predicted for text in [*toxic_texts, long_text]] == [
        1,
        1,
        1,
        0,
    ]
    assert predictions[None] == predictions[""] and all(
        0 <= score <= 1 for score, _ in predictions.values()
    )


def test_model_trained_on_empty_data_scores_zero(spark):
    docs = table(spark, DOCS, [])
    model = train_toxicity_model(docs, table(spark, LABELS, []))
    assert score_toxicity(docs, model).count() == 0
    assert model.scores(pa.array(["anything"])).tolist() == [0]
