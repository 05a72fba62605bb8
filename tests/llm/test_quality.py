import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, table, tokenize_words
from tests.support.compare import assert_same_rows
from tillgate.llm.kneser_ney import language_key, train_ngram_model
from tillgate.llm.quality import COUNT_COLUMNS, evaluate_quality
from tillgate.llm.queries import document_quality

SCHEMA = "doc_id long, text string, lang string"


def generate_language_text(
    seed: int, n_words: int, syllables: str = "ka ti ron ma su el an or"
) -> str:
    """Generate text in a synthetic language built from ``syllables``."""
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=2 + n % 2)) for n in range(n_words)
    )


def plain_counts(text: str | None) -> tuple:
    words = tokenize_words(text)
    lines = [line for line in (text or "").split("\n") if tokenize_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    n_repeated = len(
        {i + k for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(8)}
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(words) < 20 or 100 * n_repeated > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def reference_log_likelihood(corpus: list[str], text: str, order: int) -> float:
    """Compute the log-likelihood of ``text`` with a dict-based modified Kneser-Ney model."""

    def get_ngrams(text: str) -> list[bytes]:
        padded = b"\xff" * (order - 1) + text.encode()
        return [padded[i : i + order] for i in range(len(text.encode()))]

    counts_by_order = [Counter(ngram for doc in corpus for ngram in get_ngrams(doc))]
    while len(counts_by_order) < order:
        counts_by_order.insert(0, Counter(ngram[1:] for ngram in counts_by_order[0]))

    probs = dict.fromkeys(get_ngrams(text), 1 / 256)
    for length, counts in enumerate(counts_by_order, start=1):
        n, discount, counts_by_context = (
            Counter(counts.values()),
            [0.0],
            defaultdict(list),
        )
        for k in (1, 2, 3):
            estimate = (
                k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
                if n[k] * n[1]
                else 0
            )
            discount.append(estimate if 0 < estimate < k else k / 2)
        for ngram, count in counts.items():
            counts_by_context[ngram[:-1]].append(count)
        for ngram, backoff_prob in probs.items():
            if context_counts := counts_by_context[ngram[-length:-1]]:
                freq = counts[ngram[-length:]]
                backoff_mass = sum(discount[min(c, 3)] for c in context_counts)
                probs[ngram] = (
                    freq - discount[min(freq, 3)] + backoff_mass * backoff_prob
                ) / sum(context_counts)
    return sum(math.log(probs[ngram]) for ngram in get_ngrams(text))


def test_sharded_model_matches_reference_and_is_normalized(spark):
    corpus = [generate_language_text(seed, 12) for seed in range(25)] + ["é", "k"]
    rows = [(0, text, "xx") for text in corpus] + [
        (1, "other words", "yy"),
        (2, None, "xx"),
    ]
    docs = table(spark, SCHEMA, rows)
    model = train_ngram_model(docs, shard_entries=400)
    shards = [model.shard(shard_id) for shard_id in range(model.n_shards)]
    language = docs.where("lang = 'xx'").select(language_key("lang")).first()[0]
    assert len(shards) > 2

    texts = [corpus[0], generate_language_text(99, 30), "never seen ü", "k", ""]
    result = sum(
        s.log_likelihoods(pa.array(texts), pa.array([language] * 5)) for s in shards
    )
    assert result == pytest.approx(
        [reference_log_likelihood(corpus, t, 4) for t in texts], rel=1e-5
    )
    ngram_keys = int.from_bytes(b"\x01ron\x00") + np.arange(256)
    for shard in shards:
        assert shard.probabilities(
            np.full(256, language), ngram_keys
        ).sum() == pytest.approx(1)

    scores = (
        evaluate_quality(docs, m).select("doc_id", "log_perplexity")
        for m in (model, None)
    )
    assert_same_rows(*scores)


def test_edge_case_counts_match_brute_force(spark):
    texts = ["a\na\n a\n\n\n \n \nb #|<\r\nb #|<\r", "ha " * 8, "ha " * 9]
    texts += [generate_text(1, 19), generate_text(1, 20)]
    texts += [
        f"{generate_text(2, 9)} {generate_text(3, n)} {generate_text(2, 9)}"
        for n in (41, 42)
    ] + [generate_text(4, 30_000)]
    rows = [
        (n, text, [None, "xx"][n % 2]) for n, text in enumerate(texts + EDGE_CASE_TEXTS)
    ]
    rows += [
        rows[4],
        (None, generate_text(5, 30), "lonely"),
        (99, "all too short", "short"),
    ]
    docs = table(spark, SCHEMA, rows).selectExpr(
        "*", "1 AS kept", "2 AS language", "3 AS n_words"
    )

    result = evaluate_quality(docs)
    expected = [(doc_id, *plain_counts(text)) for doc_id, text, _ in rows]
    assert_same_rows(result.select("doc_id", *COUNT_COLUMNS, "base_failed"), expected)
    assert result.where("kept IS NULL OR (kept AND base_failed)").isEmpty()
    assert result.where("doc_id IS NULL").first().kept


def test_perplexity_bounds_are_per_language(spark):
    rows = [(n, generate_language_text(n, 80), "rich") for n in range(100)]
    rows += [
        (n, generate_language_text(n, 80, "bo du"), "poor") for n in range(100, 200)
    ]
    garbled = generate_language_text(
        1, 80, " ".join(a + b for a in "bcdfghjpqvwxz" for b in "bcdfghjpqvwxz")
    )
    rows += [(-1, garbled, "rich"), (-2, generate_language_text(2, 80), "poor")]
    rows += [
        (-n, " ".join(random.Random(n).choices("efg", k=99)), "rich")
        for n in range(3, 13)
    ]
    rejected = evaluate_quality(table(spark, SCHEMA, rows)).where("NOT kept")
    bound_checks = ("log_perplexity > upper_band", "log_perplexity < lower_band")
    result = rejected.selectExpr("doc_id", *bound_checks)
    assert_same_rows(result, [(-n, n < 3, n >= 3) for n in range(1, 13)])


def test_query_keeps_high_quality_and_rejects_low_quality(
    spark, sample_dir, sample_documents
):
    result = document_quality(spark, sample_dir).toPandas().merge(sample_documents)
    counts = result[[*COUNT_COLUMNS, "base_failed"]].itertuples(index=False, name=None)
    assert list(counts) == list(map(plain_counts, result.text))
    assert result.kept[(result.quality == 1) & ~result.base_failed].mean() >= 0.98
    assert result.kept[result.quality == 0].mean() <= 0.15


def test_empty_input_returns_no_rows(spark):
    assert evaluate_quality(table(spark, SCHEMA, [])).count() == 0
