import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_text,
    reference_connected_components,
    table,
    tokenize_words,
)
from tests.support.compare import assert_same_rows
from tillgate.llm import minhash_dedup
from tillgate.llm.minhash_dedup import drop_near_duplicates, near_duplicate_documents
from tillgate.llm.queries import document_duplicates
from tillgate.llm.superminhash import compute_signatures
from tillgate.llm.tiles import map_tiles
from tillgate.llm.words import mix64

SCHEMA = "doc_id long, text string"


def brute_force_dedup(
    rows: list[tuple], shingle_words: int, threshold_pct: int
) -> list[tuple]:
    def get_shingles(text: str | None) -> set:
        words = [word.encode().lower() for word in tokenize_words(text)]
        starts = range(max(len(words) - shingle_words + 1, bool(words)))
        return {b" ".join(words[i : i + shingle_words]) for i in starts}

    def meets_jaccard_threshold(a: set, b: set) -> bool:
        is_candidate = 100 * min(len(a), len(b)) >= threshold_pct * max(
            len(a), len(b), 1
        )
        return is_candidate and (100 + threshold_pct) * len(a & b) >= threshold_pct * (
            len(a) + len(b)
        )

    shingles = {doc_id: get_shingles(text) for doc_id, text in rows}
    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if meets_jaccard_threshold(shingles[a], shingles[b])
    ]
    components = reference_connected_components(shingles, edges)
    return [(n, len(shingles[n]), components[n], components[n] == n) for n, _ in rows]


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    words = text.split()
    for index in random.Random(seed).sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}"
    return " ".join(words)


@pytest.mark.usefixtures("nothing_fits_broadcast")
def test_clusters_match_brute_force_near_threshold(spark):
    base = generate_text(1, 150)
    passage = generate_text(2, 60)
    # The first members of the hot buckets are too dissimilar to match, so others must be compared.
    texts = [apply_random_edits(base, seed, 6) for seed in range(60)]
    texts += [apply_random_edits(base, seed, 2 + seed % 2) for seed in range(100, 160)]
    texts += [f"{passage} {generate_text(seed, 12)}" for seed in range(200, 240)]
    texts += [
        " ".join(generate_text(3, 200).split()[shift:][:100])
        for shift in range(0, 100, 5)
    ]
    texts += [
        "Two Words",
        "two\nwords ",
        "two words É",
        "two words é",
        *EDGE_CASE_TEXTS * 2,
    ]
    texts += [
        generate_text(4, 20_000),
        generate_text(4, 17_001),
        *[generate_text(5, 40)] * 30,
    ]
    texts += [
        generate_text(6, 22),
        generate_text(6, 19),
        generate_text(7, 23),
        generate_text(7, 19),
    ]
    rows = [*enumerate(texts), (0, texts[0])]

    docs = table(spark, SCHEMA, rows)
    result = near_duplicate_documents(
        docs, shingle_words=3, threshold=0.85, block_size=8
    )
    assert_same_rows(result, brute_force_dedup(rows, 3, 85))


def test_outliers_do_not_trigger_all_pairs_comparison_in_large_cluster(
    spark, monkeypatch
):
    def map_tiles_spy(members, bucket, block, partners, *args):
        shuffle_counts.append(members.agg(count("*"), F.sum(partners)).first())
        return map_tiles(members, bucket, block, partners, *args)

    shuffle_counts, base = [], generate_text(1, 100)
    texts = [f"{base} end{n}" for n in range(600)]
    # Each outlier matches exactly one cluster member, which is not the leader.
    texts += [f"{texts[n]} {generate_text(n, 23)}" for n in (598, 599)]
    monkeypatch.setattr(minhash_dedup, "map_tiles", map_tiles_spy)
    result = near_duplicate_documents(
        table(spark, SCHEMA, enumerate(texts)), block_size=10
    )
    assert_same_rows(result.select("component_id").distinct(), [(0,)])
    ((n_members, n_replicas),) = shuffle_counts
    assert 600 < n_members < n_replicas < 1.5 * n_members


def test_query_matches_brute_force(spark, sample_dir, sample_documents):
    rows = list(zip(sample_documents.doc_id, sample_documents.text))
    assert_same_rows(
        document_duplicates(spark, sample_dir), brute_force_dedup(rows, 3, 85)
    )


def test_keeps_one_document_per_cluster_with_all_columns(spark):
    text = generate_text(1, 100)
    other_text = generate_text(2, 100)
    expected = [(1, text, "a", 0), (4, other_text, None, 1), (5, None, "b", 2)]
    expected += [(None, text, "c", 3)] * 2
    duplicates = [
        (2, f"{text} more", "d", 4),
        (3, text.upper(), "e", 5),
        expected[1],
        expected[2],
    ]
    docs = table(spark, f"{SCHEMA}, kept string, id int", expected + duplicates)
    assert_same_rows(drop_near_duplicates(docs), expected)


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(table(spark, SCHEMA, [])).count() == 0


@pytest.mark.parametrize("at_a_time", [7, 1000])
def test_early_stopping_matches_minima_over_all_elements(monkeypatch, at_a_time):
    monkeypatch.setattr("tillgate.llm.superminhash._ELEMENTS_AT_A_TIME", at_a_time)
    elements = mix64(np.arange(1, 301, dtype=np.uint64))
    per_element = compute_signatures(elements, np.arange(301), 32)
    assert (np.sort(per_element >> 44, axis=1) == np.arange(32)).all()
    assert (
        compute_signatures(elements, np.array([0, 300]), 32) == per_element.min(axis=0)
    ).all()


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_minhash():
    hashes = mix64(np.arange(60_000, dtype=np.uint64)).reshape(-1, 60)
    offsets = np.arange(len(hashes) + 1) * 45
    left, right = (
        compute_signatures(s.ravel(), offsets, 128)
        for s in (hashes[:, :45], hashes[:, 15:])
    )
    estimates = (left == right).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.005)
    assert estimates.var() < 0.7 * 0.25 / 128
