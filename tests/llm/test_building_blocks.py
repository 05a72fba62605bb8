"""Tests for the array helpers, prefix sums and connected components shared by the operators."""

import random
from itertools import pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.llm.corpus import reference_connected_components, table, tokenize_words
from tests.support.compare import assert_same_rows
from tillgate.llm.batches import split_batches, rebatch_by_group
from tillgate.llm.components import connected_components
from tillgate.llm.prefix_sums import with_prefix_sums
from tillgate.llm.words import split_words, window_hashes


@settings(max_examples=200)
@given(st.lists(st.none() | st.text("ab\0é \t\n\x1c", max_size=40)), st.integers(1, 5))
def test_window_hashes_match_iff_words_match(texts, length):
    words = split_words(pa.array(["sliced away", *texts], pa.string())[1:])
    tokenized = [tokenize_words(text) for text in texts]
    assert words.counts().tolist() == list(map(len, tokenized))

    expected = [
        tuple(doc[i : i + length])
        for doc in tokenized
        for i in range(len(doc) - length + 1)
    ]
    hashes = window_hashes(words.hashes(), length)[words.windows(length)[0]].tolist()
    assert (
        len(set(zip(expected, hashes, strict=True)))
        == len(set(expected))
        == len(set(hashes))
    )


def test_split_batches_limits_size_and_preserves_rows():
    texts = ["a" * 5000, None, *["b" * 700] * 20]
    batches = list(split_batches([pa.record_batch({"text": texts})], "text", 2000))
    assert [text for batch in batches for text in batch["text"].to_pylist()] == texts
    assert max(map(len, batches)) <= 3


def test_rebatch_merges_groups_spanning_batches():
    keys = [1, 1, 1, 1, 1, 2, 3, 3, 3, 4]
    batches = pa.table({"key": keys}).to_batches(max_chunksize=2)
    groups = [
        batch["key"][start:stop].to_pylist()
        for batch, offsets in rebatch_by_group(batches, ["key"])
        for start, stop in pairwise(offsets)
    ]
    assert groups == [[1] * 5, [2], [3] * 3, [4]]


def test_prefix_sums_restart_per_key_and_span_partitions(spark):
    rows = [("hot" if n % 5 else [None, "a", "z"][n % 3], n, n % 7) for n in range(300)]
    df = table(spark, "key string, n long, weight long", rows)
    result = with_prefix_sums(df, ["n"], weight=col("weight"), per="key", into="before")
    assert result.columns == ["key", "n", "weight", "before"]

    preceding = {n: [w for k, m, w in rows if k == key and m < n] for key, n, _ in rows}
    expected = [(n, len(weights), sum(weights)) for n, weights in preceding.items()]
    assert_same_rows(result.select("n", "before.*"), expected)


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(1)
    chain = rng.sample(range(-200, 200), 400)
    star = [(9999, leaf) for leaf in range(1000, 1500)]
    random_edges = np.random.default_rng(1).integers(2000, 2400, (250, 2)).tolist()
    edges = [*pairwise(chain), *star, *star[:3], *random_edges, (5000, 5000)]

    labels = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    result = connected_components(table(spark, "a long, b long", edges, parts=7))
    assert_same_rows(
        result, [(node, root) for node, root in labels.items() if node != root]
    )
