import math
from collections import Counter
from itertools import combinations

import numpy as np

from tests.llm.corpus import reference_connected_components, table
from tests.support.compare import assert_same_rows
from tillgate.llm.embedding_dedup import near_duplicate_vectors, choose_lsh_params

SCHEMA = "vec_id long, embedding array<double>, label int"


def brute_force_dedup(rows: list[tuple]) -> list[tuple]:
    edges = [
        (a, b)
        for (a, x, label_a), (b, y, label_b) in combinations(rows, 2)
        if label_a == label_b and np.dot(x, y) / math.hypot(*x) / math.hypot(*y) >= 0.93
    ]
    degree = Counter(node for edge in edges for node in edge)
    components = reference_connected_components([row[0] for row in rows], edges)
    return [
        (node, degree[node], root, node == root) for node, root in components.items()
    ]


def test_degrees_and_components_match_brute_force_with_hot_bucket(spark):
    rng = np.random.default_rng(3)
    centroids = rng.normal(size=(40, 16))
    vectors = [
        centroid + rng.normal(0, 0.27, 16) for centroid in centroids for _ in range(4)
    ]
    vectors += [centroids[0] + rng.normal(0, 0.2, 16) for _ in range(90)]
    vectors += [vectors[7]] * 30
    rows = [(n, vector.tolist(), int(n % 7 == 0)) for n, vector in enumerate(vectors)]

    result = near_duplicate_vectors(
        table(spark, SCHEMA, rows),
        within="label",
        miss_rate=1e-6,
        block_size=16,
        tables_per_pass=12,
    )
    assert_same_rows(result, brute_force_dedup(rows))


def test_invalid_vectors_are_unmatched_and_extra_columns_are_ignored(spark):
    invalid = [None, [], [0.0, 0.0], [1.0, None], [1.0, math.nan], [math.inf, 1.0]]
    rows = [(n, vector, 1) for n, vector in enumerate(invalid * 2)]
    rows += [(20, [1.0, 1.0], None), (21, [1.0, 1.0], None), (22, [1.0, 1.0, 0.0], 1)]
    duplicates = [
        (30, [1e200, 1e200], 1),
        (31, [1e-200, 1e-200], 1),
        *[(32, [1.0, 1.0], 1)] * 2,
    ]
    vectors = table(spark, SCHEMA, [*rows, *duplicates, (None, [1.0, 1.0], 1)])

    with_conflicts = vectors.selectExpr(
        "*", "0 AS id", "0 AS node", "0 AS kept", "0 AS n_links"
    )
    assert_same_rows(
        near_duplicate_vectors(with_conflicts, within="label", tables_per_pass=20),
        [(n, 0, n, True) for n, _, _ in rows]
        + [(n, 3, 30, n == 30) for n, _, _ in duplicates]
        + [(None, 0, None, True)],
    )


def test_empty_input_returns_no_rows(spark):
    result = near_duplicate_vectors(table(spark, SCHEMA, []))
    assert (result.columns, result.count()) == (
        ["vec_id", "n_links", "component_id", "kept"],
        0,
    )


def test_lsh_params_meet_target_miss_rate_across_sizes():
    for n_vectors in (1, 10**4, 10**7, 10**10):
        n_bits, n_tables = choose_lsh_params(n_vectors, 0.93, 0.001)
        assert (1 - (1 - math.acos(0.93) / math.pi) ** n_bits) ** n_tables <= 0.001
