import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, count_if, format_string, spark_partition_id, when

from tests.support.builders import make_df
from tests.support.compare import assert_same_rows, rows_of
from tests.support.plans import with_read_counter
from tillgate.operators.bloom import build_bloom_filter, probe_bloom_filter
from tillgate.operators.clustering import fit_centroids, nearest_centroid
from tillgate.operators.joins import (
    hot_keys_from_sketch,
    join_lookup,
    join_sparse,
    key_sketch,
)
from tillgate.operators.upsert import validate_changes, upsert

keys = st.none() | st.integers(0, 5)
labels = st.none() | st.sampled_from(["", "a", "b"])


@pytest.mark.usefixtures("nothing_fits_broadcast")
@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_nested_loop_join(spark, how):
    rows = [
        (key, n) for n, key in enumerate([None] * 40 + [1] * 40 + [9] * 20 + [0, 2, 3])
    ]
    lookup = [(None, "n"), (1, "a"), (1, "b"), (2, "c"), (4, "d")]
    matches = [(row, [label for key, label in lookup if key == row[0]]) for row in rows]
    expected = {
        "left": [
            (*row, label) for row, matched in matches for label in matched or [None]
        ],
        "inner": [(*row, label) for row, matched in matches for label in matched],
        "left_semi": [row for row, matched in matches if matched],
        "left_anti": [row for row, matched in matches if not matched],
    }
    joined_df = join_lookup(
        make_df(spark, "k long, n long", rows),
        make_df(spark, "k long, v string", lookup),
        ["k"],
        how,
    )
    assert_same_rows(joined_df, expected[how])


@pytest.mark.usefixtures("nothing_fits_broadcast")
def test_skewed_key_is_distributed_across_partitions(spark, configure):
    configure("spark.sql.adaptive.enabled", False)
    df = spark.range(40_000).withColumn("k", when(col("id") < 20_000, col("id")))
    lookup_df = spark.range(20_000).toDF("k")
    partition_sizes_df = (
        join_lookup(df, lookup_df, ["k"]).groupBy(spark_partition_id()).count()
    )
    assert max(count for _, count in rows_of(partition_sizes_df)) < 40_000 / 8 * 1.6


@pytest.mark.usefixtures("nothing_fits_broadcast")
@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_sparse_join_is_exact_despite_filter_false_positives(spark, how):
    df = spark.range(30_000).selectExpr("nullif(id % 20000, 7) AS k", "id AS n")
    lookup_df = spark.range(0, 20_000, 10).selectExpr(
        "id AS k", "explode(array('a', 'b')) AS v"
    )
    assert_same_rows(join_sparse(df, lookup_df, "k", how), df.join(lookup_df, "k", how))


@pytest.mark.usefixtures("nothing_fits_broadcast")
def test_sparse_join_distributes_precomputed_hot_keys_without_extra_scan(
    spark, configure
):
    configure("spark.sql.adaptive.enabled", False)
    df = spark.range(40_000).selectExpr(
        "if(id < 20000, nullif(id, 7), 10) AS k", "id AS n"
    )
    hot_keys = hot_keys_from_sketch(spark, df.agg(key_sketch(spark, ["k"])).first()[0])
    lookup_df = spark.range(0, 20_000, 10).selectExpr("id AS k", "'a' AS v")
    instrumented_df, read_counter = with_read_counter(df)
    joined_df = join_sparse(instrumented_df, lookup_df, "k", hot=hot_keys)
    assert read_counter.value == 0
    assert_same_rows(joined_df, df.join(lookup_df, "k", "left"))
    partition_sizes_df = joined_df.groupBy(spark_partition_id()).count()
    assert max(count for _, count in rows_of(partition_sizes_df)) < 40_000 / 8 * 1.6


def test_lookup_join_rejects_full_outer_join(spark):
    with pytest.raises(ValueError, match="full"):
        join_lookup(spark.range(1), spark.range(1), ["id"], "full")


def test_lookup_join_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError, match="id"):
        join_lookup(spark.range(1), make_df(spark, "id int", [(0,)]), ["id"])


@given(
    st.lists(st.tuples(keys, labels, labels), min_size=5, max_size=8),
    st.dictionaries(keys, st.tuples(labels, labels), min_size=3),
)
def test_upsert_coalesces_each_column_and_is_idempotent(spark, target_rows, changes):
    expected = []
    for key, *old in target_rows:
        new = [b if b is not None else a for a, b in zip(old, changes.get(key, old))]
        expected.append((key, *new, "none" if new == old else "update"))
    target_keys = {row[0] for row in target_rows}
    expected += [
        (key, *values, "insert")
        for key, values in changes.items()
        if key not in target_keys
    ]

    schema = "k int, a string, b string"
    changes_df = make_df(
        spark, schema, [(key, *values) for key, values in changes.items()]
    )
    assert_same_rows(
        upsert(make_df(spark, schema, target_rows), changes_df, ["k"]), expected
    )
    reapplied_df = upsert(make_df(spark, schema, expected), changes_df, ["k"])
    assert_same_rows(reapplied_df, [(*row[:3], "none") for row in expected])


def test_all_changes_with_duplicate_keys_are_rejected(spark):
    changes = [(1, "a"), (1, "a"), (None, "b"), (None, "c"), (2, None)]
    accepted_df, rejected_df = validate_changes(
        make_df(spark, "k int, v string", changes), ["k"]
    )
    assert_same_rows(accepted_df, [(2, None)])
    assert_same_rows(rejected_df, changes[:4])


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(200_000).withColumn("k", format_string("V%010d", "id"))
    bloom_filter = build_bloom_filter(keys_df.filter("id < 100000"), "k")
    probed_df = probe_bloom_filter(keys_df, "k", bloom_filter, "maybe")
    hits = dict(rows_of(probed_df.groupBy(col("id") < 100_000).agg(count_if("maybe"))))
    assert hits[True] == 100_000
    assert hits[False] < 300


def test_empty_bloom_filter_matches_nothing(spark):
    bloom_filter = build_bloom_filter(make_df(spark, "k string", [(None,)]), "k")
    probed_df = probe_bloom_filter(
        make_df(spark, "k string", [("",)]), "k", bloom_filter, "maybe"
    )
    assert_same_rows(probed_df, [("", False)])


@pytest.mark.parametrize("distinct_points", [0, 1, 3, 5])
def test_up_to_k_distinct_points_get_separate_ordered_clusters(spark, distinct_points):
    coordinates = [0.1, 0.1000001, 0.1000002, 7.0, 900.0][:distinct_points]
    points_df = make_df(
        spark, "x double", [(x,) for x in coordinates + coordinates[:1] * 50]
    )
    centroids = fit_centroids(points_df, ["x"], 5)
    clusters_df = points_df.select("x", nearest_centroid(["x"], centroids)).distinct()
    assert_same_rows(clusters_df, [(x, n) for n, x in enumerate(coordinates, start=1)])
