import random
from collections import Counter
from fractions import Fraction

import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, table
from tests.support.compare import assert_same_rows
from tillgate.llm.mixing import (
    Recipe,
    mix_sources,
    build_mixed_corpus,
    build_period_schedule,
    build_temperature_recipe,
)
from tillgate.llm.queries import source_mix

SCHEMA = "doc_id long, source string"


def make_corpus(**sizes: int) -> list[tuple]:
    return list(
        enumerate(source for source, size in sizes.items() for _ in range(size))
    )


def compute_max_lag(schedule: list, weights: dict) -> Fraction:
    counts = Counter()
    total = sum(weights.values())
    lag = Fraction(0)
    for elapsed, source in enumerate(schedule, start=1):
        counts[source] += 1
        lag = max(
            lag,
            *(
                abs(counts[s] - Fraction(w * elapsed, total))
                for s, w in weights.items()
            ),
        )
    return lag


def earliest_deadline_first(weights: dict) -> list:
    counts = Counter()
    period = sum(weights.values())
    schedule = []
    for slot in range(period):
        released = (s for s, w in weights.items() if counts[s] * period // w <= slot)
        schedule.append(
            min(released, key=lambda s: -(-(counts[s] + 1) * period // weights[s]))
        )
        counts[schedule[-1]] += 1
    return schedule


@pytest.mark.parametrize(
    "weights", [[1], [50] + [1] * 50, random.Random(1).choices(range(1, 60), k=25)]
)
def test_source_lag_stays_below_one_block(spark, weights):
    slots = build_period_schedule(
        spark, Recipe({str(n): w for n, w in enumerate(weights)})
    ).orderBy("slot")
    schedule = [row.stream for row in slots.collect()]
    assert Counter(schedule) == dict(enumerate(weights))
    assert compute_max_lag(schedule, dict(enumerate(weights))) < 1


@pytest.mark.parametrize("segment_slots", [1, 7, 64])
def test_segmented_schedule_matches_single_pass(spark, segment_slots):
    sizes = random.Random(segment_slots).choices([1, 1, 2, 3, 5, 11, 40, 173], k=20)
    weights = {str(n): size for n, size in enumerate(sizes)}
    slots = build_period_schedule(spark, Recipe(weights), segment_slots).collect()
    assert [str(row.stream) for row in sorted(slots)] == earliest_deadline_first(
        weights
    )


def test_small_sources_are_not_downsampled_in_large_mix(spark):
    docs = table(
        spark, SCHEMA, make_corpus(web=70_000, books=50_000, code=1_900, rare=19)
    )
    mix = mix_sources(docs, build_temperature_recipe(docs)).where("mix.selected")
    mix = mix.select("source", "mix.*").toPandas().sort_values("position")
    sizes = {"web": 46_192, "books": 39_040, "code": 1_900, "rare": 19}
    assert mix.source.value_counts().to_dict() == sizes
    assert ((mix.release <= mix.slot) & (mix.slot < mix.deadline)).all()
    block_counts = {source: -(-size // 4) for source, size in sizes.items()}
    assert mix.drop_duplicates("slot").source.tolist() == earliest_deadline_first(
        block_counts
    )


def test_blocks_meet_deadlines_until_first_source_is_exhausted(spark):
    weights = {"web": 5, "books": 3, "code": 1}
    docs = table(spark, SCHEMA, make_corpus(web=600, books=60, code=100, spam=5))
    result = (
        mix_sources(docs, Recipe(weights, block_rows=2))
        .select("source", "mix.*")
        .toPandas()
    )
    assert len(result) == 765 and result.slot[result.source == "spam"].isna().all()

    mix = result[result.selected].sort_values("position")
    assert mix.position.tolist() == list(range(len(mix)))
    assert ((mix.release <= mix.slot) & (mix.slot < mix.deadline)).all()
    assert compute_max_lag(mix.source.tolist()[::2], weights) < 1
    assert mix.source.value_counts().to_dict() == {"web": 102, "books": 60, "code": 20}


def test_large_sources_are_downsampled_relative_to_mean_size(spark):
    docs = table(
        spark, SCHEMA, [*make_corpus(hot=900, a=40, b=30, c=20, d=9), (-1, None)]
    )
    recipe = build_temperature_recipe(docs, block_rows=1)
    weights = {"hot": 388, "a": 40, "b": 30, "c": 20, "d": 9, None: 1}
    assert dict(recipe.quotas.select("source", "weight").collect()) == weights
    sources = [row.source for row in build_mixed_corpus(docs, recipe).collect()]
    assert Counter(sources) == weights
    assert compute_max_lag(sources, weights) < 1


def test_many_equal_sized_sources_are_not_downsampled(spark):
    docs = spark.range(12_000).selectExpr("id AS doc_id", "string(id % 1500) AS source")
    assert build_mixed_corpus(docs, build_temperature_recipe(docs)).count() == 12_000


def test_many_sources_follow_earliest_deadline_first(spark, nothing_fits_broadcast):
    sizes = [
        4000,
        *sorted(random.Random(2).choices([1, 2, 3, 7], k=1100), reverse=True),
    ]
    weights = {f"s{n:04}": size for n, size in enumerate(sizes)}
    docs = table(spark, SCHEMA, make_corpus(**weights))
    mixed = build_mixed_corpus(
        docs, build_temperature_recipe(docs, temperature=1, block_rows=1)
    )
    assert [row.source for row in mixed.collect()] == earliest_deadline_first(weights)


def test_unlisted_sources_share_default_pool(spark):
    docs = table(
        spark, SCHEMA, [*make_corpus(hot=900, a=40, b=30, c=20, d=9), (-1, None)]
    )
    recipe = Recipe({"hot": 475, "a": 40, "b": 30, None: 30}, block_rows=1, n_slots=575)
    sources = [row.source for row in build_mixed_corpus(docs, recipe).collect()]
    assert Counter(sources) == {"hot": 475, "a": 40, "b": 30, "c": 20, "d": 9, None: 1}
    assert (
        compute_max_lag(
            [s if s in recipe.weights else None for s in sources], recipe.weights
        )
        < 1
    )


def test_preserves_all_columns_of_edge_case_rows(spark):
    rows = [
        (n, ["a", "", None][n % 3], text, n, "x")
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [rows[0], (None, None, None, None, None), (None, "a", "no id", 1, "y")]
    docs = table(spark, f"{SCHEMA}, text string, mix int, slot string", rows)
    assert_same_rows(
        build_mixed_corpus(docs, build_temperature_recipe(docs, temperature=1)), rows
    )


def test_empty_input_returns_no_rows(spark):
    docs = table(spark, SCHEMA, [])
    for recipe in (build_temperature_recipe(docs), Recipe({"web": 1})):
        assert build_mixed_corpus(docs, recipe).count() == 0


def test_query_assigns_unique_positions_without_python_udfs(
    spark, sample_dir, sample_documents
):
    mix = source_mix(spark, sample_dir)
    assert mix.select("position").distinct().count() == len(sample_documents)
    plan = mix._jdf.queryExecution().executedPlan().toString()
    assert not any(
        name in plan for name in ("Python", "Arrow", "Pandas", "ExistingRDD")
    )
