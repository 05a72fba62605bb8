"""Test that hot keys are salted across multiple tasks when broadcast joins are disabled.

All texts and conversations in this module are synthetic.
"""

import re
from collections.abc import Callable
from types import ModuleType

import numpy as np
import pytest
from pyspark.sql import DataFrame

from tests.llm.corpus import table
from tests.llm.test_tool_calls import SCHEMA, TOOLS, make_tool_call, make_conversation
from tests.support.compare import assert_same_rows
from tillgate.llm import components, embedding_dedup, tool_calls
from tillgate.session import materialize

pytestmark = pytest.mark.usefixtures("nothing_fits_broadcast")


@pytest.fixture
def stored_plans(monkeypatch) -> Callable[[ModuleType], list[str]]:
    """Capture the physical plan of every intermediate DataFrame that a module materializes."""
    plans = []

    def materialize_spy(df: DataFrame) -> DataFrame:
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return materialize(df)

    def capture_plans(module: ModuleType) -> list[str]:
        monkeypatch.setattr(module, "materialize", materialize_spy)
        return plans

    return capture_plans


def is_salted(key: str, plans: list[str]) -> bool:
    return any(
        re.search(rf"hashpartitioning\(xxhash64\({key}#.*_salt", plan) for plan in plans
    )


def test_salts_root_of_large_component(spark, stored_plans):
    plans = stored_plans(components)
    star = [(leaf, 0) for leaf in range(1, 500)]
    assert_same_rows(
        components.connected_components(table(spark, "a long, b long", star)), star
    )
    assert is_salted("parent", plans)


def test_salts_hot_lsh_bucket(spark, stored_plans):
    plans = stored_plans(embedding_dedup)
    rows = [(n, (np.arange(1.0, 5.0) * (n + 1)).tolist()) for n in range(60)]
    vectors = table(spark, "vec_id long, embedding array<double>", rows)
    result = embedding_dedup.near_duplicate_vectors(
        vectors, threshold=0.999, block_size=16
    )
    assert_same_rows(result, [(n, 59, 0, n == 0) for n in range(60)])
    assert is_salted("scope", plans)


def test_salts_and_reorders_shared_tool_call_dependency(spark, stored_plans):
    plans = stored_plans(tool_calls)
    turns = make_conversation(
        1,
        *(make_tool_call(str(n), "login") for n in range(200)),
        make_tool_call("login"),
    )
    linked = tool_calls.link_tool_calls(table(spark, SCHEMA, turns), TOOLS)
    first, *others = linked.orderBy("order").collect()
    assert '"id":"login"' in first.message and len(others) == 200
    assert is_salted("needed", plans)
