import re
from pathlib import Path

import pytest
from pyspark.sql.functions import raise_error

from tests.support.builders import make_df
from tests.support.compare import assert_same_rows
from tests.support.plans import count_shuffled_rows
from tillgate.schemas import STRING, columns
from tillgate.sinks.atomic import AtomicTable, LoadId
from tillgate.sinks.key_index import KeyIndex

pytestmark = pytest.mark.usefixtures("nothing_fits_broadcast")


@pytest.fixture
def table(spark, output) -> AtomicTable:
    return AtomicTable(spark, output, columns(k=STRING))


def keys(spark, *values: str | None):
    return make_df(spark, "k string", [(value,) for value in values])


def test_only_incoming_keys_are_shuffled(spark, table, configure):
    for start in (0, 5000):
        table.append(spark.range(start, start + 5000).selectExpr("string(id) AS k"))
    incoming_df = spark.range(9000, 1_009_000).selectExpr("string(id) AS k")
    KeyIndex(table, "k").matching(incoming_df)

    configure("spark.sql.shuffle.partitions", 50)
    configure("spark.sql.adaptive.enabled", False)
    matched_df = KeyIndex(table, "k").matching(incoming_df)
    plan = matched_df._jdf.queryExecution().executedPlan().toString()
    assert (
        len(re.findall(r"Sort .*\n(?:(?!.*Exchange).*\n){0,3}.*Bucketed: true", plan))
        == 2
    )
    assert plan.count("FileScan") == 2
    assert matched_df.count() == 1000
    assert len(list(Path(table.root.removeprefix("file:"), "keys").glob("*.json"))) == 2
    assert not spark.catalog.listTables(pattern="tillgate*")


def test_index_stays_consistent_after_failed_append_compaction_removal_and_overwrite(
    spark, table
):
    def assert_new_keys(*expected: str | None) -> None:
        incoming_df = keys(spark, "a", "a ", "b", "c", "d", None)
        assert_same_rows(
            KeyIndex(table, "k").unseen_rows(incoming_df), keys(spark, *expected, None)
        )

    table.max_folders = 2
    table.append(keys(spark, "a", "a", None), LoadId("w", 1))
    with pytest.raises(Exception, match="killed"):
        table.append(
            keys(spark, "d").union(spark.range(1).select(raise_error("killed")))
        )
    assert_new_keys("a ", "b", "c", "d")

    table.append(keys(spark, "b"), LoadId("w", 2))
    table.append(keys(spark, "c"), LoadId("w", 3))
    assert_new_keys("a ", "d")
    table.remove(LoadId("w", 1))
    assert_new_keys("a", "a ", "d")
    table.replace(keys(spark, "d"))
    assert_new_keys("a", "a ", "b", "c")


@pytest.mark.parametrize("stored", [100, 19_900])
def test_shuffle_stays_small_for_low_and_high_key_overlap(spark, table, stored):
    table.append(spark.range(stored).selectExpr("string(id) AS k"))
    incoming_df = spark.range(20_000).selectExpr(
        "string(nullif(id, 7)) AS k", "id AS v"
    )
    new_df = KeyIndex(table, "k").unseen_rows(incoming_df)
    assert count_shuffled_rows(new_df, "v") < 1000
    assert_same_rows(new_df, [(None, 7), *((str(n), n) for n in range(stored, 20_000))])
