"""Tests for the physical plan properties that the jobs rely on at scale."""

import re
from dataclasses import replace

import pytest
from pyspark.sql import DataFrame

from tests.support.builders import july
from tests.support.compare import assert_same_rows
from tests.support.plans import count_shuffled_rows
from tillgate.operators.joins import join_lookup
from tillgate.plans.marts.gender import revenue_by_gender
from tillgate.plans.marts.revenue import top_customers
from tillgate.plans.retail.loads import filter_transactions_for_run
from tillgate.plans.retail.lookups import Lookups
from tillgate.plans.retail.transform import enrich, stage
from tillgate.plans.toll import consolidation, quality, records
from tillgate.sources.tables import read_table


@pytest.fixture
def table(spark, sample_dir, configure):
    configure("spark.sql.maxMetadataStringLength", 1000)
    return lambda name: read_table(spark, sample_dir, name)


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_shuffle_keys(plan: str) -> list[str]:
    return re.findall(r"Exchange (?:hashpartitioning\((.*)\)|SinglePartition)", plan)


def test_staging_pushes_down_date_filter_and_shuffles_transactions_once(
    spark, sample_dir, table
):
    daily_df = filter_transactions_for_run(
        table("customer_transaction"), "daily", july(17)
    )
    plan = get_executed_plan(stage(daily_df, Lookups.from_tables(spark, sample_dir)))
    assert "EqualTo(invoice_date,2023-07-17)" in plan
    assert plan.count("BroadcastHashJoin") == 5
    [dedup_keys] = [keys for keys in get_shuffle_keys(plan) if "invoice_no" in keys]
    assert "full_name" not in dedup_keys


def test_staging_shuffles_transactions_once_when_users_exceed_broadcast_threshold(
    spark, sample_dir, table, configure
):
    transactions_df = table("customer_transaction")
    lookups = Lookups.from_tables(spark, sample_dir)
    extra_users_df = spark.range(10**12, 10**12 + 100_000).selectExpr(
        "id", "'someone' AS label"
    )
    configure("spark.sql.autoBroadcastJoinThreshold", "500k")
    staged_df = stage(
        transactions_df, replace(lookups, users=lookups.users.union(extra_users_df))
    )
    assert count_shuffled_rows(staged_df, "invoice_no") <= transactions_df.count()
    assert_same_rows(staged_df, stage(transactions_df, lookups))


def test_enriching_with_small_lookups_does_not_shuffle(spark, sample_dir, table):
    plan = get_executed_plan(
        enrich(table("customer_transaction"), Lookups.from_tables(spark, sample_dir))
    )
    assert not get_shuffle_keys(plan)


def test_only_lookups_too_large_to_broadcast_are_salted(spark, sample_dir, table):
    lookups = Lookups.from_tables(spark, sample_dir)
    users_df = spark.range(10**9).selectExpr("id", "'someone' AS label")
    plan = get_executed_plan(
        enrich(table("customer_transaction"), replace(lookups, users=users_df))
    )
    assert plan.count("BroadcastHashJoin") == 4
    assert [
        "user_id" in keys and "_salt" in keys for keys in get_shuffle_keys(plan)
    ] == [True, True]


@pytest.mark.usefixtures("nothing_fits_broadcast")
def test_aqe_splits_partition_skewed_by_duplicate_rows(spark, configure):
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", 1000)
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", 1000)
    skewed_df = spark.range(500_000, numPartitions=4).selectExpr(
        "if(id < 100, id, 7) AS id"
    )
    count_df = (
        join_lookup(skewed_df, spark.range(50), ["id"], "left_anti").groupBy().count()
    )
    assert count_df.collect() == [(50,)]
    assert "skew=true" in get_executed_plan(count_df)


def test_mart_scan_is_pruned_to_three_columns(table):
    plan = get_executed_plan(revenue_by_gender(table("stored_fact")))
    assert "ReadSchema: struct<gender:string,quantity:bigint,price:double>" in plan


def test_ranking_applies_window_group_limit_before_shuffle(table):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        get_executed_plan(top_customers(table("stored_fact"))),
    )


@pytest.mark.parametrize(
    "job", [consolidation.transform, records.typed_records, quality.realign]
)
def test_toll_files_are_combined_in_one_shuffle_by_delivery_and_row_number(table, job):
    plan = get_executed_plan(job(table("toll_lines")))
    [keys] = get_shuffle_keys(plan)
    assert re.match(r"delivery_id#\w+, (line|record)_no#", keys)
    assert "Python" not in plan
