"""Audits for lookup IDs that would cause join fan-out or leave transactions without a label."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, lit

from tillgate.functions.times import date_span
from tillgate.operators.joins import join_null_safe
from tillgate.operators.reshape import stack_layers
from tillgate.plans.retail.lookups import Lookups
from tillgate.schemas import DIMENSIONS
from tillgate.sources.tables import read_table

_LOOKUP_KEY = ("dimension", "id")


def summarize_id_usage(transactions: DataFrame) -> DataFrame:
    """Return the transaction count and date range for each referenced ``dimension`` and ``id``."""
    ids = stack_layers(
        "dimension", {name: {"id": col(f"{name}_id")} for name in DIMENSIONS}
    )
    return (
        transactions.select(ids, "invoice_date")
        .groupBy(*_LOOKUP_KEY)
        .agg(count("*").alias("transactions"), *date_span("invoice_date"))
    )


def find_invalid_ids(lookup_entries: DataFrame, transactions: DataFrame) -> DataFrame:
    """Find null and duplicate lookup IDs, and count the extra rows they produce in a join."""
    invalid_ids = (
        lookup_entries.groupBy(*_LOOKUP_KEY, "label")
        .count()
        .groupBy(*_LOOKUP_KEY)
        .agg(F.sum("count").alias("copies"), count("*").alias("variants"))
        .filter(col("id").isNull() | (col("copies") > 1))
    )
    transaction_count = coalesce("transactions", lit(0))
    return join_null_safe(
        invalid_ids, summarize_id_usage(transactions), _LOOKUP_KEY
    ).select(
        *invalid_ids.columns,
        transaction_count.alias("transactions"),
        (transaction_count * (col("copies") - 1)).alias("extra_rows"),
    )


def find_unmatched_ids(lookup_entries: DataFrame, transactions: DataFrame) -> DataFrame:
    """Find IDs referenced by transactions that have no lookup entry. Matching is null-safe."""
    lookup_ids = lookup_entries.select(*_LOOKUP_KEY).distinct()
    return join_null_safe(
        summarize_id_usage(transactions), lookup_ids, _LOOKUP_KEY, "left_anti"
    )


def audit_dimension_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate and null lookup IDs, and the extra rows they would produce in a load."""
    transactions = read_table(spark, data_dir, "customer_transaction")
    return find_invalid_ids(_read_lookup_entries(spark, data_dir), transactions)


def audit_unmatched_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """List IDs in transactions that have no lookup match and would load with null labels."""
    transactions = read_table(spark, data_dir, "customer_transaction")
    return find_unmatched_ids(_read_lookup_entries(spark, data_dir), transactions)


def _read_lookup_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all lookups into ``dimension``, ``id`` and ``label`` columns.

    ``label`` is an array so that a user's first and last names stay separate.
    """
    lookups = Lookups.from_tables(spark, data_dir)
    users = read_table(spark, data_dir, "master_user")
    tables = {
        name: lookups.of(name).withColumn("label", array("label"))
        for name in DIMENSIONS
    }
    tables["user"] = users.select("id", array("first_name", "last_name").alias("label"))
    tagged_tables = (
        df.withColumn("dimension", lit(name)) for name, df in tables.items()
    )
    return reduce(DataFrame.unionByName, tagged_tables)
