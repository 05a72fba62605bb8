"""Row count reconciliation from the source to the fact table."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    struct,
    when,
)

from tillgate.functions.prices import line_amount, parse_price
from tillgate.operators.joins import join_lookup
from tillgate.operators.new_rows import stored_keys
from tillgate.plans.retail.lookups import Lookups
from tillgate.schemas import DIMENSIONS, SALE_COLUMNS
from tillgate.sources.tables import read_table


def compute_load_funnel(
    transactions: DataFrame, lookups: Lookups, fact: DataFrame
) -> DataFrame:
    """Count the rows remaining after each load step, per invoice date.

    Join fan-out is computed without expanding rows, by multiplying the match counts of each row's
    five IDs. Even heavily duplicated lookup IDs therefore add no cost.
    """
    sales = transactions.groupBy(*SALE_COLUMNS).agg(count("*").alias("copies"))
    for dimension in DIMENSIONS:
        join_key = f"{dimension}_id"
        match_counts = (
            lookups.of(dimension)
            .groupBy(col("id").alias(join_key))
            .agg(
                count("*").alias(f"{dimension}_rows"),
                count_distinct(struct("label")).alias(f"{dimension}_labels"),
            )
        )
        sales = join_lookup(sales, match_counts, [join_key], skewed_like=transactions)
    existing_keys = stored_keys(fact, transactions, "invoice_no").withColumn(
        "stored", lit(True)
    )
    sales = join_lookup(sales, existing_keys, ["invoice_no"], skewed_like=transactions)

    def compute_fanout(metric: str) -> Column:
        return math.prod(
            coalesce(f"{dimension}_{metric}", lit(1)) for dimension in DIMENSIONS
        )

    def count_distinct_rows_if(condition: Column) -> Column:
        return F.sum(when(condition, col("variants")).otherwise(0))

    is_staged = col("price") > 0
    is_new = is_staged & col("stored").isNull()
    return (
        sales.withColumns(
            {"price": parse_price(col("price")), "variants": compute_fanout("labels")}
        )
        .groupBy("invoice_date")
        .agg(
            F.sum("copies").alias("source_rows"),
            F.sum(col("copies") * compute_fanout("rows")).alias("joined_rows"),
            F.sum("variants").alias("distinct_rows"),
            count_distinct_rows_if(is_staged).alias("staged_rows"),
            count_distinct_rows_if(is_staged & col("stored")).alias("loaded_rows"),
            count_distinct_rows_if(is_new).alias("new_rows"),
            F.sum(when(is_new, line_amount() * col("variants"))).alias("new_revenue"),
        )
    )


def retail_load_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile a load's source, joined, deduplicated, staged, existing and new row counts."""
    return compute_load_funnel(
        read_table(spark, data_dir, "customer_transaction"),
        Lookups.from_tables(spark, data_dir),
        read_table(spark, data_dir, "stored_fact"),
    )
