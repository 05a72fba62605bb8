"""Sketches and approximate aggregates of the fact table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_union_agg,
    percentile_approx,
    trunc,
)

from tillgate.functions.prices import line_amount
from tillgate.functions.sketches import estimate_distinct
from tillgate.operators.bloom import build_bloom_filter, probe_bloom_filter
from tillgate.session import coalesce_to_parallelism
from tillgate.sinks.output import OutputFolder
from tillgate.sources.tables import read_table

# 2**13 registers give a HyperLogLog sketch a standard error of 1.15%, in at most 8 kB.
_HLL_LG_CONFIG_K = 13
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def build_customer_sketches(fact: DataFrame) -> DataFrame:
    """Return the row count and a mergeable HLL ``sketch`` of customers per mall and month."""
    return (
        fact.dropna(subset=["user_id", "invoice_date"])
        .groupBy("shopping_mall_id", trunc("invoice_date", "month").alias("month"))
        .agg(
            count("*").alias("row_count"),
            hll_sketch_agg("user_id", _HLL_LG_CONFIG_K).alias("sketch"),
        )
    )


def estimate_customers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers per mall and month. A null month marks the all-time total."""
    mall = col("shopping_mall_id")
    month = col("month")
    return sketches.groupingSets([[mall, month], [mall]], mall, month).agg(
        F.sum("row_count").alias("row_count"),
        estimate_distinct(hll_union_agg("sketch")).alias("customers"),
    )


def estimate_amount_quantiles(fact: DataFrame) -> DataFrame:
    """Estimate the median and upper quantiles of the line amount per category label."""
    quantiles = percentile_approx(
        line_amount(), list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    quantile_cols = (
        col("quantiles")[index].alias(name) for index, name in enumerate(_QUANTILES)
    )
    return (
        coalesce_to_parallelism(fact.dropna(subset="quantity"))
        .groupBy("category")
        .agg(count("*").alias("row_count"), quantiles.alias("quantiles"))
        .select("category", "row_count", *quantile_cols)
    )


def prefilter_invoices(transactions: DataFrame, bloom_filter: DataFrame) -> DataFrame:
    """Return a ``maybe_loaded`` flag per incoming invoice number. False means definitely new."""
    invoice_counts = (
        transactions.filter(col("invoice_no").isNotNull())
        .groupBy("invoice_no")
        .agg(count("*").alias("row_count"))
    )
    return probe_bloom_filter(
        invoice_counts, "invoice_no", bloom_filter, "maybe_loaded"
    )


def approx_distinct_customers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store a customer sketch per mall and month, and estimate monthly and all-time counts."""
    sketches = build_customer_sketches(read_table(spark, data_dir, "stored_fact"))
    return estimate_customers(
        OutputFolder(spark, output).replace("customer_sketches", sketches)
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the line amount, to spot implausible prices and quantities."""
    return estimate_amount_quantiles(read_table(spark, data_dir, "stored_fact"))


def approx_invoice_prefilter(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store a Bloom filter of loaded invoices and probe it to identify definitely new ones."""
    bloom_filter = build_bloom_filter(
        read_table(spark, data_dir, "stored_fact"), "invoice_no"
    )
    stored_filter = OutputFolder(spark, output).replace("invoice_filter", bloom_filter)
    return prefilter_invoices(
        read_table(spark, data_dir, "customer_transaction"), stored_filter
    )
