"""Approximate profiling of the source table before a load. Each job scans the table once."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    hll_sketch_agg,
    inline,
    lit,
    when,
    xxhash64,
)

from tillgate.functions.sketches import estimate_distinct
from tillgate.operators.reshape import stack_layers
from tillgate.schemas import DIMENSIONS, SALE_COLUMNS
from tillgate.session import coalesce_to_parallelism
from tillgate.sources.tables import read_table

# 2**14 registers give a HyperLogLog sketch a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14
# Tracking this many items per result limits the top-k sketch's error to a tenth of the threshold.
_TRACKED_ITEMS_PER_RESULT = 32


def profile_columns(df: DataFrame) -> DataFrame:
    """Return exact row and null counts and an approximate distinct count for each column."""

    def estimate_cardinality(name: str) -> Column:
        # Hash first, because the sketch does not support dates and would ignore empty strings.
        hashed = when(col(name).isNotNull(), xxhash64(name))
        return estimate_distinct(hll_sketch_agg(hashed, _HLL_LG_CONFIG_K))

    metrics = {
        name: {
            "row_count": count("*"),
            "null_count": count("*") - count(name),
            "distinct_estimate": estimate_cardinality(name),
        }
        for name in df.columns
    }
    return coalesce_to_parallelism(df).select(stack_layers("column_name", metrics))


def find_hot_keys(df: DataFrame, share: float = 0.01) -> DataFrame:
    """Return the ids in each column that account for at least ``share`` of the rows.

    Counts are approximate, so less frequent ids may be included, but none below ``share / 2``.
    """
    threshold = 0.75 * share
    max_results = int(1 / threshold) + 1
    top_k_args = (lit(max_results), lit(max_results * _TRACKED_ITEMS_PER_RESULT))
    sketches = {
        name: {
            "total": count("*"),
            "top": call_function("approx_top_k", name, *top_k_args),
        }
        for name in df.columns
    }
    return (
        coalesce_to_parallelism(df)
        .select(stack_layers("column_name", sketches))
        .select("column_name", "total", inline("top").alias("id", "rows_estimate"))
        .filter(col("rows_estimate") >= threshold * col("total"))
        .drop("total")
    )


def approx_source_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the source table: null counts and approximate distinct counts per column."""
    return profile_columns(
        read_table(spark, data_dir, "customer_transaction").select(*SALE_COLUMNS)
    )


def approx_hot_keys(
    spark: SparkSession, data_dir: str, share: float = 0.01
) -> DataFrame:
    """Find lookup ids that appear in a large share of the rows, such as default accounts."""
    transactions = read_table(spark, data_dir, "customer_transaction")
    return find_hot_keys(
        transactions.select(*(f"{name}_id" for name in DIMENSIONS)), share
    )
