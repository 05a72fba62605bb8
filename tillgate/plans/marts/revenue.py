"""Revenue marts by label, day, mall and customer. Null grouping keys form their own group."""

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_distinct,
    desc,
    grouping,
    row_number,
    struct,
    trunc,
    unix_date,
    when,
)

from tillgate.functions.prices import line_amount, revenue
from tillgate.functions.times import date_span
from tillgate.operators.joins import join_null_safe
from tillgate.operators.reshape import stack_layers
from tillgate.schemas import LABEL_DIMENSIONS
from tillgate.sinks.output import OutputFolder
from tillgate.sources.tables import read_table

_DAILY_MALL_MART = "marts/daily_mall_revenue"


def revenue_by_label(fact: DataFrame) -> DataFrame:
    """Compute row count and revenue per stored label of each dimension in a single scan."""
    labels = stack_layers(
        "dimension", {name: {"label": col(name)} for name in LABEL_DIMENSIONS}
    )
    return (
        fact.select(labels, line_amount().alias("amount"))
        .groupBy("dimension", "label")
        .agg(count("*").alias("row_count"), F.sum("amount").alias("total_transactions"))
    )


def daily_mall_revenue(fact: DataFrame) -> DataFrame:
    """Return row count, distinct invoice count, units and revenue per day and mall."""
    return fact.groupBy("invoice_date", "shopping_mall_id").agg(
        count("*").alias("row_count"),
        count_distinct("invoice_no").alias("invoices"),
        F.sum("quantity").alias("units"),
        revenue().alias("revenue"),
    )


def refresh_daily_mall_partition(
    fact: DataFrame, folder: OutputFolder, day: dt.date
) -> None:
    """Recompute and overwrite one date partition of the daily mall mart, leaving the rest as is."""
    partition_df = daily_mall_revenue(fact.filter(col("invoice_date") == day))
    folder.replace(
        f"{_DAILY_MALL_MART}/invoice_date={day}", partition_df.drop("invoice_date")
    )


def customer_revenue(fact: DataFrame) -> DataFrame:
    """Return each customer's latest name, invoice count, purchase date range and revenue."""
    metrics = fact.groupBy("user_id").agg(
        count_distinct("invoice_no").alias("invoices"),
        *date_span("invoice_date"),
        revenue().alias("revenue"),
    )
    # Picking the latest name needs a sort, so do it separately on one row per name, not per sale.
    last_used = col("last_used")
    sort_key = struct(last_used.isNull(), -unix_date(last_used), "full_name")
    latest_names = (
        fact.filter(col("full_name").isNotNull())
        .groupBy("user_id", "full_name")
        .agg(F.max("invoice_date").alias("last_used"))
        .groupBy("user_id")
        .agg(F.min(sort_key)["full_name"].alias("full_name"))
    )
    return join_null_safe(metrics, latest_names, ["user_id"]).select(
        "user_id", "full_name", "invoices", "first_date", "last_date", "revenue"
    )


def top_customers(fact: DataFrame, places: int = 10) -> DataFrame:
    """Return the top customers per mall, ranked by revenue in integer cents so ties are exact.

    Spark keeps only each task's top ``places`` rows per mall before the ranking shuffle.
    """
    cents = F.round(col("price") * 100).cast("long") * col("quantity")
    rank_window = Window.partitionBy("shopping_mall_id").orderBy(
        desc("revenue_cents"), "user_id"
    )
    return (
        fact.dropna(subset=["shopping_mall_id", "user_id", "quantity"])
        .groupBy("shopping_mall_id", "user_id")
        .agg(F.sum(cents).alias("revenue_cents"))
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= places)
        .select("shopping_mall_id", "place", "user_id", "revenue_cents")
    )


def revenue_subtotals(fact: DataFrame) -> DataFrame:
    """Compute a cube of row count and revenue over month, gender and category.

    The ``grouped_by`` column identifies each row's grouping set.
    """
    dimensions = ("month", "gender", "category")

    def name_if_grouped(dimension: str) -> Column:
        return when(grouping(dimension) == 0, dimension)

    # Pre-aggregate to the finest grain, because the cube expands each input row into eight.
    pre_aggregated = (
        fact.withColumn("month", trunc("invoice_date", "month"))
        .groupBy(*dimensions)
        .agg(count("*").alias("row_count"), revenue().alias("revenue"))
    )
    return (
        pre_aggregated.cube(*dimensions)
        .agg(
            concat_ws(",", *map(name_if_grouped, dimensions)).alias("grouped_by"),
            F.sum("row_count").alias("row_count"),
            F.sum("revenue").alias("revenue"),
        )
        .select("grouped_by", *dimensions, "row_count", "revenue")
    )


def mart_revenue_by_dimension(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rebuild the mart of revenue per gender, category, payment method and mall label."""
    mart = revenue_by_label(read_table(spark, data_dir, "stored_fact"))
    return OutputFolder(spark, output).replace("marts/revenue_by_dimension", mart)


def mart_daily_mall_revenue(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the daily mall mart, then refresh the latest day, which may still be receiving data."""
    folder = OutputFolder(spark, output)
    mart = daily_mall_revenue(read_table(spark, data_dir, "stored_fact"))
    folder.replace_partitioned(_DAILY_MALL_MART, mart, "invoice_date")
    current_fact = read_table(spark, data_dir, "stored_fact")
    if latest_day := current_fact.agg(F.max("invoice_date")).first()[0]:
        refresh_daily_mall_partition(current_fact, folder, latest_day)
    return folder.read(_DAILY_MALL_MART, mart.schema)


def mart_customer_revenue(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rebuild the revenue mart with one row per customer."""
    mart = customer_revenue(read_table(spark, data_dir, "stored_fact"))
    return OutputFolder(spark, output).replace("marts/customer_revenue", mart)


def mart_top_customers(
    spark: SparkSession, data_dir: str, places: int = 10
) -> DataFrame:
    """Rank the top customers by revenue in each mall."""
    return top_customers(read_table(spark, data_dir, "stored_fact"), places)


def mart_revenue_subtotals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rebuild the mart of revenue by month, gender and category, with all subtotals."""
    mart = revenue_subtotals(read_table(spark, data_dir, "stored_fact"))
    return OutputFolder(spark, output).replace("marts/revenue_subtotals", mart)
