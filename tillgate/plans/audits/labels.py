"""Audits for stale labels and for label variants that split one entity across data mart groups."""

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    first,
    last,
    lit,
    replace,
    struct,
    trim,
    when,
)

from tillgate.functions.prices import line_amount
from tillgate.functions.text import lower_ascii, collapse_spaces
from tillgate.functions.times import date_span
from tillgate.operators.joins import join_lookup
from tillgate.operators.reshape import stack_layers
from tillgate.plans import FIRST_RUN_DATE
from tillgate.plans.master.changes import (
    get_daily_labels,
    read_sheet_rows,
    count_daily_id_usage,
)
from tillgate.plans.retail.lookups import recode_categories
from tillgate.plans.retail.run_log import DAILY_MODE, INITIAL_MODE
from tillgate.plans.retail.transform import clean_sales
from tillgate.schemas import LABEL_DIMENSIONS
from tillgate.session import materialize
from tillgate.sources.tables import read_table


def detect_label_drift(fact: DataFrame) -> DataFrame:
    """Return the row count, date range and revenue per label for IDs with multiple labels."""
    layers = {
        name: {"id": col(f"{name}_id"), "label": col(name)} for name in LABEL_DIMENSIONS
    }
    label_stats = materialize(
        fact.select(
            stack_layers("dimension", layers),
            "invoice_date",
            line_amount().alias("amount"),
        )
        .filter(col("id").isNotNull())
        .groupBy("dimension", "id", "label")
        .agg(
            count("*").alias("row_count"),
            *date_span("invoice_date"),
            F.sum("amount").alias("revenue"),
        )
    )
    drifted_ids = (
        label_stats.groupBy("dimension", "id").count().filter(col("count") > 1)
    )
    return join_lookup(label_stats, drifted_ids, ["dimension", "id"], "left_semi")


def normalize_label(label: Column) -> Column:
    """Lowercase ASCII letters, replace "&" with "and", then collapse and trim spaces."""
    return trim(collapse_spaces(replace(lower_ascii(label), lit("&"), lit("and"))))


def map_label_variants(fact: DataFrame) -> DataFrame:
    """Map each label to its most frequent spelling. Ties go to the first in code point order."""
    layers = {name: {"label": col(name)} for name in LABEL_DIMENSIONS}
    label_counts = materialize(
        fact.select(stack_layers("dimension", layers))
        .filter(col("label").isNotNull())
        .groupBy("dimension", "label")
        .agg(count("*").alias("row_count"))
        .withColumn("spelling", normalize_label(col("label")))
    )
    most_frequent = F.min(struct(-col("row_count"), "label"))["label"]
    canonical = label_counts.groupBy("dimension", "spelling").agg(
        most_frequent.alias("recode_to")
    )
    return join_lookup(label_counts, canonical, ["dimension", "spelling"]).select(
        "dimension", "label", "recode_to", "row_count"
    )


def find_stale_labels(
    sheet_rows: DataFrame, transactions: DataFrame, run_date: dt.date
) -> DataFrame:
    """Count sales whose loaded label differs from the label in effect on the sale date.

    Sales are counted and both labels are recoded with the same rules as the load. ``mode`` shows
    which load processes them. The initial load covers dates before ``run_date`` and applies no
    label changes, while a daily load applies only the changes from its own date.
    """
    keys = ["dimension", "id"]
    change_date = col("change_date")
    # Changes and usage are aggregated to one row per ID and day, which bounds each window's size.
    window = Window.partitionBy(keys).orderBy(change_date.asc_nulls_first())
    initial_label = first(when(change_date.isNull(), col("label"))).over(window)
    return (
        recode_categories(get_daily_labels(sheet_rows))
        .unionByName(
            count_daily_id_usage(clean_sales(transactions)), allowMissingColumns=True
        )
        .groupBy(*keys, change_date)
        .agg(F.max("label").alias("label"), F.sum("transactions").alias("transactions"))
        .withColumn(
            "mode", when(change_date < run_date, INITIAL_MODE).otherwise(DAILY_MODE)
        )
        .withColumn("own_change", when(change_date >= run_date, col("label")))
        .withColumn("loaded_label", coalesce("own_change", initial_label))
        .withColumn("valid_label", last("label", ignorenulls=True).over(window))
        .filter("transactions > 0 AND loaded_label IS DISTINCT FROM valid_label")
        .groupBy("mode", *keys, "loaded_label", "valid_label")
        .agg(F.sum("transactions").alias("transactions"), *date_span("change_date"))
    )


def audit_stale_labels(
    spark: SparkSession, data_dir: str, run_date: dt.date = FIRST_RUN_DATE
) -> DataFrame:
    """Count rows that load with a stale label because daily changes are not carried forward."""
    transactions = read_table(spark, data_dir, "customer_transaction")
    return find_stale_labels(read_sheet_rows(spark, data_dir), transactions, run_date)


def audit_label_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IDs that have multiple labels in the fact table."""
    return detect_label_drift(read_table(spark, data_dir, "stored_fact"))


def recode_label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a canonical spelling for labels that differ only in case, spacing or "&" vs "and"."""
    return map_label_variants(read_table(spark, data_dir, "stored_fact"))
