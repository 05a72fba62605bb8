"""Audits of the rows that a load inserts or skips by using the invoice number as its key."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_distinct, lit, struct

from tillgate.functions.prices import revenue
from tillgate.functions.times import date_span
from tillgate.operators.joins import join_lookup, materialize_lookup
from tillgate.operators.new_rows import stored_keys
from tillgate.plans.retail.transform import clean_sales
from tillgate.sources.tables import read_table

# Columns that should be constant within an invoice, mapped to their distinct count aliases.
_INVOICE_COUNT_ALIASES = {
    "invoice_date": "date_count",
    "user_id": "user_count",
    "shopping_mall_id": "mall_count",
}


def find_new_invoices(transactions: DataFrame, fact: DataFrame) -> DataFrame:
    """Find invoice numbers missing from the fact table.

    Rows with a null invoice number form a single group that always counts as new.
    """
    existing = fact.dropna(subset="invoice_no").select(
        "invoice_no", lit(True).alias("stored")
    )
    return (
        transactions.select("invoice_no", "received_at", lit(False).alias("stored"))
        .unionByName(existing, allowMissingColumns=True)
        .groupBy("invoice_no")
        .agg(
            count("*").alias("new_rows"),
            F.min("received_at").alias("first_received_at"),
            bool_or("stored").alias("stored"),
        )
        .filter(~col("stored"))
        .drop("stored")
    )


def find_invoice_conflicts(transactions: DataFrame) -> DataFrame:
    """Find invoice numbers with multiple dates, users or malls, counting null as a value.

    Distinct counts on three columns triple the shuffle size, so a cheaper aggregation first finds
    the few conflicting invoices and only their rows are counted.
    """
    has_conflict = lit(False)
    for column in _INVOICE_COUNT_ALIASES:
        is_partly_null = count(column).between(1, count("*") - 1)
        has_conflict |= is_partly_null | (F.min(column) < F.max(column))
    conflicting_keys = (
        transactions.filter(col("invoice_no").isNotNull())
        .groupBy("invoice_no")
        .agg(has_conflict.alias("varies"))
        .filter("varies")
        .drop("varies")
    )
    counts = (
        count_distinct(struct(column)).alias(name)
        for column, name in _INVOICE_COUNT_ALIASES.items()
    )
    # received_at distinguishes the lines of a very large invoice so salting can distribute them.
    invoice_lines = transactions.select(
        "invoice_no", *_INVOICE_COUNT_ALIASES, "received_at"
    )
    return (
        join_lookup(
            invoice_lines,
            materialize_lookup(conflicting_keys),
            ["invoice_no"],
            "left_semi",
        )
        .groupBy("invoice_no")
        .agg(count("*").alias("row_count"), *counts, *date_span("invoice_date"))
    )


def reconcile_skipped_invoices(transactions: DataFrame, fact: DataFrame) -> DataFrame:
    """Compare source and fact metrics for invoices skipped because their number already exists."""

    def aggregate_by_invoice(df: DataFrame, prefix: str) -> DataFrame:
        return df.groupBy("invoice_no").agg(
            count("*").alias(f"{prefix}_rows"),
            revenue().alias(f"{prefix}_revenue"),
            F.max("invoice_date").alias(f"{prefix}_date"),
        )

    existing_keys = stored_keys(fact, transactions, "invoice_no")
    skipped = clean_sales(
        join_lookup(transactions, existing_keys, ["invoice_no"], "left_semi")
    )
    metrics = (
        f"{prefix}_{x}"
        for x in ("rows", "revenue", "date")
        for prefix in ("source", "fact")
    )
    return (
        aggregate_by_invoice(skipped, "source")
        .join(aggregate_by_invoice(fact, "fact"), "invoice_no")
        .select("invoice_no", *metrics)
    )


def find_new_invoice_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the load's key check and list the new source invoices with their row counts."""
    transactions = read_table(spark, data_dir, "customer_transaction")
    return find_new_invoices(transactions, read_table(spark, data_dir, "stored_fact"))


def audit_invoice_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invoice numbers reused across sales, which cause a load keyed on them to drop rows."""
    return find_invoice_conflicts(read_table(spark, data_dir, "customer_transaction"))


def audit_skipped_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the source and fact tables for invoices skipped as already loaded."""
    transactions = read_table(spark, data_dir, "customer_transaction")
    return reconcile_skipped_invoices(
        transactions, read_table(spark, data_dir, "stored_fact")
    )
