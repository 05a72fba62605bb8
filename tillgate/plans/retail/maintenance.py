"""Maintenance jobs that rewrite the fact table. Each publishes a full new version atomically."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, count_if, expr, isnull

from tillgate.operators.joins import join_lookup, materialize_lookup
from tillgate.operators.new_rows import replace_by_key
from tillgate.plans.master.changes import get_current_labels, read_sheet_rows
from tillgate.plans.retail.landed import LandedLookups
from tillgate.plans.retail.loads import RetailSources, stage_all_dates
from tillgate.plans.retail.lookups import Lookups, recode_categories
from tillgate.plans.retail.transform import to_fact_rows
from tillgate.plans.retail.warehouse import Warehouse
from tillgate.schemas import FACT_SCHEMA, SHEET_DIMENSIONS
from tillgate.session import run_concurrently, temporary_tables


def refresh_labels(fact: DataFrame, sheet_rows: DataFrame) -> DataFrame:
    """Update sheet dimension labels to their current values, falling back to the stored label."""
    labels = recode_categories(get_current_labels(sheet_rows))
    df = fact
    for dimension in SHEET_DIMENSIONS:
        key = f"{dimension}_id"
        lookup = labels.filter(col("dimension") == dimension).select(
            col("id").alias(key), "label"
        )
        joined = join_lookup(df, lookup, [key], skewed_like=fact)
        df = joined.withColumn(dimension, coalesce("label", dimension)).drop("label")
    return df.select(*FACT_SCHEMA.fieldNames())


def fill_missing_labels(fact: DataFrame, lookups: Lookups) -> DataFrame:
    """Fill null names and genders where the id maps to exactly one distinct non-null label."""
    df = fact
    for dimension, label_col in (("user", "full_name"), ("gender", "gender")):
        key = f"{dimension}_id"
        candidates = lookups.of(dimension).dropna().groupBy(col("id").alias(key))
        lookup = candidates.agg(
            expr("if(min(label) = max(label), min(label), NULL) AS label")
        )
        joined = join_lookup(df, materialize_lookup(lookup), [key], skewed_like=fact)
        df = joined.withColumn(label_col, coalesce(label_col, "label")).drop("label")
    return df.select(*FACT_SCHEMA.fieldNames())


def count_missing_labels(fact: DataFrame) -> DataFrame:
    """Return a single row with the total row count and the null name and null gender counts."""
    return fact.agg(
        count("*").alias("fact_rows"),
        count_if(isnull("full_name")).alias("without_name"),
        count_if(isnull("gender")).alias("without_gender"),
    )


def deduplicate_null_invoice_rows(fact: DataFrame) -> DataFrame:
    """Deduplicate rows with a null invoice number, leaving all other rows unchanged."""
    is_null_key = col("invoice_no").isNull()
    return fact.filter(~is_null_key).unionByName(fact.filter(is_null_key).distinct())


def fact_merge_corrections(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert by invoice number so re-sent invoices replace stored rows. Returns the fact table.

    Staged rows with a null invoice number cannot be matched and are quarantined.
    """
    warehouse = Warehouse.from_stored_fact(spark, data_dir, output)
    staged = to_fact_rows(stage_all_dates(warehouse, data_dir).rows)
    is_null_key = col("invoice_no").isNull()
    warehouse.quarantine("no_invoice_number", "corrections", staged.filter(is_null_key))
    fact = warehouse.fact()
    merged = fact.replace(
        replace_by_key(fact.read(), staged.filter(~is_null_key), "invoice_no")
    )
    warehouse.mart().rebuild()
    return merged


def fact_relabel(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Refresh the fact table's denormalised labels from the latest master data."""
    fact = Warehouse.from_stored_fact(spark, data_dir, output).fact()
    return fact.replace(refresh_labels(fact.read(), read_sheet_rows(spark, data_dir)))


def fact_restore_labels(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill the names and genders that earlier loads wrote to the fact table as null."""
    warehouse = Warehouse.from_stored_fact(spark, data_dir, output)
    sources = RetailSources.from_tables(spark, data_dir)
    fact = warehouse.fact()
    existing = fact.read()
    with temporary_tables(spark):
        lookups = LandedLookups(sources.files, sources.responses).initial()
        restored = fact.replace(fill_missing_labels(existing, lookups))
    before, after, _ = run_concurrently(
        spark,
        count_missing_labels(existing).first,
        count_missing_labels(restored).first,
        warehouse.mart().rebuild,
    )
    warehouse.folder.report(
        "restored_labels",
        filled_names=before.without_name - after.without_name,
        filled_genders=before.without_gender - after.without_gender,
        without_name=after.without_name,
        without_gender=after.without_gender,
    )
    return restored


def fact_compact_reloads(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Remove the duplicates that reruns create for rows with a null invoice number.

    The rewrite also compacts the small files from many appends into evenly sized ones.
    """
    warehouse = Warehouse.from_stored_fact(spark, data_dir, output)
    fact = warehouse.fact()
    before = fact.read()
    # Rebalancing co-locates rows by date, but splits any date that is too large for one file.
    after = fact.replace(
        deduplicate_null_invoice_rows(before).hint("rebalance", "invoice_date")
    )
    warehouse.folder.report("removed_rows", removed_rows=before.count() - after.count())
    return after
