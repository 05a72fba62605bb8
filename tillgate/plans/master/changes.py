"""Daily changes to the category, payment method and mall lookups.

The three lookups are unioned into one table of *sheet rows*: ``dimension``, ``id``, ``label`` and
``change_date``. Rows with a null date form the initial snapshot; the rest are daily changes.
"""

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    count,
    lag,
    lead,
    lit,
    max_by,
    row_number,
    struct,
    when,
)

from tillgate.operators.joins import join_null_safe
from tillgate.operators.reshape import stack_layers
from tillgate.operators.upsert import ValidatedChanges, validate_changes, upsert
from tillgate.plans import FIRST_RUN_DATE
from tillgate.schemas import DATE, LONG, SHEET_DIMENSIONS, STRING, columns
from tillgate.sinks.atomic import AtomicTable, LoadId
from tillgate.sinks.output import OutputFolder
from tillgate.sources.tables import read_table

SHEET_ROW_SCHEMA = columns(dimension=STRING, id=LONG, label=STRING, change_date=DATE)
STORED_LOOKUP_SCHEMA = columns(dimension=STRING, id=LONG, label=STRING, changed_on=DATE)

_LOOKUP_KEY = ("dimension", "id")
_DAILY_LOOKUP_KEY = ("dimension", "change_date", "id")


def read_sheet_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the three master sheet tables and union them as sheet rows."""
    tables = (
        read_table(spark, data_dir, f"master_{name}").select(
            lit(name).alias("dimension"), "id", col(name).alias("label"), "change_date"
        )
        for name in SHEET_DIMENSIONS
    )
    return reduce(DataFrame.unionByName, tables)


def get_initial_rows(sheet_rows: DataFrame) -> DataFrame:
    """Return ``dimension``, ``id`` and ``label`` from the initial snapshot."""
    return sheet_rows.filter(col("change_date").isNull()).drop("change_date")


def get_daily_changes(
    sheet_rows: DataFrame, days: list[dt.date] | None = None
) -> ValidatedChanges:
    """Validate the changes for ``days`` (default: all), rejecting ids duplicated within a day."""
    change_date = col("change_date")
    date_filter = change_date.isNotNull() if days is None else change_date.isin(days)
    return validate_changes(sheet_rows.filter(date_filter), _DAILY_LOOKUP_KEY)


def apply_daily_changes(
    initial_rows: DataFrame, accepted_changes: DataFrame
) -> DataFrame:
    """Upsert one day's accepted changes into the initial snapshot."""
    return upsert(initial_rows, accepted_changes.drop("change_date"), _LOOKUP_KEY).drop(
        "action"
    )


def open_stored_lookups(folder: OutputFolder, initial_rows: DataFrame) -> AtomicTable:
    """Open the cumulative lookup table, seeding it with ``initial_rows`` if it is new."""
    table = folder.atomic("lookups", STORED_LOOKUP_SCHEMA)
    table.replace(
        initial_rows.withColumn("changed_on", lit(None).cast("date")), LoadId("initial")
    )
    return table


def merge_daily_changes(
    stored_lookups: DataFrame, accepted_changes: DataFrame
) -> DataFrame:
    """Merge changes from any number of days into the stored lookups, as if applied in date order.

    Nulls never overwrite a value, so a single upsert of each id's latest non-null label is enough.
    """
    label_date = when(col("label").isNotNull(), col("change_date"))
    net_changes = accepted_changes.groupBy(*_LOOKUP_KEY).agg(
        max_by("label", label_date).alias("label"),
        F.max(label_date).alias("changed_on"),
    )
    return upsert(stored_lookups, net_changes, _LOOKUP_KEY).drop("action")


def build_label_history(sheet_rows: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: one row per label version, ``valid_from`` to ``valid_to``."""
    # An id has at most one label per day here, so the number of days bounds each window partition.
    history_window = Window.partitionBy(*_LOOKUP_KEY).orderBy(
        asc_nulls_first("change_date")
    )
    return (
        get_daily_labels(sheet_rows)
        .withColumn("previous", lag("label").over(history_window))
        .filter(~col("label").eqNullSafe(col("previous")))
        .select(
            *_LOOKUP_KEY,
            row_number().over(history_window).alias("version"),
            "label",
            col("change_date").alias("valid_from"),
            lead("change_date").over(history_window).alias("valid_to"),
        )
    )


def get_current_labels(sheet_rows: DataFrame) -> DataFrame:
    """Return the single latest non-null ``label`` per ``dimension`` and non-null ``id``."""
    latest_label = F.max(struct("change_date", "label"))["label"]
    return (
        get_daily_labels(sheet_rows)
        .groupBy(*_LOOKUP_KEY)
        .agg(latest_label.alias("label"))
    )


def compute_change_impact(sheet_rows: DataFrame, transactions: DataFrame) -> DataFrame:
    """Classify each change against the initial snapshot and count its same-day transactions."""
    label = col("label")
    changes = (
        sheet_rows.filter(col("change_date").isNotNull())
        .groupBy(*_DAILY_LOOKUP_KEY)
        .agg((count("*") > 1).alias("repeated"), F.max(label).alias("label"))
    )
    has_single_label = (count(label) == count("*")) & (F.min(label) == F.max(label))
    existing = (
        get_initial_rows(sheet_rows)
        .groupBy(*_LOOKUP_KEY)
        .agg(
            lit(True).alias("known"),
            when(has_single_label, F.min(label)).alias("only_label"),
        )
    )
    id_usage = count_daily_id_usage(transactions)
    action = (
        when(col("repeated"), "rejected")
        .when(col("known").isNull(), "insert")
        .when(label.isNotNull() & ~label.eqNullSafe(col("only_label")), "update")
        .otherwise("none")
    )
    return join_null_safe(
        join_null_safe(changes, existing, _LOOKUP_KEY), id_usage, _DAILY_LOOKUP_KEY
    ).select(
        *_DAILY_LOOKUP_KEY,
        action.alias("action"),
        when(~col("repeated"), label).alias("new_label"),
        coalesce("transactions", lit(0)).alias("transactions"),
    )


def upsert_master_dimensions(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_date: dt.date = FIRST_RUN_DATE,
) -> DataFrame:
    """Apply one day's changes to the three sheet lookups, and report the rejected changes."""
    sheet_rows = read_sheet_rows(spark, data_dir)
    changes = get_daily_changes(sheet_rows, [run_date])
    OutputFolder(spark, output).replace("reports/rejected_changes", changes.rejected)
    return apply_daily_changes(get_initial_rows(sheet_rows), changes.accepted)


def master_cumulative_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge all daily changes into the stored lookups, so they carry forward to later days."""
    folder = OutputFolder(spark, output)
    sheet_rows = read_sheet_rows(spark, data_dir)
    changes = get_daily_changes(sheet_rows)
    folder.replace("reports/rejected_changes", changes.rejected)
    lookup_table = open_stored_lookups(folder, get_initial_rows(sheet_rows))
    return lookup_table.replace(
        merge_daily_changes(lookup_table.read(), changes.accepted)
    )


def master_label_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rebuild the label history table, with the validity period of each version."""
    history = build_label_history(read_sheet_rows(spark, data_dir))
    return OutputFolder(spark, output).replace("label_history", history)


def master_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what each daily change would do and how many of that day's transactions it affects."""
    transactions = read_table(spark, data_dir, "customer_transaction")
    return compute_change_impact(read_sheet_rows(spark, data_dir), transactions)


def count_daily_id_usage(transactions: DataFrame) -> DataFrame:
    """Count the ``transactions`` that reference each sheet lookup id per day."""
    ids = stack_layers(
        "dimension", {name: {"id": col(f"{name}_id")} for name in SHEET_DIMENSIONS}
    )
    return (
        transactions.dropna(subset="invoice_date")
        .select(col("invoice_date").alias("change_date"), ids)
        .groupBy(*_DAILY_LOOKUP_KEY)
        .agg(count("*").alias("transactions"))
    )


def get_daily_labels(sheet_rows: DataFrame) -> DataFrame:
    """Return one label per id and change date. Duplicate initial rows resolve to the minimum."""
    return (
        sheet_rows.groupBy(*_DAILY_LOOKUP_KEY)
        .agg(count("*").alias("copies"), F.min("label").alias("label"))
        .filter(col("change_date").isNull() | (col("copies") == 1))
        .dropna(subset=["id", "label"])
        .drop("copies")
    )
