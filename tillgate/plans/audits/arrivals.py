"""Completeness and timeliness audits for source data."""

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    explode,
    format_string,
    greatest,
    lag,
    length,
    lit,
    sequence,
    sort_array,
    weekday,
    when,
)

from tillgate.functions.times import date_span
from tillgate.plans import FIRST_RUN_DATE
from tillgate.plans.master.files import (
    DAILY_WORKBOOK,
    INITIAL_GENDERS,
    INITIAL_WORKBOOK,
)
from tillgate.sinks.output import OutputFolder
from tillgate.sources.tables import read_table


def days_late() -> Column:
    """Return the calendar days from invoice date to arrival, or null if a date is missing."""
    return datediff(col("received_at").cast("date"), "invoice_date")


def missing_sources(files: DataFrame, transactions: DataFrame) -> DataFrame:
    """Find required master files that are missing or empty, with the number of rows each blocks."""
    daily_counts = transactions.groupBy(col("invoice_date").alias("run_date")).agg(
        count("*").alias("blocked_rows")
    )
    daily_files = daily_counts.dropna(subset="run_date").withColumn(
        "path", format_string(DAILY_WORKBOOK, col("run_date").cast("string"))
    )
    initial_files = transactions.agg(count("*").alias("blocked_rows")).withColumn(
        "path", explode(lit([INITIAL_WORKBOOK, INITIAL_GENDERS]))
    )
    size = col("size")
    problem = when(size.isNull(), "missing").when(size == 0, "empty")
    return (
        daily_files.unionByName(initial_files, allowMissingColumns=True)
        .join(files.select("path", length("content").alias("size")), "path", "left")
        .select("path", problem.alias("problem"), "run_date", "blocked_rows")
        .dropna(subset="problem")
    )


def late_transactions(transactions: DataFrame, initial_load_date: dt.date) -> DataFrame:
    """Count late-arriving rows and rows missed by every load, per invoice date.

    The initial load reads rows received before its run date, and a daily load reads only its own
    date. Late rows received after the initial load are therefore missed, as are all rows with a
    null invoice date.
    """
    is_late = days_late() > 0
    is_after_initial_load = col("received_at").cast("date") >= initial_load_date
    is_missed = col("invoice_date").isNull() | (is_late & is_after_initial_load)
    return transactions.groupBy("invoice_date").agg(
        count("*").alias("row_count"),
        count_if(is_late).alias("late_rows"),
        count_if(is_missed).alias("missed_rows"),
        greatest(F.max(days_late()), lit(0)).alias("max_days_late"),
    )


def daily_volume(transactions: DataFrame, factor: float = 2) -> DataFrame:
    """Compare each day's row count with the median for that weekday over the prior four weeks."""
    counts = transactions.groupBy(
        col("received_at").cast("date").alias("received_on")
    ).count()
    calendar = counts.agg(*date_span("received_on")).select(
        explode(sequence("first_date", "last_date")).alias("received_on")
    )
    # Window partitions hold one row per day, regardless of transaction volume.
    weekday_window = Window.partitionBy(weekday("received_on")).orderBy("received_on")
    row_count = col("row_count")
    baseline = col("usual_rows")
    history = col("earlier")
    lags = sort_array(
        array(*(lag(row_count, n).over(weekday_window) for n in (1, 2, 3, 4)))
    )
    status = (
        when(baseline.isNull(), "unknown")
        .when(row_count < baseline / factor, "low")
        .when(row_count > baseline * factor, "high")
        .otherwise("usual")
    )
    return (
        calendar.join(counts, "received_on", "left")
        .withColumn("row_count", coalesce("count", lit(0)))
        .withColumn("earlier", lags)
        .withColumn(
            "usual_rows", when(history[0].isNotNull(), (history[1] + history[2]) / 2)
        )
        .select("received_on", row_count, baseline, status.alias("status"))
    )


def audit_missing_sources(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write an error report listing the required master files that are missing or empty."""
    files = read_table(spark, data_dir, "master_files")
    report = missing_sources(files, read_table(spark, data_dir, "customer_transaction"))
    return OutputFolder(spark, output).replace("reports/missing_sources", report)


def audit_late_transactions(
    spark: SparkSession, data_dir: str, run_date: dt.date = FIRST_RUN_DATE
) -> DataFrame:
    """Count the rows that arrived too late for both the initial load and their daily load."""
    return late_transactions(
        read_table(spark, data_dir, "customer_transaction"), run_date
    )


def audit_daily_volume(
    spark: SparkSession, data_dir: str, factor: float = 2
) -> DataFrame:
    """Flag days with an abnormally low or high volume of received rows."""
    return daily_volume(read_table(spark, data_dir, "customer_transaction"), factor)
