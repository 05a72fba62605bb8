"""Backfill a range of daily loads in a single pass.

The result is equivalent to running one load per day in date order, but the source and fact tables
are read once for the whole range instead of once per day.
"""

import calendar
import datetime as dt
from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from tillgate.operators.joins import single_partition_if_small
from tillgate.operators.new_rows import first_turn_rows
from tillgate.plans import FIRST_RUN_DATE
from tillgate.plans.master.changes import get_daily_changes, read_sheet_rows
from tillgate.plans.master.files import WorkbookError
from tillgate.plans.retail.landed import LandedLookups
from tillgate.plans.retail.loads import (
    RetailSources,
    refresh_mart_and_get_totals,
    load_day,
)
from tillgate.plans.retail.lookups import Lookups
from tillgate.plans.retail.run_log import DAILY_MODE, RunReport
from tillgate.plans.retail.warehouse import LoadTarget, Warehouse
from tillgate.schemas import FACT_SCHEMA
from tillgate.session import run_concurrently
from tillgate.sources.tables import create_literal_df, read_table


class BackfillResult(NamedTuple):
    """The rows appended by a backfill and its persisted run reports, one per day."""

    appended: DataFrame
    reports: DataFrame


def date_range(start: dt.date, end: dt.date | None = None) -> list[dt.date]:
    """Return the dates from ``start`` to ``end`` inclusive. ``end`` defaults to month end."""
    end = end or start.replace(day=calendar.monthrange(start.year, start.month)[1])
    if end < start:
        raise ValueError(f"the range ends on {end}, before it starts on {start}")
    return [
        start + dt.timedelta(days=offset) for offset in range((end - start).days + 1)
    ]


def backfill(
    transactions: DataFrame,
    lookups: Lookups,
    sheet_rows: DataFrame,
    warehouse: LoadTarget,
    days: Sequence[dt.date],
    errors: Mapping[dt.date, WorkbookError] | None = None,
    **report_fields: object,
) -> BackfillResult:
    """Load ``days``, applying each day's own changes from ``sheet_rows`` to ``lookups``.

    Days in ``errors`` are skipped and reported as failed; later days still load. ``report_fields``,
    such as lookup quality metrics, are added to every day's report.
    """
    run_time, days, errors = dt.datetime.now(), sorted(days), errors or {}
    run_name = f"{DAILY_MODE}-{days[0]}-to-{days[-1]}"
    staged = appended = create_literal_df(warehouse.spark, [], FACT_SCHEMA)

    if valid_days := [day for day in days if day not in errors]:
        accepted, rejected = get_daily_changes(
            single_partition_if_small(sheet_rows), valid_days
        )
        batch = transactions.filter(col("invoice_date").isin(valid_days))
        staged, _ = run_concurrently(
            warehouse.spark,
            lambda: warehouse.stage(
                batch, lookups.updated_per_day(accepted), run_name
            ).rows,
            lambda: warehouse.quarantine("rejected_changes", run_name, rejected),
        )
        earliest_rows = first_turn_rows(staged, "invoice_no", "invoice_date")
        appended = warehouse.append_unseen(earliest_rows).rows
        report_fields["load_no"] = warehouse.last_load_no()
    staged_counts, appended_counts, (final_row_count, _) = run_concurrently(
        warehouse.spark,
        lambda: _count_rows_per_day(staged),
        lambda: _count_rows_per_day(appended),
        lambda: refresh_mart_and_get_totals(warehouse),
    )

    fact_row_count = final_row_count - sum(appended_counts.values())
    reports = []
    for day in days:
        new_row_count = appended_counts.get(day, 0)
        fact_row_count += new_row_count
        counts = (staged_counts.get(day, 0), new_row_count, fact_row_count)
        report = RunReport(run_time, day, DAILY_MODE, *counts, **report_fields)
        reports.append(report.failed(errors[day]) if day in errors else report)
    return BackfillResult(appended, warehouse.run_log().record(reports))


def backfill_from_landing(
    sources: RetailSources, warehouse: LoadTarget, days: Sequence[dt.date]
) -> BackfillResult:
    """Run ``backfill`` with lookups built from landed files.

    Days with unusable workbooks are reported as errors. Other missing lookup data is a warning.
    """
    landed = LandedLookups(sources.files, sources.responses, days)
    errors = {day: error for day in days if (error := landed.masters.fault(day))}
    lookups = landed.initial()
    sheet_rows = landed.masters.sheet_rows()
    return backfill(
        sources.transactions,
        lookups,
        sheet_rows,
        warehouse,
        days,
        errors,
        **landed.findings(),
    )


def retail_backfill_days(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_date: dt.date = FIRST_RUN_DATE,
    last_date: dt.date | None = None,
) -> DataFrame:
    """Backfill missed days, through month end by default, and return the appended rows."""
    return backfill(
        read_table(spark, data_dir, "customer_transaction"),
        Lookups.from_tables(spark, data_dir),
        read_sheet_rows(spark, data_dir),
        Warehouse.from_stored_fact(spark, data_dir, output),
        date_range(run_date, last_date),
    ).appended


def retail_daily_run_reports(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_date: dt.date = FIRST_RUN_DATE,
    last_date: dt.date | None = None,
) -> DataFrame:
    """Load a date range from landed files and report each day's row count or error.

    Every day that loaded is returned as 'success'. Warnings appear in its message and the run log.
    """
    warehouse = Warehouse.from_stored_fact(spark, data_dir, output)
    sources = RetailSources.from_tables(spark, data_dir)
    status = (
        when(col("status") == "error", "error").otherwise("success").alias("status")
    )
    return backfill_from_landing(
        sources, warehouse, date_range(run_date, last_date)
    ).reports.select(
        "run_date", status, "failed_path", "row_processed", "fact_rows", "message"
    )


def retail_undo_load(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_date: dt.date = FIRST_RUN_DATE,
    bad_load: int = 1,
) -> DataFrame:
    """Load a day twice, load the next day, roll back ``bad_load`` and reload the first day.

    Returns the rows from these loads that remain in the fact table, each with its ``load_no``.
    """
    warehouse = Warehouse.from_stored_fact(spark, data_dir, output)
    base_load_no = warehouse.last_load_no() or 0
    for day in (run_date, run_date, run_date + dt.timedelta(days=1)):
        load_day(warehouse, data_dir, day)
    warehouse.undo(base_load_no + bad_load)
    last_load_no = load_day(warehouse, data_dir, run_date).load_no
    load_dfs = (
        warehouse.rows_of(load_no).select(lit(load_no).alias("load_no"), "*")
        for load_no in range(base_load_no + 1, last_load_no + 1)
    )
    return reduce(DataFrame.union, load_dfs)


def _count_rows_per_day(df: DataFrame) -> dict[dt.date, int]:
    """Count rows by invoice date. Collects at most one row per requested day to the driver."""
    return dict(
        single_partition_if_small(df.select("invoice_date"))
        .groupBy("invoice_date")
        .count()
        .collect()
    )
