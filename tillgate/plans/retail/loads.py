"""The initial load, the daily load and the scheduled entry point that chooses between them."""

import datetime as dt
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from tillgate.operators.joins import single_partition_if_small
from tillgate.plans import FIRST_RUN_DATE
from tillgate.plans.master.changes import get_daily_changes, read_sheet_rows
from tillgate.plans.retail.landed import LandedLookups, LookupGapError
from tillgate.plans.retail.lookups import Lookups
from tillgate.plans.retail.run_log import DAILY_MODE, INITIAL_MODE, RunReport
from tillgate.plans.retail.warehouse import LoadTarget, Warehouse, WriteResult
from tillgate.session import run_concurrently, temporary_tables
from tillgate.sources.tables import read_table


@dataclass(frozen=True)
class RetailSources:
    """The inputs of a load. Each may come from a table, a database, a folder or a download.

    Attributes:
        transactions: the source table, covering all dates.
        files: ``path`` and ``content`` of the landed master files.
        responses: ``response_id``, ``url`` and ``body`` of the user service responses.
    """

    transactions: DataFrame
    files: DataFrame
    responses: DataFrame

    @classmethod
    def from_tables(cls, spark: SparkSession, data_dir: str) -> "RetailSources":
        table_names = ("customer_transaction", "master_files", "user_responses")
        return cls(*(read_table(spark, data_dir, name) for name in table_names))


def filter_transactions_for_run(
    transactions: DataFrame, mode: str, run_date: dt.date
) -> DataFrame:
    """Return the transactions before ``run_date`` (initial load) or on it (daily load)."""
    date = col("invoice_date")
    return transactions.filter(
        {INITIAL_MODE: date < run_date, DAILY_MODE: date == run_date}[mode]
    )


@contextmanager
def failure_recorded(warehouse: LoadTarget, run: RunReport) -> Iterator[None]:
    """Record an error report for ``run`` if the block raises, then re-raise the exception."""
    try:
        yield
    except Exception as error:
        warehouse.run_log().record([run.failed(error)])
        raise


def with_day_applied(
    lookups: Lookups, sheet_rows: DataFrame, warehouse: LoadTarget, run: RunReport
) -> Lookups:
    """Upsert the run date's changes from ``sheet_rows``, and quarantine the rejected ones."""
    accepted, rejected = get_daily_changes(
        single_partition_if_small(sheet_rows), [run.run_date]
    )
    updated, _ = run_concurrently(
        warehouse.spark,
        lambda: lookups.updated(accepted),
        lambda: warehouse.quarantine("rejected_changes", run.name, rejected),
    )
    return updated


def refresh_mart_and_get_totals(warehouse: LoadTarget) -> tuple[int, float | None]:
    """Refresh the mart and return the fact table's row count and total revenue."""
    totals = single_partition_if_small(warehouse.replace_mart())
    row_count, total_revenue = (
        totals.groupBy().sum("fact_rows", "total_transactions").first()
    )
    return row_count or 0, total_revenue


def init_run_report(
    warehouse: LoadTarget,
    run_date: dt.date,
    run_time: dt.datetime | None = None,
    mode: str | None = None,
) -> RunReport:
    """Create an empty run report. ``mode`` defaults to 'initial' until an initial load succeeds."""
    mode = mode or warehouse.run_log().next_mode()
    return RunReport(run_time or dt.datetime.now(), run_date, mode)


def run_load(
    transactions: DataFrame,
    get_lookups: Callable[[RunReport], Lookups],
    warehouse: LoadTarget,
    run: RunReport,
) -> RunReport:
    """Stage the run's transactions, append new invoices, refresh the mart and record a report.

    Success is recorded last, so a run that fails at any step is safe to retry. Failures are
    recorded and then re-raised.

    Args:
        get_lookups: returns the lookups for the current ``run``.
    """
    batch = filter_transactions_for_run(transactions, run.mode, run.run_date)
    with failure_recorded(warehouse, run), temporary_tables(warehouse.spark):
        staged = warehouse.stage(batch, get_lookups(run), run.name)
        appended = warehouse.append_unseen(staged.rows)
        fact_row_count, total_revenue = refresh_mart_and_get_totals(warehouse)
    report = replace(
        run,
        staged_rows=staged.count,
        row_processed=appended.count,
        fact_rows=fact_row_count,
        mart_total=total_revenue,
        load_no=warehouse.last_load_no(),
    )
    warehouse.run_log().record([report])
    return report


def load_from_landing(
    sources: RetailSources,
    warehouse: LoadTarget,
    run_date: dt.date,
    run_time: dt.datetime | None = None,
    mode: str | None = None,
    *,
    go_on: bool = False,
) -> RunReport:
    """Call ``run_load`` with lookups built from landed files. This is the scheduler entry point.

    A daily load applies the day's workbook to the initial one, never to an earlier day's result.
    Unusable files and responses are listed in ``reports/unusable_inputs``. A run that raises one
    of the errors below leaves the staging table, fact table, mart and load mode unchanged.

    Args:
        go_on: continue despite missing lookup data, with null labels and the status 'warning'.

    Raises:
        WorkbookError: if a required workbook is missing, unreadable or lacks a sheet.
        LookupGapError: if the gender or user lookup is empty, a page of users is missing, or a
            sheet lacks a header column.
    """
    run = init_run_report(warehouse, run_date, run_time, mode)
    days = [run_date] if run.mode == DAILY_MODE else []

    def get_lookups(run: RunReport) -> Lookups:
        if error := landed.masters.fault(*days):
            raise error
        if run.gaps and not go_on:
            raise LookupGapError(run.gaps)
        if days:
            return with_day_applied(
                landed.initial(), landed.masters.sheet_rows(), warehouse, run
            )
        return landed.initial()

    with temporary_tables(warehouse.spark):
        with failure_recorded(warehouse, run):
            landed = LandedLookups(sources.files, sources.responses, days)
        checked_run = replace(run, **landed.findings())
        report_path = (
            f"reports/unusable_inputs/run_no={warehouse.run_log().next_run_no()}"
        )
        report, _ = run_concurrently(
            warehouse.spark,
            lambda: run_load(sources.transactions, get_lookups, warehouse, checked_run),
            lambda: warehouse.folder.replace(report_path, landed.unusable_inputs()),
        )
    return report


def retail_initial_load(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_date: dt.date = FIRST_RUN_DATE,
) -> DataFrame:
    """Load all transactions before the run date using landed lookups. Returns the fact table."""
    warehouse = Warehouse(spark, output)
    sources = RetailSources.from_tables(spark, data_dir)
    load_from_landing(sources, warehouse, run_date, mode=INITIAL_MODE, go_on=True)
    return warehouse.fact().read()


def retail_daily_load(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_date: dt.date = FIRST_RUN_DATE,
) -> DataFrame:
    """Incrementally load one day with its master data changes. Returns the fact table."""
    warehouse = Warehouse.from_stored_fact(spark, data_dir, output)
    sources = RetailSources.from_tables(spark, data_dir)
    load_from_landing(sources, warehouse, run_date, mode=DAILY_MODE, go_on=True)
    return warehouse.fact().read()


def retail_auto_load(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_date: dt.date = FIRST_RUN_DATE,
    runs: int = 3,
) -> DataFrame:
    """Simulate several scheduled runs of the load and return all run reports.

    On a new warehouse, the first run loads the history and the second loads the run date. A third
    shows the effect of a rerun: only rows with a null invoice number are appended again.
    """
    for _ in range(runs):
        warehouse = Warehouse(spark, output)
        sources = RetailSources.from_tables(spark, data_dir)
        load_from_landing(sources, warehouse, run_date, go_on=True)
        output = warehouse.folder.root
    reports = Warehouse(spark, output).run_log().read()
    return reports.select(
        "run_no",
        "mode",
        "staged_rows",
        "row_processed",
        "fact_rows",
        "mart_total",
        "run_time",
    )


def retail_stage_transactions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run only the transform step for all dates, overwriting and returning the staging table."""
    return stage_all_dates(Warehouse(spark, output), data_dir).rows


def retail_append_new_invoices(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append invoices of any date that are not yet in the fact table. Returns the appended rows.

    Daily loads read only their own date, so this job picks up the late-arriving rows they missed.
    """
    warehouse = Warehouse.from_stored_fact(spark, data_dir, output)
    appended = warehouse.append_unseen(stage_all_dates(warehouse, data_dir).rows)
    warehouse.folder.report("appended_rows", appended_rows=appended.count)
    return appended.rows


def load_day(warehouse: Warehouse, data_dir: str, day: dt.date) -> RunReport:
    """Run the daily load for ``day``, using the master tables with that day's changes applied."""
    spark = warehouse.spark
    lookups = Lookups.from_tables(spark, data_dir)
    sheet_rows = read_sheet_rows(spark, data_dir)
    get_lookups = partial(with_day_applied, lookups, sheet_rows, warehouse)
    transactions = read_table(spark, data_dir, "customer_transaction")
    return run_load(
        transactions,
        get_lookups,
        warehouse,
        init_run_report(warehouse, day, mode=DAILY_MODE),
    )


def stage_all_dates(
    warehouse: Warehouse, data_dir: str, *metrics: Column
) -> WriteResult:
    """Stage the entire source table, enriched from the master tables."""
    spark = warehouse.spark
    transactions = read_table(spark, data_dir, "customer_transaction")
    lookups = Lookups.from_tables(spark, data_dir)
    return warehouse.stage(transactions, lookups, "all-dates", figures=metrics)
