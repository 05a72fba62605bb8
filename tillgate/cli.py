"""Run the retail and toll jobs from a shell or a scheduler."""

import argparse
import datetime as dt
import inspect
import os
import sys
from collections.abc import Callable, Sequence
from functools import partial
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillgate.jobs import JOBS
from tillgate.plans import BUSINESS_TIME_ZONE, FIRST_RUN_DATE
from tillgate.plans.master.changes import (
    SHEET_ROW_SCHEMA,
    get_initial_rows,
    read_sheet_rows,
)
from tillgate.plans.master.files import WorkbookError
from tillgate.plans.retail.database import DatabaseWarehouse, RetailDatabase
from tillgate.plans.retail.landed import LookupGapError
from tillgate.plans.retail.loads import (
    RetailSources,
    init_run_report,
    failure_recorded,
    load_from_landing,
)
from tillgate.plans.retail.lookups import Lookups
from tillgate.plans.retail.run_log import RunReport
from tillgate.plans.retail.warehouse import Warehouse
from tillgate.plans.toll.consolidation import transform_text_files
from tillgate.plans.toll.daily import TollStore, read_landed_archives
from tillgate.schemas import (
    FACT_SCHEMA,
    INPUT_SCHEMAS,
    STRING,
    TRANSACTION_SCHEMA,
    columns,
)
from tillgate.session import build_session, materialize
from tillgate.sinks.output import OutputFolder
from tillgate.sources.database import Database
from tillgate.sources.landing import landed_files
from tillgate.sources.tables import create_literal_df
from tillgate.sources.user_service import SAVED_ANSWER, FetchError, download_directories
from tillgate.streaming import master, retail, toll
from tillgate.streaming.job import StreamJob, read_parquet_stream

_CREDENTIAL_ENV_VARS = {"user": "TILLGATE_DB_USER", "password": "TILLGATE_DB_PASSWORD"}

# Input schema for each streaming job that reads Parquet files.
_STREAM_INPUT_SCHEMAS: dict[type[StreamJob], StructType] = {
    retail.RetailLoad: TRANSACTION_SCHEMA,
    retail.LandedRetailLoad: TRANSACTION_SCHEMA,
    retail.TransactionDeduplicator: TRANSACTION_SCHEMA,
    retail.ArrivalReport: TRANSACTION_SCHEMA,
    retail.DailyGenderMart: FACT_SCHEMA,
    master.MasterUpsert: SHEET_ROW_SCHEMA,
    toll.TollLineJoin: INPUT_SCHEMAS["toll_lines"],
}
_STREAM_JOBS = {
    job_cls.name: job_cls
    for job_cls in (*_STREAM_INPUT_SCHEMAS, toll.TollArchiveStream, toll.TollExport)
}


class UsageError(ValueError):
    """Raised when the options are invalid for the selected job."""


class ArchiveProcessingError(RuntimeError):
    """Raised when some archives failed. All other archives have been processed."""

    def __init__(self, failed_count: int):
        super().__init__(f"{failed_count} of the archives failed")


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    try:
        options.command(options)
    except UsageError as error:
        parser.error(str(error))
    except (ArchiveProcessingError, FetchError, LookupGapError, WorkbookError) as error:
        print(f"tillgate: {error}", file=sys.stderr)
        return 1
    return 0


def list_jobs(_: argparse.Namespace) -> None:
    """List the jobs available to the "run" command."""
    for name, job in JOBS.items():
        print(f"{name:29}{inspect.getdoc(job).splitlines()[0]}")


def run_job(options: argparse.Namespace) -> None:
    """Run one job on the input tables and show the first rows of its result."""
    job = JOBS[options.job]
    job_params = inspect.signature(job).parameters
    date_kwargs = {
        name: day
        for name in ("run_date", "last_date")
        if (day := getattr(options, name))
    }
    if unexpected := date_kwargs.keys() - job_params.keys():
        raise UsageError(f"{options.job} takes no {' or '.join(sorted(unexpected))}")

    spark = build_session()
    if "output" in job_params:
        result_df = job(spark, options.tables, output=options.output, **date_kwargs)
    else:
        folder = OutputFolder(spark, options.output)
        result_df = folder.replace(
            options.job, job(spark, options.tables, **date_kwargs)
        )
    result_df.show(truncate=False)


def load_retail(options: argparse.Namespace) -> None:
    """Run the scheduled retail load: a historical load until one succeeds, then daily loads."""
    spark = build_session()
    if options.database:
        warehouse = DatabaseWarehouse(
            spark, _open_database(options.database), options.output
        )
    else:
        warehouse = Warehouse(spark, options.output)
    now = dt.datetime.now(ZoneInfo(options.time_zone))
    run_report = init_run_report(warehouse, options.run_date or now.date(), now)
    with failure_recorded(warehouse, run_report):
        sources = RetailSources(
            _read_transactions(spark, options.transactions, run_report),
            landed_files(spark, options.landing),
            _load_user_responses(spark, options),
        )
    print(
        load_from_landing(
            sources,
            warehouse,
            run_report.run_date,
            now,
            run_report.mode,
            go_on=options.go_on,
        ).message
    )


def undo_load(options: argparse.Namespace) -> None:
    """Roll back one retail load, removing its rows from the fact table and the mart."""
    removed_count = Warehouse(build_session(), options.output).undo(options.load_no)
    print(f"Removed {removed_count} rows.")


def load_toll_archives(options: argparse.Namespace) -> None:
    """Run the toll job on the unprocessed .tgz archives in the landing folder."""
    store = TollStore(build_session(), options.output, id_type=STRING)
    entries_df = store.process_landed(options.landing, options.retries)
    status_counts = dict(entries_df.groupBy("status").count().collect())
    print(f"Wrote {status_counts.get('done', 0)} archives.")
    if "failed" in status_counts:
        entries_df.filter("status = 'failed'").select("archive_id", "problem").show(
            truncate=False
        )
        raise ArchiveProcessingError(status_counts["failed"])


def load_toll_files(options: argparse.Namespace) -> None:
    """Run the toll job on unpacked files, one folder per delivery."""
    lines_df = transform_text_files(build_session(), options.landing, options.output)
    print(f"Wrote {lines_df.count()} lines.")


def run_stream(options: argparse.Namespace) -> None:
    """Run a streaming job on files as they arrive in the landing folder."""
    spark = build_session()
    job_cls = _STREAM_JOBS[options.job]
    job = _create_stream_job(spark, job_cls, options)
    if isinstance(job, toll.TollArchiveStream):
        stream_df = read_landed_archives(spark, options.landing, streaming=True)
    else:
        stream_df = read_parquet_stream(
            spark, options.landing, _STREAM_INPUT_SCHEMAS[job_cls]
        )
    job.start(stream_df, every=options.every).awaitTermination()
    if isinstance(job, toll.TollExport):
        report_df, failed_count = job.outcome()
        report_df.orderBy("run_date", ascending=False).show()
        if failed_count:
            raise ArchiveProcessingError(failed_count)


def _create_stream_job(
    spark: SparkSession, job_cls: type, options: argparse.Namespace
) -> StreamJob:
    output_dir = options.output
    tables_dir = options.tables
    if job_cls in (retail.RetailLoad, master.MasterUpsert) and not tables_dir:
        raise UsageError(f"{options.job} needs --tables for its master data")
    if job_cls is retail.RetailLoad:
        return job_cls(
            Warehouse(spark, output_dir), lambda: Lookups.from_tables(spark, tables_dir)
        )
    if job_cls is master.MasterUpsert:
        return job_cls(get_initial_rows(read_sheet_rows(spark, tables_dir)), output_dir)
    if job_cls is retail.LandedRetailLoad:
        if not (options.masters and (options.user_responses or options.user_url)):
            raise UsageError(
                f"{options.job} needs --masters, and --user-responses or --user-url"
            )
        load_users = partial(_load_user_responses, spark, options)
        return job_cls(
            Warehouse(spark, output_dir), options.masters, load_users, options.time_zone
        )
    if issubclass(job_cls, toll.TollArchiveStream):
        return job_cls(spark, output_dir, id_type=STRING)
    return job_cls(spark, output_dir)


def _read_transactions(
    spark: SparkSession, location: str, run_report: RunReport
) -> DataFrame:
    if location.startswith("jdbc:"):
        return materialize(
            _open_database(location).read_due(
                spark, run_report.mode, run_report.run_date
            )
        )
    return spark.read.schema(TRANSACTION_SCHEMA).parquet(location)


def _open_database(url: str) -> RetailDatabase:
    credentials = {
        key: os.environ[name]
        for key, name in _CREDENTIAL_ENV_VARS.items()
        if name in os.environ
    }
    return RetailDatabase(Database(url, credentials))


def _load_user_responses(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    if options.user_responses:
        return spark.read.schema(INPUT_SCHEMAS["user_responses"]).parquet(
            options.user_responses
        )
    url_df = create_literal_df(
        spark, [{"directory": options.user_url}], columns(directory=STRING)
    )
    responses_table = OutputFolder(spark).atomic("user_responses", SAVED_ANSWER)
    return download_directories(
        url_df, responses_table, page_size=options.page_size
    ).pages()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillgate", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    date_kwargs = {"type": dt.date.fromisoformat, "metavar": "YYYY-MM-DD"}

    def add_command(
        name: str, handler: Callable, landing_help: str = ""
    ) -> argparse.ArgumentParser:
        sub = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        sub.set_defaults(command=handler)
        if landing_help:
            sub.add_argument(
                "--landing", required=True, help=f"folder that holds {landing_help}"
            )
        if handler is not list_jobs:
            sub.add_argument(
                "--output", required=True, help="folder for tables, reports and state"
            )
        return sub

    def add_retail_options(sub: argparse.ArgumentParser, required: bool) -> None:
        user_source = sub.add_mutually_exclusive_group(required=required)
        user_source.add_argument(
            "--user-responses", help="Parquet path of saved user service answers"
        )
        user_source.add_argument(
            "--user-url", help="user service address; may hold {offset} and {limit}"
        )
        sub.add_argument(
            "--page-size", type=int, default=100, help="users to ask for at a time"
        )
        sub.add_argument(
            "--time-zone", default=BUSINESS_TIME_ZONE, help="default: %(default)s"
        )

    add_command("list", list_jobs)

    sub = add_command("run", run_job)
    sub.add_argument("job", choices=JOBS, metavar="JOB")
    sub.add_argument(
        "--tables", required=True, help="folder that holds the input tables"
    )
    sub.add_argument("--run-date", **date_kwargs, help=f"default: {FIRST_RUN_DATE}")
    sub.add_argument(
        "--last-date", **date_kwargs, help="end of the range that starts at --run-date"
    )

    sub = add_command(
        "retail", load_retail, landing_help="initial/ and daily/ with the master files"
    )
    sub.add_argument("--run-date", **date_kwargs, help="default: today in --time-zone")
    sub.add_argument(
        "--transactions", required=True, help="Parquet path or JDBC address"
    )
    sub.add_argument(
        "--database", help="JDBC address that receives staging, fact and mart"
    )
    sub.add_argument(
        "--go-on", action="store_true", help="load in spite of gaps in the lookups"
    )
    add_retail_options(sub, required=True)

    sub = add_command("undo", undo_load)
    sub.add_argument(
        "--load-no", type=int, required=True, help="as given in the run log"
    )

    sub = add_command("toll-archives", load_toll_archives, landing_help="the archives")
    sub.add_argument(
        "--retries", type=int, default=1, help="further tries, 5 minutes apart"
    )

    add_command("toll-files", load_toll_files, landing_help="one folder per delivery")

    sub = add_command(
        "stream", run_stream, landing_help="the arriving Parquet files or archives"
    )
    sub.add_argument("job", choices=_STREAM_JOBS)
    sub.add_argument("--tables", help="folder that holds the master tables")
    sub.add_argument("--masters", help="landing folder of the master files")
    add_retail_options(sub, required=False)
    sub.add_argument(
        "--every", help='such as "5 minutes"; default: process what is there and stop'
    )
    return parser
