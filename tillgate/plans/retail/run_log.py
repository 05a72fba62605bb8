"""Run reports and the run log, which also persists load state between runs."""

import datetime as dt
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame

from tillgate.plans.master.files import WorkbookError
from tillgate.schemas import DATE, DOUBLE, INT, LONG, STRING, columns
from tillgate.sinks.atomic import LoadId
from tillgate.sinks.output import OutputFolder
from tillgate.sources.tables import create_literal_df

INITIAL_MODE = "initial"
DAILY_MODE = "daily"

# Writes are tagged by run type, so the next mode can be determined without reading any reports.
_INITIAL_SUCCESS = "initial success"
_OTHER_RUNS = "other runs"

_TIME_FORMAT = "%Y-%m-%d %H:%M:%S"
_REPORT_SCHEMA = columns(
    run_no=INT,
    run_time=STRING,
    run_date=DATE,
    mode=STRING,
    status=STRING,
    staged_rows=LONG,
    row_processed=LONG,
    fact_rows=LONG,
    mart_total=DOUBLE,
    load_no=INT,
    gender_rows=LONG,
    lost_pages=LONG,
    gaps=STRING,
    failed_path=STRING,
    message=STRING,
)


@dataclass(frozen=True)
class RunReport:
    """The outcome of one run. ``message`` is a summary suitable for notifications.

    ``load_no`` identifies the run's append for rollback. ``gaps`` describes any missing lookup
    data; a run that loaded despite it has the status 'warning'.
    """

    run_time: dt.datetime
    run_date: dt.date
    mode: str
    staged_rows: int | None = None
    row_processed: int | None = None
    fact_rows: int | None = None
    mart_total: float | None = None
    load_no: int | None = None
    gender_rows: int | None = None
    lost_pages: int | None = None
    gaps: str | None = None
    error: str | None = None
    failed_path: str | None = None

    def failed(self, error: Exception) -> "RunReport":
        """Return a copy of this report marked as failed with ``error``."""
        path = error.path if isinstance(error, WorkbookError) else None
        return replace(self, error=str(error), failed_path=path)

    @property
    def name(self) -> str:
        """The run name, shared by all runs with the same mode and run date."""
        return f"{self.mode}-{self.run_date}"

    @property
    def status(self) -> str:
        if self.error is not None:
            return "error"
        return "warning" if self.gaps else "success"

    @property
    def message(self) -> str:
        prefix = f"The {self.mode} load for {self.run_date}, run at {self.run_time:{_TIME_FORMAT}},"
        if self.error is not None:
            return f"{prefix} failed: {self.error}"
        warning = f" Labels may be missing: {self.gaps}" if self.gaps else ""
        return f"{prefix} appended {self.row_processed} rows.{warning}"


class RunLog:
    """A warehouse's persisted run reports, numbered sequentially from 1."""

    def __init__(self, folder: OutputFolder):
        self._table = folder.atomic("run_log", _REPORT_SCHEMA)

    def read(self) -> DataFrame:
        return self._table.read()

    def next_mode(self) -> str:
        """Return 'initial' until an initial load has succeeded, and 'daily' afterwards."""
        return (
            DAILY_MODE
            if self._table.includes(LoadId(_INITIAL_SUCCESS))
            else INITIAL_MODE
        )

    def next_run_no(self) -> int:
        return (
            max(
                self._table.last_load(tag) or 0
                for tag in (_INITIAL_SUCCESS, _OTHER_RUNS)
            )
            + 1
        )

    def record(self, reports: Sequence[RunReport]) -> DataFrame:
        """Append ``reports`` atomically and return the written rows."""
        last_run_no = self.next_run_no() - 1
        initial_done = any(
            report.mode == INITIAL_MODE and report.error is None for report in reports
        )
        load = LoadId(
            _INITIAL_SUCCESS if initial_done else _OTHER_RUNS,
            last_run_no + len(reports),
        )
        rows = [
            {
                **asdict(report),
                "run_no": run_no,
                "run_time": report.run_time.strftime(_TIME_FORMAT),
                "status": report.status,
                "message": report.message,
            }
            for run_no, report in enumerate(reports, start=last_run_no + 1)
        ]
        return self._table.append(
            create_literal_df(self._table.spark, rows, _REPORT_SCHEMA), load
        )
