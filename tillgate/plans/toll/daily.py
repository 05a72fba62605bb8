"""Daily incremental toll load that processes each archive once and retries failed runs."""

import datetime as dt
import hashlib
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat_ws,
    lit,
    unix_millis,
    when,
)
from pyspark.sql.types import DataType

from tillgate.plans.toll.archives import (
    build_archive_lines,
    get_archive_statuses,
    stage_archives,
)
from tillgate.schemas import TIMESTAMP, INT, LONG, STRING, columns
from tillgate.session import materialize, temporary_tables
from tillgate.sinks.atomic import AtomicTable
from tillgate.sinks.output import OutputFolder
from tillgate.sinks.text import compute_line_checksums, write_lines
from tillgate.sources.landing import landed_files
from tillgate.sources.tables import create_literal_df

_RETRY_DELAY_SECONDS = 5 * 60
_EMPTY_OUTPUT_STATS = {
    "line_count": 0,
    "size_bytes": 0,
    "sha256": hashlib.sha256().hexdigest(),
}
_FAILED_ATTEMPT_SCHEMA = columns(
    run_no=INT, attempt=INT, failed_at=TIMESTAMP, error=STRING
)


def read_landed_archives(spark: SparkSession, landing_dir: str, **options) -> DataFrame:
    """Read the archives under ``landing_dir``, passing ``options`` to ``landed_files``.

    ``archive_id`` is a string built from the path and modification time, so an archive that is
    overwritten daily under the same name gets a new ID each day.
    """
    archive_id = concat_ws("-", "path", unix_millis("modified_at")).alias("archive_id")
    received_at = col("modified_at").cast("timestamp_ntz").alias("received_at")
    files = landed_files(spark, landing_dir, "*.{tgz,tar.gz}", **options)
    return files.select(archive_id, received_at, "content")


class TollStore:
    """Text output partitioned by run and archive, with a ledger of processed archives.

    A run writes to ``text/run=<number>`` and then commits by appending its archives to the ledger.
    If it fails before the commit, the next attempt reuses the run number and overwrites the partial
    output. A backlog is processed in batches of ``archives_per_run`` to bound the list of IDs.
    """

    archives_per_run = 100_000

    def __init__(
        self, spark: SparkSession, root: str | None = None, id_type: DataType = LONG
    ):
        self.folder = OutputFolder(spark, root)
        self._entry = columns(
            archive_id=id_type, run_no=INT, status=STRING, problem=STRING
        )

    def ledger(self) -> AtomicTable:
        return self.folder.atomic("ledger", self._entry)

    def failed_attempts(self) -> AtomicTable:
        return self.folder.atomic("reports/failed_attempts", _FAILED_ATTEMPT_SCHEMA)

    def run_path(self, run_no: int) -> str:
        return self.folder.path(f"text/run={run_no}")

    def process_new(
        self,
        archives: DataFrame,
        retries: int = 1,
        retry_delay: float = _RETRY_DELAY_SECONDS,
    ) -> DataFrame:
        """Run the toll job on ``archives`` not yet in the ledger and return their ledger entries.

        A range filter on the new IDs is pushed down to the scan. Archive content is never shuffled.
        """

        def read_batch(batch_ids: DataFrame) -> DataFrame:
            min_id, max_id = batch_ids.agg(
                F.min("archive_id"), F.max("archive_id")
            ).first()
            in_range_df = archives.filter(col("archive_id").between(min_id, max_id))
            return in_range_df.join(broadcast(batch_ids), "archive_id", "left_semi")

        return self._work_off(archives, read_batch, retries, retry_delay)

    def process_landed(
        self,
        landing_dir: str,
        retries: int = 1,
        retry_delay: float = _RETRY_DELAY_SECONDS,
    ) -> DataFrame:
        """Like ``process_new``, for the archives in ``landing_dir``. Only new files are opened."""
        spark = self.folder.spark

        def read_batch(batch_ids: DataFrame) -> DataFrame:
            paths = [
                archive_id.rpartition("-")[0] for (archive_id,) in batch_ids.collect()
            ]
            return read_landed_archives(spark, landing_dir, only=paths)

        return self._work_off(
            read_landed_archives(spark, landing_dir), read_batch, retries, retry_delay
        )

    def describe_outputs(self) -> DataFrame:
        """Return each archive's status and the line count, size and SHA-256 of its written text."""
        ledger = self.ledger()
        run_paths = [self.run_path(run_no) for run_no in range(1, ledger.version + 1)]
        checksums = compute_line_checksums(
            ledger.spark, run_paths, self._entry["archive_id"]
        )
        stat_cols = (
            when(col("status") == "done", coalesce(name, lit(default))).alias(name)
            for name, default in _EMPTY_OUTPUT_STATS.items()
        )
        joined_df = ledger.read().join(checksums, "archive_id", "left")
        return joined_df.select("archive_id", "status", *stat_cols)

    def write_run(self, lines: DataFrame, run_no: int) -> None:
        write_lines(lines, self.run_path(run_no), "archive_id", "line_no")

    def _work_off(
        self,
        archives: DataFrame,
        read_batch: Callable[[DataFrame], DataFrame],
        retries: int,
        retry_delay: float,
    ) -> DataFrame:
        """Process archives missing from the ledger in batches, loading each with ``read_batch``."""
        ledger = self.ledger()
        with temporary_tables(ledger.spark):
            pending_ids = archives.select("archive_id").join(
                ledger.read(), "archive_id", "left_anti"
            )
            pending_ids = materialize(pending_ids)
            while not pending_ids.isEmpty():
                batch_ids = materialize(
                    pending_ids.orderBy("archive_id").limit(self.archives_per_run)
                )
                self._run(read_batch(batch_ids), retries, retry_delay)
                pending_ids = pending_ids.filter(
                    col("archive_id") > batch_ids.agg(F.max("archive_id")).first()[0]
                )
        return self.ledger().appended_since(ledger.version)

    def _run(self, archives: DataFrame, retries: int, retry_delay: float) -> None:
        for attempt in range(1, retries + 2):
            ledger = self.ledger()
            run_no = ledger.version + 1
            try:
                unpacked_df = stage_archives(archives, self.folder)
                self.write_run(
                    self.folder.replace("latest_run", build_archive_lines(unpacked_df)),
                    run_no,
                )
                ledger.append(
                    get_archive_statuses(unpacked_df).withColumn("run_no", lit(run_no))
                )
                return
            except Exception as error:
                failure = (run_no, attempt, dt.datetime.now(dt.UTC), repr(error))
                row = dict(zip(_FAILED_ATTEMPT_SCHEMA.names, failure))
                self.failed_attempts().append(
                    create_literal_df(ledger.spark, [row], _FAILED_ATTEMPT_SCHEMA)
                )
                if attempt > retries:
                    raise
                time.sleep(retry_delay)
