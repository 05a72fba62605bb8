"""Streaming jobs that process incoming toll archives and lines."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    concat,
    count,
    current_timestamp,
    expr,
    isnotnull,
    lit,
    when,
    zeroifnull,
)
from pyspark.sql.types import DataType

from tillgate.functions.text import upper_ascii
from tillgate.operators.joins import materialize_lookup
from tillgate.plans.toll import layout
from tillgate.plans.toll.archives import (
    build_archive_lines,
    get_archive_statuses,
    stage_archives,
)
from tillgate.plans.toll.layout import PARTS, TOLL_FILES, VEHICLE
from tillgate.schemas import DATE, TIMESTAMP, INT, LONG, STRING, TIMESTAMP_NTZ, columns
from tillgate.session import run_concurrently, materialize
from tillgate.sinks.atomic import AtomicTable, LoadId
from tillgate.sinks.text import compute_line_stats, write_lines
from tillgate.sources.archives import Unpacked
from tillgate.streaming.job import StreamJob

_RECORD_KEY = ["delivery_id", "line_no"]
_RECORD_SCHEMA = columns(
    delivery_id=LONG,
    line_no=LONG,
    line=STRING,
    received_at=TIMESTAMP_NTZ,
    **dict.fromkeys(PARTS, STRING),
)
_FAILURE_REASONS = ("damaged", "without_vehicle_file")
_DAILY_COUNT_COLUMNS = (
    "archives",
    *_FAILURE_REASONS,
    "alerts",
    "line_count",
    "size_bytes",
)
_DAILY_REPORT_SCHEMA = columns(
    run_date=DATE, status=STRING, **dict.fromkeys(_DAILY_COUNT_COLUMNS, LONG)
)


class TollArchiveStream(StreamJob):
    """Idempotently append each archive's output lines. Invalid archives are reported without failing the job.

    The lines are also written as comma-separated text to ``text/batch=<number>/archive_id=<id>``.
    """

    name = "toll_archives"

    def __init__(
        self, spark: SparkSession, root: str | None = None, id_type: DataType = LONG
    ):
        super().__init__(spark, root)
        self.id_type = id_type

    def store(self, batch: DataFrame, load: LoadId) -> None:
        self.export(stage_archives(batch, self.folder), load)

    def export(self, unpacked: Unpacked, load: LoadId) -> str:
        """Write the output lines and errors for ``unpacked`` and return the batch's text output directory."""
        errors_df = get_archive_statuses(unpacked).dropna(subset="problem")
        lines_df, _ = run_concurrently(
            self.folder.spark,
            lambda: self._lines().append(build_archive_lines(unpacked), load),
            lambda: self.problems().append(errors_df, load),
        )
        output_dir = self.folder.path(f"text/batch={load.number}")
        write_lines(lines_df, output_dir, "archive_id", "line_no")
        return output_dir

    def read(self) -> DataFrame:
        return self._lines().read()

    def problems(self) -> AtomicTable:
        schema = columns(archive_id=self.id_type, status=STRING, problem=STRING)
        return self.folder.atomic("reports/archive_problems_by_batch", schema)

    def _lines(self) -> AtomicTable:
        schema = columns(archive_id=self.id_type, line_no=LONG, line=STRING)
        return self.folder.atomic("archive_lines", schema)


class ExportResult(NamedTuple):
    """The daily report and the number of permanently failed archives."""

    report: DataFrame
    failed_archives: int


class TollExport(TollArchiveStream):
    """Extend ``TollArchiveStream`` with one retry per failed archive, alerts and a daily report.

    An archive fails if it is corrupt or missing the vehicle file. Each failed attempt records an
    alert, and any ``received_at`` date with a failed archive gets the status 'failed'.
    """

    name = "toll_export"

    def store(self, batch: DataFrame, load: LoadId) -> None:
        report_table = self._days()
        if report_table.includes(load):
            return
        first_attempt = stage_archives(batch, self.folder)
        retry_df = batch.join(
            materialize_lookup(_build_failure_alerts(first_attempt, 1)),
            "archive_id",
            "left_semi",
        )
        second_attempt = stage_archives(retry_df, self.folder, "unpacked_again")
        alerts_df = self.alerts().append(
            _build_failure_alerts(first_attempt, 1).union(
                _build_failure_alerts(second_attempt, 2)
            ),
            load,
        )

        unpacked = Unpacked(
            first_attempt.holding(VEHICLE.name).rows.union(second_attempt.rows)
        )
        line_stats_df = compute_line_stats(
            report_table.spark, self.export(unpacked, load), batch.schema["archive_id"]
        )
        final_failure_reason = F.max(when(col("attempt") == 2, col("reason"))).alias(
            "reason"
        )
        failures_df = alerts_df.groupBy("archive_id").agg(
            count("*").alias("alerts"), final_failure_reason
        )
        archive_metrics_df = (
            batch.select(
                "archive_id", col("received_at").cast("date").alias("run_date")
            )
            .join(failures_df, "archive_id", "left")
            .join(line_stats_df, "archive_id", "left")
            .withColumn("archives", lit(1))
            .withColumns(
                {
                    reason: (col("reason") == reason).cast("long")
                    for reason in _FAILURE_REASONS
                }
            )
        )

        sum_exprs = (
            zeroifnull(F.sum(name)).alias(name) for name in _DAILY_COUNT_COLUMNS
        )
        status = expr("if(damaged + without_vehicle_file > 0, 'failed', 'success')")
        combined_df = report_table.read().unionByName(
            archive_metrics_df, allowMissingColumns=True
        )
        report_table.replace(
            combined_df.groupBy("run_date")
            .agg(*sum_exprs)
            .withColumn("status", status),
            load,
        )

    def outcome(self) -> ExportResult:
        """Return the daily report and the total number of failed archives so far."""
        report_df = self._days().read()
        failed_count = report_df.selectExpr(
            "sum(damaged + without_vehicle_file)"
        ).first()[0]
        return ExportResult(report_df, failed_count or 0)

    def alerts(self) -> AtomicTable:
        schema = columns(
            archive_id=self.id_type, attempt=INT, reason=STRING, raised_at=TIMESTAMP
        )
        return self.folder.atomic("reports/alerts", schema)

    def _days(self) -> AtomicTable:
        return self.folder.atomic("reports/days", _DAILY_REPORT_SCHEMA)


class TollLineJoin(StreamJob):
    """Emit each record as soon as its lines from all three files have arrived.

    Matching lines can arrive arbitrarily late, and a stream-stream join without a watermark would
    keep every line in state indefinitely. This job uses a single append-only table instead, where
    each row is a complete or partial record. Each batch reads back only the line number ranges it
    covers for each delivery, leaving all other rows untouched.
    """

    name = "toll_line_join"

    def prepare(self, source_df: DataFrame) -> DataFrame:
        part_columns = (
            when(file.owns_line(), layout.extract(file)).alias(file.part)
            for file in TOLL_FILES
        )
        lines_df = layout.normalize_delimiters(layout.filter_toll_files(source_df))
        return lines_df.select(*_RECORD_KEY, "received_at", *part_columns)

    def store(self, batch: DataFrame, load: LoadId) -> None:
        records_table = self.records()
        if records_table.includes(load):
            return
        incoming_df = batch.withColumn("is_new", lit(True))
        combined_df = incoming_df.unionByName(
            _filter_to_batch_range(records_table.read(), batch),
            allowMissingColumns=True,
        )
        updated_df = _merged(combined_df, "is_new").filter("is_new AND line IS NULL")

        is_complete = concat(*PARTS).isNotNull()
        pending_parts = {name: when(~is_complete, col(name)) for name in PARTS}
        assembled_df = updated_df.withColumn(
            "line", when(is_complete, layout.concat_extracts())
        )
        output_df = assembled_df.withColumns(
            {"line": upper_ascii(col("line")), **pending_parts}
        )
        records_table.append(output_df, load)

    def read(self) -> DataFrame:
        complete_df = self.records().read().dropna(subset="line")
        return complete_df.select(
            *_RECORD_KEY, "line", col("received_at").alias("complete_at")
        )

    def waiting(self) -> DataFrame:
        """Return incomplete records with the parts received so far."""
        return _merged(self.records().read()).filter("line IS NULL").drop("line")

    def records(self) -> AtomicTable:
        return self.folder.atomic("records", _RECORD_SCHEMA)


def _build_failure_alerts(unpacked: Unpacked, attempt: int) -> DataFrame:
    """Return one alert for each archive that is corrupt or missing the vehicle file in this ``attempt``."""
    reason = when(isnotnull("damage"), "damaged")
    reason = reason.when(
        array_contains("missing", VEHICLE.name), "without_vehicle_file"
    )
    alerts_df = unpacked.archives().select(
        "archive_id",
        lit(attempt).alias("attempt"),
        reason.alias("reason"),
        current_timestamp().alias("raised_at"),
    )
    return alerts_df.dropna(subset="reason")


def _merged(df: DataFrame, *extra_columns: str) -> DataFrame:
    agg_columns = ("line", "received_at", *PARTS, *extra_columns)
    return df.groupBy(_RECORD_KEY).agg(
        *(F.max(name).alias(name) for name in agg_columns)
    )


def _filter_to_batch_range(stored_df: DataFrame, batch: DataFrame) -> DataFrame:
    """Filter stored rows to the line number range of each delivery in ``batch``.

    The delivery ID range predicate is pushed down so that the scan skips older deliveries.
    """
    line_ranges = batch.groupBy(col("delivery_id").alias("id"))
    line_ranges = materialize(
        line_ranges.agg(F.min("line_no").alias("low"), F.max("line_no").alias("high"))
    )
    min_id, max_id = line_ranges.agg(F.min("id"), F.max("id")).first()
    join_condition = expr("delivery_id = id AND line_no BETWEEN low AND high")
    return stored_df.filter(col("delivery_id").between(min_id, max_id)).join(
        line_ranges, join_condition, "left_semi"
    )
