"""Streaming jobs for retail transactions: fact loads, deduplication and running aggregates."""

import datetime as dt
from abc import abstractmethod
from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    convert_timezone,
    count,
    count_if,
    current_timestamp,
    expr,
    lit,
    when,
)
from pyspark.sql.types import StructType

from tillgate.functions.prices import is_valid_price, revenue
from tillgate.functions.times import time_bucket_start
from tillgate.operators.joins import (
    single_partition_if_small,
    hot_keys_from_sketch,
    join_lookup,
    key_sketch,
    materialize_lookup,
)
from tillgate.operators.new_rows import first_turn_rows
from tillgate.plans import BUSINESS_TIME_ZONE
from tillgate.plans.audits.arrivals import days_late
from tillgate.plans.marts.gender import GenderMart
from tillgate.plans.master.changes import get_daily_changes
from tillgate.plans.master.files import master_files
from tillgate.plans.retail.landed import LandedLookups
from tillgate.plans.retail.lookups import Lookups
from tillgate.plans.retail.transform import (
    PrecheckResult,
    to_fact_rows,
    precheck_transactions,
)
from tillgate.plans.retail.warehouse import (
    POLL_METADATA_SCHEMA,
    Warehouse,
    write_with_metrics,
)
from tillgate.schemas import (
    DATE,
    DOUBLE,
    LONG,
    SALE_COLUMNS,
    STRING,
    TIMESTAMP_NTZ,
    TRANSACTION_SCHEMA,
    columns,
)
from tillgate.session import run_concurrently
from tillgate.sinks.atomic import AtomicTable, LoadId
from tillgate.sinks.key_index import KeyIndex
from tillgate.sources.tables import create_literal_df
from tillgate.streaming.job import (
    POLL_MINUTES,
    RunningAggregate,
    StatefulJob,
    StreamJob,
)

_BATCH_REPORT_SCHEMA = columns(batch_no=LONG, new_rows=LONG)
# Deduplication key for rows within one poll.
_POLL_SALE_COLUMNS = [*SALE_COLUMNS, *POLL_METADATA_SCHEMA.names]


def poll_start() -> Column:
    """Return the start of the polling interval in which a transaction was received."""
    return time_bucket_start(col("received_at"), POLL_MINUTES).alias("poll_start")


class StagingInput(NamedTuple):
    """Rows to stage, their lookups, and the precheck result if already computed."""

    rows: DataFrame
    lookups: Lookups
    screening: PrecheckResult | None = None


class _Poll(NamedTuple):
    """A poll's start time (ISO string, or empty) and the first batch that staged it, if known."""

    start: str = ""
    first_batch: int | None = None


class InvoiceStream(StreamJob):
    """Append incoming invoices to the fact table and refresh the mart.

    Each invoice is loaded from the first poll it appears in, with all its rows from that poll.
    Rows must arrive in poll order, but batch boundaries may fall anywhere, even within a poll.
    Invoice numbers are deduplicated against the fact table itself, so duplicates are detected
    no matter how late they arrive.
    """

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse.spark, warehouse.folder.root)
        self.warehouse = warehouse
        self._newest_poll: tuple[int | None, _Poll] = (None, _Poll())

    @abstractmethod
    def admit(self, batch_df: DataFrame, run_id: str) -> StagingInput:
        """Return the rows of ``batch_df`` to stage, along with their lookups."""

    def store(self, batch_df: DataFrame, load: LoadId) -> None:
        spark = self.warehouse.spark
        fact = self.warehouse.fact()
        is_replay = fact.includes(load)
        n_new_rows = (
            fact.rows_of(load).count()
            if is_replay
            else self._append(fact, batch_df, load)
        )
        report_row = {"batch_no": load.number, "new_rows": n_new_rows}
        report_df = create_literal_df(spark, [report_row], _BATCH_REPORT_SCHEMA)
        run_concurrently(
            spark,
            GenderMart(self.folder, fact).refresh,
            lambda: self.batch_reports().append(report_df, load),
        )

    def read(self) -> DataFrame:
        return self.warehouse.fact().read()

    def batch_reports(self) -> AtomicTable:
        return self.folder.atomic("reports/batches", _BATCH_REPORT_SCHEMA)

    def _append(self, fact: AtomicTable, batch_df: DataFrame, load: LoadId) -> int:
        spark = self.warehouse.spark
        run_id = f"batch-{load.number}"
        latest_poll = self._newest_loaded_poll(fact)
        # Add these columns here: in ``prepare`` they would be computed on every scan of the batch.
        batch_df = batch_df.select("*", poll_start(), col("price").alias("price_text"))
        metrics = [
            expr(f"string({agg}(poll_start)) AS {agg}") for agg in ("min", "max")
        ]
        metrics.append(key_sketch(spark, ["invoice_no"]).alias("numbers"))
        accepted_df, lookups, precheck = self.admit(batch_df, run_id)
        staged = self.warehouse.stage(
            accepted_df, lookups, run_id, POLL_METADATA_SCHEMA.names, metrics, precheck
        )
        incoming_df = to_fact_rows(staged.rows)
        hot_keys = hot_keys_from_sketch(spark, staged.figures["numbers"])
        min_poll = staged.figures["min"]
        max_poll = staged.figures["max"]

        loaded_df = None
        if min_poll and min_poll <= latest_poll.start:
            first_batch = (
                latest_poll.first_batch if min_poll == latest_poll.start else None
            )
            recent_df = fact.rows_by(self.name, since=first_batch)
            poll_filter = col("poll_start") >= lit(min_poll).cast(TIMESTAMP_NTZ)
            loaded_df = materialize_lookup(
                recent_df.filter(poll_filter).select(_POLL_SALE_COLUMNS)
            )

        mark_stored = KeyIndex(fact, "invoice_no").mark_stored
        new_df = first_turn_rows(
            incoming_df,
            "invoice_no",
            "poll_start",
            mark_stored,
            begun=loaded_df,
            hot=hot_keys,
        )
        if loaded_df is not None:
            new_df = join_lookup(
                new_df,
                loaded_df,
                _POLL_SALE_COLUMNS,
                "left_anti",
                skewed_like=incoming_df,
            )

        write_metrics = write_with_metrics(partial(fact.append, load=load), new_df)
        if max_poll and max_poll > latest_poll.start:
            latest_poll = _Poll(max_poll, load.number)
        self._newest_poll = (load.number, latest_poll)
        return write_metrics.count

    def _newest_loaded_poll(self, fact: AtomicTable) -> _Poll:
        """Return the latest loaded poll, querying the fact table only after a restart."""
        cached_batch_id, cached_poll = self._newest_poll
        if cached_batch_id == fact.last_load(self.name):
            return cached_poll
        return _Poll(
            fact.rows_by(self.name).selectExpr("string(max(poll_start))").first()[0]
            or ""
        )


class RetailLoad(InvoiceStream):
    """Retail load that stages every row regardless of its date.

    Args:
        read_lookups: called for every batch, so that new master data is picked up.
    """

    name = "retail_load"

    def __init__(self, warehouse: Warehouse, read_lookups: Callable[[], Lookups]):
        super().__init__(warehouse)
        self._read_lookups = read_lookups

    def admit(self, batch_df: DataFrame, run_id: str) -> StagingInput:
        return StagingInput(batch_df, self._read_lookups())


class LandedRetailLoad(InvoiceStream):
    """Retail load with lookups from landed files; each day's changes apply to that day's sales.

    A poll's run date is its calendar day in ``time_zone``, treating ``received_at`` as UTC. Rows
    go to ``quarantine/set_aside`` if they have no date, are dated after their run date, or the
    workbook for their date is unusable. Unusable files and service responses are reported per batch
    in ``reports/unusable_inputs_by_batch``. An unusable initial workbook fails the stream.

    Args:
        landing: landing folder for the master files, listed again for every batch.
        read_responses: called for every batch to read the saved user service responses.
    """

    name = "landed_retail_load"

    def __init__(
        self,
        warehouse: Warehouse,
        landing: str | DataFrame,
        read_responses: Callable[[], DataFrame],
        time_zone: str = BUSINESS_TIME_ZONE,
    ):
        super().__init__(warehouse)
        self._landing = landing
        self._read_responses = read_responses
        local_time = convert_timezone(lit("UTC"), lit(time_zone), "poll_start")
        self._run_date = local_time.cast("date")

    def admit(self, batch_df: DataFrame, run_id: str) -> StagingInput:
        spark = self.warehouse.spark
        invoice_date = col("invoice_date")
        # At most one entry per calendar day. Cast to strings to avoid time zone conversion.
        eligible_days = collect_set(
            when(invoice_date <= self._run_date, invoice_date)
        ).cast("array<string>")
        observation = Observation()
        malformed_df, skew = precheck_transactions(
            batch_df.observe(observation, eligible_days.alias("days")),
            POLL_METADATA_SCHEMA.names,
        )
        days = [dt.date.fromisoformat(day) for day in observation.get["days"]]
        landed = LandedLookups(
            master_files(spark, self._landing), self._read_responses(), days
        )
        self.folder.replace(
            f"reports/unusable_inputs_by_batch/run={run_id}", landed.unusable_inputs()
        )
        if error := landed.masters.fault():
            raise error

        valid_days = [day for day in days if not landed.masters.fault(day)]
        accepted_changes, rejected_changes = get_daily_changes(
            single_partition_if_small(landed.masters.sheet_rows()), valid_days
        )
        reason = (
            when(invoice_date.isNull(), "undated")
            .when(invoice_date > self._run_date, "after_run_date")
            .when(~invoice_date.isin(valid_days), "unusable_workbook")
        )
        quarantined_df = batch_df.select(
            *TRANSACTION_SCHEMA.names, reason.alias("reason")
        ).dropna(subset="reason")
        run_concurrently(
            spark,
            lambda: self.warehouse.quarantine("set_aside", run_id, quarantined_df),
            lambda: self.warehouse.quarantine(
                "rejected_changes", run_id, rejected_changes
            ),
        )
        return StagingInput(
            batch_df.filter(reason.isNull()),
            landed.initial().updated_per_day(accepted_changes),
            PrecheckResult(malformed_df.filter(reason.isNull()), skew),
        )

    def appended(self) -> DataFrame:
        """Return the rows this job has appended to the fact table, with their ``run_date``."""
        appended_df = self.warehouse.fact().rows_by(self.name)
        return appended_df.withColumn("run_date", self._run_date).drop(
            *POLL_METADATA_SCHEMA.names
        )


class TransactionDeduplicator(StatefulJob):
    """Deduplicate transactions, no matter how late the duplicates arrive.

    State is never evicted, so it is stored on disk in RocksDB rather than in memory.
    """

    name = "distinct_transactions"
    schema = StructType([TRANSACTION_SCHEMA[column] for column in SALE_COLUMNS])
    settings = {
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    }

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        # dropDuplicates would shuffle all copies of a row to one task; an aggregation combines them
        # map-side. In a stream, current_timestamp is the batch timestamp and is stable on replay.
        in_first_batch = F.min("batch_time") == F.max("batch_time")
        return (
            stream_df.withColumn("batch_time", current_timestamp())
            .groupBy(*SALE_COLUMNS)
            .agg(in_first_batch.alias("is_new"))
            .filter("is_new")
        )


class ArrivalReport(RunningAggregate):
    """Count total, usable (valid price) and late transactions per poll."""

    name = "arrival_report"
    keys = ("poll_start",)
    schema = columns(
        poll_start=TIMESTAMP_NTZ, row_count=LONG, usable_rows=LONG, late_rows=LONG
    )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.groupBy(poll_start()).agg(
            count("*").alias("row_count"),
            count_if(is_valid_price(col("price"))).alias("usable_rows"),
            count_if(days_late() > 0).alias("late_rows"),
        )


class DailyGenderMart(RunningAggregate):
    """Aggregate revenue by day and gender from a stream of rows appended to the fact table."""

    name = "daily_gender_mart"
    keys = ("invoice_date", "gender")
    schema = columns(
        invoice_date=DATE, gender=STRING, row_count=LONG, total_transactions=DOUBLE
    )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.groupBy(*self.keys).agg(
            count("*").alias("row_count"), revenue().alias("total_transactions")
        )
