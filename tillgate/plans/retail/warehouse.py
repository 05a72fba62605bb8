"""Target tables and shared write steps for the retail loads."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillgate.operators.joins import fits_broadcast
from tillgate.plans.marts.gender import GenderMart
from tillgate.plans.retail.lookups import Lookups
from tillgate.plans.retail.run_log import RunLog
from tillgate.plans.retail.transform import (
    PrecheckResult,
    to_fact_rows,
    precheck_transactions,
    stage,
    find_unparseable_prices,
)
from tillgate.schemas import FACT_SCHEMA, INT, LONG, STRING, TIMESTAMP_NTZ, columns
from tillgate.session import run_concurrently
from tillgate.sinks.atomic import AtomicTable, LoadId
from tillgate.sinks.key_index import KeyIndex
from tillgate.sinks.output import OutputFolder
from tillgate.sources.tables import create_literal_df, table_path

# Metadata the streaming load stores with each fact row, to identify it if its poll continues.
POLL_METADATA_SCHEMA = columns(poll_start=TIMESTAMP_NTZ, price_text=STRING)

_BATCH_WRITER_ID = "load"
_ROLLBACK_SCHEMA = columns(load_no=INT, removed_rows=LONG)


class WriteResult(NamedTuple):
    """The written rows, their count and the metrics observed during the write."""

    rows: DataFrame
    count: int
    figures: dict


def write_with_metrics(
    write: Callable[[DataFrame], DataFrame], df: DataFrame, *figures: Column
) -> WriteResult:
    """Write ``df`` using ``write``, observing named aggregates without an extra Spark job."""
    observation = Observation()
    written = write(df.observe(observation, F.count("*").alias("count"), *figures))
    return WriteResult(written, observation.get["count"], observation.get)


class LoadTarget(ABC):
    """A load destination. The staging table, quarantine and run log are stored under ``root``.

    Instances are stateless. Every call reopens the tables, so a new process that is given the
    same folder resumes where the previous one stopped.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.folder = OutputFolder(spark, root)

    def run_log(self) -> RunLog:
        return RunLog(self.folder)

    def quarantine(self, reason: str, run_name: str, df: DataFrame) -> None:
        """Write ``df`` to quarantine, overwriting only the partition for ``run_name``."""
        self.folder.replace(f"quarantine/{reason}/run={run_name}", df)

    def stage(
        self,
        transactions: DataFrame,
        lookups: Lookups,
        run_name: str,
        extra_keys: Sequence[str] = (),
        figures: Sequence[Column] = (),
        precheck: PrecheckResult | None = None,
    ) -> WriteResult:
        """Quarantine rows with unparseable prices and overwrite the staging table.

        Args:
            precheck: the precheck result for ``transactions``, if already computed.
        """
        if precheck is None and fits_broadcast(lookups.cleaned().users):
            precheck = PrecheckResult(find_unparseable_prices(transactions))
        unparseable, skew = precheck or precheck_transactions(transactions, extra_keys)
        write = partial(self.folder.replace, "staging")
        staged, _ = run_concurrently(
            self.spark,
            lambda: write_with_metrics(
                write, stage(transactions, lookups, extra_keys, skew), *figures
            ),
            lambda: self.quarantine("unreadable_prices", run_name, unparseable),
        )
        return staged

    def last_load_no(self) -> int | None:
        """Return the load number of the latest append, if this target supports rollback."""
        return None

    @abstractmethod
    def append_unseen(self, staged: DataFrame) -> WriteResult:
        """Atomically append the staged rows whose invoice number is not yet in the fact table."""

    @abstractmethod
    def replace_mart(self) -> DataFrame:
        """Refresh the revenue-by-gender mart and return the ``compute_gender_totals`` result."""


class Warehouse(LoadTarget):
    """A load target that stores the fact table and its mart as Parquet in the same folder."""

    @classmethod
    def from_stored_fact(
        cls, spark: SparkSession, data_dir: str, root: str | None = None
    ) -> Self:
        """Open a warehouse, seeding its fact table from ``stored_fact`` if it is new."""
        warehouse = cls(spark, root)
        warehouse.fact().start_from(table_path(data_dir, "stored_fact"))
        return warehouse

    def fact(self) -> AtomicTable:
        return self.folder.atomic("fact", FACT_SCHEMA, POLL_METADATA_SCHEMA)

    def mart(self) -> GenderMart:
        return GenderMart(self.folder, self.fact())

    def last_load_no(self) -> int | None:
        return self.fact().last_load(_BATCH_WRITER_ID)

    def append_unseen(
        self, staged: DataFrame, load: LoadId | None = None
    ) -> WriteResult:
        """Append new invoices to the fact table. The append is idempotent for a given ``load``.

        Rows with a null invoice number count as new in every load. ``load`` defaults to the next
        load number, starting at 1.
        """
        fact = self.fact()
        if fact.includes(load):
            return WriteResult(fact.rows_of(load), fact.rows_of(load).count(), {})
        load = load or LoadId(
            _BATCH_WRITER_ID, (fact.last_load(_BATCH_WRITER_ID) or 0) + 1
        )
        new_rows = KeyIndex(fact, "invoice_no").unseen_rows(to_fact_rows(staged))
        return write_with_metrics(partial(fact.append, load=load), new_rows)

    def rows_of(self, load_no: int) -> DataFrame:
        """Return the fact rows appended by load ``load_no``."""
        return self.fact().rows_of(LoadId(_BATCH_WRITER_ID, load_no))

    def undo(self, load_no: int) -> int:
        """Atomically roll back a load, refresh the mart and report the number of removed rows.

        Identical rows from other loads are kept, and the removed invoice numbers can be loaded
        again. The rollback is idempotent.

        Raises:
            ValueError: if the load does not exist or the whole fact table has since been rewritten.
        """
        removed_count = self.fact().remove(LoadId(_BATCH_WRITER_ID, load_no)).count()
        self.mart().refresh()
        report = [{"load_no": load_no, "removed_rows": removed_count}]
        self.undone_loads().append(
            create_literal_df(self.spark, report, _ROLLBACK_SCHEMA)
        )
        return removed_count

    def undone_loads(self) -> AtomicTable:
        return self.folder.atomic("reports/undone_loads", _ROLLBACK_SCHEMA)

    def replace_mart(self) -> DataFrame:
        mart = self.mart()
        mart.refresh()
        return mart.totals()
