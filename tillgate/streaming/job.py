"""Shared streaming components: the file source, query startup and running aggregate storage."""

import json
from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, min_by, struct
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillgate.filesystem import FileSystem
from tillgate.session import session_settings, temporary_tables
from tillgate.sinks.atomic import AtomicTable, LoadId
from tillgate.sinks.output import OutputFolder

POLL_MINUTES = 5


class ProgressLostError(RuntimeError):
    """Raised when the job's tables were written by a query whose checkpoint has been lost."""


def read_parquet_stream(
    spark: SparkSession, folder: str, schema: StructType, **options: str
) -> DataFrame:
    """Read Parquet files as a stream from ``folder`` and its subfolders."""
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup="true", **options
    )
    return reader.parquet(folder)


class StreamJob(ABC):
    """Base class for a streaming query that maintains tables under ``root``."""

    name: ClassVar[str]
    settings: ClassVar[dict[str, str]] = {}

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.folder = OutputFolder(spark, root)

    def start(
        self, stream_df: DataFrame, every: str | None = f"{POLL_MINUTES} minutes"
    ) -> StreamingQuery:
        """Start the query with trigger interval ``every``. If None, process the backlog and stop."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.prepare(stream_df)
            .writeStream.outputMode("update")
            .foreachBatch(self._process)
            .option("checkpointLocation", self._progress)
            .trigger(**trigger)
        )
        with session_settings(stream_df.sparkSession, self.settings):
            return writer.start()

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations, whose state is managed by Spark."""
        return stream_df

    @abstractmethod
    def store(self, batch_df: DataFrame, load: LoadId) -> None:
        """Write one micro-batch. A failed batch is retried with the same ``load``."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the output that the job has written so far."""

    @property
    def _progress(self) -> str:
        return self.folder.path(f"progress/{self.name}")

    def _process(self, batch_df: DataFrame, batch_id: int) -> None:
        self._check_identity()
        with temporary_tables(self.folder.spark):
            self.store(batch_df, LoadId(self.name, batch_id))

    def _check_identity(self) -> None:
        """Record the checkpoint's query ID on first use and fail if it later changes.

        A new checkpoint restarts batch IDs at 0, so its batches would be mistaken for replays.
        """
        fs = FileSystem(self.folder.spark, self.folder.root)
        query_id = json.loads(fs.read_text(f"{self._progress}/metadata"))["id"]
        query_id_path = self.folder.path(f"streams/{self.name}.id")
        if not fs.exists(query_id_path):
            fs.publish_text(query_id_path, query_id)
        elif fs.read_text(query_id_path) != query_id:
            raise ProgressLostError(
                f"{self._progress} is not the checkpoint that these tables were written with;"
                " restore it, or start over in a new folder"
            )


class StatefulJob(StreamJob):
    """A job that writes the output of a stateful ``prepare`` to a single table."""

    schema: ClassVar[StructType]

    def table(self) -> AtomicTable:
        return self.folder.atomic(self.name, self.schema)

    def read(self) -> DataFrame:
        return self.table().read()

    def store(self, batch_df: DataFrame, load: LoadId) -> None:
        table = self.table()
        if table.includes(load):
            # Force evaluation of the replayed batch, or Spark will not commit its state.
            batch_df.write.format("noop").mode("append").save()
        else:
            self.merge(table, batch_df, load)

    def merge(self, table: AtomicTable, batch_df: DataFrame, load: LoadId) -> None:
        table.append(batch_df, load)


class RunningAggregate(StatefulJob):
    """A streaming aggregation that upserts the updated groups after each micro-batch."""

    keys: ClassVar[tuple[str, ...]]

    def merge(self, table: AtomicTable, batch_df: DataFrame, load: LoadId) -> None:
        metrics = struct(*(name for name in self.schema.names if name not in self.keys))
        latest_df = (
            table.read()
            .withColumn("age", lit(1))
            .unionByName(batch_df.withColumn("age", lit(0)))
            .groupBy(*self.keys)
            .agg(min_by(metrics, "age").alias("figures"))
        )
        table.replace(latest_df.select(*self.keys, "figures.*"), load)
