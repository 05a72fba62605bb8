"""Output folder for a job's tables, quarantined rows and reports."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructField, StructType

from tillgate.session import batched_listing, new_temp_path, get_shuffle_partitions
from tillgate.sinks.atomic import AtomicTable

# For writing many small files: on a mounted disk, Hadoop's checksum files double the file count.
NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


class OutputFolder:
    """Named tables under ``root``, which defaults to a new temporary folder in shared storage.

    Writes overwrite only the named table, never ``root`` itself or its other contents.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/") if root else new_temp_path(spark)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def atomic(
        self, name: str, schema: StructType, metadata_fields: Iterable[StructField] = ()
    ) -> AtomicTable:
        """Open the latest version of an atomic table."""
        return AtomicTable(self.spark, self.path(name), schema, metadata_fields)

    def replace(self, name: str, rows: DataFrame, **options: str) -> DataFrame:
        """Overwrite a plain Parquet table with ``rows`` and return the written table."""
        rows.write.mode("overwrite").options(**options).parquet(self.path(name))
        return self.spark.read.schema(rows.schema).parquet(self.path(name))

    def replace_partitioned(
        self, name: str, rows: DataFrame, partition_col: str
    ) -> None:
        """Overwrite a Parquet table with ``rows``, partitioned by ``partition_col``.

        Each partition folder can be replaced independently. Intended for aggregates, where a
        partition fits in a single file of modest size.
        """
        (
            rows.repartition(get_shuffle_partitions(self.spark), partition_col)
            .write.mode("overwrite")
            .options(partitionOverwriteMode="static", **NO_CHECKSUM_OPTIONS)
            .partitionBy(partition_col)
            .parquet(self.path(name))
        )

    def read(self, name: str, schema: StructType) -> DataFrame:
        """Read a plain Parquet table, partitioned or not, in the column order of ``schema``."""
        with batched_listing(self.spark):
            df = self.spark.read.schema(schema).parquet(self.path(name))
        return df.select(*schema.fieldNames())

    def report(self, name: str, **metrics: int | float | str) -> None:
        """Overwrite ``reports/<name>`` with a single row of metrics."""
        metric_cols = (lit(value).alias(column) for column, value in metrics.items())
        self.replace(
            f"reports/{name}", self.spark.range(1, numPartitions=1).select(*metric_cols)
        )
