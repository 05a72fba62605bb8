"""Headerless, unquoted text output that preserves line order."""

import hashlib
from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import regexp_extract
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from tillgate.functions.text import unescape_path
from tillgate.operators.joins import estimated_bytes
from tillgate.schemas import LONG, STRING, columns
from tillgate.session import batched_listing, get_shuffle_partitions
from tillgate.sinks.output import NO_CHECKSUM_OPTIONS

_BYTES_PER_WRITER = 64 << 20
_LINES_PER_FILE = 1_000_000
_DIGESTS_PER_BATCH = 10_000


def write_lines(df: DataFrame, path: str, partition_col: str, sort_col: str) -> None:
    """Overwrite ``path`` with the ``line`` column as text, partitioned by ``partition_col``.

    Rows are range-partitioned on (``partition_col``, ``sort_col``), so many tasks can write a large
    output partition. Reading its part files in numeric order yields its lines in order. ``df``
    should be materialized, as it is read twice and its size determines the number of tasks.
    """
    df = df.select(partition_col, sort_col, "line")
    n_writers = estimated_bytes(df) // _BYTES_PER_WRITER
    (
        df.repartitionByRange(
            max(n_writers, get_shuffle_partitions(df.sparkSession)),
            partition_col,
            sort_col,
        )
        .sortWithinPartitions(partition_col, sort_col)
        .drop(sort_col)
        .write.mode("overwrite")
        .options(partitionOverwriteMode="static", maxRecordsPerFile=_LINES_PER_FILE)
        .options(**NO_CHECKSUM_OPTIONS)
        .partitionBy(partition_col)
        .text(path, lineSep="\n")
    )


def compute_line_stats(
    spark: SparkSession, path: str, partition_field: StructField
) -> DataFrame:
    """Read ``write_lines`` output and return ``line_count`` and ``size_bytes`` per partition."""
    with batched_listing(spark):
        text_df = spark.read.text(path, lineSep="\n", recursiveFileLookup=True)
    file_stats_df = text_df.groupBy(
        "_metadata.file_path", "_metadata.file_size"
    ).count()
    # The partition value is escaped twice: once in the folder name and again in the file URI.
    escaped_key = regexp_extract("file_path", r"=([^/]*)/[^/]*\z", 1)
    key = unescape_path(unescape_path(escaped_key)).cast(partition_field.dataType)
    return file_stats_df.groupBy(key.alias(partition_field.name)).agg(
        F.sum("count").alias("line_count"), F.sum("file_size").alias("size_bytes")
    )


def compute_line_checksums(
    spark: SparkSession, paths: list[str], partition_field: StructField
) -> DataFrame:
    """Return ``line_count``, ``size_bytes`` and ``sha256`` per partition of ``write_lines`` output.

    SHA-256 cannot be parallelized, so a partition's files are streamed through one task in order.
    That task holds one batch of files in memory at a time rather than the whole partition.
    """
    schema = StructType(
        [partition_field, *columns(line_count=LONG, size_bytes=LONG, sha256=STRING)]
    )
    arrow_schema = to_arrow_schema(schema)

    def iter_checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        contents = (
            (key.as_py(), content.as_py())
            for batch in batches
            for key, content in zip(batch[partition_field.name], batch["content"])
        )
        for key, parts in groupby(contents, key=itemgetter(0)):
            line_count, size, sha256 = 0, 0, hashlib.sha256()
            for _, content in parts:
                line_count += content.count(b"\n")
                size += len(content)
                sha256.update(content)
            yield dict(zip(schema.names, (key, line_count, size, sha256.hexdigest())))

    def iter_checksum_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        checksums = iter_checksums(batches)
        while rows := list(islice(checksums, _DIGESTS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    with batched_listing(spark):
        files_df = (
            spark.read.format("binaryFile")
            .option("recursiveFileLookup", "true")
            .load(paths)
        )
    path_pattern = r"=([^/]*)/part-([0-9]+)-[^/]*c([0-9]+)\.txt\z"
    escaped_key, task_no, file_no = (
        regexp_extract("path", path_pattern, n) for n in (1, 2, 3)
    )
    key = unescape_path(escaped_key).cast(partition_field.dataType)
    return (
        files_df.select(key.alias(partition_field.name), "path", "content")
        .repartition(partition_field.name)
        .sortWithinPartitions(
            partition_field.name, task_no.cast("int"), file_no.cast("int")
        )
        .mapInArrow(iter_checksum_batches, schema)
    )
