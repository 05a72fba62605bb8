"""Run the toll job on source files delivered as gzipped tar archives."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_size,
    coalesce,
    col,
    concat_ws,
    count,
    lit,
    struct,
    when,
)

from tillgate.operators.joins import join_lookup
from tillgate.plans.toll.consolidation import publish, transform
from tillgate.plans.toll.layout import FILE_NAMES, PARTS, VEHICLE, pivot_by_file
from tillgate.session import run_concurrently, materialize
from tillgate.sinks.output import OutputFolder
from tillgate.sources.archives import Unpacked, unpack
from tillgate.sources.tables import read_table


def stage_archives(
    archives: DataFrame, folder: OutputFolder, name: str = "unpacked"
) -> Unpacked:
    """Unpack ``archives`` (``archive_id`` and ``content``) into the staging table ``name``."""
    return unpack(archives.select("archive_id", "content"), FILE_NAMES).stored(
        folder, name
    )


def build_archive_lines(unpacked: Unpacked) -> DataFrame:
    """Build the output lines for every intact archive that contains a vehicle file."""
    lines = (
        unpacked.holding(VEHICLE.name).lines().withColumnRenamed("member", "file_name")
    )
    return transform(lines, "archive_id")


def get_archive_statuses(unpacked: Unpacked) -> DataFrame:
    """Return each archive's ``status`` ('done' or 'failed') and its ``problem``, if any.

    A missing plaza or payment file is reported as a problem, but only leaves its fields empty.
    """
    missing = col("missing")
    missing_message = when(
        array_size(missing) > 0, concat_ws(" ", lit("lacks"), missing)
    )
    status = when(~array_contains(missing, VEHICLE.name), "done").otherwise("failed")
    return unpacked.archives().select(
        "archive_id",
        status.alias("status"),
        coalesce("damage", missing_message).alias("problem"),
    )


def transform_archives(archives: DataFrame, output: str | None = None) -> DataFrame:
    """Unpack, parse, join and uppercase each archive's files, overwriting its text output."""
    folder = OutputFolder(archives.sparkSession, output)
    unpacked = stage_archives(archives, folder)
    problems = get_archive_statuses(unpacked).dropna(subset="problem")
    lines, _ = run_concurrently(
        folder.spark,
        lambda: publish(build_archive_lines(unpacked), folder, "transformed"),
        lambda: folder.replace("reports/archive_problems", problems),
    )
    return lines


def find_duplicate_archives(archives: DataFrame) -> DataFrame:
    """Flag intact archives whose toll files contain the same lines, regardless of packaging.

    Only three hashes per archive are shuffled. The earliest received archive is the original.
    """
    listing = unpack(archives, FILE_NAMES, keep_bytes=False)
    unpacked = Unpacked(materialize(listing.rows))
    members = unpacked.members().withColumnRenamed("member", "file_name")
    fingerprints = (
        unpacked.archives()
        .filter(col("damage").isNull())
        .join(
            pivot_by_file(members, ["archive_id"], col("lines_sha256")),
            "archive_id",
            "left",
        )
        .select("archive_id", "received_at", *PARTS)
    )
    originals = fingerprints.groupBy(*PARTS).agg(
        F.min(struct("received_at", "archive_id"))["archive_id"].alias("original_id"),
        count("*").alias("copies"),
    )
    is_duplicate = col("archive_id") != col("original_id")
    return join_lookup(fingerprints, originals, PARTS).select(
        "archive_id", "original_id", "copies", is_duplicate.alias("is_repeat")
    )


def toll_archive_etl(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the toll job end to end on all archives and return the written lines."""
    return transform_archives(read_table(spark, data_dir, "toll_archives"), output)


def toll_unpack_archives(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Unpack every archive into the staging table, report corrupt archives and list the members."""
    folder = OutputFolder(spark, output)
    unpacked = stage_archives(read_table(spark, data_dir, "toll_archives"), folder)
    corrupt = unpacked.archives().dropna(subset="damage").select("archive_id", "damage")
    folder.replace("reports/damaged_archives", corrupt)
    return unpacked.members().drop("lines_sha256")


def toll_repeated_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect duplicate archives so that their passages are not double-counted."""
    return find_duplicate_archives(read_table(spark, data_dir, "toll_archives"))
