"""Data quality checks and repairs for the positional join, which needs complete, aligned files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    struct,
    when,
)

from tillgate.functions.text import count_fields, upper_ascii
from tillgate.operators.joins import join_lookup, materialize_lookup
from tillgate.plans.toll import layout
from tillgate.plans.toll.consolidation import publish
from tillgate.plans.toll.layout import PARTS, TOLL_FILES, VEHICLE, TollFile
from tillgate.sinks.output import OutputFolder
from tillgate.sources.tables import read_table

_RECORD_KEY = ("delivery_id", "record_no")


def summarize_deliveries(lines: DataFrame) -> DataFrame:
    """Return each delivery's line count per file, padded line count and overall ``status``."""
    line_counts = [col(f"{part}_lines") for part in PARTS]
    files_present = sum(col(part) for part in PARTS)
    status = (
        when(least(*line_counts) == 0, "missing_file")
        .when(col("padded_lines") > 0, "uneven")
        .otherwise("ok")
    )
    return (
        lines.groupBy("delivery_id", "line_no")
        .agg(
            *(count_if(file.owns_line()).alias(file.part) for file in TOLL_FILES),
            count("*").alias("all_files"),
        )
        .groupBy("delivery_id")
        .agg(
            *(F.sum(part).alias(f"{part}_lines") for part in PARTS),
            F.sum(col("all_files") - files_present).alias("other_lines"),
            count_if(files_present.between(1, len(PARTS) - 1)).alias("padded_lines"),
        )
        .withColumn("status", status)
    )


def find_malformed_lines(lines: DataFrame) -> DataFrame:
    """Return lines that would shift or drop output columns, with the first matching ``reason``."""
    unpadded = col("unpadded")
    field_count = col("field_count")

    def get_failure_reason(file: TollFile) -> Column:
        field_count_reason = when(field_count == 1, "no_delimiter").when(
            field_count < file.last, "too_few_fields"
        )
        if file is VEHICLE:
            return field_count_reason.when(unpadded.contains('"'), "quoted")
        separator_pattern = "[" + ", ".replace(file.delimiter, "") + "]"
        return field_count_reason.when(
            file.kept(unpadded).rlike(separator_pattern), "value_splits"
        )

    # Use explode to drop rows with a null reason. An equivalent filter would be pushed below the
    # projections, repeating the delimiter normalization and field count for every check.
    exploded_reason = explode(when(col("reason").isNotNull(), array("reason")))
    return (
        layout.normalize_delimiters(layout.filter_toll_files(lines))
        .withColumn(
            "field_count",
            layout.by_file(lambda file: count_fields(unpadded, file.delimiter)),
        )
        .withColumn("reason", layout.by_file(get_failure_reason))
        .select(
            "delivery_id",
            "file_name",
            "line_no",
            exploded_reason.alias("reason"),
            field_count,
            "line",
        )
    )


def find_misaligned_lines(lines: DataFrame) -> DataFrame:
    """Return the line positions where a delivery's files have mismatched record numbers."""
    return (
        layout.pivot_by_file(lines, ["delivery_id", "line_no"], _record_no())
        .filter(least(*PARTS) < greatest(*PARTS))
        .withColumnsRenamed({part: f"{part}_record" for part in PARTS})
    )


def realign(lines: DataFrame) -> DataFrame:
    """Join each delivery's files on record number instead of position.

    If a file has duplicate record numbers, keep the first occurrence and set ``has_repeats``.
    """
    keyed_df = lines.withColumn("record_no", _record_no()).dropna(subset="record_no")
    candidate = struct("line_no", layout.by_file(layout.extract).alias("piece"))
    files_present = sum(col(part).isNotNull().cast("int") for part in PARTS)
    return (
        layout.pivot_by_file(
            layout.normalize_delimiters(keyed_df),
            _RECORD_KEY,
            candidate,
            count("*").alias("lines"),
        )
        .select(
            *_RECORD_KEY,
            *(col(part)["line_no"].alias(f"{part}_line_no") for part in PARTS),
            layout.concat_extracts([col(part)["piece"] for part in PARTS]).alias(
                "line"
            ),
            (col("lines") > files_present).alias("has_repeats"),
        )
        .withColumn("line", upper_ascii(col("line")))
    )


def find_discarded_lines(lines: DataFrame, realigned_df: DataFrame) -> DataFrame:
    """Return the lines that ``realign`` drops for a missing or duplicate record number."""
    first_occurrences = realigned_df.filter("has_repeats").drop("line", "has_repeats")
    keyed_df = layout.filter_toll_files(lines).withColumn("record_no", _record_no())
    first_line_no = layout.by_file(lambda file: col(f"{file.part}_line_no"))
    reason = when(col("record_no").isNull(), "no_record_number").when(
        col("line_no") > first_line_no, "repeated_record"
    )
    return (
        join_lookup(keyed_df, materialize_lookup(first_occurrences), _RECORD_KEY)
        .select(*lines.columns, reason.alias("reason"))
        .dropna(subset="reason")
    )


def toll_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each delivery has all three files and that their line counts match."""
    return summarize_deliveries(read_table(spark, data_dir, "toll_lines"))


def toll_malformed_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine lines that would silently shift or drop columns in the nine-field output."""
    malformed_df = find_malformed_lines(read_table(spark, data_dir, "toll_lines"))
    return OutputFolder(spark, output).replace(
        "quarantine/malformed_lines", malformed_df
    )


def toll_alignment_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find positions where joining by line number would combine different toll passages."""
    return find_misaligned_lines(read_table(spark, data_dir, "toll_lines"))


def toll_realign_by_record(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Repair deliveries with missing, duplicate or header lines, and write them in record order."""
    folder = OutputFolder(spark, output)
    lines = read_table(spark, data_dir, "toll_lines")
    realigned_df = publish(realign(lines), folder, "realigned")
    folder.replace("quarantine/unused_lines", find_discarded_lines(lines, realigned_df))
    return realigned_df.drop("has_repeats")


def _record_no() -> Column:
    return layout.by_file(lambda file: file.record_no(col("line")))
