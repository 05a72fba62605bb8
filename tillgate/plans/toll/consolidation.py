"""Extract fields from unpacked toll files and join the files by line number."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    lit,
    regexp_extract,
    substr,
    substring_index,
    when,
)

from tillgate.filesystem import FileSystem
from tillgate.functions.text import upper_ascii
from tillgate.plans.toll import layout
from tillgate.plans.toll.layout import PAYMENT, PLAZA, VEHICLE, TollFile
from tillgate.sinks.output import OutputFolder
from tillgate.sinks.text import write_lines
from tillgate.sources.tables import read_table
from tillgate.sources.text_lines import read_numbered_lines


def extract_fields(lines: DataFrame, file: TollFile) -> DataFrame:
    """Extract the selected fields from each line of ``file`` as comma-separated text."""
    return layout.normalize_delimiters(lines.filter(file.owns_line())).select(
        "delivery_id", "line_no", layout.extract(file).alias("extracted")
    )


def consolidate(lines: DataFrame, delivery: str = "delivery_id") -> DataFrame:
    """Combine each delivery's three extracts by line number, padding the shorter files."""
    files_present = count("*").cast("int").alias("files_present")
    return layout.pivot_by_file(
        layout.normalize_delimiters(lines),
        [delivery, "line_no"],
        layout.by_file(layout.extract),
        files_present,
    ).select(
        delivery, "line_no", layout.concat_extracts().alias("line"), "files_present"
    )


def transform(lines: DataFrame, delivery: str = "delivery_id") -> DataFrame:
    """Build the toll job's output by consolidating lines and uppercasing ASCII letters."""
    return consolidate(lines, delivery).select(
        delivery, "line_no", upper_ascii(col("line")).alias("line")
    )


def publish(lines: DataFrame, folder: OutputFolder, name: str) -> DataFrame:
    """Overwrite the table ``name`` and its text export ``text/<name>``, and return the table.

    The first two columns of ``lines`` must be the delivery ID and the sort key within a delivery.
    """
    stored_df = folder.replace(name, lines)
    write_lines(stored_df, folder.path(f"text/{name}"), *lines.columns[:2])
    return stored_df


def read_delivery_folders(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read toll lines from ``<landing_dir>/<delivery_id>/<file_name>``.

    The delivery ID is the path of the file's folder relative to ``landing_dir``, or "." for files
    directly in ``landing_dir``.
    """
    prefix = FileSystem(spark, landing_dir).qualified(landing_dir).rstrip("/") + "/"
    relative_dir = regexp_extract(
        substr("path", lit(len(prefix) + 1)), r"(?s)\A(.*)/", 1
    )
    file_name = substring_index("path", "/", -1)
    delivery_id = when(relative_dir != "", relative_dir).otherwise(".")
    pattern = "{" + ",".join(layout.FILE_NAMES) + "}"
    return read_numbered_lines(spark, landing_dir, pattern).select(
        delivery_id.alias("delivery_id"),
        file_name.alias("file_name"),
        "line_no",
        "line",
    )


def transform_text_files(
    spark: SparkSession, landing_dir: str, output: str | None = None
) -> DataFrame:
    """Run the toll job on plain text files of any size, joining them by line number alone."""
    lines = transform(read_delivery_folders(spark, landing_dir))
    return publish(lines, OutputFolder(spark, output), "transformed")


def toll_extract_vehicle_fields(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the first four comma-separated fields of each vehicle line."""
    return _write_extract(spark, data_dir, output, VEHICLE)


def toll_extract_plaza_fields(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write fields 5-7 of each tab-separated plaza line as comma-separated text."""
    return _write_extract(spark, data_dir, output, PLAZA)


def toll_extract_payment_fields(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write fields 11-12 of each space-padded payment line as comma-separated text."""
    return _write_extract(spark, data_dir, output, PAYMENT)


def toll_consolidate_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each delivery's three extracts joined by line number, padding the shorter files."""
    lines = consolidate(read_table(spark, data_dir, "toll_lines"))
    return publish(lines, OutputFolder(spark, output), "consolidated")


def _write_extract(
    spark: SparkSession, data_dir: str, output: str | None, file: TollFile
) -> DataFrame:
    extracted_df = extract_fields(read_table(spark, data_dir, "toll_lines"), file)
    lines = extracted_df.withColumnRenamed("extracted", "line")
    stored_df = publish(lines, OutputFolder(spark, output), f"{file.part}_fields")
    return stored_df.withColumnRenamed("line", "extracted")
