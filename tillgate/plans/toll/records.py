"""Parse toll passages into typed records and build the toll data marts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    get,
    lit,
    nullif,
    size,
    struct,
    when,
)

from tillgate.functions.text import split_fields, strip_carriage_returns, upper_ascii
from tillgate.functions.times import parse_clock_text, time_bucket_start
from tillgate.operators.joins import join_lookup
from tillgate.plans.toll.archives import build_archive_lines, stage_archives
from tillgate.plans.toll.layout import (
    PAYMENT,
    PLAZA,
    VEHICLE,
    pivot_by_file,
    by_file,
    normalize_delimiters,
)
from tillgate.session import materialize
from tillgate.sinks.output import OutputFolder
from tillgate.sources.tables import read_table

# The nine fields of the consolidated line, grouped by source file.
_FIELDS_BY_FILE = {
    VEHICLE: ("record_no", "passed_at", "vehicle_no", "vehicle_type"),
    PLAZA: ("axles", "plaza_id", "plaza_code"),
    PAYMENT: ("payment_code", "vehicle_code"),
}
_FIELD_NAMES = [name for names in _FIELDS_BY_FILE.values() for name in names]


def typed_records(lines: DataFrame) -> DataFrame:
    """Parse one record per delivery and line number. Missing, empty or unparsable fields are null.

    Each file is split on its own delimiter, so a stray space or comma does not shift other columns.
    """
    cleaned_df = normalize_delimiters(
        lines.withColumn("line", strip_carriage_returns(col("line")))
    )
    selected_fields = by_file(lambda file: file.kept(col("unpadded")))
    field_arrays = {
        file.part: split_fields(upper_ascii(col(file.part)), file.delimiter)
        for file in _FIELDS_BY_FILE
    }
    field_cols = (
        nullif(get(file.part, index), lit("")).alias(name)
        for file, names in _FIELDS_BY_FILE.items()
        for index, name in enumerate(names)
    )
    return (
        pivot_by_file(cleaned_df, ["delivery_id", "line_no"], selected_fields)
        .withColumns(field_arrays)
        .select("delivery_id", "line_no", *field_cols)
        .withColumns(
            {
                name: _parse_digits(col(name))
                for name in ("record_no", "axles", "plaza_id")
            }
        )
        .withColumn("passed_at", parse_clock_text(col("passed_at")))
    )


def hourly_traffic(records: DataFrame) -> DataFrame:
    """Aggregate passages, distinct vehicles and total axles by plaza, hour and vehicle type."""
    hour_start = time_bucket_start(col("passed_at"), 60).alias("hour_start")
    return records.groupBy("plaza_id", hour_start, "vehicle_type").agg(
        count("*").alias("passages"),
        count_distinct("vehicle_no").alias("vehicles"),
        F.sum("axles").alias("axles"),
    )


def repeated_passages(records: DataFrame) -> DataFrame:
    """Find duplicate passages by plaza, vehicle and time, along with the first occurrence to keep."""
    passage_key = ["plaza_id", "vehicle_no", "passed_at"]
    return (
        records.dropna(subset=passage_key)
        .groupBy(*passage_key)
        .agg(
            count("*").alias("copies"),
            (F.min("delivery_id") < F.max("delivery_id")).alias("across_deliveries"),
            F.min(struct("delivery_id", "line_no")).alias("first"),
        )
        .filter(col("copies") > 1)
        .select(*passage_key, "copies", "across_deliveries", "first.*")
    )


def count_payments(output_lines: DataFrame) -> DataFrame:
    """Count passages by ``plaza`` and ``payment_code``. Lines without nine fields get null keys."""
    fields = col("fields")

    def get_field(name: str) -> Column:
        return when(size(fields) == len(_FIELD_NAMES), fields[_FIELD_NAMES.index(name)])

    return (
        output_lines.select(split_fields(col("line"), ",").alias("fields"))
        .groupBy(
            get_field("plaza_id").alias("plaza"),
            get_field("payment_code").alias("payment_code"),
        )
        .agg(count("*").alias("passages"))
    )


def payment_shares(payment_counts: DataFrame) -> DataFrame:
    """Compute each payment code's ``share`` of passages per plaza from ``count_payments`` output."""
    valid_counts = payment_counts.dropna(subset="plaza")
    plaza_totals = valid_counts.groupBy("plaza").agg(F.sum("passages").alias("total"))
    return join_lookup(valid_counts, plaza_totals, ["plaza"]).select(
        *payment_counts.columns, (col("passages") / col("total")).alias("share")
    )


def toll_typed_records(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rebuild the table of toll records with named, typed columns."""
    records = typed_records(read_table(spark, data_dir, "toll_lines"))
    return OutputFolder(spark, output).replace("toll_records", records)


def toll_plaza_hourly_traffic(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rebuild the mart of passages per plaza, hour and vehicle type from raw toll lines."""
    traffic_df = hourly_traffic(
        typed_records(read_table(spark, data_dir, "toll_lines"))
    )
    return OutputFolder(spark, output).replace("marts/plaza_hourly_traffic", traffic_df)


def toll_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate passages that would be billed twice, within or across deliveries."""
    return repeated_passages(typed_records(read_table(spark, data_dir, "toll_lines")))


def toll_payment_mix(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rebuild the mart of passages per plaza and payment code from compressed archives."""
    folder = OutputFolder(spark, output)
    unpacked_df = stage_archives(read_table(spark, data_dir, "toll_archives"), folder)
    payment_counts = materialize(count_payments(build_archive_lines(unpacked_df)))
    malformed_count = coalesce(F.sum("passages"), lit(0)).alias(
        "lines_without_nine_fields"
    )
    folder.replace(
        "reports/irregular_lines",
        payment_counts.filter(col("plaza").isNull()).agg(malformed_count),
    )
    return folder.replace("marts/payment_mix", payment_shares(payment_counts))


def _parse_digits(text: Column) -> Column:
    return when(text.rlike(r"\A[0-9]{1,18}\z"), text.try_cast("long"))
