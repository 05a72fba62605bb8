"""Maintain the user directory from saved user service responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillgate.functions.text import full_name
from tillgate.operators.upsert import ValidatedChanges, validate_changes, upsert
from tillgate.sinks.output import OutputFolder
from tillgate.sources.tables import read_table
from tillgate.sources.user_documents import (
    summarise_responses,
    usable_users,
    user_elements,
    user_problems,
)


def validate_user_changes(users: DataFrame) -> ValidatedChanges:
    """Validate fetched users, dropping exact duplicates and rejecting ids whose names conflict."""
    return validate_changes(
        users.select("id", "first_name", "last_name").distinct(), ["id"]
    )


def merge_directory(directory: DataFrame, accepted_changes: DataFrame) -> DataFrame:
    """Upsert changes column by column, adding each user's ``full_name`` and upsert ``action``."""
    return upsert(directory, accepted_changes, ["id"]).select(
        *directory.columns,
        full_name(col("first_name"), col("last_name")).alias("full_name"),
        "action",
    )


def read_user_documents(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse saved responses into one row per user, reporting invalid bodies and missing ids."""
    return _read_users(
        read_table(spark, data_dir, "user_responses"), OutputFolder(spark, output)
    )


def audit_user_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a status to each saved response to distinguish failed pages from empty ones."""
    return summarise_responses(read_table(spark, data_dir, "user_responses"))


def upsert_user_directory(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert newly fetched users into the directory, and report the rejected ids."""
    folder = OutputFolder(spark, output)
    changes = validate_user_changes(
        _read_users(read_table(spark, data_dir, "user_responses"), folder)
    )
    folder.replace("reports/rejected_users", changes.rejected)
    directory = read_table(spark, data_dir, "master_user")
    return folder.replace(
        "user_directory", merge_directory(directory, changes.accepted)
    )


def _read_users(responses: DataFrame, folder: OutputFolder) -> DataFrame:
    parsed_df = folder.replace("decoded_users", user_elements(responses))
    folder.replace("reports/response_problems", user_problems(parsed_df))
    return usable_users(parsed_df)
