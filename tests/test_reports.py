"""Tests for the data quality reports that master data jobs write alongside their results."""

from collections import Counter

import pytest

from tests.support.builders import july, make_users_json, write_tables
from tests.support.compare import assert_same_rows, rows_of
from tillgate.jobs import JOBS
from tillgate.plans.master import files, users
from tillgate.plans.master.changes import SHEET_ROW_SCHEMA, read_sheet_rows


def test_malformed_gender_xml_is_reported(spark, awkward_dir, output):
    files.read_gender_xml(spark, awkward_dir, output)
    report_df = (
        spark.read.parquet(f"{output}/reports/document_problems")
        .dropna()
        .select("path")
    )
    assert_same_rows(report_df, [("daily/2023-07-18/Master_Gender.xml",)])


@pytest.mark.parametrize(
    ("name", "only_day"),
    [("upsert_master_dimensions", july(17)), ("master_cumulative_upsert", None)],
)
def test_same_day_changes_with_duplicate_ids_are_reported(
    spark, awkward_dir, output, name, only_day
):
    changes = rows_of(read_sheet_rows(spark, awkward_dir).dropna(subset="change_date"))
    rows = [row for row in changes if only_day in (None, row[3])]
    key_counts = Counter((dimension, id_, day) for dimension, id_, _, day in rows)
    expected = [row for row in rows if key_counts[row[0], row[1], row[3]] > 1]
    JOBS[name](spark, awkward_dir, output)
    report_df = spark.read.parquet(f"{output}/reports/rejected_changes").select(
        SHEET_ROW_SCHEMA.names
    )
    assert expected
    assert_same_rows(report_df, expected)


def test_rejected_users_and_invalid_responses_are_reported(spark, tmp_path, output):
    page = make_users_json(
        (1, "A", "B"), (1, "A", "C"), (2, "D", "E"), (2, "D", "E"), (None, "F", "G")
    )
    responses = [(1, "a", page), (2, "b", page[:-1]), (3, "c", "{}"), (4, "d", None)]
    users.upsert_user_directory(
        spark, write_tables(tmp_path, user_responses=responses), output
    )
    rejected_df = spark.read.parquet(f"{output}/reports/rejected_users")
    assert_same_rows(rejected_df, [(1, "A", "B"), (1, "A", "C")])
    assert_same_rows(
        spark.read.parquet(f"{output}/reports/response_problems"),
        [
            (1, 5, "user_without_id"),
            (2, None, "malformed"),
            (3, None, "no_users"),
            (4, None, "empty"),
        ],
    )
