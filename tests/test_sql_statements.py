"""Tests that each job with a SQL spec returns the same result as that SQL run in DuckDB."""

from pathlib import Path

import pytest

import tillgate
from tests.support.compare import assert_matches_sql, create_duckdb_views
from tillgate.jobs import JOBS
from tillgate.specs import spec_sql

JOBS_WITH_SQL = sorted(
    {path.stem for path in Path(tillgate.__path__[0]).rglob("*.sql")} & set(JOBS)
)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_sql_spec(spark, data_dir, name):
    assert_matches_sql(
        JOBS[name](spark, data_dir), create_duckdb_views(data_dir), spec_sql(name)
    )


@pytest.mark.usefixtures("nothing_fits_broadcast")
@pytest.mark.parametrize(
    "name",
    [
        "audit_invoice_conflicts",
        "fact_merge_corrections",
        "retail_backfill_days",
        "retail_load_funnel",
        "upsert_user_directory",
    ],
)
def test_job_matches_sql_spec_with_auto_broadcast_disabled(spark, awkward_dir, name):
    assert_matches_sql(
        JOBS[name](spark, awkward_dir), create_duckdb_views(awkward_dir), spec_sql(name)
    )
