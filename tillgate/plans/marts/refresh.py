"""Jobs that build the revenue-by-gender mart: full rebuild, incremental refresh and preview."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull, xxhash64

from tillgate.operators.joins import join_null_safe
from tillgate.plans import FIRST_RUN_DATE
from tillgate.plans.marts.gender import revenue_by_gender
from tillgate.plans.retail.loads import filter_transactions_for_run, stage_all_dates
from tillgate.plans.retail.lookups import Lookups
from tillgate.plans.retail.run_log import INITIAL_MODE
from tillgate.plans.retail.transform import to_fact_rows, stage
from tillgate.plans.retail.warehouse import Warehouse
from tillgate.schemas import STAGING_COLUMNS
from tillgate.sinks.atomic import LoadId
from tillgate.sources.tables import read_table


def retail_gender_mart(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rebuild the revenue-by-gender mart from the full fact table."""
    return Warehouse.from_stored_fact(spark, data_dir, output).mart().rebuild()


def retail_mart_preview(
    spark: SparkSession, data_dir: str, run_date: dt.date = FIRST_RUN_DATE
) -> DataFrame:
    """Preview the mart for an initial load in one query plan, without writing warehouse tables."""
    transactions = read_table(spark, data_dir, "customer_transaction")
    history = filter_transactions_for_run(transactions, INITIAL_MODE, run_date)
    return revenue_by_gender(
        to_fact_rows(stage(history, Lookups.from_tables(spark, data_dir)))
    )


def mart_incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    deliveries: int = 2,
) -> DataFrame:
    """Append a load, refresh the mart incrementally, and return the totals before and after.

    A load is identified by a checksum of its staged rows, so different input gets a new load id.
    The load is submitted ``deliveries`` times to simulate retries, and is applied only once.
    """
    warehouse = Warehouse.from_stored_fact(spark, data_dir, output)
    previous_totals = warehouse.mart().refresh()
    version_before = warehouse.fact().version
    row_hash = xxhash64(*STAGING_COLUMNS, *map(isnull, STAGING_COLUMNS))
    checksum = F.sum(row_hash.cast("decimal(28, 0)")).cast("string").alias("checksum")
    staged = stage_all_dates(warehouse, data_dir, checksum)
    load_id = LoadId(f"{staged.count} rows with checksum {staged.figures['checksum']}")
    for _ in range(deliveries):
        warehouse.append_unseen(staged.rows, load_id)
        warehouse.mart().refresh()

    added_totals = revenue_by_gender(warehouse.fact().appended_since(version_before))
    totals = warehouse.mart().read()
    for name, df in (
        ("previous_total", previous_totals),
        ("added_total", added_totals),
    ):
        totals = join_null_safe(totals, df.toDF("gender", name), ["gender"])
    return totals.select(
        "gender", "previous_total", "added_total", "total_transactions"
    )
