from pathlib import Path

from tests.support.builders import july, make_sale, write_tables
from tests.support.compare import assert_same_rows
from tillgate.plans.marts.refresh import mart_incremental_refresh
from tillgate.plans.marts.revenue import (
    mart_daily_mall_revenue,
    refresh_daily_mall_partition,
)
from tillgate.plans.retail.warehouse import Warehouse
from tillgate.schemas import FACT_SCHEMA
from tillgate.sinks.output import OutputFolder
from tillgate.sources.tables import create_literal_df


def fact_rows(spark, *rows: dict):
    return create_literal_df(spark, rows, FACT_SCHEMA)


def test_incremental_refresh_reads_only_new_loads(spark, tmp_path, output):
    stored_rows = [
        make_sale("A", price=5.0, gender="F"),
        make_sale("B", price=1.0, gender="M", quantity=None),
    ]
    data_dir = write_tables(tmp_path, stored_fact=stored_rows)
    warehouse = Warehouse.from_stored_fact(spark, data_dir, output)
    assert_same_rows(warehouse.mart().refresh(), [("F", 5.0), ("M", None)])

    (tmp_path / "stored_fact.parquet").write_text("made unreadable for the test")
    warehouse.fact().append(fact_rows(spark, make_sale("C", price=2.0, gender="F")))
    warehouse.fact().append(fact_rows(spark, make_sale("D", price=3.0, gender=None)))
    for _ in range(2):
        assert_same_rows(
            warehouse.mart().refresh(), [("F", 7.0), ("M", None), (None, 3.0)]
        )


def test_fact_overwrite_triggers_full_refresh(spark, output):
    warehouse = Warehouse(spark, output)
    warehouse.fact().append(fact_rows(spark, make_sale("A", price=2.0, gender="F")))
    warehouse.mart().refresh()
    warehouse.fact().replace(fact_rows(spark, make_sale("A", price=3.0, gender="M")))
    assert_same_rows(warehouse.mart().refresh(), [("M", 3.0)])


def test_incremental_refresh_applies_new_load_and_skips_replayed_load(
    spark, tmp_path, output
):
    first_dir = write_tables(
        tmp_path / "1",
        customer_transaction=[make_sale("A", price="1"), make_sale(None)],
    )
    second_dir = write_tables(
        tmp_path / "2",
        customer_transaction=[make_sale("B", price="2"), make_sale(None)],
    )
    for data_dir, totals in (
        (first_dir, (None, 11.0, 11.0)),
        (second_dir, (11.0, 12.0, 23.0)),
        (first_dir, (23.0, None, 23.0)),
    ):
        assert_same_rows(
            mart_incremental_refresh(spark, data_dir, output), [(None, *totals)]
        )


def test_partition_refresh_leaves_other_partitions_untouched(spark, tmp_path, output):
    stored_rows = [
        make_sale("A", 1, 1.0),
        make_sale("B", 2, 2.0),
        make_sale("C", 3, 3.0),
        make_sale("D", None, 4.0),
    ]
    data_dir = write_tables(tmp_path, stored_fact=stored_rows)
    schema = mart_daily_mall_revenue(spark, data_dir, output).schema
    first_partition = Path(output, "marts/daily_mall_revenue/invoice_date=2023-07-01")
    files_before = sorted(first_partition.iterdir())

    folder = OutputFolder(spark, output)
    corrected_df = fact_rows(
        spark, make_sale("A", 1, 100.0), make_sale("B", 2, 20.0, shopping_mall_id=7)
    )
    refresh_daily_mall_partition(corrected_df, folder, july(2))
    refresh_daily_mall_partition(corrected_df, folder, july(3))

    mart_df = folder.read("marts/daily_mall_revenue", schema)
    expected = [(july(1), 1, 1.0), (july(2), 7, 20.0), (None, 1, 4.0)]
    assert_same_rows(
        mart_df.select("invoice_date", "shopping_mall_id", "revenue"), expected
    )
    assert sorted(first_partition.iterdir()) == files_before
