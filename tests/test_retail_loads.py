import datetime as dt
from dataclasses import replace
from pathlib import Path

import pytest

from tests.support import brute_force
from tests.support.builders import (
    make_gender_xml,
    july,
    make_master_workbook,
    make_sale,
    make_users_json,
    write_tables,
)
from tests.support.compare import (
    assert_matches_sql,
    assert_same_rows,
    rows_of,
    create_duckdb_views,
)
from tillgate.jobs import JOBS
from tillgate.plans.marts.gender import revenue_by_gender
from tillgate.plans.master.files import WorkbookError
from tillgate.plans.retail import catch_up, loads, maintenance, transform
from tillgate.plans.retail.loads import (
    RetailSources,
    init_run_report,
    load_from_landing,
)
from tillgate.plans.retail.lookups import Lookups
from tillgate.plans.retail.warehouse import Warehouse
from tillgate.sinks.atomic import AtomicTable
from tillgate.specs import spec_sql

STAGED_SQL = (
    f"SELECT {spec_sql('fact_columns')} FROM ({spec_sql('retail_stage_transactions')})"
)
BACKFILL_SQL = spec_sql("retail_backfill_days")


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory) -> RetailSources:
    """Build a retail dataset small enough to compute the expected results by hand."""
    initial = make_master_workbook(
        category=[(1, "Books"), (2, "Food & Beverage"), (3, "Toys & Games")]
    )
    changes = make_master_workbook(
        category=[(1, None), (4, "Shoes"), (5, "This"), (5, "That")]
    )
    data_dir = write_tables(
        tmp_path_factory.mktemp("shop"),
        customer_transaction=[
            make_sale("I1", 15, "10.5", quantity=2),
            make_sale("I1", 15, "10.5", quantity=2),
            make_sale("I2", 16, "20", user_id=2, gender_id=2, category_id=2),
            make_sale(
                "I3", 16, "2.5", user_id=9, gender_id=3, category_id=3, quantity=4
            ),
            make_sale("I4", 16, "0"),
            make_sale("I5", 16, "NaN"),
            make_sale("I5", 16, "4,50"),
            make_sale("I2", 17, "99", user_id=2, gender_id=2),
            make_sale("I6", 17, "5", category_id=4, quantity=3),
            make_sale("I6", 17, "5"),
            make_sale(None, 17, "1"),
            make_sale("I7", 18, "7"),
        ],
        master_files=[
            ("initial/Master_Data.xlsx", initial),
            ("initial/Master_Gender.xml", make_gender_xml((1, "Female"), (2, "Male"))),
            ("daily/2023-07-17/Master_Data.xlsx", changes),
        ],
        user_responses=[
            (1, "page", make_users_json((1, "Ana", "Lee"), (2, "Bo", "Kim")))
        ],
    )
    return RetailSources.from_tables(spark, data_dir)


def test_scheduled_load_runs_initial_load_once_then_daily_loads(spark, shop, output):
    for minute in (30, 35, 40):
        run_time = dt.datetime(2023, 7, 17, 14, minute)
        report = load_from_landing(shop, Warehouse(spark, output), july(17), run_time)

    warehouse = Warehouse(spark, output)
    assert_same_rows(
        warehouse.run_log().read().drop("run_date", "gaps", "failed_path", "message"),
        [
            (1, "2023-07-17 14:30:00", "initial", "success", 3, 3, 3, 51.0, 1, 2, 0),
            (2, "2023-07-17 14:35:00", "daily", "success", 4, 3, 6, 72.0, 2, 2, 0),
            (3, "2023-07-17 14:40:00", "daily", "success", 4, 1, 7, 73.0, 3, 2, 0),
        ],
    )
    assert "2023-07-17 14:40:00" in report.message
    assert_same_rows(
        warehouse.fact().read().select("invoice_no", "full_name", "gender", "category"),
        [
            ("I1", "Ana Lee", "Female", "Books"),
            ("I2", "Bo Kim", "Male", "Food and Beverage"),
            ("I3", None, None, "Toys & Games"),
            ("I6", "Ana Lee", "Female", "Shoes"),
            ("I6", "Ana Lee", "Female", "Books"),
            *[(None, "Ana Lee", "Female", "Books")] * 2,
        ],
    )
    assert_same_rows(
        warehouse.mart().read(), [("Female", 43.0), ("Male", 20.0), (None, 10.0)]
    )
    unparseable_df = spark.read.parquet(f"{output}/quarantine/unreadable_prices")
    assert_same_rows(
        unparseable_df.select("price", "run"), [("4,50", "initial-2023-07-17")]
    )
    rejected_df = spark.read.parquet(f"{output}/quarantine/rejected_changes")
    assert_same_rows(rejected_df.select("id", "label"), [(5, "This"), (5, "That")])


def test_missing_workbook_is_reported_and_initial_load_stays_pending(
    spark, shop, output
):
    warehouse = Warehouse(spark, output)
    without_workbooks = RetailSources(
        shop.transactions, shop.files.limit(0), shop.responses
    )
    with pytest.raises(WorkbookError, match="missing file: initial/Master_Data.xlsx"):
        load_from_landing(without_workbooks, warehouse, july(17))
    reports_df = warehouse.run_log().read().select("status", "failed_path")
    assert_same_rows(reports_df, [("error", "initial/Master_Data.xlsx")])
    assert warehouse.fact().version == 0
    assert warehouse.run_log().next_mode() == "initial"


def test_rolled_back_load_is_removed_from_fact_and_mart_and_can_be_rerun(
    spark, tmp_path, output
):
    data_dir = write_tables(
        tmp_path / "tables",
        stored_fact=[make_sale(None, 17, 1.0)],
        customer_transaction=[make_sale("A", 17), make_sale(None, 17, "1")]
        + [make_sale("A", 18), make_sale("B", 18, "5")],
    )
    remaining_df = catch_up.retail_undo_load(spark, data_dir, output).select(
        "load_no", "invoice_no"
    )
    assert_same_rows(remaining_df, [(2, None), (3, "B"), (4, "A"), (4, None)])

    warehouse = Warehouse(spark, output)
    assert_same_rows(warehouse.mart().totals(), [(None, 18.0, 5)])
    assert [warehouse.undo(load_no) for load_no in (1, 3)] == [0, 1]
    assert_same_rows(warehouse.mart().totals(), [(None, 13.0, 4)])
    assert_same_rows(warehouse.undone_loads().read(), [(1, 2), (1, 0), (3, 1)])


@pytest.mark.usefixtures("nothing_fits_broadcast")
def test_empty_load_reports_zero_rows(spark, tmp_path, output):
    data_dir = write_tables(tmp_path / "tables")
    warehouse = Warehouse.from_stored_fact(spark, data_dir, output)
    empty_df = RetailSources.from_tables(spark, data_dir).transactions.limit(0)
    lookups = Lookups.from_tables(spark, data_dir)
    report = loads.run_load(
        empty_df, lambda _: lookups, warehouse, init_run_report(warehouse, july(17))
    )
    assert (report.staged_rows, report.row_processed, report.fact_rows) == (0, 0, 0)


def test_null_label_is_restored_only_when_lookup_is_unambiguous(
    spark, tmp_path, output
):
    users_json = make_users_json(
        *[(1, "Ana", "Lee")] * 2, (1, None, "X"), (2, "B", "K"), (2, "B", "K ")
    )
    stored_rows = [make_sale("fill", price=1.0)] * 2 + [
        make_sale("stay", price=2.0, full_name="", gender="old"),
        make_sale("several", price=4.0, user_id=2, gender_id=2),
        make_sale("no id", price=8.0, user_id=None, gender_id=None),
        make_sale("half", price=16.0, user_id=3),
    ]
    gender_xml = make_gender_xml(
        (1, "F"), (1, ""), (2, "M"), (2, "m"), ("x", "unknown")
    )
    data_dir = write_tables(
        tmp_path / "tables",
        stored_fact=stored_rows,
        master_files=[("initial/Master_Gender.xml", gender_xml)],
        user_responses=[(1, "page", users_json)],
    )
    fact_df = maintenance.fact_restore_labels(spark, data_dir, output)
    assert_same_rows(
        fact_df.select("invoice_no", "full_name", "gender"),
        [("fill", "Ana Lee", "F")] * 2
        + [("stay", "", "old"), ("half", None, "F")]
        + [("several", None, None), ("no id", None, None)],
    )
    assert_same_rows(
        spark.read.parquet(f"{output}/reports/restored_labels"), [(2, 3, 3, 2)]
    )
    mart_df = Warehouse(spark, output).mart().read()
    assert_same_rows(mart_df, [("F", 18.0), ("old", 2.0), (None, 12.0)])


def test_append_and_compaction_report_row_counts(spark, awkward_dir, output):
    appended_count = loads.retail_append_new_invoices(
        spark, awkward_dir, output
    ).count()
    assert_same_rows(
        spark.read.parquet(f"{output}/reports/appended_rows"), [(appended_count,)]
    )

    null_key_rows = rows_of(
        Warehouse(spark, output).fact().read().filter("invoice_no IS NULL")
    )
    maintenance.fact_compact_reloads(spark, awkward_dir, output)
    (removed_count,) = spark.read.parquet(f"{output}/reports/removed_rows").first()
    assert removed_count == len(null_key_rows) - len(set(null_key_rows)) > 0


def test_merge_corrections_quarantines_null_key_rows_and_rebuilds_mart(
    spark, awkward_dir, output
):
    fact_df = maintenance.fact_merge_corrections(spark, awkward_dir, output)
    null_key_rows = (
        create_duckdb_views(awkward_dir)
        .sql(f"{STAGED_SQL} WHERE invoice_no IS NULL")
        .fetchall()
    )
    quarantined_df = spark.read.parquet(f"{output}/quarantine/no_invoice_number").drop(
        "run"
    )
    assert_same_rows(quarantined_df, null_key_rows)
    assert_same_rows(Warehouse(spark, output).mart().read(), revenue_by_gender(fact_df))


def test_initial_load_matches_staging_sql_over_parsed_files(spark, data_dir):
    conn = brute_force.tables_from_landed_files(data_dir)
    expected_sql = f"{STAGED_SQL} WHERE invoice_date < DATE '2023-07-17'"
    assert_matches_sql(loads.retail_initial_load(spark, data_dir), conn, expected_sql)


def test_daily_load_appends_run_date_rows_to_stored_fact(spark, data_dir):
    conn = brute_force.tables_from_landed_files(data_dir)
    expected_sql = f"FROM stored_fact UNION ALL FROM ({BACKFILL_SQL}) WHERE invoice_date = '2023-07-17'"
    assert_matches_sql(loads.retail_daily_load(spark, data_dir), conn, expected_sql)


def test_rerun_appends_only_rows_with_null_invoice_number(spark, awkward_dir, output):
    first, second, third = sorted(
        loads.retail_auto_load(spark, awkward_dir, output).collect()
    )
    null_key_count = (
        spark.read.parquet(f"{output}/staging").filter("invoice_no is null").count()
    )
    assert (first[:2], second[:2], third[:2]) == (
        (1, "initial"),
        (2, "daily"),
        (3, "daily"),
    )
    assert first.staged_rows == first.row_processed == first.fact_rows
    assert second.staged_rows == third.staged_rows
    assert (
        third.row_processed == third.fact_rows - second.fact_rows == null_key_count > 0
    )


def test_days_with_invalid_workbook_fail_without_blocking_later_days(
    spark, data_dir, output
):
    files = dict(brute_force.read_table_rows(data_dir, "master_files"))
    paths = {july(day): f"daily/{july(day)}/Master_Data.xlsx" for day in range(17, 32)}
    failed_days = {
        d
        for d, path in paths.items()
        if len(brute_force.parse_master_sheets(files.get(path, b""))) < 3
    }
    conn = brute_force.tables_from_landed_files(data_dir)
    conn.execute(
        "CREATE TABLE on_good_days AS FROM customer_transaction WHERE invoice_date NOT IN ?",
        [list(failed_days)],
    )
    conn.execute("CREATE OR REPLACE VIEW customer_transaction AS FROM on_good_days")
    counts = dict(conn.sql(BACKFILL_SQL).aggregate("invoice_date, count(*)").fetchall())
    expected = []
    fact_count = len(conn.table("stored_fact"))
    for day, path in paths.items():
        fact_count += counts.get(day, 0)
        outcome = ("error", path) if day in failed_days else ("success", None)
        expected.append((day, *outcome, counts.get(day, 0), fact_count))

    reports_df = catch_up.retail_daily_run_reports(spark, data_dir, output)
    assert_same_rows(reports_df.drop("message"), expected)
    assert all(
        str(r.failed_path or r.row_processed) in r.message for r in reports_df.collect()
    )
    warehouse = Warehouse(spark, output)
    assert_same_rows(
        warehouse.mart().read(), revenue_by_gender(warehouse.fact().read())
    )


def test_date_range_defaults_to_end_of_month():
    assert catch_up.date_range(july(30)) == [july(30), july(31)]
    assert catch_up.date_range(july(2), july(2)) == [july(2)]
    with pytest.raises(ValueError, match="before it starts"):
        catch_up.date_range(july(2), july(1))


def test_crashed_load_exposes_no_partial_append_and_logs_no_success(
    spark, awkward_dir, output
):
    transactions_df = RetailSources.from_tables(spark, awkward_dir).transactions
    lookups = Lookups.from_tables(spark, awkward_dir)
    warehouse = Warehouse(spark, output)

    def simulate_crash(*_, **__):
        raise SystemExit

    for crash_point, committed in (
        ((AtomicTable, "_publish"), False),
        ((Warehouse, "replace_mart"), True),
    ):
        with pytest.MonkeyPatch.context() as patch, pytest.raises(SystemExit):
            patch.setattr(*crash_point, simulate_crash)
            loads.run_load(
                transactions_df,
                lambda _: lookups,
                warehouse,
                init_run_report(warehouse, july(17)),
            )
        assert spark.read.parquet(f"{output}/fact/data/*").count() > 0
        staged_count = spark.read.parquet(f"{output}/staging").count()
        assert warehouse.fact().read().count() == (staged_count if committed else 0)
        assert warehouse.run_log().next_mode() == "initial"


@pytest.mark.parametrize("name", [name for name in JOBS if name.startswith("fact_")])
def test_fact_rewrite_is_idempotent(spark, awkward_dir, output, name):
    first_run_rows = rows_of(JOBS[name](spark, awkward_dir, output))
    assert_same_rows(JOBS[name](spark, awkward_dir, output), first_run_rows)


def test_validation_either_accepts_or_quarantines_each_row(spark, awkward_dir, output):
    transform.validate_transactions(spark, awkward_dir, output)
    validated = create_duckdb_views(awkward_dir).sql(spec_sql("validate_transactions"))
    for table, operator in (
        ("accepted_transactions", "="),
        ("quarantine/unusable_prices", "<>"),
    ):
        expected = validated.filter(f"price_status {operator} 'ok'").fetchall()
        assert_same_rows(spark.read.parquet(f"{output}/{table}"), expected)
