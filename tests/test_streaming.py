"""Streaming job tests. Each input file restarts the job, and batches are replayed by default."""

import datetime as dt
from collections.abc import Callable
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from tests.support.builders import (
    make_tar_gz,
    make_df,
    july,
    make_master_workbook,
    make_sale,
    read_partitioned_text,
    write_parquet,
    write_tables,
)
from tests.support.compare import assert_same_rows
from tests.support.plans import with_read_counter
from tillgate.plans.master.changes import SHEET_ROW_SCHEMA
from tillgate.plans.retail.lookups import Lookups
from tillgate.plans.retail.warehouse import Warehouse
from tillgate.plans.toll.layout import PAYMENT, PLAZA, VEHICLE
from tillgate.schemas import FACT_SCHEMA, INPUT_SCHEMAS, TRANSACTION_SCHEMA
from tillgate.sinks.atomic import AtomicTable, LoadId
from tillgate.sources.tables import create_literal_df, read_table
from tillgate.streaming import master, retail, toll
from tillgate.streaming.job import StreamJob, read_parquet_stream


def make_timestamp(day: int, minute: int, second: int = 0) -> dt.datetime:
    return dt.datetime(2023, 7, day, 9, minute, second)


@pytest.fixture
def deliver(spark, tmp_path) -> Callable:
    file_numbers = count()

    def land_and_process(job: StreamJob, schema, rows, replay: bool = True):
        write_parquet(
            tmp_path / "landing" / f"{next(file_numbers)}.parquet", schema, rows
        )
        stream_df = read_parquet_stream(spark, str(tmp_path / "landing"), schema)
        original_store = job.store

        def store_then_fail(batch_df, load_id) -> None:
            original_store(batch_df, load_id)
            raise InterruptedError("stopped before saving progress")

        if replay:
            with pytest.MonkeyPatch.context() as patch:
                patch.setattr(job, "store", store_then_fail)
                with pytest.raises(
                    StreamingQueryException, match="before saving progress"
                ):
                    job.start(stream_df, every=None).awaitTermination()
        job.start(stream_df, every=None).awaitTermination()
        return job.read()

    return land_and_process


def test_invoice_loads_only_from_first_poll_and_replay_is_idempotent(
    spark, tmp_path, output, deliver
):
    data_dir = write_tables(
        tmp_path / "tables",
        stored_fact=[make_sale("old", price=1.0, gender="F")],
        master_gender=[(1, "F")],
    )
    warehouse = Warehouse.from_stored_fact(spark, data_dir, output)
    job = retail.RetailLoad(warehouse, lambda: Lookups.from_tables(spark, data_dir))
    first_batch = [
        make_sale("old", price="90", received_at=make_timestamp(1, 0)),
        make_sale("A", price="2", received_at=make_timestamp(1, 0)),
        make_sale("A", price="3", received_at=make_timestamp(1, 4, 59)),
        make_sale("A", price="91", received_at=make_timestamp(1, 5)),
        make_sale("B", price="n/a", received_at=make_timestamp(1, 0)),
        make_sale(None, price="4", received_at=make_timestamp(1, 0)),
        make_sale(None, price="4", received_at=make_timestamp(1, 1)),
        make_sale(None, price="4", received_at=make_timestamp(1, 5)),
    ]
    deliver(job, TRANSACTION_SCHEMA, first_batch)
    second_batch = [
        make_sale("A", 9, "92", received_at=make_timestamp(9, 0)),
        make_sale("B", 9, "5", received_at=make_timestamp(9, 0)),
    ]
    fact_df = deliver(job, TRANSACTION_SCHEMA, second_batch, replay=False)

    expected = [
        ("old", 1.0),
        ("A", 2.0),
        ("A", 3.0),
        (None, 4.0),
        (None, 4.0),
        ("B", 5.0),
    ]
    assert_same_rows(fact_df.select("invoice_no", "price"), expected)
    assert_same_rows(warehouse.mart().read(), [("F", 19.0)])
    assert_same_rows(job.batch_reports().read(), [(0, 4), (1, 1)])
    assert spark.read.parquet(f"{output}/quarantine/unreadable_prices").count() == 1


def test_poll_can_span_batches_and_temp_tables_are_cleaned_up(
    spark, tmp_path, output, deliver, configure, monkeypatch
):
    data_dir = write_tables(tmp_path / "tables")

    def make_job() -> retail.RetailLoad:
        lookups = Lookups.from_tables(spark, data_dir)
        return retail.RetailLoad(Warehouse(spark, output), lambda: lookups)

    def make_sales(minute: int, *rows: tuple) -> list[dict]:
        return [
            make_sale(invoice_no, price=price, received_at=make_timestamp(1, minute))
            for invoice_no, price in rows
        ]

    job = make_job()
    deliver(
        job, TRANSACTION_SCHEMA, make_sales(1, ("A", "1"), (None, "7")), replay=False
    )
    deliver(
        job,
        TRANSACTION_SCHEMA,
        make_sales(2, ("A", "1"), ("A", "2"), (None, "7"), (None, "7.0")),
    )

    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(
        "tillgate.session.shared_folder", lambda _: str(tmp_path / "shared")
    )
    last_batch = make_sales(4, ("A", "2"), ("A", "3"), (None, "7.0")) + make_sales(
        5, ("A", "9"), (None, "7")
    )
    fact_df = deliver(make_job(), TRANSACTION_SCHEMA, last_batch, replay=False)
    assert list((tmp_path / "shared").iterdir()) == []
    expected = [("A", 1.0), ("A", 2.0), ("A", 3.0), *[(None, 7.0)] * 3]
    assert_same_rows(fact_df.select("invoice_no", "price"), expected)


def test_continued_poll_avoids_extra_scans_of_batch_and_older_loads(
    spark, tmp_path, output, monkeypatch
):
    lookups = Lookups.from_tables(spark, write_tables(tmp_path / "tables"))
    job = retail.RetailLoad(Warehouse(spark, output), lambda: lookups)
    stage = job.warehouse.stage
    rows_by = AtomicTable.rows_by
    staged_reads = []
    scanned_dfs = []

    def stage_with_read_counter(*args):
        staged = stage(*args)
        counted_df, read_counter = with_read_counter(staged.rows)
        staged_reads.append((staged.count, read_counter))
        return staged._replace(rows=counted_df)

    def spy_rows_by(*args, **kwargs):
        scanned_dfs.append(rows_by(*args, **kwargs))
        return scanned_dfs[-1]

    monkeypatch.setattr(job.warehouse, "stage", stage_with_read_counter)
    monkeypatch.setattr(AtomicTable, "rows_by", spy_rows_by)
    batches = [
        [("Z", "1", 0)],
        [("A", "1", 5), ("A", "2", 5), (None, "7", 5)],
        [],
        [("A", "2", 6), ("A", "3", 6), ("A", "9", 10), (None, "7", 6), ("Z", "9", 6)],
        [("Z", "1", 1), ("Z", "2", 1)],
    ]
    for batch_id, batch in enumerate(batches):
        sales = [
            make_sale(invoice_no, price=price, received_at=make_timestamp(1, minute))
            for invoice_no, price, minute in batch
        ]
        job.store(
            create_literal_df(spark, sales, TRANSACTION_SCHEMA),
            LoadId(job.name, batch_id),
        )

    expected = [("Z", 1.0), ("Z", 2.0), ("A", 1.0), ("A", 2.0), ("A", 3.0), (None, 7.0)]
    assert_same_rows(job.read().select("invoice_no", "price"), expected)
    assert all(
        read_counter.value <= 2 * n_rows for n_rows, read_counter in staged_reads
    )
    # Only the last batch, which is out of order, has to scan all loads.
    assert [df.count() for df in scanned_dfs] == [3, 5]


def test_new_checkpoint_with_existing_tables_fails_instead_of_skipping_batches(
    spark, output, deliver, monkeypatch
):
    deliver(
        retail.ArrivalReport(spark, output),
        TRANSACTION_SCHEMA,
        [make_sale("A")],
        replay=False,
    )
    monkeypatch.setattr(retail.ArrivalReport, "_progress", f"{output}/fresh checkpoint")
    with pytest.raises(StreamingQueryException, match="ProgressLostError"):
        deliver(
            retail.ArrivalReport(spark, output),
            TRANSACTION_SCHEMA,
            [make_sale("B")],
            replay=False,
        )


def test_landed_load_applies_same_day_changes_and_uses_local_run_dates(
    spark, tmp_path, output, deliver
):
    workbooks = {
        "initial": make_master_workbook(category=[(1, "Books")]),
        "daily/2023-07-01": make_master_workbook(
            category=[(1, "Media"), (2, "x"), (2, "y")]
        ),
        "daily/2023-07-02": make_master_workbook(),
        "daily/2023-07-03": make_master_workbook(without="category"),
    }
    files = [
        (f"{folder}/Master_Data.xlsx", content) for folder, content in workbooks.items()
    ]
    data_dir = write_tables(tmp_path / "tables", master_files=files)
    job = retail.LandedRetailLoad(
        Warehouse(spark, output),
        read_table(spark, data_dir, "master_files"),
        lambda: read_table(spark, data_dir, "user_responses"),
    )
    # Jakarta is seven hours ahead of UTC.
    before_midnight = dt.datetime(2023, 7, 1, 16, 59)
    midnight = dt.datetime(2023, 7, 1, 17)
    sales = [
        make_sale("A", 2, received_at=before_midnight),
        make_sale("A", 2, received_at=midnight),
    ]
    sales += [
        make_sale(str(day), day, received_at=make_timestamp(9, 0))
        for day in (1, 3, 4, None)
    ]
    deliver(job, TRANSACTION_SCHEMA, sales)

    loaded_df = job.appended().select("invoice_no", "category", "run_date")
    assert_same_rows(loaded_df, [("A", "Books", july(2)), ("1", "Media", july(9))])
    assert_same_rows(
        spark.read.parquet(f"{output}/quarantine/set_aside").select(
            "invoice_no", "reason"
        ),
        [
            ("A", "after_run_date"),
            ("None", "undated"),
            *((n, "unusable_workbook") for n in "34"),
        ],
    )
    report_df = spark.read.parquet(f"{output}/reports/unusable_inputs_by_batch")
    daily_problems_df = report_df.filter("source LIKE 'daily/%'").selectExpr(
        "substr(source, 15, 2)", "problem"
    )
    assert_same_rows(
        daily_problems_df, [("03", "absent sheet"), ("04", "missing file")]
    )
    assert spark.read.parquet(f"{output}/quarantine/rejected_changes").count() == 2


@pytest.fixture
def landed_load(spark, tmp_path, output) -> retail.LandedRetailLoad:
    """Return a load job whose only daily workbook is for 1 July."""
    folders = ("initial", "daily/2023-07-01")
    files = [
        (f"{folder}/Master_Data.xlsx", make_master_workbook()) for folder in folders
    ]
    data_dir = write_tables(tmp_path / "tables", master_files=files)
    return retail.LandedRetailLoad(
        Warehouse(spark, output),
        read_table(spark, data_dir, "master_files"),
        lambda: read_table(spark, data_dir, "user_responses"),
    )


def test_landed_batch_is_scanned_three_times_and_rows_are_quarantined_at_most_once(
    spark, tmp_path, output, landed_load, configure
):
    configure("spark.sql.files.maxPartitionBytes", "1m")
    # The unparseable price is synthetic test data.
    cases = [("A", "1"), ("A", "1"), (None, "2"), ("B", "n/a"), ("C", None)]
    days = [None, *range(1, 32)]
    for day in days:
        sales = [
            make_sale(invoice_no, day, price, received_at=make_timestamp(30, 0))
            for invoice_no, price in cases
        ]
        write_parquet(
            tmp_path / "landing" / f"{day}.parquet", TRANSACTION_SCHEMA, sales
        )
    query = landed_load.start(
        read_parquet_stream(spark, str(tmp_path / "landing"), TRANSACTION_SCHEMA), None
    )
    query.awaitTermination()

    def read_output(name: str):
        return spark.read.parquet(f"{output}/{name}")

    loaded_df = landed_load.appended().select("invoice_no", "price")
    assert_same_rows(loaded_df, [("A", 1.0), (None, 2.0)])
    assert_same_rows(
        read_output("quarantine/unreadable_prices").select("invoice_date"), [(july(1),)]
    )
    assert read_output("quarantine/set_aside").count() == (len(days) - 1) * len(cases)
    assert_same_rows(
        read_output("reports/unusable_inputs_by_batch")
        .filter("source LIKE 'daily/%'")
        .select("source"),
        [(f"daily/{july(day)}/Master_Data.xlsx",) for day in range(2, 31)],
    )
    # numInputRows counts each row once per scan of the batch.
    assert sum(progress.numInputRows for progress in query.recentProgress) == 3 * len(
        days
    ) * len(cases)


@pytest.mark.parametrize(
    "sales", [[], [make_sale("A", None)]], ids=["empty", "undated"]
)
def test_empty_or_undated_landed_batch_loads_no_rows(landed_load, deliver, sales):
    assert deliver(landed_load, TRANSACTION_SCHEMA, sales, replay=False).isEmpty()
    assert_same_rows(landed_load.batch_reports().read(), [(0, 0)])


def test_deduplicates_across_restarts(spark, output, deliver):
    job = retail.TransactionDeduplicator(spark, output)
    deliver(
        job,
        TRANSACTION_SCHEMA,
        [make_sale(None, price="1.5"), make_sale(None, price="1.5")],
    )
    second_batch = [
        make_sale(None, price="1.5", received_at=make_timestamp(30, 0)),
        make_sale(None, price="1.50"),
    ]
    assert_same_rows(
        deliver(job, TRANSACTION_SCHEMA, second_batch).select("price"),
        [("1.5",), ("1.50",)],
    )


def test_poll_spanning_batches_has_one_report_row(spark, output, deliver):
    job = retail.ArrivalReport(spark, output)
    deliver(
        job, TRANSACTION_SCHEMA, [make_sale("A", 2, received_at=make_timestamp(2, 0))]
    )
    second_batch = [
        make_sale("B", 1, "0", received_at=make_timestamp(2, 4, 59)),
        make_sale("C", None, received_at=make_timestamp(2, 5)),
    ]
    assert_same_rows(
        deliver(job, TRANSACTION_SCHEMA, second_batch),
        [(make_timestamp(2, 0), 2, 1, 1), (make_timestamp(2, 5), 1, 1, 0)],
    )


def test_late_arriving_fact_updates_daily_aggregate(spark, output, deliver):
    job = retail.DailyGenderMart(spark, output)
    deliver(
        job,
        FACT_SCHEMA,
        [make_sale("A", 1, 2.0), make_sale("B", 30, 1.0, quantity=None, gender="F")],
    )
    expected = [(july(1), None, 2, 5.0), (july(30), "F", 1, None)]
    assert_same_rows(deliver(job, FACT_SCHEMA, [make_sale("C", 1, 3.0)]), expected)


def test_master_upserts_accumulate_across_batches(spark, output, deliver):
    initial_df = make_df(
        spark, "dimension string, id long, label string", [("category", 1, "a")] * 2
    )
    job = master.MasterUpsert(initial_df, output)

    def make_changes(*rows):
        return [("category", id_, label, july(day)) for id_, label, day in rows]

    duplicate_changes = make_changes((3, "x", 2), (3, "x", 2))
    deliver(
        job,
        SHEET_ROW_SCHEMA,
        make_changes((1, "b", 1), (1, None, 2), (2, None, 2)) + duplicate_changes,
    )
    lookups_df = deliver(
        job, SHEET_ROW_SCHEMA, make_changes((2, "c", 3), (None, "d", 3)), replay=False
    )
    assert_same_rows(
        lookups_df.select("id", "label"), [(1, "b"), (1, "b"), (2, "c"), (None, "d")]
    )
    assert_same_rows(job.rejected_changes().read(), duplicate_changes)


def test_archives_are_appended_once_and_corrupt_archive_does_not_stop_stream(
    spark, output, deliver
):
    job = toll.TollArchiveStream(spark, output)
    schema = INPUT_SCHEMAS["toll_archives"]
    content = make_tar_gz(
        (VEHICLE.name, b"a\n"), (PLAZA.name, b"b\n"), (PAYMENT.name, b"c\n")
    )
    deliver(
        job,
        schema,
        [
            (1, make_timestamp(2, 0), content),
            (2, make_timestamp(2, 0), b"not an archive"),
        ],
    )
    lines_df = deliver(job, schema, [(3, make_timestamp(1, 0), content)], replay=False)
    assert_same_rows(lines_df, [(1, 1, "A,B,C"), (3, 1, "A,B,C")])
    assert_same_rows(
        job.problems().read().select("archive_id", "status"), [(2, "failed")]
    )


def test_export_writes_text_alerts_per_attempt_and_daily_report(spark, output, deliver):
    job = toll.TollExport(spark, output)
    schema = INPUT_SCHEMAS["toll_archives"]
    valid_archive = make_tar_gz((VEHICLE.name, "é\nb".encode()))
    empty_archive = make_tar_gz((VEHICLE.name, b""))
    deliver(
        job,
        schema,
        [
            (1, make_timestamp(1, 0), b"not an archive"),
            (2, make_timestamp(3, 0), empty_archive),
        ],
    )
    second_batch = [
        (3, make_timestamp(1, 0), valid_archive),
        (4, make_timestamp(1, 0), make_tar_gz((PLAZA.name, b"x"))),
        (5, make_timestamp(2, 0), valid_archive),
    ]
    deliver(job, schema, second_batch, replay=False)

    report_df, failed_count = job.outcome()
    assert failed_count == 2
    assert read_partitioned_text(output) == dict.fromkeys("35", "é,,\nB,,\n".encode())
    assert_same_rows(
        report_df,
        [
            (july(1), "failed", 3, 1, 1, 4, 2, 9),
            (july(2), "success", 1, 0, 0, 0, 2, 9),
            (july(3), "success", 1, 0, 0, 0, 0, 0),
        ],
    )
    reasons = {1: "damaged", 4: "without_vehicle_file"}
    expected_alerts = [
        (archive_id, attempt, reason)
        for archive_id, reason in reasons.items()
        for attempt in (1, 2)
    ]
    assert_same_rows(job.alerts().read().dropna().drop("raised_at"), expected_alerts)


def test_line_join_buffers_partial_records_and_emits_when_complete(
    spark, output, deliver
):
    job = toll.TollLineJoin(spark, output)
    schema = INPUT_SCHEMAS["toll_lines"]
    first_batch = [(1, VEHICLE.name, n, "a", make_timestamp(1, 0)) for n in (1, 2)]
    first_batch.append((1, PLAZA.name, 1, "", make_timestamp(1, 5)))
    assert deliver(job, schema, first_batch).count() == 0
    records_df = deliver(
        job, schema, [(1, PAYMENT.name, 1, "c", make_timestamp(30, 0))]
    )
    assert_same_rows(records_df, [(1, 1, "A,,C", make_timestamp(30, 0))])
    assert_same_rows(job.waiting().select("delivery_id", "line_no"), [(1, 2)])

    snapshot = job.records()
    deliver(
        job,
        schema,
        [(2, PLAZA.name, 1, "b", make_timestamp(31, 0)), first_batch[0]],
        replay=False,
    )
    assert job.records().folders()[:-1] == snapshot.folders()
    assert_same_rows(
        job.records().appended_since(snapshot.version).select("delivery_id"), [(2,)]
    )
