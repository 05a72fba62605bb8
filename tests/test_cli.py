from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from tests.support import builders
from tests.support.builders import make_sale, read_partitioned_text
from tests.support.compare import assert_same_rows
from tillgate.cli import main
from tillgate.jobs import JOBS
from tillgate.plans.retail.warehouse import Warehouse
from tillgate.schemas import STRING, TRANSACTION_SCHEMA
from tillgate.streaming.retail import ArrivalReport
from tillgate.streaming.toll import TollArchiveStream

pytestmark = pytest.mark.usefixtures("spark")


def write_landing_file(path: Path, content: bytes) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content)


def run(*args: object) -> int:
    return main([str(arg) for arg in args])


def test_list_prints_all_jobs(capsys):
    assert run("list") == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        JOBS
    )


def test_run_writes_result_of_read_only_job(spark, awkward_dir, output):
    command = (
        "run",
        "audit_late_transactions",
        "--tables",
        awkward_dir,
        "--output",
        output,
    )
    assert run(*command, "--run-date", "2023-07-20") == 0
    assert spark.read.parquet(f"{output}/audit_late_transactions").count() > 0
    with pytest.raises(SystemExit):
        run(*command, "--last-date", "2023-07-20")


def test_retail_loads_from_landing_dir_and_user_url(spark, tmp_path, output, capsys):
    landing_dir, users_path, sales_path = (
        tmp_path / name for name in ("landing", "users.json", "sales.parquet")
    )
    write_landing_file(
        landing_dir / "initial/Master_Data.xlsx",
        builders.make_master_workbook(category=[(1, "Books")]),
    )
    write_landing_file(
        landing_dir / "initial/Master_Gender.xml",
        builders.make_gender_xml((1, "Female")),
    )
    write_landing_file(users_path, builders.make_users_json((1, "Ana", "Lee")).encode())
    builders.write_parquet(
        sales_path, TRANSACTION_SCHEMA, [make_sale("A", 16), make_sale("B", 17)]
    )
    command = (
        "retail",
        "--landing",
        landing_dir,
        "--output",
        output,
        "--run-date",
        "2023-07-17",
    )
    command += ("--transactions", sales_path, "--user-url", users_path.as_uri())

    assert run(*command) == 0
    assert run(*command) == 1
    captured = capsys.readouterr()
    assert "initial load" in captured.out
    assert "missing file: daily/2023-07-17/Master_Data.xlsx" in captured.err
    fact = (
        Warehouse(spark, output).fact().read().select("full_name", "gender", "category")
    )
    assert_same_rows(fact, [("Ana Lee", "Female", "Books")])
    assert run("undo", "--output", output, "--load-no", 1) == 0
    assert Warehouse(spark, output).fact().read().isEmpty()


def test_run_date_defaults_to_today_in_given_time_zone(spark, tmp_path, output):
    missing_path = tmp_path / "nowhere"
    source_args = (
        "--landing",
        missing_path,
        "--transactions",
        missing_path,
        "--user-responses",
        missing_path,
    )
    for time_zone in ("Pacific/Kiritimati", "Pacific/Pago_Pago"):
        with pytest.raises(AnalysisException):
            run("retail", *source_args, "--output", output, "--time-zone", time_zone)
    east_run, west_run = (
        Warehouse(spark, output).run_log().read().orderBy("run_no").collect()
    )
    assert east_run.run_date > west_run.run_date


def test_corrupt_archive_fails_command_after_valid_archives_are_written(
    tmp_path, output
):
    write_landing_file(
        tmp_path / "in/good.tgz", builders.make_tar_gz(("vehicle-data.csv", b"a"))
    )
    write_landing_file(tmp_path / "in/bad.tgz", b"made-up bytes that are no archive")
    for command in (["toll-archives"], ["stream", "toll_export"]):
        output_dir = f"{output}/{command[0]}"
        assert run(*command, "--landing", tmp_path / "in", "--output", output_dir) == 1
        assert list(read_partitioned_text(output_dir).values()) == [b"A,,\n"]


def test_missing_source_is_recorded_as_error_in_run_log(spark, tmp_path, output):
    missing_path = tmp_path / "nowhere"
    source_args = (
        "--landing",
        missing_path,
        "--transactions",
        missing_path,
        "--user-responses",
        missing_path,
    )
    with pytest.raises(AnalysisException, match="nowhere"):
        run("retail", *source_args, "--output", output)
    assert_same_rows(
        Warehouse(spark, output).run_log().read().select("status"), [("error",)]
    )


def test_archive_is_reprocessed_only_when_replaced(tmp_path, output):
    landing_dir = tmp_path / "landing"
    write_landing_file(
        landing_dir / "north/kept.tgz", builders.make_tar_gz(("vehicle-data.csv", b"a"))
    )
    for line in (b"b", b"c"):
        write_landing_file(
            landing_dir / "daily.tgz", builders.make_tar_gz(("vehicle-data.csv", line))
        )
        assert (
            run(
                "toll-archives",
                "--landing",
                landing_dir,
                "--output",
                output,
                "--retries",
                0,
            )
            == 0
        )
    assert sorted(read_partitioned_text(output).values()) == [
        b"A,,\n",
        b"B,,\n",
        b"C,,\n",
    ]


def test_toll_files_are_consolidated(tmp_path, output):
    write_landing_file(tmp_path / "landing/mon/tollplaza-data.tsv", b"a b\r\n")
    assert run("toll-files", "--landing", tmp_path / "landing", "--output", output) == 0
    assert read_partitioned_text(output) == {"mon": b",A,B,\n"}


def test_streams_archives_directly_from_landing_dir(spark, tmp_path, output):
    for name in ("a", "b"):
        write_landing_file(
            tmp_path / f"in/{name}.tgz",
            builders.make_tar_gz(("vehicle-data.csv", name.encode())),
        )
        assert (
            run(
                "stream",
                "toll_archives",
                "--landing",
                tmp_path / "in",
                "--output",
                output,
            )
            == 0
        )
    assert_same_rows(
        TollArchiveStream(spark, output, STRING).read().select("line"),
        [("A,,",), ("B,,",)],
    )


def test_stream_processes_available_files_and_stops(spark, tmp_path, output):
    builders.write_parquet(
        tmp_path / "in/1.parquet", TRANSACTION_SCHEMA, [make_sale("A")]
    )
    assert (
        run(
            "stream", "arrival_report", "--landing", tmp_path / "in", "--output", output
        )
        == 0
    )
    assert ArrivalReport(spark, output).read().count() == 1
