import gzip
import hashlib
import os
import random
from collections import Counter, defaultdict

import pytest

from tests.support import brute_force
from tests.support.awkward import TOLL_LINES
from tests.support.brute_force import (
    expected_archive_outputs,
    encode_lines,
    read_table_rows,
)
from tests.support.builders import make_tar_gz, make_df, make_tar, read_partitioned_text
from tests.support.compare import assert_same_rows, rows_of, create_duckdb_views
from tillgate.jobs import JOBS
from tillgate.plans.toll import archives, consolidation, quality, records
from tillgate.plans.toll.daily import TollStore
from tillgate.plans.toll.layout import FILE_NAMES
from tillgate.schemas import STRING
from tillgate.sources import archives as archive_source
from tillgate.sources.archives import unpack
from tillgate.sources.tables import read_table
from tillgate.sources.text_lines import read_numbered_lines
from tillgate.specs import spec_sql

ARCHIVES_SCHEMA = "archive_id long, content binary"


class FailOnceWriter(TollStore):
    """A store whose first write fails after writing half of the lines."""

    stops_left = 1

    def write_run(self, lines_df, run_no: int) -> None:
        super().write_run(
            lines_df.filter(lines_df.line_no % (1 + self.stops_left) == 0), run_no
        )
        if self.stops_left:
            self.stops_left = 0
            raise InterruptedError


def sha256(content: bytes) -> str:
    return hashlib.sha256(content).hexdigest()


def test_small_delivery_matches_hand_computed_output(spark, output):
    vehicle = "1,Mon Jan 2 03:04:05 2023,111,car,2,x\n2,Mon Jan 2 03:05:00 2023,222,café van,4,y\n"
    plaza = "1\tt\t111\tcar\t2\t4001\tpc7a\r\n2\tt\t222\tvan\t4\t4002\tpc 9\r\n"
    payment = "  1 Mon Jan  2 03:04:05 2023 111 4001 pc7a pte vc1"
    content = make_tar_gz(
        *zip(FILE_NAMES, (text.encode() for text in (vehicle, plaza, payment)))
    )
    archives.transform_archives(make_df(spark, ARCHIVES_SCHEMA, [(6, content)]), output)
    archives.transform_archives(make_df(spark, ARCHIVES_SCHEMA, [(7, content)]), output)
    expected = [
        "1,MON JAN 2 03:04:05 2023,111,CAR,2,4001,PC7A,PTE,VC1",
        "2,MON JAN 2 03:05:00 2023,222,CAFé VAN,4,4002,PC,9,",
    ]
    assert read_partitioned_text(output) == {"7": encode_lines(expected)}


def test_archive_etl_writes_every_valid_archive(spark, data_dir, output):
    outputs = expected_archive_outputs(data_dir)
    assert_same_rows(
        archives.toll_archive_etl(spark, data_dir, output),
        [
            (archive_id, n, line)
            for archive_id, lines in outputs.items()
            for n, line in enumerate(lines or [], 1)
        ],
    )
    assert read_partitioned_text(output) == {
        str(k): encode_lines(lines) for k, lines in outputs.items() if lines
    }
    failed_df = spark.read.parquet(f"{output}/reports/archive_problems").filter(
        "status = 'failed'"
    )
    assert_same_rows(
        failed_df.select("archive_id"), [(k,) for k in outputs if outputs[k] is None]
    )


def test_unpacking_lists_and_stores_every_member(spark, data_dir, output):
    members = {
        (archive_id, name): content
        for archive_id, _, archive_bytes in read_table_rows(data_dir, "toll_archives")
        for name, content in (
            brute_force.extract_archive_members(archive_bytes) or {}
        ).items()
    }
    assert_same_rows(
        archives.toll_unpack_archives(spark, data_dir, output),
        [
            (*k, len(v), len(brute_force.split_byte_lines(v)), sha256(v))
            for k, v in members.items()
        ],
    )
    stored_members = dict.fromkeys(members, b"")
    chunks_df = (
        spark.read.parquet(f"{output}/unpacked")
        .dropna(subset="chunk")
        .sort("first_line_no")
    )
    for row in chunks_df.collect():
        stored_members[row.archive_id, row.member] += row.chunk
    assert stored_members == members
    archive_rows = read_table_rows(data_dir, "toll_archives")
    corrupt_ids = [
        (archive_id,)
        for archive_id, _, archive_bytes in archive_rows
        if brute_force.extract_archive_members(archive_bytes) is None
    ]
    report_df = spark.read.parquet(f"{output}/reports/damaged_archives")
    assert_same_rows(report_df.drop("damage"), corrupt_ids)


def test_unpacked_lines_are_independent_of_chunk_size(spark):
    # Synthetic random bytes: mostly invalid UTF-8, with many empty lines.
    content = bytes(
        random.Random(1).choices(b"\n\n\ra\xc3\xa9\xed\xa0\x80\xf0\x9f\xff", k=3000)
    )
    lines = enumerate(brute_force.split_byte_lines(content), start=1)
    expected = [
        (1, "m", line_no, line.decode(errors="replace")) for line_no, line in lines
    ]
    archives_df = make_df(spark, ARCHIVES_SCHEMA, [(1, make_tar_gz(("m", content)))])
    for chunk_bytes in (1, 100, 10_000):
        assert_same_rows(unpack(archives_df, chunk_bytes=chunk_bytes).lines(), expected)


@pytest.mark.parametrize("memory_bytes", [100, 10**6])
def test_partially_corrupt_archive_yields_no_members(spark, monkeypatch, memory_bytes):
    monkeypatch.setattr(archive_source, "_INFLATED_IN_MEMORY", memory_bytes)
    # The corrupt archives are synthetic test data.
    tar = make_tar([("a", b"1\n"), ("b", b"2\n")])
    valid_archive = gzip.compress(tar)
    corrupt_archives = [
        valid_archive[:-1],
        valid_archive[:-8] + bytes(4) + valid_archive[-4:],
        gzip.compress(tar[:1024]),
        gzip.compress(tar[:1100]),
        gzip.compress(tar[:1024] + b"x" + tar[1025:]),
    ]
    unpacked = unpack(
        make_df(spark, ARCHIVES_SCHEMA, enumerate([*corrupt_archives, valid_archive]))
    )
    assert unpacked.archives().filter("damage is not null").count() == len(
        corrupt_archives
    )
    assert_same_rows(unpacked.lines(), [(5, "a", 1, "1"), (5, "b", 1, "2")])


def test_detects_duplicate_deliveries_regardless_of_packaging(spark, data_dir):
    deliveries_by_content = defaultdict(list)
    for archive_id, received_at, content in read_table_rows(data_dir, "toll_archives"):
        if (members := brute_force.extract_archive_members(content)) is not None:
            files = {
                name: tuple(brute_force.split_byte_lines(text))
                for name, text in members.items()
            }
            deliveries_by_content[tuple(map(files.get, FILE_NAMES))].append(
                (received_at, archive_id)
            )
    expected = [
        (archive_id, min(copies)[1], len(copies), archive_id != min(copies)[1])
        for copies in deliveries_by_content.values()
        for _, archive_id in copies
    ]
    assert any(is_duplicate for *_, is_duplicate in expected)
    assert_same_rows(archives.toll_repeated_archives(spark, data_dir), expected)


def test_payment_mix_counts_only_lines_with_nine_fields(spark, data_dir, output):
    outputs = expected_archive_outputs(data_dir).values()
    parsed_lines = [line.split(",") for lines in outputs for line in lines or []]
    pair_counts = Counter(
        (fields[5], fields[7]) for fields in parsed_lines if len(fields) == 9
    )
    plaza_counts = Counter(plaza for plaza, _ in pair_counts.elements())
    assert_same_rows(
        records.toll_payment_mix(spark, data_dir, output),
        [
            (plaza, code, count, count / plaza_counts[plaza])
            for (plaza, code), count in pair_counts.items()
        ],
    )
    report_df = spark.read.parquet(f"{output}/reports/irregular_lines")
    assert_same_rows(report_df, [(len(parsed_lines) - pair_counts.total(),)])


def test_interrupted_run_is_retried_without_duplicate_output(spark, data_dir, output):
    outputs = expected_archive_outputs(data_dir)
    expected = [
        (
            (archive_id, "failed", None, None, None)
            if lines is None
            else (
                archive_id,
                "done",
                len(lines),
                len(encode_lines(lines)),
                sha256(encode_lines(lines)),
            )
        )
        for archive_id, lines in outputs.items()
    ]
    store = FailOnceWriter(spark, output)
    archives_df = read_table(spark, data_dir, "toll_archives")
    store.archives_per_run = len(outputs) // 2
    store.process_new(archives_df.filter("archive_id % 3 = 0"), retry_delay=0)
    assert store.process_new(archives_df).count() == sum(
        archive_id % 3 != 0 for archive_id in outputs
    )
    assert_same_rows(store.describe_outputs(), expected)
    assert read_partitioned_text(output) == {
        str(k): encode_lines(lines) for k, lines in outputs.items() if lines
    }
    attempts_df = TollStore(spark, output).failed_attempts().read()
    assert_same_rows(attempts_df.dropna().select("run_no", "attempt"), [(1, 1)])


def test_run_fails_and_records_no_outputs_when_retries_are_exhausted(spark, output):
    store = FailOnceWriter(spark, output)
    archives_df = make_df(
        spark, ARCHIVES_SCHEMA, [(1, make_tar_gz((FILE_NAMES[0], b"a\nb\nc\n")))]
    )
    with pytest.raises(InterruptedError):
        store.process_new(archives_df, retries=0)
    assert store.describe_outputs().count() == 0


def test_incremental_run_does_not_reopen_processed_archives(
    spark, tmp_path, output, configure
):
    landing_dir = tmp_path / "in"
    store = TollStore(spark, output, STRING)
    landing_dir.mkdir()
    (landing_dir / "old.tgz").write_bytes(
        make_tar_gz((FILE_NAMES[0], b"a"), ("noise", os.urandom(9999)))
    )
    store.process_landed(str(landing_dir), retries=0)

    # Set the limit below the old archive's size, so Spark fails if it reads that file again.
    configure("spark.sql.sources.binaryFile.maxLength", 5000)
    (landing_dir / "new-[1]*.tgz").write_bytes(make_tar_gz((FILE_NAMES[0], b"b")))
    assert [
        store.process_landed(str(landing_dir), retries=0).count() for _ in range(2)
    ] == [1, 0]
    assert sorted(read_partitioned_text(output).values()) == [b"A,,\n", b"B,,\n"]


def test_nested_deliveries_with_same_name_do_not_collide(spark, tmp_path, output):
    folders = {"north/0717": "n", "south/0717": "s", ".": "top"}
    for folder, line in folders.items():
        (tmp_path / "in" / folder).mkdir(parents=True, exist_ok=True)
        (tmp_path / "in" / folder / FILE_NAMES[0]).write_text(line)
    lines_df = consolidation.transform_text_files(spark, str(tmp_path / "in"), output)
    assert_same_rows(
        lines_df, [(folder, 1, f"{line.upper()},,") for folder, line in folders.items()]
    )


@pytest.mark.parametrize("block_bytes", [97, 10**8])
def test_line_numbers_are_independent_of_input_splits(
    spark, tmp_path, configure, block_bytes
):
    files = {
        "long": "".join(
            f"{'é' * (n % 90)}\r{n}\n" if n % 7 else "\n" for n in range(120)
        ),
        "marked": "\N{BYTE ORDER MARK}first\n\N{BYTE ORDER MARK}second",
        "unterminated": "a\nb",
    }
    for name, text in files.items():
        (tmp_path / name).write_bytes(text.encode())
    configure("spark.sql.files.maxPartitionBytes", block_bytes)
    configure("spark.sql.files.maxPartitionNum", 16)
    expected = [
        (f"file:{tmp_path}/{name}", line_no, line.decode())
        for name, text in files.items()
        for line_no, line in enumerate(
            brute_force.split_byte_lines(text.encode()), start=1
        )
    ]
    assert_same_rows(read_numbered_lines(spark, str(tmp_path)), expected)


def test_unpacked_files_produce_same_lines_as_archive(spark, tmp_path, output):
    members = {name: "\n".join(lines).encode() for name, lines in TOLL_LINES.items()}
    landing_dir = tmp_path / "landing"
    (landing_dir / "north gate+1").mkdir(parents=True)
    for name, content in {**members, "notes.txt": b"x\n" * 50}.items():
        (landing_dir / "north gate+1" / name).write_bytes(content)
    expected = brute_force.expected_toll_lines(members)
    assert_same_rows(
        consolidation.transform_text_files(spark, str(landing_dir), output),
        [
            ("north gate+1", line_no, line)
            for line_no, line in enumerate(expected, start=1)
        ],
    )
    assert read_partitioned_text(output) == {"north gate+1": encode_lines(expected)}


@pytest.mark.parametrize(
    ("name", "column"),
    [
        ("toll_extract_plaza_fields", "extracted"),
        ("toll_consolidate_lines", "line"),
        ("toll_realign_by_record", "line"),
    ],
)
def test_text_export_matches_returned_lines_in_order(
    spark, awkward_dir, output, name, column
):
    result_df = JOBS[name](spark, awkward_dir, output)
    expected = defaultdict(bytes)
    for delivery_id, _, line in sorted(
        rows_of(result_df.select(*result_df.columns[:2], column))
    ):
        expected[str(delivery_id)] += encode_lines([line])
    assert read_partitioned_text(output) == expected


def test_realignment_quarantines_exactly_the_discarded_lines(
    spark, awkward_dir, output
):
    quality.toll_realign_by_record(spark, awkward_dir, output)
    expected = create_duckdb_views(awkward_dir).sql(
        f"""SELECT delivery_id, file_name, line_no,
                   if(record_no IS NULL, 'no_record_number', 'repeated_record')
            FROM ({spec_sql("numbered_lines")}) WHERE file_name IN {FILE_NAMES}
            QUALIFY record_no IS NULL
                 OR line_no > min(line_no) OVER (PARTITION BY delivery_id, file_name, record_no)"""
    )
    discarded_df = spark.read.parquet(f"{output}/quarantine/unused_lines")
    assert_same_rows(discarded_df.drop("line", "received_at"), expected.fetchall())
