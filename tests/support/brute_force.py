"""Single-node reference implementations of the jobs that cannot be expressed in SQL."""

import datetime as dt
import gzip
import html
import io
import re
import tarfile
import zipfile
import zlib
from itertools import zip_longest
from xml.dom import minidom
from xml.parsers.expat import ExpatError

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from tests.support.compare import create_duckdb_views
from tillgate.plans.toll.layout import FILE_NAMES
from tillgate.schemas import SHEET_DIMENSIONS
from tillgate.specs import spec_sql


def read_table_rows(data_dir: str, name: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
    ]


def extract_archive_members(content: bytes) -> dict[str, bytes] | None:
    try:
        with tarfile.open(
            fileobj=io.BytesIO(gzip.decompress(content)), mode="r:"
        ) as archive:
            return {
                re.sub(r"^\./", "", entry.name): archive.extractfile(entry).read()
                for entry in archive
                if entry.isfile()
            }
    except (EOFError, OSError, tarfile.TarError, zlib.error):
        return None


def split_byte_lines(content: bytes) -> list[bytes]:
    return [line.removesuffix(b"\n") for line in io.BytesIO(content)]


def expected_toll_lines(members: dict[str, bytes] | None) -> list[str] | None:
    """Return the expected toll job output for one delivery, or None if it cannot be processed."""
    if members is None or FILE_NAMES[0] not in members:
        return None

    def select_fields(line: str, pattern: str, field_slice: slice) -> str:
        fields = re.split(pattern, line)
        return ",".join(fields[field_slice] if len(fields) > 1 else fields)

    lines_per_file = (
        [
            line.decode(errors="replace")
            for line in split_byte_lines(members.get(name, b""))
        ]
        for name in FILE_NAMES
    )
    joined = (
        select_fields(vehicle, ",", slice(4))
        + ","
        + select_fields(plaza, "\t", slice(4, 7)).replace("\r", "").replace(" ", ",")
        + ","
        + select_fields(payment, " +", slice(10, 12))
        for vehicle, plaza, payment in zip_longest(*lines_per_file, fillvalue="")
    )
    return [line.encode().upper().decode() for line in joined]


def expected_archive_outputs(data_dir: str) -> dict[int, list[str] | None]:
    archives = read_table_rows(data_dir, "toll_archives")
    return {
        archive_id: expected_toll_lines(extract_archive_members(content))
        for archive_id, _, content in archives
    }


def encode_lines(lines: list[str]) -> bytes:
    return "".join(f"{line}\n" for line in lines).encode()


def parse_master_sheets(content: bytes) -> dict[str, list[tuple]]:
    """Parse each master sheet into (row number, id, label) tuples. Assumes a simple, regular workbook."""

    def extract_text(xml: str) -> str:
        return html.unescape(re.sub(r"<[^>]*>", "", xml))

    try:
        package = zipfile.ZipFile(io.BytesIO(content))
    except zipfile.BadZipFile:
        return {}
    parts = {name: package.read(name).decode() for name in package.namelist()}
    combined_xml = "".join(parts.values())
    shared_strings = [
        extract_text(item)
        for item in re.findall(r"<si>(.*?)</si>", combined_xml, re.DOTALL)
    ]
    targets = dict(
        re.findall(r'Id="(\w+)"[^>]*Target="(worksheets/[^"]*)"', combined_xml)
    )

    rows_by_dimension = {}
    for dimension, rel_id in re.findall(
        r'<sheet name="master_(\w+)"[^>]*r:id="(\w+)"', combined_xml
    ):
        if dimension not in SHEET_DIMENSIONS:
            continue
        cell_matches = re.findall(
            r'<c r="([A-Z])(\d+)"([^>/]*)>(.*?)</c>',
            parts[f"xl/{targets[rel_id]}"],
            re.DOTALL,
        )
        cells = {
            (int(row), column): (
                shared_strings[int(extract_text(xml))]
                if '"s"' in attrs
                else extract_text(xml)
            )
            for column, row, attrs, xml in cell_matches
        }
        column_by_header = {
            text: column for (row, column), text in cells.items() if row == 2
        }
        rows = (
            (
                row,
                cells.get((row, column_by_header["id"])),
                cells.get((row, column_by_header[dimension])),
            )
            for row in range(3, max(cells)[0] + 1)
        )
        rows_by_dimension[dimension] = [
            (n, id_ and int(id_), label) for n, id_, label in rows if id_ or label
        ]
    return rows_by_dimension


def parse_gender_xml(content: bytes) -> list[tuple]:
    """Parse a gender XML document into (id, name) tuples."""
    try:
        root = minidom.parseString(content).documentElement
    except ExpatError:
        return []
    genders = []
    for record in (node for node in root.childNodes if node.nodeName == "gender"):
        name_nodes = [node for node in record.childNodes if node.nodeName == "name"]
        name = (
            "".join(node.data for node in name_nodes[0].childNodes)
            if name_nodes
            else ""
        )
        id_text = record.getAttribute("id")
        genders.append((int(id_text) if id_text.isdigit() else None, name or None))
    return genders


def tables_from_landed_files(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection to the input tables, with master tables parsed from the landing files."""
    connection = create_duckdb_views(data_dir)
    files = dict(read_table_rows(data_dir, "master_files"))

    def replace_view(name: str, rows: list[tuple]) -> None:
        schema = pq.read_schema(f"{data_dir}/{name}.parquet")
        arrow_table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], schema
        )
        connection.from_arrow(arrow_table).create_view(name, replace=True)

    daily_matches = filter(
        None, (re.fullmatch(r"daily/(.*)/Master_Data.xlsx", path) for path in files)
    )
    paths = {None: "initial/Master_Data.xlsx"} | {
        dt.date.fromisoformat(m[1]): m[0] for m in daily_matches
    }
    workbooks = {
        day: parse_master_sheets(files.get(path, b"")) for day, path in paths.items()
    }
    for name in SHEET_DIMENSIONS:
        rows = [
            (*row[1:], day)
            for day, sheets in workbooks.items()
            for row in sheets.get(name, [])
        ]
        replace_view(f"master_{name}", rows)
    replace_view("master_gender", parse_gender_xml(files["initial/Master_Gender.xml"]))
    connection.execute(
        f"CREATE OR REPLACE VIEW master_user AS {spec_sql('read_user_documents')}"
    )
    return connection
