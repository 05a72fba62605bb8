"""Builders for small, synthetic test inputs."""

import datetime as dt
import gzip
import io
import json
import tarfile
import zipfile
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillgate.schemas import INPUT_SCHEMAS, SHEET_DIMENSIONS
from tillgate.sources.tables import create_literal_df

_SHEET_NAMESPACE = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_RELATIONSHIPS_NAMESPACE = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def july(day: int) -> dt.date:
    return dt.date(2023, 7, day)


def make_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    struct = StructType.fromDDL(schema)
    return create_literal_df(
        spark, [dict(zip(struct.names, row)) for row in rows], struct
    )


def write_parquet(
    path: Path, schema: StructType, rows: Sequence[Mapping | Sequence]
) -> None:
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(schema)), path)


def write_tables(data_dir: Path, **tables: Sequence[Mapping | Sequence]) -> str:
    """Write all input tables to ``data_dir``; unspecified tables are written empty."""
    for name, schema in INPUT_SCHEMAS.items():
        write_parquet(data_dir / f"{name}.parquet", schema, tables.get(name, []))
    return str(data_dir)


def make_sale(
    invoice_no: str | None, day: int | None = 16, price: object = "10", **overrides
) -> dict:
    """Build a transaction row, or a fact row if ``price`` is numeric. IDs and quantity default to 1."""
    id_columns = (
        "user_id",
        "gender_id",
        "category_id",
        "payment_method_id",
        "shopping_mall_id",
    )
    return {
        **dict.fromkeys((*id_columns, "quantity"), 1),
        "invoice_no": invoice_no,
        "invoice_date": day and july(day),
        "price": price,
        "received_at": dt.datetime(2023, 7, day or 1, 12),
        **overrides,
    }


def make_users_json(*users: tuple[int, str, str]) -> str:
    return json.dumps(
        {"users": [dict(zip(("id", "firstName", "lastName"), u)) for u in users]}
    )


def make_gender_xml(*genders: tuple[object, str]) -> bytes:
    records = (
        f'<gender id="{id_}"><name>{name}</name></gender>' for id_, name in genders
    )
    return f"<genders>{''.join(records)}</genders>".encode()


def make_workbook_from_xml(
    sheets: Mapping[str, str], shared_strings: str = ""
) -> bytes:
    """Build a workbook from each sheet's row XML. Worksheet parts are numbered in reverse sheet order."""
    parts = {
        name: f"worksheets/sheet{len(sheets) - n}.xml" for n, name in enumerate(sheets)
    }
    rels_xml = "".join(
        f'<Relationship Id="{name}" Type="{_RELATIONSHIPS_NAMESPACE}/worksheet" Target="{part}"/>'
        for name, part in parts.items()
    )
    rels_xml += f'<Relationship Id="s" Type="{_RELATIONSHIPS_NAMESPACE}/sharedStrings" Target="/xl/strings.xml"/>'
    sheets_xml = "".join(f'<sheet name="{name}" r:id="{name}"/>' for name in sheets)
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as package:
        package.writestr(
            "xl/_rels/workbook.xml.rels", f"<Relationships>{rels_xml}</Relationships>"
        )
        package.writestr(
            "xl/workbook.xml",
            f'<workbook {_SHEET_NAMESPACE} xmlns:r="{_RELATIONSHIPS_NAMESPACE}">'
            f"<sheets>{sheets_xml}</sheets></workbook>",
        )
        package.writestr(
            "xl/strings.xml", f"<sst {_SHEET_NAMESPACE}>{shared_strings}</sst>"
        )
        for name, rows in sheets.items():
            xml = f"<worksheet {_SHEET_NAMESPACE}><sheetData>{rows}</sheetData></worksheet>"
            package.writestr(f"xl/{parts[name]}", xml)
    return buffer.getvalue()


def make_sheet_xml(rows: Iterable[Sequence]) -> str:
    def make_cell(address: str, value: object) -> str:
        if value is None:
            return f'<c r="{address}"/>'
        if isinstance(value, str):
            return f'<c r="{address}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'
        return f'<c r="{address}"><v>{value}</v></c>'

    return "".join(
        f'<row r="{n}">{"".join(make_cell(f"{c}{n}", v) for c, v in zip("ABCDEF", row))}</row>'
        for n, row in enumerate(rows, start=1)
    )


def make_master_workbook(
    without: str | None = None, **rows_by_dimension: Sequence[tuple]
) -> bytes:
    """Build a workbook of the three master sheets from (id, label) rows, omitting dimension ``without``."""
    return make_workbook_from_xml(
        {
            f"master_{name}": make_sheet_xml(
                [("A title",), ("id", name), *rows_by_dimension.get(name, ())]
            )
            for name in SHEET_DIMENSIONS
            if name != without
        }
    )


def make_tar(members: Iterable[tuple[str, bytes | None]]) -> bytes:
    """Build a tar archive of ``members`` in order. A member whose content is None is a directory."""
    buffer = io.BytesIO()
    with tarfile.open(fileobj=buffer, mode="w") as archive:
        for name, content in members:
            entry = tarfile.TarInfo(name)
            entry.size = len(content or b"")
            entry.type = tarfile.DIRTYPE if content is None else tarfile.REGTYPE
            archive.addfile(entry, io.BytesIO(content or b""))
    return buffer.getvalue()


def make_tar_gz(*members: tuple[str, bytes | None]) -> bytes:
    return gzip.compress(make_tar(members))


def read_partitioned_text(base_dir: str | Path) -> dict[str, bytes]:
    """Map the value of each ``<column>=<value>`` partition to its part files, concatenated in order."""
    contents: dict[str, bytes] = {}
    for part_file in sorted(Path(base_dir).rglob("part-*.txt")):
        partition_value = part_file.parent.name.partition("=")[2]
        contents[partition_value] = (
            contents.get(partition_value, b"") + part_file.read_bytes()
        )
    return contents
