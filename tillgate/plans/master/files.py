"""Ingestion of raw master data files: a three-sheet workbook and an XML list of genders."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, split_part, substr

from tillgate.operators.joins import single_partition_if_small
from tillgate.schemas import SHEET_DIMENSIONS
from tillgate.session import materialize
from tillgate.sinks.output import OutputFolder
from tillgate.sources.landing import landed_files
from tillgate.sources.tables import read_table
from tillgate.sources.workbooks import ABSENT_SHEET, UNREADABLE, read_sheets
from tillgate.sources.xml_records import read_xml_records

# Master data file paths, relative to the landing folder.
INITIAL_WORKBOOK = "initial/Master_Data.xlsx"
INITIAL_GENDERS = "initial/Master_Gender.xml"
DAILY_WORKBOOK = "daily/%s/Master_Data.xlsx"

# Each sheet is named "master_<dimension>", with a title in row 1 and the headers in row 2.
_SHEET_PREFIX = "master_"
_HEADER_ROW = 2
_MISSING_FILE_REASON = "missing file"


class WorkbookError(RuntimeError):
    """A required workbook is missing, is unreadable or lacks one of its sheets."""

    def __init__(self, path: str, problem: str):
        super().__init__(f"{problem}: {path}")
        self.path = path


class LandedMasterData:
    """The initial master files and the daily workbooks for ``days``, parsed once per load.

    Attributes:
        faults: error reason for each unusable workbook, keyed by path.
        gaps: (path, problem) pairs for non-fatal issues that would leave labels null.
        gender_rows: number of records in the gender list.
    """

    def __init__(self, files: DataFrame, days: Sequence[dt.date] = ()):
        workbooks = [INITIAL_WORKBOOK, *(DAILY_WORKBOOK % day for day in days)]
        sheets = decode_workbooks(files.filter(col("path").isin(workbooks)))
        genders = decode_genders(files.filter(col("path") == INITIAL_GENDERS))
        self._rows = materialize(sheets.unionByName(genders, allowMissingColumns=True))

        # Collects only one row per sheet and one for the gender list, regardless of their size.
        status_df = single_partition_if_small(self._rows.filter(col("row_no").isNull()))
        statuses = (
            status_df.groupBy("path", "sheet_name", "problem")
            .agg(F.count("position"))
            .collect()
        )
        self.gender_rows: int = sum(count for *_, count in statuses)
        self.faults = dict.fromkeys(
            set(workbooks) - {row.path for row in statuses}, _MISSING_FILE_REASON
        )
        self.gaps: list[tuple[str, str]] = []
        for path, sheet, problem, _ in sorted(row for row in statuses if row.problem):
            if sheet and problem in (UNREADABLE, ABSENT_SHEET):
                self.faults[path] = problem
            else:
                self.gaps.append((path, f"{problem} in {sheet}" if sheet else problem))
        if all(row.path != INITIAL_GENDERS for row in statuses):
            self.gaps.append((INITIAL_GENDERS, f"{_MISSING_FILE_REASON} or no entries"))

    def fault(self, day: dt.date | None = None) -> WorkbookError | None:
        """Return any error blocking the load for ``day``, checking the initial workbook first."""
        for path in (INITIAL_WORKBOOK, DAILY_WORKBOOK % day if day else None):
            if path in self.faults:
                return WorkbookError(path, self.faults[path])
        return None

    def sheet_rows(self) -> DataFrame:
        """Return ``dimension``, ``id``, ``label`` and ``change_date`` (null for initial rows)."""
        return self._rows.filter(col("row_no").isNotNull()).select(
            substr("sheet_name", lit(len(_SHEET_PREFIX) + 1)).alias("dimension"),
            "id",
            "label",
            _parse_folder_date(col("path")).alias("change_date"),
        )

    def genders(self) -> DataFrame:
        """Return ``id`` and ``gender_name`` from the initial list. Daily lists are ignored."""
        return self._rows.filter(col("position").isNotNull()).select(
            "id", "gender_name"
        )


def master_files(spark: SparkSession, source: str | DataFrame) -> DataFrame:
    """Read a landing folder's current files, or pass through a ``path``/``content`` DataFrame."""
    return source if isinstance(source, DataFrame) else landed_files(spark, source)


def decode_workbooks(files: DataFrame) -> DataFrame:
    """Parse the three master sheets in ``files`` into data rows plus a status row per sheet."""
    label_columns = {
        _SHEET_PREFIX + dimension: dimension for dimension in SHEET_DIMENSIONS
    }
    return read_sheets(files.select("path", "content"), label_columns, _HEADER_ROW)


def decode_genders(files: DataFrame) -> DataFrame:
    """Parse the gender records in ``files``, with a ``problem`` for each malformed document."""
    records = read_xml_records(files.select("path", "content"), "gender", "name")
    return records.withColumnRenamed("label", "gender_name")


def read_master_sheets(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Read the three master sheets of every landed workbook, and report parse errors."""
    folder = OutputFolder(spark, output)
    files = read_table(spark, data_dir, "master_files").filter(
        col("path").endswith(".xlsx")
    )
    parsed_df = folder.replace("decoded_workbooks", decode_workbooks(files))
    errors = parsed_df.filter(col("problem").isNotNull()).select(
        "path", "sheet_name", "problem"
    )
    folder.replace("reports/workbook_problems", errors)
    return parsed_df.filter(col("row_no").isNotNull()).drop("problem")


def read_gender_xml(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Read the gender records of every landed XML document, and report malformed documents."""
    folder = OutputFolder(spark, output)
    files = read_table(spark, data_dir, "master_files").filter(
        col("path").endswith(".xml")
    )
    parsed_df = folder.replace("decoded_genders", decode_genders(files))
    errors = parsed_df.filter(col("problem").isNotNull()).select("path", "problem")
    folder.replace("reports/document_problems", errors)
    return parsed_df.filter(col("problem").isNull()).drop("problem")


def _parse_folder_date(path: Column) -> Column:
    return split_part(path, lit("/"), lit(2)).try_cast("date")
