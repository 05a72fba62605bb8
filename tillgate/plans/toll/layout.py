"""Layouts of the three toll files and the fields extracted from each.

These expressions operate on *toll lines*: rows with ``file_name``, ``line_no`` and ``line``.
"""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_join, col, regexp_extract, when

from tillgate.functions import text
from tillgate.operators.reshape import pivot_by_source


@dataclass(frozen=True)
class TollFile:
    """The format of a toll file and the range of fields to extract (1-based, inclusive).

    Attributes:
        padded: whether fields are aligned with repeated spaces. Leading spaces make field 1 empty.
    """

    part: str
    name: str
    delimiter: str
    first: int
    last: int
    padded: bool = False

    def owns_line(self) -> Column:
        return col("file_name") == self.name

    def kept(self, line: Column) -> Column:
        """Return the selected fields present in ``line``, preserving the file's delimiter."""
        return text.field_range(line, self.delimiter, self.first, self.last)

    def record_no(self, line: Column) -> Column:
        """Parse the leading record number, after any spaces. Null unless the delimiter follows."""
        pattern = rf"\A *+([0-9]{{1,18}}){re.escape(self.delimiter)}"
        return regexp_extract(line, pattern, 1).try_cast("long")


# Selected fields: record number, time, vehicle number and vehicle type.
VEHICLE = TollFile("vehicle", "vehicle-data.csv", ",", 1, 4)
# Selected fields: axles, plaza ID and plaza code.
PLAZA = TollFile("plaza", "tollplaza-data.tsv", "\t", 5, 7)
# Selected fields: payment code and vehicle code.
PAYMENT = TollFile("payment", "payment-data.txt", " ", 11, 12, padded=True)

TOLL_FILES = (VEHICLE, PLAZA, PAYMENT)
FILE_NAMES = tuple(file.name for file in TOLL_FILES)
PARTS = tuple(file.part for file in TOLL_FILES)


def extract(file: TollFile) -> Column:
    """Extract the selected fields from the ``unpadded`` column as comma-separated text.

    Carriage returns are stripped from plaza lines only. Plaza lines also treat spaces in the
    selected fields as delimiters, so a value containing a space becomes two fields.
    """
    selected_fields = text.cut_fields(
        col("unpadded"), file.delimiter, file.first, file.last
    )
    if file is PLAZA:
        return text.replace_blanks(text.strip_carriage_returns(selected_fields), ",")
    if file is PAYMENT:
        return text.replace_blanks(selected_fields, ",", blanks=" ")
    return selected_fields


def by_file(build_expr: Callable[[TollFile], Column]) -> Column:
    """Build a CASE expression that evaluates ``build_expr(file)`` for each line's source file."""
    first_file, *other_files = TOLL_FILES
    case_expr = when(first_file.owns_line(), build_expr(first_file))
    for file in other_files:
        case_expr = case_expr.when(file.owns_line(), build_expr(file))
    return case_expr


def filter_toll_files(lines: DataFrame) -> DataFrame:
    """Keep lines from the three toll files, dropping any other files in the delivery."""
    return lines.filter(col("file_name").isin(*FILE_NAMES))


def normalize_delimiters(lines: DataFrame) -> DataFrame:
    """Add an ``unpadded`` column holding the line with exactly one delimiter between fields."""
    is_padded = col("file_name").isin([file.name for file in TOLL_FILES if file.padded])
    unpadded = when(is_padded, text.collapse_spaces(col("line"))).otherwise(col("line"))
    return lines.withColumn("unpadded", unpadded)


def pivot_by_file(
    lines: DataFrame, keys: Sequence[str], value: Column, *extra_aggs: Column
) -> DataFrame:
    """Pivot to one row per key, with each file's ``value`` in a column named after its ``part``."""
    source_conditions = {file.part: file.owns_line() for file in TOLL_FILES}
    return pivot_by_source(
        filter_toll_files(lines), keys, value, source_conditions, *extra_aggs
    )


def concat_extracts(extracts: Sequence[Column | str] = PARTS) -> Column:
    """Join the extracts with commas. A null extract becomes one empty field, whatever its width."""
    return array_join(array(*extracts), ",", "")
