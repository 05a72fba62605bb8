"""String functions with no implicit trimming, unquoting or case folding."""

import re
from collections.abc import Mapping
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    lower,
    octet_length,
    regexp_replace,
    replace,
    split,
    substr,
    substring_index,
    translate,
    upper,
    url_decode,
    when,
)


def full_name(first_name: Column, last_name: Column) -> Column:
    """Join the first and last name with a space. Return null if either is null."""
    return concat(first_name, lit(" "), last_name)


def recode(text: Column, replacements: Mapping[str, str]) -> Column:
    """Replace values that exactly match a key in ``replacements``. Substrings are not replaced."""
    recoded = text
    for old, new in replacements.items():
        recoded = when(text == old, new).otherwise(recoded)
    return recoded


def strip_carriage_returns(text: Column) -> Column:
    """Remove all carriage returns, not just trailing ones."""
    return replace(text, lit("\r"))


def replace_blanks(text: Column, delimiter: str, blanks: str = " \t") -> Column:
    """Replace each occurrence of a character in ``blanks`` with one ``delimiter``."""
    for blank in blanks:
        text = replace(text, lit(blank), lit(delimiter))
    return text


def collapse_spaces(text: Column) -> Column:
    """Collapse each run of spaces into one space, without trimming."""
    return regexp_replace(text, "  +", " ")


def upper_ascii(text: Column) -> Column:
    """Convert a-z to uppercase, leaving all other characters unchanged."""
    return when(_is_ascii(text), upper(text)).otherwise(
        translate(text, ascii_lowercase, ascii_uppercase)
    )


def lower_ascii(text: Column) -> Column:
    """Convert A-Z to lowercase, leaving all other characters unchanged."""
    return when(_is_ascii(text), lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )


def unescape_path(path: Column) -> Column:
    """Decode a percent-encoded file path. Unlike in form encoding, "+" is treated as a literal."""
    return url_decode(replace(path, lit("+"), lit("%2B")))


def split_fields(line: Column, delimiter: str) -> Column:
    """Split ``line`` on every delimiter, even inside quotes, keeping empty fields."""
    return split(line, re.escape(delimiter), -1)


def count_fields(line: Column, delimiter: str) -> Column:
    """Count the fields ``split_fields`` would return, without building the array."""
    return length(line) - length(replace(line, lit(delimiter))) + 1


def field_range(line: Column, delimiter: str, first: int, last: int) -> Column:
    """Return existing fields ``first`` through ``last`` (1-based), joined by ``delimiter``."""
    prefix = substring_index(line, delimiter, last)
    if first == 1:
        return prefix
    return substr(prefix, length(substring_index(line, delimiter, first - 1)) + 2)


def cut_fields(line: Column, delimiter: str, first: int, last: int) -> Column:
    """Like ``field_range``, but return lines without the delimiter unchanged."""
    selected_fields = field_range(line, delimiter, first, last)
    return when(line.contains(delimiter), selected_fields).otherwise(line)


def _is_ascii(text: Column) -> Column:
    """Check for ASCII text, where Spark's case mapping is exact and much faster than ``translate``."""
    return octet_length(text) == length(text)
