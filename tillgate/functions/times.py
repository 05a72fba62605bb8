"""Wall-clock timestamp and date helpers, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    concat_ws,
    hour,
    lit,
    ltrim,
    make_dt_interval,
    substring,
    when,
)

# English abbreviations used in toll plaza timestamps, after upper-casing.
_WEEKDAYS = ("MON", "TUE", "WED", "THU", "FRI", "SAT", "SUN")
_MONTHS = (
    "JAN",
    "FEB",
    "MAR",
    "APR",
    "MAY",
    "JUN",
    "JUL",
    "AUG",
    "SEP",
    "OCT",
    "NOV",
    "DEC",
)

_CTIME_PATTERN = (
    rf"\A(?:{'|'.join(_WEEKDAYS)}) (?:{'|'.join(_MONTHS)})"
    r"  ?[0-9]{1,2} [0-9]{2}:[0-9]{2}:[0-9]{2} (?!0000)[0-9]{4}\z"
)


def parse_clock_text(text: Column) -> Column:
    """The time written like "MON JUL 3 08:04:05 2023"; null for other text or an impossible time.

    The day may be padded with a second space. The weekday is not checked against the date.
    """
    month = array_position(lit(list(_MONTHS)), substring(text, 5, 3))
    day = ltrim(substring(text, -16, 2))
    date_str = concat_ws("-", substring(text, -4, 4), month, day)
    timestamp_str = concat_ws(" ", date_str, substring(text, -13, 8))
    return when(text.rlike(_CTIME_PATTERN), timestamp_str.try_cast("timestamp_ntz"))


def time_bucket_start(timestamp: Column, minutes: int) -> Column:
    """Round ``timestamp`` down to the start of its time bucket. ``minutes`` must divide 60."""
    if minutes < 1 or 60 % minutes:
        raise ValueError(f"an hour cannot be cut into slots of {minutes} minutes")
    midnight = timestamp.cast("date").cast("timestamp_ntz")
    minute = F.minute(timestamp)
    return midnight + make_dt_interval(
        hours=hour(timestamp), mins=minute - minute % minutes
    )


def date_span(date_col: str) -> tuple[Column, Column]:
    """Return min and max aggregates of ``date_col``, aliased ``first_date`` and ``last_date``."""
    return F.min(date_col).alias("first_date"), F.max(date_col).alias("last_date")
