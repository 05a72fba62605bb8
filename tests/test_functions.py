import datetime as dt
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import array, col, lit

from tests.support.builders import make_df
from tests.support.compare import rows_of
from tillgate.functions import prices, text, times


def evaluate(spark, function, values, data_type="string") -> dict:
    """Apply the column ``function`` to ``values`` and return a mapping of input to result."""
    input_df = make_df(spark, f"value {data_type}", [(value,) for value in values])
    return dict(
        rows_of(input_df.select("value", function(col("value")).alias("result")))
    )


def test_parse_price_accepts_only_finite_decimals(spark):
    expected = {
        "4.50": 4.5,
        " +4.5 ": 4.5,
        "45e-1": 4.5,
        ".5": 0.5,
        "5.": 5.0,
        "-3": -3.0,
    }
    expected |= dict.fromkeys(
        [None, "", "NaN", "Infinity", "1e999", "1d", "0x1p2", "4,5", "1\n"]
    )
    assert evaluate(spark, prices.parse_price, expected) == expected


def test_price_status_distinguishes_missing_from_unparseable(spark):
    expected = {"1": "ok", "0": "not_positive", "1e-999": "not_positive"}
    expected |= dict.fromkeys([None, "", "  ", " nAn "], "missing")
    expected |= dict.fromkeys(["n/a", "\t", "-NaN", "1e999"], "unreadable")
    assert evaluate(
        spark, lambda p: prices.price_status(p, prices.parse_price(p)), expected
    ) == (expected)
    unparseable = evaluate(spark, prices.is_unreadable_price, expected)
    assert {price for price, flag in unparseable.items() if flag} == {
        "n/a",
        "\t",
        "-NaN",
        "1e999",
    }


def test_recode_replaces_exact_matches_without_chaining(spark):
    mapping = {"a & b": "c", "c": "d"}
    expected = {"a & b": "c", "c": "d", "a & bs": "a & bs", None: None}
    assert (
        evaluate(spark, lambda value: text.recode(value, mapping), expected) == expected
    )


def test_full_name_is_null_if_either_name_is_null(spark):
    expected = {"Ana": "Ana Lee", "": " Lee", None: None}
    assert (
        evaluate(spark, lambda first: text.full_name(first, lit("Lee")), expected)
        == expected
    )


@given(st.lists(st.text("aZzßıİſé,\t \r") | st.text(), min_size=40, max_size=60))
def test_text_functions_match_python(spark, values):
    def cut_tab_fields(line: str) -> str:
        return "\t".join(line.split("\t")[1:3]) if "\t" in line else line

    def apply_text_functions(value):
        return array(
            text.upper_ascii(value),
            text.lower_ascii(value),
            text.collapse_spaces(value),
            text.strip_carriage_returns(value),
            text.replace_blanks(value, ","),
            text.cut_fields(value, ",", 1, 2),
            text.cut_fields(value, "\t", 2, 3),
        )

    assert evaluate(spark, apply_text_functions, values) == {
        value: [
            value.encode().upper().decode(),
            value.encode().lower().decode(),
            re.sub(" +", " ", value),
            value.replace("\r", ""),
            re.sub("[ \t]", ",", value),
            ",".join(value.split(",")[:2]),
            cut_tab_fields(value),
        ]
        for value in values
    }


def test_parse_clock_text_accepts_only_valid_timestamps(spark):
    expected = {
        "MON JUL 3 08:04:05 2023": dt.datetime(2023, 7, 3, 8, 4, 5),
        "FRI JUL  3 08:04:05 2023": dt.datetime(2023, 7, 3, 8, 4, 5),
        "THU FEB 29 23:59:59 2024": dt.datetime(2024, 2, 29, 23, 59, 59),
        "SUN SEP 03 00:30:00 2023": dt.datetime(2023, 9, 3, 0, 30),
        "WED FEB 29 08:04:05 2023": None,
        "MON JUL 3 24:00:00 2023": None,
        "MON JUL 3 08:04:60 2023": None,
        "MON JUL   3 08:04:05 2023": None,
        "MON JUL 3 08:04:05 2023 ": None,
        "": None,
    }
    assert evaluate(spark, times.parse_clock_text, expected) == expected


def test_time_buckets_ignore_session_timezone_dst_gap(spark):
    expected = {
        dt.datetime(2023, 9, 3, 0, 34, 59, 999999): dt.datetime(2023, 9, 3, 0, 30),
        dt.datetime(2023, 9, 3, 13, 5): dt.datetime(2023, 9, 3, 13, 5),
        dt.datetime(1969, 12, 31, 23, 59): dt.datetime(1969, 12, 31, 23, 55),
    }
    assert (
        evaluate(
            spark, lambda t: times.time_bucket_start(t, 5), expected, "timestamp_ntz"
        )
        == expected
    )
    with pytest.raises(ValueError, match="7 minutes"):
        times.time_bucket_start(col("value"), 7)
