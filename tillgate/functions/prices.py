"""Parse and validate raw point-of-sale prices, and compute amounts from them."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

# Stricter than a cast, which also accepts "NaN", "Infinity", "1d" and hexadecimal numbers.
_DECIMAL_NUMBER = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
_MISSING_PRICE = r"\A *+(?i:nan)? *+\z"


def is_parsable_price(text: Column) -> Column:
    """Check whether ``text`` is a finite decimal number, ignoring surrounding spaces."""
    return text.rlike(_DECIMAL_NUMBER) & (F.abs(text.try_cast("double")) < float("inf"))


def is_missing_price(text: Column) -> Column:
    """Check whether ``text`` is null, blank or "NaN" (case-insensitive)."""
    return text.isNull() | text.rlike(_MISSING_PRICE)


def is_unreadable_price(text: Column) -> Column:
    """Check whether a price is present but unparseable, such as "4,50" or "n/a"."""
    return ~is_parsable_price(text) & ~is_missing_price(text)


def is_valid_price(text: Column) -> Column:
    """Check whether ``text`` is a valid price for loading: a number greater than 0."""
    return is_parsable_price(text) & (text.try_cast("double") > 0)


def parse_price(text: Column) -> Column:
    """Parse ``text`` as a double, or return null. Never raises or returns NaN or infinity."""
    return when(is_parsable_price(text), text.try_cast("double"))


def price_status(text: Column, parsed_price: Column) -> Column:
    """Classify a price as 'ok', 'not_positive', 'missing' or 'unreadable'."""
    return (
        when(parsed_price > 0, "ok")
        .when(parsed_price.isNotNull(), "not_positive")
        .when(is_missing_price(text), "missing")
        .otherwise("unreadable")
    )


def line_amount() -> Column:
    """Compute a fact row's price times quantity: negative for returns, null if quantity is null."""
    return col("price") * col("quantity")


def revenue() -> Column:
    """Sum the line amounts. The aggregate is null if there are no non-null amounts."""
    return F.sum(line_amount())
