"""Enrich, deduplicate and validate raw transactions."""

from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, when

from tillgate.functions.prices import (
    is_unreadable_price,
    is_valid_price,
    parse_price,
    price_status,
)
from tillgate.operators.joins import Skew, observe_skew
from tillgate.plans.retail.lookups import Lookups
from tillgate.schemas import SALE_COLUMNS, STAGING_COLUMNS
from tillgate.session import materialize
from tillgate.sinks.output import OutputFolder
from tillgate.sources.tables import read_table


class PrecheckResult(NamedTuple):
    """The results of the checks run on transactions before staging."""

    unreadable_prices: DataFrame
    user_skew: Skew | None = None


def enrich(transactions: DataFrame, lookups: Lookups) -> DataFrame:
    """Add the five dimension labels to raw transactions without filtering, casting or recoding."""
    return lookups.label(transactions.select(*SALE_COLUMNS), transactions).select(
        *STAGING_COLUMNS
    )


def clean_sales(
    transactions: DataFrame,
    extra_keys: Sequence[str] = (),
    deduplicate: Callable[[DataFrame], DataFrame] = lambda df: df.distinct(),
) -> DataFrame:
    """Keep rows with a positive price, deduplicate them and cast the price to double.

    Deduplication runs before the cast, so "4.5" and "4.50" are treated as distinct.

    Args:
        deduplicate: removes duplicate rows and may also add columns.
    """
    return (
        transactions.filter(is_valid_price(col("price")))
        .select(*SALE_COLUMNS, *extra_keys)
        .transform(deduplicate)
        .withColumn("price", col("price").try_cast("double"))
    )


def stage(
    transactions: DataFrame,
    lookups: Lookups,
    extra_keys: Sequence[str] = (),
    user_skew: Skew | None = None,
) -> DataFrame:
    """Build the staging rows: enriched, deduplicated, recoded and with a positive numeric price.

    Joining distinct rows to distinct lookups cannot introduce duplicates, so both sides are
    deduplicated first. This avoids shuffling the wide enriched rows.

    Args:
        extra_keys: additional columns to keep and include in the deduplication key.
        user_skew: from ``precheck_transactions``. Saves up to two passes if the user lookup is too
            large to broadcast.
    """
    dedup_and_enrich = partial(
        lookups.cleaned().label,
        skewed_like=transactions,
        distinct=True,
        user_skew=user_skew,
    )
    return clean_sales(transactions, extra_keys, dedup_and_enrich).select(
        *STAGING_COLUMNS, *extra_keys
    )


def to_fact_rows(staged: DataFrame) -> DataFrame:
    """Rename staging columns to match the fact schema, keeping any extra columns."""
    return staged.withColumnRenamed("gender_name", "gender")


def find_unparseable_prices(transactions: DataFrame) -> DataFrame:
    """Return the rows whose price is present but not numeric. These need manual review."""
    return transactions.filter(is_unreadable_price(col("price")))


def precheck_transactions(
    transactions: DataFrame, extra_keys: Sequence[str] = ()
) -> PrecheckResult:
    """Find unparseable prices and skewed user ids in one pass. See ``stage`` for ``extra_keys``."""

    def materialize_unparseable(df: DataFrame) -> DataFrame:
        return materialize(find_unparseable_prices(df))

    dedup_keys = [*SALE_COLUMNS, *extra_keys]
    return PrecheckResult(
        *observe_skew(materialize_unparseable, transactions, ["user_id"], dedup_keys)
    )


def deduplicate_transactions(transactions: DataFrame) -> DataFrame:
    """Deduplicate transactions, adding the occurrence count and first and last received times."""
    return transactions.groupBy(*SALE_COLUMNS).agg(
        count("*").alias("copies"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
    )


def validate(transactions: DataFrame) -> DataFrame:
    """Every row with its ``price_value``, ``price_status`` and the names of its other nulls."""
    null_names = (
        when(col(name).isNull(), name) for name in SALE_COLUMNS if name != "price"
    )
    return (
        transactions.select(
            *SALE_COLUMNS, parse_price(col("price")).alias("price_value")
        )
        .withColumn("price_status", price_status(col("price"), col("price_value")))
        .withColumn("null_columns", concat_ws(",", *null_names))
    )


def enrich_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denormalise raw transactions with the user's full name and four labels."""
    transactions = read_table(spark, data_dir, "customer_transaction")
    return enrich(transactions, Lookups.from_tables(spark, data_dir))


def dedup_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the source transactions and count the occurrences of each."""
    return deduplicate_transactions(read_table(spark, data_dir, "customer_transaction"))


def validate_transactions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate every transaction, accepting those with a valid price and quarantining the rest."""
    folder = OutputFolder(spark, output)
    transactions = read_table(spark, data_dir, "customer_transaction")
    is_valid = is_valid_price(col("price")).eqNullSafe(True)
    accepted = folder.replace(
        "accepted_transactions", validate(transactions.filter(is_valid))
    )
    rejected = folder.replace(
        "quarantine/unusable_prices", validate(transactions.filter(~is_valid))
    )
    return accepted.unionByName(rejected)
