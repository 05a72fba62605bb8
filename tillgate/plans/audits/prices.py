"""Suggest repairs for transactions quarantined because of an unparseable price."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, regexp_extract, replace, when

from tillgate.functions.prices import parse_price
from tillgate.plans.retail.transform import find_unparseable_prices
from tillgate.schemas import SALE_COLUMNS
from tillgate.sources.tables import read_table

# Currency markers and per-unit suffixes that can be stripped without changing the amount.
_CURRENCY_PATTERN = r"\p{Sc}|EUR|GBP|IDR|TRY|USD|Rp|TL"
_PER_UNIT_PATTERN = "each|apiece"
# A comma or period followed by three digits may be a thousands separator, so it does not match.
_SINGLE_AMOUNT_PATTERN = (
    rf"(?i)\A[ \t]*+(?:{_CURRENCY_PATTERN})? *+([+-]?[0-9]++(?:[.,][0-9]{{1,2}})?)"
    rf" *+(?:{_CURRENCY_PATTERN})? *+(?:{_PER_UNIT_PATTERN})?[ \t\r\n]*+\z"
)


def suggest_price_repairs(transactions: DataFrame) -> DataFrame:
    """Return a proposed value, if any, and the quarantined revenue for each unparseable price.

    Rows are deduplicated, as in a load. Revenue is only computed for prices above 0, since no
    others would load. Ambiguous values such as "(4.50)" or "4.5k" get no proposal.
    """
    amount = replace(
        regexp_extract("price", _SINGLE_AMOUNT_PATTERN, 1), lit(","), lit(".")
    )
    proposed_price = col("proposed_price")
    return (
        find_unparseable_prices(transactions)
        .select(*SALE_COLUMNS)
        .distinct()
        .groupBy("price")
        .agg(count("*").alias("row_count"), F.sum("quantity").alias("units"))
        .withColumn("proposed_price", parse_price(amount))
        .withColumn(
            "held_revenue", when(proposed_price > 0, proposed_price * col("units"))
        )
    )


def propose_price_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose numeric values for prices such as "4,50" or "4.50 each", for manual review."""
    return suggest_price_repairs(read_table(spark, data_dir, "customer_transaction"))
