"""The five dimension lookups used to enrich transactions, built from tables or landed files."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tillgate.functions.text import full_name, recode
from tillgate.operators.joins import (
    Skew,
    single_partition_if_small,
    join_distinct,
    join_lookup,
    materialize_lookup,
)
from tillgate.plans.master.changes import (
    apply_daily_changes,
    get_initial_rows,
    read_sheet_rows,
)
from tillgate.schemas import DIMENSIONS
from tillgate.sources.tables import read_table

# Maps source category labels to the spelling used in the warehouse.
CATEGORY_RECODES = {"Food & Beverage": "Food and Beverage"}

_LABEL_COLUMNS = {"user": "full_name", "gender": "gender_name"}


@dataclass(frozen=True)
class Lookups:
    """Dimension lookup tables. Any of them may contain null or duplicate ids.

    Attributes:
        users: ``id`` and ``label``, the full name.
        genders: ``id`` and ``label``.
        sheets: ``dimension``, ``id``, ``label`` and optionally ``change_date``. A dated row
            overrides the undated rows with the same id, for transactions on that date only.
    """

    users: DataFrame
    genders: DataFrame
    sheets: DataFrame

    @classmethod
    def initial(
        cls, users: DataFrame, genders: DataFrame, sheet_rows: DataFrame
    ) -> "Lookups":
        """Build the lookups without daily changes from inputs with the master table schemas."""
        name = full_name(col("first_name"), col("last_name"))
        return cls(
            users.select("id", name.alias("label")),
            genders.select("id", col("gender_name").alias("label")),
            get_initial_rows(sheet_rows),
        )

    @classmethod
    def from_tables(cls, spark: SparkSession, data_dir: str) -> "Lookups":
        return cls.initial(
            read_table(spark, data_dir, "master_user"),
            read_table(spark, data_dir, "master_gender"),
            read_sheet_rows(spark, data_dir),
        )

    def updated(self, changes: DataFrame) -> "Lookups":
        """Return the lookups with one day's accepted changes upserted into the sheets."""
        return replace(
            self, sheets=materialize_lookup(apply_daily_changes(self.sheets, changes))
        )

    def updated_per_day(self, changes: DataFrame) -> "Lookups":
        """Return the lookups with each accepted change effective on its change date only.

        Yields the same labels as calling ``updated`` per day, without a copy of the sheets per day.
        """
        overrides = changes.filter(col("label").isNotNull())
        return replace(
            self, sheets=self.sheets.unionByName(overrides, allowMissingColumns=True)
        )

    def cleaned(self) -> "Lookups":
        """Deduplicate the lookups, then recode categories. Duplicates from recoding are kept."""
        lookups = (self.users, self.genders, self.sheets)
        users, genders, sheets = (
            single_partition_if_small(df).distinct() for df in lookups
        )
        return Lookups(users, genders, recode_categories(sheets))

    def of(self, dimension: str) -> DataFrame:
        """Return the lookup table for ``dimension``."""
        if dimension == "user":
            return self.users
        if dimension == "gender":
            return self.genders
        return self.sheets.filter(col("dimension") == dimension).drop("dimension")

    def label(
        self,
        df: DataFrame,
        skewed_like: DataFrame,
        distinct: bool = False,
        user_skew: Skew | None = None,
    ) -> DataFrame:
        """Add the five labels with null-safe left joins. Duplicate lookup ids fan out rows.

        Args:
            distinct: deduplicate the input rows, reusing the shuffle for the user join.
            user_skew: the precomputed skew of that shuffle, if available.
        """
        for dimension in DIMENSIONS:
            key = f"{dimension}_id"
            lookup = self.of(dimension).withColumnsRenamed(
                {"id": key, "label": _LABEL_COLUMNS.get(dimension, dimension)}
            )
            if distinct and dimension == "user":
                df = join_distinct(
                    df, lookup, [key], skewed_like=skewed_like, skew=user_skew
                )
            elif "change_date" in lookup.columns:
                df = _join_as_of_invoice_date(df, lookup, key)
            else:
                df = join_lookup(df, lookup, [key], skewed_like=skewed_like)
        return df


def recode_categories(sheets: DataFrame) -> DataFrame:
    """Apply ``CATEGORY_RECODES`` to the category labels in the sheet lookups."""
    label = col("label")
    recoded = when(col("dimension") == "category", recode(label, CATEGORY_RECODES))
    return sheets.withColumn("label", recoded.otherwise(label))


def _join_as_of_invoice_date(df: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Join each row to its id's override for the invoice date, or else to the initial label."""
    date = col("change_date")
    changed_keys = lookup.filter(date.isNotNull()).select(
        key, date, date.alias("invoice_date")
    )
    with_change_date = join_lookup(df, changed_keys, [key, "invoice_date"])
    return join_lookup(with_change_date, lookup, [key, "change_date"]).drop(
        "change_date"
    )
