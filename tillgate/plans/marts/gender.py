"""The revenue-by-gender mart, kept in sync with the fact table on every load."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from tillgate.functions.prices import line_amount, revenue
from tillgate.operators.joins import single_partition_if_small, join_null_safe
from tillgate.schemas import DOUBLE, LONG, STRING, columns
from tillgate.sinks.atomic import AtomicTable, LoadId
from tillgate.sinks.output import OutputFolder

GENDER_TOTALS_SCHEMA = columns(gender=STRING, total_transactions=DOUBLE, fact_rows=LONG)


def compute_gender_totals(fact: DataFrame) -> DataFrame:
    """Return revenue and row count per stored gender label. Nulls form their own group."""
    return fact.groupBy("gender").agg(
        revenue().alias("total_transactions"), count("*").alias("fact_rows")
    )


def revenue_by_gender(fact: DataFrame) -> DataFrame:
    """Return revenue per ``gender`` as ``total_transactions``."""
    return compute_gender_totals(fact).drop("fact_rows")


class GenderMart:
    """The stored mart. Tracks which version of ``fact``, and therefore which loads, it includes."""

    def __init__(self, folder: OutputFolder, fact: AtomicTable):
        self._table = folder.atomic("marts/revenue_by_gender", GENDER_TOTALS_SCHEMA)
        self._fact = fact

    def read(self) -> DataFrame:
        return self.totals().drop("fact_rows")

    def totals(self) -> DataFrame:
        """Return the mart including ``fact_rows``, so reports need not recount the fact table."""
        return self._table.read()

    def rebuild(self) -> DataFrame:
        """Recompute the mart from the full fact table, even if it is up to date."""
        load_id = None if self._table.includes(self._latest) else self._latest
        self._table.replace(compute_gender_totals(self._fact.read()), load_id)
        return self.read()

    def refresh(self) -> DataFrame:
        """Refresh the mart incrementally, reading only the fact rows it does not yet include.

        Each load is counted exactly once, even if a run failed between its append and this step.
        Falls back to a full rebuild if the mart is new or the fact table has been rewritten.
        """
        last_version = self._table.last_load(self._latest.writer)
        new_rows = (
            None if last_version is None else self._fact.appended_since(last_version)
        )
        if new_rows is None:
            return self.rebuild()
        amounts = new_rows.select("gender", line_amount(), lit(1))
        sums = (F.sum(name).alias(name) for name in ("total_transactions", "fact_rows"))
        totals = (
            single_partition_if_small(self.totals().union(amounts))
            .groupBy("gender")
            .agg(*sums)
        )
        self._table.replace(totals, self._latest)
        return self.read()

    def with_fact_counts(self) -> DataFrame:
        """Return fact row and null invoice counts per gender, with mart totals to reconcile."""
        counts = (
            self._fact.read()
            .groupBy("gender")
            .agg(
                count("*").alias("fact_rows"),
                count_if(col("invoice_no").isNull()).alias("keyless_rows"),
            )
        )
        return join_null_safe(counts, self.read(), ["gender"])

    @property
    def _latest(self) -> LoadId:
        return LoadId("fact", self._fact.version)
