"""Streaming upsert of master data changes into the lookup tables."""

from pyspark.sql import DataFrame

from tillgate.plans.master import changes
from tillgate.sinks.atomic import AtomicTable, LoadId
from tillgate.streaming.job import StreamJob


class MasterUpsert(StreamJob):
    """Upsert a stream of worksheet rows into the lookups, applying daily changes cumulatively.

    Rows must arrive in complete days and in date order.

    Args:
        initial: ``dimension``, ``id`` and ``label`` rows used to seed new lookups.
    """

    name = "master_upsert"

    def __init__(self, initial: DataFrame, root: str | None = None):
        super().__init__(initial.sparkSession, root)
        self._initial = initial

    def store(self, batch_df: DataFrame, load: LoadId) -> None:
        accepted_df, rejected_df = changes.get_daily_changes(batch_df)
        self.rejected_changes().append(rejected_df, load)
        lookup_table = changes.open_stored_lookups(self.folder, self._initial)
        lookup_table.replace(
            changes.merge_daily_changes(lookup_table.read(), accepted_df), load
        )

    def read(self) -> DataFrame:
        return changes.open_stored_lookups(self.folder, self._initial).read()

    def rejected_changes(self) -> AtomicTable:
        return self.folder.atomic(
            "reports/rejected_changes_by_batch", changes.SHEET_ROW_SCHEMA
        )
