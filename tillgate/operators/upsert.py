"""Column-level upserts: non-null values overwrite, nulls are ignored and no rows are deleted."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, when

from tillgate.operators.joins import join_lookup, join_null_safe


class ValidatedChanges(NamedTuple):
    """Change records split into accepted and rejected rows."""

    accepted: DataFrame
    rejected: DataFrame


def validate_changes(changes: DataFrame, keys: Sequence[str]) -> ValidatedChanges:
    """Reject all changes with a duplicate key, since none of them takes precedence."""
    value_cols = [name for name in changes.columns if name not in keys]
    grouped = changes.groupBy(*keys).agg(
        count("*").alias("copies"), *(F.max(name).alias(name) for name in value_cols)
    )
    duplicate_keys = grouped.filter(col("copies") > 1).select(*keys)
    return ValidatedChanges(
        accepted=grouped.filter(col("copies") == 1).select(*changes.columns),
        rejected=join_lookup(changes, duplicate_keys, keys, "left_semi"),
    )


def upsert(target: DataFrame, changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert ``changes`` (at most one per key) into ``target``. Both must have the same columns.

    Key matching is null-safe. Target rows with duplicate keys are all retained and updated. The
    added ``action`` column records the outcome for each row: 'insert', 'update' or 'none'.

    Uses a left join plus an anti join, because a full outer join can be neither broadcast nor
    salted.
    """
    aliases = {name: f"_new_{name}" for name in target.columns if name not in keys}
    merged_cols = {name: coalesce(alias, name) for name, alias in aliases.items()}
    merged_row = struct(*(value.alias(name) for name, value in merged_cols.items()))
    action = when(merged_row == struct(*merged_cols), "none").otherwise("update")

    merged_target = (
        join_lookup(target, changes.withColumnsRenamed(aliases), keys)
        .withColumns({**merged_cols, "action": action})
        .select(*target.columns, "action")
    )
    inserts = join_null_safe(
        changes, target.select(*keys).distinct(), keys, "left_anti"
    )
    return merged_target.unionByName(inserts.withColumn("action", lit("insert")))
