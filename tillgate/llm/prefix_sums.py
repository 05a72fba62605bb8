"""Distributed prefix sums that avoid moving a whole table or group into a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    lit,
    spark_partition_id,
    struct,
    zeroifnull,
)

from tillgate.llm.frames import unique_column_name, workspace


def with_prefix_sums(
    df: DataFrame,
    order_by: Sequence[Column | str],
    *,
    into: str,
    weight: Column | None = None,
    per: str | None = None,
) -> DataFrame:
    """Add a struct column ``into`` with the count (``rows``) and total ``weight`` of preceding rows.

    The input is range-partitioned by ``order_by`` and materialized, so partition boundaries are
    stable across retries. Each partition is summed independently, then offset by the totals of the
    preceding partitions. With ``per``, the sums restart for each value of that column, including
    null; a skewed key simply spans many partitions. Only a partition's first key can continue from
    an earlier partition, so the broadcast offsets have at most one row per partition.
    """
    weight = lit(1) if weight is None else weight
    partition_col = unique_column_name(df, f"{into}_part")
    offset_col = unique_column_name(df, f"{into}_shift")
    group_cols = [per] if per else []
    with workspace(df.sparkSession) as checkpoint:
        partitioned = df.repartitionByRange(*group_cols, *order_by)
        partitioned = checkpoint(
            partitioned.withColumn(partition_col, spark_partition_id())
        )

    def sum_preceding(
        value: Column, partition_by: list[str], sort_cols: Sequence[Column | str]
    ) -> Column:
        window = Window.partitionBy(*partition_by).orderBy(*sort_cols)
        return (
            F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, 0)) - value
        )

    group_key = col(per) if per else lit(0)
    totals = partitioned.groupBy(
        group_key.alias("key"), col(partition_col).alias("part")
    ).agg(count("*").alias("rows"), F.sum(weight).alias("weight"))
    offset_exprs = {
        name: sum_preceding(col(name), ["key"], ["part"]) for name in ("rows", "weight")
    }
    offsets = (
        totals.withColumns(offset_exprs)
        .filter("rows > 0")
        .select(struct("*").alias(offset_col))
    )

    join_cond = (col(partition_col) == col(offset_col).part) & group_key.eqNullSafe(
        col(offset_col).key
    )
    prefix_sums = [
        (
            zeroifnull(col(offset_col)[name])
            + sum_preceding(value, [*group_cols, partition_col], order_by)
        ).alias(name)
        for name, value in (("rows", lit(1)), ("weight", weight))
    ]
    joined = partitioned.join(broadcast(offsets), join_cond, "left")
    return joined.withColumn(into, struct(*prefix_sums)).drop(partition_col, offset_col)
