"""Split an ordered corpus into contiguous shards of nearly equal byte size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    greatest,
    lit,
    octet_length,
    struct,
    zeroifnull,
)

from tillgate.llm.frames import unique_column_name
from tillgate.llm.prefix_sums import with_prefix_sums

_ID_BYTES = 8
_MAX_SHARDS = 1_000_000


def record_size(text_col: str = "text") -> Column:
    """Return a document's size in bytes: its UTF-8 text (0 if null) plus its id."""
    return zeroifnull(octet_length(text_col)).cast("long") + _ID_BYTES


def assign_shards(
    rows: DataFrame,
    n_shards: int,
    *,
    order_col: str = "doc_id",
    size: Column | None = None,
    into: str = "placement",
) -> DataFrame:
    """Add a struct column ``into`` with each row's ``shard``, ``slot`` and global byte ``offset``.

    Rows are ordered by ``order_col``, the total size is split into ``n_shards`` equal byte ranges,
    and each row is assigned to the range containing its midpoint. Every shard is therefore
    contiguous, and its size differs from the mean by at most the size of the largest row. Slots are
    consecutive 0-based row indices within a shard. No shard has to be processed by a single task.

    ``size`` defaults to ``record_size()``; a size that is null or below 1 is treated as 1. Null keys
    sort first. Ties are ordered by size and get distinct slots, even for duplicate rows. Shards may
    be empty if a row is larger than a shard or the table has few rows. Empty input produces an
    empty result.
    """
    if not 1 <= n_shards <= _MAX_SHARDS:
        raise ValueError(f"there must be between 1 and {_MAX_SHARDS} shards")
    size = greatest((record_size() if size is None else size).cast("long"), lit(1))
    prefix_col = unique_column_name(rows, f"{into}_before")
    start_col = unique_column_name(rows, f"{into}_start")
    prefix_sums = with_prefix_sums(
        rows, [order_col, size], weight=size, into=prefix_col
    )
    total_size = prefix_sums.agg(F.sum(size)).first()[0] or 1

    row_index = col(prefix_col)["rows"]
    offset = col(prefix_col)["weight"]
    doubled_midpoint = (2 * offset + size).cast("decimal(30, 0)")
    shard = call_function("div", doubled_midpoint * n_shards, lit(2 * total_size)).cast(
        "int"
    )
    shard_starts = prefix_sums.groupBy(shard.alias("shard")).agg(
        F.min(row_index).alias("row_no")
    )
    shard_starts = broadcast(shard_starts.select(struct("*").alias(start_col)))

    slot = row_index - col(start_col).row_no
    placement = struct(shard.alias("shard"), slot.alias("slot"), offset.alias("offset"))
    joined = prefix_sums.join(shard_starts, shard == col(start_col).shard)
    return joined.withColumn(into, placement).drop(prefix_col, start_col)


def write_shards(rows: DataFrame, n_shards: int, path: str, **options) -> None:
    """Write the shards as Parquet to new partition directories ``path/shard=<number>``.

    Adds the columns ``shard`` and ``slot``, replacing any existing columns with those names.
    """
    placement_col = unique_column_name(rows, "placement")
    sharded = assign_shards(rows, n_shards, into=placement_col, **options)
    flattened = sharded.withColumns(
        {name: col(placement_col)[name] for name in ("shard", "slot")}
    ).drop(placement_col)
    flattened.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
