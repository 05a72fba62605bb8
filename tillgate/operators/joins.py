"""Skew-resistant joins between a large table and a lookup table."""

from collections import Counter
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    count,
    explode,
    expr,
    lit,
    pmod,
    row_number,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from tillgate.operators.bloom import build_bloom_filter, probe_bloom_filter
from tillgate.session import (
    coalesce_to_parallelism,
    materialize,
    get_shuffle_partitions,
)

_MAX_HOT_KEYS = 1000
_MAX_TRACKED_KEYS = 3000
_MAX_SKETCH_GROUPS = 256
_BYTES_PER_SKETCH_GROUP = 16 << 30
_MIN_SALTS = 64
# For shuffles that need balanced partitions because adaptive execution (AQE) cannot split them.
_FINE_SALTS_PER_PARTITION = 8
# A Bloom filter for this many keys takes 16 MB.
_MAX_BLOOM_FILTER_KEYS = 8_000_000


class Skew(NamedTuple):
    """Skew statistics used to plan a join. They never affect its result.

    Attributes:
        hot_keys: hashes of the keys whose rows would fill over half a shuffle partition.
        mass_of_copies: whether exact duplicates of a single row may exceed that threshold.
    """

    hot_keys: list[int]
    mass_of_copies: bool = True


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, keeping the key columns from ``left``.

    Intended for inputs already aggregated by these keys. Use ``join_lookup`` if a key may be hot.
    """
    aliases = {key: f"_right_{key}" for key in keys}
    condition = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    skewed_like: DataFrame | None = None,
    hot: list[int] | None = None,
) -> DataFrame:
    """Null-safe join ``df`` to ``lookup`` on ``keys``, which must match in name and type.

    Spark broadcasts a lookup within the session's broadcast threshold, so ``df`` is not shuffled.
    Otherwise one scan of the keys detects hot keys. Their rows are salted across all partitions
    and only their lookup rows are replicated. Exact duplicates share a salt; if they produce an
    oversized partition, AQE splits it.

    Args:
        how: "left", "inner", "left_semi" or "left_anti".
        skewed_like: a table with a similar key distribution that is cheaper to scan than ``df``,
            such as its source table. It never affects the result.
        hot: precomputed hot key hashes. Providing them skips the scan.
    """
    if how not in ("left", "inner", "left_semi", "left_anti"):
        raise ValueError(f"a lookup cannot be joined as {how!r}")
    _check_key_types(df, lookup, keys)

    if fits_broadcast(lookup):
        hot = []
    elif hot is None:
        hot = _scan_for_hot_keys(df if skewed_like is None else skewed_like, keys)
    if not hot:
        return _join_on_hash(df, lookup, keys, how)
    return _join_on_hash(
        *_salt_hot_keys(df, lookup, keys, hot), [*keys, "_salt"], how
    ).drop("_salt")


def join_distinct(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    *,
    skewed_like: DataFrame | None = None,
    skew: Skew | None = None,
) -> DataFrame:
    """Deduplicate ``df`` and apply a left ``join_lookup``, using one shuffle instead of two.

    Duplicates share their keys and salt, so the shuffle for a large lookup also colocates them.
    A heavily duplicated row would overload one task. If that is possible, hot key rows are read
    separately, deduplicated map-side, and joined to the few lookup rows for those keys.

    Args:
        skew: the result of ``observe_skew`` for ``df`` or its source table. If provided, ``df`` is
            read only once unless ``mass_of_copies`` is set.
    """
    if fits_broadcast(lookup):
        return join_lookup(df.distinct(), lookup, keys)
    _check_key_types(df, lookup, keys)

    skew_source = df if skewed_like is None else skewed_like
    hot, has_duplicate_skew = skew or Skew(_scan_for_hot_keys(skew_source, keys))
    if not (hot and has_duplicate_skew):
        return _join_sorted_distinct(df, lookup, keys, hot)

    is_hot = xxhash64(*keys).isin(hot)
    joined = _join_sorted_distinct(df.filter(~is_hot), lookup, keys, hot=[])
    hot_df = df.filter(is_hot).distinct()
    hot_lookup = materialize_lookup(lookup.filter(is_hot))
    return joined.unionByName(join_lookup(hot_df, hot_lookup, keys, hot=hot))


def join_sparse(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "left",
    *,
    hot: list[int] | None = None,
) -> DataFrame:
    """Run a ``join_lookup`` optimized for a low match rate. ``lookup`` must have no null keys.

    If the lookup is too large to broadcast, a Bloom filter of its keys is broadcast instead, and
    only rows that pass it are shuffled for the exact join. If the filter is also too large, all
    rows are shuffled. Both inputs are read several times, so they should be materialized.
    """
    if fits_broadcast(lookup) or (n_keys := lookup.count()) > _MAX_BLOOM_FILTER_KEYS:
        return join_lookup(df, lookup, [key], how, hot=hot)
    bloom_filter = broadcast(materialize(build_bloom_filter(lookup, key, n_keys)))
    probed = probe_bloom_filter(df, key, bloom_filter, "_passes", n_keys)
    joined = join_lookup(
        probed.filter("_passes").drop("_passes"), lookup, [key], how, hot=hot
    )
    if how in ("inner", "left_semi"):
        return joined
    return (
        probed.filter("NOT _passes")
        .drop("_passes")
        .unionByName(joined, allowMissingColumns=True)
    )


def observe_skew(
    write_fn: Callable[[DataFrame], DataFrame],
    df: DataFrame,
    keys: Sequence[str],
    dedup_cols: Sequence[str],
) -> tuple[DataFrame, Skew]:
    """Collect skew statistics while ``write_fn`` reads all of ``df`` once, avoiding an extra scan.

    The scan runs in a single wave of tasks, each of which returns two fixed-size sketches.

    Args:
        dedup_cols: the columns that identify duplicate rows.
    """
    spark = df.sparkSession
    observation = Observation()
    hashes = {"_key_hash": xxhash64(*keys), "_row_hash": xxhash64(*dedup_cols)}
    sketches = (_frequency_sketch(spark, col(name)).alias(name) for name in hashes)
    stored = write_fn(
        coalesce_to_parallelism(df)
        .withColumns(hashes)
        .observe(observation, *sketches)
        .drop(*hashes)
    )
    hot, hot_row_hashes = (
        _find_heavy_hitters(spark, [observation.get[name]]) for name in hashes
    )
    return stored, Skew(hot, bool(hot_row_hashes))


def key_sketch(spark: SparkSession, keys: Sequence[str]) -> Column:
    """Build a fixed-size aggregate for ``hot_keys_from_sketch``, to be observed during a write."""
    return _frequency_sketch(spark, xxhash64(*keys))


def hot_keys_from_sketch(spark: SparkSession, sketch: Row) -> list[int]:
    """Extract hot key hashes from a ``key_sketch`` result, for use as a join's ``hot`` argument."""
    return _find_heavy_hitters(spark, [sketch])


def estimated_bytes(df: DataFrame) -> int:
    """Return the Spark optimizer's size estimate for ``df``, in bytes."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(df: DataFrame) -> bool:
    """Whether Spark sizes ``rows`` within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(df) <= threshold


def single_partition_if_small(df: DataFrame) -> DataFrame:
    """Coalesce ``df`` to one partition if it is broadcastable, so grouping needs no shuffle."""
    return df.coalesce(1) if fits_broadcast(df) else df


def materialize_lookup(lookup: DataFrame) -> DataFrame:
    """Materialize a lookup that appears too large to broadcast, to get accurate size statistics.

    Spark estimates the size of a filter, join or aggregate from its inputs. Materializing such a
    lookup lets it be broadcast if it turns out to be small, which avoids shuffling the other side.
    """
    return lookup if fits_broadcast(lookup) else materialize(lookup)


def _check_key_types(df: DataFrame, lookup: DataFrame, keys: Sequence[str]) -> None:
    if any(df.schema[key].dataType != lookup.schema[key].dataType for key in keys):
        raise TypeError(f"the two sides differ in the types of {', '.join(keys)}")


def _salt_hot_keys(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    hot: list[int],
    salts_per_partition: int = 1,
) -> tuple[DataFrame, DataFrame]:
    """Add ``_salt`` to both sides, replicating the lookup rows of hot keys once per salt value."""
    n_hot_salts = max(
        _MIN_SALTS, salts_per_partition * get_shuffle_partitions(df.sparkSession)
    )
    n_salts = when(xxhash64(*keys).isin(hot), n_hot_salts).otherwise(1)
    # The salt depends only on the row's values, so partitioning is deterministic on task retry.
    salted = df.withColumn("_salt", pmod(xxhash64(*df.columns), n_salts).cast("int"))
    return salted, lookup.withColumn("_salt", explode(sequence(lit(0), n_salts - 1)))


def _join_sorted_distinct(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], hot: list[int]
) -> DataFrame:
    """Deduplicate and left join, reusing the join's sort to avoid a hash aggregation."""
    salted, replicated = _salt_hot_keys(
        df, lookup, keys, hot, _FINE_SALTS_PER_PARTITION
    )
    # Each salt gives a key a different hash, so the salt column does not need to be shuffled.
    salted_hash = xxhash64(*keys).bitwiseXOR(col("_salt"))
    dedup_window = Window.partitionBy("_hash", *df.columns).orderBy("_hash")
    deduplicated = (
        salted.select(*df.columns, salted_hash.alias("_hash"))
        .repartition("_hash")
        .withColumn("_copy", row_number().over(dedup_window))
        .filter("_copy = 1")
    )
    joined = _join_on_hash(deduplicated, replicated, keys, "left", salted_hash="_hash")
    return joined.drop("_hash", "_copy", "_salt")


def _hot_key_threshold(spark: SparkSession) -> float:
    return 1 / get_shuffle_partitions(spark) / 2


def _frequency_sketch(spark: SparkSession, value: Column) -> Column:
    """Build a fixed-size aggregate of the row count and approximate counts of frequent values."""
    top_k = call_function(
        "approx_top_k", value, lit(_MAX_HOT_KEYS), lit(_MAX_TRACKED_KEYS)
    )
    threshold = count("*") * _hot_key_threshold(spark) / 4
    frequent_items = F.filter(top_k, lambda entry: entry["count"] > threshold)
    return struct(count("*").alias("rows"), frequent_items.alias("notable"))


def _scan_for_hot_keys(df: DataFrame, keys: Sequence[str]) -> list[int]:
    """Find hot key hashes. Large scans merge sketches in two levels to scale to any task count."""
    spark = df.sparkSession
    n_groups = min(estimated_bytes(df) // _BYTES_PER_SKETCH_GROUP, _MAX_SKETCH_GROUPS)
    group_cols = [spark_partition_id() % n_groups] if n_groups > 1 else []
    sketches = df.groupBy(group_cols).agg(key_sketch(spark, keys).alias("sketch"))
    return _find_heavy_hitters(spark, sketches.select("sketch.*").collect())


def _find_heavy_hitters(spark: SparkSession, sketches: Sequence[Row]) -> list[int]:
    """Merge ``sketches`` and return the values that would fill over half a shuffle partition.

    A value missed by the sketches accounts for at most about 0.1% of rows and is joined unsalted.
    """
    total_rows, counts = 0, Counter()
    for n_rows, entries in sketches:
        total_rows += n_rows
        counts.update(dict(entries))
    threshold = total_rows * _hot_key_threshold(spark)
    return [
        candidate for candidate, n in counts.most_common(_MAX_HOT_KEYS) if n > threshold
    ]


def _join_on_hash(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    salted_hash: str | None = None,
) -> DataFrame:
    """Join on the hash of ``keys``, then verify the keys match. Equivalent to ``join_null_safe``.

    Spark probes and sorts a single long several times faster than a null-safe or string key. The
    check uses CASE so that the optimizer keeps it as a residual filter instead of a join key.

    Args:
        salted_hash: the column that ``left`` is partitioned by. It holds the key hash XOR a salt,
            which ``right`` provides as ``_salt``.
    """
    aliases = {key: f"_right_{key}" for key in keys}
    left_keys, right_keys = (
        [f"`{name}`" for name in names] for names in (keys, aliases.values())
    )
    left_hash, right_hash = (
        f"xxhash64({', '.join(names)})" for names in (left_keys, right_keys)
    )
    if salted_hash:
        left_hash = salted_hash
        right_hash = f"({right_hash} ^ _salt)"
    predicates = [f"{left_hash} = {right_hash}"] + [
        f"CASE WHEN {a} IS NULL THEN {b} IS NULL ELSE {a} = {b} END"
        for a, b in zip(left_keys, right_keys)
    ]
    condition = expr(" AND ".join(predicates))
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )
