"""Bucketed index for key lookups in a large table without shuffling the table's keys."""

import hashlib
import json
import math
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from tillgate.filesystem import FileSystem
from tillgate.operators.joins import (
    estimated_bytes,
    fits_broadcast,
    join_lookup,
    join_sparse,
    materialize_lookup,
)
from tillgate.session import materialize, get_shuffle_partitions
from tillgate.sinks.atomic import AtomicTable

_BUCKET_BYTES = 64 << 20


class KeyIndex:
    """Index of the ``key`` column of ``table``, hash-bucketed per large data folder.

    Data folders are immutable, so each is bucketed once, by the first load that needs it. A table
    version's index consists of the indexes of its folders, so it stays correct without maintenance
    after an interrupted append, a merge, a delete or a rewrite.
    """

    def __init__(self, table: AtomicTable, key: str):
        self._table = table
        self._key = key
        self._spark = table.spark

    def unseen_rows(self, incoming_df: DataFrame) -> DataFrame:
        """Return incoming rows whose key is not in the table. Null keys always count as new.

        Most keys are new in a typical load, while most already exist in a rerun. Joining against
        the smaller of the two key sets avoids shuffling most of the rows.
        """
        existing_keys = self._table.read().select(self._key).dropna()
        if not self._table.folders() or fits_broadcast(existing_keys):
            return join_lookup(incoming_df, existing_keys, [self._key], "left_anti")
        keys = materialize(self._marked_keys(incoming_df))
        existing_keys, new_keys = (
            keys.filter(cond).drop("_stored") for cond in ("_stored", "NOT _stored")
        )
        n_existing, n_keys = keys.agg(count_if("_stored"), count("*")).first()
        if 2 * n_existing <= n_keys:
            return join_sparse(
                incoming_df, materialize_lookup(existing_keys), self._key, "left_anti"
            )
        null_key_df = incoming_df.filter(col(self._key).isNull())
        return null_key_df.unionByName(
            join_sparse(
                incoming_df, materialize_lookup(new_keys), self._key, "left_semi"
            )
        )

    def matching(self, incoming_df: DataFrame) -> DataFrame:
        """Return the distinct incoming keys found in the table. Only incoming keys are shuffled."""
        return self._marked_keys(incoming_df).filter("_stored").drop("_stored")

    def mark_stored(self, incoming_df: DataFrame) -> DataFrame:
        """Add a ``_stored`` flag indicating whether each row's key exists in the table.

        Expects one row per key. Input that was just grouped by the key keeps its partitioning
        across the per-folder joins, and is only reshuffled when the bucket count differs.
        """
        small_lookups, bucketed_lookups = [], []
        for folder in self._table.folders():
            folder_df = self._spark.read.schema(self._table.schema).parquet(folder)
            keys = folder_df.select(self._key).dropna()
            if fits_broadcast(keys):
                small_lookups.append(keys.coalesce(1).distinct())
            else:
                bucketed_lookups.append(self._bucketed(folder, keys))

        def flag_matches(df: DataFrame, keys: DataFrame) -> DataFrame:
            joined_df = df.join(keys.withColumn("_found", lit(True)), self._key, "left")
            is_stored = col("_stored") | col("_found").isNotNull()
            return joined_df.withColumn("_stored", is_stored).drop("_found")

        flagged_df = incoming_df.withColumn("_stored", lit(False))
        n_partitions = get_shuffle_partitions(self._spark)
        for keys, n_buckets in sorted(bucketed_lookups, key=lambda lookup: lookup[1]):
            if n_buckets != n_partitions:
                flagged_df = flagged_df.repartition(n_buckets, self._key)
                n_partitions = n_buckets
            flagged_df = flag_matches(flagged_df, keys)
        return reduce(flag_matches, small_lookups, flagged_df)

    def _marked_keys(self, incoming_df: DataFrame) -> DataFrame:
        return self.mark_stored(incoming_df.select(self._key).dropna().distinct())

    def _bucketed(self, folder: str, keys: DataFrame) -> tuple[DataFrame, int]:
        """Return a folder's bucketed ``keys`` and bucket count, writing the buckets if needed."""
        fs = FileSystem(self._spark, self._table.root)
        index_id = hashlib.sha256(f"{self._key} of {folder}".encode()).hexdigest()
        metadata_path = f"{self._table.root}/keys/{index_id}.json"
        if not fs.exists(metadata_path):
            metadata = self._write_buckets(keys)
            with suppress(FileExistsError):
                fs.publish_text(metadata_path, json.dumps(metadata))

        path, n_buckets = json.loads(fs.read_text(metadata_path))
        location = path.replace("\\", "\\\\").replace("'", "\\'")
        with _temporary_catalog_table(self._spark) as table_name:
            self._spark.sql(
                f"CREATE TABLE {table_name} ({keys.schema.toDDL()}) USING parquet"
                f" CLUSTERED BY (`{self._key}`) INTO {n_buckets} BUCKETS LOCATION '{location}'"
            )
            return self._spark.table(table_name), n_buckets

    def _write_buckets(self, keys: DataFrame) -> tuple[str, int]:
        """Write the distinct keys as a bucketed table and return its path and bucket count.

        Bucket counts grow by factors of four so that folders can share a shuffle of incoming keys.
        """
        min_buckets = get_shuffle_partitions(self._spark)
        exponent = math.log(
            max(estimated_bytes(keys) / _BUCKET_BYTES / min_buckets, 1), 4
        )
        n_buckets = min_buckets * 4 ** math.ceil(exponent)
        path = f"{self._table.root}/keys/{uuid.uuid4()}"
        writer = keys.distinct().repartition(n_buckets, self._key).write
        with _temporary_catalog_table(self._spark) as table_name:
            writer.bucketBy(n_buckets, self._key).sortBy(self._key).saveAsTable(
                table_name, format="parquet", path=path
            )
        return path, n_buckets


@contextmanager
def _temporary_catalog_table(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Spark only reads bucketing metadata from its catalog. The table is external, so its files and
    any DataFrames created from it remain usable after the drop.
    """
    name = f"tillgate_keys_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
