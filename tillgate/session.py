"""Spark session helpers and shared storage for intermediate tables."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar, copy_context
from functools import partial
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tillgate.filesystem import FileSystem

SHARED_DIR_CONFIG_KEY = "spark.checkpoint.dir"

_DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    # Capturing the Python call site of every expression slows down query plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A load generates more classes than Spark caches by default (100), and the next run reuses them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Only ASCII text is case-mapped, and building the ICU tables takes seconds on each executor.
    "spark.sql.icu.caseMappings.enabled": "false",
}

_temporary_paths: ContextVar[list[str] | None] = ContextVar(
    "temporary_paths", default=None
)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Jobs need no special config and can run on any session."""
    builder = SparkSession.builder.appName("tillgate")
    if master:
        builder = builder.master(master)
    return builder.config(map={**_DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory (``spark.checkpoint.dir``) shared by all executors.

    If none is configured, fall back to a temporary directory in local mode only.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_DIR_CONFIG_KEY, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"set {SHARED_DIR_CONFIG_KEY} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillgate-"))
    return sc.getCheckpointDir()


def new_temp_path(spark: SparkSession) -> str:
    """Return a unique temporary path in the shared folder."""
    return f"{shared_folder(spark)}/tillgate-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once by writing them to a table in the shared folder and reading it back.

    Unlike a cache, the table survives executor loss, supports column pruning and gives the
    optimizer accurate size statistics. It lasts until the enclosing ``temporary_tables`` block
    exits, or for the whole session if there is no such block.
    """
    return _write_temp_table(_temporary_paths.get(), rows)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete the tables materialized inside the block on exit.

    Yields a version of ``materialize`` bound to the outer scope, for results needed after the block.
    """
    materialize_in_outer_scope = partial(_write_temp_table, _temporary_paths.get())
    paths: list[str] = []
    token = _temporary_paths.set(paths)
    try:
        yield materialize_in_outer_scope
    finally:
        _temporary_paths.reset(token)
        for path in paths:
            FileSystem(spark, path).discard(path)


def _write_temp_table(temporary_paths: list[str] | None, rows: DataFrame) -> DataFrame:
    spark = rows.sparkSession
    path = new_temp_path(spark)
    if temporary_paths is not None:
        temporary_paths.append(path)
    rows.write.parquet(path)
    if temporary_paths is None:
        FileSystem(spark, path).discard_on_exit(path)
    return spark.read.schema(rows.schema).parquet(path)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def coalesce_to_parallelism(rows: DataFrame) -> DataFrame:
    """Coalesce input splits into just enough partitions to saturate the cluster, with no shuffle.

    In a sketch aggregation, each partition sends one sketch to a single final merge task.
    """
    spark = rows.sparkSession
    return rows.coalesce(
        max(spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark))
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run independent Spark actions concurrently so that small jobs do not leave cores idle.

    Waits for all actions, then returns their results or raises the first error in argument order.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``settings``, skipping any keys already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def batched_listing(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily limit file listing to one task per core instead of one per small folder."""
    parallelism = str(spark.sparkContext.defaultParallelism)
    return session_settings(
        spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism}
    )
