"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from tillgate.session import session_settings, temporary_tables
from tillgate.sources.tables import table_path

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``documents``, ``embeddings``, ``labels`` or ``conversations`` with all its columns."""
    return spark.read.parquet(table_path(data_dir, table_name))


def is_held_out(id_col: str = "doc_id") -> Column:
    """Flag a deterministic 20% holdout set, used to evaluate classifiers but never to train them."""
    return crc32(col(id_col).cast("string")) % 5 == 0


def unique_column_name(df: DataFrame, candidate: str) -> str:
    """Prefix ``candidate`` with underscores until it does not collide with a column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while candidate.lower() in existing_names:
        candidate = f"_{candidate}"
    return candidate


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python workers to a few megabytes, unless already configured.

    The setting is not restored, because Spark reads it only when a lazy DataFrame is evaluated.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Like ``temporary_tables``, but also delete each step's shuffle files once it is materialized.

    Peak disk usage of a multi-step job then depends on its largest step, not the sum of all steps.
    """
    use_small_batches(spark)
    with session_settings(spark, _SHUFFLE_CLEANUP_CONF), temporary_tables(
        spark
    ) as persist_result:
        yield persist_result
