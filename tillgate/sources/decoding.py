"""Executor-side decoding of file formats that Spark cannot read natively."""

import sys
from collections.abc import Callable, Iterable, Iterator
from itertools import islice

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Pickle decoders by value so that executors do not need this library installed.
cloudpickle.register_pickle_by_value(sys.modules[__package__])


def decode_contents(
    files_df: DataFrame,
    decode: Callable[[bytes], Iterable[dict]],
    schema: StructType,
    rows_per_batch: int = 10_000,
) -> DataFrame:
    """Expand each file's ``content`` into the rows that ``decode`` yields for it.

    The other input columns are passed through to every output row. Fields of ``schema`` missing
    from a decoded row are null. Rows are emitted incrementally in batches.
    """
    passthrough_schema = files_df.drop("content").schema
    arrow_schema = to_arrow_schema(schema)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_rows = (
                (file_idx, row)
                for file_idx, content in enumerate(batch["content"])
                for row in decode(content.as_py())
            )
            while chunk := list(islice(indexed_rows, rows_per_batch)):
                passthrough = batch.select(passthrough_schema.names).take(
                    [file_idx for file_idx, _ in chunk]
                )
                decoded = pa.RecordBatch.from_pylist(
                    [row for _, row in chunk], arrow_schema
                )
                yield pa.record_batch(
                    passthrough.columns + decoded.columns,
                    passthrough_schema.names + schema.names,
                )

    return files_df.mapInArrow(
        decode_batches, StructType([*passthrough_schema, *schema])
    )
