"""Conversions between Spark's Arrow batches and flat NumPy arrays, in size-bounded chunks."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructField, StructType

from tillgate.llm.frames import use_small_batches

CHUNK_BYTES = 1 << 20
_ROW_OVERHEAD = 256


def with_arrow_struct(
    df: DataFrame,
    input_cols: Sequence[str],
    compute: Callable[..., Sequence],
    fields_ddl: str,
    into: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the struct column ``into`` using ``mapInArrow``, without a shuffle.

    ``compute`` takes one Arrow array per column in ``input_cols`` and returns one array per field
    in ``fields_ddl``. The first input column holds the text. Each call receives about
    ``chunk_bytes`` of text, and a text is never split across calls.
    """
    use_small_batches(df.sparkSession)
    output_field = StructField(into, StructType.fromDDL(fields_ddl))
    arrow_fields = list(to_arrow_type(output_field.dataType))
    passthrough_schema = df.drop(into).schema

    def annotate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, input_cols[0], chunk_bytes):
            values = compute(*(chunk[name] for name in input_cols))
            arrays = [
                _as_arrow(v).cast(f.type)
                for v, f in zip(values, arrow_fields, strict=True)
            ]
            struct = pa.StructArray.from_arrays(arrays, fields=arrow_fields)
            yield chunk.select(passthrough_schema.names).append_column(into, struct)

    return df.mapInArrow(
        annotate_batches, StructType([*passthrough_schema, output_field])
    )


def split_batches(
    batches: Iterable[pa.RecordBatch], text_col: str, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into chunks of at most ``chunk_bytes`` of text plus one row.

    ``text_col`` may also hold token lists, in which case each token counts as one byte.
    """
    for batch in batches:
        texts = batch[text_col]
        length_fn = (
            pc.list_value_length if pa.types.is_list(texts.type) else pc.binary_length
        )
        sizes = length_fn(texts).fill_null(0).to_numpy() + _ROW_OVERHEAD
        chunk_starts = np.flatnonzero(
            mark_run_starts(lengths_to_bounds(sizes)[:-1] // chunk_bytes)
        )
        for start, stop in pairwise([*chunk_starts, len(batch)]):
            yield batch.slice(start, stop - start)


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str], min_rows: int = 1
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield batches of whole groups and their bounds. Rows must be sorted by non-null ``keys``."""

    def concat_with_bounds(
        buffered: list[pa.RecordBatch],
    ) -> tuple[pa.RecordBatch, np.ndarray]:
        combined = pa.concat_batches(buffered)
        key_starts = [
            mark_run_starts(combined[key].to_numpy(zero_copy_only=False))
            for key in keys
        ]
        return combined, np.append(
            np.flatnonzero(np.any(key_starts, axis=0)), len(combined)
        )

    buffered: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        if sum(map(len, buffered)) >= min_rows:
            combined, bounds = concat_with_bounds(buffered)
            if len(bounds) > 2:
                yield combined.slice(0, bounds[-2]), bounds[:-1]
            buffered = [combined.slice(bounds[-2])]
        buffered.append(batch)
    if buffered:
        yield concat_with_bounds(buffered)


def flatten_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``texts`` and their bounds. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary())
    texts = texts.fill_null(b"") if texts.null_count else texts
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the raw bytes of ``values``, split at ``bounds``."""
    offsets = pa.array(bounds * values.itemsize, pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, offsets, data])


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow list array from ``values``, split at ``bounds``."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), _as_arrow(values))


def flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated values of the numeric ``lists`` and their bounds."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return lists.flatten().to_numpy(), lengths_to_bounds(lengths)


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to bounds: each segment's start offset, then the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def bounds_to_segment_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the segment index of every position below ``bounds[-1]``."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def mark_run_starts(values: np.ndarray) -> np.ndarray:
    """Return a mask of the first value and every value that differs from the previous one."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def segment_count(mask: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Count the true values of ``mask`` in each segment defined by ``bounds``."""
    return np.diff(np.searchsorted(np.flatnonzero(mask), bounds))


def segment_sum(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum ``values`` within each segment. ``bounds`` must span the whole array."""
    sums = np.zeros(len(bounds) - 1, values.dtype)
    non_empty = np.diff(bounds) > 0
    sums[non_empty] = np.add.reduceat(values, bounds[:-1][non_empty])
    return sums


def _as_arrow(values: np.ndarray | pa.Array) -> pa.Array:
    return values if isinstance(values, pa.Array) else pa.array(values)
