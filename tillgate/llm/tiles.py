"""All-pairs comparison within arbitrarily large hash buckets, using tasks of bounded size.

Each bucket is split into blocks, and each pair of blocks forms a tile that can be processed
independently. Any two rows in a bucket are compared in at most one tile.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, greatest, least, lit, sequence, signum

from tillgate.llm.batches import rebatch_by_group

Tile = tuple[slice, slice]


def map_tiles(
    df: DataFrame,
    bucket_cols: Sequence[str],
    block: Column,
    n_compared_blocks: Column,
    compare: Callable[[pa.RecordBatch, list[Tile]], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``compare`` to the tiles of every bucket and return its output as a DataFrame.

    Each row belongs to a zero-based ``block`` of its bucket and is compared with the first
    ``n_compared_blocks`` blocks. ``compare`` receives a batch and, for each tile in it, the slices
    of its two blocks. The slices are equal for a block paired with itself, and adjacent otherwise.
    """
    other_block = col("other_block")
    replicated = df.withColumn(
        "other_block", explode(sequence(lit(0), n_compared_blocks - 1))
    )
    replicated = replicated.withColumns(
        {
            "left_block": least(block, other_block),
            "right_block": greatest(block, other_block),
            "side": signum(block - other_block).cast("byte"),
        }
    ).drop("other_block")
    keys = [*bucket_cols, "left_block", "right_block"]

    def compare_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, bounds in rebatch_by_group(batches, keys):
            if tiles := list(_iter_tiles(batch["side"].to_numpy(), bounds)):
                yield from compare(batch, tiles)

    return (
        replicated.repartition(*keys)
        .sortWithinPartitions(*keys, "side")
        .mapInArrow(compare_partition, schema)
    )


def find_matching_pairs(
    matches: np.ndarray, tile: Tile
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of each unique pair flagged in a tile's match matrix."""
    left, right = tile
    left_idx, right_idx = np.nonzero(matches)
    left_idx = left_idx + left.start
    right_idx = right_idx + right.start
    return left_idx[left_idx < right_idx], right_idx[left_idx < right_idx]


def _iter_tiles(sides: np.ndarray, bounds: np.ndarray) -> Iterator[Tile]:
    for start, stop in pairwise(bounds.tolist()):
        if sides[start] == 0 and stop - start > 1:
            yield slice(start, stop), slice(start, stop)
        elif sides[start] < 0 < sides[stop - 1]:
            split = start + int(np.searchsorted(sides[start:stop], 0))
            yield slice(start, split), slice(split, stop)
