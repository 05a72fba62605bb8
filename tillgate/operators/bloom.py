"""A distributed Bloom filter, stored as a DataFrame so that it has no size limit.

The filter is blocked (Putze, Sanders and Singler, 2007): all bits for a key are in one row. It is
built with one aggregation and probed with one equi-join, and never has to fit on a single node.
"""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    call_function,
    coalesce,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

# 256-bit blocks, 16 keys per block and 8 bits set per key give about 0.15% false positives.
_WORDS = ("word_0", "word_1", "word_2", "word_3")
_KEYS_PER_BLOCK = 16


def build_bloom_filter(df: DataFrame, key: str, n_rows: int | None = None) -> DataFrame:
    """Build a Bloom filter of the non-null values of ``key``, using two bytes per input row.

    Args:
        n_rows: the row count of ``df``, if already known.
    """
    n_blocks = _block_count(df.count() if n_rows is None else n_rows)
    return (
        df.filter(col(key).isNotNull())
        .groupBy(_block_index(key, n_blocks).alias("block"))
        .agg(*(bit_or(mask).alias(word) for word, mask in _bit_masks(key).items()))
        .withColumn("blocks", lit(n_blocks).cast("long"))
    )


def probe_bloom_filter(
    df: DataFrame,
    key: str,
    bloom_filter: DataFrame,
    flag_col: str,
    n_build_rows: int | None = None,
) -> DataFrame:
    """Add ``flag_col``, which is false only if the key is definitely not in ``bloom_filter``.

    Keys in ``df`` should be unique so that hashing distributes rows evenly across the blocks.

    Args:
        n_build_rows: the ``n_rows`` used to build the filter. If omitted, the block count is read
            from the filter.
    """
    if n_build_rows is not None:
        n_blocks = _block_count(n_build_rows)
    elif first_row := bloom_filter.select("blocks").first():
        n_blocks = first_row.blocks
    else:
        return df.withColumn(flag_col, lit(False))
    all_bits_set = reduce(
        operator.and_,
        (col(word).bitwiseAND(mask) == mask for word, mask in _bit_masks(key).items()),
    )
    return (
        df.withColumn("block", _block_index(key, n_blocks))
        .join(bloom_filter, "block", "left")
        .select(*df.columns, coalesce(all_bits_set, lit(False)).alias(flag_col))
    )


def _block_count(n_rows: int) -> int:
    return n_rows // _KEYS_PER_BLOCK + 1


def _block_index(key: str, n_blocks: int) -> Column:
    return pmod(xxhash64(key), lit(n_blocks))


def _bit_masks(key: str) -> dict[str, Column]:
    """Return a two-bit mask per word. Each bit position uses a separate 6-bit slice of a hash."""
    second_hash = xxhash64(key, lit(1))

    def bit_mask(index: int) -> Column:
        position = shiftright(second_hash, 6 * index).bitwiseAND(63).cast("int")
        return call_function("shiftleft", lit(1).cast("long"), position)

    return {
        word: bit_mask(2 * i).bitwiseOR(bit_mask(2 * i + 1))
        for i, word in enumerate(_WORDS)
    }
