"""Near-duplicate detection for embeddings using random-hyperplane LSH (Charikar, 2002)."""

import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    exists,
    forall,
    isnotnull,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    size,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, IntegerType, StructType

from tillgate.llm.batches import to_list_array, flatten_lists
from tillgate.llm.components import connected_components, union_find
from tillgate.llm.frames import workspace
from tillgate.llm.tiles import Tile, map_tiles, find_matching_pairs
from tillgate.operators.joins import join_lookup
from tillgate.session import materialize

_BUCKET_KEYS = ["scope", "width", "table", "code"]
_MATCH_SCHEMA = "entry long, n_links long, node long, parent long"
_VECTORS_PER_BUCKET = 256
_MIN_BITS, _MAX_BITS = 6, 30


def near_duplicate_vectors(
    vectors: DataFrame,
    *,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    within: str | None = None,
    threshold: float = 0.93,
    miss_rate: float = 0.001,
    tables_per_pass: int = 3,
    block_size: int = 512,
    seed: int = 0,
) -> DataFrame:
    """Match vectors with cosine similarity >= ``threshold`` and find their connected components.

    Each vector is assigned a bucket in several hash tables, using the signs of random projections.
    Candidates in the same bucket are compared exactly, in double precision, so there are no false
    positives. Identical vectors are deduplicated before comparison, large buckets are split into
    tiles, and each tile emits match counts and a spanning forest instead of every pair.

    Args:
        within: optional blocking column. Rows match only if its values are equal and non-null.
        miss_rate: false negative rate for pairs exactly at the threshold; it is much lower for
            more similar pairs. Determines the number of hash tables.
        tables_per_pass: number of hash tables per pass. Each shuffles one copy of the vectors.
        block_size: number of vectors on each side of a tile.

    Returns:
        One row per input row, with its id, ``n_links`` (number of other rows matched directly),
        ``component_id`` (smallest reachable id) and ``kept`` (whether that is the row's own id).
        Other columns are ignored. Vectors that are null, empty, all zero, or contain a null or
        non-finite value never match, nor do vectors of different dimensions. Rows with a null id
        never match and are kept. Duplicate rows count as matches of each other, and rows with the
        same id share a component. Empty input returns an empty DataFrame.
    """
    if not 0 < threshold < 1:
        raise ValueError("the threshold must lie between 0 and 1")
    rows = vectors.select(
        col(id_col).cast("long").alias("id"),
        (col(within) if within else lit(0)).alias("scope"),
        col(vector_col).alias("vector"),
    )
    max_scope_size = rows.groupBy("scope").count().agg(F.max("count")).first()[0] or 1
    n_bits, n_tables = choose_lsh_params(max_scope_size, threshold, miss_rate)

    with workspace(vectors.sparkSession) as persist_result:
        unique_vectors = (
            rows.dropna()
            .filter(_is_finite_nonzero(col("vector")))
            .groupBy("scope", "vector")
            .agg(F.min("id").alias("node"), count("*").alias("copies"))
            .withColumn("entry", monotonically_increasing_id())
        )
        unique_vectors = materialize(
            _with_lsh_codes(unique_vectors, n_bits, n_tables, seed)
        )
        bucketed = unique_vectors.select(
            "*",
            size("vector").alias("width"),
            posexplode("codes").alias("table", "code"),
        )
        block_counts = bucketed.groupBy(_BUCKET_KEYS).agg(
            ceil(count("*") / block_size).alias("n_blocks")
        )
        oversized_buckets = materialize(block_counts.filter("n_blocks > 1"))
        bucketed = join_lookup(bucketed, oversized_buckets, _BUCKET_KEYS).fillna(
            {"n_blocks": 1}
        )

        def search_tables(start: int) -> DataFrame:
            subset = bucketed.filter(
                col("table").between(start, start + tables_per_pass - 1)
            )
            n_blocks = col("n_blocks")
            compare = partial(_compare_tiles, threshold)
            block = pmod(xxhash64("entry"), n_blocks)
            return materialize(
                map_tiles(subset, _BUCKET_KEYS, block, n_blocks, compare, _MATCH_SCHEMA)
            )

        matches = reduce(
            DataFrame.union, map(search_tables, range(0, n_tables, tables_per_pass))
        )
        degrees = matches.groupBy("entry").agg(F.sum("n_links").alias("n_links"))
        components = connected_components(matches.select("node", "parent"))
        clustered = unique_vectors.join(degrees, "entry", "left").join(
            components, "node", "left"
        )

        has_id = isnotnull("id")
        n_links = when(has_id, zeroifnull("n_links") + col("copies") - 1)
        component = when(has_id, coalesce("component", "node", "id"))
        return persist_result(
            join_lookup(rows, clustered, ["scope", "vector"]).select(
                col("id").alias(id_col),
                zeroifnull(n_links).alias("n_links"),
                component.alias("component_id"),
                component.eqNullSafe(col("id")).alias("kept"),
            )
        )


def choose_lsh_params(
    n_vectors: int, threshold: float, miss_rate: float
) -> tuple[int, int]:
    """Return ``(n_bits, n_tables)``, chosen to keep buckets small and meet ``miss_rate``."""
    target_bits = math.ceil(math.log2(n_vectors / _VECTORS_PER_BUCKET))
    n_bits = min(max(target_bits, _MIN_BITS), _MAX_BITS)
    collision_prob = (1 - math.acos(threshold) / math.pi) ** n_bits
    return n_bits, math.ceil(math.log(miss_rate) / math.log1p(-collision_prob))


def _is_finite_nonzero(vector: Column) -> Column:
    # Spark orders NaN above infinity, and a null element makes the whole predicate null.
    is_finite = forall(vector, lambda value: F.abs(value) < math.inf)
    return is_finite & exists(vector, lambda value: value != 0)


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    scaled = matrix / np.abs(matrix).max(axis=1, keepdims=True).astype(np.float64)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _with_lsh_codes(df: DataFrame, n_bits: int, n_tables: int, seed: int) -> DataFrame:
    """Add a ``codes`` column with the vector's LSH bucket in each hash table."""

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, bounds = flatten_lists(batch["vector"])
            dims = np.diff(bounds)
            codes = np.zeros((len(batch), n_tables), np.int32)
            for dim in np.unique(dims):
                planes = np.random.default_rng([seed, dim]).normal(
                    size=(dim, n_tables, n_bits)
                )
                normalized = _normalize_rows(
                    values[np.repeat(dims == dim, dims)].reshape(-1, dim)
                )
                for table in range(n_tables):
                    sign_bits = normalized @ planes[:, table] > 0
                    codes[dims == dim, table] = sign_bits @ (1 << np.arange(n_bits))
            code_bounds = np.arange(len(batch) + 1) * n_tables
            yield batch.append_column(
                "codes", to_list_array(codes.ravel(), code_bounds)
            )

    schema = StructType([*df.schema]).add("codes", ArrayType(IntegerType()))
    return df.mapInArrow(hash_batches, schema)


def _compare_tiles(
    threshold: float, rows: pa.RecordBatch, tiles: list[Tile]
) -> Iterator[pa.RecordBatch]:
    """Yield the match count and tile-local root node for each row with matches in its tile."""
    values, bounds = flatten_lists(rows["vector"])
    codes = flatten_lists(rows["codes"])[0].reshape(len(rows), -1)
    table = rows["table"].to_numpy()
    copies = rows["copies"].to_numpy()
    n_links = np.zeros(len(rows), np.int64)
    root = np.arange(len(rows))

    def normalize(block: slice) -> np.ndarray:
        matrix = values[bounds[block.start] : bounds[block.stop]]
        return _normalize_rows(matrix.reshape(block.stop - block.start, -1))

    for left, right in tiles:
        src, dst = find_matching_pairs(
            normalize(left) @ normalize(right).T >= threshold, (left, right)
        )
        # Count a pair that collides in several hash tables only in the first one.
        for prev_table in range(table[left.start] if len(src) else 0):
            no_collision = codes[src, prev_table] != codes[dst, prev_table]
            src, dst = src[no_collision], dst[no_collision]
        if len(src):
            np.add.at(n_links, src, copies[dst])
            np.add.at(n_links, dst, copies[src])
            children, roots = union_find(src, dst)
            root[children] = roots

    arrays = [rows["entry"], pa.array(n_links), rows["node"], rows["node"].take(root)]
    yield pa.record_batch(arrays, ["entry", "n_links", "node", "parent"]).filter(
        n_links > 0
    )
