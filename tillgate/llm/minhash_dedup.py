"""Near-duplicate detection using SuperMinHash LSH, with candidates verified on full shingle sets.

Only the connected components are needed, so documents already known to be connected are not
compared. A cluster of a million near-duplicates therefore takes about a million comparisons.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    coalesce,
    col,
    count,
    every,
    explode,
    greatest,
    isnotnull,
    lit,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)

from tillgate.llm.batches import (
    with_arrow_struct,
    to_binary_array,
    to_list_array,
    flatten_lists,
    bounds_to_segment_ids,
    segment_sum,
)
from tillgate.llm.components import EDGE_SCHEMA, connected_components, union_find
from tillgate.llm.frames import unique_column_name, workspace
from tillgate.llm.superminhash import (
    band_hashes,
    rows_per_band,
    build_shingle_sets,
    compute_signatures,
)
from tillgate.llm.tiles import Tile, map_tiles, find_matching_pairs
from tillgate.llm.words import mix64
from tillgate.operators.joins import join_lookup, materialize_lookup
from tillgate.session import materialize

_SHINGLES_PER_BLOCK = 500_000
_SHINGLES_PER_PRODUCT = 4096


def near_duplicate_documents(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 5,
    threshold: float = 0.8,
    signature_size: int = 128,
    miss_rate: float = 0.0001,
    block_size: int = 256,
) -> DataFrame:
    """Cluster documents connected by edges with a Jaccard similarity of at least ``threshold``.

    1. Documents with identical shingle sets are represented by the one with the smallest id.
    2. Each member of an LSH bucket is compared with the bucket's representative (its smallest id),
       and union-find groups the verified edges into components.
    3. If a bucket's other members still span several components, those that could connect two
       components are compared pairwise, in tiles. No bucket is capped or skipped.

    Args:
        miss_rate: the probability that a pair exactly at the threshold shares no LSH bucket.
        block_size: the number of documents on each side of a tile.

    Returns:
        One row per input row: its id, ``n_shingles``, ``component_id`` (the smallest reachable id)
        and ``kept`` (whether the two ids are equal). Other columns are ignored. Null texts and
        texts with no words match nothing; a text with too few words forms a single shingle; long
        texts are not truncated. Rows with a null id match nothing and are kept. Rows with the same
        id, including duplicate rows, share a component. Empty input returns an empty DataFrame.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    texts = docs.select(col(id_col).cast("long"), text_col).toDF("node", "text")
    ratio = Fraction(threshold).limit_denominator(10_000)
    band_rows = rows_per_band(signature_size, threshold, miss_rate)

    with workspace(docs.sparkSession) as persist_result:
        sketches = materialize(
            _compute_minhash_sketches(texts, shingle_words, signature_size, band_rows)
        )
        eligible = sketches.filter("node IS NOT NULL AND n_shingles > 0")
        unique_sketches = eligible.groupBy("digest", "buckets").agg(
            F.min("node").alias("node")
        )
        unique_sketches = materialize(unique_sketches)

        members = materialize(_find_candidate_buckets(unique_sketches))
        shingle_sets = materialize(
            _build_candidate_shingle_sets(texts, members, shingle_words)
        )
        candidates = members.filter("node != leader")
        components = connected_components(
            _link_to_representatives(candidates, shingle_sets, ratio)
        )
        components = _merge_remaining_components(
            candidates.drop("leader"), shingle_sets, components, ratio, block_size
        )

        digest_lookup = _with_component(unique_sketches, components).select(
            "digest", "component"
        )
        clustered = join_lookup(sketches.drop("buckets"), digest_lookup, ["digest"])
        component = when(isnotnull("node"), coalesce("component", "node"))
        return persist_result(
            clustered.select(
                col("node").alias(id_col),
                "n_shingles",
                component.alias("component_id"),
                component.eqNullSafe(col("node")).alias("kept"),
            )
        )


def drop_near_duplicates(
    docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", **options
) -> DataFrame:
    """Keep the document with the smallest id in each ``near_duplicate_documents`` cluster.

    All columns are preserved. Rows with the same id and text are deduplicated. Rows with a null id
    are all kept.
    """
    clusters = near_duplicate_documents(
        docs, id_col=id_col, text_col=text_col, **options
    )
    by_id = clusters.toDF("id", "n_shingles", "component", "kept").groupBy("id")
    flagged = by_id.agg(every("kept").alias("kept"), (count("*") > 1).alias("repeated"))
    flagged = materialize(flagged.filter("id IS NOT NULL AND (repeated OR NOT kept)"))

    same_id = docs[id_col] == flagged["id"]
    unique_docs = docs.join(flagged, same_id, "left_anti")
    if flagged.filter("kept").isEmpty():
        return unique_docs
    row_num_col = unique_column_name(docs, "copy")
    duplicate_id_docs = docs.join(
        flagged, same_id & flagged["kept"], "left_semi"
    ).withColumn(
        row_num_col,
        row_number().over(Window.partitionBy(id_col, text_col).orderBy(id_col)),
    )
    return unique_docs.union(
        duplicate_id_docs.filter(col(row_num_col) == 1).drop(row_num_col)
    )


def _compute_minhash_sketches(
    texts: DataFrame, shingle_words: int, size: int, band_rows: int
) -> DataFrame:
    """Compute each text's shingle count, 128-bit shingle set digest and LSH bucket per band."""

    def compute_sketches(chunk: pa.Array) -> list:
        shingles, offsets = build_shingle_sets(chunk, shingle_words)
        hash_sums = [
            segment_sum(hashes, offsets) for hashes in (shingles, mix64(shingles))
        ]
        buckets = band_hashes(
            compute_signatures(shingles, offsets, size), band_rows
        ).view(np.int64)
        indices = np.arange(len(chunk) + 1)
        digests = to_binary_array(np.column_stack(hash_sums).ravel(), 2 * indices)
        return [
            np.diff(offsets),
            digests,
            to_list_array(buckets.ravel(), buckets.shape[1] * indices),
        ]

    schema = "n_shingles long, digest binary, buckets array<long>"
    return with_arrow_struct(
        texts, ["text"], compute_sketches, schema, "sketch"
    ).select("node", "sketch.*")


def _find_candidate_buckets(sketches: DataFrame) -> DataFrame:
    """Return ``(bucket, node, leader)`` rows for buckets with more than one member.

    ``leader`` is the bucket's representative: its smallest node id.
    """
    members = sketches.select("node", explode("buckets").alias("bucket"))
    buckets = members.groupBy("bucket").agg(
        F.min("node").alias("leader"), count("*").alias("n")
    )
    return join_lookup(
        members, materialize(buckets.filter("n > 1").drop("n")), ["bucket"], "inner"
    )


def _build_candidate_shingle_sets(
    texts: DataFrame, members: DataFrame, shingle_words: int
) -> DataFrame:
    """Build ``(node, shingles, size)`` for candidates only; other documents are never compared."""

    def compute_shingles(chunk: pa.Array) -> list:
        shingles, offsets = build_shingle_sets(chunk, shingle_words)
        return [to_list_array(shingles.view(np.int64), offsets)]

    candidate_ids = materialize_lookup(members.select("node").distinct())
    candidates = texts.join(candidate_ids, "node", "left_semi").distinct()
    shingle_sets = with_arrow_struct(
        candidates, ["text"], compute_shingles, "shingles array<long>", "full"
    )
    return shingle_sets.select(
        "node", "full.shingles", F.size("full.shingles").alias("size")
    )


def _meets_jaccard_threshold(
    intersection: Column | np.ndarray, union: Column | np.ndarray, ratio: Fraction
):
    """Check ``intersection / union >= ratio`` using integer arithmetic."""
    return intersection * ratio.denominator >= union * ratio.numerator


def _link_to_representatives(
    members: DataFrame, shingle_sets: DataFrame, ratio: Fraction
) -> DataFrame:
    candidates = members.select("node", "leader")
    representative_sets = shingle_sets.toDF("leader", "leader_shingles", "leader_size")
    node_sets = candidates.distinct().join(shingle_sets, "node")
    pairs = join_lookup(
        node_sets, representative_sets, ["leader"], "inner", skewed_like=candidates
    )
    intersection = F.size(array_intersect("shingles", "leader_shingles")).cast("long")
    is_similar = _meets_jaccard_threshold(
        intersection, col("size") - intersection + col("leader_size"), ratio
    )
    return materialize(pairs.filter(is_similar).select("node", "leader"))


def _with_component(nodes: DataFrame, components: DataFrame) -> DataFrame:
    joined = nodes.join(components, "node", "left")
    return joined.withColumn("component", coalesce("component", "node"))


def _filter_cross_component(rows: DataFrame, key: str) -> DataFrame:
    """Return the rows whose ``key`` occurs in more than one component."""
    spans_components = (F.min("component") < F.max("component")).alias("spans")
    shared_keys = rows.groupBy(key).agg(spans_components).filter("spans").drop("spans")
    return join_lookup(rows, materialize_lookup(shared_keys), [key], "inner")


def _merge_remaining_components(
    members: DataFrame,
    shingle_sets: DataFrame,
    components: DataFrame,
    ratio: Fraction,
    block_size: int,
) -> DataFrame:
    """Merge components connected by any similar pair of ``members`` in the same bucket.

    The first pass takes one block of members outside the bucket's largest component and compares it
    with the rest of the bucket, in linear time. This resolves most buckets and merges large
    clusters whose representatives were poor matches. The second pass compares all remaining members
    outside the largest component with the rest.
    """
    for n_probe_blocks in (lit(1), col("outside_blocks")):
        with_components = materialize(_with_component(members, components))
        unresolved = materialize(_filter_cross_component(with_components, "bucket"))
        if unresolved.isEmpty():
            break
        with_blocks = materialize(
            _assign_blocks(
                _prune_candidates(unresolved, shingle_sets, ratio), block_size
            )
        )
        block = col("block")
        compare = partial(_compare_tiles, ratio)
        n_paired_blocks = when(block < n_probe_blocks, col("n_blocks")).otherwise(
            n_probe_blocks
        )
        with_shingles = with_blocks.join(shingle_sets, "node")
        edges = materialize(
            map_tiles(
                with_shingles, ["bucket"], block, n_paired_blocks, compare, EDGE_SCHEMA
            )
        )
        if not edges.isEmpty():
            components = connected_components(edges.union(components))

        members = with_blocks.filter("outside_blocks > 1 AND block > 0").select(
            "bucket", "node"
        )
        if members.isEmpty():
            break
    return components


def _prune_candidates(
    members: DataFrame, shingle_sets: DataFrame, ratio: Fraction
) -> DataFrame:
    """Keep members that share enough shingles with other components to match, adding ``size``.

    This filter is exact, runs in linear time and eliminates buckets caused by shared boilerplate.
    """
    node_sets = (
        members.select("node", "component").distinct().join(shingle_sets, "node")
    )
    shingles = node_sets.select(
        "node", "component", "size", explode("shingles").alias("shingle")
    )
    overlaps = (
        _filter_cross_component(shingles, "shingle").groupBy("node", "size").count()
    )
    candidates = overlaps.filter(
        _meets_jaccard_threshold(col("count"), col("size").cast("long"), ratio)
    )
    sizes = candidates.groupBy("node").agg(F.sum("size").alias("size"))
    return materialize(members.join(sizes, "node"))


def _assign_blocks(members: DataFrame, block_size: int) -> DataFrame:
    """Assign each member of a multi-component bucket a ``block`` index below ``n_blocks``.

    Members of the bucket's largest component need not be compared with each other, so they get
    separate blocks. The first ``outside_blocks`` blocks hold all other members.
    """
    blocks_needed = greatest(
        count("*") / block_size, F.sum("size") / _SHINGLES_PER_BLOCK
    )
    component_sizes = members.groupBy("bucket", "component").agg(
        blocks_needed.alias("fill")
    )
    layouts = component_sizes.groupBy("bucket").agg(
        F.max(struct("fill", "component")).component.alias("largest"),
        ceil(F.max("fill")).alias("inside_blocks"),
        ceil(F.sum("fill") - F.max("fill")).alias("outside_blocks"),
    )
    n_inside = col("inside_blocks")
    n_outside = col("outside_blocks")
    node_hash = xxhash64("node")
    block = when(
        col("component") == col("largest"), n_outside + pmod(node_hash, n_inside)
    )
    multi_component_layouts = materialize_lookup(layouts.filter(n_outside > 0))
    return join_lookup(members, multi_component_layouts, ["bucket"], "inner").select(
        "bucket",
        "node",
        "component",
        block.otherwise(pmod(node_hash, n_outside)).alias("block"),
        n_outside,
        (n_outside + n_inside).alias("n_blocks"),
    )


def _compare_tiles(
    ratio: Fraction, rows: pa.RecordBatch, tiles: list[Tile]
) -> Iterator[pa.RecordBatch]:
    """Yield a spanning forest of the components connected by similar pairs in each tile."""
    shingles, offsets = flatten_lists(rows["shingles"])
    sizes = np.diff(offsets)
    components = rows["component"].to_numpy()
    forests = []
    for left, right in tiles:
        intersection = _intersection_sizes(shingles, offsets, left, right)
        is_similar = _meets_jaccard_threshold(
            intersection, sizes[left, None] + sizes[right] - intersection, ratio
        )
        src, dst = find_matching_pairs(is_similar, (left, right))
        is_cross_edge = components[src] != components[dst]
        forests.append(
            union_find(components[src[is_cross_edge]], components[dst[is_cross_edge]])
        )
    yield pa.record_batch(list(np.concatenate(forests, axis=1)), ["node", "parent"])


def _intersection_sizes(
    shingles: np.ndarray, offsets: np.ndarray, left: slice, right: slice
) -> np.ndarray:
    """Compute exact pairwise intersection sizes for a tile.

    Multiplies binary incidence matrices over the shingles that occur more than once in the tile.
    """
    offsets = offsets[left.start : right.stop + 1]
    _, inverse, counts = np.unique(
        shingles[offsets[0] : offsets[-1]], return_inverse=True, return_counts=True
    )
    is_shared = counts[inverse] > 1
    row_ids = bounds_to_segment_ids(offsets)[is_shared]
    chunk_ids, col_ids = np.divmod(
        (np.cumsum(counts > 1) - 1)[inverse[is_shared]], _SHINGLES_PER_PRODUCT
    )

    n_left = left.stop - left.start
    n_right = right.stop - right.start
    intersection = np.zeros((n_left, n_right), np.int64)
    for in_chunk in (
        chunk_ids == chunk_id for chunk_id in range(chunk_ids.max(initial=-1) + 1)
    ):
        incidence = np.zeros(
            (len(offsets) - 1, col_ids[in_chunk].max() + 1), np.float32
        )
        incidence[row_ids[in_chunk], col_ids[in_chunk]] = 1
        intersection += (incidence[:n_left] @ incidence[-n_right:].T).astype(np.int64)
    return intersection
