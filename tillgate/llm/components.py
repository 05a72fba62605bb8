"""Distributed connected components, without collecting edges to the driver."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, greatest, least, lit

from tillgate.llm.batches import rebatch_by_group
from tillgate.llm.frames import workspace
from tillgate.operators.joins import join_lookup
from tillgate.session import materialize

EDGE_SCHEMA = "node long, parent long"
_MAX_EDGES_IN_MEMORY = 1_000_000


def connected_components(pairs: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for each node transitively connected to a smaller id.

    ``pairs`` has two columns of non-null node ids. The component id is the smallest reachable id;
    nodes missing from the result use their own id as the component id.

    Every edge points from a node to a parent with a smaller id. Each iteration runs union-find
    within partitions, then points every node at its grandparent (pointer jumping), so a chain of
    length n converges in O(log n) iterations. Edges are partitioned by child node and the
    grandparent join is salted, so a very large component does not cause skew on its root.
    """
    id_cols = pairs.columns
    edges = pairs.select(
        greatest(*id_cols).alias("node"), least(*id_cols).alias("parent")
    )
    edges = edges.mapInArrow(
        lambda batches: map(_build_spanning_forest, batches), EDGE_SCHEMA
    )
    with workspace(pairs.sparkSession) as persist_result:
        while True:
            by_child = (
                edges.drop("own").repartition("node").sortWithinPartitions("node")
            )
            forest = materialize(
                by_child.mapInArrow(_merge_trees, f"{EDGE_SCHEMA}, own boolean")
            )
            grandparents = (
                forest.filter("own").drop("own").toDF("parent", "grandparent")
            )
            new_parent = coalesce("grandparent", "parent").alias("parent")
            joined = join_lookup(forest, grandparents, ["parent"])
            edges = materialize(joined.select("node", new_parent, "own"))
            if _has_converged(edges):
                return persist_result(
                    edges.filter("own").select("node", col("parent").alias("component"))
                )


def union_find(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the non-root nodes and their roots, where a root is the smallest id in its set."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    left = endpoints[: len(src)]
    right = endpoints[len(src) :]
    root = np.arange(len(nodes))
    while (unmerged := root[left] != root[right]).any():
        left = root[left[unmerged]]
        right = root[right[unmerged]]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while ((compressed := root[root]) != root).any():
            root = compressed
    has_parent = root != np.arange(len(nodes))
    return nodes[has_parent].astype(np.int64), nodes[root[has_parent]].astype(np.int64)


def _build_spanning_forest(edges: pa.RecordBatch) -> pa.RecordBatch:
    forest = union_find(edges["node"].to_numpy(), edges["parent"].to_numpy())
    return pa.record_batch(list(forest), ["node", "parent"])


def _merge_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run union-find over the edges of one partition.

    Several partitions may emit an edge for the same node. ``own`` flags the edge from the
    partition that the node is assigned to.
    """
    for edges, _ in rebatch_by_group(batches, ["node"], _MAX_EDGES_IN_MEMORY):
        forest = _build_spanning_forest(edges)
        yield forest.append_column("own", pc.is_in(forest["node"], edges["node"]))


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every non-root node has an ``own`` edge, a single parent and no children."""
    parents = edges.select(col("parent").alias("node"), lit(True).alias("has_children"))
    by_node = edges.unionByName(parents, allowMissingColumns=True).groupBy("node")
    not_converged = (
        "min(parent) < max(parent) OR NOT any(own) OR (any(own) AND any(has_children))"
    )
    return (
        by_node.agg(expr(not_converged).alias("unsettled"))
        .filter("unsettled")
        .isEmpty()
    )
