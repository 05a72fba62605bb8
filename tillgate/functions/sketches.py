"""Cardinality estimation from HyperLogLog sketches."""

from pyspark.sql import Column
from pyspark.sql.functions import hll_sketch_estimate, hll_union


def estimate_distinct(sketch: Column) -> Column:
    """Estimate the distinct count of ``sketch``, independent of insertion order.

    The estimate of a sketch that has never been merged depends on its update order. A union with
    itself makes the estimate depend only on its contents.
    """
    return hll_sketch_estimate(hll_union(sketch, sketch))
