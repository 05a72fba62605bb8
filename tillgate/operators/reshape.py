"""Pivot and unpivot operators."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct, when


def pivot_by_source(
    df: DataFrame,
    keys: Sequence[str],
    value: Column,
    sources: Mapping[str, Column],
    *extra_aggs: Column,
) -> DataFrame:
    """Pivot to one row per key, with each source's ``value`` in a column named after that source.

    Equivalent to a full outer join of all sources, but in a single shuffle. Position in a file
    makes a good key, because groups stay small regardless of file size.

    Args:
        sources: maps each output column to the condition that selects its rows. The column is null
            if the source lacks the key, and holds the minimum value if the key is duplicated.
        extra_aggs: additional aggregates to compute per key.
    """
    aggs = (
        F.min(when(cond, col("_value"))).alias(name) for name, cond in sources.items()
    )
    return df.withColumn("_value", value).groupBy(*keys).agg(*aggs, *extra_aggs)


def stack_layers(name_col: str, layers: Mapping[str, Mapping[str, Column]]) -> Column:
    """Build a generator column for ``select`` that unpivots each row into one row per layer.

    Every layer must define the same output columns. Unpivoting lets a single scan and aggregation
    cover several columns.
    """
    structs = (
        struct(
            lit(layer).alias(name_col), *(v.alias(name) for name, v in values.items())
        )
        for layer, values in layers.items()
    )
    return inline(array(*structs))
