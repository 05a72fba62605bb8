"""Builders for small test corpora and reference implementations of shared operator steps."""

import random
import re
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Synthetic texts: null, empty, whitespace-only, no letters, non-ASCII and one very long word.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "12 345 ...",
    "x",
    "Ünï\xa0cödé 漢字 🙂",
    "z" * 70_000,
]


def table(
    spark: SparkSession, ddl: str, rows: Iterable[Sequence], parts: int = 3
) -> DataFrame:
    """Create a DataFrame from ``rows`` with the schema ``ddl`` and ``parts`` partitions."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    arrow_table = pa.Table.from_pylist(records, to_arrow_schema(schema))
    return spark.createDataFrame(arrow_table, schema).repartition(parts)


def generate_text(seed: int, n_words: int, vocabulary: int = 10**9) -> str:
    """Generate synthetic text. With the default vocabulary size, different seeds share no words."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def tokenize_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def reference_connected_components(
    nodes: Iterable[int], edges: Sequence[tuple[int, int]]
) -> dict[int, int]:
    """Compute connected components by propagating minimum labels until convergence."""
    labels = {node: node for node in nodes}
    while active_edges := [
        edge for edge in edges if labels[edge[0]] != labels[edge[1]]
    ]:
        for src, dst in active_edges:
            labels[src] = labels[dst] = min(labels[src], labels[dst])
    return labels
