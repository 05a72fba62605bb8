import zlib
from collections import Counter

from pyspark.sql.functions import count_distinct

from tests.llm.corpus import EDGE_CASE_TEXTS, table
from tests.support.compare import assert_same_rows
from tillgate.llm.queries import document_shards
from tillgate.llm.sharding import assign_shards, write_shards

SCHEMA = "doc_id long, text string"


def brute_force_shards(rows: list[tuple], n_shards: int) -> list[tuple]:
    doc_sizes = [(doc_id, len((text or "").encode()) + 8) for doc_id, text in rows]
    total = sum(size for _, size in doc_sizes)
    offset = 0
    shard_counts = Counter()
    assignments = []
    for doc_id, size in sorted(
        doc_sizes, key=lambda row: (row[0] is not None, row[0] or 0, row[1])
    ):
        shard = (2 * offset + size) * n_shards // (2 * total)
        assignments.append((doc_id, shard, shard_counts[shard], offset))
        shard_counts[shard] += 1
        offset += size
    return assignments


def test_edge_case_shard_assignments_match_brute_force(spark):
    rows = [(n, "é" * (n * 37 % 900)) for n in range(-50, 200)]
    rows += [(7, text) for text in EDGE_CASE_TEXTS] + [
        (None, "no id"),
        (None, None),
        *[rows[3]] * 40,
    ]
    conflicting_columns = ("1 AS shard", "2 AS placement", "3 AS placement_before")
    docs = table(spark, SCHEMA, rows).selectExpr("*", *conflicting_columns)
    result = assign_shards(docs, 9)
    assert result.columns == docs.columns
    assert_same_rows(
        result.select("doc_id", "placement.*"), brute_force_shards(rows, 9)
    )


def test_query_returns_contiguous_balanced_shards(spark, sample_dir, sample_documents):
    result = document_shards(spark, sample_dir).toPandas().merge(sample_documents)
    expected = brute_force_shards(list(zip(result.doc_id, result.text)), 24)
    assert_same_rows(
        zip(result.doc_id, result.shard, result.slot), [row[:3] for row in expected]
    )
    assert result.text_crc32.tolist() == [
        zlib.crc32(text.encode()) for text in result.text
    ]
    sizes = result.groupby("shard")["size"].sum()
    assert (
        len(sizes) == 24 and (sizes - sizes.mean()).abs().max() <= result["size"].max()
    )


def test_written_shards_read_back_in_order(spark, output):
    rows = [(n, "x" * (n % 50)) for n in range(200)]
    write_shards(table(spark, SCHEMA, rows), 4, output)
    result = spark.read.parquet(output)
    assert [row[:2] for row in result.orderBy("shard", "slot").collect()] == rows
    assert result.agg(count_distinct("shard")).first()[0] == 4


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(table(spark, SCHEMA, []), 24).count() == 0
