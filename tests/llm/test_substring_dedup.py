import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, table, tokenize_words
from tests.support.compare import (
    assert_matches_sql,
    assert_same_rows,
    create_duckdb_views,
)
from tillgate.llm import substring_dedup
from tillgate.llm.queries import repeated_passages
from tillgate.llm.substring_dedup import (
    find_longest_duplicate_substrings,
    remove_duplicate_substrings,
)
from tillgate.specs import spec_sql

SCHEMA = "doc_id long, text string"


def brute_force_dedup(rows: list[tuple], window: int) -> list[tuple]:
    def get_ngrams(words: list[str]) -> list[tuple]:
        return [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]

    min_doc_id = {}
    for doc_id, text in sorted(rows, key=lambda row: -row[0]):
        min_doc_id.update(dict.fromkeys(get_ngrams(tokenize_words(text)), doc_id))
    result = []
    for doc_id, words in ((doc_id, tokenize_words(text)) for doc_id, text in rows):
        starts = [
            i for i, ngram in enumerate(get_ngrams(words)) if min_doc_id[ngram] < doc_id
        ]
        removed = {start + offset for start in starts for offset in range(window)}
        result.append(
            (
                doc_id,
                [word for i, word in enumerate(words) if i not in removed],
                len(removed),
            )
        )
    return result


@pytest.mark.parametrize("window", [1, 13])
def test_dedup_matches_brute_force(spark, window):
    common = generate_text(0, 30)
    texts = [generate_text(seed, 60, vocabulary=2) for seed in range(40)]
    texts += [
        f"{generate_text(seed, seed % 9)}\n{common}  {generate_text(-seed, 5)}"
        for seed in range(50, 90)
    ]
    texts += [
        "ha " * 40,
        "ha " * 13,
        "ha " * 12,
        generate_text(1, 30_000),
        generate_text(1, 20_000),
    ]
    texts += EDGE_CASE_TEXTS * 2
    rows = [((n * 7919) % 1000 - 500, text) for n, text in enumerate(texts)]
    rows += [rows[0], rows[45]]

    deduped_rows = remove_duplicate_substrings(
        table(spark, SCHEMA, rows), window=window
    ).collect()
    actual = [
        (row.doc_id, tokenize_words(row.text), row.repeats.n_removed)
        for row in deduped_rows
    ]
    assert_same_rows(actual, brute_force_dedup(rows, window))


def test_dedup_matches_brute_force_when_bucket_exceeds_memory_limit(
    spark, configure, monkeypatch
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    monkeypatch.setattr(substring_dedup, "_WINDOWS_IN_MEMORY", 1)
    texts = [
        f"{generate_text(n % 40, 9)} {generate_text(-99, 12)} {generate_text(n + 100, 5)}"
        for n in range(70)
    ]
    rows = [((n * 7919) % 1000, text) for n, text in enumerate(texts)]
    rows += rows[:5]

    deduped_rows = remove_duplicate_substrings(
        table(spark, SCHEMA, rows), window=8
    ).collect()
    actual = [
        (row.doc_id, tokenize_words(row.text), row.repeats.n_removed)
        for row in deduped_rows
    ]
    assert_same_rows(actual, brute_force_dedup(rows, 8))


def test_preserves_whitespace_other_columns_and_null_id_rows(spark):
    rows = [
        (0, "a b c", "first", 1),
        (2, "é\t a\nb c\n\nend  a b c\n", "second", 2),
        (None, "a b c", "no id", 3),
        (3, None, None, None),
    ]
    docs = table(spark, f"{SCHEMA}, home string, repeats int", rows)
    deduped = remove_duplicate_substrings(docs, window=3)
    assert_same_rows(
        deduped.select("home", "text", "repeats.spans.start", "repeats.spans.end"),
        [
            ("first", "a b c", [], []),
            ("second", "é\t end  \n", [4, 16], [11, 21]),
            ("no id", "a b c", [], []),
            (None, None, [], []),
        ],
    )


def test_span_offsets_are_relative_to_each_document(spark):
    docs = table(spark, SCHEMA, [(n, f"{n:03} a b c") for n in range(200)])
    spans = remove_duplicate_substrings(docs, window=3).selectExpr(
        "inline(repeats.spans)"
    )
    assert_same_rows(spans, [(4, 9)] * 199)


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_substrings(table(spark, SCHEMA, [])).count() == 0


def test_window_doubles_until_no_candidates_remain(spark):
    rows = [
        (1, generate_text(1, 40)),
        (2, generate_text(1, 35)),
        (3, generate_text(1, 15)),
        (4, generate_text(2, 99)),
    ]
    assert_same_rows(
        find_longest_duplicate_substrings(table(spark, SCHEMA, rows)),
        [(1, 32), (2, 32), (3, 8)],
    )


def test_repeated_passages_matches_sql_spec(spark, sample_dir):
    connection = create_duckdb_views(sample_dir)
    connection.read_parquet(f"{sample_dir}/documents.parquet").create_view("documents")
    assert_matches_sql(
        repeated_passages(spark, sample_dir), connection, spec_sql("repeated_passages")
    )
