from itertools import pairwise

import numpy as np

import corpus_pipeline
from tests.llm.corpus import EDGE_CASE_TEXTS, table
from tillgate.llm.bpe import Tokenizer, encode_documents
from tillgate.llm.mixing import build_mixed_corpus, build_temperature_recipe
from tillgate.session import materialize

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
CONFLICTING_COLUMNS = (
    "timestamp'2023-07-17 01:02:03' AS language",
    "map('a', 1.5) AS kept",
    "named_struct('n_words', array(1)) AS repeats",
    "x'00' AS Mix",
    "string(NULL) AS home",
    "1 AS tokens",
)


def test_stages_transform_rows_and_preserve_schema(spark, sample_documents):
    clean_docs = sample_documents.query(
        "quality == 1 and lang == 'en' and 2000 < n_chars < 9000"
    )
    words = list(dict.fromkeys(" ".join(clean_docs.text).split()))
    texts = [" ".join(words[start : start + 120]) for start in range(0, 61 * 120, 120)]
    passage = " ".join(texts[0].split()[:55])
    injected = dict(
        enumerate([None, "", "1 2 3", f"{texts[1]} too", f"{texts[60]} {passage}"], 100)
    )
    rows = [
        (n, texts[n], "en", "hot" if n > 9 else None, len(texts[n])) for n in range(60)
    ]
    rows += [(n, text, None, "planted", None) for n, text in injected.items()] + [
        rows[2]
    ]
    docs = table(spark, SCHEMA, rows).selectExpr("*", *CONFLICTING_COLUMNS)

    results, input_dtypes = [], docs.dtypes
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, "unused"))
        results.append(docs.toPandas().set_index("doc_id").sort_index())
    lang_filtered, doc_deduped, passage_deduped, mixed, tokens = results

    assert lang_filtered.index.tolist() == sorted([*range(60), 2, 103, 104])
    assert doc_deduped.index.tolist() == [*range(60), 104]
    assert passage_deduped.text.tolist() == [*texts[:60], f"{texts[60]} "]
    assert (passage_deduped.n_chars == passage_deduped.text.str.len()).all()
    assert mixed.source.value_counts(dropna=False).to_dict() == {
        "hot": 32,
        None: 10,
        "planted": 1,
    }
    sources = table(spark, "doc_id long, source string", passage_deduped.source.items())
    expected_order = build_mixed_corpus(
        sources, build_temperature_recipe(sources)
    ).select("doc_id")
    assert (
        docs.orderBy("mix_order").select("doc_id").collect() == expected_order.collect()
    )
    ids = np.concatenate(tokens.ids.tolist())
    decoded = Tokenizer.from_file().decode(ids, np.r_[0, tokens.n_tokens.cumsum()])
    assert decoded.to_pylist() == [text.encode() for text in mixed.text]


def test_tokenize_stage_round_trips_with_offsets(spark):
    docs = table(
        spark,
        SCHEMA,
        [(n, text, "en", "web", 0) for n, text in enumerate(EDGE_CASE_TEXTS)],
    )
    rows = sorted(corpus_pipeline.tokenize(spark, docs, "unused").collect())
    tokenizer = Tokenizer.from_file()
    for row, text in zip(rows, EDGE_CASE_TEXTS, strict=True):
        data = (text or "").encode()
        tokens = tokenizer.decode(
            np.array(row.ids, int), np.arange(row.n_tokens + 1)
        ).to_pylist()
        assert [
            data[start:end] for start, end in pairwise([*row.offsets, len(data)])
        ] == tokens
        assert row.round_trips


def test_flags_round_trip_mismatches(spark):
    ranks = {bytes([byte]): byte for byte in range(256)} | {b"a": ord("b")}
    docs = table(spark, "text string", [("cat",), ("dog",)])
    encoded = encode_documents(docs, Tokenizer(ranks), verify=True)
    flags = encoded.select("text", "tokens.round_trips").collect()
    assert dict(flags) == {"cat": False, "dog": True}


def test_empty_input_returns_no_rows(spark, tmp_path):
    table(spark, SCHEMA, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
