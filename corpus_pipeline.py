"""Build a deduplicated, mixed and tokenized training corpus from raw documents.

Every stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last preserve the columns of ``docs``, including any extra ones. Empty input produces empty
output; see each operator's docstring for how it handles nulls, long texts and duplicate rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    input_file_block_start,
    input_file_name,
    length,
    monotonically_increasing_id,
    regexp_extract,
    struct,
    when,
)

from tillgate.llm.bpe import Tokenizer, encode_documents
from tillgate.llm.frames import read_corpus_table, unique_column_name, workspace
from tillgate.llm.language_id import filter_by_language_score, train_language_model
from tillgate.llm.minhash_dedup import drop_near_duplicates
from tillgate.llm.mixing import build_mixed_corpus, build_temperature_recipe
from tillgate.llm.substring_dedup import remove_duplicate_substrings
from tillgate.session import materialize


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters or matches no single corpus language.

    The model is trained on rows with a ``lang`` label. Unlabeled rows are scored on their text like
    any other, but if no row is labeled, the result is empty.
    """
    return filter_by_language_score(docs, train_language_model(docs))


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster and one copy of duplicate rows."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def deduplicate_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate passages of 50+ words from all but the first document containing them.

    Modified documents have ``n_chars`` recomputed and are dropped if no words remain.
    """
    stats_col = unique_column_name(docs, "repeats")
    deduped = remove_duplicate_substrings(docs, window=50, into=stats_col)
    n_words = col(stats_col).n_words
    n_removed = col(stats_col).n_removed
    n_chars = when(n_removed > 0, length("text")).otherwise(col("n_chars"))
    remaining = deduped.filter((n_removed == 0) | (n_removed < n_words))
    return remaining.withColumn("n_chars", n_chars).drop(stats_col)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave the sources, downsampling large ones to their temperature-scaled weights."""
    return build_mixed_corpus(docs, build_temperature_recipe(docs))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its token ``ids`` and byte ``offsets``, and verify by decoding.

    ``round_trips`` is true if the ids decode to the original text. Null or empty text has no tokens.

    Spark does not guarantee file read order, so ``mix_order`` records each row's position in the
    mixed corpus files. Sort by it to recover the training order.
    """
    file_no = regexp_extract(input_file_name(), r"/part-(\d+)-[^/]*$", 1)
    mix_order = struct(
        file_no.try_cast("int").alias("file"),
        input_file_block_start().alias("block"),
        monotonically_increasing_id().alias("row"),
    )
    texts = docs.select(
        "doc_id", "lang", "source", mix_order.alias("mix_order"), "text"
    )
    encoded = encode_documents(texts, Tokenizer.from_file(), verify=True)
    return encoded.select("doc_id", "lang", "source", "mix_order", "tokens.*")


STAGES = [
    ("language_id", identify_language),
    ("minhash_dedup", deduplicate_documents),
    ("substring_dedup", deduplicate_passages),
    ("mix_sources", mix_sources),
    ("bpe_encode", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` in ``sf_dir``, materializing each result as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *upstream_stages, final_stage = (stage for _, stage in STAGES)
    with workspace(spark) as persist_result:
        for stage in upstream_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return persist_result(final_stage(spark, docs, sf_dir))
