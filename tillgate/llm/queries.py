"""Queries that run the corpus operators on full input tables with production parameters.

Each query returns one compact row per input row, with digests in place of texts and token ids, so
that two runs can be compared cheaply.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, regexp_replace, sha2, trim

from tillgate.llm.bpe import Tokenizer, round_trip
from tillgate.llm.embedding_dedup import near_duplicate_vectors
from tillgate.llm.frames import is_held_out, read_corpus_table
from tillgate.llm.language_id import identify_languages, train_language_model
from tillgate.llm.minhash_dedup import near_duplicate_documents
from tillgate.llm.mixing import mix_sources, build_temperature_recipe
from tillgate.llm.quality import evaluate_quality
from tillgate.llm.sharding import assign_shards, record_size
from tillgate.llm.substring_dedup import remove_duplicate_substrings
from tillgate.llm.toxicity import score_toxicity, train_toxicity_model

# Matches any whitespace between words other than a single space.
_IRREGULAR_WHITESPACE = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link and cluster near-duplicate embeddings within each label (cosine similarity >= 0.93)."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return near_duplicate_vectors(vectors, within="label", threshold=0.93)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word spans that occur in an earlier document and summarize the remaining text."""
    deduplicated = remove_duplicate_substrings(
        _read_documents(spark, data_dir, "text"), window=13
    )
    normalized_text = trim(
        regexp_replace(coalesce("text", lit("")), _IRREGULAR_WHITESPACE, " ")
    )
    digest = sha2(normalized_text, 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "repeats.n_words", "repeats.n_removed", digest)


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents (Jaccard similarity >= 0.85 on three-word shingles)."""
    docs = _read_documents(spark, data_dir, "text")
    return near_duplicate_documents(docs, shingle_words=3, threshold=0.85)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's language with a model trained without the 20% held-out split."""
    docs = _read_documents(spark, data_dir, "text", "lang")
    model = train_language_model(docs.filter(~is_held_out()))
    predictions = identify_languages(docs.drop("lang"), model)
    return predictions.select("doc_id", is_held_out().alias("held_out"), "language.*")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the 20% held-out split."""
    docs = _read_documents(spark, data_dir, "text")
    labels = read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())
    scored = score_toxicity(docs, train_toxicity_model(docs, labels))
    return scored.select("doc_id", is_held_out().alias("held_out"), "toxicity.*")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to one of 24 shards balanced by byte size."""
    manifest = _read_documents(spark, data_dir, "text").select(
        "doc_id",
        record_size().alias("size"),
        crc32(coalesce("text", lit(""))).alias("text_crc32"),
    )
    return assign_shards(manifest, 24, size=col("size")).select(
        *manifest.columns,
        lit("bytes").alias("law"),
        "placement.shard",
        "placement.slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and keep flag, using a model trained on the corpus."""
    return evaluate_quality(_read_documents(spark, data_dir, "text", "lang"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's placement in a mix that downsamples large sources."""
    docs = _read_documents(spark, data_dir, "source")
    return mix_sources(docs, build_temperature_recipe(docs)).select(
        "doc_id", "source", "mix.*"
    )


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    return round_trip(
        _read_documents(spark, data_dir, "text"), Tokenizer.from_file()
    ).select(
        "doc_id",
        "tokens.n_tokens",
        sha2("tokens.packed", 256).alias("ids_sha256"),
        sha2("tokens.decoded", 256).alias("decoded_sha256"),
    )


def _read_documents(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", *columns)
