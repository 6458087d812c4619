"""The text operators applied to whole tables of a data folder, each with its production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clearance.llm import (
    exact_duplicates, hard_negatives, language_mixture, lexical_search, minimax_shards,
    near_duplicates, page_text, poisson_mixing, power_packing, repeated_passages, token_counts, toxicity,
)
from clearance.llm.common import held_out

WORD_VOCABULARY = "word_bpe_49k.json"
SHARDS = 8
TOKEN_LIMIT = 2048


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def vocabulary_path(folder: str | None = None) -> str:
    """The word vocabulary in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], WORD_VOCABULARY)


def _as_doc_id(column: str = "id") -> Column:
    return F.col(column).alias("doc_id")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled documents that are not held out."""
    docs = _table(spark, folder, "documents")
    model = toxicity.learn_toxicity(docs, _table(spark, folder, "labels"))
    scores = toxicity.score_toxicity(docs, model)
    return scores.select(
        _as_doc_id(), held_out(F.col("id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in eight shards of nearly equal bytes."""
    placed = minimax_shards.assign_shards(_table(spark, folder, "documents"), SHARDS)
    return placed.select(
        _as_doc_id(), "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Main language of every document, with all languages found in it."""
    docs = _table(spark, folder, "documents")
    found = language_mixture.identify_languages(docs, language_mixture.learn_languages(docs))
    return found.select(
        _as_doc_id(), held_out(F.col("id")).alias("held_out"), F.col("lang").alias("lang_pred"), "score", "languages",
        "shares", "unknown_share",
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document."""
    found = near_duplicates.near_duplicates(_table(spark, folder, "documents"))
    return found.select(_as_doc_id(), "n_shingles", F.col("component").alias("component_id"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document and whether it exceeds a context of 2048 tokens."""
    counts = token_counts.count_tokens(_table(spark, folder, "documents"), vocabulary_path())
    return counts.select(_as_doc_id(), "n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of power-of-two length, with a checksum of each piece's ids."""
    return pack_documents(_table(spark, folder, "documents"))


def pack_documents(docs: DataFrame) -> DataFrame:
    """Pieces of the documents and their places in sequences."""
    packed = power_packing.pack_by_powers(docs, vocabulary_path(), TOKEN_LIMIT)
    return packed.select(
        _as_doc_id(), "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
        F.lit(0).cast("long").alias("offset"),
    )


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents mixed so that small sources gain weight, with the number of each copy."""
    return poisson_mixing.mix_sources(_table(spark, folder, "documents"), copy_col="copy")


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the one that stays of its group of equal texts."""
    found = exact_duplicates.exact_duplicates(_table(spark, folder, "documents"))
    return found.select(_as_doc_id(), "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def page_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    texts = page_text.extract_text(_table(spark, folder, "pages"))
    return texts.select(F.col("id").alias("page_id"), "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats strings of 50 bytes of earlier documents, and a checksum of what remains."""
    found = repeated_passages.drop_repeated_passages(_table(spark, folder, "documents"))
    return found.select(_as_doc_id(), "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that match each benchmark item best, as a search for copies of benchmark texts."""
    return lexical_search.ranked_search(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), 50)


def embedding_hard_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives for every fiftieth embedding and each of its positives.

    Every seventh row counts under the next of ten labels, so that clusters and labels are not the same.
    """
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = _table(spark, folder, "embeddings").withColumn("label", moved)
    return hard_negatives.mine_hard_negatives(vectors, vectors.where("vec_id % 50 = 0"))
