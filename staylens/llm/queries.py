"""Corpus jobs over a data folder: each function takes a session and the folder and returns a DataFrame.

The folder holds ``documents`` (doc_id, text, lang, source), ``benchmark`` (item_id, text), ``pages``
(page_id, url) and ``embeddings`` (vec_id, embedding) as Parquet. Texts are returned as hashes.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.llm import (
    decontamination,
    language_id,
    line_runs,
    mixing,
    near_duplicates,
    nearest_vectors,
    repeated_passages,
    segment_search,
    sharding,
    source_divergence,
    token_files,
    url_rules,
    whitening,
)
from staylens.sources.catalog import new_work_dir


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def _sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def tokenizer_path() -> str:
    """The tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE)


def grammar_token_files(spark: SparkSession, root: str) -> DataFrame:
    """Encodes all documents into compressed token files and checks them by reading them back."""
    path = f"{new_work_dir(spark, 'tokens')}/files"
    token_files.write_token_files(_table(spark, root, "documents"), tokenizer_path(), path)
    return token_files.token_file_index(spark, path)


def bounded_ring_shards(spark: SparkSession, root: str) -> DataFrame:
    """Deals all documents to 16 shards of equal row counts."""
    return sharding.document_shards(_table(spark, root, "documents"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """The class of near duplicates that each document belongs to."""
    return near_duplicates.near_duplicate_classes(_table(spark, root, "documents"))


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Which documents hold text of which benchmark items, and how many of their words."""
    found = decontamination.find_benchmark_text(_table(spark, root, "documents"), _table(spark, root, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        _sha256(F.array_join("items", ",")).alias("items_sha256"),
        "contaminated",
    )


def repeated_passage_removal(spark: SparkSession, root: str) -> DataFrame:
    """Documents without the passages of 20 words and more that occur earlier."""
    kept = repeated_passages.drop_repeated_passages(_table(spark, root, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", _sha256(F.col("kept")).alias("kept_sha256"))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page's address is allowed or blocked, and by which rule."""
    return url_rules.judge_urls(_table(spark, root, "pages"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How often a mix by source weights takes each document."""
    return mixing.mix_sources(_table(spark, root, "documents"))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors of every vector whose id is divisible by 20."""
    vectors = _table(spark, root, "embeddings")
    return nearest_vectors.nearest_vectors(vectors, vectors.where(F.col("vec_id") % 20 == 0))


def common_line_removal(spark: SparkSession, root: str) -> DataFrame:
    """Documents without the lines that ten documents or more share."""
    kept = line_runs.drop_common_lines(_table(spark, root, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", _sha256(F.col("kept")).alias("kept_sha256"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from the labels of two thirds of them."""
    documents = _table(spark, root, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    network = language_id.train_language_id(documents.where(~held_out))
    predicted = language_id.predict_language(documents.select("doc_id", "text"), network)
    return predicted.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def source_vocabulary_divergence(spark: SparkSession, root: str) -> DataFrame:
    """How the vocabulary of each source differs from the other sources of its language."""
    return source_divergence.source_divergences(_table(spark, root, "documents"))


def largest_embedding_products(spark: SparkSession, root: str) -> DataFrame:
    """The 5 largest inner products of every vector whose id is divisible by 50, found exactly."""
    vectors = _table(spark, root, "embeddings")
    return segment_search.largest_products(vectors, vectors.where(F.col("vec_id") % 50 == 0))


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """All vectors along their eight strongest components, scaled to unit variance.

    ``deviation`` is NULL where it needs more than 64 bits.
    """
    whitened = whitening.whiten_vectors(_table(spark, root, "embeddings"))
    return whitened.withColumn("deviation", F.col("deviation").try_cast("bigint"))
