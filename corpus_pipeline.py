"""From raw documents to token files: five stages, each stored as Parquet before the next one starts.

``run(spark, folder)`` applies them to the folder's ``documents`` table. Every stage takes the session,
the documents that the previous one kept, and the folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staylens.llm import decontamination, language_id, mixing, near_duplicates, token_files
from staylens.llm.queries import tokenizer_path
from staylens.sources.catalog import new_work_dir


def known_language(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Drops documents whose language can't be told, such as rows of digits; their labels aren't used to judge them."""
    network = language_id.train_language_id(documents.select("doc_id", "text", "lang"))
    return language_id.keep_known_languages(documents, network)


def one_of_each_group(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Keeps the document with the smallest doc_id of every group of near duplicates."""
    return near_duplicates.drop_near_duplicates(documents)


def without_benchmarks(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Drops documents that hold ten words in a row of a benchmark item."""
    return decontamination.without_benchmark_text(documents, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mixed_sources(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Brings the sources to their target weights; a document taken twice becomes two rows."""
    return mixing.mixed_documents(documents)


def tokens(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Writes the token files and returns where each document lies in them."""
    path = f"{new_work_dir(spark, 'tokens')}/files"
    token_files.write_token_files(documents, tokenizer_path(), path)
    return token_files.token_file_index(spark, path)


STAGES = [
    ("language", known_language),
    ("near_duplicates", one_of_each_group),
    ("benchmarks", without_benchmarks),
    ("mix", mixed_sources),
    ("tokens", tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The result of the last stage over the ``documents`` table of ``folder``."""
    documents, work = spark.read.parquet(f"{folder}/documents.parquet"), new_work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, documents, folder).write.parquet(f"{work}/{name}")
        documents = spark.read.parquet(f"{work}/{name}")
    return documents
