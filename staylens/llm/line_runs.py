"""Removal of lines that many documents share, with line counts kept in levelled sorted runs.

``LineRuns`` is a store of line hashes that grows batch by batch. The lines of a new batch are
merge-joined with the lines known to be common; the others are counted and written as a
sorted run. When a level has enough runs, they are merged into one run of the next level, and
the lines that have reached the limit by then move to the common ones. Only DataFrame
operations run, and texts themselves are never stored.
"""

from __future__ import annotations

import os
import string
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.sources.catalog import new_work_dir

KEY = ["key_a", "key_b"]
WHITE_SPACE = " \t\n\x0b\f\r"


def text_lines(text: Column) -> Column:
    """The text's lines, split at newlines; NULL and empty texts have one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _lower_ascii(text: Column) -> Column:
    # The built-in lower() is far quicker, and the same thing for texts of ASCII characters only.
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def line_keys(text: Column, least_length: int) -> Column:
    """For each line the 128-bit hash of its key, or NULL where the key is shorter than ``least_length``.

    A key is the line without white space at its ends and in ASCII lower case.
    """

    def key(line: Column) -> Column:
        bare = F.btrim(line, F.lit(WHITE_SPACE))
        return F.when(
            F.char_length(bare) >= least_length,
            F.struct(F.xxhash64(bare).alias("key_a"), F.xxhash64(F.lit(1), bare).alias("key_b")),
        )

    return F.transform(text_lines(_lower_ascii(text)), key)


class LineRuns:
    """Counts in how many documents each line occurs, over any number of batches.

    ``path`` is a folder that all executors share. ``merge_at`` runs of a level become one of the next.
    """

    def __init__(self, spark: SparkSession, path: str, limit: int, least_length: int = 1, merge_at: int = 2):
        self.spark, self.path, self.limit, self.least_length, self.merge_at = spark, path, limit, least_length, merge_at
        self.levels: list[list[str]] = [[]]
        self.common_runs: list[str] = []

    def _write(self, rows: DataFrame) -> str:
        run = os.path.join(self.path, f"run-{uuid.uuid4().hex}")
        rows.sortWithinPartitions(*KEY).write.parquet(run)
        return run

    def _read(self, runs: list[str]) -> DataFrame:
        rows = self.spark.read.schema("key_a bigint, key_b bigint, documents bigint")
        return rows.parquet(*runs) if runs else self.spark.createDataFrame([], "key_a bigint, key_b bigint, documents bigint")

    def add(self, documents: DataFrame) -> None:
        """Counts the lines of a batch of documents that no earlier batch held."""
        keys = F.array_compact(F.array_distinct(line_keys(F.col("text"), self.least_length)))
        counted = documents.select(F.inline(keys)).groupBy(*KEY).agg(F.count("*").alias("documents"))
        if self.common_runs:
            counted = counted.join(self._read(self.common_runs), KEY, "left_anti")
        self.levels[0].append(self._write(counted))
        for level, runs in enumerate(self.levels):
            if len(runs) < self.merge_at:
                break
            merged = self._read([self._write(self._summed(runs))])
            self.common_runs.append(self._write(merged.where(F.col("documents") >= self.limit)))
            if level + 1 == len(self.levels):
                self.levels.append([])
            self.levels[level + 1].append(self._write(merged.where(F.col("documents") < self.limit)))
            runs.clear()

    def _summed(self, runs: list[str]) -> DataFrame:
        return self._read(runs).groupBy(*KEY).agg(F.sum("documents").alias("documents"))

    def common(self) -> DataFrame:
        """Keys of the lines that at least ``limit`` documents hold, each once."""
        rest = self._summed([run for runs in self.levels for run in runs]).where(F.col("documents") >= self.limit)
        return rest.unionByName(self._read(self.common_runs)).select(*KEY).distinct()


def drop_lines(documents: DataFrame, common: DataFrame, least_length: int = 1) -> DataFrame:
    """Adds ``kept`` (the text without its common lines), ``n_lines`` and ``n_dropped``.

    Columns of those names are replaced. Rows that agree in doc_id and text share their result.
    """
    row = {"_row_a": F.xxhash64("doc_id", "text"), "_row_b": F.xxhash64(F.lit(1), "doc_id", "text")}
    documents = documents.drop("kept", "n_lines", "n_dropped").withColumns(row)
    placed = documents.select(*row, F.posexplode(line_keys(F.col("text"), least_length)).alias("_at", "_key"))
    placed = placed.select(*row, "_at", "_key.*").where(F.col("key_a").isNotNull())
    dropped = placed.join(common, KEY).groupBy(*row).agg(F.sort_array(F.collect_set("_at")).alias("_dropped"))
    # What stays lies between one dropped line and the next.
    cuts = F.concat(F.array(F.lit(-1)), F.col("_dropped"), F.array(F.size("_lines")))
    between = F.transform(
        F.sequence(F.lit(1), F.size("_cuts") - 1),
        lambda i: F.slice("_lines", F.get("_cuts", i - 1) + 2, F.get("_cuts", i) - F.get("_cuts", i - 1) - 1),
    )
    text = F.coalesce("text", F.lit(""))
    return (
        documents.join(dropped, list(row), "left")
        .withColumn("_lines", F.when(F.col("_dropped").isNotNull(), text_lines(F.col("text"))))
        .withColumn("_cuts", cuts)
        .withColumn("kept", F.when(F.col("_dropped").isNull(), text).otherwise(F.array_join(F.flatten(between), "\n")))
        .withColumn("n_lines", F.size(text_lines(F.col("text"))).cast("bigint"))
        .withColumn("n_dropped", F.coalesce(F.size("_dropped"), F.lit(0)).cast("bigint"))
        .drop("_lines", "_cuts", "_dropped", *row)
    )


def drop_common_lines(
    documents: DataFrame, limit: int = 10, least_length: int = 1, batches: int = 4, path: str | None = None
) -> DataFrame:
    """Removes every line whose key occurs in ``limit`` documents or more.

    Documents are added to the runs in ``batches`` equal ranges of doc_id, as if delivered one after
    another; the result doesn't depend on the batches. Repeated rows count as documents. Returns
    the columns of ``documents`` with ``kept``, ``n_lines`` and ``n_dropped``; an empty table gives none.
    """
    spark = documents.sparkSession
    runs = LineRuns(spark, path or new_work_dir(spark, "lines"), limit, least_length)
    low, high = documents.agg(F.min("doc_id"), F.max("doc_id")).first()
    if batches < 2 or low is None or high - low < batches:
        runs.add(documents)
    else:
        edges = [low + (high - low) * i // batches for i in range(1, batches)]
        runs.add(documents.where((F.col("doc_id") < edges[0]) | F.col("doc_id").isNull()))
        for start, end in zip(edges, [*edges[1:], high + 1], strict=True):
            runs.add(documents.where((F.col("doc_id") >= start) & (F.col("doc_id") < end)))
    return drop_lines(documents, runs.common(), least_length)
