"""Exact search for the largest inner products, pruned by segment statistics of growing resolution.

A vector is cut into segments, and each keeps its mean and standard deviation. Two vectors are at
least as far apart as these are: the squared distance is no less than the sum over the segments of
length * (difference of means² + difference of deviations²). With the lengths of both vectors known,
a least distance is also a largest inner product. A query bounds all vectors by a few long segments,
those that are left by shorter ones, and computes exact products only for what survives the last.

Vectors are dealt to parts that fit in a task's memory. Every part is searched by all queries,
which stream past it, and the best of all parts are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylens.llm.vector_rows import finite_vectors, matrix

NEIGHBOURS = 5
STEPS = 256
SEGMENT_LENGTHS = (16, 4, 2)
PART_VALUES = 1 << 24


def segment_statistics(values: np.ndarray, length: int) -> np.ndarray:
    """Means and deviations of all segments, scaled so that products of two rows bound the inner product."""
    first = np.arange(0, values.shape[1], length)
    sizes = np.diff(first, append=values.shape[1])
    means = np.add.reduceat(values, first, axis=1) / sizes
    squares = np.add.reduceat((values - np.repeat(means, sizes, axis=1)) ** 2, first, axis=1)
    return np.hstack([means * np.sqrt(sizes), np.sqrt(squares)]).astype(np.float32)


class Part:
    """Integer vectors of one length with their segment statistics."""

    def __init__(self, ids: np.ndarray, values: np.ndarray, lengths: tuple[int, ...] = SEGMENT_LENGTHS):
        self.ids, self.lengths = ids, lengths
        self.levels = [segment_statistics(values, length) for length in lengths]
        self.longest = float(np.sqrt(np.einsum("ij,ij->i", values, values).max(initial=0)))
        self.values = values.astype(np.int64 if np.abs(values).max(initial=0) >= 1 << 31 else np.int32)

    def search(self, query_id: int, query: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
        """(ids, scores) of the ``most`` best vectors, best first; ties go to the smaller id."""
        left, floor, exact = np.flatnonzero(self.ids != query_id), -np.inf, query.astype(np.int64)
        # Statistics are rounded to single precision, so bounds get what that can be off by.
        slack = 2e-7 * (len(query) + 2) * self.longest * float(np.sqrt(query @ query))
        for level, length in zip(self.levels, self.lengths, strict=True):
            bounds = level[left] @ segment_statistics(query[None], length)[0] + slack
            if len(left) > 8 * most:
                likely = left[np.argpartition(bounds, -4 * most)[-4 * most :]]
                floor = max(floor, np.partition(self.values[likely] @ exact, -most)[-most])
            left = left[bounds >= floor]
        scores = self.values[left] @ exact
        if len(left) > most:
            tied = scores >= np.partition(scores, -most)[-most]
            left, scores = left[tied], scores[tied]
        best = np.lexsort((self.ids[left], -scores))[:most]
        return self.ids[left[best]], scores[best]


def _runs(batches: Iterator[pa.RecordBatch], steps: int) -> Iterator[tuple]:
    """(part and vector length, whether these are queries, ids, integer vectors) for each run of like rows."""
    for batch in batches:
        part, size, asked = (np.asarray(batch.column(name)) for name in ("part", "size", "asked"))
        edge = (np.diff(part) != 0) | (np.diff(size) != 0) | (np.diff(asked) != 0)
        edges = [0, *(np.flatnonzero(edge) + 1), batch.num_rows]
        for low, high in zip(edges[:-1], edges[1:], strict=True):
            if high > low:
                rows = batch.slice(low, high - low)
                values = np.floor(steps * matrix(rows.column("embedding")))
                yield (part[low], size[low]), bool(asked[low]), np.asarray(rows.column("vec_id")), values


def _searched(most: int, steps: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, stored, part = None, [], None
        for own, asked, ids, values in _runs(batches, steps):
            if own != key:
                key, stored, part = own, [], None
            if not asked:
                stored.append((ids, values))
            elif stored or part:
                if part is None:
                    part = Part(np.concatenate([x for x, _ in stored]), np.concatenate([x for _, x in stored]))
                    stored = []
                found = [part.search(query_id, query, most) for query_id, query in zip(ids, values, strict=True)]
                columns = [np.repeat(ids, [len(x) for x, _ in found]), *map(np.concatenate, zip(*found, strict=True))]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["query_id", "vec_id", "score"])

    return search


def largest_products(
    vectors: DataFrame,
    queries: DataFrame,
    neighbours: int = NEIGHBOURS,
    steps: int = STEPS,
    part_values: int = PART_VALUES,
) -> DataFrame:
    """(query_id, rank, vec_id, score): for each query the vectors with the largest inner product.

    ``vectors`` and ``queries`` have vec_id and embedding. Components count in whole steps of
    1 / ``steps``, rounded down, so scores are exact integers. Ties go to the smaller vec_id. A query
    finds no row with its own vec_id, and only vectors of its own length. Rows without a vec_id take no
    part, nor do vectors that are NULL, empty or hold NULL or non-finite components. Repeated rows are
    found as often as they occur; of query rows with one vec_id the smallest vector asks. ``part_values`` is the
    number of components that a task holds at a time.
    """
    kinds = ["part", "size", "asked", "vec_id", "embedding"]
    stored = finite_vectors(vectors).where("vec_id IS NOT NULL").withColumn("size", F.size("embedding"))
    total = stored.agg(F.sum("size")).first()[0] or 0
    parts = max(vectors.sparkSession.sparkContext.defaultParallelism, -(-total // part_values))
    stored = stored.withColumns({"part": F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int"), "asked": F.lit(0)})
    asked = finite_vectors(queries).where("vec_id IS NOT NULL").groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    asked = asked.withColumns({"size": F.size("embedding"), "asked": F.lit(1)})
    asked = asked.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    rows = stored.select(kinds).union(asked.select(kinds)).repartitionById(parts, "part").sortWithinPartitions("part", "size", "asked")
    found = rows.mapInArrow(_searched(neighbours, steps), "query_id bigint, vec_id bigint, score bigint")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= neighbours)
        .select("query_id", "rank", "vec_id", "score")
    )
