"""Approximate nearest neighbours by inner product, with a forest of random-projection trees.

The trees are grown on a bounded sample: each node projects its vectors on the line between two
of them and splits at the median. All vectors are then sent down to their leaves. A query
searches all trees through one priority queue, which always opens the branch whose border is
closest to the query, until it has seen its share of the leaves. The vectors of these leaves
are scored exactly. A query's scores in the sample tell beforehand which scores can't be among its
best, so leaves return few vectors.

Vectors get one more component that gives all of them the same length, so that the largest
inner product is also the smallest angle.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SAMPLE = 20_000
LEAF_SCALE = 4
TREES = 8
LEAF_SHARE = 0.2
NEIGHBOURS = 20


class Forest:
    """Trees as arrays: a node's line, its border and its two children; a negative child is a leaf."""

    def __init__(self, sample: np.ndarray, trees: int, leaves: int, length: float, seed: int = 3):
        self.length, self.random = length, np.random.default_rng(seed)
        self.lines, self.borders, self.children, self.leaves = [], [], [], 0
        self.sample = sample
        points = self.lifted(sample)
        self.roots = [self._grow(points, np.arange(len(points)), leaves) for _ in range(trees)]
        self.lines, self.borders = np.array(self.lines, np.float32), np.array(self.borders, np.float32)
        self.placed = self.place(sample)
        del self.random

    def lifted(self, vectors: np.ndarray) -> np.ndarray:
        rest = self.length**2 - np.einsum("ij,ij->i", vectors, vectors, dtype=np.float64)
        return np.column_stack([vectors, np.sqrt(np.maximum(rest, 0))]).astype(np.float32)

    def _grow(self, points: np.ndarray, own: np.ndarray, leaves: int) -> int:
        for _ in range(5 if leaves > 1 and len(own) > 1 else 0):
            a, b = points[self.random.choice(own, 2, replace=False)]
            size = np.linalg.norm(a - b)
            line = (a - b) / (size or 1)
            along = points[own] @ line
            border = float(np.median(along))
            right = along > border
            if size and right.any():
                node = len(self.lines)
                self.lines.append(line)
                self.borders.append(border)
                self.children.append(None)
                half = leaves // 2
                self.children[node] = (self._grow(points, own[~right], leaves - half), self._grow(points, own[right], half))
                return node
        self.leaves += 1
        return -self.leaves

    def place(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector in each tree, one column for each tree."""
        points, out = self.lifted(vectors), np.empty((len(vectors), len(self.roots)), np.int32)
        for tree, root in enumerate(self.roots):
            waiting = [(root, np.arange(len(points)))]
            while waiting:
                node, own = waiting.pop()
                if node < 0:
                    out[own, tree] = -node
                elif len(own):
                    right = points[own] @ self.lines[node] > self.borders[node]
                    waiting += [(self.children[node][0], own[~right]), (self.children[node][1], own[right])]
        return out

    def floor(self, query: np.ndarray, leaves: np.ndarray, most: int) -> float:
        """A score that at least ``most`` vectors in these leaves reach."""
        opened = np.zeros(self.leaves + 1, bool)
        opened[leaves] = True
        scores = self.sample[opened[self.placed].any(axis=1)] @ query
        if len(scores) < most:
            return -np.inf
        best = np.partition(scores, -most)[-most]
        return best - 1e-9 * abs(best)

    def search(self, query: np.ndarray, share: float) -> list[int]:
        """The leaves to look at for a query, closest first, from all trees together."""
        point = np.append(query / (np.linalg.norm(query) or 1) * self.length, 0).astype(np.float32)
        sides = (self.lines @ point - self.borders).tolist() if len(self.lines) else []
        queue, found, wanted = [(0.0, root) for root in self.roots], [], max(1, round(share * self.leaves))
        heapq.heapify(queue)
        while queue and len(found) < wanted:
            far, node = heapq.heappop(queue)
            while node >= 0:
                side = sides[node]
                near, other = self.children[node][:: -1 if side > 0 else 1]
                heapq.heappush(queue, (max(far, abs(side)), other))
                node = near
            found.append(-node)
        return found


def _matrix(column: pa.Array) -> np.ndarray:
    return np.array(column.flatten(), np.float64).reshape(len(column), -1)


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """Rows of (vec_id, embedding) that have a direction: not NULL or zero, all components finite.

    Of vectors of different lengths only the most frequent length takes part.
    """
    value = F.col("embedding")
    good = ~F.exists(value, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))) & F.exists(value, lambda x: x != 0)
    rows = vectors.select("vec_id", value).where(good & F.col("vec_id").isNotNull())
    sizes = rows.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return rows.where(F.size("embedding") == (sizes["size"] if sizes else 0))


def grow_forest(points: DataFrame, trees: int, leaf_scale: float, sample: int) -> Forest:
    """A forest for the rows of (key, embedding), grown on ``sample`` of them at most.

    A leaf gets about ``leaf_scale`` times the square root of the number of rows.
    """
    squared = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    count, longest = points.agg(F.count("*"), F.max(squared)).first()
    chosen = points.orderBy(F.xxhash64("key")).limit(sample).select("embedding").toArrow()["embedding"].combine_chunks()
    return Forest(_matrix(chosen) if len(chosen) else np.zeros((0, 1)), trees, max(1, int(count**0.5 / leaf_scale)), float(longest or 0) ** 0.5)


def _score_leaf(most: int):
    def score(queries: pd.DataFrame, points: pd.DataFrame) -> pd.DataFrame:
        out = [pd.DataFrame({"query": np.zeros(0, np.int64), "key": np.zeros(0, np.int64), "score": np.zeros(0)})]
        if len(queries) and len(points):
            keys, matrix = points["key"].to_numpy(), np.stack(points["embedding"]).astype(np.float64)
            for low in range(0, len(queries), 512):
                part = queries.iloc[low : low + 512]
                scores = np.stack(part["embedding"]).astype(np.float64) @ matrix.T
                # All that tie with the last of the best stay in, so that ids can decide.
                last = np.partition(scores, -min(most, len(keys)), axis=1)[:, -min(most, len(keys))]
                floor = np.maximum(last - 1e-9 * np.abs(last), part["floor"])
                row, column = np.nonzero(scores >= floor.to_numpy()[:, None])
                out.append(pd.DataFrame({"query": part["key"].to_numpy()[row], "key": keys[column], "score": scores[row, column]}))
        return pd.concat(out)

    return score


def nearest_vectors(
    vectors: DataFrame,
    queries: DataFrame,
    neighbours: int = NEIGHBOURS,
    trees: int = TREES,
    leaf_scale: float = LEAF_SCALE,
    share: float = LEAF_SHARE,
    sample: int = SAMPLE,
) -> DataFrame:
    """(query_id, rank, vec_id, score): for each query the vectors with the largest inner product.

    ``vectors`` and ``queries`` have vec_id and embedding; a query doesn't find its own vec_id. Ties go
    to the smaller vec_id. Vectors without a direction take no part. ``share`` is the part of all
    leaves that a query looks at; a larger one finds more of the true neighbours. Equal vectors are
    searched for and found once, and of each only the ids that can be in a result are kept.
    """
    spark, most = vectors.sparkSession, neighbours + 1
    key = [F.xxhash64("embedding"), F.xxhash64(F.lit(1), "embedding")]
    ranked = usable_vectors(vectors).withColumn("n", F.row_number().over(Window.partitionBy(*key).orderBy("vec_id")))
    ids = ranked.where(F.col("n") <= most).withColumn("key", F.min("vec_id").over(Window.partitionBy(*key))).checkpoint()
    points = ids.where(F.col("n") == 1).select("key", "embedding")
    asked = usable_vectors(queries).withColumn("key", F.min("vec_id").over(Window.partitionBy(*key))).checkpoint()
    forest = grow_forest(points, trees, leaf_scale, sample)
    model = spark.sparkContext.broadcast(forest)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                leaves = model.value.place(_matrix(batch.column("embedding")))
                for column in leaves.T:
                    yield pa.record_batch({"leaf": column, "key": batch.column("key"), "embedding": batch.column("embedding")})

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                for row, vector in enumerate(_matrix(batch.column("embedding"))):
                    leaves = np.array(model.value.search(vector, share), np.int32)
                    same = pa.array(np.full(len(leaves), row))
                    columns = {name: batch.column(name).take(same) for name in ("key", "embedding")}
                    yield pa.record_batch({"leaf": leaves, **columns, "floor": np.full(len(leaves), model.value.floor(vector, leaves, most))})

    kind = f"leaf int, key bigint, embedding {points.schema['embedding'].dataType.simpleString()}"
    questions = asked.where(F.col("vec_id") == F.col("key")).select("key", "embedding")
    in_leaves = questions.mapInArrow(visit, f"{kind}, floor double").groupBy("leaf").cogroup(points.mapInArrow(place, kind).groupBy("leaf"))
    # A vector met in several trees may differ in the last digits of its score.
    scored = in_leaves.applyInPandas(_score_leaf(most), "query bigint, key bigint, score double").groupBy("query", "key").agg(F.max("score").alias("score"))
    best = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    top = (
        scored.join(ids.select("key", "vec_id"), "key")
        .withColumn("n", F.row_number().over(best))
        .where(F.col("n") <= most)
        .select("query", "vec_id", "score")
    )
    own = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        asked.select(F.col("vec_id").alias("query_id"), F.col("key").alias("query"))
        .join(top, "query")
        .where("query_id != vec_id")
        .withColumn("rank", F.row_number().over(own))
        .where(F.col("rank") <= neighbours)
        .select("query_id", "rank", "vec_id", "score")
    )
