"""Whitening of embeddings by shifted Cholesky QR.

The centred vectors are the rows of a tall matrix. Each pass over them adds up their Gram matrix, whose
Cholesky factor makes the columns orthogonal by a triangular solve. The first pass is far from exact
for badly conditioned vectors, so its Gram matrix is shifted to stay positive definite, and further
passes orthogonalise what it gives until nothing changes. The product of all factors is the R of a QR
decomposition, and its singular values and vectors are the spread and direction of the components.

Components of the vectors are taken in whole steps, so that counts, sums and distances from the mean
are exact. Only matrices as wide as a vector is long reach Spark's driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.llm.vector_rows import finite_vectors, matrix

COMPONENTS = 8
STEPS = 1024
OFFSET = 100_000
LEAST_PASSES, MOST_PASSES = 3, 8
_ROUNDING = float(np.finfo(float).eps)


def whole_steps(column: pa.Array, steps: int = STEPS, offset: int = OFFSET) -> np.ndarray:
    """Vectors as integers: steps of 1 / ``steps``, rounded down, plus ``offset``."""
    return np.floor(steps * matrix(column)).astype(np.int64) + offset


def _column_sums(rows: DataFrame, width: int, kind: str, values: Callable[[pa.Array], np.ndarray]) -> np.ndarray:
    """The sum of ``values`` over all rows; it gives a matrix of ``width`` columns for a batch of vectors."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                found = values(batch.column("embedding"))
                total = found if total is None else total + found
        if total is not None:
            yield pa.record_batch({"cell": np.arange(total.size), "value": total.ravel()})

    cells = rows.select("embedding").mapInArrow(add, f"cell bigint, value {kind}").groupBy("cell").agg(F.sum("value").alias("value"))
    found = cells.toArrow()
    out = np.zeros(width, np.int64 if kind == "bigint" else np.float64)
    out[np.asarray(found["cell"])] = np.asarray(found["value"])
    return out


def _solved(rows: np.ndarray, factors: list[np.ndarray]) -> np.ndarray:
    for factor in factors:
        rows = np.linalg.solve(factor.T, rows.T).T
    return rows


def _cholesky(gram: np.ndarray, shift: float) -> np.ndarray:
    """The upper factor of a Gram matrix, shifted only as far as it has to be after the first pass."""
    while True:
        try:
            return np.linalg.cholesky(gram + shift * np.eye(len(gram))).T
        except np.linalg.LinAlgError:
            shift = max(4 * shift, len(gram) * _ROUNDING * (np.trace(gram) or 1))


def orthogonal_factor(gram_of: Callable[[list[np.ndarray]], np.ndarray], count: int) -> np.ndarray:
    """The R of a QR decomposition; ``gram_of`` gives the Gram matrix of the rows solved by some factors."""
    gram, factors = gram_of([]), []
    width = len(gram)
    shift = 11 * (count * width + width * (width + 1)) * _ROUNDING * np.trace(gram)
    for number in range(1, MOST_PASSES + 1):
        factors.append(_cholesky(gram, shift))
        gram, shift = gram_of(factors), 0.0
        # Columns without any spread stay zero, all others get length one.
        values = np.linalg.eigvalsh(gram)
        if number >= LEAST_PASSES and np.minimum(np.abs(values), np.abs(values - 1)).max() < 1e-12 * max(width, 100):
            break
    return np.linalg.multi_dot([*factors[::-1], np.eye(width)])


def whiten_vectors(
    vectors: DataFrame, components: int = COMPONENTS, steps: int = STEPS, offset: int = OFFSET
) -> DataFrame:
    """One row for each vector and component, strongest component first.

    Columns: vec_id, component (from 1), n (vectors in the fit), deviation (decimal: the exact sum over the
    dimensions of (n * x - sum of x)², x being the vector in whole steps), whitened (the centred
    vector along the component, divided by its standard deviation), explained (the component's share of
    the total variance) and identity_error (how far the covariance of the whitened values is from
    the identity at most, the same in all rows).

    Vectors that are NULL, empty or hold NULL or non-finite components are left out, and so are
    those of another length than most. Repeated rows all count. Directions in which the vectors don't
    differ have no component, so a table of equal vectors gives no rows, and neither does an empty one.
    """
    rows = finite_vectors(vectors)
    sizes = rows.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    width, n = (sizes["size"], sizes["count"]) if sizes else (1, 1)
    rows = rows.where(F.size("embedding") == width)
    sums = _column_sums(rows, width, "bigint", lambda column: whole_steps(column, steps, offset).sum(axis=0))
    # Whole parts are taken off first, so that what is left keeps all its digits.
    whole, part = np.floor_divide(sums, n), np.remainder(sums, n) / n

    def centred(column: pa.Array) -> np.ndarray:
        return whole_steps(column, steps, offset) - whole - part

    def gram_of(factors: list[np.ndarray]) -> np.ndarray:
        def gram(column: pa.Array) -> np.ndarray:
            solved = _solved(centred(column), factors)
            return solved.T @ solved

        return _column_sums(rows, width * width, "double", gram).reshape(width, width)

    _, spread, directions = np.linalg.svd(orthogonal_factor(gram_of, n))
    variance = spread**2 / n
    # Every pass shrinks what the shift gave to directions without spread.
    kept = int((spread[:components] > 1e-11 * spread[0]).sum()) if variance[0] > 1e-12 else 0
    directions = directions[:kept].T
    directions *= np.sign(directions[np.abs(directions).argmax(axis=0), np.arange(kept)]) if kept else 1
    projection = directions / np.sqrt(variance[:kept])

    def covariance(column: pa.Array) -> np.ndarray:
        whitened = centred(column) @ projection
        return whitened.T @ whitened / n

    error = _column_sums(rows, kept * kept, "double", covariance).reshape(kept, kept) - np.eye(kept) if kept else np.zeros(1)
    explained, identity_error = variance[:kept] / (variance.sum() or 1), float(np.abs(error).max())

    def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column, count = batch.column("embedding"), batch.num_rows
            if count and kept:
                # n * x - sum of x in two halves, whose squares fit in 64 bits.
                far = (whole_steps(column, steps, offset) - whole) * n - np.remainder(sums, n)
                high, low = far >> 26, far & ((1 << 26) - 1)
                squares = [(a * b).sum(axis=1) for a, b in ((high, high), (high, low), (low, low))]
                columns = [
                    batch.column("vec_id").take(pa.array(np.repeat(np.arange(count), kept))),
                    np.tile(np.arange(1, kept + 1, dtype=np.int32), count),
                    *(np.repeat(x, kept) for x in squares),
                    (centred(column) @ projection).ravel(),
                    np.tile(explained, count),
                ]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names)

    names = ["vec_id", "component", "high", "middle", "low", "whitened", "explained"]
    kind = "vec_id bigint, component int, high bigint, middle bigint, low bigint, whitened double, explained double"
    wide = lambda name, power: F.col(name).cast("decimal(20,0)") * F.lit(1 << power).cast("decimal(19,0)")
    deviation = (wide("high", 52) + wide("middle", 27) + wide("low", 0)).cast("decimal(38,0)")
    return rows.mapInArrow(whiten, kind).select(
        "vec_id",
        "component",
        F.lit(n).cast("bigint").alias("n"),
        deviation.alias("deviation"),
        "whitened",
        "explained",
        F.lit(identity_error).alias("identity_error"),
    )
