"""Rows of (vec_id, embedding) as numpy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def finite_vectors(vectors: DataFrame) -> DataFrame:
    """(vec_id, embedding) of the rows whose vector isn't NULL or empty and has only finite components."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.select("vec_id", "embedding").where((F.size("embedding") > 0) & finite)


def matrix(column: pa.Array) -> np.ndarray:
    """One row of doubles for each vector; all vectors have the same length."""
    return np.asarray(column.flatten(), np.float64).reshape(len(column), -1)
