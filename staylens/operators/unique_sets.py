"""Finds the smallest sets of columns that tell all rows of a table apart.

Sets are tried by size. First, two different rows are taken from each of many groups that agree on one of the sets: every
set within the columns that these two have in common fails. The few sets that are left are tested on all rows.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _hashes(rows: DataFrame, seed: int) -> Column:
    """One hash for each column's value. Those of several columns can be XORed, as equal values differ between columns."""
    return F.array(*[F.xxhash64(F.lit(seed), F.lit(i), F.col(c), F.col(c).isNull()) for i, c in enumerate(rows.columns)])


def _code(hashes: str, columns: tuple) -> Column:
    return reduce(Column.bitwiseXOR, [F.col(hashes)[i] for i in columns])


def _agreements(rows: DataFrame, sets: list, slices: int) -> np.ndarray:
    """For pairs of different rows that agree on one of ``sets``, a line that tells for each column whether they agree.

    There is a pair for each group of rows that agree on a set, in one of so many ``slices`` of all groups.
    """
    hashed = rows.select(_hashes(rows, 1).alias("row"))
    codes = hashed.select("row", F.posexplode(F.array(*[_code("row", s) for s in sets])).alias("set", "code"))
    members = codes.where(F.pmod("code", F.lit(slices)) == 0).withColumn("member", F.struct(F.xxhash64("row"), "row"))
    pairs = members.groupBy("set", "code").agg(F.min("member")["row"].alias("one"), F.max("member")["row"].alias("other"))
    equal = [F.when(F.col("one")[i] == F.col("other")[i], "1").otherwise("0") for i in range(len(rows.columns))]
    lines = pairs.where("one != other").select(F.concat(*equal).alias("equal")).distinct().collect()
    return np.frombuffer("".join(r["equal"] for r in lines).encode(), np.uint8).reshape(-1, len(rows.columns)) == ord("1")


def _repeated(rows: DataFrame, sets: list) -> set:
    """Those of ``sets`` on which two different rows agree. 128 bits stand for values, so that unlike ones aren't taken for equal."""
    hashed = rows.select(_hashes(rows, 1).alias("a"), _hashes(rows, 2).alias("b")).withColumn("row", F.xxhash64("a"))
    codes = [F.struct(F.lit(i).alias("set"), _code("a", s).alias("a"), _code("b", s).alias("b")) for i, s in enumerate(sets)]
    groups = hashed.select("row", F.inline(F.array(*codes))).groupBy("set", "a", "b").agg(F.min("row").alias("one"), F.max("row").alias("other"))
    return {sets[r["set"]] for r in groups.where("one != other").select("set").distinct().collect()}


def smallest_keys(rows: DataFrame, max_columns: int, at_once: int = 8, compared: int = 1_000_000) -> list:
    """Every set of up to ``max_columns`` columns on which no two different rows agree and that has no smaller such set in it.

    Repeated rows count once. NULL equals NULL. ``rows`` is read several times. About ``compared`` rows are grouped to
    rule sets out before the others are tested on all rows, ``at_once`` in a pass.
    """
    names, n_rows = rows.columns, rows.count()
    keys, agreed = [], np.zeros((0, len(names)), bool)
    for size in range(1, max_columns + 1):
        left = [s for s in combinations(range(len(names)), size) if not any(set(key) <= set(s) for key in keys)]
        left = [s for s in left if not agreed[:, s].all(axis=1).any()]
        more = bool(left)
        while more:
            slices = max(1, n_rows * len(left) // compared)
            found = _agreements(rows, left, slices)
            agreed = np.unique(np.concatenate([agreed, found]), axis=0)
            passed = [s for s in left if not found[:, s].all(axis=1).any()]
            more = slices > 1 and at_once < len(passed) < len(left)
            left = passed
        for first in range(0, len(left), at_once):
            tried = left[first : first + at_once]
            keys += tried if slices == 1 else set(tried) - _repeated(rows, tried)
    return sorted(sorted(names[i] for i in key) for key in keys)
