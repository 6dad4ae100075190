"""The search for keys against trying every column set, over made-up rows."""

import random
from itertools import combinations

import pytest

from staylens.operators import unique_sets
from staylens.operators.unique_sets import smallest_keys
from staylens.plans.audits import discover_keys


def all_smallest_keys(names, rows, most):
    keys = []
    for size in range(1, most + 1):
        for s in combinations(range(len(names)), size):
            if not any(set(k) <= set(s) for k in keys) and len({tuple(r[i] for i in s) for r in rows}) == len(rows):
                keys.append(s)
    return sorted(sorted(names[i] for i in k) for k in keys)


@pytest.mark.parametrize("seed", [1, 2])
def test_keys_match_trying_every_set(spark, seed):
    made_up = random.Random(seed)
    names = ["f", "a", "c", "b", "e", "d"]
    rows = list({tuple(made_up.choice([None, *range(top)]) for top in (2, 3, 5, 9, 12, 20)) for _ in range(60)})
    table = spark.createDataFrame(rows, ", ".join(f"{n} int" for n in names))
    expected = all_smallest_keys(names, rows, 4)
    assert expected
    assert smallest_keys(table, 4, at_once=7) == expected


def test_repeated_rows_and_nulls(spark):
    # NULL and 9 in turn: the two rows differ in both columns together only.
    crossed = spark.createDataFrame([(9, None, "x"), (None, 9, "x"), (9, 9, "x"), (9, None, "x")], "a int, b int, c string")
    one_row = spark.createDataFrame([(1, None), (1, None)], "a int, b int")
    same = spark.createDataFrame([(1, 1, 1, 1), (1, 1, 1, 2), (1, 1, 2, 1), (1, 2, 1, 1), (2, 1, 1, 1)], "a int, b int, c int, d int")
    found = discover_keys({"crossed": crossed, "one_row": one_row, "same": same}).collect()
    assert [tuple(r) for r in found] == [("crossed", ["a", "b"], True), ("one_row", ["a"], False), ("one_row", ["b"], True)]


def test_few_sets_are_tested_on_all_rows(spark, monkeypatch):
    tested, repeated = [], unique_sets._repeated
    monkeypatch.setattr(unique_sets, "_repeated", lambda rows, sets: tested.extend(sets) or repeated(rows, sets))
    made_up = random.Random(3)
    names = "abcdefghij"
    rows = list({tuple(made_up.randrange(top) for top in (2, 2, 3, 3, 4, 5, 6, 8)) + (i // 40, i % 40) for i in range(4000)})
    table = spark.createDataFrame(rows + rows[:50], ", ".join(f"{n} int" for n in names))
    assert smallest_keys(table, 3, compared=2000) == all_smallest_keys(names, rows, 3) == [["i", "j"]]
    assert len(tested) < 20  # of 175
