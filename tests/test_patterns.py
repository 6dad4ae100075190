"""Skylines, district sets, level shifts and subtotals against plain versions over made-up rows."""

import datetime as dt
import itertools
import math
import random
import statistics
from collections import defaultdict

import numpy as np
import pytest

from staylens.operators.skyline import unbeaten
from staylens.plans import patterns


def test_unbeaten_rows_equal_a_comparison_of_all_pairs(spark):
    random_ = random.Random(1)
    rows = [(random_.choice(["a", "b", None]), random_.randrange(12), float(random_.randrange(12)), i) for i in range(200)] + [("c", 1, 1.0, 999)]
    beats = lambda x, y: x[0] == y[0] and x[1] >= y[1] and x[2] >= y[2] and x[1:3] != y[1:3]
    expected = {row[3] for row in rows if not any(beats(other, row) for other in rows)}
    found = unbeaten(spark.createDataFrame(rows, "d string, n long, x double, i int"), "d", "n", "x")
    assert {r["i"] for r in found.collect()} == expected


def test_districts_held_together_equal_a_full_count(spark):
    random_ = random.Random(2)
    rows = [(random_.choice([None, *range(40)]), random_.choice([None, "A", "a", "B", "C ", "D", "E"])) for _ in range(160)]
    held = defaultdict(set)
    for host, district in rows:
        if host is not None and district is not None:
            held[host].add(district.lower())
    counted = [districts for districts in held.values() if len(districts) > 1]
    least = max(3, math.ceil(0.2 * len(counted)))
    expected = set()
    for size in range(2, 6):
        for group in itertools.combinations("a b c  d e".replace("c ", "c_").split(), size):
            group = tuple(sorted(x.replace("_", " ") for x in group))
            hosts = sum(set(group) <= districts for districts in counted)
            if hosts >= least:
                expected.add((group, hosts, hosts / len(counted)))
    table = spark.createDataFrame(rows, "host_id long, listing_neighbourhood string")
    found = {(tuple(r[0]), r[1], r[2]) for r in patterns.districts_held_together(table, least_share=0.2).collect()}
    assert found == expected and expected
    assert patterns.districts_held_together(table.limit(0)).count() == 0


def _cheapest(values, least, penalty):
    noise = np.mean(np.diff(values) ** 2) / 2 if len(values) > 1 else 0
    options = []
    for count in range(len(values) // least + 1):
        for starts in itertools.combinations(range(least, len(values)), count):
            runs = np.split(values, starts)
            if all(len(run) >= least for run in runs):
                options.append((sum(((run - run.mean()) ** 2).sum() for run in runs) + penalty * noise * len(runs), len(runs), [0, *starts]))
    best = min((x[0] for x in options), default=0)
    return min(([x[1], x[2]] for x in options if x[0] < best + 1e-9), default=[1, [0]])[1]


def test_cheapest_runs_equal_a_full_search():
    random_ = np.random.default_rng(3)
    for length in [1, 2, 5, 6, 9, 12, 13] * 8:
        values = np.log1p(random_.integers(0, 4, length) + 30 * (np.arange(length) > random_.integers(length + 3)))
        assert patterns.cheapest_runs(values, 3, 6.0) == _cheapest(values, 3, 6.0)


def test_planted_shifts_are_found_and_flat_series_give_none(spark):
    rows = []
    for month in range(12):
        for district, n in (("flat", 5), ("up", 4 if month < 7 else 40), ("gone", 30 + month % 2 if month < 4 else 0)):
            rows += [(district, dt.date(2024, month + 1, 1), True)] * n + [(district, dt.date(2024, month + 1, 1), False)] * (month == 0)
    rows.append((None, dt.date(2024, 1, 1), True))
    table = spark.createDataFrame(rows, "listing_neighbourhood string, month_year date, has_availability boolean")
    found = patterns.lasting_level_shifts(table).collect()
    assert sorted(map(tuple, found)) == [("gone", dt.date(2024, 5, 1), 30.5, 0.0), ("up", dt.date(2024, 8, 1), 4.0, 40.0)]
