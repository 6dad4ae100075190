"""Divergences, exact search and whitening against plain versions over small made-up tables."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from staylens.llm.segment_search import Part, largest_products, segment_statistics
from staylens.llm.source_divergence import smoothed_share, source_divergences
from staylens.llm.whitening import whiten_vectors

LAST = [1.0, 1.0, 1.0, 1.0, 7.0, 1.0]
VECTORS = "vec_id long, embedding array<float>, size int, part string"
ODD_VECTORS = [None, [], [None] * 6, [1.0, float("nan")] * 3, [float("inf")] * 6]


def _vectors(spark, rows):
    """A table with two more columns whose names the operators use themselves."""
    return spark.createDataFrame([(vec_id, vector, 0, "x") for vec_id, vector in rows], VECTORS)


def _plain_divergences(rows, least, top):
    word = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
    fold = lambda text: re.sub("[A-Z]", lambda m: m[0].lower(), text)
    groups, documents = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in ([x or "" for x in row] for row in rows):
        terms = word.findall(fold(text))
        groups[lang, source].update(terms)
        documents[lang].update(set(terms))
    out = []
    for (lang, source), counts in groups.items():
        kept = [t for t, n in documents[lang].items() if n >= least]
        sources = {s: c for (other, s), c in groups.items() if other == lang}
        whole = sum(sources.values(), Counter())

        def share(count, term):
            return 1 + 10**9 * (count[term] + 2) // (sum(count[t] for t in kept) + 2 * len(kept))

        far = lambda p, q: (p - q) ** 2 // (p + q)
        pairs = [(s, sum(far(share(counts, t), share(c, t)) for t in kept)) for s, c in sources.items() if s != source]
        terms = [(t, far(share(counts, t), share(whole, t))) for t in kept if counts[t] and share(counts, t) > share(whole, t)]
        for part, items, most in (("pair", pairs, None), ("term", terms, top)):
            ranked = sorted(items, key=lambda x: (-x[1], x[0].encode()))[:most]
            out += [(lang, source, part, item, value, rank) for rank, (item, value) in enumerate(ranked, 1)]
    return sorted(out)


@pytest.mark.parametrize("held", [3, 10**6])
def test_source_divergences(spark, held):
    random_ = random.Random(21)
    words = ["Été", "été", "É", "a-b", "x1y", "the", "THE", "数", *(f"w{chr(97 + i)}" for i in range(20))]
    rows = [(None, None, None), ("", "l", "s"), ("once", "l", "only"), ("w", "alone", "a"), (" 12 ", "none", "b"), (None, "none", "c")]
    for _ in range(150):
        source = random_.choice("abcd")
        own = words if source != "a" else words[::2]
        rows.append((" ".join(random_.choices(own, k=random_.randrange(30))), random_.choice(["l", "m", None]), source))
    table = spark.createDataFrame([(*row, "x", 1) for row in rows + rows[:9]], "text string, lang string, source string, term string, n int")
    found = source_divergences(table.repartition(5), least_documents=6, top_terms=4, held=held)
    columns = ["lang", "source", "part", "item", "value", "rank"]
    assert sorted(map(tuple, found.select(columns).collect())) == _plain_divergences(rows + rows[:9], 6, 4)
    assert source_divergences(table.limit(0)).count() == 0


def test_smoothed_shares_are_exact_for_large_counts():
    counts, total, terms = [0, 7, 10**12, 10**15 - 5], 10**15, 12345
    assert smoothed_share(np.array(counts), np.array(total), terms).tolist() == [1 + 10**9 * (c + 2) // (total + 2 * terms) for c in counts]


def test_segment_statistics_bound_products():
    values = np.random.default_rng(5).normal(size=(50, 13))
    for length in (1, 2, 5, 16):
        bounds = segment_statistics(values, length) @ segment_statistics(values, length).T
        assert (bounds >= values @ values.T - 1e-4).all()


def test_search_leaves_most_clustered_vectors_unseen():
    random_ = np.random.default_rng(6)
    centres = random_.normal(size=(40, 4)).repeat(16, axis=1) * 100
    values = np.floor(centres.repeat(250, axis=0) + random_.normal(size=(10_000, 64)) * 5)
    part, seen = Part(np.arange(10_000), values), []
    part.values = type("Counted", (), {"__getitem__": lambda self, rows: seen.append(len(rows)) or values[rows].astype(int)})()
    ids, scores = part.search(77, values[77], 5)
    exact = values @ values[77]
    exact[77] = -np.inf
    assert ids.tolist() == np.lexsort((np.arange(10_000), -exact))[:5].tolist() and scores.tolist() == exact[ids].tolist()
    assert sum(seen) < 1000


def test_largest_products(spark):
    random_ = np.random.default_rng(22)
    vectors = [(i, v.tolist()) for i, v in enumerate(random_.normal(size=(700, 6)))]
    vectors[100:140] = [(i, vectors[0][1]) for i in range(100, 140)]
    vectors += [(700, [0.0] * 6), (701, [1e5] * 6), vectors[3], vectors[50]]
    odd = [*enumerate(ODD_VECTORS, 800), (None, [1.0] * 6), (850, [1.0, 2.0]), (851, [1.0, 2.0])]
    table = _vectors(spark, vectors + odd)
    found = largest_products(table, table.where("vec_id % 50 = 0"), part_values=1000).orderBy("query_id", "rank").collect()
    whole = [(i, [int(np.floor(256 * float(np.float32(x)))) for x in v]) for i, v in vectors]
    expected = []
    for query, vector in dict(whole).items():
        if query % 50 == 0:
            scores = sorted((-sum(a * b for a, b in zip(vector, v, strict=True)), i) for i, v in whole if i != query)
            expected += [(query, rank, i, -score) for rank, (score, i) in enumerate(scores[:5], 1)]
    expected.append((850, 1, 851, 256 * 256 + 512 * 512))
    assert list(map(tuple, found)) == sorted(expected)
    assert largest_products(table.limit(0), table).count() == 0 and largest_products(table, table.limit(0)).count() == 0


def test_whitened_vectors(spark):
    random_ = np.random.default_rng(23)
    values = random_.normal(size=(900, 6)) * [3, 2, 1, 0.5, 0, 1] + 7
    values[:, 5] = values[:, 0]  # one direction without spread, and one constant
    vectors = [(i, v.tolist()) for i, v in enumerate(values)]
    vectors += vectors[:20]
    table = _vectors(spark, [*vectors, *enumerate(ODD_VECTORS, 2000), (3000, [1.0, 2.0]), (None, LAST)])
    rows = whiten_vectors(table.repartition(3)).collect()
    x = np.floor(1024 * np.array([v for _, v in vectors] + [LAST], np.float32).astype(float)) + 100_000
    n, whole = len(x), x.astype(int)
    variance, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    assert len(rows) == 4 * n and {row["component"] for row in rows} == {1, 2, 3, 4} and {row["n"] for row in rows} == {n}
    for component in range(1, 5):
        own = sorted((row for row in rows if row["component"] == component), key=lambda row: (row["vec_id"] is None, row["vec_id"]))
        expected = (x - x.mean(axis=0)) @ directions[:, -component] / np.sqrt(variance[-component])
        order = sorted(range(n), key=lambda i: (i == n - 1, vectors[i][0] if i < n - 1 else 0))
        found = np.array([row["whitened"] for row in own])
        assert np.allclose(found, expected[order] * np.sign(found[0] * expected[order][0]), rtol=1e-9, atol=1e-9)
        assert abs(own[0]["explained"] - variance[-component] / variance.sum()) < 1e-12 and own[0]["identity_error"] < 1e-9
        deviations = ((n * whole - whole.sum(axis=0)).astype(object) ** 2).sum(axis=1)
        assert [int(row["deviation"]) for row in own] == deviations[order].tolist()


def test_whitening_without_spread(spark):
    table = _vectors(spark, [(i, [1.0, 2.0]) for i in range(5)])
    assert whiten_vectors(table).count() == 0 and whiten_vectors(table.limit(0)).count() == 0


def test_whitening_of_badly_conditioned_vectors(spark):
    random_ = np.random.default_rng(24)
    values = np.floor(random_.normal(size=(400, 3)) * [1e6, 1e3, 1])
    values[:, 1] += values[:, 0]
    rows = whiten_vectors(_vectors(spark, [(i, v.tolist()) for i, v in enumerate(values)]), steps=1, offset=0).collect()
    assert len(rows) == 1200 and rows[0]["identity_error"] < 1e-8
