"""Sharding, URL rules and source mixing against their defining properties."""

import random
from collections import Counter

import pytest

from staylens.llm.mixing import mix_sources, source_targets, take_by_targets
from staylens.llm.sharding import assign_shards, document_shards, place_cells, ring
from staylens.llm.url_rules import build_trie, judge_urls, longest_match, split_url


def test_shards_are_even_and_gapless_for_odd_rows(documents):
    rows = document_shards(documents([None, "", "é", *["same"] * 50, (7, "same"), (None, "x")]), shards=4).collect()
    counts = Counter(r["shard"] for r in rows)
    assert len(rows) == 55 and max(counts.values()) - min(counts.values()) <= 1
    assert all(sorted(r["slot"] for r in rows if r["shard"] == s) == list(range(n)) for s, n in counts.items())
    assert {r["size"] for r in rows if r["doc_id"] in (0, 1)} == {1} and {r["size"] for r in rows if r["doc_id"] == 2} == {3}
    assert document_shards(documents([])).count() == 0


def test_sharding_keeps_other_columns(documents):
    assert assign_shards(documents(["a"]), "doc_id", 1).columns == ["doc_id", "text", "lang", "source", "n_chars", "kept", "shard", "slot"]


def test_few_rows_move_when_rows_are_added():
    nodes, random_ = ring(8, 32), random.Random(1)
    cells = [random_.randrange(4096) for _ in range(4000)]

    def shards(count):
        found = {}
        for piece in place_cells(dict(Counter(cells[:count])), nodes, 8):
            found.setdefault(piece["cell"], []).extend([piece["shard"]] * (piece["past"] - piece["first"]))
        return found

    before, after = shards(3900), shards(4000)
    stayed = sum((Counter(before[c]) & Counter(after[c])).total() for c in before)
    assert stayed > 0.85 * 3900


@pytest.mark.parametrize(
    ("url", "parts"),
    [(None, ("", "")), ("a.com/x", ("", "")), ("HTTP://A.Com?x", ("a.com", "")), ("x://É.com/a/b#c", ("É.com", "/a/b")), ("a://b://c", ("b:", "//c"))],
)
def test_split_url(url, parts):
    assert split_url(url) == parts


def test_longest_rule_wins_as_in_a_plain_search():
    random_ = random.Random(2)
    hosts, paths = ["com", "a.com", "b.a.com", "ba.com", ""], ["", "/", "/x", "/x/", "/x/y", "/xy"]
    rules = [(random_.choice(["allow", "block"]), h, p) for h in hosts for p in paths if random_.random() < 0.5]
    trie = build_trie(rules)
    for host in [*hosts, "c.b.a.com", "org"]:
        for path in [*paths, "/x/yz", "/z"]:
            fits = [r for r in rules if (host == r[1] or host.endswith("." + r[1]) or not r[1]) and path.startswith(r[2])]
            best = max(fits, key=lambda r: (len(r[1]), len(r[2])), default=None)
            assert longest_match(trie, host, path) == (best and (best[1] + best[2], best[0]))


def test_url_verdicts_of_odd_rows(spark):
    pages = spark.createDataFrame([(1, None, "r"), (1, None, "r"), (2, "http://a.net/", "r")], "page_id long, url string, rule string")
    assert sorted(map(tuple, judge_urls(pages).collect()), key=str) == [
        (1, "", "", None, "allow"), (1, "", "", None, "allow"), (2, "a.net", "/", "net/", "block")
    ]
    assert judge_urls(pages.limit(0)).count() == 0


def test_targets_pass_on_what_a_source_cannot_take(spark):
    sources = spark.createDataFrame([("a", 10, 3.0), ("b", 100, 1.0), (None, 100, 2.0)], "source string, source_size long, weight double")
    found = {r["source"]: r["target"] for r in source_targets(sources, 1.0, 2.0).collect()}
    assert found["a"] == 20 and abs(found["b"] - 190 / 3) < 1e-9 and abs(found[None] - 380 / 3) < 1e-9


def test_mix_comes_near_its_targets(documents):
    random_ = random.Random(3)
    table = documents([])
    for start, source, count in ((0, "a", 400), (400, "b", 150), (600, None, 50)):
        texts = [(start + i, "w " * random_.randrange(1, 60)) for i in range(count)]
        table = table.union(documents(texts, source=source))
    table = table.union(documents([(900, None), (901, "")], source="empty"))
    rows = [r.asDict() for r in mix_sources(table).collect()]
    assert len(rows) == 602 and all(r["taken"] in (0, r["size"], 2 * r["size"]) for r in rows)
    for size, target in {(r["source_size"], r["target"]) for r in rows}:
        assert abs(sum(r["taken"] for r in rows if r["source_size"] == size) - target) <= 30
    key = lambda r: r["doc_id"]
    assert sorted(rows, key=key) == sorted((r.asDict() for r in mix_sources(table.repartition(7)).collect()), key=key)
    assert mix_sources(documents([])).count() == 0


def test_small_documents_fill_what_a_large_one_leaves(spark):
    sizes = [500] + [10] * 100
    sized = spark.createDataFrame([(i, "a", size) for i, size in enumerate(sizes)], "doc_id long, source string, size long")
    targets = spark.createDataFrame([("a", 1500, 400.0)], "source string, source_size long, target double")
    for seed in range(4):
        taken = take_by_targets(sized, targets, seed).where("copies > 0").agg({"size": "sum"}).first()[0]
        assert taken == 400
