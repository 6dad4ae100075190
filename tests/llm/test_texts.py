"""Operators on texts against brute force over small made-up texts."""

import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from staylens.llm import decontamination, language_id, near_duplicates, nearest_vectors, token_files
from staylens.llm.line_runs import drop_common_lines
from staylens.llm.queries import tokenizer_path
from staylens.llm.repeated_passages import drop_repeated_passages

ODD = [None, "", " ", "\n\n", "é" * 3, "word", "  two \t spaces  ", "x <|endoftext|> y", "a\x00b", "٣ 数 \U0001f600"]


def _texts(seed, count, words=40, alphabet=200):
    """Random words, with passages that texts take from each other."""
    random_, texts = random.Random(seed), []
    for _ in range(count):
        text = [f"w{random_.randrange(alphabet)}" for _ in range(random_.randrange(words))]
        if texts and random_.random() < 0.6:
            other = random_.choice(texts).split()
            start = random_.randrange(len(other) + 1)
            text[len(text) // 2 : len(text) // 2] = other[start : start + random_.randrange(40)]
        texts.append(random_.choice([" ", "\n", "  "]).join(text))
    return texts


def test_repeated_passages(documents):
    texts = [*ODD, *_texts(1, 120), "a b c " * 30, "a b c " * 30, *_texts(1, 5)]
    seen, expected = set(), []
    for doc_id, text in enumerate(texts):
        words, gone = re.findall(r"[^\x20\x09-\x0D]+", text or ""), set()
        for start in range(len(words) - 19):
            run = tuple(words[start : start + 20])
            gone |= set(range(start, start + 20)) if run in seen else set()
            seen.add(run)
        expected.append((doc_id, " ".join(w for i, w in enumerate(words) if i not in gone), len(words), len(gone)))
    found = drop_repeated_passages(documents(texts).repartition(3))
    assert sorted(map(tuple, found.collect())) == expected
    assert sum(row[3] for row in expected) > 300  # the texts do repeat each other
    assert drop_repeated_passages(documents([])).count() == 0
    assert drop_repeated_passages(documents([(None, "a " * 20), (1, "a " * 20)])).where("n_removed > 0").count() == 1


@pytest.mark.parametrize("batches", [1, 4])
def test_common_lines(documents, batches):
    random_ = random.Random(4)
    lines = ["Same ", "\tsame", "É", "é", "", " ", *(f"l{i}" for i in range(30))]
    texts = [*ODD, *("\n".join(random_.choices(lines, k=random_.randrange(9))) for _ in range(60))]
    key = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\f\r"))
    counts = Counter(k for text in texts for k in {key(line) for line in (text or "").split("\n")})
    found = drop_common_lines(documents(texts), limit=5, batches=batches).collect()
    assert len(found) == len(texts) and sum(r["n_dropped"] for r in found) > 50
    for row in found:
        own = (row["text"] or "").split("\n")
        kept = [line for line in own if not key(line) or counts[key(line)] < 5]
        assert (row["kept"], row["n_lines"], row["n_dropped"]) == ("\n".join(kept), len(own), len(own) - len(kept))
    assert drop_common_lines(documents([])).count() == 0


def test_benchmark_text(spark, documents, monkeypatch):
    texts, items = [*ODD, *_texts(5, 80, alphabet=60)], _texts(6, 30, words=25)
    items = [None, "", "W3", "w5, w7", *items, texts[-1], texts[-5].upper()]
    windows = defaultdict(set)
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    for item_id, text in enumerate(items):
        words = word.findall((text or "").lower())
        for start in range(max(1, len(words) - 9) if words else 0):
            windows[tuple(words[start : start + 10])].add(str(item_id))
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id int, text string")
    found = {r["doc_id"]: r for r in decontamination.find_benchmark_text(documents(texts), benchmark).collect()}
    for doc_id, text in enumerate(texts):
        words, hit, ids = word.findall((text or "").lower()), set(), set()
        for start in range(len(words)):
            for size in {len(window) for window in windows}:
                if len(own := tuple(words[start : start + size])) == size and own in windows:
                    hit, ids = hit | set(range(start, start + size)), ids | windows[own]
        row = found[doc_id]
        assert (row["n_words"], row["n_hit"], row["items"], row["contaminated"]) == (len(words), len(hit), sorted(ids), bool(hit))
    clean = decontamination.without_benchmark_text(documents(texts), benchmark)
    assert {r["doc_id"] for r in clean.collect()} == {d for d, r in found.items() if not r["contaminated"]}
    monkeypatch.setattr(decontamination, "MAX_BLOCK_BYTES", 1000)  # several blocks find the same
    again = decontamination.find_benchmark_text(documents(texts), benchmark)
    assert {r["doc_id"]: r for r in again.collect()} == found
    assert decontamination.find_benchmark_text(documents(texts), benchmark.limit(0)).where("contaminated").count() == 0


def _distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_banded_distance_is_the_edit_distance():
    random_ = random.Random(7)
    for _ in range(3000):
        a, b = ([random_.randrange(3) for _ in range(random_.randrange(14))] for _ in "ab")
        limit, full = random_.randrange(9), _distance(a, b)
        assert near_duplicates.banded_distance(a, b, limit) == (full if full <= limit else None)


def test_near_duplicates_share_a_class(documents):
    random_ = random.Random(8)
    bases = [[f"v{random_.randrange(5000)}" for _ in range(random_.randrange(3, 300))] for _ in range(40)]
    texts, owner = [None, "", None, "...", "..."], [0, 1, 2, 3, 3]
    for number, base in enumerate(bases, 5):
        for _ in range(random_.randrange(1, 6)):
            copy = list(base)
            for _ in range(len(copy) // 25):
                copy[random_.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy))
            owner.append(number)
    first = {number: owner.index(number) for number in owner}
    found = {r["doc_id"]: r["class_id"] for r in near_duplicates.near_duplicate_classes(documents(texts)).collect()}
    assert found == {doc_id: first[number] for doc_id, number in enumerate(owner)}
    assert near_duplicates.near_duplicate_classes(documents([])).count() == 0


def test_near_duplicates_among_texts_that_quote_one_passage(documents):
    random_ = random.Random(12)
    words = lambda count: [f"u{random_.randrange(10**6)}" for _ in range(count)]
    passage = words(100)
    texts = [" ".join(words(15) + passage + words(15)) for _ in range(2000)]
    for doc_id in (700, 1200):
        texts[doc_id] = " ".join(words(2) + passage + words(3))
    found = near_duplicates.near_duplicate_classes(documents(texts)).where("class_id != doc_id or n_links > 0")
    assert sorted(map(tuple, found.collect())) == [(700, 700, 1), (1200, 700, 1)]


def _quoting(count, seed):
    """Made-up texts that mostly quote a few passages, and copies of some of them with a few edits."""
    random_ = random.Random(seed)
    words = lambda n: [f"u{random_.randrange(2000)}" for _ in range(n)]
    passages, texts = [words(60) for _ in range(3)], []
    for _ in range(count):
        if texts and random_.random() < 0.3:
            text = list(random_.choice(texts))
            for _ in range(random_.randrange(1, 2 + len(text) // 12)):
                text[random_.randrange(len(text))] = "edited"
        else:
            text = words(random_.randrange(40)) + sum(random_.sample(passages, random_.choice([0, 1, 1, 1, 2])), []) + words(random_.randrange(5, 40))
        texts.append(text)
    return texts


def test_near_duplicates_against_all_pairs(documents):
    texts = _quoting(900, 14)
    table = documents([" ".join(text) for text in texts])
    found = {r["doc_id"]: r["class_id"] for r in near_duplicates.near_duplicate_classes(table).collect()}
    alike = [(a, b) for b in range(900) for a in range(b) if near_duplicates.similar(texts[a], texts[b])]
    caught = sum(found[a] == found[b] for a, b in alike)
    assert len(alike) > 300 and caught >= 0.98 * len(alike)
    linked = Counter(found[x] for pair in alike for x in pair)
    assert all(found[i] == i or found[i] in linked for i in range(900))  # no class without a true pair


@pytest.mark.parametrize("block_words", [near_duplicates.BLOCK_WORDS, 5000])
def test_near_duplicates_that_only_meet_in_crowds(documents, monkeypatch, block_words):
    """Made-up texts that each lack a third of one passage, so none is like the two that have all of it."""
    monkeypatch.setattr(near_duplicates, "BLOCK_WORDS", block_words)
    random_ = random.Random(16)
    pieces = [" ".join(f"u{6 * i + j}" for j in range(6)) for i in range(20)]
    texts = [" ".join(pieces[i] for i in sorted(random_.sample(range(20), 13))) for _ in range(400)]
    # The hashes of these two are large, so neither is the text that stands for a sketch.
    texts += [" ".join(["own243", *pieces]), " ".join(["own102", *pieces])]
    found = {r["doc_id"]: r["class_id"] for r in near_duplicates.near_duplicate_classes(documents(texts)).collect()}
    assert found[400] == found[401] == 400


def test_compared_pairs_grow_with_the_texts(documents, monkeypatch):
    compared, counts = near_duplicates._compared, []
    monkeypatch.setattr(near_duplicates, "_compared", lambda *args: counts.append((found := compared(*args)).count()) or found)
    random_ = random.Random(15)
    words = lambda n: [f"u{random_.randrange(2000)}" for _ in range(n)]
    passage = words(100)
    texts = [" ".join(words(15) + passage + words(15)) for _ in range(1600)]
    for count in (400, 1600):
        near_duplicates.near_duplicate_classes(documents(texts[:count])).count()
    assert sum(counts[2:]) < 5 * sum(counts[:2])


def test_one_of_each_group_stays(documents):
    text = " ".join(f"v{i}" for i in range(50))
    rows = [(3, text), (1, text + " more"), (1, "unlike"), (1, "unlike"), (None, "a b"), (None, "c d"), (None, None), (None, None), (5, ""), (None, text)]
    kept = near_duplicates.drop_near_duplicates(documents(rows))
    assert kept.columns == documents([]).columns
    expected = [(1, text + " more"), (1, "unlike"), (None, "a b"), (None, "c d"), (None, None), (None, None), (5, "")]
    assert sorted(((r["doc_id"], r["text"]) for r in kept.collect()), key=str) == sorted(expected, key=str)
    assert near_duplicates.drop_near_duplicates(documents([])).count() == 0


def test_token_files_give_back_every_text(spark, documents, tmp_path):
    texts = [*ODD, *_texts(9, 50), "the same again " * 3000, " x", "x ", "a \n b"]
    path = str(tmp_path / "files")
    token_files.write_token_files(documents(texts).repartition(3), tokenizer_path(), path, block_tokens=2000)
    tokenizer = Tokenizer.from_file(tokenizer_path())
    expected = [tokenizer.encode(text or "", add_special_tokens=False).ids + [2] for text in texts]
    for row in spark.read.parquet(path).collect():
        block = token_files.Block(row["first_rule"], row["rules"], row["lengths"], row["symbols"])
        at = 0
        for doc_id, count in zip(row["doc_ids"], row["n_tokens"], strict=True):
            assert block.read(at, count).tolist() == expected[doc_id]  # one document by itself
            at += count
    index = sorted(map(tuple, token_files.token_file_index(spark, path).collect()))
    starts = np.cumsum([0, *map(len, expected)]).tolist()
    checksums = [zlib.crc32(np.array(ids, "<u4").tobytes()) for ids in expected]
    assert [row[:4] for row in index] == [(i, starts[i], len(ids), checksums[i]) for i, ids in enumerate(expected)]
    token_files.write_token_files(documents([]), tokenizer_path(), path + "-none")
    assert token_files.token_file_index(spark, path + "-none").count() == 0


def test_pair_rules_shrink_repetitive_ids():
    ids = np.tile(np.array([5, 5, 5, 9, 7], np.uint32), 2000)
    first_rule, rules, lengths, symbols = token_files.compress(ids)
    assert len(symbols) < len(ids) / 3
    block = token_files.Block(first_rule, rules.tobytes(), lengths.tobytes(), symbols.tobytes())
    assert block.read(0, len(ids)).tolist() == ids.tolist() and block.read(4321, 9).tolist() == ids[4321:4330].tolist()


def test_language_of_held_out_texts(documents):
    """The two languages are made up of different syllables."""
    random_ = random.Random(10)
    make = lambda parts: " ".join("".join(random_.choices(parts, k=3)) for _ in range(random_.randrange(8, 150)))
    left, right = ["ka", "to", "mi", "ré"], ["sch", "ung", "ei", "ß"]
    table = documents([make(left) for _ in range(80)], "l").union(documents([(100 + i, make(right)) for i in range(80)], "r"))
    network = language_id.train_language_id(table.union(documents([(500, None), (501, "")], "l")))
    fresh = documents([*ODD, *(make(left) for _ in range(30)), *((200 + i, make(right)) for i in range(30))], None)
    found = {r["doc_id"]: r for r in language_id.predict_language(fresh, network).collect()}
    right_ones = sum(found[i]["lang_pred"] == ("l" if i < 200 else "r") for i in found if i >= len(ODD))
    assert right_ones >= 57 and all(0 <= r["score"] <= 1 for r in found.values())
    assert [found[i]["lang_pred"] for i in range(4)] == ["und"] * 4
    known = lambda *wanted: {r["doc_id"] for r in language_id.keep_known_languages(fresh, network, *wanted).collect()}
    assert known() >= {i for i in found if i >= len(ODD)} and known().isdisjoint(range(4))
    assert known(["l"]) == {i for i in known() if found[i]["lang_pred"] == "l"}
    clashing = fresh.withColumnsRenamed({"kept": "score", "shard": "lang_pred"})
    kept = language_id.keep_known_languages(clashing, network)
    assert kept.columns == clashing.columns and {(r["score"], r["lang_pred"]) for r in kept.collect()} == {("y", "x")}
    empty = language_id.train_language_id(documents([]))
    assert {r["lang_pred"] for r in language_id.predict_language(fresh, empty).collect()} == {"und"}


def test_nearest_vectors(spark):
    random_ = np.random.default_rng(11)
    vectors = [(i, v.tolist()) for i, v in enumerate(random_.normal(size=(1500, 8)))]
    vectors[40:80] = [(i, vectors[3][1]) for i in range(40, 80)]
    odd = [(2000, None), (2020, []), (2040, [0.0] * 8), (2060, [None] * 8), (2080, [float("nan")] * 8), (2100, [1.0])]
    table = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<float>")
    found = defaultdict(list)
    for row in nearest_vectors.nearest_vectors(table, table.where("vec_id % 20 == 0")).orderBy("query_id", "rank").collect():
        found[row["query_id"]].append(row["vec_id"])
    matrix, hits = np.array([v for _, v in vectors], np.float32).astype(float), 0
    assert sorted(found) == list(range(0, 1500, 20)) and all(len(x) == 20 for x in found.values())
    for query, ids in found.items():
        scores = matrix @ matrix[query]
        best = sorted((i for i in range(1500) if i != query), key=lambda i: (-round(scores[i], 9), i))[:20]
        hits += len(set(best) & set(ids))
    assert hits >= 0.9 * 20 * len(found)
    assert nearest_vectors.nearest_vectors(table.limit(0), table.limit(0)).count() == 0


def test_text_pieces_are_cut_like_the_whole(documents):
    encoder = token_files.PieceEncoder(tokenizer_path())
    texts = [text for text in ODD if text is not None] + ["it's  foo's\u00a0 x", "a\n b", "tail\n", "x\x1c y"]
    for _ in range(2):  # the second time from the table
        ids, counts = encoder.encode(pa.array(texts))
        expected = [x.ids + [2] for x in encoder.tokenizer.encode_batch(texts, add_special_tokens=False)]
        assert ids.tolist() == sum(expected, []) and counts.tolist() == list(map(len, expected))
