"""The stages from raw documents to token files, over made-up rows with repeated ids and clashing columns."""

from collections import Counter

import pytest

import corpus_pipeline as pipeline

COLUMNS = "doc_id bigint, text string, lang string, source string, score string, lang_pred string, copies int"
PASSAGE = " ".join(f"item{chr(97 + i)}" for i in range(12))


@pytest.fixture
def rows(spark):
    def make(texts):
        return spark.createDataFrame([(doc_id, text, "en", source, "s", "p", 7) for doc_id, text, source in texts], COLUMNS)

    return make


@pytest.fixture
def folder(spark, tmp_path):
    spark.createDataFrame([("b", PASSAGE)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def _texts(table):
    return Counter((r["doc_id"], r["text"]) for r in table.collect())


def test_filtering_stages_keep_unlike_texts_with_one_id(spark, rows, folder):
    clean = [(1, "one text about rivers", "a"), (1, "another, on bread and salt", "a"), (None, "third of them", "b"), (None, "fourth without id", None)]
    table = rows([*clean, (5, "12 34 56", "a"), (6, None, "a")])
    found = pipeline.known_language(spark, table, folder)
    assert found.columns == table.columns and _texts(found) == Counter(row[:2] for row in clean)
    assert {(r["score"], r["lang_pred"], r["copies"]) for r in found.collect()} == {("s", "p", 7)}
    assert _texts(pipeline.one_of_each_group(spark, rows([*clean, (9, clean[0][1], "a")]), folder)) == Counter(row[:2] for row in clean)
    leak = (7, f"before {PASSAGE.upper()} after", "a")
    assert _texts(pipeline.without_benchmarks(spark, rows([*clean, leak]), folder)) == Counter(row[:2] for row in clean)


def test_mix_repeats_rows_by_their_own_text(spark, rows, folder):
    table = rows([(i % 50, f"w{i} " * (1 + i % 7), "abc"[i % 3]) for i in range(300)])
    found = pipeline.mixed_sources(spark, table, folder)
    words = sum(len(r["text"].split()) for r in table.collect())
    assert found.columns == table.columns and max(_texts(found).values()) <= 2
    assert abs(sum(len(r["text"].split()) for r in found.collect()) - 1.5 * words) <= 20


def test_all_stages_follow_each_other(spark, rows, folder):
    texts = [(i, f"text {'abcdefghij'[i % 10] * 3} {'klmnopqrst'[i // 10] * 4} of its own", "ab"[i % 2]) for i in range(60)]
    rows([*texts, (100, texts[0][1], "a"), (101, PASSAGE, "a"), (102, "", "a")]).write.parquet(f"{folder}/documents.parquet")
    found = Counter(r["doc_id"] for r in pipeline.run(spark, folder).collect())
    assert set(found) <= set(range(60)) and sum(found.values()) > 60
