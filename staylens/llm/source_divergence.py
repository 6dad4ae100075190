"""How far the vocabularies of a corpus' sources differ, per language.

Every partition folds whole documents into one stripe for each term: in how many documents it is and how
often each source uses it. Stripes that outgrow the task's share of memory are spilled to the shuffle,
which merges all stripes of a term. A merged stripe knows the term's frequency in every source, so
it gives its part of all divergences by itself, and those only have to be added up.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LEAST_DOCUMENTS = 10
TOP_TERMS = 10
HELD_COUNTS = 400_000
SCALE = 1_000_000_000
# Letters A to Z and everything beyond ASCII, in the bytes of a text.
TERM = re.compile(rb"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def _folded(held: int):
    """Stripes of (lang, term, source, occurrences, documents), one row for each source of a stripe."""

    def spill(stripes: dict) -> Iterator[pa.RecordBatch]:
        for (lang, source), (occurrences, documents) in stripes.items():
            terms = list(occurrences)
            for low in range(0, len(terms), 50_000):
                own = terms[low : low + 50_000]
                counts = [np.fromiter((count[term] for term in own), np.int64, len(own)) for count in (occurrences, documents)]
                yield pa.RecordBatch.from_arrays(
                    [pa.repeat(lang, len(own)), pa.array(own).cast(pa.string()), pa.repeat(source, len(own)), *map(pa.array, counts)],
                    ["lang", "term", "source", "occurrences", "documents"],
                )

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stripes: dict = {}
        size = 0
        for batch in batches:
            texts = batch.column("text").cast(pa.binary())
            for text, lang, source in zip(texts, *(batch.column(c).to_pylist() for c in ("lang", "source")), strict=True):
                terms = TERM.findall(text.as_py().lower())  # bytes change case in ASCII only
                occurrences, documents = stripes.setdefault((lang, source), (Counter(), Counter()))
                before = len(occurrences)
                occurrences.update(terms)
                documents.update(set(terms))
                size += len(occurrences) - before
                if size > held:
                    yield from spill(stripes)
                    stripes, size = {}, 0
        yield from spill(stripes)

    return fold


def term_stripes(documents: DataFrame, least_documents: int = LEAST_DOCUMENTS, held: int = HELD_COUNTS) -> DataFrame:
    """(lang, term, counts): how often each source uses each term that enough documents of its language hold.

    ``documents`` has text, lang and source without NULLs. ``counts`` is an array of (source, n).
    ``held`` is the number of counts that a task keeps in memory before it spills them.
    """
    kind = "lang string, term string, source string, occurrences bigint, documents bigint"
    parts = documents.select("text", "lang", "source").mapInArrow(_folded(held), kind)
    merged = parts.groupBy("lang", "term", "source").agg(F.sum("occurrences").alias("n"), F.sum("documents").alias("documents"))
    stripes = merged.groupBy("lang", "term").agg(F.sum("documents").alias("documents"), F.collect_list(F.struct("source", "n")).alias("counts"))
    return stripes.where(F.col("documents") >= least_documents).select("lang", "term", "counts")


def smoothed_share(count: np.ndarray, total: np.ndarray, terms: int) -> np.ndarray:
    """1 + (count + 2) / (total + 2 * terms) in billionths, rounded down; exact for counts up to 10**15."""
    rest, whole, share = count + 2, total + 2 * terms, 0
    for _ in range(3):  # three decimals at a time, so that nothing outgrows 64 bits
        share, rest = share * 1000 + rest * 1000 // whole, rest * 1000 % whole
    return share + 1


def divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def _diverging(languages: dict, top_terms: int):
    """Rows (lang, source, part, item, value): summed over terms for pairs of sources, and for each top term.

    ``languages`` has the sources of each language in order, their numbers of terms, and the vocabulary's
    size. Of a source's terms in a batch only those that can be among its top ones are kept.
    """

    def diverge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs: dict = {}
        for batch in batches:
            lang = batch.column("lang").dictionary_encode()
            lists = batch.column("counts")
            row = np.repeat(np.arange(len(lists)), np.asarray(lists.value_lengths()))
            used, n = lists.flatten().field("source"), np.asarray(lists.flatten().field("n"))
            for code, name in enumerate(lang.dictionary.to_pylist()):
                sources, totals, size = languages[name]
                own = np.flatnonzero(np.asarray(lang.indices) == code)
                at = np.full(len(lists), -1)
                at[own] = np.arange(len(own))
                here = at[row] >= 0
                counts = np.zeros((len(own), len(sources)), np.int64)
                column = pa.compute.index_in(used.filter(pa.array(here)), pa.array(sources))
                counts[at[row[here]], np.asarray(column)] = n[here]
                p = smoothed_share(counts, totals, size)
                q = smoothed_share(counts.sum(axis=1), totals.sum(), size)[:, None]
                sums = np.stack([divergence(p, p[:, i : i + 1]).sum(axis=0) for i in range(len(sources))])
                pairs[name] = pairs.get(name, 0) + sums
                value = np.where((counts > 0) & (p > q), divergence(p, q), -1)
                last = np.partition(value, -top_terms, axis=0)[-top_terms] if len(own) > top_terms else 0
                term, source = np.nonzero(value >= np.maximum(last, 0))
                terms = batch.column("term").take(pa.array(own[term]))
                yield _rows(name, pa.array(sources).take(pa.array(source)), "term", terms, value[term, source])
        for name, sums in pairs.items():
            sources = pa.array(languages[name][0])
            source, other = np.nonzero(~np.eye(len(sources), dtype=bool))
            yield _rows(name, sources.take(pa.array(source)), "pair", sources.take(pa.array(other)), sums[source, other])

    return diverge


def _rows(lang: str, source: pa.Array, part: str, item: pa.Array, value: np.ndarray) -> pa.RecordBatch:
    columns = [pa.repeat(lang, len(value)), source, pa.repeat(part, len(value)), item, pa.array(value, pa.int64())]
    return pa.RecordBatch.from_arrays(columns, ["lang", "source", "part", "item", "value"])


def source_divergences(
    documents: DataFrame, least_documents: int = LEAST_DOCUMENTS, top_terms: int = TOP_TERMS, held: int = HELD_COUNTS
) -> DataFrame:
    """(lang, source, part, item, value, rank): how each source differs from the others of its language.

    A language's vocabulary are the terms in ``least_documents`` of its documents or more. With p and q
    the smoothed shares of a term in two places, in billionths, its divergence is (p - q)² / (p + q).
    Rows of part ``pair`` have another source as item and the sum over the vocabulary as value. Rows of
    part ``term`` have the ``top_terms`` terms that the source uses more than its language does, by
    their divergence from the language. Ranks go by value, then by item. All numbers are exact.

    NULLs in text, lang and source count as empty strings. Repeated rows all count. A source
    without any term still has its pairs; an empty table gives no rows. The result has a row for every pair of
    sources of a language, so the sources of a language are few enough for a task to hold that table.
    """
    texts = documents.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("text", "lang", "source")))
    stripes = term_stripes(texts, least_documents, held).checkpoint()
    groups = texts.select("lang", "source").distinct().checkpoint()
    counted = stripes.select("lang", F.explode("counts").alias("c")).groupBy("lang", "c.source").agg(F.sum("c.n").alias("n"))
    sizes = {row["lang"]: row["n"] for row in stripes.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    languages: dict = {}
    for row in groups.join(counted, ["lang", "source"], "left").orderBy("lang", "source").collect():
        sources, totals = languages.setdefault(row["lang"], ([], []))
        sources.append(row["source"])
        totals.append(row["n"] or 0)
    languages = {lang: (names, np.array(totals), sizes.get(lang, 0)) for lang, (names, totals) in languages.items()}
    kind = "lang string, source string, part string, item string, value bigint"
    others = groups.withColumnRenamed("source", "item")
    unlike = groups.join(others, "lang").where("source != item").select("lang", "source", F.lit("pair").alias("part"), "item", F.lit(0).cast("bigint").alias("value"))
    values = stripes.mapInArrow(_diverging(languages, top_terms), kind).union(unlike)
    summed = values.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return summed.withColumn("rank", F.row_number().over(order)).where((F.col("part") == "pair") | (F.col("rank") <= top_terms))
