"""Removal of passages that occur earlier in the corpus, by seed and extend.

Every stretch of twenty words is represented by the smallest hash among its runs of five words
(winnowing), so equal stretches always have the same anchor. Anchors that occur in two texts, or
twice in one, are the seeds. Only stretches around a seed are looked at further: each seed is
extended to both sides by comparing the hashes of all stretches that hold it, and stretches
next to each other that occur earlier merge into maximal repeats.

Equal texts are set apart first: all but the earliest are repeats from end to end.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylens.llm.byte_words import WHITESPACE, WordHasher, mix, slices, text_bytes, word_spans
from staylens.sources.catalog import new_work_dir

WINDOW_WORDS = 20
ANCHOR_WORDS = 5
_HELD = 1_000_000


def _stretches(batch: pa.RecordBatch, hasher: WordHasher, window: int) -> tuple[np.ndarray, ...]:
    """(text, start, anchor, place, at, words) of all stretches of a batch.

    ``text`` is the row, ``start`` the first word in it and ``at`` the same word among the batch's
    ``words`` (hashes); ``place`` is where the first of the stretch's smallest runs of words begins.
    """
    data, offsets = text_bytes(batch.column("text"))
    begin, end, first = word_spans(data, offsets, WHITESPACE)
    words = hasher.words(data, begin, end)
    runs = hasher.runs(words, ANCHOR_WORDS)
    place, covered, count = np.arange(len(runs)), 1, window - ANCHOR_WORDS + 1
    while covered < count and len(place):  # the smallest of ever longer rows of neighbours
        step = min(covered, count - covered)
        left, right = place[:-step], place[step:]
        place, covered = np.where(runs[right] < runs[left], right, left), covered + step
    total = np.maximum(np.diff(first) - window + 1, 0)
    text = np.repeat(np.arange(len(total)), total)
    start = np.arange(len(text)) - np.repeat(np.cumsum(total) - total, total)
    at = start + first[text]
    return text, start, runs[place[at]], place[at], at, words


def _anchors(window: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(23)
        for batch in slices(batches, "text"):
            text, _, anchor, place, _, _ = _stretches(batch, hasher, window)
            chosen = np.flatnonzero(np.diff(place, prepend=-1))
            text, anchor = text[chosen], anchor[chosen]
            order = np.lexsort((anchor, text))
            text, anchor = text[order], anchor[order]
            fresh = np.ones(len(text), bool)
            fresh[1:] = (text[1:] != text[:-1]) | (anchor[1:] != anchor[:-1])
            fresh = np.flatnonzero(fresh)
            again = np.diff(fresh, append=len(text)) > 1
            keys = np.array(batch.column("text_a"), np.int64)[text[fresh]]
            yield pa.record_batch({"text_a": keys, "anchor": anchor[fresh].view(np.int64), "again": again})

    return find


def _candidates(window: int):
    """Hashes of the stretches that hold a seed, the earliest of equal ones only.

    Others are known to be repeats at once. So however often a stretch occurs, few rows with its
    hash leave a task.
    """

    def settle(held: list[tuple]) -> pa.RecordBatch:
        key_a, key_b, doc_id, start = (np.concatenate(x) for x in zip(*held, strict=True))
        order = np.lexsort((start, doc_id, key_b, key_a))
        key_a, key_b, doc_id, start = key_a[order], key_b[order], doc_id[order], start[order]
        same = np.zeros(len(order), bool)
        same[1:] = (key_a[1:] == key_a[:-1]) & (key_b[1:] == key_b[:-1])
        first = np.flatnonzero(~same)
        own = np.repeat(first, np.diff(first, append=len(same)))
        same &= (doc_id != doc_id[own]) | (start != start[own])
        later = np.flatnonzero(same)
        later = later[np.lexsort((start[later], doc_id[later]))]
        gap = (np.diff(doc_id[later], prepend=-1) != 0) | (np.diff(start[later], prepend=-9) > 1)
        run = np.flatnonzero(gap | (np.arange(len(later)) == 0))
        end = start[later[np.append(run[1:], len(later)) - 1]] if len(later) else start[:0]
        head = later[run]
        rows = np.concatenate([first, head])
        known = np.concatenate([np.zeros(len(first), np.int32), end - start[head] + 1])  # length of a repeat
        key_a = np.where(known > 0, mix(key_a[rows] + doc_id[rows].view(np.uint64)), key_a[rows])
        columns = [key_a.view(np.int64), key_b[rows], doc_id[rows], start[rows], known.astype(np.int32)]
        order = np.lexsort((start[rows], doc_id[rows]))  # neighbours compress well in the shuffle
        names = ("key_a", "key_b", "first", "start", "known")
        return pa.record_batch({name: column[order] for name, column in zip(names, columns, strict=True)})

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, check, held = WordHasher(23), WordHasher(29), []
        for batch in slices(batches, "text"):
            text, start, anchor, _, at, words = _stretches(batch, hasher, window)
            seeds = batch.column("seeds")
            owner = mix(np.repeat(np.arange(len(seeds)), np.diff(np.array(seeds.offsets))).astype(np.uint64))
            seeds = np.array(seeds.flatten(), np.int64).view(np.uint64)
            seeded = np.flatnonzero(np.isin(anchor ^ mix(text.astype(np.uint64)), seeds ^ owner))
            key_a, key_b = hasher.runs(words, window)[at[seeded]], check.runs(words, window)[at[seeded]]
            doc_id = np.array(batch.column("place"), np.int64)[text[seeded]]
            held.append((key_a, (key_b >> np.uint64(33)).astype(np.int32), doc_id, start[seeded].astype(np.int32)))
            if sum(len(x[0]) for x in held) > _HELD:
                yield settle(held)
                held = []
        if held:
            yield settle(held)

    return find


def _without(window: int, kept: list[str]):
    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            texts, totals, removed = [], [], []
            rows = (batch.column(c).to_pylist() for c in ("text", "copied", "repeats"))
            for text, copied, repeats in zip(*rows, strict=True):
                words = (text or "").encode().split()
                totals.append(len(words))
                if copied and len(words) >= window:
                    words = []
                elif repeats:
                    change = np.zeros(len(words) + 1, np.int64)
                    for repeat in repeats:
                        start, count = repeat >> 32, repeat & 0xFFFFFFFF
                        change[start] += 1
                        change[start + count + window - 1] -= 1
                    words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
                removed.append(totals[-1] - len(words))
                texts.append(b" ".join(words).decode())
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), pa.array(texts, pa.string()), pa.array(totals, pa.int64()), pa.array(removed, pa.int64())],
                [*kept, "kept", "n_words", "n_removed"],
            )

    return remove


def drop_repeated_passages(documents: DataFrame, window: int = WINDOW_WORDS, path: str | None = None) -> DataFrame:
    """Removes every word inside a run of ``window`` words that also starts earlier.

    Earlier means in a document with a smaller doc_id, or before in the same one, judged on the
    texts as given; a NULL doc_id comes last. Returns doc_id, kept (the other words with one space between them), n_words and
    n_removed. Words are separated by ASCII white space; a NULL text has none. Rows that agree in
    doc_id and text are the same document and don't repeat each other; an empty table gives none.
    ``path`` is a shared folder for the anchors, new by default.
    """
    spark = documents.sparkSession
    text = F.coalesce("text", F.lit(""))
    # Both joins below shuffle the same columns by the same keys, so texts are shuffled once.
    last = F.lit((1 << 63) - 1)
    documents = documents.select(
        F.coalesce(F.col("doc_id").cast("bigint"), last).alias("place"), text.alias("text"), F.xxhash64(text).alias("text_a"), F.xxhash64(F.lit(1), text).alias("text_b")
    )
    path = os.path.join(path or new_work_dir(spark, "passages"), "anchors")
    documents.select("text", "text_a").mapInArrow(_anchors(window), "text_a bigint, anchor bigint, again boolean").write.parquet(path)
    anchors = spark.read.parquet(path)
    seeds = (
        anchors.groupBy("anchor")
        .agg(F.min("text_a").alias("low"), F.max("text_a").alias("high"), F.max("again").alias("again"))
        .where("low < high OR again")
        .select("anchor")
    )
    seeds = anchors.join(seeds, "anchor").groupBy("text_a").agg(F.collect_set("anchor").alias("seeds"))
    texts = documents.groupBy("text_a", "text_b").agg(F.min("place").alias("first"))
    key = ["text_a", "text_b"]
    originals = documents.join(texts.join(seeds, "text_a"), key).where(F.col("place") <= F.col("first"))
    found = originals.select("place", "text", "seeds").mapInArrow(
        _candidates(window), "key_a bigint, key_b int, first bigint, start int, known int"
    )
    earliest = F.min(F.struct("first", "start")).over(Window.partitionBy("key_a", "key_b"))
    # First stretch and number of stretches in one number, as there may be a row for each stretch.
    span = F.shiftleft(F.col("start").cast("bigint"), 32) + F.greatest("known", F.lit(1))
    repeats = (
        found.withColumn("earliest", earliest)
        .where((F.col("known") > 0) | (F.struct("first", "start") != F.col("earliest")))
        .groupBy("first")
        .agg(F.collect_list(span).alias("repeats"))
    )
    judged = documents.join(texts.join(repeats, "first", "left"), key, "left").select(
        F.nullif("place", last).alias("doc_id"), "text", (F.col("place") > F.col("first")).alias("copied"), "repeats"
    )
    return judged.mapInArrow(_without(window, ["doc_id"]), "doc_id bigint, kept string, n_words bigint, n_removed bigint")
