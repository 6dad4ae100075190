"""Benchmark passages in documents, found with Wu-Manber multi-pattern search.

Texts become lower-case words with one space between them. The patterns are all runs of ten
words of the benchmark items. A table over blocks of a few bytes says how far a search window
may move without missing a pattern; where it may not move, the window's last and first block
select the patterns, which are then compared byte by byte. Many stretches of a batch are
searched side by side, so each step is one numpy operation over all of them.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.llm.byte_words import LOWER, PUNCTUATION, ranges, slices, text_bytes, word_spans

WINDOW_WORDS = 10
MAX_BLOCK_BYTES = 4 << 20
_WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_TABLE_BITS = 18
_STRETCH = 4096


def benchmark_windows(items: Iterable[tuple], window: int = WINDOW_WORDS) -> dict[bytes, set[str]]:
    """Item ids by window: words with a space after each. A NULL id is left out of them. An item shorter than a window is one itself."""
    found = defaultdict(set)
    for item_id, text in items:
        words = _WORD.findall((text or "").encode().lower())
        for start in range(max(1, len(words) - window + 1) if words else 0):
            found[b" ".join(words[start : start + window]) + b" "].update([] if item_id is None else [str(item_id)])
    return found


def _hashed(blocks: np.ndarray) -> np.ndarray:
    return (blocks * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - _TABLE_BITS)).view(np.int64)


class Patterns:
    """Search tables for patterns of at least ``least`` bytes; only their first ``least`` bytes matter here."""

    def __init__(self, patterns: list[bytes]):
        self.least = min(min(map(len, patterns)), 250)
        self.block = min(8, max(1, self.least // 2))
        self.mask = np.uint64((1 << 8 * self.block) - 1)
        self.shift = np.full(1 << _TABLE_BITS, self.least - self.block + 1, np.uint8)
        starts = np.frombuffer(b"".join(p[: self.least] for p in patterns), np.uint8).reshape(-1, self.least)
        for at in range(self.least - self.block + 1):
            block = np.zeros((len(patterns), 8), np.uint8)
            block[:, : self.block] = starts[:, at : at + self.block]
            slots = _hashed(block.view("<u8").ravel())
            self.shift[slots] = np.minimum(self.shift[slots], self.least - self.block - at)
            if at == 0:
                first = slots
        self.buckets = defaultdict(list)
        for pattern, key in zip(patterns, (first << _TABLE_BITS | slots).tolist(), strict=True):
            self.buckets[key].append(pattern)
        self.selected = np.zeros(1 << _TABLE_BITS, bool)
        self.selected[_hashed((first << _TABLE_BITS | slots).view(np.uint64))] = True

    def search(self, text: np.ndarray) -> Iterator[tuple[int, bytes]]:
        """(byte position, pattern) of every occurrence in an array of bytes."""
        size = len(text)
        if size < self.least:
            return
        raw = np.concatenate([text, np.zeros(8, np.uint8)])
        words = np.ndarray(size, "<u8", raw, strides=(1,))  # the eight bytes from each position on
        at = np.arange(0, size - self.least + 1, _STRETCH)
        past = np.minimum(at + _STRETCH, size - self.least + 1)
        stops, tail = [], self.least - self.block
        while len(at):
            shift = self.shift[_hashed(words[at + tail] & self.mask)]
            stops.append(at[shift == 0])
            at = at + np.maximum(shift, 1)
            if (over := at >= past).any():
                at, past = at[~over], past[~over]
        stops = np.concatenate(stops)
        keys = _hashed(words[stops] & self.mask) << _TABLE_BITS | _hashed(words[stops + tail] & self.mask)
        chosen = self.selected[_hashed(keys.view(np.uint64))]
        content = raw.tobytes()
        for start, key in zip(stops[chosen].tolist(), keys[chosen].tolist(), strict=True):
            for pattern in self.buckets.get(key, ()):
                if content.startswith(pattern, start):
                    yield start, pattern


def pattern_groups(windows: Iterable[bytes]) -> list[Patterns]:
    """Tables by length, as one short pattern would keep the search of all others from moving on."""
    by_length = defaultdict(list)
    for pattern in sorted(windows):
        by_length[0 if len(pattern) >= 24 else 1 if len(pattern) >= 10 else len(pattern)].append(pattern)
    return [Patterns(group) for group in by_length.values()]


def plain_text(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(lower-case words with a space after each, byte position of each word)."""
    length = end - start + 1
    past = np.cumsum(length)
    text = LOWER[np.append(data, 32)[ranges(start, length)]]
    text[past - 1] = 32
    return text, past - length


FOUND = "_found struct<n_words: bigint, spans: array<struct<start: bigint, past: bigint>>, items: array<string>>"


def _scan(windows: dict[bytes, set[str]], groups: list[Patterns], batch: pa.RecordBatch) -> list[dict]:
    """What each text of a batch holds, with what earlier searches found in it."""
    data, offsets = text_bytes(batch.column("text"))
    start, end, first = word_spans(data, offsets, PUNCTUATION)
    text, at = plain_text(data, start, end)
    change, items = np.zeros(len(start) + 1, np.int64), defaultdict(set)
    for group in groups:
        for position, pattern in group.search(text):
            word = int(np.searchsorted(at, position))
            document = int(np.searchsorted(first, word, "right")) - 1
            past = word + pattern.count(b" ")
            if word < len(at) and at[word] == position and past <= first[document + 1]:
                change[word] += 1
                change[past] -= 1
                items[document] |= windows[pattern]
    if "_found" in batch.schema.names:
        for document, earlier in enumerate(batch.column("_found").to_pylist()):
            for span in earlier["spans"]:
                change[first[document] + span["start"]] += 1
                change[first[document] + span["past"]] -= 1
                items[document].update(earlier["items"])
    hit = np.cumsum(change) > 0
    found = [{"n_words": n, "spans": [], "items": []} for n in np.diff(first).tolist()]
    for document, ids in items.items():
        own = np.diff(hit[first[document] : first[document + 1]].astype(np.int8), prepend=0, append=0)
        edges = np.flatnonzero(own).tolist()
        spans = [{"start": a, "past": b} for a, b in zip(edges[::2], edges[1::2], strict=True)]
        found[document] |= {"spans": spans, "items": sorted(ids)}
    return found


def _search(windows, groups, kept: list[str]):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.struct(
            [("n_words", pa.int64()), ("spans", pa.list_(pa.struct([("start", pa.int64()), ("past", pa.int64())])))]
            + [("items", pa.list_(pa.string()))]
        )
        for batch in slices(batches, "text"):
            found = pa.array(_scan(windows.value, groups.value, batch), kind)
            yield pa.RecordBatch.from_arrays([*(batch.column(name) for name in kept), found], [*kept, "_found"])

    return search


def _searched(documents: DataFrame, benchmark: DataFrame, keep: list[str]) -> DataFrame:
    total = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = total // MAX_BLOCK_BYTES + 1
    context = documents.sparkSession.sparkContext
    kinds = {field.name: field.dataType.simpleString() for field in documents.schema.fields}
    result = documents.select(*dict.fromkeys([*keep, "text"]))
    for block in range(blocks):
        own = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).select("item_id", "text")
        windows = dict(benchmark_windows((row[0], row[1]) for row in own.toLocalIterator()))
        kept = keep if block == blocks - 1 else list(dict.fromkeys([*keep, "text"]))
        search = _search(context.broadcast(windows), context.broadcast(pattern_groups(windows)), kept)
        result = result.mapInArrow(search, ", ".join([*(f"`{name}` {kinds[name]}" for name in kept), FOUND]))
    return result


def find_benchmark_text(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Finds runs of ten benchmark words in whole documents.

    Returns doc_id, n_words, spans (the runs of hit words; ``start`` counts from 0, ``past`` is the
    word after), items (ids of the benchmark items found, as sorted strings), n_hit (words inside
    any occurrence) and contaminated. A NULL text has no words. Rows are judged one by one;
    without benchmark items nothing is hit.

    Every task holds the benchmark's windows. A benchmark of more than ``MAX_BLOCK_BYTES`` is
    searched for in several blocks, one after another.
    """
    found = _searched(documents, benchmark, ["doc_id"]).select("doc_id", "_found.*")
    words = F.aggregate("spans", F.lit(0).cast("bigint"), lambda total, span: total + span["past"] - span["start"])
    return found.withColumn("n_hit", words).withColumn("contaminated", F.col("n_hit") > 0)


def without_benchmark_text(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents in which ``find_benchmark_text`` finds nothing, with all their columns."""
    found = _searched(documents, benchmark, documents.columns)
    return found.where(F.size("_found.spans") == 0).select(*documents.columns)
