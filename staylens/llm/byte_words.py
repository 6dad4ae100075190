"""Words of Arrow text columns as numpy arrays: positions, hashes and rolling window hashes.

A batch of texts is one run of UTF-8 bytes with an offset per text, so words are found and
hashed for the whole batch at once. Separators are single ASCII bytes, which never occur
inside a longer UTF-8 sequence.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

WHITESPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
# Word characters are ASCII letters and digits and everything beyond ASCII.
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], dtype=np.uint8)

_HASH_SPAN = 1 << 18


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(UTF-8 bytes of all texts, offsets with one more entry than texts); NULL counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cuts batches into runs of rows with about ``limit`` bytes of text, one row at least."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, offsets = text_bytes(batch.column(column))
        start = 0
        while start < batch.num_rows:
            end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1)
            yield batch.slice(start, end - start)
            start = end


def word_spans(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray) -> tuple:
    """(start, end, first): byte span of each word, and the index of each text's first word.

    ``first`` has one more entry than texts, so text i holds words first[i] to first[i + 1].
    """
    inside = ~separators[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    begins = inside.copy()
    begins[1:] &= ~inside[:-1] | edge[1:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | edge[1:-1]
    start = np.flatnonzero(begins)
    return start, np.flatnonzero(ends) + 1, np.searchsorted(start, offsets)


def mix(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit integers one to one, so that close inputs give unrelated outputs."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 to n of an odd number modulo 2**64, and their inverses."""
    up, down = np.full(n + 1, base, np.uint64), np.full(n + 1, pow(base, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


class WordHasher:
    """64-bit hashes of words and of runs of words; two seeds give independent hashes."""

    def __init__(self, seed: int, fold_case: bool = False):
        random = np.random.default_rng(seed)
        self.values = random.integers(1, 1 << 63, 256, dtype=np.uint64)
        if fold_case:
            self.values = self.values[LOWER]
        self.base, self.run_base = (int(x) | 1 for x in random.integers(1 << 40, 1 << 63, 2))
        self.up, self.down = _powers(self.base, _HASH_SPAN)

    def words(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """One hash per word. Words are hashed in blocks, so memory follows the longest word at most."""
        out = np.empty(len(start), np.uint64)
        at = 0
        while at < len(start):
            low = start[at]
            to = max(at + 1, int(np.searchsorted(end, low + _HASH_SPAN, "right")))
            span = int(end[to - 1] - low)
            up, down = (self.up, self.down) if span <= _HASH_SPAN else _powers(self.base, span)
            sums = np.zeros(span + 1, np.uint64)
            np.cumsum(self.values[data[low : low + span]] * up[:span], out=sums[1:])
            first = start[at:to] - low
            out[at:to] = (sums[end[at:to] - low] - sums[first]) * down[first]
            at = to
        return mix(out)

    def runs(self, words: np.ndarray, length: int) -> np.ndarray:
        """A hash for each run of ``length`` consecutive words, by its first word."""
        if len(words) < length:
            return np.zeros(0, np.uint64)
        up, down = _powers(self.run_base, len(words))
        sums = np.zeros(len(words) + 1, np.uint64)
        np.cumsum(words * up[:-1], out=sums[1:])
        return mix((sums[length:] - sums[:-length]) * down[: len(words) - length + 1])


def ranges(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The integers start[i] to start[i] + length[i] of every i, one after another."""
    length = np.asarray(length, np.int64)
    shift = np.asarray(start, np.int64) - (np.cumsum(length) - length)
    return np.arange(int(length.sum()), dtype=np.int64) + np.repeat(shift, length)
