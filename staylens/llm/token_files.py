"""Token files compressed with a grammar, readable document by document.

Documents are encoded, put in ascending order of doc_id and cut into blocks. In each block
the most frequent pairs of neighbouring ids are replaced by new symbols, again and again
(Re-Pair). A block stores its rules, the remaining symbols and the number of ids that every
symbol stands for, so one document can be decoded without the rest of its block.

The files are Parquet with these columns: ``shard`` and ``block`` (blocks in order of
(shard, block) hold documents in order), ``start`` (ids before the block in its shard),
``doc_ids``, ``n_tokens``, and as little-endian unsigned 32-bit integers ``rules`` (two symbols
each), ``lengths`` (ids that each rule stands for) and ``symbols``. Symbols below ``first_rule``
are token ids; the others number the rules.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staylens.llm.byte_words import WordHasher, ranges, slices, text_bytes, word_spans

END_ID = 2
TOKENIZER_FILE = "byte_bpe_50k.json"
BLOCK_TOKENS = 1 << 20
# A rule takes as much space as three ids. Going on to pairs that only just save space makes files 2% smaller.
ROUNDS = 6
PAIRS_A_ROUND = 8192
LEAST_COUNT = 16
_TABLE_BITS = 20
_LONGEST_KEPT = 12
_SPACE = np.arange(256) == 32

FILE_SCHEMA = (
    "shard int, block int, start bigint, doc_ids array<bigint>, n_tokens array<bigint>, first_rule bigint, "
    "rules binary, lengths binary, symbols binary"
)


class PieceEncoder:
    """Encodes texts piece by piece and remembers the pieces.

    The tokenizer starts a new piece at every space that follows something other than white
    space, so a text's ids are those of its pieces, one after another, and most pieces recur. A table
    of fixed size holds the ids of the pieces met last, by a 64-bit hash.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.irregular = [*special, *(space + " " for space in map(chr, range(0x3001)) if space.isspace())]
        size = self.tokenizer.get_vocab_size()
        self.spaced = np.zeros(size, bool)  # ids that start with a space
        self.spaced[[id for token, id in self.tokenizer.get_vocab().items() if token.startswith("\u0120")]] = True
        self.hasher = WordHasher(31)
        self.keys, self.lengths = np.zeros(1 << _TABLE_BITS, np.uint64), np.zeros(1 << _TABLE_BITS, np.uint8)
        self.ids = np.zeros((1 << _TABLE_BITS, _LONGEST_KEPT), np.uint16 if size <= 1 << 16 else np.uint32)

    def _ids(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        return np.array([i for ids in found for i in ids], np.uint32), np.fromiter(map(len, found), np.int64, len(found))

    def encode(self, texts: pa.Array, end_id: int = END_ID) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all texts, each followed by ``end_id``; number of ids of each text)."""
        strings = [text or "" for text in texts.to_pylist()]
        # Texts with white space before a space, a space at an end or a special token's name are encoded as a whole.
        whole = np.array([x[:1] == " " or x[-1:] == " " or any(part in x for part in self.irregular) for x in strings], bool)
        data, offsets = text_bytes(pc.if_else(pa.array(whole), "", texts))
        start, end, first = word_spans(data, offsets, _SPACE)
        keys = self.hasher.words(data, start, end)
        openings = first[:-1][np.diff(first) > 0]
        keys[openings] = ~keys[openings]  # a text's first piece has no space before it
        keys, example, piece = np.unique(keys, return_index=True, return_inverse=True)
        slots = (keys >> np.uint64(64 - _TABLE_BITS)).view(np.int64)
        known = self.keys[slots] == keys
        length = np.where(known, self.lengths[slots], 0).astype(np.int64)
        new = np.flatnonzero(~known)
        content = data.tobytes()
        pieces = [content[a:b].decode() for a, b in zip(start[example[new]].tolist(), end[example[new]].tolist(), strict=True)]
        ids, length[new] = self._learn(pieces, np.isin(example[new], openings))
        known_ids = self.ids[slots[known]]
        pool = np.concatenate([known_ids[np.arange(_LONGEST_KEPT) < length[known, None]].astype(np.uint32), ids])
        order = np.concatenate([np.flatnonzero(known), new])
        at = np.empty(len(keys), np.int64)
        at[order] = np.cumsum(length[order]) - length[order]
        short = new[length[new] <= _LONGEST_KEPT]
        self.keys[slots[short]], self.lengths[slots[short]] = keys[short], length[short]
        column = np.arange(_LONGEST_KEPT)
        self.ids[slots[short]] = pool[np.minimum(at[short, None] + column, max(0, len(pool) - 1))] if len(short) else 0
        past = np.concatenate([[0], np.cumsum(length[piece])])[first[1:]]
        counts = np.diff(past, prepend=0)
        ids = pool[ranges(at[piece], length[piece])]
        if whole.any():
            irregular, counts[whole] = self._ids([text for text, x in zip(strings, whole, strict=True) if x])
            merged, own = np.empty(len(ids) + len(irregular), np.uint32), np.repeat(whole, counts)
            merged[own], merged[~own] = irregular, ids
            ids = merged
        return np.insert(ids, np.cumsum(counts), end_id), counts + 1

    def _learn(self, pieces: list[str], opening: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(ids, lengths) of new pieces: most are encoded as one text, which is cut at its spaces."""
        single = opening | np.fromiter((p[-1].isspace() for p in pieces), bool, len(pieces))
        length = np.zeros(len(pieces), np.int64)
        texts = [p if x else f" {p}" for p, x in zip(pieces, opening, strict=True)]
        alone, length[single] = self._ids([t for t, x in zip(texts, single, strict=True) if x])
        joined, _ = self._ids(["".join(t for t, x in zip(texts, single, strict=True) if not x)])
        length[~single] = np.diff(np.flatnonzero(self.spaced[joined]), append=len(joined))
        ids, own = np.zeros(int(length.sum()), np.uint32), np.repeat(single, length)
        ids[own], ids[~own] = alone, joined
        return ids, length


@lru_cache(maxsize=1)
def piece_encoder(path: str) -> PieceEncoder:
    """The process's encoder; tasks that follow each other in a worker share its pieces."""
    return PieceEncoder(path)


def _slots(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(codes, slots): each pair of neighbours as left << 32 | right, and a hash of it below 2**18."""
    codes = symbols[:-1] << np.uint64(32) | symbols[1:]
    return codes, (codes * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(46)).view(np.int64)


def compress(
    ids: np.ndarray, rounds: int = ROUNDS, pairs: int = PAIRS_A_ROUND, least: int = LEAST_COUNT
) -> tuple[int, np.ndarray, np.ndarray, np.ndarray]:
    """(first_rule, rules, lengths, symbols) of a sequence of ids.

    Each round replaces up to ``pairs`` pairs that occur ``least`` times or more. It stops early
    when there are none.
    """
    symbols = ids.astype(np.uint64)
    first_rule = int(symbols.max()) + 1 if len(symbols) else 0
    rules, lengths = [np.zeros((0, 2), np.uint64)], np.ones(first_rule, np.int64)
    for _ in range(rounds):
        codes, slots = _slots(symbols)
        # Only pairs in a slot with enough rows can be frequent, so only those are sorted.
        at = np.flatnonzero((np.bincount(slots, minlength=1 << 18) >= least)[slots])
        found, which, counts = np.unique(codes[at], return_inverse=True, return_counts=True)
        best = np.lexsort((found, -counts))[:pairs]
        best = best[counts[best] >= least]
        if not len(best):
            break
        chosen, number = found[best], np.full(len(found), -1)
        number[best] = np.arange(len(best))
        at, place = at[number[which] >= 0], number[which][number[which] >= 0]
        # Of pairs that overlap in a row, every second one is replaced, from the first on.
        fresh = np.flatnonzero(np.diff(at, prepend=-2) != 1)
        second = (np.arange(len(at)) - np.repeat(fresh, np.diff(fresh, append=len(at)))) % 2 == 1
        at, place = at[~second], place[~second]
        keep = np.ones(len(symbols), bool)
        keep[at + 1] = False
        symbols[at] = place + len(lengths)
        symbols = symbols[keep]
        rule = np.stack([chosen >> np.uint64(32), chosen & np.uint64(0xFFFFFFFF)], axis=1)
        rules.append(rule)
        lengths = np.concatenate([lengths, lengths[rule.astype(np.int64)].sum(axis=1)])
    return first_rule, np.concatenate(rules).astype("<u4"), lengths[first_rule:].astype("<u4"), symbols.astype("<u4")


class Block:
    """A compressed block that gives back any run of its ids."""

    def __init__(self, first_rule: int, rules: bytes, lengths: bytes, symbols: bytes):
        self.first_rule = first_rule
        rules, lengths = np.frombuffer(rules, "<u4").reshape(-1, 2), np.frombuffer(lengths, "<u4").astype(np.int64)
        self.symbols = np.frombuffer(symbols, "<u4").astype(np.int64)
        self.length = np.concatenate([np.ones(first_rule, np.int64), lengths])
        self.start = np.concatenate([np.arange(first_rule), first_rule + np.cumsum(lengths) - lengths])
        self.ids = np.zeros(first_rule + int(lengths.sum()), "<u4")
        self.ids[:first_rule] = np.arange(first_rule)
        for number, (left, right) in enumerate(rules, first_rule):
            at, half = self.start[number], self.length[left]
            self.ids[at : at + half] = self.ids[self.start[left] : self.start[left] + half]
            self.ids[at + half : at + self.length[number]] = self.ids[self.start[right] : self.start[right] + self.length[right]]
        self.past = np.cumsum(self.length[self.symbols])

    def read(self, start: int, count: int) -> np.ndarray:
        """Ids ``start`` to ``start + count``, decoding only the symbols that hold them."""
        if count <= 0:
            return np.zeros(0, "<u4")
        low, high = np.searchsorted(self.past, [start, start + count - 1], "right")
        symbols = self.symbols[low : high + 1]
        ids = self.ids[ranges(self.start[symbols], self.length[symbols])]
        skipped = start - (self.past[low - 1] if low else 0)
        return ids[skipped : skipped + count]


def _encode_partition(path: str, end_id: int, block_tokens: int):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encoder, shard = piece_encoder(path), TaskContext.get().partitionId()
        schema = pa.schema(
            [("shard", pa.int32()), ("block", pa.int32()), ("start", pa.int64()), ("doc_ids", pa.list_(pa.int64()))]
            + [("n_tokens", pa.list_(pa.int64())), ("first_rule", pa.int64())]
            + [(name, pa.binary()) for name in ("rules", "lengths", "symbols")]
        )
        block, start, held, doc_ids, counts = 0, 0, [], [], []

        def packed() -> pa.RecordBatch:
            first_rule, *parts = compress(np.concatenate(held))
            row = [shard, block, start, doc_ids, counts, first_rule, *(part.tobytes() for part in parts)]
            return pa.RecordBatch.from_pylist([dict(zip(schema.names, row, strict=True))], schema)

        for part in slices(batches, "text", 2 << 20):
            ids, lengths = encoder.encode(part.column("text"), end_id)
            held.append(ids)
            doc_ids += part.column("doc_id").to_pylist()
            counts += lengths.tolist()
            if sum(counts) >= block_tokens:
                yield packed()
                block, start, held, doc_ids, counts = block + 1, start + sum(counts), [], [], []
        if held:
            yield packed()

    return encode


def write_token_files(
    documents: DataFrame, tokenizer: str, path: str, end_id: int = END_ID, block_tokens: int = BLOCK_TOKENS
) -> None:
    """Encodes every text and stores the ids at ``path``, in ascending order of doc_id.

    A NULL text is an empty one and leaves only its end id. Rows with the same doc_id follow
    each other, NULL ids come first. An empty table gives files without rows.
    """
    ordered = documents.select(F.col("doc_id").cast("bigint"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(_encode_partition(tokenizer, end_id, block_tokens), FILE_SCHEMA).write.parquet(path)


def _decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            block = Block(row["first_rule"], row["rules"], row["lengths"], row["symbols"])
            counts = np.array(row["n_tokens"], np.int64)
            past = np.cumsum(counts)
            ids = block.read(0, int(past[-1]))
            sums = [zlib.crc32(ids[end - count : end]) for end, count in zip(past, counts, strict=True)]
            yield pa.record_batch(
                {
                    "doc_id": pa.array(row["doc_ids"], pa.int64()),
                    "shard": pa.array([row["shard"]] * len(counts), pa.int32()),
                    "start": pa.array(row["start"] + past - counts),
                    "n_tokens": pa.array(counts),
                    "ids_crc32": pa.array(sums, pa.int64()),
                }
            )


def token_file_index(spark: SparkSession, path: str) -> DataFrame:
    """Decodes token files: doc_id, start (ids of all documents before), n_tokens and ids_crc32."""
    files = spark.read.schema(FILE_SCHEMA).parquet(path)
    documents = files.mapInArrow(_decoded, "doc_id bigint, shard int, start bigint, n_tokens bigint, ids_crc32 bigint")
    # One row for each shard, so the running total over all of them is small.
    ends = files.groupBy("shard").agg(F.max(F.col("start") + F.aggregate("n_tokens", F.lit(0).cast("bigint"), lambda a, b: a + b)).alias("ids"))
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    ends = ends.select("shard", F.coalesce(F.sum("ids").over(earlier), F.lit(0)).alias("_before"))
    return documents.join(ends, "shard").select(
        "doc_id", (F.col("start") + F.col("_before")).alias("start"), "n_tokens", "ids_crc32"
    )
