"""Near-duplicate documents by Order MinHash, verified by banded alignment.

A text's runs of five words are labelled with their number of occurrence. Each of several
random orders picks the few smallest of them, which are then put back in the order of the text
and hashed together. Texts that agree in such a sketch share passages in the same order, as
texts a few edits apart do. Documents with a sketch in common are aligned word by word within the
band that the wanted similarity allows.

Equal texts are one class from the start. Documents with a common sketch are compared with two of
them, the shortest and a random one, rather than all with each other, so a group of copies
falls together in one pass, however large it is. Where more documents share a sketch, as when thousands
quote one passage, two of them may be alike and yet unlike both. Each document that found no match
there is sketched once more without the word runs that it has in common with those two. What is left of it
is rare, and similar documents mostly still agree in it.

Where documents with a common sketch are in several classes even then, all of them are compared across
these classes. Large groups are cut into blocks and each task takes two of them, so its memory is bounded. Counts
of common words rule out most pairs before any is aligned.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.llm.byte_words import PUNCTUATION, WordHasher, mix, slices, text_bytes, word_spans
from staylens.operators.components import link_components

SHINGLE_WORDS = 5
SIMILARITY = 0.8
SKETCHES = 24
SAMPLED = 3
BLOCK_WORDS = 1 << 20
FEW_ROWS = 1_000_000


def labelled_shingles(
    words: np.ndarray, first: np.ndarray, hasher: WordHasher, longest: int = SHINGLE_WORDS
) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, first): the hashes of every text's runs of ``longest`` words with their occurrence number.

    A text of fewer words is one run.
    """
    count = np.diff(first)
    size = np.minimum(count, longest)
    total = np.where(count > 0, count - size + 1, 0)
    past = np.concatenate([[0], np.cumsum(total)])
    text = np.repeat(np.arange(len(count)), total)
    start = np.arange(past[-1]) - past[:-1][text] + first[:-1][text]
    runs = np.zeros(len(start), np.uint64)
    for length in np.unique(size[count > 0]):
        own = size[text] == length
        runs[own] = hasher.runs(words, int(length))[start[own]]
    order = np.lexsort((runs, text))  # stable, so equal runs keep the order of the text
    fresh = np.ones(len(order), bool)
    fresh[1:] = (np.diff(runs[order]) != 0) | (np.diff(text[order]) != 0)
    group = np.flatnonzero(fresh)
    occurrence = np.empty(len(order), np.int64)
    occurrence[order] = np.arange(len(order)) - np.repeat(group, np.diff(group, append=len(order)))
    return mix(runs + occurrence.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), past


def order_min_hash(shingles: np.ndarray, factors: np.ndarray, sampled: int = SAMPLED) -> np.ndarray:
    """One sketch for each factor: a hash of the ``sampled`` smallest shingles in text order."""
    sketch = np.arange(1, len(factors) + 1, dtype=np.uint64)
    rows = max(1, (1 << 18) // max(1, len(shingles)))
    for low in range(0, len(factors), rows):
        ranks = shingles * factors[low : low + rows, None]
        if len(shingles) > sampled:
            chosen = np.sort(np.argpartition(ranks, sampled, axis=1)[:, :sampled], axis=1)
        else:
            chosen = np.broadcast_to(np.arange(len(shingles)), ranks.shape)
        for column in chosen.T:
            sketch[low : low + rows] = mix(sketch[low : low + rows] * np.uint64(31) + shingles[column])
    return sketch


def _factors(sketches: int, seed: int) -> np.ndarray:
    return np.random.default_rng(seed).integers(0, 1 << 63, sketches, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _shingled(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(shingles, first, words): labelled shingles, where those of each text start, and each text's words."""
    hasher = WordHasher(11, fold_case=True)
    data, offsets = text_bytes(column)
    start, end, first = word_spans(data, offsets, PUNCTUATION)
    return *labelled_shingles(hasher.words(data, start, end), first, hasher), np.diff(first)


def _short(shingles: np.ndarray) -> np.ndarray:
    return shingles.astype(np.uint32).view(np.int32)


def _sketched(sketches: int):
    factors = _factors(sketches, 13)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            shingles, past, words = _shingled(batch.column("text"))
            found = [
                order_min_hash(shingles[a:b], factors).view(np.int64) if b > a else None
                for a, b in zip(past[:-1], past[1:], strict=True)
            ]
            columns = [batch.column("row"), batch.column("text_id"), pa.array(words), pa.array(found, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["row", "text_id", "n_words", "sketches"])

    return sketch


def _sketched_rest(sketches: int):
    """Sketches of one shingle each, of what texts have beside their ``common`` shingles."""
    factors = _factors(sketches, 14)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            shingles, past, words = _shingled(batch.column("text"))
            found = []
            for a, b, common in zip(past[:-1], past[1:], batch.column("common"), strict=True):
                rest = shingles[a:b][~np.isin(_short(shingles[a:b]), common.values.to_numpy(zero_copy_only=False))]
                found.append(order_min_hash(rest, factors, 1).view(np.int64) if len(rest) else None)
            columns = [batch.column("text_id"), pa.array(words), pa.array(found, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["text_id", "n_words", "sketches"])

    return sketch


def banded_distance(a: list, b: list, limit: int) -> int | None:
    """Edits between two sequences if there are ``limit`` at most, else None.

    One column of the alignment is a pair of bit sets that tell where the distance rises or
    falls by one from a row to the next. Only the rows within ``limit`` of the diagonal are kept.
    """
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > limit:
        return None
    places: dict = {}
    for row, item in enumerate(a):
        places[item] = places.get(item, 0) | 1 << row
    width = 2 * limit + 1
    band, lowest = (1 << width) - 1, limit  # bit r of column j stands for row j - limit + r
    rises, falls = band & ~((1 << limit) - 1), 0
    distance, rows = 0, len(a)
    for column, item in enumerate(b):
        top = column - limit
        match = places.get(item, 0)
        match = (match >> top if top >= 0 else match << -top) & band
        same = (((match & rises) + rises) ^ rises | match | falls) & band
        right_up = falls | ~(same | rises) & band
        right_down = same & rises
        if column < rows:
            distance += not same >> lowest & 1  # along the diagonal
        else:
            at = rows - 1 - column + limit  # along the last row
            distance += (right_up >> at & 1) - (right_down >> at & 1)
        moved = same >> 1
        rises = (right_down | ~(moved | right_up)) & band
        falls = moved & right_up
    return distance if distance <= limit else None


def similar(a: list, b: list, similarity: float = SIMILARITY) -> bool:
    """Whether the edits between two word lists are at most 1 - ``similarity`` of the longer one."""
    longest = max(len(a), len(b))
    limit = int((1 - similarity) * longest + 1e-9)
    if abs(len(a) - len(b)) > limit:
        return False
    start = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), min(len(a), len(b)))
    a, b = a[start:], b[start:]
    end = next((i for i, (x, y) in enumerate(zip(reversed(a), reversed(b), strict=False)) if x != y), min(len(a), len(b)))
    a, b = a[: len(a) - end], b[: len(b) - end]
    # Words that the other text lacks need an edit each.
    if max(len(a), len(b)) - (Counter(a) & Counter(b)).total() > limit:
        return False
    return banded_distance(a, b, limit) is not None


def _aligned(similarity: float):
    """Whether texts are ``similar`` to others; those in a crowd that aren't get the shingles they share."""

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(17, fold_case=True)

        def parts(column: pa.Array) -> tuple[list, list]:
            column = column.dictionary_encode()  # a text is often in many pairs
            data, offsets = text_bytes(column.dictionary)
            start, end, first = word_spans(data, offsets, PUNCTUATION)
            hashes = hasher.words(data, start, end).tolist()
            shingles, past, _ = _shingled(column.dictionary)
            texts = [(hashes[a:b], shingles[c:d]) for a, b, c, d in zip(first, first[1:], past, past[1:], strict=False)]
            return [texts[i] for i in column.indices.to_pylist()]

        for batch in slices(batches, "text"):
            alike, common = [], []
            pairs = zip(parts(batch.column("text")), parts(batch.column("other_text")), batch.column("crowded").to_pylist(), strict=True)
            for (a, own), (b, others), crowded in pairs:
                alike.append(similar(a, b, similarity))
                common.append(_short(np.intersect1d(own, others)) if crowded and not alike[-1] else None)
            found = pa.RecordBatch.from_arrays(
                [batch.column("text_id"), batch.column("other"), pa.array(alike, pa.bool_()), pa.array(common, pa.list_(pa.int32()))],
                ["text_id", "other", "alike", "common"],
            )
            yield found.filter(pa.compute.or_(found["alike"], found["common"].is_valid()))

    return align


def _sent_if_few(rows: DataFrame) -> DataFrame:
    """Stored rows that a join sends to the other side if they are few, so that it isn't shuffled."""
    rows = rows.checkpoint()
    return F.broadcast(rows) if rows.count() <= FEW_ROWS else rows


def _texts_of(wanted: DataFrame, texts: DataFrame, written: DataFrame) -> DataFrame:
    """(text_id, text) for the ids in ``wanted``; of all rows with a text only its first one is moved."""
    rows = _sent_if_few(texts.select("text_id", "row").join(wanted.distinct(), "text_id"))
    return written.join(rows, ["row", "text_id"]).groupBy("row", "text_id").agg(F.min("text").alias("text")).drop("row")


def _compared(sketched: DataFrame, texts: DataFrame, written: DataFrame, similarity: float) -> DataFrame:
    """(text_id, other, alike, common) for texts and the two that stand for each of their sketches.

    ``sketched`` has text_id, n_words and sketches. Unlike texts are only in the result if more than
    these two share the sketch.
    """
    shared = sketched.select("text_id", "n_words", F.explode("sketches").alias("sketch"))
    ends = shared.groupBy("sketch").agg(
        F.min("text_id").alias("low"), F.min(F.struct("n_words", "text_id"))["text_id"].alias("short"), F.count("*").alias("n")
    )
    # Where both are the same text, two others aren't compared with each other.
    crowded = F.col("n") > F.when(F.col("low") == F.col("short"), 2).otherwise(3)
    pairs = (
        shared.join(ends.where("n > 1"), "sketch")
        .select("text_id", crowded.alias("crowded"), F.explode(F.array("low", "short")).alias("other"))
        .where("text_id != other")
        .groupBy("text_id", "other")
        .agg(F.max("crowded").alias("crowded"))
        .checkpoint()
    )
    held = _texts_of(pairs.select("text_id").union(pairs.select("other")), texts, written).checkpoint()
    both = pairs.join(held, "text_id").join(held.select(F.col("text_id").alias("other"), F.col("text").alias("other_text")), "other")
    return both.mapInArrow(_aligned(similarity), "text_id bigint, other bigint, alike boolean, common array<int>").checkpoint()


def _linked_blocks(similarity: float):
    """Links between classes among the texts of two blocks, or of one, that share a sketch."""

    def link(members: pa.Table) -> pa.Table:
        members = members.sort_by("text_id")
        hasher = WordHasher(17, fold_case=True)
        data, offsets = text_bytes(members["text"])
        start, end, first = word_spans(data, offsets, PUNCTUATION)
        words, count = hasher.words(data, start, end), np.diff(first)
        _, kinds = np.unique(labelled_shingles(words, first, hasher, 1)[0], return_inverse=True)
        text_id, group, block = (members[name].to_numpy() for name in ("text_id", "group", "block"))
        # Texts that share an earlier sketch too are compared there.
        earlier = np.array(members["sketches"].to_pylist())[:, : members["place"][0].as_py()]
        owner, one_block = group.copy(), members["low"][0] == members["high"][0]
        found = []
        for i in range(len(count) - 1):
            longest = np.maximum(count[i + 1 :], count[i])
            limit = ((1 - similarity) * longest + 1e-9).astype(np.int64)
            wanted = (owner[i + 1 :] != owner[i]) & (longest - np.minimum(count[i + 1 :], count[i]) <= limit)
            if not one_block:
                wanted &= block[i + 1 :] != block[i]
            if wanted.any():
                wanted &= ~(earlier[i + 1 :] == earlier[i]).any(axis=1)
            if not wanted.any():
                continue
            own = np.zeros(len(kinds), bool)
            own[kinds[first[i] : first[i + 1]]] = True
            common = np.concatenate([[0], np.cumsum(own[kinds[first[i + 1] :]])])
            common = np.diff(common[first[i + 1 :] - first[i + 1]])
            text = words[first[i] : first[i + 1]].tolist()
            for j in np.flatnonzero(wanted & (longest - common <= limit)) + i + 1:
                if owner[i] != owner[j] and similar(text, words[first[j] : first[j + 1]].tolist(), similarity):
                    found.append((i, j))
                    owner[owner == owner[j]] = owner[i]
        a, b = np.array(found, np.int64).reshape(-1, 2).T
        return pa.table({"text_id": text_id[a], "other": text_id[b], "group": group[a], "other_group": group[b]})

    return link


def _links_between_groups(sketched: DataFrame, groups: DataFrame, texts: DataFrame, written: DataFrame, similarity: float) -> DataFrame:
    """(text_id, other, group, other_group) for similar texts that share a sketch and aren't in one group yet.

    All texts of such a sketch are compared across their groups. Two groups are linked at least once if any
    of their texts are similar.
    """
    grouped = sketched.join(groups, "text_id").checkpoint()
    shared = grouped.select("*", F.posexplode("sketches").alias("place", "sketch"))
    # Two texts with a common sketch have been compared already.
    crowds = shared.groupBy("sketch").agg(
        F.count("*").alias("n"), F.min("group").alias("a"), F.max("group").alias("b"), F.sum("n_words").alias("words")
    )
    crowds = _sent_if_few(crowds.where("n > 2 AND a < b").select("sketch", F.ceil((F.col("words") + 1) / BLOCK_WORDS).alias("blocks")))
    blocks = shared.join(crowds, "sketch").withColumn("block", F.pmod(F.xxhash64("text_id"), "blocks")).checkpoint()
    held = _texts_of(blocks.select("text_id"), texts, written)
    cells = blocks.withColumn("with", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1))).select(
        "sketch", F.least("block", "with").alias("low"), F.greatest("block", "with").alias("high"), "block", "place", "text_id", "group", "sketches"
    )
    kinds = "text_id bigint, other bigint, group bigint, other_group bigint"
    return cells.join(held, "text_id").groupBy("sketch", "low", "high").applyInArrow(_linked_blocks(similarity), kinds).distinct().checkpoint()


def similar_texts(documents: DataFrame, similarity: float = SIMILARITY, sketches: int = SKETCHES) -> DataFrame:
    """(text_id, group, n_links) for every different text; near duplicates are in one group.

    ``text_id`` is xxhash64 of the text, ``group`` the smallest one of near duplicates, and n_links counts the
    verified links to other texts. NULL and empty texts are left out. See ``near_duplicate_classes``.
    """
    rows = documents.where(F.length("text") > 0).select(F.coalesce("doc_id", F.lit(0)).cast("bigint").alias("row"), "text")
    written = rows.withColumn("text_id", F.xxhash64("text"))
    kinds = "row bigint, text_id bigint, n_words bigint, sketches array<bigint>"
    texts = (
        written.mapInArrow(_sketched(sketches), kinds)
        .groupBy("text_id")
        .agg(F.min("row").alias("row"), F.first("n_words").alias("n_words"), F.first("sketches").alias("sketches"))
        .checkpoint()
    )
    compared = _compared(texts, texts, written, similarity)
    common = compared.where("NOT alike").groupBy("text_id").agg(F.flatten(F.collect_list("common")).alias("common"))
    rest = _texts_of(common.select("text_id"), texts, written).join(common, "text_id")
    rest = rest.mapInArrow(_sketched_rest(sketches), "text_id bigint, n_words bigint, sketches array<bigint>").checkpoint()
    alike = compared.union(_compared(rest, texts, written, similarity)).where("alike")
    links = alike.select(F.least("text_id", "other").alias("text_id"), F.greatest("text_id", "other").alias("other")).distinct().checkpoint()
    groups = link_components(links, "text_id", "other").withColumnsRenamed({"node": "text_id", "component": "group"})
    groups = texts.select("text_id").join(groups, "text_id", "left").select("text_id", F.coalesce("group", "text_id").alias("group")).checkpoint()
    sketched = texts.select("text_id", "n_words", "sketches").union(rest)
    between = _links_between_groups(sketched, groups, texts, written, similarity)
    joined = link_components(between, "group", "other_group").withColumnsRenamed({"node": "group"})
    links = links.union(between.select("text_id", "other")).distinct()
    counts = links.select(F.explode(F.array("text_id", "other")).alias("text_id")).groupBy("text_id").agg(F.count("*").alias("n_links"))
    found = groups.join(joined, "group", "left").join(counts, "text_id", "left")
    return found.select("text_id", F.coalesce("component", "group").alias("group"), F.coalesce("n_links", F.lit(0)).alias("n_links"))


def near_duplicate_classes(
    documents: DataFrame, similarity: float = SIMILARITY, sketches: int = SKETCHES
) -> DataFrame:
    """(doc_id, class_id, n_links): near duplicates share a class, named after its smallest doc_id.

    Two texts are near duplicates if ``similarity`` of their words or more stay when one is edited
    into the other; case and punctuation don't matter. n_links counts the verified links of a
    document's text to other texts. A text without words is only like equal texts; a NULL or
    empty text is like none. Rows with the same doc_id, or without one, are one document, with the
    smallest class of their texts; an empty table gives no rows.

    Sketches are random: of two texts that share 0.8 of their shingles, one pair in ten million
    has no sketch in common; at a share of 0.5, one in twenty-five.
    """
    groups = similar_texts(documents, similarity, sketches).checkpoint()
    with_text = F.coalesce(F.length("text") > 0, F.lit(False))
    members = documents.where(with_text).select("doc_id", F.xxhash64("text").alias("text_id")).join(groups, "text_id").drop("text_id")
    names = members.groupBy("group").agg(F.min("doc_id").alias("class_id"))
    others = documents.where(~with_text).select("doc_id", F.col("doc_id").alias("class_id"), F.lit(0).cast("bigint").alias("n_links"))
    rows = members.join(names, "group").select("doc_id", "class_id", "n_links").union(others)
    return rows.groupBy("doc_id").agg(F.min("class_id").alias("class_id"), F.max("n_links").alias("n_links"))


def drop_near_duplicates(documents: DataFrame, similarity: float = SIMILARITY, sketches: int = SKETCHES) -> DataFrame:
    """The rows of ``documents`` with only one of each group of near duplicates, that with the smallest doc_id.

    Rows are told apart by doc_id and text, so unlike texts with one doc_id, or without any, all stay.
    Rows with a NULL or empty text stay too.
    """
    groups = similar_texts(documents, similarity, sketches).select("text_id", "group").checkpoint()
    with_text = F.coalesce(F.length("text") > 0, F.lit(False))
    keyed = documents.where(with_text).withColumns({"_text": F.xxhash64("text"), "_last": F.col("doc_id").isNull(), "_row": F.coalesce("doc_id", F.lit(0))})
    members = keyed.select("_last", "_row", F.col("_text").alias("text_id")).join(groups, "text_id")
    first = members.groupBy("group").agg(F.min(F.struct("_last", "_row", "text_id")).alias("first"))
    kept = first.select(F.col("first._last").alias("_last"), F.col("first._row").alias("_row"), F.col("first.text_id").alias("_text"))
    one = keyed.join(kept, ["_last", "_row", "_text"], "left_semi").dropDuplicates(["_last", "_row", "_text"])
    return one.select(documents.columns).union(documents.where(~with_text))
