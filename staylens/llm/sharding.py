"""Shards from a consistent-hash ring with virtual nodes and bounded loads.

The ring is cut into equal cells. Each shard owns several virtual nodes, placed by hash; a
row belongs to the first virtual node at or after its cell. Every shard has room for its
equal part of the rows. Rows that find their shard full continue clockwise to the next
virtual node with room, so row counts differ by one at most while most rows stay where the
plain ring puts them when the table or the number of shards changes.

Only the row count of each cell reaches the driver: as many numbers as the ring has cells,
whatever the size of the table.
"""

from __future__ import annotations

import hashlib
import json
from bisect import bisect_left

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RING_BITS = 12


def ring(shards: int, virtual_nodes: int, bits: int = RING_BITS) -> list[tuple[int, int]]:
    """(cell, shard) of every virtual node in clockwise order; no two share a cell."""
    if not 0 < shards * virtual_nodes <= 1 << bits:
        raise ValueError("the ring needs at least one cell for each virtual node")
    taken: dict[int, int] = {}
    for node in range(virtual_nodes):
        for shard in range(shards):
            cell = int.from_bytes(hashlib.blake2b(f"{shard}/{node}".encode(), digest_size=8).digest()) >> (64 - bits)
            while cell in taken:
                cell = (cell + 1) % (1 << bits)
            taken[cell] = shard
    return sorted(taken.items())


def place_cells(counts: dict[int, int], nodes: list[tuple[int, int]], shards: int) -> list[dict]:
    """Deals each cell's rows to shards: pieces of consecutive rows of a cell, each with its first slot.

    All rows are first offered to their own virtual node, then what is left over to the next
    one clockwise, and so on, until every row has a place.
    """
    total = sum(counts.values())
    room = [total // shards + (shard < total % shards) for shard in range(shards)]
    used = [0] * shards
    starts = [cell for cell, _ in nodes]
    waiting: dict[int, list] = {}
    for cell in sorted(counts):
        waiting.setdefault(bisect_left(starts, cell) % len(nodes), []).append((cell, 0, counts[cell]))
    pieces, step = [], 0
    while waiting:
        left: dict[int, list] = {}
        for node, parts in waiting.items():
            shard = nodes[(node + step) % len(nodes)][1]
            for cell, first, rows in parts:
                taken = min(rows, room[shard] - used[shard])
                if taken:
                    pieces.append({"cell": cell, "first": first, "past": first + taken, "shard": shard, "slot": used[shard]})
                    used[shard] += taken
                if taken < rows:
                    left.setdefault(node, []).append((cell, first + taken, rows - taken))
        waiting, step = left, step + 1
    return pieces


def assign_shards(
    rows: DataFrame, key: Column | str, shards: int, virtual_nodes: int = 64, order: list[str] | None = None
) -> DataFrame:
    """``rows`` with ``shard`` (0 to shards - 1) and ``slot`` (gapless from 0 in each shard).

    Existing columns of those names are replaced. ``order`` names columns that tell rows with
    the same key apart, so that reruns agree; rows equal in all of them are interchangeable.
    A NULL key is a key like any other. An empty table gives an empty result.
    """
    spark = rows.sparkSession
    key = F.col(key) if isinstance(key, str) else key
    rows = rows.drop("shard", "slot").withColumn("_place", F.xxhash64(key))
    rows = rows.withColumn("_cell", F.shiftrightunsigned("_place", 64 - RING_BITS).cast("int"))
    counts = {r["_cell"]: r["count"] for r in rows.groupBy("_cell").count().collect()}
    pieces = place_cells(counts, ring(shards, virtual_nodes), shards)
    plan = spark.range(1).select(
        F.inline(
            F.from_json(
                F.lit(json.dumps(pieces)),
                "array<struct<cell: int, first: bigint, past: bigint, shard: int, slot: bigint>>",
            )
        )
    )
    in_cell = Window.partitionBy("_cell").orderBy("_place", *(order or []))
    ranked = rows.withColumn("_rank", F.row_number().over(in_cell).cast("bigint") - 1)
    here = (F.col("_cell") == F.col("_plan.cell")) & F.col("_rank").between(F.col("_plan.first"), F.col("_plan.past") - 1)
    # The plan has as many rows as the ring has cells, and one more for each split at most.
    return (
        ranked.join(F.broadcast(plan.alias("_plan")), here)
        .withColumn("slot", F.col("_plan.slot") + F.col("_rank") - F.col("_plan.first"))
        .withColumn("shard", F.col("_plan.shard"))
        .select(*[c for c in rows.columns if c not in ("_place", "_cell")], "shard", "slot")
    )


def document_shards(documents: DataFrame, shards: int = 16) -> DataFrame:
    """Places documents in shards of equal row counts by their ``doc_id``.

    Returns doc_id, size (UTF-8 bytes of the text and one more), text_crc32, law (``rows``:
    row counts differ by one at most), shard, slot and grown_shard (NULL, as a row's place
    depends on the other rows too). A NULL text counts as empty.
    """
    text = F.coalesce("text", F.lit(""))
    sized = documents.select(
        "doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32")
    )
    placed = assign_shards(sized, "doc_id", shards, order=["doc_id", "size", "text_crc32"])
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
