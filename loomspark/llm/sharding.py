"""Sharding by a consistent-hash ring with virtual nodes and bounded loads.

The ring has ``CELLS`` cells.  Each shard owns many virtual nodes spread over it, and a
row belongs to the first virtual node clockwise from the cell of its key.  No shard takes
more rows than its bound: rows past it continue clockwise to the next virtual node whose
shard has room.  When a shard is added or removed, only the rows of its arcs and the
overflow around them move.

Rows are counted per cell first.  The route of every cell follows from those counts, so
the only data that reaches the driver has one row per cell, however large the table is.
Each row then finds its place from its rank within its cell.

Rows with a null key are placed by the hash of all their columns.  Rows equal in every
column are interchangeable and get neighbouring ranks.  An empty table gives an empty
result.
"""

from __future__ import annotations

import hashlib
import json
from bisect import bisect_left

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loomspark.llm.common import documents, saved

CELLS = 1 << 14
NODES_PER_SHARD = 64


def ring(shards: int, nodes: int = NODES_PER_SHARD) -> list[tuple[int, int]]:
    """Virtual nodes as sorted (cell, shard); adding a shard leaves the others' nodes in place."""
    taken: dict[int, int] = {}
    for shard in range(shards):
        for node in range(nodes):
            cell, turn = None, 0
            while cell is None or cell in taken:
                digest = hashlib.md5(f"{shard}/{node}/{turn}".encode()).digest()
                cell, turn = int.from_bytes(digest[:8], "big") % CELLS, turn + 1
            taken[cell] = shard
    return sorted(taken.items())


def bounds(rows: int, shards: int, slack: float = 0.0) -> list[int]:
    """Most rows per shard.  Without slack they add up to ``rows`` and differ by at most one."""
    if slack:
        return [-int(-rows * (1 + slack) // shards)] * shards
    return [rows // shards + (shard < rows % shards) for shard in range(shards)]


def routes(counts: dict[int, int], shards: int, slack: float = 0.0) -> list[tuple[int, int, int, int, int]]:
    """Where the rows of each cell go: (cell, first rank, end rank, shard, slot of the first).

    Every cell first fills its own shard up to the bound; what is left over walks on
    clockwise.  Slots count from 0 within a shard.
    """
    nodes, room = ring(shards), bounds(sum(counts.values()), shards, slack)
    cells, filled, out, over = [c for c, _ in nodes], [0] * shards, [], []

    def take(cell: int, start: int, end: int, shard: int) -> int:
        n = min(end - start, room[shard] - filled[shard])
        if n > 0:
            out.append((cell, start, start + n, shard, filled[shard]))
            filled[shard] += n
        return start + max(n, 0)

    for cell in sorted(counts):
        node = bisect_left(cells, cell) % len(nodes)
        start = take(cell, 0, counts[cell], nodes[node][1])
        if start < counts[cell]:
            over.append((cell, start, node))
    for cell, start, node in over:
        while start < counts[cell]:
            node = (node + 1) % len(nodes)
            start = take(cell, start, counts[cell], nodes[node][1])
    return out


def place(rows: DataFrame, key: Column, shards: int, slack: float = 0.0) -> DataFrame:
    """Add ``shard`` and ``slot`` to ``rows``, a small written table without the texts."""
    columns = rows.columns
    spread = F.xxhash64(*[F.col(c) for c in columns])
    hashed = rows.withColumn("__at", F.when(key.isNull(), spread).otherwise(F.xxhash64(key)))
    hashed = hashed.withColumn("__cell", F.pmod(F.col("__at"), F.lit(CELLS)).cast("int"))
    counts = {r["__cell"]: r["n"] for r in hashed.groupBy("__cell").agg(F.count(F.lit(1)).alias("n")).collect()}
    table = json.dumps([dict(zip(("__of", "__from", "__to", "shard", "__slot"), r)) for r in routes(counts, shards, slack)])
    route = rows.sparkSession.range(1).select(F.inline(F.from_json(
        F.lit(table), "array<struct<__of int, __from bigint, __to bigint, shard int, __slot bigint>>")))
    rank = F.row_number().over(Window.partitionBy("__cell").orderBy("__at", *columns)).cast("long") - 1
    ranked = hashed.withColumn("__rank", rank)
    return (ranked.join(F.broadcast(route), (F.col("__cell") == F.col("__of")) & (F.col("__rank") >= F.col("__from"))
                        & (F.col("__rank") < F.col("__to")))
            .select(*columns, "shard", (F.col("__slot") + F.col("__rank") - F.col("__from")).alias("slot")))


def document_shards(spark: SparkSession, base: str, shards: int = 40) -> DataFrame:
    """Place every document in one of ``shards`` shards of equal row counts (at most one apart).

    ``size`` is the text's UTF-8 bytes plus 16 for the row; a null text has no bytes.
    """
    text = F.coalesce("text", F.lit(""))
    rows = saved(documents(spark, base).select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32")), "shard-rows")
    return place(rows, F.col("doc_id"), shards).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
