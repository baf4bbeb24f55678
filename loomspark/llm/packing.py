"""Packing of tokenised documents into as few sequences of fixed length as possible.

Documents longer than a sequence are cut into pieces of its length.  Pieces of equal length are
interchangeable, so the plan needs only how many there are of each length: a table that never
has more rows than a sequence has tokens, however large the corpus is.

1. At most two pieces above a third of the length fit into one sequence.  From the longest down,
   each is matched with the longest other one that fits beside it.
2. The smaller pieces, longest first, go where they leave the smallest gap.  New sequences are
   opened only when no gap is left that is large enough.

The plan consists of runs: so many pieces of one length, so many in each of so many neighbouring
sequences, at one offset.  Every piece finds its run from its rank among the pieces of its length.
Ranks come from a distributed sort, so one length may hold most of the pieces.

A null or empty text has its end id only.  Repeated rows are packed each on their own; an empty
table gives an empty result.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomspark.functions.order_stats import with_positions
from loomspark.llm import shingles as sh
from loomspark.llm.common import documents, saved
from loomspark.llm.token_files import END_ID, encode_texts
from loomspark.session import ship_package

CAPACITY = 4096
CHUNK_BYTES = 4 << 20  # text encoded at a time; each different word in it is looked up once
PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long"


def cut(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, with_ids: bool = False) -> DataFrame:
    """Encode the texts, end each with ``END_ID`` and cut them into pieces of at most ``capacity`` ids."""
    with open(tokenizer_file, encoding="utf-8") as f:
        model = docs.sparkSession.sparkContext.broadcast(f.read())

    def run(batches):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_str(model.value)
        for batch in batches:
            for a, b in sh.chunks(sh.utf8(batch.column(1))[1], CHUNK_BYTES):
                found, n = encode_texts(batch.column(1)[a:b], tokenizer)
                ids, n = np.insert(found, np.cumsum(n), END_ID).astype("<u4"), n + 1
                pieces = -(-n // capacity)
                doc = np.repeat(np.arange(b - a), pieces)
                piece = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                start = piece * capacity
                length = np.minimum(n[doc] - start, capacity)
                edges = np.r_[0, np.cumsum(length)]
                columns = [batch.column(0)[a:b].take(pa.array(doc)), pa.array(piece, pa.int32()), pa.array(start), pa.array(length),
                           pa.array([zlib.crc32(ids[i:j]) for i, j in zip(edges[:-1], edges[1:])], pa.int64())]
                names = ["doc_id", "piece", "start", "length", "ids_crc32"]
                if with_ids:
                    columns.append(pa.ListArray.from_arrays(edges.astype(np.int32), pa.array(ids.astype(np.int32))))
                    names.append("ids")
                yield pa.record_batch(columns, names=names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, PIECE + ", ids array<int>" * with_ids)


def plan(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, int, int, int, int]]:
    """Where pieces go, given their number for each length.

    Returns runs (length, first rank, first sequence, pieces in each sequence, offset), which are
    in effect until the next run of the same length.
    """
    left, runs, used, opened = dict(counts), [], defaultdict(int), 0
    gaps, groups = [], defaultdict(list)  # gaps in ascending order; gap -> (first sequence, number of sequences)

    def put(length: int, first: int, n: int, gap: int, each: int = 1):
        """Add ``each`` pieces to ``n`` sequences that have ``gap`` tokens left."""
        if n and each:
            runs.append((length, used[length], first, each, capacity - gap))
            used[length] += n * each
            left[length] -= n * each
        return gap - each * length

    def keep(gap: int, first: int, n: int):
        if n and gap:
            if not groups[gap]:
                insort(gaps, gap)
            groups[gap].append((first, n))

    large = sorted(length for length in counts if 3 * length > capacity)
    partners = list(large)
    for length in reversed(large):
        while left[length]:
            at = bisect_left(partners, min(length, capacity - length) + 1) - 1
            while at >= 0 and left[partners[at]] < 1 + (partners[at] == length):
                partners.pop(at)  # used up, or the last one of its length
                at -= 1
            partner = partners[at] if at >= 0 else None
            n = left[length] if partner is None else left[length] // 2 if partner == length else min(left[length], left[partner])
            gap = put(length, opened, n, capacity)
            keep(put(partner, opened, n, gap) if partner else gap, opened, n)
            opened += n
    for length in sorted((x for x in counts if 3 * x <= capacity), reverse=True):
        while left[length]:
            at = bisect_left(gaps, length)
            if at == len(gaps):
                gap, first, n = capacity, opened, -(-left[length] // (capacity // length))
                opened += n
            else:
                gap = gaps[at]
                first, n = groups[gap].pop()
                if not groups[gap]:
                    gaps.pop(at)
            full = min(n, left[length] // (gap // length))
            keep(put(length, first, full, gap, gap // length), first, full)
            if left[length] and full < n:
                keep(put(length, first + full, 1, gap, left[length]), first + full, 1)
                full += 1
            keep(gap, first + full, n - full)
    return sorted(runs)


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces``, a written table with ``doc_id``, ``piece`` and ``length``."""
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    runs = np.array(plan(counts, capacity), np.int64).reshape(-1, 5)
    shared = pieces.sparkSession.sparkContext.broadcast(runs)  # at most a few thousand runs of each of ``capacity`` lengths

    def run(batches):
        runs = shared.value
        keys = runs[:, 0] << 44 | runs[:, 1]
        for batch in batches:
            length, rank = batch["length"].to_numpy(), batch["__rank"].to_numpy()
            at = np.searchsorted(keys, length << 44 | rank, "right") - 1
            _, begin, first, each, offset = runs[at].T
            yield pa.record_batch([*batch.columns[:-1], pa.array(first + (rank - begin) // each),
                                   pa.array(offset + (rank - begin) % each * length)],
                                  names=[*batch.schema.names[:-1], "sequence_id", "offset"])

    ranked = with_positions(pieces, ["length"], ["doc_id", "piece"], "__rank")
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return ranked.select(*pieces.columns, F.col("__rank").cast("long")).mapInArrow(run, columns + ", sequence_id long, offset long")


def sequences(packed: DataFrame) -> DataFrame:
    """The ``ids`` of every sequence, joined from those of its pieces."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.flatten(F.transform(parts, lambda p: p["ids"])).alias("ids"))


def packed_documents(spark: SparkSession, base: str, tokenizer_file: str | None = None) -> DataFrame:
    """Place every document, in pieces, in training sequences of 4,096 tokens."""
    ship_package(spark)
    file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(saved(cut(documents(spark, base), file), "document-pieces"))
