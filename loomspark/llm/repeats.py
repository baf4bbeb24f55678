"""Removal of long repeated passages with suffix arrays and longest-previous-factor arrays.

A byte is repeated if it lies in a string of ``LENGTH`` bytes that also starts somewhere else,
in the same text or another.

1. Every start of such a string is assigned to an anchor: the 32-byte gram with the smallest
   hash among those within the string.  Equal strings have equal anchors, and neighbouring
   starts mostly share one, so a text becomes short runs of starts.  Only runs whose anchor
   occurs again can hold repeats.
2. Runs of equal content are represented by their first occurrence.  The different contents of an
   anchor are brought together, with their bytes, and sorted into a suffix array.  Previous and
   next smaller positions in suffix order give the longest previous factor at every start:
   if it has ``LENGTH`` bytes, the start repeats that earlier place.
3. Covered bytes are cut out of each text, from all places or from all but the first.

An anchor with more than ``LARGE`` different contents would make too large a task; its strings
are dealt out by their own hash instead, so equal ones still meet.  Null texts count as empty;
rows equal in all columns repeat each other; an empty table gives an empty result.
"""

from __future__ import annotations

import uuid

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomspark.llm import shingles as sh
from loomspark.llm.common import documents, saved
from loomspark.llm.pieces import spread
from loomspark.session import ship_package, work_dir

LENGTH = 400
GRAM = 32
LARGE = 2000
TASK_RUNS = 2000  # contents sorted at a time: 1 MB, for which the suffix ranks take about a hundred
POSITION_BITS = 28
B = 0xD6E8FEB86659FD93
U64 = np.uint64
_powers = [np.ones(1, U64), np.ones(1, U64)]


def _prefix(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Running polynomial hash of ``data``, and the factors that make it independent of place."""
    n = len(data) + 1
    if len(_powers[0]) < n:
        for k, base in enumerate((B, pow(B, -1, 1 << 64))):
            _powers[k] = np.cumprod(np.r_[U64(1), np.full(n, base, U64)])
    total = np.zeros(n, U64)
    np.cumsum((data.astype(U64) + U64(1)) * _powers[0][: n - 1], out=total[1:])
    return total, _powers[1][:n]


def _hash(prefix, start, end) -> np.ndarray:
    total, back = prefix
    return sh.mix((total[end] - total[start]) * back[start] + U64(0x9FB21C651E98DF25) * np.asarray(end - start, U64))


def runs(data: np.ndarray, ends: np.ndarray):
    """Runs of starts with one anchor: text index, first start in the text, number of starts, anchor, content."""
    base, data = ends[0], data[ends[0]:ends[-1]]
    if len(data) < LENGTH:
        return [np.zeros(0, np.int64)] * 5
    prefix = _prefix(data)
    at = np.arange(len(data) - GRAM + 1)
    gram = _hash(prefix, at, at + GRAM)
    low = (gram >> U64(POSITION_BITS) << U64(POSITION_BITS)) | at.astype(U64)
    width = 1
    while width * 2 <= LENGTH - GRAM + 1:
        low = np.minimum(low[:-width], low[width:])
        width *= 2
    rest = LENGTH - GRAM + 1 - width
    anchor = (np.minimum(low[:-rest], low[rest:]) & U64((1 << POSITION_BITS) - 1)).astype(np.int64)
    text = np.repeat(np.arange(len(ends) - 1), np.diff(ends))[: len(anchor)]
    inside = np.arange(len(anchor)) + LENGTH <= (ends[1:] - base)[text]
    new = np.r_[True, (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1]) | (inside[1:] != inside[:-1])]
    start = np.flatnonzero(new)
    n = np.diff(np.r_[start, len(anchor)])
    keep = inside[start]
    start, n = start[keep], n[keep]
    content = _hash(prefix, start, start + n + LENGTH - 1)
    # contents match only if the anchor lies at the same place in them
    content = sh.mix(content + (anchor[start] - start).astype(U64))
    return text[start], start - (ends[:-1] - base)[text[start]], n, gram[anchor[start]].view(np.int64), content.view(np.int64)


def suffix_ranks(data: np.ndarray) -> list[np.ndarray]:
    """Rank of every suffix by its first 8, 16, ... 256 and ``LENGTH`` bytes, by prefix doubling."""
    n = len(data)
    padded = np.r_[data, np.zeros(8, np.uint8)]
    key = np.zeros(n, U64)
    for i in range(8):
        key = key << U64(8) | padded[i: i + n]
    ranks = [np.unique(key, return_inverse=True)[1].astype(np.int32)]
    for step in (8, 16, 32, 64, 128, LENGTH - 256):
        after = np.zeros(n, np.int64)
        if n > step:
            after[:-step] = ranks[-1][step:]
            after[:-step] += 1
        after += ranks[-1] * np.int64(n + 1)
        ranks.append(np.unique(after, return_inverse=True)[1].astype(np.int32))
    return ranks


def common_lengths(ranks: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Bytes that suffixes ``a`` and ``b`` have in common, in steps of 8, up to ``LENGTH``."""
    size = np.where(ranks[-1][a] == ranks[-1][b], LENGTH, 0)
    a, b, done, last = a.copy(), b.copy(), size == LENGTH, len(ranks[0]) - 1
    for rank, step in zip(ranks[-2::-1], (256, 128, 64, 32, 16, 8)):
        same = ~done & (a <= last) & (b <= last) & (rank[np.minimum(a, last)] == rank[np.minimum(b, last)])
        size[same] += step
        a[same] += step
        b[same] += step
    return np.minimum(size, LENGTH)


def _smaller_before(place: np.ndarray, common: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each suffix the nearest one before it in suffix order that starts earlier, and what they share."""
    near, shared = np.arange(-1, len(place) - 1), common.copy()
    todo = np.arange(1, len(place))
    while len(todo):
        todo = todo[near[todo] >= 0]
        todo = todo[place[near[todo]] > place[todo]]
        step = near[todo]
        shared[todo], near[todo] = np.minimum(shared[todo], shared[step]), near[step]
    return near, np.where(near >= 0, shared, 0)


def previous_factors(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Longest previous factor (up to ``LENGTH``) at each of the ascending ``starts``, and the start it repeats."""
    ranks = suffix_ranks(data)
    order = np.argsort(ranks[-1][starts], kind="stable")
    place = starts[order]
    common = np.r_[0, common_lengths(ranks, place[:-1], place[1:])]
    before, left = _smaller_before(place, common)
    after, right = _smaller_before(place[::-1], np.r_[0, common[:0:-1]])
    after, right = len(place) - 1 - after[::-1], right[::-1]
    length, source = np.zeros(len(starts), np.int64), np.zeros(len(starts), np.int64)
    length[order] = np.maximum(left, right)
    source[order] = order[np.where(left >= right, np.maximum(before, 0), np.minimum(after, len(place) - 1))]
    return length, source


def intervals(flags: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last index of each run of true ``flags`` with one owner."""
    joined = flags[1:] & flags[:-1] & (owner[1:] == owner[:-1])
    return np.flatnonzero(flags & ~np.r_[False, joined]), np.flatnonzero(flags & ~np.r_[joined, False])


FOUND = "content long, a int, b int, later boolean"


def _search(table: pa.Table) -> pa.Table:
    """Repeated starts among the contents of one task, as ranges a to b of offsets in a content.

    ``later`` ranges have an earlier copy; the others are all repeated starts, first copies included.
    """
    table = table.sort_by([("doc_id", "ascending"), ("start", "ascending")])
    data, ends = (lambda c: (np.frombuffer(c.buffers()[2], np.uint8), np.frombuffer(c.buffers()[1], np.int64)[c.offset: c.offset + len(c) + 1]))(
        table["bytes"].cast(pa.large_binary()).combine_chunks())
    data, ends = data[ends[0]:ends[-1]], ends - ends[0]
    n = table["n"].to_numpy().astype(np.int64)
    starts, owner = spread(ends[:-1], n), np.repeat(np.arange(len(n)), n)
    length, source = previous_factors(data, starts)
    later = length >= LENGTH
    either = later.copy()
    either[source[later]] = True
    content, parts = table["content"].to_numpy(), []
    for flags, name in ((later, True), (either, False)):
        a, b = intervals(flags, owner)
        first = starts[a] - ends[owner[a]]
        parts.append(pa.table({"content": content[owner[a]], "a": first.astype(np.int32),
                               "b": (first + b - a).astype(np.int32), "later": np.full(len(a), name)}))
    return pa.concat_tables(parts)


def texts_by_row(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and ``row``, a hash of both, written once in buckets of ``row``.

    Joins on ``row`` then leave the texts where they are, and only move what is joined to them.
    """
    spark, text = docs.sparkSession, F.coalesce("text", F.lit(""))
    path, name = work_dir(spark, "texts"), f"texts_{uuid.uuid4().hex}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"), F.xxhash64("doc_id", F.md5(text)).alias("row"))
    rows.repartition(buckets, "row").write.bucketBy(buckets, "row").option("path", path).saveAsTable(name)
    texts = spark.table(name)
    spark.sql(f"DROP TABLE {name}")  # only the name, the files stay
    return texts


def repeated_spans(texts: DataFrame, keep_first: bool = False) -> DataFrame:
    """``row`` and ``spans`` of texts from ``texts_by_row``: ranges [a, b) of repeated bytes, which may overlap.

    With ``keep_first`` the first copy of a passage, by ``doc_id`` and place, is not reported.
    """
    def cut(batches):
        for batch in batches:
            data, ends = sh.utf8(batch.column(1))
            for a, b in sh.chunks(ends):
                text, start, n, anchor, content = runs(data, ends[a:b + 1])
                take = pa.array(text + a)
                yield pa.record_batch([batch.column(0).take(take), batch.column(2).take(take), pa.array(start, pa.int32()),
                                       pa.array(n, pa.int32()), pa.array(anchor), pa.array(content)],
                                      names=["doc_id", "row", "start", "n", "anchor", "content"])

    all_runs = saved(texts.mapInArrow(cut, "doc_id long, row long, start int, n int, anchor long, content long"), "runs")
    # written first, so the join reads two plain shuffles and Spark can split an anchor that most runs share
    again = saved(all_runs.groupBy("anchor").agg(F.count(F.lit(1)).alias("times")).where("times > 1").select("anchor"), "repeated-anchors")
    again = saved(all_runs.join(again, "anchor"), "repeated-runs")
    one = again.groupBy("anchor", "content").agg(
        F.count(F.lit(1)).alias("copies"), F.min(F.struct("doc_id", "start", "row")).alias("first"), F.first("n").alias("n"))
    one = saved(one.select("anchor", "content", "copies", "first.*", "n"), "contents")
    kinds = one.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1")
    asked = saved(one.join(kinds, "anchor").select("row", "doc_id", "anchor", "content", "start", "n",
                                                   (F.col("kinds") > LARGE).alias("large")), "contents-to-compare")
    wanted = asked.groupBy("row").agg(F.array_distinct(F.collect_list(F.struct(
        "anchor", "content", "start", "n", "large"))).alias("runs"))
    asked_texts = texts.join(wanted, "row").select("doc_id", F.encode("text", "UTF-8").alias("bytes"), F.explode("runs").alias("run"))
    tasks = max(1, asked.count() // TASK_RUNS)
    piece = F.substr("bytes", F.col("run.start") + 1, F.col("run.n") + (LENGTH - 1))
    parts = asked_texts.select("doc_id", "run.*", piece.alias("bytes"))
    found = (parts.where("not large").withColumn("task", F.pmod(F.xxhash64("anchor"), F.lit(tasks)))
             .groupBy("task").applyInArrow(_search, FOUND))
    if not asked.where("large").isEmpty():
        found = found.unionByName(_search_dealt(parts.where("large"), keep_first))
    found = saved(found, "repeats")

    first = (F.col("doc_id").eqNullSafe(F.col("f_doc"))) & (F.col("start") == F.col("f_start"))
    copies = again.join(one.select("content", "anchor", "copies", F.col("doc_id").alias("f_doc"), F.col("start").alias("f_start")),
                        ["anchor", "content"])
    whole = copies.where("copies > 1" if not keep_first else ~first)
    partly = copies.where("copies = 1" if not keep_first else first).select("row", "start", "content").join(
        found.where("later" if keep_first else "not later"), "content")
    span = lambda a, b: F.struct(a.cast("int").alias("a"), (b + LENGTH).cast("int").alias("b")).alias("span")
    spans = whole.select("row", span(F.col("start"), F.col("start") + F.col("n") - 1)).unionByName(
        partly.select("row", span(F.col("start") + F.col("a"), F.col("start") + F.col("b"))))
    return spans.groupBy("row").agg(F.collect_list("span").alias("spans"))


def _search_dealt(parts: DataFrame, keep_first: bool) -> DataFrame:
    """The same as ``_search`` for anchors with very many contents: equal strings meet by their hash.

    With ``keep_first`` only the ``later`` ranges are returned, else only the others.
    """
    def hashes(batches):
        for batch in batches:
            for doc, content, start, n, data in zip(*[batch.column(c).to_pylist() for c in ("doc_id", "content", "start", "n", "bytes")]):
                at = np.arange(n)
                value = _hash(_prefix(np.frombuffer(data, np.uint8)), at, at + LENGTH)
                yield pa.record_batch([pa.array([doc] * n, pa.int64()), pa.array(np.full(n, content)), pa.array(at + start, pa.int32()),
                                       pa.array(at, pa.int32()), pa.array(value.view(np.int64))],
                                      names=["doc_id", "content", "place", "a", "value"])

    strings = parts.select("doc_id", "content", "start", "n", "bytes").mapInArrow(
        hashes, "doc_id long, content long, place int, a int, value long")
    strings = saved(strings, "strings")
    firsts = strings.groupBy("value").agg(F.count(F.lit(1)).alias("times"), F.min(F.struct("doc_id", "place")).alias("first"))
    both = strings.join(firsts.where("times > 1"), "value")
    if keep_first:
        both = both.where(F.struct("doc_id", "place") != F.col("first"))
    return both.select("content", "a", F.col("a").alias("b"), F.lit(keep_first).alias("later"))


def remove_repeats(docs: DataFrame, keep_first: bool = False) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept``, the remaining bytes of each text.

    What remains need not be valid UTF-8, as passages are cut at any byte.
    """
    ship_package(docs.sparkSession)

    def cut(batches):
        for batch in batches:
            data, ends = sh.utf8(batch.column(1))
            removed, spans, kept = [], [], []
            for i, found in enumerate(batch.column(2)):
                text, n = data[ends[i]:ends[i + 1]], 0
                if found.is_valid and len(found):
                    a, b = (found.values.field(k).to_numpy() for k in (0, 1))
                    edge = np.bincount(a, minlength=len(text) + 1) - np.bincount(b, minlength=len(text) + 1)
                    gone = np.cumsum(edge)[:-1] > 0
                    n = int(np.count_nonzero(gone[1:] & ~gone[:-1]) + gone[0])
                    text = text[~gone]
                removed.append(int(ends[i + 1] - ends[i]) - len(text))
                spans.append(n)
                kept.append(text.tobytes())
            yield pa.record_batch([batch.column(0), pa.array(np.diff(ends)), pa.array(removed, pa.int64()),
                                   pa.array(spans, pa.int64()), pa.array(kept, pa.binary())],
                                  names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    texts = texts_by_row(docs)
    rows = texts.join(repeated_spans(texts, keep_first), "row", "left").select("doc_id", "text", "spans")
    return rows.mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def documents_without_repeats(spark: SparkSession, base: str) -> DataFrame:
    """Remove every repeated passage of all documents, all copies alike, and report what remains."""
    return remove_repeats(documents(spark, base)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
