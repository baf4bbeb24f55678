"""Near-duplicate documents by consistent weighted sampling over TF-IDF word shingles.

1. Five-word shingles are weighted by term frequency times inverse document frequency.  A
   shingle in fewer than ``COMMON`` of the documents has the largest idf, so only the common
   ones need a table.  At most (shingles per document / ``COMMON``) can be common, whatever
   the size of the corpus: that bounds the table the tasks receive.
2. Improved consistent weighted sampling draws 48 samples per text: two texts agree in one with
   a probability equal to their weighted Jaccard similarity.  Four samples make a band.
3. Texts that share a band, directly or through others, form a candidate group.  Each group is
   compared exactly, inside tasks, and documents linked by a similarity of at least 0.8 form a
   class.  No pairs are written.

Copies of one text are represented by one of them until the end.  Large groups are cut into
blocks: every block meets the group's pivot first, then all texts still apart from the
pivot's class meet every block, so no link is lost.  A task holds two blocks at most.  Null and empty texts count as copies of
the empty text.  Texts are told apart by their digest, so ids may repeat.  An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loomspark.llm import shingles as sh
from loomspark.llm.common import documents, saved
from loomspark.session import ship_package

SIMILAR = 0.8
COMMON = 1 / 200
BANDS, ROWS = 12, 4
BLOCK = 1000  # texts compared in one task at once
_RNG = np.random.default_rng(20)
RATE = _RNG.gamma(2, 1, 1 << 16)
LOG_C = np.log(_RNG.gamma(2, 1, 1 << 16))
BETA = _RNG.random(1 << 16)
ODD = _RNG.integers(0, 1 << 63, BANDS * ROWS, np.uint64) * np.uint64(2) + np.uint64(1)


def text_id():
    return F.xxhash64(F.md5(F.coalesce("text", F.lit(""))))


class Idf:
    """Inverse document frequencies: a sorted table of the common shingles, one value for the rest."""

    def __init__(self, value: np.ndarray, df: np.ndarray, n_docs: int):
        order = np.argsort(value)
        self.value, self.rare = value[order], float(np.log(1 / COMMON)) + 1
        self.idf = np.log(n_docs / df[order]) + 1

    def __call__(self, value: np.ndarray) -> np.ndarray:
        if not len(self.value):
            return np.full(len(value), self.rare)
        at = np.minimum(np.searchsorted(self.value, value), len(self.value) - 1)
        return np.where(self.value[at] == value, self.idf[at], self.rare)


def weighted(data: np.ndarray, ends: np.ndarray, idf: Idf) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    value, doc, n = sh.counted(*sh.word_shingles(data, ends))
    return value, doc, n * idf(value)


def _common_here(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shingles in at least half the common share of a run of texts, with their number of texts there."""
    held, n_docs, size = [], 0, 0
    schema = pa.schema([("value", pa.int64()), ("df", pa.int64())])

    def counts():
        value, n = np.unique(np.concatenate(held), return_counts=True)
        keep = n >= COMMON / 2 * n_docs
        return pa.record_batch([value[keep].view(np.int64), n[keep]], schema=schema)

    for batch in batches:
        data, ends = sh.utf8(batch.column(0))
        for a, b in sh.chunks(ends):
            value, _, _ = sh.counted(*sh.word_shingles(data, ends[a:b + 1]))
            held, n_docs, size = [*held, value], n_docs + b - a, size + len(value)
            if size > 4_000_000:
                yield counts()
                held, n_docs, size = [], 0, 0
    if held:
        yield counts()


def document_frequencies(docs: DataFrame) -> Idf:
    """Exact document frequencies of the common shingles, in two passes.

    A shingle in ``COMMON`` of all texts is in at least half that share of enough runs of texts
    for its counts there to reach half of ``COMMON``; those candidates are then counted exactly.
    """
    spark, texts = docs.sparkSession, docs.select("text")
    n_docs = texts.count()
    near = (texts.mapInArrow(_common_here, "value long, df long").groupBy("value").agg(F.sum("df").alias("df"))
            .where(F.col("df") >= COMMON / 2 * n_docs).toPandas())
    table = spark.sparkContext.broadcast(np.sort(near["value"].to_numpy(np.int64).view(np.uint64)))

    def count(batches):
        total = np.zeros(len(table.value), np.int64)
        for batch in batches:
            data, ends = sh.utf8(batch.column(0))
            for a, b in sh.chunks(ends):
                value, _, _ = sh.counted(*sh.word_shingles(data, ends[a:b + 1]))
                if len(total) and len(value):
                    at = np.minimum(np.searchsorted(table.value, value), len(total) - 1)
                    total += np.bincount(at[table.value[at] == value], minlength=len(total))
        yield pa.record_batch([table.value.view(np.int64), total], names=["value", "df"])

    exact = (texts.mapInArrow(count, "value long, df long").groupBy("value").agg(F.sum("df").alias("df"))
             .where(F.col("df") >= COMMON * n_docs).toPandas())
    return Idf(exact["value"].to_numpy(np.int64).view(np.uint64), exact["df"].to_numpy(np.float64), max(n_docs, 1))


def _sortable(log_a: np.ndarray) -> np.ndarray:
    """32-bit codes in the order of the values, in the upper half of 64 bits."""
    bits = log_a.astype(np.float32).view(np.uint32)
    return np.where(bits >> 31, ~bits, bits | np.uint32(1 << 31)).astype(np.uint64) << np.uint64(32)


def _log_a(at, weight) -> np.ndarray:
    rate = RATE[at]
    return LOG_C[at] - rate * (np.floor(np.log(weight) / rate + BETA[at]) - BETA[at]) - rate


def samples(value: np.ndarray, doc: np.ndarray, weight: np.ndarray, rare: float) -> np.ndarray:
    """One row of samples per text that has shingles; ``doc`` is sorted.

    A sample is the smallest ln(a) with the bits that identify shingle and level.  The random
    numbers of a shingle come from tables, indexed by its hash, so most are looked up ready-made.
    """
    usual = _sortable(_log_a(np.arange(1 << 16), rare))
    other = np.flatnonzero(weight != rare)
    starts = np.flatnonzero(np.r_[True, doc[1:] != doc[:-1]])
    out = np.empty((len(starts), len(ODD)), np.uint64)
    for d, odd in enumerate(ODD):
        x = value * odd
        x ^= x >> np.uint64(29)
        at = (x >> np.uint64(48)).astype(np.int64)
        code = usual[at]
        if len(other):
            code[other] = _sortable(_log_a(at[other], weight[other]))
        out[:, d] = np.minimum.reduceat(code | (x & np.uint64(0xFFFFFFFF)), starts)
    return out


def sketches(docs: DataFrame, idf: Idf) -> DataFrame:
    """``doc_id``, ``id`` (hash of the text's digest) and the text's band keys (none without words)."""
    shared = docs.sparkSession.sparkContext.broadcast(idf)

    def run(batches):
        for batch in batches:
            data, ends = sh.utf8(batch.column(1))
            keys: list = [[]] * len(batch)
            for a, b in sh.chunks(ends):
                value, doc, weight = weighted(data, ends[a:b + 1], shared.value)
                if len(value):
                    drawn = samples(value, doc, weight, shared.value.rare).reshape(-1, BANDS, ROWS)
                    key = np.arange(BANDS, dtype=np.uint64)[None, :] * np.ones(len(drawn), np.uint64)[:, None]
                    for row in range(ROWS):
                        key = sh.mix(key * np.uint64(31) + drawn[:, :, row])
                    for i, own in zip(np.unique(doc), key.view(np.int64)):
                        keys[a + i] = own
            yield pa.record_batch([batch.column(0), batch.column(2), pa.array(keys, pa.list_(pa.int64()))],
                                  names=["doc_id", "id", "bands"])

    return docs.select(F.col("doc_id").cast("long"), "text", text_id().alias("id")).mapInArrow(
        run, "doc_id long, id long, bands array<long>")


def components(members: DataFrame) -> DataFrame:
    """``id``, ``label``: the smallest id of all those joined through common keys of (``id``, ``key``)."""
    members = saved(members, "component-members")
    labels = saved(members.select("id").distinct().withColumn("label", F.col("id")), "component-labels")
    while True:
        lowest = members.join(labels, "id").groupBy("key").agg(F.min("label").alias("low"))
        near = members.join(lowest, "key").groupBy("id").agg(F.min("low").alias("low"))
        # a label is an id too: following it halves the way left
        ahead = labels.select(F.col("id").alias("low"), F.col("label").alias("ahead"))
        after = saved(labels.join(near, "id").join(ahead, "low").select(
            "id", F.least("label", "low", "ahead").alias("label"), F.col("label").alias("old")), "component-labels")
        labels = after.select("id", "label")
        if after.where("label < old").isEmpty():
            return labels


def _linked(texts: pa.Array, asked: np.ndarray, idf: Idf, only_asked: bool) -> np.ndarray:
    """A label per text, equal for those linked; ``asked`` marks texts that must meet all others.

    Unless ``only_asked``, every text outside the largest class so far meets all others too, so classes are final.
    """
    data, ends = sh.utf8(texts)
    value, doc, weight = weighted(data, ends, idf)
    n = len(texts)
    _, value = np.unique(value, return_inverse=True)
    edges = np.searchsorted(doc, np.arange(n + 1))
    total = np.bincount(doc, weight, n)
    label, vector, met = np.arange(n), np.zeros(int(value.max()) + 1 if len(value) else 0), np.zeros(n, bool)
    while True:
        largest = np.bincount(label, minlength=n).argmax()
        todo = np.flatnonzero(~met & (asked | (not only_asked) & ((label != largest) | ~met.any())))
        if not len(todo):
            return label
        i = todo[np.argmax(asked[todo])]
        met[i] = True
        own = slice(edges[i], edges[i + 1])
        vector[value[own]] = weight[own]
        both = np.bincount(doc, np.minimum(weight, vector[value]), n)
        vector[value[own]] = 0
        near = both >= SIMILAR * (total + total[i] - both) - 1e-9
        near[i] = True
        label[np.isin(label, label[near])] = label[i]


def _compare(groups: DataFrame, idf: Idf, only_asked: bool = False) -> DataFrame:
    """Members (``id``, ``key``) of the classes found in each ``task`` of (``group``, ``id``, ``asked``, ``text``)."""
    shared = groups.sparkSession.sparkContext.broadcast(idf)

    def run(table: pa.Table) -> pa.Table:
        group, ids = table["group"].to_numpy(), table["id"].to_numpy()
        asked, texts = table["asked"].to_numpy(), table["text"].combine_chunks()
        key = np.empty(len(ids), object)
        task = table["task"][0].as_py()
        order = np.argsort(group, kind="stable")
        for part in np.split(order, np.flatnonzero(np.diff(group[order])) + 1):
            label = _linked(texts.take(pa.array(part)), asked[part], shared.value, only_asked)
            key[part] = [f"{task}/{i}" for i in ids[part][label]]
        return pa.table({"id": ids, "key": pa.array(key, pa.string())})

    return groups.groupBy("task").applyInArrow(run, "id long, key string")


def _block_pairs(texts: DataFrame, apart: DataFrame) -> DataFrame:
    """Tasks in which the texts of ``apart`` (``id``, ``group``) meet all texts of their group, one for two blocks.

    The first blocks of a group hold the texts apart, the others the rest; two of the others never meet.
    """
    sizes = apart.groupBy("group").agg(F.count(F.lit(1)).alias("n_apart"))
    marked = texts.join(sizes, "group").join(apart.select("id", F.lit(True).alias("apart")), "id", "left")
    first, rest = F.ceil(F.col("n_apart") / BLOCK), F.ceil((F.col("n") - F.col("n_apart")) / BLOCK)
    deal = lambda blocks: F.pmod(F.xxhash64("id"), blocks)
    marked = marked.withColumn("block", F.when(F.col("apart"), deal(first)).otherwise(first + deal(rest)))
    others = F.sequence(F.lit(0).cast("long"), F.when(F.col("apart"), first + rest).otherwise(first) - 1)
    return marked.select("group", "id", "text", "block", F.explode(others).alias("other")).select(
        "group", "id", "text", (F.col("block") <= F.col("other")).alias("asked"),
        F.concat_ws(":", "group", F.least("block", "other"), F.greatest("block", "other")).alias("task"))


def near_classes(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``id``, ``class_id`` (smallest ``doc_id`` of the class), its number of different texts, ``kept``.

    ``kept`` marks the row that represents the class; a null id represents one only if all its ids are null.
    """
    ship_package(docs.sparkSession)
    idf = document_frequencies(docs)
    rows = saved(sketches(docs, idf), "near-sketches")
    one = saved(rows.groupBy("id").agg(F.min("doc_id").alias("doc_id"), F.first("bands").alias("bands")), "near-texts")
    bands = one.select("id", F.explode("bands").alias("key"))
    shared = bands.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("key")
    groups = components(bands.join(shared, "key")).withColumnRenamed("label", "group")
    sizes = groups.groupBy("group").agg(F.count(F.lit(1)).alias("n"))
    groups = saved(groups.join(sizes, "group"), "near-groups")

    texts = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
             .withColumn("id", text_id()).join(groups.join(one.select("id", "doc_id"), "id"), ["id", "doc_id"]))
    bins = F.lit(max(1, groups.where(f"n <= {BLOCK}").count() // BLOCK))
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    own = F.when(F.col("n") <= BLOCK, F.pmod(F.xxhash64("group"), bins).cast("string")).otherwise(
        F.concat_ws(":", "group", F.pmod(F.xxhash64("id"), blocks)))
    pivot = (F.col("id") == F.col("group")) & (F.col("n") > BLOCK)
    everywhere = F.transform(F.sequence(F.lit(0), blocks - 1), lambda i: F.concat_ws(":", "group", i))
    deal = lambda asked: texts.select("group", "id", "text", asked.alias("asked"), F.explode(
        F.when(asked, everywhere).otherwise(F.array(own))).alias("task"))
    found = saved(_compare(deal(pivot), idf), "near-links")
    large = groups.where(f"n > {BLOCK}")
    if not large.isEmpty():
        labels = components(found.join(large, "id", "left_semi"))
        apart = labels.join(large, "id").join(
            labels.select(F.col("id").alias("group"), F.col("label").alias("main")), "group").where("label != main")
        apart = saved(apart.select("id", "group"), "near-apart")
        pairs = _block_pairs(texts.where(f"n > {BLOCK}"), apart)
        found = found.unionByName(saved(_compare(pairs, idf, only_asked=True), "near-links"))
    classes = components(found)
    texts = one.select("id", "doc_id").join(classes, "id", "left").withColumn("label", F.coalesce("label", "id"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no"), "doc_id", "id")).alias("first")
    named = texts.groupBy("label").agg(first, F.count(F.lit(1)).alias("n_texts"))
    return rows.select("doc_id", "id").join(texts.join(named, "label").select("id", "first", "n_texts"), "id").select(
        "doc_id", "id", F.col("first.doc_id").alias("class_id"), "n_texts",
        (F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("id") == F.col("first.id"))).alias("kept"))


def keep_one(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` without near-duplicates: of each class, the text with the smallest id stays, once."""
    kept = near_classes(docs).where("kept").select(F.col("doc_id").alias("__doc"), F.col("id").alias("__text"))
    rows = docs.withColumn("__id", text_id())
    once = F.row_number().over(Window.partitionBy("__id", "doc_id").orderBy(F.lit(0)))
    return (rows.withColumn("__row", once).where("__row = 1")
            .join(kept, (F.col("__id") == F.col("__text")) & F.col("doc_id").eqNullSafe(F.col("__doc")), "left_semi")
            .drop("__row", "__id"))


def document_classes(spark: SparkSession, base: str) -> DataFrame:
    """The near-duplicate class of every document, named by its smallest id, and how many different texts it has."""
    return near_classes(documents(spark, base)).select("doc_id", "class_id", "n_texts", "kept")
