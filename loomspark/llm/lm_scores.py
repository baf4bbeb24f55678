"""Cross-entropy difference of documents under two matched language models.

The target model learns from the texts labelled as good, the background model from all texts.
Both are 4-gram models over the UTF-16 units of the texts in lower case, so every character of
every script counts as itself (rare ones as two units), and four units fit one 64-bit number.
A document's score is the mean over its characters of (target loss - background loss), in
nats: the lower, the more it reads like the target.

The table of 4-grams grows with the corpus, so it is written and joined, never sent to all
tasks.  Texts are dealt into blocks of a few megabytes.  A block asks for each of its different
4-grams once, which are few beside its characters, and gets their losses to score its texts.

Null and empty texts have no characters and a null score.  Repeated rows count as often as they
occur.  Without any target text both models are the background model and all scores are zero.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomspark.llm import shingles as sh
from loomspark.llm.common import documents, saved
from loomspark.session import ship_package
from loomspark.sources.tables import read_table

ORDER = 4
BLOCK_BYTES = 1 << 21


def grams(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The 4-gram that ends at each unit of the texts, the offsets between texts, and their numbers of characters.

    The last unit is in the lowest 16 bits; places before a text count as unit 0.
    """
    texts = [t.lower() if t else "" for t in column.to_pylist()]
    coded = [t.encode("utf-16-le", "surrogatepass") for t in texts]
    ends = np.r_[0, np.cumsum([len(c) // 2 for c in coded])].astype(np.int64)
    unit = np.frombuffer(b"".join(coded), np.uint16).astype(np.int64)
    at = np.arange(len(unit)) - np.repeat(ends[:-1], np.diff(ends))
    gram = unit.copy()
    for k in range(1, ORDER):
        gram[k:] |= np.where(at[k:] >= k, unit[:-k], 0) << 16 * k
    return gram, ends, np.array([len(t) for t in texts], np.int64)


def in_blocks(docs: DataFrame, is_target: str) -> DataFrame:
    """``doc_id``, ``text``, ``good`` and the ``block`` of every document, written once so that blocks stay as they are."""
    def run(batches):
        block, size = TaskContext.get().partitionId() << 32, 0
        for batch in batches:
            _, ends = sh.utf8(batch.column(1))
            yield pa.record_batch([*batch.columns, pa.array(block + (size + ends[:-1] - ends[0]) // BLOCK_BYTES)],
                                  names=["doc_id", "text", "good", "block"])
            size += int(ends[-1] - ends[0])

    rows = docs.select(F.col("doc_id").cast("long"), "text", F.coalesce(is_target, F.lit(False)).alias("good"))
    return saved(rows.mapInArrow(run, "doc_id long, text string, good boolean, block long"), "score-blocks")


def block_counts(blocks: DataFrame) -> DataFrame:
    """How often each 4-gram occurs in a ``block``: ``n`` times, ``n_target`` of them in target texts."""
    def run(batches):
        for batch in batches:
            block = batch.column(2).to_numpy()
            edges = np.r_[0, np.flatnonzero(np.diff(block)) + 1, len(block)]
            for a, b in zip(edges[:-1], edges[1:]):
                part = batch.slice(a, b - a)
                gram, ends, _ = grams(part.column(0))
                good = np.repeat(part.column(1).to_numpy(zero_copy_only=False), np.diff(ends))
                seen, n = np.unique(gram, return_counts=True)
                n_target = np.zeros(len(seen), np.int64)
                of_target, times = np.unique(gram[good], return_counts=True)
                n_target[np.searchsorted(seen, of_target)] = times
                yield pa.record_batch([np.full(len(seen), block[a] if b > a else 0), seen, n.astype(np.int64), n_target],
                                      names=["block", "gram", "n", "n_target"])

    return saved(blocks.select("text", "good", "block").mapInArrow(run, "block long, gram long, n long, n_target long"), "score-counts")


def loss_differences(counts: DataFrame) -> DataFrame:
    """Target loss minus background loss (``difference``) of each 4-gram.

    The probability of a gram's last unit is smoothed by the order below (Witten-Bell), that of a single unit by an even one.
    """
    total = [F.sum("n").alias("n"), F.sum("n_target").alias("n_target")]
    table = saved(counts.groupBy("gram").agg(*total), "score-grams")
    shorter = lambda order: F.col("gram").bitwiseAND(F.lit((1 << 16 * order) - 1))
    below = None
    for order in range(1, ORDER + 1):
        level = table if order == ORDER else table.groupBy(shorter(order).alias("gram")).agg(*total)
        level = level.withColumn("context", F.shiftrightunsigned("gram", 16))
        contexts = level.groupBy("context").agg(
            F.sum("n").alias("all"), F.count(F.lit(1)).alias("kinds"), F.sum("n_target").alias("all_target"),
            F.greatest(F.count_if(F.col("n_target") > 0), F.lit(1)).alias("kinds_target"))
        level = level.join(contexts, "context")
        if below is None:  # without target texts its probabilities are null
            level = level.withColumn("p", 1 / F.col("kinds")).withColumn("q", F.when(F.col("all_target") > 0, F.col("p")))
        else:
            level = level.withColumn("short", shorter(order - 1)).join(below.withColumnRenamed("gram", "short"), "short")
        below = level.select("gram", ((F.col("n") + F.col("kinds") * F.col("p")) / (F.col("all") + F.col("kinds"))).alias("p"), (
            (F.col("n_target") + F.col("kinds_target") * F.col("q")) / (F.col("all_target") + F.col("kinds_target"))).alias("q"))
    return saved(below.select("gram", F.coalesce(F.log(F.col("p") / F.col("q")), F.lit(0.0)).alias("difference")), "score-losses")


def score(docs: DataFrame, is_target: str) -> DataFrame:
    """``doc_id``, ``n_chars`` and ``score`` of every document; the boolean column ``is_target`` marks target texts."""
    blocks = in_blocks(docs, is_target)
    counts = block_counts(blocks)
    losses = counts.select("block", "gram").join(loss_differences(counts), "gram").select("block", "gram", "difference")

    def run(texts: pa.Table, table: pa.Table) -> pa.Table:
        known, difference = table["gram"].to_numpy(), table["difference"].to_numpy()
        order = np.argsort(known)
        known, difference = known[order], difference[order]
        gram, ends, n = grams(texts["text"])
        total = np.r_[0, np.cumsum(difference[np.searchsorted(known, gram)])]
        mean = np.diff(total[ends]) / np.maximum(n, 1)
        return pa.table({"doc_id": texts["doc_id"], "n_chars": n, "score": pa.array(mean, mask=n == 0)})

    return blocks.select("block", "doc_id", "text").groupBy("block").cogroup(losses.groupBy("block")).applyInArrow(
        run, "doc_id long, n_chars long, score double")


def document_scores(spark: SparkSession, base: str) -> DataFrame:
    """Score every document against the texts labelled as of good quality and not toxic."""
    ship_package(spark)
    docs = documents(spark, base).select("doc_id", "text")
    good = read_table(spark, base, "labels").where("quality = 1 and toxic = 0").select("doc_id", F.lit(True).alias("good")).distinct()
    return score(docs.join(good.hint("merge"), "doc_id", "left"), "good")  # labels grow with the documents, so they are never broadcast
