"""Quality rules with thresholds that follow each language and source.

Every text is measured (words, symbols, repeated lines, repeated phrases, shouted words).
The shares of symbols, shouted words and repeated lines are summarised per language and source in quantile
sketches: counts of logarithmic buckets, whose sums over any split of the rows are the
sketch of all rows.  A document is rejected when a measure lies beyond its group's upper
fence, the upper quartile plus ``SPREAD`` interquartile ranges plus the measure's margin.
Groups below ``min_docs`` documents use the merged sketch of their language, and
languages below it the merged sketch of the corpus.

All work is DataFrame expressions.  Null and empty texts have no words and fail the base
rule; repeated rows are measured each on their own; an empty table gives an empty result.
Columns not named here are carried or ignored, whatever their names.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loomspark.llm.common import documents, join_stats, position_mask, saved

SPACE = r"[\x20\x09-\x0D]+"
NOT_SPACE = r"[^\x20\x09-\x0D]"
SPACES = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW_WORDS = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
SPREAD = 3.0
GROWTH = 1.02  # ratio of neighbouring bucket edges: quantiles are right within 1 %
BASE = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

#: measure -> (numerator, denominator, margin added to the fence)
MEASURES = {
    "symbol_share": ("n_symbols", "word_chars", 0.05),
    "shouted_share": ("n_shouted", "n_words", 0.20),
    "dup_line_share": ("n_dup_lines", "n_lines", 0.30),
}


def _shifted(hashes: str, by: int) -> Column:
    """Hash of each element with the one ``by`` places further on."""
    return F.zip_with(F.col(hashes), F.slice(F.col(hashes), F.lit(by + 1), F.greatest(F.size(hashes), F.lit(1))),
                      lambda a, b: F.xxhash64(a, b))


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` packed as struct ``doc``, with the counts of each whole text as long columns.

    Repeated phrases are found by hashing every window of eight words, sorting the hashes
    with their positions in the low bits, and comparing neighbours.  Write the result before
    filtering on a count: Spark would copy the whole computation into the filter, many times over.
    """
    rows = docs.select(F.struct(*docs.columns).alias("doc"), F.coalesce(F.col(text), F.lit("")).alias("t"))
    keep = ["doc", "n_words", "word_chars", "n_symbols", "n_shouted", "n_lines", "n_dup_lines"]
    rows = rows.select("doc", "t", F.array_remove(F.split("t", SPACE), "").alias("w"),
                       F.filter(F.split("t", "\n"), lambda x: x.rlike(NOT_SPACE)).alias("lines"))
    rows = rows.select(
        "doc", F.size("w").cast("long").alias("n_words"),
        F.length(F.translate("t", SPACES, "")).cast("long").alias("word_chars"),
        (F.length("t") - F.length(F.translate("t", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        F.regexp_count("t", F.lit(r"\p{Lu}{2,}")).cast("long").alias("n_shouted"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.transform("w", lambda x: F.xxhash64(x)).alias("h1"))
    for span in (1, 2, 4):
        rows = rows.select(*keep, _shifted(f"h{span}", span).alias(f"h{2 * span}"))
    rows = rows.select(*keep, F.slice("h8", F.lit(1), F.greatest(F.size("h8") - (WINDOW_WORDS - 1), F.lit(0))).alias("h"),
                       position_mask(F.size("h8")).alias("m"))
    rows = rows.select(*keep, "m", F.sort_array(F.transform("h", lambda x, i: x.bitwiseAND(F.col("m")).bitwiseOR(
        i.cast("long")))).alias("s"))
    same = lambda a, b: F.coalesce(a.bitwiseXOR(b).bitwiseAND(F.col("m")) == 0, F.lit(False))
    rows = rows.select(*keep, F.sort_array(F.transform(
        F.filter("s", lambda x, i: same(x, F.get("s", i + 1)) | same(x, F.get("s", i - 1))),
        lambda x: x.bitwiseAND(F.bitwise_not("m")))).alias("p"))
    covered = F.aggregate(
        F.zip_with("p", F.slice("p", F.lit(2), F.greatest(F.size("p"), F.lit(1))),
                   lambda a, b: F.least(F.lit(WINDOW_WORDS).cast("long"), F.coalesce(b - a, F.lit(WINDOW_WORDS)))),
        F.lit(0).cast("long"), lambda total, x: total + x)
    return rows.select(*keep, covered.alias("n_repeat_words"))


def base_failed() -> Column:
    return (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))


def _share(name: str) -> Column:
    part, whole, _ = MEASURES[name]
    return F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))


def sketch(measured: DataFrame, by: list[str]) -> DataFrame:
    """Bucket counts of every measure per group: ``by``, ``measure``, ``bucket``, ``n``.

    Sketches of disjoint row sets merge by adding ``n``.  Bucket -100000 holds zeros.
    """
    bucket = lambda v: F.when(v > 0, F.ceil(F.log(v) / F.log(F.lit(GROWTH)))).otherwise(F.lit(-100000)).cast("int")
    each = F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), bucket(_share(m)).alias("bucket"))
                               for m in MEASURES])).alias("x")
    return (measured.where(~base_failed()).select(*by, each)
            .groupBy(*by, "x.measure", "x.bucket").agg(F.count(F.lit(1)).alias("n")))


def fences(buckets: DataFrame, by: list[str]) -> DataFrame:
    """One row per group: its number of documents ``n_docs`` and a fence per measure."""
    group = Window.partitionBy(*by, "measure")
    ranked = (buckets.withColumn("upto", F.sum("n").over(group.orderBy("bucket")))
              .withColumn("all", F.sum("n").over(group))
              .withColumn("value", F.when(F.col("bucket") == -100000, 0.0).otherwise(F.pow(F.lit(GROWTH), "bucket"))))
    at = lambda q: F.min(F.when(F.col("upto") >= q * F.col("all"), F.col("value")))
    quartiles = ranked.groupBy(*by, "measure").agg(at(0.25).alias("q1"), at(0.75).alias("q3"), F.max("all").alias("all"))
    margin = F.create_map(*[F.lit(x) for m, (_, _, extra) in MEASURES.items() for x in (m, extra)])
    fence = F.col("q3") + SPREAD * (F.col("q3") - F.col("q1")) + margin[F.col("measure")]
    return quartiles.groupBy(*by).agg(
        F.max("all").alias("n_docs"),
        *[F.max(F.when(F.col("measure") == m, fence)).alias(f"max_{m}") for m in MEASURES])


def thresholds(measured: DataFrame, lang: Column, source: Column, min_docs: int = 100) -> DataFrame:
    """Written table of the fences that hold for each language and source."""
    groups = saved(sketch(measured.withColumn("lang", lang).withColumn("source", source), ["lang", "source"]),
                   "quality-sketches")
    merged = lambda by: groups.groupBy(*by, "measure", "bucket").agg(F.sum("n").alias("n"))
    names = [f"max_{m}" for m in MEASURES]
    own = fences(groups, ["lang", "source"])
    of_lang = fences(merged(["lang"]), ["lang"]).select(
        F.col("lang").alias("l"), F.col("n_docs").alias("lang_docs"), *[F.col(c).alias(f"lang_{c}") for c in names])
    of_all = fences(merged([]).withColumn("g", F.lit(0)), ["g"]).select(*[F.col(c).alias(f"all_{c}") for c in names])
    rows = own.join(of_lang, own["lang"].eqNullSafe(F.col("l")), "left").crossJoin(F.broadcast(of_all))
    return saved(rows.select("lang", "source", *[
        F.when(F.col("n_docs") >= min_docs, F.col(c)).when(F.col("lang_docs") >= min_docs, F.col(f"lang_{c}"))
        .otherwise(F.col(f"all_{c}")).alias(c) for c in names]), "quality-thresholds")


def judge(measured: DataFrame, limits: DataFrame, lang: Column, source: Column) -> DataFrame:
    """Add ``base_failed`` and ``kept``; a group without limits has no document past the base rule."""
    rows = measured.withColumn("lang", lang).withColumn("source", source)
    within = reduce(lambda a, b: a & b, [F.coalesce(_share(m) <= F.col(f"max_{m}"), F.lit(True)) for m in MEASURES])
    return (join_stats(rows, limits, ["lang", "source"])
            .withColumn("base_failed", base_failed()).withColumn("kept", ~F.col("base_failed") & within))


def verdicts(docs: DataFrame) -> DataFrame:
    """Counts, limits and verdict of each row; ``row`` is the hash of all its columns."""
    measured = measure(docs)
    lang, source = F.col("lang"), F.col("source")
    counts = saved(measured.select(
        F.col("doc.doc_id").alias("doc_id"), F.col("doc.lang").alias("lang"), F.col("doc.source").alias("source"),
        F.xxhash64("doc").alias("row"), *[c for c in measured.columns if c != "doc"]), "quality-measures")
    return judge(counts, thresholds(counts, lang, source), lang, source)


def quality_report(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, the base counts, ``base_failed``, ``kept`` and the limits applied."""
    return verdicts(docs).select("doc_id", *BASE, "base_failed", "kept", "n_shouted", "n_lines",
                                 *[f"max_{m}" for m in MEASURES])


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass the rules, with their own columns."""
    good = saved(verdicts(docs).where("kept").select(F.col("row").alias("__good")), "quality-kept")
    return docs.join(good, F.xxhash64(F.struct(*docs.columns)) == F.col("__good"), "left_semi")


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Judge every document by the quality rules."""
    return quality_report(documents(spark, base))
