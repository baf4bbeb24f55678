"""Order MinHash fingerprints of whole texts.

A text is cut into words, and every three words in a row form a k-mer.  Repeated k-mers
are told apart by their occurrence number.  One hash deals the numbered k-mers to 64 bins;
each bin selects its two minimal ones, puts them back into text order and hashes the pair.
Texts agree in a bin only if they hold the same k-mers in the same order, so the share of
agreeing bins falls with edit distance, also when words are only moved.

Everything is array work within a document's row: no rows are added, and nothing is
shuffled.  Equal texts have equal fingerprints.  Null and empty texts have an empty one;
two empty fingerprints are alike (1.0), an empty and a filled one are not (0.0).  Words
longer than 16 characters count as several, so texts without spaces are compared too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loomspark.llm.common import documents, position_mask, saved

WORD = r"\S{1,16}"
BIN_BITS = 6
HASH_BITS = 32 - BIN_BITS
NO_ID = -(1 << 63)  # stands for a null id while ids are ordered


def _bin(x: Column) -> Column:
    return F.shiftrightunsigned(x, 64 - BIN_BITS)


def add_signature(rows: DataFrame, text: str, out: str) -> DataFrame:
    """Add ``out``, an array of one int per filled bin: the bin number, then 26 bits of the pair's hash."""
    keep = rows.columns
    rows = rows.select(*keep, F.transform(F.regexp_extract_all(F.coalesce(F.col(text), F.lit("")), F.lit(WORD), F.lit(0)),
                                          lambda x: F.xxhash64(x)).alias("__w"))
    n = F.size("__w")
    rows = rows.select(*keep, F.slice(
        F.transform("__w", lambda x, i: F.xxhash64(x, F.get("__w", i + 1), F.get("__w", i + 2))),
        F.lit(1), F.greatest(n - 2, F.least(n, F.lit(1)))).alias("__k"), position_mask(n).alias("__m"))
    # equal k-mers become neighbours, in text order, with their positions in the low bits
    rows = rows.select(*keep, "__k", "__m", F.sort_array(F.transform(
        "__k", lambda x, i: x.bitwiseAND(F.col("__m")).bitwiseOR(i.cast("long")))).alias("__s"))
    new = lambda x, before: F.coalesce(x.bitwiseXOR(before).bitwiseAND(F.col("__m")) != 0, F.lit(True))
    rows = rows.select(*keep, "__k", "__m", "__s", F.filter(
        F.transform("__s", lambda x, i: F.when(new(x, F.get("__s", i - 1)), i)), lambda i: i.isNotNull()).alias("__first"))
    numbers = F.flatten(F.transform("__first", lambda start, i: F.sequence(
        F.lit(0), F.coalesce(F.get("__first", i + 1), F.size("__s")) - start - 1)))
    rows = rows.select(*keep, "__k", "__m", "__s", F.when(F.size("__first") < F.size("__s"), numbers)
                       .otherwise(F.array_repeat(F.lit(0), F.size("__s"))).alias("__occurrence"))
    rows = rows.select(*keep, "__k", "__m", F.sort_array(F.zip_with(
        "__s", "__occurrence", lambda x, number: F.coalesce(
            F.xxhash64(x.bitwiseAND(F.col("__m")), number).bitwiseAND(F.col("__m"))
            .bitwiseOR(x.bitwiseAND(F.bitwise_not("__m"))), F.lit(0).cast("long")))).alias("__q"))
    place = lambda x: x.bitwiseAND(F.bitwise_not("__m")).cast("int")
    kmer = lambda x: F.get("__k", place(x))

    def pair(x: Column, i: Column) -> Column:
        after = F.get("__q", i + 1)
        second = F.when(_bin(after) == _bin(x), after)
        hashed = F.when(second.isNull() | (place(x) < place(second)), F.xxhash64(kmer(x), kmer(second))).otherwise(
            F.xxhash64(kmer(second), kmer(x)))
        packed = F.shiftleft(_bin(x), HASH_BITS).bitwiseOR(F.shiftrightunsigned(hashed, 64 - HASH_BITS))
        return F.when(F.coalesce(_bin(x) != _bin(F.get("__q", i - 1)), F.lit(True)), packed)

    return rows.select(*keep, F.transform(F.filter(F.transform("__q", pair), lambda x: x.isNotNull()),
                                          lambda x: (x - F.lit(1 << 31)).cast("int")).alias(out))


def likeness(a: str, b: str) -> Column:
    """Share of the bins filled in either signature that agree."""
    bins = lambda c: F.transform(F.col(c), lambda x: F.shiftright(x, HASH_BITS))
    either = F.size(F.array_union(bins(a), bins(b)))
    return F.when(either == 0, 1.0).otherwise(F.size(F.array_intersect(a, b)) / either)


def as_text(signature: str) -> Column:
    """Eight hexadecimal digits per filled bin."""
    return F.array_join(F.transform(signature, lambda x: F.lpad(F.hex(x.cast("long") + F.lit(1 << 31)), 8, "0")), "")


def successors(ids: DataFrame, key: str) -> DataFrame:
    """For each distinct ``key``, the next smaller one as ``next``; the smallest is followed by the largest.

    Keys are range-partitioned and linked within partitions; one row per partition links their ends.
    """
    sorted_ids = saved(ids.select(key).distinct().repartitionByRange(F.desc(key)).withColumn(
        "part", F.spark_partition_id()), "sorted-keys")
    starts = sorted_ids.groupBy("part").agg(F.max(key).alias("start"))
    by_part = Window.orderBy("part")
    whole = by_part.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    starts = starts.select("part", F.coalesce(F.lead("start").over(by_part), F.first("start").over(whole)).alias("after"))
    inner = F.lead(key).over(Window.partitionBy("part").orderBy(F.desc(key)))
    return (sorted_ids.withColumn("inner", inner).join(F.broadcast(starts), "part")
            .select(key, F.coalesce("inner", "after").alias("next")))


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every text, and the text made from it by a large edit.

    The edit replaces the last half of the characters by as many from the start of the next
    document, in descending order of ``doc_id``.  A null id sorts last.  Where an id repeats,
    each of its rows is edited, and its first row in hash order serves as the next document.
    """
    key = F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID))
    # both joins below read this one shuffle of texts and signatures
    rows = add_signature(docs.select(key.alias("k"), F.coalesce("text", F.lit("")).alias("t")), "t", "sig").repartition("k")
    half = F.floor(F.length("t") / 2).cast("int")
    edited = (rows.join(successors(docs.select(key.alias("k")), "k"), "k")
              .select(F.nullif("k", F.lit(NO_ID)).alias("doc_id"), F.length("t").cast("long").alias("n_chars"),
                      half.alias("half"), "sig", "next", F.left("t", F.length("t") - half).alias("start")))
    first = F.row_number().over(Window.partitionBy("k").orderBy(F.xxhash64("t")))
    following = rows.withColumn("__row", first).where("__row = 1").select(
        F.col("k").alias("next"), F.col("t").alias("next_text"), F.col("sig").alias("next_sig"))
    both = edited.join(following, "next").select(
        "doc_id", "n_chars", "sig", "next_sig",
        F.concat("start", F.when(F.col("half") > 0, F.left("next_text", "half")).otherwise("")).alias("edited"))
    both = add_signature(both.withColumn("edited_sha256", F.sha2("edited", 256)), "edited", "edited_sig")
    return both.select("doc_id", "n_chars", "edited_sha256", as_text("sig").alias("fingerprint"),
                       as_text("edited_sig").alias("edited_fingerprint"), likeness("sig", "edited_sig").alias("near_edited"),
                       likeness("sig", "next_sig").alias("near_next"))


def document_fingerprints(spark: SparkSession, base: str) -> DataFrame:
    """Fingerprints of all documents, with their likeness to an edited form and to the next document."""
    return compare_with_edits(documents(spark, base))
