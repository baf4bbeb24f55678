"""Call transcripts with entity annotations: span checks, mention search,
token tags for a tagger, merged predictions and exact-span scores.

Table ``transcripts`` (``_id``, ``text``, ``entity`` array of (string, span
[start, end), type)).  Each transcript and its annotations form one row, so all
per-document work runs inside that row; predictions are merged with a window per
document.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.hashing import unit_hash
from ..operators.spans import (clean_documents, exact_span_scores, flat_spans, locate_mentions as find_mentions,
                               merge_adjacent, span_checks, token_tags)
from ..session import work_dir
from ..sources.tables import read_table

SEED = 42
ENTITY_TYPES = ["person", "amount", "date", "account", "phone", "org"]  # annotation types
SHIFT_SHARE = 0.1  # share of gold spans moved by one character in the simulated predictions
KEY = "_id"


def _docs(spark: SparkSession, base: str) -> DataFrame:
    t = read_table(spark, base, "transcripts")
    return t.select(KEY, "text", flat_spans(F.col("entity")).alias("spans"))


def checked(docs: DataFrame) -> DataFrame:
    return span_checks(docs, KEY, "text", "spans", ENTITY_TYPES)


def transcript_span_checks(spark: SparkSession, base: str) -> DataFrame:
    """Per transcript: entity count, out-of-range and mismatched spans,
    intersecting pairs and type coverage.  Transcripts with a broken span are
    also written, whole, to a quarantine folder."""
    docs = _docs(spark, base)
    c = checked(docs)
    bad = c.where((F.col("n_out_of_range") > 0) | (F.col("n_mismatch") > 0)).select(KEY)
    (read_table(spark, base, "transcripts").join(bad, KEY, "left_semi")
        .write.mode("overwrite").parquet(os.path.join(work_dir(spark, "transcript_quarantine"), "quarantine")))
    return c


def locate_mentions(spark: SparkSession, base: str) -> DataFrame:
    """Every whole-word occurrence of each annotated string in its transcript."""
    return find_mentions(_docs(spark, base), KEY, "text", "spans")


def in_range_docs(docs: DataFrame) -> DataFrame:
    ok = checked(docs).where(F.col("n_out_of_range") == 0).select(KEY)
    return docs.join(ok, KEY, "left_semi")


def tags(spark: SparkSession, base: str) -> DataFrame:
    return token_tags(in_range_docs(_docs(spark, base)), KEY, "text", "spans")


def write_tag_files(t: DataFrame, folder: str) -> None:
    """``token tag`` lines per transcript, one blank line after each transcript."""
    per_doc = (t.groupBy(KEY)
                .agg(F.sort_array(F.collect_list(F.struct("position", F.concat_ws(" ", "token", "tag")))).alias("_l"))
                .select(KEY, F.concat(F.array_join(F.transform("_l", lambda x: x.getField("col2")), "\n"),
                                      F.lit("\n")).alias("value")))
    per_doc.sortWithinPartitions(KEY).select("value").write.mode("overwrite").text(folder)


def spans_to_tags(spark: SparkSession, base: str) -> DataFrame:
    """One row per whitespace token of transcripts with in-range spans, tagged
    with its entity type or 'O'; also written as token-tag text files."""
    t = tags(spark, base)
    write_tag_files(t, os.path.join(work_dir(spark, "token_tags"), "tags"))
    return t.select(KEY, "position", "token", "tag")


def token_predictions(t: DataFrame, seed: int = SEED) -> DataFrame:
    """Entity-tagged tokens as scored span predictions."""
    return t.where(F.col("tag") != "O").select(
        KEY, "start", "end", F.col("tag").alias("type"), unit_hash(seed, KEY, "start").alias("score"))


def merge_adjacent_entities(spark: SparkSession, base: str) -> DataFrame:
    """Neighbouring same-type token predictions one character apart as one span."""
    m = merge_adjacent(token_predictions(tags(spark, base)), KEY)
    return m.select(KEY, "start", "end", "type", "score", "n_parts")


def shifted_predictions(gold: DataFrame, share: float = SHIFT_SHARE, seed: int = SEED) -> DataFrame:
    moved = unit_hash(seed, KEY, "start", "end", "type") < share
    return gold.select(KEY, F.when(moved, F.col("start") + 1).otherwise(F.col("start")).alias("start"),
                       F.when(moved, F.col("end") + 1).otherwise(F.col("end")).alias("end"), "type")


def gold_spans(docs: DataFrame) -> DataFrame:
    return docs.select(KEY, F.inline("spans")).select(KEY, "start", "end", "type").distinct()


def entity_scores(spark: SparkSession, base: str) -> DataFrame:
    """Exact-span precision, recall and F1 per type and overall, of predictions
    that copy the gold spans with a seeded one-character shift of some."""
    gold = gold_spans(_docs(spark, base))
    return exact_span_scores(gold, shifted_predictions(gold), [KEY, "start", "end", "type"])


def clean_transcripts(spark: SparkSession, base: str) -> DataFrame:
    """Transcripts as plain ASCII words, with every annotated span moved along.

    Entities left without a place in the clean text are written, with their transcript, to a quarantine folder.
    """
    folder = work_dir(spark, "clean_transcripts")
    clean_documents(_docs(spark, base), KEY, "text", "spans").write.parquet(os.path.join(folder, "documents"))
    done = spark.read.parquet(os.path.join(folder, "documents"))
    done.where(F.size("dropped") > 0).select(KEY, "text", "dropped").write.parquet(os.path.join(folder, "quarantine"))
    return done.select(KEY, "text", "entities")
