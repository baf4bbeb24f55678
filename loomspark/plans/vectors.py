"""Labelled vectors: nearest neighbours that label or reject new vectors, and pairs for similarity training."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.hashing import hash_int
from ..functions.order_stats import with_positions
from ..operators.similarity import CELL_ROWS, nearest_neighbour, usable
from ..session import checkpoint_root, work_dir
from ..sources.tables import read_table

SEED = 42
HELD_OUT = 5           # one vector in so many is a query
OUT_OF_SCOPE = 8       # labels from here on are out of scope
PARTNERS = 5
LIKE, UNLIKE = 0.95, 0.05


def reject_accuracy(answers: DataFrame) -> DataFrame:
    """Accuracy over ``label``, ``neighbour_label`` and ``cosine`` for rejection thresholds 0.00, 0.05 ... 0.95.

    A query is rejected (-1) if its neighbour is less similar than the threshold.
    """
    gold = F.when(F.col("label") >= OUT_OF_SCOPE, -1).otherwise(F.col("label"))
    at = F.col("step") / 20
    right = F.coalesce(F.when(F.col("cosine") >= at, F.col("neighbour_label")).otherwise(-1) == gold, F.lit(False)).cast("double")
    return (answers.where("label is not null").select("*", F.explode(F.sequence(F.lit(0), F.lit(19))).alias("step"))
            .groupBy(at.alias("threshold")).agg(F.avg(right).alias("accuracy"), F.avg(F.when(gold >= 0, right)).alias("in_scope_acc"),
                                                F.avg(F.when(gold < 0, right)).alias("out_scope_acc")))


def nearest_labelled(spark: SparkSession, base: str, out: str | None = None, cell_rows: int = CELL_ROWS) -> DataFrame:
    """Every held-out vector with a nearest labelled vector, its label and their cosine.

    Writes the accuracy for each rejection threshold and the recall of the search below ``out``.
    """
    out = out or work_dir(spark, "nearest-labelled")
    table = read_table(spark, base, "embeddings").withColumn("usable", usable("embedding"))
    held_out = F.col("vec_id") % HELD_OUT == 0
    labelled = table.where(~held_out & F.col("usable") & F.col("label").isNotNull())
    queries = table.where(held_out)
    found, facts = nearest_neighbour(queries.where("usable").select(F.col("vec_id").alias("q"), F.col("embedding").alias("vector")),
                                     labelled.select(F.col("vec_id").alias("c"), F.col("embedding").alias("vector")), SEED, cell_rows)
    labels = labelled.select(F.col("vec_id").alias("c"), F.col("label").alias("neighbour_label")).dropDuplicates(["c"])
    answers = queries.select(F.col("vec_id").alias("q"), "label").join(found.dropDuplicates(["q"]), "q", "left").join(labels, "c", "left").select(
        F.col("q").alias("vec_id"), F.col("c").alias("neighbour_id"), "neighbour_label", F.col("score").alias("cosine"), "label")
    answers.write.parquet(os.path.join(out, "answers"))
    answers = spark.read.schema(answers.schema).parquet(os.path.join(out, "answers"))
    reject_accuracy(answers).write.parquet(os.path.join(out, "accuracy"))
    spark.createDataFrame([facts], "cells int, visited int, recall double").write.json(os.path.join(out, "search"))
    return answers.drop("label")


def drawn_positions(seed: int, key: str, n: str, k: int):
    """``k`` different whole numbers below ``n`` (all, if fewer), drawn uniformly by the hash of ``key``.

    Floyd's method: draw number j comes from the first n - k + j + 1; if it is taken, the last of these stands in.
    """
    least = F.greatest(F.col(n) - k, F.lit(0))
    draws = F.transform(F.sequence(F.lit(0), F.lit(k - 1)), lambda j: F.struct(
        (least + j).alias("last"), F.pmod(F.xxhash64(F.lit(seed), F.col(key), j), least + j + 1).alias("x")))
    taken = F.aggregate(F.filter(draws, lambda d: d["last"] < F.col(n)), F.array().cast("array<bigint>"),
                        lambda acc, d: F.array_append(acc, F.when(F.array_contains(acc, d["x"]), d["last"]).otherwise(d["x"])))
    return taken


def similarity_pairs(members: DataFrame, k: int = PARTNERS, seed: int = SEED) -> DataFrame:
    """For every row of ``members`` (``vec_id``, ``label``), ``k`` partners of its label and ``k`` of other labels.

    Members are numbered label by label.  A draw is a number among those allowed, moved past the member
    itself or past its label, so groups of any size cost the same and no group is gathered.
    """
    placed = with_positions(members.select("vec_id", "label"), [], ["label", hash_int(seed, "vec_id"), "vec_id"], "place").checkpoint()
    groups = placed.groupBy("label").agg(F.min("place").alias("begin"), F.count(F.lit(1)).alias("size"))
    total = F.sum("size").over(Window.partitionBy())  # one row per label
    rows = placed.join(groups.withColumn("rest", total - F.col("size")).withColumn("mates", F.col("size") - 1), "label")
    same = F.transform(drawn_positions(seed, "vec_id", "mates", k), lambda x: F.col("begin") + x + F.when(
        F.col("begin") + x >= F.col("place"), 1).otherwise(0))
    other = F.transform(drawn_positions(seed + 1, "vec_id", "rest", k), lambda x: x + F.when(x >= F.col("begin"), F.col("size")).otherwise(0))
    kinds = F.explode(F.array(F.struct(F.lit("same").alias("kind"), F.lit(LIKE).alias("target"), same.alias("places")),
                              F.struct(F.lit("other").alias("kind"), F.lit(UNLIKE).alias("target"), other.alias("places")))).alias("d")
    draws = rows.select("vec_id", kinds).select("vec_id", "d.kind", "d.target", F.posexplode("d.places").alias("draw", "place"))
    return draws.join(placed.select("place", F.col("vec_id").alias("partner_id")), "place").select(
        "vec_id", "kind", "draw", "partner_id", "target")


def training_pairs(spark: SparkSession, base: str) -> DataFrame:
    """Similarity training pairs of all labelled vectors."""
    checkpoint_root(spark)
    return similarity_pairs(read_table(spark, base, "embeddings").where("label is not null and embedding is not null"))
