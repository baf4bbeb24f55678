"""Multiclass classifiers judged by the probabilities they list per row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.order_stats import prefix_sums


def class_probabilities(rows: DataFrame, label: str, scores: str, other: str) -> DataFrame:
    """Add ``ranked``: a probability for every class, best first, ties by name.

    ``scores`` lists structs of ``intent`` and ``probability``; classes are all names in ``label`` or
    ``scores``.  An unlisted class has 0, and ``other`` has what the rest leave over.
    The set of class names is one row, so it is joined to every row.
    """
    names = rows.select(F.explode(F.concat(F.array(label, F.lit(other)), F.transform(scores, lambda s: s["intent"]))).alias("c"))
    classes = names.where("c IS NOT NULL").agg(F.array_sort(F.collect_set("c")).alias("_classes"))

    def listed(c: Column) -> Column:
        return F.coalesce(F.array_max(F.transform(F.filter(scores, lambda s: s["intent"] == c), lambda s: s["probability"])), F.lit(0.0))

    # sorting by the negative puts the highest first and keeps ties in name order
    entry = lambda p, c: F.struct((F.lit(0.0) - p).alias("minus"), c.alias("name"))
    rows = rows.join(F.broadcast(classes)).withColumn("_known", F.transform(
        F.array_remove("_classes", other), lambda c: entry(listed(c), c)))
    left = F.round(F.greatest(F.aggregate("_known", F.lit(1.0), lambda a, k: a + k["minus"]), F.lit(0.0)), 6)
    ranked = F.array_sort(F.array_append("_known", entry(left, F.lit(other))))
    return rows.withColumn("ranked", F.transform(ranked, lambda k: F.struct(
        k["name"].alias("name"), (F.lit(0.0) - k["minus"]).alias("probability")))).drop("_classes", "_known")


def curve_points(judged: DataFrame, label: str, pooled: str = "micro") -> DataFrame:
    """Per class and distinct probability: rows at it (``pos``, ``neg``), at or above it (``tp``, ``fp``), and in all.

    ``pooled`` names one more class that holds the (row, class) pairs of all classes.  Pairs are
    counted per probability first; the running sums over these counts are split over many tasks.
    """
    pairs = judged.select(F.col(label).alias("_y"), F.explode("ranked").alias("_k"))
    hit = F.coalesce(F.col("_y") == F.col("class"), F.lit(False)).cast("long")
    counts = (pairs.select("_y", F.col("_k.name").alias("class"), F.col("_k.probability").alias("threshold"))
              .groupBy("class", "threshold").agg(F.sum(hit).alias("pos"), F.sum(1 - hit).alias("neg")))
    pool = counts.groupBy("threshold").agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg"))
    counts = counts.unionByName(pool.withColumn("class", F.lit(pooled)))
    totals = counts.groupBy("class").agg(F.sum("pos").alias("all_pos"), F.sum("neg").alias("all_neg"))
    before = Window.orderBy("class").rowsBetween(Window.unboundedPreceding, -1)  # one row per class
    totals = totals.select("*", *[F.coalesce(F.sum(f"all_{k}").over(before), F.lit(0)).alias(f"_{k}0") for k in ("pos", "neg")])
    order = ["class", F.col("threshold").desc()]
    summed = prefix_sums(prefix_sums(counts, order, "pos", "_tp"), order, "neg", "_fp")
    return summed.join(totals, "class").select(
        "class", "threshold", "pos", "neg", (F.col("_tp") - F.col("_pos0") + F.col("pos")).cast("long").alias("tp"),
        (F.col("_fp") - F.col("_neg0") + F.col("neg")).cast("long").alias("fp"), "all_pos", "all_neg")


def curve_areas(points: DataFrame) -> DataFrame:
    """Area under the ROC curve per class: won (positive, negative) pairs, ties one half; null without both kinds."""
    won = F.col("pos") * (F.col("all_neg") - F.col("fp") + F.col("neg") / 2)
    return points.groupBy("class", "all_pos", "all_neg").agg(F.sum(won).alias("_won")).select(
        "class", F.try_divide("_won", F.col("all_pos").cast("double") * F.col("all_neg")).alias("auc"))


def weighted_f1(rows: DataFrame, label: str, predicted: str) -> DataFrame:
    """One row, ``weighted_f1``: F1 per label, weighted by its rows; 0 for labels never predicted."""
    cells = rows.groupBy(F.col(label).alias("_y"), F.col(predicted).alias("_p")).agg(F.count(F.lit(1)).alias("_n"))
    true = cells.groupBy("_y").agg(F.sum("_n").alias("_rows"), F.sum(F.when(F.col("_y") == F.col("_p"), F.col("_n"))).alias("_hit"))
    guessed = cells.groupBy(F.col("_p").alias("_y")).agg(F.sum("_n").alias("_guessed"))
    f1 = 2 * F.coalesce("_hit", F.lit(0)) / (F.col("_rows") + F.coalesce("_guessed", F.lit(0)))
    return true.join(guessed, "_y", "left").agg(F.try_divide(F.sum(f1 * F.col("_rows")), F.sum("_rows")).alias("weighted_f1"))
