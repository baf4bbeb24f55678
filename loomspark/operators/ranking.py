"""Ranking candidates, vector scoring and ranking quality as DataFrame operators.

Vectors are ``array<double>`` columns; a dot product runs inside a row with
higher-order functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.hashing import hash_int, unit_hash


def dot(a: Column, b: Column) -> Column:
    """Dot product of two equal-length numeric arrays (0 if either is null)."""
    return F.coalesce(F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, x: acc + x),
                      F.lit(0.0))


def weighted_sample_sets(items: DataFrame, item: str, weight: str, n_sets: int, size: int, seed: int,
                         chunks: int = 64) -> DataFrame:
    """``n_sets`` independent samples of ``size`` items without replacement,
    each item drawn with probability proportional to ``weight``.

    Efraimidis-Spirakis keys ``-ln(1 - u) / weight``: the ``size`` smallest
    keys form the sample; zero-weight items come last, by name.  The top is
    taken first within hash chunks of the items, then over the chunk winners,
    so no task sorts a whole set.  Returns (set_id, rank, item), rank from 0.
    """
    sets = items.select(item, weight, F.explode(F.sequence(F.lit(0), F.lit(n_sets - 1))).alias("set_id"))
    key = F.when(F.col(weight) > 0, -F.log(1.0 - unit_hash(seed, "set_id", item)) / F.col(weight))
    keyed = sets.select("set_id", item, F.coalesce(key, F.lit(float("inf"))).alias("_k"),
                        (hash_int(seed, item) % chunks).alias("_chunk"))
    order = [F.col("_k").asc(), F.col(item).asc()]
    first = keyed.withColumn("_r", F.row_number().over(Window.partitionBy("set_id", "_chunk").orderBy(*order))) \
        .where(F.col("_r") <= size)
    final = first.withColumn("rank", F.row_number().over(Window.partitionBy("set_id").orderBy(*order)) - 1) \
        .where(F.col("rank") < size)
    return final.select("set_id", F.col("rank").cast("int"), item)


def reciprocal_rank_metrics(run: DataFrame, targets: DataFrame, case: list[str], item: str,
                            cutoff: int = 100) -> DataFrame:
    """Mean reciprocal rank within ``cutoff`` and precision at one.

    ``run``: (case..., item, rank from 1); ``targets``: (case..., item) of the
    judged cases.  A case whose targets are absent or ranked past the cutoff
    scores 0 and still counts.
    """
    t = targets.select(*case, item).distinct()
    best = run.join(t, case + [item]).groupBy(*case).agg(F.min("rank").alias("_best"))
    cases = t.select(*case).distinct().join(best, case, "left")
    rr = F.when(F.col("_best") <= cutoff, 1.0 / F.col("_best")).otherwise(F.lit(0.0))
    p1 = F.when(F.col("_best") == 1, F.lit(1.0)).otherwise(F.lit(0.0))
    return cases.agg(F.count(F.lit(1)).alias("n_cases"), F.avg(rr).alias("mrr"), F.avg(p1).alias("p_at_1"))
