"""Exact random samples that depend on a seed and the rows alone, not on their order or place."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sample_rows(df: DataFrame, by: str, n: int, seed: int = 42) -> DataFrame:
    """Exactly ``n`` rows of each ``by`` (all, if it has fewer), drawn without replacement; equal rows count each.

    Every row gets a number from 0 to 1, and the smallest are drawn.  Equal rows cannot be told
    apart, so the smallest numbers of m such rows are drawn in order: the next one is the least of
    those left.  Only hashes are shuffled, and every task passes on its ``n`` best of each ``by``.
    """
    keyed = df.withColumn("_row", F.md5(F.to_json(F.struct(*df.columns))))
    copies = keyed.groupBy(by, "_row").agg(F.count(F.lit(1)).alias("_m"))
    uniform = lambda i: F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("_row"), i), 11) / float(1 << 53)
    after = lambda past, i: 1 - (1 - F.coalesce(F.try_element_at(past, F.lit(-1)), F.lit(0.0))) * F.pow(1 - uniform(i), 1 / (F.col("_m") - i))
    numbers = F.aggregate(F.sequence(F.lit(0), F.least(F.col("_m"), F.lit(n)).cast("int") - 1), F.array().cast("array<double>"),
                          lambda past, i: F.array_append(past, after(past, i)))
    turn = F.row_number().over(Window.partitionBy(by).orderBy("_u", "_row"))
    drawn = (copies.select(by, "_row", F.explode(numbers).alias("_u")).withColumn("_turn", turn).where(F.col("_turn") <= n)
             .groupBy("_row").agg(F.count(F.lit(1)).cast("int").alias("_times")))
    return (keyed.join(drawn, "_row").dropDuplicates(["_row"])
            .select(*df.columns, F.explode(F.sequence(F.lit(1), F.col("_times"))).alias("_copy")).drop("_copy"))
