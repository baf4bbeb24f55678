"""Mixing sources to target weights by Poisson replication.

Each source has a target share of the mixture.  Its repetition rate is that share of the
wanted total over what the source holds.  Every document draws its number of copies from
a Poisson distribution with this mean, by inverting it at a uniform number hashed from the
document, so a rerun on any cluster makes the same copies.  The copies are then dealt out
and ordered by a hash of document and copy number, which shuffles them globally.

A document may draw no copy.  Null sources form a source of their own; null and empty
texts count one byte; rows equal in all columns draw alike; an empty table stays empty.
Columns of ``docs`` keep their names, except one named like the added copy column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loomspark.llm.common import documents, join_stats, saved

LARGEST_RATE = 500.0  # a larger rate is drawn as a sum of equal smaller ones, so that exp(-rate) stays above zero


def repetition_rates(docs: DataFrame, weights: dict[str, float] | None = None, temperature: float = 0.5,
                     total_bytes: int | None = None) -> DataFrame:
    """Written table of ``source``, ``n_bytes``, ``weight`` and ``rate``.

    ``weights`` gives target shares by source name (others get none).  Without it a source's
    share goes with its size to the power ``temperature``.  The mixture is as large as ``docs``
    unless ``total_bytes`` is given.
    """
    sizes = docs.groupBy("source").agg(F.sum(F.greatest(F.coalesce(F.octet_length("text"), F.lit(0)), F.lit(1))
                                             .cast("double")).alias("n_bytes"))
    if weights is None:
        weight = F.pow("n_bytes", F.lit(temperature))
    else:
        pairs = F.create_map(*[F.lit(x) for kv in weights.items() for x in kv])
        weight = F.coalesce(F.try_element_at(pairs, F.coalesce("source", F.lit(""))), F.lit(0.0)).cast("double")
    sizes = saved(sizes.withColumn("weight", weight), "mixture-sizes")
    sums = sizes.agg(F.sum("weight").alias("all_weight"), F.sum("n_bytes").alias("all_bytes"))
    goal = F.lit(float(total_bytes)) if total_bytes is not None else F.col("all_bytes")
    return saved(sizes.crossJoin(F.broadcast(sums)).select(
        "source", "n_bytes", (F.col("weight") / F.col("all_weight")).alias("weight"),
        (F.col("weight") / F.col("all_weight") * goal / F.col("n_bytes")).alias("rate")), "mixture-rates")


def poisson_steps(rate: Column) -> Column:
    """P(X <= k) for k = 0, 1, ... up to where the rest is below any drawn number."""
    last = F.ceil(rate + 10 * F.sqrt(rate) + 20).cast("int")
    first = F.exp(-rate)
    start = F.struct(first.alias("p"), F.array(first).alias("upto"))
    grow = lambda acc, k: F.struct(
        (acc["p"] * rate / k).alias("p"),
        F.concat(acc["upto"], F.array(F.element_at(acc["upto"], -1) + acc["p"] * rate / k)).alias("upto"))
    return F.aggregate(F.sequence(F.lit(1), last), start, grow)["upto"]


def mix(docs: DataFrame, rates: DataFrame, seed: int = 0, copy: str = "copy") -> DataFrame:
    """Replicate and shuffle ``docs``; ``copy`` numbers the copies of a document from 1."""
    columns = [c for c in docs.columns if c != copy]
    parts = F.greatest(F.ceil(F.col("rate") / LARGEST_RATE), F.lit(1)).cast("int")
    steps = saved(rates.withColumn("__parts", parts).select(
        "source", "__parts", poisson_steps(F.col("rate") / F.col("__parts")).alias("__steps")), "mixture-steps")
    identity = F.xxhash64(F.lit(seed), *[F.col(c) for c in ("doc_id", "source", "text")])
    rows = join_stats(docs.select(*columns, identity.alias("__id")), steps, ["source"])
    uniform = lambda part: F.shiftrightunsigned(F.xxhash64(F.col("__id"), part), 11) / F.lit(float(1 << 53))
    draw = lambda part: F.aggregate(F.transform(F.array(uniform(part)), lambda u: F.size(
        F.filter("__steps", lambda upto: upto <= u))), F.lit(0), lambda total, x: total + x)
    n = F.aggregate(F.sequence(F.lit(1), F.col("__parts")), F.lit(0), lambda total, part: total + draw(part))
    copies = (rows.withColumn("__n", n).where("__n > 0")
              .select(*columns, "__id", F.explode(F.sequence(F.lit(1), F.col("__n"))).alias(copy)))
    return (copies.withColumn("__order", F.xxhash64(F.lit(seed + 1), "__id", copy))
            .repartition("__order").sortWithinPartitions("__order").drop("__order", "__id"))


def mixed_documents(spark: SparkSession, base: str) -> DataFrame:
    """The documents replicated so that small sources weigh more, in shuffled order."""
    docs = documents(spark, base)
    return mix(docs, repetition_rates(docs))
