"""Exact order statistics that never put a whole group into one task.

``with_positions`` numbers rows 0, 1, 2 ... within each group in a given order.
It sorts globally (range partitioning splits a large group over many tasks),
tags each row with its partition and a per-partition sequence number, and writes
the sorted rows to the shared checkpoint folder.  From there it counts the rows of
each (partition, group) run, and adds the counts of the group's runs in earlier
partitions.  Without that write, Spark may sort once for the rows and once for the
counts, with partitions that do not agree.  Only the run table, one row per group and
partition it touches, is windowed.

Exact interpolated quantiles, ranks, AUC and equal-count slices are built on it.
``F.percentile`` is used instead only where a group is bounded by construction
(for instance the months of one account).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loomspark.session import checkpoint_root


def _null_safe_on(left: DataFrame, right: DataFrame, cols: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in cols])


def _sorted_once(df: DataFrame, keys: list[Column]) -> DataFrame:
    """``df`` in global order with its partition ``_pid`` and row number ``_mid``, fixed by a checkpoint."""
    checkpoint_root(df.sparkSession)
    return (df.orderBy(*keys).withColumn("_pid", F.spark_partition_id())
              .withColumn("_mid", F.monotonically_increasing_id()).checkpoint())


def with_positions(df: DataFrame, by: list[str], order: list, pos_col: str = "_pos") -> DataFrame:
    """Add a 0-based position of each row within its ``by`` group in ``order``.

    ``order`` holds column names or sort expressions.  Rows tied on the whole
    sort key receive consecutive positions in an unspecified order.
    """
    if not by:
        return with_positions(df.withColumn("_g", F.lit(0)), ["_g"], order, pos_col).drop("_g")
    keys = [F.col(c).asc_nulls_first() for c in by] + [
        (F.col(o).asc_nulls_first() if isinstance(o, str) else o) for o in order]
    ranked = _sorted_once(df, keys)
    runs = ranked.groupBy("_pid", *by).agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    w = Window.partitionBy(*by).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.withColumn("_before", F.coalesce(F.sum("_n").over(w), F.lit(0))).drop("_n")
    r = runs.alias("_r")
    left = ranked.alias("_l")
    joined = (left.join(r, _null_safe_on(left, r, ["_pid"] + by))
                  .select("_l.*", F.col("_r._first"), F.col("_r._before")))
    return (joined.withColumn(pos_col, F.col("_before") + F.col("_mid") - F.col("_first"))
                  .drop("_pid", "_mid", "_first", "_before"))


def exact_quantiles(df: DataFrame, by: list[str], value: str, probs: dict[str, float]) -> DataFrame:
    """Exact, linearly interpolated quantiles of non-null ``value`` per group.

    Returns ``by`` columns, ``n`` (non-null count) and one column per entry of
    ``probs`` (name -> probability).  Groups with no non-null value are absent.
    """
    drop_key = not by
    if drop_key:
        df, by = df.withColumn("_g", F.lit(0)), ["_g"]
    d = df.select(*by, F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    pos = with_positions(d, by, ["_v"])
    counts = d.groupBy(*by).agg(F.count(F.lit(1)).alias("n"))
    c, p = counts.alias("_c"), pos.alias("_p")
    pos = p.join(c, _null_safe_on(p, c, by)).select("_p.*", F.col("_c.n"))
    wanted = []
    aggs = []
    for name, q in probs.items():
        k = (F.col("n") - 1) * F.lit(float(q))
        lo, hi = F.floor(k), F.ceil(k)
        wanted += [F.col("_pos") == lo, F.col("_pos") == hi]
        aggs += [F.max(F.when(F.col("_pos") == lo, F.col("_v"))).alias(f"_{name}_lo"),
                 F.max(F.when(F.col("_pos") == hi, F.col("_v"))).alias(f"_{name}_hi"),
                 F.first(k - lo).alias(f"_{name}_f")]
    keep = reduce(lambda a, b: a | b, wanted)
    got = pos.where(keep).groupBy(*by, "n").agg(*aggs)
    out = got.select(*by, "n", *[
        (F.col(f"_{name}_lo") + F.col(f"_{name}_f") * (F.col(f"_{name}_hi") - F.col(f"_{name}_lo"))).alias(name)
        for name in probs])
    return out.drop("_g") if drop_key else out


def iqr_bounds(q1: Column, q3: Column, lo: Column, hi: Column):
    """``(max(q1 - 1.5 IQR, min), min(q3 + 1.5 IQR, max))``."""
    iqr = q3 - q1
    return F.greatest(q1 - 1.5 * iqr, lo), F.least(q3 + 1.5 * iqr, hi)


def prefix_sums(df: DataFrame, order: list, value: str, out: str = "_cum") -> DataFrame:
    """Add ``out``: the sum of ``value`` over all rows strictly before this one in
    ``order`` (a global, exclusive running sum).

    Rows are range-sorted; each partition's total comes from a table with one row
    per partition, so no single task sees more than its own partition.
    """
    keys = [F.col(o) if isinstance(o, str) else o for o in order]
    ranked = _sorted_once(df, keys)
    totals = ranked.groupBy("_pid").agg(F.sum(value).alias("_ptot"))
    wt = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("_off", F.coalesce(F.sum("_ptot").over(wt), F.lit(0.0))).drop("_ptot")
    w = Window.partitionBy("_pid").orderBy("_mid").rowsBetween(Window.unboundedPreceding, -1)
    inner = ranked.withColumn("_in", F.coalesce(F.sum(value).over(w), F.lit(0.0)))
    return (inner.join(F.broadcast(offsets), "_pid")
                 .withColumn(out, F.col("_off") + F.col("_in")).drop("_pid", "_mid", "_off", "_in"))
