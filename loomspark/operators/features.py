"""Behavioural features of entities from their event history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.order_stats import exact_quantiles
from ..functions.time import days_between


def safe_ratio(num, den, default=None) -> Column:
    """``num / den``; ``default`` (null unless given) when either is null or den is 0."""
    r = F.try_divide(num, den)
    r = F.when((den.isNull()) | (den == 0), F.lit(None)).otherwise(r)
    return r if default is None else F.coalesce(r, F.lit(default))


def mean_of_modes(df: DataFrame, by: list[str], col: str, name: str = "mode") -> DataFrame:
    """Most frequent value per group, averaging values tied for most frequent."""
    counts = df.where(F.col(col).isNotNull()).groupBy(*by, col).agg(F.count(F.lit(1)).alias("_c"))
    top = counts.groupBy(*by).agg(F.max("_c").alias("_m"))
    return (counts.join(top, by).where(F.col("_c") == F.col("_m"))
                  .groupBy(*by).agg(F.avg(col).alias(name)))


def amount_features(events: DataFrame, key: str, ts: str, id_col: str, amount: str,
                    prefix: str = "amt") -> DataFrame:
    """Min, max, mean, exact median, sample std, latest value and mean of modes.

    The latest value is taken at the greatest (ts, id); the median uses the
    distributed order statistics, so one very busy key is split over tasks.
    """
    base = (events.groupBy(key)
                  .agg(F.count_distinct(id_col).alias("n_txn"),
                       F.min(amount).alias(f"{prefix}_min"),
                       F.max(amount).alias(f"{prefix}_max"),
                       F.avg(amount).alias(f"{prefix}_mean"),
                       F.stddev_samp(amount).alias(f"{prefix}_std"),
                       F.max_by(F.col(amount), F.when(F.col(amount).isNotNull(),
                                                      F.struct(ts, id_col))).alias(f"{prefix}_last")))
    med = exact_quantiles(events, [key], amount, {f"{prefix}_median": 0.5}).drop("n")
    mode = mean_of_modes(events, [key], amount, f"{prefix}_mode")
    return base.join(med, key, "left").join(mode, key, "left")


def recency(events: DataFrame, key: str, ts: str, obs: Column, prefix: str = "") -> DataFrame:
    """Whole days from the latest and the earliest event to ``obs``."""
    return (events.groupBy(key)
                  .agg(F.max(ts).alias("_last"), F.min(ts).alias("_first"))
                  .select(key, days_between(F.col("_last"), obs).alias(f"{prefix}days_since_last"),
                          days_between(F.col("_first"), obs).alias(f"{prefix}days_since_first")))


def category_features(events: DataFrame, key: str, ts: str, id_col: str, amount: str,
                      categories: list[str], obs: Column, missing: str = "missing") -> DataFrame:
    """Long-form (key, category, value) counts, amount statistics and recency.

    One aggregate over an unpivoted log replaces a join per category value;
    ``pivot_wide`` turns it into ``<category>_<value>_<stat>`` columns.
    """
    long = events.select(key, ts, id_col, amount,
                         *[F.coalesce(F.col(c).cast("string"), F.lit(missing)).alias(c) for c in categories])
    long = long.unpivot([key, ts, id_col, amount], categories, "category", "value")
    return (long.groupBy(key, "category", "value")
                .agg(F.count_distinct(id_col).alias("n_txn"),
                     F.sum(amount).alias("amt_sum"),
                     F.avg(amount).alias("amt_mean"),
                     F.max(amount).alias("amt_max"),
                     F.max(ts).alias("_last"))
                .withColumn("days_since_last", days_between(F.col("_last"), obs))
                .drop("_last"))


def to_long(df: DataFrame, ids: list[str], features: list[str],
            name: str = "feature", value: str = "value") -> DataFrame:
    """Unpivot numeric feature columns to (ids..., feature, value double)."""
    cast = df.select(*ids, *[F.col(c).cast("double").alias(c) for c in features])
    return cast.unpivot(ids, features, name, value)


def pivot_wide(long: DataFrame, ids: list[str], names: list[str],
               name: str = "feature", value: str = "value") -> DataFrame:
    """Long (ids, feature, value) back to one column per name in ``names``.

    The names are passed in, so Spark does not run a job to discover them.
    """
    return long.groupBy(*ids).pivot(name, names).agg(F.first(value))
