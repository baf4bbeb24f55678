"""Observation-point labels from event logs.

An event log is cut at an observation time ``obs``: activity up to ``obs``
describes the entity, activity after it defines the label.  ``obs`` is a column
so one pass can evaluate several horizons (``by`` holds the horizon column).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.order_stats import iqr_bounds


def monthly_counts(events: DataFrame, key: str, ts: str, id_col: str, keep: Column,
                   by: list[str] = ()) -> DataFrame:
    """Distinct ids per (by, key, calendar month) over rows where ``keep`` holds.

    Months without an event are absent, not zero.
    """
    return (events.where(keep)
                  .groupBy(*by, key, F.date_trunc("month", F.col(ts)).alias("month"))
                  .agg(F.count_distinct(id_col).alias("n")))


def activity_stats(monthly: DataFrame, key: str, by: list[str] = ()) -> DataFrame:
    """Per (by, key): months, mean, sample std, exact quartiles and IQR bounds.

    The group is the months of one entity, bounded by the span of the log, so
    the exact ``percentile`` aggregate stays small even for the busiest key.
    """
    q = F.percentile(F.col("n"), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    s = (monthly.groupBy(*by, key)
                .agg(F.count(F.lit(1)).alias("n_months"),
                     F.avg("n").alias("mean"),
                     F.stddev_samp("n").alias("std"),
                     q.alias("_q"),
                     F.min("n").cast("double").alias("_min"),
                     F.max("n").cast("double").alias("_max")))
    low, high = iqr_bounds(F.col("_q")[0], F.col("_q")[2], F.col("_min"), F.col("_max"))
    return s.select(*by, key, "n_months", "mean", "std",
                    F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p75"),
                    low.alias("low"), high.alias("high"))


def engagement_label(events: DataFrame, key: str, ts: str, id_col: str, obs: str = "obs",
                     until: str | None = None, by: list[str] = ()) -> DataFrame:
    """Label 1 when mean monthly activity after ``obs`` falls below the lower
    IQR bound of monthly activity up to ``obs``.

    ``events`` carries the per-row ``obs`` column (and optionally ``until``,
    an inclusive end of the label window).  The after-mean is over months with
    activity and 0 when there is none.  Returns one row per (by, key) with any
    month up to ``obs``; eligibility filters are the caller's.
    """
    before = activity_stats(monthly_counts(events, key, ts, id_col, F.col(ts) <= F.col(obs), by), key, by)
    after_keep = F.col(ts) > F.col(obs)
    if until is not None:
        after_keep = after_keep & (F.col(ts) <= F.col(until))
    after = (monthly_counts(events, key, ts, id_col, after_keep, by)
             .groupBy(*by, key).agg(F.avg("n").alias("after_mean")))
    out = before.join(after, [*by, key], "left").withColumn(
        "after_mean", F.coalesce(F.col("after_mean"), F.lit(0.0)))
    return out.withColumn("label", (F.col("after_mean") < F.col("low")).cast("int"))
