"""Device telemetry: failure snapshots, a survival model and data checks.

Table ``device_days``: one row per device and day with a 0/1 ``failure`` flag and
nine counters ``attribute1`` ... ``attribute9``.  A device's history is bounded
by the calendar (one row per day), so per-device windows and exact medians are
bounded groups; the number of devices is what grows with the data.
"""

from __future__ import annotations

import os
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.encoders import assign_folds
from ..operators.evaluation import threshold_sweep
from ..operators.survival import concordance, fit_cox
from ..operators.trees import importance_table, out_of_fold_scores, with_features
from ..session import checkpoint_root, work_dir
from ..sources.tables import read_table

FAILURE_FOLDS, FAILURE_CUTOFF = 5, 0.2
ATTRS = [f"attribute{i}" for i in range(1, 10)]
SURVIVAL_COVARIATES = [f"a{i}_max" for i in (2, 3, 4, 5, 6, 7, 9)]  # attribute8 repeats attribute7


def _days(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "device_days")


def snapshot_at_first_failure(days: DataFrame, attrs: list[str] = ATTRS) -> DataFrame:
    """One row per device, cut at its first failure day (else its last day).

    Exact repeated rows count once.  Per counter: value at the cut-off, min,
    max, sum, mean, exact median, population std, and the ratios cv,
    latest/max and latest/mean (null on a zero divisor).
    """
    d = days.dropDuplicates()
    w = Window.partitionBy("device")
    d = (d.withColumn("_fail", F.min(F.when(F.col("failure") == 1, F.col("date"))).over(w))
          .withColumn("obs_date", F.coalesce(F.col("_fail"), F.max("date").over(w)))
          .withColumn("_first", F.min("date").over(w))
          .where(F.col("date") <= F.col("obs_date")))
    aggs = [F.max(F.when(F.col("_fail").isNotNull(), 1).otherwise(0)).alias("label"),
            F.count(F.lit(1)).alias("n_days"),
            F.datediff(F.first("obs_date"), F.first("_first")).alias("age_days")]
    for i, a in enumerate(attrs, start=1):
        p = f"a{i}"
        at_obs = F.max(F.when(F.col("date") == F.col("obs_date"), F.col(a)))
        aggs += [at_obs.alias(f"{p}_latest"), F.min(a).alias(f"{p}_min"), F.max(a).alias(f"{p}_max"),
                 F.sum(a).alias(f"{p}_sum"), F.avg(a).alias(f"{p}_mean"), F.median(a).alias(f"{p}_median"),
                 F.stddev_pop(a).alias(f"{p}_std")]
    g = d.groupBy("device", "obs_date").agg(*aggs)
    ratios = []
    for i in range(1, len(attrs) + 1):
        p = f"a{i}"
        ratios += [F.try_divide(F.col(f"{p}_std"), F.col(f"{p}_mean")).alias(f"{p}_cv"),
                   F.try_divide(F.col(f"{p}_latest"), F.col(f"{p}_max")).alias(f"{p}_latest_over_max"),
                   F.try_divide(F.col(f"{p}_latest"), F.col(f"{p}_mean")).alias(f"{p}_latest_over_mean")]
    cols = ["device", "obs_date", F.col("label").cast("int").alias("label"), "n_days",
            F.col("age_days").cast("int").alias("age_days")]
    for i in range(1, len(attrs) + 1):
        p = f"a{i}"
        cols += [f"{p}_{s}" for s in ("latest", "min", "max", "sum", "mean", "median", "std")]
        cols += [f"{p}_cv", f"{p}_latest_over_max", f"{p}_latest_over_mean"]
    return g.select("*", *ratios).select(*cols)


def device_failure_snapshot(spark: SparkSession, base: str) -> DataFrame:
    """Per device: label, history length and counter summaries at the first failure."""
    return snapshot_at_first_failure(_days(spark, base))


def device_survival(spark: SparkSession, base: str) -> DataFrame:
    """Cox proportional-hazards fit of days to failure on standardised counter maxima.

    One row per covariate (coef, hazard ratio), plus ``__concordance__`` whose
    ``coef`` holds Harrell's concordance of the fitted risk on the fitting rows.
    """
    snap = device_failure_snapshot(spark, base).select(
        (F.col("age_days") + 1).alias("duration"), F.col("label").alias("event"), *SURVIVAL_COVARIATES).cache()
    stats = snap.agg(*[F.avg(c).alias(f"m_{c}") for c in SURVIVAL_COVARIATES],
                     *[F.stddev_pop(c).alias(f"s_{c}") for c in SURVIVAL_COVARIATES]).first()
    z = snap.select("duration", "event", *[
        F.coalesce(F.try_divide(F.col(c) - F.lit(stats[f"m_{c}"] or 0.0), F.lit(stats[f"s_{c}"] or 0.0)),
                   F.lit(0.0)).alias(c) for c in SURVIVAL_COVARIATES])
    beta = fit_cox(z, SURVIVAL_COVARIATES, "duration", "event")
    risk = reduce(lambda a, b: a + b, [F.col(c) * float(b) for c, b in zip(SURVIVAL_COVARIATES, beta)])
    c_index = concordance(z.withColumn("_risk", risk), "_risk", "duration", "event")
    snap.unpersist()
    rows = [(c, float(b), float(np.exp(b))) for c, b in zip(SURVIVAL_COVARIATES, beta)]
    rows.append(("__concordance__", float(c_index), float(np.exp(c_index))))
    return spark.createDataFrame(rows, "covariate string, coef double, hazard_ratio double")


def device_quality_checks(spark: SparkSession, base: str) -> DataFrame:
    """Violation counts of the telemetry's constraints, one row per check."""
    d = _days(spark, base)
    any_null = reduce(lambda a, b: a | b, [F.col(a).isNull() for a in ATTRS])
    any_neg = reduce(lambda a, b: a | b, [F.col(a) < 0 for a in ATTRS])
    first_fail = d.where(F.col("failure") == 1).groupBy("device").agg(F.min("date").alias("_fail"))
    after = d.join(first_fail, "device").where(F.col("date") > F.col("_fail")).select(
        F.count(F.lit(1)).alias("rows_after_failure"))
    dup = (d.groupBy("device", "date").agg(F.count(F.lit(1)).alias("_n"))
            .select(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).alias("duplicate_device_date")))
    flat = d.select(
        F.count_if(F.col("attribute7").isNotNull() & F.col("attribute8").isNotNull()
                   & (F.col("attribute7") != F.col("attribute8"))).alias("attribute7_ne_attribute8"),
        F.count_if(any_null).alias("null_attribute"),
        F.count_if(F.coalesce(any_neg, F.lit(False))).alias("negative_attribute"),
        F.count_if(~F.col("failure").isin(0, 1) | F.col("failure").isNull()).alias("failure_not_0_1"))
    wide = dup.crossJoin(flat).crossJoin(after)  # three one-row aggregates
    names = ["duplicate_device_date", "attribute7_ne_attribute8", "null_attribute", "negative_attribute",
             "rows_after_failure", "failure_not_0_1"]
    return wide.select(F.explode(F.array(*[
        F.struct(F.lit(n).alias("check"), F.col(n).cast("long").alias("violations")) for n in names])).alias("c")
    ).select("c.*")


def failure_model(snapshot: DataFrame, out: str) -> DataFrame:
    """Out-of-fold failure ``score`` of every device of ``snapshot``, and whether it reaches ``FAILURE_CUTOFF``.

    Folds ignore the labels, so a device's own label never touches the scores of its fold.  Forests,
    importances and the measures at every threshold are written below ``out``.
    """
    inputs = [c for c in snapshot.columns if c not in ("device", "obs_date", "label")]
    rows = assign_folds(with_features(snapshot, inputs).select("device", "label", "features"), "device", FAILURE_FOLDS).checkpoint()
    scored, models = out_of_fold_scores(rows, FAILURE_FOLDS, out, numTrees=100, maxDepth=6, minInstancesPerNode=2, seed=42)
    scored = scored.select("device", "label", "fold", "score", (F.col("score") >= FAILURE_CUTOFF).cast("int").alias("predicted"))
    scored.write.parquet(os.path.join(out, "scores"))
    scored = snapshot.sparkSession.read.schema(scored.schema).parquet(os.path.join(out, "scores"))
    threshold_sweep(scored, "label", "score").write.parquet(os.path.join(out, "thresholds"))
    if models:
        importance_table(models, inputs, snapshot).write.parquet(os.path.join(out, "importances"))
    return scored


def device_failure_model(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """How likely each device is to fail, judged by a model that has not seen it."""
    checkpoint_root(spark)
    return failure_model(snapshot_at_first_failure(_days(spark, base)), out or work_dir(spark, "device-failure"))
