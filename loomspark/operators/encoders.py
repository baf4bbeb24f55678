"""Splits, encoders and preprocessing stages.

Every stage that learns something is fitted on development rows only and then
applied to all rows.  Numeric stages work on the long form
(ids..., feature, value) so one aggregate fits every feature at once; their
fitted state is one small row per feature, which is what gets saved.
"""

from __future__ import annotations

import json
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.hashing import unit_hash
from ..functions.order_stats import exact_quantiles, with_positions
from ..session import checkpoint_root


def holdout_split(df: DataFrame, key: str, fraction: float, seed: int = 42,
                  name: str = "sample", held: str = "val", kept: str = "dev") -> DataFrame:
    """Tag rows ``held`` when ``unit_hash(seed, key) < fraction``, else ``kept``."""
    return df.withColumn(name, F.when(unit_hash(seed, key) < fraction, F.lit(held)).otherwise(F.lit(kept)))


def assign_folds(df: DataFrame, key: str, k: int, seed: int = 42,
                 stratify: str | None = None, name: str = "fold") -> DataFrame:
    """Stratified k folds: within each class, rows in seeded-hash order are dealt
    round-robin, so per class the fold sizes differ by at most one.

    The order is numbered with the distributed ``with_positions``; no class is
    gathered into one task.
    """
    by = [stratify] if stratify else []
    pos = with_positions(df.withColumn("_u", unit_hash(seed, key)), by, ["_u", key])
    return pos.withColumn(name, (F.col("_pos") % k).cast("int")).drop("_u", "_pos")


def woe_table(df: DataFrame, cols: list[str], label: str, dev: F.Column) -> DataFrame:
    """Weight of evidence per (column, value) seen in dev rows.

    ``woe = ln(share of label-0 rows with the value / share of label-1 rows)``;
    shares are over the dev rows of that label with a non-null value; null when
    either share is 0.
    """
    long = (df.where(dev).select(F.col(label).cast("int").alias("_y"),
                                 *[F.col(c).cast("string").alias(c) for c in cols])
              .unpivot(["_y"], cols, "column", "value")
              .where(F.col("value").isNotNull()))
    per = long.groupBy("column", "value").agg(
        F.count(F.lit(1)).alias("n_dev"),
        F.sum(F.when(F.col("_y") == 1, 1).otherwise(0)).cast("long").alias("n_pos"))
    tot = per.groupBy("column").agg(F.sum("n_dev").alias("_n"), F.sum("n_pos").alias("_p"))
    j = per.join(tot, "column")
    s0 = (F.col("n_dev") - F.col("n_pos")) / (F.col("_n") - F.col("_p"))
    s1 = F.col("n_pos") / F.col("_p")
    woe = F.when((F.col("n_dev") - F.col("n_pos") > 0) & (F.col("n_pos") > 0), F.log(s0 / s1))
    return j.select("column", "value", "n_dev", "n_pos", woe.alias("woe"))


def oof_encode(df: DataFrame, col: str, fold: str, dev: F.Column, k: int,
               label: str | None = None, missing: float = -1.0) -> DataFrame:
    """Out-of-fold encoding of ``col``.

    With ``label``: the label mean of dev rows outside the row's fold with the
    same value (``missing`` when there are none).  Without: the count of such
    rows (0 when none).  Dev rows use their own fold; other rows get the mean of
    the k fold encodings, a miss counting as ``missing`` before averaging.
    Statistics are (sum, n) per (value, fold), subtracted from per-value totals.
    Returns the input with an ``_enc`` column.
    """
    y = F.col(label).cast("double") if label else F.lit(0.0)
    stats = (df.where(dev & F.col(col).isNotNull())
               .groupBy(col, fold).agg(F.sum(y).alias("_s"), F.count(F.lit(1)).alias("_n")))
    tot = stats.groupBy(col).agg(F.sum("_s").alias("_ts"), F.sum("_n").alias("_tn"))
    grid = tot.withColumn(fold, F.explode(F.sequence(F.lit(0), F.lit(k - 1))))
    per_fold = grid.join(stats, [col, fold], "left").select(
        col, fold,
        (F.col("_ts") - F.coalesce("_s", F.lit(0.0))).alias("_os"),
        (F.col("_tn") - F.coalesce("_n", F.lit(0))).alias("_on"))
    if label:
        enc = F.when(F.col("_on") > 0, F.col("_os") / F.col("_on")).otherwise(F.lit(missing))
    else:
        enc = F.col("_on").cast("double")
    per_fold = per_fold.select(col, fold, enc.alias("_e"))
    held_mean = per_fold.groupBy(col).agg(F.avg("_e").alias("_h"))
    miss = F.lit(missing) if label else F.lit(0.0)
    out = (df.join(per_fold, [col, fold], "left").join(held_mean, col, "left"))
    return out.withColumn("_enc", F.when(dev, F.coalesce("_e", miss))
                                   .otherwise(F.coalesce("_h", miss))).drop("_e", "_h")


def pool_rare(df: DataFrame, col: str, dev: F.Column, min_count: int = 20,
              other: str = "others", name: str | None = None) -> DataFrame:
    """Values with fewer than ``min_count`` dev rows, unseen values and nulls
    become ``other``."""
    name = name or f"{col}_pooled"
    common = (df.where(dev & F.col(col).isNotNull()).groupBy(col).count()
                .where(F.col("count") >= min_count).select(col, F.lit(True).alias("_ok")))
    return (df.join(common, col, "left")
              .withColumn(name, F.when(F.col("_ok"), F.col(col)).otherwise(F.lit(other))).drop("_ok"))


# ---------------------------------------------------------------- long-form numeric stages

def fit_median(long: DataFrame, dev: F.Column) -> DataFrame:
    """Per feature: exact dev median; features all-null in dev are absent."""
    return exact_quantiles(long.where(dev), ["feature"], "value", {"median": 0.5}).drop("n")


def apply_median(long: DataFrame, params: DataFrame) -> DataFrame:
    return (long.join(F.broadcast(params.select("feature", "median")), "feature")
                .withColumn("value", F.coalesce(F.col("value"), F.col("median"))).drop("median"))


def fit_compress(long: DataFrame, dev: F.Column) -> DataFrame:
    """Per feature on non-null dev values: IQR bounds, half-IQR ``h`` and extremes."""
    q = exact_quantiles(long.where(dev), ["feature"], "value", {"_q1": 0.25, "_q3": 0.75})
    ext = long.where(dev).groupBy("feature").agg(F.min("value").alias("_min"), F.max("value").alias("_max"))
    j = q.join(ext, "feature")
    iqr = F.col("_q3") - F.col("_q1")
    return j.select("feature",
                    F.greatest(F.col("_q1") - 1.5 * iqr, F.col("_min")).alias("low"),
                    F.least(F.col("_q3") + 1.5 * iqr, F.col("_max")).alias("high"),
                    (iqr / 2).alias("h"), F.col("_min").alias("dev_min"), F.col("_max").alias("dev_max"))


def compress_expr(x: Column, lo: Column, hi: Column, h: Column, mn: Column, mx: Column) -> Column:
    """Values beyond the bounds move towards them, by the squeeze seen in fitting."""
    above = F.when(mx > hi, hi + (x - hi) * F.least(h / (mx - hi), F.lit(1.0))).otherwise(hi + h / 50)
    below = F.when(mn < lo, lo - (lo - x) * F.least(h / (lo - mn), F.lit(1.0))).otherwise(lo - h / 50)
    return (F.when(x.isNull() | (lo == hi), x)
             .when(x > hi, above).when(x < lo, below).otherwise(x))


def apply_compress(long: DataFrame, params: DataFrame) -> DataFrame:
    cols = ["low", "high", "h", "dev_min", "dev_max"]
    return (long.join(F.broadcast(params.select("feature", *cols)), "feature")
                .withColumn("value", compress_expr(F.col("value"), *[F.col(c) for c in cols])).drop(*cols))


def fit_standardize(long: DataFrame, dev: F.Column) -> DataFrame:
    """Per feature: dev mean and population standard deviation."""
    return long.where(dev & F.col("value").isNotNull()).groupBy("feature").agg(
        F.avg("value").alias("mean"), F.stddev_pop("value").alias("std"))


def standard_expr(x: Column, mean: Column, std: Column) -> Column:
    return F.when(x.isNull(), F.lit(None).cast("double")).when(std == 0, F.lit(0.0)).otherwise((x - mean) / std)


def apply_standardize(long: DataFrame, params: DataFrame) -> DataFrame:
    z = standard_expr(F.col("value"), F.col("mean"), F.col("std"))
    return (long.join(F.broadcast(params.select("feature", "mean", "std")), "feature")
                .withColumn("value", z).drop("mean", "std"))


class PreprocessChain:
    """Drop all-null features, median fill, compress outliers, standardise.

    Each stage is fitted on the dev rows of the previous stage's output, and its state is
    checkpointed, so that later stages do not fit it again.  The
    fitted state is one row per feature; ``save`` writes it as Parquet with the
    chain's parameters beside it, and ``load`` restores an equal chain.
    The per-feature table is broadcast when applied: its size is bounded by the
    number of features, not by the rows.
    """

    def __init__(self, params: DataFrame | None = None):
        self.params = params

    def fit(self, long: DataFrame, dev: F.Column) -> "PreprocessChain":
        checkpoint_root(long.sparkSession)
        med = fit_median(long, dev).checkpoint()
        s1 = apply_median(long, med)
        comp = fit_compress(s1, dev).checkpoint()
        s2 = apply_compress(s1, comp)
        std = fit_standardize(s2, dev)
        self.params = med.join(comp, "feature").join(std, "feature").checkpoint()
        return self

    def transform(self, long: DataFrame) -> DataFrame:
        p = self.params
        s1 = apply_median(long, p)
        s2 = apply_compress(s1, p)
        return apply_standardize(s2, p)

    def columns(self) -> dict[str, Column]:
        """The preprocessed value of every fitted feature, for tables with one column per feature."""
        out = {}
        for row in self.params.collect():  # one row per feature
            p = {k: F.lit(v).cast("double") for k, v in row.asDict().items() if k != "feature"}
            filled = F.coalesce(F.col(f"`{row['feature']}`").cast("double"), p["median"])
            pressed = compress_expr(filled, p["low"], p["high"], p["h"], p["dev_min"], p["dev_max"])
            out[row["feature"]] = standard_expr(pressed, p["mean"], p["std"])
        return dict(sorted(out.items()))

    def save(self, path: str) -> None:
        self.params.coalesce(1).write.mode("overwrite").parquet(os.path.join(path, "params"))
        meta = {"stages": ["median_impute", "compress_outliers", "standardize"], "format": 1}
        spark = self.params.sparkSession
        spark.createDataFrame([(json.dumps(meta),)], "meta string").coalesce(1) \
             .write.mode("overwrite").text(os.path.join(path, "meta"))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PreprocessChain":
        return cls(spark.read.parquet(os.path.join(path, "params")))


def score_bands(df: DataFrame, score: str, dev: F.Column, bands: int = 10) -> DataFrame:
    """Band = number of distinct cuts <= score (at least 1); null score gives -1.

    Cut d is the lowest dev score in dev decile d (positions floor(d n / 10) ...).
    The cuts, at most ``bands`` values, are the only thing brought to the driver.
    """
    d = df.where(dev & F.col(score).isNotNull()).select(F.col(score).cast("double").alias("_s"))
    n = d.count()
    starts = sorted({(i * n) // bands for i in range(bands)}) if n else []
    pos = with_positions(d, [], ["_s"])
    cuts = sorted({r["_s"] for r in pos.where(F.col("_pos").isin(starts)).select("_s").collect()})
    arr = F.array(*[F.lit(float(c)) for c in cuts]) if cuts else F.array().cast("array<double>")
    s = F.col(score).cast("double")
    band = F.when(s.isNull(), F.lit(-1)).otherwise(
        F.greatest(F.size(F.filter(arr, lambda c: c <= s)), F.lit(1)))
    return df.withColumn("band", band.cast("int"))
