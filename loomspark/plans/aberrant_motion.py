"""Aberrant gyroscope readings: their labels, a model that predicts them from other sensors, and a plane to see them on.

A reading is aberrant if an isolation forest on the three gyroscope axes isolates it more than
97 % of all readings.  The model never sees gyroscope readings.
"""

from __future__ import annotations

import math
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.order_stats import with_positions
from ..operators.anomalies import fit_isolation_forest, score_isolation
from ..operators.components import principal_components, project
from ..operators.encoders import assign_folds
from ..operators.evaluation import roc_auc, threshold_sweep
from ..operators.sensors import asof_latest
from ..operators.trees import importance_table, out_of_fold_scores, with_features
from ..session import checkpoint_root, ship_package, work_dir
from ..sources.tables import read_table
from .drive import ANOMALY_SHARE, BUCKET_MS, KEY, TS

SEED = 42
FOLDS, CUTOFF = 5, 0.27
GYROSCOPE = ["gyroscope_x", "gyroscope_y", "gyroscope_z"]
MOTION = ["acceleration_x", "acceleration_y", "acceleration_z", "pitch", "yaw", "roll"]
FIX = ["latitude", "longitude", "raw_speed", "course"]
POSITION = [*[f"gps_{c}" for c in FIX], "gps_age_ms"]


def labelled_samples(samples: DataFrame) -> DataFrame:
    """Motion samples with finite gyroscope readings, and ``label`` 1 for the most isolated readings (ties included)."""
    ship_package(samples.sparkSession)
    checkpoint_root(samples.sparkSession)
    finite = lambda c: F.col(c).isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))
    rows = samples.where(F.col("acceleration_x").isNotNull() & finite(GYROSCOPE[0]) & finite(GYROSCOPE[1]) & finite(GYROSCOPE[2]))
    rows = rows.select(KEY, TS, *MOTION, *GYROSCOPE).checkpoint()
    n = rows.count()
    if not n:
        return rows.withColumn("label", F.lit(0))
    forest = fit_isolation_forest(rows, GYROSCOPE, trees=100, seed=SEED, row_key=[KEY, TS, *GYROSCOPE])
    scored = score_isolation(rows, forest, GYROSCOPE, name="isolation").checkpoint()
    last = math.ceil(ANOMALY_SHARE * n) - 1
    cut = with_positions(scored.select("isolation"), [], [F.desc("isolation")]).where(F.col("_pos") == last).first()["isolation"]
    return scored.withColumn("label", (F.col("isolation") >= cut).cast("int")).drop("isolation")


def with_position(rows: DataFrame, samples: DataFrame) -> DataFrame:
    """Add the driver's latest GPS fix at or before each sample, and its age."""
    fixes = samples.where("latitude is not null").select(KEY, TS, *FIX)
    found = asof_latest(rows, fixes, KEY, TS, FIX, ["latitude", "longitude"], BUCKET_MS, prefix="gps_")
    return found.withColumn("gps_age_ms", F.col(TS) - F.col(f"gps_{TS}")).drop(f"gps_{TS}")


def aberrant_scores(samples: DataFrame, out: str) -> DataFrame:
    """Every labelled sample with its fold, its score from a forest of the other folds, and whether it reaches ``CUTOFF``.

    Forests, importances, measures per threshold, and the AUC with and without GPS inputs are written below ``out``.
    """
    rows = with_position(labelled_samples(samples), samples)
    strength = F.sqrt(sum(F.col(c) * F.col(c) for c in MOTION[:3]))
    rows = rows.withColumn("strength", strength).withColumn("_row", F.xxhash64(*rows.columns))
    rows = assign_folds(rows, "_row", FOLDS, SEED).checkpoint()
    scores, areas = {}, []
    for name, inputs in (("motion", [*MOTION, "strength"]), ("motion and GPS", [*MOTION, "strength", *POSITION])):
        ready = with_features(rows, inputs).select(KEY, TS, "fold", "label", "features").checkpoint()
        scored, models = out_of_fold_scores(ready, FOLDS, os.path.join(out, name.replace(" ", "-")), numTrees=40, maxDepth=8,
                                            minInstancesPerNode=5, seed=SEED)
        scores[name] = scored.select(KEY, TS, "fold", "label", "score", (F.col("score") >= CUTOFF).cast("int").alias("predicted")).checkpoint()
        areas.append(roc_auc(scores[name], "label", "score").select(F.lit(name).alias("inputs"), "auc"))
        if models:
            importance_table(models, inputs, rows).write.parquet(os.path.join(out, name.replace(" ", "-"), "importances"))
    areas[0].unionByName(areas[1]).write.parquet(os.path.join(out, "auc"))
    scored = scores["motion and GPS"]
    threshold_sweep(scored, "label", "score").write.parquet(os.path.join(out, "thresholds"))
    return scored


def aberrant_motion_model(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """How likely each motion sample has an aberrant gyroscope reading, judged without gyroscope and by a model new to it."""
    return aberrant_scores(read_table(spark, base, "drive_samples"), out or work_dir(spark, "aberrant-motion"))


def motion_components(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Gyroscope readings on the plane in which they vary most; each direction's share of the variance is written below ``out``."""
    rows = labelled_samples(read_table(spark, base, "drive_samples"))
    means, directions, shares = principal_components(rows, GYROSCOPE, 2)
    spark.createDataFrame([(i + 1, float(s)) for i, s in enumerate(shares)], "component int, variance_share double").write.parquet(
        os.path.join(out or work_dir(spark, "motion-components"), "variance"))
    return project(rows, GYROSCOPE, means, directions, ["pc1", "pc2"]).select(KEY, TS, F.col("label").alias("anomaly"), "pc1", "pc2")
