"""Campaigns against disengagement: whom to address, and whether it helped.

The churn model of ``plans/churn.py`` is fitted as of its observation time, a few months before the
latest transaction.  These jobs apply it, unchanged, to the features of today.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.encoders import PreprocessChain
from ..operators.experiments import compare_arms, group_size, split_arms
from ..session import work_dir
from ..sources.tables import read_table
from . import churn

KEY = churn.KEY
SEED = 77
FALL = 0.2  # the relative fall in the churn rate that a campaign should be able to show
SIGNIFICANCE, POWER = 0.05, 0.8


def current_scores(spark: SparkSession, base: str, models: str) -> DataFrame:
    """Churn score of today's members: the mean of the fold models saved below ``models``."""
    tx = churn._txns(spark, base)
    today = churn.observation_literal(tx, 0)
    active = churn._completed(tx).select(KEY).distinct()
    members = churn._eligible(read_table(spark, base, "members"), today).join(active, KEY, "left_semi")
    rows = churn.attach_features(spark, base, members, 0)
    chain = PreprocessChain.load(spark, os.path.join(models, "chain"))
    data = churn.feature_vectors(chain, rows, [KEY])
    folds = []
    for fold in range(churn.FOLDS):
        model = LogisticRegressionModel.load(os.path.join(models, f"fold_{fold}"))
        model.setProbabilityCol(f"p{fold}").setRawPredictionCol(f"raw{fold}").setPredictionCol(f"class{fold}")
        data = model.transform(data)
        folds.append(vector_to_array(F.col(f"p{fold}"))[1])
    return data.select(KEY, (reduce(lambda a, b: a + b, folds) / churn.FOLDS).alias("score"))


def retention_campaign(spark: SparkSession, base: str, seed: int = SEED, out: str | None = None) -> DataFrame:
    """Today's members with their churn score; those at or above the model's cutoff are the target of a
    campaign, half of them as its control group.  Also writes how many members each group needs."""
    out = out or work_dir(spark, "retention_campaign")
    models = os.path.join(out, "models")
    trained = churn.train_churn_model(spark, base, models)
    cutoff = F.lit(churn.cutoff_of(trained)).cast("double")
    scores = current_scores(spark, base, models).withColumn(
        "target", F.coalesce((F.col("score") >= cutoff).cast("int"), F.lit(0)))
    scores.write.parquet(os.path.join(out, "scores"))
    scores = spark.read.schema(scores.schema).parquet(os.path.join(out, "scores"))

    rate = trained.agg(F.avg("label")).first()[0] or 0.0
    sizes = [(rate, rate * (1 - FALL), SIGNIFICANCE, POWER, group_size(rate, rate * (1 - FALL), SIGNIFICANCE, POWER))]
    spark.createDataFrame(sizes, "rate double, wanted double, significance double, power double, group_size long") \
        .write.parquet(os.path.join(out, "group_size"))
    arms = split_arms(scores.where("target = 1").select(KEY), KEY, seed)
    return scores.join(arms, KEY, "left").select(KEY, "score", "target", "arm")


def experiment_readout(spark: SparkSession, base: str, seed: int = SEED, out: str | None = None) -> DataFrame:
    """Judge a campaign that ran since the model's observation time, on the members it would have addressed.

    Compares churn score today, transactions and amounts since then between the test and the control group.
    The log holds no real campaign, so the groups should differ by chance only.
    """
    out = out or work_dir(spark, "experiment_readout")
    models = os.path.join(out, "models")
    trained = churn.train_churn_model(spark, base, models)
    audience = trained.where(F.col("score") >= F.lit(churn.cutoff_of(trained)).cast("double")).select(KEY)
    tx = churn._txns(spark, base)
    since = churn._completed(tx).where(F.col("created_date") > churn.observation_literal(tx, churn.HORIZON_MONTHS))
    spent = since.groupBy(KEY).agg(F.count(F.lit(1)).alias("n_txn"), F.sum(F.nanvl("amount_usd", F.lit(0.0))).alias("amount"))
    rows = (split_arms(audience, KEY, seed).join(spent, KEY, "left")
            .join(current_scores(spark, base, models), KEY, "left")
            .select(KEY, "arm", F.col("score").alias("churn_score"), F.coalesce("n_txn", F.lit(0)).alias("n_txn"),
                    F.coalesce("amount", F.lit(0.0)).alias("amount")))
    rows.write.parquet(os.path.join(out, "members"))
    rows = spark.read.schema(rows.schema).parquet(os.path.join(out, "members"))
    return compare_arms(rows, {"churn_score": -1, "n_txn": 1, "amount": 1})
