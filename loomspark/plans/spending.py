"""Forecast of the coming week's spending from purchases before it.

The members' purchase features, with the time of their last purchase encoded by what development
members spent, feed a forest of regression trees.  Everything that is learned comes from
development rows; amounts have a long tail, so the trees learn their logarithm.
"""

from __future__ import annotations

import os

from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.regression import RandomForestRegressor
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.encoders import assign_folds, holdout_split, score_bands
from ..operators.evaluation import regression_metrics
from ..operators.trees import importance_table, with_features
from ..session import checkpoint_root, work_dir
from .churn import KEY, SEED, dev, purchases

VAL_FRACTION = 0.3
FOLDS = 4
TARGET = "next_week_amount"
CALENDAR = {"last_weekday": F.weekday, "last_month_day": F.dayofmonth, "last_month": F.month}
DEPTHS, LEAF_ROWS = [3, 6], [5, 25]


def with_mean_spend(rows: DataFrame) -> DataFrame:
    """Encode weekday, day of the month and month of the last purchase by the mean spend of dev rows with the same one."""
    overall = F.broadcast(rows.where(dev()).agg(F.avg(TARGET).alias("_overall")))
    rows = rows.withColumns({name: part("last_purchase") for name, part in CALENDAR.items()}).crossJoin(overall)
    for name in CALENDAR:  # at most 31 values each
        means = rows.where(dev()).groupBy(name).agg(F.avg(TARGET).alias("_mean"))
        rows = rows.join(F.broadcast(means), name, "left").withColumn(f"{name}_spend", F.coalesce("_mean", "_overall")).drop("_mean", name)
    return rows.drop("_overall")


def forecast(table: DataFrame, out: str) -> DataFrame:
    """``sample``, ``predicted`` and ``band`` for every row of ``table``, with the target in ``next_week_amount``.

    Depth and leaf size are chosen by cross-validation on dev rows.  The model, its importances, and
    error and R² of both samples are written below ``out``.
    """
    checkpoint_root(table.sparkSession)
    rows = with_mean_spend(holdout_split(table, KEY, VAL_FRACTION, SEED)).checkpoint()
    inputs = [c for c in rows.columns if c not in (KEY, "sample", TARGET, "last_purchase")]
    rows = with_features(rows, inputs).select(KEY, "sample", TARGET, "features", F.log1p(TARGET).alias("label"))
    known = assign_folds(rows.where(dev()), KEY, FOLDS, SEED).checkpoint()
    if known.isEmpty():
        raise ValueError("no development rows to learn from")
    trees = RandomForestRegressor(numTrees=60, seed=SEED, subsamplingRate=0.8)
    grid = ParamGridBuilder().addGrid(trees.maxDepth, DEPTHS).addGrid(trees.minInstancesPerNode, LEAF_ROWS).build()
    search = CrossValidator(estimator=trees, estimatorParamMaps=grid, evaluator=RegressionEvaluator(metricName="rmse"),
                            numFolds=FOLDS, foldCol="fold", parallelism=4)
    model = search.fit(known).bestModel
    model.write().overwrite().save(os.path.join(out, "model"))
    importance_table([model], inputs, table).write.parquet(os.path.join(out, "importances"))
    scored = model.transform(rows).withColumn("_raw", F.expm1("prediction")).checkpoint()
    # the mean of logarithms falls short of the mean amount; dev rows tell by how much
    level = scored.where(dev()).agg(F.coalesce(F.try_divide(F.sum(TARGET), F.sum("_raw")), F.lit(1.0)).alias("_level"))
    scored = scored.crossJoin(F.broadcast(level)).select(KEY, "sample", TARGET, (F.col("_raw") * F.col("_level")).alias("predicted")).checkpoint()
    regression_metrics(scored, TARGET, "predicted", ["sample"]).write.parquet(os.path.join(out, "metrics"))
    return score_bands(scored, "predicted", dev())


def spend_forecast(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Every member's expected spend in the coming week, and its band from 1 to 10."""
    return forecast(purchases(spark, base), out or work_dir(spark, "spend-forecast"))
