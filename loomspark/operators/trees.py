"""Tree models of ``pyspark.ml``: features from plain columns, importances and out-of-fold scores."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MISSING = -1.0  # trees can tell missing values apart by any value of their own


def with_features(df: DataFrame, inputs: list[str]) -> DataFrame:
    """Add the vector ``features`` of all ``inputs``; null and NaN become ``MISSING``."""
    given = lambda c: F.coalesce(F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double")), F.lit(MISSING))
    rows = df.withColumns({f"__{c}": given(c) for c in inputs})
    return VectorAssembler(inputCols=[f"__{c}" for c in inputs], outputCol="features").transform(rows).drop(*[f"__{c}" for c in inputs])


def importance_table(models: list, inputs: list[str], like: DataFrame) -> DataFrame:
    """``feature`` and ``importance``, the mean over the models, adding up to 1."""
    total = [sum(float(m.featureImportances[i]) for m in models) for i in range(len(inputs))]
    share = [t / sum(total) if sum(total) else 1 / len(inputs) for t in total]  # trees without any split use all inputs alike
    return like.sparkSession.createDataFrame(list(zip(inputs, share)), "feature string, importance double")


def out_of_fold_scores(rows: DataFrame, k: int, out: str, **settings) -> tuple[DataFrame, list]:
    """Add ``score``, the probability of ``label`` 1 from a forest fitted on the other folds, and return the forests.

    ``rows`` is a written table with ``features``, ``label`` and ``fold`` (0 to ``k`` - 1).  Where the
    other folds hold one class only, the score is that class.  The forests are saved below ``out``.
    """
    classes = {(r["fold"], r["label"]) for r in rows.select("fold", "label").distinct().collect()}
    parts, models = [], []
    for fold in range(k):
        own, seen = rows.where(F.col("fold") == fold), {label for f, label in classes if f != fold}
        if len(seen) < 2:
            parts.append(own.withColumn("score", F.lit(float(min(seen))) if seen else F.lit(None).cast("double")))
            continue
        model = RandomForestClassifier(labelCol="label", featuresCol="features", **settings).fit(rows.where(F.col("fold") != fold))
        model.write().overwrite().save(os.path.join(out, f"fold_{fold}"))
        models.append(model)
        parts.append(model.transform(own).withColumn("score", vector_to_array("probability")[1]).select(*rows.columns, "score"))
    return reduce(DataFrame.unionByName, parts), models
