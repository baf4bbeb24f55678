"""Cox proportional hazards with Efron ties, fitted by Newton steps.

Every step runs one distributed aggregate per distinct duration: the sums of
exp(x b), x exp(x b) and x x' exp(x b) over rows ending then, and over the
events among them.  Only that table, bounded by distinct durations x p^2,
reaches the driver, where reverse cumulative sums give the risk sets.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.order_stats import with_positions
from .evaluation import roc_auc


def _per_duration(df: DataFrame, p: int, beta: np.ndarray) -> list:
    xb = sum(F.col("_x")[i] * float(beta[i]) for i in range(p))
    d = df.withColumn("_w", F.exp(xb))
    ev = F.col("_e") == 1
    s1 = [F.sum(F.col("_w") * F.col("_x")[i]).alias(f"s1_{i}") for i in range(p)]
    s2 = [F.sum(F.col("_w") * F.col("_x")[i] * F.col("_x")[j]).alias(f"s2_{i}_{j}") for i in range(p) for j in range(p)]
    d1 = [F.sum(F.when(ev, F.col("_w") * F.col("_x")[i]).otherwise(0.0)).alias(f"d1_{i}") for i in range(p)]
    d2 = [F.sum(F.when(ev, F.col("_w") * F.col("_x")[i] * F.col("_x")[j]).otherwise(0.0)).alias(f"d2_{i}_{j}")
          for i in range(p) for j in range(p)]
    dx = [F.sum(F.when(ev, F.col("_x")[i]).otherwise(0.0)).alias(f"dx_{i}") for i in range(p)]
    return (d.groupBy("_t").agg(F.sum("_w").alias("s0"), F.sum(F.when(ev, F.col("_w")).otherwise(0.0)).alias("d0"),
                                F.sum(F.when(ev, 1).otherwise(0)).alias("nd"),
                                F.sum(F.when(ev, xb).otherwise(0.0)).alias("dxb"),
                                *s1, *s2, *d1, *d2, *dx)
             .orderBy(F.col("_t").desc()).collect())


def _step(rows: list, p: int):
    ll, grad, hess = 0.0, np.zeros(p), np.zeros((p, p))
    S0, S1, S2 = 0.0, np.zeros(p), np.zeros((p, p))
    for r in rows:  # durations in descending order: running sums are the risk sets
        S0 += r["s0"]
        S1 += np.array([r[f"s1_{i}"] for i in range(p)])
        S2 += np.array([[r[f"s2_{i}_{j}"] for j in range(p)] for i in range(p)])
        nd = r["nd"]
        if nd == 0:
            continue
        D0 = r["d0"]
        D1 = np.array([r[f"d1_{i}"] for i in range(p)])
        D2 = np.array([[r[f"d2_{i}_{j}"] for j in range(p)] for i in range(p)])
        ll += r["dxb"]
        grad += np.array([r[f"dx_{i}"] for i in range(p)])
        for k in range(nd):
            f = k / nd
            den = S0 - f * D0
            num = S1 - f * D1
            ll -= np.log(den)
            grad -= num / den
            hess -= (S2 - f * D2) / den - np.outer(num, num) / den ** 2
    return ll, grad, hess


def fit_cox(df: DataFrame, cols: list[str], duration: str, event: str, max_iter: int = 30,
            tol: float = 1e-9) -> np.ndarray:
    """Coefficients of the Cox model on ``cols`` (nulls read as 0)."""
    vec = VectorAssembler(inputCols=cols, outputCol="_v", handleInvalid="keep").transform(
        df.na.fill(0.0, subset=cols))
    d = vec.select(vector_to_array("_v").alias("_x"), F.col(duration).alias("_t"),
                   F.col(event).cast("int").alias("_e")).cache()
    p = len(cols)
    beta = np.zeros(p)
    prev = -np.inf
    for _ in range(max_iter):
        ll, g, h = _step(_per_duration(d, p, beta), p)
        try:
            delta = np.linalg.solve(-h, g)
        except np.linalg.LinAlgError:
            delta = np.linalg.lstsq(-h, g, rcond=None)[0]
        step = 1.0
        beta_new = beta + delta
        ll_new = _step(_per_duration(d, p, beta_new), p)[0]
        while ll_new < ll and step > 1e-4:
            step /= 2
            beta_new = beta + step * delta
            ll_new = _step(_per_duration(d, p, beta_new), p)[0]
        beta = beta_new
        if abs(ll_new - prev) < tol:
            break
        prev = ll_new
    d.unpersist()
    return beta


def concordance(df: DataFrame, risk: str, duration: str, event: str) -> float:
    """Harrell's concordance of ``risk`` against survival, exact for any number of rows and risks.

    A pair (i, j) is comparable when i has the event and ``t_i < t_j``; it is concordant when
    ``risk_i > risk_j`` and counts 1/2 on equal risk.  Durations are numbered in order.  The
    numbers of two different ones first differ at one bit, above which they agree; there, i has a
    0 and j a 1.  So the pairs of each bit and upper part are those of two classes, and the AUC of
    the risk between these classes counts the concordant ones.
    """
    d = df.select(F.col(risk).cast("double").alias("_r"), F.col(duration).alias("_t"),
                  F.col(event).cast("int").alias("_e")).where("_r is not null and _t is not null")
    times = with_positions(d.select("_t").distinct(), [], ["_t"], "_n")
    bits = max(1, int(times.agg(F.max("_n")).first()[0] or 0).bit_length())
    upper = F.call_function("shiftright", F.col("_n"), F.col("_bit") + 1)
    late = F.call_function("shiftright", F.col("_n"), F.col("_bit")) % 2
    rows = (d.join(times, "_t").select("_r", "_e", "_n", F.explode(F.sequence(F.lit(0), F.lit(bits - 1))).alias("_bit"))
            .select("_r", "_bit", upper.alias("_upper"), F.when(late == 1, 0).when(F.col("_e") == 1, 1).alias("_early")))
    areas = roc_auc(rows, "_early", "_r", ["_bit", "_upper"]).where("auc is not null")
    pairs = F.col("n_pos").cast("double") * F.col("n_neg")
    found = areas.agg((F.sum(F.col("auc") * pairs) / F.sum(pairs)).alias("c")).first()["c"]
    return float("nan") if found is None else found
