"""Ranking operators against worked cases and NumPy."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from loomspark.operators.ranking import reciprocal_rank_metrics, weighted_sample_sets
from loomspark.plans import ranking as R


def test_reciprocal_rank_worked_case(spark):
    run = spark.createDataFrame([("a", 1, "x", 1), ("a", 1, "y", 2), ("b", 1, "z", 4), ("b", 1, "x", 1),
                                 ("c", 1, "x", 1)], "u string, q int, item string, rank int")
    targets = spark.createDataFrame([("a", 1, "x"), ("b", 1, "z"), ("c", 1, "w")], "u string, q int, item string")
    r = reciprocal_rank_metrics(run, targets, ["u", "q"], "item", 100).first()
    assert r["n_cases"] == 3
    assert r["mrr"] == pytest.approx(5 / 12)
    assert r["p_at_1"] == pytest.approx(1 / 3)


def test_sample_sets_are_distinct_and_prefer_heavy_items(spark):
    items = spark.createDataFrame([(f"i{k}", float(k % 7)) for k in range(200)], "item string, w double")
    sets = weighted_sample_sets(items, "item", "w", 50, 20, 7, chunks=4).toPandas()
    assert (sets.groupby("set_id")["item"].nunique() == 20).all()
    weights = {f"i{k}": k % 7 for k in range(200)}
    drawn = sets["item"].map(weights)
    assert (drawn > 0).all()  # 171 items have weight > 0, so zero-weight items never fill a set of 20
    assert drawn.mean() > 3.5  # heavier than the mean weight 3.0 of all items


def test_candidates_hold_targets_and_size(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    rows, _ = R._inputs(spark, base)
    c = R.candidates_for(rows, size=50).toPandas()
    n_products = rows.select("asin").distinct().count()
    per_case = c.groupby(["reviewerID", "query_id"])
    assert (per_case["asin"].nunique() == per_case.size()).all()
    assert (per_case.size() == min(50, n_products)).all()
    test = rows.where((F.col("split") == "test") & F.col("query_id").isNotNull()).toPandas()
    got = set(map(tuple, c[c["is_target"] == 1][["reviewerID", "query_id", "asin"]].values))
    assert got == set(map(tuple, test[["reviewerID", "query_id", "asin"]].values))


def test_attention_matches_numpy(spark):
    rng = np.random.default_rng(3)
    q = {("u1", 1): rng.normal(size=4), ("u2", 2): rng.normal(size=4), ("u3", 3): rng.normal(size=4)}
    h = {"u1": rng.normal(size=(5, 4)) * 3, "u2": rng.normal(size=(1, 4))}
    case_q = spark.createDataFrame([(u, k, v.tolist()) for (u, k), v in q.items()],
                                   "reviewerID string, query_id int, qvec array<double>")
    hist = spark.createDataFrame([(u, row.tolist()) for u, m in h.items() for row in m],
                                 "reviewerID string, vec array<double>")
    got = {(r["reviewerID"], r["query_id"]): np.array(r["uvec"]) for r in R.attend_history(case_q, hist).collect()}
    for (u, k), qv in q.items():
        if u in h:
            s = h[u] @ qv
            w = np.exp(s - s.max())
            want = (qv + (w[:, None] * h[u]).sum(axis=0) / w.sum()) / 2
        else:
            want = qv
        assert np.allclose(got[(u, k)], want)
