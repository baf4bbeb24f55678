"""Operators against brute-force answers on small hand-built rows."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from loomspark.functions.order_stats import exact_quantiles, with_positions
from loomspark.operators.survival import concordance


def test_positions_and_quantiles(spark):
    rnd = random.Random(3)
    rows = [(rnd.choice("ab"), float(rnd.randrange(50))) for _ in range(400)] + [("c", None)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(5)
    pos = with_positions(df.where(F.col("v").isNotNull()), ["g"], ["v"]).collect()
    for g in "ab":
        vals = sorted(r["v"] for r in pos if r["g"] == g)
        assert sorted(r["_pos"] for r in pos if r["g"] == g) == list(range(len(vals)))
        assert [r["v"] for r in sorted((r for r in pos if r["g"] == g), key=lambda r: r["_pos"])] == vals
    q = {r["g"]: r for r in exact_quantiles(df, ["g"], "v", {"p25": 0.25, "p50": 0.5, "p90": 0.9}).collect()}
    assert set(q) == {"a", "b"}
    for g in "ab":
        vals = np.array([v for gg, v in rows if gg == g])
        for name, p in (("p25", 0.25), ("p50", 0.5), ("p90", 0.9)):
            assert q[g][name] == pytest.approx(np.percentile(vals, p * 100))


def test_concordance_brute_force(spark):
    rnd = random.Random(5)
    rows = [(float(rnd.randrange(10)), rnd.randrange(1, 30), rnd.randrange(2)) for _ in range(200)]
    num = den = 0.0
    for ri, ti, ei in rows:
        if not ei:
            continue
        for rj, tj, _ in rows:
            if ti < tj:
                den += 1
                num += 1.0 if ri > rj else 0.5 if ri == rj else 0.0
    df = spark.createDataFrame(rows, "r double, t long, e int")
    assert concordance(df, "r", "t", "e") == pytest.approx(num / den)


def test_concordance_with_many_distinct_risks(spark):
    rng = np.random.default_rng(6)
    risk, time, event = rng.normal(size=6000), rng.integers(1, 300, 6000), rng.integers(0, 2, 6000)
    early = (time[:, None] < time[None, :]) & (event[:, None] == 1)
    df = spark.createDataFrame(list(zip(risk.tolist(), time.tolist(), event.tolist())), "r double, t long, e int")
    assert concordance(df, "r", "t", "e") == pytest.approx((early & (risk[:, None] > risk[None, :])).sum() / early.sum(), abs=1e-12)
