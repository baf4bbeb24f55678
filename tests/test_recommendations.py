"""Recommendations: which items are scored per user."""

from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.ml.linalg import DenseMatrix
from pyspark.sql import functions as F

from loomspark.plans import shop


@pytest.mark.parametrize("task_rows", [50_000, 100])
def test_shortlist_is_short_and_holds_the_likeliest_items_of_every_user(spark, monkeypatch, task_rows):
    monkeypatch.setattr(shop, "SHORTLIST_ROWS", task_rows)
    rng, n, names = np.random.default_rng(5), 10, shop.PROPENSITY_FEATURES
    # 2000 items and a model, all made up for the test
    rows = [("b", f"i{k:04}", float(price), int(events), int(low), int(low + more), float(low + more / 2))
            for k, (price, events, low, more) in enumerate(rng.integers(1, 60, (2000, 4)))]
    made = spark.createDataFrame(rows, "brand string, item_id string, price double, n_events long, min_user_events long, "
                                       "max_user_events long, mean_user_events double")
    day = F.lit("2024-01-01").cast("timestamp")
    stock = made.select("brand", "item_id", "price", day.alias("event_time"))
    items = made.drop("brand", "price").withColumn("first_time", day)
    weights = rng.normal(0, 0.02, (3, len(names)))
    model = SimpleNamespace(coefficientMatrix=DenseMatrix(3, len(names), weights.T.ravel().tolist()))
    got = {r.item_id for r in shop.shortlist({"lt20": model}, stock, items, n).collect()}

    columns = [names.index(c) for c in ["price", "i_n_events", "i_min_user_events", "i_max_user_events", "i_mean_user_events"]]
    scores = np.array([r[2:] for r in rows]) @ weights[:, columns].T
    best = set()
    for user in rng.normal(0, 3, (200, 3)):
        odds = np.exp(scores + user)
        p_buy = odds[:, 2] / odds.sum(axis=1)
        best |= {rows[i][1] for i in np.lexsort((np.arange(len(rows)), -p_buy))[:n]}
    assert best <= got and len(got) < 400
