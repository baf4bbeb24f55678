"""The disengagement label against a worked case and plain Python over whole tables."""

import collections
import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from loomspark.operators.labels import engagement_label
from loomspark.plans import churn
from loomspark.sources.tables import read_table


def test_worked_case(spark):
    rows = []
    for user, after in (("none", 0), ("three", 3), ("four", 4)):  # made-up members with 4, 5 and 6 events before
        for month, n in ((1, 4), (2, 5), (3, 6), (5, after)):
            rows += [(user, f"{user}{month}-{i}", dt.datetime(2020, month, 1 + i)) for i in range(n)]
    events = spark.createDataFrame(rows, "user string, id string, at timestamp").withColumn("obs", F.lit("2020-04-15").cast("timestamp"))
    got = {r.user: (r.low, r.after_mean, r.label) for r in engagement_label(events, "user", "at", "id").collect()}
    assert got == {"none": (4, 0, 1), "three": (4, 3, 1), "four": (4, 4, 0)}


@pytest.mark.parametrize("table", ["sf0.01", "odd"])
def test_labels_equal_plain_python(spark, data_dir, table):
    base = f"{data_dir}/{table}"
    txns = read_table(spark, base, "card_txns").select("user_id", "transaction_id", "created_date", "transactions_state").collect()
    obs = pd.Timestamp(max(r.created_date for r in txns)) - pd.DateOffset(months=3)
    before, after = (collections.defaultdict(lambda: collections.defaultdict(set)) for _ in range(2))
    for r in txns:
        if r.transactions_state == "COMPLETED":
            side = before if r.created_date <= obs else after
            side[r.user_id][r.created_date.year, r.created_date.month].add(r.transaction_id)
    want = {}
    for m in read_table(spark, base, "members").select("user_id", "created_date").collect():
        if m.user_id in before and (obs - m.created_date).days >= 30:
            counts = [len(ids) for ids in before[m.user_id].values()]
            p25, p75 = np.percentile(counts, [25, 75])
            mean = np.mean([len(ids) for ids in after[m.user_id].values()]) if m.user_id in after else 0.0
            want[m.user_id] = int(mean < max(p25 - 1.5 * (p75 - p25), min(counts)))
    assert {r.user_id: r.label for r in churn.disengagement_label(spark, base).collect()} == want and want
