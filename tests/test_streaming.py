"""Streams over files the tests write equal their batch forms, across restarts."""

import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F
from loomspark.streaming.enrich import stream_enrich_events
from loomspark.operators import profiles as P
from loomspark.plans.shop import INTERACTION_COLUMNS, enrich, tidy
from loomspark.sources.schemas import SHOP_EVENTS


def made_up_events(n=600, seed=3):
    """Invented interaction rows spread over eight delivered files, with a busy
    user, repeats, null prices, misspelt events and late rows."""
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        user = "u0" if rnd.random() < 0.3 else f"u{rnd.randrange(1, 40)}"
        event = rnd.choice(["pageView", "pageView", "addToCart", "buy", "BUY", "purchase", ""])
        price = None if rnd.random() < 0.1 else round(rnd.uniform(1, 100), 2)
        f = rnd.randrange(8)
        epoch = 1546300800 + f * 604800 - (rnd.randrange(3) * 604800 if rnd.random() < 0.1 else 0)
        kind = "holdout" if f >= 6 else "train"
        rows.append((user, f"i{rnd.randrange(30)}", "a/b", "brand", price, event, epoch + i, f"{kind}-{f:03d}"))
    rows += rows[:20]
    return rows


def land(spark, rows, folder, by_file=True):
    df = spark.createDataFrame(rows, SHOP_EVENTS)
    files = sorted({r[-1] for r in rows})
    for f in files:
        df.where(F.col("source_file") == f).coalesce(1).write.parquet(os.path.join(folder, f))
    return df, files


def sorted_rows(df):
    """Rows in a fixed order, floats rounded: sums in another order differ in the last bits."""
    rows = [tuple(round(x, 9) if isinstance(x, float) else x for x in r) for r in df.collect()]
    return sorted(rows, key=lambda r: tuple(str(x) for x in r))


def test_enrich_stream_reads_each_file_once(spark):
    run = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing, out, ckpt = (os.path.join(run, x) for x in ("landing", "out", "checkpoint"))
    rows = made_up_events()
    df = spark.createDataFrame(rows, SHOP_EVENTS)
    ev = tidy(df.where(F.col("userevent").isin("pageView", "addToCart", "buy")))
    train = ev.where(F.col("sample") == "train")
    users, items = P.user_profiles(train), P.item_profiles(train)
    holdout = [r for r in rows if r[-1].startswith("holdout")]
    land(spark, [r for r in holdout if r[-1] == "holdout-006"], landing)
    stream_enrich_events(spark, landing, users, items, out, ckpt)
    land(spark, [r for r in holdout if r[-1] == "holdout-007"], landing)
    got = stream_enrich_events(spark, landing, users, items, out, ckpt)
    want = enrich(ev.where(F.col("sample") == "holdout"), users, items).select("source_file", *INTERACTION_COLUMNS)
    assert sorted_rows(got.select(*want.columns)) == sorted_rows(want)
