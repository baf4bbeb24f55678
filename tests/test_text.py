"""Text jobs against plain-Python versions over the raw review rows."""

import hashlib
import math
import os
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from loomspark.operators.text import STOP_WORDS
from loomspark.plans import text as T

FOLDERS = ["sf0.01", "odd"]


def distinct_reviews(data_dir, folder, table="reviews"):
    cols = ["reviewerID", "asin", "unixReviewTime", "overall", "summary", "reviewText"]
    rows = pq.read_table(os.path.join(data_dir, folder, f"{table}.parquet"), columns=cols).to_pylist()
    return list({tuple(r[c] for c in cols): r for r in rows}.values())


def py_clean(text):
    if text is None:
        return None
    t = re.sub(r"[^\x00-\x7F]+", " ", text)
    t = re.sub(r"https?://\S+|www\.\S+", "", t, flags=re.ASCII)
    t = re.sub(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)*\.[A-Za-z]+", "", t)
    t = re.sub(r"[0-9]", "", t.lower())
    t = re.sub(r"[^a-z\s]", " ", t, flags=re.ASCII)
    toks = [w for w in re.split(r"\s+", t.strip(), flags=re.ASCII) if len(w) >= 2 and w not in STOP_WORDS]
    return " ".join(toks)


def u(seed, *parts):
    digest = hashlib.md5(":".join([str(seed)] + [str(p) for p in parts]).encode()).hexdigest()
    return int(digest[:8], 16) / 2 ** 32


@pytest.mark.parametrize("folder", FOLDERS)
def test_clean_text(spark, data_dir, folder):
    got = Counter((r["reviewerID"], r["asin"], r["unixReviewTime"], r["clean_text"])
                  for r in T.normalize_review_text(spark, os.path.join(data_dir, folder)).collect())
    want = Counter((r["reviewerID"], r["asin"], r["unixReviewTime"], py_clean(r["reviewText"]))
                   for r in distinct_reviews(data_dir, folder))
    assert got == want
    for (_, _, _, c) in got:
        assert c is None or py_clean(c) == c  # cleaning twice changes nothing


def test_clean_worked_case(spark):
    # made up for the test: a body with a link, an address, digits, accents and stop words
    df = spark.createDataFrame([("Visit https://x.io/a?b=1 or mail bob.s@mail.example.com NOW!! 42 cafés "
                                 "in the U.S. it's a deal",)], "t string")
    got = df.select(T.clean_text(T.F.col("t")).alias("c")).first()["c"]
    assert got == "visit mail now caf deal"


@pytest.mark.parametrize("folder", FOLDERS)
def test_tfidf(spark, data_dir, folder):
    docs = {}
    for r in distinct_reviews(data_dir, folder):
        docs[(r["reviewerID"], r["asin"], r["unixReviewTime"], r["summary"])] = r["summary"]
    grams = {}
    for k, s in docs.items():
        toks = re.findall(r"\b\w\w+\b", (s or "").lower())
        grams[k] = Counter(" ".join(toks[i:i + n]) for n in (1, 2, 3) for i in range(len(toks) - n + 1))
    n = len(docs)
    df = Counter(t for g in grams.values() for t in g)
    want = {}
    for k, g in grams.items():
        w = {t: c * (math.log((1 + n) / (1 + df[t])) + 1) for t, c in g.items() if df[t] >= 2}
        norm = math.sqrt(sum(x * x for x in w.values()))
        for t, x in w.items():
            want[(k[0], k[1], k[2], k[3], t)] = x / norm
    got = {}
    key_rows = T.tfidf_vectors(spark, os.path.join(data_dir, folder)).collect()
    summaries = {k[:3]: [] for k in docs}
    for k in docs:
        summaries[k[:3]].append(k[3])
    for r in key_rows:
        got.setdefault((r["reviewerID"], r["asin"], r["unixReviewTime"], r["term"]), []).append(r["weight"])
    expected = {}
    for (a, b, c, s, t), x in want.items():
        expected.setdefault((a, b, c, t), []).append(x)
    assert got.keys() == expected.keys()
    for k in got:
        assert sorted(got[k]) == pytest.approx(sorted(expected[k]), rel=1e-9)


@pytest.mark.parametrize("folder", FOLDERS)
def test_vocabulary_drift(spark, data_dir, folder):
    train, test = set(), Counter()
    test_terms = set()
    for r in distinct_reviews(data_dir, folder):
        toks = (py_clean(r["reviewText"]) or "").split()
        if u(42, r["reviewerID"], r["asin"]) < 0.2:
            test_terms.update(toks)
            test.update((t, r["overall"]) for t in toks)
        else:
            train.update(toks)
    rows = T.vocabulary_drift(spark, os.path.join(data_dir, folder)).collect()
    sizes = [r for r in rows if r["term"] == "__sizes__"]
    assert [(r["train_terms"], r["test_terms"]) for r in sizes] == [(len(train), len(test_terms))]
    got = {(r["term"], r["overall"]): r["occurrences"] for r in rows if r["term"] != "__sizes__"}
    assert got == {k: v for k, v in test.items() if k[0] not in train}


def classifier_run(spark, data_dir):
    base = os.path.join(data_dir, "sf0.1")
    out = T.rating_classifier(spark, base).toPandas()
    rows = distinct_reviews(data_dir, "sf0.1", "opinions")
    truth = {(r["reviewerID"], r["asin"], r["unixReviewTime"]): r["overall"] for r in rows}
    train_share = Counter(r["overall"] for r in rows if u(42, r["reviewerID"], r["asin"]) >= 0.2)
    n_test = sum(1 for r in rows if u(42, r["reviewerID"], r["asin"]) < 0.2)
    return out, truth, train_share, n_test


def test_rating_classifier_outputs(spark, data_dir):
    out, truth, _, n_test = classifier_run(spark, data_dir)
    assert len(out) == n_test
    probs = out[[f"p{c}" for c in T.CLASSES]].to_numpy()
    assert abs(probs.sum(axis=1) - 1).max() < 1e-6
    assert set(out["predicted"]) <= set(T.CLASSES)
    assert (probs.argmax(axis=1) + 1 == out["predicted"].to_numpy()).all()


def test_rating_classifier_quality(spark, data_dir):
    out, truth, train_share, _ = classifier_run(spark, data_dir)
    majority = max(train_share.values()) / sum(train_share.values())
    probs = out[[f"p{c}" for c in T.CLASSES]].to_numpy()
    y = [truth[(a, b, c)] for a, b, c in zip(out["reviewerID"], out["asin"], out["unixReviewTime"])]
    acc = sum(int(p) == int(t) for p, t in zip(out["predicted"], y)) / len(y)
    aucs = []
    for j, c in enumerate(T.CLASSES):
        pos = [probs[i, j] for i in range(len(y)) if y[i] == c]
        neg = [probs[i, j] for i in range(len(y)) if y[i] != c]
        if pos and neg:
            wins = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg)
            aucs.append(wins / (len(pos) * len(neg)))
    assert acc > majority
    assert sum(aucs) / len(aucs) >= 0.7
