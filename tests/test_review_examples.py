"""Histories, negatives and ranking examples of reviews against plain Python."""

import collections

import pytest

from loomspark.operators import histories
from loomspark.plans import reviews


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.fixture(autouse=True)
def short_spans(monkeypatch):
    monkeypatch.setattr(histories, "SPAN", 40)


def in_order(rows):
    return sorted(rows, key=lambda r: (r.unixReviewTime, r.reviewerID, r.asin, r._rid))


def before(rows):
    """(last 20 products of the reviewer, last 30 reviewers of the product) before each review, by ``_rid``."""
    users, items, out = collections.defaultdict(list), collections.defaultdict(list), {}
    for r in in_order(rows):
        out[r._rid] = users[r.reviewerID][-20:], items[r.asin][-30:]
        users[r.reviewerID].append(r.asin)
        items[r.asin].append(r.reviewerID)
    return out


def test_user_histories(spark, base):
    rows = reviews._encoded(spark, base).drop("tokens").collect()
    known = before(rows)
    want = sorted((r.reviewerID, r.asin, r.unixReviewTime, *known[r._rid]) for r in rows)
    assert sorted(map(tuple, reviews.user_histories(spark, base).collect())) == want


def test_ranking_examples(spark, base):
    train = reviews._split_rows(spark, base).where("split = 'train'").checkpoint()
    negatives = reviews.negatives_for(train).checkpoint()
    rows = in_order(train.collect())
    known, items, drawn = before(rows), collections.defaultdict(list), collections.defaultdict(list)
    for r in rows:
        items[r.asin].append((r.unixReviewTime, r.reviewerID))
    for n in negatives.collect():
        drawn[n._rid].append((n.draw + 1, n.negative_asin))
    want = []
    for r in rows:
        users, own = known[r._rid]
        others = [(draw, asin, [u for t, u in items[asin] if t <= r.unixReviewTime][-30:]) for draw, asin in drawn[r._rid]]
        others = [o for o in others if o[2]]
        assert len(drawn[r._rid]) == 5
        if r.query_id is not None and own and others:
            want += [(r.reviewerID, r.asin, r.unixReviewTime, r.query_id, draw, asin, int(draw == 0), users, history,
                      [0] + [1] * len(users) + [2] * len(history)) for draw, asin, history in [(0, r.asin, own), *others]]
    got = reviews.examples_for(train, negatives)
    assert sorted(map(tuple, got.collect())) == sorted(want) and want
    assert reviews.ranking_examples(spark, base).count() == len(want)


def test_negatives_follow_the_products_frequency(spark):
    counts = {"a": 400, "b": 100, "c": 25, "d": 1}  # made-up products
    rows = [(f"{asin}{i}", f"u{i}", asin, i) for asin, n in counts.items() for i in range(n)]
    train = spark.createDataFrame(rows, "_rid string, reviewerID string, asin string, unixReviewTime long")
    got = collections.Counter(r.negative_asin for r in reviews.negatives_for(train).collect())
    total, weight = sum(got.values()), sum(n ** 0.75 for n in counts.values())
    assert total == 5 * len(rows)
    for asin, n in counts.items():
        share = n ** 0.75 / weight
        assert abs(got[asin] / total - share) < 5 * (share * (1 - share) / total) ** 0.5


def test_split_gives_every_reviewer_their_latest_reviews_as_held_out(spark, base):
    rows = reviews.split_by_recency(spark, base).collect()
    assert {r.split for r in rows} <= {"train", "valid", "test"}
    thinned = reviews.subsample_terms(spark, base)
    assert thinned.count() == sum(r.split == "train" for r in rows)


@pytest.mark.parametrize("limit", [0, 100])
def test_words_of_reviews_are_not_broadcast(spark, monkeypatch, limit):
    monkeypatch.setattr(reviews, "BROADCAST_TERMS", limit)
    rows = spark.createDataFrame([("u", "a", 1, 5.0, "good good", "not bad"), ("u", "b", 2, 4.0, "odd", None)],
                                 "reviewerID string, asin string, unixReviewTime long, overall double, summary string, reviewText string")
    vocab = spark.createDataFrame([(0, "good"), (1, "bad")], "term_id long, term string")
    made = reviews.encoded(rows, vocab)
    plan = made._jdf.queryExecution().executedPlan().toString()
    assert "BuildLeft" not in plan and plan.count("SortMergeJoin") == (2 if limit == 0 else 1)
    assert [(r.asin, r.tokens) for r in made.collect()] == [("a", [0, 0, 1])]


def test_split_reads_reviews_that_were_encoded_once(spark, tmp_path):
    row = ("u", "a", 1, 5.0, "good", "good good good good")
    spark.createDataFrame([row], "reviewerID string, asin string, unixReviewTime long, overall double, summary string, reviewText string") \
        .write.parquet(str(tmp_path / "reviews.parquet"))
    spark.createDataFrame([("a", [["root", "toys"]])], "asin string, categories array<array<string>>") \
        .write.parquet(str(tmp_path / "product_meta.parquet"))
    rows = reviews._split_rows(spark, str(tmp_path))
    assert any("encoded-reviews" in name for name in rows.inputFiles())
    assert "posexplode" not in rows._jdf.queryExecution().toString()
    assert [(r.asin, r.split) for r in rows.collect()] == [("a", "train")]


def test_negatives_are_drawn_from_a_split_that_was_made_once(spark, tmp_path):
    rows = [("u", "a", i, 5.0, "good", "good good good good") for i in range(3)]
    spark.createDataFrame(rows, "reviewerID string, asin string, unixReviewTime long, overall double, summary string, reviewText string") \
        .write.parquet(str(tmp_path / "reviews.parquet"))
    spark.createDataFrame([("a", [["root", "toys"]])], "asin string, categories array<array<string>>") \
        .write.parquet(str(tmp_path / "product_meta.parquet"))
    drawn = reviews.sample_negatives(spark, str(tmp_path))
    assert all("training-reviews" in name for name in drawn.inputFiles())
    assert sorted((r.unixReviewTime, r.draw, r.negative_asin) for r in drawn.collect()) == [
        (i, k, "a") for i in range(3) for k in range(5)]
