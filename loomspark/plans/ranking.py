"""Personalised product search: evaluation candidates, a vector ranker and its
quality against the held-out judgments.

Cases are the distinct (reviewer, query) pairs of test reviews from the recency
split.  Candidates come from a fixed number of weighted product samples whose
total size depends only on parameters, so they are broadcast to the cases.
Product vectors are implicit-feedback ALS factors of training reviews; a query
is the mean vector of its products, and a reviewer's training products are
attended to with a softmax on their agreement with the query.
"""

from __future__ import annotations

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.hashing import hash_int
from ..functions.order_stats import with_positions
from ..operators.ranking import dot, reciprocal_rank_metrics, weighted_sample_sets
from ..session import checkpoint_root
from ..sources.tables import read_table
from .reviews import _reviews, _split_rows, judgments, queries_of

SEED = 42
CANDIDATES = 500
SAMPLE_SETS = 64
WEIGHT_POWER = 0.75
RANK = 16
CUTOFF = 100
CASE = ["reviewerID", "query_id"]


def _test_cases(rows: DataFrame) -> DataFrame:
    test = rows.where((F.col("split") == "test") & F.col("query_id").isNotNull())
    return test.groupBy(*CASE).agg(F.array_sort(F.collect_set("asin")).alias("targets"))


def candidates_for(rows: DataFrame, size: int = CANDIDATES, n_sets: int = SAMPLE_SETS,
                   seed: int = SEED) -> DataFrame:
    """Per test case: its target products (is_target 1) and others from one of
    ``n_sets`` weighted samples, up to ``min(size, products)`` candidates."""
    cases = _test_cases(rows)
    products = rows.groupBy("asin").agg(
        F.pow(F.count(F.when(F.col("split") == "train", 1)), WEIGHT_POWER).alias("_w"))
    stats = products.agg(F.count(F.lit(1)).alias("n")).first()
    n_products = stats["n"]
    max_targets = cases.agg(F.max(F.size("targets"))).first()[0] or 0
    m = min(size + max_targets, n_products)
    sets = weighted_sample_sets(products, "asin", "_w", n_sets, m, seed)
    members = (sets.groupBy("set_id").agg(F.array_sort(F.collect_list(F.struct("rank", "asin"))).alias("_m"))
               .select("set_id", F.transform("_m", lambda x: x["asin"]).alias("members")))
    j = cases.withColumn("set_id", (hash_int(seed, *CASE) % n_sets).cast("int")).join(
        members, "set_id")
    want = F.greatest(F.lit(min(size, n_products)) - F.size("targets"), F.lit(0))
    others = F.slice(F.filter("members", lambda a: ~F.array_contains(F.col("targets"), a)), 1, want)
    both = F.concat(F.transform("targets", lambda a: F.struct(a.alias("asin"), F.lit(1).alias("is_target"))),
                    F.transform(others, lambda a: F.struct(a.alias("asin"), F.lit(0).alias("is_target"))))
    return j.select(*CASE, F.inline(both))


def evaluation_candidates(spark: SparkSession, base: str) -> DataFrame:
    """Targets plus weighted-sampled other products for every test (reviewer, query)."""
    rows, _ = _inputs(spark, base)
    return candidates_for(rows).select(*CASE, "asin", F.col("is_target").cast("int"))


def product_factors(train: DataFrame, rank: int = RANK, seed: int = SEED) -> DataFrame:
    """(asin, vec) from implicit ALS on distinct training (reviewer, product) pairs."""
    pairs = train.select("reviewerID", "asin").distinct()
    u_ids = with_positions(pairs.select("reviewerID").distinct(), [], ["reviewerID"]).select(
        "reviewerID", F.col("_pos").cast("int").alias("_u"))
    i_ids = with_positions(pairs.select("asin").distinct(), [], ["asin"]).select(
        "asin", F.col("_pos").cast("int").alias("_i"))
    data = pairs.join(u_ids, "reviewerID").join(i_ids, "asin").withColumn("_r", F.lit(1.0))
    model = ALS(rank=rank, implicitPrefs=True, userCol="_u", itemCol="_i", ratingCol="_r", maxIter=8,
                regParam=0.05, seed=seed, coldStartStrategy="drop").fit(data)
    f = model.itemFactors.select(F.col("id").alias("_i"), F.transform("features", lambda x: x.cast("double"))
                                 .alias("vec"))
    return i_ids.join(f, "_i").select("asin", "vec").checkpoint()


def rank_candidates(rows: DataFrame, queries: DataFrame, cands: DataFrame) -> DataFrame:
    """Score each candidate by item · (query + attended history) / 2 and rank all of them per case."""
    train = rows.where(F.col("split") == "train")
    vecs = product_factors(train)
    zero = F.array_repeat(F.lit(0.0), RANK)
    qv = (queries.select("query_id", "asin").distinct().join(vecs, "asin")
          .select("query_id", F.posexplode("vec").alias("_d", "_x"))
          .groupBy("query_id", "_d").agg(F.avg("_x").alias("_x"))
          .groupBy("query_id").agg(F.array_sort(F.collect_list(F.struct("_d", "_x"))).alias("_q"))
          .select("query_id", F.transform("_q", lambda p: p["_x"]).alias("qvec"))).checkpoint()
    case_q = (cands.select(*CASE).distinct().join(qv, "query_id", "left")
              .select(*CASE, F.coalesce("qvec", zero).alias("qvec")))
    hist = train.select("reviewerID", "asin").distinct().join(vecs, "asin").select("reviewerID", "vec")
    cases = attend_history(case_q, hist).checkpoint()
    scored = (cands.join(cases, CASE).join(vecs, "asin", "left")
              .select(*CASE, "asin", dot(F.coalesce("vec", zero), F.col("uvec")).alias("score")))
    w = Window.partitionBy(*CASE).orderBy(F.col("score").desc(), F.col("asin").asc())
    return scored.withColumn("rank", F.row_number().over(w))


def attend_history(case_q: DataFrame, hist: DataFrame) -> DataFrame:
    """(case..., uvec) with uvec = (q + softmax(h · q)-weighted mean of the
    reviewer's history vectors h) / 2, or q when the reviewer has no history.

    Each (case, history item) pair is a row: one dot product, the per-case
    maximum by window for a stable exp, then a weighted mean per dimension.
    """
    pairs = case_q.join(hist, "reviewerID").withColumn("_s", dot(F.col("vec"), F.col("qvec")))
    w = Window.partitionBy(*CASE)
    pairs = pairs.withColumn("_w", F.exp(F.col("_s") - F.max("_s").over(w)))
    dims = (pairs.select(*CASE, "_w", F.posexplode("vec").alias("_d", "_x"))
            .groupBy(*CASE, "_d").agg((F.sum(F.col("_w") * F.col("_x")) / F.sum("_w")).alias("_x"))
            .groupBy(*CASE).agg(F.array_sort(F.collect_list(F.struct("_d", "_x"))).alias("_h"))
            .select(*CASE, F.transform("_h", lambda p: p["_x"]).alias("_hvec")))
    out = case_q.join(dims, CASE, "left")
    mixed = F.coalesce(F.col("_hvec"), F.col("qvec"))
    return out.select(*CASE, F.zip_with("qvec", mixed, lambda x, y: (x + y) / 2).alias("uvec"))


def _inputs(spark: SparkSession, base: str):
    """The recency split, written once to the shared checkpoint folder because
    candidates, factors, histories and judgments all read it, and the product queries."""
    checkpoint_root(spark)
    r = _reviews(spark, base)
    q = queries_of(read_table(spark, base, "product_meta"), r).checkpoint()
    rows = _split_rows(spark, base).select("reviewerID", "asin", "split", "query_id").checkpoint()
    return rows, q


def personalized_rank(spark: SparkSession, base: str) -> DataFrame:
    """All candidates of each test case, ranked by the attended-vector score."""
    rows, q = _inputs(spark, base)
    ranked = rank_candidates(rows, q, candidates_for(rows))
    return ranked.select(*CASE, "asin", "score", F.col("rank").cast("int"))


def ranking_metrics(spark: SparkSession, base: str) -> DataFrame:
    """MRR at 100 and precision at 1 of the personalised ranking against the
    test judgments."""
    rows, q = _inputs(spark, base)
    run = rank_candidates(rows, q, candidates_for(rows))
    targets = judgments(rows, q).where(F.col("split") == "test").select(*CASE, "asin")
    out = reciprocal_rank_metrics(run, targets, CASE, "asin", CUTOFF)
    return out.select(F.col("n_cases").cast("long"), "mrr", "p_at_1")
