"""Product search data from reviews: vocabulary, encoded reviews, catalogue
queries, time-based splits, judgments, negatives and histories.

Tables: ``reviews`` (reviewer, product, texts, rating, epoch-second time) and
``product_meta`` (product, category paths).  Every per-review step is a row
projection, an explode-and-regroup bounded by one review's text, or a join with
a small per-product or per-term table; per-reviewer and per-product ordering
uses distributed positions or time-bucketed windows so that a product holding a
large share of the reviews is not one task.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.hashing import unit_hash
from ..functions.order_stats import prefix_sums, with_positions
from ..llm.common import saved
from ..operators.histories import history_at, trailing_history
from ..session import checkpoint_root, work_dir
from ..sources.review_lines import parse_review_lines
from ..sources.tables import read_table

SEED = 42
MIN_TERM_COUNT = 5
BROADCAST_TERMS = 100_000  # the largest vocabulary that is sent to every task
QUERY_HOLDOUT = 0.3
REVIEW_HOLDOUT = 0.3
QUERY_STOP_WORDS = ["and", "the", "of", "for", "in"]  # dropped from catalogue queries
NEGATIVES = 5
NEGATIVE_POWER = 0.75
SUBSAMPLE_T = 1e-5
USER_HISTORY, ITEM_HISTORY = 20, 30
DAY = 86400
HISTORY_BUCKET = 90 * DAY  # time buckets in which candidates look up histories
HISTORY_ORDER = ["unixReviewTime", "reviewerID", "asin", "_rid"]
REVIEW_COLS = ["reviewerID", "asin", "unixReviewTime", "overall", "summary", "reviewText"]


def ingest_review_lines(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Clean reviews from delivered lines; rejected lines are set aside with their reason.

    One pass writes both, as ``status=valid`` and ``status=rejected`` below ``out``; headers are in neither.
    """
    out = out or work_dir(spark, "review-lines")
    status = F.when(F.col("reason").isNull(), "valid").otherwise("rejected")
    parsed = parse_review_lines(read_table(spark, base, "delivered_lines")).where("reason IS NULL OR reason <> 'header'")
    table = parsed.withColumn("line", F.when(F.col("reason").isNotNull(), F.col("line"))).withColumn("status", status)
    table.write.partitionBy("status").parquet(out)
    return spark.read.schema(table.schema).parquet(out).where("status = 'valid'").select(
        "source_file", "line_no", "reviewerID", "asin", "overall", "unixReviewTime", "summary")


def _reviews(spark: SparkSession, base: str, table: str = "reviews") -> DataFrame:
    return read_table(spark, base, table).select(*REVIEW_COLS).dropDuplicates()


def space_terms(col: str) -> Column:
    """Terms split on single spaces, empties dropped; null text gives none."""
    return F.filter(F.coalesce(F.split(F.col(col), " "), F.array().cast("array<string>")), lambda t: t != "")


def review_id() -> Column:
    """A content key of one distinct review row."""
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in REVIEW_COLS])), 256)


def vocabulary(reviews: DataFrame, min_count: int = MIN_TERM_COUNT) -> DataFrame:
    terms = reviews.select(F.explode(F.concat(space_terms("summary"), space_terms("reviewText"))).alias("term"))
    counts = terms.groupBy("term").agg(F.count(F.lit(1)).alias("count")).where(F.col("count") >= min_count)
    ranked = with_positions(counts, [], [F.col("count").desc(), F.col("term").asc()])
    return ranked.select(F.col("_pos").cast("long").alias("term_id"), "term", F.col("count").cast("long"))


def review_vocabulary(spark: SparkSession, base: str) -> DataFrame:
    """Terms of summaries and bodies seen at least five times, ids by frequency."""
    return vocabulary(_reviews(spark, base))


def encoded(reviews: DataFrame, vocab: DataFrame) -> DataFrame:
    """Distinct reviews with ``tokens`` (term ids, summary then body) and ``_rid``.

    The planner takes the words of the reviews for smaller than their texts and may broadcast them, so
    both joins say how they are done.
    """
    r = reviews.withColumn("_rid", review_id())
    pos = r.select("_rid", F.posexplode(F.concat(space_terms("summary"), space_terms("reviewText")))
                   .alias("_p", "term"))
    terms = vocab.select("term", "term_id")
    terms = F.broadcast(terms) if terms.limit(BROADCAST_TERMS + 1).count() <= BROADCAST_TERMS else terms.hint("merge")
    ids = (pos.join(terms, "term")
              .groupBy("_rid").agg(F.sort_array(F.collect_list(F.struct("_p", "term_id"))).alias("_s")))
    return (r.join(ids.hint("merge"), "_rid")
             .select("_rid", "reviewerID", "asin", "unixReviewTime", "overall",
                     F.transform("_s", lambda s: s["term_id"]).alias("tokens")))


def _encoded(spark: SparkSession, base: str) -> DataFrame:
    r = _reviews(spark, base)
    return encoded(r, vocabulary(r))


def encode_reviews(spark: SparkSession, base: str) -> DataFrame:
    """Each distinct review as vocabulary term ids; reviews with none drop out."""
    return _encoded(spark, base).drop("_rid")


def query_words(path: Column) -> Column:
    """A category path as a query: root dropped, letters only, lower case, stop
    words out, first occurrence of each word kept, word order reversed."""
    rest = F.slice(path, 2, F.greatest(F.size(path) - 1, F.lit(0)))
    words = F.flatten(F.transform(rest, lambda e: F.split(F.regexp_replace(F.lower(e), "[^a-z]+", " "), " ")))
    stop = F.array(*[F.lit(w) for w in QUERY_STOP_WORDS])
    kept = F.filter(words, lambda w: (w != "") & ~F.array_contains(stop, w))
    return F.array_join(F.reverse(F.array_distinct(kept)), " ")


def queries_of(meta: DataFrame, reviews: DataFrame) -> DataFrame:
    reviewed = meta.join(reviews.select("asin").distinct(), "asin", "left_semi")
    q = (reviewed.select("asin", F.explode("categories").alias("_path"))
                 .select("asin", query_words(F.col("_path")).alias("query"))
                 .where(F.col("query") != "").distinct())
    ids = with_positions(q.select("query").distinct(), [], [F.col("query")]).select(
        "query", F.col("_pos").cast("long").alias("query_id"))
    return q.join(ids, "query").select("asin", "query", "query_id")


def catalogue_queries(spark: SparkSession, base: str) -> DataFrame:
    """Search queries from the category paths of reviewed products."""
    return queries_of(read_table(spark, base, "product_meta"), read_table(spark, base, "reviews"))


def split_query_table(queries: DataFrame, fraction: float = QUERY_HOLDOUT, seed: int = SEED) -> DataFrame:
    held = unit_hash(seed, "query_id") < fraction
    q = queries.select("asin", "query_id").distinct().withColumn("_held", held)
    w = Window.partitionBy("asin")
    q = (q.withColumn("_all_held", F.min(F.col("_held").cast("int")).over(w) == 1)
          .withColumn("_first", F.col("query_id") == F.min("query_id").over(w)))
    back = F.col("_all_held") & F.col("_first")
    return q.select("asin", "query_id",
                    F.when(F.col("_held") & ~back, F.lit("test")).otherwise(F.lit("train")).alias("split"))


def split_queries(spark: SparkSession, base: str) -> DataFrame:
    """Hold out about 30% of queries; products left without a training query get
    their smallest query back for training."""
    return split_query_table(catalogue_queries(spark, base))


def recency_split(enc: DataFrame, qsplit: DataFrame, fraction: float = REVIEW_HOLDOUT,
                  seed: int = SEED) -> DataFrame:
    """Per reviewer, the latest share of reviews on products with a test query
    become valid and test, the rest train; each row gets one query of its
    product from the matching split.  Keeps ``_rid``, but no texts or tokens."""
    enc = enc.select("_rid", "reviewerID", "asin", "unixReviewTime", "overall")
    has_test = qsplit.where(F.col("split") == "test").select("asin").distinct().withColumn("_ht", F.lit(True))
    e = enc.join(has_test, "asin", "left").withColumn("_ht", F.coalesce("_ht", F.lit(False)))
    elig = e.where("_ht")
    pos = with_positions(elig.select("_rid", "reviewerID", "unixReviewTime", "asin"), ["reviewerID"],
                         ["unixReviewTime", "asin", "_rid"])
    n = elig.groupBy("reviewerID").agg(F.count(F.lit(1)).alias("_n"))
    m = F.bround(F.col("_n") * fraction, 0).cast("long")
    half = F.floor(m / 2)
    k = F.col("_pos") - (F.col("_n") - m)  # index inside the held-out tail, 0 ... m-1
    coin = unit_hash(seed, "reviewerID") < 0.5
    odd_mid = (m % 2 == 1) & (k == half)
    split = (F.when(k < 0, "train")
              .when(odd_mid, F.when(coin, "test").otherwise("valid"))
              .when(k < half, "valid").otherwise("test"))
    tagged = pos.join(n, "reviewerID").select("_rid", split.alias("split"))
    rows = e.join(tagged, "_rid", "left").withColumn("split", F.coalesce("split", F.lit("train")))
    want = F.when(F.col("split") == "train", "train").otherwise("test")
    cand = rows.withColumn("_want", want).join(
        qsplit.withColumnRenamed("split", "_want"), ["asin", "_want"], "left")
    drawn = cand.groupBy("_rid", "reviewerID", "asin", "unixReviewTime", "overall", "split").agg(
        F.min_by("query_id", unit_hash(seed, "_rid", "query_id")).alias("query_id"))
    return drawn


def _split(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    """The split reviews, and all reviews with their tokens."""
    r = _reviews(spark, base)
    enc = saved(encoded(r, vocabulary(r)), "encoded-reviews")
    qs = saved(split_query_table(queries_of(read_table(spark, base, "product_meta"), r)), "query-split")
    return recency_split(enc, qs), enc


def _split_rows(spark: SparkSession, base: str) -> DataFrame:
    return _split(spark, base)[0]


def split_by_recency(spark: SparkSession, base: str) -> DataFrame:
    """Train, valid and test reviews per reviewer by time, each with one query."""
    return _split_rows(spark, base).select("reviewerID", "asin", "unixReviewTime", "split", "query_id")


def judgments(rows: DataFrame, queries: DataFrame) -> DataFrame:
    qtext = queries.select("query_id", "query").distinct()
    d = rows.where(F.col("query_id").isNotNull()).select("split", "reviewerID", "query_id", "asin").distinct()
    return d.join(qtext, "query_id").select(
        "split", F.concat_ws("_", "reviewerID", F.col("query_id").cast("string")).alias("user_query"),
        "reviewerID", "query_id", "query", "asin", F.lit(1).alias("relevance"))


def write_judgments(j: DataFrame, folder: str) -> None:
    """One text file set per split with ``user_query 0 asin 1`` lines, and the
    queries as JSON records."""
    lines = j.select("split", F.concat_ws(" ", "user_query", F.lit("0"), "asin", F.lit("1")).alias("value"))
    lines.write.mode("overwrite").partitionBy("split").text(os.path.join(folder, "judgments"))
    (j.select("split", "user_query", "reviewerID", "query_id", "query").distinct()
      .write.mode("overwrite").partitionBy("split").json(os.path.join(folder, "queries")))


def relevance_judgments(spark: SparkSession, base: str) -> DataFrame:
    """Distinct (split, reviewer, query, product) judgments, also written as files."""
    r = _reviews(spark, base)
    q = queries_of(read_table(spark, base, "product_meta"), r)
    rows = recency_split(encoded(r, vocabulary(r)), split_query_table(q))
    j = judgments(rows, q)
    write_judgments(j, work_dir(spark, "relevance_judgments"))
    return j


def corpus_statistics(spark: SparkSession, base: str) -> DataFrame:
    """Sizes of the search corpus and the longest query in words."""
    r = _reviews(spark, base)
    vocab = vocabulary(r)
    enc = encoded(r, vocab)
    q = queries_of(read_table(spark, base, "product_meta"), r)
    rows = recency_split(enc, split_query_table(q))
    a = enc.agg(F.count_distinct("reviewerID").alias("n_users"), F.count_distinct("asin").alias("n_items"),
                F.count(F.lit(1)).alias("n_reviews"))
    b = vocab.agg(F.count(F.lit(1)).alias("n_terms"))
    c = q.agg(F.count_distinct("query_id").alias("n_queries"),
              F.max(F.size(F.split("query", " "))).cast("int").alias("max_query_words"))
    d = rows.agg(F.count_if(F.col("split") == "test").alias("n_test_rows"))
    return a.crossJoin(b).crossJoin(c).crossJoin(d).select(  # four one-row aggregates
        F.col("n_users").cast("long"), F.col("n_items").cast("long"), F.col("n_reviews").cast("long"),
        F.col("n_terms").cast("long"), F.col("n_queries").cast("long"), F.col("n_test_rows").cast("long"),
        "max_query_words")


def thin_frequent_terms(train: DataFrame, t_share: float = SUBSAMPLE_T, seed: int = SEED) -> DataFrame:
    """Keep each token occurrence with probability min(1, (sqrt(f/t) + 1) t / f).

    Only terms with f > t (sqrt(5) + 3) / 2 have p < 1; at most 1 / (2.6 t_share)
    such terms exist, so their probabilities travel as one map row.
    """
    tok = train.select(F.explode("tokens").alias("term_id"))
    freq = tok.groupBy("term_id").agg(F.count(F.lit(1)).alias("f"))
    total = freq.agg(F.sum("f").alias("total"))
    t = F.col("total") * F.lit(t_share)
    p = F.least(F.lit(1.0), (F.sqrt(F.col("f") / t) + 1) * t / F.col("f"))
    probs = (freq.crossJoin(total).select("term_id", p.alias("p")).where(F.col("p") < 1.0)
                 .agg(F.map_from_entries(F.collect_list(F.struct("term_id", "p"))).alias("_pm")))
    kept = F.filter("tokens", lambda x, i: unit_hash(seed, F.col("_rid"), i)
                    < F.coalesce(F.element_at(F.col("_pm"), x), F.lit(1.0)))
    return train.crossJoin(F.broadcast(probs)).withColumn("tokens", kept).drop("_pm")


def subsample_terms(spark: SparkSession, base: str) -> DataFrame:
    """Training reviews with frequent terms randomly thinned."""
    rows, enc = _split(spark, base)
    train = rows.where(F.col("split") == "train").join(enc.select("_rid", "tokens").hint("merge"), "_rid")
    return thin_frequent_terms(train).select("reviewerID", "asin", "unixReviewTime", "tokens")


def weighted_draws(draws: DataFrame, u: str, weights: DataFrame, item: str, weight: str, out: str) -> DataFrame:
    """Map each draw's ``u`` in [0, 1) to the item whose cumulative-weight
    interval holds ``u * total``.

    The [0, total) line is cut into as many equal buckets as there are items;
    each item is listed under every bucket its interval touches, so the lookup
    is an equi-join on the bucket plus an interval test (exact, no cross join).
    """
    cum = prefix_sums(weights.select(item, weight), [item], weight, "_lo").withColumn(
        "_hi", F.col("_lo") + F.col(weight))
    stats = weights.agg(F.sum(weight).alias("_tot"), F.count(F.lit(1)).alias("_nb"))
    cum = cum.crossJoin(F.broadcast(stats))
    bucket = lambda x: F.least(F.floor(x / F.col("_tot") * F.col("_nb")), F.col("_nb") - 1).cast("long")
    spans = cum.select(item, "_lo", "_hi", F.explode(F.sequence(bucket(F.col("_lo")), bucket(F.col("_hi")))).alias("_bk"),
                       "_tot")
    d = draws.crossJoin(F.broadcast(stats)).withColumn("_x", F.col(u) * F.col("_tot")).withColumn(
        "_bk", bucket(F.col("_x"))).drop("_tot", "_nb")
    hit = d.join(spans.drop("_tot"), "_bk").where((F.col("_x") >= F.col("_lo")) & (F.col("_x") < F.col("_hi")))
    return hit.withColumnRenamed(item, out).drop("_bk", "_x", "_lo", "_hi")


def negatives_for(train: DataFrame, k: int = NEGATIVES, seed: int = SEED) -> DataFrame:
    """``k`` products (``negative_asin``) for each training review, drawn with replacement in
    proportion to (training reviews of the product) ** 0.75."""
    train = train.select("_rid", "reviewerID", "asin", "unixReviewTime")
    weights = train.groupBy("asin").agg(F.pow(F.count(F.lit(1)), NEGATIVE_POWER).alias("_w"))
    draws = train.select("*", F.explode(F.sequence(F.lit(0), F.lit(k - 1))).alias("draw")).withColumn(
        "_u", unit_hash(seed, "_rid", "draw"))
    return weighted_draws(draws, "_u", weights.withColumnRenamed("asin", "_item"), "_item", "_w", "negative_asin")


def sample_negatives(spark: SparkSession, base: str) -> DataFrame:
    """Five products that stand in as not bought, per training review.

    The split is written first, because weights and draws both start from it.
    """
    train = saved(_split_rows(spark, base).where(F.col("split") == "train"), "training-reviews")
    return negatives_for(train).select("reviewerID", "asin", "unixReviewTime", F.col("draw").cast("int"), "negative_asin")


def examples_for(train: DataFrame, negatives: DataFrame) -> DataFrame:
    """Ranking examples of all training reviews with a query: the reviewed product and its ``negatives``.

    Each has the reviewer's and the candidate's training reviews before it.  Candidates that nobody had
    reviewed drop out, and so do reviews left without their own product or without any negative.
    """
    own = trailing_history(train, "reviewerID", HISTORY_ORDER, "asin", USER_HISTORY, "user_history").drop("_place")
    own = trailing_history(own, "asin", HISTORY_ORDER, "reviewerID", ITEM_HISTORY, "item_history").drop("_place")
    own = own.where("query_id is not null and size(item_history) > 0").checkpoint()
    probes = negatives.join(own.select("_rid"), "_rid", "left_semi").select(
        F.col("negative_asin").alias("asin"), "unixReviewTime", "_rid", (F.col("draw") + 1).alias("draw"))
    others = history_at(probes, train, "asin", "unixReviewTime", HISTORY_ORDER, "reviewerID", ITEM_HISTORY, HISTORY_BUCKET,
                        "item_history").where(F.size("item_history") > 0).select(
        "_rid", "draw", F.col("asin").alias("candidate_asin"), "item_history").checkpoint()
    kept = own.join(others.select("_rid").distinct(), "_rid", "left_semi")
    positive = ["_rid", "reviewerID", "asin", "unixReviewTime", "query_id", "user_history"]
    rows = kept.select(*positive, F.lit(0).alias("draw"), F.col("asin").alias("candidate_asin"), "item_history").unionByName(
        kept.select(*positive).join(others, "_rid"))
    segments = F.concat(F.array(F.lit(0)), F.array_repeat(F.lit(1), F.size("user_history")), F.array_repeat(F.lit(2), F.size("item_history")))
    return rows.select("reviewerID", "asin", "unixReviewTime", "query_id", F.col("draw").cast("int"), "candidate_asin",
                       (F.col("draw") == 0).cast("int").alias("label"), "user_history", "item_history", segments.alias("segments"))


def ranking_examples(spark: SparkSession, base: str) -> DataFrame:
    """Training examples of the product ranker, one row per reviewed product and sampled negative."""
    checkpoint_root(spark)
    train = _split_rows(spark, base).where(F.col("split") == "train").checkpoint()
    return examples_for(train, negatives_for(train))


def user_histories(spark: SparkSession, base: str) -> DataFrame:
    """Each review with the reviewer's previous 20 products and the product's
    previous 30 reviewers, oldest first."""
    e = _encoded(spark, base).select("_rid", "reviewerID", "asin", "unixReviewTime")
    u = trailing_history(e, "reviewerID", HISTORY_ORDER, "asin", USER_HISTORY, "user_history")
    i = trailing_history(u.drop("_place"), "asin", HISTORY_ORDER, "reviewerID", ITEM_HISTORY, "item_history")
    return i.select("reviewerID", "asin", "unixReviewTime", "user_history", "item_history")
