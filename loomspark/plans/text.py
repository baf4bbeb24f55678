"""Review text: cleaned bodies, TF-IDF of summaries, a star-rating classifier
and the vocabulary drift between its training and test reviews.

Every job starts from the distinct rows of ``reviews``, the classifier from those of
``opinions``, reviews whose words go with their rating.  It hashes terms into a fixed-width vector (no vocabulary on the
driver) and fits a multinomial logistic regression with Spark ML.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IDF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.hashing import unit_hash
from ..operators.text import clean_text, clean_tokens, tfidf, word_ngrams
from .reviews import _reviews

SEED = 42
TEST_SHARE = 0.2
CLASSES = [1, 2, 3, 4, 5]
HASH_FEATURES = 1 << 16
REG_PARAM = 0.3
REVIEW_KEY = ["reviewerID", "asin", "unixReviewTime"]


def normalize_review_text(spark: SparkSession, base: str) -> DataFrame:
    """Each distinct review's body cleaned to lower-case letter tokens without
    URLs, e-mail addresses, digits, stop words or one-letter tokens."""
    r = _reviews(spark, base)
    return r.select(*REVIEW_KEY, clean_text(F.col("reviewText")).alias("clean_text"))


def tfidf_vectors(spark: SparkSession, base: str) -> DataFrame:
    """Unit-length smoothed TF-IDF weights of 1- to 3-grams of each review summary."""
    key = REVIEW_KEY + ["summary"]
    docs = _reviews(spark, base).select(*key).distinct()
    t = tfidf(docs, key, word_ngrams(F.col("summary")))
    return t.select(*REVIEW_KEY, "term", "weight")


def labelled_reviews(spark: SparkSession, base: str, table: str = "reviews", seed: int = SEED) -> DataFrame:
    """Cleaned reviews with rating, tokens and the seeded train/test split."""
    r = _reviews(spark, base, table)
    return r.select(*REVIEW_KEY, "overall",
                    F.coalesce(clean_tokens(F.col("reviewText")), F.array().cast("array<string>")).alias("tokens"),
                    F.coalesce(clean_tokens(F.col("summary")), F.array().cast("array<string>")).alias("summary_tokens"),
                    F.when(unit_hash(seed, "reviewerID", "asin") < TEST_SHARE, "test").otherwise("train")
                    .alias("split"))


def rating_classifier(spark: SparkSession, base: str) -> DataFrame:
    """Hashed TF-IDF of the cleaned summary and body (summary terms kept apart
    by a prefix) into a multinomial logistic regression over the star rating;
    one row per test review of ``opinions`` with class probabilities."""
    rows = (labelled_reviews(spark, base, "opinions").withColumn("label", (F.col("overall") - 1).cast("double"))
            .withColumn("terms", F.concat(F.transform("summary_tokens", lambda w: F.concat(F.lit("s_"), w)),
                                          F.col("tokens"))))
    train = rows.where(F.col("split") == "train")
    test = rows.where(F.col("split") == "test")
    pipe = Pipeline(stages=[
        HashingTF(inputCol="terms", outputCol="tf", numFeatures=HASH_FEATURES),
        IDF(inputCol="tf", outputCol="features", minDocFreq=2),
        LogisticRegression(family="multinomial", maxIter=40, regParam=REG_PARAM, elasticNetParam=0.0),
    ])
    model = pipe.fit(train)
    scored = model.transform(test).withColumn("_p", vector_to_array("probability"))
    probs = [F.coalesce(F.try_element_at("_p", F.lit(c)), F.lit(0.0)).alias(f"p{c}") for c in CLASSES]
    out = scored.select(*REVIEW_KEY, *probs)
    best = F.greatest(*[F.col(f"p{c}") for c in CLASSES])
    predicted = F.coalesce(*[F.when(F.col(f"p{c}") == best, F.lit(c)) for c in CLASSES])
    return out.select(*REVIEW_KEY, predicted.cast("int").alias("predicted"), *[f"p{c}" for c in CLASSES])


def vocabulary_drift(spark: SparkSession, base: str) -> DataFrame:
    """Training and test vocabulary sizes, and per rating the occurrences in
    test reviews of terms never seen in training."""
    rows = labelled_reviews(spark, base)
    toks = rows.select("split", "overall", F.explode("tokens").alias("term"))
    train_terms = toks.where(F.col("split") == "train").select("term").distinct()
    test_toks = toks.where(F.col("split") == "test")
    sizes = (toks.groupBy().agg(
        F.count_distinct(F.when(F.col("split") == "train", F.col("term"))).alias("train_terms"),
        F.count_distinct(F.when(F.col("split") == "test", F.col("term"))).alias("test_terms"))
        .select(F.lit("__sizes__").alias("term"), F.lit(None).cast("double").alias("overall"),
                "train_terms", "test_terms", F.lit(None).cast("long").alias("occurrences")))
    unseen = (test_toks.join(train_terms, "term", "left_anti").groupBy("term", "overall")
              .agg(F.count(F.lit(1)).alias("occurrences"))
              .select("term", "overall", F.lit(None).cast("long").alias("train_terms"),
                      F.lit(None).cast("long").alias("test_terms"), "occurrences"))
    return sizes.unionByName(unseen)
