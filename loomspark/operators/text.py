"""Text cleaning, n-gram terms and TF-IDF weights as column expressions and
long (document, term, weight) tables.

Cleaning is a chain of JVM regular expressions; terms are exploded per
document, counted with one shuffle on (document, term), joined to document
frequencies by term, and normalised per document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Stop words dropped by the review cleaner.
STOP_WORDS = ["a", "an", "the", "and", "or", "of", "to", "in", "is", "it"]
URL_PATTERN = r"https?://\S+|www\.\S+"
EMAIL_PATTERN = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)*\.[A-Za-z]+"
WORD_PATTERN = r"(?U)\b\w\w+\b"


def clean_tokens(text: Column, stop_words: list[str] = STOP_WORDS, min_len: int = 2) -> Column:
    """Tokens after: non-ASCII runs to a space, URLs and e-mail addresses
    removed, lower case, digits removed, other non-letters to a space, then
    short and stop tokens dropped.  Null text gives null."""
    t = F.regexp_replace(text, r"[^\x00-\x7F]+", " ")
    t = F.regexp_replace(t, URL_PATTERN, "")
    t = F.regexp_replace(t, EMAIL_PATTERN, "")
    t = F.lower(t)
    t = F.regexp_replace(t, r"[0-9]", "")
    t = F.regexp_replace(t, r"[^a-z\s]", " ")
    toks = F.split(F.trim(t), r"\s+")
    stop = F.array(*[F.lit(w) for w in stop_words])
    return F.filter(toks, lambda w: (F.length(w) >= min_len) & ~F.array_contains(stop, w))


def clean_text(text: Column, **kw) -> Column:
    return F.array_join(clean_tokens(text, **kw), " ")


def word_ngrams(text: Column, n_min: int = 1, n_max: int = 3) -> Column:
    """Lower-cased runs of two or more word characters, as 1- to 3-grams
    joined by one space, in document order."""
    toks = F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(WORD_PATTERN), 0)
    grams = []
    for n in range(n_min, n_max + 1):
        grams.append(F.when(F.size(toks) >= n, F.transform(
            F.sequence(F.lit(0), F.size(toks) - n), lambda i: F.array_join(F.slice(toks, i + 1, n), " ")))
            .otherwise(F.array().cast("array<string>")))
    return F.concat(*grams)


def tfidf(docs: DataFrame, key: list[str], terms: Column, min_df: int = 2) -> DataFrame:
    """Long TF-IDF table (key..., term, weight) with smoothed idf
    ln((1 + n) / (1 + df)) + 1, terms below ``min_df`` dropped, each document
    scaled to unit L2 norm.  ``docs`` holds one row per document."""
    n_docs = docs.select(*key).distinct().count()
    tf = (docs.select(*key, F.explode(terms).alias("term"))
          .groupBy(*key, "term").agg(F.count(F.lit(1)).alias("tf")))
    df = tf.groupBy("term").agg(F.count(F.lit(1)).alias("df")).where(F.col("df") >= min_df)
    w = tf.join(df, "term").select(
        *key, "term", (F.col("tf") * (F.log((1.0 + n_docs) / (1.0 + F.col("df"))) + 1.0)).alias("w"))
    norms = w.groupBy(*key).agg(F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("norm"))
    return (w.join(norms, key).select(*key, "term", (F.col("w") / F.col("norm")).alias("weight"))
            .where(F.col("weight") > 0))


CONTRACTIONS = {"can't": "cannot", "won't": "will not", "don't": "do not", "i'm": "i am", "it's": "it is"}


def expand_contractions(word: Column) -> Column:
    """``word`` written out if it is, in any case, one of ``CONTRACTIONS``."""
    full = F.create_map(*[F.lit(x) for pair in CONTRACTIONS.items() for x in pair])
    return F.coalesce(F.element_at(full, F.lower(word)), word)
