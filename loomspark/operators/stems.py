"""English stems by Porter's suffix stripping, as published in 1980, looked up once per distinct word."""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ship_package

TERM = "^[a-z]{3,}$"
#: suffix -> replacement, where at least one vowel-consonant sequence comes before
STEP_2 = {"ational": "ate", "tional": "tion", "enci": "ence", "anci": "ance", "izer": "ize", "abli": "able", "alli": "al",
          "entli": "ent", "eli": "e", "ousli": "ous", "ization": "ize", "ation": "ate", "ator": "ate", "alism": "al",
          "iveness": "ive", "fulness": "ful", "ousness": "ous", "aliti": "al", "iviti": "ive", "biliti": "ble"}
STEP_3 = {"icate": "ic", "ative": "", "alize": "al", "iciti": "ic", "ical": "ic", "ful": "", "ness": ""}
#: suffixes dropped after at least two such sequences
STEP_4 = ["al", "ance", "ence", "er", "ic", "able", "ible", "ant", "ement", "ment", "ent", "ion", "ou", "ism", "ate", "iti",
          "ous", "ive", "ize"]


def _shape(word: str) -> str:
    """``v`` for every vowel and ``c`` for every consonant; y is a vowel after a consonant."""
    out = ""
    for letter in word:
        out += "v" if letter in "aeiou" or letter == "y" and out.endswith("c") else "c"
    return out


def _measure(word: str) -> int:
    return len(re.findall("v+c", _shape(word)))


def _short_end(word: str) -> bool:
    """Ends in consonant, vowel, consonant, the last one not w, x or y."""
    return _shape(word).endswith("cvc") and word[-1] not in "wxy"


def _doubled(word: str) -> bool:
    return len(word) > 1 and word[-1] == word[-2] and _shape(word)[-1] == "c"


def _longest(word: str, suffixes) -> str | None:
    return max((s for s in suffixes if word.endswith(s)), key=len, default=None)


def stem(word: str) -> str:
    """The stem of a word of three or more letters a to z."""
    if end := _longest(word, ["sses", "ies", "ss", "s"]):
        word = word[:-len(end)] + {"sses": "ss", "ies": "i", "ss": "ss", "s": ""}[end]
    end = _longest(word, ["eed", "ed", "ing"])
    if end == "eed":
        word = word[:-1] if _measure(word[:-3]) else word
    elif end and "v" in _shape(word[:-len(end)]):
        word = word[:-len(end)]
        if word.endswith(("at", "bl", "iz")) or _measure(word) == 1 and _short_end(word):
            word += "e"
        elif _doubled(word) and word[-1] not in "lsz":
            word = word[:-1]
    if word.endswith("y") and "v" in _shape(word[:-1]):
        word = word[:-1] + "i"
    for rules in (STEP_2, STEP_3):
        end = _longest(word, rules)
        if end and _measure(word[:-len(end)]):
            word = word[:-len(end)] + rules[end]
    end = _longest(word, STEP_4)
    if end and _measure(word[:-len(end)]) > 1 and (end != "ion" or word[-4] in "st"):
        word = word[:-len(end)]
    if word.endswith("e") and (_measure(word[:-1]) > 1 or _measure(word[:-1]) == 1 and not _short_end(word[:-1])):
        word = word[:-1]
    return word[:-1] if word.endswith("ll") and _measure(word) > 1 else word


def conflate(df: DataFrame, key: str, text: str, out: str, terms_path: str) -> DataFrame:
    """``key`` and ``out``: the text with every word of three or more letters a to z replaced by its stem.

    A word is a longest run of letters.  Each distinct one is stemmed once and written to
    ``terms_path`` with its stem and its number of occurrences.  A null text stays null.
    """
    ship_package(df.sparkSession)

    @F.pandas_udf("string")
    def stems(words: pd.Series) -> pd.Series:
        return words.map(stem)

    runs = df.select(key, F.col(text).isNotNull().alias("_given"), F.posexplode_outer(
        F.regexp_extract_all(text, F.lit(r"\p{L}+|\P{L}+"), F.lit(0))).alias("_at", "term"))
    found = runs.where(F.col("term").rlike(TERM)).groupBy("term").agg(F.count(F.lit(1)).alias("n"))
    found.withColumn("stem", stems("term")).write.parquet(terms_path)
    terms = df.sparkSession.read.schema("term string, n long, stem string").parquet(terms_path)
    parts = F.array_sort(F.collect_list(F.struct("_at", F.coalesce("stem", "term").alias("part"))))
    joined = F.array_join(F.transform(parts, lambda p: F.coalesce(p["part"], F.lit(""))), "")
    return runs.join(terms.select("term", "stem"), "term", "left").groupBy(key).agg(
        F.when(F.bool_and("_given"), joined).alias(out))
