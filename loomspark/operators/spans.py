"""Annotated text: entity spans checked, located, turned into token tags,
merged and scored.

Spans are half-open ``[start, end)`` character offsets (code points).  A
document and its entity array arrive in one row, so every per-document step
is an expression over that row's arrays (no shuffle); only steps that compare
across documents or sort predictions group or join.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .text import CONTRACTIONS

EDGE_PUNCT = ".,;:!?"  # stripped from both ends of a token
WORD_CHAR = r"[\p{L}\p{Nd}]"  # a letter or a decimal digit, for whole-word tests


def flat_spans(entities: Column) -> Column:
    """``array<struct<string, span array<int>, type>>`` as
    ``array<struct<string, start, end, type>>``."""
    return F.transform(entities, lambda e: F.struct(
        e["string"].alias("string"), F.get(e["span"], 0).alias("start"), F.get(e["span"], 1).alias("end"),
        e["type"].alias("type")))


def out_of_range(text: Column, e) -> Column:
    bad = (e["start"] < 0) | (e["end"] > F.length(text)) | (e["start"] >= e["end"])
    return F.coalesce(bad, F.lit(True))


def span_checks(docs: DataFrame, key: str, text: str, spans: str, types: list[str]) -> DataFrame:
    """Per document: entity count, out-of-range spans, in-range spans whose text
    differs from the mention, intersecting pairs, and whether every type occurs.

    Pairs are counted inside the row (each entity against the later ones), so
    no pair is ever materialised as a row.
    """
    t, s = F.col(text), F.col(spans)
    n = F.size(s)
    mismatch = F.filter(s, lambda e: ~out_of_range(t, e)
                        & (t.substr(e["start"] + 1, e["end"] - e["start"]) != e["string"]))
    later = lambda i: F.slice(s, i + 2, n)
    meets = lambda a, b: F.coalesce((a["start"] < b["end"]) & (b["start"] < a["end"]), F.lit(False))
    pairs = F.aggregate(F.sequence(F.lit(0), n - 1), F.lit(0),
                        lambda acc, i: acc + F.size(F.filter(later(i), lambda b: meets(s[i], b))))
    present = F.transform(s, lambda e: e["type"])
    return docs.select(
        key,
        n.cast("int").alias("n_entities"),
        F.size(F.filter(s, lambda e: out_of_range(t, e))).cast("int").alias("n_out_of_range"),
        F.size(mismatch).cast("int").alias("n_mismatch"),
        F.when(n > 1, pairs).otherwise(F.lit(0)).cast("int").alias("n_overlap"),
        (F.size(F.array_intersect(F.array(*[F.lit(x) for x in types]), present)) == len(types))
        .alias("all_types"))


def _quoted(s: Column) -> Column:
    """A Java regex matching ``s`` literally."""
    return F.concat(F.lit("\\Q"), F.replace(s, F.lit("\\E"), F.lit("\\E\\\\E\\Q")), F.lit("\\E"))


def occurrence_starts(text: Column, mention: Column) -> Column:
    """0-based starts of every whole-word occurrence of ``mention`` in ``text``,
    overlapping ones included.

    The text, after a leading space, is split at the zero-width positions where
    the mention begins; the piece lengths then give the starts, so the work is
    one regex pass plus a sum over the (few) occurrences.
    """
    at = F.concat(F.lit(f"(?=(?<!{WORD_CHAR})"), _quoted(mention), F.lit(f"(?!{WORD_CHAR}))"))
    pieces = F.split(F.concat(F.lit(" "), text), at, -1)
    lengths = F.transform(pieces, lambda p: F.length(p))
    acc = F.aggregate(F.slice(lengths, 1, F.size(lengths) - 1),
                      F.struct(F.lit(0).alias("off"), F.array().cast("array<int>").alias("starts")),
                      lambda a, ln: F.struct((a["off"] + ln).alias("off"),
                                             F.concat(a["starts"], F.array(a["off"] + ln - 1)).alias("starts")))
    return acc["starts"]


def locate_mentions(docs: DataFrame, key: str, text: str, spans: str) -> DataFrame:
    """Every whole-word, case-exact occurrence of each distinct (string, type)."""
    m = docs.select(key, text, F.explode(F.array_distinct(F.transform(
        F.col(spans), lambda e: F.struct(e["string"].alias("string"), e["type"].alias("type"))))).alias("_m"))
    m = m.where(F.length(F.col("_m.string")) > 0)
    hits = m.select(key, F.col("_m.type").alias("type"), F.col("_m.string").alias("string"),
                    F.explode(occurrence_starts(F.col(text), F.col("_m.string"))).alias("start"))
    return hits.select(key, "type", "string", F.col("start").cast("int"),
                       (F.col("start") + F.length("string")).cast("int").alias("end"))


def whitespace_tokens(text: Column) -> Column:
    """``array<struct<start, token>>`` of maximal non-space runs, in order.

    The first character of every run is replaced by a line break, which no longer occurs
    otherwise; one pass over the characters then finds their positions.
    """
    marked = F.regexp_replace(F.regexp_replace(text, r"\s", " "), r"(?<![^ ])[^ ]", "\n")
    starts = F.filter(F.transform(F.split(marked, ""), lambda c, i: F.when(c == "\n", i)), lambda i: i.isNotNull())
    toks = F.regexp_extract_all(text, F.lit(r"(\S+)"), 1)
    return F.arrays_zip(starts.alias("start"), toks.alias("token"))


def stripped_tokens(text: Column) -> Column:
    """Tokens with edge punctuation removed and empties dropped, as
    ``array<struct<start, token>>`` where ``start`` is the first kept character."""
    lead = "^[" + "".join("\\" + c for c in EDGE_PUNCT) + "]+"
    trail = "[" + "".join("\\" + c for c in EDGE_PUNCT) + "]+$"

    def strip(t):
        left = F.regexp_replace(t["token"], lead, "")
        core = F.regexp_replace(left, trail, "")
        return F.struct((t["start"] + F.length(t["token"]) - F.length(left)).alias("start"), core.alias("token"))

    return F.filter(F.transform(whitespace_tokens(text), strip), lambda t: t["token"] != "")


def token_tags(docs: DataFrame, key: str, text: str, spans: str) -> DataFrame:
    """One row per kept token: 0-based position, token, start, end and the type
    of the first entity (array order) holding its first character, else 'O'."""
    s = F.col(spans)
    tagged = F.transform(stripped_tokens(F.col(text)), lambda t: F.struct(
        t["start"].alias("start"), t["token"].alias("token"),
        F.coalesce(F.get(F.filter(s, lambda e: (e["start"] <= t["start"]) & (t["start"] < e["end"])), 0)["type"],
                   F.lit("O")).alias("tag")))
    out = docs.select(key, F.posexplode(tagged).alias("position", "_t"))
    return out.select(key, F.col("position").cast("int"), F.col("_t.token").alias("token"),
                      F.col("_t.tag").alias("tag"), F.col("_t.start").cast("int").alias("start"),
                      (F.col("_t.start") + F.length("_t.token")).cast("int").alias("end"))


def merge_adjacent(pred: DataFrame, key: str, gap: int = 1) -> DataFrame:
    """Gaps and islands per document in start order: a span joins the previous
    one when the types agree and exactly ``gap`` characters separate them.  The
    merged score is the minimum of the parts."""
    w = Window.partitionBy(key).orderBy("start", "end")
    fresh = (F.lag("type").over(w).isNull() | (F.lag("type").over(w) != F.col("type"))
             | (F.lag("end").over(w) != F.col("start") - gap))
    g = pred.withColumn("_new", fresh.cast("int")).withColumn("_grp", F.sum("_new").over(w))
    return g.groupBy(key, "_grp").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), F.first("type").alias("type"),
        F.min("score").alias("score"), F.count(F.lit(1)).cast("int").alias("n_parts")).drop("_grp")


def exact_span_scores(gold: DataFrame, pred: DataFrame, keys: list[str], type_col: str = "type") -> DataFrame:
    """tp, predicted and gold counts, precision, recall and F1 per type and for
    'all', matching on every column of ``keys`` (which includes the type)."""
    g = gold.select(*keys).distinct().withColumn("_g", F.lit(1))
    p = pred.select(*keys).distinct().withColumn("_p", F.lit(1))
    both = g.join(p, keys, "full")
    agg = both.rollup(type_col).agg(
        F.count_if((F.col("_g") == 1) & (F.col("_p") == 1)).alias("tp"),
        F.count(F.col("_p")).alias("n_pred"), F.count(F.col("_g")).alias("n_gold"),
        F.grouping(type_col).alias("_total"))
    prec = F.when(F.col("n_pred") > 0, F.col("tp") / F.col("n_pred"))
    rec = F.when(F.col("n_gold") > 0, F.col("tp") / F.col("n_gold"))
    f1 = F.when(F.col("_pr") + F.col("_rc") > 0, 2 * F.col("_pr") * F.col("_rc") / (F.col("_pr") + F.col("_rc")))
    return (agg.select(F.when(F.col("_total") == 1, F.lit("all")).otherwise(F.col(type_col)).alias("type"),
                       F.col("tp").cast("long"), F.col("n_pred").cast("long"), F.col("n_gold").cast("long"),
                       prec.alias("_pr"), rec.alias("_rc"))
               .select("type", "tp", "n_pred", "n_gold", F.col("_pr").alias("precision"),
                       F.col("_rc").alias("recall"), f1.alias("f1")))


CLEAN_WORD = re.compile(r"[^ \t\r\n\u0080-\U0010FFFF]+")  # between white space and non-ASCII characters


def clean_text_and_spans(text: str, spans: list[tuple[int, int]]) -> tuple[str, list[tuple[int, int]]]:
    """``text`` as ASCII words with single spaces and without contractions, and where each span lies in it.

    A span out of range, or with no word left, becomes (-1, -1); a contraction it touches counts whole.
    """
    begins, ends, places, words, at = [], [], [], [], 0
    for m in CLEAN_WORD.finditer(text):
        word = CONTRACTIONS.get(m[0].lower(), m[0])
        begins.append(m.start())
        ends.append(m.end())
        places.append(at)
        words.append(word)
        at += len(word) + 1
    moved = []
    for start, end in spans:
        i, j = bisect_right(ends, start), bisect_left(begins, end) - 1
        if not 0 <= start < end <= len(text) or i > j:
            moved.append((-1, -1))
            continue
        whole = [len(words[k]) != ends[k] - begins[k] for k in (i, j)]
        moved.append((places[i] + (0 if whole[0] else max(start - begins[i], 0)),
                      places[j] + (len(words[j]) if whole[1] else min(end, ends[j]) - begins[j])))
    return " ".join(words), moved


CLEANED = (T.StructType().add("text", T.StringType()).add("start", T.ArrayType(T.IntegerType()))
           .add("end", T.ArrayType(T.IntegerType())).add("string", T.ArrayType(T.StringType())))


@F.pandas_udf(CLEANED)
def _cleaned(text: pd.Series, start: pd.Series, end: pd.Series) -> pd.DataFrame:
    rows = []
    for t, a, b in zip(text, start, end):
        clean, moved = clean_text_and_spans(t, list(zip(a, b)))
        rows.append((clean, [x for x, _ in moved], [y for _, y in moved], [clean[max(x, 0):max(y, 0)] for x, y in moved]))
    return pd.DataFrame(rows, columns=["text", "start", "end", "string"])


def clean_documents(docs: DataFrame, key: str, text: str, spans: str) -> DataFrame:
    """``key``, clean ``text``, ``entities`` moved along with it, and ``dropped``: the entities left without a place.

    Null texts count as empty, null span arrays as no spans.
    """
    old = F.coalesce(F.col(spans), F.array().cast(docs.schema[spans].dataType))
    bound = lambda name: F.transform(old, lambda e: F.coalesce(e[name], F.lit(-1)))
    rows = docs.select(key, old.alias("_old"), _cleaned(F.coalesce(F.col(text), F.lit("")), bound("start"), bound("end")).alias("_new"))
    both = F.transform("_old", lambda e, i: F.struct(
        F.get("_new.start", i).alias("start"), F.get("_new.end", i).alias("end"), e["type"].alias("type"),
        F.get("_new.string", i).alias("string"), e.alias("old")))
    rows = rows.select(key, F.col("_new.text").alias("text"), both.alias("_both"))
    kept = F.array_sort(F.filter("_both", lambda e: e["start"] >= 0))
    return rows.select(
        key, "text", F.transform(kept, lambda e: F.struct(*[e[c].alias(c) for c in ("string", "start", "end", "type")])).alias("entities"),
        F.transform(F.filter("_both", lambda e: e["start"] < 0), lambda e: e["old"]).alias("dropped"))
