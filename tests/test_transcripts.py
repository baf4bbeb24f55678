"""Cleaned transcripts against a version that follows every single character."""

import os

from pyspark.sql import functions as F

from loomspark.operators.spans import clean_documents
from loomspark.plans.transcripts import clean_transcripts

FULL = {"can't": "cannot", "won't": "will not", "don't": "do not", "i'm": "i am", "it's": "it is"}


def by_character(text, entities):
    """Each cleaned character with the positions of the characters it stems from."""
    words, word = [], []
    for i, c in enumerate(text + " "):
        if c in " \t\r\n" or ord(c) > 127:
            if word:
                words.append(word)
            word = []
        else:
            word.append((c, {i}))
    out = []
    for word in words:
        plain = "".join(c for c, _ in word)
        if plain.lower() in FULL:
            word = [(c, set().union(*[s for _, s in word])) for c in FULL[plain.lower()]]
        out += [(" ", set())] * bool(out) + word
    clean, kept = "".join(c for c, _ in out), []
    for start, end, kind in entities:
        if start is None or end is None or not 0 <= start < end <= len(text):
            continue
        hit = [i for i, (_, stems) in enumerate(out) if stems & set(range(start, end))]
        if hit:
            kept.append((hit[0], hit[-1] + 1, kind))
    return clean, [(clean[a:b], a, b, k) for a, b, k in sorted(kept)]


def test_spans_follow_their_text(spark):
    # made-up texts with contractions, emoji, odd spaces and broken spans
    texts = ["  I'm  AnaéLee,\n can't pay \U0001F600 12 $", "it's", "", "éé", "don't. DON'T won't", "a b\tc"]
    spans = [(a, b, k) for a in range(-1, 14) for b in range(0, 16, 2) for k in ("org", "date")] + [(None, 3, "org"), (0, 1, "date")]
    rows = [(i, t, [("x", a, b, k) for a, b, k in spans]) for i, t in enumerate(texts)] + [(9, None, None)]
    df = spark.createDataFrame(rows, "id int, text string, spans array<struct<string:string,start:int,end:int,type:string>>")
    got = {r["id"]: r for r in clean_documents(df, "id", "text", "spans").collect()}
    for i, t in enumerate(texts):
        text, kept = by_character(t, spans)
        assert got[i]["text"] == text
        assert [tuple(e) for e in got[i]["entities"]] == kept
        assert len(got[i]["dropped"]) == len(spans) - len(kept)
    assert got[9]["text"] == "" and got[9]["entities"] == []


def test_cleaning_twice_changes_nothing(spark, data_dir):
    once = clean_transcripts(spark, os.path.join(data_dir, "sf0.001")).cache()
    again = clean_documents(once, "_id", "text", "entities").select("_id", "text", "entities")
    assert once.count() > 0 and once.exceptAll(again).isEmpty()
    assert once.where(F.col("text").rlike(r"[^\x00-\x7F]|  ")).isEmpty()
