"""Fingerprints, shards, surrogates, mixing and quality rules against plain Python."""

import collections
import hashlib
import math
import re

from pyspark.sql import functions as F

from loomspark.llm import fingerprints, mixing, quality, sharding, surrogates
from loomspark.llm.common import saved


def test_edited_texts_and_fingerprints(docs, texts, empty):
    rows = fingerprints.compare_with_edits(docs).collect()
    assert len(rows) == len(texts) + 1
    seen = collections.defaultdict(set)
    for r in rows:
        text = texts[r.doc_id] or ""
        half = len(text) // 2
        edited = text[: len(text) - half] + (texts[(r.doc_id - 1) % len(texts)] or "")[:half]
        assert r.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert r.n_chars == len(text) and 0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1
        seen[text].add(r.fingerprint)
    assert all(len(v) == 1 for v in seen.values())
    prose = [r for r in rows if r.doc_id in range(5, 60)]
    assert sum(r.near_edited for r in prose) > 5 * sum(r.near_next for r in prose)
    assert fingerprints.compare_with_edits(empty).count() == 0


def test_moved_words_change_the_fingerprint(spark):
    words = [f"w{i}" for i in range(300)]
    rows = [(1, " ".join(words), " ".join(words[150:] + words[:150]), " ".join(words[:-3]))]
    df = spark.createDataFrame(rows, "id int, a string, b string, c string")
    for c in "abc":
        df = fingerprints.add_signature(df, c, f"s{c}")
    r = df.select(fingerprints.likeness("sa", "sb").alias("moved"), fingerprints.likeness("sa", "sc").alias("cut")).first()
    assert r.moved < 0.75 < r.cut


def test_shards_are_even_and_stable(docs, empty):
    small = docs.select("doc_id", "source").distinct()
    placed = {n: {r.doc_id: (r.shard, r.slot) for r in sharding.place(small, F.col("doc_id"), n).collect()} for n in (7, 8)}
    slots = collections.defaultdict(list)
    for shard, slot in placed[7].values():
        slots[shard].append(slot)
    sizes = [len(v) for v in slots.values()]
    assert len(slots) == 7 and max(sizes) - min(sizes) <= 1
    assert all(sorted(v) == list(range(len(v))) for v in slots.values())
    assert sum(placed[7][i][0] == placed[8][i][0] for i in placed[7]) > len(placed[7]) / 2
    assert sharding.place(empty.select("doc_id"), F.col("doc_id"), 7).count() == 0


def test_rows_may_have_columns_of_any_name(spark):
    rows = spark.createDataFrame([(i, 1, 2, 3, 4) for i in range(50)], "c long, a int, b int, s int, slots int")
    placed = sharding.place(rows, F.col("c"), 5).collect()
    assert sorted(r.c for r in placed) == list(range(50)) and {(r.a, r.b, r.s) for r in placed} == {(1, 2, 3)}


def test_overflow_walks_clockwise():
    counts = {cell: 1 + cell % 5 for cell in range(0, sharding.CELLS, 97)}
    counts[0] += 3000
    routes = sharding.routes(counts, 5)
    filled = collections.Counter()
    for cell, a, b, shard, slot in routes:
        assert slot == filled[shard]
        filled[shard] += b - a
    assert max(filled.values()) - min(filled.values()) <= 1
    for cell, n in counts.items():
        parts = sorted((a, b) for c, a, b, _, _ in routes if c == cell)
        assert parts[0][0] == 0 and parts[-1][1] == n and all(x[1] == y[0] for x, y in zip(parts, parts[1:]))


def test_surrogates_keep_type_and_identity(spark, docs, empty):
    made_up = [  # invented for this test
        (1, "Mail ann.lee@site.example.org or ANN.LEE@site.example.org, call +1 (212) 555-0147 or 212-555-0147"),
        (2, "Mrs. Anna Smith met Mr. Smith at 10.20.30.40; card 4111 1111 1111 1111, key deadbeefdeadbeefdeadbeefdeadbeef"),
        (3, "again ann.lee@site.example.org"), (4, None), (5, "version 1.2.3 of 12345")]
    out = {r.doc_id: r for r in surrogates.anonymize(spark.createDataFrame(made_up, "doc_id int, text string"), "k", count="n").collect()}
    mails = re.findall(r"[\w.]+@[\w.]+", out[1].text)
    assert mails[0] == mails[1] == re.findall(r"[\w.]+@[\w.]+", out[3].text)[0] != "ann.lee@site.example.org"
    assert re.search(r"call \+1 \(\d{3}\) \d{3}-\d{4} or \d{3}-\d{3}-\d{4}$", out[1].text) and "555-0147" not in out[1].text
    first, last, again = re.match(r"Mrs\. (\w+) (\w+) met Mr\. (\w+) at \d+\.\d+\.\d+\.\d+;", out[2].text).groups()
    assert first in surrogates.FIRST_NAMES["latin", "f"] and last == again != "Smith"
    digits = [int(d) for d in re.sub(r"\D", "", re.search(r"card ([\d ]+),", out[2].text)[1])]
    check = sum(digits[-1::-2]) + sum(sum(divmod(2 * d, 10)) for d in digits[-2::-2])
    assert len(digits) == 16 and check % 10 == 0
    assert out[4].text is None and out[5].text == made_up[4][1] and out[5].n == 0
    assert surrogates.anonymize(docs, "k").columns == docs.columns
    assert surrogates.anonymize(empty, "k").count() == 0


def test_long_secrets_are_replaced_whole(spark):
    token, digits = "aZ9-" * 200 + "end", "0123456789abcdef" * 20  # made up for this test
    df = spark.createDataFrame([(f"token={token} and {digits} here",)], "text string")
    got = re.fullmatch(r"token=(\S+) and ([0-9a-f]+) here", surrogates.anonymize(df, "k").first().text)
    assert [len(x) for x in got.groups()] == [len(token), len(digits)]
    assert token[-20:] not in got[1] and digits[-16:] not in got[2] and len({got[2][i:i + 64] for i in range(0, 320, 64)}) == 5


def test_whole_names_are_replaced(spark):
    names = ["Frau Anna Maria Schmidt", "Dr John F. Kennedy", "Mr J.R.R. Tolkien", "Herr Ludwig van der Rohe", "Frau von Stein",
             "Herr Prof. Dr. Hans Peter Meier", "Mme Jeanne d'Arc", "Mr Kennedy"]  # made up for this test
    df = spark.createDataFrame([(i, f"then {x} came. Next") for i, x in enumerate(names)], "i int, text string")
    out = [r.text for r in surrogates.anonymize(df, "k", count="n").orderBy("i").collect()]
    for name, text in zip(names, out):
        words = set(re.findall(r"\w{2,}", name)) - {*surrogates.MALE, *surrogates.FEMALE, *surrogates.NEUTRAL}
        assert not words & set(re.findall(r"\w+", text)) and re.fullmatch(r"then (\w+\.? ){1,3}(\w+ )?\w+ came\. Next", text)
    assert out[1].split()[-3] == out[7].split()[-3]


def test_people_keep_one_name(spark):
    first = [chr(65 + i) + "ob" for i in range(25)]  # made up for this test, like all names and numbers in it
    rows = [(i, f"Mr {x} Smith came. Smith said no, {x} too; SMITH's car, Smithers stayed.") for i, x in enumerate(first)]
    rows += [(25, "Numbers 123-45-6789 and 212 555 0147, not 2024-01-15"), (26, "Dr Smith"), (27, "Smith alone is not known")]
    out = [r.text for r in surrogates.anonymize(spark.createDataFrame(rows, "i int, text string"), "k").orderBy("i").collect()]
    people = [re.fullmatch(r"Mr (\w+) (\w+) came\. (\w+) said no, (\w+) too; (\w+)'s car, Smithers stayed\.", x).groups() for x in out[:25]]
    surname = out[26].split()[1]
    assert surname != "Smith" and {x for p in people for x in (p[1], p[2], p[4].title())} == {surname}
    assert len({p[0] for p in people}) == 25 and all(p[0] == p[3] for p in people) and not {p[0] for p in people} & set(first)
    assert re.fullmatch(r"Numbers \d{3}-\d\d-\d{4} and \d{3} \d{3} \d{4}, not 2024-01-15", out[25])
    assert "123-45-6789" not in out[25] and "555 0147" not in out[25] and out[27] == rows[27][1]


def test_numbers_of_one_length_stay_distinct(spark):
    df = spark.range(1000).select(F.lpad(F.col("id").cast("string"), 3, "0").alias("d"))
    assert df.select(surrogates._digits(F.col("d"), F.lit("k")).alias("x")).distinct().count() == 1000


def test_poisson_copies(spark, docs, empty):
    steps = spark.range(1).select(mixing.poisson_steps(F.lit(2.0))).first()[0]
    assert abs(steps[2] - 5 * math.exp(-2)) < 1e-12 and abs(steps[-1] - 1) < 1e-12
    many = spark.range(20_000).select(F.col("id").alias("doc_id"), F.lit("abcd").alias("text"),
                                      F.when(F.col("id") % 4 == 0, "a").otherwise("b").alias("source"))
    mixed = mixing.mix(many, mixing.repetition_rates(many, {"a": 3.0, "b": 1.0}))
    n = {r["source"]: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert abs(n["a"] / 15_000 - 1) < 0.05 and abs(n["b"] / 5_000 - 1) < 0.08
    far = mixing.mix(many.limit(50), mixing.repetition_rates(many.limit(50), total_bytes=50 * 4 * 1200))
    assert abs(far.count() / 60_000 - 1) < 0.05
    assert set(mixing.mix(docs, mixing.repetition_rates(docs)).columns) == set(docs.columns)
    assert mixing.mix(empty, mixing.repetition_rates(empty)).count() == 0


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    times = collections.Counter(windows)
    covered = {j for i, w in enumerate(windows) if times[w] > 1 for j in range(i, i + 8)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def test_quality_counts_and_verdicts(docs, texts, empty):
    rows = quality.quality_report(docs).collect()
    assert len(rows) == len(texts) + 1
    for r in rows:
        want = plain_counts(texts[r.doc_id] or "")
        assert tuple(r[c] for c in quality.BASE) == want
        assert r.base_failed == (want[0] < 20 or 100 * want[4] > 30 * want[0]) and not (r.base_failed and r.kept)
    kept = {r.doc_id for r in rows if r.kept}
    assert set(range(60)) <= kept and not any((texts[i] or "").startswith("$$$") for i in kept)
    good = quality.keep_good(docs)
    assert good.columns == docs.columns and {r.doc_id for r in good.collect()} == kept
    assert quality.keep_good(empty).count() == 0


def test_sketches_merge(docs):
    measured = saved(quality.measure(docs), "measured").withColumn("g", F.lit(1))
    whole = quality.sketch(measured, ["g"]).collect()
    halves = [quality.sketch(measured.where(F.col("doc.doc_id") % 2 == i), ["g"]) for i in (0, 1)]
    merged = halves[0].unionByName(halves[1]).groupBy("g", "measure", "bucket").agg(F.sum("n").alias("n")).collect()
    assert sorted(map(tuple, whole)) == sorted(map(tuple, merged))
