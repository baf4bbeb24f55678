"""Spend forecast, failure model, file samples and stems: quality bars, laws and plain versions."""

import collections
import re

import pytest
from pyspark.sql import functions as F
from loomspark.operators.sampling import sample_rows
from loomspark.operators.stems import conflate, stem
from loomspark.plans import devices, intents, shop


def test_failure_scores_with_one_class(spark, data_dir, tmp_path):
    snapshot = devices.device_failure_snapshot(spark, f"{data_dir}/sf0.01").limit(12)
    none = devices.failure_model(snapshot.withColumn("label", F.lit(0)), str(tmp_path / "a"))
    assert {(r.score, r.predicted) for r in none.collect()} == {(0.0, 0)}
    assert devices.failure_model(snapshot.limit(0), str(tmp_path / "b")).count() == 0


@pytest.mark.parametrize("table", ["sf0.01", "odd"])
def test_samples_hold_rows_of_their_file(spark, data_dir, table):
    key = lambda r: tuple(map(str, r))
    raw = collections.Counter(map(key, shop.raw_events(spark, f"{data_dir}/{table}").collect()))
    got = collections.Counter(map(key, shop.sample_interaction_files(spark, f"{data_dir}/{table}").collect()))
    total, drawn = collections.Counter(), collections.Counter()
    for row, n in raw.items():
        total[row[-1]] += n
        drawn[row[-1]] += got[row]
    assert not got - raw and drawn == {file: min(100, n) for file, n in total.items()}


def test_samples_are_fair_to_repeated_rows_and_keep_to_their_seed(spark):
    rows = [("a", None, "x")] * 60 + [("a", str(i), None) for i in range(60)] + [("b", "only", "y")] * 3  # made-up rows
    df = spark.createDataFrame(rows, "file string, v string, w string")
    one, two = (sorted(sample_rows(df.repartition(n), "file", 30, 5).collect(), key=str) for n in (1, 6))
    assert one == two and len(one) == 33
    repeated = [sample_rows(df, "file", 30, seed).where("file = 'a' and v is null").count() for seed in range(25)]
    assert abs(sum(repeated) / 25 - 15) < 2.5  # 15 expected, with a deviation of 0.5 for the mean of 25


WORDS = {"caresses": "caress", "ponies": "poni", "ties": "ti", "caress": "caress", "cats": "cat", "feed": "feed", "agreed": "agre",
         "plastered": "plaster", "bled": "bled", "motoring": "motor", "sing": "sing", "conflated": "conflat", "troubled": "troubl",
         "sized": "size", "hopping": "hop", "tanned": "tan", "falling": "fall", "hissing": "hiss", "fizzed": "fizz", "failing": "fail",
         "filing": "file", "happy": "happi", "sky": "sky", "relational": "relat", "conditional": "condit", "rational": "ration",
         "valenci": "valenc", "digitizer": "digit", "conformabli": "conform", "radicalli": "radic", "vietnamization": "vietnam",
         "operator": "oper", "feudalism": "feudal", "decisiveness": "decis", "hopefulness": "hope", "formaliti": "formal",
         "sensibiliti": "sensibl", "triplicate": "triplic", "formative": "form", "electrical": "electr", "goodness": "good",
         "revival": "reviv", "allowance": "allow", "airliner": "airlin", "adjustable": "adjust", "replacement": "replac",
         "adoption": "adopt", "communism": "commun", "effective": "effect", "probate": "probat", "rate": "rate", "cease": "ceas",
         "controll": "control", "roll": "roll", "generalizations": "gener", "oscillators": "oscil"}


def test_published_stems():
    assert {w: stem(w) for w in WORDS} == WORDS


def test_texts_keep_all_but_their_stems(spark, data_dir, tmp_path):
    texts = [None, "", "  ", "hopping, hoppings! hopping2hopping", "naïve ponies是ponies", "is as by", "a-ponies\n\tCats"]
    df = spark.createDataFrame(list(enumerate(texts)), "id long, t string")
    plain = lambda t: None if t is None else re.sub(r"[^\W\d_]+", lambda m: stem(m[0]) if re.fullmatch("[a-z]{3,}", m[0]) else m[0], t)
    assert [r.s for r in conflate(df, "id", "t", "s", str(tmp_path / "a")).orderBy("id").collect()] == list(map(plain, texts))
    for table in ("sf0.01", "odd"):
        base = f"{data_dir}/{table}"
        want = {r.utterance_id: plain(r.clean_text) for r in intents.clean_utterances(spark, base).collect()}
        assert {r.utterance_id: r.stem_text for r in intents.conflate_terms(spark, base, str(tmp_path / table)).collect()} == want
        terms = spark.read.parquet(str(tmp_path / table / "terms"))
        assert terms.count() == terms.select("term").distinct().count() > 0


def test_propensity_models_are_trained_on_narrow_rows(spark, tmp_path, monkeypatch):
    from pyspark.ml.classification import LogisticRegression

    class Trained(Exception):
        pass

    def fit(self, rows):
        raise Trained(*rows.columns)

    monkeypatch.setattr(LogisticRegression, "fit", fit)
    spark.createDataFrame([("u", "i", "c", "b", 1.0, "buy", 1_600_000_000, "train-1")], shop.SHOP_EVENTS) \
        .write.parquet(str(tmp_path / "shop_events.parquet"))
    with pytest.raises(Trained) as seen:
        shop.fit_segment_models(spark, str(tmp_path), str(tmp_path / "models"))
    assert set(seen.value.args) == {"model_segment", "features", "label"}
