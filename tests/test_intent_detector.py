"""The intent detector on given and on odd messages."""

import os

import pytest
from pyspark.sql import functions as F

from loomspark.plans.intents import OUT_OF_SCOPE, intent_detector


def test_quality(spark, data_dir):
    base = os.path.join(data_dir, "sf0.1")
    rows = spark.read.parquet(os.path.join(base, "utterances.parquet"))
    judged = intent_detector(spark, base).join(rows.where("sample = 'test'"), "utterance_id")
    right = (F.col("predicted") == F.col("intent")).cast("double")
    got = judged.agg(F.count("*").alias("n"), F.avg(right).alias("all"),
                     F.avg(F.when(F.col("intent") == OUT_OF_SCOPE, right)).alias("outside")).first()
    assert got.n == rows.where("sample = 'test'").count()
    assert got["all"] >= 0.6 and got.outside >= 0.5


@pytest.mark.parametrize("intents", [[], ["A"], ["A", "B"], ["A", "B", "C"]])
def test_odd_messages(spark, tmp_path, intents):
    # made-up messages
    train = [(i, f"{name} word{i % 3}", name, "train") for i, name in enumerate(intents * 12)]
    texts = ["a WORD1", "A word1", "", None, "  ", "b word2"]
    test = [(100 + i, t, OUT_OF_SCOPE, "test") for i, t in enumerate(texts)]
    spark.createDataFrame(train + test, "utterance_id long, text string, intent string, sample string").write.parquet(
        str(tmp_path / "utterances.parquet"))
    got = {r.utterance_id: (r.predicted, r.confidence) for r in intent_detector(spark, str(tmp_path)).collect()}
    assert len(got) == len(texts) and got[100] == got[101]
    assert all(got[i][0] == OUT_OF_SCOPE for i in (102, 103, 104))
    assert all(0 <= c <= 1 for _, c in got.values())
    if len(intents) < 2:
        assert {p for p, _ in got.values()} == {OUT_OF_SCOPE}
