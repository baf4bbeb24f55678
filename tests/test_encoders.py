"""Encoders against worked cases and plain Python."""

import math
import random

import pytest
from pyspark.sql import functions as F

from loomspark.operators import encoders
from loomspark.operators.features import to_long


def test_weight_of_evidence_worked_case(spark):
    rows = [("A", 0, True)] * 3 + [("A", 1, True), ("B", 0, True), ("B", 1, True), ("C", 1, True), ("C", 1, True), (None, 0, True),
                                   ("A", 1, False), ("D", 0, False)]
    df = spark.createDataFrame(rows, "v string, y int, dev boolean")
    got = {r.value: (r.n_dev, r.n_pos, r.woe) for r in encoders.woe_table(df, ["v"], "y", F.col("dev")).collect()}
    assert got == {"A": (4, 1, pytest.approx(math.log(3))), "B": (2, 1, pytest.approx(0)), "C": (2, 2, None)}


def test_outlier_squeeze_worked_case(spark):
    rows = [("f", float(x), True) for x in (1, 2, 3, 4, 100)] + [("f", 5.0, False), ("f", -10.0, False), ("f", None, False)]
    long = spark.createDataFrame(rows, "feature string, value double, dev boolean")
    out = encoders.apply_compress(long, encoders.fit_compress(long, F.col("dev")))
    assert sorted(round(r.value, 9) for r in out.collect() if r.value is not None) == [0.98, 1, 2, 3, 4, 5, 8]
    assert out.where("value is null").count() == 1


@pytest.mark.parametrize("label", ["y", None])
def test_rows_are_encoded_by_other_folds(spark, label):
    rng = random.Random(2)
    rows = [(i, rng.choice("abcd") if i % 9 else None, rng.randrange(3), rng.randrange(2), i % 4 > 0) for i in range(120)]
    rows += [(120, "rare", 0, 1, True), (121, "new", 0, 1, False)]
    df = spark.createDataFrame(rows, "i int, v string, fold int, y int, dev boolean")

    def outside(value, fold):
        seen = [y for _, v, f, y, dev in rows if dev and v == value and f != fold]
        return len(seen) if label is None else sum(seen) / len(seen) if seen else -1.0

    got = {r.i: r._enc for r in encoders.oof_encode(df, "v", "fold", F.col("dev"), 3, label).collect()}
    for i, value, fold, _, dev in rows:
        want = (-1.0 if label else 0.0) if value is None else outside(value, fold) if dev else sum(outside(value, f) for f in range(3)) / 3
        assert got[i] == pytest.approx(want)


def test_fitted_chain_is_not_fitted_again(spark):
    rows = [(i, "f", float(i % 7) if i % 5 else None) for i in range(40)]
    chain = encoders.PreprocessChain().fit(spark.createDataFrame(rows, "i int, feature string, value double"), F.lit(True))
    assert "Exchange" not in chain.params._jdf.queryExecution().executedPlan().toString()
    assert [r.median for r in chain.params.collect()] == [3.0]


def test_features_are_preprocessed_alike_in_rows_and_in_columns(spark):
    rng = random.Random(4)
    rows = [(i, rng.choice([None, rng.gauss(0, 9) ** 3]), rng.randrange(5), 7, None) for i in range(80)]
    wide = spark.createDataFrame(rows, "i int, spread double, few int, same int, none double")
    long = to_long(wide, ["i"], ["spread", "few", "same", "none"])
    chain = encoders.PreprocessChain().fit(long, F.col("i") < 50)
    columns = chain.columns()
    assert list(columns) == ["few", "same", "spread"]
    got = wide.select("i", *[c.alias(name) for name, c in columns.items()])
    assert "Exchange" not in got._jdf.queryExecution().executedPlan().toString()
    want = {(r.i, r.feature): r.value for r in chain.transform(long).collect()}
    assert {(r.i, name): r[name] for r in got.collect() for name in columns} == pytest.approx(want, abs=1e-12)
