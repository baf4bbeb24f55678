"""Campaign groups, their comparison, and recommendations judged by later purchases."""

import os
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from loomspark.operators.experiments import compare_arms, group_size, split_arms, upper_tail
from loomspark.plans import campaigns, churn


def test_worked_comparison(spark):
    rows = [("control", v, None, 5.0) for v in (1, 2, 3, 4)] + [("test", v, 1.0, 5.0) for v in (3, 4, 5, 6)]
    df = spark.createDataFrame(rows, "arm string, n_txn int, rare double, flat double")
    got = {r["metric"]: r for r in compare_arms(df, {"n_txn": 1, "rare": -1, "flat": 1}).collect()}
    r = got["n_txn"]
    assert (r["n_control"], r["n_test"], r["mean_control"], r["mean_test"]) == (4, 4, 2.5, 4.5)
    assert (round(r["t"], 3), round(r["df"], 6), round(r["p_value"], 4)) == (2.191, 6, 0.0355)
    assert got["rare"]["n_control"] == 0 and got["rare"]["var_control"] is None and got["rare"]["p_value"] is None
    assert got["flat"]["var_test"] == 0 and got["flat"]["t"] is None and got["flat"]["df"] is None
    empty = compare_arms(df.where("false"), {"n_txn": 1}).collect()
    assert [(r["metric"], r["n_test"], r["mean_test"], r["p_value"]) for r in empty] == [("n_txn", 0, None, None)]


def test_tail_against_tables():
    # (t, degrees of freedom) -> share above, from printed tables of Student's distribution
    known = {(6.314, 1): 0.05, (2.920, 2): 0.05, (1.812, 10): 0.05, (2.764, 10): 0.01, (1.645, 1e7): 0.05, (0, 3): 0.5}
    for (t, df), share in known.items():
        assert upper_tail(t, df) == pytest.approx(share, abs=2e-4)
        assert upper_tail(-t, df) == pytest.approx(1 - share, abs=2e-4)


def test_group_size():
    assert group_size(0.5, 0.4, 0.05, 0.8) == 305  # Fleiss' formula without continuity correction
    assert group_size(0.2, 0.2) is None and group_size(0.0, 0.0) is None


def test_arms_do_not_depend_on_row_order(spark):
    ids = spark.range(1001).selectExpr("cast(id as string) user_id")
    a = {r["user_id"]: r["arm"] for r in split_arms(ids, "user_id", 3).collect()}
    b = {r["user_id"]: r["arm"] for r in split_arms(ids.repartition(7).orderBy("user_id"), "user_id", 3).collect()}
    assert a == b and len(a) == 1001
    assert sorted(list(a.values()).count(x) for x in ("control", "test")) == [500, 501]


def test_retention_campaign(spark, data_dir, tmp_path):
    base = os.path.join(data_dir, "sf0.01")
    rows = campaigns.retention_campaign(spark, base, out=str(tmp_path / "run")).collect()
    txns = pq.read_table(os.path.join(base, "card_txns.parquet")).to_pylist()
    today = max(t["created_date"] for t in txns)
    active = {t["user_id"] for t in txns if t["transactions_state"] == "COMPLETED"}
    members = pq.read_table(os.path.join(base, "members.parquet")).to_pylist()
    assert sorted(r["user_id"] for r in rows) == sorted(
        m["user_id"] for m in members if m["user_id"] in active and (today - m["created_date"]).days >= 30)
    cutoff = churn.cutoff_of(spark.read.parquet(str(tmp_path / "run/models/scores")))
    assert all(0 <= r["score"] <= 1 and r["target"] == (r["score"] >= cutoff) for r in rows)
    assert all((r["arm"] is not None) == (r["target"] == 1) for r in rows)
    arms = [r["arm"] for r in rows if r["target"]]
    assert arms and abs(arms.count("control") - arms.count("test")) <= 1
    assert spark.read.parquet(str(tmp_path / "run/group_size")).first()["group_size"] > 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_experiment_readout(spark, data_dir, tmp_path, folder):
    out = str(tmp_path / "run")
    got = {r["metric"]: r for r in campaigns.experiment_readout(spark, os.path.join(data_dir, folder), out=out).collect()}
    assert set(got) == {"churn_score", "n_txn", "amount"}
    arms = defaultdict(list)
    for r in spark.read.parquet(out + "/members").collect():
        arms[r["arm"]].append(r)
    for metric, r in got.items():
        for arm, members in arms.items():
            values = [m[metric] for m in members]
            assert r[f"n_{arm}"] == len(values)
            assert r[f"mean_{arm}"] == pytest.approx(sum(values) / len(values))
        assert 0 <= r["p_value"] <= 1
