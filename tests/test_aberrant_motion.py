"""Aberrant readings: labels, out-of-fold scores and components against their promises."""

import numpy as np
import pytest

from loomspark.operators.components import principal_components, project
from loomspark.plans import aberrant_motion as motion
from loomspark.sources.tables import read_table


@pytest.mark.parametrize("table", ["sf0.01", "odd"])
def test_samples_are_scored_by_models_new_to_them(spark, data_dir, tmp_path, table):
    samples = read_table(spark, f"{data_dir}/{table}", "drive_samples")
    rows = motion.aberrant_scores(samples, str(tmp_path / "out"))
    n = motion.labelled_samples(samples).count()
    sizes = [r["count"] for r in rows.groupBy("fold").count().collect()]
    assert sum(sizes) == n and len(sizes) == 5 and max(sizes) - min(sizes) <= 1
    assert 0.03 * n <= rows.where("label = 1").count() <= 0.04 * n + 1
    assert rows.where("score is null or score not between 0 and 1 or predicted <> int(score >= 0.27)").isEmpty()
    assert {r.inputs for r in spark.read.parquet(str(tmp_path / "out" / "auc")).collect()} == {"motion", "motion and GPS"}


def test_far_readings_are_labelled(spark, data_dir):
    rows = motion.labelled_samples(read_table(spark, f"{data_dir}/sf0.1", "drive_samples")).select(*motion.GYROSCOPE, "label").toPandas()
    away = np.linalg.norm(rows[motion.GYROSCOPE] - rows[motion.GYROSCOPE].mean(), axis=1)
    far = np.argsort(-away)[:max(1, len(rows) // 1000)]
    assert rows["label"].to_numpy()[far].mean() >= 0.6


def test_components_equal_numpy(spark):
    rng = np.random.default_rng(8)
    points = rng.normal(size=(500, 4)) @ rng.normal(size=(4, 4)) + 7
    df = spark.createDataFrame(points.tolist(), "a double, b double, c double, d double")
    means, directions, shares = principal_components(df, ["a", "b", "c", "d"], 2)
    got = np.array(project(df, ["a", "b", "c", "d"], means, directions, ["x", "y"]).select("x", "y").collect())
    _, size, axes = np.linalg.svd(points - points.mean(axis=0), full_matrices=False)
    want = (points - points.mean(axis=0)) @ axes[:2].T
    assert np.allclose(np.abs(got), np.abs(want)) and np.allclose(shares, size[:2] ** 2 / (size ** 2).sum())
    one = df.limit(1)
    means, directions, shares = principal_components(one, ["a", "b"], 2)
    assert project(one, ["a", "b"], means, directions, ["x", "y"]).select("x", "y").first() == (0, 0) and not shares.any()


def test_components_of_samples(spark, data_dir):
    rows = motion.motion_components(spark, f"{data_dir}/odd").toPandas()
    x, y = rows["pc1"].to_numpy(), rows["pc2"].to_numpy()
    assert abs(x.mean()) < 1e-9 and abs(y.mean()) < 1e-9 and x.var() >= y.var()
    assert abs((x * y).mean()) < 1e-9 * (1 + x.var()) and set(rows["anomaly"]) == {0, 1}
    empty = read_table(spark, f"{data_dir}/odd", "drive_samples").limit(0)
    assert motion.labelled_samples(empty).count() == 0
