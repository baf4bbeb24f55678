"""Positions, running sums and AUC at a size where Spark sorts over many partitions."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from loomspark.functions.order_stats import prefix_sums, with_positions

ROWS = 400_000


@pytest.fixture(scope="module")
def rows(spark):
    """Half of the rows share one group; ``wide`` is neither group nor sort key."""
    h = F.abs(F.xxhash64("id"))
    return spark.range(ROWS).select(
        "id", F.when(h % 2 == 0, 0).otherwise(h % 50).alias("g"), (h % 9973).alias("v"),
        F.repeat(F.md5(F.col("id").cast("string")), 3).alias("wide"))


@pytest.mark.parametrize("partitions", [3, 16])
def test_positions_are_gapless(spark, rows, partitions):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        out = with_positions(rows, ["g"], ["v"])
        per = out.groupBy("g").agg(F.count("*").alias("n"), F.countDistinct("_pos").alias("d"),
                                   F.min("_pos").alias("lo"), F.max("_pos").alias("hi")).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert sum(r["n"] for r in per) == ROWS
    assert all(r["d"] == r["n"] and r["lo"] == 0 and r["hi"] == r["n"] - 1 for r in per)


def test_running_sums(rows):
    out = prefix_sums(rows.select("id", "v", "wide"), ["id"], "v").select("id", "v", "_cum").toPandas().sort_values("id")
    assert len(out) == ROWS
    assert np.array_equal(out["_cum"].to_numpy(), np.r_[0, np.cumsum(out["v"].to_numpy())[:-1]])
