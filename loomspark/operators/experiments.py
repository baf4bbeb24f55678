"""Planning and judging experiments with a control and a test group."""

from __future__ import annotations

import math
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.hashing import unit_hash
from ..functions.order_stats import with_positions
from ..session import ship_package

ARMS = ["control", "test"]


def group_size(rate: float, wanted: float, significance: float = 0.05, power: float = 0.8) -> int | None:
    """Members per group that show a fall from ``rate`` to ``wanted`` in a one-sided test of two shares.

    None if the rate does not fall, or a share is not between 0 and 1.
    """
    if not 0 <= wanted < rate <= 1:
        return None
    z = NormalDist().inv_cdf
    both = (rate + wanted) / 2
    spread = (z(1 - significance) * math.sqrt(2 * both * (1 - both))
              + z(power) * math.sqrt(rate * (1 - rate) + wanted * (1 - wanted)))
    return math.ceil((spread / (rate - wanted)) ** 2)


def split_arms(df: DataFrame, key: str, seed: int) -> DataFrame:
    """Add ``arm``: control or test, dealt in turn in the order of a seeded hash of the unique ``key``."""
    dealt = with_positions(df.withColumn("_u", unit_hash(seed, key)), [], ["_u", key], "_pos")
    return dealt.withColumn("arm", F.when(F.col("_pos") % 2 == 0, ARMS[0]).otherwise(ARMS[1])).drop("_u", "_pos")


def upper_tail(t: float, df: float) -> float:
    """Share of Student's t distribution with ``df`` degrees of freedom that lies above ``t``.

    With x = sqrt(df) tan(a) the density becomes a power of cos(a), integrated by Gauss-Legendre nodes.
    """
    if t < 0:
        return 1 - upper_tail(-t, df)
    start = math.atan(t / math.sqrt(df))
    end = min(math.pi / 2, start + 12 / math.sqrt(df))  # beyond it nothing is left that a double can show
    node, weight = np.polynomial.legendre.leggauss(200)
    angle = start + (node + 1) * (end - start) / 2
    scale = math.exp(math.lgamma((df + 1) / 2) - math.lgamma(df / 2)) / math.sqrt(math.pi)
    return float(scale * (end - start) / 2 * (weight * np.cos(angle) ** (df - 1)).sum())


@F.pandas_udf(T.DoubleType())
def _upper_tails(t: pd.Series, df: pd.Series) -> pd.Series:
    return pd.Series([None if pd.isna(a) or pd.isna(b) else upper_tail(a, b) for a, b in zip(t, df)], dtype="float64")


def compare_arms(rows: DataFrame, metrics: dict[str, int]) -> DataFrame:
    """One row per metric: size, mean and variance of both arms, and Welch's one-sided t-test.

    ``metrics`` maps a numeric column to 1 where the test group should be higher, -1 where it should be lower.
    Null values are left out.  Without two values in each arm, or without any spread, there is no test.
    """
    ship_package(rows.sparkSession)
    names = list(metrics)
    long = rows.select("arm", *[F.col(m).cast("double").alias(m) for m in names]).unpivot(["arm"], names, "metric", "value")
    of = lambda arm: F.when(F.col("arm") == arm, F.col("value"))
    stats = [f(of(arm)).alias(f"{name}_{arm}") for name, f in
             (("n", F.count), ("mean", F.avg), ("var", F.var_samp)) for arm in ARMS]
    wanted = rows.sparkSession.createDataFrame(list(metrics.items()), "metric string, sign int")
    out = F.broadcast(wanted).join(long.groupBy("metric").agg(*stats), "metric", "left")
    error = lambda arm: F.try_divide(F.col(f"var_{arm}"), F.col(f"n_{arm}"))
    total: Column = error("test") + error("control")
    part = lambda arm: F.try_divide(error(arm) * error(arm), F.col(f"n_{arm}") - 1)
    out = out.withColumn("t", F.when(total > 0, (F.col("mean_test") - F.col("mean_control")) / F.sqrt(total))) \
             .withColumn("df", F.when(total > 0, F.try_divide(total * total, part("test") + part("control"))))
    return out.select(
        "metric", *[F.coalesce(f"n_{a}", F.lit(0).cast("long")).alias(f"n_{a}") for a in ARMS],
        *[f"{s}_{a}" for s in ("mean", "var") for a in ARMS], "t", "df",
        _upper_tails(F.col("t") * F.col("sign"), F.col("df")).alias("p_value"))
