"""Isolation forest (Liu, Ting and Zhou, 2008) on Spark.

Each tree is grown from a seeded-hash sample of at most ``sample_size`` rows:
rows are thinned by hash to about twice what the forest needs, dealt to trees
by hash, and each tree keeps its ``sample_size`` smallest draws, so every tree
group is bounded.  Trees grow in ``applyInPandas`` (one small group per tree);
the forest, bounded by trees x nodes, is shipped to score rows in
``mapInPandas``.  The score is ``2 ** (-E[h(x)] / c(n))``: higher is more
isolated.
"""

from __future__ import annotations

import json
import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.hashing import hash_int, unit_hash
from ..session import ship_package

EULER = 0.5772156649


def avg_path(n: float) -> float:
    """Average unsuccessful-search path length of a binary search tree of n nodes."""
    if n <= 1:
        return 0.0
    if n == 2:
        return 1.0
    return 2.0 * (math.log(n - 1) + EULER) - 2.0 * (n - 1) / n


def grow_tree(x: np.ndarray, rng: np.random.Generator, limit: int) -> list:
    """Nodes as [feature, split, left, right, size]; leaves have feature -1."""
    nodes: list = []

    def build(rows: np.ndarray, depth: int) -> int:
        idx = len(nodes)
        nodes.append([-1, 0.0, -1, -1, int(len(rows))])
        if depth >= limit or len(rows) <= 1:
            return idx
        lo, hi = rows.min(axis=0), rows.max(axis=0)
        usable = np.where(hi > lo)[0]
        if len(usable) == 0:
            return idx
        f = int(rng.choice(usable))
        split = float(rng.uniform(lo[f], hi[f]))
        left = rows[rows[:, f] < split]
        right = rows[rows[:, f] >= split]
        nodes[idx][0], nodes[idx][1] = f, split
        nodes[idx][2] = build(left, depth + 1)
        nodes[idx][3] = build(right, depth + 1)
        return idx

    build(x, 0)
    return nodes


def path_lengths(nodes: list, x: np.ndarray) -> np.ndarray:
    out = np.zeros(len(x))
    feat = np.array([n[0] for n in nodes])
    split = np.array([n[1] for n in nodes])
    left = np.array([n[2] for n in nodes])
    right = np.array([n[3] for n in nodes])
    size = np.array([n[4] for n in nodes])
    cur = np.zeros(len(x), dtype=int)
    depth = np.zeros(len(x))
    active = feat[cur] >= 0
    while active.any():
        i = np.where(active)[0]
        f = feat[cur[i]]
        go_left = x[i, f] < split[cur[i]]
        cur[i] = np.where(go_left, left[cur[i]], right[cur[i]])
        depth[i] += 1
        active = feat[cur] >= 0
    out = depth + np.array([avg_path(s) for s in size[cur]])
    return out


def fit_isolation_forest(df: DataFrame, cols: list[str], trees: int = 100, sample_size: int = 256,
                         seed: int = 42, row_key: list[str] | None = None) -> list:
    """Grow the forest; returns a list of node lists (bounded by trees x 2 x sample)."""
    ship_package(df.sparkSession)
    key = row_key or cols
    n = df.count()
    keep = min(1.0, 2.0 * trees * sample_size / max(n, 1))
    feats = [F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in cols]
    s = (df.select(*key, *[c for c in cols if c not in key])
           .where(unit_hash(seed, *key) < keep)
           .select(*feats, (hash_int(seed + 1, *key) % trees).cast("int").alias("tree"),
                   unit_hash(seed + 2, *key).alias("_u")))
    limit = int(math.ceil(math.log2(max(sample_size, 2))))

    def grow(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("_u").head(sample_size)
        t = int(pdf["tree"].iloc[0])
        rng = np.random.default_rng(seed * 1000 + t)
        nodes = grow_tree(pdf[cols].to_numpy(dtype=float), rng, limit)
        return pd.DataFrame({"tree": [t], "nodes": [json.dumps(nodes)]})

    rows = s.groupBy("tree").applyInPandas(grow, "tree int, nodes string").collect()
    return [json.loads(r["nodes"]) for r in sorted(rows, key=lambda r: r["tree"])]


def score_isolation(df: DataFrame, forest: list, cols: list[str], sample_size: int = 256,
                    name: str = "score") -> DataFrame:
    """Anomaly score of every row against a fitted forest."""
    ship_package(df.sparkSession)
    c = avg_path(sample_size)
    schema = df.schema.simpleString()[len("struct<"):-1] + f",{name}:double"

    def score(batches):
        for pdf in batches:
            x = pdf[cols].astype(float).fillna(0.0).to_numpy()
            h = np.mean([path_lengths(t, x) for t in forest], axis=0) if len(x) else np.zeros(0)
            yield pdf.assign(**{name: np.power(2.0, -h / c)})

    return df.mapInPandas(score, schema)
