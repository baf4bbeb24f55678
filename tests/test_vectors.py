"""Nearest labelled vectors and training pairs against plain NumPy and their laws."""

import collections

import numpy as np
import pytest
from loomspark.plans import vectors
from loomspark.sources.tables import read_table


def unit(rows):
    rows = np.array(rows, float)
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-300)


def recall(rows, answers):
    """Share of usable queries whose answer is as similar as the best labelled vector; checks all other promises."""
    good = lambda v: bool(v) and all(x is not None and np.isfinite(x) for x in v)
    labelled = [r for r in rows if r.vec_id % 5 and r.label is not None and good(r.embedding)]
    at, hits, n = {r.vec_id: i for i, r in enumerate(labelled)}, 0, 0
    right = unit([r.embedding for r in labelled])
    assert sorted(a.vec_id for a in answers) == sorted(r.vec_id for r in rows if r.vec_id % 5 == 0)
    by_id = {a.vec_id: a for a in answers}
    for r in rows:
        if r.vec_id % 5 == 0:
            a = by_id[r.vec_id]
            if not good(r.embedding):
                assert a.neighbour_id is None and a.neighbour_label is None and a.cosine is None
                continue
            like = right @ unit([r.embedding])[0]
            assert a.cosine == pytest.approx(like[at[a.neighbour_id]], abs=1e-9) and a.neighbour_label == labelled[at[a.neighbour_id]].label
            hits, n = hits + (a.cosine >= like.max() - 1e-6), n + 1
    return hits / n


@pytest.mark.parametrize("table, cell_rows", [("sf0.01", 4096), ("odd", 4096), ("sf0.1", 100)])
def test_neighbours_are_nearly_always_the_nearest(spark, data_dir, tmp_path, table, cell_rows):
    base = f"{data_dir}/{table}"
    answers = vectors.nearest_labelled(spark, base, str(tmp_path / "out"), cell_rows).collect()
    assert recall(read_table(spark, base, "embeddings").collect(), answers) >= 0.95
    assert spark.read.parquet(str(tmp_path / "out" / "accuracy")).count() == 20


def pairs_hold(members, pairs, k=5):
    label = {m.vec_id: m.label for m in members}
    size, drawn = collections.Counter(label.values()), collections.Counter()
    got = collections.defaultdict(list)
    for p in pairs:
        got[p.vec_id, p.kind].append(p)
        assert p.partner_id != p.vec_id and (label[p.partner_id] == label[p.vec_id]) == (p.kind == "same")
        assert p.target == (0.95 if p.kind == "same" else 0.05)
        drawn[p.partner_id] += p.kind == "same"
    for i, own in label.items():
        for kind, n in (("same", size[own] - 1), ("other", len(label) - size[own])):
            rows = got[i, kind]
            assert sorted(p.draw for p in rows) == list(range(min(k, n))) and len({p.partner_id for p in rows}) == len(rows)
    assert max(drawn.values(), default=0) <= 40
    return drawn


@pytest.mark.parametrize("table", ["sf0.01", "odd", "sf0.1"])
def test_pairs_keep_their_promises(spark, data_dir, table):
    base = f"{data_dir}/{table}"
    members = read_table(spark, base, "embeddings").where("label is not null and embedding is not null").select("vec_id", "label").collect()
    pairs_hold(members, vectors.training_pairs(spark, base).collect())


def test_pairs_are_uniform_and_keep_to_their_seed(spark):
    rows = [(i, 0 if i < 9 else 1 if i < 12 else 2 + i // 13) for i in range(14)] + [(100, 9)]
    members = spark.createDataFrame(rows, "vec_id long, label int")
    runs = [vectors.similarity_pairs(members.repartition(n), 5, seed).collect() for n, seed in ((2, 1), (5, 1))]
    assert sorted(runs[0]) == sorted(runs[1])
    total = collections.Counter()
    for seed in range(12):
        pairs = vectors.similarity_pairs(members, 5, seed).collect()
        total.update(pairs_hold(members.collect(), pairs))
    assert all(35 <= total[i] <= 85 for i in range(9))  # 60 expected
    assert vectors.similarity_pairs(members.limit(0)).count() == 0
