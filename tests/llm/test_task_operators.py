"""Piece encoding, language-model scores, near-duplicates, token files and repeats against plain Python."""

import collections
import hashlib
import math
import os
import re
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from loomspark.llm import lm_scores, near_dedup, pieces, repeats, token_files
from loomspark.session import ship_package, work_dir


def best_score(text, model, own):
    """Plain Viterbi search with a dictionary of pieces."""
    data = (" " + text).encode() if text else b""
    best = [0.0] + [-math.inf] * len(data)
    for i in range(len(data)):
        best[i + 1] = max(best[i + 1], best[i] + model.score[model.byte_id[data[i]]])
        for j in range(i + 1, min(len(data), i + model.longest) + 1):
            if data[i:j] in own:
                best[j] = max(best[j], best[i] + model.score[own[data[i:j]]])
    return best[-1]


def test_pieces_are_best_and_reversible(docs, texts, empty):
    path = pieces.default_model()
    model = pieces.load_pieces(path)
    rows = pieces.tokenize(docs, path).collect()
    assert len(rows) == len(texts) + 1 and all(r.decoded == (texts[r.doc_id] or "") for r in rows)
    of_bytes = set(model.byte_id.tolist())
    own = {model.data[a:b].tobytes(): i for i, (a, b) in enumerate(zip(model.ends, model.ends[1:])) if b > a and i not in of_bytes}
    for r in [r for r in rows if len(texts[r.doc_id] or "") < 200]:
        assert sum(model.score[i] for i in r.token_ids) == pytest.approx(best_score(texts[r.doc_id] or "", model, own))
    assert pieces.tokenize(empty, path).count() == 0


def test_scores_tell_held_out_texts_apart(spark, docs, empty):
    ship_package(spark)
    rows = [(i, ("abc abd " if i % 2 else "xyz xzy ") * (5 + i % 9), i % 2 == 1 and i < 50) for i in range(100)]
    train = spark.createDataFrame(rows, "doc_id long, text string, good boolean")
    got = {r.doc_id: r.score for r in lm_scores.score(train, "good").collect()}
    assert max(got[i] for i in range(51, 100, 2)) < min(got[i] for i in range(50, 100, 2))
    unlabelled = lambda df: df.withColumn("good", F.lit(None).cast("boolean"))
    odd = lm_scores.score(unlabelled(docs), "good").collect()
    assert len(odd) == docs.count() and all(r.score is None if r.n_chars == 0 else r.score == 0 for r in odd)
    assert lm_scores.score(unlabelled(empty), "good").count() == 0


def plain_scores(texts, good):
    """Smoothed 4-gram models with dictionaries."""
    units = [[0, 0, 0, *np.frombuffer(t.lower().encode("utf-16-le"), np.uint16).tolist()] for t in texts]
    seen = [[collections.Counter(tuple(u[i - k:i + 1]) for u, g in zip(units, good) if g or not only for i in range(3, len(u)))
             for k in range(4)] for only in (False, True)]
    after = [[collections.defaultdict(list) for _ in range(4)] for _ in seen]
    for model, orders in zip(after, seen):
        for contexts, counts in zip(model, orders):
            for gram, n in counts.items():
                contexts[gram[:-1]].append(n)

    def chance(model, gram):
        n = after[model][len(gram) - 1].get(gram[:-1], [])
        below = chance(model, gram[1:]) if len(gram) > 1 else 1 / len(seen[0][0])
        return (seen[model][len(gram) - 1][gram] + max(len(n), 1) * below) / (sum(n) + max(len(n), 1))

    return [sum(math.log(chance(0, tuple(u[i - 3:i + 1])) / chance(1, tuple(u[i - 3:i + 1]))) for i in range(3, len(u))) / len(t)
            for t, u in zip(texts, units)]


@pytest.mark.parametrize("size", [1 << 21, 300])
def test_scores_know_every_script(spark, size, monkeypatch):
    monkeypatch.setattr(lm_scores, "BLOCK_BYTES", size)
    ship_package(spark)
    latin = ["".join(chr(97 + (i * j) % 26) + chr(0xE0 + (i + j) % 31) + chr(48 + j % 10) for j in range(60)) for i in range(30)]
    other = [w * (3 + i) for i in range(4) for w in ("мир труд май ", "зло ночь лёд ", "漢字仮名 ", "😀🎈 ")]
    texts = latin + other
    good = [i % 2 == 0 for i in range(30)] + [i < 8 and i % 4 == 0 for i in range(16)]
    rows = spark.createDataFrame(list(zip(range(len(texts)), texts, good)), "doc_id long, text string, good boolean").repartition(3)
    got = {r.doc_id: r.score for r in lm_scores.score(rows, "good").collect()}
    assert [got[i] for i in range(len(texts))] == pytest.approx(plain_scores(texts, good))
    assert max(got[30 + i] for i in (8, 12)) < min(got[30 + i] for i in (9, 13)) - 1


def plain_classes(texts):
    sets = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", t or "")
        sets.append(collections.Counter(tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))) if w else {})
    df = collections.Counter(s for x in sets for s in x)
    weight = [{s: n * (math.log(len(texts) / df[s]) + 1) for s, n in x.items()} for x in sets]
    label = list(range(len(texts)))
    for i, a in enumerate(weight):
        for j, b in enumerate(weight[:i]):
            both = sum(min(a[s], b[s]) for s in a.keys() & b.keys())
            if (texts[i] or "") == (texts[j] or "") or (a and b and both >= 0.8 * (sum(a.values()) + sum(b.values()) - both)):
                label = [label[j] if x == label[i] else x for x in label]
    return {tuple(i for i, x in enumerate(label) if x == y) for y in label}


@pytest.mark.parametrize("block", [1000, 2])
def test_near_classes(spark, docs, texts, empty, block, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK", block)
    got = collections.defaultdict(set)
    for r in near_dedup.near_classes(docs.distinct()).collect():
        got[r.class_id].add(r.doc_id)
    assert {tuple(sorted(v)) for v in got.values()} == plain_classes(texts)
    if block > 2:
        kept = near_dedup.keep_one(docs)
        assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == sorted(got)
        assert near_dedup.near_classes(empty).count() == 0


def test_a_large_group_is_compared_in_small_tasks(spark, monkeypatch):
    """Texts on one template share bands, but few are alike enough for a class."""
    own = lambda i, n: " ".join(hashlib.md5(f"{i}/{j}".encode()).hexdigest()[:6] for j in range(n))
    texts = [own("template", 120) + " " + own(i // 2 if i < 20 else i, 18) + " " + own(-i - 1, 2) for i in range(150)]
    sizes, compare = [], near_dedup._compare

    def watched(groups, *args, **options):
        sizes.append(groups.groupBy("task").count().agg(F.max("count")).first()[0])
        return compare(groups, *args, **options)

    monkeypatch.setattr(near_dedup, "BLOCK", 10)
    monkeypatch.setattr(near_dedup, "_compare", watched)
    got = collections.defaultdict(set)
    for r in near_dedup.near_classes(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect():
        got[r.class_id].add(r.doc_id)
    assert {tuple(sorted(v)) for v in got.values()} == plain_classes(texts)
    assert len(sizes) == 2 and max(sizes) <= 50 and len(got) > 100


@pytest.mark.parametrize("ids", [[], [5], [7] * 9000, list(range(65536)), (np.random.default_rng(1).zipf(1.4, 20_001) % 49_000).tolist()])
def test_ids_survive_coding(ids):
    assert token_files.decompress(token_files.compress(np.array(ids, int))).tolist() == ids


def test_damage_is_found():
    coded = bytearray(token_files.compress(np.arange(5000) % 700))
    coded[-40] ^= 1  # deliberately corrupted
    with pytest.raises(ValueError):
        token_files.decompress(bytes(coded))


def test_token_files(spark, docs, texts, empty):
    from tokenizers import Tokenizer

    ship_package(spark)
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, path = Tokenizer.from_file(file), work_dir(spark, "ids")
    token_files.write_ids(docs.distinct(), path, file)
    start = 0
    for r in token_files.read_ids(spark, path, with_ids=True).orderBy("doc_id").collect():
        want = tokenizer.encode(texts[r.doc_id] or "", add_special_tokens=False).ids + [token_files.END_ID]
        assert r.ids == want and (r.start, r.n_tokens) == (start, len(want))
        assert r.ids_crc32 == zlib.crc32(np.array(want, "<u4").tobytes())
        start += len(want)
    path = work_dir(spark, "ids")
    token_files.write_ids(empty, path, file)
    assert token_files.read_ids(spark, path).count() == 0


@pytest.mark.parametrize("large", [2000, 1])
def test_repeats_equal_a_plain_search(docs, texts, empty, large, monkeypatch):
    monkeypatch.setattr(repeats, "LARGE", large)
    data, size = [(t or "").encode() for t in texts], repeats.LENGTH
    times = collections.Counter(t[i:i + size] for t in data for i in range(len(t) - size + 1))
    seen, all_copies, later = set(), [], []
    for t in data:
        gone = [bytearray(len(t)), bytearray(len(t))]
        for i in range(len(t) - size + 1):
            s = t[i:i + size]
            for flag, out in ((times[s] > 1, gone[0]), (s in seen, gone[1])):
                if flag:
                    out[i:i + size] = b"\1" * size
            seen.add(s)
        for flags, out in zip(gone, (all_copies, later)):
            out.append(bytes(b for b, g in zip(t, flags) if not g))
    for keep_first, want in ((False, all_copies), (True, later)):
        rows = repeats.remove_repeats(docs.distinct(), keep_first).collect()
        assert len(rows) == len(texts)
        assert [r.doc_id for r in rows if bytes(r.kept) != want[r.doc_id]] == []
    if large > 1:
        assert repeats.remove_repeats(empty).count() == 0


def test_texts_are_not_moved_to_their_repeats(spark, docs):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = repeats.remove_repeats(docs)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    scan, = [line for line in plan.splitlines() if "FileScan" in line and "text#" in line]
    assert "Bucketed: true" in scan


def test_previous_factors():
    data = np.frombuffer(hashlib.md5(b"x").digest() * 60, np.uint8)
    length, source = repeats.previous_factors(data, np.arange(500))
    assert (length[:16] < 16).all() and (length[16:] == 400).all() and ((np.arange(500) - source)[16:] % 16 == 0).all()


def test_search_for_repeats_takes_little_memory():
    text = np.random.default_rng(3).integers(97, 123, 300_000, dtype=np.uint8)
    n, starts = repeats.TASK_RUNS, 200
    contents = [text[i * 100:i * 100 + starts + repeats.LENGTH - 1].tobytes() for i in range(n)]
    table = pa.table({"doc_id": np.arange(n), "content": np.arange(n), "start": np.zeros(n, np.int32),
                      "n": np.full(n, starts, np.int32), "bytes": pa.array(contents, pa.binary())})
    tracemalloc.start()
    found = repeats._search(table)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    # each content shares 499 bytes with the one before it, so 100 of its starts repeat
    later = found.filter(found["later"])
    assert len(later) == n - 1 and set(later["a"].to_pylist()) == {0} and set(later["b"].to_pylist()) == {99}
    assert peak < 150e6
