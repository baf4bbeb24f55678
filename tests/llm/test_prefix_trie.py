"""The conversation trie against dictionaries of all prefixes."""

import collections
import hashlib
import re
import zlib

import pytest

from loomspark.llm import prefix_trie
from loomspark.session import ship_package
from loomspark.sources.tables import read_table

SCHEMA = "conv_id long, turn long, role string, text string, path string, n int, top string, head int"


def plain_trie(rows):
    own = collections.defaultdict(list)
    for r in rows:
        if r["conv_id"] is not None:
            own[r["conv_id"]].append((r["turn"] is not None, r["turn"] or 0, r["role"] or "", r["text"] or ""))
    own = {c: [turn[2:] for turn in sorted(turns)] for c, turns in own.items()}
    taken = {c: zlib.crc32(str(c).encode()) % 4 for c in own}
    full = {c: own.get(c - c % 20, [])[:taken[c]] + turns[taken[c]:] for c, turns in own.items()}
    members, children = collections.defaultdict(list), collections.defaultdict(list)
    for c, turns in full.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(c)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved, out = {}, {}, []
    for node in sorted(members, key=len, reverse=True):
        n, below = len(members[node]), children[node]
        leaves[node] = sum(leaves[x] for x in below) or 1
        saved[node] = sum(saved[x] for x in below) + (n - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1] if node else ""))
        ends = ",".join(str(c) for c in sorted(members[node]) if len(full[c]) == len(node))
        out.append((min(members[node]), len(node), min(members[node[:-1]]) if node else None, n, len(below), leaves[node], saved[node],
                    hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


def trie(df, container=prefix_trie.CONTAINER):
    ship_package(df.sparkSession)
    return sorted(map(tuple, prefix_trie.prefix_trie(prefix_trie.branched(prefix_trie.turn_paths(df)), container).collect()), key=str)


@pytest.fixture(scope="module")
def turns(spark):
    """Made-up turns: many copies of one conversation, long shared beginnings, tied, null and repeated turns."""
    rows = [(c, t, "ab"[t % 2], f"common turn {t}") for c in range(100, 160) for t in range(6)]
    rows += [(c, t, "a", f"step {t}" if t < 15 + c else f"own {c}  words") for c in range(20) for t in range(17 + c)]
    rows += [(40, None, "a", "first"), (40, 0, None, None), (40, 0, "a", None), (40, 0, "a", ""), (40, 0, "a", ""), (41, 0, "b", "漢字 \n x"),
             (67, 1, "a", "only turn"), (None, 1, "a", "without an id"), (200, 0, "a:b", "c"), (201, 0, "a", "b:c"), (-7, 0, "a", "negative")]
    return spark.createDataFrame([(*r, "p", 1, "t", 2) for r in rows], SCHEMA).repartition(5)


@pytest.mark.parametrize("container", [1, 30, 10_000])
def test_containers_of_any_size_give_all_nodes(turns, container):
    rows = turns.where("conv_id is null or conv_id >= 0")
    assert trie(rows, container) == plain_trie(rows.collect())


def test_negative_ids_and_empty_tables(turns):
    assert [r[:4] for r in trie(turns.where("conv_id < 0"))][-1] == (-7, 0, None, 1)
    assert trie(turns.limit(0)) == []


@pytest.mark.parametrize("table", ["sf0.01", "odd"])
def test_job_equals_plain_version(spark, data_dir, table):
    base = f"{data_dir}/{table}"
    got = sorted(map(tuple, prefix_trie.conversation_trie(spark, base).collect()), key=str)
    assert got == plain_trie(read_table(spark, base, "conversations").collect())
