"""A trie of all conversation prefixes, built as a burst trie.

Every turn becomes a fixed-length record that stands for its role and text, and a conversation
becomes the string of its records, so prefixes of conversations are prefixes of strings.

1. Conversations are dealt into containers, one for each first turn.  A container with more than
   ``CONTAINER`` turns bursts: it is divided by the next turn after the longest prefix that all its
   conversations share.  Only the prefixes above the containers, the trie heads, are left behind.
2. Each container is sorted and swept once, with the open nodes on a stack.  Equal conversations
   have been merged before, so a common one is a single entry.
3. The heads add up what their containers report.

A node's members are never gathered: the hash of the conversations that end at a node is fed from
sorted blocks of ids.  Rows without a conversation id belong to no conversation and are left out.
Null roles and texts count as empty ones; repeated rows are turns of their own; an empty table has
no nodes.  One conversation's records (24 bytes a turn) have to fit into a task.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loomspark.llm.common import join_stats, saved
from loomspark.llm.quality import SPACE
from loomspark.session import ship_package
from loomspark.sources.tables import read_table

RECORD = 20  # bytes of a turn: 16 of its digest, 4 of its number of words
CONTAINER = 200_000
ID_BLOCK = 4096
NOTHING = hashlib.sha256().hexdigest()
NODE = "conv_id long, depth int, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
NODE_COLUMNS = [c.split()[0] for c in NODE.split(", ")]


def turn_paths(turns: DataFrame) -> DataFrame:
    """One row per ``conv_id``, with the records of its turns as ``path``.

    Turns are in the order of ``turn``, null first; ties are in the order of role, then text.
    """
    rows = turns.where("conv_id is not null").select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    words = F.size(F.array_remove(F.split("text", SPACE), ""))
    record = F.concat(F.md5(F.concat_ws(":", F.length("role"), "role", "text")), F.lpad(F.hex(words), 8, "0"))
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text"))
    return (rows.select("conv_id", place.alias("place"), record.alias("record")).groupBy("conv_id")
            .agg(F.array_sort(F.collect_list(F.struct("place", "record"))).alias("turns"))
            .select("conv_id", F.unhex(F.array_join(F.transform("turns", lambda t: t["record"]), "")).alias("path")))


def branched(paths: DataFrame, group: int = 20, most: int = 3) -> DataFrame:
    """Let every conversation begin with the first turns of the first one of its group of ids.

    Conversation c takes over the first ``crc32(c) % (most + 1)`` turns of conversation
    ``c - c % group``, in place of as many of its own.
    """
    origin = F.col("conv_id") - F.col("conv_id") % group
    starts = paths.where(F.col("conv_id") % group == 0).select(
        F.col("conv_id").alias("origin"), F.substring("path", 1, most * RECORD).alias("start"))
    taken = F.crc32(F.col("conv_id").cast("string")) % (most + 1) * RECORD
    rows = paths.select("conv_id", "path", origin.alias("origin"), taken.cast("int").alias("taken")).join(starts, "origin", "left")
    return rows.select("conv_id", F.concat(F.substr(F.coalesce("start", F.lit(b"")), F.lit(1), F.col("taken")),
                                           F.substr("path", F.col("taken") + 1)).alias("path"))


def distinct_paths(paths: DataFrame) -> DataFrame:
    """Each different ``path``: its smallest ``conv_id``, its number ``n`` and the hash ``ends`` of its ids in order.

    Ids are joined in blocks first, so a path that most conversations share is no large group.
    """
    ids = F.array_sort(F.collect_list("conv_id"))
    blocks = paths.groupBy("path", F.floor(F.col("conv_id") / ID_BLOCK).alias("block")).agg(
        F.count(F.lit(1)).alias("n"), F.min("conv_id").alias("conv_id"), F.array_join(ids.cast("array<string>"), ",").alias("ids"))

    def run(batches):
        path = first = n = digest = None
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                if row["path"] != path:
                    if path is not None:
                        done.append((path, first, n, digest.hexdigest()))
                    path, first, n, digest = row["path"], row["conv_id"], 0, hashlib.sha256()
                elif n:
                    digest.update(b",")
                digest.update(row["ids"].encode())
                n += row["n"]
            yield table(done)
        if path is not None:
            yield table([(path, first, n, digest.hexdigest())])

    def table(rows: list[tuple]) -> pa.RecordBatch:
        path, conv_id, n, ends = zip(*rows) if rows else ((),) * 4
        return pa.record_batch([pa.array(path, pa.binary()), pa.array(conv_id, pa.int64()), pa.array(n, pa.int64()),
                                pa.array(ends, pa.string())], names=["path", "conv_id", "n", "ends"])

    return blocks.repartition("path").sortWithinPartitions("path", "block").mapInArrow(
        run, "path binary, conv_id long, n long, ends string")


def _turns(path: str) -> Column:
    return (F.octet_length(path) / RECORD).cast("int")


def contained(sequences: DataFrame, limit: int) -> DataFrame:
    """Add ``head``, the number of leading turns that make up the container of each path.

    Containers above ``limit`` turns burst until none is left.  A path that ends at a trie head or
    above it gets a container of its own, marked by ``stub``.
    """
    rows = saved(sequences.withColumn("head", F.least(F.lit(1), _turns("path"))).withColumn("stub", _turns("path") == 0), "trie-paths")
    while True:
        top = F.substr("path", F.lit(1), F.col("head") * RECORD)
        sizes = rows.where(~F.col("stub")).groupBy(top.alias("top")).agg(
            F.sum(_turns("path") - F.col("head")).alias("turns"), F.count(F.lit(1)).alias("n"), F.min("path").alias("a"), F.max("path").alias("b"))
        # what the first and the last path in order share, all share
        shared = F.size(F.filter(F.sequence(F.lit(1), F.least(_turns("a"), _turns("b"))), lambda i: F.substr(
            "a", F.lit(1), i * RECORD) == F.substr("b", F.lit(1), i * RECORD)))
        burst = saved(sizes.where((F.col("turns") > limit) & (F.col("n") > 1)).select("top", (shared + 1).alias("next")), "trie-bursts")
        if burst.isEmpty():
            return rows
        deeper = join_stats(rows.withColumn("top", F.when(~F.col("stub"), top)), burst, ["top"])
        rows = saved(deeper.select("path", "conv_id", "n", "ends", F.least(F.coalesce("next", "head"), _turns("path")).alias("head"), (
            F.col("stub") | F.coalesce(F.col("next") > _turns("path"), F.lit(False))).alias("stub")), "trie-paths")


def sweep(rows):
    """Nodes of sorted containers, given as (path, conv_id, n, ends, head).

    Yields (top, node): the nodes of ``NODE``, with the container's path for its top node, whose parent is a head.
    """
    stack, begun = [], b""  # a node is [conv_id, n_convs, n_children, n_leaves, saved_tokens, ends, its closed children]

    def close(down_to: int, head: int):
        while len(stack) > down_to:
            conv, n, children, leaves, tokens, ends, below = stack.pop()
            depth = head + len(stack)
            words = int.from_bytes(begun[depth * RECORD - 4:depth * RECORD], "big")
            node = (conv, depth, None, n, children, leaves or 1, tokens + (n - 1) * words, ends)
            for child in below:
                yield None, (*child[:2], conv, *child[3:])
            if stack:
                parent = stack[-1]
                parent[0], parent[1], parent[2] = min(parent[0], conv), parent[1] + n, parent[2] + 1
                parent[3], parent[4] = parent[3] + node[5], parent[4] + node[6]
                parent[6].append(node)
            else:
                yield begun[:head * RECORD], node

    last = 0
    for path, conv, n, ends, head in rows:
        same = 0
        if stack and head == last and path.startswith(begun[:head * RECORD]):
            while same < len(stack) and path.startswith(begun[(head + same - 1) * RECORD:(head + same) * RECORD], (head + same - 1) * RECORD):
                same += 1
        yield from close(same, last)
        for _ in range(head + len(stack), len(path) // RECORD + 1):
            stack.append([conv, 0, 0, 0, 0, NOTHING, []])
        begun, last = path, head
        stack[-1][0], stack[-1][1], stack[-1][5] = min(stack[-1][0], conv), stack[-1][1] + n, ends
    yield from close(0, last)


def swept(containers: DataFrame) -> DataFrame:
    """All nodes within containers; ``top`` is the path of a container's first node and null for the others."""
    def run(batches):
        rows = (tuple(row.values()) for batch in batches for row in batch.to_pylist())
        held = []
        for top, node in sweep(rows):
            held.append((top, *node))
            if len(held) == 10_000:
                yield table(held)
                held = []
        yield table(held)

    def table(rows: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*rows)) if rows else [()] * 9
        kinds = [pa.binary(), pa.int64(), pa.int32(), *[pa.int64()] * 5, pa.string()]
        return pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], names=["top", *NODE_COLUMNS])

    top = F.substr("path", F.lit(1), F.col("head") * RECORD)
    return (containers.repartition(top).sortWithinPartitions("path").select("path", "conv_id", "n", "ends", "head")
            .mapInArrow(run, "top binary, " + NODE))


def heads(tops: DataFrame, stubs: DataFrame) -> DataFrame:
    """The nodes above the containers, by their ``path``, from the containers' first nodes and the paths that end here."""
    above = F.explode(F.sequence(F.lit(0), F.col("depth") - 1))
    prefix = lambda path: F.substr(path, F.lit(1), F.col("d") * RECORD)
    child = (F.col("d") == F.col("depth") - 1).cast("long")
    zero = F.lit(0).cast("long")
    parts = tops.select("*", above.alias("d")).select(
        prefix("top").alias("path"), "conv_id", "n_convs", child.alias("n_children"), "n_leaves", "saved_tokens", F.lit(None).cast("string").alias("ends"))
    parts = parts.unionByName(stubs.select("*", F.explode(F.sequence(F.lit(0), _turns("path"))).alias("d")).select(
        prefix("path").alias("path"), "conv_id", F.col("n").alias("n_convs"), zero.alias("n_children"), zero.alias("n_leaves"),
        zero.alias("saved_tokens"), F.when(F.col("d") == _turns("path"), F.col("ends")).alias("ends")))
    nodes = saved(parts.groupBy("path").agg(
        F.min("conv_id").alias("conv_id"), *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")],
        F.coalesce(F.max("ends"), F.lit(NOTHING)).alias("ends_sha256")), "trie-heads")
    # heads are children of heads too, and save tokens in all nodes above them
    words = F.coalesce(F.conv(F.hex(F.substr("path", F.octet_length("path") - 3, F.lit(4))), 16, 10).cast("long"), zero)
    own = nodes.select("path", (F.when(F.octet_length("path") > 0, (F.col("n_convs") - 1) * words).otherwise(0)).alias("own"),
                       F.explode(F.sequence(F.lit(0), _turns("path"))).alias("d"))
    more = own.groupBy(prefix("path").alias("path")).agg(F.sum("own").alias("own"), F.sum(
        (F.col("d") == _turns("path") - 1).cast("long")).alias("more"))
    return saved(nodes.join(more, "path").select(
        "path", "conv_id", "n_convs", (F.col("n_children") + F.col("more")).alias("n_children"),
        F.greatest("n_leaves", F.lit(1)).alias("n_leaves"), (F.col("saved_tokens") + F.col("own")).alias("saved_tokens"), "ends_sha256"), "trie-heads")


def prefix_trie(paths: DataFrame, container: int = CONTAINER) -> DataFrame:
    """All nodes of the trie of ``paths`` (``conv_id``, ``path``), one row each.

    A node has its smallest member, depth, parent's smallest member, numbers of members, children and
    leaves, the words that its subtree saves when each node's last turn is kept once, and the hash of
    the conversations that end at it.
    """
    rows = contained(distinct_paths(paths), container)
    nodes = saved(swept(rows.where(~F.col("stub"))), "trie-nodes")
    upper = heads(nodes.where("top is not null"), rows.where("stub"))
    inner = nodes.where("top is null").select(*NODE_COLUMNS)
    parents = upper.select("path", F.col("conv_id").alias("__parent"))
    parent = lambda path: F.substr(path, F.lit(1), F.octet_length(path) - RECORD)
    tops = join_stats(nodes.where("top is not null").withColumn("path", parent("top")), parents, ["path"])
    linked = join_stats(upper.withColumn("own", F.col("path")).withColumn("path", F.when(F.octet_length("own") > 0, parent("own"))), parents, ["path"])
    as_node = lambda df: df.select(*[F.col("__parent").alias(c) if c == "parent_conv_id" else F.col(c) for c in NODE_COLUMNS])
    nodes = inner.unionByName(as_node(tops)).unionByName(as_node(linked.withColumn("depth", _turns("own"))))
    return nodes.withColumn("depth", F.col("depth").cast("long"))


def conversation_trie(spark: SparkSession, base: str) -> DataFrame:
    """The prefix trie of all conversations, after each has taken over the first turns of its group's first one."""
    ship_package(spark)
    return prefix_trie(branched(saved(turn_paths(read_table(spark, base, "conversations")), "turn-paths")))
