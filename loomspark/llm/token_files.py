"""Token-id files coded by an adaptive context-mixing range coder.

A file is a Parquet table of records, each a run of documents in ascending ``doc_id`` order.
Its ``payload`` holds the ids in blocks of ``BLOCK_IDS``.  Every block starts with empty models
and carries a CRC-32 of its ids, so blocks can be decoded and checked on their own.

Each id is coded in one step of a 64-bit range coder, by a mixture of three predictions:

* order 2: the id that last followed the same two ids in this block,
* order 1: the id that last followed the same id,
* order 0: the id frequencies of the record, stored once in its header.

The weights of orders 2 and 1 are their hit rates so far, kept apart by how often in a row the
prediction has come true.  Blocks of a record are coded side by side with NumPy.

Texts are encoded with a ``tokenizers`` file.  Null texts count as empty; every document ends
with ``END_ID``.  Rows that share an id keep their own entries.  An empty table gives an empty file.
"""

from __future__ import annotations

import os
import struct
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loomspark.llm.common import documents
from loomspark.session import ship_package, work_dir

END_ID = 1
BLOCK_IDS = 4096
SLOTS = 1 << 11       # entries of each prediction table
UNIT = 16             # the order-0 frequencies add up to 1 << UNIT
TOTAL = UNIT + 12     # all weights add up to 1 << TOTAL
RECORD_BYTES = 16 << 20
CACHED_WORDS = 600_000
MARK = "\x01"          # a word that texts hardly ever hold
U64 = np.uint64


class Model:
    """Prediction tables and hit rates of many blocks, one row each."""

    def __init__(self, n: int):
        self.rows = np.arange(n)
        self.ids = [np.full(n * SLOTS, -1, np.int32) for _ in range(2)]
        self.runs = [np.zeros(n * SLOTS, np.int8) for _ in range(2)]
        self.rate = [np.full(n * 8, 1024, np.int32) for _ in range(2)]  # of 4096
        self.last, self.before = np.zeros(n, np.int64), np.zeros(n, np.int64)

    def predict(self, n: int):
        """Predicted ids and weights of order 2, then order 1, for the first ``n`` blocks."""
        rows, last = self.rows[:n], self.last[:n]
        self.at = [rows * SLOTS + ((last * 40503 + self.before[:n] * 30011) >> 3) % SLOTS, rows * SLOTS + last % SLOTS]
        self.guess = [self.ids[k][self.at[k]] for k in range(2)]
        self.kind = [rows * 8 + self.runs[k][self.at[k]] for k in range(2)]
        high = np.where(self.guess[0] >= 0, self.rate[0][self.kind[0]], 0)
        low = np.where((self.guess[1] >= 0) & (self.guess[1] != self.guess[0]), (4096 - high) * self.rate[1][self.kind[1]] >> 12, 0)
        return self.guess[0], high, self.guess[1], low

    def learn(self, ids: np.ndarray):
        n = len(ids)
        for k in range(2):
            at, hit = self.at[k], self.guess[k] == ids
            rate = self.rate[k][self.kind[k]]
            self.rate[k][self.kind[k]] = np.clip(rate + np.where(hit, 4096 - rate >> 4, -(rate >> 4)), 16, 3500 if k == 0 else 3000)
            self.runs[k][at] = np.where(hit, np.minimum(self.runs[k][at] + 1, 7), 0)
            self.ids[k][at] = ids
        self.before[:n], self.last[:n] = self.last[:n], ids


def frequencies(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ids and their frequencies, all above 0, that add up to 1 << UNIT."""
    found, n = np.unique(ids, return_counts=True)
    spare = (1 << UNIT) - len(found)
    share = 1 + (n * spare // n.sum())
    share[np.argmax(n)] += (1 << UNIT) - share.sum()
    return found, share


def _settle(low, size, emit):
    """Pass on the 16 leading bits that are final, or force them to be when the range gets small."""
    while True:
        final = (low ^ (low + size - U64(1))) >> U64(48) == 0
        small = ~final & (size < U64(1 << 40))
        size[small] = U64(1 << 40) - (low[small] & U64((1 << 40) - 1))
        out = np.flatnonzero(final | small)
        if not len(out):
            return
        # a forced range may still straddle a boundary; it is settled in the next turn
        out = out[(low[out] ^ (low[out] + size[out] - U64(1))) >> U64(48) == 0]
        emit(out)
        low[out] <<= U64(16)
        size[out] <<= U64(16)


def compress(ids: np.ndarray) -> bytes:
    """Code ids below 65536."""
    ids = np.asarray(ids, np.int64)
    if not len(ids):
        return struct.pack("<QII", 0, 0, 0)
    found, share = frequencies(ids)
    start = np.zeros(1 << 16, np.int64)
    width = np.zeros(1 << 16, np.int64)
    start[found], width[found] = np.r_[0, np.cumsum(share)[:-1]], share
    n = -(-len(ids) // BLOCK_IDS)
    grid = np.zeros((n, BLOCK_IDS), np.int64)
    grid.ravel()[: len(ids)] = ids
    steps = np.ascontiguousarray(grid.T)
    tail = len(ids) - (n - 1) * BLOCK_IDS
    low, size = np.zeros(n, U64), np.full(n, (1 << 64) - 1, U64)
    out, used = np.zeros((n, BLOCK_IDS * 2 + 8), np.uint16), np.zeros(n, np.int64)
    model = Model(n)

    def emit(rows):
        out[rows, used[rows]] = low[rows] >> U64(48)
        used[rows] += 1

    for t in range(BLOCK_IDS if n > 1 else tail):
        live = n if t < tail else n - 1
        now = steps[t, :live]
        a, high, b, less = model.predict(live)
        rest = (1 << 12) - high - less
        first, second = a == now, (b == now) & (less > 0)
        first &= high > 0
        begin = np.where(first, 0, np.where(second, high << UNIT, (high + less << UNIT) + start[now] * rest))
        weight = np.where(first, high << UNIT, np.where(second, less << UNIT, width[now] * rest))
        part = size[:live] >> U64(TOTAL)
        low[:live] += part * begin.astype(U64)
        size[:live] = part * weight.astype(U64)
        _settle(low[:live], size[:live], emit)
        model.learn(now)
    for _ in range(4):
        emit(np.arange(n))
        low <<= U64(16)
    checks = [zlib.crc32(ids[i * BLOCK_IDS:(i + 1) * BLOCK_IDS].astype("<u4").tobytes()) for i in range(n)]
    return b"".join([struct.pack("<QII", len(ids), n, len(found)), found.astype("<u2").tobytes(), share.astype("<u4").tobytes(),
                     np.array(checks, "<u4").tobytes(), used.astype("<u4").tobytes(),
                     *[out[i, : used[i]].astype("<u2").tobytes() for i in range(n)]])


def decompress(payload: bytes) -> np.ndarray:
    """The coded ids; raises ValueError if a block does not match its checksum."""
    total, n, kinds = struct.unpack_from("<QII", payload)
    at = 16

    def read(kind: str, count: int) -> np.ndarray:
        nonlocal at
        values = np.frombuffer(payload, kind, count, at)
        at += values.nbytes
        return values.astype(np.int64)

    if not total:
        return np.zeros(0, np.int64)
    found, share, checks, used = read("<u2", kinds), read("<u4", kinds), read("<u4", n), read("<u4", n)
    start, width = np.zeros(1 << 16, np.int64), np.zeros(1 << 16, np.int64)
    start[found], width[found] = np.r_[0, np.cumsum(share)[:-1]], share
    owner = np.repeat(found, share)
    words = np.r_[read("<u2", int(used.sum())), np.zeros(4, np.int64)].astype(U64)
    at_word = np.r_[0, np.cumsum(used)[:-1]]
    low, size, code = np.zeros(n, U64), np.full(n, (1 << 64) - 1, U64), np.zeros(n, U64)
    for _ in range(4):
        code = code << U64(16) | words[at_word]
        at_word += 1
    tail, model = total - (n - 1) * BLOCK_IDS, Model(n)
    steps = np.zeros((BLOCK_IDS, n), np.int64)

    def take(rows):
        code[rows] = code[rows] << U64(16) | words[np.minimum(at_word[rows], len(words) - 1)]
        at_word[rows] += 1

    for t in range(BLOCK_IDS if n > 1 else tail):
        live = n if t < tail else n - 1
        a, high, b, less = model.predict(live)
        rest = (1 << 12) - high - less
        part = size[:live] >> U64(TOTAL)
        point = np.minimum((code[:live] - low[:live]) // part, U64((1 << TOTAL) - 1)).astype(np.int64)
        first, second = point < high << UNIT, point < high + less << UNIT
        third = owner[np.clip((point - (high + less << UNIT)) // rest, 0, (1 << UNIT) - 1)]
        now = np.where(first, a, np.where(second, b, third))
        begin = np.where(first, 0, np.where(second, high << UNIT, (high + less << UNIT) + start[now] * rest))
        weight = np.where(first, high << UNIT, np.where(second, less << UNIT, width[now] * rest))
        low[:live] += part * begin.astype(U64)
        size[:live] = part * weight.astype(U64)
        _settle(low[:live], size[:live], take)
        model.learn(now)
        steps[t, :live] = now
    ids = steps.T.ravel()[:total] if n > 1 else steps[:total, 0]
    for i in range(n):
        if zlib.crc32(ids[i * BLOCK_IDS:(i + 1) * BLOCK_IDS].astype("<u4").tobytes()) != checks[i]:
            raise ValueError(f"block {i} is damaged")
    return ids


_WORDS: dict[str, bytes] = {}  # ids of the words this worker has met, as little-endian unsigned 16-bit integers


def encode_words(words: list[str], tokenizer) -> list[bytes]:
    """Ids of each word, as little-endian unsigned 16-bit integers.

    Many words are encoded in one string, with ``MARK`` between them, as every call has its cost.
    """
    mark, = tokenizer.encode(MARK, add_special_tokens=False).ids
    clash = [i for i, w in enumerate(words) if MARK in w]
    plain = [w for w in words if MARK not in w] if clash else words
    lines = [f" {MARK} ".join(plain[i:i + 256]) + f" {MARK}" for i in range(0, len(plain), 256)]
    ids = np.array([i for e in tokenizer.encode_batch_fast(lines, add_special_tokens=False) for i in e.ids], "<u2")
    ends, data = (np.flatnonzero(ids == mark) * 2).tolist(), ids.tobytes()
    out = [data[a:b] for a, b in zip([0, *[end + 2 for end in ends]], ends)]
    for i in clash:  # in ascending order, so every word gets its own place
        out.insert(i, np.array(tokenizer.encode(words[i], add_special_tokens=False).ids, "<u2").tobytes())
    return out


def encode_texts(texts: pa.Array, tokenizer) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts, and their number per text.

    The vocabulary's words never reach over white space, so each distinct word is encoded once.
    """
    words = pc.ascii_split_whitespace(texts.cast(pa.large_string()).fill_null(""))
    counts = np.diff(words.offsets.to_numpy())
    coded = words.flatten().dictionary_encode()
    names = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
    new = [w for w in names if w not in _WORDS]
    if len(_WORDS) + len(new) > CACHED_WORDS:
        known = {w: _WORDS[w] for w in names if w in _WORDS}
        _WORDS.clear()
        _WORDS.update(known)
    for i in range(0, len(new), 50_000):
        some = new[i:i + 50_000]
        _WORDS.update(zip(some, encode_words(some, tokenizer)))
    pieces = [_WORDS[w] for w in names]
    size = np.array([len(p) // 2 for p in pieces], np.int64)
    flat, start = np.frombuffer(b"".join(pieces), "<u2"), np.r_[0, np.cumsum(size)]
    which = coded.indices.to_numpy()
    each = size[which]
    upto = np.r_[0, np.cumsum(each)]
    ids = flat[np.arange(upto[-1]) + np.repeat(start[which] - upto[:-1], each)] if len(which) else flat[:0]
    return ids, np.diff(upto[np.r_[0, np.cumsum(counts)]])


def write_ids(docs: DataFrame, path: str, tokenizer_file: str) -> None:
    """Encode the texts and write their ids to the new folder ``path`` in ascending ``doc_id`` order."""
    with open(tokenizer_file, encoding="utf-8") as f:
        model = docs.sparkSession.sparkContext.broadcast(f.read())

    def run(batches):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_str(model.value)
        part, number, first = TaskContext.get().partitionId(), 0, 0
        names, sizes, held, n_bytes = [], [], [], 0

        def record():
            ids = np.concatenate(held)
            return pa.record_batch([[part], [number], [first], pa.array([names]), pa.array([np.concatenate(sizes)]),
                                    [compress(ids)]], names=["part", "number", "first_id", "doc_ids", "n_tokens", "payload"]), len(ids)

        for batch in batches:
            step = max(1, int(len(batch) * (2 << 20) / max(batch.nbytes, 1)))
            for a in range(0, len(batch), step):
                some = batch.slice(a, step)
                ids, n = encode_texts(some.column(1), tokenizer)
                held.append(np.insert(ids, np.cumsum(n), END_ID))
                names += some.column(0).to_pylist()
                sizes.append(n + 1)
                n_bytes += some.nbytes
                if n_bytes > RECORD_BYTES:
                    out, length = record()
                    yield out
                    number, first, names, sizes, held, n_bytes = number + 1, first + length, [], [], [], 0
        if names:
            yield record()[0]

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    (rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(run, "part long, number long, first_id long, doc_ids array<long>, n_tokens array<long>, payload binary")
     .write.parquet(path))


def read_ids(spark: SparkSession, path: str, with_ids: bool = False) -> DataFrame:
    """Decode the files: ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32`` and, if asked for, the ``ids``."""
    def run(batches):
        for batch in batches:
            for i in range(len(batch)):
                row = {c: batch.column(c)[i] for c in batch.schema.names}
                ids, n = decompress(row["payload"].as_py()).astype("<u4"), row["n_tokens"].values.to_numpy()
                edges = np.r_[0, np.cumsum(n)]
                crc = [zlib.crc32(ids[a:b]) for a, b in zip(edges[:-1], edges[1:])]
                columns = [pa.array(np.full(len(n), row["part"].as_py()), pa.int64()), row["doc_ids"].values,
                           pa.array(edges[:-1] + row["first_id"].as_py()), pa.array(n), pa.array(crc, pa.int64())]
                names = ["part", "doc_id", "within", "n_tokens", "ids_crc32"]
                if with_ids:
                    columns.append(pa.ListArray.from_arrays(edges.astype(np.int32), pa.array(ids.astype(np.int32))))
                    names.append("ids")
                yield pa.record_batch(columns, names=names)

    records = spark.read.parquet(path)
    sizes = records.groupBy("part").agg(F.sum(F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, b: a + b)).alias("n"))
    before = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    offsets = sizes.select("part", F.coalesce(before, F.lit(0)).alias("offset"))  # one row per partition written
    rows = records.mapInArrow(run, "part long, doc_id long, within long, n_tokens long, ids_crc32 long"
                              + (", ids array<int>" if with_ids else ""))
    return rows.join(F.broadcast(offsets), "part").select(
        "doc_id", (F.col("offset") + F.col("within")).alias("start"), "n_tokens", "ids_crc32", *["ids"] * with_ids)


def document_ids(spark: SparkSession, base: str, tokenizer_file: str | None = None) -> DataFrame:
    """Write the ids of all documents to files below the shared work folder and report on them from the files."""
    ship_package(spark)
    path = work_dir(spark, "token-files")
    write_ids(documents(spark, base), path, tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return read_ids(spark, path)
