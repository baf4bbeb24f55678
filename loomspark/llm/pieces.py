"""SentencePiece encoding and decoding with a unigram model.

Pieces and scores come from a SentencePiece model file.  A text is encoded as the sequence of
pieces with the largest sum of log scores (Viterbi search over a double-array trie of the
pieces' UTF-8 bytes).  What no piece covers is written as byte pieces.  Spaces become the
marker U+2581, one is put before each text, and decoding takes both back, so every text is
recovered exactly, markers that stood in the text included.

No piece holds a marker after another character, so the best sequence of a text is that of its
space-led words, joined.  Tasks search each distinct word of a batch once, all words at the
same time, with NumPy.

Null texts are encoded as empty ones: no tokens, and the decoded text is empty.  Repeated rows
are encoded alike, and an empty table gives an empty result.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomspark.llm import shingles as sh
from loomspark.llm.common import documents
from loomspark.session import ship_package

MARKER = "▁"
BYTE_PENALTY = 10.0


@dataclass
class Pieces:
    """Double-array trie and the bytes of the pieces, as arrays that tasks share."""
    base: np.ndarray    # offset of a node's children
    check: np.ndarray   # parent of a node
    piece: np.ndarray   # id of the piece that ends at a node, or -1
    score: np.ndarray   # log score by id
    byte_id: np.ndarray  # id of the piece for each byte
    data: np.ndarray    # bytes of all pieces, spaces for markers
    ends: np.ndarray
    longest: int


def double_array(keys: list[tuple[bytes, int]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build the trie of (key, id): the child of ``node`` by byte ``b`` is ``base[node] + b`` if ``check`` there is ``node``."""
    tree: dict = {}
    for key, number in keys:
        node = tree
        for b in key:
            node = node.setdefault(b, {})
        node[-1] = number
    size = 1 << 20
    base, check, piece = np.zeros(size, np.int32), np.full(size, -1, np.int32), np.full(size, -1, np.int32)
    used, todo, low, tail = bytearray(size), [(0, tree)], 1, 1
    used[0] = 1
    while todo:
        at, node = todo.pop()
        piece[at] = node.get(-1, -1)
        children = sorted(b for b in node if b >= 0)
        if not children:
            base[at] = 1
            continue
        low = max(low, tail - 1000)  # looking for gaps further back costs more than it saves
        while used[low]:
            low += 1
        start = max(1, low - children[0])
        while any(used[start + b] for b in children):
            start += 1
        base[at], tail = start, max(tail, start + children[-1])
        for b in children:
            used[start + b] = 1
            check[start + b] = at
            todo.append((start + b, node[b]))
    end = len(used.rstrip(b"\0")) + 256
    return base[:end], check[:end], piece[:end]


def load_pieces(path: str) -> Pieces:
    """Read a model file.  Whole-number scores are merge ranks; they become log scores by Zipf's law."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    n = model.get_piece_size()
    names = [model.id_to_piece(i) for i in range(n)]
    plain = [i for i in range(n) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
    score = np.array([model.get_score(i) for i in range(n)], np.float64)
    if np.all(score == np.round(score)):
        share = 1 / (2.7 - score[plain])
        score[plain] = np.log(share / share.sum())
    byte_id = np.zeros(256, np.int32)
    for i in range(n):
        if model.is_byte(i):
            byte_id[int(names[i][3:5], 16)] = i
    score[byte_id] = score[plain].min() - BYTE_PENALTY
    text = [b""] * n
    for i in plain:
        text[i] = names[i].replace(MARKER, " ").encode()
        if " " in names[i].replace(MARKER, " ").lstrip(" "):
            raise ValueError(f"piece {i} holds a space after another character")
    base, check, piece = double_array([(text[i], i) for i in plain])
    for b in range(256):
        text[byte_id[b]] = bytes([b])
    return Pieces(base, check, piece, score, byte_id, np.frombuffer(b"".join(text), np.uint8),
                  np.r_[0, np.cumsum([len(t) for t in text])], max(map(len, text)))


def best_pieces(lanes: np.ndarray, model: Pieces) -> tuple[np.ndarray, np.ndarray]:
    """Viterbi search in all rows of ``lanes`` (byte strings of one length): ids in a row each, and their numbers."""
    n, length = lanes.shape
    best = np.full((length + 1, n), -np.inf)
    before, chosen = np.zeros((length + 1, n), np.int32), np.zeros((length + 1, n), np.int32)
    best[0] = 0
    for i in range(length):
        byte = model.byte_id[lanes[:, i]]
        value = best[i] + model.score[byte]
        better = value > best[i + 1]
        best[i + 1][better], before[i + 1][better], chosen[i + 1][better] = value[better], i, byte[better]
        rows, node = np.arange(n), np.zeros(n, np.int32)
        for j in range(i, min(length, i + model.longest)):
            child = model.base[node] + lanes[rows, j]
            on = model.check[child] == node
            rows, node = rows[on], child[on]
            if not len(rows):
                break
            piece = model.piece[node]
            value = np.where(piece >= 0, best[i][rows] + model.score[piece], -np.inf)
            better = value > best[j + 1][rows]
            at = rows[better]
            best[j + 1][at], before[j + 1][at], chosen[j + 1][at] = value[better], i, piece[better]
    out, count = np.zeros((n, length), np.int32), np.zeros(n, np.int64)
    at, rows = np.full(n, length), np.arange(n)
    while len(rows):
        out[rows, length - 1 - count[rows]] = chosen[at[rows], rows]
        count[rows] += 1
        at[rows] = before[at[rows], rows]
        rows = rows[at[rows] > 0]
    return out, count


def spread(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Indices start, start + 1, ... of each of the given runs, one after another."""
    total = np.cumsum(counts)
    return np.arange(total[-1] if len(total) else 0) + np.repeat(starts - total + counts, counts)


def encode(data: np.ndarray, ends: np.ndarray, model: Pieces) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts, and the offsets between texts."""
    filled = np.diff(ends) > 0
    # one space before every text that has bytes
    led = np.insert(data[ends[0]:ends[-1]], (ends[:-1] - ends[0])[filled], 0x20)
    edges = ends - ends[0] + np.r_[0, np.cumsum(filled)]
    if not len(led):
        return np.zeros(0, np.int32), np.zeros(len(ends), np.int64)
    cut = np.zeros(len(led), bool)
    cut[edges[:-1][filled]] = True
    space = led == 0x20
    starts = np.flatnonzero(cut | space & ~np.r_[False, space[:-1]])
    size = np.diff(np.r_[starts, len(led)])
    at = np.arange(len(led)) - np.repeat(starts, size)
    value = (led.astype(np.uint64) + np.uint64(1)) * sh.POWERS[at & 255] * ((at >> 8).astype(np.uint64) * np.uint64(2) + np.uint64(1))
    key = sh.mix(np.add.reduceat(value, starts) ^ size.astype(np.uint64))
    _, first, which = np.unique(key, return_index=True, return_inverse=True)
    own = size[first]
    ids, begin, count = [], np.zeros(len(first), np.int64), np.zeros(len(first), np.int64)
    total, order = 0, np.argsort(own, kind="stable")
    for group in np.split(order, np.flatnonzero(np.diff(own[order])) + 1):
        length = own[group[0]]
        lanes = led[starts[first[group]][:, None] + np.arange(length)]
        out, n = best_pieces(lanes, model)
        ids.append(out.ravel())
        begin[group] = total + np.arange(len(group)) * length + length - n
        count[group] = n
        total += out.size
    flat = np.concatenate(ids)[spread(begin[which], count[which])]
    upto = np.r_[0, np.cumsum(count[which])]
    return flat, upto[np.searchsorted(starts, edges)]


def decode(ids: np.ndarray, edges: np.ndarray, model: Pieces) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of the texts of the ids, and the offsets between them."""
    size = np.diff(model.ends)[ids]
    data = model.data[spread(model.ends[ids], size)]
    ends = np.r_[0, np.cumsum(size)][edges]
    filled = np.diff(ends) > 0
    return np.delete(data, ends[:-1][filled]), ends - np.r_[0, np.cumsum(filled)]


def tokenize(docs: DataFrame, model_file: str) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``token_ids`` and ``decoded``, the text that the ids decode to."""
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(load_pieces(model_file))

    def run(batches):
        model = shared.value
        for batch in batches:
            data, ends = sh.utf8(batch.column(1))
            for a, b in sh.chunks(ends):
                ids, edges = encode(data, ends[a:b + 1], model)
                text, cuts = decode(ids, edges, model)
                if not np.array_equal(text, data[ends[a]:ends[b]]):
                    raise ValueError("a text was not recovered from its tokens")
                yield pa.record_batch([
                    batch.column(0)[a:b], pa.array(np.diff(edges)),
                    pa.ListArray.from_arrays(edges.astype(np.int32), pa.array(ids)),
                    pa.StringArray.from_buffers(b - a, pa.py_buffer(cuts.astype(np.int32)), pa.py_buffer(text))],
                    names=["doc_id", "n_tokens", "token_ids", "decoded"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_tokens long, token_ids array<int>, decoded string")


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def tokenized_documents(spark: SparkSession, base: str, model_file: str | None = None) -> DataFrame:
    """Piece ids of every document and the text decoded from them."""
    return tokenize(documents(spark, base), model_file or default_model())
