"""Alignment of the tokens that two tokenizers give the same texts.

Tokenizer A is a byte-level file of the ``tokenizers`` library, B a ``sentencepiece`` model.  Both
get a text with one space before it.  Their tokens cover the same bytes, so

* a link joins an A token and a B token whose byte ranges overlap,
* a cut is a byte where both end a token; cuts divide the tokens into groups.

Tasks merge the two token sequences of all documents of a block in lockstep: one NumPy vector
holds the current A and B token of every document, each step emits one link for each, and cuts
where both tokens end, then moves on the token that ends first.  Finished documents are taken
out.  A long text gets several places in the vector, each starting at a cut.

How many documents hold a pair of ids linked is counted over the whole corpus.  Blocks ask for
each of their different pairs once, so neither texts nor links are shuffled.

A null or empty text has no tokens, nor has a text that either tokenizer does not give back
byte by byte: such documents have zeros and an empty hash.  Repeated rows count as often as they
occur; an empty table gives an empty result.  A task holds the tokens of one block, or of one
text if that is longer: about 100 bytes of memory for each byte of text.
"""

from __future__ import annotations

import hashlib
import json
import os
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomspark.llm import shingles as sh
from loomspark.llm.common import documents, saved
from loomspark.llm.pieces import MARKER, spread
from loomspark.session import ship_package

BLOCK_BYTES = 3 << 20
FILE_BLOCKS = 4
LANE_TOKENS = 1024
#: how a byte-level vocabulary divides texts before it merges bytes
WORD = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: first bytes of white space beyond ASCII, and of many other characters
WIDE_SPACE = np.isin(np.arange(256), [0xC2, 0xE1, 0xE2, 0xE3])


class Vocabulary:
    """The bytes of every token of a tokenizer, and a way to encode many strings."""

    def __init__(self, tokens: list[bytes], encode):
        self.encode = encode
        self.data = np.frombuffer(b"".join(tokens), np.uint8)
        self.ends = np.r_[0, np.cumsum([len(t) for t in tokens])]
        self.size = np.diff(self.ends)


def byte_level(model: str) -> Vocabulary:
    """A byte-level vocabulary whose ids are in the order of its merges; special tokens inside texts are ordinary text.

    ``tiktoken`` encodes with it, which gives the ids of ``tokenizers`` in a fifth of the time.
    """
    import tiktoken

    # printable bytes stand for themselves, the others for the characters from 256 on
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
    settings = json.loads(model)
    special = {t["id"] for t in settings["added_tokens"]}
    tokens = {i: bytes(map(byte.get, name)) for name, i in settings["model"]["vocab"].items() if i not in special}
    ranks = tiktoken.Encoding("bytes", pat_str=WORD, mergeable_ranks={t: i for i, t in tokens.items()}, special_tokens={})
    return Vocabulary([tokens.get(i, b"") for i in range(max(tokens) + 1)], lambda texts: list(map(ranks.encode_ordinary, texts)))


def sentence_pieces(model: bytes) -> Vocabulary:
    """A SentencePiece vocabulary, which puts the space before a text itself."""
    from sentencepiece import SentencePieceProcessor

    pieces = SentencePieceProcessor(model_proto=model)
    names = [pieces.id_to_piece(i) for i in range(pieces.get_piece_size())]
    return Vocabulary([bytes([int(name[3:5], 16)]) if pieces.is_byte(i) else name.replace(MARKER, " ").encode()
                       for i, name in enumerate(names)], lambda texts: pieces.encode([t[1:] for t in texts], num_threads=1))


def word_starts(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Where texts and their words start: at single spaces that lead a visible character.

    No token of either tokenizer reaches over such a place.
    """
    space = data == 0x20
    lead = space.copy()
    lead[1:] &= ~space[:-1]
    lead[:-1] &= (data[1:] > 0x20) & ~WIDE_SPACE[data[1:]]
    lead[-1:] = False
    lead[ends[:-1][np.diff(ends) > 0]] = True
    return np.flatnonzero(lead)


def encoded(words: pa.Array, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids of all words, the offsets between words, and which words their tokens give back."""
    ids = vocabulary.encode(words.to_numpy(zero_copy_only=False).tolist())
    edges = np.r_[0, np.cumsum(np.fromiter(map(len, ids), np.int64, len(ids)))]
    flat = np.fromiter(chain.from_iterable(ids), np.int64, edges[-1])
    size = vocabulary.size[flat]
    made = vocabulary.data[spread(vocabulary.ends[flat], size)]
    data, ends = sh.utf8(words)
    upto = np.r_[0, np.cumsum(size)][edges]
    right = np.diff(ends) == np.diff(upto)
    if not right.all():  # leave out what cannot match
        made, data = made[np.repeat(right, np.diff(upto))], data[np.repeat(right, np.diff(ends))]
    wrong = np.flatnonzero(made != data)
    right[np.flatnonzero(right)[np.searchsorted(np.cumsum(np.diff(ends)[right]), wrong, "right")]] = False
    return flat, edges, right


def lockstep(end_a: np.ndarray, end_b: np.ndarray, at_a: np.ndarray, at_b: np.ndarray, stop_a: np.ndarray):
    """Merge token sequences from the places (``at_a``, ``at_b``) until ``stop_a``, all at the same time.

    Returns the linked places in A and in B, and the last places in A and in B of each group, in order.
    """
    links_a, links_b, cuts_a, cuts_b = [at_a[:0]], [at_b[:0]], [at_a[:0]], [at_b[:0]]
    while len(at_a):
        byte_a, byte_b = end_a[at_a], end_b[at_b]
        links_a.append(at_a)
        links_b.append(at_b)
        cut = byte_a == byte_b
        cuts_a.append(at_a[cut])
        cuts_b.append(at_b[cut])
        at_a, at_b = at_a + (byte_a <= byte_b), at_b + (byte_b <= byte_a)
        live = at_a < stop_a
        if not live.all():
            at_a, at_b, stop_a = at_a[live], at_b[live], stop_a[live]
    return np.concatenate(links_a), np.concatenate(links_b), np.sort(np.concatenate(cuts_a)), np.sort(np.concatenate(cuts_b))


def decimals(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The digits of 0 to n - 1 in a row each, with room for one more character, and their numbers."""
    texts = np.array([str(i) for i in range(n)], "S")
    digits = texts.view(np.uint8).reshape(n, -1)
    return np.pad(digits, ((0, 0), (0, 1))), (digits > 0).sum(axis=1)


def group_hashes(ids_a, ids_b, cuts_a, cuts_b, docs_b, digits, length) -> list[str]:
    """SHA-256 of every document's groups, written as ``a1,a2|b1;a3|b2,b3``; ``docs_b`` are the offsets of documents in B."""
    n_a, n_b = np.diff(np.r_[-1, cuts_a]), np.diff(np.r_[-1, cuts_b])
    before = np.r_[0, np.cumsum(n_a + n_b)[:-1]]
    ids = np.zeros(len(ids_a) + len(ids_b), np.int64)
    ids[spread(before, n_a)], ids[spread(before + n_a, n_b)] = ids_a, ids_b
    mark = np.full(len(ids), ord(","), np.uint8)
    mark[before + n_a - 1], mark[before + n_a + n_b - 1] = ord("|"), ord(";")
    rows = digits[ids]
    rows[np.arange(len(ids)), length[ids]] = mark
    text = rows[rows > 0].tobytes()
    upto = np.r_[0, np.cumsum(length[ids] + 1)][np.r_[0, np.cumsum(n_a + n_b)]]
    edges = upto[np.searchsorted(np.r_[0, np.cumsum(n_b)], docs_b)]
    return [hashlib.sha256(text[a:b - 1]).hexdigest() if b > a else "" for a, b in zip(edges[:-1].tolist(), edges[1:].tolist())]


def align_block(texts: pa.Array, a: Vocabulary, b: Vocabulary, digits: np.ndarray, length: np.ndarray) -> dict:
    """Links and groups of all texts, each led by a space, as columns of one value per text and per pair of ids.

    ``pair_at`` and ``times`` list the different linked pairs of every text, ``n_pairs`` of them.
    """
    data, ends = sh.utf8(texts)
    data, ends = data[ends[0]:ends[-1]], ends - ends[0]
    starts = word_starts(data, ends)
    offsets = np.r_[starts, len(data)].astype(np.int64)
    coded = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(data)).dictionary_encode()
    which = coded.indices.to_numpy()
    own_a, edges_a, right_a = encoded(coded.dictionary, a)
    own_b, edges_b, right_b = encoded(coded.dictionary, b)
    # texts with a word that is not given back have no tokens
    doc = np.searchsorted(ends, starts, "right") - 1
    whole = np.bincount(doc[~(right_a & right_b)[which]], minlength=len(texts)) == 0
    which, doc = which[whole[doc]], doc[whole[doc]]
    n_a, n_b = np.diff(edges_a)[which], np.diff(edges_b)[which]
    ids_a, ids_b = own_a[spread(edges_a[which], n_a)], own_b[spread(edges_b[which], n_b)]
    upto_a, upto_b = np.r_[0, np.cumsum(n_a)], np.r_[0, np.cumsum(n_b)]
    first = np.searchsorted(doc, np.arange(len(texts) + 1))
    docs_a, docs_b = upto_a[first], upto_b[first]

    lane = (upto_a[:-1] - docs_a[doc]) // LANE_TOKENS
    begin = np.flatnonzero(np.r_[True, (lane[1:] != lane[:-1]) | (doc[1:] != doc[:-1])][:len(lane)])
    links_a, links_b, cuts_a, cuts_b = lockstep(np.cumsum(a.size[ids_a]), np.cumsum(b.size[ids_b]), upto_a[begin], upto_b[begin],
                                                upto_a[np.r_[begin[1:], len(lane)]] if len(begin) else begin)
    of_link = np.repeat(np.arange(len(texts)), np.diff(docs_a))[links_a]
    pairs, at = np.unique(ids_a[links_a] << 32 | ids_b[links_b], return_inverse=True)
    found, times = np.unique(of_link * max(len(pairs), 1) + at, return_counts=True)
    pair_at = found % max(len(pairs), 1)
    return {"n_a": np.diff(docs_a), "n_b": np.diff(docs_b), "n_groups": np.diff(np.searchsorted(cuts_a, docs_a)),
            "n_links": np.bincount(of_link, minlength=len(texts)),
            "groups_sha256": group_hashes(ids_a, ids_b, cuts_a, cuts_b, docs_b, digits, length),
            "n_pairs": np.bincount(found // max(len(pairs), 1), minlength=len(texts)),
            "pair_at": pair_at.astype(np.int32), "times": times.astype(np.int32),
            "pair": pairs, "n_docs": np.bincount(pair_at, minlength=len(pairs))}


BLOCK = ("block long, doc_id array<long>, n_a array<long>, n_b array<long>, n_groups array<long>, n_links array<long>, "
         "groups_sha256 array<string>, n_pairs array<long>, pair_at array<int>, times array<int>, pair array<long>, n_docs array<long>")
RESULT = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]


def aligned_blocks(docs: DataFrame, a_file: str, b_file: str) -> DataFrame:
    """Align all texts and write one row per block of documents."""
    with open(a_file, encoding="utf-8") as f, open(b_file, "rb") as g:
        models = docs.sparkSession.sparkContext.broadcast((f.read(), g.read()))

    def run(batches):
        a, b = byte_level(models.value[0]), sentence_pieces(models.value[1])
        digits, length = decimals(max(len(a.size), len(b.size)))
        block, held, n_bytes = TaskContext.get().partitionId() << 32, [], 0

        def record():
            rows = pa.Table.from_batches(held).combine_chunks()
            out = align_block(rows["led"].chunk(0), a, b, digits, length)
            return pa.record_batch([[block], *[pa.array([v]) for v in (rows["doc_id"].to_pylist(), *out.values())]],
                                   names=["block", "doc_id", *out])

        for batch in batches:
            _, ends = sh.utf8(batch.column(1))
            for i, j in sh.chunks(ends):
                held.append(batch.slice(i, j - i))
                n_bytes += int(ends[j] - ends[i])
                if n_bytes >= BLOCK_BYTES:
                    yield record()
                    block, held, n_bytes = block + 1, [], 0
        if held:
            yield record()

    led = F.when(F.length("text") > 0, F.concat(F.lit(" "), "text")).otherwise("")
    return saved(docs.select(F.col("doc_id").cast("long"), led.alias("led")).mapInArrow(run, BLOCK), "aligned-blocks", FILE_BLOCKS)


def pair_counts(blocks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Each block's different pairs, and for each pair of the corpus: ``n_docs`` that link it, and whether it is ``best``.

    A pair is best if no other B id is linked to its A id in more documents.
    """
    pairs = blocks.select("block", F.explode(F.arrays_zip("pair", "n_docs")).alias("p")).select(
        F.col("block").alias("of"), "p.pair", "p.n_docs")
    counts = saved(pairs.groupBy("pair").agg(F.sum("n_docs").alias("n_docs")), "pair-counts")
    a = F.shiftright("pair", 32)
    top = counts.groupBy(a.alias("a")).agg(F.max("n_docs").alias("top"))  # at most one row per id of A
    return pairs.select("of", "pair"), counts.join(F.broadcast(top), a == F.col("a")).select(
        "pair", "n_docs", (F.col("n_docs") == F.col("top")).alias("best"))


def align(docs: DataFrame, a_file: str, b_file: str) -> DataFrame:
    """One row per document: numbers of tokens, groups and links, and how common its linked pairs are in the corpus.

    ``n_best`` counts the links whose pair is the commonest of its A id, and ``count_sum`` adds up
    over all links how many documents hold their pair.
    """
    ship_package(docs.sparkSession)
    blocks = aligned_blocks(docs, a_file, b_file)
    pairs, counts = pair_counts(blocks)

    def run(block: pa.Table, table: pa.Table) -> pa.Table:
        row = {c: block[c].chunk(0).values for c in block.column_names if c != "block"}
        order = np.argsort(table["pair"].to_numpy())
        count, best = table["n_docs"].to_numpy()[order], table["best"].to_numpy()[order]
        at, times = row["pair_at"].to_numpy(), row["times"].to_numpy()
        edges = np.r_[0, np.cumsum(row["n_pairs"].to_numpy())]
        over = lambda values: np.diff(np.r_[0, np.cumsum(values[at] * times)][edges])
        row |= {"n_best": over(best.astype(np.int64)), "count_sum": over(count)}
        return pa.table([row[c] for c in RESULT], names=RESULT)

    return blocks.drop("pair", "n_docs").groupBy("block").cogroup(pairs.join(counts, "pair").groupBy("of")).applyInArrow(
        run, "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string")


def document_alignments(spark: SparkSession, base: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Align the byte-level and the piece tokens of every document."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return align(documents(spark, base), os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
