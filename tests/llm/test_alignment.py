"""Aligned tokens of two tokenizers against comparing every pair of byte ranges."""

import collections
import hashlib
import os

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loomspark.llm import alignment


@pytest.fixture(scope="module")
def files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


@pytest.fixture(scope="module")
def libraries(files):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    a = Tokenizer.from_file(files[0])
    a.encode_special_tokens = True
    return a, SentencePieceProcessor(model_file=files[1])


def tokens(text, libraries, a_bytes):
    """(id, first byte, end byte) of all tokens of either library, none if the text does not come back."""
    if not text:
        return [], []
    a, b = libraries
    coded = [[(i, a_bytes[i]) for i in a.encode(" " + text, add_special_tokens=False).ids],
             [(i, bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()) for i in b.encode(text)]]
    out = []
    for side in coded:
        if b"".join(data for _, data in side) != (" " + text).encode():
            return [], []
        at, spans = 0, []
        for i, data in side:
            spans.append((i, at, at + len(data)))
            at += len(data)
        out.append(spans)
    return out


def plain_alignment(texts, libraries, a_bytes):
    links, groups, sizes = [], [], []
    for text in texts:
        a, b = tokens(text, libraries, a_bytes)
        links.append([(x[0], y[0]) for x in a for y in b if x[1] < y[2] and y[1] < x[2]])
        parts, begin = [], 0
        for end in sorted({x[2] for x in a} & {y[2] for y in b}):
            parts.append("|".join(",".join(str(x[0]) for x in side if begin <= x[1] < end) for side in (a, b)))
            begin = end
        groups.append(parts)
        sizes.append((len(a), len(b)))
    count = collections.Counter(pair for each in links for pair in set(each))
    top = collections.defaultdict(int)
    for (a, _), n in count.items():
        top[a] = max(top[a], n)
    return [(*size, len(g), len(each), sum(count[p] == top[p[0]] for p in each), sum(count[p] for p in each),
             hashlib.sha256(";".join(g).encode()).hexdigest() if g else "") for size, g, each in zip(sizes, groups, links)]


@pytest.mark.parametrize("lane", [3, 1024])
def test_alignment_equals_plain_version(spark, docs, texts, empty, files, libraries, lane, monkeypatch):
    monkeypatch.setattr(alignment, "LANE_TOKENS", lane)
    a = alignment.byte_level(open(files[0], encoding="utf-8").read())
    a_bytes = [a.data[i:j].tobytes() for i, j in zip(a.ends[:-1], a.ends[1:])]
    # made-up texts with special tokens, byte pieces and a marker that does not come back
    more = ["a<|endoftext|> b <s> </s> <0x41>", "x ▁y", "two  spaces  　 wide \t\n tabs ", " ", "it's  \x00 odd"]
    short = [t for t in texts if len(t or "") < 3000]
    rows = [(i, t, "c") for i, t in enumerate(short + more)]
    df = spark.createDataFrame(rows, "doc_id long, text string, block string").repartition(3)
    got = {r[0]: (*r[1:7], r[7]) for r in alignment.align(df, *files).collect()}
    assert [got[i] for i in range(len(rows))] == plain_alignment(short + more, libraries, a_bytes)
    assert alignment.align(empty, *files).count() == 0
    assert alignment.align(docs, *files).count() == docs.count()


def test_files_of_blocks_stay_small(spark, docs, files, monkeypatch):
    monkeypatch.setattr(alignment, "BLOCK_BYTES", 1)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 5)
    try:
        blocks = alignment.aligned_blocks(docs.coalesce(1), *files)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    rows = [r["count"] for r in blocks.groupBy("_metadata.file_path").count().collect()]
    assert max(rows) == alignment.FILE_BLOCKS and sum(rows) > 2 * alignment.FILE_BLOCKS


@pytest.fixture(scope="module")
def vocabularies(files):
    return alignment.byte_level(open(files[0], encoding="utf-8").read()), alignment.sentence_pieces(open(files[1], "rb").read())


@settings(max_examples=200, deadline=None)
@given(text=st.text(st.sampled_from("ab'sé漢 \n\t 　 \x1c\x85▁.1😀"), max_size=25) | st.text(max_size=40))
def test_words_are_encoded_as_within_their_text(text, vocabularies, libraries):
    data, ends = alignment.sh.utf8(pa.array([" " + text]))
    starts = [*alignment.word_starts(data, ends).tolist(), len(data)]
    words = [data[i:j].tobytes().decode() for i, j in zip(starts[:-1], starts[1:])]
    a, b = ([i for ids in v.encode(words) for i in ids] for v in vocabularies)
    assert a == libraries[0].encode(" " + text, add_special_tokens=False).ids
    if text:
        assert b == libraries[1].encode(text)
