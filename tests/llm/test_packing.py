"""Packed sequences: whole, gapless, and as few as with placing every piece by itself."""

import bisect
import collections
import os
import random
import zlib

import numpy as np
import pytest

from loomspark.llm import packing
from loomspark.llm.common import saved
from loomspark.session import ship_package


def best_fit(lengths, capacity):
    """Number of sequences when every piece, longest first, goes where it leaves the smallest gap."""
    gaps = []
    for length in sorted(lengths, reverse=True):
        at = bisect.bisect_left(gaps, length)
        bisect.insort(gaps, (gaps.pop(at) if at < len(gaps) else capacity) - length)
    return len(gaps)


@pytest.mark.parametrize("seed", range(40))
def test_plan_is_whole_and_tight(seed):
    rng = random.Random(seed)
    capacity = rng.choice([10, 60, 4096])
    share = lambda: rng.choice([rng.random() ** 3, rng.random(), 0.35, 0.5, 1 / 3])
    lengths = [min(capacity, max(1, int(share() * capacity))) for _ in range(rng.choice([1, 20, 2000]))]
    counts, filled = collections.Counter(lengths), collections.defaultdict(list)
    for length, n in counts.items():
        runs = [r for r in packing.plan(counts, capacity) if r[0] == length]
        for rank in range(n):
            _, begin, first, each, offset = runs[bisect.bisect_right([r[1] for r in runs], rank) - 1]
            filled[first + (rank - begin) // each].append((offset + (rank - begin) % each * length, length))
    for pieces in filled.values():
        ends = np.cumsum([length for _, length in sorted(pieces)])
        assert [at for at, _ in sorted(pieces)] == [0, *ends[:-1]] and ends[-1] <= capacity
    assert len(filled) <= best_fit(lengths, capacity) * 1.02 + 1


def test_sequences_hold_every_id_once(spark, docs, texts, empty):
    from tokenizers import Tokenizer

    ship_package(spark)
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    special = "a<|endoftext|>b <|startoftext|> c"  # made up
    more = docs.union(docs.limit(1).selectExpr("9999L", f"'{special}'", *docs.columns[2:]))
    pieces = saved(packing.cut(more, file, 256, with_ids=True), "pieces")
    packed = packing.pack(pieces, 256)
    rows, ids = packed.collect(), {r.sequence_id: r.ids for r in packing.sequences(packed).collect()}
    assert len(rows) == pieces.count() and max(map(len, ids.values())) <= 256
    assert sum(map(len, ids.values())) == sum(r.length for r in rows)
    whole, parts = collections.defaultdict(list), {}
    for r in rows:
        part = parts[r.doc_id, r.piece] = ids[r.sequence_id][r.offset:r.offset + r.length]
        assert part == r.ids and r.ids_crc32 == zlib.crc32(np.array(part, "<u4").tobytes()) and r.start == 256 * r.piece
    for (doc_id, _), part in sorted(parts.items()):
        whole[doc_id] += part
    tokenizer = Tokenizer.from_file(file)
    for i, text in [*enumerate(texts), (9999, special)]:
        want = [*tokenizer.encode(text or "", add_special_tokens=False).ids, packing.END_ID]
        assert whole[i] == want
    assert packing.pack(saved(packing.cut(empty, file), "pieces")).count() == 0
