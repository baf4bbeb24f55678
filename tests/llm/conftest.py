import hashlib
import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, shard string, copy int, n_words string"


@pytest.fixture(scope="session")
def texts():
    """Made-up documents: plain prose, copies, near copies, shared passages and odd rows."""
    rng = random.Random(7)
    words = [hashlib.md5(str(i).encode()).hexdigest()[: 2 + i % 7] for i in range(900)]
    prose = lambda n: " ".join(rng.choice(words) for _ in range(n))
    passage = prose(120)
    out = [prose(rng.randint(25, 160)) + "." for _ in range(60)]
    out += [out[0], out[0], out[1] + " " + prose(1), out[2].replace(" ", "\n", 3), out[3] + "\n" + passage, passage + " " + out[4]]
    out += [None, "", " \n\t ", "a", "äöü ▁ 漢字 😀", "no-space-" * 120, "again and again " * 90, "$$$ ### %%% " * 40, prose(9000)]
    return out


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts as a table with null ids, languages and sources, repeated rows and columns with common names."""
    rows = [(i, t, "en" if i % 5 else None, f"s{i % 3}" if i % 7 else None, len(t or ""), "x", 3, "y") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + rows[:1], SCHEMA).repartition(5)


@pytest.fixture(scope="session")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)
