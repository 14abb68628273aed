"""Removed bytes against looking up every string."""

import random
from collections import Counter

import pytest

from ingestkit.llm.repeats import remove_repeats


def brute(texts, length):
    """Kept bytes and removed stretches of each text."""
    datas = [(text or "").encode() for text in texts]
    seen = Counter(data[i : i + length] for data in datas for i in range(len(data) - length + 1))
    for data in datas:
        gone = [False] * len(data)
        for i in range(len(data) - length + 1):
            if seen[data[i : i + length]] > 1:
                gone[i : i + length] = [True] * length
        edges = [i for i in range(len(data) + 1) if (i < len(data) and gone[i]) != (i > 0 and gone[i - 1])]
        yield bytes(b for b, x in zip(data, gone) if not x), edges[::2], edges[1::2]


def made_up_texts(rng):
    word = lambda n: "".join(rng.choice("abcdefgh é") for _ in range(n))
    passages = [word(n) for n in (150, 199, 200, 201, 230, 260, 420, 700)]
    texts = [None, "", "short", "x" * 1500, "ab" * 400, "xy" * 120, "é" * 99, "é" * 100]
    for _ in range(160):
        parts = [rng.choice(passages) if rng.random() < 0.6 else word(rng.randrange(300)) for _ in range(rng.randrange(1, 5))]
        texts.append("".join(parts))
    for base in (word(1800), word(1200)):  # near copies: one character in about 180 differs
        for _ in range(12):
            texts.append("".join(rng.choice("XYZ") if rng.random() < 1 / 180 else c for c in base))
    return texts + texts[10:14] + [texts[12][:-1], texts[12][1:]]


@pytest.mark.parametrize("seed", [1, 2])
def test_removed_bytes_equal_a_full_lookup(spark, seed):
    texts = made_up_texts(random.Random(seed))
    docs = spark.createDataFrame([(i, x, 0) for i, x in enumerate(texts)], "doc_id long, text string, removed int")
    got = {r.doc_id: (bytes(r.removed.kept), r.removed.starts, r.removed.ends) for r in remove_repeats(docs).collect()}
    for i, want in enumerate(brute(texts, 200)):
        assert got[i] == want, i


def test_repeated_rows_null_keys_and_no_rows(spark):
    text = "".join(chr(97 + i * i % 23) + str(i) for i in range(200))
    docs = spark.createDataFrame([(None, text), (1, text), (1, text), (2, text[:150])], "doc_id long, text string")
    out = [(r.doc_id, len(r.removed.kept)) for r in remove_repeats(docs).collect()]
    assert sorted(out, key=str) == sorted([(None, 0), (1, 0), (1, 0), (2, 150)], key=str)
    assert remove_repeats(docs.limit(0)).count() == 0
