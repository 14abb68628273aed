"""Winnowing marks against choosing them window by window."""

import random

from ingestkit.llm.grams import window_ids
from ingestkit.llm.winnowing import compare_texts, likeness, marks

import numpy as np


def chosen(text, gram, window):
    """Positions of the smallest hash of every window, rightmost on ties."""
    units = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    hashes = [int(x) >> 32 for x in window_ids(units, min(gram, len(units)))[0]]
    found = set()
    for start in range(max(1, len(hashes) - window + 1)):
        part = hashes[start : start + window]
        found.add(start + max(i for i, x in enumerate(part) if x == min(part)))
    return sorted(found)


def test_marks_equal_choosing_window_by_window():
    rng = random.Random(1)
    texts = ["a", "ab" * 90, "é✓𝄞" * 40, "".join(rng.choice("abc ") for _ in range(700)), "x" * 300]
    for text in texts:
        for gram, window in ((1, 1), (5, 7), (24, 64)):
            assert marks(text, gram, window)[1].tolist() == chosen(text, gram, window)


def test_a_shared_passage_is_found():
    rng = random.Random(2)
    word = lambda n: "".join(rng.choice("abcdefghij ") for _ in range(n))
    for _ in range(30):
        passage = word(87)
        a, b = marks(word(rng.randrange(300)) + passage + word(50)), marks(word(90) + passage + word(rng.randrange(300)))
        assert set(a[0].tolist()) & set(b[0].tolist())


def test_columns_and_odd_texts(spark):
    rows = [(1, None, ""), (2, "", None), (3, "short", "short"), (4, "x " * 50_000, "x " * 50_000), (5, "one text", "other")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, other string")
    out = {r.doc_id: r.winnowed for r in compare_texts(docs, "text", ["other"]).collect()}
    assert [out[i].near_other for i in range(1, 6)] == [1.0, 1.0, 1.0, 1.0, 0.0]
    assert out[1].fingerprint == out[2].fingerprint == ""
    assert out[4].fingerprint == out[4].other_fingerprint
    assert compare_texts(docs.limit(0)).count() == 0
    assert likeness(np.array([1, 1, 2]), np.array([2, 3])) == 1 / 3
