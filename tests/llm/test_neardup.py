"""Near duplicates against comparing every pair."""

import random

from ingestkit.llm import neardup
from ingestkit.llm.components import connected_components
from ingestkit.llm.neardup import near_duplicates


def shingle_set(text, size):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    if len(words) <= size:
        return frozenset([tuple(words)] if words else [])
    return frozenset(tuple(words[i : i + size]) for i in range(len(words) - size + 1))


def smallest(links, nodes):
    """The smallest node that each node reaches."""
    root = {x: x for x in nodes}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {x: find(x) for x in nodes}


def compared(rows, size, percent=80):
    sets = {key: shingle_set(text, size) for key, text in rows}
    keys = sorted(sets)
    links = [
        (a, b)
        for i, a in enumerate(keys)
        for b in keys[:i]
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    ]
    return {key: (len(sets[key]), part) for key, part in smallest(links, keys).items()}


def made_up_documents():
    """Copies of a few texts with a growing number of changed words, and odd rows."""
    rng = random.Random(4)
    rows = []
    for base in range(6):
        words = [f"w{rng.randrange(3000)}" for _ in range(120)]
        for _ in range(25):
            copy = list(words)
            for _ in range(rng.randrange(9)):
                copy[rng.randrange(120)] = f"x{rng.randrange(99999)}"
            rows.append(" ".join(copy))
    rows += ["", None, " \n ", "one", "ONE", "one two", "Two One", "one\ttwo", "É a", "é a", "word " * 9000]
    rows += [rows[0], rows[0].upper(), " ".join(str(i) for i in range(40_000))]
    order = list(range(len(rows)))
    rng.shuffle(order)
    return [(key * 7, rows[i]) for key, i in enumerate(order)]


def test_components_equal_comparing_all_pairs(spark):
    rows = made_up_documents()
    docs = spark.createDataFrame([(*r, True) for r in rows], "doc_id long, text string, kept boolean")
    for size in (2, 5):
        want = compared(rows, size)
        out = near_duplicates(docs, shingle=size).collect()
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in out} == want
        assert all(r.kept == (r.doc_id == r.component_id) for r in out)


def test_large_buckets_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(neardup, "CROWD", 3)
    monkeypatch.setattr(neardup, "BLOCK_CHARS", 4000)
    rows = made_up_documents()
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    out = near_duplicates(docs, shingle=2).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in out} == compared(rows, 2)


def test_null_keys_repeated_rows_and_no_rows(spark):
    text = "a b c d e f g h"
    docs = spark.createDataFrame([(None, text), (3, text), (3, text), (2, text), (4, None)], "doc_id long, text string")
    out = sorted((str(r.doc_id), str(r.component_id), r.kept) for r in near_duplicates(docs).collect())
    assert [x for x in out if x[0] != "None"] == [("2", "2", True), ("3", "2", False), ("3", "2", False), ("4", "4", True)]
    assert [x[2] for x in out if x[0] == "None"] == [True]
    assert near_duplicates(docs.limit(0)).count() == 0


def test_connected_components(spark):
    rng = random.Random(9)
    chain = [(i, i + 1) for i in range(100, 140)]
    hub = [(7, i) for i in range(200, 400)]
    loose = [(rng.randrange(1000, 1400), rng.randrange(1000, 1400)) for _ in range(260)]
    links = chain + hub + loose + [(5, 5), (141, 100), (141, 100)]
    nodes = {x for a, b in links if a != b for x in (a, b)}
    out = connected_components(spark.createDataFrame([*links, (None, 1), (None, None)], "a long, b long")).collect()
    assert sorted((r.node, r.component) for r in out) == sorted(smallest(links, nodes | {5}).items() - {(5, 5)})
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
