"""Exact duplicates against grouping the texts themselves."""

import hashlib
from collections import defaultdict

from ingestkit.llm.exactdup import exact_duplicates

UPPER = {ord(c): c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}

#: Made-up texts: lengths around the block size, changes in the first and last
#: block, letters outside A-Z in two cases, empty and null texts, repeated keys.
ROWS = [
    (1, "a" * 64), (2, "a" * 63), (3, "a" * 65), (4, "A" * 64), (5, "a" * 64 + "b"), (6, "b" + "a" * 64),
    (7, "Élan"), (8, "élan"), (9, "ÉLAN"), (10, ""), (11, None), (12, " "), (13, "x" * 150 + "y"),
    (14, "x" * 151), (15, "x" * 150 + "Y"), (15, "x" * 150 + "y"), (None, "a" * 64), (None, "only"),
    (None, "only"), (20, "ab" * 24), (21, "ab" * 16), (22, "a\x00b"), (23, "a\x00B"), (23, "other"),
]


def grouped(rows):
    """Every row's group, found by the whole text."""
    groups = defaultdict(list)
    for key, text in rows:
        groups[(text or "").translate(UPPER)].append(key)
    found = []
    for text, keys in groups.items():
        keep = max((k for k in keys if k is not None), default=None)
        digest = hashlib.sha256(text.encode()).hexdigest()
        found += [(key, keep, len(keys), digest) for key in keys]
    return sorted(found, key=str)


def check(spark, rows, block):
    docs = spark.createDataFrame([(k, t, "x", 1) for k, t in rows], "doc_id long, text string, name string, label int")
    found = exact_duplicates(docs, block=block).collect()
    assert sorted([(r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in found], key=str) == grouped(rows)
    kept = [r for r in found if r.kept]
    assert len(kept) == len({r.text_sha256 for r in found})
    assert all(r.doc_id == r.keep_id for r in kept)


def test_small_blocks_give_the_groups_of_whole_texts(spark):
    check(spark, ROWS, block=16)


def test_whole_texts_in_one_block(spark):
    check(spark, ROWS, block=4096)


def test_a_group_with_most_rows(spark):
    check(spark, [(i, "The same " * 9) for i in range(300)] + [(i, f"own {i}") for i in range(300, 350)], block=16)


def test_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert exact_duplicates(docs).collect() == []
