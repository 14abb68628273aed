"""Repetition scores against plain counting."""

from collections import Counter

import pytest

from ingestkit.llm.quality import repetition, with_repetition

TEXTS = [
    None,
    "",
    " \n\t ",
    "one",
    "a b a b a b a b",
    "a line\n\na line\na line \n\nother # * |",
    "naïve café — ✓ " * 3,
    "\u00a0 no break space \u2003 is a word",
    " ".join(f"w{i}" for i in range(60)),
    " ".join(f"w{i % 40}" for i in range(80)),
    "x" * 100_000,
    " ".join(str(i) for i in range(30_000)),
]


def counted(text):
    words = (text or "").encode().split()
    windows = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    inside = {i + j for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for j in range(3)}
    lines = [x for x in (text or "").split("\n") if x.encode().split()]
    return (
        len(words),
        sum(len(w.decode()) for w in words),
        sum(c in "#*$%&|<>" for c in text or ""),
        len(lines) - len(set(lines)),
        len(inside),
    )


@pytest.mark.parametrize("text", TEXTS)
def test_counts_equal_plain_counting(text):
    assert repetition(text, {5: 0.15})[:5] == counted(text)


def test_verdicts():
    plain = " ".join(f"w{i}" for i in range(100))
    phrase = " ".join(f"p{i}" for i in range(12))
    limits = {5: 0.15, 10: 0.10}
    assert repetition(plain, limits)[-2:] == (False, True)
    assert repetition("w " * 100, limits)[-2:] == (True, False)
    assert repetition(plain[:80], limits)[-2:] == (True, False)
    # the phrase comes three more times: over 15 % of the text, under half of its words
    assert repetition(f"{plain} {phrase} x {phrase} y {phrase} z {phrase}", limits)[-2:] == (False, False)


def test_column_keeps_rows_and_replaces_a_clashing_name(spark):
    rows = [(i, text, "mine") for i, text in enumerate(TEXTS)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, repetition string")
    found = with_repetition(docs).select("doc_id", "repetition.*").collect()
    assert len(found) == len(rows)
    for row in found:
        assert tuple(row[1:6]) == counted(TEXTS[row.doc_id])
    assert with_repetition(docs.limit(0)).count() == 0
