"""Collocations against counting every phrase in every text."""

import random
import re
import tracemalloc
from collections import Counter
from pathlib import Path

import pyarrow as pa

from ingestkit.llm import phrases
from ingestkit.llm.phrases import collocations

UPPER = {ord(c): c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}


def counted(rows, longest, least, inside, top):
    counts, totals = Counter(), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\n-\r]", (text or "").translate(UPPER)):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang] += len(words)
            for size in range(1, longest + 1):
                counts.update((lang, tuple(words[i : i + size])) for i in range(len(words) - size + 1))
    found = {}
    for (lang, words), a in counts.items():
        if len(words) < 2 or a < least:
            continue
        inner = any(
            100 * n >= inside * a and n >= least and len(other) > len(words)
            and any(other[i : i + len(words)] == words for i in range(len(other)))
            for (where, other), n in counts.items()
            if where == lang
        )
        cuts = []
        for k in range(1, len(words)):
            l, r = counts[lang, words[:k]], counts[lang, words[k:]]
            cuts.append((1_000_000 * a * a // (l * r), k, l, r))
        if not inner:
            score, _, l, r = min(cuts)
            found.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), l, r))
    return [
        (lang, i, phrase.decode(), -a, l, r, totals[lang], -score)
        for lang, rows in sorted(found.items())
        for i, (score, a, phrase, l, r) in enumerate(sorted(rows)[:top], 1)
    ]


def made_up_texts():
    """Few words, so that many phrases repeat; odd separators, groups and rows."""
    chosen = random.Random(4)
    words = ["New", "york", "the", "of", "Élan", "é", "a", "b-c", "東京", "x" * 20]
    gaps = [" "] * 12 + ["  ", "\t", ". ", ", ", "\n", "\r\n", " ! ", "\x0b"]
    rows = []
    for i in range(150):
        text = "".join(chosen.choice(words) + chosen.choice(gaps) for _ in range(chosen.randrange(40)))
        rows.append((text, chosen.choice(["en", "en", None, "und", "d\te +", ""])))
    rows += [("in the same way as before", "en")] * 12 + [("same way as. in the", "en")] * 3
    return rows + [(None, "en"), ("", None), (" ", "en"), ("the " * 200, "fr"), ("york new " * 30, "fr")]


def check(spark, rows, **limits):
    limits = {"longest": 3, "least": 10, "inside": 50, "top": 2000} | limits
    docs = spark.createDataFrame([(*row, 1) for row in rows], "text string, lang string, n int")
    found = [tuple(row) for row in collocations(docs, **limits).orderBy("lang", "rank").collect()]
    assert found == counted(rows, **limits)
    return found


def test_made_up_texts(spark):
    assert len(check(spark, made_up_texts())) > 20


def test_longer_phrases_and_a_short_list(spark):
    check(spark, made_up_texts(), longest=5, least=4, inside=80, top=7)


def test_no_words(spark):
    assert check(spark, [(None, None), (" . ", "en")]) == []
    assert collocations(spark.createDataFrame([], "text string, lang string")).collect() == []


def test_packing_holds_few_grams_as_objects():
    size = 200_000
    names = pa.array([b"en\tword%d of" % i for i in range(size)])
    grams = pa.table([names, pa.array(range(size)), pa.array([0] * size)], schema=phrases._GRAMS)
    tracemalloc.start()
    try:
        packed = phrases._packed(grams, 64)
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert most < 80 * size
    assert phrases._unpacked(packed["block"]).sort_by("n").equals(grams)


def test_rare_phrases_are_not_stored(spark):
    chosen = random.Random(6)
    words = [f"{chosen.getrandbits(40):x}" for _ in range(20_000)]
    rows = [(" ".join(chosen.choices(words, k=1000)), "en") for _ in range(100)]
    root = Path(spark.conf.get("spark.checkpoint.dir").removeprefix("file:"))
    stored = lambda: sum(file.stat().st_size for file in root.rglob("*.parquet"))
    before = stored()
    assert collocations(spark.createDataFrame(rows, "text string, lang string")).count() == 0
    assert stored() - before < sum(len(text) for text, _ in rows) / 4
