"""License finds against a search of every phrase at every place."""

import re

from ingestkit.llm import license_texts
from ingestkit.llm.licenses import FAMILIES, NOTICES, POSTED, RareWordIndex, license_words, scan_licenses, templates

TEXTS = [
    None,
    "",
    "Released under the MIT License.",
    "mit\n\n LICENSE, Apache-license; general public mit license license",
    "permit license; mitlicense; mit é license",
    "This work is licensed under the GNU General Public License, version 3.",
    "This work is licensed under the GNU General Public License.",
    "Licensed under CC BY-NC 4.0. All rights reserved.",
    "words " * 20_000 + "the Apache License, Version 2.0",
    "license " * 5_000,
]


def searched(text):
    lower = "".join(c.lower() if c.isascii() else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    places = [
        (i, label)
        for phrase, label in FAMILIES.items()
        for i in range(len(words))
        if words[i : i + len(phrase.split())] == phrase.split()
    ]
    starts = [i for i, _ in places]
    return (
        len(words), len(places), min(starts, default=None), max(starts, default=None),
        ",".join(sorted({label for _, label in places})),
    )


def test_families_equal_a_full_search(spark):
    docs = spark.createDataFrame([(i, text, 1) for i, text in enumerate(TEXTS)], "doc_id long, text string, license int")
    rows = {row.doc_id: row for row in scan_licenses(docs).select("doc_id", "license.*").collect()}
    for i, text in enumerate(TEXTS):
        assert tuple(rows[i])[1:6] == searched(text), text
        assert 0 <= rows[i].score <= 1
    assert rows[5].labels == "gpl,gpl-3.0"
    assert rows[6].labels == "gpl"
    assert rows[7].labels == "all-rights-reserved,cc-by-nc-4.0"
    assert scan_licenses(docs.limit(0)).count() == 0


def test_every_notice_is_found_in_its_text(spark):
    """Whole, with one word changed, and with the words of the key phrase in another order."""
    texts = []
    for label, text, key in NOTICES:
        texts += [(label, "whole", f"Copyright: someone.\n{text}\nimport os")]
        texts += [(label, "mixed", " ".join(reversed(key.split())))]
    texts += [("mit-grant", "changed", license_texts.MIT.replace("NONINFRINGEMENT", "nothing"))]
    docs = spark.createDataFrame(texts, "label string, kind string, text string")
    for row in scan_licenses(docs).collect():
        found = row.license.labels.split(",")
        if row.kind == "mixed":
            assert row.label not in found
        else:
            assert row.label in found
            assert (row.license.score == 1) == (row.kind == "whole")


def test_places_are_those_on_which_all_rare_words_agree():
    known = templates(FAMILIES, NOTICES)
    index = RareWordIndex(known, 100, {b"license": 90, b"the": 100})
    for number, item in enumerate(known):
        assert sum(number == posted for places in index.postings.values() for posted, _ in places) == min(POSTED, len(item.key))
    mit = next(number for number, item in enumerate(known) if item.label == "mit")
    assert index.starts(license_words("mit x license mit license license mit"))[mit] == {3}
