"""License scans with a positional index of rare words.

Every license text and phrase is posted, with positions, under the words of its
key phrase that are rarest in the corpus.  A file's words look these postings
up; each gives the place where the text would begin, and only places on which
all of a text's postings agree are finds.  The key phrase must then stand there
word for word, and the share of the whole text that stands there is its score.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ingestkit.llm import license_texts

#: Phrases that name a license family.
FAMILIES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Words under which a text is posted, at most.
POSTED = 4

#: Standard texts and notices: label, text, and the phrase in it that must be present.
NOTICES = [
    ("mit-notice", "Released under the MIT License", "under the MIT License"),
    ("mit-grant", license_texts.MIT, "hereby granted, free of charge"),
    ("apache-2.0", license_texts.APACHE_HEADER, "Apache License, Version 2.0"),
    ("gpl-2.0", "licensed under the GNU General Public License, version 2", "General Public License, version 2"),
    ("gpl-3.0", "licensed under the GNU General Public License, version 3", "General Public License, version 3"),
    ("lgpl", "licensed under the GNU Lesser General Public License", "Lesser General Public License"),
    ("agpl", "licensed under the GNU Affero General Public License", "Affero General Public License"),
    ("mpl-2.0", "subject to the terms of the Mozilla Public License, v. 2.0", "Mozilla Public License"),
    ("bsd", license_texts.BSD, "Redistribution and use in source and binary forms"),
    ("bsd-3-clause", license_texts.BSD_NAME_CLAUSE, "may be used to endorse or promote products derived from this software"),
    ("isc", license_texts.ISC, "copy, modify, and/or distribute this software"),
    ("zlib", license_texts.ZLIB, "you must not claim that you wrote the original software"),
    ("unlicense", license_texts.UNLICENSE, "free and unencumbered software"),
    ("cc-by-4.0", "Licensed under CC BY 4.0", "CC BY 4.0"),
    ("cc-by-sa-4.0", "Licensed under CC BY-SA 4.0", "CC BY-SA 4.0"),
    ("cc-by-nc-4.0", "Licensed under CC BY-NC 4.0", "CC BY-NC 4.0"),
    ("all-rights-reserved", "All rights reserved", "All rights reserved"),
]

_WORD_BYTES = bytes(
    code + 32 if 65 <= code <= 90 else code if code >= 128 or chr(code).isalnum() else 32 for code in range(256)
)


def license_words(text: str | None) -> list[bytes]:
    """Lower-cased words (ASCII letters, digits and everything beyond ASCII)."""
    return (text or "").encode("utf-8", "replace").translate(_WORD_BYTES).split()


@dataclass(frozen=True)
class Template:
    label: str
    words: tuple[bytes, ...]
    key: tuple[bytes, ...]
    key_at: int
    family: bool


def templates(families: Mapping[str, str], notices: Iterable[tuple[str, str, str]]) -> list[Template]:
    """All templates with their key phrases placed in them."""
    found = []
    for phrase, label in families.items():
        words = tuple(license_words(phrase))
        found.append(Template(label, words, words, 0, True))
    for label, text, key_text in notices:
        words, key = tuple(license_words(text)), tuple(license_words(key_text))
        places = [i for i in range(len(words)) if words[i : i + len(key)] == key]
        if not places:
            raise ValueError(f"the key phrase of {label} does not stand in its text")
        found.append(Template(label, words, key, places[0], False))
    return found


def document_frequencies(docs: DataFrame, text: str, vocabulary: frozenset[bytes]) -> tuple[int, dict[bytes, int]]:
    """The number of documents, and of those with each word of ``vocabulary``."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, found = 0, Counter()
        for batch in batches:
            total += len(batch)
            for value in batch.iloc[:, 0]:
                found.update(vocabulary.intersection(license_words(value)))
        yield pd.DataFrame({"word": [b"", *found], "docs": [total, *found.values()]})

    counted = docs.select(text).mapInPandas(count, "word binary, docs long")
    # one row for each word of the templates
    rows = {bytes(row.word): row.docs for row in counted.groupBy("word").agg(F.sum("docs").alias("docs")).collect()}
    return rows.pop(b"", 0), rows


class RareWordIndex:
    """Postings ``word -> (template, position)`` under each template's rarest words.

    The words are taken from the key phrase, which every file with a find holds
    as a whole, so that the lookup misses none.
    """

    def __init__(self, found: list[Template], total: int, frequencies: Mapping[bytes, int]) -> None:
        self.templates = found
        self.idf = {
            word: math.log((1 + total) / (1 + frequencies.get(word, 0))) + 1 for item in found for word in item.words
        }
        self.postings: dict[bytes, list[tuple[int, int]]] = defaultdict(list)
        for number, item in enumerate(found):
            rarest = sorted(range(len(item.key)), key=lambda i: -self.idf[item.key[i]])[:POSTED]
            for at in rarest:
                self.postings[item.key[at]].append((number, item.key_at + at))
        self.rarest_first = sorted(self.postings, key=self.idf.__getitem__, reverse=True)
        self.posted = frozenset(self.postings)
        self.weights = [sum(self.idf[word] for word in item.words) for item in found]

    def starts(self, words: list[bytes]) -> dict[int, set[int]]:
        """Where each template would begin, by all of its postings.

        The file's rarest words are looked up first, so that a template is given
        up before the places of its common words are compared.
        """
        held = self.posted.intersection(words)
        if not held:
            return {}
        places: dict[bytes, list[int]] = {word: [] for word in held}
        for place, word in enumerate(words):
            if word in held:
                places[word].append(place)
        agreed: dict[int, set[int]] = {}
        for word in self.rarest_first:
            for number, at in self.postings[word]:
                if agreed.get(number, True):
                    starts = {place - at for place in places.get(word, ())}
                    agreed[number] = agreed[number] & starts if number in agreed else starts
        return agreed

    def scan(self, text: str | None) -> tuple:
        """Counts, first and last place of the family phrases, labels, score."""
        words = license_words(text)
        places, labels, families, score = [], set(), set(), 0.0
        for number, starts in self.starts(words).items():
            item = self.templates[number]
            for start in starts:
                key_at = start + item.key_at
                if key_at < 0 or tuple(words[key_at : key_at + len(item.key)]) != item.key:
                    continue
                labels.add(item.label)
                if item.family:
                    families.add(item.label)
                    places.append(start)
                agree = sum(
                    self.idf[word]
                    for i, word in enumerate(item.words)
                    if 0 <= start + i < len(words) and words[start + i] == word
                )
                score = max(score, min(1.0, agree / self.weights[number]))
        ends = (min(places), max(places)) if places else (None, None)
        return len(words), len(places), *ends, ",".join(sorted(families)), ",".join(sorted(labels)), score


def scan_licenses(
    docs: DataFrame,
    text: str = "text",
    out: str = "license",
    families: Mapping[str, str] = FAMILIES,
    notices: Iterable[tuple[str, str, str]] = tuple(NOTICES),
) -> DataFrame:
    """Add the struct column ``out`` with the licenses found in each text.

    - ``n_words``: words of the text
    - ``n_base``: places where a family phrase stands; ``first_word`` and
      ``last_word``: the smallest and largest of them (null without any)
    - ``base_labels``: families found; ``labels``: those and the notices
      found, sorted and joined by commas, empty without any
    - ``score``: share of the best find's rare-word weight that is present

    The corpus is read twice: once to learn how rare the notices' words are
    in all documents, once to scan.  A null or empty text has no words.
    """
    known = templates(families, notices)
    vocabulary = frozenset(word for item in known for word in item.words)
    index = docs.sparkSession.sparkContext.broadcast(
        RareWordIndex(known, *document_frequencies(docs, text, vocabulary))
    )
    fields = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]
    kinds = ["long"] * 4 + ["string"] * 2 + ["double"]

    @F.pandas_udf(", ".join(map(" ".join, zip(fields, kinds))))
    def scan(texts: pd.Series) -> pd.DataFrame:
        frame = pd.DataFrame([index.value.scan(x) for x in texts], columns=fields)
        return frame.astype({"first_word": "Int64", "last_word": "Int64"})

    return docs.withColumn(out, scan(F.col(text)))
