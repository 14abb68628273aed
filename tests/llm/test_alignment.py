"""Aligned tokens against encoding every text whole and comparing all tokens."""

import os
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ingestkit.llm import alignment
from ingestkit.llm.alignment import FIRST_FILE, SECOND_FILE, align, align_tokenizers, byte_level_tokens, piece_tokens

#: Made-up texts with odd white space, scripts, symbols and the strings of special tokens.
TEXTS = [
    "", None, " ", "  ", "\n", "a", " a", "a ", "a  b", "a \n b", "\n a\n", "tab\t x \t y", "it's we'll 12 345,67",
    "naïve Größe señor 東京 タワー 🙂🙃 and more", "<|endoftext|> and <s> </s> <unk> <0x41>", "lower▁bar stays out",
    "nul \x00 \x1c \x85 \xa0 　 end", "x" * 300, "-" * 80 + " rule", "word " * 50, "a\r\nb \r\n c", "﻿mark é",
]


@pytest.fixture(scope="module")
def tokenizers():
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, FIRST_FILE))
    first.encode_special_tokens = True
    return first, SentencePieceProcessor(model_file=os.path.join(folder, SECOND_FILE))


def expected(tokenizers, texts):
    """Per text the numbers and groups, from all pairs of whole texts' tokens."""
    first, second = tokenizers
    tables = byte_level_tokens(first.to_str().encode()), piece_tokens(second)
    links, groups, sizes = [], [], []
    for text in texts:
        ids = (first.encode(f" {text}", add_special_tokens=False).ids, second.encode(text)) if text else ([], [])
        parts = [[table[x] for x in row] for table, row in zip(tables, ids)]
        if any(b"".join(row) != f" {text}".encode() for row in parts):
            ids = parts = [], []
        ends = [[len(b"".join(row[: i + 1])) for i in range(len(row))] for row in parts]
        links.append([(a, b) for a, x in zip(ids[0], ends[0]) for b, y in zip(ids[1], ends[1]) if x == y])
        cuts, done = sorted(set(ends[0]) & set(ends[1])), 0
        named = []
        for cut in cuts:
            named.append("|".join(",".join(str(x) for x, e in zip(*row) if done < e <= cut) for row in zip(ids, ends)))
            done = cut
        groups.append(";".join(named))
        sizes.append((len(ids[0]), len(ids[1]), len(cuts)))
    counts = Counter(link for row in links for link in row)
    most = {b: max(n for (_, other), n in counts.items() if other == b) for _, b in counts}
    return [
        (*size, len(row), sum(counts[x] == most[x[1]] for x in row), sum(counts[x] for x in row), group)
        for size, row, group in zip(sizes, links, groups)
    ]


def check(spark, tokenizers, texts):
    rows = [(i, text, "x") for i, text in enumerate(texts)]
    found = align_tokenizers(spark.createDataFrame(rows, "doc_id long, text string, groups string")).collect()
    fields = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"]
    got = [tuple(row[x] for x in fields) for row in sorted(found, key=lambda row: row.doc_id)]
    for text, one, other in zip(texts, got, expected(tokenizers, texts), strict=True):
        assert one == other, repr(text)


def test_odd_texts(spark, tokenizers):
    check(spark, tokenizers, TEXTS)


def test_corpus_texts(spark, tokenizers, sf0001):
    rows = spark.read.parquet(f"{sf0001}/documents.parquet").select("text").collect()
    check(spark, tokenizers, [row.text for row in rows if len(row.text or "") < 5000])


def test_forgotten_pieces_are_aligned_again(spark, tokenizers, monkeypatch):
    monkeypatch.setattr(alignment, "REMEMBERED", 6)
    monkeypatch.setattr(alignment, "TEXTS", 2)
    files = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in (FIRST_FILE, SECOND_FILE)]
    aligner = alignment.Aligner(*(open(name, "rb").read() for name in files))
    texts = ["one two, three", "four five", "two, six seven", "one two, nine", "ten two, one"] * 3
    expected_groups = [row[-1] for row in expected(tokenizers, texts)]
    for text, groups in zip(texts, expected_groups):
        (numbers,) = aligner.numbers([text])
        assert ";".join(aligner.groups[i] for i in numbers) == groups
        assert aligner.totals(np.ones((len(aligner.links), 1), np.int64))[numbers].sum() == groups.count("|")
        assert len(aligner.groups) < 12


def test_weights_are_kept_with_their_pieces(tokenizers, monkeypatch):
    monkeypatch.setattr(alignment, "REMEMBERED", 6)
    aligner = alignment.Aligner(*(alignment._read(None, name) for name in (FIRST_FILE, SECOND_FILE)))
    aligner.numbers(["one two, three"])
    known = np.sort(np.unique(aligner.links))[::2]
    weights = np.arange(2 * len(known) + 2).reshape(-1, 2)
    aligner.weigh(known, weights)
    for text in ["four five", "two, six seven", "one two, nine", "ten two, one"] * 2:
        aligner.numbers([text])
        assert (aligner.worth == aligner.totals(weights[np.searchsorted(known, aligner.links)])).all()
        assert len(aligner.worth) == len(aligner.groups)


def test_ends_that_both_have():
    assert align([2, 3, 1], [1, 1, 4]) == [(1, 2), (3, 3)]
    assert align([], []) == []


def test_no_rows(spark):
    assert align_tokenizers(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_one_aligner_for_jobs_with_the_same_files(spark, tokenizers):
    files = [alignment._read(None, name) for name in (FIRST_FILE, SECOND_FILE)]
    context = spark.sparkContext
    one, other = (context.broadcast(tuple(bytes(bytearray(file)) for file in files)) for _ in range(2))
    assert alignment._aligner(*one.value) is alignment._aligner(*other.value)


def test_no_text_that_both_give_back(spark, tokenizers):
    check(spark, tokenizers, ["lower▁bar stays out", None])
