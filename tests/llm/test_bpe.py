"""Token ids against encoding whole texts, and exact round trips."""

import random
import sys

import pytest
import tiktoken

from ingestkit.llm import bpe
from ingestkit.llm.bpe import PATTERN, decode, encode, load_ranks, pieces


@pytest.fixture(scope="module")
def ranks():
    return load_ranks()


@pytest.fixture(scope="module")
def encoder(ranks):
    return tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_pieces_can_be_encoded_apart(encoder):
    rng = random.Random(3)
    odd = " \n\t\r\x0b\x1c\x1f\x85\xa0   ​᠎'sdé7½,<|endoftext|>"
    texts = ["".join(rng.choice(odd) for _ in range(rng.randrange(40))) for _ in range(3000)]
    texts += [f"a{chr(code)} {chr(code)}b !{chr(code)}?" for code in range(1, sys.maxunicode, 7) if not 0xD800 <= code < 0xE000]
    for text in texts:
        assert "".join(pieces(text)) == text
        assert [x for piece in pieces(text) for x in encoder.encode_ordinary(piece)] == encoder.encode_ordinary(text)


def test_words_end_at_punctuation_and_go_on_behind_other_signs():
    found = pieces("one, two-three's  four4\n\nfive!six \n")
    assert found == ["one", ",", " two-three's", "  four4", "\n\nfive!six", " \n"]


def test_ids_and_round_trip(spark, ranks, encoder):
    texts = ["", None, " ", "Hello world, hello  world\n\n", "naïve ✓ 𝄞 \x00", "the " * 40_000, "x" * 3000, "<|endoftext|>"]
    texts += [f"common words and rare{i} ones" for i in range(50)]
    rows = [(i % 55 if i else None, text, "mine") for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows + rows[:3], "doc_id long, text string, ids string")
    # hardly any room for frequent words, then room for all
    for most in (3, 100_000):
        out = decode(encode(docs, ranks, most=most), ranks).collect()
        got = sorted((str(r.doc_id), r.ids, bytes(r.bytes)) for r in out)
        assert got == sorted(
            (str(key), encoder.encode_ordinary(text or ""), (text or "").encode()) for key, text, _ in rows + rows[:3]
        )
    assert encode(docs.limit(0), ranks).count() == 0


def test_a_long_piece_in_every_text(spark, ranks, encoder):
    texts = [f"{'-' * 80} part {i} {'=' * 70}" for i in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.ids for r in encode(docs, ranks, most=5).collect()}
    assert found == {i: encoder.encode_ordinary(text) for i, text in enumerate(texts)}


def test_null_ids_have_no_bytes(spark, ranks):
    rows = spark.createDataFrame([(1, None), (2, []), (3, [5])], "doc_id long, ids array<int>")
    token = next(token for token, rank in ranks.items() if rank == 5)
    assert {r.doc_id: r.bytes and bytes(r.bytes) for r in decode(rows, ranks).collect()} == {1: None, 2: b"", 3: token}


def test_one_encoder_for_jobs_with_the_same_ranks(spark, ranks):
    one, other = (spark.sparkContext.broadcast(bpe._listed(dict(ranks))) for _ in range(2))
    assert bpe._encoder(one.value) is bpe._encoder(other.value)
