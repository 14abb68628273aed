"""The secret scan on held-out findings.  All keys here are made up."""

import hashlib
import random

from ingestkit.llm.secrets import candidates, scan_secrets

WORDS = "the report list value number order river stone green table window paper cloud garden".split()


def made_up(rng, secret):
    """A line with a random key behind a telling name, or a harmless look-alike."""
    code = hashlib.sha256(str(rng.random()).encode()).hexdigest()
    words = [rng.choice(WORDS) for _ in range(5)]
    if secret:
        return rng.choice(["token", "api_key", "secret"]), rng.choice([code[:40], code[:32].upper()]), words[0]
    return rng.choice([("path", "/".join(words)), ("name", "_".join(words)), ("commit", code[:40])]) + (words[0],)


def test_held_out_findings_are_told_apart(spark):
    rng = random.Random(8)
    known = [(*made_up(rng, i % 2), i % 2) for i in range(600)]
    findings = spark.createDataFrame(known, "before string, value string, after string, label int")
    fresh = [(i, i % 2, made_up(rng, i % 2)) for i in range(400)]
    rows = [(i, f"{' '.join(rng.choices(WORDS, k=20))}.\n{x[0]} = \"{x[1]}\" {x[2]} of it", 0) for i, _, x in fresh]
    docs = spark.createDataFrame([*rows, (900, None, 0), (901, "", 0), (902, "word " * 30_000, 0)], "doc_id long, text string, score int")
    out = scan_secrets(docs, findings).collect()
    right = sum(row.secret == bool(fresh[row.doc_id][1]) for row in out)
    assert {row.doc_id for row in out if row.secret} <= set(range(400))
    assert len(out) >= 390 and right >= 0.97 * len(out)
    assert scan_secrets(docs.limit(0), findings).count() == 0


def test_candidates_have_their_neighbours(spark):
    text = 'x token = "0123456789abcdef0123" end; short=abc\n' + "A" * 20 + " next"
    docs = spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")
    found = [tuple(row) for row in candidates(docs).collect()]
    assert found == [(1, 0, "token", "0123456789abcdef0123", "end"), (1, 1, "", "A" * 20, "next")]


def test_candidates_side_by_side_are_all_found(spark):
    # Made-up keys; none opens anything.
    keys = [f"AKIA{x}SFODNN7EXAMPL{i}" for i, x in enumerate(("IO", "Q4", "Z9"))]
    token = [f"ghp_{x * 18}" for x in ("a1", "b2")]
    jwt = ["eyJhbGciOiJIUzI1NiJ9", "eyJzdWIiOiIxMjM0NTY3ODkwIn0", "c2lnbmF0dXJlLW1hZGUtdXA"]
    texts = [
        ",".join(keys),
        f'["{token[0]}", "{token[1]}"]',
        ".".join(jwt),
        f"id={keys[0]} secret_name={keys[1]}",
        f"personal_access_token_name={keys[0]}",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = {}
    for row in sorted(candidates(docs).collect()):
        assert row.number == len(found.setdefault(row.doc_id, []))
        found[row.doc_id].append((row.before, row.value))
    assert [[value for _, value in found[i]] for i in range(3)] == [keys, token, jwt]
    assert found[3] == [("id", keys[0]), ("secret_name", keys[1])]
    assert found[4][-1] == ("personal_access_token_name", keys[0])
