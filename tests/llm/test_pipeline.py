"""The corpus pipeline on a small corpus with odd rows.  All texts are made up."""

import random
from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from ingestkit.llm.bpe import load_ranks


def corpus(rng):
    """Plain texts, copies, near copies, spam, a line that stands everywhere, and odd rows."""
    def plain(n):
        return " ".join(f"w{rng.randrange(5000)}" for _ in range(n))

    rows = []
    for i in range(60):
        rows.append((f"menu of the site\n{plain(90)}", "en", f"s{i % 3}"))
    first = rows[5][0]
    rows += [(first, "en", "s0")] * 4 + [(f"{first} more", "en", "s1")]
    rows += [("buy now " * 80, "en", "s0"), ("short", "en", "s0"), (None, None, None), ("", "en", None), (plain(60), None, None)]
    return [(i, text, lang, source, len(text or "")) for i, (text, lang, source) in enumerate(rows)]


def test_stages_follow_one_another(spark, scratch):
    rows = corpus(random.Random(6))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(scratch + "/documents.parquet")
    kept, seen = docs, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        path = f"{scratch}/{len(seen)}"
        stage(spark, kept, scratch).write.parquet(path)
        kept = spark.read.parquet(path)
        assert kept.columns == docs.columns
        assert kept.filter(F.length("text") != F.col("n_chars")).count() == 0
        seen[name] = kept.collect()
    ids = {name: {r.doc_id for r in found} for name, found in seen.items()}
    assert ids["quality rules"] == set(range(65)) | {69}
    assert ids["line dedup"] == ids["quality rules"]
    assert not any("menu of the site" in r.text for r in seen["line dedup"])
    assert ids["near dedup"] == set(range(60)) | {69}
    # targets are 2690 words for each of three sources with texts of 90, and two copies of the text without a source
    words = Counter()
    for row in seen["source mix"]:
        words[row.source] += len(row.text.split())
    assert words == {"s0": 2700, "s1": 2700, "s2": 2700, None: 120}
    assert {(r.doc_id, r.text) for r in seen["source mix"]} == {(r.doc_id, r.text) for r in seen["near dedup"]}
    tokens = corpus_pipeline.STAGES[-1][1](spark, kept, scratch).collect()
    table = {rank: token for token, rank in load_ranks().items()}
    decoded = sorted((r.doc_id, b"".join(map(table.get, r.ids)).decode()) for r in tokens)
    assert decoded == sorted((r.doc_id, r.text) for r in seen["source mix"])


def test_an_empty_corpus(spark, scratch):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(scratch + "/documents.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
