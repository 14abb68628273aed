from collections import Counter
from datetime import datetime

import pandas as pd
import pytest
from pyspark.sql import functions as F

from ingestkit.functions.text import tokens
from ingestkit.plans import feed
from ingestkit.sources.tables import LINE_FEED
from tests.oracle import assert_matches

CASES = [
    (feed.tokenize_lines, feed.TOKENIZE_LINES_SQL),
    (feed.word_count, feed.WORD_COUNT_SQL),
    (feed.micro_batch_slices, feed.MICRO_BATCH_SLICES_SQL),
    (feed.distinct_words_per_slice, feed.DISTINCT_WORDS_PER_SLICE_SQL),
    (feed.top_words_per_source, feed.TOP_WORDS_PER_SOURCE_SQL),
    (feed.bigram_counts, feed.BIGRAM_COUNTS_SQL),
    (feed.line_length_stats, feed.LINE_LENGTH_STATS_SQL),
    (feed.word_first_seen, feed.WORD_FIRST_SEEN_SQL),
    (feed.source_throughput, feed.SOURCE_THROUGHPUT_SQL),
    (feed.late_line_report, feed.LATE_LINE_REPORT_SQL),
    (feed.source_sessions, feed.SOURCE_SESSIONS_SQL),
    (feed.slice_volume_anomalies, feed.SLICE_VOLUME_ANOMALIES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_feed_reports_match_sql(spark, sf001, odd, job, sql):
    for folder in (sf001, odd):
        assert_matches(job(spark, folder), folder, sql)


# Expected tokens follow Java's String.split(" ") on the same strings.
SPLIT_CASES = [
    ("a b a", ["a", "b", "a"]),
    ("a  b", ["a", "", "b"]),
    (" a", ["", "a"]),
    ("a  ", ["a"]),
    ("", [""]),
    ("   ", []),
    ("a\tb", ["a\tb"]),
    ("A a,", ["A", "a,"]),
    ("x　y ", ["x　y"]),
    ("  a  b  ", ["", "", "a", "", "b"]),
    (None, []),
]


def test_tokenizer_edge_cases(spark):
    df = spark.createDataFrame([(i, s) for i, (s, _) in enumerate(SPLIT_CASES)], "i int, line string")
    got = {r.i: r.t for r in df.select("i", tokens("line").alias("t")).collect()}
    for i, (_, want) in enumerate(SPLIT_CASES):
        assert got[i] == want, SPLIT_CASES[i]


def java_split(line):
    """Java String.split(" ") written out: split, then drop trailing empties."""
    if line is None:
        return []
    if line == "":
        return [""]
    parts = line.split(" ")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def test_tokenizer_matches_java_rule_on_all_short_strings(spark):
    import itertools

    alphabet = ["a", " ", "\t", "　"]
    strings = ["".join(p) for n in range(0, 5) for p in itertools.product(alphabet, repeat=n)]
    df = spark.createDataFrame([(s,) for s in strings], "line string")
    got = df.select("line", tokens("line").alias("t")).collect()
    assert len(got) == len(strings)
    for r in got:
        assert r.t == java_split(r.line), repr(r.line)


def test_heavy_words_bounds(spark, sf001):
    est = {r.word: r.est_n for r in feed.approx_heavy_words(spark, sf001).collect()}
    exact = {r.word: r.n for r in feed.word_count(spark, sf001).collect()}
    total = sum(exact.values())
    for w, n in exact.items():
        if n >= 0.001 * total:
            assert w in est
    for w, e in est.items():
        assert exact[w] >= 0.0005 * total
        assert exact[w] <= e <= exact[w] + 0.0005 * total


def test_summaries_stay_within_their_capacity():
    from ingestkit.operators.sketches import _prune

    # Made-up counts: two groups, one of them with far more items than fit.
    counts = pd.DataFrame({"g": ["a"] * 900 + ["b"] * 3, "item": range(903), "n": [*range(1, 901), 5, 5, 5]})
    left, floors = _prune(counts, pd.Series(dtype="float64"), ["g"], 20)
    assert left.groupby("g").size().to_dict() == {"a": 20, "b": 3}
    assert floors.to_dict() == {"a": 880}
    assert (left[left["g"] == "a"]["n"] + 880 == left[left["g"] == "a"]["item"] + 1).all()


def test_heavy_words_many_partitions(spark):
    # Made-up skewed word stream spread over many partitions.
    rows = [("hot",)] * 3000 + [(f"w{i % 700}",) for i in range(7000)]
    df = spark.createDataFrame(rows, "word string").repartition(16)
    from ingestkit.operators.sketches import frequent_items

    for fold_rows in (1 << 20, 7):
        got = {r.word: (r.est_n, r.total) for r in frequent_items(df, [], "word", 50, fold_rows).collect()}
        assert got["hot"][0] >= 3000 and got["hot"][0] <= 3000 + 10000 / 51 + 1
        assert got["hot"][1] == 10000


def test_distinct_estimate_within_bound(spark, sf001):
    approx = feed.approx_distinct_words_per_hour(spark, sf001)
    lines = feed.distinct_lines(spark, sf001)
    words = lines.select("source", F.date_trunc("hour", "arrival_ts").alias("hour"),
                         F.explode(tokens("line")).alias("word"))
    exact = words.groupBy("source", "hour").agg(F.count("*").alias("tokens"),
                                                 F.count_distinct("word").alias("d"))
    joined = approx.join(exact, ["source", "hour"], "full").collect()
    assert joined
    for r in joined:
        assert r.tokens is not None and r.approx_distinct is not None
        assert abs(r.approx_distinct - r.d) <= 0.05 * r.d


def test_tokenizer_property(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    alphabet = st.sampled_from(["a", "b", " ", "\t", "　", "\r", "É"])
    lines = st.lists(st.one_of(st.none(), st.text(alphabet, max_size=12)), min_size=1, max_size=40)

    @settings(max_examples=15, deadline=None)
    @given(lines)
    def check(batch):
        df = spark.createDataFrame([(i, s) for i, s in enumerate(batch)], "i int, line string")
        got = {r.i: r.t for r in df.select("i", tokens("line").alias("t")).collect()}
        for i, s in enumerate(batch):
            assert got[i] == java_split(s), repr(s)

    check()


def test_console_batch_print_shows_ten_rows(spark, sf0001):
    from ingestkit.streaming.words import console_batch_print

    printed = console_batch_print(spark, sf0001)
    per = {r.stream: r["count"] for r in printed.groupBy("stream").count().collect()}
    assert per == {"line_feed": 10, "list_entries": 10}


def test_chunked_lateness_agrees_with_one_window(spark, sf001):
    from pyspark.sql import Window

    lines = feed.distinct_lines(spark, sf001, "line_id", "source", "arrival_ts")
    chunked = feed.late_lines(lines, 60, chunk=50).select("line_id", "prev_max", "late")
    w = Window.partitionBy("source").orderBy("line_id").rowsBetween(Window.unboundedPreceding, -1)
    plain = lines.withColumn("prev_max", F.max("arrival_ts").over(w)).select(
        "line_id",
        "prev_max",
        F.coalesce(F.col("arrival_ts") < F.col("prev_max") - F.expr("INTERVAL 60 SECONDS"), F.lit(False)).alias("late"),
    )
    assert chunked.exceptAll(plain).count() == 0 and plain.exceptAll(chunked).count() == 0


def test_word_pairs_with_empty_words_and_repeated_lines(spark, scratch):
    """Made-up lines, each delivered twice."""
    texts = ["a b a b", " a", "  a", "a  b", "a  b ", "", "   ", None, "a", "a\tb c", "a\tb c", "x\u3000y  ", "é \u3000 é \u3000"]
    rows = [(i, "s", datetime(2026, 3, 2), text) for i, text in enumerate(texts)]
    spark.createDataFrame(rows * 2, LINE_FEED).write.parquet(f"{scratch}/line_feed.parquet")
    want = Counter()
    for text in texts:
        words = java_split(text)
        want.update(zip(words, words[1:]))
    got = {(r.first, r.second): r.n for r in feed.bigram_counts(spark, scratch).collect()}
    assert got == {pair: n for pair, n in want.items() if n >= 2}
    assert {("", "a"), ("", "b"), ("a", ""), ("a\tb", "c")} < set(got)
