import os
import shutil

import pytest
from pyspark.sql import functions as F

from ingestkit.plans import feed
from ingestkit.sources.tables import read_stream, read_table
from ingestkit.streaming import words
from ingestkit.streaming.once import new_lines
from tests.oracle import assert_matches

CASES = [
    (words.socket_batch_word_count, words.SOCKET_BATCH_WORD_COUNT_SQL),
    (words.running_word_totals, words.RUNNING_WORD_TOTALS_SQL),
    (words.sliding_word_counts, words.SLIDING_WORD_COUNTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_stream_word_jobs_match_sql(spark, sf001, odd, job, sql):
    for folder in (sf001, odd):
        assert_matches(job(spark, folder), folder, sql)


def deliver(spark, folder, dst, name, cond, part):
    """Copy the rows of ``name`` matching ``cond`` into ``dst`` as one new file."""
    df = read_table(spark, folder, name).filter(cond)
    tmp = f"{dst}_tmp_{part}"
    df.coalesce(1).write.mode("overwrite").parquet(tmp)
    os.makedirs(dst, exist_ok=True)
    for f in os.listdir(tmp):
        if f.endswith(".parquet"):
            shutil.move(os.path.join(tmp, f), os.path.join(dst, f"part-{part:03d}.parquet"))


def test_batch_counts_survive_restart_in_three_deliveries(spark, sf001, scratch):
    feed_dir = scratch + "/feed"
    out, ck = scratch + "/out", scratch + "/ck"
    noon = F.lit("2026-03-02 08:00:00").cast("timestamp")
    later = F.lit("2026-03-02 16:00:00").cast("timestamp")
    cuts = [F.col("arrival_ts") < noon, (F.col("arrival_ts") >= noon) & (F.col("arrival_ts") < later),
            F.col("arrival_ts") >= later]
    for i, cond in enumerate(cuts):
        deliver(spark, sf001, feed_dir, "line_feed", cond, i)
        stream = read_stream(spark, feed_dir, "line_feed", "*.parquet")
        words.run_socket_batch_word_count(stream, out, ck)
    got = words.read_batch_word_counts(spark, out)
    assert_matches(got, sf001, words.SOCKET_BATCH_WORD_COUNT_SQL)


def test_running_totals_survive_restart(spark, sf001, scratch):
    feed_dir = scratch + "/feed"
    out, ck = scratch + "/out", scratch + "/ck"
    # the cut falls inside a 6-second batch, which is then split over two runs
    cut = F.lit("2026-03-02 12:58:21").cast("timestamp")
    for i, cond in enumerate([F.col("arrival_ts") < cut, F.col("arrival_ts") >= cut]):
        deliver(spark, sf001, feed_dir, "line_feed", cond, i)
        words.run_running_word_totals(read_stream(spark, feed_dir, "line_feed", "*.parquet"), out, ck)
    got = words.read_running_totals(spark, out)
    assert_matches(got, sf001, words.RUNNING_WORD_TOTALS_SQL)
    last = got.groupBy("word").agg(F.max("total").alias("n"))
    exact = feed.word_count(spark, sf001)
    assert last.exceptAll(exact.select("word", "n")).count() == 0


def test_a_late_line_raises_later_totals(spark, scratch):
    # Made-up lines: the middle one is delivered last, the first one twice.
    feed_dir, out, ck = scratch + "/feed", scratch + "/out", scratch + "/ck"
    for delivery, seconds in enumerate([[0, 60], [30, 0]]):
        df = spark.createDataFrame([(x, "s", x, "w") for x in seconds], "line_id long, source string, at long, line string")
        df = df.select("line_id", "source", F.timestamp_seconds("at").alias("arrival_ts"), "line")
        df.write.parquet(f"{feed_dir}/d{delivery}")
        stream = read_stream(spark, feed_dir, "line_feed", "*.parquet", recursive=True)
        words.run_running_word_totals(stream, out, ck)
    totals = words.read_running_totals(spark, out).orderBy("batch_end").collect()
    assert [r.total for r in totals] == [1, 2, 3]


def test_counts_reset_every_batch(spark, scratch):
    # Made-up lines: two batches, 'a b a' then 'a c'.
    rows = [(1, "s", "2026-03-02 00:00:01", "a b a"), (2, "s", "2026-03-02 00:00:07", "a c")]
    df = spark.createDataFrame(rows, "line_id long, source string, arrival_ts string, line string").withColumn(
        "arrival_ts", F.col("arrival_ts").cast("timestamp")
    )
    got = {(str(r.batch_end), r.word): r.n for r in words.batch_counts(df).collect()}
    assert got == {
        ("2026-03-02 00:00:06", "a"): 2,
        ("2026-03-02 00:00:06", "b"): 1,
        ("2026-03-02 00:00:12", "a"): 1,
        ("2026-03-02 00:00:12", "c"): 1,
    }


def test_word_count_over_landed_text_files(spark, scratch):
    from ingestkit.sources.lines import text_file_lines

    # Made-up text files landing in a folder.
    os.makedirs(scratch + "/in")
    with open(scratch + "/in/a.txt", "w") as f:
        f.write("a b a\n\nx  y \n")
    with open(scratch + "/in/b.txt", "w") as f:
        f.write("a c\n")
    out, ck = scratch + "/out", scratch + "/ck"
    words.run_socket_batch_word_count(text_file_lines(spark, scratch + "/in"), out, ck)
    got = words.read_batch_word_counts(spark, out).groupBy("word").agg(F.sum("n").alias("n"))
    assert {r.word: r.n for r in got.collect()} == {"a": 3, "b": 1, "": 2, "x": 1, "y": 1, "c": 1}


def test_socket_lines_schema_without_connecting(spark):
    from ingestkit.sources.lines import socket_lines

    # Made-up endpoints; the streams are only declared, never started.
    s = socket_lines(spark, ["feed-a.invalid:7001", "feed-b.invalid:7002"])
    assert s.isStreaming
    assert [(f.name, f.dataType.simpleString()) for f in s.schema.fields] == [
        ("source", "string"), ("arrival_ts", "timestamp"), ("line", "string")
    ]
    assert new_lines(s, "unused", 0) is s
