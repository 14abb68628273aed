import os
import shutil

import pytest
from pyspark.sql import functions as F

from ingestkit.sources.tables import read_stream, read_table
from ingestkit.streaming import landing
from tests.oracle import assert_matches

CASES = [
    (landing.line_stream_landing, landing.LINE_STREAM_LANDING_SQL),
    (landing.stream_dedupe_lines, landing.STREAM_DEDUPE_LINES_SQL),
    (landing.topic_ingest_resumable, landing.TOPIC_INGEST_RESUMABLE_SQL),
    (landing.list_stream_ingest, landing.LIST_STREAM_INGEST_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_landing_jobs_match_sql(spark, sf001, odd, job, sql):
    for folder in (sf001, odd):
        assert_matches(job(spark, folder), folder, sql)


def deliver(spark, folder, dst, name, cond, part):
    df = read_table(spark, folder, name).filter(cond)
    tmp = f"{dst}_tmp_{part}"
    df.coalesce(1).write.mode("overwrite").parquet(tmp)
    os.makedirs(dst, exist_ok=True)
    for f in os.listdir(tmp):
        if f.endswith(".parquet"):
            shutil.move(os.path.join(tmp, f), os.path.join(dst, f"part-{part:03d}.parquet"))


def test_line_landing_restarts_without_loss_or_repeat(spark, sf001, scratch):
    src, table, ck = scratch + "/src", scratch + "/table", scratch + "/ck"
    # each delivery spans the whole day, so later ones are late by event time
    ids = F.col("line_id") % 3
    for part in range(3):
        deliver(spark, sf001, src, "line_feed", ids == part, part)
        landing.run_line_landing(read_stream(spark, src, "line_feed", "*.parquet"), table, ck)
        # a rerun with nothing new lands nothing
        landing.run_line_landing(read_stream(spark, src, "line_feed", "*.parquet"), table, ck)
    got = spark.read.parquet(table).select("line_id", "source", "arrival_ts", "line")
    assert_matches(got, sf001, landing.LINE_STREAM_LANDING_SQL)


def test_topic_ingest_restarts_on_consumer_checkpoint(spark, sf001, scratch):
    src, table = scratch + "/src", scratch + "/table"
    ck = scratch + "/consumer"
    cut = F.lit("2026-03-02 12:00:00").cast("timestamp")
    for part, cond in enumerate([F.col("ts") < cut, F.col("ts") >= cut]):
        deliver(spark, sf001, src, "topic_records", cond, part)
        landing.run_topic_ingest(read_stream(spark, src, "topic_records", "*.parquet"), table, ck, run=part + 1)
    got = landing.read_landed_records(spark, table).select(
        "topic", "partition", "offset", "ts", "key", "value", "key_text", "value_text"
    )
    assert_matches(got, sf001, landing.TOPIC_INGEST_RESUMABLE_SQL)


def test_list_ingest_selects_exact_names(spark, sf001):
    got = landing.list_stream_ingest(spark, sf001, keys=["TRK_FEED:1"])
    keys = {r.list_key for r in got.select("list_key").distinct().collect()}
    assert keys == {"TRK_FEED:1"}
    assert landing.list_stream_ingest(spark, sf001, keys=["NO_SUCH_LIST"]).count() == 0


def test_named_consumer_continues_its_own_table(spark, sf0001):
    import uuid

    name = f"test-consumer-{uuid.uuid4().hex}"
    first = landing.topic_ingest_resumable(spark, sf0001, consumer=name).count()
    again = landing.topic_ingest_resumable(spark, sf0001, consumer=name).count()
    assert first == again > 0


def lines_of(spark, ids):
    """Made-up lines with the given ids."""
    rows = [(i, "s", 60 * (i % 1000), f"w line{i}") for i in ids]
    df = spark.createDataFrame(rows, "line_id long, source string, at long, line string")
    return df.select("line_id", "source", F.timestamp_seconds("at").alias("arrival_ts"), "line")


def test_copies_land_once_however_late(spark, scratch):
    src, table, ck = scratch + "/src", scratch + "/table", scratch + "/ck"
    for delivery, ids in enumerate([[1], [2], [3, 3], [1], [1, 1 << 40]]):
        lines_of(spark, ids).write.parquet(f"{src}/d{delivery}")
        landing.run_line_landing(read_stream(spark, src, "line_feed", "*.parquet", recursive=True), table, ck)
    assert sorted(r.line_id for r in spark.read.parquet(table).collect()) == [1, 2, 3, 1 << 40]


def test_a_replayed_batch_replaces_its_rows(spark, scratch):
    from ingestkit.streaming.once import land_once

    for batch, ids in [(0, [1, 2]), (1, [2, 3]), (1, [2, 3]), (0, [1, 2])]:
        land_once(lines_of(spark, ids), scratch + "/t", batch, ["line_id"], "line_id")
    assert sorted(r.line_id for r in spark.read.parquet(scratch + "/t").collect()) == [1, 2, 3]


def test_a_micro_batch_opens_only_the_slots_it_touches(spark, scratch):
    import os

    from ingestkit.streaming.once import RANGE, SLOTS, land_once

    table = scratch + "/t"
    land_once(lines_of(spark, [1, RANGE + 1]), table, 0, ["line_id"], "line_id")
    # a file that nobody can read, in a slot that the next micro-batch has no business with
    with open(f"{table}/slot=1/batch_id=0/part-broken.parquet", "wb") as broken:
        broken.write(b"not a table")
    land_once(lines_of(spark, [1, 2]), table, 1, ["line_id"], "line_id")
    assert [r.line_id for r in spark.read.parquet(f"{table}/slot=0/batch_id=1").collect()] == [2]
    far_apart = [i * RANGE for i in range(2, 3 * SLOTS, 50)]
    land_once(lines_of(spark, far_apart), scratch + "/far", 0, ["line_id"], "line_id")
    assert len([x for x in os.listdir(scratch + "/far") if x.startswith("slot=")]) <= SLOTS
    assert spark.read.parquet(scratch + "/far").count() == len(far_apart)


def test_late_lines_still_land_after_a_restart(spark, sf001, scratch):
    # The second delivery holds lines a day older than the first.
    src, table, ck = scratch + "/src", scratch + "/table", scratch + "/ck"
    cut = F.lit("2026-03-02 12:00:00").cast("timestamp")
    deliver(spark, sf001, src, "line_feed", F.col("arrival_ts") >= cut, 0)
    landing.run_line_landing(read_stream(spark, src, "line_feed", "*.parquet"), table, ck)
    deliver(spark, sf001, src, "line_feed", F.col("arrival_ts") < cut, 1)
    landing.run_line_landing(read_stream(spark, src, "line_feed", "*.parquet"), table, ck)
    got = spark.read.parquet(table).select("line_id", "source", "arrival_ts", "line")
    assert_matches(got, sf001, landing.LINE_STREAM_LANDING_SQL)


def test_list_ingest_restarts_with_every_element_once(spark, sf001, scratch):
    src, table, ck = scratch + "/src", scratch + "/table", scratch + "/ck"
    cut = F.lit("2026-03-02 12:00:00").cast("timestamp")
    for part, cond in enumerate([F.col("pushed_at") >= cut, F.col("pushed_at") < cut]):
        deliver(spark, sf001, src, "list_entries", cond, part)
        for _ in range(2):
            landing.run_list_ingest(
                read_stream(spark, src, "list_entries", "*.parquet"), table, ck, ["TRK_FEED:01"], preview=False
            )
    got = spark.read.schema(landing.LANDED_ELEMENT).parquet(table).select("list_key", "seq", "value", "batch_end")
    assert_matches(got, sf001, landing.LIST_STREAM_INGEST_SQL)
