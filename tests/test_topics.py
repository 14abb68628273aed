from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from ingestkit.plans import topics
from ingestkit.sources.tables import TOPIC_RECORDS
from ingestkit.sources.topics import publish, subscribe
from tests.oracle import assert_matches
from tests.test_plans import plan

CASES = [
    (topics.keyed_messages, topics.KEYED_MESSAGES_SQL),
    (topics.dedupe_redelivered_messages, topics.DEDUPE_REDELIVERED_MESSAGES_SQL),
    (topics.partition_offset_ranges, topics.PARTITION_OFFSET_RANGES_SQL),
    (topics.offset_gaps, topics.OFFSET_GAPS_SQL),
    (topics.hot_message_keys, topics.HOT_MESSAGE_KEYS_SQL),
    (topics.key_partition_balance, topics.KEY_PARTITION_BALANCE_SQL),
    (topics.heartbeat_clock_skew, topics.HEARTBEAT_CLOCK_SKEW_SQL),
    (topics.late_message_report, topics.LATE_MESSAGE_REPORT_SQL),
    (topics.topic_throughput, topics.TOPIC_THROUGHPUT_SQL),
    (topics.topic_consumer_lag, topics.TOPIC_CONSUMER_LAG_SQL),
    (topics.compact_topic_latest, topics.COMPACT_TOPIC_LATEST_SQL),
    (topics.land_topics_partitioned, topics.LAND_TOPICS_PARTITIONED_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_topic_reports_match_sql(spark, sf001, odd, job, sql):
    for folder in (sf001, odd):
        assert_matches(job(spark, folder), folder, sql)


def test_a_message_with_most_records_is_counted_in_steps(spark, scratch):
    """Made-up records: one message sent again and again, others once or twice, some of them read twice."""
    at = datetime(2026, 3, 2, 10, 0, 0, 500)
    rows = [("a", i % 3, i, at, b"k", b"v") for i in range(300)]
    rows += [("a", i % 3, i, at, None, None) for i in range(300, 310)]
    rows += [("b", 0, i, at + timedelta(seconds=1 + i // 2), None if i % 5 else b"k", b"v" if i % 7 else None) for i in range(400)]
    spark.createDataFrame(rows + rows[::4], TOPIC_RECORDS).write.parquet(f"{scratch}/topic_records.parquet")
    found = topics.dedupe_redelivered_messages(spark, scratch)
    steps = [line for line in plan(found).splitlines() if "Exchange" in line]
    assert len(steps) == 3 and sum("partition#" in line for line in steps) == 1
    assert found.filter("copies = 300").count() == 1
    assert_matches(found, scratch, topics.DEDUPE_REDELIVERED_MESSAGES_SQL)


def test_chunked_scans_agree_with_one_window(spark, sf001):
    from ingestkit.operators.ordered import previous_value, running_max_before

    df = topics.records(spark, sf001, "ts")
    small = running_max_before(df, ["topic", "partition"], "offset", "ts", "m", chunk=7)
    small = previous_value(small, ["topic", "partition"], "offset", "p", chunk=5)
    big = running_max_before(df, ["topic", "partition"], "offset", "ts", "m")
    big = previous_value(big, ["topic", "partition"], "offset", "p")
    a = small.select("topic", "partition", "offset", "m", "p")
    b = big.select("topic", "partition", "offset", "m", "p")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def exact_key_shares(spark, folder):
    df = topics.records(spark, folder, "key").filter(F.col("key").isNotNull())
    c = df.groupBy("topic", "key").count()
    t = c.groupBy("topic").agg(F.sum("count").alias("t"))
    return {(r.topic, bytes(r.key)): (r["count"], r.t) for r in c.join(t, "topic").collect()}


def test_approx_hot_keys_bounds(spark, sf001):
    exact = exact_key_shares(spark, sf001)
    got = {(r.topic, r.key_text): r.est_share for r in topics.approx_hot_keys(spark, sf001).collect()}
    for (topic, key), (n, t) in exact.items():
        text = key.decode("utf-8", errors="strict") if key else key.decode()
        if n >= 0.01 * t:
            assert (topic, text) in got
            assert abs(got[(topic, text)] - n / t) <= 0.001
        if n < 0.005 * t:
            assert (topic, text) not in got


def test_units_and_quantiles_within_bounds(spark, sf001):
    df = topics.records(spark, sf001, "ts", "key", "value")
    exact = {
        (r.topic, r.hour): (r.records, r.d)
        for r in df.filter(F.col("key").isNotNull())
        .groupBy("topic", F.date_trunc("hour", "ts").alias("hour"))
        .agg(F.count("*").alias("records"), F.count_distinct("key").alias("d"))
        .collect()
    }
    got = topics.approx_units_per_topic_hour(spark, sf001).collect()
    assert len(got) == len(exact)
    for r in got:
        n, d = exact[(r.topic, r.hour)]
        assert r.records == n and abs(r.approx_keys - d) <= 0.05 * d
    sizes = {}
    for r in df.filter(F.col("value").isNotNull()).select("topic", F.length("value").alias("s")).collect():
        sizes.setdefault(r.topic, []).append(r.s)
    for r in topics.message_size_quantiles(spark, sf001).collect():
        s = sorted(sizes[r.topic])
        m = len(s)
        assert r.records == m and r.max_size == s[-1]
        for p, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo = sum(1 for x in s if x < v)
            hi = sum(1 for x in s if x <= v)
            assert lo - 0.01 * m <= p * m <= hi + 0.01 * m


def test_telemetry_decode_quarantines_bad_values(spark, sf001, odd, scratch):
    for i, folder in enumerate((sf001, odd)):
        out = f"{scratch}/t{i}"
        got = topics.telemetry_decode(spark, folder, out)
        n = topics.records(spark, folder).filter(F.col("topic") == "telemetry").count()
        assert got.count() == n
        bad = spark.read.parquet(out + "/ok=false")
        assert bad.count() == got.filter(~F.col("ok")).count()
        assert got.filter(F.col("ok") & F.col("unit").isNull()).count() == 0


def test_land_topics_rerun_replaces(spark, sf001, scratch):
    out = scratch + "/landed"
    first = topics.land_topics_partitioned(spark, sf001, out).count()
    second = topics.land_topics_partitioned(spark, sf001, out).count()
    assert first == second


def test_folder_topic_round_trip(spark, scratch):
    # Made-up messages: two keys, one null key.
    rows = [("t", f"k{i % 2}", f"v{i}") for i in range(10)] + [("t", None, "solo")]
    msgs = spark.createDataFrame(rows, "topic string, key string, value string")
    target = scratch + "/topic"
    publish(msgs, target, partitions=4)
    publish(msgs, target, partitions=4)
    back = subscribe(spark, target, ["t"]).collect()
    assert len(back) == 22
    by_key = {}
    for r in back:
        if r.key is not None:
            by_key.setdefault(bytes(r.key), set()).add(r.partition)
    assert all(len(p) == 1 for p in by_key.values())
    assert all(0 <= r.partition < 4 for r in back)


def test_publish_under_one_batch_name_replaces(spark, scratch):
    # Made-up messages published twice under one batch name, then once more.
    rows = [("t", f"k{i % 3}", f"v{i}") for i in range(9)]
    msgs = spark.createDataFrame(rows, "topic string, key string, value string")
    target = scratch + "/topic"
    publish(msgs, target, partitions=2, batch="s000000000000")
    publish(msgs, target, partitions=2, batch="s000000000000")
    assert subscribe(spark, target, ["t"]).count() == 9
    publish(msgs, target, partitions=2, batch="s000000000001")
    assert subscribe(spark, target, ["t"]).count() == 18


def test_publish_stream_lands_each_message_once(spark, sf001, scratch):
    from ingestkit.sources.tables import read_stream
    from ingestkit.sources.topics import publish_stream

    lines = read_stream(spark, sf001, "line_feed").dropDuplicates(["line_id"])
    msgs = lines.select(
        F.lit("feed").alias("topic"), F.col("source").alias("key"), F.coalesce("line", F.lit("")).alias("value"),
        F.col("arrival_ts").alias("ts"),
    )
    publish_stream(msgs, scratch + "/topic", scratch + "/ck")
    publish_stream(msgs, scratch + "/topic", scratch + "/ck")
    n = spark.read.parquet(sf001 + "/line_feed.parquet").select("line_id").distinct().count()
    assert subscribe(spark, scratch + "/topic", ["feed"]).count() == n


def test_publish_then_stream_subscribe_round_trip(spark, sf001, scratch):
    from ingestkit.streaming.runner import drain, overwrite_batch

    target, table, ck = scratch + "/topic", scratch + "/landed", scratch + "/ck"
    msgs = topics.records(spark, sf001, "ts", "key", "value").filter(F.col("topic") == "audit").select(
        "topic", "key", "value", "ts"
    )
    for _ in range(2):
        publish(msgs, target, partitions=3)
        stream = subscribe(spark, target, ["audit"], streaming=True)
        drain(stream, lambda df, batch_id: overwrite_batch(df, table, batch_id), ck)
    got = spark.read.parquet(table).groupBy("key", "value").count()
    sent = msgs.union(msgs).groupBy("key", "value").count()
    assert sent.exceptAll(got).count() == 0 and got.exceptAll(sent).count() == 0


def test_heartbeats_with_a_trailing_line_break_do_not_count(spark, scratch):
    # Made-up heartbeat keys.
    rows = [("heartbeat", 0, i, datetime(2026, 3, 2), key, b"") for i, key in enumerate([b"Hb-key12", b"Hb-key12\n", b"Hb-key"])]
    spark.createDataFrame(rows, TOPIC_RECORDS).write.parquet(scratch + "/topic_records.parquet")
    assert [r.offset for r in topics.heartbeat_clock_skew(spark, scratch).collect()] == [0]
    # no telemetry at all gives no rows
    assert topics.telemetry_decode(spark, scratch).count() == 0


def test_kafka_without_connector_names_the_package(spark):
    import pytest

    with pytest.raises(RuntimeError, match="spark-sql-kafka"):
        subscribe(spark, topics=["t"], bootstrap_servers="broker.invalid:9092")
