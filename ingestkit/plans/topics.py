"""Reports over records read from topics (``topic_records``).

A record is identified by ``(topic, partition, offset)``; a record read
twice is one record.  Producer retries are separate records at other
offsets carrying the same key, value and time.  Keys and values are bytes;
``*_text`` columns are their UTF-8 decoding, null when invalid.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ingestkit.functions.binary import byte_length, utf8_text
from ingestkit.functions.envelope import parse_body
from ingestkit.functions.time import epoch_millis, truncate
from ingestkit.operators.ordered import lag_seconds, previous_value, running_max_before
from ingestkit.operators.ranking import top_k
from ingestkit.operators.sketches import frequent_items
from ingestkit.operators.skew import hot_keys
from ingestkit.session import use_utc, work_dir
from ingestkit.sources.tables import read_distinct, read_table

RECORD = ["topic", "partition", "offset"]
# what records of one message agree in; the time differs most, so it comes first where they are sorted
MESSAGE = ["ts", "key", "value", "topic"]


def records(spark: SparkSession, folder: str, *columns: str, by: Sequence[str] = ()) -> DataFrame:
    """Distinct records, projected to the identity plus ``columns``; with ``by``,
    those that agree in these columns are together (see ``read_distinct``)."""
    use_utc(spark)
    cols = list(dict.fromkeys(RECORD + list(columns)))
    return read_distinct(spark, folder, "topic_records", *cols, by=by)


def message_form(df: DataFrame, key_prefix: str = "Msg-key", value_prefix: str = "Msg", ts: str = "ts") -> DataFrame:
    """Add ``msg_key`` and ``msg_value``: a prefix followed by the epoch
    milliseconds of ``ts`` (truncated), with no separator."""
    ms = epoch_millis(ts).cast("string")
    return df.withColumn("msg_key", F.concat(F.lit(key_prefix), ms)).withColumn(
        "msg_value", F.concat(F.lit(value_prefix), ms)
    )


def keyed_messages(
    spark: SparkSession, folder: str, key_prefix: str = "Msg-key", value_prefix: str = "Msg"
) -> DataFrame:
    """Every record shaped into the prefix-plus-milliseconds message form."""
    df = records(spark, folder, "ts")
    return message_form(df, key_prefix, value_prefix).select(*RECORD, "msg_key", "msg_value")


KEYED_MESSAGES_SQL = """
SELECT DISTINCT topic, "partition", "offset",
  'Msg-key' || CAST(epoch_us(ts) // 1000 AS VARCHAR) AS msg_key,
  'Msg' || CAST(epoch_us(ts) // 1000 AS VARCHAR) AS msg_value
FROM topic_records
"""


def first_records(df: DataFrame) -> DataFrame:
    """One row per message of distinct records: its first record and copies."""
    agg = df.groupBy(*MESSAGE).agg(
        F.min(F.struct("partition", "offset")).alias("first"), F.count(F.lit(1)).alias("copies")
    )
    return agg.select(
        "topic",
        F.col("first.partition").alias("partition"),
        F.col("first.offset").alias("offset"),
        "ts",
        "key",
        "value",
        "copies",
    )


def dedupe_redelivered_messages(spark: SparkSession, folder: str) -> DataFrame:
    """One row per message (topic, key, value, ts): its first record and copies.

    Records are shuffled once, by message.  Only a second that holds a large
    share of all records can have a message that would fill a task; records of
    such seconds are counted inside the tasks that have them first.
    """
    second = F.unix_seconds("ts")
    seconds = read_table(spark, folder, "topic_records").select(second.alias("second"))
    # more than half of what a shuffle partition holds on average: at most two seconds for each
    share = 0.5 / int(spark.conf.get("spark.sql.shuffle.partitions"))
    crowded = [row.second for row in hot_keys(seconds, ["second"], share).collect()]

    together = records(spark, folder, "ts", "key", "value", by=MESSAGE)
    if not crowded:
        return first_records(together)
    in_crowd = F.coalesce(second.isin(crowded), F.lit(False))
    spread = records(spark, folder, "ts", "key", "value").filter(in_crowd)
    return first_records(together.filter(~in_crowd)).unionByName(first_records(spread))


DEDUPE_REDELIVERED_MESSAGES_SQL = """
WITH r AS (SELECT DISTINCT topic, "partition", "offset", ts, key, value FROM topic_records),
n AS (SELECT *, row_number() OVER (PARTITION BY topic, key, value, ts ORDER BY "partition", "offset") AS rn,
        count(*) OVER (PARTITION BY topic, key, value, ts) AS copies FROM r)
SELECT topic, "partition", "offset", ts, key, value, CAST(copies AS BIGINT) AS copies FROM n WHERE rn = 1
"""


def partition_offset_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """First and last offset, record count and time range of each partition."""
    df = records(spark, folder, "ts")
    return df.groupBy("topic", "partition").agg(
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.count(F.lit(1)).alias("records"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


PARTITION_OFFSET_RANGES_SQL = """
WITH r AS (SELECT DISTINCT topic, "partition", "offset", ts FROM topic_records)
SELECT topic, "partition", min("offset") AS min_offset, max("offset") AS max_offset,
  CAST(count(*) AS BIGINT) AS records, min(ts) AS first_ts, max(ts) AS last_ts
FROM r GROUP BY 1, 2
"""


def offset_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Holes in each partition's offset sequence."""
    use_utc(spark)
    df = read_table(spark, folder, "topic_records").select(*RECORD)
    # copies are dropped inside the scan's own (topic, partition, chunk) shuffle
    scanned = previous_value(df, ["topic", "partition"], "offset", "prev", distinct=True)
    gaps = scanned.filter(F.col("offset") - F.col("prev") > 1)
    return gaps.select(
        "topic",
        "partition",
        (F.col("prev") + 1).alias("gap_start"),
        (F.col("offset") - 1).alias("gap_end"),
        (F.col("offset") - F.col("prev") - 1).alias("missing"),
    )


OFFSET_GAPS_SQL = """
WITH r AS (SELECT DISTINCT topic, "partition", "offset" FROM topic_records),
l AS (SELECT *, lag("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS prev FROM r)
SELECT topic, "partition", prev + 1 AS gap_start, "offset" - 1 AS gap_end, "offset" - prev - 1 AS missing
FROM l WHERE "offset" - prev > 1
"""


def key_counts(spark: SparkSession, folder: str) -> DataFrame:
    """``topic, key, n`` over distinct records with a key, plus the topic total."""
    df = records(spark, folder, "key").filter(F.col("key").isNotNull())
    counts = df.groupBy("topic", "key").agg(F.count(F.lit(1)).alias("n"))
    totals = counts.groupBy("topic").agg(F.sum("n").alias("total"))
    # one row per topic: a bounded broadcast
    return counts.join(F.broadcast(totals), "topic")


def hot_message_keys(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent keys of each topic and their share."""
    counts = key_counts(spark, folder)
    ranked = top_k(counts, ["topic"], [F.col("n").desc(), F.col("key").asc()], k)
    return ranked.select(
        "topic",
        F.col("rank").cast("int"),
        utf8_text("key").alias("key_text"),
        "n",
        (F.col("n") / F.col("total")).alias("share"),
    )


HOT_MESSAGE_KEYS_SQL = """
WITH r AS (SELECT DISTINCT topic, "partition", "offset", key FROM topic_records WHERE key IS NOT NULL),
c AS (SELECT topic, key, count(*) AS n FROM r GROUP BY 1, 2),
t AS (SELECT topic, sum(n) AS total FROM c GROUP BY 1),
k AS (SELECT c.*, t.total, row_number() OVER (PARTITION BY c.topic ORDER BY n DESC, key) AS rank
      FROM c JOIN t USING (topic))
SELECT topic, CAST(rank AS INTEGER) AS rank,
  CASE WHEN key IS NOT NULL THEN try(decode(key)) END AS key_text, CAST(n AS BIGINT) AS n, n / total AS share
FROM k WHERE rank <= 10
"""


def key_partition_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Records, distinct keys, keyless records and skew of each partition."""
    df = records(spark, folder, "key")
    per = df.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("key").alias("keys"),
        F.count_if(F.col("key").isNull()).alias("null_keys"),
    )
    w = Window.partitionBy("topic")
    fair = F.sum("records").over(w) / F.count(F.lit(1)).over(w)
    return per.withColumn("skew", F.col("records") / fair)


KEY_PARTITION_BALANCE_SQL = """
WITH r AS (SELECT DISTINCT topic, "partition", "offset", key FROM topic_records),
p AS (SELECT topic, "partition", count(*) AS records, count(DISTINCT key) AS keys,
        count(*) FILTER (WHERE key IS NULL) AS null_keys FROM r GROUP BY 1, 2)
SELECT topic, "partition", CAST(records AS BIGINT) AS records, CAST(keys AS BIGINT) AS keys,
  CAST(null_keys AS BIGINT) AS null_keys,
  records / (sum(records) OVER (PARTITION BY topic) / count(*) OVER (PARTITION BY topic)) AS skew
FROM p
"""


def heartbeat_clock_skew(spark: SparkSession, folder: str, prefix: str = "Hb-key") -> DataFrame:
    """Send time embedded in prefix-plus-milliseconds keys against the record time."""
    df = records(spark, folder, "ts", "key")
    text = utf8_text("key")
    digits = F.substring(text, F.lit(len(prefix) + 1), F.length(text))
    matched = df.filter(text.startswith(prefix) & digits.rlike(r"^[0-9]+\z"))
    sent = digits.try_cast("long")
    out = matched.select(*RECORD, sent.alias("sent_ms"), epoch_millis("ts").alias("ts_ms"))
    return out.filter(F.col("sent_ms").isNotNull()).withColumn(
        "skew_ms", F.col("ts_ms") - F.col("sent_ms")
    )


HEARTBEAT_CLOCK_SKEW_SQL = """
WITH r AS (SELECT DISTINCT topic, "partition", "offset", ts, key FROM topic_records),
t AS (SELECT *, try(decode(key)) AS k FROM r)
SELECT topic, "partition", "offset", CAST(substr(k, 7) AS BIGINT) AS sent_ms, epoch_us(ts) // 1000 AS ts_ms,
  epoch_us(ts) // 1000 - CAST(substr(k, 7) AS BIGINT) AS skew_ms
FROM t WHERE regexp_full_match(k, 'Hb-key[0-9]+')
"""


def late_message_report(spark: SparkSession, folder: str, delay_seconds: int = 600) -> DataFrame:
    """Records whose time lags their partition's progress by more than the delay."""
    use_utc(spark)
    df = read_table(spark, folder, "topic_records").select(*RECORD, "ts")
    scanned = running_max_before(df, ["topic", "partition"], "offset", "ts", "prev_max", distinct=True)
    late = scanned.filter(
        F.col("ts") < F.col("prev_max") - F.expr(f"INTERVAL {int(delay_seconds)} SECONDS")
    )
    return late.select(*RECORD, "ts", lag_seconds(F.col("prev_max"), F.col("ts")).alias("lag_s"))


LATE_MESSAGE_REPORT_SQL = """
WITH r AS (SELECT DISTINCT topic, "partition", "offset", ts FROM topic_records),
m AS (SELECT *, max(ts) OVER (PARTITION BY topic, "partition" ORDER BY "offset"
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max FROM r)
SELECT topic, "partition", "offset", ts, (epoch_us(prev_max) - epoch_us(ts)) // 1000000 AS lag_s
FROM m WHERE ts < prev_max - INTERVAL 10 MINUTE
"""


def topic_throughput(spark: SparkSession, folder: str) -> DataFrame:
    """Records, key-plus-value bytes and tombstones per topic and minute."""
    df = records(spark, folder, "ts", "key", "value")
    return df.groupBy("topic", truncate("ts", "minute").alias("minute")).agg(
        F.count(F.lit(1)).alias("records"),
        F.sum(byte_length("key") + byte_length("value")).cast("long").alias("bytes"),
        F.count_if(F.col("value").isNull()).alias("tombstones"),
    )


TOPIC_THROUGHPUT_SQL = """
WITH r AS (SELECT DISTINCT topic, "partition", "offset", ts, key, value FROM topic_records)
SELECT topic, date_trunc('minute', ts) AS minute, CAST(count(*) AS BIGINT) AS records,
  CAST(sum(coalesce(octet_length(key), 0) + coalesce(octet_length(value), 0)) AS BIGINT) AS bytes,
  CAST(count(*) FILTER (WHERE value IS NULL) AS BIGINT) AS tombstones
FROM r GROUP BY 1, 2
"""


NUMBER_TYPES_PREFIXES = ("TINYINT", "SMALLINT", "INT", "BIGINT", "DECIMAL", "DOUBLE", "FLOAT")
INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def _is_number(t):
    cond = F.lit(False)
    for p in NUMBER_TYPES_PREFIXES:
        cond = cond | t.startswith(p)
    return F.coalesce(cond, F.lit(False))


TELEMETRY_MEMBERS = ("unit", "lat", "lon", "speed", "ms")


def decode_telemetry(df: DataFrame) -> DataFrame:
    """Typed position fields from JSON telemetry values; ``ok`` false and nulls
    unless the value is a UTF-8 JSON object with string ``unit``, numeric
    ``lat``, ``lon``, ``speed`` and integer ``ms``.

    The value is parsed once into a VARIANT column and the members are read
    from it in later projections; Spark keeps the projections apart rather
    than repeating the parse in every output column.
    """
    parsed = df.select("partition", "offset", "value", parse_body(utf8_text("value")).alias("_v"))
    members = parsed.select(
        "partition",
        "offset",
        "value",
        F.coalesce(F.schema_of_variant("_v").startswith("OBJECT"), F.lit(False)).alias("_obj"),
        *[F.try_variant_get("_v", f"$.{m}", "variant").alias(f"_m_{m}") for m in TELEMETRY_MEMBERS],
    )
    types = members.select(
        "*", *[F.schema_of_variant(f"_m_{m}").alias(f"_t_{m}") for m in TELEMETRY_MEMBERS]
    )
    ok = (
        F.col("_obj")
        & (F.col("_t_unit") == "STRING")
        & _is_number(F.col("_t_lat"))
        & _is_number(F.col("_t_lon"))
        & _is_number(F.col("_t_speed"))
        & F.col("_t_ms").isin(*INTEGER_TYPES)
    )
    flagged = types.withColumn("ok", F.coalesce(ok, F.lit(False)))
    return flagged.select(
        "partition",
        "offset",
        "ok",
        F.when(F.col("ok"), F.try_variant_get("_m_unit", "$", "string")).alias("unit"),
        F.when(F.col("ok"), F.try_variant_get("_m_lat", "$", "double")).alias("lat"),
        F.when(F.col("ok"), F.try_variant_get("_m_lon", "$", "double")).alias("lon"),
        F.when(F.col("ok"), F.try_variant_get("_m_speed", "$", "double")).alias("speed"),
        F.when(F.col("ok"), F.try_variant_get("_m_ms", "$", "long")).alias("ms"),
        "value",
    )


def telemetry_decode(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Decode telemetry records, landing parsed rows and a quarantine of the rest.

    One write partitioned by ``ok``; ``ok=false`` keeps the raw value.
    Returns the landed rows read back.
    """
    use_utc(spark)
    df = read_table(spark, folder, "topic_records").filter(F.col("topic") == "telemetry")
    decoded = decode_telemetry(df.select(*RECORD, "value").distinct())
    target = out or work_dir(spark, "telemetry_decode")
    decoded.write.mode("errorifexists").partitionBy("ok").parquet(target)
    landed = spark.read.schema(decoded.schema).parquet(target)
    return landed.select(
        "partition", "offset", "ok", "unit", "lat", "lon", "speed", "ms"
    )


def consumer_lag(progress: DataFrame, offsets: DataFrame, chunk: int = 1 << 20) -> DataFrame:
    """How far each consumer trails every partition of the topics it reads.

    ``lag`` counts the distinct ``offsets`` above the landed one.  They are
    counted per range of ``chunk`` offsets; only the range that holds a landed
    offset is compared row by row.
    """
    at = ["consumer", "topic", "partition"]
    landed = progress.groupBy(*at).agg(F.max("landed_offset").alias("landed_offset"))
    ranged = offsets.select(*RECORD, F.floor(F.col("offset") / chunk).alias("_chunk"))
    counts = ranged.groupBy("topic", "partition", "_chunk").agg(F.count(F.lit(1)).alias("_n"), F.max("offset").alias("_last"))
    reads = landed.select("consumer", "topic").distinct()
    read = reads.join(counts.select("topic", "partition").distinct(), "topic").select(*at)
    known = read.union(landed.select(*at)).distinct().join(landed, at, "left")
    known = known.withColumn("_at", F.floor(F.col("landed_offset") / chunk))
    above = F.when(F.col("_at").isNull() | (F.col("_chunk") > F.col("_at")), F.col("_n"))
    whole = known.join(counts, ["topic", "partition"], "left").groupBy(*at, "landed_offset").agg(
        F.max("_last").alias("latest_offset"), F.coalesce(F.sum(above), F.lit(0)).alias("_whole")
    )
    marks = known.filter("_at is not null").withColumnRenamed("_at", "_chunk")
    within = ranged.join(marks, ["topic", "partition", "_chunk"]).filter("offset > landed_offset")
    part = within.groupBy(*at).agg(F.count(F.lit(1)).alias("_part"))
    lag = F.col("_whole") + F.coalesce("_part", F.lit(0))
    return whole.join(part, at, "left").select(*at, "landed_offset", "latest_offset", lag.alias("lag"))


def topic_consumer_lag(spark: SparkSession, folder: str) -> DataFrame:
    """The lag of every named consumer per partition."""
    return consumer_lag(read_table(spark, folder, "consumer_progress"), records(spark, folder))


TOPIC_CONSUMER_LAG_SQL = """
WITH r AS (SELECT DISTINCT topic, "partition", "offset" FROM topic_records),
l AS (SELECT consumer, topic, "partition", max(landed_offset) AS landed_offset FROM consumer_progress GROUP BY ALL),
k AS (SELECT consumer, topic, "partition" FROM l
      UNION SELECT consumer, topic, "partition" FROM (SELECT DISTINCT consumer, topic FROM l) JOIN r USING (topic))
SELECT k.consumer, k.topic, k."partition", any_value(l.landed_offset) AS landed_offset, max(r."offset") AS latest_offset,
  CAST(count(r."offset") FILTER (WHERE l.landed_offset IS NULL OR r."offset" > l.landed_offset) AS BIGINT) AS lag
FROM k LEFT JOIN l USING (consumer, topic, "partition") LEFT JOIN r USING (topic, "partition")
GROUP BY 1, 2, 3
"""


def compact_topic_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Latest value per (topic, partition, key), without keys whose latest is a tombstone.

    ``max(struct(offset, ...))`` reduces a hot key inside each task before
    the shuffle.
    """
    df = records(spark, folder, "ts", "key", "value").filter(F.col("key").isNotNull())
    latest = df.groupBy("topic", "partition", "key").agg(
        F.max(F.struct("offset", "ts", "value")).alias("l")
    )
    return latest.filter(F.col("l.value").isNotNull()).select(
        "topic",
        "key",
        utf8_text("key").alias("key_text"),
        "partition",
        F.col("l.offset").alias("offset"),
        F.col("l.ts").alias("ts"),
        F.col("l.value").alias("value"),
    )


COMPACT_TOPIC_LATEST_SQL = """
WITH r AS (SELECT DISTINCT topic, "partition", "offset", ts, key, value FROM topic_records WHERE key IS NOT NULL),
l AS (SELECT *, row_number() OVER (PARTITION BY topic, "partition", key ORDER BY "offset" DESC) AS rn FROM r)
SELECT topic, key, try(decode(key)) AS key_text, "partition", "offset", ts, value
FROM l WHERE rn = 1 AND value IS NOT NULL
"""


def approx_hot_keys(
    spark: SparkSession, folder: str, support: float = 0.01, error: float = 0.001
) -> DataFrame:
    """Keys above ``support`` of their topic's keyed records, from bounded summaries.

    Each task keeps ``1/error`` counters per topic, so shares are
    overestimated by at most ``error`` and every key above ``support`` is
    found.
    """
    df = records(spark, folder, "key").filter(F.col("key").isNotNull())
    est = frequent_items(df, ["topic"], "key", int(1 / error) + 1)
    return est.filter(F.col("est_n") >= F.lit(support) * F.col("total")).select(
        "topic", utf8_text("key").alias("key_text"), (F.col("est_n") / F.col("total")).alias("est_share")
    )


def approx_units_per_topic_hour(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Exact records and HyperLogLog++ distinct keys per topic and hour."""
    df = records(spark, folder, "ts", "key").filter(F.col("key").isNotNull())
    return df.groupBy("topic", truncate("ts", "hour").alias("hour")).agg(
        F.count(F.lit(1)).alias("records"), F.approx_count_distinct("key", rsd).alias("approx_keys")
    )


def message_size_quantiles(spark: SparkSession, folder: str, accuracy: int = 10000) -> DataFrame:
    """Value-size quantiles per topic with rank error at most ``1/accuracy``."""
    df = records(spark, folder, "value").filter(F.col("value").isNotNull())
    size = F.length("value").cast("long")
    agg = df.groupBy("topic").agg(
        F.count(F.lit(1)).alias("records"),
        F.percentile_approx(size, [0.5, 0.9, 0.99], accuracy).alias("q"),
        F.max(size).alias("max_size"),
    )
    return agg.select(
        "topic",
        "records",
        F.col("q")[0].cast("long").alias("p50"),
        F.col("q")[1].cast("long").alias("p90"),
        F.col("q")[2].cast("long").alias("p99"),
        "max_size",
    )


def land_topics_partitioned(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Land decoded records in folders per topic and hour; reruns replace them.

    Dynamic partition overwrite replaces exactly the (topic, hour) folders
    being written, so a rerun never doubles rows and leaves other hours be.
    """
    df = records(spark, folder, "ts", "key", "value")
    landed = df.select(
        "partition",
        "offset",
        utf8_text("key").alias("key_text"),
        utf8_text("value").alias("value_text"),
        "topic",
        truncate("ts", "hour").alias("hour"),
    )
    target = out or work_dir(spark, "land_topics_partitioned")
    # Rebalance by folder: adaptive execution merges small topic-hours and
    # splits hot ones, so each folder gets a few well-sized files.
    (
        landed.hint("rebalance", "topic", "hour")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("topic", "hour")
        .parquet(target)
    )
    back = spark.read.schema(landed.schema).parquet(target)
    return back.select("topic", "hour", "partition", "offset", "key_text", "value_text")


LAND_TOPICS_PARTITIONED_SQL = """
SELECT DISTINCT topic, date_trunc('hour', ts) AS hour, "partition", "offset",
  CASE WHEN key IS NOT NULL THEN try(decode(key)) END AS key_text,
  CASE WHEN value IS NOT NULL THEN try(decode(value)) END AS value_text
FROM topic_records
"""


def keyed_message_publish(
    spark: SparkSession,
    folder: str,
    topic: str = "test",
    key_prefix: str = "Msg-key",
    value_prefix: str = "Msg",
    partitions: int = 4,
    target: str | None = None,
    bootstrap_servers: str | None = None,
) -> DataFrame:
    """Publish one keyed, time-stamped message per received line, then read
    the topic back and confirm every message arrived.

    The key picks the partition, so equal keys share one.  With
    ``bootstrap_servers`` the messages go to Kafka with leader
    acknowledgement (``acks=1``); otherwise to a folder topic at ``target``,
    where the write job's commit is the acknowledgement.  Returns, per line,
    the message as read back: ``line_id, topic, key, value, partition``.
    """
    from ingestkit.sources.topics import publish, subscribe

    use_utc(spark)
    lines = read_distinct(spark, folder, "line_feed", "line_id", "arrival_ts")
    msgs = message_form(lines, key_prefix, value_prefix, "arrival_ts").select(
        "line_id", F.lit(topic).alias("topic"), F.col("msg_key").alias("key"),
        F.col("msg_value").alias("value"), F.col("arrival_ts").alias("ts"),
    )
    target = target or f"{work_dir(spark, 'keyed_message_publish')}/topic"
    publish(msgs.select("topic", "key", "value", "ts"), target, partitions, bootstrap_servers, acks="1")
    back = subscribe(spark, target, [topic], bootstrap_servers)
    # Equal keys carry equal values and share a partition, so the read-back
    # messages are summarised per key and matched to the lines by key.
    per_key = back.groupBy("topic", "key").agg(
        F.count(F.lit(1)).alias("arrived"),
        F.min("partition").alias("partition"),
        F.max("partition").alias("pmax"),
        F.min("value").alias("value"),
    )
    sent = msgs.groupBy("topic", F.col("key").cast("binary").alias("key")).agg(F.count(F.lit(1)).alias("sent"))
    check = sent.join(per_key, ["topic", "key"], "full").filter(
        F.col("arrived").isNull() | F.col("sent").isNull() | (F.col("arrived") < F.col("sent"))
        | (F.col("partition") != F.col("pmax"))
    )
    missing = check.limit(5).collect()
    if missing:
        raise RuntimeError(f"messages missing from topic {topic}: {[r.key for r in missing]}")
    out = msgs.select("line_id", "topic", F.col("key").cast("binary").alias("key")).join(
        per_key.select("topic", "key", "value", "partition"), ["topic", "key"]
    )
    return out.select(
        "line_id", "topic", F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"),
        "partition",
    )
