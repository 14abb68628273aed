"""Landing streams into tables, exactly once across stops and restarts.

The stream's progress lives in its checkpoint folder.  Each micro-batch lands
in its own ``batch_id`` folders, which a replay replaces, and drops what other
batches have landed before, however long ago.  Only ``stream_dedupe_lines``
forgets: it bounds its memory by a watermark on ``arrival_ts``.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ingestkit.functions.binary import utf8_text
from ingestkit.functions.time import slice_end
from ingestkit.operators.ranking import top_k
from ingestkit.session import shared_root, use_utc, work_dir
from ingestkit.sources.tables import LINE_FEED, read_stream
from ingestkit.streaming.once import land_once
from ingestkit.streaming.runner import drain, start_with_partitions

DEDUPE_DELAY = "1 hour"
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


# --- lines ---------------------------------------------------------------------


def run_line_landing(stream: DataFrame, table: str, checkpoint: str) -> None:
    """Append each line of ``stream`` once to the Parquet table ``table``."""
    drain(stream, lambda df, batch_id: land_once(df, table, batch_id, ["line_id"], "line_id"), checkpoint)


def run_line_dedupe(stream: DataFrame, table: str, checkpoint: str, delay: str = DEDUPE_DELAY) -> None:
    """Append each line once as long as its copies follow within ``delay`` of
    ``arrival_ts``; lines behind the watermark are dropped as late.  The ids
    in question are kept in a state store on the executors' disks."""
    deduped = stream.withWatermark("arrival_ts", delay).dropDuplicatesWithinWatermark(["line_id"])
    writer = (
        deduped.writeStream.format("parquet")
        .option("path", table)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
    )
    query = start_with_partitions(writer, stream.sparkSession, state_store=STATE_STORE)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def line_stream_landing(
    spark: SparkSession, folder: str, table: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Land the line feed as a stream, one row per line, exactly as received."""
    use_utc(spark)
    base = work_dir(spark, "line_stream_landing")
    table = table or f"{base}/table"
    checkpoint = checkpoint or f"{base}/checkpoint"
    run_line_landing(read_stream(spark, folder, "line_feed"), table, checkpoint)
    return spark.read.schema(LINE_FEED).parquet(table).select(*LINE_FEED.fieldNames())


LINE_STREAM_LANDING_SQL = "SELECT DISTINCT line_id, source, arrival_ts, line FROM line_feed"


def stream_dedupe_lines(
    spark: SparkSession, folder: str, table: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Streaming deduplication of repeated line deliveries, with the dedupe
    state bounded by a watermark on ``arrival_ts``."""
    use_utc(spark)
    base = work_dir(spark, "stream_dedupe_lines")
    table = table or f"{base}/table"
    checkpoint = checkpoint or f"{base}/checkpoint"
    run_line_dedupe(read_stream(spark, folder, "line_feed"), table, checkpoint)
    return spark.read.schema(LINE_FEED).parquet(table)


STREAM_DEDUPE_LINES_SQL = LINE_STREAM_LANDING_SQL


# --- topics --------------------------------------------------------------------

LANDED_RECORD = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("key_text", T.StringType()),
        T.StructField("value_text", T.StringType()),
        T.StructField("run", T.IntegerType()),
        T.StructField("batch_id", T.LongType()),
    ]
)


def consumer_folder(spark: SparkSession, consumer: str) -> str:
    """The folder of a named consumer: its checkpoint (progress) and, by
    default, its landed table.  One per name, shared by all of its runs."""
    return f"{shared_root(spark)}/consumers/{consumer}"


def consumer_checkpoint(spark: SparkSession, consumer: str) -> str:
    return f"{consumer_folder(spark, consumer)}/checkpoint"


def run_topic_ingest(
    stream: DataFrame,
    table: str,
    checkpoint: str,
    topics: Sequence[str] | None = None,
    run: int = 1,
) -> None:
    """Land decoded records of ``topics`` from ``stream`` into ``table``.

    A record read twice (same topic, partition, offset) lands once; producer
    retries at other offsets are separate records and land too.
    """
    if topics:
        stream = stream.filter(F.col("topic").isin(list(topics)))

    def handle(df: DataFrame, batch_id: int) -> None:
        decoded = df.select(
            "topic", "partition", "offset", "ts", "key", "value",
            utf8_text("key").alias("key_text"), utf8_text("value").alias("value_text"),
            F.lit(run).cast("int").alias("run"),
        )
        land_once(decoded, table, batch_id, ["topic", "partition", "offset"], "offset")

    drain(stream, handle, checkpoint)


def read_landed_records(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.schema(LANDED_RECORD).parquet(table).select(*LANDED_RECORD.fieldNames())


def run_broker_ingest(
    spark: SparkSession, consumer: str, topics: Sequence[str], bootstrap_servers: str, table: str | None = None
) -> DataFrame:
    """Subscribe to a broker's topics as a named consumer and land its records
    once each; a consumer that was stopped continues where it was.  Returns
    the landed table."""
    from ingestkit.sources.topics import subscribe

    table = table or f"{consumer_folder(spark, consumer)}/table"
    stream = subscribe(spark, None, topics, bootstrap_servers, consumer, streaming=True)
    run_topic_ingest(stream, table, consumer_checkpoint(spark, consumer))
    return read_landed_records(spark, table)


def topic_ingest_resumable(
    spark: SparkSession,
    folder: str,
    topics: Sequence[str] | None = None,
    consumer: str | None = None,
    table: str | None = None,
) -> DataFrame:
    """Subscribe to ``topics`` (all when None) as a named consumer, from the
    earliest record, and land every record once; returns the landed table.

    A consumer name keeps its progress and its table together, so calling
    again with the same name lands only what is new and returns the whole
    table; without a name the call is a fresh, one-off consumer."""
    use_utc(spark)
    consumer = consumer or f"anonymous-{uuid.uuid4().hex}"
    checkpoint = consumer_checkpoint(spark, consumer)
    table = table or f"{consumer_folder(spark, consumer)}/table"
    run_topic_ingest(read_stream(spark, folder, "topic_records"), table, checkpoint, topics)
    return read_landed_records(spark, table).select(
        "topic", "partition", "offset", "ts", "key", "value", "key_text", "value_text"
    )


TOPIC_INGEST_RESUMABLE_SQL = """
SELECT DISTINCT topic, "partition", "offset", ts, key, value,
  CASE WHEN key IS NOT NULL THEN try(decode(key)) END AS key_text,
  CASE WHEN value IS NOT NULL THEN try(decode(value)) END AS value_text
FROM topic_records
"""


def resume_runs(spark: SparkSession, deliveries: str, consumer: str, table: str, run: int) -> None:
    """One run of a named consumer over a delivery folder: it continues from
    the consumer's checkpoint and stops once everything available is landed."""
    stream = read_stream(spark, deliveries, "topic_records", "*.parquet", recursive=True)
    run_topic_ingest(stream, table, consumer_checkpoint(spark, consumer), run=run)


# --- lists ---------------------------------------------------------------------

LANDED_ELEMENT = T.StructType(
    [
        T.StructField("list_key", T.StringType()),
        T.StructField("seq", T.LongType()),
        T.StructField("value", T.StringType()),
        T.StructField("batch_end", T.TimestampType()),
        T.StructField("batch_id", T.LongType()),
    ]
)


def run_list_ingest(
    stream: DataFrame, table: str, checkpoint: str, keys: Sequence[str], interval: int = 15, preview: bool = True
) -> None:
    """Land the elements of the lists named in ``keys`` (exact names) with
    their 15-second batch.

    With ``preview``, the first ten elements of every 15-second batch that a
    micro-batch adds to are printed to the console.
    """
    selected = stream.filter(F.col("list_key").isin(list(keys)))

    def handle(df: DataFrame, batch_id: int) -> None:
        rows = df.select("list_key", "seq", "value", slice_end("pushed_at", interval).alias("batch_end"))
        land_once(rows, table, batch_id, ["list_key", "seq"], "seq")
        if preview:
            added = df.sparkSession.read.schema(LANDED_ELEMENT).parquet(table).filter(F.col("batch_id") == batch_id)
            shown = read_preview(df.sparkSession, table).join(added.select("batch_end").distinct(), "batch_end", "left_semi")
            for row in shown.orderBy("batch_end", "rank").toLocalIterator():
                print(row.batch_end, row.rank, row.list_key, row.seq, row.value)

    drain(selected, handle, checkpoint)


def read_preview(spark: SparkSession, table: str, rows: int = 10) -> DataFrame:
    """The first ``rows`` elements of every 15-second batch of a landed table,
    by seq, then list name."""
    landed = spark.read.schema(LANDED_ELEMENT).parquet(table)
    ranked = top_k(landed, ["batch_end"], [F.col("seq").asc(), F.col("list_key").asc()], rows)
    return ranked.select("batch_end", F.col("rank").cast("int"), "list_key", "seq", "value")


def list_stream_ingest(
    spark: SparkSession,
    folder: str,
    keys: Sequence[str] = ("TRK_FEED:01",),
    table: str | None = None,
    checkpoint: str | None = None,
) -> DataFrame:
    """Consume named lists as a stream in 15-second batches; land every
    element once.  Reads never remove anything from the source."""
    use_utc(spark)
    base = work_dir(spark, "list_stream_ingest")
    table = table or f"{base}/table"
    checkpoint = checkpoint or f"{base}/checkpoint"
    run_list_ingest(read_stream(spark, folder, "list_entries"), table, checkpoint, keys, preview=True)
    return spark.read.schema(LANDED_ELEMENT).parquet(table).select("list_key", "seq", "value", "batch_end")


LIST_STREAM_INGEST_SQL = """
SELECT DISTINCT list_key, seq, value, make_timestamp((epoch_us(pushed_at) // 15000000 + 1) * 15000000) AS batch_end
FROM list_entries WHERE list_key IN ('TRK_FEED:01')
"""
