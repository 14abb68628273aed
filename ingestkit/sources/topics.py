"""Topic transport: publish keyed messages and subscribe to them.

- **Kafka**, when ``bootstrap_servers`` is given: Spark's ``kafka`` source
  and sink (the ``spark-sql-kafka`` package must be on the classpath).
- **Folder**: a Parquet dataset partitioned by ``topic``, ``partition`` and
  ``batch`` (one folder per publish).  A publish is one Spark write job
  whose commit is the acknowledgement; a publish repeated under the same
  batch name replaces its own folder, so a replayed stream micro-batch is
  not published twice.

The message partition comes from the key, so equal keys always share a
partition; null keys spread by a hash of the value.
"""

from __future__ import annotations

from collections.abc import Sequence

import contextlib
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T



@contextlib.contextmanager
def _kafka_required():
    """Turn Spark's missing-source error into one that names the package."""
    try:
        yield
    except Exception as exc:
        if "kafka" in str(exc).lower() and ("DATA_SOURCE_NOT_FOUND" in str(exc) or "Failed to find" in str(exc)):
            raise RuntimeError(
                "the Kafka transport needs Spark's Kafka connector on the classpath "
                "(org.apache.spark:spark-sql-kafka-0-10 for this Spark version)"
            ) from exc
        raise


def key_partition(key: Column, value: Column, partitions: int) -> Column:
    """Partition of a message: a hash of the key bytes, or of the value when
    the key is null, modulo ``partitions``."""
    h = F.when(key.isNotNull(), F.xxhash64(key)).otherwise(F.xxhash64(value))
    return F.pmod(h, F.lit(partitions)).cast("int")


def publish(
    messages: DataFrame,
    target: str | None = None,
    partitions: int = 4,
    bootstrap_servers: str | None = None,
    acks: str = "1",
    batch: str | None = None,
) -> None:
    """Publish ``topic, key, value`` rows (strings or bytes), partitioned by key.

    With ``bootstrap_servers`` the rows go to Kafka with ``acks`` (leader
    acknowledgement by default).  Otherwise they go to the folder topic at
    ``target`` under ``batch`` (a fresh name when None): publishing again
    under the same name replaces that batch instead of adding to it.
    """
    msgs = messages.select(
        F.col("topic").cast("string").alias("topic"),
        F.col("key").cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
        *([F.col("ts")] if "ts" in messages.columns else [F.current_timestamp().alias("ts")]),
    )
    if bootstrap_servers:
        with _kafka_required():
            (
                msgs.select("topic", "key", "value")
                .write.format("kafka")
                .option("kafka.bootstrap.servers", bootstrap_servers)
                .option("kafka.acks", acks)
                .save()
            )
        return
    if target is None:
        raise ValueError("a folder topic needs a target path")
    keyed = msgs.withColumn("partition", key_partition(F.col("key"), F.col("value"), partitions))
    (
        keyed.withColumn("batch", F.lit(batch or f"p{uuid.uuid4().hex}"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("topic", "partition", "batch")
        .parquet(target)
    )


FOLDER_TOPIC = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("batch", T.StringType()),
    ]
)


def subscribe(
    spark: SparkSession,
    source: str | None = None,
    topics: Sequence[str] | None = None,
    bootstrap_servers: str | None = None,
    consumer: str | None = None,
    streaming: bool = False,
    starting: str = "earliest",
) -> DataFrame:
    """Records of ``topics`` (all when None) from Kafka or a folder topic.

    Folder topics are read with their partition columns, so a topic filter
    prunes folders.  Kafka subscriptions name the consumer group, and their
    records have an ``offset``.
    """
    if bootstrap_servers:
        reader = spark.readStream if streaming else spark.read
        r = (
            reader.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("subscribe", ",".join(topics or []))
            .option("startingOffsets", starting)
        )
        if consumer:
            r = r.option("kafka.group.id", consumer)
        with _kafka_required():
            loaded = r.load()
        df = loaded.select("topic", "partition", "offset", F.col("timestamp").alias("ts"), "key", "value")
    else:
        if source is None:
            raise ValueError("a folder topic needs a source path")
        reader = spark.readStream if streaming else spark.read
        df = reader.schema(FOLDER_TOPIC).parquet(source).drop("batch")
    if topics:
        df = df.filter(F.col("topic").isin(list(topics)))
    return df


def publish_stream(
    stream: DataFrame, target: str, checkpoint: str, partitions: int = 4
) -> None:
    """Publish a stream of ``topic, key, value[, ts]`` rows to the folder topic
    at ``target``, one batch folder per micro-batch: a micro-batch replayed
    after a failure replaces its own messages, so each is published once."""
    from ingestkit.streaming.runner import drain

    def handle(df: DataFrame, batch_id: int) -> None:
        publish(df, target, partitions, batch=f"s{int(batch_id):012d}")

    drain(stream, handle, checkpoint)
