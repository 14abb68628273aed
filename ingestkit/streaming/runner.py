"""Starting streams and writing micro-batches idempotently."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def overwrite_batch(df: DataFrame, out: str, batch_id: int, *partition_by: str) -> None:
    """Write one micro-batch's rows under ``batch_id=<n>``, replacing a
    previous attempt of the same batch and nothing else."""
    (
        df.withColumn("batch_id", F.lit(int(batch_id)).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id", *partition_by)
        .parquet(out)
    )


SHUFFLE_CONF = "spark.sql.shuffle.partitions"
STORE_CONF = "spark.sql.streaming.stateStore.providerClass"


def start_with_partitions(
    writer, spark: SparkSession, partitions: int | None = None, state_store: str | None = None
) -> StreamingQuery:
    """Start a stream whose state and shuffles use ``partitions`` partitions
    (by default the cluster's parallelism, one per core), with the state
    store class ``state_store``.

    A stream fixes both in its checkpoint when it first starts; the session's
    own settings are restored right after the start, so other queries are
    unaffected.
    """
    n = partitions or max(1, spark.sparkContext.defaultParallelism)
    wanted = {SHUFFLE_CONF: str(n)} | ({STORE_CONF: state_store} if state_store else {})
    before = {name: spark.conf.get(name) for name in wanted}
    for name, value in wanted.items():
        spark.conf.set(name, value)
    try:
        return writer.start()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def start(
    stream: DataFrame,
    handler: Callable[[DataFrame, int], None],
    checkpoint: str,
    name: str | None = None,
    processing_time: str | None = None,
    partitions: int | None = None,
) -> StreamingQuery:
    """Start ``stream`` into ``handler`` with its progress in ``checkpoint``.

    Without ``processing_time`` the trigger is ``availableNow``.
    """
    w = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if name:
        w = w.queryName(name)
    if processing_time:
        w = w.trigger(processingTime=processing_time)
    else:
        w = w.trigger(availableNow=True)
    return start_with_partitions(w, stream.sparkSession, partitions)


def drain(
    stream: DataFrame,
    handler: Callable[[DataFrame, int], None],
    checkpoint: str,
    name: str | None = None,
) -> None:
    """Process everything available now, then stop; errors are raised."""
    q = start(stream, handler, checkpoint, name)
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def read_batches(spark: SparkSession, out: str, schema) -> DataFrame:
    """All rows written by ``overwrite_batch`` (with their ``batch_id``)."""
    return spark.read.schema(schema).parquet(out)
