"""Merging record versions into a keyed target table, batch by batch.

The target holds one row per ``(dataset, record_id)``: its newest version.
An incoming version replaces a record's row only when it is later, or equally
recent with a smaller payload (nulls last); nothing is ever deleted.  A batch
writes its own newest versions only, so its cost does not grow with the target.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ingestkit.operators.newest import SUMMARY_EVERY, add_batch, read_newest
from ingestkit.plans.lookups import KEY, version_order
from ingestkit.streaming.runner import drain

TARGET = "dataset string, record_id string, updated_at timestamp, payload string, batch int"


def newest_versions(versions: DataFrame) -> DataFrame:
    """The newest version per record; of one version that came in several
    batches, the first of them."""
    best = versions.groupBy(*KEY).agg(F.min(F.struct(version_order().alias("v"), "batch")).alias("_w"))
    return best.select(*KEY, "_w.v.updated_at", "_w.v.payload", "_w.batch")


def merge_batch(spark: SparkSession, target: str, incoming: DataFrame, batch: int, every: int = SUMMARY_EVERY) -> None:
    """Merge ``incoming`` (``dataset, record_id, updated_at, payload``) into the
    table at ``target`` as batch number ``batch``.  Merging it again changes nothing."""
    numbered = incoming.select(*KEY, "updated_at", "payload", F.lit(batch).cast("int").alias("batch"))
    add_batch(target, numbered, batch, TARGET, newest_versions, every)


def read_target(spark: SparkSession, target: str) -> DataFrame:
    return read_newest(spark, target, TARGET, newest_versions)


def run_merge_stream(stream: DataFrame, target: str, checkpoint: str) -> None:
    """Merge a stream of record versions into the target.  The ``batch`` column
    holds the micro-batch id plus one; a micro-batch replayed after a failure
    changes nothing."""

    def handle(df: DataFrame, batch_id: int) -> None:
        merge_batch(df.sparkSession, target, df, int(batch_id) + 1)

    drain(stream, handle, checkpoint)
