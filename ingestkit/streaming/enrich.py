"""Enriching a stream of lookup calls with the record as it was at call time.

For each call, the matching version is the one of its (dataset, id) with the
greatest ``updated_at`` not after ``called_at``.  Each micro-batch of calls is
put in time order together with the static versions table, so a call is not
paired with all versions of its record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ingestkit.operators.asof import asof_join
from ingestkit.plans.lookups import KEY, version_order
from ingestkit.session import use_utc, work_dir
from ingestkit.sources.tables import read_stream, read_table
from ingestkit.streaming.runner import drain, overwrite_batch

#: Microseconds of one record's calls that a task puts in order.
RANGE_US = 15 * 60 * 1_000_000

ENRICHED = T.StructType(
    [
        T.StructField("call_id", T.LongType()),
        T.StructField("found", T.BooleanType()),
        T.StructField("updated_at", T.TimestampType()),
        T.StructField("payload", T.StringType()),
        T.StructField("batch_id", T.LongType()),
    ]
)


def versions_at_each_time(records: DataFrame) -> DataFrame:
    """One version per (dataset, record_id, updated_at): exact repeats are one,
    and different payloads at one time resolve to the smallest, nulls last."""
    agg = records.groupBy(*KEY, "updated_at").agg(F.min(version_order()).alias("w"))
    return agg.select(*KEY, "updated_at", F.col("w.payload").alias("payload"))


def enrich_calls(calls: DataFrame, versions: DataFrame) -> DataFrame:
    """``call_id, found, updated_at, payload`` for a static set of calls."""
    found = asof_join(
        calls.select("call_id", "dataset", "id", "called_at"),
        versions,
        [("dataset", "dataset"), ("id", "record_id")],
        (F.unix_micros("called_at"), F.unix_micros("updated_at")),
        RANGE_US,
    )
    return found.select("call_id", F.col("match").isNotNull().alias("found"), "match.updated_at", "match.payload")


def run_lookup_enrich(stream: DataFrame, versions: DataFrame, out: str, checkpoint: str) -> None:
    def handle(df: DataFrame, batch_id: int) -> None:
        overwrite_batch(enrich_calls(df, versions), out, batch_id)

    drain(stream, handle, checkpoint)


def stream_lookup_enrich(
    spark: SparkSession, folder: str, out: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Stream ``lookup_calls`` and attach the record version current at call time."""
    use_utc(spark)
    base = work_dir(spark, "stream_lookup_enrich")
    out = out or f"{base}/enriched"
    checkpoint = checkpoint or f"{base}/checkpoint"
    versions = versions_at_each_time(read_table(spark, folder, "dataset_records"))
    versions.write.mode("errorifexists").parquet(f"{base}/versions")
    versions = spark.read.parquet(f"{base}/versions")
    run_lookup_enrich(read_stream(spark, folder, "lookup_calls"), versions, out, checkpoint)
    return spark.read.schema(ENRICHED).parquet(out).select("call_id", "found", "updated_at", "payload")


STREAM_LOOKUP_ENRICH_SQL = """
WITH d AS (SELECT DISTINCT dataset, record_id, updated_at, payload FROM dataset_records),
v AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY dataset, record_id, updated_at
        ORDER BY payload ASC NULLS LAST) AS k FROM d) WHERE k = 1),
m AS (SELECT c.call_id, v.updated_at, v.payload,
        row_number() OVER (PARTITION BY c.call_id ORDER BY v.updated_at DESC) AS rn
      FROM lookup_calls c JOIN v ON c.dataset = v.dataset AND c.id = v.record_id AND v.updated_at <= c.called_at)
SELECT c.call_id, m.call_id IS NOT NULL AS found, m.updated_at, m.payload
FROM lookup_calls c LEFT JOIN (SELECT * FROM m WHERE rn = 1) m USING (call_id)
"""
