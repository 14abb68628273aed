"""Ingest each new file of a landing folder once, as it appears."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ingestkit.session import qualified, ship_package
from ingestkit.sources.newfiles import new_files_stream
from ingestkit.streaming.runner import start_with_partitions

INGESTED = "path string, length bigint, sha256 string, modification_time timestamp, content binary"


def start_file_ingest(
    spark: SparkSession, folder: str, table: str, checkpoint: str, every: str | None = "1 second"
) -> StreamingQuery:
    """Start watching ``folder``; each new file lands once in the Parquet
    table ``table`` with its bytes, length and digest.  The checkpoint
    records which files were ingested, so a restart takes up where it
    stopped."""
    ship_package(spark)
    w = (
        new_files_stream(spark, qualified(spark, folder), f"{qualified(spark, checkpoint)}/files")
        .writeStream.format("parquet")
        .option("path", table)
        .option("checkpointLocation", checkpoint)
    )
    w = w.trigger(processingTime=every) if every else w.trigger(availableNow=True)
    return start_with_partitions(w, spark)


def read_ingested(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.schema(INGESTED).parquet(table)
