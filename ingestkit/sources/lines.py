"""Line streams from text sockets.

Each ``host:port`` is its own socket stream; they are unioned with the
endpoint as ``source`` and the receive time as ``arrival_ts``.  Spark's
socket source is for tests and demos (it is not fault tolerant); a replayable
feed lands its lines as Parquet and is read with
``ingestkit.sources.tables.read_stream``, which every line job accepts too.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def socket_lines(spark: SparkSession, endpoints: Sequence[str]) -> DataFrame:
    """``source, arrival_ts, line`` from every text socket in ``endpoints``."""
    streams = []
    for endpoint in endpoints:
        host, port = endpoint.rsplit(":", 1)
        raw = (
            spark.readStream.format("socket")
            .option("host", host)
            .option("port", int(port))
            .option("includeTimestamp", True)
            .load()
        )
        streams.append(
            raw.select(
                F.lit(endpoint).alias("source"), F.col("timestamp").alias("arrival_ts"), F.col("value").alias("line")
            )
        )
    if not streams:
        raise ValueError("no socket endpoints given")
    return reduce(DataFrame.unionByName, streams)


def text_file_lines(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """``source, arrival_ts, line`` for every line of the text files landing
    in ``folder``, as a replayable stream: the source is the file's path and
    the arrival time its modification time.  Lines are whole lines of the
    files, without their line break."""
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    raw = reader.load(folder)
    return raw.select(
        F.col("_metadata.file_path").alias("source"),
        F.col("_metadata.file_modification_time").alias("arrival_ts"),
        F.col("value").alias("line"),
    )
