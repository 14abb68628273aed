"""Typed readers for the ingestion tables.

Each table is one Parquet dataset named ``<name>.parquet`` in a folder.  The
schemas are fixed here rather than inferred, so a batch read and a stream
read of the same table agree, and a drifting writer fails loudly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

LINE_FEED = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("source", T.StringType()),
        T.StructField("arrival_ts", T.TimestampType()),
        T.StructField("line", T.StringType()),
    ]
)

LIST_ENTRIES = T.StructType(
    [
        T.StructField("list_key", T.StringType()),
        T.StructField("seq", T.LongType()),
        T.StructField("pushed_at", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)

TOPIC_RECORDS = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
    ]
)

FILE_TREE = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("is_dir", T.BooleanType()),
        T.StructField("content", T.BinaryType()),
        T.StructField("modification_time", T.TimestampType()),
        T.StructField("owner", T.StringType()),
        T.StructField("permission", T.StringType()),
    ]
)

LISTING_SNAPSHOT = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("is_dir", T.BooleanType()),
        T.StructField("length", T.LongType()),
        T.StructField("modification_time", T.TimestampType()),
        T.StructField("owner", T.StringType()),
        T.StructField("permission", T.StringType()),
        T.StructField("listed_at", T.TimestampType()),
    ]
)

COPY_ORDERS = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("src", T.StringType()),
        T.StructField("dst", T.StringType()),
        T.StructField("requested_at", T.TimestampType()),
    ]
)

DATASET_RECORDS = T.StructType(
    [
        T.StructField("dataset", T.StringType()),
        T.StructField("record_id", T.StringType()),
        T.StructField("updated_at", T.TimestampType()),
        T.StructField("payload", T.StringType()),
    ]
)

LOOKUP_CALLS = T.StructType(
    [
        T.StructField("call_id", T.LongType()),
        T.StructField("dataset", T.StringType()),
        T.StructField("id", T.StringType()),
        T.StructField("called_at", T.TimestampType()),
    ]
)

REPLY_LOG = T.StructType(
    [
        T.StructField("call_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

CONSUMER_PROGRESS = T.StructType(
    [
        T.StructField("consumer", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("landed_offset", T.LongType()),
        T.StructField("landed_at", T.TimestampType()),
    ]
)

LIST_STORE = T.StructType(
    [
        T.StructField("list_key", T.StringType()),
        T.StructField("taken_at", T.TimestampType()),
        T.StructField("first_pos", T.LongType()),
        T.StructField("elements", T.ArrayType(T.StringType())),
    ]
)

SCHEMAS = {
    "line_feed": LINE_FEED,
    "list_entries": LIST_ENTRIES,
    "topic_records": TOPIC_RECORDS,
    "file_tree": FILE_TREE,
    "listing_snapshot": LISTING_SNAPSHOT,
    "copy_orders": COPY_ORDERS,
    "dataset_records": DATASET_RECORDS,
    "lookup_calls": LOOKUP_CALLS,
    "reply_log": REPLY_LOG,
    "consumer_progress": CONSUMER_PROGRESS,
    "list_store": LIST_STORE,
}

# Files that one micro-batch takes in, so a backlog is worked off in parts.
MAX_FILES = 256

# Rows that repeat these columns are copies of one logical row.
IDENTITY = {
    "line_feed": ["line_id"],
    "list_entries": ["list_key", "seq"],
    "topic_records": ["topic", "partition", "offset"],
    "copy_orders": ["order_id"],
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def read_distinct(spark: SparkSession, folder: str, name: str, *columns: str, by: Sequence[str] = ()) -> DataFrame:
    """Read a table, keep ``columns`` (all when empty) and drop repeated rows.

    Repeated deliveries are whole-row copies sharing the table's identity
    columns, so once the identity columns are among the kept ones, a plain
    ``distinct`` keeps every logical row once.  ``distinct`` plans a hash
    aggregate that drops copies inside each task before the shuffle, and
    only the kept columns are read and shuffled.

    With ``by``, rows are shuffled and sorted by those columns, in which copies
    agree as well, so that a following grouping by them does neither again.  One
    task then gets all rows of a group.
    """
    df = read_table(spark, folder, name)
    ident = IDENTITY.get(name, [])
    if columns:
        keep = list(dict.fromkeys(list(ident) + list(columns)))
        df = df.select(*keep)
    if by:
        copies = Window.partitionBy(*by, *(c for c in df.columns if c not in by)).orderBy(by[0])
        return df.repartition(*by).withColumn("_copy", F.row_number().over(copies)).filter("_copy = 1").drop("_copy")
    return df.distinct()


def read_stream(
    spark: SparkSession,
    directory: str,
    name: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = MAX_FILES,
    recursive: bool = False,
) -> DataFrame:
    """Read the Parquet files of one table arriving in ``directory`` as a stream.

    By default that is ``<name>.parquet``, a file or a folder of part files,
    which picks a landed table out of a folder of tables.  ``file_glob``
    selects files by name instead: a folder that receives delivery parts passes
    ``"*.parquet"``, and ``recursive`` when each delivery is a sub-folder.  The
    schema is fixed, so files with drifting types fail instead of being inferred.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    if file_glob or recursive:
        return reader.option("pathGlobFilter", file_glob or f"{name}.parquet").parquet(directory)
    # streams take a single file only when a pattern finds it
    return reader.parquet(table_path(directory, f"[{name[0]}]{name[1:]}"))
