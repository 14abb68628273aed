"""Landing the lists of a list store from a stream of their states.

A state shows a whole list, so most of its elements were in earlier states too.
An element is known by its list and its position.  Of all states that show it,
the earliest counts; taking the earliest gives the same table in whatever order
the states are read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ingestkit.functions.time import slice_end
from ingestkit.operators.ranking import top_k
from ingestkit.session import use_utc, work_dir
from ingestkit.sources.tables import read_stream
from ingestkit.streaming.once import read_slots, slots_in, write_slots
from ingestkit.streaming.runner import drain

SHOWN = T.StructType(
    [
        T.StructField("list_key", T.StringType()),
        T.StructField("position", T.LongType()),
        T.StructField("taken_at", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)
ELEMENT = ["list_key", "position"]


def earliest(shown: DataFrame) -> DataFrame:
    """One row per element, from the earliest state that shows it; at one time
    the smallest value counts, nulls last."""
    order = F.struct("taken_at", F.col("value").isNull().alias("none"), "value")
    return shown.groupBy(*ELEMENT).agg(F.min(order).alias("_first")).select(*ELEMENT, "_first.taken_at", "_first.value")


def elements_of(states: DataFrame) -> DataFrame:
    """The elements that ``list_key, taken_at, first_pos, elements`` rows show."""
    rows = states.select("list_key", "taken_at", "first_pos", F.posexplode("elements").alias("_i", "value"))
    return rows.select("list_key", (F.col("first_pos") + F.col("_i")).alias("position"), "taken_at", "value")


def in_batches(shown: DataFrame, interval: int = 15) -> DataFrame:
    """``list_key, position, value, batch_end`` of every element."""
    return earliest(shown).select(*ELEMENT, "value", slice_end("taken_at", interval).alias("batch_end"))


def read_elements(spark: SparkSession, table: str) -> DataFrame:
    """The landed elements, once each, with the end of their 15-second batch."""
    return in_batches(spark.read.schema(SHOWN).parquet(table))


def run_list_store_ingest(
    states: DataFrame, table: str, checkpoint: str, keys: Sequence[str] | None = None, preview: int = 10
) -> None:
    """Land the elements of the lists ``keys`` (exact names, all when None).

    A micro-batch adds the elements that are new, or that it shows earlier than
    what has landed.  The first ``preview`` elements of every 15-second batch
    that it adds to are printed.
    """
    if keys is not None:
        states = states.filter(F.col("list_key").isin(list(keys)))

    def handle(df: DataFrame, batch_id: int) -> None:
        spark = df.sparkSession
        shown = earliest(elements_of(df))
        slots = slots_in(shown, "position")
        others = read_slots(spark, table, SHOWN, slots).filter(F.col("batch_id") != batch_id)
        known = earliest(others).select(*ELEMENT, F.struct("taken_at", F.col("value").isNull(), "value").alias("_known"))
        own = F.struct("taken_at", F.col("value").isNull(), "value")
        added = shown.join(known, ELEMENT, "left").filter(F.col("_known").isNull() | (own < F.col("_known")))
        write_slots(added.select(*SHOWN.fieldNames()), table, batch_id, "position")
        if preview:
            landed = read_slots(spark, table, SHOWN, slots)
            touched = landed.filter(F.col("batch_id") == batch_id).select(slice_end("taken_at", 15).alias("batch_end")).distinct()
            batches = in_batches(landed).join(touched, "batch_end", "left_semi")
            ranked = top_k(batches, ["batch_end"], [F.col("position"), F.col("list_key")], preview)
            for row in ranked.orderBy("batch_end", "rank").toLocalIterator():
                print(row.batch_end, row.rank, row.list_key, row.position, row.value)

    drain(states, handle, checkpoint)


def list_store_stream_ingest(
    spark: SparkSession,
    folder: str,
    keys: Sequence[str] | None = None,
    table: str | None = None,
    checkpoint: str | None = None,
) -> DataFrame:
    """Stream the states of a list store and land every list element once."""
    use_utc(spark)
    base = work_dir(spark, "list_store_stream_ingest")
    table = table or f"{base}/table"
    run_list_store_ingest(read_stream(spark, folder, "list_store"), table, checkpoint or f"{base}/checkpoint", keys)
    return read_elements(spark, table)


LIST_STORE_STREAM_INGEST_SQL = """
WITH e AS (SELECT list_key, taken_at, first_pos + i AS position, elements[i + 1] AS value
           FROM list_store, range(0, len(elements)) r(i)),
r AS (SELECT *, row_number() OVER (PARTITION BY list_key, position ORDER BY taken_at, value ASC NULLS LAST) AS k FROM e)
SELECT list_key, CAST(position AS BIGINT) AS position, value,
  make_timestamp((epoch_us(taken_at) // 15000000 + 1) * 15000000) AS batch_end
FROM r WHERE k = 1
"""
