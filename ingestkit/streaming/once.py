"""Landing every row of a stream once, however late a copy is delivered.

Rows carry an identity (a line id, or topic, partition and offset).  Each
micro-batch is compared with what earlier ones have landed.  Landed rows lie in
slots by ranges of the identity's number, and only the slots that the
micro-batch touches are listed and read.  Numbers that rise fill one slot after
the other; numbers far apart share the same, bounded number of slots.  Nothing
is held in stream state and nothing expires.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow.fs as pafs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ingestkit.operators.filestore import FileStore

#: Identity numbers in one range, and slots that the ranges take in turn.
RANGE, SLOTS = 1 << 20, 1024


def slot_of(number: Column | str) -> Column:
    """The slot of an identity number, 0 for a null one."""
    number = F.col(number) if isinstance(number, str) else number
    return F.coalesce(F.pmod(F.floor(number / F.lit(RANGE)), F.lit(SLOTS)), F.lit(0)).cast("int")


def slots_in(rows: DataFrame, number: str) -> list[int]:
    """The slots that ``rows`` touch, at most ``SLOTS``."""
    return [row.slot for row in rows.select(slot_of(number).alias("slot")).distinct().collect()]


def read_slots(spark: SparkSession, table: str, columns: T.StructType, slots: Sequence[int]) -> DataFrame:
    """``columns``, ``slot`` and ``batch_id`` of the landed rows in ``slots``.
    No other slot is listed; one without rows is no error."""
    store = FileStore(table).on(spark)
    fs, base = store.open()
    infos = fs.get_file_info([f"{base}/slot={slot}" for slot in slots])
    paths = [f"{store.root}/slot={slot}" for slot, info in zip(slots, infos) if info.type == pafs.FileType.Directory]
    schema = T.StructType(columns.fields + [T.StructField("slot", T.IntegerType()), T.StructField("batch_id", T.LongType())])
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", store.root).parquet(*paths)


def write_slots(rows: DataFrame, table: str, batch_id: int, number: str) -> None:
    """Add a micro-batch's rows to their slots, in place of an earlier attempt
    of the same micro-batch."""
    placed = rows.withColumns({"slot": slot_of(number), "batch_id": F.lit(int(batch_id)).cast("long")})
    writer = placed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("slot", "batch_id").parquet(table)


def land_once(rows: DataFrame, table: str, batch_id: int, keys: Sequence[str], number: str) -> None:
    """Write the rows of a micro-batch that no other batch has landed.

    Rows with equal ``keys`` are copies; ``number`` is the key column that
    orders them.  A micro-batch replayed after a failure ignores its own
    earlier attempt and replaces it.
    """
    keys = list(keys)
    landed = read_slots(rows.sparkSession, table, rows.select(*keys).schema, slots_in(rows, number))
    others = landed.filter(F.col("batch_id") != batch_id).select(*keys)
    write_slots(rows.dropDuplicates(keys).join(others, keys, "left_anti").select(*rows.columns), table, batch_id, number)


def new_lines(lines: DataFrame, seen: str, batch_id: int) -> DataFrame:
    """The lines of a micro-batch that were not delivered before, once each.

    Their ids are kept in ``seen``.  Lines without ``line_id`` (from a raw
    socket) cannot be delivered again and pass unchanged.
    """
    if "line_id" not in lines.columns:
        return lines
    ids = lines.select("line_id")
    land_once(ids, seen, batch_id, ["line_id"], "line_id")
    landed = read_slots(lines.sparkSession, seen, ids.schema, slots_in(ids, "line_id"))
    return lines.dropDuplicates(["line_id"]).join(landed.filter(F.col("batch_id") == batch_id), "line_id", "left_semi")
