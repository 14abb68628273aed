"""Numbered lines of text files, read in byte ranges.

A large file is read by many tasks, each taking the lines that begin in its
range.  Lines are numbered within their range first; the counts of the ranges
before give their number in the file.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ingestkit.operators.filestore import CHUNK, FileStore, real_path
from ingestkit.session import ship_package

RANGE_BYTES = 32 << 20
_LINES = "path string, start long, place long, line binary"
_LINES_ARROW = pa.schema([("path", pa.string()), ("start", pa.int64()), ("place", pa.int64()), ("line", pa.binary())])


def lines_in(file: BinaryIO, start: int, end: int) -> list[bytes]:
    """The lines that begin at an offset from ``start`` up to ``end``, without
    their LF or CRLF.  The last one is read to its end, wherever that is."""
    before = max(start - 1, 0)
    file.seek(before)
    data = file.read(end - before)
    if start:
        # what comes before the first line end began in an earlier range
        data = data.partition(b"\n")[2]
    if not data:
        return []
    parts = [data]
    while not parts[-1].endswith(b"\n") and (more := file.read(CHUNK)):
        line, found, _ = more.partition(b"\n")
        parts.append(line + found)
    lines = b"".join(parts).split(b"\n")
    last = lines.pop()
    return [line.removesuffix(b"\r") for line in lines] + ([last] if last else [])


def numbered_lines(files: DataFrame, store: FileStore, work: str, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """``path, line_no, line`` of the files given as ``path, length``.

    Lines end at LF, CRLF or the end of the file, and nothing follows a final
    line end; an empty file has no lines.  The lines are saved at ``work``, so
    that files are read once.
    """
    spark = files.sparkSession
    ship_package(spark)
    store = store.on(spark)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base = store.open()
        for batch in batches:
            for row in batch.to_pylist():
                with fs.open_input_file(real_path(base, row["path"])) as file:
                    lines = lines_in(file, row["start"], min(row["start"] + range_bytes, row["length"]))
                same = [[row[name]] * len(lines) for name in ("path", "start")]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, kind) for x, kind in zip([*same, range(len(lines)), lines], _LINES_ARROW.types)],
                    schema=_LINES_ARROW,
                )

    starts = F.explode(F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.lit(range_bytes).cast("long")))
    ranges = files.filter("length > 0").select("path", "length", starts.alias("start"))
    tasks = max(1, spark.sparkContext.defaultParallelism)
    ranges.repartition(tasks, "path", "start").mapInArrow(read, _LINES).write.mode("errorifexists").parquet(work)
    lines = spark.read.schema(_LINES).parquet(work)
    before = Window.partitionBy("path").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    counts = lines.groupBy("path", "start").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select("path", "start", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    number = F.col("_before") + F.col("place") + 1
    return lines.join(offsets, ["path", "start"]).select("path", number.alias("line_no"), "line")
