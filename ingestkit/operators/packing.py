"""Packing the small files of a directory into few large ones.

Files are lined up by running byte totals within their directory and cut into
packs there.  A directory is lined up in chunks, whose totals are carried into
the following ones, so one with very many files is spread over tasks.  Tasks
copy the bytes from file to pack; no content is in a column.
"""

from __future__ import annotations

import hashlib
import posixpath
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ingestkit.operators.filestore import CHUNK, FileStore, real_path
from ingestkit.session import ship_package

#: Chunks in which the files of one directory are lined up.
CHUNKS = 64

_PLACE = "path string, pack string, start long, length long, sha256 string"
_PLACE_ARROW = pa.schema(
    [("path", pa.string()), ("pack", pa.string()), ("start", pa.int64()), ("length", pa.int64()), ("sha256", pa.string())]
)


def assign_packs(files: DataFrame, pack_size: int) -> DataFrame:
    """``path, length, pack`` for files given as ``path, length``.

    Files of at most half a pack are cut where their running total passes a
    multiple of that half, so none of their packs is over ``pack_size``; each
    larger file is a pack of its own.  A directory of B bytes thus has at most
    ``1 + 2 * B / pack_size`` packs.
    """
    half = pack_size // 2
    parent = F.regexp_extract("path", r"(?s)^(.*/)[^/]*\z", 1)
    chunk = F.pmod(F.xxhash64("path"), F.lit(CHUNKS))
    placed = files.select("path", "length", parent.alias("_parent"), chunk.alias("_chunk"))
    small = placed.filter(F.col("length") <= half).repartition("_parent", "_chunk")
    totals = small.groupBy("_parent", "_chunk").agg(F.sum("length").alias("_total"))
    before = Window.partitionBy("_parent").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = totals.select("_parent", "_chunk", F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_carried"))
    within = Window.partitionBy("_parent", "_chunk").orderBy("path").rowsBetween(Window.unboundedPreceding, -1)
    lined = small.withColumn("_within", F.coalesce(F.sum("length").over(within), F.lit(0))).join(carried, ["_parent", "_chunk"])
    number = F.floor((F.col("_carried") + F.col("_within")) / F.lit(max(half, 1)))
    packed = lined.select("path", "length", F.concat("_parent", F.format_string("pack-%08d", number)).alias("pack"))
    own = placed.filter(F.col("length") > half)
    return packed.unionByName(own.select("path", "length", F.concat("_parent", F.lit("file-"), F.md5("path")).alias("pack")))


def write_packs(files: DataFrame, source: FileStore, packs: FileStore) -> DataFrame:
    """Write the packs that ``assign_packs`` has named and return the index:
    ``path, pack, start, length, sha256`` of the original bytes.

    The writes happen when an action runs the result, so callers save it once.
    A pack is written under a temporary name by one task and then moved into
    place; a repeated task gives the same pack.
    """
    spark = files.sparkSession
    ship_package(spark)
    source, packs = source.on(spark), packs.on(spark)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sfs, sbase = source.open()
        pfs, pbase = packs.open()
        pack = part = out = None
        rows: list[dict] = []

        def finish() -> pa.RecordBatch:
            out.close()
            pfs.move(part, real_path(pbase, pack))
            return pa.RecordBatch.from_pylist(rows, _PLACE_ARROW)

        for batch in batches:
            for file in batch.to_pylist():
                if file["pack"] != pack:
                    if out:
                        yield finish()
                    pack, rows = file["pack"], []
                    real = real_path(pbase, pack)
                    pfs.create_dir(posixpath.dirname(real), recursive=True)
                    part = f"{real}.{uuid.uuid4().hex}.tmp"
                    out = pfs.open_output_stream(part, compression=None)
                start, digest = out.tell(), hashlib.sha256()
                with sfs.open_input_stream(real_path(sbase, file["path"]), compression=None) as read:
                    while chunk := read.read(CHUNK):
                        digest.update(chunk)
                        out.write(chunk)
                length = out.tell() - start
                rows.append({"path": file["path"], "pack": pack, "start": start, "length": length, "sha256": digest.hexdigest()})
        if out:
            yield finish()

    ordered = files.select("path", "pack").repartition("pack").sortWithinPartitions("pack", "path")
    return ordered.mapInArrow(write, _PLACE)


def read_packed(index: DataFrame, packs: FileStore) -> DataFrame:
    """``path, pack, start, length, sha256`` of each file as read back from its pack."""
    spark = index.sparkSession
    ship_package(spark)
    packs = packs.on(spark)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base = packs.open()
        for batch in batches:
            rows = batch.to_pylist()
            for row in rows:
                digest, left = hashlib.sha256(), row["length"]
                with fs.open_input_file(real_path(base, row["pack"])) as file:
                    file.seek(row["start"])
                    while left and (chunk := file.read(min(left, CHUNK))):
                        digest.update(chunk)
                        left -= len(chunk)
                row |= {"length": row["length"] - left, "sha256": digest.hexdigest()}
            yield pa.RecordBatch.from_pylist(rows, _PLACE_ARROW)

    return index.select("path", "pack", "start", "length").mapInArrow(read, _PLACE)
