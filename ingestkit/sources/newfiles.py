"""A streaming source of new files in a folder, empty files included.

Spark's own file sources skip zero-length files, so a landing folder that
receives empty marker or placeholder files needs this source to see them.

Files are discovered on the driver, as Spark's file stream source does, by
listing the folder recursively once per trigger; names starting with ``.`` or
``_`` are hidden or marker files and are ignored.  What a trigger finds for
the first time is written down as a numbered part of a manifest, and the
stream's offset is the number of the last part.  So a file is emitted exactly
once whatever its modification time, and a restart knows all earlier files.
Each micro-batch's files are hashed on executors, streamed in chunks.
"""

from __future__ import annotations

import hashlib
import json
import os
import posixpath
import sys
from collections.abc import Iterator

import pyarrow.fs as pafs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

# The source is planned by a Python process on the driver that does not
# receive the package archive, so this module imports nothing from the
# package and is registered pickled by value.

CHUNK = 1 << 20
SCHEMA = "path string, length bigint, sha256 string, modification_time timestamp, content binary"
FORMAT = "ingestkit_new_files"


def _visible(name: str) -> bool:
    return not (name.startswith(".") or name.startswith("_"))


def _us(info: pafs.FileInfo) -> int:
    return int(info.mtime_ns // 1000)


def _open(root: str) -> tuple[pafs.FileSystem, str]:
    """File system and base path of a folder given as a path or URI."""
    if root.startswith("file:"):
        root = root[len("file:"):]
        while root.startswith("//"):
            root = root[1:]
    if "://" in root:
        fs, base = pafs.FileSystem.from_uri(root)
        return fs, base.rstrip("/")
    return pafs.LocalFileSystem(), os.path.abspath(root).rstrip("/")


class FileBatch(InputPartition):
    def __init__(self, files: list[tuple[str, int]]):
        self.files = files


class NewFilesReader(DataSourceStreamReader):
    def __init__(self, options: dict):
        self.root = options["path"]
        self.per_task = int(options.get("filesPerTask", "64"))
        self.with_content = options.get("withContent", "true") == "true"
        self.manifest = options["manifest"]
        self.known: set[str] = set()
        self.parts = 0

    def _listing(self) -> list[tuple[str, int]]:
        fs, base = _open(self.root)
        infos = fs.get_file_info(pafs.FileSelector(base, recursive=True, allow_not_found=True))
        out = []
        for i in infos:
            if i.type != pafs.FileType.File or not _visible(posixpath.basename(i.path)):
                continue
            rel = "/" + i.path[len(base):].lstrip("/")
            out.append((rel, _us(i)))
        return out

    def _part(self, number: int) -> list[tuple[str, int]] | None:
        """Files that the manifest lists first in part ``number`` (from 1)."""
        fs, base = _open(self.manifest)
        name = f"{base}/{number:09d}.json"
        if fs.get_file_info(name).type != pafs.FileType.File:
            return None
        with fs.open_input_stream(name) as part:
            return [(path, mtime) for path, mtime in json.loads(part.read())]

    def initialOffset(self) -> dict:
        return {"part": 0}

    def latestOffset(self) -> dict:
        while (part := self._part(self.parts + 1)) is not None:
            self.known.update(path for path, _ in part)
            self.parts += 1
        new = sorted(((path, mtime) for path, mtime in self._listing() if path not in self.known), key=lambda x: x[::-1])
        if new:
            fs, base = _open(self.manifest)
            fs.create_dir(base, recursive=True)
            name = f"{base}/{self.parts + 1:09d}.json"
            with fs.open_output_stream(f"{name}.tmp") as out:
                out.write(json.dumps(new).encode())
            fs.move(f"{name}.tmp", name)
            self.known.update(path for path, _ in new)
            self.parts += 1
        return {"part": self.parts}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        files = [x for number in range(start["part"] + 1, end["part"] + 1) for x in self._part(number)]
        return [FileBatch(files[i : i + self.per_task]) for i in range(0, len(files), self.per_task)]

    def read(self, partition: FileBatch) -> Iterator[tuple]:
        import datetime as dt

        fs, base = _open(self.root)
        for path, mtime in partition.files:
            h = hashlib.sha256()
            n = 0
            kept = [] if self.with_content else None
            with fs.open_input_stream(base + path, compression=None) as f:
                while True:
                    chunk = f.read(CHUNK)
                    if not chunk:
                        break
                    h.update(chunk)
                    n += len(chunk)
                    if kept is not None:
                        kept.append(chunk)
            ts = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=mtime)
            yield (path, n, h.hexdigest(), ts, b"".join(kept) if kept is not None else None)

    def commit(self, end: dict) -> None:
        return None


class NewFilesSource(DataSource):
    """``spark.readStream.format("ingestkit_new_files").load(folder)``."""

    @classmethod
    def name(cls) -> str:
        return FORMAT

    def schema(self) -> str:
        return SCHEMA

    def streamReader(self, schema) -> NewFilesReader:
        return NewFilesReader(self.options)


def new_files_stream(
    spark: SparkSession, folder: str, manifest: str, files_per_task: int = 64, with_content: bool = True
) -> DataFrame:
    """A stream of ``path, length, sha256, modification_time, content`` for
    every new visible file below ``folder`` (paths relative to it, starting
    with ``/``).  ``manifest`` is a folder of this stream's own, beside its
    checkpoint, that lists the files taken in.  Without ``with_content`` the bytes are hashed but not
    carried, for files too large for a column."""
    module = sys.modules[__name__]
    cloudpickle.register_pickle_by_value(module)
    try:
        spark.dataSource.register(NewFilesSource)
    finally:
        cloudpickle.unregister_pickle_by_value(module)
    return (
        spark.readStream.format(FORMAT)
        .option("path", folder)
        .option("manifest", manifest)
        .option("filesPerTask", str(files_per_task))
        .option("withContent", "true" if with_content else "false")
        .load()
    )
