"""File-system work done by executors.

A ``FileStore`` is a root folder on any file system ``pyarrow.fs`` can open
(local or mounted disks, HDFS, S3, GCS); absolute table paths such as
``/landing/app/x.log`` live below it.  The functions here take a DataFrame
of paths, let Spark spread the rows over tasks, and touch the files inside
``mapInArrow``:

- ``list_children``: the direct children of directories (one level);
- ``stat_paths``: existence and kind;
- ``digest_files``: length and SHA-256, streamed in chunks;
- ``read_files``: whole-file bytes, for callers that need the content;
- ``write_files``: bytes to named files through a temporary name and a move;
- ``stage_copies`` and ``place_copies``: chunked copies between two stores,
  verified beside their targets before any target changes.

Nothing is collected to the driver and no file is held in memory whole,
except by ``read_files``, whose output column is the content itself.
"""

from __future__ import annotations

import hashlib
import os
import posixpath
import stat as stat_module
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ingestkit.session import qualified, ship_package

CHUNK = 1 << 20
BATCH_BYTES = 32 << 20


@dataclass(frozen=True)
class FileStore:
    """A root folder standing for ``/`` of absolute table paths."""

    root: str

    def on(self, spark: SparkSession) -> FileStore:
        """The store where Spark would look for it: a root without a scheme is
        below Spark's default file system."""
        return FileStore(qualified(spark, self.root))

    def open(self) -> tuple[pafs.FileSystem, str]:
        root = self.root
        if root.startswith("file:"):
            root = root[len("file:"):]
            while root.startswith("//"):
                root = root[1:]
        if "://" in root:
            fs, base = pafs.FileSystem.from_uri(root)
            return fs, base.rstrip("/")
        return pafs.LocalFileSystem(), os.path.abspath(root).rstrip("/")

    def is_local(self) -> bool:
        return "://" not in self.root or self.root.startswith("file:")


def real_path(base: str, path: str) -> str:
    return base + "/" + path.lstrip("/") if path not in ("", "/") else (base or "/")


def _local_status(fs: pafs.FileSystem, real: str) -> tuple[str | None, str | None]:
    """Owner and nine-letter permission of a local path (null elsewhere)."""
    if not isinstance(fs, pafs.LocalFileSystem):
        return None, None
    try:
        st = os.lstat(real)
    except OSError:
        return None, None
    try:
        import pwd

        owner = pwd.getpwuid(st.st_uid).pw_name
    except (KeyError, ImportError):
        owner = str(st.st_uid)
    return owner, stat_module.filemode(st.st_mode)[1:]


def _table(rows: dict[str, list], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict(rows, schema=schema)


# --- listing ---------------------------------------------------------------------

LISTING = T.StructType(
    [
        T.StructField("parent", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("is_dir", T.BooleanType()),
        T.StructField("length", T.LongType()),
        T.StructField("owner", T.StringType()),
        T.StructField("permission", T.StringType()),
        T.StructField("modification_time", T.TimestampType()),
    ]
)
_LISTING_ARROW = pa.schema(
    [
        ("parent", pa.string()),
        ("name", pa.string()),
        ("path", pa.string()),
        ("is_dir", pa.bool_()),
        ("length", pa.int64()),
        ("owner", pa.string()),
        ("permission", pa.string()),
        ("modification_time", pa.timestamp("us", tz="UTC")),
    ]
)


def _list_task(store: FileStore):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base = store.open()
        for batch in batches:
            rows = {f.name: [] for f in _LISTING_ARROW}
            for parent in batch.column("dir").to_pylist():
                real = real_path(base, parent)
                info = fs.get_file_info(real)
                if info.type == pafs.FileType.NotFound:
                    raise FileNotFoundError(f"directory does not exist: {parent}")
                if info.type != pafs.FileType.Directory:
                    raise NotADirectoryError(f"not a directory: {parent}")
                for child in fs.get_file_info(pafs.FileSelector(real, recursive=False)):
                    name = posixpath.basename(child.path)
                    is_dir = child.type == pafs.FileType.Directory
                    owner, perm = _local_status(fs, child.path)
                    rows["parent"].append(parent)
                    rows["name"].append(name)
                    rows["path"].append(parent.rstrip("/") + "/" + name)
                    rows["is_dir"].append(is_dir)
                    rows["length"].append(0 if is_dir else int(child.size or 0))
                    rows["owner"].append(owner)
                    rows["permission"].append(perm)
                    rows["modification_time"].append(child.mtime)
            yield _table(rows, _LISTING_ARROW)

    return run


def list_children(dirs: DataFrame, store: FileStore, column: str = "dir") -> DataFrame:
    """Direct children of each directory in ``column``.  A missing directory
    fails the job rather than looking empty."""
    ship_package(dirs.sparkSession)
    src = dirs.select(F.col(column).alias("dir"))
    return src.mapInArrow(_list_task(store.on(dirs.sparkSession)), LISTING)


# --- existence -------------------------------------------------------------------

STATUS = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("found", T.BooleanType()),
        T.StructField("is_dir", T.BooleanType()),
    ]
)
_STATUS_ARROW = pa.schema([("path", pa.string()), ("found", pa.bool_()), ("is_dir", pa.bool_())])


def _stat_task(store: FileStore):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base = store.open()
        for batch in batches:
            paths = batch.column("path").to_pylist()
            infos = fs.get_file_info([real_path(base, p) for p in paths]) if paths else []
            found = [i.type != pafs.FileType.NotFound for i in infos]
            is_dir = [i.type == pafs.FileType.Directory if f else None for i, f in zip(infos, found)]
            yield _table({"path": paths, "found": found, "is_dir": is_dir}, _STATUS_ARROW)

    return run


def stat_paths(paths: DataFrame, store: FileStore, column: str = "path") -> DataFrame:
    """``path, found, is_dir`` for every path (a directory counts as found)."""
    ship_package(paths.sparkSession)
    return paths.select(F.col(column).alias("path")).mapInArrow(_stat_task(store.on(paths.sparkSession)), STATUS)


# --- digests and reads --------------------------------------------------------------

DIGEST = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("length", T.LongType()),
        T.StructField("sha256", T.StringType()),
    ]
)
_DIGEST_ARROW = pa.schema([("path", pa.string()), ("length", pa.int64()), ("sha256", pa.string())])


def _digest(fs: pafs.FileSystem, real: str) -> tuple[int, str]:
    h = hashlib.sha256()
    n = 0
    with fs.open_input_stream(real, compression=None) as f:
        while True:
            chunk = f.read(CHUNK)
            if not chunk:
                break
            h.update(chunk)
            n += len(chunk)
    return n, h.hexdigest()


def _digest_task(store: FileStore):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base = store.open()
        for batch in batches:
            rows = {"path": [], "length": [], "sha256": []}
            for p in batch.column("path").to_pylist():
                real = real_path(base, p)
                info = fs.get_file_info(real)
                if info.type == pafs.FileType.File:
                    n, h = _digest(fs, real)
                else:
                    n, h = None, None
                rows["path"].append(p)
                rows["length"].append(n)
                rows["sha256"].append(h)
            yield _table(rows, _DIGEST_ARROW)

    return run


def digest_files(paths: DataFrame, store: FileStore, column: str = "path") -> DataFrame:
    """Length and SHA-256 of each regular file, streamed in 1 MiB chunks;
    nulls for missing paths and directories."""
    ship_package(paths.sparkSession)
    return paths.select(F.col(column).alias("path")).mapInArrow(_digest_task(store.on(paths.sparkSession)), DIGEST)


CONTENT = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("content", T.BinaryType()),
        T.StructField("length", T.LongType()),
        T.StructField("sha256", T.StringType()),
    ]
)
_CONTENT_ARROW = pa.schema(
    [("path", pa.string()), ("content", pa.large_binary()), ("length", pa.int64()), ("sha256", pa.string())]
)


def _read_task(store: FileStore):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base = store.open()
        rows = {"path": [], "content": [], "length": [], "sha256": []}
        held = 0
        for batch in batches:
            for p in batch.column("path").to_pylist():
                real = real_path(base, p)
                info = fs.get_file_info(real)
                if info.type == pafs.FileType.File:
                    with fs.open_input_stream(real, compression=None) as f:
                        data = f.read()
                    rows["content"].append(data)
                    rows["length"].append(len(data))
                    rows["sha256"].append(hashlib.sha256(data).hexdigest())
                    held += len(data)
                else:
                    rows["content"].append(None)
                    rows["length"].append(None)
                    rows["sha256"].append(None)
                rows["path"].append(p)
                if held >= BATCH_BYTES:
                    yield _table(rows, _CONTENT_ARROW)
                    rows = {k: [] for k in rows}
                    held = 0
        if rows["path"]:
            yield _table(rows, _CONTENT_ARROW)

    return run


def read_files(paths: DataFrame, store: FileStore, column: str = "path") -> DataFrame:
    """Whole-file bytes with length and SHA-256 (nulls for missing paths and
    directories).  Output batches are cut at 32 MiB of content."""
    ship_package(paths.sparkSession)
    return paths.select(F.col(column).alias("path")).mapInArrow(_read_task(store.on(paths.sparkSession)), CONTENT)


# --- writes ------------------------------------------------------------------------

WRITTEN = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("is_dir", T.BooleanType()),
        T.StructField("length", T.LongType()),
        T.StructField("sha256", T.StringType()),
    ]
)
_WRITTEN_ARROW = pa.schema(
    [("path", pa.string()), ("is_dir", pa.bool_()), ("length", pa.int64()), ("sha256", pa.string())]
)


def _write_task(store: FileStore):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base = store.open()
        for batch in batches:
            rows = {"path": [], "is_dir": [], "length": [], "sha256": []}
            paths = batch.column("path").to_pylist()
            dirs = batch.column("is_dir").to_pylist()
            contents = batch.column("content").to_pylist()
            for p, is_dir, content in zip(paths, dirs, contents):
                real = real_path(base, p)
                if is_dir:
                    fs.create_dir(real, recursive=True)
                    rows["path"].append(p)
                    rows["is_dir"].append(True)
                    rows["length"].append(None)
                    rows["sha256"].append(None)
                    continue
                data = content or b""
                parent = posixpath.dirname(real)
                fs.create_dir(parent, recursive=True)
                tmp = posixpath.join(parent, f".{posixpath.basename(real)}.{uuid.uuid4().hex}.tmp")
                with fs.open_output_stream(tmp, compression=None) as out:
                    out.write(data)
                fs.move(tmp, real)
                rows["path"].append(p)
                rows["is_dir"].append(False)
                rows["length"].append(len(data))
                rows["sha256"].append(hashlib.sha256(data).hexdigest())
            yield _table(rows, _WRITTEN_ARROW)

    return run


class UnsafeWrite(ValueError):
    """Rows that would collide or escape the output root."""


def check_targets(rows: DataFrame) -> None:
    """Reject, before anything is written, two rows with one target and
    targets outside the root (relative paths or ``..`` segments).

    Both checks are aggregates, so only the offending paths (at most a few
    per kind) come back to the driver.
    """
    dup = rows.groupBy("path").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1)
    bad = rows.filter(
        F.col("path").isNull()
        | ~F.col("path").startswith("/")
        | F.array_contains(F.split(F.col("path"), "/"), "..")
    )
    dups = [r.path for r in dup.limit(5).collect()]
    escapes = [r.path for r in bad.select("path").limit(5).collect()]
    if dups or escapes:
        raise UnsafeWrite(f"duplicate targets {dups}; targets outside the root {escapes}")


def write_files(rows: DataFrame, store: FileStore, partitions: int | None = None) -> DataFrame:
    """Write ``path, is_dir, content`` rows into ``store``; the returned
    DataFrame (``path, is_dir, length, sha256``) performs the writes when an
    action runs it, so callers run it exactly once (for example by saving
    it as a status table).

    Files are written under a temporary name in their folder and moved into
    place, so a reader never sees a half-written file and a retried task
    overwrites cleanly.  Directories are created even when empty.  The
    caller runs ``check_targets`` first; the write itself is eager.
    """
    ship_package(rows.sparkSession)
    src = rows.select("path", "is_dir", "content")
    if partitions:
        # only for inputs with few, large splits: this shuffles the bytes
        src = src.repartition(partitions, "path")
    return src.mapInArrow(_write_task(store.on(rows.sparkSession)), WRITTEN)


# --- copies ------------------------------------------------------------------------

COPIED = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("bytes", T.LongType()),
        T.StructField("sha256", T.StringType()),
    ]
)
_COPIED_ARROW = pa.schema([("order_id", pa.int64()), ("bytes", pa.int64()), ("sha256", pa.string())])

LOCAL_PREFIX = "file:"


def _resolve(path: str, stores: tuple[tuple[str, pafs.FileSystem], tuple[str, pafs.FileSystem]]):
    """Real path and file system of a manifest path: ``file:`` paths are on
    the local disk store, others in the cluster store."""
    (cbase, cfs), (lbase, lfs) = stores
    if path.startswith(LOCAL_PREFIX):
        return lfs, real_path(lbase, path[len(LOCAL_PREFIX):])
    return cfs, real_path(cbase, path)


def _copy_task(cluster: FileStore, local: FileStore, handle):
    """Run ``handle(source fs, path, target fs, path, order)`` for each order;
    it returns the target's length and digest."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cfs, cbase = cluster.open()
        lfs, lbase = local.open()
        stores = ((cbase, cfs), (lbase, lfs))
        for batch in batches:
            rows = {"order_id": [], "bytes": [], "sha256": []}
            for order in batch.to_pylist():
                found = handle(*_resolve(order["src"], stores), *_resolve(order["dst"], stores), order)
                for name, value in zip(rows, (order["order_id"], *found)):
                    rows[name].append(value)
            yield _table(rows, _COPIED_ARROW)

    return run


def _ready(target: str, order: dict) -> str:
    """Where an order's verified copy waits, beside its target."""
    return posixpath.join(posixpath.dirname(target), f".{posixpath.basename(target)}.{order['order_id']}.ready")


def _stage(sfs, source: str, dfs, target: str, order: dict) -> tuple[int, str]:
    ready = _ready(target, order)
    if dfs.get_file_info(ready).type == pafs.FileType.File:
        waiting = _digest(dfs, ready)
        if waiting == _digest(sfs, source):
            return waiting
        # the source has changed since a stopped run made this copy
    dfs.create_dir(posixpath.dirname(target), recursive=True)
    part = f"{ready}.{uuid.uuid4().hex}.tmp"
    digest = hashlib.sha256()
    with sfs.open_input_stream(source, compression=None) as read, dfs.open_output_stream(part, compression=None) as write:
        while chunk := read.read(CHUNK):
            digest.update(chunk)
            write.write(chunk)
    found = _digest(dfs, part)
    if found[1] != digest.hexdigest():
        raise OSError(f"copy of {order['src']} to {order['dst']} does not match its source")
    dfs.move(part, ready)
    return found


def _place(sfs, source: str, dfs, target: str, order: dict) -> tuple[int, str]:
    ready = _ready(target, order)
    if dfs.get_file_info(ready).type == pafs.FileType.File:
        dfs.move(ready, target)
    found = _digest(dfs, target)
    if found[1] != order["sha256"]:
        raise OSError(f"{order['dst']} does not hold the bytes of {order['src']}")
    return found


def stage_copies(orders: DataFrame, cluster: FileStore, local: FileStore) -> DataFrame:
    """Copy the sources of ``order_id, src, dst`` chunk by chunk to a hidden
    name beside each target and read them back.  No target changes yet.
    Returns ``order_id, bytes, sha256``; a copy that waits from an earlier run
    is used again if it still has the bytes of its source."""
    spark = orders.sparkSession
    ship_package(spark)
    task = _copy_task(cluster.on(spark), local.on(spark), _stage)
    return orders.select("order_id", "src", "dst").mapInArrow(task, COPIED)


def place_copies(staged: DataFrame, cluster: FileStore, local: FileStore) -> DataFrame:
    """Move staged copies (``order_id, src, dst, sha256``) to their targets and
    check each target's digest.  Repeating it changes nothing."""
    spark = staged.sparkSession
    ship_package(spark)
    task = _copy_task(cluster.on(spark), local.on(spark), _place)
    return staged.select("order_id", "src", "dst", "sha256").mapInArrow(task, COPIED)
