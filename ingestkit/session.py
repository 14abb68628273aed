"""Session settings and the shared work folder.

Every job that writes intermediate or output tables puts them below the
folder the cluster names in ``spark.checkpoint.dir``.  That folder must be
on storage every executor sees (HDFS, object store, shared mount).  Only a
local-mode session may fall back to a fresh folder of its own.
"""

from __future__ import annotations

import hashlib
import io
import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def use_utc(spark: SparkSession) -> None:
    """Render timestamps in UTC, as all reports are defined, and make the
    package importable by the session's Python workers."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    ship_package(spark)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Send this package to the executors' Python workers once per
    application, so ``mapInArrow`` tasks, pandas UDFs and Python data
    sources can import it wherever the job was started from.

    The archive is written below the shared checkpoint folder, which every
    node can read, and registered with ``addPyFile``; when the driver's
    Python cannot open that folder, ``addPyFile`` serves the archive from
    the driver instead.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    package = os.path.dirname(os.path.abspath(__file__))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, dirs, files in os.walk(package):
            dirs[:] = [d for d in dirs if d != "__pycache__"]
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package)))
    data = buf.getvalue()
    digest = hashlib.sha256(data).hexdigest()[:16]
    name = f"ingestkit-{digest}.zip"
    try:
        target = _write_shared(f"{shared_root(spark)}/pyfiles/{name}", data)
    except (OSError, ImportError):
        # The shared folder is not reachable from this process (no client
        # library for its file system): ship a copy from the driver instead;
        # ``addPyFile`` serves it to the executors itself.
        target = os.path.join(tempfile.mkdtemp(prefix="ingestkit-pyfiles-"), name)
        with open(target, "wb") as out:
            out.write(data)
    sc.addPyFile(target)
    _SHIPPED.add(sc.applicationId)


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with the file system that Spark would use for it.

    Without a scheme that is Spark's default file system, not the disk of
    whichever machine runs the code.
    """
    if "://" in path or path.startswith("file:"):
        return path
    default = spark.sparkContext._jsc.hadoopConfiguration().get("fs.defaultFS", "file:///")
    return path if default.startswith("file:") else f"{default.rstrip('/')}/{path.lstrip('/')}"


_LOCAL_ROOTS: dict[str, str] = {}


def shared_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, creating one only in local mode."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not root:
        if not _is_local(spark):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set; a cluster job needs a shared folder"
            )
        root = _LOCAL_ROOTS.setdefault(sc.applicationId, tempfile.mkdtemp(prefix="ingestkit-"))
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root.rstrip("/") + "/rdd")
    return qualified(spark, root.rstrip("/"))


def _write_shared(target: str, data: bytes) -> str:
    """Write ``data`` to ``target`` on the shared file system, once."""
    import pyarrow.fs as pafs

    from ingestkit.operators.filestore import FileStore

    fs, base = FileStore(target).open()
    if fs.get_file_info(base).type == pafs.FileType.NotFound:
        fs.create_dir(base.rsplit("/", 1)[0], recursive=True)
        tmp = f"{base}.{uuid.uuid4().hex}.tmp"
        with fs.open_output_stream(tmp, compression=None) as out:
            out.write(data)
        fs.move(tmp, base)
    return target


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the shared root for one run of a job."""
    return f"{shared_root(spark)}/{name}/{uuid.uuid4().hex}"
