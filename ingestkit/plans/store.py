"""Jobs that list, read, write and copy real files in a store.

A store is a ``FileStore``: a root folder standing for ``/`` of the table
paths.  Directory listings run one level per Spark job, each level's
directories spread over tasks; file contents are read and hashed on
executors; writes and copies are eager jobs whose result is saved as a
status table, so they run exactly once per call.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ingestkit.functions.binary import sha256_hex
from ingestkit.operators.filestore import (
    LISTING,
    WRITTEN,
    FileStore,
    check_targets,
    digest_files,
    list_children,
    place_copies,
    read_files,
    stage_copies,
    stat_paths,
    write_files,
)
from ingestkit.operators.packing import assign_packs, read_packed, write_packs
from ingestkit.session import use_utc, work_dir
from ingestkit.sources.tables import read_table

LEVEL_SCHEMA = T.StructType(LISTING.fields + [T.StructField("level", T.IntegerType())])


def list_tree(
    spark: SparkSession,
    store: FileStore,
    roots: Sequence[str],
    recursive: bool = True,
    work: str | None = None,
) -> DataFrame:
    """Every path below ``roots``, level by level: level 1 holds the roots'
    children, level k+1 the children of level k's directories.

    Each level is one distributed listing job whose result is written to the
    work folder before the next level starts; the loop ends at the first
    level without directories.  A missing root fails the job.
    """
    work = work or work_dir(spark, "list_tree")
    frontier = spark.createDataFrame([(r,) for r in dict.fromkeys(roots)], "dir string")
    level = 0
    paths = []
    while True:
        level += 1
        listed = list_children(frontier.repartition(max(1, spark.sparkContext.defaultParallelism), "dir"), store)
        target = f"{work}/level={level}"
        listed.withColumn("level", F.lit(level)).write.mode("errorifexists").parquet(target)
        paths.append(target)
        if not recursive:
            break
        done = spark.read.schema(LEVEL_SCHEMA).parquet(target)
        frontier = done.filter(F.col("is_dir")).select(F.col("path").alias("dir"))
        if frontier.isEmpty():
            break
    return spark.read.schema(LEVEL_SCHEMA).parquet(*paths)


def file_inventory_in(
    spark: SparkSession, store: FileStore, roots: Sequence[str] = ("/landing",), recursive: bool = True
) -> DataFrame:
    """Every regular file below ``roots`` (once, even under two roots) with
    its length and SHA-256, whatever its name."""
    listed = list_tree(spark, store, roots, recursive)
    files = listed.filter(~F.col("is_dir")).select("path").distinct()
    return digest_files(files, store)


def recursive_levels_in(spark: SparkSession, store: FileStore, root: str = "/landing") -> DataFrame:
    """``path, level, is_dir`` of everything below ``root``, hidden names included."""
    return list_tree(spark, store, [root]).select("path", "level", "is_dir")


def browse_in(spark: SparkSession, store: FileStore, dirs: DataFrame, column: str = "path") -> DataFrame:
    """The file browser columns for the direct children of each directory."""
    listed = list_children(dirs.select(F.col(column).alias("dir")).distinct(), store)
    return listed.select("parent", "name", "is_dir", "length", "owner", "permission", "modification_time")


def scan_contents_in(spark: SparkSession, store: FileStore, paths: DataFrame, column: str = "path") -> DataFrame:
    """Whole-file bytes, length and SHA-256 per path; nulls for missing paths
    and directories, whose rows are kept."""
    return read_files(paths.select(F.col(column).alias("path")).distinct(), store)


def paths_exist_in(spark: SparkSession, store: FileStore, paths: DataFrame, column: str = "path") -> DataFrame:
    """``src, found`` per distinct path: true for files and directories."""
    st = stat_paths(paths.select(F.col(column).alias("path")).distinct(), store)
    return st.select(F.col("path").alias("src"), "found")


def write_rows(spark: SparkSession, rows: DataFrame, store: FileStore, status: str) -> DataFrame:
    """Check the targets, write ``path, is_dir, content`` rows, save the
    written-file status table in a new folder below ``status`` and return it.

    Files already at a target are replaced, as a write to a path does;
    nothing else in the store is touched.
    """
    check_targets(rows)
    # written from the scan's own splits: the rows carry file bytes, which
    # are not worth a shuffle just to even out the writers
    written = write_files(rows, store)
    target = f"{status}/run={uuid.uuid4().hex}"
    written.write.mode("errorifexists").parquet(target)
    return spark.read.schema(WRITTEN).parquet(target)


WRITE_FILES_SQL = """
SELECT path, CAST(coalesce(octet_length(content), 0) AS BIGINT) AS length, sha256(coalesce(content, ''::BLOB)) AS sha256
FROM file_tree WHERE NOT is_dir
"""


def write_files_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write every file of ``file_tree`` under a fresh root (directories too),
    read the tree back and check each file's digest against the table.

    Returns ``path, length, sha256`` of the files read back.
    """
    use_utc(spark)
    base = out or work_dir(spark, "write_files")
    store = FileStore(f"{base}/root")
    rows = read_table(spark, folder, "file_tree").select("path", "is_dir", "content")
    write_rows(spark, rows, store, f"{base}/status")
    # the tree is read back once and kept, so checking and returning it do
    # not read every file again
    readback = f"{base}/readback/{uuid.uuid4().hex}"
    file_inventory_in(spark, store, ["/"]).write.mode("errorifexists").parquet(readback)
    back = spark.read.parquet(readback)
    want = rows.filter(~F.col("is_dir")).select("path", sha256_hex(F.coalesce("content", F.lit(b""))).alias("want"))
    checked = back.join(want, "path", "full")
    mismatch = checked.filter(
        F.col("want").isNull() | F.col("sha256").isNull() | (F.col("want") != F.col("sha256"))
    ).limit(5).collect()
    if mismatch:
        raise OSError(f"files read back differ from the table: {[r.path for r in mismatch]}")
    return back


# --- bulk copy ---------------------------------------------------------------------

def plan_copies(orders: DataFrame, cluster: FileStore, local: FileStore) -> DataFrame:
    """Validate a copy manifest before anything is written.

    ``status`` is ``rejected`` (empty target, a ``..`` segment, a target
    shared by several orders, or a directory source), ``missing`` (the
    source does not exist before any copy runs) or ``copy``.
    """
    o = orders.select("order_id", "src", "dst").distinct().select("order_id", "src", F.trim(F.col("dst")).alias("dst"))
    shared = o.filter(F.col("dst").isNotNull() & (F.col("dst") != "")).groupBy("dst").agg(
        F.count(F.lit(1)).alias("users")
    )
    o = o.join(shared, "dst", "left")
    srcs = o.select("src").distinct()
    cluster_srcs = srcs.filter(~F.col("src").startswith("file:"))
    local_srcs = srcs.filter(F.col("src").startswith("file:")).select(
        F.col("src").alias("orig"), F.substring("src", F.lit(6), F.length("src")).alias("path")
    )
    st_c = stat_paths(cluster_srcs, cluster, "src").select(F.col("path").alias("src"), "found", "is_dir")
    st_l = local_srcs.join(stat_paths(local_srcs.select("path"), local), "path").select(
        F.col("orig").alias("src"), "found", "is_dir"
    )
    st = st_c.unionByName(st_l)
    o = o.join(st, "src", "left")
    rejected = (
        F.col("dst").isNull()
        | (F.col("dst") == "")
        | F.array_contains(F.split(F.col("dst"), "/"), "..")
        | (F.col("users") > 1)
        | F.coalesce(F.col("is_dir"), F.lit(False))
    )
    status = F.when(rejected, "rejected").when(~F.coalesce(F.col("found"), F.lit(False)), "missing").otherwise("copy")
    return o.select("order_id", "src", "dst", status.alias("status"))


STATUS = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("src", T.StringType()),
        T.StructField("dst", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("bytes", T.LongType()),
        T.StructField("sha256", T.StringType()),
    ]
)


def _step(spark: SparkSession, path: str, make: Callable[[], DataFrame]) -> DataFrame:
    """The finished table of one step below ``path``; made if there is none.

    Every attempt writes its own folder, so what a stopped run has left is
    neither read nor in the way.
    """
    import pyarrow.fs as pafs

    fs, base = FileStore(path).on(spark).open()
    attempts = fs.get_file_info(pafs.FileSelector(base, allow_not_found=True))
    done = [x.base_name for x in attempts if fs.get_file_info(f"{x.path}/_SUCCESS").type == pafs.FileType.File]
    if not done:
        done = [uuid.uuid4().hex]
        made = make()
        missing = [F.lit(None).cast(x.dataType).alias(x.name) for x in STATUS if x.name not in made.columns]
        made.select("*", *missing).select(*STATUS.fieldNames()).write.mode("errorifexists").parquet(f"{path}/{done[0]}")
    return spark.read.schema(STATUS).parquet(f"{path}/{min(done)}")


def copy_manifest(
    spark: SparkSession, orders: DataFrame, cluster: FileStore, local: FileStore, status: str
) -> DataFrame:
    """Carry out a copy manifest and write its status table below ``status``.

    The manifest is validated first.  Then every source is copied to a hidden
    name beside its target and verified, and only when all are there do they
    move into place.  So each target gets the bytes that its source had
    before, also where one order's target is another's source.  A rerun with
    the same ``status`` folder takes up where the last one stopped and copies
    only what was not verified.
    """
    plan = _step(spark, f"{status}/plan", lambda: plan_copies(orders, cluster, local))
    wanted = plan.filter(F.col("status") == "copy").select("order_id", "src", "dst")
    tasks = max(1, spark.sparkContext.defaultParallelism)

    def staged() -> DataFrame:
        return wanted.join(stage_copies(wanted.repartition(tasks, "dst"), cluster, local), "order_id")

    ready = _step(spark, f"{status}/staged", staged)

    def placed() -> DataFrame:
        moved = place_copies(ready.repartition(tasks, "dst"), cluster, local)
        return wanted.join(moved, "order_id").withColumn("status", F.lit("copied"))

    done = _step(spark, f"{status}/placed", placed)
    return done.unionByName(plan.filter(F.col("status") != "copy"))


# --- compaction --------------------------------------------------------------------

def compact_files(
    spark: SparkSession, source: FileStore, packs: FileStore, index: str, root: str = "/landing", pack_size: int = 1 << 20
) -> DataFrame:
    """Pack all files below ``root``, save the index as the table ``index`` and
    read every file back from its pack.

    Returns ``path, pack, start, length, sha256`` of the bytes read back, which
    are those of the originals; these stay where they are.
    """
    listed = list_tree(spark, source, [root]).filter(~F.col("is_dir")).select("path", "length")
    placed = assign_packs(listed, pack_size)
    write_packs(placed, source, packs).write.mode("errorifexists").parquet(index)
    written = spark.read.parquet(index)
    # every file is read back once; checking and returning it share the result
    readback = f"{index.rstrip('/')}-readback-{uuid.uuid4().hex}"
    read_packed(written, packs).write.mode("errorifexists").parquet(readback)
    back = spark.read.parquet(readback)
    wrong = written.join(back.select("path", "length", "sha256"), ["path", "length", "sha256"], "left_anti")
    if paths := [row.path for row in wrong.limit(5).collect()]:
        raise OSError(f"files read back from their packs differ: {paths}")
    return back
