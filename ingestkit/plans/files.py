"""Reports over the file tree as tables (``file_tree``, ``listing_snapshot``,
``copy_orders``).

Paths are absolute and ``/``-separated.  Sizes are content byte counts;
directories have size 0.  These reports work on the tables alone; the jobs
that touch real files are in ``ingestkit.operators.filestore`` and
``ingestkit.plans.store``.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ingestkit.functions.binary import byte_length, is_utf8, sha256_hex
from ingestkit.operators.reachability import shortest_paths
from ingestkit.session import use_utc
from ingestkit.sources.tables import read_table


def tree(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, folder, "file_tree")


def files_only(df: DataFrame) -> DataFrame:
    return df.filter(~F.col("is_dir"))


def parent_of(path: Column | str) -> Column:
    """The path up to its last ``/`` (``/`` itself for a top-level name)."""
    p = F.col(path) if isinstance(path, str) else path
    parent = F.regexp_extract(p, r"^(.*)/[^/]*$", 1)
    return F.when(parent == "", F.lit("/")).otherwise(parent)


def ancestors(path: Column | str) -> Column:
    """Array of every ancestor directory of ``path``, excluding ``/``."""
    p = F.col(path) if isinstance(path, str) else path
    parts = F.split(p, "/", -1)
    return F.transform(
        F.sequence(F.lit(2), F.size(parts) - 1),
        lambda i: F.array_join(F.slice(parts, 1, i), "/"),
    )


def directory_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Files and bytes below every directory, recursively (``du``).

    Each file contributes one row per ancestor; the ``groupBy`` combines
    them inside each task first, so an app holding half the files costs one
    partial row per task.
    """
    files = files_only(tree(spark, folder)).filter(F.size(F.split("path", "/")) > 2)
    rows = files.select(F.explode(ancestors("path")).alias("dir"), byte_length("content").alias("len"))
    return rows.groupBy("dir").agg(F.count(F.lit(1)).alias("files"), F.sum("len").cast("long").alias("bytes"))


DIRECTORY_USAGE_SQL = """
WITH f AS (SELECT path, coalesce(octet_length(content), 0) AS len FROM file_tree WHERE NOT is_dir),
a AS (SELECT path, len, string_split(path, '/') AS parts FROM f),
d AS (SELECT len, array_to_string(parts[1:i], '/') AS dir FROM a, range(2, len(parts)) r(i))
SELECT dir, CAST(count(*) AS BIGINT) AS files, CAST(sum(len) AS BIGINT) AS bytes FROM d GROUP BY dir
"""


def duplicate_file_contents(spark: SparkSession, folder: str) -> DataFrame:
    """Sets of two or more non-empty files with identical bytes.

    Digests are computed where the content is read, so only
    ``(sha256, length, path)`` is shuffled, never the bytes.
    """
    files = files_only(tree(spark, folder)).filter(F.length("content") > 0)
    keyed = files.select(sha256_hex("content").alias("sha256"), F.length("content").cast("long").alias("length"), "path")
    groups = keyed.groupBy("sha256", "length").agg(
        F.count(F.lit(1)).alias("copies"), F.array_sort(F.collect_list("path")).alias("paths")
    )
    return groups.filter(F.col("copies") >= 2)


DUPLICATE_FILE_CONTENTS_SQL = """
SELECT sha256(content) AS sha256, CAST(octet_length(content) AS BIGINT) AS length, CAST(count(*) AS BIGINT) AS copies,
  list_sort(list(path)) AS paths
FROM file_tree WHERE NOT is_dir AND octet_length(content) > 0 GROUP BY 1, 2 HAVING count(*) >= 2
"""


def current_listing(df: DataFrame) -> DataFrame:
    """``path, is_dir, length, modification_time`` of the current tree."""
    return df.select(
        "path",
        "is_dir",
        F.when(F.col("is_dir"), F.lit(0)).otherwise(byte_length("content")).cast("long").alias("length"),
        "modification_time",
    )


def diff_listings(old: DataFrame, new: DataFrame) -> DataFrame:
    """Classify every path of either listing as added, removed, changed or unchanged."""
    o = old.select(
        "path", F.col("is_dir").alias("o_dir"), F.col("length").alias("old_length"),
        F.col("modification_time").alias("o_time"),
    )
    n = new.select(
        "path", F.col("is_dir").alias("n_dir"), F.col("length").alias("new_length"),
        F.col("modification_time").alias("n_time"),
    )
    j = o.join(n, "path", "full")
    change = (
        F.when(F.col("o_dir").isNull(), F.lit("added"))
        .when(F.col("n_dir").isNull(), F.lit("removed"))
        .when(
            (F.col("o_dir") != F.col("n_dir"))
            | (F.col("old_length") != F.col("new_length"))
            | (F.col("o_time") != F.col("n_time")),
            F.lit("changed"),
        )
        .otherwise(F.lit("unchanged"))
    )
    return j.select("path", change.alias("change"), "old_length", "new_length", "o_dir", "n_dir")


def listing_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Older listing against the current tree, path by path."""
    old = read_table(spark, folder, "listing_snapshot")
    new = current_listing(tree(spark, folder))
    return diff_listings(old, new).select("path", "change", "old_length", "new_length")


LISTING_DIFF_SQL = """
WITH n AS (SELECT path, is_dir, CASE WHEN is_dir THEN 0 ELSE coalesce(octet_length(content), 0) END AS length,
             modification_time FROM file_tree)
SELECT coalesce(o.path, n.path) AS path,
  CASE WHEN o.path IS NULL THEN 'added' WHEN n.path IS NULL THEN 'removed'
       WHEN o.is_dir <> n.is_dir OR o.length <> n.length OR o.modification_time <> n.modification_time THEN 'changed'
       ELSE 'unchanged' END AS change,
  o.length AS old_length, CAST(n.length AS BIGINT) AS new_length
FROM listing_snapshot o FULL OUTER JOIN n ON o.path = n.path
"""


def incremental_sync_plan(
    spark: SparkSession, folder: str, source_root: str = "/landing", mirror_root: str = "/export"
) -> DataFrame:
    """Copy and delete orders that bring the mirror (the older listing's files
    under ``mirror_root``) up to date with the current files."""
    old = files_only(read_table(spark, folder, "listing_snapshot"))
    new = current_listing(files_only(tree(spark, folder)))
    d = diff_listings(old, new)
    rel = F.substring("path", F.lit(len(source_root) + 1), F.length("path"))
    under = F.col("path").startswith(source_root + "/")
    removed = F.col("change") == "removed"
    # one pass over the diff: copies and deletes come from the same join
    return d.filter(under & (F.col("change") != "unchanged")).select(
        F.when(removed, F.lit("delete")).otherwise(F.lit("copy")).alias("action"),
        F.when(~removed, F.col("path")).alias("src"),
        F.concat(F.lit(mirror_root), rel).alias("dst"),
    )


INCREMENTAL_SYNC_PLAN_SQL = """
WITH o AS (SELECT path, length, modification_time FROM listing_snapshot WHERE NOT is_dir),
n AS (SELECT path, coalesce(octet_length(content), 0) AS length, modification_time FROM file_tree WHERE NOT is_dir),
d AS (SELECT coalesce(o.path, n.path) AS path,
        CASE WHEN o.path IS NULL THEN 'added' WHEN n.path IS NULL THEN 'removed'
             WHEN o.length <> n.length OR o.modification_time <> n.modification_time THEN 'changed'
             ELSE 'unchanged' END AS change
      FROM o FULL OUTER JOIN n ON o.path = n.path)
SELECT CASE WHEN change = 'removed' THEN 'delete' ELSE 'copy' END AS action,
  CASE WHEN change = 'removed' THEN NULL ELSE path END AS src,
  '/export' || substr(path, 9) AS dst
FROM d WHERE change <> 'unchanged' AND starts_with(path, '/landing/')
"""


def small_file_report(spark: SparkSession, folder: str, limit: int = 1024) -> DataFrame:
    """Directories holding files smaller than ``limit`` bytes, for compaction."""
    files = files_only(tree(spark, folder))
    size = byte_length("content")
    small = size < limit
    agg = files.groupBy(parent_of("path").alias("parent")).agg(
        F.count(F.lit(1)).alias("files"),
        F.count_if(small).alias("small"),
        F.sum(F.when(small, size).otherwise(0)).cast("long").alias("small_bytes"),
    )
    return agg.filter(F.col("small") > 0)


SMALL_FILE_REPORT_SQL = """
WITH f AS (SELECT regexp_extract(path, '^(.*)/[^/]*$', 1) AS parent, coalesce(octet_length(content), 0) AS s
           FROM file_tree WHERE NOT is_dir)
SELECT CASE WHEN parent = '' THEN '/' ELSE parent END AS parent, CAST(count(*) AS BIGINT) AS files,
  CAST(count(*) FILTER (WHERE s < 1024) AS BIGINT) AS small,
  CAST(coalesce(sum(s) FILTER (WHERE s < 1024), 0) AS BIGINT) AS small_bytes
FROM f GROUP BY 1 HAVING count(*) FILTER (WHERE s < 1024) > 0
"""


def storage_by_owner(spark: SparkSession, folder: str) -> DataFrame:
    """File count, bytes and newest change per (owner, permission)."""
    files = files_only(tree(spark, folder))
    return files.groupBy("owner", "permission").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum(byte_length("content")).cast("long").alias("bytes"),
        F.max("modification_time").alias("newest"),
    )


STORAGE_BY_OWNER_SQL = """
SELECT owner, permission, CAST(count(*) AS BIGINT) AS files,
  CAST(sum(coalesce(octet_length(content), 0)) AS BIGINT) AS bytes, max(modification_time) AS newest
FROM file_tree WHERE NOT is_dir GROUP BY 1, 2
"""


@F.pandas_udf(T.LongType())
def first_invalid_utf8(content: pd.Series) -> pd.Series:
    """Offset of the first byte that ends the longest valid UTF-8 prefix."""

    def first_bad(b):
        try:
            bytes(b).decode("utf-8")
            return None
        except UnicodeDecodeError as err:
            return err.start

    return content.map(first_bad).astype("Int64")


def utf8_validity_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Files whose bytes are not valid UTF-8, with the offset of the first bad byte.

    Validity is checked on the JVM for every file; only invalid files go
    through the Python offset finder.
    """
    files = files_only(tree(spark, folder)).filter(F.col("content").isNotNull())
    bad = files.filter(~is_utf8("content"))
    return bad.select("path", F.length("content").cast("long").alias("length"),
                      first_invalid_utf8("content").alias("first_bad"))


def copy_chain_resolution(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Final destinations of chains of copy orders and their depth.

    Edges go from ``src`` to the trimmed ``dst``.  Chains start at paths
    that are never a target and end at paths that are never a source; the
    search runs level by level from all starts at once.
    """
    use_utc(spark)
    orders = read_table(spark, folder, "copy_orders").filter(F.col("dst").isNotNull())
    edges = orders.select("src", F.trim(F.col("dst")).alias("dst")).distinct()
    return shortest_paths(spark, edges, work)


COPY_CHAIN_RESOLUTION_SQL = """
WITH RECURSIVE e AS (SELECT DISTINCT src, trim(dst) AS dst FROM copy_orders WHERE dst IS NOT NULL),
s AS (SELECT DISTINCT src AS start FROM e WHERE src NOT IN (SELECT dst FROM e)),
r(start, node, depth) AS (
  SELECT start, start, 0 FROM s
  UNION
  SELECT r.start, e.dst, r.depth + 1 FROM r JOIN e ON e.src = r.node WHERE r.depth < 64),
m AS (SELECT start, node, min(depth) AS depth FROM r GROUP BY 1, 2)
SELECT start, node AS finish, CAST(depth AS INTEGER) AS depth FROM m
WHERE node NOT IN (SELECT src FROM e)
"""


GZIP_MAGIC = b"\x1f\x8b"


def misnamed_gzip_files(spark: SparkSession, folder: str) -> DataFrame:
    """Files named ``*.gz`` whose bytes do not start with the gzip magic
    number, found before a reader tries to decompress them.  ``head_hex``
    shows their first bytes (up to four)."""
    files = files_only(tree(spark, folder)).filter(F.col("path").endswith(".gz"))
    head = F.substring(F.coalesce("content", F.lit(b"")), 1, 2)
    bad = files.filter(head != F.lit(GZIP_MAGIC))
    return bad.select(
        "path",
        byte_length("content").alias("length"),
        F.lower(F.hex(F.substring(F.coalesce("content", F.lit(b"")), 1, 4))).alias("head_hex"),
    )


MISNAMED_GZIP_FILES_SQL = """
SELECT path, CAST(coalesce(octet_length(content), 0) AS BIGINT) AS length,
  lower(substr(hex(coalesce(content, ''::BLOB)), 1, 8)) AS head_hex
FROM file_tree WHERE NOT is_dir AND ends_with(path, '.gz')
  AND substr(hex(coalesce(content, ''::BLOB)), 1, 4) <> '1F8B'
"""
