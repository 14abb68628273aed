import os

import pytest
from pyspark.sql import functions as F

from ingestkit.operators.filestore import FileStore, UnsafeWrite, check_targets
from ingestkit.plans import store
from tests.oracle import assert_matches

WRITE_FILES_SQL = store.WRITE_FILES_SQL


def test_write_files_round_trip(spark, sf001, odd, scratch):
    for i, folder in enumerate((sf001, odd)):
        got = store.write_files_job(spark, folder, f"{scratch}/w{i}")
        assert_matches(got, folder, WRITE_FILES_SQL)


def test_write_twice_leaves_same_tree(spark, sf0001, scratch):
    a = store.write_files_job(spark, sf0001, scratch + "/again")
    b = store.write_files_job(spark, sf0001, scratch + "/again")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    # empty directories are created too
    empties = spark.read.parquet(sf0001 + "/file_tree.parquet").filter("is_dir").select("path").collect()
    for r in empties:
        assert os.path.isdir(scratch + "/again/root" + r.path)


def test_unsafe_targets_rejected_before_writing(spark, scratch):
    # Made-up rows: a duplicate target and a target escaping the root.
    rows = spark.createDataFrame(
        [("/a/x", False, b"1"), ("/a/x", False, b"2"), ("/a/../../etc/y", False, b"3")],
        "path string, is_dir boolean, content binary",
    )
    with pytest.raises(UnsafeWrite):
        check_targets(rows)
    with pytest.raises(UnsafeWrite):
        store.write_rows(spark, rows, FileStore(scratch + "/root"), scratch + "/status")
    assert not os.path.exists(scratch + "/root/a/x")


def test_missing_root_fails(spark, scratch):
    os.makedirs(scratch + "/root/landing")
    with pytest.raises(Exception, match="does not exist"):
        store.list_tree(spark, FileStore(scratch + "/root"), ["/nope"]).count()


def test_listing_sees_hidden_and_empty(spark, scratch):
    # Made-up odd files: empty, hidden, marker, '.gz' with plain bytes, spaces and CJK in names.
    rows = spark.createDataFrame(
        [
            ("/r/empty.txt", False, b""),
            ("/r/.hidden", False, b"h"),
            ("/r/_SUCCESS", False, b""),
            ("/r/plain.gz", False, b"not gzip"),
            ("/r/sub dir/文件 1.txt", False, b"\xff\xfe latin"),
            ("/r/emptydir", True, None),
        ],
        "path string, is_dir boolean, content binary",
    )
    st = FileStore(scratch + "/root")
    store.write_rows(spark, rows, st, scratch + "/status")
    inv = {r.path: (r.length, r.sha256) for r in store.file_inventory_in(spark, st, ["/r"]).collect()}
    assert set(inv) == {"/r/empty.txt", "/r/.hidden", "/r/_SUCCESS", "/r/plain.gz", "/r/sub dir/文件 1.txt"}
    assert inv["/r/plain.gz"][0] == 8
    levels = {r.path: r.level for r in store.recursive_levels_in(spark, st, "/r").collect()}
    assert levels["/r/sub dir/文件 1.txt"] == 2 and levels["/r/emptydir"] == 1
    shallow = {r.path for r in store.file_inventory_in(spark, st, ["/r"], recursive=False).collect()}
    assert "/r/sub dir/文件 1.txt" not in shallow and "/r/empty.txt" in shallow


def test_copy_rerun_redoes_only_unsettled(spark, scratch):
    # Made-up manifest: a copy, a missing source, a shared target and a chain.
    cluster, local = FileStore(scratch + "/c"), FileStore(scratch + "/l")
    files = spark.createDataFrame(
        [("/in/a", False, b"aaa"), ("/in/b", False, b"bb"), ("/in/dir", True, None)],
        "path string, is_dir boolean, content binary",
    )
    store.write_rows(spark, files, cluster, scratch + "/st0")
    orders = spark.createDataFrame(
        [
            (1, "/in/a", " /out/a "),
            (2, "/in/missing", "/out/m"),
            (3, "/in/b", "/out/shared"),
            (4, "/in/a", "/out/shared"),
            (5, "/in/dir", "/out/d"),
            (6, "/in/b", "file:/mnt/outbox/b"),
            (7, "/out/a", "/out/a2"),
            (8, "/in/a", "/out/../x"),
            (9, "/in/a", None),
        ],
        "order_id long, src string, dst string",
    )
    status = scratch + "/status"
    got = {r.order_id: (r.status, r.bytes) for r in store.copy_manifest(spark, orders, cluster, local, status).collect()}
    assert got == {
        1: ("copied", 3), 2: ("missing", None), 3: ("rejected", None), 4: ("rejected", None),
        5: ("rejected", None), 6: ("copied", 2), 7: ("missing", None), 8: ("rejected", None), 9: ("rejected", None),
    }
    assert open(scratch + "/l/mnt/outbox/b", "rb").read() == b"bb"
    assert open(scratch + "/c/in/a", "rb").read() == b"aaa"
    again = store.copy_manifest(spark, orders, cluster, local, status)
    assert again.count() == 9


CHAIN = [(1, "/a", "/b"), (2, "/b", "/a"), (3, "/b", "/c"), (4, "/c", "/d"), (5, "/e", "file:/f")]


def staged_chain(spark, scratch):
    """Made-up files and orders with a cycle and a chain."""
    cluster, local = FileStore(scratch + "/c"), FileStore(scratch + "/l")
    rows = [(f"/{x}", False, x.encode() * 9) for x in "abce"]
    store.write_rows(spark, spark.createDataFrame(rows, "path string, is_dir boolean, content binary"), cluster, scratch + "/st")
    return spark.createDataFrame(CHAIN, "order_id long, src string, dst string"), cluster, local


def held(scratch):
    names = sorted(x for x in os.listdir(scratch + "/c") if not x.startswith("."))
    return {x: open(f"{scratch}/c/{x}", "rb").read()[:1].decode() for x in names} | {"f": open(scratch + "/l/f", "rb").read()[:1].decode()}


SWAPPED = {"a": "b", "b": "a", "c": "b", "d": "c", "e": "e", "f": "e"}


def test_chains_and_cycles_get_the_bytes_from_before(spark, scratch):
    orders, cluster, local = staged_chain(spark, scratch)
    done = store.copy_manifest(spark, orders, cluster, local, scratch + "/status")
    assert {r.status for r in done.collect()} == {"copied"} and held(scratch) == SWAPPED


@pytest.mark.parametrize("stop", ["plan_copies", "stage_copies", "place_copies"])
def test_a_stopped_copy_is_taken_up(spark, scratch, monkeypatch, stop):
    orders, cluster, local = staged_chain(spark, scratch)
    real = getattr(store, stop)

    def breaks(*args):
        """Fails in the last task, after others have done their part."""
        made = real(*args)
        return made.withColumn("order_id", F.when(F.col("order_id") == 4, F.raise_error(F.lit("stop"))).otherwise(F.col("order_id")).cast("long"))

    monkeypatch.setattr(store, stop, breaks)
    with pytest.raises(Exception, match="stop"):
        store.copy_manifest(spark, orders, cluster, local, scratch + "/status").collect()
    monkeypatch.setattr(store, stop, real)
    done = store.copy_manifest(spark, orders, cluster, local, scratch + "/status")
    assert done.count() == 5 and held(scratch) == SWAPPED


def test_a_source_changed_after_a_stopped_run_is_copied_afresh(spark, scratch, monkeypatch):
    orders, cluster, local = staged_chain(spark, scratch)

    def stops(*args):
        raise RuntimeError("stop")

    with monkeypatch.context() as patch:
        patch.setattr(store, "place_copies", stops)
        with pytest.raises(RuntimeError):
            store.copy_manifest(spark, orders, cluster, local, scratch + "/status")
    fs, base = cluster.open()
    changed = next(row for row in orders.collect() if row.src.endswith("a"))
    with fs.open_output_stream(f"{base}{changed.src}") as out:
        out.write(b"z")
    store.copy_manifest(spark, orders, cluster, local, scratch + "/other_status").collect()
    assert held(scratch)[changed.dst.rsplit("/", 1)[-1]] == "z"


def test_paths_without_a_scheme_follow_the_default_file_system(spark):
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    before = conf.get("fs.defaultFS")
    conf.set("fs.defaultFS", "hdfs://made-up-host:9")
    try:
        assert FileStore("/data/x").on(spark).root == "hdfs://made-up-host:9/data/x"
        assert FileStore("file:/data/x").on(spark).root == "file:/data/x"
    finally:
        conf.set("fs.defaultFS", before)


def test_file_under_two_roots_listed_once(spark, scratch):
    # Made-up nested files.
    rows = spark.createDataFrame(
        [("/r/a.txt", False, b"a"), ("/r/sub/b.txt", False, b"bb"), ("/r/sub/deeper/c.txt", False, b"")],
        "path string, is_dir boolean, content binary",
    )
    st = FileStore(scratch + "/root")
    store.write_rows(spark, rows, st, scratch + "/status")
    got = [r.path for r in store.file_inventory_in(spark, st, ["/r", "/r/sub"]).collect()]
    assert sorted(got) == ["/r/a.txt", "/r/sub/b.txt", "/r/sub/deeper/c.txt"]
