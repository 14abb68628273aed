import os
import time

from ingestkit.streaming.files import read_ingested, start_file_ingest


def put(root, rel, data, mtime):
    path = os.path.join(root, rel.lstrip("/"))
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as f:
        f.write(data)
    os.utime(path, (mtime, mtime))


def test_each_new_file_once_across_restart(spark, scratch):
    watched, table, ck = scratch + "/w", scratch + "/t", scratch + "/ck"
    os.makedirs(watched)
    base = time.time() - 1000
    # Made-up landing files: empty, hidden, marker and nested ones.
    put(watched, "/a/one.log", b"1", base)
    put(watched, "/a/empty.log", b"", base)
    put(watched, "/a/.tmp", b"x", base)
    put(watched, "/a/_SUCCESS", b"", base)
    q = start_file_ingest(spark, watched, table, ck, every=None)
    q.awaitTermination()
    put(watched, "/b/two.log", b"22", base + 10)
    put(watched, "/b/three.log", b"333", base + 10)
    q = start_file_ingest(spark, watched, table, ck, every=None)
    q.awaitTermination()
    q = start_file_ingest(spark, watched, table, ck, every=None)
    q.awaitTermination()
    got = sorted((r.path, r.length) for r in read_ingested(spark, table).collect())
    assert got == [("/a/empty.log", 0), ("/a/one.log", 1), ("/b/three.log", 3), ("/b/two.log", 2)]
    contents = {r.path: bytes(r.content) for r in read_ingested(spark, table).collect()}
    assert contents["/b/three.log"] == b"333" and contents["/a/empty.log"] == b""


def test_a_file_with_an_older_time_is_still_new(spark, scratch):
    # Made-up files: the second one was written earlier but appears later.
    watched, table, ck = scratch + "/w", scratch + "/t", scratch + "/ck"
    base = time.time() - 1000
    for name, data, mtime in [("/a/new", b"1", base), ("/a/old", b"22", base - 500), ("/a/older-empty", b"", base - 900)]:
        put(watched, name, data, mtime)
        start_file_ingest(spark, watched, table, ck, every=None).awaitTermination()
    got = sorted((r.path, r.length) for r in read_ingested(spark, table).collect())
    assert got == [("/a/new", 1), ("/a/old", 2), ("/a/older-empty", 0)]
