import pytest

from ingestkit.plans import names
from tests.oracle import assert_matches


def test_case_collisions_found(spark, sf001):
    got = {(r.kind, r.folded) for r in names.case_colliding_names(spark, sf001).collect()}
    assert ("list", "cmd_queue") in got


from ingestkit.plans import files


def test_gzip_check_on_made_up_files(spark, scratch):
    import gzip
    import os

    # Made-up tree: one real gzip file, one plain file named .gz, one empty .gz.
    rows = [("/t/a.gz", False, gzip.compress(b"x")), ("/t/b.gz", False, b"plain"), ("/t/c.gz", False, b"")]
    df = spark.createDataFrame(rows, "path string, is_dir boolean, content binary")
    df.write.parquet(os.path.join(scratch, "file_tree.parquet"))
    got = {r.path: r.head_hex for r in files.misnamed_gzip_files(spark, scratch).collect()}
    assert got == {"/t/b.gz": "706c6169", "/t/c.gz": ""}
