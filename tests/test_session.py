from ingestkit.session import shared_root, work_dir


def test_work_dirs_are_fresh_and_below_the_shared_root(spark):
    root = shared_root(spark)
    a, b = work_dir(spark, "job"), work_dir(spark, "job")
    assert a != b and a.startswith(root + "/job/") and b.startswith(root + "/job/")
