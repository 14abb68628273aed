import pytest

from ingestkit.plans import files
from tests.oracle import assert_matches

CASES = [
    (files.directory_usage, files.DIRECTORY_USAGE_SQL),
    (files.duplicate_file_contents, files.DUPLICATE_FILE_CONTENTS_SQL),
    (files.listing_diff, files.LISTING_DIFF_SQL),
    (files.incremental_sync_plan, files.INCREMENTAL_SYNC_PLAN_SQL),
    (files.small_file_report, files.SMALL_FILE_REPORT_SQL),
    (files.storage_by_owner, files.STORAGE_BY_OWNER_SQL),
    (files.copy_chain_resolution, files.COPY_CHAIN_RESOLUTION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_file_table_reports_match_sql(spark, sf001, odd, job, sql):
    for folder in (sf001, odd):
        assert_matches(job(spark, folder), folder, sql)


def test_directory_usage_law(spark, sf001):
    usage = {r.dir: (r.files, r.bytes) for r in files.directory_usage(spark, sf001).collect()}
    t = files.tree(spark, sf001)
    direct = {}
    for r in t.filter("NOT is_dir").select("path", "content").collect():
        parent = r.path.rsplit("/", 1)[0]
        f, b = direct.get(parent, (0, 0))
        direct[parent] = (f + 1, b + len(r.content or b""))
    for d, (f, b) in usage.items():
        kids = [c for c in usage if c.startswith(d + "/") and "/" not in c[len(d) + 1:]]
        df, db = direct.get(d, (0, 0))
        assert f == df + sum(usage[k][0] for k in kids)
        assert b == db + sum(usage[k][1] for k in kids)


def test_utf8_scan_matches_python(spark, sf001, odd):
    for folder in (sf001, odd):
        got = {r.path: (r.length, r.first_bad) for r in files.utf8_validity_scan(spark, folder).collect()}
        want = {}
        for r in files.tree(spark, folder).filter("NOT is_dir AND content IS NOT NULL").collect():
            try:
                bytes(r.content).decode("utf-8")
            except UnicodeDecodeError as err:
                want[r.path] = (len(r.content), err.start)
        assert got == want


def test_copy_chains_with_cycle(spark, scratch):
    # Made-up copy graph: a->b->c, a->d, x->y->x (cycle) with y->z.
    edges = spark.createDataFrame(
        [("a", "b"), ("b", "c"), ("a", "d"), ("s", "x"), ("x", "y"), ("y", "x"), ("y", "z"), ("a", "c")],
        "src string, dst string",
    )
    from ingestkit.operators.reachability import shortest_paths

    got = {(r.start, r.finish): r.depth for r in shortest_paths(spark, edges, scratch + "/bfs").collect()}
    assert got == {("a", "c"): 1, ("a", "d"): 1, ("s", "z"): 3}
