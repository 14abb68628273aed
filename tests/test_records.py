import json

import pytest
from pyspark.sql import functions as F
from ingestkit.plans import lookups
from tests.oracle import assert_matches


# Made-up reply bodies covering every decoding rule.
BODIES = [
    ('{"code":0}', 0, None),
    ('{"code":"0"}', 0, None),
    ('{"msg":"x","code":-3}', -3, None),
    ('  {"code" : 7 }  ', 7, None),
    ('{"code":"+5"}', 5, None),
    ('{"code":"-12"}', -12, None),
    ('{}', None, "no_code"),
    ('{"code":null}', None, "no_code"),
    ('{bad', None, "not_json"),
    ('{"code":0,"msg":"ok","data":{', None, "not_json"),
    ('<html>502 Bad Gateway</html>', None, "not_json"),
    ('{"code":0} trailing', None, "not_json"),
    ('[1,2]', None, "not_object"),
    ('"text"', None, "not_object"),
    ('null', None, "not_object"),
    ('{"code":2147483648}', None, "bad_code"),
    ('{"code":-2147483648}', -2147483648, None),
    ('{"code":1.5}', None, "bad_code"),
    ('{"code":true}', None, "bad_code"),
    ('{"code":"1e2"}', None, "bad_code"),
    ('{"code":" 5"}', None, "bad_code"),
    (None, None, "null_body"),
]


def test_lookup_edge_ids(spark):
    # Made-up calls and records: exact matching, misses, null ids, ties.
    from datetime import datetime

    calls = spark.createDataFrame(
        [(1, "ds", "42"), (2, "ds", " 42"), (3, "ds", "042"), (4, "DS", "42"), (5, "ds", None), (6, "ds", "7")]
        + [(100 + i, "ds", "42") for i in range(200)],
        "call_id long, dataset string, id string",
    )
    t1, t2 = datetime(2026, 1, 1), datetime(2026, 1, 2)
    recs = spark.createDataFrame(
        [("ds", "42", t1, "a"), ("ds", "42", t2, "c"), ("ds", "42", t2, "b"), ("ds", "42", t2, "b"),
         ("ds", "7", t1, None), ("ds", "7", t1, "z")],
        "dataset string, record_id string, updated_at timestamp, payload string",
    )
    latest = {(r.dataset, r.record_id): (r.payload, r.versions) for r in lookups.latest_versions(recs).collect()}
    assert latest[("ds", "42")] == ("b", 3)
    assert latest[("ds", "7")] == ("z", 2)
    from ingestkit.operators.skew import salted_join

    lat = lookups.latest_versions(recs).withColumn("_hit", F.lit(True))
    out = salted_join(calls, lat, ["dataset", "id"], ["dataset", "record_id"], "left", 8, 0.05, "call_id")
    got = {r.call_id: (r._hit, r.payload) for r in out.collect()}
    assert len(got) == calls.count()
    assert got[1] == (True, "b") and got[6] == (True, "z")
    for miss in (2, 3, 4, 5):
        assert got[miss] == (None, None)
    assert all(got[100 + i] == (True, "b") for i in range(200))


def python_code(body):
    """The status-code rule written out with the json module."""
    import re

    if body is None:
        return None
    try:
        obj = json.loads(body)
    except ValueError:
        return None
    if not isinstance(obj, dict) or "code" not in obj:
        return None
    c = obj["code"]
    if isinstance(c, bool):
        return None
    if isinstance(c, int):
        value = c
    elif isinstance(c, str) and re.fullmatch(r"[+-]?[0-9]+", c):
        value = int(c)
    else:
        return None
    return value if -(2**31) <= value < 2**31 else None


def test_salted_inner_join_equals_plain_join(spark):
    from ingestkit.operators.skew import salted_join

    # Made-up calls: one id takes most of them.
    calls = spark.createDataFrame(
        [(i, "d", "hot" if i % 4 else f"id{i % 9}") for i in range(400)], "call_id long, dataset string, id string"
    )
    recs = spark.createDataFrame(
        [("d", "hot", "a"), ("d", "hot", "b"), ("d", "id0", "c"), ("d", "id4", "e"), ("x", "hot", "z")],
        "dataset string, record_id string, payload string",
    )
    salted = salted_join(calls, recs, ["dataset", "id"], ["dataset", "record_id"], "inner", 8, 0.05, "call_id")
    plain = calls.join(recs, (calls.dataset == recs.dataset) & (calls.id == recs.record_id)).select(
        calls.call_id, calls.dataset, calls.id, recs.payload
    )
    got = salted.select("call_id", "dataset", "id", "payload")
    assert got.count() == plain.count() > 0
    assert got.exceptAll(plain).count() == 0


def test_null_ids_and_warm_keys_do_not_pile_up(spark):
    from ingestkit.operators.skew import salted_join

    # Made-up calls: null ids, and one id with a little under 1 % of the calls.
    calls = spark.createDataFrame(
        [(i, "d", None if i % 5 == 0 else "warm" if i % 110 == 1 else f"id{i}") for i in range(11_000)],
        "call_id long, dataset string, id string",
    )
    recs = spark.createDataFrame([("d", "warm", "a")], "dataset string, record_id string, payload string")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "100")
    try:
        out = salted_join(calls, recs, ["dataset", "id"], ["dataset", "record_id"], spread_by="call_id")
        plan = out._jdf.queryExecution().optimizedPlan().toString()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert "Union" in plan.split("Join")[0]
    assert out.count() == 11_000
    assert out.filter("payload = 'a'").count() == calls.filter("id = 'warm'").count() > 0
