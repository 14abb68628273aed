import datetime as dt

from pyspark.sql import functions as F

from ingestkit.functions.binary import byte_length, is_utf8, sha256_hex, utf8_text
from ingestkit.functions.time import epoch_millis, millis_between, seconds_between, slice_end, truncate

UTC = dt.timezone.utc


def at(us: int) -> dt.datetime:
    return dt.datetime(1970, 1, 1, tzinfo=UTC) + dt.timedelta(microseconds=us)


def test_slice_edges(spark):
    df = spark.createDataFrame([(i, at(us)) for i, us in enumerate([0, 5_999_000, 6_000_000, -1])], "i int, ts timestamp")
    got = {r.i: r.e for r in df.select("i", F.unix_micros(slice_end("ts", 6)).alias("e")).collect()}
    assert got == {0: 6_000_000, 1: 6_000_000, 2: 12_000_000, 3: 0}


def test_truncation_is_toward_minus_infinity(spark):
    df = spark.createDataFrame([(at(-500),), (at(1_999),), (at(3_599_999_999),)], "ts timestamp")
    rows = df.select(
        epoch_millis("ts").alias("ms"),
        F.unix_micros(truncate("ts", "hour")).alias("h"),
        F.unix_micros(truncate("ts", "minute")).alias("m"),
    ).collect()
    assert [r.ms for r in rows] == [-1, 1, 3_599_999]
    assert [r.h for r in rows] == [-3_600_000_000, 0, 0]
    assert [r.m for r in rows] == [-60_000_000, 0, 3_540_000_000]


def test_differences(spark):
    df = spark.createDataFrame([(at(0), at(2_500_123))], "a timestamp, b timestamp")
    r = df.select(seconds_between("b", "a").alias("s"), millis_between("b", "a").alias("ms")).first()
    assert r.s == 2 and r.ms == 2500.123


def test_bytes(spark):
    # Made-up payloads, one deliberately invalid UTF-8.
    df = spark.createDataFrame([(b"ok",), (b"\xc3\x28",), (None,), (b"",)], "b binary")
    rows = df.select(
        utf8_text("b").alias("t"), is_utf8("b").alias("v"), byte_length("b").alias("n"), sha256_hex("b").alias("h")
    ).collect()
    assert [r.t for r in rows] == ["ok", None, None, ""]
    assert [r.v for r in rows] == [True, False, None, True]
    assert [r.n for r in rows] == [2, 2, 0, 0]
    assert rows[3].h == "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"
