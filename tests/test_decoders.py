from pyspark.sql import functions as F
from ingestkit.plans.topics import decode_telemetry


def test_telemetry_edge_values(spark):
    # Made-up telemetry payloads, good and broken.
    values = [
        b'{"unit":"u-1","lat":30.1,"lon":120.2,"speed":19.4,"ms":1772409604560}',
        b'{"ms":1,"speed":0,"lon":-1,"lat":2,"unit":"u-2"}',
        b'{"unit":"u-3","lat":30.1,"lon":120.2,"speed":19.4,"ms":1.5}',
        b'{"unit":7,"lat":30.1,"lon":120.2,"speed":19.4,"ms":1}',
        b'{"unit":"u-4","lat":"30.1","lon":120.2,"speed":1,"ms":1}',
        b'{"unit":"u-5","lat":30.1,"lon":120.2,"ms":1}',
        b'[1,2,3]',
        b'{"unit":"u-6"',
        b'\xff\xfe{"unit":"u-7"}',
        None,
    ]
    df = spark.createDataFrame([(0, i, v) for i, v in enumerate(values)], "partition int, offset long, value binary")
    got = {r.offset: r for r in decode_telemetry(df).collect()}
    assert got[0].ok and got[0].unit == "u-1" and got[0].ms == 1772409604560 and got[0].speed == 19.4
    assert got[1].ok and got[1].lat == 2.0
    for bad in range(2, len(values)):
        r = got[bad]
        assert not r.ok and r.unit is None and r.ms is None, values[bad]


def python_telemetry(value):
    """Brute-force reading of one telemetry payload with the json module."""
    import json

    if value is None:
        return None
    try:
        obj = json.loads(bytes(value).decode("utf-8"))
    except (UnicodeDecodeError, ValueError):
        return None
    if not isinstance(obj, dict):
        return None

    def number(x):
        return isinstance(x, (int, float)) and not isinstance(x, bool)

    ok = (
        isinstance(obj.get("unit"), str)
        and number(obj.get("lat"))
        and number(obj.get("lon"))
        and number(obj.get("speed"))
        and isinstance(obj.get("ms"), int)
        and not isinstance(obj.get("ms"), bool)
    )
    return (obj["unit"], float(obj["lat"]), float(obj["lon"]), float(obj["speed"]), obj["ms"]) if ok else None


def test_telemetry_matches_brute_force(spark, sf001, odd):
    from ingestkit.plans.topics import records

    for folder in (sf001, odd):
        df = records(spark, folder, "value").filter(F.col("topic") == "telemetry")
        want = {(r.partition, r.offset): python_telemetry(r.value) for r in df.collect()}
        got = decode_telemetry(df.select("partition", "offset", "value")).collect()
        assert len(got) == len(want)
        for r in got:
            w = want[(r.partition, r.offset)]
            if w is None:
                assert not r.ok
            else:
                assert r.ok and (r.unit, r.lat, r.lon, r.speed, r.ms) == w
