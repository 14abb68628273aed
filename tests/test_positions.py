"""Alert positions and last positions against plain Python over all reports."""

import json
import random
from datetime import datetime, timezone

from pyspark.sql import functions as F

from ingestkit.operators.asof import asof_join
from ingestkit.plans.positions import alert_position_context
from ingestkit.plans.topics import telemetry_decode
from ingestkit.sources.tables import TOPIC_RECORDS


def test_asof_join_with_a_key_that_has_most_rows(spark):
    chosen = random.Random(3)
    keys = ["hot"] * 8 + ["b", None]
    left = [(i, chosen.choice(keys), chosen.choice([None, *range(-50, 400)])) for i in range(400)]
    right = list({(chosen.choice(keys[:9]), chosen.randrange(-60, 390)): 0 for _ in range(300)}) + [(None, 5), ("b", None)]
    asked = spark.createDataFrame(left, "id long, key string, at long")
    known = spark.createDataFrame(right, "name string, at long")
    found = asof_join(asked, known, [("key", "name")], (F.col("at"), F.col("at")), width=7)
    assert found.columns == ["id", "key", "at", "match"]
    got = {row.id: row.match and row.match["at"] for row in found.collect()}
    for i, key, at in left:
        times = [t for k, t in right if None not in (key, at, t) and k == key and t <= at]
        assert got[i] == max(times, default=None), (i, key, at)
    assert len(got) == len(left)


def alerts_in(records):
    """``unit`` and ``level`` of every alert."""
    found = {}
    for row in records:
        try:
            value = json.loads(bytes(row.value or b"").decode())
        except ValueError:
            value = None
        value = value if isinstance(value, dict) else {}
        texts = [value.get(name) if isinstance(value.get(name), str) else None for name in ("unit", "level")]
        found[row.partition, row.offset] = (row.ts_ms, *texts)
    return found


def test_alerts_get_the_last_position_before_them(spark, sf001, odd):
    for folder in (sf001, odd):
        reports = {}
        for row in telemetry_decode(spark, folder).filter("ok").collect():
            reports.setdefault(row.unit, []).append((row.ms, -row.partition, -row.offset, row.lat, row.lon, row.speed))
        records = spark.read.parquet(f"{folder}/topic_records.parquet").filter("topic = 'alerts'")
        alerts = alerts_in(records.select("partition", "offset", F.unix_millis("ts").alias("ts_ms"), "value").collect())
        got = alert_position_context(spark, folder).collect()
        assert len(got) == len(alerts)
        for row in got:
            at, unit, level = alerts[row.partition, row.offset]
            best = max((x for x in reports.get(unit, []) if x[0] <= at), default=None)
            want = (unit, level, best is not None, *(best[i] if best else None for i in (0, 3, 4, 5)))
            assert tuple(row)[2:] == want


def test_repeated_records_and_equal_times_give_one_position(spark, scratch):
    """Made-up records, each read twice."""
    at = datetime(2026, 3, 2, tzinfo=timezone.utc)
    ms = int(at.timestamp() * 1000)

    def report(unit, ms, lat):
        return json.dumps({"unit": unit, "lat": lat, "lon": 2.0, "speed": 3.0, "ms": ms}).encode()

    rows = [
        ("telemetry", 1, 7, at, None, report("u1", ms, 10.0)),
        ("telemetry", 0, 9, at, None, report("u1", ms, 20.0)),
        ("telemetry", 0, 8, at, None, report("u1", ms - 1, 30.0)),
        ("telemetry", 0, 7, at, None, report("u1", ms + 1, 40.0)),
        ("telemetry", 0, 6, at, None, None),
        ("alerts", 0, 1, at, None, b'{"unit": "u1", "level": "warn"}'),
        ("alerts", 0, 2, at, None, b'{"unit": "u2", "level": 5}'),
        ("alerts", 1, 2, at, None, None),
    ]
    spark.createDataFrame(rows * 2, TOPIC_RECORDS).write.parquet(f"{scratch}/topic_records.parquet")
    got = sorted(alert_position_context(spark, scratch).collect())
    assert [tuple(row) for row in got] == [
        (0, 1, "u1", "warn", True, ms, 20.0, 2.0, 3.0),
        (0, 2, "u2", None, False, None, None, None, None),
        (1, 2, None, None, False, None, None, None, None),
    ]
