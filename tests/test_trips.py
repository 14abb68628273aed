"""Trips against plain Python over all reports."""

import math
from ingestkit.plans.topics import telemetry_decode
from ingestkit.plans.trips import GAP_MS, split_trips, unit_trips


def distance(a, b):
    lat1, lon1, lat2, lon2 = map(math.radians, (*a, *b))
    cosine = math.sin(lat1) * math.sin(lat2) + math.cos(lat1) * math.cos(lat2) * math.cos(lon2 - lon1)
    return 6371 * math.acos(max(-1.0, min(1.0, cosine)))


def trips_of(reports, gap):
    """``reports`` maps a unit to its places by time."""
    found = {}
    for unit, places in reports.items():
        last = None
        for ms in sorted(places):
            if last is None or ms - last > gap:
                start = ms
                found[unit, start] = [ms, *places[ms], *places[ms], 0, 0.0]
            trip = found[unit, start]
            trip[6] += distance(places[last], places[ms]) if ms != start else 0.0
            trip[0], trip[3:5], trip[5] = ms, places[ms], trip[5] + 1
            last = ms
    return found


def check(got, want):
    assert len(got) == len(want)
    for row in got:
        trip = want[row.unit, row.start_ms]
        assert [row.end_ms, row.start_lat, row.start_lon, row.end_lat, row.end_lon, row.reports] == trip[:6]
        assert math.isclose(row.distance_km, trip[6], rel_tol=1e-6, abs_tol=1e-2)


def test_long_trips_and_extreme_times(spark, scratch):
    # made-up reports: a trip over many ranges, a silence of just the gap, times at the ends of 64 bits
    steps = [i * GAP_MS for i in range(50)] + [50 * GAP_MS + 1]
    reports = {"a": {ms: (ms / 1e9, 1.0) for ms in steps}, "b": {-(2**63): (0.0, 0.0), 2**63 - 1: (0.0, 180.0)}}
    rows = [(unit, ms, *place) for unit, places in reports.items() for ms, place in places.items()]
    table = spark.createDataFrame(rows, "unit string, ms long, lat double, lon double")
    want = trips_of(reports, GAP_MS)
    assert len(want) == 4
    check(split_trips(table, scratch + "/legs").collect(), want)
    assert split_trips(table.limit(0), scratch + "/none").collect() == []
