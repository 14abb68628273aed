"""Trips of the fleet: position reports split where a unit is silent.

A report is compared with the one before it, and then finds the start of its
trip, by as-of joins that cut a unit's time into ranges.  So one unit with
very many reports, or one very long trip, is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ingestkit.operators.asof import asof_join
from ingestkit.plans.positions import RANGE_MS
from ingestkit.session import use_utc, work_dir
from ingestkit.sources.tables import read_table
from ingestkit.streaming.fleet import position_reports

EARTH_RADIUS_KM = 6371.0

#: A silence longer than this ends a trip.
GAP_MS = 5 * 60 * 1000


def great_circle_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Distance of two places, given in degrees, on a sphere."""
    across = F.pow(F.sin(F.radians(lat2 - lat1) / 2), 2)
    along = F.pow(F.sin(F.radians(lon2 - lon1) / 2), 2)
    half = across + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * along
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(F.least(F.lit(1.0), half)))


def single_reports(reports: DataFrame) -> DataFrame:
    """One report per unit and millisecond, with a place on the globe: telemetry
    goes before lists, then the greatest latitude and longitude count."""
    placed = reports.filter(F.col("lat").between(-90, 90) & F.col("lon").between(-180, 180))
    order = F.struct((F.col("channel") == "telemetry").alias("live"), "lat", "lon")
    return placed.groupBy("unit", "ms").agg(F.max(order).alias("_r")).select("unit", "ms", "_r.lat", "_r.lon")


def split_trips(reports: DataFrame, work: str, gap_ms: int = GAP_MS) -> DataFrame:
    """One row per trip of ``reports`` (``unit, ms, lat, lon``, one per unit and ms).

    A report more than ``gap_ms`` after the unit's previous one starts a trip.
    The reports with their distances are kept in the new folder ``work``, as
    both the trips' starts and their totals are taken from them.
    """
    unit = [("unit", "unit")]
    followed = asof_join(reports, reports, unit, (F.try_subtract("ms", F.lit(1)), F.col("ms")), RANGE_MS, "_last")
    silence = F.try_subtract("ms", F.col("_last.ms"))  # null without a last report, or beyond 64 bits
    legs = followed.select(
        "unit",
        "ms",
        "lat",
        "lon",
        F.coalesce(silence > gap_ms, F.lit(True)).alias("starts"),
        great_circle_km(F.col("_last.lat"), F.col("_last.lon"), F.col("lat"), F.col("lon")).alias("km"),
    )
    legs.write.mode("errorifexists").parquet(work)
    legs = reports.sparkSession.read.schema(legs.schema).parquet(work)
    starts = legs.filter("starts").select("unit", "ms", "lat", "lon")
    placed = asof_join(legs, starts, unit, (F.col("ms"), F.col("ms")), RANGE_MS, "_start")
    trips = placed.groupBy("unit", F.col("_start.ms").alias("start_ms")).agg(
        F.max(F.struct("ms", "lat", "lon")).alias("_end"),
        F.first("_start").alias("_start"),
        F.count(F.lit(1)).alias("reports"),
        F.sum(F.when(F.col("starts"), 0.0).otherwise(F.col("km"))).alias("distance_km"),
    )
    return trips.select(
        "unit",
        "start_ms",
        F.col("_end.ms").alias("end_ms"),
        F.col("_start.lat").alias("start_lat"),
        F.col("_start.lon").alias("start_lon"),
        F.col("_end.lat").alias("end_lat"),
        F.col("_end.lon").alias("end_lon"),
        "reports",
        "distance_km",
    )


def unit_trips(spark: SparkSession, folder: str, gap_ms: int = GAP_MS) -> DataFrame:
    """Mileage report: every unit's trips with start, end and distance travelled,
    from the telemetry topic and the track lists together."""
    use_utc(spark)
    reports = position_reports(read_table(spark, folder, "topic_records"), read_table(spark, folder, "list_entries"))
    base = work_dir(spark, "unit_trips")
    # decoded once, though a report is looked at from both sides of the join
    single = single_reports(reports)
    single.write.mode("errorifexists").parquet(f"{base}/reports")
    return split_trips(spark.read.schema(single.schema).parquet(f"{base}/reports"), f"{base}/legs", gap_ms)
