"""Where units were: positions at the time of an alert, and each unit's last one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ingestkit.functions.binary import utf8_text
from ingestkit.functions.envelope import parse_body
from ingestkit.operators.asof import asof_join
from ingestkit.plans.topics import decode_telemetry
from ingestkit.session import use_utc
from ingestkit.sources.tables import read_table

#: Milliseconds of one unit's reports that a task puts in order.
RANGE_MS = 15 * 60 * 1000


def decode_alerts(records: DataFrame) -> DataFrame:
    """``partition, offset, ts, unit, level`` of alert records; a member that is
    no string, or a value that is no JSON object, gives null."""
    parsed = records.select("partition", "offset", "ts", parse_body(utf8_text("value")).alias("_value"))
    is_object = F.schema_of_variant("_value").startswith("OBJECT")
    members = parsed.select(
        "partition",
        "offset",
        "ts",
        *(F.when(is_object, F.try_variant_get("_value", f"$.{m}", "variant")).alias(m) for m in ("unit", "level")),
    )
    text = {m: F.when(F.schema_of_variant(m) == "STRING", F.try_variant_get(m, "$", "string")) for m in ("unit", "level")}
    return members.withColumns(text)


def alert_positions(alerts: DataFrame, reports: DataFrame) -> DataFrame:
    """Each alert with its unit's last position report up to the alert's time.

    ``alerts`` has ``partition, offset, ts, unit, level``, ``reports`` has
    ``unit, ms, lat, lon, speed`` and the ``partition`` and ``offset`` that
    decide between reports of one millisecond.  Later reports change nothing.
    """
    first = F.min(F.struct("partition", "offset", "lat", "lon", "speed")).alias("_first")
    moments = reports.groupBy("unit", "ms").agg(first).select("unit", "ms", "_first.lat", "_first.lon", "_first.speed")
    joined = asof_join(alerts, moments, [("unit", "unit")], (F.unix_millis("ts"), F.col("ms")), RANGE_MS)
    return joined.select(
        "partition",
        "offset",
        "unit",
        "level",
        F.col("match").isNotNull().alias("found"),
        F.col("match.ms").alias("position_ms"),
        "match.lat",
        "match.lon",
        "match.speed",
    )


def alert_position_context(spark: SparkSession, folder: str) -> DataFrame:
    """Every alert with the place where its unit was when it was raised."""
    use_utc(spark)
    records = read_table(spark, folder, "topic_records")
    copies = decode_alerts(records.filter("topic = 'alerts'")).groupBy("partition", "offset")
    alerts = copies.agg(F.min(F.struct("ts", "unit", "level")).alias("_one")).select("partition", "offset", "_one.*")
    # copies of a telemetry record need no step of their own: one report is kept for each moment of a unit
    telemetry = decode_telemetry(records.filter("topic = 'telemetry'"))
    return alert_positions(alerts, telemetry.filter("ok"))
