"""Which fields of a record changed, when, and from what to what.

Every version of a record is compared with the one before it.  The pairs come
from an as-of join, so a record with very many versions is spread over tasks.
"""

from __future__ import annotations

import json
from decimal import Decimal

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ingestkit.operators.asof import asof_join
from ingestkit.plans.lookups import KEY
from ingestkit.session import use_utc
from ingestkit.sources.tables import read_table
from ingestkit.streaming.enrich import versions_at_each_time

#: Microseconds of one record's versions that a task puts in order.
RANGE_US = 24 * 60 * 60 * 1_000_000


def _no_number(name: str) -> None:
    raise ValueError(f"{name} is no JSON value")


def members(payload: str | None) -> dict:
    """The top-level members of a JSON object; none for anything else.  Numbers
    keep all their digits, and of a repeated name the last counts."""
    try:
        value = json.loads(payload or "", parse_int=Decimal, parse_float=Decimal, parse_constant=_no_number)
    except (ValueError, RecursionError):
        return {}
    return value if isinstance(value, dict) else {}


def same(one: object, other: object) -> bool:
    """Equal type and value: numbers by value, objects in any member order."""
    if type(one) is not type(other):
        return False
    if isinstance(one, dict):
        return one.keys() == other.keys() and all(same(one[name], other[name]) for name in one)
    if isinstance(one, list):
        return len(one) == len(other) and all(map(same, one, other))
    return one == other


def json_text(value: object) -> str:
    if isinstance(value, dict):
        return "{" + ",".join(f"{json.dumps(name)}:{json_text(item)}" for name, item in value.items()) + "}"
    if isinstance(value, list):
        return "[" + ",".join(map(json_text, value)) + "]"
    return str(value) if isinstance(value, Decimal) else json.dumps(value)


def differing_fields(old: str | None, new: str | None) -> list[dict]:
    before, after = members(old), members(new)
    found = []
    for name in before.keys() | after.keys():
        if name in before and name in after and same(before[name], after[name]):
            continue
        found.append(
            {
                # half a surrogate pair has no place in a text column
                "field": name.encode("utf-8", "replace").decode(),
                "change": "added" if name not in before else "changed" if name in after else "removed",
                "old_value": json_text(before[name]) if name in before else None,
                "new_value": json_text(after[name]) if name in after else None,
            }
        )
    return found


CHANGES = T.ArrayType(T.StructType([T.StructField(name, T.StringType()) for name in ("field", "change", "old_value", "new_value")]))


@F.pandas_udf(CHANGES)
def _differing(old: pd.Series, new: pd.Series) -> pd.Series:
    return pd.Series([differing_fields(a, b) for a, b in zip(old, new)], dtype=object)


def field_changes(versions: DataFrame) -> DataFrame:
    """One row per field that differs between a version and the one before it.

    ``versions`` has ``dataset, record_id, updated_at, payload`` with one row per
    record and time.  A payload that is null or no JSON object has no fields.
    """
    at = F.unix_micros("updated_at")
    pairs = asof_join(versions, versions, [(name, name) for name in KEY], (at - 1, at), RANGE_US, "_before")
    differ = F.col("_before").isNotNull() & ~F.col("_before.payload").eqNullSafe(F.col("payload"))
    found = pairs.filter(differ).withColumn("_field", F.explode(_differing("_before.payload", "payload")))
    return found.select(*KEY, F.col("updated_at").alias("changed_at"), "_field.*")


def record_field_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Audit trail of the keyed datasets: every change of a field, with both values."""
    use_utc(spark)
    return field_changes(versions_at_each_time(read_table(spark, folder, "dataset_records")))
