"""Record lookups: calls that fetch a record by (dataset, id) from a keyed,
versioned dataset (``lookup_calls`` and ``dataset_records``).

Ids are strings compared exactly: case, white space and leading zeros
matter.  A record's current state is its latest version: the greatest
``updated_at``; when different payloads share it, the smallest payload
wins, nulls last.
"""

from __future__ import annotations


from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ingestkit.operators.skew import salted_join
from ingestkit.session import use_utc
from ingestkit.sources.tables import read_table

KEY = ["dataset", "record_id"]


def version_order(updated_at: str = "updated_at", payload: str = "payload") -> Column:
    """A struct whose minimum is the winning version: latest time, then the
    smallest payload with nulls last."""
    return F.struct(
        (-F.unix_micros(F.col(updated_at))).alias("neg_us"),
        F.col(payload).isNull().alias("no_payload"),
        F.col(payload).alias("payload"),
        F.col(updated_at).alias("updated_at"),
    )


def latest_versions(records: DataFrame) -> DataFrame:
    """``dataset, record_id, updated_at, payload, versions`` per key.

    Repeats are dropped and versions reduced inside each task before either
    shuffle, so a record with very many versions is one row per task.
    """
    distinct_versions = records.select(*KEY, "updated_at", "payload").distinct()
    agg = distinct_versions.groupBy(*KEY).agg(
        F.min(version_order()).alias("w"), F.count(F.lit(1)).alias("versions")
    )
    return agg.select(
        *KEY, F.col("w.updated_at").alias("updated_at"), F.col("w.payload").alias("payload"), "versions"
    )


def latest_record_per_id(spark: SparkSession, folder: str) -> DataFrame:
    """The current state of every record, with its number of distinct versions."""
    use_utc(spark)
    return latest_versions(read_table(spark, folder, "dataset_records"))


LATEST_RECORD_PER_ID_SQL = """
WITH d AS (SELECT DISTINCT dataset, record_id, updated_at, payload FROM dataset_records),
r AS (SELECT *, row_number() OVER (PARTITION BY dataset, record_id
        ORDER BY updated_at DESC, payload ASC NULLS LAST) AS rn,
        count(*) OVER (PARTITION BY dataset, record_id) AS versions FROM d)
SELECT dataset, record_id, updated_at, payload, CAST(versions AS BIGINT) AS versions FROM r WHERE rn = 1
"""


def record_history(spark: SparkSession, folder: str) -> DataFrame:
    """Periods of validity: from when to when each record had which payload.

    Of several payloads at one time the smallest counts, nulls last.  Versions
    in a row with equal payloads are one period; the last period is open.
    """
    use_utc(spark)
    versions = read_table(spark, folder, "dataset_records").groupBy(*KEY, "updated_at").agg(
        F.min(version_order()).alias("v")
    )
    in_time = Window.partitionBy(*KEY).orderBy("updated_at")
    before = F.lag(F.struct("v.payload")).over(in_time)
    seen = versions.select(*KEY, "updated_at", F.col("v.payload").alias("payload"), before.alias("_before"))
    starts = seen.filter(F.col("_before").isNull() | ~F.col("_before.payload").eqNullSafe(F.col("payload")))
    until = F.lead("updated_at").over(in_time)
    return starts.select(*KEY, F.col("updated_at").alias("valid_from"), until.alias("valid_to"), "payload")


RECORD_HISTORY_SQL = """
WITH d AS (SELECT DISTINCT dataset, record_id, updated_at, payload FROM dataset_records),
v AS (SELECT * FROM d QUALIFY row_number() OVER (PARTITION BY dataset, record_id, updated_at ORDER BY payload NULLS LAST) = 1),
s AS (SELECT * FROM v WINDOW w AS (PARTITION BY dataset, record_id ORDER BY updated_at)
      QUALIFY row_number() OVER w = 1 OR payload IS DISTINCT FROM lag(payload) OVER w)
SELECT dataset, record_id, updated_at AS valid_from,
  lead(updated_at) OVER (PARTITION BY dataset, record_id ORDER BY updated_at) AS valid_to, payload FROM s
"""


def lookup_by_id(spark: SparkSession, folder: str, salts: int = 32) -> DataFrame:
    """Each call with the latest version of the record it asks for, or
    ``found = false`` and nulls for a miss or a null id.

    The call side is skewed (one id takes a large share of calls), so the
    join salts hot (dataset, id) pairs and copies only their one latest row.
    """
    use_utc(spark)
    calls = read_table(spark, folder, "lookup_calls").select("call_id", "dataset", "id")
    latest = latest_versions(read_table(spark, folder, "dataset_records")).select(
        "dataset", "record_id", "updated_at", "payload", F.lit(True).alias("_hit")
    )
    joined = salted_join(calls, latest, ["dataset", "id"], ["dataset", "record_id"], "left", salts, spread_by="call_id")
    return joined.select(
        "call_id",
        "dataset",
        "id",
        F.coalesce(F.col("_hit"), F.lit(False)).alias("found"),
        "updated_at",
        "payload",
    )


LOOKUP_BY_ID_SQL = """
WITH d AS (SELECT DISTINCT dataset, record_id, updated_at, payload FROM dataset_records),
r AS (SELECT *, row_number() OVER (PARTITION BY dataset, record_id
        ORDER BY updated_at DESC, payload ASC NULLS LAST) AS rn FROM d),
l AS (SELECT * FROM r WHERE rn = 1)
SELECT c.call_id, c.dataset, c.id, l.record_id IS NOT NULL AS found, l.updated_at, l.payload
FROM lookup_calls c LEFT JOIN l ON c.dataset = l.dataset AND c.id = l.record_id
"""


def lookup_hit_rate_by_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Calls, null ids, hits and hit rate per requested dataset (exact spelling).

    Calls are first counted per (dataset, id), which collapses a hot id to
    one row before the join with the record keys.
    """
    use_utc(spark)
    calls = read_table(spark, folder, "lookup_calls")
    per_id = calls.groupBy("dataset", "id").agg(F.count(F.lit(1)).alias("n"))
    keys = (
        read_table(spark, folder, "dataset_records")
        .select("dataset", F.col("record_id").alias("id"))
        .distinct()
        .withColumn("_hit", F.lit(True))
    )
    joined = per_id.join(keys, ["dataset", "id"], "left")
    agg = joined.groupBy("dataset").agg(
        F.sum("n").cast("long").alias("calls"),
        F.sum(F.when(F.col("id").isNull(), F.col("n")).otherwise(0)).cast("long").alias("null_ids"),
        F.sum(F.when(F.col("_hit"), F.col("n")).otherwise(0)).cast("long").alias("hits"),
    )
    return agg.withColumn("hit_rate", F.col("hits") / F.col("calls"))


LOOKUP_HIT_RATE_BY_DATASET_SQL = """
WITH k AS (SELECT DISTINCT dataset, record_id FROM dataset_records)
SELECT c.dataset, CAST(count(*) AS BIGINT) AS calls, CAST(count(*) FILTER (WHERE c.id IS NULL) AS BIGINT) AS null_ids,
  CAST(count(k.record_id) AS BIGINT) AS hits, count(k.record_id) / count(*) AS hit_rate
FROM lookup_calls c LEFT JOIN k ON c.dataset = k.dataset AND c.id = k.record_id GROUP BY c.dataset
"""

INT32_LIMIT = 2**31


def id_kind(id_col: Column) -> Column:
    """Classify an id: null, empty, padded, non_numeric, leading_zero, int32 or ok."""
    trimmed = F.regexp_replace(id_col, r"^[\t\n\x0B\f\r ]+|[\t\n\x0B\f\r ]+\z", "")
    digits = id_col.rlike(r"^[0-9]+\z")
    as_long = id_col.try_cast("decimal(38,0)")
    return (
        F.when(id_col.isNull(), F.lit("null"))
        .when(id_col == "", F.lit("empty"))
        .when(trimmed != id_col, F.lit("padded"))
        .when(~digits, F.lit("non_numeric"))
        .when((F.length(id_col) > 1) & id_col.startswith("0"), F.lit("leading_zero"))
        .when(as_long < F.lit(INT32_LIMIT), F.lit("int32"))
        .otherwise(F.lit("ok"))
    )


def validate_lookup_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Kind of every call's id and its 64-bit value for well-formed ids."""
    use_utc(spark)
    calls = read_table(spark, folder, "lookup_calls")
    kind = id_kind(F.col("id"))
    return calls.select(
        "call_id",
        kind.alias("kind"),
        F.when(kind.isin("ok", "int32"), F.col("id").try_cast("long")).alias("id_long"),
    )


VALIDATE_LOOKUP_IDS_SQL = r"""
WITH k AS (SELECT call_id, id,
  CASE WHEN id IS NULL THEN 'null' WHEN id = '' THEN 'empty'
       WHEN regexp_replace(id, '^[\t\n\x0B\f\r ]+|[\t\n\x0B\f\r ]+$', '', 'g') <> id THEN 'padded'
       WHEN NOT regexp_full_match(id, '[0-9]+') THEN 'non_numeric'
       WHEN length(id) > 1 AND starts_with(id, '0') THEN 'leading_zero'
       WHEN CAST(id AS HUGEINT) < 2147483648 THEN 'int32' ELSE 'ok' END AS kind FROM lookup_calls)
SELECT call_id, kind, CASE WHEN kind IN ('ok', 'int32') THEN try_cast(id AS BIGINT) END AS id_long FROM k
"""


def hot_lookup_ids(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` ids taking the most calls of each requested dataset, with
    their share of the dataset's calls with an id: the hot spots a lookup
    join has to spread."""
    from ingestkit.operators.ranking import top_k

    use_utc(spark)
    calls = read_table(spark, folder, "lookup_calls").filter(F.col("id").isNotNull())
    counts = calls.groupBy("dataset", "id").agg(F.count(F.lit(1)).alias("calls"))
    totals = counts.groupBy("dataset").agg(F.sum("calls").alias("total"))
    ranked = top_k(counts, ["dataset"], [F.col("calls").desc(), F.col("id").asc()], k)
    # one row per dataset: a bounded broadcast
    return ranked.join(F.broadcast(totals), "dataset").select(
        "dataset", F.col("rank").cast("int"), "id", "calls", (F.col("calls") / F.col("total")).alias("share")
    )


HOT_LOOKUP_IDS_SQL = """
WITH c AS (SELECT dataset, id, count(*) AS calls FROM lookup_calls WHERE id IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY dataset ORDER BY calls DESC, id) AS rank,
        sum(calls) OVER (PARTITION BY dataset) AS total FROM c)
SELECT dataset, CAST(rank AS INTEGER) AS rank, id, CAST(calls AS BIGINT) AS calls, calls / total AS share
FROM r WHERE rank <= 10
"""
