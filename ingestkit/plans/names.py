"""Names that differ only by letter case.

List names, feed sources and requested dataset names are compared exactly
everywhere in the library, so ``CMD_QUEUE`` and ``cmd_queue`` are two
queues.  When two spellings of one name coexist, usually one producer is
misconfigured; this report lists them so the split can be fixed at the
source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ingestkit.session import use_utc
from ingestkit.sources.tables import read_table


def case_colliding_names(spark: SparkSession, folder: str) -> DataFrame:
    """``kind, folded, spellings, rows`` for every list name, feed source and
    requested dataset that is spelled with two or more letter cases.

    Rows are counted per spelling first, so the final grouping sees one row
    per spelling, not per record.
    """
    use_utc(spark)
    named = (
        read_table(spark, folder, "list_entries").select(F.lit("list").alias("kind"), F.col("list_key").alias("name"))
        .unionByName(read_table(spark, folder, "line_feed").select(F.lit("source").alias("kind"), F.col("source").alias("name")))
        .unionByName(read_table(spark, folder, "lookup_calls").select(F.lit("dataset").alias("kind"), F.col("dataset").alias("name")))
    )
    spellings = named.filter(F.col("name").isNotNull()).groupBy("kind", "name").agg(F.count(F.lit(1)).alias("n"))
    folded = spellings.groupBy("kind", F.lower("name").alias("folded")).agg(
        F.array_sort(F.collect_list("name")).alias("spellings"), F.sum("n").cast("long").alias("rows")
    )
    return folded.filter(F.size("spellings") >= 2)


CASE_COLLIDING_NAMES_SQL = """
WITH n AS (SELECT 'list' AS kind, list_key AS name FROM list_entries
           UNION ALL SELECT 'source', source FROM line_feed
           UNION ALL SELECT 'dataset', dataset FROM lookup_calls),
s AS (SELECT kind, name, count(*) AS n FROM n WHERE name IS NOT NULL GROUP BY 1, 2)
SELECT kind, lower(name) AS folded, list_sort(list(name)) AS spellings, CAST(sum(n) AS BIGINT) AS rows
FROM s GROUP BY 1, 2 HAVING count(*) >= 2
"""
