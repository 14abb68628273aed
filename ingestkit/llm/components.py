"""Connected components by alternating large-star and small-star steps.

A large-star step hangs every larger neighbour of a node on the smallest node
it sees; a small-star step does the same for the smaller ones and the node
itself.  Both keep the components and after a few rounds leave each component
as a star around its smallest node.  A hub with very many links is reduced by
partial aggregation, and its rows are spread by the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ingestkit.llm.tables import written


def _large_star(links: DataFrame) -> DataFrame:
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("_least"))
    hung = both.filter("b > a").join(least, "a")
    return hung.select(F.col("b").alias("a"), F.least("_least", "a").alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    least = links.groupBy("a").agg(F.min("b").alias("_least"))
    hung = links.join(least, "a").filter(F.col("b") != F.col("_least")).select(F.col("b").alias("a"), "_least")
    return hung.union(least).toDF("a", "b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` for every node of ``links`` (``a``, ``b``).

    A component is named by its smallest node, which has a row as well.
    Repeated links, links to itself and both directions are fine; nulls are
    left out; no links give no rows.  Every round is written to shared
    storage, and only its row count and checksum come to the driver.
    """
    start = links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    stars, before = written(start, "components"), None
    while True:
        now = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == before or not now[0]:
            break
        stars, before = written(_small_star(_large_star(stars)), "components"), now
    roots = stars.select("b").distinct().select(F.col("b").alias("node"), F.col("b").alias("component"))
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
