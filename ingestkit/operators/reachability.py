"""Shortest paths from source nodes in an edge table, level by level.

A breadth-first search over ``src -> dst`` edges: each level joins the
newest frontier with the edges and keeps the (start, node) pairs not seen
before, so every pair is found at its fewest number of edges and cycles end
the search.  The number of Spark jobs equals the longest shortest path; each
level's frontier is written to the shared work folder, which cuts the
lineage so later levels do not recompute earlier ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ingestkit.session import work_dir


def shortest_paths(spark: SparkSession, edges: DataFrame, work: str | None = None) -> DataFrame:
    """``start, finish, depth`` for every start (a source that is never a
    target) and every reachable sink (a node that is never a source)."""
    work = work or work_dir(spark, "shortest_paths")
    edges = edges.select("src", "dst").distinct()
    sources = edges.select(F.col("src").alias("node")).distinct()
    targets = edges.select(F.col("dst").alias("node")).distinct()
    starts = sources.join(targets, "node", "left_anti")
    frontier = starts.select(F.col("node").alias("start"), "node", F.lit(0).alias("depth"))
    level = 0
    frontier.write.mode("errorifexists").parquet(f"{work}/level={level}")
    schema = "start string, node string, depth int"
    while True:
        current = spark.read.schema(schema).parquet(f"{work}/level={level}")
        if current.isEmpty():
            break
        seen = spark.read.schema(schema).parquet(*[f"{work}/level={i}" for i in range(level + 1)])
        step = current.join(edges, current["node"] == edges["src"]).select(
            "start", F.col("dst").alias("node"), (F.col("depth") + 1).alias("depth")
        )
        fresh = step.select("start", "node").distinct().join(
            seen.select("start", "node"), ["start", "node"], "left_anti"
        ).withColumn("depth", F.lit(level + 1))
        level += 1
        fresh.write.mode("errorifexists").parquet(f"{work}/level={level}")
    reached = spark.read.schema(schema).parquet(*[f"{work}/level={i}" for i in range(1, level + 1)]) if level > 1 else None
    if reached is None:
        return spark.createDataFrame([], "start string, finish string, depth int")
    sinks = reached.join(sources, "node", "left_anti")
    return sinks.select("start", F.col("node").alias("finish"), F.col("depth").cast("int"))
