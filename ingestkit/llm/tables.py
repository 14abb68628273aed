"""Reading corpus tables and cutting lineage between steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ingestkit.session import ship_package, work_dir


def corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` of a corpus folder; Python workers get the package."""
    ship_package(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back.

    Later steps then start from a table on shared storage: a lost executor
    costs no recomputation of what came before, and the planner knows the
    table's real size when it picks a join.
    """
    spark = df.sparkSession
    path = work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
