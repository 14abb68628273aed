"""Ordered scans over huge groups without one task per group.

A running "greatest earlier value" or "previous key" per group normally
needs a window partitioned by the group, which sends the whole group to one
task.  Here the order column is cut into fixed-width chunks: the window runs
per ``(group, chunk)``, and a second window over one summary row per chunk
carries each chunk's result into the following chunks.  A chunk holds at
most ``chunk`` distinct order values, so task memory is bounded however the
rows are skewed across groups.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_CHUNK = 1 << 20


def _chunked(df: DataFrame, group: list[str], order: str, chunk: int, distinct: bool) -> DataFrame:
    """Add ``_chunk`` and hash-partition by (group, chunk), dropping copies
    there when asked: the chunk aggregate, the in-chunk window and the join
    back all reuse this one shuffle."""
    chunked = df.withColumn("_chunk", F.floor(F.col(order) / F.lit(chunk))).repartition(*group, "_chunk")
    return chunked.distinct() if distinct else chunked


def running_max_before(
    df: DataFrame,
    group: Sequence[str],
    order: str,
    value: str,
    out: str,
    chunk: int = DEFAULT_CHUNK,
    distinct: bool = False,
) -> DataFrame:
    """Add ``out``: the greatest ``value`` among earlier rows (smaller ``order``)
    of the same group, null for the first row.  ``order`` must be an integer
    column that is distinct within a group once copies are dropped
    (``distinct`` drops whole-row copies on the way)."""
    group = list(group)
    chunked = _chunked(df, group, order, chunk, distinct)
    per_chunk = chunked.groupBy(*group, "_chunk").agg(F.max(value).alias("_cmax"))
    carry = per_chunk.select(
        *group,
        "_chunk",
        F.max("_cmax")
        .over(
            Window.partitionBy(*group)
            .orderBy("_chunk")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        .alias("_carry"),
    )
    within = F.max(value).over(
        Window.partitionBy(*group, "_chunk")
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    scanned = chunked.withColumn("_within", within).join(carry, group + ["_chunk"], "left")
    return scanned.withColumn(out, F.greatest("_carry", "_within")).drop("_chunk", "_carry", "_within")


def previous_value(
    df: DataFrame,
    group: Sequence[str],
    order: str,
    out: str,
    chunk: int = DEFAULT_CHUNK,
    distinct: bool = False,
) -> DataFrame:
    """Add ``out``: the previous ``order`` value within the group, null for the
    first.  ``order`` must be an integer column, distinct within a group once
    copies are dropped (``distinct`` drops whole-row copies on the way)."""
    group = list(group)
    chunked = _chunked(df, group, order, chunk, distinct)
    per_chunk = chunked.groupBy(*group, "_chunk").agg(F.max(order).alias("_cmax"))
    carry = per_chunk.select(
        *group,
        "_chunk",
        F.lag("_cmax").over(Window.partitionBy(*group).orderBy("_chunk")).alias("_carry"),
    )
    within = F.lag(order).over(Window.partitionBy(*group, "_chunk").orderBy(order))
    scanned = chunked.withColumn("_within", within).join(carry, group + ["_chunk"], "left")
    return scanned.withColumn(out, F.coalesce("_within", "_carry")).drop("_chunk", "_carry", "_within")


def lag_seconds(later: Column, earlier: Column) -> Column:
    """Whole seconds from ``earlier`` to ``later``, truncated."""
    return ((F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000)).cast("long")


def positions(
    df: DataFrame,
    group: Sequence[str],
    order: str,
    out: str,
    chunk: int = DEFAULT_CHUNK,
    distinct: bool = False,
) -> DataFrame:
    """Add ``out``: the 1-based position of each row in its group by
    ``order`` (an integer column, distinct within a group).  Each chunk is
    numbered on its own and offset by the row count of the group's earlier
    chunks, so a huge group is numbered by many tasks."""
    group = list(group)
    chunked = _chunked(df, group, order, chunk, distinct)
    per_chunk = chunked.groupBy(*group, "_chunk").agg(F.count(F.lit(1)).alias("_n"))
    carry = per_chunk.select(
        *group,
        "_chunk",
        F.coalesce(
            F.sum("_n").over(
                Window.partitionBy(*group).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("_carry"),
    )
    within = F.row_number().over(Window.partitionBy(*group, "_chunk").orderBy(order))
    scanned = chunked.withColumn("_within", within).join(carry, group + ["_chunk"], "left")
    return scanned.withColumn(out, (F.col("_carry") + F.col("_within")).cast("int")).drop(
        "_chunk", "_carry", "_within"
    )
