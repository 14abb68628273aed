"""As-of joins: for each row, the latest row of another table up to its time.

Both sides are put in time order together, so no row is paired with all
candidates of its key.  A key's time is cut into ranges that are ordered by
different tasks; what a range ends with is carried into the following ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def asof_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[tuple[str, str]],
    times: tuple[Column, Column],
    width: int,
    out: str = "match",
) -> DataFrame:
    """Add to ``left`` the struct ``out``: the row of ``right`` with equal keys
    and the greatest time not after the left row's time, null if there is none.

    ``keys`` pairs the names of the key columns, ``times`` has the time of
    either side as a whole number, and ``width`` is the length of a range in
    its unit; a task then holds one key's rows of one range.  ``right`` has one row per key
    and time.  Rows of ``left`` with a null key or time match nothing and are
    not shuffled; those of ``right`` are left out.
    """
    names = [f"_key{i}" for i in range(len(keys))]

    def side(rows: DataFrame, own: Sequence[str], time: Column, row: str) -> DataFrame:
        columns = [F.col(f"`{key}`").alias(name) for key, name in zip(own, names)]
        span = F.floor(time / F.lit(width))
        return rows.select(*columns, time.alias("_time"), span.alias("_range"), F.struct("*").alias(row))

    whole = F.col("_time").isNotNull() & F.col("_range").isNotNull()
    for name in names:
        whole &= F.col(name).isNotNull()
    asking = side(left, [a for a, _ in keys], times[0], "_asking")
    known = side(right, [b for _, b in keys], times[1], "_known").filter(whole)
    both = asking.filter(whole).unionByName(known, allowMissingColumns=True)
    # Both uses below take the same columns and rows of this, so it is computed and shuffled once.
    ranged = both.repartition(*names, "_range")
    asks = F.col("_asking").isNotNull()

    ends = ranged.groupBy(*names, "_range").agg(
        F.max_by("_known", F.when(~asks, F.col("_time"))).alias("_end"), F.bool_or(asks).alias("_asked")
    )
    before = Window.partitionBy(*names).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.withColumn("_carried", F.last("_end", ignorenulls=True).over(before)).filter("_asked")
    # at one time the right side comes first, so that it counts as "not after"
    within = Window.partitionBy(*names, "_range").orderBy("_time", asks).rowsBetween(Window.unboundedPreceding, 0)
    found = (
        ranged.withColumn("_within", F.last("_known", ignorenulls=True).over(within))
        .filter(asks)
        .join(carried.select(*names, "_range", "_carried"), [*names, "_range"])
        .select("_asking", F.coalesce("_within", "_carried").alias(out))
    )
    return found.unionByName(asking.filter(~whole).select("_asking"), allowMissingColumns=True).select("_asking.*", out)
