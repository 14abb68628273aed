"""The most frequent entries of a table of counts, without sorting it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def most_frequent(counts: DataFrame, most: int, count: str = "n") -> DataFrame:
    """Rows of ``counts`` with the greatest ``count`` (1 or more), at most ``most``.

    Counts are put into classes, each a tenth wider than the one below, and
    only whole classes are taken.  One row per class comes to the driver.
    """
    level = F.floor(F.log(F.col(count)) / F.log(F.lit(1.1)))
    total, least = 0, None
    for row in counts.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect():
        total += row["count"]
        if total > most:
            break
        least = row.level
    return counts.filter(F.lit(False) if least is None else level >= least)
