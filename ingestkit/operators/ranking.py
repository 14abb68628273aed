"""Top-k per group.

``row_number() <= k`` over a window lets Spark plan a ``WindowGroupLimit``
on both sides of the shuffle, so each task keeps at most ``k`` rows per group
before anything is exchanged: a group holding a third of the rows costs no
more memory than any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Keep the first ``k`` rows of each group by ``order``, numbered 1..k."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= k)
