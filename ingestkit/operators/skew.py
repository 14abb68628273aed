"""Joins that stay balanced when one key holds a large share of one side.

``salted_join`` finds the hot keys of the large side with one aggregate: keys
with more rows than half a shuffle partition holds on average.  There are at
most two per partition, so the list is bounded and safe to broadcast.  It
spreads each hot key's rows over ``salts`` sub-keys, and
replicates only the matching rows of the other side once per salt.  Cold
keys join as usual with salt 0.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hot_keys(df: DataFrame, keys: Sequence[str], hot_share: float) -> DataFrame:
    """Keys holding at least ``hot_share`` of the rows of ``df`` (non-null keys)."""
    keys = list(keys)
    nonnull = df
    for k in keys:
        nonnull = nonnull.filter(F.col(k).isNotNull())
    counts = nonnull.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    # the total is one number, read once on the driver
    total = nonnull.count()
    return counts.filter(F.col("_n") >= F.lit(hot_share * total)).select(*keys)


def salted_join(
    big: DataFrame,
    small: DataFrame,
    left_keys: Sequence[str],
    right_keys: Sequence[str],
    how: str = "left",
    salts: int = 32,
    hot_share: float | None = None,
    spread_by: str | None = None,
) -> DataFrame:
    """Equi-join ``big`` to ``small`` on ``left_keys == right_keys``.

    Rows of ``big`` with a hot key get a salt from ``spread_by`` (a column
    with many distinct values, such as a row id); the matching ``small``
    rows are copied once per salt.  ``how`` is ``inner`` or ``left``.  The
    right key columns are dropped from the result.  Rows with a null key match
    nothing, so they are not shuffled for the join.
    """
    if hot_share is None:
        hot_share = 0.5 / int(big.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    left_keys, right_keys = list(left_keys), list(right_keys)
    inner = [f"_rk{i}" for i in range(len(right_keys))]
    whole = reduce(and_, [F.col(k).isNotNull() for k in left_keys])
    keyless, big = big.filter(~whole), big.filter(whole)
    hot = hot_keys(big.select(*left_keys), left_keys, hot_share).withColumn("_hot", F.lit(True))
    spread = F.col(spread_by) if spread_by else F.monotonically_increasing_id()
    b = big.join(F.broadcast(hot), left_keys, "left").withColumn(
        "_salt",
        F.when(F.col("_hot"), F.pmod(F.xxhash64(spread), F.lit(salts))).otherwise(F.lit(0)).cast("int"),
    ).drop("_hot")
    renamed = small
    for rk, ik in zip(right_keys, inner):
        renamed = renamed.withColumnRenamed(rk, ik)
    hot_r = hot.select(*[F.col(lk).alias(ik) for lk, ik in zip(left_keys, inner)], "_hot")
    s = renamed.join(F.broadcast(hot_r), inner, "left").withColumn(
        "_salts",
        F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0))),
    )
    s = s.select("*", F.explode("_salts").alias("_rsalt")).drop("_salts", "_hot")
    cond = [F.col(lk) == F.col(ik) for lk, ik in zip(left_keys, inner)]
    cond.append(F.col("_salt") == F.col("_rsalt"))
    on = cond[0]
    for c in cond[1:]:
        on = on & c
    joined = b.join(s, on, how).drop(*inner, "_salt", "_rsalt")
    return joined.unionByName(keyless, allowMissingColumns=True) if how == "left" else joined
