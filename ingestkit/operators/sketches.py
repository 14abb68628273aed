"""Bounded-memory frequency summaries.

``frequent_items`` finds the heavy items of each group in one pass over the
data.  Every task counts items batch by batch.  Whenever more than
``capacity`` items of a group have gathered, the count of the first one too
many is taken off all of them, and those left with nothing are dropped; the
amounts taken off add up to the summary's *floor*.  Summaries are merged with
a plain ``groupBy``:

    estimate(item) = sum of floors + sum of the counts that are left

which never underestimates an item and overestimates it by at most
``N / (capacity + 1)``, where ``N`` is the number of counted rows of the
group.  Neither a task's memory nor what it ships depends on how many
different items there are.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ingestkit.session import ship_package


FOLD_ROWS = 1 << 16


def _prune(counts: pd.DataFrame, floors: pd.Series, group: list[str], capacity: int) -> tuple[pd.DataFrame, pd.Series]:
    """Keep at most ``capacity`` items per group and raise the floors."""
    counts = counts.sort_values("n", ascending=False, kind="stable")
    over = counts[counts.groupby(group, sort=False, dropna=False).cumcount() == capacity].set_index(group)["n"]
    if over.empty:
        return counts, floors
    taken = over.reindex(pd.MultiIndex.from_frame(counts[group]) if len(group) > 1 else pd.Index(counts[group[0]])).fillna(0)
    left = counts.assign(n=counts["n"].to_numpy() - taken.to_numpy().astype("int64"))
    return left[left["n"] > 0], floors.add(over, fill_value=0)


def _summaries(
    batches: Iterator[pa.RecordBatch],
    group: Sequence[str],
    item: str,
    capacity: int,
    schema: pa.Schema,
    fold_rows: int = FOLD_ROWS,
) -> Iterator[pa.RecordBatch]:
    """Per-partition summary: what is left of the counts of at most
    ``capacity`` items per group (``kind`` item), and one row per group with
    its row count and floor (``kind`` head)."""
    group = list(group)
    keys = group + [item]
    counts = pd.DataFrame({name: [] for name in [*keys, "n"]})
    totals, floors = pd.Series(dtype="float64"), pd.Series(dtype="float64")
    pending, waiting = [], 0

    def fold() -> None:
        nonlocal counts, totals, floors, pending, waiting
        new = pd.concat(pending, ignore_index=True)
        totals = totals.add(new.groupby(group, dropna=False)["n"].sum(), fill_value=0)
        both = pd.concat([counts, new], ignore_index=True) if len(counts) else new
        counts, floors = _prune(both.groupby(keys, as_index=False, dropna=False)["n"].sum(), floors, group, capacity)
        pending, waiting = [], 0

    for batch in batches:
        if batch.num_rows:
            table = pa.Table.from_batches([batch]).group_by(keys, use_threads=False).aggregate([([], "count_all")])
            pending.append(table.rename_columns([*keys, "n"] if table.column_names[-1] == "count_all" else ["n", *keys]).to_pandas())
            waiting += len(pending[-1])
            if waiting >= fold_rows:
                fold()
    if pending:
        fold()
    if not len(totals):
        return
    heads = totals.rename("total").rename_axis(group).reset_index()
    heads["floor"] = floors.reindex(totals.index).fillna(0).to_numpy()
    heads = heads.assign(**{item: None, "n": 0, "kind": "head"})
    items = counts.assign(floor=0, kind="item", total=0)
    names = [*keys, "n", "floor", "kind", "total"]
    for frame in (items, heads):
        whole = frame[names].astype({"n": "int64", "floor": "int64", "total": "int64"})
        yield from pa.Table.from_pandas(whole, preserve_index=False).cast(schema).to_batches()


def frequent_items(
    df: DataFrame, group: Sequence[str], item: str, capacity: int, fold_rows: int = FOLD_ROWS
) -> DataFrame:
    """Estimated counts of the heavy items of each group.

    Returns ``group..., item, est_n, total`` for the items kept by at least
    one partition summary; ``total`` is the exact row count of the group.
    Estimates satisfy ``n <= est_n <= n + total / (capacity + 1)``.
    """
    ship_package(df.sparkSession)
    group = list(group)
    src = df.select(*group, item)
    if not group:
        src = src.withColumn("_all", F.lit(0))
        group = ["_all"]
    fields = [src.schema[g] for g in group] + [src.schema[item]]
    out_schema = T.StructType(
        fields
        + [
            T.StructField("n", T.LongType()),
            T.StructField("floor", T.LongType()),
            T.StructField("kind", T.StringType()),
            T.StructField("total", T.LongType()),
        ]
    )
    arrow_schema = pa.schema(
        [pa.field(f.name, _arrow_type(f.dataType)) for f in out_schema.fields]
    )

    def summarise(batches):
        return _summaries(batches, group, item, capacity, arrow_schema, fold_rows)

    parts = src.mapInArrow(summarise, out_schema)
    merged = parts.groupBy(*group, item, "kind").agg(*[F.sum(name).alias(name) for name in ("n", "floor", "total")])
    # one row per group and at most ``capacity`` items of each task
    within = Window.partitionBy(*group)
    known = merged.withColumns({"_floors": F.sum("floor").over(within), "_total": F.sum("total").over(within)})
    out = known.filter(F.col("kind") == "item").select(
        *group, item, (F.col("_floors") + F.col("n")).alias("est_n"), F.col("_total").alias("total")
    )
    return out.drop("_all")


def _arrow_type(t: T.DataType) -> pa.DataType:
    mapping = {
        T.StringType: pa.string(),
        T.BinaryType: pa.binary(),
        T.LongType: pa.int64(),
        T.IntegerType: pa.int32(),
    }
    for cls, at in mapping.items():
        if isinstance(t, cls):
            return at
    raise TypeError(f"unsupported summary column type {t}")
