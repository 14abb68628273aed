"""Compare a Spark DataFrame with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = (
    "line_feed", "list_entries", "topic_records", "file_tree", "listing_snapshot",
    "copy_orders", "dataset_records", "lookup_calls", "reply_log",
    "consumer_progress", "list_store",
)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


def rows(records, columns) -> list[tuple]:
    out = [tuple(_norm(r[c]) for c in columns) for r in records]
    return sorted(out, key=lambda t: tuple((x is None, repr(type(x)), x if x is not None else 0) for x in t))


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    cols = df.columns
    return cols, rows([r.asDict(recursive=True) for r in df.collect()], cols)


def duck_rows(folder: str, sql: str, columns) -> list[tuple]:
    con = duck(folder)
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    recs = [dict(zip(names, r)) for r in res.fetchall()]
    return rows(recs, columns)


def assert_matches(df, folder: str, sql: str) -> None:
    cols, got = spark_rows(df)
    want = duck_rows(folder, sql, cols)
    assert len(got) == len(want), f"{len(got)} rows from Spark, {len(want)} from SQL"
    bad = [(g, w) for g, w in zip(got, want) if g != w]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
