"""Removal of long byte strings that occur more than once in a corpus.

Every start of a ``length``-byte string is a suffix to be sorted into buckets
of equal strings.  As in bucket-pointer refinement, suffixes begin in coarse
buckets of a short gram, and a bucket is refined by the bucket identifiers at
later offsets: the identifier of a longer string is built from those of its
parts, level by level, and reused for the next.  Suffixes that are alone in
their bucket are finished and drop out.

Neighbouring suffixes are handled together.  The smallest gram hash within
reach of a suffix is its anchor; equal strings have equal anchors at equal
offsets, so a run of suffixes with one anchor needs one row.  A run that
equals another as a whole is repeated, one whose gram is unique is not, and
only runs in between are split, first into blocks, then into single suffixes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ingestkit.llm.grams import pair, window_ids, window_minima
from ingestkit.llm.tables import written

LENGTH = 200
GRAM = 64
BLOCK = 16
_ROWS = "core long, whole long, doc long, run int, first int, last int"


def _bytes(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)


def _frame(core, whole, doc, run, first, last) -> pd.DataFrame:
    """Rows for suffix ranges ``first`` to ``last`` with their identifiers."""
    columns = {"core": core.view(np.int64), "whole": whole.view(np.int64), "doc": doc, "run": run, "first": first, "last": last}
    return pd.DataFrame(columns).astype({"run": "int32", "first": "int32", "last": "int32"})


def _union(strings: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Identifiers of all bytes that the strings of each range cover."""
    return pair(strings[first], strings[last]) + (last - first).astype(np.uint64)


def _runs(length: int) -> Callable:
    """All suffixes of the texts in runs of one anchor, bucketed by its gram."""

    def of(doc: int, text: str | None) -> tuple | None:
        data = _bytes(text)
        if len(data) < length:
            return None
        grams, strings = window_ids(data, GRAM, length)
        anchors = window_minima(grams, length - GRAM + 1)
        first = np.flatnonzero(np.diff(anchors, prepend=-1))
        last = np.append(first[1:], len(anchors)) - 1
        return grams[anchors[first]], _union(strings, first, last), np.full(len(first), doc, np.int64), first, first, last

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [x for x in map(of, batch["doc"], batch["text"]) if x is not None]
            if found:
                yield _frame(*map(np.concatenate, zip(*found)))

    return run


def _parts(length: int, step: int) -> Callable:
    """Ranges of runs cut into blocks of ``step`` suffixes, counted from the
    anchor, so that equal strings fall into equal blocks.

    The slices of a batch are joined and handled at once; windows that reach
    from one slice into the next are computed but not used.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if not len(batch):
                continue
            data = np.frombuffer(b"".join(batch["bytes"]), np.uint8)
            sizes = np.fromiter(map(len, batch["bytes"]), np.int64, len(batch))
            shift = np.cumsum(sizes) - sizes - batch["run"].to_numpy(np.int64)  # from text to joined bytes
            grams, strings = window_ids(data, GRAM, length)
            anchors = window_minima(grams, length - GRAM + 1)[np.cumsum(sizes) - sizes]

            first, last = batch["first"].to_numpy(np.int64), batch["last"].to_numpy(np.int64)
            counts = last - first + 1
            row = np.repeat(np.arange(len(batch)), counts)
            at = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts) + (first + shift)[row]
            block = (anchors[row] - at) // step
            edge = np.flatnonzero((np.diff(row, prepend=-1) != 0) | (np.diff(block, prepend=-1) != 0))
            low, high, row, block = at[edge], at[np.append(edge[1:], len(at)) - 1], row[edge], block[edge]
            if step == 1:
                core = whole = strings[low]
            else:
                # what all strings of a full block have in common
                core = window_ids(data, length - step + 1)[0][anchors[row] - block * step]
                whole = _union(strings, low, high)
            doc, start = batch["doc"].to_numpy(np.int64)[row], shift[row]
            yield _frame(core, whole, doc, batch["run"].to_numpy()[row], low - start, high - start)

    return run


def _refined(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Ranges that are repeated as a whole, and those to be split.

    A range alone in its core's bucket is in neither.  Where the ranges of a
    bucket differ, one of each kind is split, as others may share a part of it.
    """
    buckets = rows.groupBy("core").agg(
        F.count(F.lit(1)).alias("_n"), F.min("whole").alias("_low"), F.max("whole").alias("_high")
    )
    # as a table of its own, so that the rows of a frequent core can be spread over tasks
    shared = written(buckets.filter("_n > 1"), "ranges")
    mixed = (F.col("_low") != F.col("_high")).alias("mixed")
    known = written(rows.join(shared, "core").select("whole", "doc", "run", "first", "last", mixed), "ranges")
    place = F.struct("doc", "run", "first", "last")
    kinds = written(
        known.filter("mixed").groupBy("whole").agg(F.count(F.lit(1)).alias("_n"), F.min(place).alias("_one")), "ranges"
    )
    again = known.filter("mixed").join(kinds.filter("_n > 1"), "whole", "left_semi")
    repeated = known.filter("not mixed").unionByName(again).select("doc", "first", "last")
    return repeated, kinds.select("_one.*")


def repeated_strings(docs: DataFrame, key: str, text: str, length: int = LENGTH) -> DataFrame:
    """Where texts have strings of ``length`` bytes that start anywhere else
    too: ``doc`` (a hash of key and text) and the first and last such start of
    each range in ``first`` and ``last``."""
    keyed = docs.select(F.xxhash64(key, text).alias("doc"), F.col(text).alias("text"))
    whole, open_runs = _refined(keyed.mapInPandas(_runs(length), _ROWS))

    # the bytes under the runs that are still open are all that is needed from here on
    per_doc = open_runs.groupBy("doc").agg(F.collect_list(F.struct("first", "last")).alias("_open"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc, value, ranges in zip(batch["doc"], batch["text"], batch["_open"]):
                data = _bytes(value).tobytes()
                for x in ranges:
                    first, last = x["first"], x["last"]
                    rows.append((doc, first, first, last, data[first : last + length]))
            frame = pd.DataFrame(rows, columns=["doc", "run", "first", "last", "bytes"])
            yield frame.astype({"doc": "int64", "run": "int32", "first": "int32", "last": "int32", "bytes": object})

    held = keyed.join(per_doc, "doc")
    slices = written(held.mapInPandas(cut, "doc long, run int, first int, last int, bytes binary"), "slices")
    blocks, open_blocks = _refined(slices.mapInPandas(_parts(length, BLOCK), _ROWS))
    singles = open_blocks.join(slices.select("doc", "run", "bytes"), ["doc", "run"])
    singles = singles.select("doc", "run", "first", "last", "bytes")
    single, _ = _refined(singles.mapInPandas(_parts(length, 1), _ROWS))
    return whole.unionByName(blocks).unionByName(single)


def remove_repeats(
    docs: DataFrame, key: str = "doc_id", text: str = "text", out: str = "removed", length: int = LENGTH
) -> DataFrame:
    """Add the struct column ``out``: what is left of each text without the
    bytes under any ``length``-byte string that also starts anywhere else.

    - ``kept``: the remaining UTF-8 bytes, joined
    - ``starts``, ``ends``: the removed stretches (byte offsets, end excluded)

    Strings are compared within a text and between texts, overlaps included,
    never across the end of a text, and as they stand in the input.  Null,
    empty and shorter texts lose nothing; repeated rows are texts like others.
    """
    found = repeated_strings(docs, key, text, length).groupBy("doc").agg(
        F.collect_list(F.struct("first", "last")).alias("_found")
    )

    @F.pandas_udf("kept binary, starts array<int>, ends array<int>")
    def cut(texts: pd.Series, firsts: pd.Series, lasts: pd.Series) -> pd.DataFrame:
        rows = []
        for value, first, last in zip(texts, firsts, lasts):
            data = _bytes(value)
            change = np.zeros(len(data) + 1, np.int32)
            if first is not None:
                np.add.at(change, first, 1)
                np.add.at(change, np.asarray(last) + length, -1)
            gone = np.cumsum(change[:-1]) > 0
            edges = np.flatnonzero(np.diff(gone, prepend=False, append=False))
            rows.append((data[~gone].tobytes(), edges[::2].astype(np.int32), edges[1::2].astype(np.int32)))
        return pd.DataFrame(rows, columns=["kept", "starts", "ends"])

    keyed = docs.withColumn("_doc", F.xxhash64(key, text))
    joined = keyed.join(found.withColumnRenamed("doc", "_doc"), "_doc", "left")
    return joined.withColumn(out, cut(text, "_found.first", "_found.last")).drop("_doc", "_found")
