"""Exact duplicates by deterministic block naming.

Every text is cut into blocks of fixed size.  The distinct blocks of the corpus
are sorted and numbered, so that a block's number stands for its bytes.  Then
neighbouring numbers are paired and the distinct pairs numbered in the same
way, again and again, until one number is left of each document.  Two texts of
one length have the same number only if all their bytes agree: the number is an
identity, not a hash.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import count

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ingestkit.llm.tables import written

#: Bytes of a block.  Most texts are one block or two.
BLOCK = 4096


def _cut(text: bytes, size: int, seed: int) -> Iterator[tuple[bytes, bytes]]:
    """A short label and the bytes of each block; an empty text is one empty block."""
    label = seed.to_bytes(8, "little")
    for start in range(0, len(text) or 1, size):
        block = text[start : start + size]
        yield hashlib.blake2b(block, digest_size=16, salt=label).digest(), block


def _texts(batch: pa.RecordBatch) -> list[bytes]:
    """Texts as compared: only A to Z in lower case, null as empty."""
    lowered = pc.fill_null(pc.ascii_lower(batch.column("_text")), "")
    return lowered.cast(pa.binary()).to_pylist()


def _numbered(rows: DataFrame) -> DataFrame:
    """The distinct ``rows`` in order, each with a number of its own."""
    ordered = rows.distinct().sortWithinPartitions(*rows.columns)
    return ordered.withColumn("name", F.monotonically_increasing_id())


def _named_blocks(texts: DataFrame, size: int) -> tuple[DataFrame, DataFrame]:
    """Every row with the labels of its blocks, and the number of each label.

    Blocks travel once, to be sorted; where a block stands is told by its
    label.  Should two different blocks get one label, all get new ones.
    """

    def labelled(batches: Iterator[pa.RecordBatch], seed: int) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _texts(batch)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("_id"),
                    pa.array([len(row) for row in rows], pa.int64()),
                    pa.array([hashlib.sha256(row).hexdigest() for row in rows], pa.string()),
                    pa.array([[label for label, _ in _cut(row, size, seed)] for row in rows], pa.list_(pa.binary())),
                ],
                ["_id", "n_bytes", "text_sha256", "labels"],
            )

    def blocks(batches: Iterator[pa.RecordBatch], seed: int) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = dict(pair for row in _texts(batch) for pair in _cut(row, size, seed))
            yield pa.RecordBatch.from_arrays(
                [pa.array(found.keys(), pa.binary()), pa.array(found.values(), pa.binary())], ["label", "block"]
            )

    kind = dict(texts.dtypes)["_id"]
    for seed in count():
        found = texts.select("_text").mapInArrow(lambda x, seed=seed: blocks(x, seed), "label binary, block binary")
        names = written(_numbered(found).select("label", "name"), "blocks")
        if names.groupBy("label").count().filter("count > 1").isEmpty():
            break
    rows = texts.mapInArrow(
        lambda x: labelled(x, seed), f"_id {kind}, n_bytes long, text_sha256 string, labels array<binary>"
    )
    return written(rows.withColumn("_row", F.monotonically_increasing_id()), "labelled"), names


def _in_order(place: str, name: str) -> Column:
    return F.transform(F.sort_array(F.collect_list(F.struct(place, name))), lambda x: x[name])


def _identities(rows: DataFrame, names: DataFrame) -> DataFrame:
    """``_row`` and the one number ``name`` that is left of each row's blocks."""
    placed = rows.select("_row", F.posexplode("labels").alias("place", "label")).join(names, "label")
    level = written(placed.groupBy("_row").agg(_in_order("place", "name").alias("names")), "named")
    done = []
    while True:
        done.append(level.filter("size(names) = 1").select("_row", F.col("names")[0].alias("name")))
        # the last number of an odd row is paired with -1, which no block has
        pairs = F.transform(
            F.sequence(F.lit(0), F.size("names") - 1, F.lit(2)),
            lambda i: F.struct(F.get("names", i).alias("left"), F.coalesce(F.get("names", i + 1), F.lit(-1)).alias("right")),
        )
        paired = level.filter("size(names) > 1").select("_row", F.posexplode(pairs).alias("place", "pair"))
        if paired.isEmpty():
            break
        paired = paired.select("_row", "place", "pair.left", "pair.right")
        names = written(_numbered(paired.select("left", "right")), "pairs")
        named = paired.join(names, ["left", "right"])
        level = written(named.groupBy("_row").agg(_in_order("place", "name").alias("names")), "named")
    found = done[0]
    for more in done[1:]:
        found = found.unionByName(more)
    return found


def exact_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", block: int = BLOCK) -> DataFrame:
    """Groups of equal texts and the row that stays of each.

    Texts are equal when they are identical after lower-casing A to Z alone; a
    null text counts as empty.  Every row of ``docs`` has one row here: ``key``,
    ``keep_id`` (the greatest key of its group, whose row stays), ``group_size``,
    ``kept`` and ``text_sha256`` of the lower-cased text.

    Exactly one row of a group is kept, also where rows repeat the greatest key.
    A null key is below all others; a group without keys keeps one row and its
    ``keep_id`` is null.  No rows give no rows.
    """
    texts = docs.select(F.col(key).alias("_id"), F.col(text).cast("string").alias("_text"))
    rows, names = _named_blocks(texts, block)
    named = written(rows.drop("labels").join(_identities(rows, names), "_row"), "identities")
    groups = named.groupBy("n_bytes", "name").agg(
        F.max(F.struct("_id", "_row")).alias("_last"), F.count(F.lit(1)).alias("group_size")
    )
    # one row per group, as a table of its own: then the join can split the rows of a large group
    groups = written(groups, "groups")
    return named.join(groups, ["n_bytes", "name"]).select(
        F.col("_id").alias(key),
        F.col("_last._id").alias("keep_id"),
        "group_size",
        (F.col("_row") == F.col("_last._row")).alias("kept"),
        "text_sha256",
    )
