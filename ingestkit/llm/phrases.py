"""Collocations from a weighted de Bruijn graph of words.

From every word of the corpus starts one gram of the longest length, or a
shorter one where its piece of text ends.  These grams are the edges of a
graph whose nodes are the grams without their last word, and only they are
counted from the text.  All shorter counts follow from the graph: what flows
through a node is the sum of its edges, and the grams that a piece's end cut
short put right what has no edge there.  The flow of the nodes gives that of
nodes one word shorter, down to single words and the number of all words.

A node whose whole flow goes on in one way is on an unary path.  It is taken
together with the longer gram: it counts where counts are needed, but is no
phrase of its own.

Grams travel packed, a block for each bucket, and a bucket's size is bounded.
What was found often enough goes along with them from one length to the next, so
that no length has to be stored before the last one is counted.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ingestkit.llm.tables import written
from ingestkit.operators.ranking import top_k

#: Bytes of text whose grams make up one bucket, that a task cuts into words
#: at a time, and distinct grams that it holds before it packs them.
BUCKET_BYTES, PART_BYTES, HELD = 8 << 20, 4 << 20, 1_000_000

#: Grams that are Python objects at a time while they are dealt to buckets.
HASHED = 50_000

#: Parts in which a group's phrases are ranked first.
PARTS = 16

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BLANK, _BREAK = 1, 2
_KIND = np.zeros(256, np.uint8)
_KIND[[9, 32]] = _BLANK
_KIND[[*b".,;:!?", *range(10, 14)]] = _BREAK

#: A gram is its group's name, URL-encoded, a tab, and its words with spaces between.
#: ``most`` is the count of its most frequent way on.
_GRAMS = pa.schema([("gram", pa.binary()), ("n", pa.int64()), ("most", pa.int64())])
_OUT = pa.schema([("bucket", pa.int32()), ("block", pa.binary()), *_GRAMS, ("words", pa.int32())])
_FIELDS = "bucket int, block binary, gram binary, n long, most long, words int"


def _longest_grams(texts: pa.Array, groups: pa.Array, longest: int) -> pa.Table:
    """The distinct grams of some texts with their counts."""
    rows = texts.cast(pa.binary()).to_pylist()
    data = _LOWER[np.frombuffer(b"\n".join([*rows, b""]), np.uint8)]
    kind = _KIND[data]
    edges = np.diff((kind == 0).astype(np.int8), prepend=0, append=0)
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    piece = np.cumsum(kind == _BREAK, dtype=np.int32)[starts]
    text = np.searchsorted(np.cumsum([len(row) + 1 for row in rows]), starts, "right")
    offsets = np.append(0, np.cumsum(ends - starts)).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data[kind == 0]))]
    words = pa.Array.from_buffers(pa.binary(), len(starts), buffers).dictionary_encode()
    named = groups.cast(pa.binary()).dictionary_encode()

    # number 0 stands for no word
    number = words.indices.to_numpy().astype(np.int32) + 1
    columns = {"group": named.indices.to_numpy()[text], "0": number}
    for i in range(1, longest):
        follows = np.zeros_like(number)
        follows[:-i] = np.where(piece[i:] == piece[:-i], number[i:], 0)
        columns[str(i)] = follows
    found = pa.table(columns).group_by([*columns], use_threads=False).aggregate([([], "count_all")]).combine_chunks()

    joined = lambda *parts: pc.binary_join_element_wise(*parts, pa.scalar(b"", pa.binary()))
    none = pa.array([b""], pa.binary())
    first = pa.concat_arrays([none, words.dictionary])
    later = pa.concat_arrays([none, joined(pa.scalar(b" ", pa.binary()), words.dictionary)])
    named = joined(named.dictionary, pa.scalar(b"\t", pa.binary()))
    parts = [named.take(_whole(found["group"])), first.take(_whole(found["0"]))]
    parts += [later.take(_whole(found[str(i)])) for i in range(1, longest)]
    count = _whole(found["count_all"])
    return pa.table([joined(*parts), count, pa.nulls(len(count), pa.int64()).fill_null(0)], schema=_GRAMS)


def _whole(column: pa.ChunkedArray) -> pa.Array:
    found = column.combine_chunks()
    return found if isinstance(found, pa.Array) else pa.concat_arrays(found.chunks)


def _summed(grams: pa.Table) -> pa.Table:
    total = grams.group_by("gram", use_threads=False).aggregate([("n", "sum"), ("most", "max")])
    return total.select(["gram", "n_sum", "most_max"]).rename_columns(_GRAMS.names)


def _packed(grams: pa.Table, buckets: int) -> pa.Table:
    """The grams dealt to buckets, one compressed block for each."""
    compress = zstandard.ZstdCompressor(level=3).compress
    whole = pa.RecordBatch.from_arrays([_whole(x) for x in grams.columns], schema=_GRAMS)
    parts = [whole.column("gram").slice(i, HASHED) for i in range(0, max(1, len(grams)), HASHED)]
    hashes = [pd.util.hash_array(part.to_numpy(zero_copy_only=False), categorize=False) for part in parts]
    dealt = (np.concatenate(hashes) % np.uint64(buckets)).astype(np.int32)
    order = np.argsort(dealt, kind="stable")
    numbers, starts = np.unique(dealt[order], return_index=True)
    blocks = [compress(whole.take(pa.array(rows)).serialize()) for rows in np.split(order, starts[1:])] if len(order) else []
    return _rows(bucket=pa.array(numbers, pa.int32()), block=pa.array(blocks, pa.binary()))


def _rows(**columns: pa.Array) -> pa.Table:
    """A table of ``_OUT`` with nulls for the columns that are not given."""
    size = len(next(iter(columns.values())))
    return pa.table([columns.get(x.name, pa.nulls(size, x.type)) for x in _OUT], schema=_OUT)


def _unpacked(blocks: pa.ChunkedArray) -> pa.Table:
    expand = zstandard.ZstdDecompressor().decompress
    return pa.Table.from_batches(
        [pa.ipc.read_record_batch(pa.py_buffer(expand(block)), _GRAMS) for block in blocks.to_pylist()], _GRAMS
    )


def _shortened(grams: pa.Table, words: int) -> pa.Table:
    """Grams of ``words`` words without their last one; those that a piece's end
    had cut short before stay as they are."""
    whole = _is_whole(grams["gram"], words)
    less = pc.replace_substring_regex(grams["gram"], r"[^\t ]*$" if words == 1 else r" [^ ]*$", "")
    most = pc.if_else(whole, grams["n"], 0)
    return _summed(pa.table([pc.if_else(whole, less, grams["gram"]), grams["n"], most], schema=_GRAMS))


def _is_whole(grams: pa.ChunkedArray, words: int) -> pa.ChunkedArray:
    """Which grams have all of their ``words`` words."""
    if words < 2:
        return pc.invert(pc.ends_with(grams, b"\t")) if words else pc.ends_with(grams, b"\t")
    return pc.equal(pc.count_substring(grams, b" "), words - 1)


def _dealt(texts: DataFrame, longest: int, buckets: int) -> DataFrame:
    """The longest grams of all texts in packed blocks."""

    def packed(held: list[pa.Table]) -> list[pa.RecordBatch]:
        grams = _summed(pa.concat_tables(held))
        held.clear()
        rows = _packed(grams, buckets).to_batches()
        del grams
        pa.default_memory_pool().release_unused()
        return rows

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.Table] = []
        for batch in batches:
            sizes = np.cumsum(pc.binary_length(batch.column("_text")).to_numpy(zero_copy_only=False))
            cuts = [0, *(np.flatnonzero(np.diff(sizes // PART_BYTES)) + 1).tolist(), batch.num_rows]
            for start, end in zip(cuts, cuts[1:]):
                part = batch.slice(start, end - start)
                held.append(_longest_grams(part.column("_text"), part.column("_group"), longest))
                if sum(map(len, held)) > HELD:
                    yield from packed(held)
        if sum(map(len, held)):
            yield from packed(held)

    return texts.mapInArrow(pack, _FIELDS)


def _counter(words: int, least: int, buckets: int) -> Callable[[pa.Table], pa.Table]:
    """For the blocks of a bucket, its frequent grams of ``words`` words and
    what all its grams add to the nodes that are one word shorter.  The frequent
    longer grams that came with the blocks go on as they are."""

    def count(bucket: pa.Table) -> pa.Table:
        longer = bucket.filter(pc.is_valid(bucket["gram"])).select(_OUT.names).cast(_OUT)
        grams = _summed(_unpacked(bucket["block"].drop_null()))
        often = grams.filter(pc.and_(_is_whole(grams["gram"], words), pc.greater_equal(grams["n"], least)))
        same = {"bucket": pa.repeat(bucket["bucket"][0], len(often)), "words": pa.repeat(pa.scalar(words, pa.int32()), len(often))}
        rows = pa.concat_tables([longer, _rows(**same, **{name: _whole(often[name]) for name in _GRAMS.names})])
        if words:
            grams = _shortened(grams, words)
            rows = pa.concat_tables([rows, _packed(grams, buckets)])
        del grams
        pa.default_memory_pool().release_unused()
        return rows

    return count


def gram_counts(texts: DataFrame, longest: int, least: int) -> DataFrame:
    """``gram``, ``n``, ``most`` and ``words`` of all grams of up to ``longest``
    words that ``texts`` (``_group``, ``_text``) hold ``least`` times or more.

    The gram without words has the number of all words of its group.
    """
    spark = texts.sparkSession
    size = texts.agg(F.sum(F.octet_length("_text"))).first()[0] or 0
    buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-size // BUCKET_BYTES))
    rows = _dealt(texts, longest, buckets)
    for words in range(longest, -1, -1):
        rows = rows.groupBy("bucket").applyInArrow(_counter(words, least, buckets), _FIELDS)
    return rows.select("gram", "n", "most", "words")


def collocations(
    docs: DataFrame,
    text: str = "text",
    group: str = "lang",
    longest: int = 3,
    least: int = 10,
    inside: int = 50,
    top: int = 2000,
) -> DataFrame:
    """The ``top`` phrases of every ``group`` whose words stand together more
    often than their parts would by chance.

    Texts are lower-cased (A to Z), cut into pieces at ``. , ; : ! ?`` and line
    breaks, and these into words at spaces and tabs.  Candidates are phrases of
    2 to ``longest`` words found ``a >= least`` times.  Of all cuts into two
    parts, found ``l`` and ``r`` times, the one with the least score
    ``floor(1000000 * a * a / (l * r))`` counts, the first one on ties.  A
    candidate goes if a longer one holds it and has ``inside`` percent of its
    count or more.

    Returns ``group``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (all words
    of the group) and ``score``.  Equal scores are ordered by count, then by
    phrase.  Rows with a null ``group`` belong to ``und``, null texts are empty,
    and repeated rows count as often as they stand there.
    """
    texts = docs.select(
        F.url_encode(F.coalesce(F.col(group).cast("string"), F.lit("und"))).alias("_group"),
        F.coalesce(F.col(text).cast("string"), F.lit("")).alias("_text"),
    )
    name = F.col("gram").cast("string")
    counts = gram_counts(texts, longest, least).select(
        F.url_decode(F.substring_index(name, "\t", 1)).alias("group"),
        F.substring_index(name, "\t", -1).alias("phrase"),
        "n",
        "most",
        "words",
    )
    counts = written(counts, "phrases")

    # a longer phrase holds the two that lack its first or its last word, and shorter ones through them
    longer = counts.filter("words > 2").select(
        "group",
        F.explode(F.array(F.regexp_extract("phrase", "^(.*) ", 1), F.regexp_extract("phrase", "^[^ ]* (.*)", 1))).alias("phrase"),
        F.col("n").alias("_longer"),
    )
    held = longer.groupBy("group", "phrase").agg(F.max("_longer").alias("_longer"))
    unary = F.col("most") == F.col("n")
    candidates = (
        counts.filter(F.col("words") > 1)
        .filter(~unary)
        .join(held, ["group", "phrase"], "left")
        .filter(F.coalesce(100 * F.col("_longer") < inside * F.col("n"), F.lit(True)))
    )

    words = F.split("phrase", " ")
    cuts = candidates.select("group", "phrase", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    cuts = cuts.withColumns(
        {
            "_left": F.array_join(F.slice(words, F.lit(1), F.col("k")), " "),
            "_right": F.array_join(F.slice(words, F.col("k") + 1, F.size(words)), " "),
        }
    )
    for side, count in (("_left", "l"), ("_right", "r")):
        part = counts.filter("words > 0").select("group", F.col("phrase").alias(side), F.col("n").alias(count))
        cuts = cuts.join(part, ["group", side])
    a, l, r = (F.col(x).cast("decimal(15,0)") for x in "alr")
    scored = cuts.withColumns({"_above": F.lit(1_000_000) * a * a, "_below": l * r}).withColumn(
        "score", F.expr("_above div _below")
    )
    best = scored.groupBy("group", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("_cut"))
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    listed = best.select("group", "phrase", "a", "_cut.l", "_cut.r", "_cut.score")
    # a large group is first ranked in parts, so that one task gets the best of each part only
    parts = listed.withColumn("_part", F.pmod(F.xxhash64("phrase"), F.lit(PARTS)))
    ranked = top_k(top_k(parts, ["group", "_part"], order, top), ["group"], order, top)
    # one row per group
    totals = counts.filter("words = 0").select("group", F.col("n").alias("n"))
    return ranked.join(totals, "group").select(
        F.col("group").alias(group), F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score"
    )
