"""Near duplicates by MinHash, banding and connected components.

Documents are sets of word shingles.  Texts with equal sets are one node from
the start.  The minima of many universal hash functions are cut into bands;
documents that agree on a band meet in a bucket.  At a similarity of 0.8 two
documents miss each other in all bands about twice in ten million times.

A bucket is not expanded into all its pairs.  First each document is held
against two members of the bucket: the one in the middle of its group, and one
chosen anew per bucket.  That joins nearly all of a group of copies.  Only
documents of a bucket that are still in different components are compared
further: in small buckets as pairs, in large ones as queries against blocks of
the others inside a task, which returns only the links.  Every link is
confirmed on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ingestkit.llm.components import connected_components
from ingestkit.llm.grams import pair, window_ids
from ingestkit.llm.tables import written

SHINGLE = 5
PERCENT = 80
BANDS, ROWS = 50, 6
_BLOCK = 2048
#: Buckets with more documents than this are compared in blocks of so many characters.
CROWD, BLOCK_CHARS = 64, 4_000_000

_random = np.random.default_rng(20)
_FACTORS = _random.integers(0, 2**31, (BANDS * ROWS, 1), dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _random.integers(0, 2**32, (BANDS * ROWS, 1), dtype=np.uint32)


def shingles(text: str | None, size: int) -> np.ndarray:
    """Sorted 64-bit identifiers of the text's distinct shingles.

    Words stand between ASCII white space, and A-Z count as a-z.  A text with
    fewer than ``size`` words is one shingle, one without words has none.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    return np.unique(window_ids(hashes, min(size, len(words)))[0])


def minima(ids: np.ndarray) -> np.ndarray:
    """The minimum of every hash function ``a * x + b`` over the set."""
    units = (ids >> np.uint64(32)).astype(np.uint32)
    least = np.full(BANDS * ROWS, 2**32 - 1, np.uint32)
    for start in range(0, len(units), _BLOCK):
        hashed = _FACTORS * units[start : start + _BLOCK]
        hashed += _SHIFTS
        np.minimum(least, hashed.min(axis=1), out=least)
    return least


def bucket_keys(least: np.ndarray) -> np.ndarray:
    """One identifier per band, different bands apart."""
    rows = least.reshape(BANDS, ROWS).astype(np.uint64)
    keys = np.arange(BANDS, dtype=np.uint64)
    for column in range(ROWS):
        keys = pair(keys, rows[:, column])
    return keys


def _sketches(docs: DataFrame, size: int) -> DataFrame:
    """Per document: set size, a digest of the set, signature and bucket keys."""

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for key, text in zip(batch["id"], batch["text"]):
                ids = shingles(text, size)
                if len(ids):
                    least = minima(ids)
                    signature = (least >> np.uint32(24)).astype(np.uint8).tobytes()
                    digest = xxhash.xxh3_128_digest(ids.tobytes())
                    rows.append((key, len(ids), digest, signature, bucket_keys(least).view(np.int64)))
                else:
                    rows.append((key, 0, None, None, None))
            yield pd.DataFrame(rows, columns=["id", "n_shingles", "same", "signature", "buckets"]).astype({"id": "Int64"})

    return docs.mapInPandas(
        sketch, "id long, n_shingles long, same binary, signature binary, buckets array<long>"
    )


def _confirmed(pairs: DataFrame, held: DataFrame, size: int, percent: int) -> DataFrame:
    """Pairs whose full shingle sets reach the similarity.

    Signatures are compared first.  Two documents at the threshold agree on
    fewer minima than five standard deviations below it about once in three
    million pairs; only the others are worth building their sets.
    """
    count, share = BANDS * ROWS, percent / 100
    least = count * share - 5 * (count * share * (1 - share)) ** 0.5

    def linked(a: str, b: str, left: bytes, right: bytes) -> bool:
        if np.count_nonzero(np.frombuffer(left, np.uint8) == np.frombuffer(right, np.uint8)) < least:
            return False
        one, other = shingles(a, size), shingles(b, size)
        both = len(np.intersect1d(one, other, assume_unique=True))
        return 100 * both >= percent * (len(one) + len(other) - both)

    @F.pandas_udf("boolean")
    def alike(a: pd.Series, b: pd.Series, left: pd.Series, right: pd.Series) -> pd.Series:
        return pd.Series(list(map(linked, a, b, left, right)), dtype=bool)

    for side in "ab":
        names = {"id": side, "text": f"_{side}", "signature": f"_s{side}", "n_shingles": f"_n{side}"}
        pairs = pairs.join(held.select(*[F.col(name).alias(new) for name, new in names.items()]), side)
    sized = 100 * F.least("_na", "_nb") >= percent * F.greatest("_na", "_nb")
    return pairs.filter(sized).filter(alike("_a", "_b", "_sa", "_sb")).select("a", "b")


def _crowd_links(crowds: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Links between the components that meet in large buckets.

    Buckets in which the same component is the largest are one crowd.  Its
    documents outside that component are the queries; they are held against
    all documents of the crowd, cut into blocks of bounded size on both sides.
    A query returns one link for each component it belongs with.
    """
    counts = crowds.groupBy("bucket", "_part").agg(F.count(F.lit(1)).alias("_in"))
    main = counts.groupBy("bucket").agg(F.max_by("_part", F.struct("_in", "_part")).alias("main"))
    members = crowds.join(main, "bucket").select("main", "id", F.col("_part").alias("part")).distinct()
    held = written(members.join(texts, "id"), "crowds")
    asks, chars = F.col("part") != F.col("main"), F.length("text")
    blocks = held.groupBy("main").agg(
        F.ceil(F.sum(chars) / BLOCK_CHARS).alias("_blocks"), F.ceil(F.sum(F.when(asks, chars)) / BLOCK_CHARS).alias("_asks")
    )
    placed = held.join(blocks, "main").withColumns(
        {"_block": F.pmod(F.xxhash64("id"), "_blocks"), "_ask": F.pmod(F.xxhash64("id"), "_asks")}
    )
    columns = ["main", "id", "part", "text"]
    against = placed.select(*columns, "_block", F.explode(F.sequence(F.lit(0), F.col("_asks") - 1)).alias("_ask"), F.lit(False).alias("asks"))
    queries = placed.filter(asks).select(
        *columns, F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)).alias("_block"), "_ask", F.lit(True).alias("asks")
    )

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        rows, queries = group[~group["asks"]], group[group["asks"]]
        sets = [shingles(text, size) for text in rows["text"]]
        ids, parts, sizes = rows["id"].to_numpy(), rows["part"].to_numpy(), np.array([len(x) for x in sets], np.int64)
        owners = np.repeat(np.arange(len(sets)), sizes)
        units = np.concatenate([np.zeros(0, np.uint64), *sets])
        order = np.argsort(units, kind="stable")
        units, owners = units[order], owners[order]
        found = []
        for key, part, text in zip(queries["id"], queries["part"], queries["text"]):
            own = shingles(text, size)
            low, high = np.searchsorted(units, own, "left"), np.searchsorted(units, own, "right")
            hits = [owners[a:b] for a, b in zip(low, high) if a < b]
            both = np.bincount(np.concatenate([np.zeros(0, np.int64), *hits]), minlength=len(sets))
            alike = np.flatnonzero((100 * both >= percent * (len(own) + sizes - both)) & (parts != part))
            for at in alike[np.unique(parts[alike], return_index=True)[1]]:
                found.append((key, ids[at]))
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    # dealt by all three, whatever the plan before: the blocks of a crowd go to many tasks
    dealt = against.unionByName(queries).repartition("main", "_block", "_ask")
    return dealt.groupBy("main", "_block", "_ask").applyInPandas(compare, "a long, b long")


def near_duplicates(
    docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = SHINGLE, percent: int = PERCENT
) -> DataFrame:
    """The component of every document: ``key``, ``n_shingles``,
    ``component_id`` and ``kept``.

    Two documents are linked when their sets of ``shingle``-word shingles
    share at least ``percent`` % of their union.  ``component_id`` is the
    smallest key that links lead to, and the document with that key is
    ``kept``.  Documents without words are linked with nothing and kept, as
    are rows with a null key.  Rows with equal keys count as one document.
    """
    keyed = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    sketches = written(_sketches(keyed, shingle), "sketches")
    sets = sketches.filter("same is not null and id is not null")
    same = written(sets.groupBy("same").agg(F.min("id").alias("id")), "sketches")
    nodes = sets.join(same, ["same", "id"], "left_semi").dropDuplicates(["id"])

    entries = nodes.select("id", F.explode("buckets").alias("bucket"))
    # the bucket's key permutes the ids, so every bucket picks another member at random
    masked = F.min(F.col("id").bitwiseXOR(F.col("bucket")))
    buckets = entries.groupBy("bucket").agg(masked.alias("_any"), F.count(F.lit(1)).alias("_n")).filter("_n > 1")
    met = written(
        entries.join(buckets, "bucket").select(
            "bucket", "id", "_n", F.col("_any").bitwiseXOR(F.col("bucket")).alias("any")
        ),
        "buckets",
    )
    # who meets most others is closest to the middle of its group
    weights = met.groupBy("id").agg(F.sum("_n").alias("_weight"))
    middle = met.join(weights, "id").groupBy("bucket").agg(F.max_by("id", F.struct("_weight", "id")).alias("middle"))
    shared = written(met.join(middle, "bucket").select("bucket", "id", "any", "middle"), "buckets")
    members = shared.select("id").distinct()
    known = nodes.join(members, "id", "left_semi").select("id", "signature", "n_shingles")
    held = written(keyed.join(known, "id").dropDuplicates(["id"]), "held")

    def links(pairs: DataFrame) -> DataFrame:
        return written(_confirmed(pairs, held, shingle, percent), "links")

    # each document against the middle, and the random member, that it shares most buckets with
    stars = shared.select("id", F.posexplode(F.array("middle", "any")).alias("kind", "centre")).filter("id <> centre")
    votes = stars.groupBy("id", "kind", "centre").agg(F.count(F.lit(1)).alias("votes"))
    best = votes.groupBy("id", "kind").agg(F.max_by("centre", F.struct("votes", "centre")).alias("centre"))
    found = links(best.select(F.col("id").alias("a"), F.col("centre").alias("b")).distinct())
    parts = written(connected_components(found), "parts")

    def part(frame: DataFrame, column: str, out: str) -> DataFrame:
        known = parts.select(F.col("node").alias(column), F.col("component").alias(out))
        return frame.join(known, column, "left").withColumn(out, F.coalesce(out, column))

    # what is left: documents of one bucket in different components
    placed = part(shared.select("bucket", "id"), "id", "_part")
    mixed = placed.groupBy("bucket").agg(
        F.min("_part").alias("_low"), F.max("_part").alias("_high"), F.count(F.lit(1)).alias("_n")
    )
    apart = written(placed.join(mixed.filter("_low < _high"), "bucket").select("bucket", "id", "_part", "_n"), "apart")
    few = apart.filter(F.col("_n") <= CROWD)
    other = few.select("bucket", F.col("id").alias("b"), F.col("_part").alias("_other"))
    pairs = few.withColumnRenamed("id", "a").join(other, "bucket").filter("a < b and _part <> _other")
    more = links(pairs.select("a", "b").distinct())
    crowds = apart.filter(F.col("_n") > CROWD)
    if not crowds.isEmpty():
        more = more.union(written(_crowd_links(crowds, held.select("id", "text"), shingle, percent), "links"))
    if not more.isEmpty():
        parts = written(connected_components(found.union(more)), "parts")

    classes = part(same, "id", "component_id").select("same", "component_id")
    return (
        sketches.join(classes, "same", "left")
        .withColumn("component_id", F.coalesce("component_id", "id"))
        .select(
            F.col("id").alias(key),
            "n_shingles",
            "component_id",
            F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)).alias("kept"),
        )
    )
