"""Byte-level BPE encoding and decoding with one encoding per distinct word.

Texts are cut before white space that follows other characters, after a line
break and between a word and the punctuation behind it; no match of the split
pattern crosses such a place, so the pieces can be encoded apart.
Every distinct piece of the corpus is encoded once.  The most frequent ones,
a bounded number, reach all tasks as a table; the occurrences of all others
are shuffled to their piece with document and position, and their ids back to
the document, where the ids are put together by position.
"""

from __future__ import annotations

import base64
import os
import re
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ingestkit.llm.frequent import most_frequent
from ingestkit.llm.tables import written

#: The split pattern of the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
#: At most so many pieces, of at most so many characters, are sent to all tasks.
MOST_FREQUENT, MOST_CHARS = 400_000, 64
# Python's \s also has the separators 1C-1F, which the split pattern counts as symbols.
_SPACE, _OTHER = r"[^\S\x1c-\x1f]", r"[\S\x1c-\x1f]"
# A word is read once, whether punctuation ends it or the piece goes on behind it.
_PIECES = re.compile(
    rf" ?[A-Za-zÀ-ÖØ-öø-ɏ]++(?:(?=[.,;:!?])|{_OTHER}*+)|\n(?={_OTHER})|{_SPACE}*+{_OTHER}++|{_SPACE}+$"
)


def pieces(text: str) -> list[str]:
    """The text in pieces that are encoded apart."""
    return _PIECES.findall(text)


def load_ranks(path: str | None = None) -> dict[bytes, int]:
    """Token bytes and ids of a rank file; by default ``RANK_FILE`` in the
    folder that the environment variable ``TOKENIZER_DIR`` names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as lines:
        return _parsed(lines)


def _parsed(lines: Iterable[bytes]) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _listed(ranks: Mapping[bytes, int]) -> bytes:
    """The lines of a rank file."""
    return b"\n".join(b"%b %d" % (base64.b64encode(token), rank) for token, rank in ranks.items())


@lru_cache(maxsize=1)
def _encoder(ranks: bytes) -> tiktoken.Encoding:
    """One encoder per worker.  It is found by the lines of its rank file, so a
    worker that serves one job after the other does not gather one for each."""
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=_parsed(ranks.splitlines()), special_tokens={})


def _packed(encoder: tiktoken.Encoding, piece: str) -> bytes:
    """The ids of a piece in as few bytes as the vocabulary allows."""
    return np.array(encoder.encode_ordinary(piece), np.min_scalar_type(encoder.max_token_value)).tobytes()


def _encoded(words: DataFrame, ranks) -> DataFrame:
    """Replace ``piece`` by ``ids``; equal pieces of a task are encoded once."""
    others = [name for name in words.columns if name != "piece"]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, known = _encoder(ranks.value), {}
        for batch in batches:
            found = batch.column("piece").to_pylist()
            for piece in set(found).difference(known):
                known[piece] = _packed(encoder, piece)
            columns = [*map(batch.column, others), pa.array(map(known.__getitem__, found), pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, [*others, "ids"])

    kinds = dict(words.dtypes)
    return words.mapInArrow(encode, ", ".join([*(f"{x} {kinds[x]}" for x in others), "ids binary"]))


def _frequent(docs: DataFrame, ranks, most: int) -> dict[str, bytes]:
    """The ids of the most frequent pieces.

    A task reports what it saw twice or more; pieces that this overlooks are
    encoded by way of the shuffle, so the ids don't depend on it.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter[str] = Counter()
        for batch in batches:
            for text in batch["_text"]:
                seen.update(pieces(text))
            if len(seen) > 4 * most:
                yield report(seen)
                seen.clear()
        yield report(seen)

    def report(seen: Counter[str]) -> pd.DataFrame:
        often = [(piece, n) for piece, n in seen.items() if n > 1 and len(piece) <= MOST_CHARS]
        return pd.DataFrame(often, columns=["piece", "n"]).astype({"piece": object, "n": "int64"})

    counts = docs.select("_text").mapInPandas(count, "piece string, n long").groupBy("piece").agg(F.sum("n").alias("n"))
    counts = written(counts, "pieces")
    often = most_frequent(counts, most).select("piece", F.col("piece").alias("name"))
    rows = _encoded(often, ranks)
    return {row.name: bytes(row.ids) for row in rows.select("name", "ids").toLocalIterator()}


def encode(
    docs: DataFrame,
    ranks: Mapping[bytes, int],
    key: str = "doc_id",
    text: str = "text",
    out: str = "ids",
    most: int = MOST_FREQUENT,
) -> DataFrame:
    """``key`` and the token ids ``out`` of every document.

    The ids are those of encoding each match of ``PATTERN`` by the ranks,
    without special tokens.  A null or empty text has no ids.  Every row of
    ``docs`` has one row in the result, repeated rows and null keys included.
    """
    context = docs.sparkSession.sparkContext
    shared = context.broadcast(_listed(ranks))
    whole = F.coalesce(F.col(text), F.lit(""))
    keyed = docs.select(F.col(key), whole.alias("_text")).withColumn("_doc", F.xxhash64(F.col(key), F.col("_text")))
    frequent = context.broadcast(_frequent(keyed, shared, most))

    def rare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = frequent.value
        for batch in batches:
            found, places, sizes = [], [], []
            for text in batch.column("_text").to_pylist():
                new = [(i, x) for i, x in enumerate(pieces(text)) if x not in known and len(x) <= MOST_CHARS]
                places += [place for place, _ in new]
                found += [piece for _, piece in new]
                sizes.append(len(new))
            docs = np.repeat(batch.column("_doc").to_numpy(), sizes)
            columns = [pa.array(docs, pa.int64()), pa.array(places, pa.int32()), pa.array(found, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["_doc", "place", "piece"])

    occurrences = keyed.select("_doc", "_text").mapInArrow(rare, "_doc long, place int, piece string")
    found = _encoded(occurrences.repartition("piece"), shared)
    # the rows travel as they are and are gathered where they arrive
    placed = found.repartition("_doc").groupBy("_doc").agg(F.collect_list(F.struct("place", "ids")).alias("_rare"))

    @F.arrow_udf("binary")
    def packed(texts: pa.Array) -> pa.Array:
        compress = zstandard.ZstdCompressor(level=1).compress
        return pa.array([compress(text) for text in texts.cast(pa.binary()).to_pylist()], pa.binary())

    @F.arrow_udf("array<int>")
    def assembled(texts: pa.Array, places: pa.Array, ids: pa.Array) -> pa.Array:
        encoder, expand = _encoder(shared.value), zstandard.ZstdDecompressor().decompress
        kind = np.min_scalar_type(encoder.max_token_value)
        known, rows = frequent.value, []
        for value, at, more in zip(texts.to_pylist(), places.to_pylist(), ids.to_pylist()):
            found = pieces(expand(value).decode())
            parts = [*map(known.get, found)]
            for place, part in zip(at or (), more or ()):
                parts[place] = part
            if None in parts:  # long pieces are encoded where they stand
                parts = [_packed(encoder, piece) if part is None else part for piece, part in zip(found, parts)]
            rows.append(b"".join(parts))
        ends = np.cumsum([0, *map(len, rows)]) // kind.itemsize
        values = np.frombuffer(b"".join(rows), kind).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values))

    small = keyed.select(key, "_doc", packed("_text").alias("_packed"))
    joined = small.join(placed, "_doc", "left")
    return joined.select(key, assembled("_packed", "_rare.place", "_rare.ids").alias(out))


def decode(tokens: DataFrame, ranks: Mapping[bytes, int], ids: str = "ids", out: str = "bytes") -> DataFrame:
    """Add the bytes ``out`` that the token ids stand for; null ids give none.

    The bytes of all tokens lie in one array, whose size the vocabulary bounds;
    it is sent to all tasks and joined there by id.
    """
    tokens_of = {rank: token for token, rank in ranks.items()}
    ordered = [tokens_of.get(rank, b"") for rank in range(max(tokens_of, default=-1) + 1)]
    table = tokens.sparkSession.sparkContext.broadcast((b"".join(ordered), np.array([*map(len, ordered)], np.int64)))

    @F.arrow_udf("binary")
    def joined(rows: pa.Array) -> pa.Array:
        data, sizes = np.frombuffer(table.value[0], np.uint8), table.value[1]
        starts = np.cumsum(sizes) - sizes

        def decoded(row: np.ndarray) -> bytes:
            size = sizes[row]
            ends = np.cumsum(size)
            return data[np.repeat(starts[row] - ends + size, size) + np.arange(size.sum())].tobytes()

        return pa.array([decoded(row.values.to_numpy()) if row.is_valid else None for row in rows], pa.binary())

    return tokens.withColumn(out, joined(F.col(ids)))
