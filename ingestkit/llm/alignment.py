"""Alignment of two tokenizers on the same texts.

The token ends of both tokenizers, counted in bytes, are kept in dictionaries
from end to index.  The ends that both have, in order, cut the two lists of ids
into groups that cover the same bytes, and the tokens that end a group are
linked.  How often an id of one vocabulary is linked with an id of the other,
over the whole corpus, tells which id to take in its place.

Neither tokenizer joins a word with the space behind it, so texts are cut
there, and a task aligns each distinct piece once.
"""

from __future__ import annotations

import json
import os
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, chain, compress, pairwise

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from ingestkit.llm.bpe import PATTERN
FIRST_FILE, SECOND_FILE = "byte_bpe_50k.json", "piece_bpe_32k.model"
#: Distinct pieces that a task remembers, and texts that it takes at a time.
REMEMBERED, TEXTS = 400_000, 500

# white space before a space, or a space at either end, needs the slower cut
_UNEVEN = re.compile(r"\s ")
_CUT = re.compile(r"(?<=\S) (?!\Z)")
#: What is counted for every piece.
COUNTS = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]


def pieces(text: str) -> list[str]:
    """The text cut at spaces that follow other characters; each piece but the
    first has lost the space before it."""
    uneven = text[:1] == " " or text[-1:] == " " or _UNEVEN.search(text)
    return _CUT.split(text) if uneven else text.split(" ")


def byte_level_tokens(tokenizer: bytes) -> dict[int, bytes]:
    """The bytes of every token in the file of a byte-level tokenizer, without
    special tokens.

    Printable Latin-1 characters stand for their own byte, and the characters
    from U+0100 on for the other bytes in ascending order.
    """
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in set(own)]
    table = {chr(byte): byte for byte in own} | {chr(256 + i): byte for i, byte in enumerate(others)}
    described = json.loads(tokenizer)
    special = {token["id"] for token in described["added_tokens"]}
    vocabulary = described["model"]["vocab"].items()
    return {number: bytes(table[c] for c in token) for token, number in vocabulary if number not in special}


def piece_tokens(model: SentencePieceProcessor) -> dict[int, bytes]:
    """The bytes of every piece: U+2581 is a space, ``<0xHH>`` a single byte.
    Control and unknown pieces stand for none."""

    def of(number: int) -> bytes:
        if model.is_control(number) or model.is_unknown(number):
            return b""
        piece = model.id_to_piece(number)
        return bytes([int(piece[3:5], 16)]) if model.is_byte(number) else piece.replace("▁", " ").encode()

    return {number: of(number) for number in range(model.get_piece_size())}


def align(first: list[int], second: list[int]) -> list[tuple[int, int]]:
    """Where groups end in two lists of token lengths: pairs of the number of
    tokens of either list up to each end that both have."""
    of_first = dict(zip(accumulate(first), range(1, len(first) + 1)))
    of_second = dict(zip(accumulate(second), range(1, len(second) + 1)))
    # ends only rise, and dictionaries keep that order
    both = [*filter(of_second.__contains__, of_first)]
    return [*zip(map(of_first.__getitem__, both), map(of_second.__getitem__, both))]


def _sums(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The sum of each run of ``values``, of which ``ends`` has the ends."""
    sums = np.concatenate([np.zeros_like(values[:1]), np.cumsum(values, axis=0)]) if len(values) else values
    return np.diff(sums[ends], axis=0, prepend=0) if len(values) else np.zeros((len(ends), values.shape[1]), values.dtype)


def _marked(size: int, mark: str, last: str) -> np.ndarray:
    """All ids below ``size`` as text: in the first row with ``mark`` behind
    them, in the second with ``last``."""
    return np.array([[f"{number}{behind}" for number in range(size)] for behind in (mark, last)], object)


class Aligner:
    """Aligned pieces of one worker, each under a number.

    ``groups`` has the text of a piece's groups, ``sizes`` its tokens of either
    kind and its groups, and ``links`` all links in a row, those of a piece
    before ``ends``.  ``worth`` adds up the weights of a piece's links.
    """

    def __init__(self, first: bytes, second: bytes):
        self._second = SentencePieceProcessor(model_proto=second)
        self._bytes = byte_level_tokens(first), piece_tokens(self._second)
        # ids follow the order of the merges, so they serve as ranks
        ranks = {token: number for number, token in self._bytes[0].items()}
        self._first = tiktoken.Encoding("first", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self._sizes = tuple(
            np.array([len(table.get(number, b"")) for number in range(max(table) + 1)], np.int64) for table in self._bytes
        )
        self._names = _marked(len(self._sizes[0]), ",", "|"), _marked(len(self._sizes[1]), ",", ";")
        self._numbers: dict[str, int] = {}
        self.groups: list[str] = []
        self.sound, self.used = np.zeros(0, bool), np.zeros(0, np.int64)
        self.sizes = np.zeros((0, 3), np.int64)
        self.links, self.ends = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.weigh(np.zeros(0, np.int64), np.zeros((1, 2), np.int64))

    def weigh(self, known: np.ndarray, weights: np.ndarray) -> None:
        """Take other weights for links: those of ``known``, which is sorted,
        and a last row for links behind all of them."""
        self._known, self._weights = known, weights
        self.worth = self.totals(self._weights_of(self.links))

    def _weights_of(self, links: np.ndarray) -> np.ndarray:
        return self._weights[np.searchsorted(self._known, links)]

    def _forget(self) -> None:
        """Keep the half of the pieces that is used most, or less on ties."""
        kept = self.used > np.partition(self.used, len(self.used) // 2)[len(self.used) // 2]
        each = np.diff(self.ends, prepend=0)
        self._numbers = {piece: i for i, piece in enumerate(compress(self._numbers, kept))}
        self.groups = [*compress(self.groups, kept)]
        self.links, self.ends = self.links[np.repeat(kept, each)], np.cumsum(each[kept])
        self.sound, self.sizes, self.used = self.sound[kept], self.sizes[kept], self.used[kept]
        self.worth = self.worth[kept]

    def aligned(self, new: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, tuple[np.ndarray, ...]]:
        """Encode pieces and align them as one text: which are sound, their
        tokens of either kind, all links, where each piece's links end, and for
        ``_written`` the ids of either kind with the last tokens of every group."""
        spaced = [f" {piece}" for piece in new]
        first = [*map(self._first.encode_ordinary, spaced)]
        second = self._second.encode(new, num_threads=1)
        sound = np.ones(len(new), bool)
        if not self._same(first, second, spaced):
            sound = np.array([self._same([a], [b], [piece]) for a, b, piece in zip(first, second, spaced)])
            first, second = ([row if same else [] for row, same in zip(rows, sound)] for rows in (first, second))
        a, b = (np.fromiter(chain.from_iterable(rows), np.int64) for rows in (first, second))
        ends = align(self._sizes[0][a].tolist(), self._sizes[1][b].tolist())
        last = np.fromiter(chain.from_iterable(ends), np.int64, 2 * len(ends)).reshape(-1, 2) - 1
        links = a[last[:, 0]] << 32 | b[last[:, 1]]
        sizes = np.array([[*map(len, first)], [*map(len, second)]]).T
        until = np.searchsorted(last[:, 0], np.cumsum(sizes[:, 0]))
        return sound, sizes, links, until, (a, b, last)

    def _written(self, a: np.ndarray, b: np.ndarray, last: np.ndarray, sizes: np.ndarray) -> list[str]:
        """The text of every piece's groups.  In it, the ids of a group's first
        kind stand before those of the second, each with the mark behind it."""
        (of_a, of_b), (ends_a, ends_b) = np.diff(last, axis=0, prepend=-1).T, last.T + 1
        closes_a, closes_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        closes_a[last[:, 0]] = closes_b[last[:, 1]] = 1
        names = np.empty(len(a) + len(b), object)
        names[np.arange(len(a)) + np.repeat(ends_b - of_b, of_a)] = self._names[0][closes_a, a]
        names[np.arange(len(b)) + np.repeat(ends_a, of_b)] = self._names[1][closes_b, b]
        names = names.tolist()
        places = np.cumsum([0, *map(len, names)])[np.cumsum(sizes.sum(axis=1))].tolist()
        text = "".join(names)
        # without the mark behind the last group
        return [text[i : k - (k > i)] for i, k in pairwise([0, *places])]

    def _add(self, new: list[str]) -> None:
        sound, sizes, links, until, found = self.aligned(new)
        self.groups += self._written(*found, sizes)
        self._numbers.update(zip(new, range(len(self._numbers), len(self.groups))))
        self.ends = np.concatenate([self.ends, until + len(self.links)])
        self.links = np.concatenate([self.links, links])
        self.sizes = np.concatenate([self.sizes, np.column_stack([sizes, np.diff(until, prepend=0)])])
        self.sound = np.concatenate([self.sound, sound])
        self.used = np.concatenate([self.used, np.zeros(len(new), np.int64)])
        self.worth = np.concatenate([self.worth, _sums(self._weights_of(links), until)])

    def _same(self, first: list[list[int]], second: list[list[int]], texts: list[str]) -> bool:
        """Whether the tokens of both give the texts back."""
        text = "".join(texts).encode("utf-8", "replace")
        return all(
            b"".join(map(table.__getitem__, chain.from_iterable(rows))) == text
            for table, rows in zip(self._bytes, (first, second))
        )

    def kept(self, texts: list[str | None]) -> list[str]:
        """The texts with characters that the second tokenizer leaves as they are."""
        texts = [text for text in texts if text]
        normal = self._second.normalize(texts)
        return [text for text, own in zip(texts, normal) if "▁" not in text and own == "▁" + text.replace(" ", "▁")]

    def numbers(self, texts: list[str | None]) -> list[np.ndarray]:
        """The numbers of each text's pieces; none if the text is null or empty,
        or if the tokens of either tokenizer don't give it back."""
        if len(self._numbers) > REMEMBERED:
            self._forget()
        rows = [pieces(text) if text else [] for text in texts]
        if new := list(set(chain.from_iterable(rows)).difference(self._numbers)):
            self._add(new)
        found = [np.fromiter(map(self._numbers.__getitem__, row), np.int64, len(row)) for row in rows]
        self.used += np.bincount(np.concatenate([np.zeros(0, np.int64), *found]), minlength=len(self.used))
        return [row if self.sound[row].all() else row[:0] for row in found]

    def totals(self, values: np.ndarray) -> np.ndarray:
        """For every piece, the sum of the ``values`` of its links."""
        return _sums(values, self.ends)


@lru_cache(maxsize=1)
def _aligner(first: bytes, second: bytes) -> Aligner:
    """One per worker.  It is found by what the files hold, so a worker that
    serves one job after the other does not gather one for each."""
    return Aligner(first, second)


def _read(path: str | None, name: str) -> bytes:
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def count_links(texts: DataFrame, files: Broadcast) -> DataFrame:
    """``a``, ``b`` and ``n``: how often the corpus links two ids.

    Tasks count pieces; every distinct piece of the corpus is aligned once.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, seen = _aligner(*files.value), Counter()
        for batch in batches:
            for start in range(0, batch.num_rows, TEXTS):
                for text in aligner.kept(batch.column("_text").slice(start, TEXTS).to_pylist()):
                    seen.update(pieces(text))
                if len(seen) > REMEMBERED:
                    yield counted(seen)
                    seen.clear()
        yield counted(seen)

    def counted(seen: Counter[str]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(seen, pa.string()), pa.array(seen.values(), pa.int64())], ["piece", "n"])

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(*files.value)
        for batch in batches:
            _, _, found, ends, _ = aligner.aligned(batch.column("piece").to_pylist())
            times = np.repeat(batch.column("n").to_numpy(), np.diff(ends, prepend=0))
            links, place = np.unique(found, return_inverse=True)
            n = np.zeros(len(links), np.int64)
            np.add.at(n, place, times)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (links >> 32, links & 0xFFFFFFFF, n)], ["a", "b", "n"])

    found = texts.mapInArrow(count, "piece string, n long").groupBy("piece").agg(F.sum("n").alias("n"))
    return found.mapInArrow(link, "a long, b long, n long").groupBy("a", "b").agg(F.sum("n").alias("n"))


def align_tokenizers(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    first: str | None = None,
    second: str | None = None,
) -> DataFrame:
    """``key`` and the aligned tokens of every text.

    ``first`` is the file of a byte-level BPE tokenizer whose ids follow the
    order of its merges, ``second`` that of a sentence-piece model with byte
    fallback which puts a space before the text; by default those
    in the folder that ``TOKENIZER_DIR`` names.  The first encodes the text
    with a space before it too, so that both cover the same bytes.

    ``groups`` lists the groups in order as ``a1,a2|b1;a3|b2,b3``, ``n_a``,
    ``n_b``, ``n_groups`` and ``n_links`` count tokens, groups and links.
    ``count_sum`` adds up how often the corpus has each link, and ``n_best``
    counts the links that are the most frequent of their second id, ties
    included.  Texts that are null or empty, or that the tokens of either
    tokenizer don't give back byte by byte, have no tokens: no groups and zeros.
    Every row of ``docs`` has one row here.

    The counts of all links are sent to all tasks.  Of two tokens that end
    together one is the end of the other, so there are fewer different links
    than bytes in the two vocabularies.
    """
    context = docs.sparkSession.sparkContext
    files = context.broadcast((_read(first, FIRST_FILE), _read(second, SECOND_FILE)))
    texts = docs.select(F.col(key).alias("_key"), F.col(text).cast("string").alias("_text"))
    table = count_links(texts.select("_text"), files).toPandas().astype("int64").sort_values(["a", "b"])
    best = table["n"] == table.groupby("b")["n"].transform("max")
    known = (table["a"].to_numpy() << 32) | table["b"].to_numpy()
    weights = np.column_stack([best.to_numpy(np.int64), table["n"].to_numpy()])
    # the last row is for links behind all known ones
    links = context.broadcast((known, np.concatenate([weights, np.zeros((1, 2), np.int64)])))

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(*files.value)
        # links that no sound text has are not in the table, and not asked for
        aligner.weigh(*links.value)
        for batch in batches:
            for start in range(0, batch.num_rows, TEXTS):
                part = batch.slice(start, TEXTS)
                rows = aligner.numbers(part.column("_text").to_pylist())
                groups = [";".join(map(aligner.groups.__getitem__, row.tolist())) for row in rows]
                of_piece = np.column_stack([aligner.sizes, aligner.sizes[:, 2], aligner.worth])
                counts = np.array([of_piece[row].sum(axis=0) for row in rows], np.int64)
                columns = [part.column("_key"), pa.array(groups, pa.string()), *map(pa.array, counts.T)]
                yield pa.RecordBatch.from_arrays(columns, ["_key", "groups", *COUNTS])

    kind = dict(texts.dtypes)["_key"]
    fields = ", ".join([f"_key {kind}", "groups string", *(f"{name} long" for name in COUNTS)])
    return texts.mapInArrow(aligned, fields).withColumnRenamed("_key", key)
