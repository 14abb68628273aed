"""Quality rules on repetition.

A document is scored on how much of it lies inside word n-grams and lines
that it repeats.  Rolling hashes give the n-grams of every length from those
one word shorter, and a sort per length finds the repeated ones.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Largest share of a document's characters in n-grams that stood in it before, by n.
MAX_REPEATED = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
#: Largest share of a document's characters that may lie in repeated lines.
MAX_LINES = 0.20
MIN_WORDS = 50
SYMBOLS = "#*$%&|<>"
_SPACES = " \t\n\v\f\r"
_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "line_share double, gram_share double, base_failed boolean, kept boolean"
)
_ROLL = np.uint64(0x9E3779B97F4A7C15)


def _repeated(hashes: np.ndarray) -> np.ndarray | None:
    """Which windows occur twice or more; None if none does."""
    ordered = np.sort(hashes)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    return np.isin(hashes, twice) if len(twice) else None


def _later(windows: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """The marked windows without the first occurrence of each."""
    marked = np.flatnonzero(windows)
    _, first = np.unique(hashes[marked], return_index=True)
    later = windows.copy()
    later[marked[first]] = False
    return later


def _covered(windows: np.ndarray, size: int) -> np.ndarray:
    """Which words lie inside the marked windows of ``size`` words."""
    words = np.zeros(len(windows) + size - 1, bool)
    for shift in range(size):
        words[shift : shift + len(windows)] |= windows
    return words


def repetition(text: str | None, limits: Mapping[int, float]) -> tuple:
    """The scores of one text, in the order of the result's columns."""
    text = text or ""
    words = text.encode("utf-8", "replace").split()
    count = len(words)
    chars = len(text) - sum(map(text.count, _SPACES))
    symbols = sum(map(text.count, SYMBOLS))

    lines = text.split("\n")
    seen: set[str] = set()
    dup_lines = line_chars = 0
    if len(lines) > 1:
        for line in lines:
            if line in seen:
                dup_lines += 1
                line_chars += len(line) - sum(map(line.count, _SPACES))
            elif line.strip(_SPACES):
                seen.add(line)

    repeat_words, worst, share = 0, 0.0, 0.0
    if count >= 3:
        number = {word: i for i, word in enumerate(dict.fromkeys(words))}
        ids = np.fromiter(map(number.__getitem__, words), np.uint64, count) + np.uint64(1)
        ids *= np.uint64(0xD6E8FEB86659FD93)
        ids ^= ids >> np.uint64(31)
        lengths = None
        rolling = ids
        for size in range(2, min(count, max(3, *limits)) + 1):
            rolling = rolling[:-1] * _ROLL + ids[size - 1 :]
            if size != 3 and size not in limits:
                continue
            windows = _repeated(rolling)
            if windows is None:
                break  # a longer n-gram that repeats holds a shorter one that does
            if size == 3:
                repeat_words = int(_covered(windows, size).sum())
            if size in limits:
                covered = _covered(_later(windows, rolling), size)
                if lengths is None:
                    sizes = [len(word.decode("utf-8", "replace")) for word in number]
                    lengths = np.array(sizes)[np.fromiter(map(number.__getitem__, words), np.int64, count)]
                inside = float(lengths[covered].sum()) / chars
                share = max(share, inside)
                worst = max(worst, inside / limits[size])
    line_share = line_chars / chars if chars else 0.0
    base_failed = count < MIN_WORDS or 100 * repeat_words > 50 * count
    kept = not base_failed and worst <= 1 and line_share <= MAX_LINES
    return count, chars, symbols, dup_lines, repeat_words, line_share, share, base_failed, kept


def with_repetition(
    docs: DataFrame, text: str = "text", out: str = "repetition", limits: Mapping[int, float] = MAX_REPEATED
) -> DataFrame:
    """Add the struct column ``out`` with each document's repetition scores.

    - ``n_words``: words between ASCII white space; ``word_chars``: their
      characters; ``n_symbols``: characters of ``SYMBOLS``
    - ``n_dup_lines``: lines with a word that equal an earlier line
    - ``n_repeat_words``: words inside three-word windows that occur twice or more
    - ``line_share``, ``gram_share``: share of the characters in lines and
      n-grams that stood in the text before, for the most repetitive n-gram
      length of ``limits``
    - ``base_failed``: under 50 words, or over half of them in repeated
      three-word windows
    - ``kept``: passes that and stays within every limit

    A null or empty text has no words and is not kept.  Every row gets its own
    scores, repeated rows included; no rows give no rows.
    """
    limits = dict(limits)

    @F.pandas_udf(_SCHEMA)
    def score(texts: pd.Series) -> pd.DataFrame:
        columns = [field.split()[0] for field in _SCHEMA.split(", ")]
        return pd.DataFrame([repetition(x, limits) for x in texts], columns=columns)

    return docs.withColumn(out, score(F.col(text)))
