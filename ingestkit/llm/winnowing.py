"""Document fingerprints by winnowing.

All runs of ``GRAM`` characters are hashed, and from every ``WINDOW``
neighbouring hashes the smallest is kept, the rightmost on ties.  Two texts
that share a passage of ``GRAM + WINDOW - 1`` characters then share a mark,
and each mark's position tells where the passage lies.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ingestkit.llm.grams import window_ids, window_minima

GRAM = 24
WINDOW = 64


def marks(text: str | None, gram: int = GRAM, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and positions of the text's marks, in the order of the text.

    A text shorter than a gram has one mark for the whole of it, an empty or
    null text none.
    """
    units = np.frombuffer((text or "").encode("utf-32-le", "replace"), np.uint32)
    if not len(units):
        return np.zeros(0, np.uint32), np.zeros(0, np.int64)
    hashes = window_ids(units, min(gram, len(units)))[0]
    places = window_minima(hashes, window)
    places = places[np.flatnonzero(np.diff(places, prepend=-1))]
    return (hashes[places] >> np.uint64(32)).astype(np.uint32), places


def as_string(hashes: np.ndarray, places: np.ndarray) -> str:
    """Eight hexadecimal digits for each mark's hash and eight for its position."""
    return np.stack([hashes.astype(np.int64), places], axis=1).astype(">u4").tobytes().hex()


def likeness(left: np.ndarray, right: np.ndarray) -> float:
    """Share of the marks of two texts that they have in common, 0 to 1."""
    left, right = np.unique(left), np.unique(right)
    both = len(np.intersect1d(left, right, assume_unique=True))
    either = len(left) + len(right) - both
    return both / either if either else 1.0


def compare_texts(
    docs: DataFrame,
    text: str = "text",
    others: Sequence[str] = (),
    out: str = "winnowed",
    gram: int = GRAM,
    window: int = WINDOW,
) -> DataFrame:
    """Add the struct column ``out`` with ``fingerprint`` of the text, and for
    every column in ``others`` its fingerprint ``<column>_fingerprint`` and its
    likeness to the text, ``near_<column>``.

    Equal texts have equal fingerprints and likeness 1, empty and null ones
    included, whose fingerprint is empty.  No row is shuffled.
    """
    fields = ["fingerprint string"]
    for name in others:
        fields += [f"`{name}_fingerprint` string", f"`near_{name}` double"]
    columns = ["fingerprint"] + [x for name in others for x in (f"{name}_fingerprint", f"near_{name}")]

    @F.pandas_udf(", ".join(fields))
    def compare(texts: pd.Series, *more: pd.Series) -> pd.DataFrame:
        rows = []
        for own, *versions in zip(texts, *more):
            found = marks(own, gram, window)
            row = [as_string(*found)]
            for version in versions:
                other = marks(version, gram, window)
                row += [as_string(*other), likeness(found[0], other[0])]
            rows.append(row)
        return pd.DataFrame(rows, columns=columns)

    return docs.withColumn(out, compare(text, *others))
