"""Tokenizing received lines.

Lines are split the way a Java ``String.split(" ")`` splits them, which is
what a classic socket word count does:

- a null line has no token;
- an empty line has one empty token;
- a line of only U+0020 spaces has no token;
- any other line loses its trailing U+0020 spaces and is split at every
  single U+0020, so leading and inner empty tokens are kept.

Tabs, carriage returns, ideographic spaces, punctuation and case are left
untouched: ``"A"`` and ``"a"`` are different words.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = " "


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokens(line: Column | str) -> Column:
    """Array of tokens of ``line`` (an empty array for null)."""
    line = _col(line)
    stripped = F.rtrim(line, F.lit(SPACE))
    empty = F.array().cast("array<string>")
    return (
        F.when(line.isNull(), empty)
        .when(line == F.lit(""), F.array(F.lit("")))
        .when(stripped == F.lit(""), empty)
        .otherwise(F.split(stripped, SPACE, -1))
    )


def token_count(line: Column | str) -> Column:
    """Number of tokens of ``line``, without materialising the array twice."""
    return F.size(tokens(line)).cast("long")


def utf8_length(text: Column | str) -> Column:
    """Byte length of a string in UTF-8 (0 for null)."""
    return F.coalesce(F.octet_length(_col(text)).cast("long"), F.lit(0).cast("long"))
