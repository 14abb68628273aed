"""Byte payloads: UTF-8 decoding, validity and digests."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_utf8(data: Column | str) -> Column:
    """True when the bytes are well-formed UTF-8 (no overlongs, surrogates or
    truncated sequences); null for null."""
    return F.is_valid_utf8(_col(data).cast("string"))


def utf8_text(data: Column | str) -> Column:
    """The bytes decoded as UTF-8, or null when null or not valid UTF-8."""
    text = _col(data).cast("string")
    return F.when(F.is_valid_utf8(text), text)


def sha256_hex(data: Column | str) -> Column:
    """Lowercase hex SHA-256 of the bytes."""
    return F.sha2(_col(data), 256)


def byte_length(data: Column | str) -> Column:
    """Length of the bytes, 0 for null."""
    return F.coalesce(F.length(_col(data)).cast("long"), F.lit(0).cast("long"))
