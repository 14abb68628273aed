"""Epoch-aligned time slices and epoch-millisecond conversions.

Slices are computed from the microsecond epoch value, so they do not depend
on the session time zone: a slice of ``seconds`` is ``[start, end)`` with
``start`` a multiple of ``seconds`` since 1970-01-01 UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS = 1_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def slice_start(ts: Column | str, seconds: int) -> Column:
    """Start of the epoch-aligned slice of ``seconds`` holding ``ts``."""
    step = int(seconds * MICROS)
    us = F.unix_micros(_col(ts))
    return F.timestamp_micros(F.floor(us / F.lit(step)).cast("long") * F.lit(step))


def slice_end(ts: Column | str, seconds: int) -> Column:
    """End of the epoch-aligned slice of ``seconds`` holding ``ts``: its label."""
    step = int(seconds * MICROS)
    us = F.unix_micros(_col(ts))
    return F.timestamp_micros((F.floor(us / F.lit(step)).cast("long") + 1) * F.lit(step))


def truncate(ts: Column | str, unit: str) -> Column:
    """Truncate to ``minute`` or ``hour`` in UTC."""
    seconds = {"second": 1, "minute": 60, "hour": 3600, "day": 86400}[unit]
    return slice_start(ts, seconds)


def epoch_millis(ts: Column | str) -> Column:
    """Whole epoch milliseconds, truncated toward minus infinity."""
    return F.floor(F.unix_micros(_col(ts)) / F.lit(1000)).cast("long")


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """Whole seconds from ``earlier`` to ``later``, truncated toward zero."""
    diff = F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))
    return (diff / F.lit(MICROS)).cast("long")


def millis_between(later: Column | str, earlier: Column | str) -> Column:
    """Milliseconds from ``earlier`` to ``later`` as a double, microsecond precise."""
    diff = F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))
    return diff.cast("double") / F.lit(1000.0)
