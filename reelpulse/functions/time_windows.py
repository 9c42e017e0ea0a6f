"""Epoch-aligned tumbling window bounds as plain column arithmetic.

``F.window`` may appear only once per projection, while several jobs need the
one-minute and five-minute buckets side by side (or a size taken from a
column), so the bounds are computed from microseconds since the epoch.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

MICROS = 1_000_000


def _size_us(size_seconds: int | Column) -> Column:
    if isinstance(size_seconds, Column):
        return size_seconds.cast("long") * F.lit(MICROS)
    return F.lit(int(size_seconds) * MICROS)


def window_start(ts: Column, size_seconds: int | Column) -> Column:
    """Start of the epoch-aligned window of ``size_seconds`` holding ``ts``."""
    us = F.unix_micros(ts)
    return F.timestamp_micros(us - F.pmod(us, _size_us(size_seconds)))


def window_end(ts: Column, size_seconds: int | Column) -> Column:
    """Exclusive end of the window holding ``ts``."""
    us = F.unix_micros(ts)
    return F.timestamp_micros(us - F.pmod(us, _size_us(size_seconds)) + _size_us(size_seconds))


def ceil_to_window(ts: Column, size_seconds: int) -> Column:
    """Smallest window start at or after ``ts``."""
    us = F.unix_micros(ts)
    size = _size_us(size_seconds)
    rem = F.pmod(us, size)
    return F.timestamp_micros(F.when(rem == 0, us).otherwise(us - rem + size))
