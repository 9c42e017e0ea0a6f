"""Sums of doubles that don't depend on the order of rows.

A double is cut into three whole numbers, of units 2**10, 2**-52 and 2**-114.
Whole numbers add up exactly, in any order and any grouping, and their sums give
the double nearest to the true sum.  Only numbers from 2**73 up, and digits below
2**-114, are summed as doubles.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, functions as F

PARTS = ("high", "mid", "low", "rest")
WHOLE = "decimal(19,0)"  # of one number; sums take ten digits more
TYPES = {"high": WHOLE, "mid": WHOLE, "low": WHOLE, "rest": "double"}
HIGH, MID, LOW = 10, -52, -114


def parts_of(number: Column) -> dict[str, Column]:
    """The parts of a number; each can be summed by itself."""
    fits = F.abs(number) < 2.0 ** 73
    high = F.when(fits, number * 2.0 ** -HIGH).otherwise(0.0).cast("bigint")
    left = F.when(fits, number - high.cast("double") * 2.0 ** HIGH).otherwise(0.0)
    mid = (left * 2.0 ** -MID).cast("bigint")
    left = left - mid.cast("double") * 2.0 ** MID
    low = (left * 2.0 ** -LOW).cast("bigint")
    rest = F.when(fits, left - low.cast("double") * 2.0 ** LOW).otherwise(number)
    return {"high": high.cast(WHOLE), "mid": mid.cast(WHOLE), "low": low.cast(WHOLE), "rest": rest}


def _nearest(high: pa.Array, mid: pa.Array, low: pa.Array) -> pa.Array:
    """Division of whole numbers rounds to the nearest double."""
    rows = zip(high.to_pylist(), mid.to_pylist(), low.to_pylist())
    return pa.array([None if h is None else ((int(h) << HIGH - LOW) + (int(m) << MID - LOW) + int(lo)) / (1 << -LOW)
                     for h, m, lo in rows], pa.float64())


def total(sums: dict[str, Column]) -> Column:
    """The double nearest to the number whose parts add up to `sums`."""
    plain = (sums["high"] == 0) & (sums["low"] == 0)  # most numbers have a middle part only
    wide = F.arrow_udf(_nearest, "double")(*(F.when(~plain, sums[name]) for name in PARTS[:3]))
    return F.when(plain, sums["mid"].cast("double") * 2.0 ** MID).otherwise(wide) + sums["rest"]
