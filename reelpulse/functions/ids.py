"""Movie ids given as text, as the read side receives them in URLs.

An id is accepted when it is non-empty and made only of Unicode decimal
digits (any script, leading zeros allowed, read by digit value) and fits in a
signed 64-bit integer.
"""

from __future__ import annotations

import functools
import unicodedata

from pyspark.sql import Column, functions as F

MAX_ID = 2**63 - 1


def parse_id_text(id_text: str) -> int:
    """Parse one id argument; raise ``ValueError`` when it is not a valid id."""
    if not isinstance(id_text, str) or not id_text or not id_text.isdecimal():
        raise ValueError(f"movie id must be decimal digits, got {id_text!r}")
    value = 0
    for ch in id_text:
        value = value * 10 + unicodedata.decimal(ch)
    if value > MAX_ID:
        raise ValueError(f"movie id {id_text!r} does not fit in 64 bits")
    return value


@functools.lru_cache(maxsize=1)
def _decimal_digits() -> tuple[str, str]:
    """Every Unicode decimal digit and the ASCII digit with the same value."""
    digits = [chr(c) for c in range(0x110000) if unicodedata.category(chr(c)) == "Nd"]
    return "".join(digits), "".join(str(unicodedata.decimal(d)) for d in digits)


def ascii_digits(text: Column) -> Column:
    """Map every Unicode decimal digit in ``text`` to its ASCII digit."""
    src, dst = _decimal_digits()
    return F.translate(text, src, dst)


def is_decimal_text(text: Column) -> Column:
    """True when ``text`` is non-empty and only Unicode decimal digits."""
    return ascii_digits(text).rlike(r"\A[0-9]+\z")


def id_value(text: Column) -> Column:
    """The id's value, or null when it is not decimal or overflows 64 bits."""
    return F.when(is_decimal_text(text), ascii_digits(text).try_cast("bigint"))
