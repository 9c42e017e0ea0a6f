"""Terms of texts: runs of letters, with or without digits, in lower case.

Only A-Z are lower-cased; every character beyond ASCII counts as a letter.
Texts are folded as UTF-8 bytes, in which no other byte of a character looks
like ASCII.
"""

from __future__ import annotations

import string
from collections.abc import Iterator


def _folding(kept: str) -> bytes:
    """A table for bytes.translate: kept characters in lower case, bytes beyond ASCII as they are, others blank."""
    return bytes(byte if byte >= 0x80 else ord(chr(byte).lower()) if chr(byte) in kept else 0x20 for byte in range(256))


LETTERS = _folding(string.ascii_letters)
LETTERS_AND_DIGITS = _folding(string.ascii_letters + string.digits)


def terms(text: str | None, table: bytes, size: int = 1 << 20) -> Iterator[list[bytes]]:
    """The text's terms in order, in lists that cover about `size` bytes each; none for null."""
    folded = (text or "").encode().translate(table)
    at = 0
    while at < len(folded):
        stop = folded.find(b" ", at + size)
        stop = len(folded) if stop < 0 else stop
        yield folded[at:stop].split()
        at = stop
