"""Words of Arrow text columns as numpy arrays.

A word is a longest run of bytes other than blank, tab, line feed, vertical
tab, form feed and carriage return.  Texts are handled as UTF-8 bytes, so a
block of documents needs no Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 2 << 20  # text handled at once; bounds the working memory of a task

_BASE = np.uint64(0x9E3779B97F4A7C15)  # odd, so that it has an inverse modulo 2**64
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_BYTE = np.random.default_rng(20240301).integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers = {}


def _power_table(base: np.uint64, size: int) -> np.ndarray:
    """base**0 .. base**(size-1) modulo 2**64; the longest table made is kept."""
    table = _powers.get(base)
    if table is None or len(table) < size:
        table = np.full(max(size, 1 << 16), base, dtype=np.uint64)
        table[0] = 1
        table = _powers[base] = np.multiply.accumulate(table)
    return table[:size]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits (a one-to-one mapping)."""
    h = h.astype(np.uint64, copy=True)
    h ^= h >> np.uint64(30)
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of values[start:end] for each range, whatever its place in values."""
    if len(values) == 0:
        return np.zeros(len(starts), dtype=np.uint64)
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * _power_table(_BASE, len(values)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _power_table(_INVERSE, len(values) + 1)[starts])


def without_each(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each value of each range, the hash of the range without it; and the values' indices.

    The hash is the one that range_hashes gives for the shorter range.
    """
    sizes = ends - starts
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * _power_table(_BASE, len(values)), out=sums[1:])
    start, end = np.repeat(starts, sizes), np.repeat(ends, sizes)
    at = np.arange(len(start)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + start
    back = _power_table(_INVERSE, len(values) + 2)
    return mix((sums[at] - sums[start]) * back[start] + (sums[end] - sums[at + 1]) * back[start + 1]), at


def byte_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, step: int = 1 << 20) -> np.ndarray:
    """A 64-bit hash of each range of bytes; ranges are in order and don't overlap.

    Works through about `step` bytes at a time; longer ranges are hashed piece by piece.
    """
    out = np.empty(len(starts), dtype=np.uint64)
    i = 0
    while i < len(out):
        j = max(i + 1, int(np.searchsorted(ends, starts[i] + step, side="right")))
        if ends[j - 1] - starts[i] > step:
            cuts = np.arange(starts[i], ends[i], step)
            pieces = [byte_hashes(data, np.array([a]), np.array([min(a + step, ends[i])]), step)[0] for a in cuts]
            out[i] = range_hashes(np.array(pieces, dtype=np.uint64), np.array([0]), np.array([len(pieces)]))[0]
        else:
            low = starts[i]
            out[i:j] = range_hashes(_BYTE[data[low:ends[j - 1]]], starts[i:j] - low, ends[i:j] - low)
        i = j
    return out


@dataclass
class Words:
    """Words of a block of texts."""

    data: np.ndarray    # the texts' bytes, one after the other
    texts: np.ndarray   # byte offset of each text, and the end
    starts: np.ndarray  # byte range of each word
    ends: np.ndarray
    first: np.ndarray   # index of each text's first word, and the number of words

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of(self) -> np.ndarray:
        """Index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        return byte_hashes(self.data, self.starts, self.ends)

    def window_starts(self, size: int) -> np.ndarray:
        """Index of each word that begins a window of `size` words of one text."""
        after = np.repeat(self.first[1:], self.counts)
        return np.flatnonzero(np.arange(len(after)) + size <= after)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets of a text column; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1] \
        if len(texts) else np.zeros(1, dtype=np.int64)
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def words_of(texts: pa.Array) -> Words:
    data, offsets = text_bytes(texts)
    inside = ~((data == 32) | ((data >= 9) & (data <= 13)))
    edge = np.zeros(len(data) + 1, dtype=bool)  # a text begins or ends here
    edge[offsets] = True
    padded = np.concatenate(([False], inside, [False]))
    starts = np.flatnonzero(inside & (~padded[:-2] | edge[:-1]))
    ends = np.flatnonzero(inside & (~padded[2:] | edge[1:])) + 1
    return Words(data, offsets, starts, ends, np.searchsorted(starts, offsets))


def blocks(batch: pa.RecordBatch, text: str = "text", size: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into slices of about `size` bytes of text (a longer text stays whole)."""
    column = batch.column(batch.schema.get_field_index(text))
    ends = np.cumsum(pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    at = 0
    while at < batch.num_rows:
        done = ends[at - 1] if at else 0
        stop = max(at + 1, int(np.searchsorted(ends, done + size, side="right")))
        yield batch.slice(at, stop - at)
        at = stop


def text_blocks(texts: pa.Array, size: int = BLOCK_BYTES) -> Iterator[pa.Array]:
    """The column in slices of about `size` bytes (a longer text stays whole)."""
    for block in blocks(pa.RecordBatch.from_arrays([texts], names=["text"]), size=size):
        yield block.column(0)
