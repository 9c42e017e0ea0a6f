"""SimHash near-duplicates: documents whose fingerprints differ in a few bits.

A fingerprint bit is 1 if more than half of the document's shingle hashes have
it set.  Fingerprints within `max_bits` differing bits link, and documents that
links join, directly or through others, form one group.

Two fingerprints within the radius have a value between them that lies within
half the radius of both.  So each fingerprint emits all variants within half
the radius, and those that meet in a variant are linked by it: one link per
fingerprint to the smallest one there, never one per pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window, functions as F, types as T

from reelpulse.llm.components import components
from reelpulse.llm.passages import joined
from reelpulse.llm.words import blocks, text_bytes, words_of
from reelpulse.session import work_dir

BITS = 64


_LANES = np.uint64(0x0101010101010101)


def fingerprints(texts: pa.Array, shingle: int = 4, seed: int = 42) -> np.ndarray:
    """The fingerprint of each text; zero for a text without words.

    A-Z count as a-z.  Shingles are joined by single blanks and hashed with
    XXH64; a text of fewer words than a shingle is hashed as a whole.
    """
    words = words_of(texts)
    plain, offsets = text_bytes(joined(words, np.ones(len(words.starts), dtype=bool)))
    data = plain.tobytes().lower()
    sizes = words.ends - words.starts
    counts = words.counts
    # the words keep their order and sizes; each but a text's last is followed by one blank
    after = np.ones(len(sizes), dtype=np.int64)
    after[words.first[1:][counts > 0] - 1] = 0
    starts = np.concatenate(([0], np.cumsum(sizes + after)))[:-1]
    ends = starts + sizes
    begins = words.window_starts(shingle)
    short = np.flatnonzero((counts > 0) & (counts < shingle))
    low = np.concatenate((starts[begins], offsets[short])).tolist()
    high = np.concatenate((ends[begins + shingle - 1], offsets[short + 1])).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(data[a:b], seed) for a, b in zip(low, high)), dtype=np.uint64, count=len(low))
    owner = np.concatenate((np.searchsorted(words.first, begins, side="right") - 1, short))
    order = np.argsort(owner, kind="stable") if len(short) else slice(None)
    return _majority(hashes[order], np.bincount(owner, minlength=len(counts)))


def _majority(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Per run of `counts` hashes, the bits set in over half of them."""
    runs = np.concatenate(([0], np.cumsum(counts)))
    filled = np.flatnonzero(counts)
    out = np.zeros(len(counts), dtype=np.uint64)
    if len(filled) == 0:
        return out
    # eight one-byte counters fit a 64-bit sum as long as it has at most 255 terms
    cuts = np.union1d(runs[filled], np.arange(0, len(hashes), 255))
    pieces = np.searchsorted(cuts, runs[filled])
    for bit in range(8):
        sums = np.add.reduceat((hashes >> np.uint64(bit)) & _LANES, cuts)
        ones = np.add.reduceat(sums.view(np.uint8).reshape(-1, 8).astype(np.int64), pieces, axis=0)
        more = (2 * ones > counts[filled][:, None]).astype(np.uint8)
        out[filled] |= np.ascontiguousarray(more).view(np.uint64).ravel() << np.uint64(bit)
    return out


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """Return (id, fingerprint, component_id) per row of `docs`.

    `fingerprint` has 16 hex digits.  `component_id` is the smallest id of the
    row's group, itself included; null only if no row of the group has an id.
    Texts without words, null ones included, share the fingerprint zero and link
    like any others; repeated rows stay.  Other columns are not read.
    """
    work_dir(docs.sparkSession)  # sets a checkpoint folder where none is set

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b for whole in batches for b in blocks(whole)):
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array(fingerprints(batch["text"], shingle).view(np.int64))], names=["id", "print"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    marked = rows.mapInArrow(emit, T.StructType([rows.schema["id"], T.StructField("print", T.LongType())])).checkpoint()
    prints = marked.groupBy("print").agg(F.min("id").alias("first")).checkpoint()
    roots = components(close_pairs(prints.select("print"), max_bits))
    prints = prints.join(roots, F.col("print") == F.col("node"), "left").select(
        "print", "first", F.coalesce("root", "print").alias("root"))
    groups = prints.groupBy("root").agg(F.min("first").alias("component_id"))
    found = prints.join(groups, "root").select("print", "component_id")
    return marked.join(found, "print").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def close_pairs(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) that join all distinct fingerprints (print) within `max_bits` bits.

    Full variants are many, so a first sweep finds the fingerprints that can
    have a neighbour at all.  Of the three thirds of two fingerprints within the
    radius, one holds a third or more of the differing bits; in the other two
    they lie within two thirds of the radius, and meet halfway there.  Only
    fingerprints that meet another one so emit their variants over all bits.
    """
    thirds = [range(k * BITS // 3, (k + 1) * BITS // 3) for k in range(3)]
    rest = max_bits - -(-max_bits // 3)
    partial = []
    for n, third in enumerate(thirds):
        bits = [b for b in range(BITS) if b not in third]
        partial.append((n, sum(1 << b for b in bits), _flips(bits, -(-rest // 2))))
    far = -(-max_bits // 2)
    whole = [(0, (1 << BITS) - 1, _flips(range(BITS), far))]

    near = (_variants(prints, partial)
            .withColumn("low", F.min("print").over(Window.partitionBy("part", "variant")))
            .withColumn("high", F.max("print").over(Window.partitionBy("part", "variant")))
            .where("low <> high").select("print").distinct())
    # With an odd radius, halves differ by one bit: only the nearer ones link all that meet.
    centre = F.min(F.when(F.col("flips") <= max_bits - far, F.col("print"))).over(Window.partitionBy("variant"))
    return (_variants(near, whole).withColumn("centre", centre)
            .where("centre <> print").select(F.col("print").alias("a"), F.col("centre").alias("b")).distinct())


def _flips(bits, most: int) -> list[int]:
    """Masks of all choices of at most `most` of the bits."""
    return [sum(1 << b for b in chosen) for n in range(most + 1) for chosen in combinations(bits, n)]


def _variants(prints: DataFrame, parts: list[tuple[int, int, list[int]]]) -> DataFrame:
    """Rows (print, part, variant, flips): each fingerprint's masked bits with each flip."""
    tables = [(part, np.uint64(mask), np.array(flips, dtype=np.uint64),
               np.array([f.bit_count() for f in flips], dtype=np.int8)) for part, mask, flips in parts]

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                some = batch["print"].slice(at, 256).to_numpy().view(np.uint64)
                for part, mask, flips, sizes in tables:
                    variant = ((some & mask)[:, None] ^ flips[None, :]).ravel()
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.repeat(some, len(flips)).view(np.int64)),
                         pa.array(np.full(len(variant), part, dtype=np.int8)),
                         pa.array(variant.view(np.int64)), pa.array(np.tile(sizes, len(some)))],
                        names=["print", "part", "variant", "flips"])

    return prints.select("print").mapInArrow(emit, "print long, part byte, variant long, flips byte")
