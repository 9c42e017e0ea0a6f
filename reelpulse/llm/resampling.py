"""Importance resampling: draw the documents that read most like a target text collection.

A feature is a run of a few consecutive words, hashed to a bucket by its CRC-32.
Each document is scanned once, words one blank apart, and only the running CRC at
every word border is kept.  The CRC of any run follows from the two at its ends:
CRCs are linear over GF(2), so shifting the earlier one by the run's length and
adding it cancels what stands before the run.

A bucket's gain tells how much more common it is in the target than in the
documents; a document's weight is its mean gain.  Gumbel noise, fixed by the
document's id, turns taking the highest scores into drawing by weight without
replacement.
"""

from __future__ import annotations

import hashlib
import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F, types as T

from reelpulse.llm.terms import LETTERS_AND_DIGITS, terms
from reelpulse.llm.words import text_blocks
from reelpulse.session import work_dir

SHORT = 64  # runs below so many bytes are shifted by one table, longer ones in several steps
_made: list[np.ndarray] = []


def _shifts() -> list[np.ndarray]:
    """Tables that shift a CRC over zero bytes.

    Table k covers 0 to SHORT - 1 bytes, times SHORT**k; it gives the result for
    each value of each of the CRC's four bytes.
    """
    if not _made:
        # what one zero byte makes of each single bit, without the inversions of zlib.crc32
        step = np.array([zlib.crc32(b"\0", 1 << bit ^ 0xFFFFFFFF) ^ 0xFFFFFFFF for bit in range(32)], dtype=np.uint32)
        for _ in range(5):  # SHORT**5 is 1 GB
            table = np.zeros((SHORT, 4, 256), dtype=np.uint32)
            power = np.uint32(1) << np.arange(32, dtype=np.uint32)
            for length in range(SHORT):
                for byte in range(4):
                    for bit in range(8):
                        table[length, byte, 1 << bit:2 << bit] = table[length, byte, :1 << bit] ^ power[8 * byte + bit]
                power = _shifted(power, step)
            step = power
            _made.append(table)
    return _made


def _shifted(values: np.ndarray, step: np.ndarray) -> np.ndarray:
    """Apply a linear step, given by its result for each bit."""
    bits = (values[:, None] >> np.arange(32, dtype=np.uint32)) & np.uint32(1)
    return np.bitwise_xor.reduce(bits * step, axis=1)


def shift(crcs: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """What the CRCs become over `lengths` more zero bytes (below 1 GB), without inversions."""
    for table in _shifts():
        digit, lengths = lengths % SHORT, lengths // SHORT
        crcs = (table[digit, 0, crcs & 255] ^ table[digit, 1, crcs >> 8 & 255]
                ^ table[digit, 2, crcs >> 16 & 255] ^ table[digit, 3, crcs >> 24])
        if not lengths.any():
            break
    return crcs


def features(texts: list[str | None], longest: int = 2) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """CRC-32 and text index of every run of 1 to `longest` words, and each text's number of words."""
    crc, running, sizes, counts = 0, [], [], []
    for text in texts:
        n = 0
        for words in terms(text, LETTERS_AND_DIGITS):
            running.append(np.array([crc := zlib.crc32(b" " + word, crc) for word in words], dtype=np.uint32))
            sizes.append(np.fromiter(map(len, words), dtype=np.int64, count=len(words)))
            n += len(words)
        counts.append(n)
    counts = np.array(counts, dtype=np.int64)
    if not counts.sum():
        return np.zeros(0, dtype=np.uint32), np.zeros(0, dtype=np.int64), counts
    after, size = np.concatenate(running), np.concatenate(sizes)
    ends = np.cumsum(size + 1)
    # the running CRC just before each word: that after the word before it, and one blank more
    before = shift(np.append(np.uint32(0), after[:-1]), np.ones(len(after), dtype=np.int64)) ^ np.uint32(zlib.crc32(b" "))
    text = np.repeat(np.arange(len(counts)), counts)
    found, owner = [], []
    for n in range(1, longest + 1):
        first = np.arange(len(size) - n + 1)
        first = first[text[first] == text[first + n - 1]]
        last = first + n - 1
        found.append(after[last] ^ shift(before[first], ends[last] - ends[first] + size[first]))
        owner.append(text[first])
    return np.concatenate(found), np.concatenate(owner), counts


def _counted(texts: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """How many features of the column `text` fall in each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for block in (block for batch in batches for block in text_blocks(batch["text"])):
            total += np.bincount(features(block.to_pylist(), longest)[0] % buckets, minlength=buckets)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some, pa.int64()), pa.array(total[some])], names=["bucket", "n"])

    total = np.zeros(buckets, dtype=np.int64)
    for row in texts.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        total[row["bucket"]] = row["n"]
    return total


def gains(docs: DataFrame, target: DataFrame, text_col: str = "text", longest: int = 2,
          buckets: int = 10_000) -> np.ndarray:
    """Per bucket, 1000 times the logarithm of how much more common it is in `target`, rounded down.

    Every bucket counts one feature more than it holds.
    """
    ours, theirs = (_counted(table.select(F.col(text_col).cast("string").alias("text")), longest, buckets)
                    for table in (docs, target))
    total, wanted = int(ours.sum()) + buckets, int(theirs.sum()) + buckets
    return np.array([math.floor(1000 * math.log((t + 1) * total / ((s + 1) * wanted)))
                     for s, t in zip(ours.tolist(), theirs.tolist())], dtype=np.int64)


def _noise(seed: int, id_: object) -> int:
    """1000 times a Gumbel variate, rounded down, drawn from the document's id."""
    drawn = int(hashlib.sha256(f"{seed}:{'' if id_ is None else id_}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 2 ** 32)))


def weigh(docs: DataFrame, gain: np.ndarray, id_col: str = "doc_id", text_col: str = "text", longest: int = 2,
          seed: int = 7, keep: tuple[str, ...] = ()) -> DataFrame:
    """Return (id, *keep, n_words, n_features, weight, score) of every document.

    `weight` is the mean gain of its features, rounded down; 0 without any, as for
    null and empty texts.  `score` adds noise that depends on `seed` and the id alone.
    """
    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = []
            for block in text_blocks(batch["text"]):
                crc, text, n_words = features(block.to_pylist(), longest)
                n = np.bincount(text, minlength=len(block))
                total = np.zeros(len(block), dtype=np.int64)
                np.add.at(total, text, gain[crc % len(gain)])
                parts.append((n_words, n, np.where(n > 0, total // np.maximum(n, 1), 0)))
            n_words, n, weight = (np.concatenate(column) for column in zip(*parts)) if parts else (np.zeros(0, np.int64),) * 3
            noise = np.array([_noise(seed, id_) for id_ in batch["id"].to_pylist()], dtype=np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch[name] for name in ["id", *kept]] + [pa.array(x, pa.int64()) for x in (n_words, n, weight, weight + noise)],
                names=[f.name for f in schema])

    # columns may have any name, those of the result included
    kept = [f"keep_{i}" for i in range(len(keep))]
    rows = docs.select(F.col(id_col).alias("id"), *(F.col(name).alias(alias) for name, alias in zip(keep, kept)),
                       F.col(text_col).cast("string").alias("text"))
    schema = T.StructType(rows.schema.fields[:-1] + [T.StructField(name, T.LongType())
                                                     for name in ("n_words", "n_features", "weight", "score")])
    return rows.mapInArrow(scored, schema).withColumnsRenamed({"id": id_col, **dict(zip(kept, keep))})


def draw(docs: DataFrame, target: DataFrame, id_col: str = "doc_id", text_col: str = "text", longest: int = 2,
         buckets: int = 10_000, percent: int = 25, min_words: int = 20, seed: int = 7,
         keep: tuple[str, ...] = ()) -> DataFrame:
    """Return (id, *keep, n_words, n_features, weight, score, rank) of every document; the drawn ones have a rank.

    Of the documents with at least `min_words` words, `percent` in a hundred are
    drawn, rounded down: those with the highest scores, equal ones by smaller id.
    Ranks count from 1 in that order; null ids come first among equals.  `keep` names
    further columns to carry along, such as the text.  An empty table gives no rows.

    Scores are whole numbers within a few ten thousand of zero, so a table of how
    many documents have each score is small, however many documents there are.
    """
    work_dir(docs.sparkSession)  # sets a checkpoint folder where none is set
    scored = weigh(docs, gains(docs, target, text_col, longest, buckets), id_col, text_col, longest, seed, keep).checkpoint()
    long_enough = F.col("n_words") >= min_words
    counts = scored.where(long_enough).groupBy("score").count().orderBy(F.desc("score")).collect()
    quota = percent * sum(row["count"] for row in counts) // 100
    places, above = [], 0
    for row in counts:
        if above >= quota:
            break
        places.append((row["score"], above))
        above += row["count"]
    places = docs.sparkSession.createDataFrame(places, "at long, above long")
    nth = F.row_number().over(Window.partitionBy("score", long_enough).orderBy(id_col))
    rank = F.when(long_enough & (F.col("above") + nth <= quota), F.col("above") + nth)
    return (scored.join(F.broadcast(places), F.col("score") == F.col("at"), "left")
            .withColumn("rank", rank.cast("long")).drop("at", "above"))
