"""Near-repeated lines: of lines that differ in at most one word, the earliest stays.

In a short line a word is too much to differ in, so short lines are compared by
their characters.  So are long lines in scripts without blanks.

The deletion neighbourhood of a line is the line itself and each line made by
leaving out one word.  Two lines one edit apart meet there: after a changed word
they leave out the same place, after an added word one leaves out what the other
never had.  Comparing the places tells this from lines two edits apart.

A line of n words or characters has n + 1 variants, so only lines that can have a neighbour
emit them: with one edit at most, two lines share their first half or their
last half, which a few hashes per line show.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F, types as T

from reelpulse.llm.words import Words, blocks, mix, range_hashes, without_each, words_of
from reelpulse.session import work_dir


def _lines(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Per line with words: its text, its number in it (from 0), its first word and the word after its last."""
    feeds = np.concatenate(([0], np.cumsum(words.data == 10)))
    text = words.text_of()
    number = feeds[words.starts] - feeds[words.texts[text]]
    new = np.ones(len(number), dtype=bool)
    new[1:] = (number[1:] != number[:-1]) | (text[1:] != text[:-1])
    first = np.flatnonzero(new)
    return text[first], number[first], first, np.append(first, len(number))[1:]


def _units(words: Words, min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of what lines are compared by, and per line its text, its number in it and its range of the hashes.

    These are the words of a line with `min_words` or more, and else its
    characters, with one blank between words.
    """
    text, number, first, end = _lines(words)
    short = end - first < min_words
    low, high = words.starts[first[short]], words.ends[end[short] - 1]
    depth = np.zeros(len(words.data) + 1, dtype=np.int8)
    depth[low] += 1
    depth[high] -= 1
    data = np.append(words.data, np.zeros(4, dtype=np.uint8))
    white = (data == 32) | ((data >= 9) & (data <= 13))
    taken = (np.cumsum(depth, dtype=np.int8)[:-1] > 0) & (data[:-4] & 0xC0 != 0x80) & ~(white[:-4] & white[1:-3])
    at = np.flatnonzero(taken)
    code = np.where(white[at], 32, data[at]).astype(np.uint64)
    for k, lead in enumerate((0xC0, 0xE0, 0xF0), 1):
        code += np.where(data[at] >= lead, data[at + k], 0).astype(np.uint64) << np.uint64(8 * k)
    hashes = words.hashes()
    first[short] = len(hashes) + np.searchsorted(at, low)
    end[short] = len(hashes) + np.searchsorted(at, high)
    return np.concatenate((hashes, mix(code + np.uint64(1)))), text, number, first, end


def _halves(hashes: np.ndarray, first: np.ndarray, end: np.ndarray) -> list[np.ndarray]:
    """Hashes of the beginnings and ends of half a line, for its length and for one word less."""
    size = end - first
    keys = []
    for half in (size // 2, (size - 1) // 2):
        keys.append(range_hashes(hashes, first, first + half) + half.astype(np.uint64))
        keys.append(~range_hashes(hashes, end - half, end) - half.astype(np.uint64))
    return keys


def remove_near_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        min_words: int = 6, keep: tuple[str, ...] = ()) -> DataFrame:
    """Return (id, text, n_lines, n_removed) and the columns in `keep` per row of `docs`.

    A line goes if the corpus has an earlier one, by id and then place in the
    text, with the same words or with one word changed, added or left out.  Lines
    of fewer than `min_words` words may differ in one character instead, and those
    of fewer than `min_words` characters in none.  Blank lines always stay.  A null
    text gives an empty one without lines; a null id comes before all others; rows that are equal in id
    and text stand at the same place, so neither makes the other's lines go.
    Columns not in `keep` are not read.
    """
    work_dir(docs.sparkSession)  # sets a checkpoint folder where none is set
    rows = docs.select(F.col(id_col).alias("id"), F.hash(text_col).alias("digest"), F.col(text_col).alias("text"),
                       F.struct(F.lit(0).alias("none"), *keep).alias("rest"))
    place = [rows.schema["id"], T.StructField("digest", T.IntegerType()), T.StructField("line", T.IntegerType())]

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b for whole in batches for b in blocks(whole)):
            hashes, text, number, first, end = _units(words_of(batch["text"]), min_words)
            own = range_hashes(hashes, first, end)
            # a line that the block repeats tells its halves once
            _, once = np.unique(own, return_index=True)
            once = once[end[once] - first[once] >= min_words]
            halves = np.stack(_halves(hashes, first[once], end[once]), axis=1)
            sizes = np.zeros(len(own) + 1, dtype=np.int32)
            sizes[once + 1] = 4
            order = np.argsort(once, kind="stable")
            yield pa.RecordBatch.from_arrays(
                [batch["id"].take(pa.array(text)), batch["digest"].take(pa.array(text)), pa.array(number, pa.int32()),
                 pa.array(own.view(np.int64)),
                 pa.ListArray.from_arrays(pa.array(np.cumsum(sizes, dtype=np.int32)),
                                          pa.array(halves[order].ravel().view(np.int64)))],
                names=["id", "digest", "line", "hash", "halves"])

    def variants(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b for whole in batches for b in blocks(whole)):
            hashes, text, number, first, end = _units(words_of(batch["text"]), min_words)
            chosen = _at(text, number, batch["lines"])
            text, number, first, end = text[chosen], number[chosen], first[chosen], end[chosen]
            own = range_hashes(hashes, first, end)
            less, at = without_each(hashes, first, end)
            line = np.repeat(np.arange(len(first)), end - first)
            same_place = mix(less + (at - first[line] + 1).astype(np.uint64))
            line = np.concatenate((np.arange(len(first)), line, line))
            yield pa.RecordBatch.from_arrays(
                [batch["id"].take(pa.array(text[line])), batch["digest"].take(pa.array(text[line])),
                 pa.array(number[line], pa.int32()), pa.array(own[line].view(np.int64)),
                 pa.array(np.concatenate((own, less, same_place)).view(np.int64)),
                 pa.array(np.repeat([True, False, True], [len(own), len(less), len(less)]))],
                names=["id", "digest", "line", "hash", "variant", "whole"])

    def cleaned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b for whole in batches for b in blocks(whole)):
            kept, total, gone = [], [], []
            for text, lines in zip(batch["text"].to_pylist(), batch["lines"].to_pylist()):
                parts = text.split("\n") if text else []
                removed = set(lines or ())
                kept.append("\n".join([part for i, part in enumerate(parts) if i not in removed]) if removed else text or "")
                total.append(len(parts)), gone.append(len(removed))
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array(kept, pa.string()), pa.array(total, pa.int64()), pa.array(gone, pa.int64()),
                 batch["rest"]], names=["id", "text", "n_lines", "n_removed", "rest"])

    lines = rows.mapInArrow(hashed, T.StructType([*place, T.StructField("hash", T.LongType()),
                                                  T.StructField("halves", T.ArrayType(T.LongType()))])).checkpoint()
    earliest = lines.groupBy("hash").agg(F.min(F.struct("id", "digest", "line")).alias("earliest"))
    half = Window.partitionBy("half")
    near = (lines.select("hash", F.explode(F.array_distinct("halves")).alias("half"))
            .withColumn("others", F.min("hash").over(half) != F.max("hash").over(half))
            .where("others").select("hash").distinct().join(earliest, "hash").select("earliest.*"))
    variant = Window.partitionBy("variant")
    neighbours = (_with_lines(rows, near, "inner")
                  .mapInArrow(variants, T.StructType([*place, T.StructField("hash", T.LongType()),
                                                      T.StructField("variant", T.LongType()),
                                                      T.StructField("whole", T.BooleanType())]))
                  .select("hash", "variant", "whole", F.struct("id", "digest", "line").alias("at"))
                  .withColumn("any", F.min("at").over(variant))
                  .withColumn("whole_one", F.min(F.when(F.col("whole"), F.col("at"))).over(variant))
                  .withColumn("near", F.when(F.col("whole"), F.col("any")).otherwise(F.col("whole_one")))
                  .where("near < at").groupBy("hash").agg(F.min("near").alias("near")))
    stays = earliest.join(neighbours, "hash", "left").select("hash", F.least("earliest", "near").alias("stays"))
    gone = lines.drop("halves").join(stays, "hash").where(F.struct("id", "digest", "line") > F.col("stays"))
    return (_with_lines(rows, gone.select("id", "digest", "line"), "left")
            .mapInArrow(cleaned, T.StructType([rows.schema["id"], T.StructField("text", T.StringType()),
                                               T.StructField("n_lines", T.LongType()),
                                               T.StructField("n_removed", T.LongType()), rows.schema["rest"]]))
            .select(F.col("id").alias(id_col), "text", "n_lines", "n_removed", *(f"rest.{name}" for name in keep)))


def _at(text: np.ndarray, number: np.ndarray, wanted: pa.ListArray) -> np.ndarray:
    """Indices of the lines with the wanted numbers of each text."""
    owner = np.repeat(np.arange(len(wanted)), np.asarray(wanted.value_lengths()))
    return np.searchsorted((text << 32) + number, np.sort((owner << 32) + wanted.flatten().to_numpy()))


def _with_lines(rows: DataFrame, lines: DataFrame, how: str) -> DataFrame:
    """Documents with the list of their line numbers in `lines`."""
    lines = lines.groupBy(F.col("id").alias("of"), F.col("digest").alias("of_digest")).agg(F.collect_set("line").alias("lines"))
    return (rows.join(lines, F.col("id").eqNullSafe(F.col("of")) & (F.col("digest") == F.col("of_digest")), how)
            .select("id", "digest", "text", "rest", "lines"))
