"""Repeated passages: words covered by a word window that occurs more than once.

A window of `window` words is a repeat if the same words in the same order
begin at any other place of the corpus, in the same document or another one.
Every word that such a window covers is removed.

Hashing all windows would send one row per word through the shuffle.  Instead
only short anchors at the places of a difference cover are hashed first: a set
of residues modulo a period such that any two places, shifted together by less
than a period, both fall on it.  Two equal windows therefore share an anchor at
the same distance from their starts.  Anchors that occur once are dropped; those
left are extended to the full windows around them, which are then compared.

Hashes have 64 bits; an anchor and the window around it must both agree.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F, types as T

from reelpulse.llm.words import Words, blocks, mix, range_hashes, words_of

# Perfect difference covers: period -> residues whose differences give every residue.
COVERS = {
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
}


def cover_for(window: int) -> int:
    """The longest period that leaves an anchor of at least two fifths of the window."""
    fitting = [p for p in COVERS if window - p + 1 >= max(2, 0.4 * window)]
    if not fitting:
        raise ValueError("the window must have at least 10 words")
    return max(fitting)


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   window: int = 35) -> DataFrame:
    """Return (id, text, n_words, n_removed) per row of `docs`.

    `text` holds the words kept, joined by single blanks.  Windows are judged on
    the input, not on what is left after removal.  A null text has no words and
    gives an empty text; texts shorter than the window are kept whole; rows that
    occur twice count as two places, so their windows are repeats.  Ids may be
    null.  Other columns are not read.
    """
    period = cover_for(window)
    anchor = window - period + 1
    on_cover = np.isin(np.arange(period), COVERS[period])
    rows = docs.select(F.col(id_col).alias("id"), F.hash(text_col).alias("digest"),
                       F.col(text_col).alias("text"))

    def anchors(words: Words, _) -> tuple[np.ndarray, np.ndarray]:
        at = words.window_starts(anchor)
        at = at[on_cover[_places(words, at) % period]]
        return at, range_hashes(words.hashes(), at, at + anchor)

    def windows(words: Words, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        # a window has its anchor at most period - 1 words after its start
        near = _covered(words, batch, period - 1, 1)
        at = words.window_starts(window)
        at = at[near[at]]
        return at, range_hashes(words.hashes(), at, at + window)

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b for whole in batches for b in blocks(whole)):
            words = words_of(batch["text"])
            keep = ~_covered(words, batch, 0, window)
            sums = np.concatenate(([0], np.cumsum(keep)))
            n_kept = sums[words.first[1:]] - sums[words.first[:-1]]
            yield pa.RecordBatch.from_arrays(
                [batch["id"], joined(words, keep), pa.array(words.counts, pa.int64()),
                 pa.array(words.counts - n_kept, pa.int64())],
                names=["id", "text", "n_words", "n_removed"])

    candidates = _with_marks(rows, _repeated(rows, anchors, period - 1, 1))
    repeats = _repeated(candidates, windows, 0, window)
    id_type = rows.schema["id"].dataType
    return (_with_marks(rows, repeats)
            .mapInArrow(kept, T.StructType([T.StructField("id", id_type), T.StructField("text", T.StringType()),
                                            T.StructField("n_words", T.LongType()),
                                            T.StructField("n_removed", T.LongType())]))
            .withColumnRenamed("id", id_col))


def _places(words: Words, at: np.ndarray) -> np.ndarray:
    """Place within its text of each word index."""
    return at - words.first[np.searchsorted(words.first, at, side="right") - 1]


def _covered(words: Words, batch: pa.RecordBatch, back: int, ahead: int) -> np.ndarray:
    """True for each word in a marked range, or from `back` before to `ahead` after a marked place."""
    size = len(words.starts) + 1
    steps = np.zeros(size, dtype=np.int64)

    def add(column: str, index: int | None, sign: int, shift: int, limit: np.ndarray) -> None:
        lists = batch[column]
        values = lists.flatten().to_numpy(zero_copy_only=False)
        owner = np.repeat(np.arange(len(lists)), _lengths(lists))
        if index is not None:
            values, owner = values[index::2], owner[index::2]
        at = np.clip(words.first[owner] + values + shift, words.first[owner], limit[owner])
        steps[:] += sign * np.bincount(at, minlength=size)

    ends = words.first[1:]
    add("places", None, 1, -back, ends)
    add("places", None, -1, ahead, ends)
    add("ranges", 0, 1, 0, ends)
    add("ranges", 1, -1, 0, ends)
    return np.cumsum(steps)[:-1] > 0


def _lengths(lists: pa.ListArray) -> np.ndarray:
    return np.asarray(lists.value_lengths().fill_null(0))


def _repeated(rows: DataFrame, hashes: Callable, back: int, ahead: int) -> DataFrame:
    """Per document, the places whose hash occurs more than once in the corpus.

    What repeats within a block of documents is known there to be a repeat: its
    places go straight to their document as ranges of words, and one row tells
    the rest of the corpus of the hash.  So a passage that a large share of the
    documents holds sends few rows to the task that compares its hash.
    """
    id_type = rows.schema["id"].dataType

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b for whole in batches for b in blocks(whole)):
            words = words_of(batch["text"])
            at, found = hashes(words, batch)
            distinct, which, counts = np.unique(found, return_inverse=True, return_counts=True)
            once = counts[which] == 1
            text = np.searchsorted(words.first, at, side="right") - 1
            single, owner = at[once], text[once]
            spread = distinct[counts > 1]
            held, ranges = _merged(words, at[~once], text[~once], back, ahead)
            n = len(spread)
            where = pa.array(np.concatenate((owner, np.zeros(n, dtype=np.int64), held)),
                             mask=np.repeat([False, True, False], [len(owner), n, len(held)]))
            any_hash = found[~once][np.searchsorted(text[~once], held)]  # ranges may go to any task
            key = np.concatenate((found[once], spread, mix(any_hash))).view(np.int64)
            weight = np.repeat(np.array([1, 2, 0], dtype=np.int32), [len(owner), n, len(held)])
            place = pa.array(np.concatenate((single - words.first[owner], np.zeros(n + len(held), dtype=np.int64))),
                             pa.int32(), mask=weight != 1)
            none = pa.nulls(len(owner) + n, pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays(
                [batch["id"].take(where), batch["digest"].take(where), pa.array(key), place, pa.array(weight),
                 pa.concat_arrays([none, ranges])],
                names=["id", "digest", "hash", "place", "weight", "ranges"])

    seen = rows.mapInArrow(emit, T.StructType([
        T.StructField("id", id_type), T.StructField("digest", T.IntegerType()), T.StructField("hash", T.LongType()),
        T.StructField("place", T.IntegerType()), T.StructField("weight", T.IntegerType()),
        T.StructField("ranges", T.ArrayType(T.IntegerType()))]))
    weight: Column = F.sum("weight").over(Window.partitionBy("hash"))
    return (seen.withColumn("times", weight)
            .where("ranges is not null or (place is not null and times > 1)")
            .groupBy("id", "digest")
            .agg(F.collect_list("place").alias("places"), F.flatten(F.collect_list("ranges")).alias("ranges")))


def _merged(words: Words, at: np.ndarray, text: np.ndarray, back: int, ahead: int) -> tuple[np.ndarray, pa.Array]:
    """Texts with marked places, and for each the joined ranges [start, end) around these."""
    low = np.maximum(at - back, words.first[text])
    high = np.minimum(at + ahead, words.first[text + 1])
    new = np.ones(len(at), dtype=bool)
    new[1:] = (text[1:] != text[:-1]) | (low[1:] > high[:-1])
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(at)) - 1 if len(at) else first
    owner = text[first]
    pairs = np.stack((low[first], high[last]), axis=1) - words.first[owner][:, None]
    held, counts = np.unique(owner, return_counts=True)
    offsets = np.concatenate(([0], np.cumsum(counts * 2))).astype(np.int32)
    return held, pa.ListArray.from_arrays(pa.array(offsets), pa.array(pairs.ravel().astype(np.int32)))


def _with_marks(rows: DataFrame, marks: DataFrame) -> DataFrame:
    marks = marks.select(F.col("id").alias("marked"), F.col("digest").alias("of"), "places", "ranges")
    return (rows.join(marks, F.col("id").eqNullSafe(F.col("marked")) & (F.col("digest") == F.col("of")), "left")
            .select("id", "digest", "text", "places", "ranges"))


def joined(words: Words, keep: np.ndarray) -> pa.Array:
    """The kept words of each text, joined by single blanks."""
    chosen = np.flatnonzero(keep)
    text = np.searchsorted(words.first, chosen, side="right") - 1
    more = np.zeros(len(chosen), dtype=bool)
    more[:-1] = text[1:] == text[:-1]
    steps = np.zeros(len(words.data) + 2, dtype=np.int8)
    ends = words.ends[chosen] + more  # with the separator after the word
    steps[words.starts[chosen]] += 1
    steps[ends] -= 1
    taken = np.cumsum(steps, dtype=np.int8)[:len(words.data)] > 0
    data = words.data.copy()
    data[words.ends[chosen][more]] = 32
    sizes = np.bincount(text, weights=ends - words.starts[chosen], minlength=len(words.first) - 1).astype(np.int64)
    offsets = np.concatenate(([0], np.cumsum(sizes))).astype(np.int32)
    return pa.StringArray.from_buffers(len(sizes), pa.py_buffer(offsets), pa.py_buffer(data[taken]))
