"""Benchmark contamination: documents that hold benchmark texts, re-parameterised ones included.

Texts are first made into templates: numbers, names and units become typed
placeholders, so a question asked again with other values has the same template.
Windows of template words are joined by hash, once with names as placeholders and
once with names as words, as a copy in capitals or small letters shows no names.
Matches at neighbouring distances between document and item belong together, so
added or lost words don't part a copy.  They count if most placeholders agree on
what each value of the item became, or if a long run is copied word for word.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F, types as T

from reelpulse.llm.words import Words, blocks, byte_hashes, range_hashes, words_of

UNITS = ("mm cm m km in ft yd mi mg g kg t lb oz ml cl l s sec min h hr hrs ms kb mb gb tb hz khz mhz ghz w kw mw v a "
         "metre metres meter meters kilometre kilometres kilometer kilometers mile miles inch inches foot feet yard yards "
         "gram grams kilogram kilograms pound pounds ounce ounces litre litres liter liters gallon gallons second seconds "
         "minute minutes hour hours day days week weeks month months year years dollar dollars euro euros cent cents "
         "percent degree degrees").split()

NUMBER, NAME, UNIT = (np.uint64(k) for k in (1, 2, 3))
BLOCK_WINDOWS = 2_000_000  # benchmark windows looked up in one pass over the documents (16 MB of hashes)


def _flags(*ranges: tuple[int, int]) -> np.ndarray:
    flags = np.zeros(256, dtype=bool)
    for low, high in ranges:
        flags[low:high + 1] = True
    return flags


_UPPER, _DIGIT = _flags((65, 90)), _flags((48, 57))
_LETTER = _flags((65, 90), (97, 122), (128, 255))


def _folded(texts: pa.Array) -> pa.Array:
    """The texts without case: capitals first, as several small letters can share one."""
    return pc.utf8_lower(pc.utf8_upper(pc.replace_substring(pc.replace_substring(texts, "ß", "ss"), "ẞ", "ss")))


def _solid(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte ranges of the words without the signs around them, and which words have letters or digits."""
    solid = np.flatnonzero(_LETTER[words.data] | _DIGIT[words.data])
    low, high = np.searchsorted(solid, words.starts), np.searchsorted(solid, words.ends)
    filled = high > low
    return solid[low[filled]], solid[high[filled] - 1] + 1, filled


def _hash_words(words: list[str]) -> np.ndarray:
    found = words_of(pa.array([" ".join(words)]))
    return found.hashes()


def templates(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Template hash and value hash of each word, and per text the index of its first word (and the end).

    Case and signs around a word don't count; words without letters or digits are
    left out.  A capitalised word is a name unless it begins a sentence.
    """
    words, folded = words_of(texts), words_of(_folded(texts))
    data = words.data
    starts, ends, filled = _solid(words)
    first = np.concatenate(([0], np.cumsum(filled)))[words.first]
    value = byte_hashes(folded.data, *_solid(folded)[:2])
    letters = np.concatenate(([0], np.cumsum(_LETTER[data])))
    kind = value.copy()
    kind[np.isin(value, _hash_words(UNITS))] = UNIT
    # a sentence begins after a word with a stop and at a new line
    stops = np.concatenate(([0], np.cumsum(np.isin(data, np.frombuffer(b".!?:\n", dtype=np.uint8)))))
    inner = np.zeros(len(starts), dtype=bool)
    inner[1:] = stops[starts[1:]] == stops[ends[:-1]]
    inner[first[:-1][np.diff(first) > 0]] = False
    second = np.minimum(starts + 1, len(data) - 1)
    name = inner & _UPPER[data[starts]] & ~_UPPER[data[second]] & (ends - starts > 1)
    kind[name] = NAME
    kind[letters[ends] == letters[starts]] = NUMBER
    return kind, value, first


def _windows(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Window hashes with their text, place in it and overall, and the template and value of all words.

    Windows with names come twice; the second time, from a second row of all words
    on, their names are words.
    """
    kind, value, first = templates(texts)
    text = np.repeat(np.arange(len(texts)), np.diff(first))
    at = np.flatnonzero(np.arange(len(kind)) + size <= first[text + 1]) if len(kind) else np.zeros(0, dtype=np.int64)
    names = np.concatenate(([0], np.cumsum(kind == NAME)))
    named = at[names[at + size] > names[at]]
    both = np.concatenate((kind, np.where(kind == NAME, value, kind)))
    place = np.concatenate((at, named))
    at = np.concatenate((at, named + len(kind)))
    text = text[place]
    return range_hashes(both, at, at + size), text, place - first[text], at, both, np.concatenate((value, value))


def _slots(at: np.ndarray, size: int, kind: np.ndarray, value: np.ndarray) -> pa.Array:
    """The values in the placeholders of each window."""
    words = at[:, None] + np.arange(size)
    held = kind[words] <= UNIT
    offsets = np.concatenate(([0], np.cumsum(held.sum(axis=1)))).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(value[words][held].view(np.int64)))


def _agreement(theirs: pa.Array, ours: pa.Array) -> float:
    """Share of placeholders that hold what their item's value became most often."""
    pairs = Counter(zip(theirs.flatten().to_pylist(), ours.flatten().to_pylist()))
    most: dict[int, int] = {}
    for (value, _), times in pairs.items():
        most[value] = max(times, most.get(value, 0))
    return sum(most.values()) / pairs.total() if pairs else 1.0


def _longest_run(start: np.ndarray, place: np.ndarray) -> int:
    """The most windows that follow each other in both texts."""
    found = np.unique(np.stack((start, place), axis=1), axis=0)
    breaks = np.flatnonzero((np.diff(found[:, 0]) != 0) | (np.diff(found[:, 1]) != 1)) + 1
    return int(np.diff(np.concatenate(([0], breaks, [len(found)]))).max()) if len(found) else 0


def leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          item_col: str = "item_id", item_text_col: str = "text", window: int = 8,
          min_share: float = 0.5, min_run: int = 20) -> DataFrame:
    """Return (id, item, start, matched, share) for each benchmark item found in a document.

    `start` is the word of the document where the item would begin, `matched` the
    number of its windows found there and `share` their part of all its windows:
    at least `min_share`, or less if `min_run` words in a row are the same.  An item that occurs twice in a document gives two rows.
    Null texts hold nothing; items of fewer than `window` words are too short to
    tell and match nothing; rows of either table that occur twice match twice.
    """
    def item_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b for whole in batches for b in blocks(whole)):
            hashes, text, place, at, kind, value = _windows(batch["text"], window)
            total = np.bincount(text[at < len(kind) // 2], minlength=len(batch))[text]
            yield pa.RecordBatch.from_arrays(
                [batch["item"].take(pa.array(text)), pa.array(hashes.view(np.int64)), pa.array(place),
                 pa.array(total), _slots(at, window, kind, value)], names=["item", "hash", "place", "total", "theirs"])

    items = benchmark.select(F.col(item_col).alias("item"), F.col(item_text_col).alias("text"))
    known = items.mapInArrow(item_windows, T.StructType([
        items.schema["item"], T.StructField("hash", T.LongType()), T.StructField("place", T.LongType()),
        T.StructField("total", T.LongType()), T.StructField("theirs", T.ArrayType(T.LongType()))]))
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("digest"), F.col(text_col).alias("text"))
    found = None
    for hashes in _hash_blocks(known):
        part = _candidates(rows, hashes, window)
        found = part if found is None else found.union(part)
    if found is None:
        found = _candidates(rows, np.zeros(0, dtype=np.uint64), window)

    def occurrences(matches: pa.Table) -> pa.Table:
        matches = matches.combine_chunks()
        at, place, total = (matches[name].to_numpy() for name in ("at", "place", "total"))
        same = matches["same"].to_numpy()
        order = np.argsort(at - place, kind="stable")
        start = (at - place)[order]
        rows = []
        for part in np.split(order, np.flatnonzero(np.diff(start) > total[order][1:] // 2) + 1):
            matched, exact = len(np.unique(place[part])), part[same[part]]
            share = matched / total[part[0]]
            chosen = matches.take(pa.array(part)) if share >= min_share else None
            if chosen and _agreement(chosen["theirs"].combine_chunks(), chosen["ours"].combine_chunks()) >= 0.5 \
                    or _longest_run((at - place)[exact], place[exact]) + window > max(min_run, window):
                begin = part[np.argmin(at[part])]
                rows.append((begin, at[begin] - place[begin], matched, share))
        begin, start, matched, share = zip(*rows) if rows else ((), (), (), ())
        which = matches.take(pa.array(begin, pa.int64()))
        return pa.table([which["id"], which["item"], pa.array(start, pa.int64()), pa.array(matched, pa.int64()),
                         pa.array(share, pa.float64())], names=["id", "item", "start", "matched", "share"])

    return (found.join(known, "hash").withColumn("same", F.col("theirs") == F.col("ours"))
            .groupBy("id", "digest", "item")
            .applyInArrow(occurrences, T.StructType([
                rows.schema["id"], items.schema["item"], T.StructField("start", T.LongType()),
                T.StructField("matched", T.LongType()), T.StructField("share", T.DoubleType())]))
            .select(F.col("id").alias(id_col), F.col("item").alias(item_col), "start", "matched", "share"))


def _hash_blocks(known: DataFrame) -> Iterator[np.ndarray]:
    """The benchmark's window hashes, sorted within blocks of bounded size."""
    block: list[np.ndarray] = []
    for row in (known.select("hash").distinct()
                .groupBy(F.pmod("hash", F.lit(1024)).alias("part")).agg(F.collect_list("hash").alias("hashes"))
                .toLocalIterator()):
        block.append(np.array(row.hashes, dtype=np.int64).view(np.uint64))
        if sum(map(len, block)) >= BLOCK_WINDOWS:
            yield np.sort(np.concatenate(block))
            block = []
    if block:
        yield np.sort(np.concatenate(block))


def _candidates(rows: DataFrame, hashes: np.ndarray, window: int) -> DataFrame:
    """The documents' windows (id, digest, at, hash, ours) whose hash is among the given ones."""
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b for whole in batches for b in blocks(whole)):
            found, text, place, at, kind, value = _windows(batch["text"], window)
            hit = np.zeros(len(found), dtype=bool)
            if len(hashes):
                hit = hashes[np.minimum(np.searchsorted(hashes, found), len(hashes) - 1)] == found
            text, place, at, found = text[hit], place[hit], at[hit], found[hit]
            yield pa.RecordBatch.from_arrays(
                [batch["id"].take(pa.array(text)), batch["digest"].take(pa.array(text)), pa.array(place),
                 pa.array(found.view(np.int64)), _slots(at, window, kind, value)],
                names=["id", "digest", "at", "hash", "ours"])

    return rows.mapInArrow(emit, T.StructType([
        rows.schema["id"], T.StructField("digest", T.LongType()), T.StructField("at", T.LongType()),
        T.StructField("hash", T.LongType()), T.StructField("ours", T.ArrayType(T.LongType()))]))
