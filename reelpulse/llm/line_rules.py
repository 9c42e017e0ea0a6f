"""Quality rules: clean a text line by line, then judge what is left.

Each line is held against rules for punctuation, navigation and boilerplate.
Lines that fail go; a document that loses too large a share of its text with
them is rejected as a whole.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T

from reelpulse.llm.words import byte_hashes, mix, range_hashes, text_blocks, words_of

SYMBOLS = b"#*$%&|<>"

# Phrases of notices that sites repeat under every text.
BOILERPLATE = (
    "all rights reserved", "accept cookies", "cookie policy", "privacy policy", "terms of service", "terms of use",
    "enable javascript", "javascript is disabled", "subscribe to our newsletter", "sign up for our newsletter",
    "click here", "read more", "share this", "follow us on", "skip to content", "back to top", "lorem ipsum",
)
_NOTICE = re.compile("|".join(map(re.escape, BOILERPLATE)).encode())


@dataclass(frozen=True)
class Rules:
    """Limits per line, and the share of a text that may go with failing lines."""

    max_symbols: float = 0.05     # symbols among the characters of the words
    max_exclaims: float = 0.3     # exclamation marks and question marks per word
    max_separators: float = 0.2   # words that are a bare separator such as |
    max_stutter: float = 0.3      # words that only repeat the word before them
    long_line: int = 60           # a line of so many words needs a stop somewhere
    max_loss: float = 0.4         # share of a text's characters in removed lines
    min_words: int = 10
    max_repeated: float = 0.2     # share of words in five-word windows found twice or more


RESULT = T.StructType([
    T.StructField("text", T.StringType()), T.StructField("n_words", T.LongType()),
    T.StructField("word_chars", T.LongType()), T.StructField("n_symbols", T.LongType()),
    T.StructField("n_dup_lines", T.LongType()), T.StructField("n_repeat_words", T.LongType()),
    T.StructField("n_lines", T.LongType()), T.StructField("n_removed_lines", T.LongType()),
    T.StructField("base_failed", T.BooleanType()), T.StructField("kept", T.BooleanType())])


def clean_lines(docs: DataFrame, text_col: str = "text", into: str = "cleaned", rules: Rules = Rules()) -> DataFrame:
    """Add the struct column `into` (see RESULT) to each row of `docs`.

    `text` is what the line rules leave; the counts are of the whole input text.
    `base_failed` marks too short and too repetitive texts; `kept` is false for
    these and for texts that lose more than `max_loss` of their characters.
    Null and empty texts have no words, so they fail.  A column of the name
    `into` is replaced; all others stay as they are.
    """
    judged = F.arrow_udf(lambda texts: _in_blocks(texts, rules), RESULT)
    return docs.withColumn(into, judged(F.col(text_col)))


def _in_blocks(texts: pa.Array, rules: Rules) -> pa.Array:
    return pa.concat_arrays([_judge(block, rules) for block in text_blocks(texts)] or [_judge(texts, rules)])


def _judge(texts: pa.Array, rules: Rules) -> pa.Array:
    words = words_of(texts)
    data, offsets = words.data, words.texts
    n_texts, n_words = len(offsets) - 1, words.counts

    def running(flags: np.ndarray) -> np.ndarray:
        return np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))

    steps = np.zeros(len(data) + 1, dtype=np.int8)
    steps[words.starts] += 1
    steps[words.ends] -= 1
    letters = running((np.cumsum(steps[:-1], dtype=np.int8) > 0) & ((data & 0xC0) != 0x80))
    symbols = running(np.isin(data, np.frombuffer(SYMBOLS, dtype=np.uint8)))

    # lines, as byte ranges without their line feed
    feeds = np.flatnonzero(data == 10)
    starts = np.union1d(feeds + 1, offsets[:-1])
    starts = starts[starts <= len(data)]
    ends = np.append(starts[1:], len(data))
    ends = ends - np.isin(ends - 1, feeds)
    ends = np.maximum(ends, starts)
    first = np.searchsorted(words.starts, starts)
    in_line = np.searchsorted(words.starts, ends) - first
    filled = in_line > 0
    starts, ends, first, in_line = starts[filled], ends[filled], first[filled], in_line[filled]
    text = np.searchsorted(words.first, first, side="right") - 1

    same = byte_hashes(data, starts, ends) ^ mix(text.astype(np.uint64))
    _, earliest = np.unique(same, return_index=True)
    again = np.ones(len(starts), dtype=bool)
    again[earliest] = False

    at = words.window_starts(5)
    owner = np.searchsorted(words.first, at, side="right") - 1
    hashes = words.hashes()
    window = range_hashes(hashes, at, at + 5) ^ mix(owner.astype(np.uint64))
    _, which, times = np.unique(window, return_inverse=True, return_counts=True)
    spread = np.zeros(len(words.starts) + 1, dtype=np.int8)
    found = at[times[which] > 1]
    spread[found] += 1
    spread[found + 5] -= 1
    repeated = running(np.cumsum(spread[:-1], dtype=np.int8) > 0)

    chars = letters[ends] - letters[starts]
    bare = (words.ends - words.starts == 1) & np.isin(data[words.starts], np.frombuffer(b"|>/-*", dtype=np.uint8))
    separators = running(bare)
    stutter = np.zeros(len(hashes), dtype=bool)
    stutter[1:] = hashes[1:] == hashes[:-1]
    stutters = running(stutter)
    exclaims = running((data == ord("!")) | (data == ord("?")))
    stops = running(np.isin(data, np.frombuffer(b".!?:;", dtype=np.uint8)))
    bad = ((symbols[ends] - symbols[starts] > rules.max_symbols * chars)
           | (exclaims[ends] - exclaims[starts] > np.maximum(1, rules.max_exclaims * in_line))
           | (separators[first + in_line] - separators[first] > rules.max_separators * in_line)
           | (stutters[first + in_line] - stutters[first] > rules.max_stutter * in_line)
           | ((in_line >= rules.long_line) & (stops[ends] == stops[starts])))
    low = data.tobytes().lower()
    for begin, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        for notice in _NOTICE.finditer(low, begin, end):
            line = int(np.searchsorted(starts, notice.start(), side="right")) - 1
            bad[line] |= in_line[line] <= rules.long_line

    word_chars = letters[offsets[1:]] - letters[offsets[:-1]]
    lost = np.bincount(text, weights=chars * bad, minlength=n_texts)
    n_repeat = repeated[words.first[1:]] - repeated[words.first[:-1]]
    failed = (n_words < rules.min_words) | (n_repeat > rules.max_repeated * n_words + 1e-9)
    kept = ~failed & (lost <= rules.max_loss * word_chars)

    def per_text(lines: np.ndarray) -> pa.Array:
        return pa.array(np.bincount(text, weights=lines, minlength=n_texts).astype(np.int64))

    return pa.StructArray.from_arrays([
        _lines_left(data, starts[~bad], ends[~bad], text[~bad], n_texts), pa.array(n_words, pa.int64()),
        pa.array(word_chars), pa.array(symbols[offsets[1:]] - symbols[offsets[:-1]]), per_text(again),
        pa.array(n_repeat), per_text(np.ones(len(bad))), per_text(bad), pa.array(failed), pa.array(kept),
    ], names=[f.name for f in RESULT])


def _lines_left(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, text: np.ndarray, n_texts: int) -> pa.Array:
    """The given lines of each text, joined by line feeds."""
    raw = data.tobytes()
    lines: list[list[bytes]] = [[] for _ in range(n_texts)]
    for a, b, t in zip(starts.tolist(), ends.tolist(), text.tolist()):
        lines[t].append(raw[a:b])
    return pa.array([b"\n".join(x) for x in lines], pa.binary()).cast(pa.string())
