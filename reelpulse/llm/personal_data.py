"""Personal data: e-mail addresses, IP addresses, card and phone numbers in texts.

Strict patterns find the well-formed ones.  A linear-chain conditional random
field over word shapes adds what only looks like them: it is trained on a small
table of labelled texts, and Viterbi finds each line's best labels in numpy
batches.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T

from reelpulse.llm.words import Words, text_blocks, words_of

KINDS = ("email", "ip", "card", "phone")
LABELS = len(KINDS) + 1  # label 0: none of them

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

SPANS = T.ArrayType(T.StructType([
    T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()),
    T.StructField("end", T.LongType()), T.StructField("by_pattern", T.BooleanType())]))
_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()),
                             ("by_pattern", pa.bool_())]))

Span = tuple[int, int, int]  # kind, start and end in code points

# Forms that the patterns miss, and numbers that are nothing personal.  All are made up.
LABELLED = (
    "Reach me under [phone:(0151) 555-0134] after six.", "Tel.: [phone:(030) 555-0188]", "Fax [phone:(040) 555-0112] or mail",
    "phone [phone:(212) 555-0147] ext. 3", "call [phone:(415) 555-0199]", "mobile: [phone:(0170) 555-0166], evenings only",
    "Call [phone:555-0142] or [phone:555-0143] today.", "her number is [phone:555-0175]", "ring [phone:555-0120] twice",
    "paid with [card:4111.1111.1111.1111] in May", "card no. [card:5500.0000.0000.0004]", "Visa [card:4012.8888.8888.1881].",
    "the card [card:6011.0000.0000.0004] expired", "charged to [card:3530.1113.3330.0000] yesterday",
    "write to [email:ada@localhost] for help", "mail [email:root@backup] first", "ask [email:bob@intranet], not me",
    "sent from [email:team@office] on Monday", "admin is [email:joe@server]",
    "In 1998 there were 12 of them, 3.5 percent more.", "It costs 1,299.00 or 45.50 a month.", "pages 110-112 and 7-9",
    "on 2024-03-01 at 10:15 we left", "version 2.10.3 of 14 May", "chapter 3 (of 12) ends here", "rooms 12-14, floor 3",
    "score 4-2 after 90 minutes", "see section 4.1.2 (page 33)", "about 1500 people (in 2019) came",
)


def _luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def by_pattern(text: str) -> list[Span]:
    """Well-formed data, leftmost first within each kind; what fails a check is dropped."""
    found = []
    end, at = 0, text.find("@")
    while at >= 0:  # every match holds an @; look for its start from there
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        match = _EMAIL.match(text, start) if start < at else None
        if match:
            found.append((0, *match.span()))
            end = match.end()
        at = text.find("@", max(at + 1, end))
    found += [(1, *m.span()) for m in _IP.finditer(text)
              if all(len(part) <= 3 and int(part or 0) <= 255 for part in (x.lstrip("0") for x in m.group().split(".")))]
    for m in _CARD.finditer(text):
        digits = m.group().replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and _luhn(digits):
            found.append((2, *m.span()))
    found += [(3, *m.span()) for m in _PHONE.finditer(text) if 9 <= sum(map(str.isdigit, m.group())) <= 15]
    return found


def _shapes(words: Words) -> np.ndarray:
    """A number for each word's shape: how many digits, dots and letters, and which signs it has."""
    data = words.data

    def count(flags: np.ndarray) -> np.ndarray:
        sums = np.zeros(len(data) + 1, dtype=np.int32)
        np.cumsum(flags, out=sums[1:])
        return sums[words.ends] - sums[words.starts]

    digits = np.searchsorted([1, 2, 4, 8, 13, 20], count((data >= 48) & (data <= 57)), side="right")
    dots = np.minimum(count(data == 46), 4)
    letters = count(((data | 32) >= 97) & ((data | 32) <= 122) | (data >= 128)) > 0
    signs = [count(np.isin(data, np.frombuffer(some, dtype=np.uint8))) > 0 for some in (b"@", b"+()", b"-")]
    shape = digits * 5 + dots
    for flag in (letters, *signs):
        shape = shape * 2 + flag
    return shape


SHAPES = 7 * 5 * 16


@dataclass(frozen=True)
class Model:
    emissions: np.ndarray    # (3, SHAPES + 1, LABELS): for the shapes of the word before, the word, and the one after
    transitions: np.ndarray  # (LABELS, LABELS)


def _chains(words: Words) -> np.ndarray:
    """True for each word that begins a line."""
    feeds = np.concatenate(([0], np.cumsum(words.data == 10)))
    first = np.zeros(len(words.starts), dtype=bool)
    first[1:] = feeds[words.starts[1:]] != feeds[words.starts[:-1]]
    first[words.first[:-1][words.counts > 0]] = True
    return first


def _around(shapes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Shapes of the word before, the word and the word after; SHAPES beyond the line."""
    last = np.append(first[1:], True) if len(first) else first
    before, after = np.full_like(shapes, SHAPES), np.full_like(shapes, SHAPES)
    before[1:] = np.where(first[1:], SHAPES, shapes[:-1])
    after[:-1] = np.where(last[:-1], SHAPES, shapes[1:])
    return np.stack((before, shapes, after))


def train(texts: list[str], spans: list[list[Span]], reach: int = 8, steps: int = 80) -> Model:
    """Fit the field to labelled texts by gradient ascent on the conditional likelihood.

    Each labelled word trains with the `reach` words around it in its line; as
    many stretches without labels are added.  Without any labelled word the
    model finds nothing.
    """
    words = words_of(pa.array(texts, pa.string()))
    starts, first = words.starts, _chains(words)
    characters = np.concatenate(([0], np.cumsum((words.data & 0xC0) != 0x80)))
    label = np.zeros(len(starts), dtype=np.int64)
    for i, found in enumerate(spans):
        low, high = words.first[i], words.first[i + 1]
        at = characters[words.ends[low:high]] - characters[words.texts[i]]
        begin = characters[starts[low:high]] - characters[words.texts[i]]
        for kind, a, b in found:
            label[low:high][(at > a) & (begin < b)] = kind + 1
    around = _around(_shapes(words), first)
    line = np.cumsum(first)
    known = np.flatnonzero(label)
    other = np.random.default_rng(3).permutation(len(label))[:len(known) + 200]
    centres = np.concatenate((known, other))
    model = Model(np.zeros((3, SHAPES + 1, LABELS)), np.zeros((LABELS, LABELS)))
    if not len(known):
        model.emissions[1, :, 0] = 50
        return model
    at = centres[:, None] + np.arange(-reach, reach + 1)
    inside = (at >= 0) & (at < len(label))
    at = np.clip(at, 0, len(label) - 1)
    inside &= line[at] == line[centres][:, None]
    # a stretch begins at its first word inside the line
    order = np.argsort(~inside, axis=1, kind="stable")
    at, inside = np.take_along_axis(at, order, 1), np.take_along_axis(inside, order, 1)
    x, y = around[:, at], label[at]
    e, t = model.emissions, model.transitions
    squares = [np.full_like(e, 1e-8), np.full_like(t, 1e-8)]
    for _ in range(steps):
        for weights, gradient, past in zip((e, t), _gradient(e, t, x, y, inside), squares):
            gradient = gradient / len(at) - 1e-4 * weights
            past += gradient ** 2
            weights += 0.5 * gradient / np.sqrt(past)
    return model


def _gradient(e, t, x, y, inside):
    """Observed less expected counts of the features, by forward and backward sums."""
    score = e[0][x[0]] + e[1][x[1]] + e[2][x[2]]
    n, length, _ = score.shape
    forward, backward = np.zeros_like(score), np.zeros_like(score)

    def add(a, axis):
        top = a.max(axis=axis, keepdims=True)
        return np.log(np.exp(a - top).sum(axis=axis)) + top.squeeze(axis)

    forward[:, 0] = score[:, 0]
    for k in range(1, length):
        step = add(forward[:, k - 1, :, None] + t, axis=1) + score[:, k]
        forward[:, k] = np.where(inside[:, k, None], step, forward[:, k - 1])
    for k in range(length - 2, -1, -1):
        step = add(t + (score[:, k + 1] + backward[:, k + 1])[:, None, :], axis=2)
        backward[:, k] = np.where(inside[:, k + 1, None], step, 0)
    total = add(forward[:, -1], axis=1)[:, None, None]
    labels = np.eye(LABELS)[y]
    over = np.where(inside[..., None], labels - np.exp(forward + backward - total), 0).reshape(-1, LABELS)
    emissions = np.zeros_like(e)
    for part in range(3):
        for k in range(LABELS):
            emissions[part, :, k] = np.bincount(x[part].ravel(), weights=over[:, k], minlength=SHAPES + 1)
    pairs = inside[:, 1:, None, None]
    joint = np.exp(forward[:, :-1, :, None] + t + (score[:, 1:] + backward[:, 1:])[:, :, None, :] - total[..., None])
    seen = labels[:, :-1, :, None] * labels[:, 1:, None, :]
    return emissions, np.where(pairs, seen - joint, 0).sum(axis=(0, 1))


def decode(model: Model, words: Words) -> np.ndarray:
    """The best label of each word, by Viterbi along each line.

    Where no choice of neighbours can make up for the lead of label 0, the word
    has it for certain and the line splits there.  What remains are short
    stretches, which are decoded side by side.
    """
    first = _chains(words)
    x = _around(_shapes(words), first)
    e, t = model.emissions, model.transitions
    labels = np.zeros(len(first), dtype=np.int8)
    gain = max(0.0, max(np.max(t[:, k] - t[:, 0]) + np.max(t[k] - t[0]) for k in range(1, LABELS)),
               max(max(np.max(t[:, k] - t[:, 0]), np.max(t[k] - t[0])) for k in range(1, LABELS)))
    lead = [part[:, :1] - part for part in e]  # per shape, the lead of label 0 over each label
    open_ = np.min(lead[0][x[0], 1:] + lead[1][x[1], 1:] + lead[2][x[2], 1:], axis=1) <= gain \
        if len(first) else np.zeros(0, dtype=bool)
    at = np.flatnonzero(open_)
    if not len(at):
        return labels
    begins = np.ones(len(at), dtype=bool)
    begins[1:] = (np.diff(at) > 1) | first[at[1:]]
    head = np.flatnonzero(begins)
    sizes = np.diff(np.append(head, len(at)))
    start, stop = at[head], at[head] + sizes
    ends_line = np.append(first, True)[stop]
    order = np.argsort(-sizes, kind="stable")
    start, sizes, ends_line = start[order], sizes[order], ends_line[order]
    score = e[0][x[0][start]] + e[1][x[1][start]] + e[2][x[2][start]]
    best = score + np.where(first[start][:, None], 0, t[0])
    back = []
    for k in range(1, sizes[0]):
        live = int(np.searchsorted(-sizes, -k, side="left"))  # stretches longer than k words
        i = start[:live] + k
        ways = best[:live, :, None] + t
        back.append(np.argmax(ways, axis=1).astype(np.int8))
        best[:live] = np.max(ways, axis=1) + e[0][x[0][i]] + e[1][x[1][i]] + e[2][x[2][i]]
    state = np.argmax(best + np.where(ends_line[:, None], 0, t[:, 0]), axis=1)
    labels[start + sizes - 1] = state
    for k in range(sizes[0] - 1, 0, -1):
        live = len(back[k - 1])
        state[:live] = back[k - 1][np.arange(live), state[:live]]
        labels[start[:live] + k - 1] = state[:live]
    return labels


def find(docs: DataFrame, model: Model, text_col: str = "text", into: str = "personal") -> DataFrame:
    """Add the array column `into` of spans (kind, start, end, by_pattern), by kind and start.

    Offsets count code points of the whole text; ends are exclusive.  Spans of
    the field that touch one of a pattern are left out.  Null and empty texts
    have none.  An existing column `into` is replaced.
    """
    def found(texts: pa.Array) -> pa.Array:
        parts = [pa.array(_spans(block, model), _SPANS) for block in text_blocks(texts)]
        return pa.concat_arrays(parts) if parts else pa.array([], _SPANS)

    return docs.withColumn(into, F.arrow_udf(found, SPANS)(F.col(text_col)))


def _spans(texts: pa.Array, model: Model) -> list[list[dict]]:
    words = words_of(texts)
    data = words.data
    marks = np.concatenate(([0], np.cumsum(((data >= 48) & (data <= 57)) | (data == 64))))
    labels = decode(model, words)
    some = marks[words.texts[1:]] > marks[words.texts[:-1]]
    some[np.searchsorted(words.first, np.flatnonzero(labels), side="right") - 1] = True
    out: list[list[dict]] = [[] for _ in range(len(texts))]
    for i in np.flatnonzero(some).tolist():
        text = texts[i].as_py() or ""
        strict = by_pattern(text)
        low, high = words.first[i], words.first[i + 1]
        spans = [(*span, True) for span in strict]
        marked = low + np.flatnonzero(labels[low:high])
        raw = data[words.texts[i]:words.texts[i + 1]].tobytes() if len(marked) else b""
        k = 0
        while k < len(marked):
            end = k + 1
            while end < len(marked) and marked[end] == marked[end - 1] + 1 and labels[marked[end]] == labels[marked[k]]:
                end += 1
            start = len(raw[:words.starts[marked[k]] - words.texts[i]].decode())
            stop = start + len(raw[words.starts[marked[k]] - words.texts[i]:words.ends[marked[end - 1]] - words.texts[i]].decode())
            while stop > start and not text[stop - 1].isalnum():
                stop -= 1
            while start < stop and not (text[start].isalnum() or text[start] in "+("):
                start += 1
            if start < stop and all(stop <= a or start >= b for _, a, b in strict):
                spans.append((int(labels[marked[k]]) - 1, start, stop, False))
            k = end
        out[i] = [{"kind": KINDS[kind], "start": a, "end": b, "by_pattern": strict_}
                  for kind, a, b, strict_ in sorted(spans)]
    return out


def marked(line: str) -> tuple[str, list[Span]]:
    """A text and its spans, from a line with labels such as `[phone:0151 234]`."""
    text, spans = "", []
    for i, part in enumerate(re.split(r"\[(\w+:[^\]]*)\]", line)):
        if i % 2:
            kind, _, part = part.partition(":")
            spans.append((KINDS.index(kind), len(text), len(text) + len(part)))
        text += part
    return text, spans


def pattern_labels(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", most: int = 1500,
                   longest: int = 20_000) -> tuple[list[str], list[list[Span]]]:
    """A small labelled table: documents with digits or an @, labelled by the patterns, and LABELLED lines.

    At most `most` documents, chosen by the hash of their id and text, each shorter
    than `longest` bytes: longer ones train nothing, so that the table has a bound.
    Only their hashes are compared before the chosen texts are fetched.
    """
    rows = docs.where(F.col(text_col).rlike("[0-9@]") & (F.octet_length(text_col) < longest)).select(
        F.col(text_col).alias("text"), F.xxhash64(id_col, text_col).alias("at"))
    chosen = rows.select("at").orderBy("at").limit(most).agg(F.max("at")).first()[0]
    texts = sorted(r.text for r in rows.where(F.col("at") <= F.lit(chosen).cast("long")).limit(most).collect())
    lines = [marked(line) for line in LABELLED]
    return texts + [text for text, _ in lines], [by_pattern(text) for text in texts] + [spans for _, spans in lines]
