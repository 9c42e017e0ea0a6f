"""Licenses in texts, by templates that tell mandatory wording from what may vary.

A template is text with markup, in the manner of public license lists:

* `<<optional>> ... <<end>>` may be left out;
* `<<any N>>` stands for up to N words of any kind, such as a name or a year.

It becomes an automaton over words.  Case, punctuation and line breaks don't
matter; every other word must be there, in its place.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T

from reelpulse.llm.license_templates import NAMES, TEMPLATES
from reelpulse.llm.terms import LETTERS_AND_DIGITS, terms
from reelpulse.llm.words import text_blocks

MARKUP = re.compile(r"<<(optional|end|any [0-9]+)>>")


@dataclass
class Automaton:
    """States are bits: bit k is set where the k-th word of the template may come next."""

    label: str
    takes: dict[bytes, int] = field(default_factory=dict)     # word -> states that it leads on from
    any_word: int = 0                                         # states that every word leads on from
    skips: list[tuple[int, int]] = field(default_factory=list)  # from state to state without a word
    n_states: int = 0

    def opened(self, states: int) -> int:
        """The states, and those reached from them by leaving optional words out."""
        for start, end in self.skips:
            if states >> start & 1:
                states |= 1 << end
        return states

    def match(self, words: list[bytes], at: int) -> int:
        """Where the longest match that begins at this word ends; `at` itself if there is none."""
        states, found = self.opened(1), at
        for k in range(at, len(words)):
            states = self.opened((states & (self.takes.get(words[k], 0) | self.any_word)) << 1)
            if not states:
                break
            if states >> self.n_states & 1:
                found = k + 1
        return found


def compile_template(label: str, template: str) -> Automaton:
    """Raises ValueError unless parts are closed and the template begins with fixed words."""
    made, opened = Automaton(label), []
    for i, part in enumerate(MARKUP.split(template)):
        if i % 2 == 0:
            for word in (word for some in terms(part, LETTERS_AND_DIGITS) for word in some):
                made.takes[word] = made.takes.get(word, 0) | 1 << made.n_states
                made.n_states += 1
        elif part == "optional":
            opened.append(made.n_states)
        elif part == "end":
            if not opened:
                raise ValueError(f"{label}: <<end>> without <<optional>>")
            made.skips.append((opened.pop(), made.n_states))
        else:
            for _ in range(int(part.split()[1])):
                made.any_word |= 1 << made.n_states
                made.skips.append((made.n_states, made.n_states + 1))
                made.n_states += 1
    if opened:
        raise ValueError(f"{label}: <<optional>> without <<end>>")
    made.skips.sort()
    start = made.opened(1)
    if start & made.any_word or start >> made.n_states & 1:
        raise ValueError(f"{label}: a template begins with a fixed word")
    return made


class Templates:
    """Compiled templates by the words that they can begin with."""

    def __init__(self, templates: dict[str, tuple[str, ...]]):
        self.starts: dict[bytes, list[Automaton]] = {}
        self.longest = 1
        for label, texts in templates.items():
            for made in (compile_template(label, text) for text in texts):
                self.longest = max(self.longest, made.n_states)
                for word, states in made.takes.items():
                    if states & made.opened(1):
                        self.starts.setdefault(word, []).append(made)

    def find(self, text: str | None) -> tuple[int, list[tuple[str, int, int]]]:
        """The number of words, and (label, first word, end) of every match, by place.

        Long texts are read in parts; a part keeps the words that a match from there could need.
        """
        found, done, words = [], 0, []

        def search(stop: int) -> None:
            for at in [i for i, word in enumerate(words[:stop]) if word in self.starts]:
                for made in self.starts[words[at]]:
                    if (end := made.match(words, at)) > at:
                        found.append((made.label, done + at, done + end))

        for some in terms(text, LETTERS_AND_DIGITS):
            words += some
            if (ready := len(words) - self.longest) > 0:
                search(ready)
                done += ready
                del words[:ready]
        search(len(words))
        return done + len(words), sorted(set(found), key=lambda match: (match[1:], match[0]))


FOUND = T.StructType([
    T.StructField("n_words", T.LongType()),
    T.StructField("matches", T.ArrayType(T.StructType([
        T.StructField("label", T.StringType()), T.StructField("first", T.LongType()),
        T.StructField("end", T.LongType())]))),
    T.StructField("score", T.DoubleType())])
_FOUND = pa.struct([("n_words", pa.int64()), ("matches", pa.list_(pa.struct(
    [("label", pa.string()), ("first", pa.int64()), ("end", pa.int64())]))), ("score", pa.float64())])


def covered(matches: list[tuple[str, int, int]]) -> int:
    """How many words stand in a match; matches are in order of their first word."""
    words = reached = 0
    for _, first, end in matches:
        words += max(0, end - max(first, reached))
        reached = max(reached, end)
    return words


def scan(docs: DataFrame, text_col: str = "text", into: str = "licenses",
         templates: dict[str, tuple[str, ...]] = NAMES | TEMPLATES) -> DataFrame:
    """Add the struct column `into` to each row: n_words, matches (label, first, end), score.

    Places count words from 0; `end` is exclusive.  `score` is the share of the
    text's words that stand in license wording.  Null and empty texts have no words,
    no matches and score 0.  An existing column `into` is replaced; repeated rows
    each keep theirs.
    """
    def scanned(texts: pa.Array) -> pa.Array:
        known = Templates(templates)
        rows = [known.find(text) for block in text_blocks(texts) for text in block.to_pylist()]
        return pa.array([{"n_words": n, "score": covered(found) / max(n, 1),
                          "matches": [{"label": label, "first": first, "end": end} for label, first, end in found]}
                         for n, found in rows], _FOUND)

    return docs.withColumn(into, F.arrow_udf(scanned, FOUND)(F.col(text_col).cast("string")))
