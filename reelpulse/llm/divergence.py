"""How the sources of a corpus differ in their words, language by language.

Tasks fold whole documents into stripes: for every term, in how many documents it
stands and how often in each source.  A task that holds many writes them out and
starts anew.  Spark merges the stripes of a term, and every merged stripe gives
its share of the divergences between sources, and between a source and its
language, at once.

Shares of words are whole numbers in parts of a billion, so sums don't depend on
the order of rows.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from reelpulse.llm.terms import LETTERS, terms
from reelpulse.session import work_dir

PRIOR = 2  # added to every count, so that a term never has no share
HELD = 1_000_000  # counts that a task holds before it writes its stripes out
CELLS = 1_000_000  # counts that are compared at once

STRIPE = "lang string, term string, counts array<struct<source: string, n: long>>"
_COUNTS = pa.list_(pa.struct([("source", pa.string()), ("n", pa.int64())]))
GROUPS = b""  # the term of the stripe that counts documents


def _fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stripes of the documents; the count without a source is that of documents."""
    stripes: dict[tuple[str, bytes], dict[str | None, int]] = {}
    held = 0

    def written() -> Iterator[pa.RecordBatch]:
        keys = list(stripes)
        for at in range(0, len(keys), 20_000):
            some = keys[at:at + 20_000]
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang for lang, _ in some], pa.string()),
                 pa.array([term for _, term in some], pa.binary()).cast(pa.string()),
                 pa.array([[{"source": source, "n": n} for source, n in stripes[key].items()] for key in some], _COUNTS)],
                names=["lang", "term", "counts"])

    for batch in batches:
        for lang, source, text in zip(*(batch[name] for name in ("lang", "source", "text"))):
            lang, source = lang.as_py(), source.as_py()
            found = Counter({GROUPS: 1})
            for some in terms(text.as_py(), LETTERS):
                found.update(some)
            for term, n in found.items():
                stripe = stripes.get((lang, term))
                if stripe is None:
                    stripe = stripes[lang, term] = {None: 0}
                stripe[None] += 1
                if source in stripe:
                    stripe[source] += n
                else:
                    stripe[source] = n
                    held += 1
            if held >= HELD:
                yield from written()
                stripes.clear()
                held = 0
    yield from written()


@dataclass(frozen=True)
class Totals:
    """What a language keeps: its sources in order, their counts of kept terms, and the number of terms."""

    sources: list[str]
    counts: np.ndarray
    terms: int


def _share(count: np.ndarray, total: np.ndarray, n_terms: int) -> np.ndarray:
    """1 + floor(10**9 * (count + PRIOR) / (total + PRIOR * n_terms)), in two steps that 64 bits hold."""
    whole = total + PRIOR * n_terms
    first, rest = np.divmod((count + PRIOR) * 100_000, whole)
    return 1 + first * 10_000 + rest * 10_000 // whole


def _apart(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) * (p - q) // (p + q)


def _tables(batches: Iterator[pa.RecordBatch], totals: dict[str, Totals]) -> Iterator[tuple[str, pa.Array, np.ndarray]]:
    """Language, terms, and counts by term and source, of the merged stripes."""
    for batch in batches:
        langs = np.array(batch["lang"].to_pylist(), dtype=object)
        for lang in set(langs):
            place = {source: i for i, source in enumerate(totals[lang].sources)}
            rows = np.flatnonzero(langs == lang)
            step = max(1, CELLS // len(place))
            for at in range(0, len(rows), step):
                some = batch.take(pa.array(rows[at:at + step]))
                counts = np.zeros((some.num_rows, len(place)), dtype=np.int64)
                stripes = some["counts"]
                row = np.repeat(np.arange(some.num_rows), np.diff(stripes.offsets.to_numpy()))
                flat = stripes.flatten()
                counts[row, [place[source] for source in flat.field("source").to_pylist()]] = flat.field("n").to_numpy()
                yield lang, some["term"], counts


def _rows(lang: str, source: list[str], item: list[str] | pa.Array, value: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([lang] * len(source), pa.string()), pa.array(source, pa.string()),
         item if isinstance(item, pa.Array) else pa.array(item, pa.string()), pa.array(value, pa.int64())],
        names=["lang", "source", "item", "value"])


def audit(docs: DataFrame, lang_col: str = "lang", source_col: str = "source", text_col: str = "text",
          min_docs: int = 10, top: int = 10) -> DataFrame:
    """Return (lang, source, part, item, value, rank), ranked from 1 within each source and part.

    Part `pair` gives every other source of the language and its divergence, summed
    over the terms that stand in at least `min_docs` of the language's documents.
    Part `term` gives the `top` terms that a source uses more than its language does.
    Higher values come first, equal ones by item.

    Null languages, sources and texts count as empty.  Sources whose texts have no
    terms take part with counts of zero; a language without kept terms gives
    divergences of zero.  An empty table gives no rows.  Every pair of sources has
    a row, so work grows with the square of a language's number of sources.
    """
    work_dir(docs.sparkSession)  # sets a checkpoint folder where none is set
    texts = docs.select(*(F.coalesce(F.col(column).cast("string"), F.lit("")).alias(name) for column, name in
                          ((lang_col, "lang"), (source_col, "source"), (text_col, "text"))))
    # The stripes are dealt out once; both groupings then work where they lie.
    counts = (texts.mapInArrow(_fold, STRIPE).repartition("lang", "term").select("lang", "term", F.inline("counts"))
              .groupBy("lang", "term", "source").agg(F.sum("n").alias("n")))
    stripes = (counts.groupBy("lang", "term")
               .agg(F.max(F.when(F.col("source").isNull(), F.col("n"))).alias("n_docs"),
                    F.collect_list(F.when(F.col("source").isNotNull(), F.struct("source", "n"))).alias("counts"))
               .where((F.col("n_docs") >= min_docs) | (F.col("term") == "")).select("lang", "term", "counts").checkpoint())
    totals = _totals(stripes)

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for lang, term, count in _tables(batches, totals):
            known = totals[lang]
            total = sums.setdefault(lang, np.zeros((len(known.sources),) * 2, dtype=np.int64))
            count = count[np.array(term.to_pylist(), dtype=object) != ""]
            if len(count):
                p = _share(count, known.counts, known.terms)
                for i in range(len(total)):
                    total[i] += _apart(p[:, i:i + 1], p).sum(axis=0)
        for lang, total in sums.items():
            for i, source in enumerate(names := totals[lang].sources):
                others = [k for k in range(len(names)) if k != i]
                yield _rows(lang, [source] * len(others), [names[k] for k in others], total[i, others])

    def leading(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, term, count in _tables(batches, totals):
            known = totals[lang]
            p = _share(count, known.counts, known.terms)
            q = _share(count.sum(axis=1), known.counts.sum(), known.terms)[:, None]
            row, source = np.nonzero((count > 0) & (p > q))
            yield _rows(lang, [known.sources[i] for i in source], term.take(pa.array(row)), _apart(p, q)[row, source])

    schema = "lang string, source string, item string, value long"
    ranked = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    columns = ["lang", "source", "part", "item", "value", "rank"]
    apart = stripes.mapInArrow(pairs, schema).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    terms_ = stripes.where("term != ''").mapInArrow(leading, schema)
    return (apart.withColumn("rank", ranked).withColumn("part", F.lit("pair")).select(columns)
            .unionByName(terms_.withColumn("rank", ranked).where(F.col("rank") <= top)
                         .withColumn("part", F.lit("term")).select(columns)))


def _totals(stripes: DataFrame) -> dict[str, Totals]:
    """Totals of every language: one row per language and source, far fewer than the pairs in the result."""
    is_term = F.col("term") != ""
    rows = (stripes.select("lang", "term", F.inline("counts")).groupBy("lang", "source")
            .agg(F.sum(F.when(is_term, F.col("n")).otherwise(0)).alias("n")).orderBy("lang", "source").collect())
    n_terms = {r["lang"]: r["n"] for r in stripes.groupBy("lang").agg(F.count_if(is_term).alias("n")).collect()}
    found: dict[str, list] = {}
    for row in rows:
        found.setdefault(row["lang"], []).append(row)
    return {lang: Totals([r["source"] for r in some], np.array([r["n"] for r in some], dtype=np.int64), n_terms[lang])
            for lang, some in found.items()}
