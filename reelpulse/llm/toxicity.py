"""Toxicity by compression distance: which dictionary describes a text better?

Two zstandard dictionaries are built from labelled texts, one of toxic and one
of ordinary text.  Every window of a document is compressed with both; what the
toxic dictionary saves over the ordinary one speaks for toxicity.  The strongest
savings of a document become a probability by a calibration on labelled texts
that neither dictionary has seen.

Both dictionaries end in the same ordinary text and differ in the part before
it, so ordinary windows compress alike and only toxic wording shows.
"""

from __future__ import annotations

from dataclasses import dataclass

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, functions as F

from reelpulse.llm.words import Words, text_blocks, words_of

WINDOW, STEP, LEVEL = 12, 6, 6  # words in a window, words between window starts, compression level
SIGNALS = 13
SHARED_BYTES = 100_000          # ordinary text that both dictionaries end in


@dataclass(frozen=True)
class Model:
    toxic: bytes
    ordinary: bytes
    weights: tuple[float, ...]  # of the signals below; the last is the bias


def _plain(texts: pa.Array) -> Words:
    """Words of the lower-cased texts, each with a blank on either side."""
    words = words_of(texts)
    data = np.frombuffer(b" " + words.data.tobytes().lower() + b" ", dtype=np.uint8).copy()
    data[(data >= 9) & (data <= 13)] = 32
    return Words(data, words.texts, words.starts + 1, words.ends + 1, words.first)


def _windows(words: Words, size: int, step: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte ranges of the windows of each text, the last one perhaps shorter, and their texts."""
    counts = words.counts
    each = np.where(counts > 0, 1 + -(-np.maximum(0, counts - size) // step), 0)
    text = np.repeat(np.arange(len(counts)), each)
    nth = np.arange(len(text)) - np.repeat(np.cumsum(each) - each, each)
    first = words.first[text] + nth * step
    last = np.minimum(first + size, words.first[text + 1]) - 1
    return words.starts[first] - 1, words.ends[last] + 1, text


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    data = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    return zstandard.ZstdCompressor(level=LEVEL, dict_data=data, write_content_size=False, write_dict_id=False)


def _lengths(compressor: zstandard.ZstdCompressor, data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    if len(starts) == 0:
        return np.zeros(0, dtype=np.int64)
    ranges = np.stack((starts, ends - starts), axis=1).astype(np.uint64)
    packed = compressor.multi_compress_to_buffer(zstandard.BufferWithSegments(data, ranges.tobytes()), threads=0)
    return np.fromiter(map(len, packed), dtype=np.int64, count=len(starts))


def signals(texts: pa.Array, toxic: zstandard.ZstdCompressor, ordinary: zstandard.ZstdCompressor) -> np.ndarray:
    """Per text, how many windows save at least 1 to 6 bytes, and whether any does.

    Long texts have more windows that save a byte or two by chance, so the
    number of windows is among the numbers.
    """
    words = _plain(texts)
    data = words.data.tobytes()
    starts, ends, text = _windows(words, WINDOW, STEP)
    saved = _lengths(ordinary, data, starts, ends) - _lengths(toxic, data, starts, ends)
    n = len(words.counts)
    counts = [np.bincount(text, weights=saved >= size, minlength=n) for size in range(1, 7)]
    return np.stack([*map(np.log1p, counts), np.log1p(np.bincount(text, minlength=n)),
                     *((count > 0).astype(float) for count in counts[:5]), np.ones(n)], axis=1)


def _probability(x):
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def dictionaries(toxic: list[str], ordinary: list[str]) -> tuple[bytes, bytes]:
    """The toxic and the ordinary dictionary.

    Toxic documents are mostly ordinary text.  Their part of the dictionary is
    the wording that they use in clearly more places than ordinary documents do.
    Places count by the word before them, so copies of a document count once.
    """
    def places(texts: list[str]) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray]:
        words = _plain(pa.array(texts, pa.string()))
        hashes = words.hashes()
        before = np.concatenate((np.zeros(1, dtype=np.uint64), hashes))[:-1]
        pairs = np.unique(np.stack((hashes, before), axis=1), axis=0)[:, 0]
        return words, hashes, *np.unique(pairs, return_counts=True)

    ours, hashes, found, times = places(toxic)
    theirs, _, common, others = places(ordinary)
    at = np.minimum(np.searchsorted(common, found), max(0, len(common) - 1))
    share = np.where(common[at] == found, others[at], 0) / max(1, len(ordinary)) if len(common) else 0
    least = max(3, 0.006 * len(toxic))
    typical = (times >= least) & (times / max(1, len(toxic)) > 15 * (share + 0.1 / max(1, len(ordinary))))
    _, first = np.unique(hashes, return_index=True)
    rank = {int(h): int(t) for h, t in zip(found[typical], times[typical])}
    chosen = sorted((rank[int(hashes[i])], ours.data[ours.starts[i]:ours.ends[i]].tobytes())
                    for i in first if int(hashes[i]) in rank)
    wording = b" " + b" ".join(word for _, word in chosen) + b" "  # the most frequent last, where matches are cheapest

    starts, ends, _ = _windows(theirs, 8, 8)
    data = theirs.data.tobytes()
    picked = np.random.default_rng(5).permutation(len(starts))
    plain = b"".join(data[a:b] for a, b in zip(starts[picked].tolist(), ends[picked].tolist()))
    plain = plain[:SHARED_BYTES + len(wording)]
    return wording + plain[len(wording):], plain


_SAMPLE = pa.schema([("at", pa.int64()), ("label", pa.int64()), ("text", pa.string())])


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "toxic", max_toxic: int = 2000, max_ordinary: int = 3000) -> Model:
    """Learn from at most `max_toxic` + `max_ordinary` labelled rows, chosen by the hash of their id.

    Two thirds of them make the dictionaries, the others the calibration.  Rows
    without an id, a 0/1 label or a document are left out.  One task has these few
    texts and fits the model, which alone reaches the driver.
    """
    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        some = list(batches)
        model = _fitted(pa.Table.from_batches(some) if some else _SAMPLE.empty_table())
        yield pa.RecordBatch.from_pylist([vars(model)], pa.schema([
            ("toxic", pa.binary()), ("ordinary", pa.binary()), ("weights", pa.list_(pa.float64()))]))

    known = (labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"))
             .where("id is not null").orderBy(F.xxhash64("id"), "id"))
    chosen = known.where("label = 1").limit(max_toxic).union(known.where("label = 0").limit(max_ordinary))
    rows = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "id")
            .select(F.xxhash64("id", "text").alias("at"), F.col("label").cast("long").alias("label"), "text"))
    found = rows.repartition(1).mapInArrow(fit, "toxic binary, ordinary binary, weights array<double>").first()
    if found is None:  # Spark starts no task for an empty table
        return _fitted(_SAMPLE.empty_table())
    return Model(bytes(found["toxic"]), bytes(found["ordinary"]), tuple(found["weights"]))


def _fitted(rows: pa.Table) -> Model:
    """The model of labelled texts, whatever their order."""
    order = np.argsort(rows["at"].to_numpy(), kind="stable")
    label = rows["label"].to_numpy()[order].astype(np.int64)
    text = rows["text"].take(pa.array(order))
    held = np.arange(len(order)) % 3 == 2

    def some(which: np.ndarray) -> list[str]:
        return text.filter(pa.array(which)).to_pylist()

    toxic, ordinary = dictionaries(some(~held & (label == 1)), some(~held & (label == 0)))
    x = [signals(block, _compressor(toxic), _compressor(ordinary))
         for chunk in text.filter(pa.array(held)).chunks for block in text_blocks(chunk)]
    x = np.concatenate(x) if x else np.zeros((0, SIGNALS))
    y = label[held]
    weights = np.zeros(SIGNALS)
    for _ in range(50):  # Newton steps of a logistic regression with a slight pull to zero
        p = _probability(x @ weights)
        slope = x.T @ (y - p) - 0.05 * weights
        weights = weights + np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.05 * np.eye(SIGNALS), slope)
    return Model(toxic, ordinary, tuple(weights.tolist()))


def score(docs: DataFrame, model: Model, text_col: str = "text", into: str = "score") -> DataFrame:
    """Add the column `into`: the probability (0 to 1) that a text is toxic.

    Null and empty texts have no windows and get the lowest score.  An existing
    column `into` is replaced.
    """
    def scored(texts: pa.Array) -> pa.Array:
        toxic, ordinary = _compressor(model.toxic), _compressor(model.ordinary)
        parts = [_probability(signals(block, toxic, ordinary) @ np.array(model.weights))
                 for block in text_blocks(texts)]
        return pa.array(np.concatenate(parts) if parts else np.zeros(0))

    return docs.withColumn(into, F.arrow_udf(scored, "double")(F.col(text_col)))
