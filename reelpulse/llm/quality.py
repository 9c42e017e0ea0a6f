"""Quality classifier: logistic regression over hashed word n-grams.

Texts are cut into runs of letters, digits and other signs.  Single runs and
pairs of neighbouring runs are hashed into a fixed number of bins.  The weights
are learned by follow-the-regularised-leader updates, one labelled text after
the other; a score is one sparse dot product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from reelpulse.llm.words import blocks, byte_hashes, mix, range_hashes, text_blocks, text_bytes

BINS_LOG2 = 20
_SAME = np.uint64(0x5DEECE66D)


def _byte_kinds() -> np.ndarray:
    """0 white space, 1 letters and all non-ASCII bytes, 2 digits, 3 other signs."""
    kinds = np.full(256, 3, dtype=np.uint8)
    kinds[[32, *range(9, 14)]] = 0
    kinds[[*range(65, 91), *range(97, 123), *range(128, 256)]] = 1
    kinds[48:58] = 2
    return kinds


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bins of each text's n-grams, and per text the index of its first one (and the end).

    A run equal to the last one or the one before that forms one common pair, whatever the run.
    """
    data, offsets = text_bytes(texts)
    kinds = _byte_kinds()[data]
    new = np.ones(len(data) + 1, dtype=bool)
    new[1:-1] = kinds[1:] != kinds[:-1]
    new[offsets] = True
    cuts = np.flatnonzero(new)
    starts, ends = cuts[:-1], cuts[1:]
    filled = kinds[starts] > 0
    starts, ends = starts[filled], ends[filled]
    hashes = byte_hashes(data, starts, ends)
    first = np.searchsorted(starts, offsets)
    n = len(hashes)
    bins = np.empty(2 * n, dtype=np.uint64)
    bins[0::2] = hashes
    pairs = hashes.copy()  # a text's first run has no run before it
    at = np.arange(1, n)
    at = at[~np.isin(at, first)]
    again = (hashes[at] == hashes[at - 1]) | (hashes[at] == hashes[np.maximum(at - 2, 0)])
    pairs[at] = np.where(again, _SAME, range_hashes(hashes, at - 1, at + 1))
    bins[1::2] = mix(pairs)
    return (bins >> np.uint64(64 - BINS_LOG2)).astype(np.int32), first * 2


def learn(examples: list[tuple[np.ndarray, int]], epochs: int = 4, alpha: float = 0.3, beta: float = 1.0,
          l1: float = 0.05, l2: float = 0.01) -> np.ndarray:
    """Weights per bin from (bins of a text, label) pairs; the last weight is the bias."""
    size = (1 << BINS_LOG2) + 1
    z, n = np.zeros(size), np.zeros(size)

    def weights(i: np.ndarray) -> np.ndarray:
        return np.where(np.abs(z[i]) <= l1, 0.0,
                        (np.sign(z[i]) * l1 - z[i]) / ((beta + np.sqrt(n[i])) / alpha + l2))

    prepared = []
    for bins, label in examples:
        i, counts = np.unique(bins, return_counts=True)
        prepared.append((np.append(i, size - 1), np.append(counts / np.sqrt(max(1, len(bins))), 1.0), label))
    order = np.random.default_rng(7)
    for _ in range(epochs):
        for k in order.permutation(len(prepared)):
            i, x, label = prepared[k]
            w = weights(i)
            gradient = (_logistic(w @ x) - label) * x
            z[i] += gradient - (np.sqrt(n[i] + gradient ** 2) - np.sqrt(n[i])) / alpha * w
            n[i] += gradient ** 2
    return weights(np.arange(size)).astype(np.float32)


def _logistic(x):
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "quality", max_examples: int = 6000) -> np.ndarray:
    """Learn from at most `max_examples` labelled rows, chosen by the hash of their id.

    Rows without an id, a 0/1 label or a document are left out.  Without any
    labelled row all scores are one half.
    """
    chosen = (labels.where(F.col(label_col).isin(0, 1)).select(F.col(id_col).alias("id"), F.col(label_col).alias("label"))
              .where("id is not null").orderBy(F.xxhash64("id"), "id", "label").limit(max_examples))

    def bins_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b for whole in batches for b in blocks(whole)):
            bins, first = features(batch["text"])
            packed = [bins[a:b].tobytes() for a, b in zip(first[:-1], first[1:])]
            yield pa.RecordBatch.from_arrays([batch["label"].cast(pa.int32()), pa.array(packed, pa.binary())],
                                             names=["label", "bins"])

    rows = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .join(F.broadcast(chosen), "id").orderBy(F.xxhash64("id"), "id", F.xxhash64("text"))
            .select("text", "label").mapInArrow(bins_of, "label int, bins binary"))
    return learn([(np.frombuffer(r.bins, dtype=np.int32), r.label) for r in rows.toLocalIterator()])


def score(docs: DataFrame, weights: np.ndarray, text_col: str = "text", into: str = "score") -> DataFrame:
    """Add the column `into`: the probability (0 to 1) that a text's label is 1.

    Null and empty texts get the bias alone.  An existing column `into` is replaced.
    """
    held = docs.sparkSession.sparkContext.broadcast(weights)

    def scored(texts: pa.Array) -> pa.Array:
        parts = []
        for block in text_blocks(texts):
            bins, first = features(block)
            sums = np.concatenate(([0.0], np.cumsum(held.value[bins], dtype=np.float64)))
            total = (sums[first[1:]] - sums[first[:-1]]) / np.sqrt(np.maximum(1, np.diff(first)))
            parts.append(_logistic(total + held.value[-1]))
        return pa.array(np.concatenate(parts) if parts else np.zeros(0))

    return docs.withColumn(into, F.arrow_udf(scored, "double")(F.col(text_col)))
