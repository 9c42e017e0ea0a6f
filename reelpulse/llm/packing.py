"""Best-fit packing: documents, cut into pieces, fill sequences of a fixed number of tokens.

Rounds run from the longest pieces to the shortest.  In each, all pieces of one
length are matched with the gaps that their successor search finds: the
smallest gap that still holds them.  Where many pieces meet the same gaps, their
rank decides who goes where; then the gaps shrink and the next round begins.

Lengths are whole numbers up to the capacity, so sorted pieces and gaps form at
most as many runs of equal size.  The rounds match these runs; only the counts
per length, never the pieces, reach the driver.  Ranking the pieces and placing
them is distributed.
"""

from __future__ import annotations

import base64
import json
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window, functions as F, types as T

from reelpulse.llm.words import blocks
from reelpulse.session import work_dir

# How byte-level BPE splits a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
GROUPS = 64  # pieces of one length are ranked in so many groups


class WordTokens(dict):
    """Token ids, as little-endian 32-bit numbers, of words with the blank before them."""

    most = 400_000  # words kept

    def __init__(self, ranks: bytes, added: dict[str, int] | None = None):
        pairs = (line.split() for line in ranks.splitlines() if line)
        self.encoding = tiktoken.Encoding("words", pat_str=SPLIT, special_tokens=added or {},
                                          mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs})
        self.line_feed, = self.encoding.encode_ordinary("\n")

    def encode(self, text: str) -> bytes:
        return np.array(self._ids(text), dtype="<u4").tobytes()

    def _ids(self, text: str) -> list[int]:
        """Added tokens are cut out of the text first and keep their own ids."""
        return self.encoding.encode(text, allowed_special="all")

    def __missing__(self, word: str) -> bytes:
        return self.encode(" " + word)

    def learn(self, words: set[str]) -> None:
        """Encode new words all at once, a line feed apart: it is always a token of its own here."""
        new = [word for word in words if word not in self and len(word) < 64 and word.split() == [word]]
        if len(self) + len(new) > self.most:
            self.clear()
        ids = np.array(self._ids("".join([f" {word}\n" for word in new])), dtype="<u4")
        packed, at = ids.tobytes(), 0
        for word, end in zip(new, (4 * np.flatnonzero(ids == self.line_feed)).tolist(), strict=True):
            self[word] = packed[at:end]
            at = end + 4

    def of(self, text: str) -> bytes:
        """Token ids of a text.

        A blank before a word always begins a new piece of the text, so words are
        encoded one by one and remembered; texts with runs of blanks are encoded whole.
        """
        if re.search(r" \s", text):
            return self.encode(text)
        first, *rest = text.split(" ")
        self.learn(set(rest))
        return self.encode(first) + b"".join(map(self.__getitem__, rest))


def added_tokens(tokenizer_path: str) -> dict[str, int]:
    """Tokens that a tokenizer's JSON file adds to the vocabulary, such as marks between texts, with their ids."""
    with open(tokenizer_path, encoding="utf-8") as file:
        return {token["content"]: token["id"] for token in json.load(file)["added_tokens"]}


def tokenized(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text", capacity: int = 2048,
              end_id: int = 0, with_ids: bool = False, added: dict[str, int] | None = None) -> DataFrame:
    """Return the pieces (id, piece, start, length, ids_crc32[, ids]) of each document.

    A document is its text's token ids and then `end_id`; a null or empty text is
    `end_id` alone.  Only documents longer than `capacity` are cut, and then the
    first piece takes what the full ones leave.  `ranks_path` names a file of
    base64 tokens and ranks, which the driver reads.  `added` tokens get their own
    ids wherever they stand in a text.
    """
    with open(ranks_path, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())
    end = np.array([end_id], dtype="<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = WordTokens(ranks.value, added)
        for batch in (b for whole in batches for b in blocks(whole)):
            row, piece, start, length, crc, ids = [], [], [], [], [], []
            for i, text in enumerate(batch["text"].to_pylist()):
                packed = tokens.of(text or "") + end
                total = len(packed) // 4
                cuts = [0, *range(total % capacity or capacity, total + 1, capacity)] if total > capacity else [0, total]
                for k, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    part = packed[4 * a:4 * b]
                    row.append(i), piece.append(k), start.append(a), length.append(b - a), crc.append(zlib.crc32(part))
                    if with_ids:
                        ids.append(np.frombuffer(part, dtype="<i4"))
            columns = [batch["id"].take(pa.array(row, pa.int64())), pa.array(piece, pa.int32()),
                       pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(crc, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns + [pa.array(ids, pa.list_(pa.int32()))] * with_ids,
                                             names=[f.name for f in schema])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = T.StructType([rows.schema["id"], T.StructField("piece", T.IntegerType()),
                           T.StructField("start", T.LongType()), T.StructField("length", T.LongType()),
                           T.StructField("ids_crc32", T.LongType())]
                          + [T.StructField("ids", T.ArrayType(T.IntegerType()))] * with_ids)
    return rows.mapInArrow(cut, schema).withColumnRenamed("id", id_col)


def plan(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Place counts[length] pieces of each length into as few sequences as best fit finds.

    Returns runs (length, low, high, sequence, offset, per): the pieces of this
    length with ranks low to high - 1 go, `per` to each, into the sequences from
    `sequence` on, from `offset` on.
    """
    gaps: dict[int, list[tuple[int, int]]] = {}  # gap -> runs of sequences (first, number)
    runs, opened = [], 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            gap = min((g for g in gaps if g >= length), default=None)
            if gap is None:  # open what the rest needs
                gap, needed = capacity, -(-left // (capacity // length))
                gaps[gap] = [(opened, needed)]
                opened += needed
            first, number = gaps[gap].pop()
            if not gaps[gap]:
                del gaps[gap]
            per = gap // length
            full = min(number, left // per)
            placed = [(full, per)] if full else []
            if full < number and left > full * per:
                placed.append((1, left - full * per))
            for sequences, each in placed:
                runs.append((length, rank, rank + sequences * each, first, capacity - gap, each))
                if gap > each * length:
                    gaps.setdefault(gap - each * length, []).append((first, sequences))
                rank, left = rank + sequences * each, left - sequences * each
                first, number = first + sequences, number - sequences
            if number:
                gaps.setdefault(gap, []).append((first, number))
    return runs


def pack(pieces: DataFrame, id_col: str = "doc_id", capacity: int = 2048) -> DataFrame:
    """Add sequence_id and offset to each of the pieces (id, piece, length, ...).

    Pieces have 1 to `capacity` tokens.  Each sequence is filled without gaps from
    offset 0.  Pieces of one length are ranked by id and piece; ids may be null or
    occur twice.  A full piece is a sequence by itself and needs no rank; its
    sequence_id is negative.  No pieces give no sequences.
    """
    spark = pieces.sparkSession
    work_dir(spark)  # sets a checkpoint folder where none is set
    group = F.pmod(F.xxhash64(id_col, "piece", "ids_crc32"), F.lit(GROUPS)).cast("int")
    within = Window.partitionBy("length", "group").orderBy(id_col, "piece", "ids_crc32")
    pieces = pieces.checkpoint()
    full = (pieces.where(F.col("length") == capacity)
            .withColumn("sequence_id", -1 - F.monotonically_increasing_id()).withColumn("offset", F.lit(0).cast("long")))
    ranked = pieces.where(F.col("length") < capacity).withColumn("group", group)
    sizes = ranked.groupBy("length", "group").agg(F.count("*").alias("size"))  # at most capacity * GROUPS rows
    before = F.sum("size").over(Window.partitionBy("length").orderBy("group").rowsBetween(Window.unboundedPreceding, -1))
    sizes = sizes.select("length", "group", F.coalesce(before, F.lit(0)).alias("before"))
    counts = {r["length"]: r["count"] for r in ranked.groupBy("length").count().collect()}  # at most capacity rows
    runs = spark.createDataFrame(plan(counts, capacity),
                                 "length long, low long, high long, sequence long, at long, per long")
    rank = F.col("nth") + F.col("before")
    placed = (ranked.withColumn("nth", F.row_number().over(within) - 1)
              .join(F.broadcast(sizes), ["length", "group"]).withColumn("rank", rank)
              .join(F.broadcast(runs), "length").where("rank >= low and rank < high")
              .withColumn("sequence_id", F.expr("sequence + (rank - low) div per"))
              .withColumn("offset", F.expr("at + (rank - low) % per * length")))
    return full.unionByName(placed.select(full.columns))
