"""Corpus jobs over a folder of tables: ``job(spark, tables_dir) -> DataFrame``.

Each applies one operator to a whole table and returns its result in a compact
form: counts, digests and scores per row.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from reelpulse.llm import (contamination, divergence, licenses, line_rules, lines, main_text, packing, passages,
                           personal_data, quality, resampling, simhash, toxicity)
from reelpulse.llm.license_templates import NAMES


def _read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _fold(folds: int):
    """The fold of a document, from the checksum of its id as text."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def vocabulary_path() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def tokenized_documents(docs: DataFrame, capacity: int) -> DataFrame:
    """The documents' tokens in pieces, by that vocabulary and the tokens that its tokenizer adds."""
    added = packing.added_tokens(vocabulary_path().removesuffix("tiktoken") + "json")
    return packing.tokenized(docs, vocabulary_path(), capacity=capacity, added=added)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how many words stand in a window of 35 words that occurs elsewhere,
    and a digest of the words left."""
    return passages.remove_repeats(_read(spark, tables_dir, "documents"), window=35).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def personal_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, counts of well-formed personal data, a digest of their places, and all places
    found, those of the trained field included."""
    docs = _read(spark, tables_dir, "documents")
    model = personal_data.train(*personal_data.pattern_labels(docs))

    def places(spans: str):
        return F.expr(f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')")

    def count(kind: str):
        return F.expr(f"cast(size(filter(strict, s -> s.kind = '{kind}')) as long)").alias(f"n_{kind}")

    return (personal_data.find(docs, model).withColumn("strict", F.expr("filter(personal, s -> s.by_pattern)"))
            .select("doc_id", *map(count, personal_data.KINDS), F.sha2(places("strict"), 256).alias("base_sha256"),
                    places("personal").alias("spans")))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    return main_text.extract(_read(spark, tables_dir, "pages")).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def near_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that an earlier line of the corpus repeats up to one word."""
    return lines.remove_near_repeats(_read(spark, tables_dir, "documents"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's tokens, placed in sequences of at most 2048."""
    return packing.pack(tokenized_documents(_read(spark, tables_dir, "documents"), capacity=2048), capacity=2048)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity, from a model that never saw the labels of one fold in four."""
    docs = _read(spark, tables_dir, "documents")
    model = toxicity.train(docs, _read(spark, tables_dir, "labels").where(_fold(4) != 2))
    return _scored(toxicity.score(docs, model), _fold(4) == 2)


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality counts and whether it is kept after line-by-line cleaning."""
    return line_rules.clean_lines(_read(spark, tables_dir, "documents")).select(
        "doc_id", *(f"cleaned.{name}" for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                                                   "base_failed", "kept", "n_lines", "n_removed_lines")))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality, from a model that never saw the labels of one fold in five."""
    docs = _read(spark, tables_dir, "documents")
    weights = quality.train(docs, _read(spark, tables_dir, "labels").where(_fold(5) != 0))
    return _scored(quality.score(docs, weights), _fold(5) == 0)


def _scored(docs: DataFrame, held_out) -> DataFrame:
    return docs.select("doc_id", held_out.alias("held_out"), "score").withColumn(
        "predicted", (F.col("score") >= 0.3).cast("int"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint and the smallest id of its group of near-duplicates."""
    return simhash.near_duplicates(_read(spark, tables_dir, "documents"), shingle=4, max_bits=4)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that hold a benchmark item, with the item, its place and how much of it is there."""
    return contamination.leaks(_read(spark, tables_dir, "documents"), _read(spark, tables_dir, "benchmark"))


def source_divergences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the sources of each language differ in their words, and the words that mark each source."""
    return divergence.audit(_read(spark, tables_dir, "documents"), min_docs=10, top=10)


def resampled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's weight by how much it reads like the benchmark; a quarter is drawn and ranked."""
    return resampling.draw(_read(spark, tables_dir, "documents"), _read(spark, tables_dir, "benchmark"), longest=2,
                           buckets=10_000, percent=25, min_words=20, seed=7).select(
        "doc_id", "n_features", "weight", "score", "rank")


def license_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, where license names stand, and every license whose name or wording it holds."""
    names = ", ".join(f"'{label}'" for label in NAMES)

    def labels(matches: str):
        return F.expr(f"array_join(array_sort(array_distinct({matches}.label)), ',')")

    return (licenses.scan(_read(spark, tables_dir, "documents"))
            .withColumn("named", F.expr(f"filter(licenses.matches, m -> m.label in ({names}))"))
            .select("doc_id", "licenses.n_words", F.size("named").cast("long").alias("n_base"),
                    F.array_min("named.first").alias("first_word"), F.array_max("named.first").alias("last_word"),
                    labels("named").alias("base_labels"), labels("licenses.matches").alias("labels"), "licenses.score"))
