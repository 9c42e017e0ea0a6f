"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes the documents that the one before it kept.  `run` writes every
stage's result under the session's work folder and reads it again for the next,
so a failure costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from reelpulse.llm import contamination, lines, packing, simhash, toxicity
from reelpulse.llm.queries import tokenized_documents
from reelpulse.session import run_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose probability of being toxic is below 0.3, by a model of the labelled ones."""
    model = toxicity.train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return toxicity.score(docs, model, into="toxicity").where("toxicity < 0.3").drop("toxicity")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without lines that an earlier line repeats up to one word."""
    return lines.remove_near_repeats(docs, keep=("lang", "source")).select(
        "doc_id", "text", "lang", "source", F.length("text").cast("long").alias("n_chars"))


def _keyed(docs: DataFrame) -> DataFrame:
    """Add `key`, which tells documents without an id or with the same id apart by their texts; no id comes last."""
    return docs.withColumn("key", F.struct(F.col("doc_id").isNull().alias("no_id"),
                                           F.coalesce("doc_id", F.lit(0)).alias("id"),
                                           F.xxhash64("text").alias("digest")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest id."""
    docs = _keyed(docs)
    groups = simhash.near_duplicates(docs, id_col="key", shingle=4, max_bits=4)
    # merged by key, so that equal rows meet without another exchange of the texts
    first = groups.where("key = component_id").select("key").hint("merge")
    return docs.join(first, "key", "left_semi").dropDuplicates(["key"]).drop("key")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    docs = _keyed(docs)
    found = contamination.leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), id_col="key")
    return docs.join(found.select("key").distinct(), "key", "left_anti").drop("key")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' tokens, placed in sequences of at most 2048."""
    return packing.pack(tokenized_documents(docs, capacity=2048), capacity=2048)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        out = f"{run_dir(spark, 'corpus')}/{name.replace(' ', '_')}"
        stage(spark, docs, sf_dir).write.parquet(out)
        docs = spark.read.parquet(out)
    return docs
