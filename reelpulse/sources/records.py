"""Readers for topic records, the catalog export and the request log.

A topic is a table of records with their envelope (key, value, ts,
partition, seq).  Captured topics live in Parquet (or JSON) files; a live
topic is Kafka.  All readers use declared schemas.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from reelpulse import schemas


def table_path(tables_dir: str, name: str) -> str:
    """Path of a captured table named ``name`` inside ``tables_dir``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_records(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Batch read of captured topic records."""
    return spark.read.schema(schemas.RECORD).format(fmt).load(path)


def stream_records(spark: SparkSession, path: str, fmt: str = "parquet",
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of captured topic records, file by file in arrival order.

    ``path`` is a folder of record files, or one local file (then its folder
    is watched for that file name only).
    """
    reader = spark.readStream.schema(schemas.RECORD).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    local = path.removeprefix("file:")
    if os.path.isfile(local):
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).load(folder)
    return reader.load(path)


def kafka_records(spark: SparkSession, bootstrap: str, topic: str,
                  starting_offsets: str = "latest") -> DataFrame:
    """Streaming read of a live Kafka topic mapped to the record envelope.

    Needs the spark-sql-kafka package on the classpath.  Event time is the
    record timestamp, as in the topic itself.
    """
    raw = (spark.readStream.format("kafka")
           .option("kafka.bootstrap.servers", bootstrap)
           .option("subscribe", topic)
           .option("startingOffsets", starting_offsets)
           .load())
    return from_kafka_rows(raw)


def from_kafka_rows(raw: DataFrame) -> DataFrame:
    """Kafka source columns (binary key and value, timestamp, partition,
    offset) as the record envelope: key, value, ts, partition, seq."""
    return raw.select(
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        F.col("timestamp").alias("ts"),
        F.col("partition").cast("int").alias("partition"),
        F.col("offset").cast("bigint").alias("seq"),
    )


def read_catalog_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.CATALOG_LINE).parquet(path)


def read_requests(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.API_REQUEST).parquet(path)
