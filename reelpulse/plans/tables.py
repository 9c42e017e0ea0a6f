"""Loading the captured tables of one data folder as typed DataFrames.

A data folder holds ``view_records``, ``like_records``, ``catalog_lines`` and
``api_requests`` as Parquet files.  Views and likes returned here are the
accepted, distinct records; rejected records are left out (the quarantine
jobs write them aside).
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from reelpulse.session import hadoop_path, prepare, run_dir
from reelpulse.sources import records as rec
from reelpulse.sources import topics


def view_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return rec.read_records(spark, rec.table_path(tables_dir, "view_records"))


def like_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return rec.read_records(spark, rec.table_path(tables_dir, "like_records"))


def catalog_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return rec.read_catalog_lines(spark, rec.table_path(tables_dir, "catalog_lines"))


def api_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return rec.read_requests(spark, rec.table_path(tables_dir, "api_requests"))


def views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted, distinct views."""
    return topics.views_source(view_records(spark, tables_dir), mode="drop")


def likes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted, distinct likes."""
    return topics.likes_source(like_records(spark, tables_dir), mode="drop")


def written(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a fresh folder under the work folder and read it back.

    Jobs that use the same decoded input in several branches read this
    table instead of decoding and de-duplicating the raw topic once per
    branch; the write also cuts the lineage, so a lost executor recomputes
    from the table rather than from the raw records.
    """
    path = run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def staged(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """``df`` as a written table that is removed at the end of the block."""
    spark = df.sparkSession
    path = run_dir(spark, name)
    df.write.parquet(path)
    try:
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        files, folder = hadoop_path(spark, path)
        files.delete(folder, True)


def written_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    return written(spark, views(spark, tables_dir), "typed_views")


def written_likes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return written(spark, likes(spark, tables_dir), "typed_likes")
