"""The movie catalog export: one JSON object per line.

A line is accepted when it is one strict JSON object whose ``id`` is a JSON
integer within 64 bits, ``original_title`` a JSON string and ``adult`` a JSON
boolean; other fields are ignored.  Failing lines go to the quarantine with
the first failing rule, never stopping the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from reelpulse import schemas
from reelpulse.functions.strict_json import with_decoded_object


def decode_catalog(lines: DataFrame) -> DataFrame:
    """Columns: line_no, line, _id, title, adult, reason."""
    text = lines.select("line_no", "line", F.coalesce(F.col("line"), F.lit("")).alias("text"))
    decoded = with_decoded_object(text, "text", schemas.CATALOG_FIELDS)
    return decoded.select(
        "line_no", "line",
        F.col("id").cast("bigint").alias("_id"),
        F.col("original_title").cast("string").alias("title"),
        F.col("adult").cast("boolean").alias("adult"),
        "reason")


def catalog_scan(lines: DataFrame) -> DataFrame:
    """Accepted lines as movies: line_no, _id, title, adult.

    Titles are kept exactly as decoded; an id listed on several lines gives
    several rows.
    """
    return (decode_catalog(lines).where(F.col("reason").isNull())
            .select("line_no", "_id", "title", "adult"))


def catalog_rejects(lines: DataFrame) -> DataFrame:
    """Rejected lines: line_no, line as stored, reason."""
    return (decode_catalog(lines).where(F.col("reason").isNotNull())
            .select("line_no", "line", "reason"))


def catalog_head(movies: DataFrame, n: int = 400, order_col: str = "line_no") -> DataFrame:
    """The first ``n`` accepted movies in file order: the traffic source's set."""
    return movies.orderBy(F.col(order_col)).limit(n)

