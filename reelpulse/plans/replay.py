"""Named request-log replay jobs: ``job(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelpulse.operators import ratings, requests
from reelpulse.plans import tables


def request_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Route and status of every logged request at its arrival time."""
    return requests.request_status(tables.api_requests(spark, tables_dir),
                                   tables.views(spark, tables_dir))


def answer_movie_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every movie report request answered as of its arrival time."""
    return requests.answer_movie_requests(tables.api_requests(spark, tables_dir),
                                          tables.written_views(spark, tables_dir))


def answer_leaderboard_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every leaderboard request answered with the board as it stood then."""
    views = tables.written_views(spark, tables_dir)
    pairs = tables.written(spark, ratings.views_likes_interval_join(
        views, tables.likes(spark, tables_dir)), "pairs")
    return requests.answer_leaderboard_requests(tables.api_requests(spark, tables_dir),
                                                views, pairs)
