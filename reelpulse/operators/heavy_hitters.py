"""Approximate most-viewed titles from bounded-memory summaries.

A summary is Spark's frequent-items sketch: it tracks a fixed number of titles
however many views it has seen, and summaries of parts merge into one of the
same size.  So a table needs one partial aggregation, and an unbounded stream
keeps a single row.

With n tracked titles an estimate exceeds the true count by less than 3.5 / n of
all views.  `tracked_titles` takes twice what the allowed error asks for, so that
every title that must be on the board also stands out from the error.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window, functions as F


def tracked_titles(epsilon: float) -> int:
    """Titles to track for an error of at most ``epsilon`` times all views."""
    if not 0 < epsilon < 1:
        raise ValueError("epsilon must lie between 0 and 1")
    return math.ceil(7 / epsilon)


def summarize(views: DataFrame, epsilon: float) -> DataFrame:
    """One row with the summary of all titles."""
    return views.select(F.expr(f"approx_top_k_accumulate(title, {tracked_titles(epsilon)})").alias("summary"))


def merge(summaries: DataFrame, epsilon: float) -> DataFrame:
    """One row with the summary of all that the given ones saw."""
    return summaries.select(F.expr(f"approx_top_k_combine(summary, {tracked_titles(epsilon)})").alias("summary"))


def top_from_summary(summary: DataFrame, k: int, tracked: int) -> DataFrame:
    """The board of a summary that tracks so many titles; at most k rows: rank, title, views."""
    found = summary.select(F.inline(F.expr(f"approx_top_k_estimate(summary, {tracked})")))
    order = [F.col("views").desc(), F.col("title").asc()]
    best = found.select(F.col("item").alias("title"), F.col("count").alias("views")).orderBy(*order).limit(k)
    return best.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "title", "views")


def approx_best_by_views(views: DataFrame, k: int = 10, epsilon: float = 0.001) -> DataFrame:
    """At most k rows: rank, title, views (an overestimate within epsilon * N)."""
    return top_from_summary(summarize(views, epsilon), k, tracked_titles(epsilon))
