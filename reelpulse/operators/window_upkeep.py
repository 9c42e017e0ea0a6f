"""Keeping stored window results right: adding newly arrived views, and those dropped as late."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from reelpulse.functions.time_windows import window_end, window_start
from reelpulse.operators.engagement import arrival_order, counter_aggs, with_total
from reelpulse.operators.lateness import SIZES, with_stream_time

COUNTERS = ("start_only", "half", "full")
KEYS = ["_id", "window_start"]


def minute_windows(counters: DataFrame) -> DataFrame:
    """Rows of _id, window_start, title and counters as whole rows of one-minute windows."""
    return with_total(counters).select(
        *KEYS, window_end(F.col("window_start"), 60).alias("window_end"), "title", *COUNTERS, "total")


def add_windows(kept: DataFrame, new: DataFrame) -> DataFrame:
    """One-minute windows of both, counters added up; where both have a window, the new title counts.

    Each side has one row per _id and window_start, and no view is in both.  One
    grouping of all rows does without a join.
    """
    columns = [*KEYS, "title", *COUNTERS]
    rows = kept.select(*columns, F.lit(False).alias("is_new")).unionByName(new.select(*columns, F.lit(True).alias("is_new")))
    return minute_windows(rows.groupBy(*KEYS).agg(
        F.max_by("title", "is_new").alias("title"), *(F.sum(name).cast("bigint").alias(name) for name in COUNTERS)))


def late_view_repairs(views: DataFrame) -> DataFrame:
    """Windows of both sizes that a zero-grace stream has wrong or lacks, as they should be.

    Columns: size_seconds, _id, window_start, window_end, title, start_only, half,
    full, total.  What the stream keeps and what it should keep are counted side by
    side, in one aggregation.  Views that have their stream_time already keep it.
    """
    timed = views if "stream_time" in views.columns else with_stream_time(views)
    sized = timed.select(
        "_id", "title", "view_category", "ts", "partition", "seq", "stream_time",
        F.explode(F.array(*map(F.lit, SIZES))).alias("size_seconds"))
    sized = sized.select("*", window_start(F.col("ts"), F.col("size_seconds")).alias("window_start"),
                         window_end(F.col("ts"), F.col("size_seconds")).alias("window_end"))
    on_time = F.col("stream_time") < F.col("window_end")
    counted = sized.groupBy("size_seconds", "_id", "window_start", "window_end").agg(
        F.max_by("title", arrival_order()).alias("title"), *counter_aggs(),
        F.max_by("title", F.when(on_time, arrival_order())).alias("live_title"),
        *(F.count_if(on_time & (F.col("view_category") == name)).alias(f"live_{name}") for name in COUNTERS),
        F.count_if(on_time).alias("live_views"))
    wrong = F.col("live_views") == 0
    for name in ("title", *COUNTERS):
        wrong = wrong | (F.col(name) != F.col(f"live_{name}"))
    return with_total(counted.where(wrong)).select(
        F.col("size_seconds").cast("int").alias("size_seconds"), "_id", "window_start", "window_end", "title", *COUNTERS, "total")
