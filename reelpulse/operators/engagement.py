"""How far movies were watched: category counters per movie and per window.

A view's category counts only when it equals ``start_only``, ``half`` or
``full`` exactly; any other category still creates the movie's (or window's)
row and can set its title, but adds to no counter, so ``total`` is the sum of
the three counters and not the number of views.  The title of a group is that
of its last-arriving view: greatest ts, then partition, then seq.

All aggregations are partial aggregates, so a movie holding a large share of
views is combined map-side before the shuffle.  Where a group needs its last
title, views are first combined per title, with their arrival as one number of
fixed width: that is a hash aggregation, so views are never sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from reelpulse.functions.time_windows import window_start

ARRIVAL = ["ts", "partition", "seq"]
COUNTERS = ["start_only", "half", "full"]
HOUR_US = 3_600_000_000


def arrival_order() -> Column:
    """Sort key of a view's arrival: ts, then partition, then seq."""
    return F.struct(*[F.col(c) for c in ARRIVAL])


def _arrival_in_hour() -> Column:
    """The arrival of a view within its hour as one number of 38 digits at most: ts, partition, seq."""
    late = F.pmod(F.unix_micros("ts"), F.lit(HOUR_US)) * F.lit(1 << 31) + F.col("partition")
    return late.cast("decimal(19,0)") * F.expr("9223372036854775808BD") + F.col("seq")  # 2**63


def last_title_and_counters(views: DataFrame, *keys: str) -> DataFrame:
    """Per group, the title of its last-arriving view and its counters."""
    per_title = views.select(
        *keys, "title", "view_category", F.floor(F.unix_micros("ts") / F.lit(HOUR_US)).alias("hour"),
        _arrival_in_hour().alias("arrival")).groupBy(*keys, "hour", "title").agg(
        F.max("arrival").alias("arrival"), *counter_aggs())
    return per_title.groupBy(*keys).agg(
        F.max_by("title", F.struct("hour", "arrival")).alias("title"), *(F.sum(name).alias(name) for name in COUNTERS))


def counter_aggs() -> list[Column]:
    cat = F.col("view_category")
    return [F.count_if(cat == "start_only").alias("start_only"),
            F.count_if(cat == "half").alias("half"),
            F.count_if(cat == "full").alias("full")]


def with_total(df: DataFrame) -> DataFrame:
    return df.withColumn("total", F.col("start_only") + F.col("half") + F.col("full"))


def view_category_counts(views: DataFrame) -> DataFrame:
    """Per movie, all-time start_only, half and full counts and their total."""
    return with_total(views.groupBy("_id").agg(*counter_aggs()))


def latest_title(views: DataFrame) -> DataFrame:
    """Per movie, the title of its last-arriving view."""
    return last_title_and_counters(views, "_id").select("_id", "title")


def tumbling_stats(views: DataFrame, size_seconds: int) -> DataFrame:
    """Per movie and epoch-aligned tumbling window of ``size_seconds``.

    Columns: _id, window_start, window_end, title, start_only, half, full,
    total.  Windows are ``[window_start, window_end)``.
    """
    keyed = views.select(
        "_id", "title", "view_category", *ARRIVAL,
        window_start(F.col("ts"), size_seconds).alias("window_start"))
    return with_total(last_title_and_counters(keyed, "_id", "window_start")).select(
        "_id", "window_start",
        (F.col("window_start") + F.expr(f"INTERVAL {int(size_seconds)} SECONDS")).alias("window_end"),
        "title", "start_only", "half", "full", "total")


def tumbling_1m_stats(views: DataFrame) -> DataFrame:
    return tumbling_stats(views, 60)


def tumbling_5m_stats(views: DataFrame) -> DataFrame:
    """Five-minute windows, counted from views and not from one-minute rows.

    A view can be late for its minute and on time for its five minutes, so
    the two sizes are computed independently.
    """
    return tumbling_stats(views, 300)



def completion_rates(views: DataFrame) -> DataFrame:
    """Per movie, how far its audience watched, as shares of its counted views.

    Columns: _id, title (latest), total, half_or_more (share of half and full
    views), full_share (share of full views).  Views of other categories do
    not count, as in the counters; a movie with none has null shares.
    """
    stats = last_title_and_counters(views, "_id")
    total = F.col("start_only") + F.col("half") + F.col("full")
    return stats.select(
        "_id", "title", total.alias("total"),
        F.when(total > 0, (F.col("half") + F.col("full")) / total).alias("half_or_more"),
        F.when(total > 0, F.col("full") / total).alias("full_share"))
