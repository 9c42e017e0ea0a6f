"""Per-movie audience reports over the window results.

Parameters shared by every function here:

``as_of``
    The report instant (default: the greatest ts of any accepted view).
    Views after it are ignored.
``retention_seconds``
    Optional.  With a retention R only the one-minute windows whose end is
    after ``M - R`` are kept, M being the greatest ts up to ``as_of``.
    Without one, every window counts and ``past`` is the lifetime total.

"Last minute" is the current bucket, not a trailing 60 seconds: it adds the
kept one-minute windows whose start lies in ``[as_of - 60 s, as_of]``, both
ends inclusive, so on a minute boundary two windows count.  "Last five
minutes" does the same over five-minute windows, which retention never cuts.
A movie gets a report only when it has a kept one-minute window.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, functions as F

from reelpulse.functions.ids import parse_id_text
from reelpulse.functions.time_windows import ceil_to_window, window_end
from reelpulse.operators.engagement import tumbling_stats

COUNTERS = ["start_only", "half", "full"]


def resolve_as_of(views: DataFrame, as_of: dt.datetime | str | None) -> Column:
    """The report instant as a column: a literal, or the latest view's ts."""
    if as_of is None:
        return views.select(F.max("ts")).scalar()
    return F.lit(as_of).cast("timestamp")


def _seconds(n: float) -> Column:
    return F.make_dt_interval(secs=F.lit(float(n)))


def _per_movie(views: DataFrame, as_of, retention_seconds: float | None) -> DataFrame:
    """Per movie with a kept one-minute window: its title and all counters of the report.

    Everything comes from one aggregation of the one-minute windows.  Five-minute
    windows consist of whole minutes, so those that start in the last 300 seconds
    hold the minutes from that instant, rounded up to a window start, on.
    """
    at = resolve_as_of(views, as_of)
    upto = views.where(F.col("ts") <= at)
    start = F.col("window_start")
    kept = F.lit(True)
    if retention_seconds is not None:
        kept = F.col("window_end") > upto.select(F.max("ts")).scalar() - _seconds(retention_seconds)
    spans = {"p": kept, "m": kept & (start >= at - _seconds(60)),
             "f": start >= ceil_to_window(at - _seconds(300), 300)}
    return tumbling_stats(upto, 60).groupBy("_id").agg(
        F.min_by("title", F.when(kept, start)).alias("title"), F.count_if(kept).alias("kept"),
        *[F.sum(F.when(inside, F.col(c)).otherwise(0)).cast("bigint").alias(f"{span}_{c}")
          for span, inside in spans.items() for c in COUNTERS]).where("kept > 0")


def _named(per_movie: DataFrame, span: str) -> DataFrame:
    return per_movie.select("_id", *[F.col(f"{span}_{c}").alias(c) for c in COUNTERS])


def past_rollup(views: DataFrame, as_of=None, retention_seconds: float | None = None) -> DataFrame:
    """Per movie, the counters summed over its kept one-minute windows."""
    return _named(_per_movie(views, as_of, retention_seconds), "p")


def last_minute_stats(views: DataFrame, as_of=None,
                      retention_seconds: float | None = None) -> DataFrame:
    """Per movie with a kept window, counters of windows starting in the last minute."""
    return _named(_per_movie(views, as_of, retention_seconds), "m")


def last_five_minutes_stats(views: DataFrame, as_of=None,
                            retention_seconds: float | None = None) -> DataFrame:
    """Per movie with a kept one-minute window, its last-five-minutes counters."""
    return _named(_per_movie(views, as_of, retention_seconds), "f")


def report_title(views: DataFrame, as_of=None,
                 retention_seconds: float | None = None) -> DataFrame:
    """Per movie, the title of its oldest kept one-minute window."""
    return _per_movie(views, as_of, retention_seconds).select("_id", "title")


def _counters(prefix: str) -> Column:
    return F.struct(*[F.col(f"{prefix}{c}").cast("bigint").alias(c) for c in COUNTERS])


def _report(per_movie: DataFrame) -> DataFrame:
    return per_movie.select(
        "_id", "title",
        (F.col("p_start_only") + F.col("p_half") + F.col("p_full")).cast("bigint").alias("view_count"),
        _counters("p_").alias("past"),
        _counters("m_").alias("last_minute"),
        _counters("f_").alias("last_five_minutes"))


def movie_report(views: DataFrame, as_of=None,
                 retention_seconds: float | None = None) -> DataFrame:
    """For every movie with a kept window: title, view_count, past, last_minute, last_five_minutes.

    ``view_count`` is the sum of the three ``past`` counters.
    """
    return _report(_per_movie(views, as_of, retention_seconds))


def movie_lookup(views: DataFrame, id_text: str) -> DataFrame:
    """Every one-minute window row of one movie; raises ``ValueError`` on a bad id."""
    movie_id = parse_id_text(id_text)
    return tumbling_stats(views.where(F.col("_id") == F.lit(movie_id)), 60)


def in_window_range(rows: DataFrame, size_seconds: int, lo=None, hi=None) -> DataFrame:
    """Rows whose ts lies in a window of ``size_seconds`` that starts in ``[lo, hi]``; None is no bound."""
    if size_seconds not in (60, 300):
        raise ValueError("size must be 60 or 300 seconds")
    if lo is not None:
        rows = rows.where(F.col("ts") >= ceil_to_window(F.lit(lo).cast("timestamp"), size_seconds))
    if hi is not None:
        rows = rows.where(F.col("ts") < window_end(F.lit(hi).cast("timestamp"), size_seconds))
    return rows


def window_range_fetch(views: DataFrame, id_text: str, size_seconds: int,
                       lo=None, hi=None) -> DataFrame:
    """One movie's windows of ``size_seconds`` whose start lies in ``[lo, hi]``.

    Selection is by window start only, so the window that starts at ``hi`` is whole.
    """
    chosen = views.where(F.col("_id") == F.lit(parse_id_text(id_text)))
    return tumbling_stats(in_window_range(chosen, size_seconds, lo, hi), size_seconds)


def movie_report_from_windows(minute_windows: DataFrame, five_minute_windows: DataFrame,
                              as_of: Column, retention_seconds: float | None = None,
                              latest: Column | None = None) -> DataFrame:
    """The movie report read from maintained window tables, as a live service would.

    ``minute_windows`` and ``five_minute_windows`` are window stat rows (for
    example the streaming job's result table).  Windows starting after
    ``as_of`` are ignored; with a retention, one-minute windows must end
    after ``latest - retention`` (``latest`` defaults to ``as_of``).  When
    ``as_of`` is at or after the newest view this equals ``movie_report``
    over the views that built the tables.
    """
    kept = minute_windows.where(F.col("window_start") <= as_of)
    if retention_seconds is not None:
        newest = as_of if latest is None else latest
        kept = kept.where(F.col("window_end") > newest - _seconds(retention_seconds))
    inside = (F.col("window_start") >= as_of - _seconds(60)) & (F.col("window_start") <= as_of)
    per_movie = kept.groupBy("_id").agg(
        F.min_by("title", "window_start").alias("title"),
        *[F.sum(c).alias(f"p_{c}") for c in COUNTERS],
        *[F.sum(F.when(inside, F.col(c)).otherwise(F.lit(0))).alias(f"m_{c}") for c in COUNTERS])
    recent = five_minute_windows.where(
        (F.col("window_start") >= as_of - _seconds(300)) & (F.col("window_start") <= as_of)) \
        .groupBy("_id").agg(*[F.sum(c).alias(f"f_{c}") for c in COUNTERS])
    joined = per_movie.join(recent, "_id", "left").fillna(0, [f"f_{c}" for c in COUNTERS])
    return _report(joined)
