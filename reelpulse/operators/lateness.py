"""Exact zero-grace lateness, replayed from the record order.

A stream processor with zero grace drops a view once the stream time of its
partition has reached the end of the view's window.  A view's stream time
is the greatest ts among accepted views of the same topic partition with an
offset (seq) not above its own.

That is a running maximum in offset order, which a window function over the
whole partition would compute in one task.  Instead the offsets are cut into
fixed blocks: the maximum of each block is a small table, a running maximum
over those block maxima gives each block the stream time before it, and a
running maximum inside each block (a bounded group) finishes the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from reelpulse.functions.time_windows import window_end
from reelpulse.operators.engagement import tumbling_stats

BLOCK_ROWS = 1 << 16
SIZES = (60, 300)


def with_stream_time(views: DataFrame, block_rows: int = BLOCK_ROWS, time: Column | None = None) -> DataFrame:
    """Add ``stream_time`` to every (distinct) accepted view.

    ``time`` is what advances the stream time, ``ts`` by default; rows where it is
    null only read it.
    """
    time = F.col("ts") if time is None else time
    blocked = views.withColumn("block", F.floor(F.col("seq") / F.lit(block_rows)))
    block_max = blocked.groupBy("partition", "block").agg(F.max(time).alias("block_max"))
    before = Window.partitionBy("partition").orderBy("block") \
        .rowsBetween(Window.unboundedPreceding, -1)
    prior = block_max.select("partition", "block",
                             F.max("block_max").over(before).alias("prior_max"))
    within = Window.partitionBy("partition", "block").orderBy("seq") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = blocked.withColumn("run_max", F.max(time).over(within))
    joined = running.join(prior, ["partition", "block"], "left")
    return joined.withColumn("stream_time", F.greatest("run_max", "prior_max")) \
        .drop("block", "run_max", "prior_max")


def _late(size: int):
    return F.col("stream_time") >= window_end(F.col("ts"), size)


def late_event_drop(views: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Per accepted view record: partition, seq, _id, ts, late_1m, late_5m."""
    timed = with_stream_time(views, block_rows)
    return timed.select("partition", "seq", "_id", "ts",
                        _late(60).alias("late_1m"), _late(300).alias("late_5m"))


def exact_replay_stats(views: DataFrame, size_seconds: int,
                       block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Window stats as the zero-grace stream keeps them: late views dropped."""
    return on_time_stats(with_stream_time(views, block_rows), size_seconds)


def on_time_stats(timed: DataFrame, size_seconds: int) -> DataFrame:
    """Window stats of the views, with their stream time, that are not late for this size."""
    return tumbling_stats(timed.where(~_late(size_seconds)), size_seconds)


def late_view_counts(views: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Per window size and movie: late_views and max_delay_ms (stream time minus ts)."""
    timed = with_stream_time(views, block_rows)
    sized = timed.select(
        "_id", "ts", "stream_time",
        F.explode(F.array(*[F.struct(F.lit(s).alias("size_seconds"), _late(s).alias("late"))
                            for s in SIZES])).alias("s"))
    late = sized.where(F.col("s.late"))
    delay_ms = F.floor((F.unix_micros("stream_time") - F.unix_micros("ts")) / F.lit(1000))
    return late.groupBy(F.col("s.size_seconds").cast("int").alias("size_seconds"), "_id").agg(
        F.count(F.lit(1)).alias("late_views"),
        F.max(delay_ms).cast("bigint").alias("max_delay_ms"))
