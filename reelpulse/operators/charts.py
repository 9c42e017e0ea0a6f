"""Charts of the most-viewed titles, period by period, with how each title moved."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from reelpulse.functions.time_windows import window_start


def view_charts(views: DataFrame, k: int = 10, period_seconds: int = 3600) -> DataFrame:
    """The k most-viewed titles of every epoch-aligned period that has a view.

    Columns: period_start, rank, title, views, previous_rank (in the period directly
    before), best_rank and charts (in this and all earlier charts).  Ties go by title.
    Only titles that reach a chart take part in its history, so that step is small.
    """
    counts = views.groupBy(window_start(F.col("ts"), period_seconds).alias("period_start"), "title").agg(
        F.count(F.lit(1)).alias("views"))
    place = Window.partitionBy("period_start").orderBy(F.desc("views"), "title")
    chart = counts.withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= k)
    history = Window.partitionBy("title").orderBy("period_start")
    so_far = history.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    follows = F.unix_micros("period_start") - F.unix_micros(F.lag("period_start").over(history)) == period_seconds * 1_000_000
    return chart.select(
        "period_start", "rank", "title", "views", F.when(follows, F.lag("rank").over(history)).alias("previous_rank"),
        F.min("rank").over(so_far).alias("best_rank"), F.count(F.lit(1)).over(so_far).cast("int").alias("charts"))
