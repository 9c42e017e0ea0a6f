"""Result tables joined and folded: all movies in one table, and a compacted update log."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from reelpulse.operators.engagement import latest_title


def movie_audience(catalog: DataFrame, views: DataFrame, likes: DataFrame, pairs: DataFrame) -> DataFrame:
    """One row per movie found in the catalog, the views or the likes.

    Each source is brought to one row per movie before the joins, so a movie with
    a large share of the views costs no more there than any other.
    """
    listed = catalog.groupBy("_id").agg(F.max_by(F.struct("title", "adult"), "line_no").alias("line")) \
        .select("_id", F.col("line.title").alias("catalog_title"), "line.adult")
    viewed = views.groupBy("_id").agg(
        F.count(F.lit(1)).alias("views"), F.count_if(F.col("view_category") == "full").alias("full_views"))
    titles = latest_title(views).withColumnRenamed("title", "viewed_title")
    liked = likes.groupBy("_id").agg(F.count(F.lit(1)).alias("likes"))
    scored = pairs.groupBy("_id").agg(F.count(F.lit(1)).alias("pairs"), F.avg("score").alias("score"))
    counts = {name: 0 for name in ("views", "full_views", "likes", "pairs")}
    return (listed.join(viewed, "_id", "full").join(liked, "_id", "full").join(titles, "_id", "left")
            .join(scored, "_id", "left").fillna(counts)
            .select("_id", "catalog_title", "adult", "viewed_title", "views", "full_views", "likes", "pairs", "score"))


def updated_catalog(kept: DataFrame, newer: DataFrame) -> DataFrame:
    """The kept movie catalog brought up to date with a newer export, and what changed.

    Both have line_no, _id, title and adult; an id's last line counts.  Columns: _id,
    title, adult, old_title, old_adult, change (added, removed, changed or same).
    Removed movies stay, as their views still count.
    """
    def listed(movies: DataFrame, name: str) -> DataFrame:
        return movies.groupBy("_id").agg(F.max_by(F.struct("title", "adult"), "line_no").alias(name))

    old, new = F.col("old"), F.col("new")
    change = (F.when(old.isNull(), "added").when(new.isNull(), "removed").when(old != new, "changed").otherwise("same"))
    now = F.coalesce(new, old)
    return listed(kept, "old").join(listed(newer, "new"), "_id", "full").select(
        "_id", now["title"].alias("title"), now["adult"].alias("adult"), old["title"].alias("old_title"),
        old["adult"].alias("old_adult"), change.alias("change"))


def compact_log(log: DataFrame, finished: DataFrame) -> DataFrame:
    """The newest row per movie and window of an update log, with the number of rows folded into it.

    Rows of batches that never finished are leftovers and don't count.
    """
    row = F.struct("batch_id", "title", "start_only", "half", "full")
    return (log.join(finished.select("batch_id").distinct(), "batch_id", "left_semi")
            .groupBy("_id", "window_start")
            .agg(F.max_by(row, "batch_id").alias("newest"), F.count(F.lit(1)).alias("log_rows"))
            .select("_id", "window_start", "newest.*", "log_rows"))
