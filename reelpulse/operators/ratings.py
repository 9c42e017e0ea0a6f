"""Ratings matched to nearby views, and the pair-weighted mean score.

The interval join pairs every accepted view with every accepted like of the
same record key (exact text; null keys never match) whose timestamps differ
by at most the tolerance, both bounds inclusive.  A like near three views
yields three pairs, so the mean score per title weighs each like by the views
it matched; it is not the plain mean of likes.

Scale: matching on the key alone would compare every view of a popular movie
with every like of it.  Event time is cut into buckets four tolerances wide and
the bucket joins the key: each like is copied to the one or two buckets that it
can reach, each view sits in its own bucket, so every pair is found exactly once
and a hot movie's rows spread over all its time buckets.  Adaptive execution splits a bucket that is still
skewed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from reelpulse.functions import exact_sums

PAIR_COLUMNS = ["view_partition", "view_seq", "like_partition", "like_seq", "_id", "title",
                "view_category", "score", "view_ts", "like_ts"]


def _bucket(us, width_us: int):
    return ((us - F.pmod(us, F.lit(width_us))) / F.lit(width_us)).cast("long")


def views_likes_interval_join(views: DataFrame, likes: DataFrame,
                              tolerance_seconds: float = 30, new: str | None = None) -> DataFrame:
    """One row per (view, like) pair of equal key within the tolerance.

    ``new`` names a flag that both tables have; then one of the two must be new.
    """
    tol_us = int(round(tolerance_seconds * 1_000_000))
    if tol_us < 0:
        raise ValueError("tolerance must be non-negative")
    width = max(4 * tol_us, 1)
    us = F.unix_micros("ts")
    flag = F.lit(True) if new is None else F.col(new)
    v = views.where(F.col("key").isNotNull()).select(
        "key", F.col("partition").alias("view_partition"), F.col("seq").alias("view_seq"),
        "_id", "title", "view_category", F.col("ts").alias("view_ts"),
        flag.alias("view_is_new"), _bucket(us, width).alias("bucket"))
    lk = likes.where(F.col("key").isNotNull()).select(
        F.col("key").alias("like_key"), F.col("partition").alias("like_partition"),
        F.col("seq").alias("like_seq"), "score", F.col("ts").alias("like_ts"),
        flag.alias("like_is_new"),
        F.explode(F.sequence(_bucket(us - tol_us, width), _bucket(us + tol_us, width))).alias("like_bucket"))
    pairs = v.join(
        lk,
        (v["key"] == lk["like_key"]) & (v["bucket"] == lk["like_bucket"])
        & (F.abs(F.unix_micros("view_ts") - F.unix_micros("like_ts")) <= F.lit(tol_us))
        & (v["view_is_new"] | lk["like_is_new"]),
        "inner")
    return pairs.select(*PAIR_COLUMNS)


def score_sums() -> list[Column]:
    """Aggregates that `mean_scores` turns into the sum and mean of scores."""
    return [*(F.sum(part).alias(name) for name, part in exact_sums.parts_of(F.col("score")).items()),
            F.count(F.lit(1)).alias("score_count")]


def mean_scores(sums: DataFrame) -> DataFrame:
    """Per title: score_sum, score_count and score (the mean)."""
    summed = sums.select("title", "score_count",
                         exact_sums.total({name: F.col(name) for name in exact_sums.PARTS}).alias("score_sum"))
    return summed.select("title", "score_sum", "score_count",
                         (F.col("score_sum") / F.col("score_count")).alias("score"))


def mean_score_per_title(pairs: DataFrame) -> DataFrame:
    """Per view title: score_sum, score_count and score over the pairs.

    The sum is exact before it is rounded to a double, so equal means stay equal
    when boards break ties by title.
    """
    return mean_scores(pairs.groupBy("title").agg(*score_sums()))


def score_by_view_category(pairs: DataFrame) -> DataFrame:
    """Per title and view category: likes credited to such views, and the mean of their scores.

    Each like is credited to the nearest of the views it is paired with; of equally
    near ones to the latest, then by partition and offset.
    """
    distance = F.abs(F.unix_micros("view_ts") - F.unix_micros("like_ts"))
    order = F.struct(-distance, "view_ts", "view_partition", "view_seq")
    credited = pairs.groupBy("like_partition", "like_seq").agg(
        F.max_by(F.struct("title", "view_category", "score"), order).alias("view")).select("view.*")
    sums = credited.groupBy("title", "view_category").agg(*score_sums())
    total = exact_sums.total({name: F.col(name) for name in exact_sums.PARTS})
    return sums.select("title", "view_category", F.col("score_count").alias("likes"),
                       (total / F.col("score_count")).alias("score"))


def like_match_counts(likes: DataFrame, pairs: DataFrame) -> DataFrame:
    """Per accepted like, the number of views it was paired with (0 if none)."""
    per_like = pairs.groupBy("like_partition", "like_seq").agg(
        F.count(F.lit(1)).alias("matches"))
    joined = likes.join(
        per_like,
        (likes["partition"] == per_like["like_partition"]) & (likes["seq"] == per_like["like_seq"]),
        "left")
    return joined.select("partition", "seq", "key", "_id", "ts", "score",
                         F.coalesce(F.col("matches"), F.lit(0)).cast("bigint").alias("matches"))
