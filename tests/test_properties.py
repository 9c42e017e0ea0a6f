"""Invariants that tie the results together, on the odd tables."""

import pytest
from pyspark.sql import functions as F

from compare import diff, rows_of_spark
from reelpulse.functions.time_windows import window_start
from reelpulse.operators import engagement, ratings
from reelpulse.plans import tables


@pytest.fixture(scope="module")
def odd(spark, data_root):
    folder = f"{data_root}/odd"
    return tables.views(spark, folder), tables.likes(spark, folder)


def test_total_is_the_sum_of_counters(odd):
    views, _ = odd
    w1 = engagement.tumbling_1m_stats(views)
    assert w1.where(F.col("total") != F.col("start_only") + F.col("half") + F.col("full")).count() == 0


def test_minute_windows_add_up_to_five_minute_windows(odd):
    views, _ = odd
    w1 = engagement.tumbling_1m_stats(views)
    rolled = w1.groupBy("_id", window_start(F.col("window_start"), 300).alias("window_start")).agg(
        *[F.sum(c).alias(c) for c in ("start_only", "half", "full", "total")])
    w5 = engagement.tumbling_5m_stats(views).select(
        "_id", "window_start", "start_only", "half", "full", "total")
    extra, missing = diff(rows_of_spark(rolled), rows_of_spark(w5))
    assert not extra and not missing


def test_score_counts_add_up_to_pairs(odd):
    views, likes = odd
    pairs = ratings.views_likes_interval_join(views, likes)
    total = ratings.mean_score_per_title(pairs).agg(F.sum("score_count")).first()[0]
    assert total == pairs.count() > 0


def test_bucketed_join_equals_plain_join(odd):
    views, likes = odd
    v, lk = views.alias("v"), likes.alias("l")
    plain = v.join(lk, (F.col("v.key") == F.col("l.key"))
                   & (F.abs(F.unix_micros("v.ts") - F.unix_micros("l.ts")) <= 30_000_000)).select(
        F.col("v.partition"), F.col("v.seq"), F.col("l.partition"), F.col("l.seq"))
    bucketed = ratings.views_likes_interval_join(views, likes).select(
        "view_partition", "view_seq", "like_partition", "like_seq")
    extra, missing = diff(rows_of_spark(bucketed), rows_of_spark(plain))
    assert not extra and not missing
