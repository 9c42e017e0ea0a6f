"""Topics with unusual records, made up for these tests."""

import datetime as dt

from pyspark.sql import functions as F

from reelpulse.operators import ratings, requests
from reelpulse.sources import topics

AT = dt.datetime(2024, 3, 1, 12)


def test_topic_of_tombstones(spark, scratch):
    records = spark.createDataFrame([("1", None, AT, 0, 5)],
                                    "key string, value string, ts timestamp, partition int, seq long")
    views = topics.views_source(records, mode="quarantine", rejects_path=f"{scratch}/rejects")
    assert views.collect() == []
    assert records.select(topics.newest_view_time(records)).first()[0] is None


def test_newest_view_lies_behind_rejected_ones(spark):
    good = '{"_id": 1, "title": "a", "view_category": "half"}'
    days = [(good, 9), (good, 5), ("{}", 2), ("{", 0)]
    records = spark.createDataFrame(
        [("1", value, AT - dt.timedelta(days=n), 0, 10 - n) for value, n in days],
        "key string, value string, ts timestamp, partition int, seq long")
    assert records.select(topics.newest_view_time(records)).first()[0] == AT - dt.timedelta(days=5)


def test_huge_scores_stop_no_board(spark):
    pairs = spark.createDataFrame([("big", 1e20, AT, AT), ("big", 2.0, AT, AT), ("small", 3.5, AT, AT)],
                                  "title string, score double, view_ts timestamp, like_ts timestamp")
    means = {r.title: r.score for r in ratings.mean_score_per_title(pairs).collect()}
    assert means == {"big": 5e19, "small": 3.5}
    views = pairs.select("title", F.col("view_ts").alias("ts"))
    for later in (dt.timedelta(minutes=5), dt.timedelta(hours=5)):  # in the same chunk of time and in a later one
        asked = spark.createDataFrame([(1, AT + later, "/stats/ten/best/score")],
                                      "request_id long, received_at timestamp, path string")
        board = requests.answer_leaderboard_requests(asked, views, pairs).orderBy("rank").collect()
        assert [(r.title, r.score) for r in board] == [("big", 5e19), ("small", 3.5)]
