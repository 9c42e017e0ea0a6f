"""Request replay against the batch operators evaluated at each arrival time."""

import pytest
from pyspark.sql import functions as F

from fixtures import at, like_rows, records, view_rows
from reelpulse.functions.ids import parse_id_text
from reelpulse.operators import leaderboards, ratings, reports, requests
from reelpulse.sources import topics

# Made-up request log: (request_id, seconds, path).
REQUESTS = [
    (1, 0, "/movies/1"), (2, 59.999, "/movies/1"), (3, 60, "/movies/1"), (4, 300, "/movies/1"),
    (5, 370, "/movies/1"), (6, 365, "/movies/０００１"), (7, 120, "/movies/4"), (8, 110, "/movies/3"),
    (9, 10, "/movies/2"), (10, 400, "/movies/9"), (11, 50, "/movies/abc"),
    (12, 50, "/movies/99999999999999999999"), (13, 50, "/movies/"), (14, 50, "/movies/1/"),
    (15, 50, "/MOVIES/1"), (16, 50, "/movies/+1"), (17, 200, "/stats/ten/best/views"),
    (18, 205, "/stats/ten/worst/score"), (19, 1, "/stats/ten/best/score"),
    (20, 400, "/stats/ten/worst/views"), (21, 400, "/stats/ten/best/score/"),
    (22, 75, "/stats/ten/best/score"), (23, 300, "/movies/1.0"), (24, 300, "/movies/ 1"),
]


@pytest.fixture()
def log(spark):
    return spark.createDataFrame([(i, at(s), p) for i, s, p in REQUESTS],
                                 "request_id long, received_at timestamp, path string")


@pytest.fixture()
def views(spark):
    return topics.views_source(records(spark, view_rows()))


@pytest.fixture()
def likes(spark):
    return topics.likes_source(records(spark, like_rows()))


def test_status_and_routes(log, views):
    got = {r["request_id"]: (r["route"], r["status"])
           for r in requests.request_status(log, views).collect()}
    assert got[1] == ("movie", 200) and got[6] == ("movie", 200) and got[8] == ("movie", 200)
    assert got[9] == ("movie", 500)  # movie 2 is first viewed at 100 s
    assert got[7] == ("movie", 500)  # movie 4 is first viewed at 200 s
    assert got[10] == ("movie", 500) and got[12] == ("movie", 500)
    for rid in (11, 16, 23, 24):
        assert got[rid] == ("movie", 404)
    for rid in (13, 14, 15, 21):
        assert got[rid] == ("none", 404)
    for rid in (17, 18, 19, 20, 22):
        assert got[rid] == ("leaderboard", 200)


def test_movie_answers_equal_reports_at_arrival(log, views):
    answers = {r["request_id"]: r for r in requests.answer_movie_requests(log, views).collect()}
    assert len(answers) == 13 + 2  # every movie route, 404s included
    for rid, seconds, path in REQUESTS:
        row = answers.get(rid)
        if row is None or row["status"] != 200:
            continue
        movie_id = parse_id_text(path.split("/")[2])
        want = reports.movie_report(views, at(seconds)).where(F.col("_id") == movie_id).first()
        assert want is not None
        assert (row["title"], row["view_count"], row["past"], row["last_minute"],
                row["last_five_minutes"]) == (want["title"], want["view_count"], want["past"],
                                              want["last_minute"], want["last_five_minutes"])
    assert answers[11]["_id"] is None and answers[11]["title"] is None
    assert answers[10]["_id"] == 9 and answers[10]["past"] is None


@pytest.mark.parametrize("k, spans", [(10, (3600,)), (10, (86_400, 3_600, 60)), (1, (120, 60)), (2, (300, 20))])
def test_board_answers_equal_boards_at_arrival(log, views, likes, k, spans):
    pairs = ratings.views_likes_interval_join(views, likes)
    got = requests.answer_leaderboard_requests(log, views, pairs, k=k, spans=spans)
    by_request = {}
    for r in got.collect():
        by_request.setdefault(r["request_id"], []).append(
            (r["rank"], r["title"], r["score"], r["views"]))
    for rid, seconds, path in REQUESTS:
        if not path.startswith("/stats/ten/") or path.endswith("/"):
            continue
        t = at(seconds)
        board = path[len("/stats/ten/"):]
        upto_views = views.where(F.col("ts") <= t)
        upto_pairs = pairs.where((F.col("view_ts") <= t) & (F.col("like_ts") <= t))
        per_title = leaderboards.views_per_title(upto_views)
        scores = ratings.mean_score_per_title(upto_pairs)
        want = leaderboards.all_boards(per_title, scores).where(F.col("board") == board)
        expected = sorted((r["rank"], r["title"], r["score"], r["views"]) for r in want.collect() if r["rank"] <= k)
        assert sorted(by_request.get(rid, [])) == expected, (rid, board)


def test_few_of_many_changing_titles_are_contenders(spark):
    """Title i has i + 1 views in the first hour and gets one more in the second."""
    changes = spark.range(200).select(
        F.lit("views").alias("metric"), F.format_string("t%03d", "id").alias("title"),
        F.explode(F.array(F.struct(F.lit(0).alias("second"), (F.col("id") + 1).alias("n")),
                          F.struct(F.lit(3600).alias("second"), F.lit(1).cast("bigint").alias("n")))).alias("step")) \
        .select("metric", "title", F.col("step.second").cast("bigint").alias("second"), "step.n",
                *(F.lit(0).cast("decimal(38,0)").alias(name) for name in ("high", "mid", "low")),
                F.lit(0.0).alias("rest"), *(F.lit(None).cast("double").alias(name) for name in ("least", "most")))
    asks = spark.createDataFrame([("views", True, 3700), ("views", False, 3700)],
                                 "metric string, descending boolean, second long")
    everyone = changes.where("second = 0").crossJoin(asks.select("descending")).select(
        "metric", "descending", "title", F.lit(0).cast("bigint").alias("start"),
        *(F.lit(0).cast(changes.schema[name].dataType).alias(name) for name in requests.SUMS))
    got = requests._contenders(everyone, changes, asks, None, 3600, k=3).collect()
    assert {(r["title"], r["n"]) for r in got if r["descending"]} == {(f"t{i}", i + 1) for i in range(196, 200)}
    assert {(r["title"], r["n"]) for r in got if not r["descending"]} == {("t000", 1), ("t001", 2), ("t002", 3)}


def test_boards_without_requests_or_views_are_empty(log, views, likes):
    pairs = ratings.views_likes_interval_join(views, likes)
    assert requests.answer_leaderboard_requests(log.limit(0), views, pairs, spans=(60,)).isEmpty()
    assert requests.answer_leaderboard_requests(log, views.limit(0), pairs.limit(0), spans=(60,)).isEmpty()
