"""Round trips through the record and document sinks."""

import json

from pyspark.sql import functions as F

from compare import diff, rows_of_spark
from reelpulse.operators import leaderboards, ratings, reports
from reelpulse.plans import jobs, tables
from reelpulse.sources import sinks, topics


def test_view_records_round_trip(spark, data_root, scratch):
    views = tables.views(spark, f"{data_root}/odd")
    path = f"{scratch}/events"
    sinks.write_records(sinks.encode_views(views), path)
    sinks.write_records(sinks.encode_views(views), path)  # a retried write leaves one copy
    written = sinks.read_written_records(spark, path)
    assert written.count() == views.count()
    as_records = written.select("key", "value", "ts", F.col("source_partition").alias("partition"),
                                F.col("source_seq").alias("seq"))
    back = topics.views_source(as_records)
    extra, missing = diff(rows_of_spark(back.select("partition", "seq", "_id", "title",
                                                    "view_category", "ts")),
                          rows_of_spark(views.select("partition", "seq", "_id", "title",
                                                     "view_category", "ts")))
    assert not extra and not missing
    ids = views.select("partition", "seq", F.col("_id").cast("string").alias("id_text"))
    keyed = written.join(ids, (written["source_partition"] == ids["partition"])
                         & (written["source_seq"] == ids["seq"]))
    assert keyed.where(F.col("key") != F.col("id_text")).count() == 0


def test_like_records_round_trip(spark, data_root, scratch):
    likes = tables.likes(spark, f"{data_root}/odd")
    sinks.write_records(sinks.encode_likes(likes), f"{scratch}/likes")
    written = sinks.read_written_records(spark, f"{scratch}/likes")
    back = topics.likes_source(written.select(
        "key", "value", "ts", F.col("source_partition").alias("partition"),
        F.col("source_seq").alias("seq")))
    extra, missing = diff(rows_of_spark(back.select("partition", "seq", "_id", "score")),
                          rows_of_spark(likes.select("partition", "seq", "_id", "score")))
    assert not extra and not missing


def test_json_documents_parse_back(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = {r["name"]: json.loads(r["doc"]) for r in jobs.results_json_export(spark, folder).collect()}
    views = tables.views(spark, folder)
    report = {r["_id"]: r for r in reports.movie_report(views).collect()}
    assert {n for n in docs if n.startswith("movies/")} == {f"movies/{i}" for i in report}
    for movie_id, row in report.items():
        doc = docs[f"movies/{movie_id}"]
        assert doc["title"] == row["title"] and doc["view_count"] == row["view_count"]
        assert doc["past"] == row["past"].asDict()
        assert doc["last_five_minutes"] == row["last_five_minutes"].asDict()
    per_title = leaderboards.views_per_title(views)
    scores = ratings.mean_score_per_title(
        ratings.views_likes_interval_join(views, tables.likes(spark, folder)))
    want = [{"title": r["title"], "views": r["views"]}
            for r in leaderboards.best_by_views(per_title).orderBy("rank").collect()]
    assert docs["best/views"] == want
    want = [{"title": r["title"], "score": r["score"]}
            for r in leaderboards.worst_by_score(scores).orderBy("rank").collect()]
    assert docs["worst/score"] == want


def test_kafka_rows_map_onto_the_envelope(spark):
    import datetime as dt
    # Made-up rows shaped like the Kafka source's output.
    raw = spark.createDataFrame(
        [(b"7", b'{"_id":7,"score":4.5}', dt.datetime(2024, 3, 1), 3, 120),
         (None, None, dt.datetime(2024, 3, 1, 0, 0, 1), 3, 121)],
        "key binary, value binary, timestamp timestamp, partition int, offset long")
    from reelpulse.sources.records import from_kafka_rows
    likes = topics.likes_source(from_kafka_rows(raw))
    rows = likes.collect()
    assert [(r["key"], r["partition"], r["seq"], r["_id"], r["score"]) for r in rows] == [
        ("7", 3, 120, 7, 4.5)]
