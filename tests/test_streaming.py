"""Streaming results equal batch results across micro-batches and a restart.

The odd tables are cut into files in arrival order (offset ranges of every
partition); stored second copies go to the last file, as redeliveries do.
The first run sees half of the files, the second run resumes on the same
checkpoints after the rest arrive, one file per micro-batch.
"""

import os

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from compare import diff, rows_of_spark
from reelpulse.operators import lateness, leaderboards, ratings
from reelpulse.plans import tables
from reelpulse.streaming.pipeline import AudienceStreams

PARTS = 4


def split_in_arrival_order(source: str, folder: str, parts: int = PARTS) -> list[str]:
    table = pq.read_table(source)
    order = pc.sort_indices(table, [("partition", "ascending"), ("seq", "ascending")])
    table = table.take(order)
    keys = list(zip(table["partition"].to_pylist(), table["seq"].to_pylist()))
    seen, first_rows, copies = set(), [], []
    for i, key in enumerate(keys):
        (copies if key in seen else first_rows).append(i)
        seen.add(key)
    firsts = table.take(pa.array(first_rows, pa.int64()))
    rank = {}
    bucket = []
    counts = {}
    for p in firsts["partition"].to_pylist():
        counts[p] = counts.get(p, 0) + 1
    for p in firsts["partition"].to_pylist():
        rank[p] = rank.get(p, -1) + 1
        bucket.append(min(parts - 1, rank[p] * parts // counts[p]))
    os.makedirs(folder, exist_ok=True)
    os.makedirs(folder + "_staging", exist_ok=True)
    paths = []
    for b in range(parts):
        idx = [i for i, x in enumerate(bucket) if x == b]
        chunk = firsts.take(pa.array(idx, pa.int64()))
        if b == parts - 1 and copies:
            chunk = pa.concat_tables([chunk, table.take(pa.array(copies, pa.int64()))])
        paths.append(os.path.join(folder, f"part-{b:04d}.parquet"))
        pq.write_table(chunk, staged(paths[-1]))
    return paths


def staged(path: str) -> str:
    folder, name = os.path.split(path)
    return os.path.join(folder + "_staging", name)


def release(paths, upto, start_time=1_700_000_000):
    for i, path in enumerate(paths[:upto]):
        if not os.path.exists(path):
            os.replace(staged(path), path)
            os.utime(path, (start_time + i, start_time + i))


@pytest.fixture(scope="module")
def streamed(spark, data_root):
    import tempfile
    work = tempfile.mkdtemp(prefix="reelpulse-stream-")
    views = split_in_arrival_order(f"{data_root}/odd/view_records.parquet", f"{work}/views")
    likes = split_in_arrival_order(f"{data_root}/odd/like_records.parquet", f"{work}/likes")
    job = AudienceStreams(root=f"{work}/job", views_path=f"{work}/views",
                          likes_path=f"{work}/likes", max_files_per_trigger=1,
                          decoded_files_per_trigger=2)
    release(views, 2)
    release(likes, 2)
    job.run_until_caught_up(spark)
    first_run = job.views_per_title(spark).agg({"views": "sum"}).first()[0]
    release(views, PARTS)
    release(likes, PARTS)
    job.run_until_caught_up(spark)
    job.first_run_views = first_run
    return job


@pytest.fixture(scope="module")
def batch(spark, data_root):
    folder = f"{data_root}/odd"
    views = tables.views(spark, folder)
    likes = tables.likes(spark, folder)
    pairs = ratings.views_likes_interval_join(views, likes)
    return {"views": views, "likes": likes, "pairs": pairs,
            "scores": ratings.mean_score_per_title(pairs),
            "per_title": leaderboards.views_per_title(views)}


def same(a, b):
    extra, missing = diff(rows_of_spark(a), rows_of_spark(b))
    assert not extra and not missing, (list(extra)[:3], list(missing)[:3])


def test_window_stats_equal_exact_replay(spark, streamed, batch):
    got = streamed.window_stats(spark)
    for size in (60, 300):
        want = lateness.exact_replay_stats(batch["views"], size)
        same(got.where(F.col("size_seconds") == size).drop("size_seconds"), want)


def test_running_views_equal_batch(spark, streamed, batch):
    same(streamed.views_per_title(spark), batch["per_title"])


def test_pairs_equal_batch_join(spark, streamed, batch):
    same(streamed.pairs(spark), batch["pairs"])


def test_running_scores_equal_batch(spark, streamed, batch):
    same(streamed.scores_per_title(spark), batch["scores"])


def test_boards_equal_batch(spark, streamed, batch):
    want = leaderboards.all_boards(batch["per_title"], batch["scores"])
    same(streamed.boards(spark), want)


def test_first_run_saw_only_the_released_files(spark, streamed, batch):
    assert 0 < streamed.first_run_views < batch["views"].count()


def test_restart_without_new_data_changes_nothing(spark, streamed):
    before = rows_of_spark(streamed.window_stats(spark))
    streamed.run_until_caught_up(spark)
    assert sorted(rows_of_spark(streamed.window_stats(spark))) == sorted(before)


def test_lookup_in_the_live_table_reads_one_movie(spark, streamed, batch):
    movie = str(batch["views"].groupBy("_id").count().orderBy(F.desc("count")).first()["_id"])
    on_time = lateness.exact_replay_stats(batch["views"], 60)
    found = streamed.window_range_fetch(spark, movie)
    same(found, on_time.where(F.col("_id") == int(movie)))
    starts = sorted(r.window_start for r in found.collect())
    some = streamed.window_range_fetch(spark, movie, lo=starts[1], hi=starts[-2])
    assert sorted(r.window_start for r in some.collect()) == starts[1:-1]
    plan = found._jdf.queryExecution().toString()
    assert f"EqualTo(_id,{movie})" in plan  # the filter reaches the files, whose rows are in order of ids
    for wrong in ("", "x1", "9" * 20):
        with pytest.raises(ValueError):
            streamed.window_range_fetch(spark, wrong)


def test_live_report_reads_window_tables(spark, streamed, batch):
    from reelpulse.operators import reports
    at = batch["views"].select(F.max("ts")).scalar()
    want = reports.movie_report_from_windows(
        lateness.exact_replay_stats(batch["views"], 60),
        lateness.exact_replay_stats(batch["views"], 300), at)
    same(streamed.movie_report(spark), want)


def test_late_views_one_record_per_micro_batch(spark, scratch):
    """Views at 10, 70, 20, 30, 65 s arriving in that order, one per micro-batch."""
    import datetime as dt
    from fixtures import at, view_rows
    rows = view_rows([(i + 1, s, 7, "Late", "half") for i, s in enumerate([10, 70, 20, 30, 65])])
    folder = f"{scratch}/views"
    arrow_schema = pa.schema([("key", pa.string()), ("value", pa.string()),
                              ("ts", pa.timestamp("us", tz="UTC")), ("partition", pa.int32()),
                              ("seq", pa.int64())])
    os.makedirs(folder + "_staging", exist_ok=True)
    for i, row in enumerate(rows):
        key, value, ts, partition, seq = row
        table = pa.table([[key], [value], [ts.replace(tzinfo=dt.timezone.utc)], [partition], [seq]],
                         schema=arrow_schema)
        pq.write_table(table, f"{folder}_staging/part-{i:04d}.parquet")
    paths = [f"{folder}/part-{i:04d}.parquet" for i in range(len(rows))]
    os.makedirs(folder, exist_ok=True)
    release(paths, len(paths))
    job = AudienceStreams(root=f"{scratch}/job", views_path=folder, likes_path=folder,
                          max_files_per_trigger=1)
    job.run_until_caught_up(spark, ("views", "windows"))
    got = {(r["size_seconds"], r["window_start"]): r["half"]
           for r in job.window_stats(spark).collect()}
    assert got == {(60, at(0)): 1, (60, at(60)): 2, (300, at(0)): 5}
    decoded = spark.read.parquet(job.path("decoded_views"))
    assert decoded.select(F.max("seq")).first()[0] == 5


def test_streamed_events_sink_equals_batch_encoding(spark, streamed, batch):
    from reelpulse.sources import sinks
    out = streamed.root + "_events"
    query = streamed.start_events_sink(spark, out)
    query.awaitTermination()
    got = sinks.read_written_records(spark, out)
    same(got, sinks.encode_views(batch["views"]))


def test_upsert_log_compaction_keeps_latest_rows(spark, streamed):
    out = streamed.root + "_compacted"
    streamed.window_table.compact(spark, out)
    same(spark.read.parquet(out).select(*streamed.window_table.read(spark).columns),
         streamed.window_table.read(spark))


def test_stream_and_batch_sources_give_the_same_rows(spark, streamed, batch):
    from reelpulse.sources import topics
    from reelpulse.streaming.pipeline import DECODED_LIKES, DECODED_VIEWS
    views = spark.read.schema(DECODED_VIEWS).parquet(streamed.path("decoded_views"))
    likes = spark.read.schema(DECODED_LIKES).parquet(streamed.path("decoded_likes"))
    same(views.where("reason IS NULL").select(*topics.VIEW_COLUMNS), batch["views"])
    same(likes.where("reason IS NULL").select(*topics.LIKE_COLUMNS), batch["likes"])


def test_running_heavy_hitter_summary_keeps_its_bound(spark, streamed, batch):
    import dataclasses
    epsilon = 0.05
    job = dataclasses.replace(streamed, decoded_files_per_trigger=1)
    query = job.start_approx_views(spark, epsilon)
    query.awaitTermination()
    assert len(query.recentProgress) > 1
    exact = {r["title"]: r["views"] for r in batch["per_title"].collect()}
    n = sum(exact.values())
    got = job.approx_best_by_views(spark, 5).collect()
    assert 0 < len(got) <= 5
    for r in got:
        assert exact[r["title"]] <= r["views"] <= exact[r["title"]] + epsilon * n
    counts = sorted(exact.values(), reverse=True)
    must = {t for t, c in exact.items() if c > counts[4] + epsilon * n}
    assert must <= {r["title"] for r in got}


def test_live_start_all_reaches_the_batch_results(spark, streamed, batch):
    """All stages running together on a processing-time trigger, then stopped."""
    import dataclasses
    job = dataclasses.replace(streamed, root=streamed.root + "_live",
                              trigger={"processingTime": "1 second"})
    queries = job.start_all(spark)
    try:
        for query in queries:
            query.processAllAvailable()
        for query in queries:
            query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()
    same(job.views_per_title(spark), batch["per_title"])
    same(job.pairs(spark), batch["pairs"])
    same(job.scores_per_title(spark), batch["scores"])
