"""A long backlog makes larger files and folders, not many more."""

import glob

from reelpulse.streaming import live_join
from reelpulse.streaming.jobs import restartable_streams, streams_for
from reelpulse.streaming.pipeline import PAIRS
from reelpulse.streaming.result_tables import Appended


def test_live_join_keeps_few_folders(spark, scratch):
    hourly = spark.range(480).selectExpr("id % 2 = 0 is_view", "'7' key", "timestamp_seconds(id div 2 * 3600 + id % 2 * 30) ts",
                                         "0 partition", "id seq", "7L _id", "'A' title", "'full' view_category", "1D score")
    pairs = Appended(f"{scratch}/pairs", PAIRS)
    join = live_join.LiveJoin(f"{scratch}/matched", pairs, 30)
    join.write_batch(hourly.where("seq % 4 < 3"), 0)
    join.write_batch(hourly.where("seq % 4 = 3"), 1)  # each like here is exactly 30 seconds after an earlier view
    assert sorted(r.view_seq for r in pairs.read(spark).collect()) == list(range(0, 480, 2))
    assert len(glob.glob(f"{scratch}/matched/*=*")) == 40


def test_decoded_files_grow_with_the_topic(spark, scratch):
    # made-up views, enough for 200 files of 1,000 records
    views = spark.range(200_000).selectExpr(
        "'7' key", """'{"_id": 7, "title": "A", "view_category": "full"}' value""", "timestamp_seconds(id) ts", "0 partition", "id seq")
    views.write.parquet(f"{scratch}/view_records.parquet")
    job = restartable_streams(spark, scratch)
    job.run_until_caught_up(spark, ("views",))
    assert job.decoded_views_table.read(spark).count() == 200_000
    assert 50 <= len(glob.glob(f"{job.path('decoded_views')}/batch_id=*/*.parquet")) <= 60


def test_window_counts_keep_no_state(spark, data_root):
    job = streams_for(spark, f"{data_root}/odd", "windows")
    job.run_until_caught_up(spark, ("views", "windows"))
    assert job.window_stats(spark).count() > 0
    assert glob.glob(f"{job.path('_checkpoints')}/window*/commits/0".removeprefix("file:"))
    assert not glob.glob(f"{job.path('_checkpoints')}/window*/state/*".removeprefix("file:"))
