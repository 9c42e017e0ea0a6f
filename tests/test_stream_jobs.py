"""The named streaming jobs give what the batch jobs give over the same tables."""

import pytest

from compare import diff, rows_of_spark
from reelpulse.plans import jobs
from reelpulse.streaming import jobs as stream_jobs


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/odd"


def same(got, want):
    extra, missing = diff(rows_of_spark(got.select(*want.columns)), rows_of_spark(want))
    assert not extra and not missing


@pytest.mark.parametrize("stream, batch", [
    ("stream_running_views", "views_per_title"), ("stream_interval_join", "views_likes_interval_join"),
    ("stream_running_mean_score", "mean_score_per_title"), ("result_table_sink", "view_category_counts")])
def test_stream_equals_batch(spark, folder, stream, batch):
    same(getattr(stream_jobs, stream)(spark, folder), getattr(jobs, batch)(spark, folder))


def test_window_stats_equal_the_exact_replay(spark, folder):
    found = stream_jobs.stream_window_stats(spark, folder)
    same(found.where("size_seconds = 60"), jobs.exact_replay_1m_stats(spark, folder))
    same(found.where("size_seconds = 300"), jobs.exact_replay_5m_stats(spark, folder))


def test_reports_and_boards_are_served(spark, folder):
    assert stream_jobs.stream_movie_report(spark, folder).count() == \
        jobs.exact_replay_1m_stats(spark, folder).select("_id").distinct().count()
    boards = stream_jobs.stream_leaderboards(spark, folder)
    same(boards.where("board = 'best/views'").select("rank", "title", "views"), jobs.best_by_views(spark, folder))


def test_restart_goes_on_where_it_stopped(spark, folder):
    found = {(r.run, r.result): r.rows for r in stream_jobs.audience_stream_restart(spark, folder).collect()}
    assert 0 < found["stopped", "window_stats"] < found["resumed", "window_stats"]
    assert found["resumed", "views_per_title"] == jobs.views_per_title(spark, folder).count()
    assert found["resumed", "pairs"] == jobs.views_likes_interval_join(spark, folder).count()
