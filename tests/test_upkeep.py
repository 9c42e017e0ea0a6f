"""Jobs that run again and again: nothing is counted or stored twice."""

from pyspark.sql import functions as F

from compare import diff, rows_of_spark
from reelpulse.operators import engagement, window_upkeep
from reelpulse.plans import jobs, tables
from reelpulse.streaming.result_tables import UpsertLog


def same(got, want):
    extra, missing = diff(rows_of_spark(got.select(want.columns)), rows_of_spark(want))
    assert not extra and not missing, (list(extra)[:3], list(missing)[:3])


def test_a_retried_refresh_counts_no_view_twice(spark, data_root, scratch):
    folder = f"{data_root}/odd"
    once = rows_of_spark(jobs.incremental_window_refresh(spark, folder, scratch))
    assert diff(rows_of_spark(jobs.incremental_window_refresh(spark, folder, scratch)), once) == ({}, {})
    further = jobs.incremental_window_refresh(spark, folder, scratch, batch_id=2)  # the same views, as if they were new
    added = jobs.tumbling_1m_stats(spark, folder).agg(F.sum("total")).first()[0]
    assert further.agg(F.sum("total")).first()[0] == sum(row[-1] for row in once) + added


def test_repaired_windows_count_every_view(spark, data_root, scratch):
    folder = f"{data_root}/odd"
    live = UpsertLog(scratch, ["_id", "size_seconds", "window_start"])
    repairs = jobs.late_view_repair(spark, folder, scratch)
    assert 0 < repairs.count() < live.read(spark).count()
    views = tables.views(spark, folder)
    for size in (60, 300):
        same(live.read(spark).where(f"size_seconds = {size}"), engagement.tumbling_stats(views, size))
    row = live.read(spark).orderBy("_id", "size_seconds", "window_start").limit(1).withColumn("title", F.lit("newer"))
    live.write_batch(row, 1)  # the stream goes on over a repair
    assert live.read(spark).where("title = 'newer'").count() == 1


def test_archive_and_sink_hold_each_record_once(spark, data_root, scratch):
    folder = f"{data_root}/odd"
    manifest = rows_of_spark(jobs.topic_archive(spark, folder, f"{scratch}/archive"))
    assert diff(rows_of_spark(jobs.topic_archive(spark, folder, f"{scratch}/archive")), manifest) == ({}, {})
    views = tables.view_records(spark, folder).distinct()
    archived = spark.read.parquet(f"{scratch}/archive").where("topic = 'views'")
    assert archived.where("day != to_date(ts)").count() == 0
    same(archived.drop("topic", "day"), views)
    for _ in range(2):
        assert jobs.events_sink(spark, folder, f"{scratch}/events").count() == tables.views(spark, folder).count()


def test_unrecovered_rejects_stay_in_quarantine(spark, data_root):
    from reelpulse.session import work_dir
    import glob
    folder = f"{data_root}/odd"
    before = set(glob.glob(f"{work_dir(spark).removeprefix('file:')}/view_rejects_left/*"))
    recovered = jobs.view_reject_recovery(spark, folder).count()
    left, = set(glob.glob(f"{work_dir(spark).removeprefix('file:')}/view_rejects_left/*")) - before
    assert recovered > 0
    assert spark.read.parquet(left).count() + recovered == jobs.view_rejects(spark, folder).count()


def test_repairs_use_the_stream_time_that_views_have(spark):
    view = spark.sql("SELECT 7L _id, 'A' title, 'full' view_category, timestamp_seconds(0) ts, 0 partition, 1L seq, "
                     "timestamp_seconds(100) stream_time")
    assert [r.size_seconds for r in window_upkeep.late_view_repairs(view).collect()] == [60]
