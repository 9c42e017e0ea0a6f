"""Plan shape: no cartesian products, no row-at-a-time Python, pruned scans."""

import contextlib
import io

from reelpulse.plans import jobs, replay


def formatted(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


plan_text = formatted


BATCH = ["tumbling_1m_stats", "views_likes_interval_join", "mean_score_per_title", "movie_report",
         "late_event_drop", "best_by_views", "like_match_counts", "renamed_movies"]


def test_no_cartesian_or_python_rows(spark, data_root):
    folder = f"{data_root}/sf0.001"
    for name in BATCH + ["answer_movie_requests", "answer_leaderboard_requests"]:
        fn = getattr(jobs, name, None) or getattr(replay, name)
        text = plan_text(fn(spark, folder))
        for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
            assert bad not in text, (name, bad)


def test_interval_join_is_an_equi_join_on_key_and_bucket(spark, data_root):
    text = formatted(jobs.views_likes_interval_join(spark, f"{data_root}/sf0.001"))
    assert "SortMergeJoin" in text or "BroadcastHashJoin" in text or "ShuffledHashJoin" in text
    assert "bucket" in text


def test_top_k_is_not_a_full_sort(spark, data_root):
    text = plan_text(jobs.best_by_views(spark, f"{data_root}/sf0.001"))
    assert "TakeOrderedAndProject" in text


def test_scan_reads_only_needed_columns(spark, data_root):
    text = formatted(jobs.catalog_scan(spark, f"{data_root}/sf0.001"))
    assert "ReadSchema: struct<line_no:bigint,line:string>" in text
    text = formatted(replay.request_status(spark, f"{data_root}/sf0.001"))
    assert "PushedFilters: [IsNotNull(value)]" in text


def test_payloads_are_not_parsed_inside_filters(spark, data_root):
    """Decoded-field filters must stay above the decoding, not be pushed into the scan."""
    folder = f"{data_root}/sf0.001"
    for name in ("views_likes_interval_join", "view_category_counts", "input_quality_summary",
                 "tumbling_1m_stats"):
        text = formatted(getattr(jobs, name)(spark, folder))
        filters = [line for line in text.splitlines()
                   if line.lstrip().startswith(("Condition", "DataFilters", "PushedFilters"))]
        assert not [f for f in filters if "parseJson" in f or "parse_json" in f], name
    text = formatted(replay.request_status(spark, folder))
    filters = [line for line in text.splitlines() if line.lstrip().startswith("Condition")]
    assert not [f for f in filters if "parseJson" in f or "parse_json" in f]


def test_reports_and_lookups_write_nothing(spark, data_root, monkeypatch):
    def refuse(*_args, **_kwargs):
        raise AssertionError("a table is written")

    monkeypatch.setattr("pyspark.sql.DataFrame.write", property(refuse))
    folder = f"{data_root}/sf0.001"
    for name in ("movie_report", "past_rollup", "last_minute_stats", "last_five_minutes_stats", "report_title",
                 "movie_lookup", "window_range_fetch", "late_event_drop", "like_match_counts"):
        getattr(jobs, name)(spark, folder)


def test_lookups_filter_records_in_the_scan(spark, data_root):
    found = jobs.window_range_fetch(spark, f"{data_root}/sf0.001", "7", 60, "2024-03-01 00:10:00", "2024-03-01 00:12:00")
    pushed = [line for line in formatted(found).splitlines() if line.startswith("PushedFilters")]
    assert len(pushed) == 1
    for part in ("GreaterThanOrEqual(ts,", "LessThan(ts,", "StringContains(value,7)"):
        assert part in pushed[0]
