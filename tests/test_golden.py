"""The hand-worked fixture: window stats, join, title results, boards, reports."""

import pytest

from pyspark.sql import functions as F

from fixtures import LIKES, at, like_rows, records, view_rows
from reelpulse.operators import engagement, lateness, leaderboards, ratings, reports
from reelpulse.sources import topics


@pytest.fixture()
def views(spark):
    return topics.views_source(records(spark, view_rows()))


@pytest.fixture()
def likes(spark):
    return topics.likes_source(records(spark, like_rows()))


def counters(row):
    return (row["start_only"], row["half"], row["full"])


def test_one_minute_windows(views):
    got = {(r["_id"], r["window_start"], r["title"], counters(r), r["total"])
           for r in engagement.tumbling_1m_stats(views).collect()}
    assert got == {
        (1, at(0), "Alpha", (1, 1, 1), 3), (1, at(60), "Alpha", (0, 0, 1), 1),
        (1, at(240), "Alpha", (0, 1, 0), 1), (1, at(300), "Alpha", (0, 0, 1), 1),
        (1, at(360), "Alpha II", (1, 0, 0), 1), (2, at(60), "Beta", (0, 1, 0), 1),
        (3, at(60), "Beta", (0, 0, 1), 1), (4, at(180), "Gamma", (0, 0, 0), 0)}


def test_five_minute_windows(views):
    got = {(r["_id"], r["window_start"], r["window_end"], r["title"], counters(r))
           for r in engagement.tumbling_5m_stats(views).collect()}
    assert got == {
        (1, at(0), at(300), "Alpha", (1, 2, 2)), (1, at(300), at(600), "Alpha II", (1, 0, 1)),
        (2, at(0), at(300), "Beta", (0, 1, 0)), (3, at(0), at(300), "Beta", (0, 0, 1)),
        (4, at(0), at(300), "Gamma", (0, 0, 0))}


def test_join_and_title_results(views, likes):
    pairs = ratings.views_likes_interval_join(views, likes)
    assert sorted((r["view_seq"], r["like_seq"]) for r in pairs.collect()) == [
        (1, 1), (2, 1), (2, 2), (3, 2), (4, 2), (5, 3), (6, 5), (7, 6)]
    scores = {r["title"]: (r["score_sum"], r["score_count"], r["score"])
              for r in ratings.mean_score_per_title(pairs).collect()}
    assert scores == {"Alpha": (11.0, 5, 2.2), "Beta": (7.0, 2, 3.5), "Gamma": (3.5, 1, 3.5)}
    per_title = {r["title"]: r["views"] for r in leaderboards.views_per_title(views).collect()}
    assert per_title == {"Alpha": 6, "Alpha II": 1, "Beta": 2, "Gamma": 1}
    matches = {r["seq"]: r["matches"] for r in ratings.like_match_counts(likes, pairs).collect()}
    assert matches == {1: 2, 2: 3, 3: 1, 4: 0, 5: 1, 6: 1, 7: 0}
    assert sum(matches.values()) == pairs.count() == 8
    assert len(LIKES) == len(matches)


def test_leaderboards_break_ties_by_title(views, likes):
    scores = ratings.mean_score_per_title(ratings.views_likes_interval_join(views, likes))
    per_title = leaderboards.views_per_title(views)

    def titles(df):
        return [r["title"] for r in df.orderBy("rank").collect()]

    assert titles(leaderboards.best_by_score(scores)) == ["Beta", "Gamma", "Alpha"]
    assert titles(leaderboards.best_by_views(per_title)) == ["Alpha", "Beta", "Alpha II", "Gamma"]
    assert titles(leaderboards.worst_by_score(scores)) == ["Alpha", "Beta", "Gamma"]
    assert titles(leaderboards.worst_by_views(per_title)) == ["Alpha II", "Gamma", "Beta", "Alpha"]
    assert titles(leaderboards.best_by_score(scores, 1)) == ["Beta"]
    assert titles(leaderboards.worst_by_views(per_title, 1)) == ["Alpha II"]


def _report(views, as_of, retention=None):
    return {r["_id"]: (r["title"], r["view_count"], tuple(r["past"]), tuple(r["last_minute"]),
                       tuple(r["last_five_minutes"]))
            for r in reports.movie_report(views, at(as_of), retention).collect()}


def test_reports(views):
    assert _report(views, 370) == {
        1: ("Alpha", 7, (2, 2, 3), (1, 0, 0), (1, 0, 1)),
        2: ("Beta", 1, (0, 1, 0), (0, 0, 0), (0, 0, 0)),
        3: ("Beta", 1, (0, 0, 1), (0, 0, 0), (0, 0, 0)),
        4: ("Gamma", 0, (0, 0, 0), (0, 0, 0), (0, 0, 0))}
    assert _report(views, 370, 60) == {1: ("Alpha", 2, (1, 0, 1), (1, 0, 0), (1, 0, 1))}
    assert _report(views, 60)[1] == ("Alpha", 4, (1, 1, 2), (1, 1, 2), (1, 1, 2))


def test_report_parts_agree_with_report(views):
    as_of = at(370)
    past = {r["_id"]: counters(r) for r in reports.past_rollup(views, as_of).collect()}
    minute = {r["_id"]: counters(r) for r in reports.last_minute_stats(views, as_of).collect()}
    five = {r["_id"]: counters(r) for r in reports.last_five_minutes_stats(views, as_of).collect()}
    title = {r["_id"]: r["title"] for r in reports.report_title(views, as_of).collect()}
    full = _report(views, 370)
    assert {k: v[2] for k, v in full.items()} == past
    assert {k: v[3] for k, v in full.items()} == minute
    assert {k: v[4] for k, v in full.items()} == five
    assert {k: v[0] for k, v in full.items()} == title


def test_lookup_and_range_fetch(views):
    assert reports.movie_lookup(views, "9").count() == 0
    assert reports.movie_lookup(views, "１").count() == 5  # fullwidth digit one
    assert reports.movie_lookup(views, "0001").count() == 5
    for bad in ("abc", "", "-1", "1.0", "99999999999999999999"):
        with pytest.raises(ValueError):
            reports.movie_lookup(views, bad)
    got = reports.window_range_fetch(views, "1", 60, at(60), at(300))
    assert sorted(r["window_start"] for r in got.collect()) == [at(60), at(240), at(300)]
    assert reports.window_range_fetch(views, "1", 300, at(300), at(300)).count() == 1
    assert reports.window_range_fetch(views, "1", 60, at(300), at(60)).count() == 0


def test_exact_zero_grace(spark):
    late_views = [(i + 1, s, 7, "Late", "half") for i, s in enumerate([10, 70, 20, 30, 65])]
    views = topics.views_source(records(spark, view_rows(late_views)))
    stats = {r["window_start"]: r["total"] for r in lateness.exact_replay_stats(views, 60).collect()}
    assert stats == {at(0): 1, at(60): 2}
    five = {r["window_start"]: r["total"] for r in lateness.exact_replay_stats(views, 300).collect()}
    assert five == {at(0): 5}
    flags = {r["seq"]: (r["late_1m"], r["late_5m"]) for r in lateness.late_event_drop(views).collect()}
    assert flags == {1: (False, False), 2: (False, False), 3: (True, False), 4: (True, False),
                     5: (False, False)}
    counts = lateness.late_view_counts(views).collect()
    assert [(r["size_seconds"], r["late_views"], r["max_delay_ms"]) for r in counts] == [(60, 2, 50000)]


def test_stream_time_blocks_span_block_edges(spark):
    """The blocked running maximum equals a plain one when blocks are tiny."""
    rows = [(i + 1, s, 7, "T", "full") for i, s in
            enumerate([5, 130, 20, 200, 61, 59, 400, 399, 250, 700, 10])]
    views = topics.views_source(records(spark, view_rows(rows)))
    expected = {}
    high = None
    for seq, s, *_ in rows:
        high = s if high is None else max(high, s)
        expected[seq] = at(high)
    for block in (1, 2, 3, 64):
        got = {r["seq"]: r["stream_time"]
               for r in lateness.with_stream_time(views, block).collect()}
        assert got == expected


def test_failfast_mode_stops_on_reject(spark):
    rows = view_rows() + [("5", '{"_id":5,', at(1), 0, 99)]  # made-up cut-off payload
    df = topics.views_source(records(spark, rows))
    with pytest.raises(Exception, match="rejected view record"):
        df.collect()
    kept = topics.views_source(records(spark, rows), mode="drop").count()
    assert kept == 10


def test_redelivered_copies_count_once_and_resends_twice(spark):
    rows = view_rows()
    copies = rows + rows[:3]  # stored twice: same partition and seq
    resend = rows + [(rows[0][0], rows[0][1], rows[0][2], 0, 50)]  # resent at a new offset

    def count(rs):
        counts = engagement.view_category_counts(topics.views_source(records(spark, rs)))
        return counts.where("_id = 1").first()["start_only"]

    assert count(copies) == 2
    assert count(resend) == 3


def test_completion_rates(views):
    got = {r["_id"]: (r["title"], r["total"], r["half_or_more"], r["full_share"])
           for r in engagement.completion_rates(views).collect()}
    assert got[1] == ("Alpha II", 7, 5 / 7, 3 / 7)
    assert got[4] == ("Gamma", 0, None, None)


def test_report_from_window_tables_equals_report_from_views(views):
    windows_1m = engagement.tumbling_1m_stats(views)
    windows_5m = engagement.tumbling_5m_stats(views)
    for as_of in (370, 400):
        got = reports.movie_report_from_windows(windows_1m, windows_5m,
                                                F.lit(at(as_of)).cast("timestamp"))
        want = reports.movie_report(views, at(as_of))
        assert sorted(got.collect()) == sorted(want.collect())


def test_stream_time_matches_brute_force_on_shuffled_offsets(spark):
    """Random made-up arrival orders over two partitions, tiny and large blocks."""
    import random
    rng = random.Random(11)
    rows, expected = [], {}
    for partition in (0, 1):
        times = [rng.randrange(0, 900) for _ in range(60)]
        high = None
        for offset, seconds in enumerate(times):
            seq = 1000 * partition + offset
            rows.append((seq, seconds, 3 + partition, "T", "half", partition))
            high = seconds if high is None else max(high, seconds)
            expected[(partition, seq)] = at(high)
    records_rows = []
    for seq, seconds, movie, title, cat, partition in rows:
        records_rows += view_rows([(seq, seconds, movie, title, cat)], partition=partition)
    views = topics.views_source(records(spark, records_rows))
    for block in (1, 7, 1 << 16):
        got = {(r["partition"], r["seq"]): r["stream_time"]
               for r in lateness.with_stream_time(views, block).collect()}
        assert got == expected
