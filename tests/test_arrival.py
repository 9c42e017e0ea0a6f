"""Offsets of a live topic in any order: each record passes once, with the right stream time."""

import datetime as dt

import pytest

from reelpulse.plans.tables import written
from reelpulse.streaming import arrival

START = dt.datetime(2024, 3, 1)


def feed(spark, seen, records, block_rows):
    """Pass (seq, second, accepted) records of one partition on; second None is a tombstone's."""
    rows = spark.createDataFrame([(0, seq, START + dt.timedelta(seconds=at), accepted) for seq, at, accepted in records],
                                 "partition int, seq long, ts timestamp, accepted boolean")
    new = arrival.with_clock(arrival.unseen(rows, seen, block_rows), seen, block_rows).collect()
    after = arrival.seen_after(rows, seen, block_rows).collect()
    clock = {r.seq: r.stream_time and (r.stream_time - START).seconds for r in new}
    assert len(clock) == len(new)
    ranges = [(r["first"], r["last"]) for r in sorted(after, key=lambda r: r["first"])]
    return spark.createDataFrame(after, arrival.SEEN), clock, ranges


@pytest.mark.parametrize("block_rows", [2, 5, 1 << 16])
def test_unseen_records_pass_in_any_file_order(spark, block_rows):
    seen = spark.createDataFrame([], arrival.SEEN)
    seen, clock, ranges = feed(spark, seen, [(7, 70, True), (9, 60, True), (8, 99, False)], block_rows)
    assert clock == {7: 70, 8: 70, 9: 70} and ranges == [(7, 9)]
    seen, clock, ranges = feed(spark, seen, [(1, 10, True), (3, 80, True), (8, 99, False), (3, 80, True)], block_rows)
    assert clock == {1: 70, 3: 80} and ranges == [(1, 1), (3, 3), (7, 9)]
    seen, clock, ranges = feed(spark, seen, [(2, 5, None), (12, 81, True)], block_rows)
    assert clock == {2: 80, 12: 81} and ranges == [(1, 3), (7, 9), (12, 12)]
    seen, clock, ranges = feed(spark, seen, [(seq, 90, True) for seq in (1, 2, 3, 7, 8, 9, 12)], block_rows)
    assert clock == {} and ranges == [(1, 3), (7, 9), (12, 12)]
    seen, clock, ranges = feed(spark, seen, [(seq, seq, True) for seq in range(14)], block_rows)
    assert sorted(clock) == [0, 4, 5, 6, 10, 11, 13] and ranges == [(0, 13)]


def test_first_records_are_rejected(spark):
    seen, clock, _ = feed(spark, spark.createDataFrame([], arrival.SEEN), [(0, 5, False), (1, 6, None)], 4)
    assert clock == {0: None, 1: None}
    assert feed(spark, seen, [(2, 1, True)], 4)[1:] == ({2: 1}, [(0, 2)])


def test_a_partition_spreads_over_tasks(spark):
    rows = spark.range(1_000_000).selectExpr("0 partition", "id seq", "timestamp_seconds(id) ts", "true accepted")
    timed = arrival.with_clock(arrival.unseen(rows, spark.createDataFrame([], arrival.SEEN)), spark.createDataFrame([], arrival.SEEN))
    assert "Python" not in timed._jdf.queryExecution().toString()
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        in_tasks = timed.rdd.mapPartitions(lambda rows: [sum(1 for _ in rows)]).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert max(in_tasks) <= 700_000 and sum(in_tasks) == 1_000_000


def test_arrived_records_are_dealt_out_once(spark):
    rows = spark.range(1000).selectExpr("0 partition", "id div 2 seq", "timestamp_seconds(id div 2) ts", "true accepted")
    records = written(spark, arrival.in_blocks(rows, 64), "dealt")
    nothing = spark.createDataFrame([], arrival.SEEN).where("false")
    timed = arrival.with_clock(arrival.unseen(records, nothing, 64), nothing, 64)
    assert timed.where("unix_seconds(stream_time) = seq").count() == timed.count() == 500
    assert "SortMergeJoin" not in timed._jdf.queryExecution().executedPlan().toString()
