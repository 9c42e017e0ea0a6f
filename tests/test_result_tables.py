"""Result tables: unfinished batches don't show, and old folders go."""

import os

from reelpulse.streaming.result_tables import CounterLog, Snapshot, UpsertLog


def rows(table, spark):
    return {r.k: r.v for r in table.read(spark).collect()}


def batch(spark, values):
    return spark.createDataFrame(list(values.items()), "k long, v long")


def folders(path):
    return [name for _, names, _ in os.walk(path) for name in names if name.startswith("batch_id=")]


def test_log_folds_and_stays_small(spark, scratch):
    log, want = UpsertLog(f"{scratch}/log", ["k"], fold_every=3), {}
    for n in range(14):
        changed = {n % 4: n, 100 + n: n}
        log.write_batch(batch(spark, changed), n)
        want |= changed
        assert rows(log, spark) == want
        assert len(folders(log.changes.path)) <= 9
    log.write_batch(batch(spark, {1: 13, 113: 13}), 13)  # a retried batch
    assert rows(UpsertLog(f"{scratch}/log", ["k"]), spark) == want


def test_half_written_batches_do_not_show(spark, scratch):
    log, snapshot = UpsertLog(f"{scratch}/log", ["k"]), Snapshot(f"{scratch}/table", ["k"])
    assert snapshot.read(spark) is None
    for n in range(2):
        log.write_batch(batch(spark, {n: n}), n)
        snapshot.write_batch(spark, batch(spark, {n: n}), n)
    for path in (log.changes.folder(1), snapshot.batches.folder(1)):
        os.remove(f"{path}/_SUCCESS")
    assert rows(log, spark) == rows(snapshot, spark) == {0: 0}


def test_only_the_last_snapshots_stay(spark, scratch):
    table = Snapshot(f"{scratch}/table", ["k"])
    for n in range(6):
        table.write_batch(spark, batch(spark, {n: n}), n)
    assert rows(table, spark) == {n: n for n in range(6)}
    assert len(folders(table.batches.path)) == 3


def test_counters_add_up_over_folds_retries_and_repairs(spark, scratch):
    log, want = CounterLog(f"{scratch}/log", ["k"], ["n"], "at", fold_every=3), {}

    def write(n):
        rows = [(n % 4, f"t{n}", 1, n), (100 + n, f"t{n}", 2, n)]
        log.write_batch(spark.createDataFrame(rows, "k long, title string, n long, at long"), n)
        return rows

    def found():
        return {r.k: (r.title, r.n) for r in log.read(spark).collect()}

    for n in range(8):
        for k, title, more, _ in write(n):
            want[k] = (title, want.get(k, ("", 0))[1] + more)
        assert found() == want
    write(7)  # a retried batch
    assert found() == want
    log.repair(spark.createDataFrame([(0, "late", 50)], "k long, title string, n long"))
    assert found() == want | {0: ("late", 50)}
    write(8)  # the stream goes on, on top of the repair
    assert found() == want | {0: ("t8", 51), 108: ("t8", 2)}
