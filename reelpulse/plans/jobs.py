"""Named batch jobs over one data folder: ``job(spark, tables_dir) -> DataFrame``.

Each job reads the captured tables of ``tables_dir`` whole and returns its
result lazily, except where the job's purpose is to write (quarantine,
sinks), which it does before returning the written table read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from reelpulse.functions.ids import parse_id_text
from reelpulse.operators import (audience, charts, engagement, heavy_hitters, lateness, leaderboards, migration,
                                 quality, ratings, recovery, reports, window_upkeep)
from reelpulse import schemas
from reelpulse.plans import refresh, tables
from reelpulse.session import run_dir
from reelpulse.sources import catalog, sinks, topics
from reelpulse.streaming.result_tables import Snapshot, UpsertLog

# ---------------------------------------------------------------- sources


def views_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed views in quarantine mode: rejects are written to their own table."""
    records = tables.view_records(spark, tables_dir)
    return topics.views_source(records, mode="quarantine",
                               rejects_path=run_dir(spark, "view_rejects"))


def likes_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed ratings in quarantine mode: rejects are written to their own table."""
    records = tables.like_records(spark, tables_dir)
    return topics.likes_source(records, mode="quarantine",
                               rejects_path=run_dir(spark, "like_rejects"))


def view_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """View records failing decoding, written to a quarantine table and read back."""
    out = run_dir(spark, "view_rejects")
    topics.view_rejects(tables.view_records(spark, tables_dir)).write.parquet(out)
    return spark.read.parquet(out)


def like_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Like records failing decoding, written to a quarantine table and read back."""
    out = run_dir(spark, "like_rejects")
    topics.like_rejects(tables.like_records(spark, tables_dir)).write.parquet(out)
    return spark.read.parquet(out)


def catalog_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The catalog's movies; lines that fail are written to their own table."""
    lines = tables.catalog_lines(spark, tables_dir)
    catalog.catalog_rejects(lines).write.parquet(run_dir(spark, "catalog_rejects"))
    return catalog.catalog_scan(lines)


def catalog_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.catalog_rejects(tables.catalog_lines(spark, tables_dir))


def catalog_head(spark: SparkSession, tables_dir: str, n: int = 400) -> DataFrame:
    return catalog.catalog_head(catalog.catalog_scan(tables.catalog_lines(spark, tables_dir)), n)


def events_sink(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Accepted views re-encoded as keyed JSON records in a folder, read back.

    Running again with the same ``out_dir`` adds only views that are not there yet.
    """
    return sinks.add_missing(sinks.encode_views(tables.views(spark, tables_dir)), out_dir or run_dir(spark, "view_events"),
                             ["source_partition", "source_seq"])


def topic_archive(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Both topics copied into an archive by day, before their records expire; returns its manifest.

    Running again with the same ``out_dir`` adds only records that are not there yet.
    """
    captured = {"views": tables.view_records(spark, tables_dir), "likes": tables.like_records(spark, tables_dir)}
    return sinks.archive_topics(captured, out_dir or run_dir(spark, "archive"))


def topic_migration(spark: SparkSession, tables_dir: str, partitions: int = 16, out_dir: str | None = None) -> DataFrame:
    """Both topics written anew with another number of partitions, so that views and likes of a key meet.

    Running again with the same ``out_dir`` adds only records that are not there yet.
    """
    dealt = [migration.dealt_anew(records, partitions).select(F.lit(topic).alias("topic"), "*") for topic, records in
             (("views", tables.view_records(spark, tables_dir)), ("likes", tables.like_records(spark, tables_dir)))]
    return sinks.add_missing(dealt[0].unionByName(dealt[1]), out_dir or run_dir(spark, "migrated"),
                             ["topic", "target_partition", "partition", "seq"], folders=("topic", "target_partition"))


def view_reject_recovery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected views typed from their key and the catalog, written for replay and read back.

    The other rejects stay in quarantine: they are written to a table of their own.
    """
    rejects = tables.written(spark, topics.view_rejects(tables.view_records(spark, tables_dir)), "view_rejects")
    movies = catalog.catalog_scan(tables.catalog_lines(spark, tables_dir))
    recovered = tables.written(spark, recovery.recovered_views(rejects, movies), "recovered_views")
    tables.written(spark, rejects.join(recovered, ["partition", "seq"], "left_anti"), "view_rejects_left")
    return recovered


def input_quality_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    view_rec = tables.view_records(spark, tables_dir)
    like_rec = tables.like_records(spark, tables_dir)
    return quality.topic_quality("views", view_rec, schemas.VIEW_FIELDS) \
        .unionByName(quality.topic_quality("likes", like_rec, schemas.LIKE_FIELDS))


# ------------------------------------------------------------- engagement


def tumbling_1m_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return engagement.tumbling_1m_stats(tables.views(spark, tables_dir))


def tumbling_5m_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return engagement.tumbling_5m_stats(tables.views(spark, tables_dir))


def view_category_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return engagement.view_category_counts(tables.views(spark, tables_dir))


def latest_title(spark: SparkSession, tables_dir: str) -> DataFrame:
    return engagement.latest_title(tables.views(spark, tables_dir))


def completion_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per movie, the share of its views watched halfway or fully."""
    return engagement.completion_rates(tables.views(spark, tables_dir))


def renamed_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.renamed_movies(tables.views(spark, tables_dir))


def shared_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.shared_titles(tables.views(spark, tables_dir))


# --------------------------------------------------------------- lateness


def late_event_drop(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lateness.late_event_drop(tables.views(spark, tables_dir))


def exact_replay_1m_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lateness.exact_replay_stats(tables.views(spark, tables_dir), 60)


def exact_replay_5m_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lateness.exact_replay_stats(tables.views(spark, tables_dir), 300)


def late_view_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lateness.late_view_counts(tables.views(spark, tables_dir))


# ---------------------------------------------------------------- ratings


def views_likes_interval_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ratings.views_likes_interval_join(tables.views(spark, tables_dir),
                                             tables.likes(spark, tables_dir))


def mean_score_per_title(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ratings.mean_score_per_title(views_likes_interval_join(spark, tables_dir))


def score_by_view_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether those who finish a movie rate it higher: each rating credited once, to its nearest view."""
    return ratings.score_by_view_category(views_likes_interval_join(spark, tables_dir))


def like_match_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    likes = tables.likes(spark, tables_dir)
    pairs = ratings.views_likes_interval_join(tables.views(spark, tables_dir), likes)
    return ratings.like_match_counts(likes, pairs)


# ----------------------------------------------------------- leaderboards


def views_per_title(spark: SparkSession, tables_dir: str) -> DataFrame:
    return leaderboards.views_per_title(tables.views(spark, tables_dir))


def view_charts(spark: SparkSession, tables_dir: str, k: int = 10, period_seconds: int = 3600) -> DataFrame:
    """Hourly charts of the most-viewed titles, with their previous and best ranks."""
    return charts.view_charts(tables.views(spark, tables_dir), k, period_seconds)


def best_by_views(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return leaderboards.best_by_views(views_per_title(spark, tables_dir), k)


def worst_by_views(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return leaderboards.worst_by_views(views_per_title(spark, tables_dir), k)


def best_by_score(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return leaderboards.best_by_score(mean_score_per_title(spark, tables_dir), k)


def worst_by_score(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return leaderboards.worst_by_score(mean_score_per_title(spark, tables_dir), k)


# ---------------------------------------------------------------- reports


def _until_now(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, Column]:
    """All views, and the time of the newest one, which reports are made for."""
    records = tables.view_records(spark, tables_dir)
    return topics.views_source(records, mode="drop"), topics.newest_view_time(records)


def past_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.past_rollup(*_until_now(spark, tables_dir))


def last_minute_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.last_minute_stats(*_until_now(spark, tables_dir))


def last_five_minutes_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.last_five_minutes_stats(*_until_now(spark, tables_dir))


def report_title(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.report_title(*_until_now(spark, tables_dir))


def movie_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.movie_report(*_until_now(spark, tables_dir))


def movie_lookup(spark: SparkSession, tables_dir: str, id_text: str | None = None) -> DataFrame:
    """Window rows of one movie; by default the one that most records are keyed by."""
    records = tables.view_records(spark, tables_dir)
    id_text = topics.busiest_id(records) if id_text is None else id_text
    views = topics.views_source(topics.records_of_movie(records, parse_id_text(id_text)), mode="drop")
    return reports.movie_lookup(views, id_text)


def window_range_fetch(spark: SparkSession, tables_dir: str, id_text: str | None = None,
                       size_seconds: int = 60, lo=None, hi=None) -> DataFrame:
    """One movie's windows starting in ``[lo, hi]``; by default the busiest movie and no bounds.

    The records are cut to the range by their stored time before anything is decoded.
    """
    records = tables.view_records(spark, tables_dir)
    id_text = topics.busiest_id(records) if id_text is None else id_text
    chosen = reports.in_window_range(topics.records_of_movie(records, parse_id_text(id_text)), size_seconds, lo, hi)
    return reports.window_range_fetch(topics.views_source(chosen, mode="drop"), id_text, size_seconds, lo, hi)


def approx_best_by_views(spark: SparkSession, tables_dir: str, k: int = 10,
                         epsilon: float = 0.001) -> DataFrame:
    """Most-viewed titles from bounded-memory summaries, counts within epsilon * N."""
    return heavy_hitters.approx_best_by_views(tables.views(spark, tables_dir), k, epsilon)


# ---------------------------------------------------------------- exports


def results_json_export(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Reports and the four boards as JSON documents written to a folder, read back."""
    out = run_dir(spark, "documents")
    with tables.staged(tables.views(spark, tables_dir), "typed_views") as views:
        per_title = leaderboards.views_per_title(views)
        scores = ratings.mean_score_per_title(
            ratings.views_likes_interval_join(views, tables.likes(spark, tables_dir)))
        boards = {
            "best/score": (leaderboards.best_by_score(scores, k), "score"),
            "best/views": (leaderboards.best_by_views(per_title, k), "views"),
            "worst/score": (leaderboards.worst_by_score(scores, k), "score"),
            "worst/views": (leaderboards.worst_by_views(per_title, k), "views"),
        }
        sinks.write_documents(sinks.json_documents(reports.movie_report(views), boards), out)
    return spark.read.schema("name string, doc string").json(out)


def batch_audience_refresh(spark: SparkSession, tables_dir: str, k: int = 10,
                           out_dir: str | None = None) -> DataFrame:
    """The whole batch job; returns one row per written table with its row count.

    Raw topics and catalog in; typed views and likes (rejects aside), window
    stats, title results, reports, leaderboards and JSON documents out.  The
    typed tables are written first and read back, so every later result
    starts from them instead of re-decoding and re-deduplicating the raw
    records.
    """
    return refresh.run(spark, tables_dir, out_dir or run_dir(spark, "audience"), k)


# ---------------------------------------------------------------- joined and folded results


def movie_audience_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All movies of the catalog, the views and the likes in one table."""
    views, likes = tables.written_views(spark, tables_dir), tables.written_likes(spark, tables_dir)
    return audience.movie_audience(catalog.catalog_scan(tables.catalog_lines(spark, tables_dir)), views, likes,
                                   ratings.views_likes_interval_join(views, likes))


def result_table_compaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The window results' update log folded into one table, written and read back."""
    log, finished = (spark.read.parquet(f"{tables_dir}/{name}.parquet") for name in ("window_log", "window_batches"))
    return tables.written(spark, audience.compact_log(log, finished), "window_results")


def incremental_window_refresh(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                               batch_id: int = 1) -> DataFrame:
    """Newly arrived views added to the kept one-minute windows; the updated table.

    ``out_dir`` holds the table from run to run, one folder per batch.  The first run
    fills it from the window results' update log, as batch 0.  A batch always adds to
    what the ones before it left, so running it again counts no view twice.
    """
    table = Snapshot(out_dir or run_dir(spark, "kept_windows"), window_upkeep.KEYS)
    if table.previous(spark, batch_id) is None:
        log, finished = (spark.read.parquet(f"{tables_dir}/{name}.parquet") for name in ("window_log", "window_batches"))
        table.replace(window_upkeep.minute_windows(audience.compact_log(log, finished)), 0)
    kept = table.previous(spark, batch_id)
    table.replace(window_upkeep.add_windows(kept, tumbling_1m_stats(spark, tables_dir)), batch_id)
    return table.as_of(spark, batch_id)


def late_view_repair(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The corrections that make the live window tables count late views, written into them.

    ``out_dir`` holds the live windows of both sizes, as the zero-grace stream leaves
    them; a new folder gets them first.
    """
    live = UpsertLog(out_dir or run_dir(spark, "live_windows"), ["_id", "size_seconds", "window_start"])
    with tables.staged(tables.views(spark, tables_dir), "typed_views") as views, \
            tables.staged(lateness.with_stream_time(views), "timed_views") as timed:
        if live.newest(spark) is None:
            parts = [lateness.on_time_stats(timed, size).select(F.lit(size).alias("size_seconds"), "*")
                     for size in lateness.SIZES]
            live.write_batch(parts[0].unionByName(parts[1]), 0)
        repairs = tables.written(spark, window_upkeep.late_view_repairs(timed), "window_repairs")
    live.repair(repairs)
    return repairs
