"""Named streaming jobs over one data folder: ``job(spark, tables_dir) -> DataFrame``.

Each job streams the captured topics of ``tables_dir`` through the streaming
pipeline (``streaming.pipeline``) in a fresh folder under the work folder,
runs until every available record is processed, and returns its result
table as a batch DataFrame.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, functions as F

from reelpulse.operators.engagement import counter_aggs, with_total
from reelpulse.plans import tables
from reelpulse.session import prepare, run_dir
from reelpulse.sources import records as rec
from reelpulse.sources.topics import busiest_id
from reelpulse.streaming.pipeline import AudienceStreams
from reelpulse.streaming.result_tables import UpsertLog


def streams_for(spark: SparkSession, tables_dir: str, name: str, **options) -> AudienceStreams:
    prepare(spark)
    return AudienceStreams(
        root=run_dir(spark, name),
        views_path=rec.table_path(tables_dir, "view_records"),
        likes_path=rec.table_path(tables_dir, "like_records"),
        **options)


def stream_window_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One- and five-minute window stats with exact zero grace, kept current."""
    job = streams_for(spark, tables_dir, "stream_window_stats")
    job.run_until_caught_up(spark, ("views", "windows"))
    return job.window_stats(spark)


def stream_running_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-time view count per title, kept current as views arrive."""
    job = streams_for(spark, tables_dir, "stream_running_views")
    job.run_until_caught_up(spark, ("views", "titles"))
    return job.views_per_title(spark)


def stream_interval_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """View-like pairs emitted once both records have arrived, in an append-only table."""
    job = streams_for(spark, tables_dir, "stream_interval_join")
    job.run_until_caught_up(spark, ("views", "likes", "pairs"))
    return job.pairs(spark)


def stream_running_mean_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pair-weighted mean score per title, kept current as pairs arrive."""
    job = streams_for(spark, tables_dir, "stream_running_mean_score")
    job.run_until_caught_up(spark, ("views", "likes", "pairs", "scores"))
    return job.scores_per_title(spark)


def stream_movie_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Movie reports served from the live zero-grace window tables, as of the newest view."""
    job = streams_for(spark, tables_dir, "stream_movie_report")
    job.run_until_caught_up(spark, ("views", "windows"))
    return job.movie_report(spark)


def live_movie_lookup(spark: SparkSession, tables_dir: str, id_text: str | None = None) -> DataFrame:
    """One movie's one-minute windows, read from the live window table; by default the busiest movie's."""
    job = streams_for(spark, tables_dir, "live_movie_lookup")
    job.run_until_caught_up(spark, ("views", "windows"))
    return job.window_range_fetch(spark, busiest_id(tables.view_records(spark, tables_dir)) if id_text is None else id_text)


def stream_leaderboards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four boards, refreshed after every micro-batch of the title results."""
    job = streams_for(spark, tables_dir, "stream_leaderboards")
    job.run_until_caught_up(spark)
    return job.boards(spark)


def result_table_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-movie category counters streamed into a named upsert-log result table.

    Each micro-batch writes the movies it changed into its own folder
    (replaced on a retry); reading takes the latest row per movie.
    """
    job = streams_for(spark, tables_dir, "result_table_sink")
    job.run_until_caught_up(spark, ("views",))
    table = UpsertLog(job.path("view_category_counts"), ["_id"])
    counts = with_total(job.decoded_views(spark).groupBy("_id").agg(*counter_aggs()))
    query = (counts.writeStream.outputMode("update").foreachBatch(table.write_batch)
             .option("checkpointLocation", job.checkpoint("view_category_counts"))
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return table.read(spark).select("_id", "start_only", "half", "full", "total")


def restartable_streams(spark: SparkSession, tables_dir: str, files: int = 50) -> AudienceStreams:
    """The job with decoded tables of several files, so that it can stop between them.

    Small topics have a file per 1,000 records; larger ones have larger files, not more.
    """
    records = tables.view_records(spark, tables_dir).count()
    return streams_for(spark, tables_dir, "audience_stream", rows_per_file=max(1000, records // files))


def audience_stream_restart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole streaming job, stopped with input still unread and resumed on the same checkpoints.

    The window and title stages first take two files of the decoded views and
    stop.  The second run goes on from there until all four result tables are
    current.  Returns one row per result table with its rows and a content
    checksum after each run; those after the second are what a job that never
    stopped gives.
    """
    job = restartable_streams(spark, tables_dir)
    job.run_until_caught_up(spark, ("views", "likes"))
    replace(job, decoded_files_per_trigger=2).run_one_batch(spark, ("windows", "titles"))
    results = {"window_stats": job.window_stats, "views_per_title": job.views_per_title}
    _summary(spark, results).write.parquet(job.path("summary/run=stopped"))
    job.run_until_caught_up(spark)
    results |= {"pairs": job.pairs, "scores_per_title": job.scores_per_title}
    _summary(spark, results).write.parquet(job.path("summary/run=resumed"))
    return spark.read.parquet(job.path("summary")).select("run", "result", "rows", "checksum")


def _summary(spark: SparkSession, results: dict[str, Callable[[SparkSession], DataFrame]]) -> DataFrame:
    out = None
    for name, read in results.items():
        df = read(spark)
        row = df.agg(
            F.count(F.lit(1)).alias("rows"),
            F.coalesce(F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)")), F.lit(0))
            .cast("string").alias("checksum"))
        part = row.select(F.lit(name).alias("result"), "rows", "checksum")
        out = part if out is None else out.unionByName(part)
    return out
