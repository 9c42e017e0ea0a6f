"""The streaming audience job as a chain of Structured Streaming queries.

::

    view records ─ decode ─▶ decoded_views ─┬─ window stats (zero grace) ─▶ window_stats
                                            ├─ running views per title ──▶ views_per_title, boards
                                            └─┐
    like records ─ decode ─▶ decoded_likes ───┴─ interval join ─▶ pairs ─ running mean ─▶ scores_per_title, boards

* **decode** (one query per topic) parses strictly, drops redelivered
  copies and stamps each view with its partition's stream time and its
  zero-grace lateness (``streaming.arrival``).  It appends whole micro-batches
  that never change, so every downstream read is exactly-once.
* **window stats** drops late views and counts one-minute and five-minute
  windows in one grouping keyed by size.  Each micro-batch writes what it adds to
  them into a log in order of movie ids, which lookups read a small part of; no
  state is held.
* **running views** and **running mean** are unbounded aggregates per title
  in update mode; each micro-batch merges its changes into a full snapshot of
  the title table (bounded by the catalog) and refreshes the boards from it.
* **interval join** keeps records as files by event time and matches each
  micro-batch with the time that it touches (``streaming.live_join``), so
  records may be late by any time and no join state is held.

Every query has its own checkpoint under the job folder, so stopping and
starting again resumes from the committed offsets and state without loss or
double counting.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T
from pyspark.sql.streaming import StreamingQuery

from reelpulse.functions.time_windows import window_start
from reelpulse.operators import heavy_hitters, leaderboards, reports
from reelpulse.functions.ids import parse_id_text
from reelpulse.operators.engagement import counter_aggs, with_total
from reelpulse.operators.ratings import mean_scores, score_sums
from reelpulse.plans.tables import staged
from reelpulse.sources import records as rec
from reelpulse.sources import sinks, topics
from reelpulse.streaming import arrival
from reelpulse.streaming.live_join import LiveJoin, records_of
from reelpulse.streaming.result_tables import Appended, CounterLog, Snapshot

DECODED_VIEWS = T.StructType([
    T.StructField("key", T.StringType()), T.StructField("ts", T.TimestampType()),
    T.StructField("partition", T.IntegerType()), T.StructField("seq", T.LongType()),
    T.StructField("_id", T.LongType()), T.StructField("title", T.StringType()),
    T.StructField("view_category", T.StringType()), T.StructField("reason", T.StringType()),
    T.StructField("value", T.StringType()), T.StructField("stream_time", T.TimestampType()),
    T.StructField("late_1m", T.BooleanType()), T.StructField("late_5m", T.BooleanType()),
])

DECODED_LIKES = T.StructType([
    T.StructField("key", T.StringType()), T.StructField("ts", T.TimestampType()),
    T.StructField("partition", T.IntegerType()), T.StructField("seq", T.LongType()),
    T.StructField("_id", T.LongType()), T.StructField("score", T.DoubleType()),
    T.StructField("reason", T.StringType()), T.StructField("value", T.StringType()),
    T.StructField("stream_time", T.TimestampType()),
])

PAIRS = T.StructType([
    T.StructField("view_partition", T.IntegerType()), T.StructField("view_seq", T.LongType()),
    T.StructField("like_partition", T.IntegerType()), T.StructField("like_seq", T.LongType()),
    T.StructField("_id", T.LongType()), T.StructField("title", T.StringType()),
    T.StructField("view_category", T.StringType()), T.StructField("score", T.DoubleType()),
    T.StructField("view_ts", T.TimestampType()), T.StructField("like_ts", T.TimestampType()),
])

WINDOW_KEYS = ["_id", "size_seconds", "window_start"]
WINDOW_ROW = ["_id", "window_start", "window_end", "title", "start_only", "half", "full", "total"]
SIZES = (60, 300)


@dataclass
class AudienceStreams:
    """Paths and settings of one streaming job; ``root`` is its shared folder."""

    root: str
    views_path: str
    likes_path: str
    max_files_per_trigger: int | None = None
    # Files per micro-batch when the later stages read the decoded tables.
    decoded_files_per_trigger: int | None = None
    trigger: dict = field(default_factory=lambda: {"availableNow": True})
    tolerance_seconds: float = 30
    k: int = 10
    rows_per_file: int = 0  # most rows in a file of the decoded tables; 0 is no bound
    # State lives in RocksDB on executor disk (with changelog checkpoints), so
    # aggregation state larger than memory does not pressure the heap.
    state_store: str = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def checkpoint(self, name: str) -> str:
        return self.path(f"_checkpoints/{name}")

    # ------------------------------------------------------------ tables

    @property
    def decoded_views_table(self) -> Appended:
        return Appended(self.path("decoded_views"), DECODED_VIEWS, self.rows_per_file)

    @property
    def decoded_likes_table(self) -> Appended:
        return Appended(self.path("decoded_likes"), DECODED_LIKES, self.rows_per_file)

    @property
    def pairs_table(self) -> Appended:
        return Appended(self.path("pairs"), PAIRS)

    @property
    def window_table(self) -> CounterLog:
        return CounterLog(self.path("window_counts"), WINDOW_KEYS, ["start_only", "half", "full", "total"], "arrival")

    @property
    def views_table(self) -> Snapshot:
        return Snapshot(self.path("views_per_title"), ["title"])

    @property
    def scores_table(self) -> Snapshot:
        return Snapshot(self.path("scores_per_title"), ["title"])

    @property
    def approx_views_table(self) -> Snapshot:
        return Snapshot(self.path("approx_views_summary"), [])

    def boards_table(self, value: str) -> Snapshot:
        return Snapshot(self.path(f"boards/{value}"), ["board", "rank"])

    # ----------------------------------------------------------- queries

    def _start(self, df: DataFrame, name: str, **sink) -> StreamingQuery:
        spark = df.sparkSession
        if self.state_store:
            spark.conf.set("spark.sql.streaming.stateStore.providerClass", self.state_store)
            spark.conf.set(
                "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")
            # counting the rows of the state would cost a further lookup for every row written
            spark.conf.set("spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows", "false")
        writer = df.writeStream.queryName(f"{name}_{abs(hash(self.root)) % 10**8}") \
            .option("checkpointLocation", self.checkpoint(name)).trigger(**self.trigger)
        if "foreach_batch" in sink:
            return writer.outputMode(sink.get("mode", "update")) \
                .foreachBatch(sink["foreach_batch"]).start()
        return writer.outputMode("append").format("parquet").option("path", sink["path"]).start()

    def _start_decode(self, spark: SparkSession, name: str, path: str, decode: Callable[..., DataFrame],
                      table: Appended) -> StreamingQuery:
        raw = rec.stream_records(spark, path, max_files_per_trigger=self.max_files_per_trigger)
        known = Snapshot(self.path(f"arrived/{name}"), ["partition", "first"])

        def arrive(batch: DataFrame, batch_id: int) -> None:
            seen = known.previous(spark, batch_id)
            if seen is None:  # known to be empty when the job is planned, so nothing is compared with it
                seen = spark.createDataFrame([], arrival.SEEN).where("false")
            # payloads are parsed once, and records dealt out once
            with staged(arrival.in_blocks(decode(batch, tombstones=True)), name) as records:
                known.replace(arrival.seen_after(records, seen), batch_id)
                new = arrival.with_clock(arrival.unseen(records, seen), seen)
                table.write_batch(arrival.with_lateness(new.where(F.col("accepted").isNotNull())), batch_id)

        return self._start(raw, f"decode_{name}", foreach_batch=arrive, mode="append")

    def start_decode_views(self, spark: SparkSession) -> StreamingQuery:
        return self._start_decode(spark, "views", self.views_path, topics.decode_views, self.decoded_views_table)

    def start_decode_likes(self, spark: SparkSession) -> StreamingQuery:
        return self._start_decode(spark, "likes", self.likes_path, topics.decode_likes, self.decoded_likes_table)

    def _accepted(self, spark: SparkSession, table: Appended) -> DataFrame:
        return table.stream(spark, self.decoded_files_per_trigger).where(F.col("reason").isNull())

    def decoded_views(self, spark: SparkSession) -> DataFrame:
        return self._accepted(spark, self.decoded_views_table)

    def decoded_likes(self, spark: SparkSession) -> DataFrame:
        return self._accepted(spark, self.decoded_likes_table)

    def start_events_sink(self, spark: SparkSession, out_path: str) -> StreamingQuery:
        """Accepted views re-encoded as keyed JSON records into a file sink.

        The sink's commit log makes the output exactly-once across retries and
        restarts; a Kafka sink takes the same ``key`` and ``value`` columns.
        """
        encoded = sinks.encode_views(self.decoded_views(spark))
        return self._start(encoded, "events_sink", path=out_path)

    def start_approx_views(self, spark: SparkSession, epsilon: float = 0.001) -> StreamingQuery:
        """Running summary of view titles: one row of bounded size, whatever has passed.

        Each micro-batch's summary merges with the one before it (a retry
        rewrites the same folder).
        """
        table = self.approx_views_table

        def merge(batch: DataFrame, batch_id: int) -> None:
            rows = heavy_hitters.summarize(batch, epsilon)
            prior = table.previous(spark, batch_id)
            if prior is not None:
                rows = heavy_hitters.merge(prior.unionByName(rows), epsilon)
            table.replace(rows, batch_id)

        titles = self.decoded_views(spark).select("title")
        return self._start(titles, "approx_views", foreach_batch=merge, mode="append")

    def start_window_stats(self, spark: SparkSession) -> StreamingQuery:
        """One aggregation for both sizes: each on-time view counts once per size.

        Views are dealt out once, by movie and five minutes, which hold whole windows of
        either size.
        """
        table = self.window_table

        def add(views: DataFrame, batch_id: int) -> None:
            dealt = views.withColumn("span", window_start(F.col("ts"), max(SIZES))).repartition("_id", "span")
            sized = dealt.select("*", F.explode(F.array(*[
                F.struct(F.lit(s).alias("size_seconds"), F.col(f"late_{s // 60}m").alias("late"),
                         window_start(F.col("ts"), s).alias("window_start")) for s in SIZES])).alias("w"))
            on_time = sized.where(~F.col("w.late")).select("*", "w.size_seconds", "w.window_start")
            stats = on_time.groupBy(*WINDOW_KEYS, "span").agg(  # in the order of the table, so it is sorted once
                F.max(F.struct("ts", "partition", "seq", "title")).alias("last"), *counter_aggs())
            table.write_batch(with_total(stats).select(
                *WINDOW_KEYS, F.timestamp_micros(F.unix_micros("window_start") + F.col("size_seconds").cast("long") * 1_000_000)
                .alias("window_end"), "last.title", "start_only", "half", "full", "total",
                F.struct("last.ts", "last.partition", "last.seq").alias("arrival")), batch_id)

        views = self.decoded_views(spark).select(
            "_id", "title", "view_category", "ts", "partition", "seq", *(f"late_{s // 60}m" for s in SIZES)) \
            .where("not (late_1m and late_5m)")
        return self._start(views, "window_counts", foreach_batch=add, mode="append")

    def _refresh_boards(self, kept: Snapshot, table: DataFrame, value: str, batch_id: int) -> None:
        boards = None
        for name, (board_value, descending) in leaderboards.BOARDS.items():
            if board_value != value:
                continue
            top = leaderboards.top_k(table, value, descending, self.k).select(
                F.lit(name).alias("board"), "rank", "title",
                (F.col("score") if value == "score" else F.lit(None).cast("double")).alias("score"),
                (F.col("views") if value == "views" else F.lit(None).cast("bigint")).alias("views"))
            boards = top if boards is None else boards.unionByName(top)
        kept.replace(boards, batch_id)

    def start_running_views(self, spark: SparkSession) -> StreamingQuery:
        counts = self.decoded_views(spark).groupBy("title").agg(F.count(F.lit(1)).alias("views"))

        table, boards = self.views_table, self.boards_table("views")

        def merge(changed: DataFrame, batch_id: int) -> None:
            current = table.write_batch(spark, changed, batch_id)
            self._refresh_boards(boards, current, "views", batch_id)

        return self._start(counts, "views_per_title", foreach_batch=merge)

    def start_interval_join(self, spark: SparkSession) -> StreamingQuery:
        join = LiveJoin(self.path("matched"), self.pairs_table, self.tolerance_seconds)
        records = records_of(self.decoded_views(spark), self.decoded_likes(spark))
        return self._start(records, "pairs", foreach_batch=join.write_batch, mode="append")

    def start_running_scores(self, spark: SparkSession) -> StreamingQuery:
        sums = self.pairs_table.stream(spark).groupBy("title").agg(*score_sums())

        table, boards = self.scores_table, self.boards_table("score")

        def merge(changed: DataFrame, batch_id: int) -> None:
            current = table.write_batch(spark, mean_scores(changed), batch_id)
            self._refresh_boards(boards, current, "score", batch_id)

        return self._start(sums, "scores_per_title", foreach_batch=merge)

    # ----------------------------------------------------------- running

    def run_until_caught_up(self, spark: SparkSession, parts: tuple[str, ...] = (
            "views", "likes", "windows", "titles", "pairs", "scores")) -> None:
        """Run the chosen stages in dependency order, each until its input is consumed.

        Each stage runs with an ``availableNow`` trigger (whatever trigger is
        configured for live runs), so its query stops by itself once it has
        processed everything available, in as many micro-batches as the
        per-trigger limits make.
        """
        batch_job = replace(self, trigger={"availableNow": True})
        for start in batch_job._starters(parts):
            start(spark).awaitTermination()

    def run_one_batch(self, spark: SparkSession, parts: tuple[str, ...]) -> None:
        """Run one micro-batch of each chosen stage and stop it there, whatever input is left."""
        for start in replace(self, trigger={"processingTime": "1 hour"})._starters(parts):
            query = start(spark)
            while query.isActive and query.lastProgress is None:
                query.awaitTermination(0.2)
            query.stop()

    def _starters(self, parts: tuple[str, ...]) -> list:
        stages = {"views": self.start_decode_views, "likes": self.start_decode_likes,
                  "windows": self.start_window_stats, "titles": self.start_running_views,
                  "pairs": self.start_interval_join, "scores": self.start_running_scores}
        return [start for name, start in stages.items() if name in parts]

    def start_all(self, spark: SparkSession) -> list[StreamingQuery]:
        """Start every stage concurrently (for a processing-time trigger)."""
        return [start(spark) for start in (
            self.start_decode_views, self.start_decode_likes, self.start_window_stats,
            self.start_running_views, self.start_interval_join, self.start_running_scores)]

    # ----------------------------------------------------------- results

    def window_stats(self, spark: SparkSession) -> DataFrame:
        return self.window_table.read(spark).select("size_seconds", *WINDOW_ROW)

    def window_range_fetch(self, spark: SparkSession, id_text: str, size_seconds: int = 60, lo=None, hi=None) -> DataFrame:
        """One movie's live windows that start in ``[lo, hi]``; None is no bound.

        Raises ``ValueError`` on a bad id or size.  The table is in order of movie
        ids, so a lookup reads the few files and row groups that can hold this one.
        """
        if size_seconds not in SIZES:
            raise ValueError("size must be 60 or 300 seconds")
        chosen = self.window_stats(spark).where(
            (F.col("_id") == F.lit(parse_id_text(id_text))) & (F.col("size_seconds") == size_seconds))
        for bound, inside in ((lo, F.col("window_start") >= F.lit(lo)), (hi, F.col("window_start") <= F.lit(hi))):
            if bound is not None:
                chosen = chosen.where(inside)
        return chosen.select(WINDOW_ROW)

    def views_per_title(self, spark: SparkSession) -> DataFrame:
        return self.views_table.read(spark).select("title", "views")

    def approx_best_by_views(self, spark: SparkSession, k: int = 10) -> DataFrame:
        summary = self.approx_views_table.read(spark)
        return heavy_hitters.top_from_summary(summary, k, summary.first()["summary"]["maxItemsTracked"])

    def movie_report(self, spark: SparkSession, as_of=None,
                     retention_seconds: float | None = None) -> DataFrame:
        """Reports served from the zero-grace window tables, by default as of
        the newest accepted view the job has decoded."""
        windows = self.window_stats(spark)
        if as_of is None:
            at = self.decoded_views_table.read(spark).where(F.col("reason").isNull()).select(F.max("ts")).scalar()
        else:
            at = F.lit(as_of).cast("timestamp")
        return reports.movie_report_from_windows(
            windows.where(F.col("size_seconds") == 60), windows.where(F.col("size_seconds") == 300),
            at, retention_seconds)

    def pairs(self, spark: SparkSession) -> DataFrame:
        return self.pairs_table.read(spark)

    def scores_per_title(self, spark: SparkSession) -> DataFrame:
        return self.scores_table.read(spark).select("title", "score_sum", "score_count", "score")

    def boards(self, spark: SparkSession) -> DataFrame:
        parts = [self.boards_table(v).read(spark) for v in ("score", "views")]
        parts = [p for p in parts if p is not None]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out.select("board", "rank", "title", "score", "views")
